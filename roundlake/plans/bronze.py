"""Bronze jobs: load delivered documents insert-only and report on them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roundlake.operators.ingest import accepted_rows, arrival_decisions, refused_rows
from roundlake.operators.merge import rows_with_new_keys
from roundlake.plans.common import accepted_documents, delivered_documents, run_lakehouse
from roundlake.sources.lakehouse import Lakehouse

BRONZE = "bronze"
MATCHES = "matches"
QUARANTINE = "quarantine"


def bronze_ingest(lake: Lakehouse, docs: DataFrame) -> None:
    """Load a delivery (one or more daily batches) into the bronze table.

    Accepted rows are appended; refused rows (NULL id, or an id that an
    earlier batch or the table already holds) are added to the quarantine
    table.  They are written first, while the bronze table still shows what it
    held before this delivery.

    All copies of a match go to one file, so a stream over the table's files
    sees them together.  What to do with each id is decided once, on ids and
    arrival days alone; documents are then read to be stored.
    """
    loaded = lake.exists(BRONZE, MATCHES)
    held = lake.read(BRONZE, MATCHES).select("id") if loaded else None
    decisions = arrival_decisions(docs, held).checkpoint()
    add_rows(lake, refused_rows(docs, decisions), QUARANTINE)
    accepted = accepted_rows(docs, decisions)
    if loaded:
        lake.append(accepted, BRONZE, MATCHES)
    else:
        lake.create(accepted, BRONZE, MATCHES)


def add_rows(lake: Lakehouse, rows: DataFrame, name: str) -> None:
    """Append to a bronze table, or create it."""
    if lake.exists(BRONZE, name):
        lake.append(rows, BRONZE, name)
    else:
        lake.create(rows, BRONZE, name)


def bronze_documents(spark: SparkSession, data_dir: str, lake: Lakehouse | None = None) -> DataFrame:
    """Ingest ``data_dir``'s deliveries into a lakehouse and return the bronze table."""
    lake = run_lakehouse(spark, lake)
    bronze_ingest(lake, delivered_documents(spark, data_dir))
    return lake.read(BRONZE, MATCHES)


def bronze_ingest_report(spark: SparkSession, data_dir: str, lake: Lakehouse | None = None) -> DataFrame:
    """Ingest deliveries into bronze and list the accepted documents (identity columns only)."""
    return bronze_documents(spark, data_dir, lake).select("id", "map_name", "received_at", "source_file")


def rejected_documents(spark: SparkSession, data_dir: str, lake: Lakehouse | None = None) -> DataFrame:
    """Deliveries bronze loading refused, as written to the quarantine table."""
    lake = run_lakehouse(spark, lake)
    bronze_ingest(lake, delivered_documents(spark, data_dir))
    return lake.read(BRONZE, QUARANTINE).select("id", "received_at", "source_file", "reason")


def bronze_match_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact number of distinct match ids held in bronze after loading."""
    return accepted_documents(spark, data_dir).agg(F.count_distinct("id").alias("matches"))


def approx_match_count(spark: SparkSession, data_dir: str, relative_error: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-null ids among all deliveries."""
    return delivered_documents(spark, data_dir).agg(
        F.approx_count_distinct("id", rsd=relative_error).alias("matches")
    )


def insert_new_matches(
    spark: SparkSession,
    data_dir: str,
    split_at: dt.datetime = dt.datetime(2021, 1, 1, tzinfo=dt.timezone.utc),
) -> DataFrame:
    """Rows an insert-only merge adds when deliveries from ``split_at`` on meet the earlier ones.

    Target: rows received before ``split_at`` with a non-null id.  Source:
    rows received at or after it.  Every source row with a non-null id that
    the target lacks is inserted, copies included.
    """
    docs = delivered_documents(spark, data_dir).select("id", "received_at", "source_file")
    cut = F.lit(split_at).cast("timestamp")
    target = docs.where((F.col("received_at") < cut) & F.col("id").isNotNull())
    source = docs.where(F.col("received_at") >= cut)
    return rows_with_new_keys(source, target, "id").select("id", "received_at", "source_file")


def ingest_json_inbox(spark: SparkSession, lake: Lakehouse, inbox_path: str, multi_line: bool = False) -> DataFrame:
    """Load a JSON inbox into bronze: infer the schema on first load, pin it afterwards.

    Returns the documents as read (under the pinned schema on later loads).
    """
    from roundlake.sources.documents import json_scan_inferred, json_scan_pinned

    if lake.exists(BRONZE, MATCHES):
        docs = json_scan_pinned(spark, inbox_path, lake.read(BRONZE, MATCHES).schema, multi_line)
    else:
        docs = json_scan_inferred(spark, inbox_path, multi_line)
    bronze_ingest(lake, docs)
    return docs
