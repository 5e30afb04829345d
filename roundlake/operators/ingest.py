"""Which delivered match documents the bronze table accepts.

Deliveries arrive in daily batches (the UTC date of ``received_at``).  A batch
row is accepted when its id is not NULL and no earlier batch delivered that
id; every copy of a new id within one batch is accepted.  Later deliveries of
a known id (re-sends, re-parses) are refused, as are NULL ids.

Running the batches one by one and applying ``accept_documents`` to the whole
history give the same rows: an id is accepted exactly on its first arrival
date.  The whole-history form needs one aggregation on the thin
``(id, arrival_day)`` projection, then a join of the documents to one row
per id; adaptive execution broadcasts that side while it is small and falls
back to a shuffle join beyond that.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roundlake.functions.timefn import utc_date

ARRIVAL_DAY = "arrival_day"


def with_arrival_day(docs: DataFrame) -> DataFrame:
    return docs.withColumn(ARRIVAL_DAY, utc_date("received_at"))


def first_arrivals(docs: DataFrame) -> DataFrame:
    """One row per non-null id with the UTC date it first arrived."""
    return (
        docs.where(F.col("id").isNotNull())
        .groupBy("id")
        .agg(F.min(utc_date("received_at")).alias("first_day"))
    )


def first_arrivals_with_copies(docs: DataFrame) -> DataFrame:
    """First arrival day per non-null id and how many copies arrived that day.

    Two partial aggregations on the thin ``(id, day)`` projection.
    """
    per_day = (
        docs.where(F.col("id").isNotNull())
        .groupBy("id", utc_date("received_at").alias("day"))
        .agg(F.count(F.lit(1)).alias("copies"))
    )
    first = per_day.groupBy("id").agg(F.min(F.struct("day", "copies")).alias("f"))
    return first.select("id", F.col("f.day").alias("first_day"), F.col("f.copies").alias("copies"))


def accept_documents(docs: DataFrame, with_copies: bool = False) -> DataFrame:
    """Documents the bronze table holds after loading every batch, columns unchanged.

    With ``with_copies``, a ``copies`` column tells how many copies of the
    document's id were accepted (more than one only for same-day re-deliveries).
    """
    first = first_arrivals_with_copies(docs) if with_copies else first_arrivals(docs)
    extra = ["copies"] if with_copies else []
    return (
        with_arrival_day(docs)
        .join(first, on="id", how="inner")
        .where(F.col(ARRIVAL_DAY) == F.col("first_day"))
        .select(*docs.columns, *extra)
    )


def arrival_decisions(docs: DataFrame, held_ids: DataFrame | None = None) -> DataFrame:
    """One row per non-null id of a delivery: ``first_day``, ``copies`` on that day, and whether it is ``known`` already.

    ``held_ids`` are the ids that earlier deliveries brought.
    """
    first = first_arrivals_with_copies(docs)
    if held_ids is None:
        return first.withColumn("known", F.lit(False))
    held = held_ids.where("id IS NOT NULL").distinct().withColumn("held", F.lit(True))
    return first.join(held, "id", "left").withColumn("known", F.coalesce("held", F.lit(False))).drop("held")


def refused_rows(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Rows that ``decisions`` refuse, with ``reason`` ``null_id`` or ``known_id``."""
    thin = docs.select("id", "received_at", "source_file")
    late = with_arrival_day(thin).join(decisions, "id").where(F.col("known") | (F.col(ARRIVAL_DAY) > F.col("first_day")))
    nulls = thin.where("id IS NULL").withColumn("reason", F.lit("null_id"))
    return nulls.unionByName(late.select(*thin.columns, F.lit("known_id").alias("reason")))


def accepted_rows(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Whole documents that ``decisions`` accept; copies of one match are moved to one partition.

    Documents are only told from the exceptions: ids and days that are refused or came in several copies.  These
    are computed and cached first, so Spark knows how few they are and leaves whole documents where it reads them.
    """
    arrived = with_arrival_day(docs.select("id", "received_at")).select("id", ARRIVAL_DAY).distinct().join(decisions, "id")
    accepted = ~F.col("known") & (F.col(ARRIVAL_DAY) == F.col("first_day"))
    exceptions = arrived.where(~accepted | (F.col("copies") > 1)).select("id", ARRIVAL_DAY, accepted.alias("accepted")).checkpoint().persist()
    exceptions.count()  # the size of a cached table is known once all of it is there
    dated, repeated = with_arrival_day(docs.where("id IS NOT NULL")), exceptions.where("accepted")
    single = dated.join(exceptions, ["id", ARRIVAL_DAY], "left_anti").select(*docs.columns)
    if repeated.isEmpty():
        return single
    return single.unionByName(dated.join(repeated, ["id", ARRIVAL_DAY], "left_semi").select(*docs.columns).repartition("id"))
