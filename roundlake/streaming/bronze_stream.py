"""Load delivered documents into the bronze table as a stream over the arrival folders.

The inbox holds one folder per arrival day, ``arrival_day=<date>``.  A document is accepted when no earlier
day delivered its id.  Bronze remembers that: all its rows of an id arrived on the id's first day.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from roundlake.functions.timefn import utc_date
from roundlake.operators.ingest import ARRIVAL_DAY, first_arrivals, with_arrival_day
from roundlake.plans.bronze import BRONZE, MATCHES, QUARANTINE
from roundlake.sources.lakehouse import Lakehouse

LOAD = "load_number"


def accept_load(lake: Lakehouse, docs: DataFrame, load: int) -> None:
    """Add a load's accepted documents to bronze and the refused ones to the quarantine table.

    Both tables have one partition for each load, which is replaced when the load is repeated after a stop.
    The load's own partition is left out when looking up first days, so a repeat decides as the first try did.

    Ids and arrival times are read once to decide, whole documents once to store them.  The refused are cached first,
    so Spark knows how few they are and looks them up where it reads the documents.
    """
    arrived = docs.select("id", "received_at", "source_file").persist()
    first = first_arrivals(arrived)
    if lake.exists(BRONZE, MATCHES):
        held = lake.read(BRONZE, MATCHES).where(F.col(LOAD) != load)
        first = first.union(first_arrivals(held.join(first.select("id"), "id", "left_semi")))
    first = first.groupBy("id").agg(F.min("first_day").alias("first_day"))
    is_first = F.coalesce(F.col("first_day") == utc_date("received_at"), F.lit(False))
    refused = arrived.join(first, "id", "left").where(~is_first).select(*arrived.columns).persist()
    reason = F.when(F.col("id").isNull(), "null_id").otherwise("known_id").alias("reason")
    lake.replace_partitions(refused.select("*", reason, F.lit(load).alias(LOAD)), BRONZE, QUARANTINE, (LOAD,))
    dated = with_arrival_day(docs).where(F.col("id").isNotNull() & F.col(ARRIVAL_DAY).isNotNull())
    accepted = dated.join(with_arrival_day(refused).select("id", ARRIVAL_DAY), ["id", ARRIVAL_DAY], "left_anti")
    lake.replace_partitions(accepted.select(*docs.columns, F.lit(load).alias(LOAD)), BRONZE, MATCHES, (LOAD,))
    refused.unpersist()
    arrived.unpersist()


def start_bronze_stream(
    spark: SparkSession, lake: Lakehouse, inbox: str, schema: StructType, checkpoint: str, files_per_load: int = 10_000
) -> StreamingQuery:
    """Load what has arrived in ``inbox`` since the last run, then stop.

    Progress is kept in ``checkpoint``.  Days must arrive in order; within a day, files may come in any order
    and be spread over any number of loads.
    """
    arrivals = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_load).parquet(f"{inbox}/arrival_day=*")

    def load(names: DataFrame, number: int) -> None:
        files = [unquote(row.file_path) for row in names.distinct().collect()]
        accept_load(lake, spark.read.schema(schema).parquet(*files) if files else spark.createDataFrame([], schema), number)

    names = arrivals.select("_metadata.file_path")
    return names.writeStream.foreachBatch(load).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def accepted_arrivals(lake: Lakehouse) -> DataFrame:
    """Identity columns of all documents in bronze."""
    return lake.read(BRONZE, MATCHES).select("id", "map_name", "received_at", "source_file")
