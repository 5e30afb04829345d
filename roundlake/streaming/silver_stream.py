"""Keep the silver tables current from the bronze table as a stream.

The bronze folder is followed with the Parquet file source, and each
micro-batch names the files appended since the last one.  Each silver table
reads only the fields it needs from these files, so whole documents are never
held.  The files are flattened into the ten silver tables with the same insert-only merge by id as the batch
job.  Progress lives in the checkpoint folder: a stopped query resumes after
its last committed batch, and a batch replayed after a failure adds nothing
because its ids are already in the tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roundlake.functions.timefn import utc_date
from roundlake.plans.bronze import BRONZE, MATCHES, bronze_ingest
from roundlake.plans.common import delivered_documents, run_lakehouse
from roundlake.plans.silver import publish_silver, silver_counts
from roundlake.sources.lakehouse import Lakehouse


def start_silver_stream(
    spark: SparkSession,
    lake: Lakehouse,
    checkpoint: str,
    files_per_batch: int = 64,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the bronze-to-silver stream; returns the running query."""
    bronze_path = lake.path(BRONZE, MATCHES)
    schema = lake.read(BRONZE, MATCHES).schema
    arrived = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(bronze_path)

    def publish(batch: DataFrame, batch_id: int) -> None:
        files = [f"{bronze_path}/{row.file_name}" for row in batch.distinct().collect()]
        if files:
            publish_silver(lake, lake.spark.read.schema(schema).parquet(*files))

    writer = arrived.select("_metadata.file_name").writeStream.foreachBatch(publish).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def silver_stream_publish(
    spark: SparkSession,
    data_dir: str,
    lake: Lakehouse | None = None,
    cuts: tuple[dt.datetime, ...] = (dt.datetime(2020, 7, 1, tzinfo=dt.timezone.utc),),
) -> DataFrame:
    """Load deliveries into bronze in arrival-ordered increments and stream each into silver.

    Deliveries received before each cut are ingested, then the silver stream
    runs until it has consumed everything and stops; the next increment is
    ingested and the stream restarts from its checkpoint.  Returns the row
    count of each silver table once all input is consumed.
    """
    lake = run_lakehouse(spark, lake)
    checkpoint = f"{lake.root}/_checkpoints/silver_stream"
    docs = delivered_documents(spark, data_dir)
    day = utc_date("received_at")
    bounds = [None, *[F.lit(c).cast("timestamp") for c in cuts], None]
    for lo, hi in zip(bounds[:-1], bounds[1:]):
        part = docs
        if lo is not None:
            part = part.where(day >= utc_date(lo))
        if hi is not None:
            part = part.where(day < utc_date(hi))
        bronze_ingest(lake, part)
        query = start_silver_stream(spark, lake, checkpoint)
        query.awaitTermination()
    return silver_counts(lake)
