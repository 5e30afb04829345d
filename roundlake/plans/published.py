"""Publish the silver tables with a record of the matches each one holds.

New matches are found from the record alone, so a repeated run reads no event rows.  Matches are recorded
after their rows are written.  If a run stops, the next one compares the rows of matches without a record with
their documents and adds the missing ones.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roundlake.functions.timefn import utc_date
from roundlake.operators import flatten
from roundlake.operators.merge import rows_with_new_keys
from roundlake.plans.bronze import bronze_documents
from roundlake.plans.common import run_lakehouse
from roundlake.plans.silver import ARRIVAL_PERIOD, DEFAULT_ARRIVAL_GRAIN, SILVER, storage_partitions
from roundlake.sources.lakehouse import Lakehouse
from roundlake.sources.run_log import begin_run, finished_rows, write_run


def record_of(name: str) -> str:
    """The table with the id and number of rows of each match in silver table ``name``."""
    return f"{name}_published"


def publish_recorded_table(lake: Lakehouse, bronze: DataFrame, name: str, grain: str = DEFAULT_ARRIVAL_GRAIN) -> None:
    """Add the matches that the silver table's record lacks, and record them.

    A table that was filled without a record gets one: its rows are read once and only missing ones added.
    """
    record, filled = record_of(name), lake.exists(SILVER, name)
    docs = bronze.where("id IS NOT NULL").withColumn(ARRIVAL_PERIOD, F.trunc(utc_date("received_at"), grain))
    recorded = lake.exists(SILVER, record)
    if recorded:
        docs = rows_with_new_keys(docs, finished_rows(lake, SILVER, record))
    if docs.select("id").isEmpty():
        return
    flatten_fn = flatten.SILVER_TABLES[name]
    rows = flatten_fn(docs, carry=(ARRIVAL_PERIOD,))
    stopped = begin_run(lake, SILVER, record)
    if not filled:
        lake.create(rows.limit(0), SILVER, name, storage_partitions(name))
    elif stopped or not recorded:
        rows = missing_rows(lake, rows, name, docs.select("id")).checkpoint()
    counts = flatten_fn(docs).groupBy("id").agg(F.count("*").alias("row_count"))
    ids = docs.select("id").distinct().join(counts, "id", "left").na.fill(0, ["row_count"]).checkpoint()
    lake.append(rows, SILVER, name)
    write_run(lake, ids, SILVER, record)


def missing_rows(lake: Lakehouse, rows: DataFrame, name: str, ids: DataFrame) -> DataFrame:
    """``rows`` without those that the silver table holds, each as often as it does; ``ids`` are their matches."""
    if "map_name" in rows.columns:
        rows = rows.withColumn("map_name", F.nullif("map_name", F.lit("")))  # as partitions store it
    held = lake.read(SILVER, name).join(ids.distinct(), "id", "left_semi")
    return rows.exceptAll(held.select(*rows.columns))


def publish_recorded(lake: Lakehouse, bronze: DataFrame, grain: str = DEFAULT_ARRIVAL_GRAIN) -> DataFrame:
    """Publish all ten silver tables; returns ``table_name``, ``id`` and ``row_count`` from their records."""
    lake.ensure_database(SILVER)
    for name in flatten.SILVER_TABLES:
        publish_recorded_table(lake, bronze, name, grain)
    held = [name for name in flatten.SILVER_TABLES if lake.exists(SILVER, record_of(name))]
    if not held:
        return lake.spark.createDataFrame([], "table_name string, id string, row_count long")
    return reduce(DataFrame.unionByName, [
        finished_rows(lake, SILVER, record_of(name)).select(F.lit(name).alias("table_name"), "id", "row_count") for name in held
    ])


def published_match_index(spark: SparkSession, data_dir: str, lake: Lakehouse | None = None) -> DataFrame:
    """Load all deliveries, publish them and list each silver table's matches with their number of rows."""
    lake = run_lakehouse(spark, lake)
    return publish_recorded(lake, bronze_documents(spark, data_dir, lake))
