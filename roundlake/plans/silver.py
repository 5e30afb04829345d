"""Silver jobs: flatten bronze documents into ten event tables, insert-only by match."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roundlake.functions.timefn import utc_date
from roundlake.operators import flatten
from roundlake.operators.merge import rows_with_new_keys
from roundlake.plans.bronze import bronze_documents
from roundlake.plans.common import run_lakehouse
from roundlake.sources.lakehouse import Lakehouse

SILVER = "silver"


ARRIVAL_PERIOD = "arrival_period"
# Length of the arrival periods silver tables are stored by ("year", "quarter",
# "month" or "week"): choose it so one period of one table is a few hundred
# MB or more.  Shorter periods make the anti-join of a daily run read less.
DEFAULT_ARRIVAL_GRAIN = "year"


def storage_partitions(name: str) -> tuple[str, ...]:
    """Folders a silver table is stored in: map (where it has one), then arrival period."""
    return ("map_name", ARRIVAL_PERIOD) if name in flatten.MAP_PARTITIONED else (ARRIVAL_PERIOD,)


def publish_table(lake: Lakehouse, docs: DataFrame, name: str, flatten_fn: Callable[..., DataFrame], periods: list[dt.date]) -> None:
    """Add the rows of matches the silver table does not hold yet.

    Documents are anti-joined on id against the table *before* they are
    flattened, so a run only unnests new matches rather than all history.
    Rows are stored by the arrival period of their document.
    Bronze holds an id only from its first arrival day, so earlier rows of a
    batch's ids can only sit in partitions of the batch's own ``periods``: the
    anti-join reads just those partitions, never the whole table's ids.
    """
    carry = (ARRIVAL_PERIOD,)
    if not lake.exists(SILVER, name):
        lake.create(flatten_fn(docs, carry=carry), SILVER, name, storage_partitions(name))
        return
    held = lake.read(SILVER, name).where(F.col(ARRIVAL_PERIOD).isin(periods)).select("id")
    lake.append(flatten_fn(rows_with_new_keys(docs, held, "id"), carry=carry), SILVER, name)


def publish_silver(lake: Lakehouse, bronze: DataFrame, tables: tuple[str, ...] | None = None,
                   grain: str = DEFAULT_ARRIVAL_GRAIN) -> None:
    """Create the silver database if absent and publish each silver table.

    Rows are stored by arrival periods of length ``grain``; keep it fixed for a table's lifetime.  The periods of
    ``bronze`` are read once for all tables.
    """
    lake.ensure_database(SILVER)
    names = tables or tuple(flatten.SILVER_TABLES)
    docs = bronze.where(F.col("id").isNotNull()).withColumn(ARRIVAL_PERIOD, F.trunc(utc_date("received_at"), grain))
    periods = []
    if any(lake.exists(SILVER, name) for name in names):
        periods = [row[0] for row in docs.select(ARRIVAL_PERIOD).where(F.col(ARRIVAL_PERIOD).isNotNull()).distinct().collect()]
    for name in names:
        publish_table(lake, docs, name, flatten.SILVER_TABLES[name], periods)


def read_silver(lake: Lakehouse, name: str) -> DataFrame:
    """A silver table with its columns in table order."""
    return lake.read(SILVER, name).select(*flatten.TABLE_COLUMNS[name])


def silver_counts(lake: Lakehouse, tables: tuple[str, ...] | None = None) -> DataFrame:
    """One row per silver table: its name and row count."""
    parts = [
        lake.read(SILVER, name).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        for name in tables or tuple(flatten.SILVER_TABLES)
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def silver_publish(spark: SparkSession, data_dir: str, lake: Lakehouse | None = None) -> DataFrame:
    """Ingest deliveries to bronze, publish all ten silver tables and count their rows."""
    lake = run_lakehouse(spark, lake)
    publish_silver(lake, bronze_documents(spark, data_dir, lake))
    return silver_counts(lake)


def _published(name: str):
    def job(spark: SparkSession, data_dir: str, lake: Lakehouse | None = None) -> DataFrame:
        lake = run_lakehouse(spark, lake)
        publish_silver(lake, bronze_documents(spark, data_dir, lake), (name,))
        return read_silver(lake, name)

    job.__name__ = f"silver_{name}"
    job.__doc__ = f"Ingest deliveries to bronze, publish the silver ``{name}`` table and return it."
    return job


kill_events = _published("kills")
round_results = _published("rounds")
incendiary_throws = _published("incendiaries")
molotov_throws = _published("molotovs")
flame_throws = _published("flames")
smoke_throws = _published("smokes")
player_match_stats = _published("players")
bomb_plants = _published("bomb_planted")
bomb_defusals = _published("bomb_defused")
bomb_explosions = _published("bomb_exploded")
