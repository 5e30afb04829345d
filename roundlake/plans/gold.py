"""The gold table of cleaned kills, kept up from the stored silver tables.

Analysis and model jobs read it when their ``AnalysisSettings`` name its lakehouse, so cleaning and the
join of kills to rounds are done once for each match.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roundlake.config import AnalysisSettings, DEFAULT_SETTINGS
from roundlake.operators import cleaning
from roundlake.operators.merge import rows_with_new_keys
from roundlake.plans.bronze import BRONZE, MATCHES, bronze_ingest
from roundlake.plans.common import delivered_documents, run_lakehouse
from roundlake.plans.silver import publish_silver, read_silver
from roundlake.sources.lakehouse import Lakehouse
from roundlake.sources.tables import MAP_CALIBRATION, read_table

GOLD = "gold"
CLEAN_KILLS = "clean_kills"
# Folder column with the map's name as delivered: a filter on it is exact and skips the other maps.
PLAYED_MAP = "played_map"


def publish_clean_kills(lake: Lakehouse, calibration: DataFrame, settings: AnalysisSettings = DEFAULT_SETTINGS) -> None:
    """Add the cleaned kills of matches that the gold table lacks, for every map.

    New matches are found from the id columns of both tables.  Only their kills and rounds are joined; rows
    already stored stay as they are.  The new ids are cached first, so Spark knows how few they are and doesn't
    shuffle the kills of all history to look them up.
    """
    kills, rounds = read_silver(lake, "kills"), read_silver(lake, "rounds")
    stored = lake.exists(GOLD, CLEAN_KILLS)
    if stored:
        held = lake.read(GOLD, CLEAN_KILLS)
        new = rows_with_new_keys(rounds.select("id").distinct(), held).persist()  # kills without a round aren't kept
        new.count()
        kills, rounds = kills.join(new, "id", "left_semi"), rounds.join(new, "id", "left_semi")
    frame = cleaning.analysis_columns(cleaning.kills_with_rounds(kills, rounds)).withColumn(PLAYED_MAP, F.col("map_name"))
    rows = cleaning.cleaned(frame, calibration, settings, carry=(PLAYED_MAP,))
    if stored:
        lake.append(rows, GOLD, CLEAN_KILLS)
        new.unpersist()
    else:
        lake.create(rows, GOLD, CLEAN_KILLS, (PLAYED_MAP,))


def read_clean_kills(lake: Lakehouse, map_name: str | None = None) -> DataFrame:
    """The stored cleaned kills of one map, or of all."""
    rows = lake.read(GOLD, CLEAN_KILLS)
    return (rows if map_name is None else rows.where(F.col(PLAYED_MAP) == map_name)).drop(PLAYED_MAP)


def load_and_publish(lake: Lakehouse, docs: DataFrame, calibration: DataFrame, settings: AnalysisSettings = DEFAULT_SETTINGS) -> None:
    """Take one delivery through bronze and the silver kills and rounds into the gold table."""
    bronze_ingest(lake, docs)
    publish_silver(lake, lake.read(BRONZE, MATCHES), ("kills", "rounds"))
    publish_clean_kills(lake, calibration, settings)


def deliveries_around(docs: DataFrame, moment: dt.datetime) -> tuple[DataFrame, DataFrame]:
    """Documents received before ``moment``, and the others."""
    before = F.col("received_at") < F.lit(moment).cast("timestamp")
    return docs.where(before), docs.where(~before)


def gold_kills_publish(
    spark: SparkSession,
    data_dir: str,
    lake: Lakehouse | None = None,
    second_load_from: dt.datetime = dt.datetime(2021, 1, 1, tzinfo=dt.timezone.utc),
    settings: AnalysisSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Publish the cleaned kills in two loads and summarize the table by map.

    Per map: ``matches``, ``kills``, ``focus_wins`` (kills in rounds that the focus team won) and
    ``placed`` (kills whose victim has a position on the map image).
    """
    lake = run_lakehouse(spark, lake)
    calibration = read_table(spark, data_dir, MAP_CALIBRATION)
    for delivery in deliveries_around(delivered_documents(spark, data_dir), second_load_from):
        load_and_publish(lake, delivery, calibration, settings)
    return read_clean_kills(lake).groupBy("map_name").agg(
        F.count_distinct("id").alias("matches"),
        F.count("*").alias("kills"),
        F.count_if(F.col("winner") == 1).alias("focus_wins"),
        F.count_if(F.col("victim_x").isNotNull() & F.col("victim_y").isNotNull()).alias("placed"),
    )
