"""A label dictionary that grows with the loads, so models saved earlier stay usable.

Known values keep their codes for good; each load gives its new values the next free ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roundlake.config import AnalysisSettings, DEFAULT_SETTINGS
from roundlake.operators.encoding import new_entries
from roundlake.operators.ingest import first_arrivals
from roundlake.plans.common import delivered_documents, run_lakehouse
from roundlake.plans.gold import GOLD
from roundlake.plans.modeling import ROW_KEY, STRING_FEATURES, feature_target
from roundlake.sources.lakehouse import Lakehouse
from roundlake.sources.run_log import finished_rows, write_run

CODES = "feature_codes"


def extend_dictionary(lake: Lakehouse, rows: DataFrame) -> None:
    """Add the values of ``rows`` that the saved dictionary lacks.

    ``rows`` holds the string features, ``id``, ``kill_index`` and ``first_day``, the day the match was loaded.
    Loads must come in the order of their days; how many days one load covers doesn't matter.  A load without
    new values changes nothing, and one that stops before it is finished can be run again.
    """
    known = finished_rows(lake, GOLD, CODES) if lake.exists(GOLD, CODES) else None
    entries = new_entries(rows, known, STRING_FEATURES, ("first_day", *ROW_KEY)).drop(*ROW_KEY).checkpoint()
    if known is None or not entries.isEmpty():
        write_run(lake, entries, GOLD, CODES)


def growing_label_dictionary(
    spark: SparkSession, data_dir: str, settings: AnalysisSettings = DEFAULT_SETTINGS, lake: Lakehouse | None = None, period: str = "year"
) -> DataFrame:
    """Extend the dictionary by the focus map's kills, one ``period`` of arrivals after the other, and return it."""
    lake = run_lakehouse(spark, lake)
    days = first_arrivals(delivered_documents(spark, data_dir))
    rows = feature_target(spark, data_dir, settings).join(days, "id").select(*ROW_KEY, "first_day", *STRING_FEATURES)
    rows = rows.withColumn("period", F.trunc("first_day", period)).checkpoint()
    for load in rows.select("period").distinct().orderBy("period").collect():
        extend_dictionary(lake, rows.where(F.col("period") == load["period"]))
    if not lake.exists(GOLD, CODES):
        extend_dictionary(lake, rows)
    return finished_rows(lake, GOLD, CODES).select("column_name", "value", "code", "first_day")
