"""Small dimension tables joined to fact rows: map calibration and landmarks.

Spark broadcasts them by their size in bytes (``spark.sql.autoBroadcastJoinThreshold``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CALIBRATION_COLUMNS = ("start_x", "start_y", "end_x", "end_y", "res_x", "res_y")


def with_calibration(df: DataFrame, calibration: DataFrame) -> DataFrame:
    """Left-join each row's own map calibration; unknown or NULL maps give NULLs."""
    cal = calibration.select("map_name", *CALIBRATION_COLUMNS)
    return df.join(cal, on="map_name", how="left")


def landmark_arrays(landmarks: DataFrame) -> DataFrame:
    """One row per map with its landmarks as an array of ``(ordinal, landmark, px, py)``."""
    return landmarks.groupBy("map_name").agg(
        F.collect_list(F.struct("ordinal", "landmark", "px", "py")).alias("_landmarks")
    )


def nearest_landmark_columns(df: DataFrame, landmarks: DataFrame, x: str, y: str) -> DataFrame:
    """Add ``landmark`` and ``distance``: the map landmark closest to ``(x, y)``.

    Each row is matched against its map's landmark list, which Spark broadcasts
    while it is small, so the fact rows stay in place.  Distances are Euclidean with no
    limit; equal distances go to the lowest ordinal.  Both columns are NULL when
    a coordinate is NULL or the map has no landmarks.
    """
    px, py = F.col(x), F.col(y)
    best = F.array_min(
        F.transform(
            "_landmarks",
            lambda lm: F.struct(
                F.sqrt((px - lm["px"]) * (px - lm["px"]) + (py - lm["py"]) * (py - lm["py"])).alias("distance"),
                lm["ordinal"].alias("ordinal"),
                lm["landmark"].alias("landmark"),
            ),
        )
    )
    best = F.when(px.isNotNull() & py.isNotNull(), best)
    joined = df.join(landmark_arrays(landmarks), on="map_name", how="left")
    labelled = joined.select(*[F.col(c) for c in df.columns], best.alias("_best"))
    return labelled.select(
        *[F.col(c) for c in df.columns],
        F.col("_best.landmark").alias("landmark"),
        F.col("_best.distance").alias("distance"),
    )
