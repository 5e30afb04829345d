"""Shared fixtures: a local Spark session and the test-data folders."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import SparkSession

from roundlake.session import build_session

TABLES = ("match_documents", "site_pages", "catalog_snapshot", "lake_objects", "map_calibration", "map_landmarks")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = build_session(
        "local[4]",
        app_name="roundlake-tests",
        **{"spark.sql.shuffle.partitions": "4", "spark.ui.enabled": "false", "spark.driver.memory": "4g"},
    )
    session.sparkContext.setLogLevel("ERROR")
    if not (session.conf.get("spark.checkpoint.dir", None) or session.sparkContext.getCheckpointDir()):
        folder = tempfile.mkdtemp(prefix="roundlake-tests-")
        session.conf.set("spark.checkpoint.dir", folder)
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(session.conf.get("spark.checkpoint.dir"))
    return session


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return os.path.join(data_root(), "odd")


def normalise(value):
    """Comparable form of a cell: floats rounded, NaN and decimals made uniform."""
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return round(value, 9)
    if isinstance(value, Decimal):
        return round(float(value), 9)
    if hasattr(value, "tzinfo") and getattr(value, "tzinfo", None) is not None:
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return value


def rows_multiset(rows) -> list[tuple]:
    out = [tuple(normalise(v) for v in row) for row in rows]
    return sorted(out, key=lambda r: tuple((v is None, str(type(v)), str(v)) for v in r))
