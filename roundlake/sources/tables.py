"""Reading the input tables of a data folder.

A data folder holds one Parquet dataset per table, named ``<table>.parquet``
(a file or a folder of part files).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

MATCH_DOCUMENTS = "match_documents"
SITE_PAGES = "site_pages"
CATALOG_SNAPSHOT = "catalog_snapshot"
LAKE_OBJECTS = "lake_objects"
MAP_CALIBRATION = "map_calibration"
MAP_LANDMARKS = "map_landmarks"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one table; Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(data_dir, name))


def parquet_dataset(spark: SparkSession, path: str) -> DataFrame:
    """Read every part file below ``path`` as one table."""
    return spark.read.parquet(path)


def table_scan(spark: SparkSession, name: str) -> DataFrame:
    """Read a catalog table by name (``database.table``)."""
    return spark.table(name)


def csv_scan(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """Read a CSV folder or file with a header; types from ``schema`` or inferred."""
    reader = spark.read.option("header", True).option("escape", '"')
    reader = reader.schema(schema) if schema else reader.option("inferSchema", True)
    return reader.csv(path)


# Calibration CSV columns, in file order after the unnamed map column.
CALIBRATION_CSV_COLUMNS = {"EndX": "end_x", "EndY": "end_y", "ResX": "res_x", "ResY": "res_y", "StartX": "start_x", "StartY": "start_y"}


def calibration_csv(spark: SparkSession, path: str) -> DataFrame:
    """Map calibration from its CSV form: an unnamed map column, then bounds and image size.

    Returns the table form used by the jobs: ``map_name`` and the six
    integer parameters.
    """
    raw = spark.read.option("header", True).csv(path)
    first = raw.columns[0]
    return raw.select(
        raw[first].alias("map_name"),
        *[raw[src].cast("int").alias(dst) for src, dst in CALIBRATION_CSV_COLUMNS.items()],
    )
