"""Reading delivered match documents from a JSON inbox.

The first load infers the nested schema from the documents; later loads read
under the schema of the stored bronze table, so fields that appear later are
dropped and fields that go missing read as NULL.  Pass ``multi_line=True``
for one pretty-printed document per file (such files cannot be split, so
parallelism comes from the number of files); JSON lines split freely.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, DataType, StructType

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX"


def json_scan_inferred(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """Read every JSON document below ``path`` and infer their common nested schema."""
    return (
        spark.read.option("multiLine", multi_line)
        .option("recursiveFileLookup", True)
        .option("inferTimestamp", True)
        .option("timestampFormat", TIMESTAMP_FORMAT)
        .json(path)
    )


def json_scan_pinned(spark: SparkSession, path: str, schema: StructType, multi_line: bool = False) -> DataFrame:
    """Read JSON documents under a fixed schema: extra fields dropped, missing ones NULL."""
    return (
        spark.read.schema(schema)
        .option("multiLine", multi_line)
        .option("recursiveFileLookup", True)
        .option("timestampFormat", TIMESTAMP_FORMAT)
        .json(path)
    )


def schema_rows(schema: StructType) -> list[tuple[str, str, bool]]:
    """Flatten a nested schema to ``(field path, type, nullable)``; array items are ``path[]``."""
    rows: list[tuple[str, str, bool]] = []

    def walk(prefix: str, dtype: DataType, nullable: bool) -> None:
        if isinstance(dtype, StructType):
            if prefix:
                rows.append((prefix, "struct", nullable))
            for f in dtype.fields:
                walk(f"{prefix}.{f.name}" if prefix else f.name, f.dataType, f.nullable)
        elif isinstance(dtype, ArrayType):
            rows.append((prefix, "array", nullable))
            walk(f"{prefix}[]", dtype.elementType, dtype.containsNull)
        else:
            rows.append((prefix, dtype.simpleString(), nullable))

    walk("", schema, True)
    return rows


def document_schema(spark: SparkSession, inbox_path: str, multi_line: bool = False) -> DataFrame:
    """The inferred nested schema of an inbox, one row per field path."""
    schema = json_scan_inferred(spark, inbox_path, multi_line).schema
    return spark.createDataFrame(schema_rows(schema), "field string, type string, nullable boolean")
