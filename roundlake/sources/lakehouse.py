"""Bronze and silver tables kept as Parquet folders and catalog entries.

A ``Lakehouse`` is rooted at a shared folder.  Each layer (``bronze``,
``silver``, ...) is a catalog database whose tables are external Parquet
tables stored under ``<root>/<layer>/<table>``.  Writes go through the catalog
(``saveAsTable``), so a table exists exactly when its first load committed.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


class Lakehouse:
    def __init__(self, spark: SparkSession, root: str, database_prefix: str = "", fmt: str = "parquet"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.prefix = database_prefix
        self.fmt = fmt

    def database(self, layer: str) -> str:
        return f"{self.prefix}{layer}"

    def qualified(self, layer: str, name: str) -> str:
        return f"`{self.database(layer)}`.`{name}`"

    def path(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}"

    def ensure_database(self, layer: str) -> None:
        """Create the layer's database if absent."""
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{self.database(layer)}` LOCATION '{self.root}/{layer}'"
        )

    def exists(self, layer: str, name: str) -> bool:
        """True when the table is in the catalog, or its folder holds readable files.

        A folder written by an earlier session is registered again with all its
        partitions, so a restarted job sees the rows it already wrote.
        """
        if self.spark.catalog.tableExists(f"{self.database(layer)}.{name}"):
            return True
        try:
            self.spark.read.format(self.fmt).load(self.path(layer, name)).schema
        except AnalysisException:
            return False
        self.ensure_database(layer)
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.qualified(layer, name)} USING {self.fmt} "
            f"LOCATION '{self.path(layer, name)}'"
        )
        if self.partition_columns(layer, name):
            self.spark.sql(f"ALTER TABLE {self.qualified(layer, name)} RECOVER PARTITIONS")
        return True

    def read(self, layer: str, name: str) -> DataFrame:
        self.spark.catalog.refreshTable(f"{self.database(layer)}.{name}")
        return self.spark.table(self.qualified(layer, name))

    def create(self, df: DataFrame, layer: str, name: str, partition_by: tuple[str, ...] = ()) -> None:
        """First load: write ``df`` as a new external table.

        Partitioned writes are rebalanced on the partition columns first, so
        each folder gets a few well-sized files (adaptive execution splits
        skewed folders and merges small ones) instead of one file per task.
        """
        self.ensure_database(layer)
        if partition_by:
            df = df.hint("rebalance", *partition_by)
        writer = df.write.format(self.fmt).option("path", self.path(layer, name))
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.saveAsTable(self.qualified(layer, name))

    def partition_columns(self, layer: str, name: str) -> list[str]:
        return [
            c.name
            for c in self.spark.catalog.listColumns(f"{self.database(layer)}.{name}")
            if c.isPartition
        ]

    def append(self, df: DataFrame, layer: str, name: str) -> None:
        """Add rows to an existing table; columns are matched by name."""
        partitions = self.partition_columns(layer, name)
        if partitions:
            df = df.hint("rebalance", *partitions)
        writer = df.write.format(self.fmt).mode("append").option("path", self.path(layer, name))
        if partitions:
            writer = writer.partitionBy(*partitions)
        writer.saveAsTable(self.qualified(layer, name))

    def overwrite(self, df: DataFrame, layer: str, name: str) -> None:
        """Replace a table's content (used for per-run reports such as scored matches)."""
        self.ensure_database(layer)
        df.write.format(self.fmt).mode("overwrite").option("path", self.path(layer, name)).saveAsTable(
            self.qualified(layer, name)
        )

    def replace_partitions(self, df: DataFrame, layer: str, name: str, partition_by: tuple[str, ...], rebalance: bool = True) -> None:
        """Write ``df`` in place of the partitions it has rows for, creating the table if absent.

        Repeating the call gives the same table, so a load that was cut short can be run again.
        ``df`` must not read files that are replaced.  Without ``rebalance`` rows are written by the tasks that
        read them, which suits rows that lie together by partition already.
        """
        if not self.exists(layer, name):
            self.create(df.limit(0), layer, name, partition_by)
        df = df.hint("rebalance", *partition_by) if rebalance else df
        writer = df.write.format(self.fmt).mode("overwrite").partitionBy(*partition_by)
        writer.option("partitionOverwriteMode", "dynamic").save(self.path(layer, name))
        self.spark.sql(f"ALTER TABLE {self.qualified(layer, name)} RECOVER PARTITIONS")

    def empty_partition(self, layer: str, name: str, values: dict[str, object]) -> None:
        """Leave one partition without rows."""
        quoted = {column: str(value).replace("\\", "\\\\").replace("'", "\\'") for column, value in values.items()}
        spec = ", ".join(f"`{column}` = '{value}'" for column, value in quoted.items())
        table = self.qualified(layer, name)
        facts = self.spark.sql(f"DESCRIBE EXTENDED {table} PARTITION ({spec})").where("col_name = 'Location'").first()
        self.read(layer, name).drop(*values).limit(0).write.format(self.fmt).mode("overwrite").save(facts["data_type"])
