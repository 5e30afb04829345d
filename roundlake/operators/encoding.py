"""Label dictionaries: code string values 0..n-1 in order of first appearance.

The dictionary is fitted per column on training rows ordered by a row key
(``(id, kill_index)``).  Fitting never gathers rows of a column in one task:
first appearances come from a partial aggregation per (column, value), and
codes come from a range-partitioned sort of those distinct values whose
per-partition counts are turned into offsets on a table of one row per
(column, partition).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def first_appearances(df: DataFrame, columns: tuple[str, ...], order_by: tuple[str, ...]) -> DataFrame:
    """One row per (column, value), NULL included, with the smallest row key holding it."""
    key = F.struct(*order_by)
    long = df.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"), key.alias("first")) for c in columns])
        ).alias("e")
    ).select("e.*")
    firsts = long.groupBy("column_name", "value").agg(F.min("first").alias("first"))
    # Copies of a row can hold different values; the value itself settles which comes first.
    return firsts.withColumn("first", F.struct("first", "value"))


def ordered_codes(distinct_values: DataFrame, group: str, order: str, partitions: int | None = None) -> DataFrame:
    """Add ``code``: 0-based rank of ``order`` within ``group``, computed without a per-group task.

    Rows are range-partitioned and sorted by ``(group, order)``; each row's
    position inside its partition plus the number of earlier rows of its group
    in earlier partitions gives its rank.  The sorted rows are checkpointed so
    positions stay fixed if a stage is recomputed.
    """
    spread = distinct_values.repartitionByRange(partitions, group, order) if partitions else distinct_values.repartitionByRange(group, order)
    ranked = (
        spread.sortWithinPartitions(group, order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("long"), 33))
        .checkpoint(eager=True)
    )
    pieces = ranked.groupBy(group, "_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_start"))
    before = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = pieces.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    # Sorted ranges share at most one group with the next, so offsets has no more rows than partitions and groups.
    joined = ranked.join(F.broadcast(offsets.select(group, "_part", "_offset", "_start")), on=[group, "_part"])
    return joined.withColumn("code", (F.col("_offset") + F.col("_pos") - F.col("_start")).cast("int")).drop(
        "_part", "_pos", "_offset", "_start"
    )


def label_dictionary(df: DataFrame, columns: tuple[str, ...], order_by: tuple[str, ...] = ("id", "kill_index")) -> DataFrame:
    """``(column_name, value, code)`` for every value of each column, NULL included."""
    firsts = first_appearances(df, columns, order_by)
    return ordered_codes(firsts, "column_name", "first").select("column_name", "value", "code")


def dictionary_sizes(dictionary: DataFrame) -> dict[str, int]:
    """Number of entries per column (one small row per column reaches the driver)."""
    return {r["column_name"]: r["n"] for r in dictionary.groupBy("column_name").agg(F.count(F.lit(1)).alias("n")).collect()}


def _entries(dictionary: DataFrame, column: str) -> DataFrame:
    """One column's entries; Spark broadcasts those of a stored dictionary while its files are small."""
    return dictionary.where(F.col("column_name") == F.lit(column)).select(
        F.col("value").alias("_value"), F.col("code").alias("_code")
    )


def label_encode(df: DataFrame, dictionary: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """Replace each column's strings by codes; unseen values (and an unseen NULL) get code n."""
    sizes = dictionary_sizes(dictionary)
    out = df
    for c in columns:
        entries = _entries(dictionary, c)
        out = (
            out.join(entries, F.col(c).eqNullSafe(F.col("_value")), "left")
            .withColumn(c, F.coalesce(F.col("_code"), F.lit(sizes.get(c, 0))).cast("int"))
            .drop("_value", "_code")
        )
    return out.select(*df.columns)


def label_decode(df: DataFrame, dictionary: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """Turn codes back into values; a code without an entry (unseen) becomes NULL."""
    out = df
    for c in columns:
        entries = _entries(dictionary, c)
        out = (
            out.join(entries, F.col(c) == F.col("_code"), "left")
            .withColumn(c, F.col("_value"))
            .drop("_value", "_code")
        )
    return out.select(*df.columns)


def new_entries(rows: DataFrame, known: DataFrame | None, columns: tuple[str, ...], order_by: tuple[str, ...]) -> DataFrame:
    """Codes for the values of ``rows`` that ``known`` lacks, following each column's highest code.

    Returns ``column_name``, ``value``, ``code`` and the fields of ``order_by`` where the value appears first.
    """
    firsts = first_appearances(rows, columns, order_by)
    if known is not None:
        held = known.select(F.col("column_name").alias("_column"), F.col("value").alias("_value"))
        firsts = firsts.join(held, (F.col("column_name") == F.col("_column")) & F.col("value").eqNullSafe(F.col("_value")), "left_anti")
    found = ordered_codes(firsts, "column_name", "first")
    if known is not None:
        taken = known.groupBy("column_name").agg((F.max("code") + 1).alias("_taken"))
        found = found.join(taken, "column_name", "left").withColumn("code", F.col("code") + F.coalesce("_taken", F.lit(0)))
    return found.select("column_name", "value", F.col("code").cast("int").alias("code"), "first.first.*")
