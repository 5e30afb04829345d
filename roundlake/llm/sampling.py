"""Bounded samples of labelled rows, for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(id_column: Column, folds: int) -> Column:
    """A row's fold, 0 up to ``folds - 1``, from the CRC-32 of its id as text."""
    return F.crc32(id_column.cast("string").cast("binary")) % folds


def bounded_sample(rows: DataFrame, key: str, most_rows: int, seed: int = 5) -> DataFrame:
    """About ``most_rows`` rows at most, chosen by a seeded hash of ``key``; all rows if there are fewer."""
    total = rows.count()
    if total <= most_rows:
        return rows
    steps = 1 << 30
    return rows.where(F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(steps)) < int(steps * most_rows / total))
