"""Deterministic train/test splits from a hash of the seed and row keys.

The assignment of a row depends only on the seed and its keys, so it does
not change with partitioning, ordering or reruns, and copies of a row land
on the same side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_BUCKETS = 1_000_000


def hash_fraction(seed: int, *keys: str) -> Column:
    """A value in [0, 1) that is a fixed function of ``seed`` and the key columns."""
    return F.pmod(F.xxhash64(F.lit(seed), *[F.col(k) for k in keys]), F.lit(_BUCKETS)) / F.lit(float(_BUCKETS))


# Multiples of this, modulo 1, spread evenly over the unit interval however many there are.
GOLDEN_RATIO = 0.6180339887498949


def spread_split(df: DataFrame, group: str, index: str, test_share: float = 0.25, seed: int = 0) -> DataFrame:
    """Like ``hash_split`` for single rows, but with close to ``test_share`` of every group's rows in test.

    A group's rows start at a random point and step through the unit interval by their ``index``, so even
    small tables get the wanted share.
    """
    place = (hash_fraction(seed, group) + F.col(index) * F.lit(GOLDEN_RATIO)) % 1
    return df.withColumn("split", F.when(place < F.lit(test_share), F.lit("test")).otherwise(F.lit("train")))


def hash_split(df: DataFrame, keys: tuple[str, ...], test_share: float = 0.25, seed: int = 0) -> DataFrame:
    """Add ``split``: ``'test'`` for about ``test_share`` of the key values, else ``'train'``."""
    side = F.when(hash_fraction(seed, *keys) < F.lit(test_share), F.lit("test")).otherwise(F.lit("train"))
    return df.withColumn("split", side)
