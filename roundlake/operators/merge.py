"""Insert-only merge: add source rows whose key the target does not hold yet."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roundlake.sources.lakehouse import Lakehouse


def rows_with_new_keys(source: DataFrame, target_keys: DataFrame, key: str = "id") -> DataFrame:
    """Source rows whose key is not NULL and absent from ``target_keys``.

    All such rows are kept, copies included: the merge never deduplicates
    within a key.  The target side is reduced to its distinct keys first, so
    the anti-join shuffles one small row per key rather than whole rows.
    """
    known = target_keys.select(key).where(F.col(key).isNotNull()).distinct()
    return source.where(F.col(key).isNotNull()).join(known, on=key, how="left_anti")


def insert_only_merge(
    lake: Lakehouse,
    source: DataFrame,
    layer: str,
    name: str,
    key: str = "id",
    partition_by: tuple[str, ...] = (),
) -> None:
    """Create the table from ``source`` on first load, else append rows of new keys.

    Rows already present are never updated or deleted; running the merge twice
    with the same source adds nothing the second time.
    """
    if not lake.exists(layer, name):
        lake.create(source.where(F.col(key).isNotNull()), layer, name, partition_by)
        return
    target = lake.read(layer, name)
    lake.append(rows_with_new_keys(source, target, key).select(*target.columns), layer, name)
