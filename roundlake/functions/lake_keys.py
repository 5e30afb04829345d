"""Routing object keys of a lake: layer, table folder and file name."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

REPLICATED_LAYERS = ("bronze", "silver")


def key_parts(key: Column) -> Column:
    return F.split(key, "/")


def key_layer(key: Column) -> Column:
    """Second ``/``-segment of the key (the first is the store's root folder)."""
    return F.get(key_parts(key), 1)


def key_file_name(key: Column) -> Column:
    """Text after the last ``/``."""
    return F.substring_index(key, "/", -1)


def _table_folders(key: Column) -> Column:
    parts = key_parts(key)
    return F.slice(parts, 3, F.greatest(F.size(parts) - 3, F.lit(0)))


def key_table_dir(key: Column) -> Column:
    """Folders between the layer and the file name, each followed by ``/``; ``''`` when none."""
    folders = _table_folders(key)
    return F.when(F.size(folders) > 0, F.concat(F.array_join(folders, "/"), F.lit("/"))).otherwise(F.lit(""))


def is_replicated(key: Column, layers: tuple[str, ...] = REPLICATED_LAYERS) -> Column:
    """True for keys in a replicated layer with no ``_``-prefixed folder (such as ``_delta_log``)."""
    parts = key_parts(key)
    return (
        (F.size(parts) >= 3)
        & key_layer(key).isin(*layers)
        & F.forall(_table_folders(key), lambda s: ~s.startswith("_"))
    )
