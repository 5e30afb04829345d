"""How the fields and types of delivered JSON documents change from day to day.

Loading reads later documents under the schema of the first ones, which drops renamed fields and empties those
whose type changed.  This report shows such changes before they are lost.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

JSON_TYPES = {dict: "object", list: "array", str: "string", bool: "boolean", int: "number", float: "number"}


def field_types(value: object, path: str = "") -> set[tuple[str, str]]:
    """Paths and types of everything inside a parsed JSON value; ``[]`` stands for the items of a list.

    Items of a list mostly have the same names and types, so these are looked at once for each such shape.
    """
    found: set[tuple[str, str]] = set()
    shapes: dict[tuple, list[tuple[str, str]]] = {}  # names and paths of objects and lists inside, by path, names and types

    def visit(value: dict | list, path: str) -> None:
        if isinstance(value, list):
            inner = f"{path}[]"
            found.update((inner, JSON_TYPES[kind]) for kind in set(map(type, value)) if kind in JSON_TYPES)
            for item in value:
                if isinstance(item, (dict, list)):
                    visit(item, inner)
            return
        shape = (path, *value, *map(type, value.values()))
        nested = shapes.get(shape)
        if nested is None:
            places = [(name, f"{path}.{name}" if path else name, type(item)) for name, item in value.items() if item is not None]
            found.update((place, JSON_TYPES[kind]) for _, place, kind in places)
            nested = shapes[shape] = [(name, place) for name, place, kind in places if kind in (dict, list)]
        for name, place in nested:
            visit(value[name], place)

    if isinstance(value, (dict, list)):
        visit(value, path)
    return found


def count_field_types(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        counts: Counter = Counter()
        for day, document in zip(batch["received_on"], batch["document"]):
            counts.update((day, *found) for found in field_types(json.loads(document)))
        rows = [(*key, count) for key, count in counts.items()]
        yield pd.DataFrame(rows, columns=["received_on", "field", "type", "documents"])


def schema_drift(deliveries: DataFrame) -> DataFrame:
    """Documents of each day that hold a field with a type, their share, and whether the first day had both.

    ``deliveries`` has a date ``received_on`` and the JSON text ``document``.  A field with several types in one
    day has one row for each.  JSON nulls have no type and aren't listed.  Only counts are shuffled.
    """
    schema = "received_on date, field string, type string, documents long"
    texts = deliveries.select("received_on", "document").where("document IS NOT NULL")
    found = texts.mapInPandas(count_field_types, schema).groupBy("received_on", "field", "type").agg(F.sum("documents").alias("documents"))
    days = deliveries.groupBy("received_on").agg(F.count("*").alias("delivered"))
    first_day = deliveries.agg(F.min("received_on")).first()[0]
    first = found.groupBy("field", "type").agg(F.min("received_on").alias("first_seen"))
    return found.join(days, "received_on").join(first, ["field", "type"]).select(
        "received_on", "field", "type", "documents", (F.col("documents") / F.col("delivered")).alias("share"),
        (F.col("first_seen") == F.lit(first_day)).alias("known"),
    )
