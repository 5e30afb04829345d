"""Connected components of a graph given as links, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roundlake.llm.storage import stored


def _attach_to_smallest(links: DataFrame, larger_only: bool) -> DataFrame:
    """Replace each link (u, v) by one from v to the smallest node known to u."""
    smallest = links.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("u", "m"))
    moved = links.join(smallest, "u")
    if larger_only:
        moved = moved.where("v > u")
        return moved.select(F.col("v").alias("u"), F.col("m").alias("v")).where("u != v").distinct()
    attached = moved.select(F.col("v").alias("u"), F.col("m").alias("v")).where("u != v")
    return attached.union(smallest.select("u", F.col("m").alias("v"))).where("u != v").distinct()


def component_ids(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node it can reach) for every node in ``links``.

    ``links`` has the columns ``a`` and ``b``.  Each round first ties larger neighbours, then smaller
    ones, to a node's smallest neighbour, until all components are stars.  Nothing is collected: a
    round only moves links, and one node's links are never gathered in one task.
    """
    edges = stored(
        links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u != v").distinct(), "links"
    )
    before = None
    while True:
        both = edges.union(edges.select("v", "u"))
        large = _attach_to_smallest(both, larger_only=True)
        edges = stored(_attach_to_smallest(large, larger_only=False), "links")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    roots = edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(roots)


def tree_roots(parents: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the root) for nodes that each have one ``parent`` smaller than themselves.

    Every round doubles the distance that each node looks ahead.
    """
    known = stored(parents.select("node", F.col("parent").alias("component")), "trees")
    while True:
        ahead = known.select(F.col("node").alias("component"), F.col("component").alias("next"))
        moved = stored(known.join(ahead, "component", "left"), "trees")
        known = moved.select("node", F.coalesce("next", "component").alias("component"))
        if moved.where("next IS NOT NULL").isEmpty():
            return known


def component_of(rows: DataFrame, node: str, groups: DataFrame, name: str) -> DataFrame:
    """Add the component of the column ``node`` as ``name``; a node that ``groups`` lacks is its own."""
    found = groups.select(F.col("node").alias(node), F.col("component").alias("found_component"))
    return rows.join(found, node, "left").withColumn(name, F.coalesce("found_component", node)).drop("found_component")


def merged_groups(groups: DataFrame, links: DataFrame) -> DataFrame:
    """``groups`` (node, component) after joining those that ``links`` (a, b) connect.

    Only the links between groups are searched for components, and they are few.
    """
    between = component_of(component_of(links, "a", groups, "u"), "b", groups, "v").where("u != v")
    between = stored(between.select(F.col("u").alias("a"), F.col("v").alias("b")).distinct(), "group-links")
    if between.isEmpty():
        return groups
    merged = component_ids(between)
    moved = component_of(groups, "component", merged, "to")
    alone = merged.join(groups, "node", "left_anti")
    return stored(moved.select("node", F.col("to").alias("component")).union(alone.select("node", "component")), "groups")
