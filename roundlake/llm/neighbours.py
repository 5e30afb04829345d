"""Approximate nearest neighbours with a hierarchical k-means tree.

A query walks the tree best-bin-first: a priority queue holds the branches seen so far and the most
similar one is opened next.  How many leaves to visit is calibrated on a sample, by widening the visits
until enough true neighbours are found.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roundlake.llm.sampling import bounded_sample
from roundlake.llm.storage import stored


@dataclass
class Tree:
    """``centres[n]`` are the unit centres below node ``n``; ``below[n]`` their nodes, or -1 - leaf."""

    centres: list[np.ndarray] = field(default_factory=list)
    below: list[list[int]] = field(default_factory=list)
    leaves: int = 0

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each unit vector, by the nearest centre at every level."""
        found = np.zeros(len(vectors), dtype=np.int64)
        open_nodes = [(0, np.arange(len(vectors)))]
        while open_nodes:
            node, rows = open_nodes.pop()
            nearest = (vectors[rows] @ self.centres[node].T).argmax(axis=1)
            for branch, target in enumerate(self.below[node]):
                inside = rows[nearest == branch]
                if target < 0:
                    found[inside] = -1 - target
                elif len(inside):
                    open_nodes.append((target, inside))
        return found

    def visits(self, query: np.ndarray) -> Iterator[int]:
        """All leaves, the most promising first."""
        queue = [(-1.0, 0)]
        while queue:
            node = heapq.heappop(queue)[1]
            if node < 0:
                yield -1 - node
                continue
            for similarity, target in zip((self.centres[node] @ query).tolist(), self.below[node]):
                heapq.heappush(queue, (-similarity, target))


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def build_tree(vectors: np.ndarray, branches: int, leaf_size: int, rounds: int = 10, seed: int = 3) -> Tree:
    """Split unit vectors by k-means again and again, until a leaf holds ``leaf_size`` of them at most."""
    tree, draw = Tree([np.zeros((0, 0))], [[]]), np.random.default_rng(seed)
    open_nodes = [(0, vectors)]
    while open_nodes:
        node, rows = open_nodes.pop()
        distinct = np.unique(rows, axis=0)
        centres = distinct[draw.choice(len(distinct), min(branches, len(distinct)), replace=False)]
        for _ in range(rounds):
            nearest = (rows @ centres.T).argmax(axis=1)
            sums = np.stack([rows[nearest == i].sum(axis=0) for i in range(len(centres))])
            sizes = np.linalg.norm(sums, axis=1, keepdims=True)
            centres = np.where(sizes > 1e-9, sums / np.maximum(sizes, 1e-9), centres)
        nearest = (rows @ centres.T).argmax(axis=1)
        targets = []
        for branch in range(len(centres)):
            inside = rows[nearest == branch]
            if leaf_size < len(inside) < len(rows):
                tree.centres.append(np.zeros((0, 0)))
                tree.below.append([])
                targets.append(len(tree.below) - 1)
                open_nodes.append((targets[-1], inside))
            else:
                targets.append(-1 - tree.leaves)
                tree.leaves += 1
        tree.centres[node], tree.below[node] = centres, targets
    return tree


def calibrated_visits(tree: Tree, vectors: np.ndarray, neighbours: int, recall: float, queries: int = 400) -> int:
    """The fewest leaves to visit for the wanted share of true neighbours within the sample."""
    leaf = tree.leaves_of(vectors)
    needed = []
    for row in range(0, len(vectors), max(1, len(vectors) // queries)):
        similar = vectors @ vectors[row]
        similar[row] = -2
        nearest = np.argpartition(-similar, min(neighbours, len(vectors) - 1) - 1)[:neighbours]
        order = {found: visit for visit, found in enumerate(tree.visits(vectors[row]), 1)}
        needed += [order[found] for found in leaf[nearest].tolist()]
    return int(np.quantile(needed, recall, method="higher"))


def usable(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``id`` and ``vector`` (double) of rows that have a direction: no NULL or non-finite parts, not all 0."""
    vector = F.col(vector_col).cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), vector.alias("vector")).where(finite & F.exists(vector, lambda x: x != 0))
    usual = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    return rows.where(F.size("vector") == (usual["size"] if usual else 0))


def nearest_neighbours(
    vectors: DataFrame,
    query_every: int = 50,
    neighbours: int = 5,
    recall: float = 0.97,
    most_sampled: int = 20_000,
    branches: int = 8,
    leaf_size: int = 150,
    block_rows: int = 4_000,
    block_queries: int = 4_000,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """The nearest rows by cosine for every row whose id is divisible by ``query_every``.

    Returns ``query_id``, ``rank`` (from 1), the neighbour's id and ``score``, the cosine in double
    precision; ties go to the smaller id.  A row isn't its own neighbour.

    The tree is built from ``most_sampled`` rows at most; every row is indexed.  ``recall`` is the
    share of true neighbours wanted on the sample.  A leaf is searched in blocks of about
    ``block_rows`` rows, each by about ``block_queries`` queries at once, so a very common vector
    doesn't fill one task.

    Vectors that are NULL, all zero, or hold NULL or non-finite parts take no part, nor do those of
    another length than most.  An empty table gives an empty result.
    """
    spark = vectors.sparkSession
    rows = stored(usable(vectors, id_col, vector_col), "vectors")
    result = f"query_id long, rank int, {id_col} long, score double"
    sample = bounded_sample(rows, "id", most_sampled).select("vector").toPandas()["vector"]
    if not len(sample):
        return spark.createDataFrame([], result)
    points = unit(np.stack(sample.to_list()))
    tree = build_tree(points, branches, leaf_size)
    visits = calibrated_visits(tree, points, neighbours, recall)
    shared = spark.sparkContext.broadcast(tree)

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                yield batch.assign(leaf=shared.value.leaves_of(unit(np.stack(batch["vector"].to_list()))))

    placed = stored(rows.mapInPandas(place, "id long, vector array<double>, leaf long"), "leaves")
    filled = {row["leaf"]: row["count"] for row in placed.groupBy("leaf").count().collect()}
    blocks = {leaf: -(-count // block_rows) for leaf, count in filled.items()}

    def walk(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for query in batch["vector"]:
                leaves, reached = [], 0
                for visit, leaf in enumerate(shared.value.visits(query / np.linalg.norm(query)), 1):
                    leaves += [(leaf, block) for block in range(blocks.get(leaf, 0))]
                    reached += filled.get(leaf, 0)
                    if visit >= visits and reached > neighbours:
                        break
                found.append([{"leaf": leaf, "block": block} for leaf, block in leaves])
            yield batch.assign(places=found)

    def search(queries: pd.DataFrame, candidates: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(queries) and len(candidates):
            ids, points = candidates["id"].to_numpy(), np.stack(candidates["vector"].to_list())
            sizes = np.sqrt((points * points).sum(axis=1))
            for query_id, query in zip(queries["id"].to_numpy(), queries["vector"]):
                rough = points @ query / sizes
                rough[ids == query_id] = -np.inf
                least = np.partition(rough, -neighbours)[-neighbours] if len(rough) > neighbours else -np.inf
                near = np.flatnonzero((rough >= least - 1e-9 * np.abs(query).sum()) & (rough > -np.inf))
                # Summed row by row, so equal vectors get equal scores.
                exact = (points[near] * query).sum(axis=1) / (sizes[near] * np.sqrt((query * query).sum()))
                best = np.lexsort((ids[near], -exact))[:neighbours]
                found += [(query_id, ids[near][i], exact[i]) for i in best]
        return pd.DataFrame(found, columns=["query_id", "id", "score"])

    def per_leaf(numbers: dict[int, int]) -> Column:
        return F.create_map(*[F.lit(x) for pair in numbers.items() for x in pair])[F.col("leaf")]

    walked = stored(
        rows.where(F.col("id") % query_every == 0).mapInPandas(
            walk, "id long, vector array<double>, places array<struct<leaf: long, block: long>>"
        ),
        "visits",
    )
    asked = walked.select(F.inline("places")).where("block = 0").groupBy("leaf").count().collect()
    if not asked:
        return spark.createDataFrame([], result)
    parts = per_leaf({row["leaf"]: -(-row["count"] // block_queries) for row in asked})
    queries = walked.select("id", "vector", F.inline("places")).withColumn("part", F.pmod(F.xxhash64("id", F.lit(1)), parts))
    in_blocks = placed.withColumn("block", F.pmod(F.xxhash64("id"), per_leaf(blocks))).withColumn(
        "part", F.explode(F.sequence(F.lit(0).cast("long"), parts.cast("long") - 1))
    )
    keys = ["leaf", "block", "part"]
    found = queries.groupBy(keys).cogroup(in_blocks.groupBy(keys)).applyInPandas(search, "query_id long, id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= neighbours)
    return ranked.select("query_id", "rank", F.col("id").alias(id_col), "score")
