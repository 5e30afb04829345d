"""Gradient-boosted trees for large tables.

Feature values are replaced by the number of their bin once, and rows are kept as blocks of such numbers.  For
each level of a tree, tasks add up what is still to be learned by node, feature and bin.  Only these sums, whose
size doesn't depend on the number of rows, reach the driver, which picks the splits.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.ml import Model
from pyspark.ml.param import Param, Params
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SAMPLED_ROWS = 100_000  # rows that place the bins' borders; all rows are binned and learned from
BLOCK_ROWS = 200_000
SAVED_EVERY = 25  # trees after which the state of the rows is written, so a lost executor repeats no more
EXACT = 2.0**20  # targets are rounded to this part of 1: their sums are exact, so the order of adding doesn't matter
LEAST_GAIN = 1e-12


class Splits(NamedTuple):
    """Inner nodes of a tree, level by level; the children of node i are 2i+1 and 2i+2.

    Values in bins up to ``bins`` go left.  A node that isn't split has no gain and sends all rows left.
    """

    features: np.ndarray
    bins: np.ndarray
    gains: np.ndarray
    rows: np.ndarray

    def joined(self, level: Splits) -> Splits:
        return Splits(*map(np.concatenate, zip(self, level)))


NO_SPLITS = Splits(*[np.zeros(0, dtype=kind) for kind in (np.int64, np.uint8, float, np.int64)])


class Block(NamedTuple):
    """Binned features (one row each), labels -1 and 1, and the sum of all trees so far (none at first)."""

    binned: np.ndarray
    labels: np.ndarray
    scores: np.ndarray | None

    def targets(self) -> np.ndarray:
        """What the next tree should predict: the labels, then the negative gradient of the log loss."""
        if self.scores is None:
            return self.labels.astype(float)
        wanted = 4 * self.labels / (1 + np.exp(2 * self.labels * self.scores))
        return np.round(wanted * EXACT) / EXACT


def bin_borders(values: np.ndarray, bins: int) -> np.ndarray:
    """Borders between bins of about equal numbers of values, halfway between neighbouring values."""
    distinct, counts = np.unique(values, return_counts=True)
    halfway = (distinct[1:] + distinct[:-1]) / 2
    if len(distinct) <= bins:
        return halfway
    share, passed = len(values) / bins, np.cumsum(counts)
    borders, target = [], share
    for before, after, border in zip(passed[:-1].tolist(), passed[1:].tolist(), halfway.tolist()):
        if abs(before - target) < abs(after - target):
            borders.append(border)
            target += share
    return np.array(borders)


def binned_columns(values: np.ndarray, borders: list[np.ndarray]) -> np.ndarray:
    return np.stack([np.searchsorted(border, column) for border, column in zip(borders, values.T)]).astype(np.uint8)


def node_places(binned: np.ndarray, features: np.ndarray, bins: np.ndarray) -> np.ndarray:
    """Each row's place in the level below the given splits."""
    count, values = binned.shape[1], binned.ravel()
    rows, starts = np.arange(count), features * count
    node = np.zeros(count, dtype=np.int64)
    for _ in range(len(features).bit_length()):
        node = 2 * node + 1 + (values[starts[node] + rows] > bins[node])
    return node - len(features)


def level_sums(block: Block, splits: Splits, bins: int) -> np.ndarray:
    """Number of rows and sum of their targets by feature, node of the next level and bin.

    Below the top, only left nodes are added up (see ``with_right_nodes``).
    """
    nodes, targets, binned = node_places(block.binned, splits.features, splits.bins), block.targets(), block.binned
    number = len(splits.features) + 1
    if number > 1:
        left = np.flatnonzero(nodes % 2 == 0)
        nodes, targets, binned, number = nodes[left] // 2, targets[left], binned[:, left], number // 2
    cells, size = nodes * bins, number * bins
    sums = np.empty((2, len(binned), size))
    for feature, column in enumerate(binned):
        cell = cells + column
        sums[0, feature] = np.bincount(cell, minlength=size)
        sums[1, feature] = np.bincount(cell, targets, size)
    return sums.reshape(2, len(binned), number, bins)


def with_right_nodes(left: np.ndarray, above: np.ndarray) -> np.ndarray:
    """Sums of a whole level: right nodes have what the left ones leave of the level above."""
    return np.stack([left, above - left], axis=3).reshape(*left.shape[:2], -1, left.shape[3])


def best_splits(sums: np.ndarray, bins: int) -> tuple[Splits, np.ndarray]:
    """The split of each node that lowers the variance of its targets most, and the mean targets of the nodes below."""
    (counts, totals), (count, total) = sums.cumsum(axis=3)[..., :-1], sums[:, 0].sum(axis=2)
    right_counts, right_totals = count[:, None] - counts, total[:, None] - totals
    with np.errstate(divide="ignore", invalid="ignore"):
        within = counts * right_counts * (totals / counts - right_totals / right_counts) ** 2
        gains = np.where((counts > 0) & (right_counts > 0), within / count[:, None] ** 2, 0)
    nodes = np.arange(len(count))
    by_node = gains.transpose(1, 0, 2).reshape(len(count), -1)
    best = by_node.argmax(axis=1)
    gain, (feature, place) = by_node[nodes, best], np.divmod(best, bins - 1)
    split = gain > LEAST_GAIN
    whole = np.stack([count, total])
    left = np.where(split, np.stack([counts, totals])[:, feature, nodes, place], whole)
    below = np.stack([left, whole - left], axis=-1).reshape(2, -1)
    splits = Splits(np.where(split, feature, 0), np.where(split, place, bins).astype(np.uint8), np.where(split, gain, 0), count.astype(np.int64))
    return splits, below[1] / np.maximum(below[0], 1)


def with_tree(block: Block, splits: Splits, leaves: np.ndarray) -> Block:
    """The block after one more tree."""
    gained = leaves[node_places(block.binned, splits.features, splits.bins)]
    return block._replace(scores=gained if block.scores is None else block.scores + gained)


class BoostedTreesModel(Model, DefaultParamsReadable, DefaultParamsWritable):
    """Adds ``probability``, the chance that the label is 1."""

    inputCols = Param(Params._dummy(), "inputCols", "feature columns, without missing values")
    borders = Param(Params._dummy(), "borders", "ascending borders between each feature's bins")
    trees = Param(Params._dummy(), "trees", "of each tree: features, bins, gains and row counts of its splits, and its leaves' scores")

    def importances(self) -> np.ndarray:
        """Each feature's share of the variance that all splits took away."""
        features, _, gains, rows, _ = zip(*self.getOrDefault("trees"))
        weights = np.concatenate(gains) * np.concatenate(rows)
        found = np.bincount(np.concatenate(features), weights, len(self.getOrDefault("inputCols")))
        return found / (found.sum() or 1)

    def mean_gains(self) -> dict[int, float]:
        """Mean gain of the splits by each feature that has any."""
        features, _, gains, _, _ = map(np.concatenate, zip(*self.getOrDefault("trees")))
        return {int(f): float(gains[(features == f) & (gains > 0)].mean()) for f in np.unique(features[gains > 0])}

    def _transform(self, dataset: DataFrame) -> DataFrame:
        borders = [np.array(border) for border in self.getOrDefault("borders")]
        trees = [(np.array(f, dtype=np.int64), np.array(b, dtype=np.uint8), np.array(leaves)) for f, b, _, _, leaves in self.getOrDefault("trees")]

        @F.pandas_udf("double")
        def probability(rows: pd.DataFrame) -> pd.Series:
            binned = binned_columns(rows.to_numpy(dtype=float), borders)
            score = np.zeros(len(rows))
            for features, bins, leaves in trees:
                score += leaves[node_places(binned, features, bins)]
            return pd.Series(1 / (1 + np.exp(-2 * score)))

        return dataset.withColumn("probability", probability(F.struct(*self.getOrDefault("inputCols"))))


def fit_boosted_trees(
    rows: DataFrame, features: list[str], label: str, trees: int, depth: int, rate: float, bins: int = 32, seed: int = 0
) -> BoostedTreesModel:
    """Learn a label of 0 or 1 with ``trees`` trees of at most ``depth`` levels of splits.

    The first tree counts in full, the others by ``rate``.
    """
    data = rows.select(*[F.col(c).cast("double").alias(f"f{i}") for i, c in enumerate(features)], F.col(label).cast("double").alias("label"))
    total = data.count()
    if not total:
        raise ValueError("There are no rows to learn from")
    inputs = data.drop("label")
    sample = inputs if total <= SAMPLED_ROWS else inputs.sample(SAMPLED_ROWS / total, seed)
    borders = [bin_borders(column, bins) for column in sample.toPandas().to_numpy().T]

    def to_blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts, held = [], 0

        def block() -> pd.DataFrame:
            binned, labels = (np.concatenate(arrays, axis=-1) for arrays in zip(*parts))
            return pd.DataFrame({"binned": [binned.tobytes()], "labels": [labels.tobytes()]})

        for batch in batches:
            values = batch.to_numpy()
            parts.append((binned_columns(values[:, :-1], borders), (2 * values[:, -1] - 1).astype(np.int8)))
            held += len(batch)
            if held >= BLOCK_ROWS:
                yield block()
                parts, held = [], 0
        if held:
            yield block()

    def opened(row: tuple) -> Block:
        return Block(np.frombuffer(row.binned, np.uint8).reshape(len(features), -1), np.frombuffer(row.labels, np.int8), None)

    context = rows.sparkSession.sparkContext
    blocks = data.mapInPandas(to_blocks, "binned binary, labels binary").rdd.map(opened)
    state = blocks.coalesce(context.defaultParallelism).persist(StorageLevel.MEMORY_AND_DISK)
    merges = 1 if state.getNumPartitions() <= 32 else 2  # many tasks' sums are merged by other tasks first
    learned = []
    for number in range(trees):
        if number:
            previous, state = state, state.map(partial(with_tree, splits=splits, leaves=leaves)).persist(StorageLevel.MEMORY_AND_DISK)
            if number % SAVED_EVERY == 0:
                state.checkpoint()
        splits, sums = NO_SPLITS, None
        for _ in range(depth):
            found = state.map(partial(level_sums, splits=splits, bins=bins)).treeReduce(np.add, merges)
            sums = found if sums is None else with_right_nodes(found, sums)
            level, means = best_splits(sums, bins)
            splits = splits.joined(level)
        if number:
            previous.unpersist()
        leaves = means * (rate if number else 1.0)
        learned.append([part.tolist() for part in (*splits, leaves)])
    state.unpersist()
    return BoostedTreesModel()._set(inputCols=features, borders=[border.tolist() for border in borders], trees=learned)
