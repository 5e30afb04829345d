"""Boosted trees: splits found from sums of blocks of rows."""

from __future__ import annotations

import numpy as np
import pytest

from roundlake.operators import boosting


@pytest.fixture(scope="module")
def rows(spark):
    """Made-up numbers; the label follows from two of them, with some noise."""
    draw = np.random.default_rng(3)
    values = draw.normal(size=(1500, 3)).round(2)
    labels = (values[:, 0] + (values[:, 1] > 0.5) + draw.normal(size=1500) / 4 > 0.3).astype(int)
    return spark.createDataFrame([(*v, y) for v, y in zip(values.tolist(), labels.tolist())], "a double, b double, c double, y int")


def test_trees_do_not_depend_on_how_rows_are_dealt(rows, monkeypatch):
    whole = boosting.fit_boosted_trees(rows.coalesce(1), ["a", "b", "c"], "y", trees=6, depth=3, rate=0.3)
    monkeypatch.setattr(boosting, "BLOCK_ROWS", 100)
    monkeypatch.setattr(boosting, "SAVED_EVERY", 2)
    dealt = boosting.fit_boosted_trees(rows.repartition(7), ["a", "b", "c"], "y", trees=6, depth=3, rate=0.3)
    assert whole.getOrDefault("trees") == dealt.getOrDefault("trees")
    scored = whole.transform(rows)
    assert scored.where("(probability >= 0.5) = (y = 1)").count() > 0.9 * 1500
    assert whole.importances()[0] == max(whole.importances())


def test_first_split_is_the_best_of_all(rows):
    model = boosting.fit_boosted_trees(rows, ["a", "b", "c"], "y", trees=1, depth=1, rate=0.3)
    values, labels = np.split(rows.toPandas().to_numpy(), [3], axis=1)
    labels = 2 * labels[:, 0] - 1
    found = []
    for feature, borders in enumerate(model.getOrDefault("borders")):
        for place, border in enumerate(borders):
            left = values[:, feature] <= border
            within = left.mean() * labels[left].var() + (~left).mean() * labels[~left].var()
            found.append((labels.var() - within, feature, place, labels[left].mean(), labels[~left].mean()))
    gain, feature, place, *means = max(found)
    features, bins, gains, counts, leaves = model.getOrDefault("trees")[0]
    assert (features, bins, counts) == ([feature], [place], [1500])
    assert gains + leaves == pytest.approx([gain, *means])
