"""Nearest neighbours against all cosines."""

from __future__ import annotations

import numpy as np

from roundlake.llm.neighbours import nearest_neighbours

SCHEMA = "vec_id long, embedding array<float>"


def test_recall_order_and_ties(spark):
    draw = np.random.default_rng(6)
    centres = draw.normal(size=(30, 16))
    vectors = [(centres[i % 30] + 0.3 * draw.normal(size=16)).astype(np.float32) for i in range(3000)]
    for i in range(100, 400):
        vectors[i] = vectors[100]
    odd = [(9000, None), (9050, [0.0] * 16), (9100, [None] * 16), (9150, [float("nan")] * 16), (9200, [1.0])]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + odd
    found = nearest_neighbours(spark.createDataFrame(rows, SCHEMA), block_rows=100, block_queries=4).toPandas()
    points = np.stack(vectors).astype(float)
    sizes = np.linalg.norm(points, axis=1)
    right = 0
    assert set(found["query_id"]) == set(range(0, 3000, 50))
    for query, group in found.groupby("query_id"):
        scores = np.round(points @ points[query] / sizes / sizes[query], 12)
        scores[query] = -2
        best = np.lexsort((np.arange(3000), -scores))[:5]
        group = group.sort_values("rank")
        assert np.allclose(group["score"], scores[group["vec_id"]])
        right += len(set(best) & set(group["vec_id"]))
        if query in range(100, 400, 50):
            assert group["vec_id"].tolist() == best.tolist()
    assert right >= 0.9 * 5 * 60


def test_few_vectors_and_none(spark):
    table = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.0, 1.0]), (2, [1.0, 1.0])], SCHEMA)
    assert [r.vec_id for r in nearest_neighbours(table).orderBy("rank").collect()] == [2, 1]
    assert nearest_neighbours(table.where("false")).count() == 0
    assert nearest_neighbours(table.where("vec_id > 0")).count() == 0  # no queries


def test_repeated_rows_and_clashing_columns(spark):
    """Rows that share an id don't find one another; extra columns play no part."""
    rows = [(0, [1.0, 0.0]), (0, [1.0, 0.0]), (1, [1.0, 0.1]), (2, [0.0, 1.0])]
    table = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 AS leaf", "'x' AS id", "2 AS block", "3 AS part", "4 AS vector")
    found = nearest_neighbours(table).collect()
    assert all(r.query_id == 0 and r.vec_id in (1, 2) for r in found)
    assert min(found, key=lambda r: r["rank"]).vec_id == 1
