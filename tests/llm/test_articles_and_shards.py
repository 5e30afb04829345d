"""Articles that many sites carry, and searches over shards without common words."""

from __future__ import annotations

import random
import tracemalloc

import numpy as np

from roundlake.llm.line_dedup import remove_shared_lines
from roundlake.llm.search import Queries, build_shard, search_similar
from tests.llm import brute
from tests.llm.conftest import made_up_text


def test_articles_of_many_sites_stay_and_notices_go(spark):
    draw = random.Random(8)
    article = [made_up_text(draw, 12) for _ in range(6)]
    notice = "Made-up notice: all rights are reserved here"
    rows = [(i, f"site{i}", "\n".join([f"Site number {i} presents the news", *article, f"Read more on page {i} of ours"])) for i in range(12)]
    rows += [(100 + i, f"site{i % 12}", f"{made_up_text(draw, 5)} {i}\n{notice}\n{made_up_text(draw, 5)} {i}") for i in range(60)]
    found = {r.doc_id: r.text for r in remove_shared_lines(spark.createDataFrame(rows, "doc_id long, source string, text string")).collect()}
    assert all(found[i] == text for i, _, text in rows[:12])
    assert not any(notice in found[i] for i, _, _ in rows[12:])


def test_search_without_common_words(spark):
    texts = {i: f"pair{i // 2} other{i} again{i // 4}" for i in range(100)}
    found = search_similar(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()
    for query in range(0, 100, 20):
        assert [r.doc_id for r in sorted(found, key=lambda r: r["rank"]) if r.query_id == query] == brute.bm25(texts, query, 10)


def test_equal_texts_score_alike_in_any_shard():
    """A word is common in one shard and rare in the other."""
    draw = np.random.default_rng(3)
    words, impacts, weights = np.arange(1, 301, dtype=np.uint64), draw.random(300), draw.random(300) * 9
    scores = []
    for others in (3, 90):
        ids = np.arange(1 + others)
        filler = np.arange(1000, 1000 + others, dtype=np.uint64)
        shard = build_shard(ids, np.append(words, filler), np.append(np.zeros(300, int), ids[1:]), np.append(impacts, np.ones(others)))
        scores.append(shard.best(words, weights, -1, 1)[1].tolist())
    assert scores[0] == scores[1] != []


def test_scores_of_many_queries_fit_in_little_memory():
    ids = np.arange(2000)
    words, ones = (ids % 100).astype(np.uint64), np.ones(2000)
    shard, queries = build_shard(ids, words, ids, ones), Queries(ids, np.arange(2001), words, ones)
    tracemalloc.start()
    found = [places.tolist() for places, _ in shard.best_of_each(queries, 3, np.zeros(2000))]
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found[0] == [100, 200, 300] and found[250] == [50, 150, 350] and len(found) == 2000
    assert most < 40_000_000


def test_search_over_many_shards_writes_no_pairs(spark):
    """Queries meet other shards without being copied to each of them through an exchange."""
    draw = random.Random(5)
    texts = {i: made_up_text(draw, 30) for i in range(200)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(3)
    found = search_similar(docs, results=6, chunks_per_shard=1, chunk_chars=4_000)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" in plan and plan.count("Exchange") == 1  # of the results
    rows = found.collect()
    for query in range(0, 200, 20):
        assert [r.doc_id for r in sorted(rows, key=lambda r: r["rank"]) if r.query_id == query] == brute.bm25(texts, query, 6)
