"""Similarity joins, conversation tries and periodic runs against brute force."""

from __future__ import annotations

import random

import numpy as np
import pytest

from roundlake.llm.periodic_runs import periodic_runs, run_report
from roundlake.llm.prefix_trie import prefix_trie
from roundlake.llm.recompression import Grammar
from roundlake.llm.similarity_join import similar_sets
from tests.llm import brute
from tests.llm.conftest import made_up_text

TURNS = "conv_id long, turn long, role string, text string, depth long, k1 string"


def test_similar_sets_equal_all_pairs(docs, texts):
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_sets(docs).collect()}
    assert found == brute.near_copy_groups(texts, 90, 3)


@pytest.mark.parametrize("percent", [60, 90])
def test_edited_copies_and_shared_passages(spark, percent):
    """Copies with more or fewer edits, all of which also carry a passage that unrelated texts carry too."""
    draw = random.Random(3)
    passage, base = made_up_text(draw, 50), made_up_text(draw, 90).split()
    rows = []
    for i in range(120):
        words = list(base) if i % 2 else made_up_text(draw, draw.choice([2, 10, 90])).split()
        for _ in range(draw.choice([0, 1, 2, 4, 8])):
            words[draw.randrange(len(words))] = f"edit{draw.randrange(200)}"
        rows.append((i, f"{passage} {' '.join(words)}"))
    found = similar_sets(spark.createDataFrame(rows, "doc_id long, text string"), percent=percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == brute.near_copy_groups(dict(rows), percent, 3)


def test_similar_sets_keep_repeated_rows(spark, docs, no_docs):
    assert similar_sets(no_docs).count() == 0
    twice = similar_sets(docs.where("doc_id < 5").union(docs.where("doc_id < 5")))
    assert twice.count() == 10 and twice.distinct().count() == 5


@pytest.mark.parametrize("height", [1, 3, 32])
def test_trie_equals_brute_force(spark, height):
    # Made-up chat turns; few different ones, so that many openings are shared.
    draw = random.Random(height)
    talks = {i: [(draw.choice(["user", ""]), draw.choice(["", "a", "née"])) for _ in range(draw.choice([0, 1, 2, 5, 9]))] for i in range(-3, 60)}
    turns = [(i, n or None, role or None, text or None, 7, "x") for i, talk in talks.items() for n, (role, text) in enumerate(talk)]
    draw.shuffle(turns)
    ids = spark.createDataFrame([(i,) for i in talks], "conv_id long")
    found = prefix_trie(spark.createDataFrame([*turns, (None, 1, "user", "no id", 1, "")], TURNS), ids, height).collect()
    assert len(found) == len(set(found)) and set(map(tuple, found)) == brute.prefix_trie(talks)


def test_trie_counts_repeated_turns_and_accepts_no_rows(spark):
    turns = spark.createDataFrame([(1, 0, "user", "hello", 0, "")] * 3, TURNS)
    assert {r.depth for r in prefix_trie(turns).collect()} == {0, 1, 2, 3}
    assert prefix_trie(turns.where("false")).count() == 0


def test_common_extensions_equal_direct_comparison():
    draw = np.random.default_rng(2)
    for kinds in (1, 2, 4):
        text = np.append(draw.integers(0, kinds, 300), kinds)
        one, other = draw.integers(0, 300, (2, 500))
        one, other = one[one != other], other[one != other]
        expected = [next(n for n in range(301) if text[a + n] != text[b + n]) for a, b in zip(one, other)]
        assert Grammar(text).common_length(one, other).tolist() == expected


def test_runs_equal_brute_force(spark):
    draw = random.Random(9)
    texts: dict[int, str | None] = {0: None, 1: "", 2: " \t\n", 3: "A a " * 20, 4: "a " * 500, 5: "word"}
    for i in range(6, 300):
        words = [draw.choice("abcdefgh"[: draw.choice([1, 2, 8])]) for _ in range(draw.randrange(1, 150))]
        start = draw.randrange(len(words))
        period = 1 + draw.randrange(1 + (len(words) - start) // 3)
        words = [w if k < start else words[start + (k - start) % period] for k, w in enumerate(words)]
        words[draw.randrange(len(words))] = draw.choice("ab")
        texts[i] = " ".join(words)
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id long, text string, runs string")
    found = periodic_runs(docs.union(docs.where("doc_id = 4")))
    rows = found.collect()
    assert len(rows) == len(texts) + 1
    for row in rows:
        words = (texts[row.doc_id] or "").split()
        expected = brute.periodic_runs(words)
        assert [tuple(r) for r in row.runs] == expected and row.n_words == len(words)
        dropped = {k for start, length, period in expected for k in range(start + period, start + length)}
        assert row.collapsed == " ".join(w for k, w in enumerate(words) if k not in dropped)
    best = {r.doc_id: (r.n_runs, r.start, r.length, r.period, r.exponent_milli) for r in run_report(found).collect()}
    assert best[0] == (0, None, None, None, None) and best[3] == (1, 0, 40, 2, 20_000) and best[4] == (1, 0, 500, 1, 500_000)


def test_long_text_with_a_long_period(spark):
    """Longer than the grid points listed at a time."""
    words = made_up_text(random.Random(5), 70_000).split()
    words[5_000:] = (words[5_000:25_001] * 4)[:65_000]
    row = periodic_runs(spark.createDataFrame([(1, " ".join(words))], "doc_id long, text string")).first()
    assert [(r.length >= 65_000, r.period) for r in row.runs if r.period > 100] == [(True, 20_001)]
