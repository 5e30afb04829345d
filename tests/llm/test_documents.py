"""Operations on document texts against brute force and exact round trips."""

from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from corpus_pipeline import drop_near_copies, mix_to_weights
from roundlake.llm.interpolation import fit_mixture, score_texts
from roundlake.llm.language import fit_language_filters, identify_languages
from roundlake.llm.line_dedup import remove_shared_lines
from roundlake.llm.mixing import mix_sources, mixed_documents
from roundlake.llm.near_dedup import minima, near_duplicates, pack_low_bits
from roundlake.llm.packing import pack_documents
from roundlake.llm.search import search_similar
from roundlake.llm.token_counts import context_limits, length_histogram
from roundlake.llm.tokens import WordEncoder, tokenizer_json
from roundlake.llm.toxicity import CLAUSE, ToxicityModel, fit_toxicity, score_toxicity
from tests.llm import brute
from tests.llm.conftest import made_up_text


def test_near_copies_equal_all_pairs(docs, texts):
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(docs).collect()}
    assert found == brute.near_copy_groups(texts)


def test_chain_of_near_copies_is_one_group(spark):
    """Neighbours in the chain are similar, its ends are not."""
    words = made_up_text(random.Random(1), 400).split()
    rows = [(i, " ".join(f"new{i}x{j}" if j < 15 * i else w for j, w in enumerate(words))) for i in range(8)]
    expected = brute.near_copy_groups(dict(rows))
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in found} == {i: group for i, (_, group) in expected.items()}


def test_minima_estimate_similarity():
    draw = np.random.default_rng(2)
    shared, left, right = (draw.integers(0, 1 << 63, n, dtype=np.uint64) for n in (800, 100, 100))
    same = np.mean(minima(np.concatenate([shared, left])) == minima(np.concatenate([shared, right])))
    assert abs(same - 0.8) < 0.12


def test_low_bits_estimate_similarity_of_small_sets():
    """Three quarters of the shingles are shared; the estimate must not fall below the tolerance."""
    draw = np.random.default_rng(5)
    for _ in range(300):
        shingles = draw.integers(0, 1 << 63, 8, dtype=np.uint64)
        one, other = (np.unpackbits(pack_low_bits(minima(part)).view(np.uint8)).reshape(2, -1) for part in (shingles[:7], shingles[1:]))
        agreeing = (one == other).all(axis=0).mean()
        assert (agreeing - 0.25) / 0.75 > 0.75 - 0.085


def test_lines_on_many_sites_go_and_whole_copies_stay(spark):
    shared = "all rights reserved by nobody at all"
    body = "a long line that only this document number {} has in the whole table"
    rows = [(i, f"{body.format(i)}\n{shared}\nshort", f"site{i}") for i in range(12)]
    rows += [(20 + i, "the same whole text copied to every single site", f"site{i}") for i in range(12)]
    rows += [(40 + i, f"{body.format(40 + i)}\nrepeated within one site only, many times", "site1") for i in range(20)]
    rows += [(60, None, None), (61, "", "site1")]
    found = {r.doc_id: r for r in remove_shared_lines(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert all(found[i].text == f"{body.format(i)}\nshort" and found[i].removed_lines == 1 for i in range(12))
    assert all(found[i].text == text and found[i].removed_lines == 0 for i, text, _ in rows[12:])


def test_boilerplate_goes_from_short_documents_too(spark):
    """Made-up pages: one notice on long and short pages, one on short pages only, and a copied text."""
    notice, missing = "all rights reserved by nobody at all", "this page has moved to another place, please look for it there"
    body = "a long line that only this document number {} has in the whole table"
    copied = "\n".join(f"sentence {i} of a text that was copied to every site" for i in range(6))
    rows = [(i, f"{body.format(i)}\n{notice}", f"site{i}") for i in range(12)]
    rows += [(20 + i, f"page {i}\n{notice}", f"site{i}") for i in range(3)]
    rows += [(40 + i, f"the title of the page {i}\n{missing}", f"site{i}") for i in range(12)]
    rows += [(60 + i, f"{copied}\n{notice}", f"site{i}") for i in range(10)]
    found = {r.doc_id: r.text for r in remove_shared_lines(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert found == {i: copied if i >= 60 else text.split("\n")[0] for i, text, _ in rows}


def test_encoder_gives_the_tokenizers_ids(texts):
    odd = ["It's DON'T x<|endoftext|>y", "Σίσυφος ΟΔΟΣ İstanbul", "a\x1cb \x85 12½", "é ﬁ ŉ ''s", *texts.values()]
    encoder = WordEncoder(tokenizer_json(), most_words=50)
    for _ in range(2):
        ids, begins = encoder.encode(odd)
        for i, text in enumerate(odd):
            assert ids[begins[i] : begins[i + 1]].tolist() == encoder.whole.encode(text or "", add_special_tokens=False).ids


def test_packed_pieces_restore_every_document(docs, texts):
    tokenizer = WordEncoder(tokenizer_json()).whole
    pieces, sequences = defaultdict(list), defaultdict(list)
    for row in pack_documents(docs, length=256, open_sequences=4).collect():
        ids = np.frombuffer(row.tokens, dtype="<u4")
        assert len(ids) == row.length and zlib.crc32(row.tokens) == row.ids_crc32
        pieces[row.doc_id].append((row.start, ids.tolist()))
        sequences[row.sequence_id].append((row.offset, row.length))
    for doc_id, text in texts.items():
        joined = [i for _, ids in sorted(pieces[doc_id]) for i in ids]
        assert joined == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
    padding = 0
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 256
        padding += 256 - end if end & (end - 1) else 0
    assert padding <= 32 * len(sequences)


def test_context_limits_equal_direct_sums(docs, texts):
    tokenizer = WordEncoder(tokenizer_json()).whole
    sizes = [len(tokenizer.encode(t or "", add_special_tokens=False).ids) for t in texts.values()]
    found = context_limits(length_histogram(docs), block=16).collect()
    assert {r.context_limit: r.documents for r in found} == Counter(sizes)
    for row in found:
        limit = row.context_limit
        assert row.kept_tokens == sum(min(s, limit) for s in sizes)
        assert row.fitting_tokens == sum(s for s in sizes if s <= limit)
        assert row.longer_documents == sum(s > limit for s in sizes)


def test_mix_meets_targets(docs, texts):
    rows = mix_sources(docs).collect()
    sizes = {i: len(brute.words(t)) for i, t in texts.items()}
    sources = {i: None if i % 9 == 0 else f"s{i % 5}" for i in texts}
    assert {r.doc_id: r["size"] for r in rows} == sizes
    taken, target, whole = Counter(), {}, Counter()
    for row in rows:
        assert 0 <= row.taken <= 2 * row["size"]
        taken[sources[row.doc_id]] += row.taken
        target[sources[row.doc_id]] = row.target
        whole[sources[row.doc_id]] += row["size"]
    assert sum(target.values()) == pytest.approx(1.5 * sum(sizes.values()))
    weights = dict(zip(sorted(whole, key=lambda s: (s is None, s)), [3, 1, 2, 3, 1, 2]))
    open_shares = {round(target[s] / weights[s], 6) for s in whole if target[s] < 2 * whole[s] - 1e-6}
    assert len(open_shares) == 1
    assert all(target[s] / weights[s] <= max(open_shares) + 1e-6 for s in whole)
    assert all(abs(taken[s] - target[s]) <= 2 for s in whole)
    assert sorted(rows) == sorted(mix_sources(docs.repartition(7)).collect())


def test_mixed_documents_hold_the_taken_words(docs):
    taken = {r.doc_id: r.taken for r in mix_sources(docs).collect()}
    mixed = mixed_documents(docs)
    assert mixed.columns == docs.columns
    found = Counter()
    for row in mixed.collect():
        found[row.doc_id] += len(brute.words(row.text))
    assert found == Counter({i: n for i, n in taken.items() if n})


def test_search_equals_brute_force(docs, texts):
    found = defaultdict(list)
    for row in search_similar(docs, query_every=10, results=4).orderBy("query_id", "rank").collect():
        found[row.query_id].append(row.doc_id)
    for query in range(0, len(texts), 10):
        assert found[query] == brute.bm25(texts, query, 4)


def test_base_score_is_exact_and_the_mixture_predicts_better(docs, texts):
    rows = score_texts(docs.withColumn("training", F.col("doc_id") % 4 != 1), most_chars=20_000).collect()
    bags = {i: [*brute.words(t), None] for i, t in texts.items()}
    counts = Counter(w for i, bag in bags.items() if i % 4 != 1 for w in bag)
    total = counts.total()
    for row in rows:
        bag = bags[row.doc_id]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(bag), sum(counts[w] > 0 for w in bag), total)
        assert row.base_score == pytest.approx(sum(np.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in bag))
    held_out = [r for r in rows if r.doc_id % 4 == 1]
    assert sum(r.score for r in held_out) > sum(r.base_score for r in held_out)


def test_scores_do_not_depend_on_chunks(docs):
    """All training texts shape the mixture, in however many chunks they are."""
    marked = docs.withColumn("training", F.col("doc_id") % 4 != 1)
    one, many = ({r.doc_id: r.score for r in score_texts(rows, most_chars=size).collect()} for rows, size in ((marked.coalesce(1), 8_000_000), (marked, 5_000)))
    assert many == pytest.approx(one, rel=1e-9)


def test_mixture_weights_are_shares():
    import pandas as pd

    weights = fit_mixture(pd.DataFrame({"context": [0, 3], "pair": [-1, 8], "word": [40, 80], "times": [5, 7]}), 100)
    assert np.allclose(weights.sum(axis=1), 1) and weights[0, 0] == 0 and weights[3, 0] > 0.9


def test_languages_of_held_out_texts(spark):
    """Two made-up languages with their own syllables, and texts that have none."""
    draw = random.Random(3)
    parts = {"aa": "ka lo mi tu ren sa".split(), "bb": "zhe gru ftah wex yop quil".split()}
    rows = [(i, " ".join("".join(draw.choices(parts[lang], k=2)) for _ in range(30)), lang) for i, lang in enumerate(["aa", "bb"] * 60)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    filters = fit_language_filters(table.where("doc_id < 60"))
    found = {r.doc_id: r.lang_pred for r in identify_languages(table, filters).collect()}
    assert found == {i: lang for i, _, lang in rows}
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "123 !?")], "doc_id long, text string")
    assert {(r.lang_pred, r.score) for r in identify_languages(odd, filters).collect()} == {("und", 0.0)}


def test_clause_grammar():
    kinds = lambda *symbols: [kind for kind, _ in CLAUSE.run(symbols)]
    assert kinds("insult") == ["insult"]
    assert kinds("target", "word", "insult") == ["target", "word", "aimed insult"]
    assert kinds("target", "negation", "word", "insult")[-1] == "hedged"
    assert kinds("report", "target", "insult")[-1] == "hedged"
    assert kinds("threat", "word", "target")[0] == "threat"
    assert kinds("threat", "target")[1] == "aimed threat"


def test_toxicity_learns_new_insults(spark):
    """Made-up texts; in toxic ones words beginning with 'gruft' stand for insults."""
    draw = random.Random(8)
    rows, labels = [], []
    for i in range(300):
        words = made_up_text(draw, 40).split()
        if i % 5 == 0:
            words[5] = words[20] = "gruft" + draw.choice(["en", "ig", "o"])
        rows.append((i, " ".join(words)))
        labels.append((i, int(i % 5 == 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    model = fit_toxicity(docs, spark.createDataFrame(labels, "doc_id long, toxic int").where("doc_id < 200"))
    found = {r.doc_id: r.score >= 0.7 for r in score_toxicity(docs, model).collect()}
    assert found == {i: bool(toxic) for i, toxic in labels}


def test_empty_tables(no_docs):
    empty_labels = no_docs.select("doc_id", F.lit(1).alias("toxic"))
    model = fit_toxicity(no_docs, empty_labels)
    assert model.stems == ToxicityModel().stems
    for result in (
        near_duplicates(no_docs), remove_shared_lines(no_docs), pack_documents(no_docs), mix_sources(no_docs), mixed_documents(no_docs),
        search_similar(no_docs), score_texts(no_docs.withColumn("training", F.lit(True))), score_toxicity(no_docs, model),
        context_limits(length_histogram(no_docs)), identify_languages(no_docs, fit_language_filters(no_docs)),
    ):
        assert result.count() == 0


def test_repeated_rows(docs, texts):
    twice = docs.union(docs)
    assert near_duplicates(twice).count() == mix_sources(twice).count() == 2 * len(texts)
    assert remove_shared_lines(twice).count() == score_toxicity(twice, ToxicityModel()).count() == 2 * len(texts)


def test_one_row_of_each_document_stays(spark, docs):
    once, twice = (sorted(r.doc_id for r in drop_near_copies(spark, rows, "").collect()) for rows in (docs, docs.union(docs)))
    assert twice == once and len(set(once)) == len(once)


def test_mix_takes_whole_texts(spark, docs, texts):
    mixed = mix_to_weights(spark, docs, "").collect()
    assert mixed and all(row.text == texts[row.doc_id] for row in mixed)
