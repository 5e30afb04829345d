"""Exact BM25 search for whole documents.

Documents are dealt to shards.  A task opens a shard once and scores all queries against it, many at a
time: words that many of its documents have are kept as a dense table, so their part of the scores is one
matrix product, and the postings of the other words are added to it.  Word statistics are those of all
documents, so scores of different shards can be merged.  Shards and queries meet in the tasks that read
them, so what is written grows with the documents, not with the pairs compared.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roundlake.llm.interpolation import chunk_counts, corpus_counts, read_tokens, text_table
from roundlake.llm.storage import stored

K1, B = 1.2, 0.75
COMMON_SHARE = 0.05  # words in more of a shard's documents than this are kept as a dense table
SCORES_AT_ONCE = 1_000_000  # more take longer: arrays of that size are given back and fetched anew each time
SHARDS_ASKING = 16  # shards whose queries are read together, while another shard is open
NEARLY = 1e-4  # relative error that scores from the table's rounded numbers stay within


@dataclass
class Queries:
    """Words of several query texts, one after another, with each word's weight."""

    ids: np.ndarray
    bounds: np.ndarray  # of each query's words, with the end of the last
    words: np.ndarray  # ascending within a query
    weights: np.ndarray

    def part(self, begin: int, end: int) -> Queries:
        words = slice(self.bounds[begin], self.bounds[end])
        return Queries(self.ids[begin:end], self.bounds[begin : end + 1] - self.bounds[begin], self.words[words], self.weights[words])


@dataclass
class Shard:
    """Contributions of words to the scores of a shard's documents, before the query's word weights."""

    ids: np.ndarray
    words: np.ndarray  # ascending
    begins: np.ndarray  # of each word's postings
    docs: np.ndarray
    impacts: np.ndarray
    common: np.ndarray  # each word's row in ``table``, or -1
    table: np.ndarray  # common words by documents
    texts: np.ndarray  # where each document's words begin, with the end of the last
    text_words: np.ndarray  # places in ``words``, ascending within a document
    text_impacts: np.ndarray

    def best(self, words: np.ndarray, weights: np.ndarray, own: int, count: int) -> tuple[np.ndarray, np.ndarray]:
        """Places and scores of the best documents but the query's own."""
        query = Queries(np.array([own]), np.array([0, len(words)]), words, weights)
        return next(self.best_of_each(query, count, np.zeros(1)))

    def best_of_each(self, queries: Queries, count: int, least: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Places and scores of each query's best documents but its own, leaving out scores below ``least``."""
        at_once = max(1, SCORES_AT_ONCE // len(self.ids))
        for begin in range(0, len(queries.ids), at_once):
            part = queries.part(begin, min(begin + at_once, len(queries.ids)))
            yield from self._best(part, count, least[begin : begin + at_once])

    def _best(self, queries: Queries, count: int, least: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        number, width = len(queries.ids), len(self.ids)
        at = np.minimum(np.searchsorted(self.words, queries.words), len(self.words) - 1).astype(np.int32)
        known = self.words[at] == queries.words
        query = np.repeat(np.arange(number), np.diff(queries.bounds))[known]
        at, weights = at[known], queries.weights[known]

        is_common = self.common[at] >= 0
        common_weights = np.zeros((number, len(self.table)), dtype=np.float32)
        common_weights[query[is_common], self.common[at[is_common]]] = weights[is_common]
        rare = at[~is_common]
        sizes = self.begins[rare + 1] - self.begins[rare]
        postings = np.repeat(self.begins[rare] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        cells = np.repeat(query[~is_common] * width, sizes) + self.docs[postings]
        rare_scores = np.bincount(cells, self.impacts[postings] * np.repeat(weights[~is_common], sizes), number * width)
        close = common_weights @ self.table
        close += rare_scores.reshape(number, width)
        for row in np.flatnonzero(np.isin(queries.ids, self.ids)):
            close[row, self.ids == queries.ids[row]] = -np.inf

        reach = np.maximum(least, 1e-6)
        if width > count:
            reach = np.maximum(reach, np.partition(close, width - count, axis=1)[:, width - count])
        found, docs = np.nonzero(close >= (reach * (1 - NEARLY))[:, None])
        cuts, ends = np.searchsorted(found, np.arange(number + 1)), np.searchsorted(query, np.arange(number + 1))
        for row in range(number):
            rows, words = docs[cuts[row] : cuts[row + 1]], slice(ends[row], ends[row + 1])
            scores = self.exact(at[words], weights[words], rows)
            order = np.lexsort((self.ids[rows], -scores))[:count]
            order = order[scores[order] > 0]
            yield rows[order], scores[order]

    def exact(self, at: np.ndarray, weights: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Scores added up word by word, the same for equal texts in any shard."""
        sizes = self.texts[rows + 1] - self.texts[rows]
        if not len(at) or not len(rows):
            return np.zeros(len(rows))
        places = np.repeat(self.texts[rows] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        words = self.text_words[places]
        asked = np.minimum(np.searchsorted(at, words), len(at) - 1)
        shared = at[asked] == words
        gains = self.text_impacts[places[shared]] * weights[asked[shared]]
        return np.round(np.bincount(np.repeat(np.arange(len(rows)), sizes)[shared], gains, len(rows)), 6)


def build_shard(ids: np.ndarray, words: np.ndarray, docs: np.ndarray, impacts: np.ndarray) -> Shard:
    """A shard from its postings in any order."""
    order = np.lexsort((docs, words))
    distinct, sizes = np.unique(words[order], return_counts=True)
    return sorted_shard(ids, distinct, sizes, docs[order], impacts[order])


def sorted_shard(ids: np.ndarray, distinct: np.ndarray, sizes: np.ndarray, docs: np.ndarray, impacts: np.ndarray) -> Shard:
    """A shard from postings in the order of words and documents, with the number that each word has."""
    begins = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
    frequent = np.flatnonzero(sizes > COMMON_SHARE * len(ids))
    common = np.full(len(distinct), -1)
    common[frequent] = np.arange(len(frequent))
    table = np.zeros((len(frequent), len(ids)), dtype=np.float32)
    for row, word in enumerate(frequent.tolist()):
        part = slice(begins[word], begins[word + 1])
        table[row, docs[part]] = impacts[part]
    by_text = np.argsort(docs.astype(np.uint16) if len(ids) <= 1 << 16 else docs, kind="stable")  # short numbers sort faster
    texts = np.searchsorted(docs[by_text], np.arange(len(ids) + 1))
    text_words = np.repeat(np.arange(len(distinct), dtype=np.int32), sizes)[by_text]
    return Shard(ids, distinct, begins, docs, impacts, common, table, texts, text_words, impacts[by_text])


def packed(values: np.ndarray, kind: str) -> bytes:
    return zlib.compress(np.asarray(values).astype(kind).tobytes(), 1)


def unpacked(data: bytes, kind: str) -> np.ndarray:
    return np.frombuffer(zlib.decompress(data), dtype=kind)


SHARD = "shard long, ids binary, words binary, sizes binary, docs binary, times binary, lengths binary, n_docs long, n_words long"
ASKED = "query_ids binary, query_sizes binary, query_words binary, query_times binary, query_used binary"


def pack_shard(texts: pd.DataFrame, counts: pd.DataFrame, query_every: int) -> pd.DataFrame:
    """One row with a shard's postings by word, and the words of its queries.

    ``counts`` says how many documents have each word.  A word of one document alone finds nothing and is left out.
    """
    answers = dict(list(counts.groupby("chunk")))
    parts, lengths, begin = [], [], 0
    for chunk in texts.sort_values("chunk").itertuples():
        tokens = read_tokens(chunk.packed, np.asarray(chunk.lengths))
        owners, width = tokens.owners(), len(tokens.words)
        is_word = np.ones(len(owners), dtype=bool)
        is_word[tokens.bounds[1:] - 1] = False  # the end of each text
        keys, times = np.unique(owners[is_word] * width + tokens.word[is_word], return_counts=True)
        used = chunk_counts(answers[chunk.chunk], 1)[keys % width]
        keys, times, used = keys[used > 1], times[used > 1], used[used > 1]
        parts.append(((begin + keys // width).astype("<u4"), tokens.words[keys % width], times.astype("<u4"), used.astype("<u4")))
        lengths.append(np.diff(tokens.bounds) - 1)
        begin += len(lengths[-1])
    docs, words, times, used = (np.concatenate(values) for values in zip(*parts))
    ids, lengths = np.concatenate(texts.sort_values("chunk")["ids"].to_list()).astype(np.int64), np.concatenate(lengths)

    asks = ids % query_every == 0
    of_queries = asks[docs]
    row = {
        "query_ids": packed(ids[asks], "<i8"), "query_sizes": packed(np.bincount(docs[of_queries], minlength=len(ids))[asks], "<u4"),
        "query_words": packed(words[of_queries], "<u8"), "query_times": packed(times[of_queries], "<u4"), "query_used": packed(used[of_queries], "<u4"),
    }
    order = np.argsort(words, kind="stable")
    distinct, sizes = np.unique(words[order], return_counts=True)
    row |= {
        "shard": texts["shard"].iloc[0], "ids": packed(ids, "<i8"), "words": packed(distinct, "<u8"), "sizes": packed(sizes, "<u4"),
        "docs": packed(docs[order], "<u4"), "times": packed(times[order], "<u4"), "lengths": packed(lengths, "<u4"), "n_docs": len(ids), "n_words": lengths.sum(),
    }
    return pd.DataFrame([row])


def merge_queries(asked: pd.DataFrame) -> pd.DataFrame:
    """One row with the queries of several shards."""
    kinds = {"query_ids": "<i8", "query_sizes": "<u4", "query_words": "<u8", "query_times": "<u4", "query_used": "<u4"}
    row = {name: packed(np.concatenate([unpacked(data, kind) for data in asked[name]]), kind) for name, kind in kinds.items()}
    return pd.DataFrame([{"asking": asked["asking"].iloc[0]} | row])


def search_similar(
    docs: DataFrame, query_every: int = 20, results: int = 10, chunks_per_shard: int = 4, id_col: str = "doc_id", text_col: str = "text", chunk_chars: int = 8_000_000
) -> DataFrame:
    """The ``results`` best documents by BM25 for each document whose id is divisible by ``query_every``.

    All words of the query's text count, each as often as it occurs.  Returns ``query_id``, ``rank``
    (from 1), the id found and ``score``; ties go to the smaller id.  A document doesn't find itself, and
    documents that share no word with the query aren't listed.

    NULL and empty texts find nothing and aren't found.  An empty table gives an empty result.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"), F.lit(True).alias("training"))
    chunks = text_table(rows, chunk_chars)
    number = max(1, chunks.count())
    answers = corpus_counts(chunks, number, texts_per_word=True).where("chunk IS NOT NULL")
    # The upper half of a chunk's number is the partition it was read in, the lower half its place there.
    shard = ((F.shiftright("chunk", 32) + F.col("chunk").bitwiseAND(0xFFFFFFFF)) % -(-number // chunks_per_shard)).alias("shard")
    texts = chunks.select(shard, "chunk", "ids", "lengths", "packed").groupBy("shard")
    counts = answers.select(shard, "chunk", "size", "range", "counts").groupBy("shard")
    shards = stored(texts.cogroup(counts).applyInPandas(lambda t, c: pack_shard(t, c, query_every), f"{SHARD}, {ASKED}"), "shards")
    size = shards.agg(F.sum("n_docs"), F.sum("n_words")).first()
    total, mean = size[0] or 0, (size[1] or 0) / (size[0] or 1) or 1.0

    def open_shard(row: tuple) -> Shard:
        times, places = unpacked(row.times, "<u4").astype(float), unpacked(row.docs, "<u4").astype(np.int32)
        norms = K1 * (1 - B + B * unpacked(row.lengths, "<u4") / mean)
        impacts = times * (K1 + 1) / (times + norms[places])
        return sorted_shard(unpacked(row.ids, "<i8"), unpacked(row.words, "<u8"), unpacked(row.sizes, "<u4"), places, impacts)

    def open_queries(row: tuple) -> Queries:
        used = unpacked(row.query_used, "<u4").astype(float)
        weights = np.log1p((total - used + 0.5) / (used + 0.5)) * unpacked(row.query_times, "<u4")
        bounds = np.concatenate([[0], np.cumsum(unpacked(row.query_sizes, "<u4"), dtype=np.int64)])
        return Queries(unpacked(row.query_ids, "<i8"), bounds, unpacked(row.query_words, "<u8"), weights)

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        opened, shard = None, None
        reached: dict[int, np.ndarray] = {}  # each query's last score in a full list of results
        for batch in batches:
            for row in batch.itertuples():
                if row.shard != opened:
                    shard = None  # two don't have to fit in memory
                    opened, shard = row.shard, open_shard(row)
                queries, found = open_queries(row), []
                least = reached.setdefault(row.asking, np.zeros(len(queries.ids)))
                if len(shard.words):
                    for at, (places, scores) in enumerate(shard.best_of_each(queries, results, least.copy())):
                        found += zip([queries.ids[at]] * len(places), shard.ids[places].tolist(), scores.tolist())
                        if len(places) == results:
                            least[at] = max(least[at], scores[-1])
                yield pd.DataFrame(found, columns=["query_id", "id", "score"])

    asking = F.floor(F.col("shard") / SHARDS_ASKING).alias("asking")
    asked = shards.select(asking, *[c for c in shards.columns if c.startswith("query_")])
    asked = stored(asked.groupBy("asking").applyInPandas(merge_queries, f"asking long, {ASKED}"), "queries")
    pairs = shards.select([c for c in shards.columns if not c.startswith("query_")]).hint("shuffle_replicate_nl").crossJoin(asked)
    found = pairs.mapInPandas(search, "query_id long, id long, score double")
    ranked = found.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id")))
    return ranked.where(F.col("rank") <= results).select("query_id", "rank", F.col("id").alias(id_col), "score")
