"""Score texts with an interpolated word-pair language model.

The probability of a word mixes its maximum-likelihood estimates after the previous word, by itself,
and the uniform one.  The mixture depends on how often the previous word was seen (deleted
interpolation).  Its weights are learned by expectation-maximisation on counts from which each text's
own words are deleted.

Texts are kept in compressed chunks.  A chunk asks for the corpus counts of its distinct words and
pairs, sorted by hash and cut into ranges.  A task adds up one range over all chunks and answers each
chunk in the order it asked, so the counts are never held in one place.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roundlake.llm.storage import stored
from roundlake.llm.words import BASE, mix, split_words, text_chunks

END = np.uint64(0x5851F42D4C957F2D)  # the token after the last word, and the context of the first
GRAM_BYTES = 6  # of a hash within its range
CONTEXTS = 24  # context-frequency buckets: unseen, then one for each power of two
STEPS = 8  # logarithmic steps per octave in the table that weights are learned from


@dataclass
class Tokens:
    """Tokens of a chunk, each text closed by END, with the distinct words and pairs they use."""

    bounds: np.ndarray
    words: np.ndarray  # distinct hashes, ascending
    word: np.ndarray  # each token's place in ``words``
    context: np.ndarray  # place of the token before it; END's for a first token
    pairs: np.ndarray
    pair: np.ndarray

    def owners(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def read_tokens(packed: bytes, lengths: np.ndarray) -> Tokens:
    data = zlib.decompress(packed)
    ends = np.cumsum(lengths)
    words = split_words([data[end - size : end].decode("utf-8", "surrogatepass") for end, size in zip(ends.tolist(), lengths.tolist())])
    tokens = np.insert(words.hashes, words.bounds[1:], END)
    bounds = words.bounds + np.arange(len(words.bounds))
    before = np.roll(tokens, 1)
    before[bounds[:-1]] = END
    distinct, word = np.unique(tokens, return_inverse=True)
    pairs, pair = np.unique(mix(before * np.uint64(BASE) + tokens), return_inverse=True)
    return Tokens(bounds, distinct, word, np.searchsorted(distinct, before), pairs, pair)


def text_table(docs: DataFrame, most_chars: int) -> DataFrame:
    """Chunks of compressed texts with their ids and whether the model learns from them."""

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for part in text_chunks(batch, most_chars=most_chars):
                texts = [t.encode("utf-8", "surrogatepass") if isinstance(t, str) else b"" for t in part["text"]]
                row = (number, part["doc_id"].to_list(), part["training"].to_list(), [len(t) for t in texts], zlib.compress(b"".join(texts), 2))
                yield pd.DataFrame([row], columns=["chunk", "ids", "training", "lengths", "packed"])
                number += 1

    schema = f"chunk long, ids array<{docs.schema['doc_id'].dataType.simpleString()}>, training array<boolean>, lengths array<long>, packed binary"
    return stored(docs.mapInPandas(pack, schema), "text-chunks")


def range_starts(grams: np.ndarray, ranges: int) -> np.ndarray:
    """Where each of ``ranges`` equal ranges of hash values begins in sorted hashes, and the end."""
    edges = np.array([(i << 64) // ranges for i in range(ranges)], dtype=np.uint64)
    return np.append(np.searchsorted(grams, edges), len(grams))


def corpus_counts(chunks: DataFrame, ranges: int, texts_per_word: bool = False) -> DataFrame:
    """The training counts of every chunk's words (size 1) and pairs (size 2), per range of hashes.

    With ``texts_per_word``, only words are counted, once for each text that has them.

    ``counts`` are in the order of the chunk's own sorted hashes.  Each range also gives one row without
    a chunk: its tokens and its distinct grams in the training texts.
    """

    def ask(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                tokens = read_tokens(row.packed, np.asarray(row.lengths))
                learns = np.repeat(np.asarray(row.training, dtype=float), np.diff(tokens.bounds))
                rows = []
                asked_for = [(1, tokens.words, tokens.word, learns), (2, tokens.pairs, tokens.pair, learns)]
                if texts_per_word:
                    used = np.unique(tokens.owners() * len(tokens.words) + tokens.word)
                    asked_for = [(1, tokens.words, used % len(tokens.words), np.asarray(row.training, dtype=float)[used // len(tokens.words)])]
                for size, grams, place, times in asked_for:
                    counts = np.bincount(place, weights=times, minlength=len(grams)).astype("<u4")
                    starts = range_starts(grams, ranges)
                    for number in np.flatnonzero(np.diff(starts)).tolist():
                        part = slice(starts[number], starts[number + 1])
                        offsets = grams[part] - np.uint64((number << 64) // ranges)
                        short = (offsets >> np.uint64(shift)).astype("<u8").view(np.uint8).reshape(-1, 8)[:, :GRAM_BYTES]
                        rows.append((size, number, row.chunk, short.tobytes(), zlib.compress(counts[part].tobytes(), 1)))
                yield pd.DataFrame(rows, columns=["size", "range", "chunk", "grams", "counts"])

    def answer(asked: pd.DataFrame) -> pd.DataFrame:
        wide = [np.frombuffer(g, dtype=np.uint8).reshape(-1, GRAM_BYTES) for g in asked["grams"]]
        grams = np.zeros((sum(map(len, wide)), 8), dtype=np.uint8)
        grams[:, :GRAM_BYTES] = np.concatenate(wide)
        counts = np.concatenate([np.frombuffer(zlib.decompress(c), dtype="<u4") for c in asked["counts"]])
        distinct, place = np.unique(grams.view("<u8").ravel(), return_inverse=True)
        totals = np.bincount(place, weights=counts, minlength=len(distinct)).astype("<u8")
        size, number = asked["size"].iloc[0], asked["range"].iloc[0]
        parts = np.split(totals[place], np.cumsum([len(w) for w in wide])[:-1])
        rows = [(size, number, chunk, zlib.compress(part.tobytes(), 1), None, None) for chunk, part in zip(asked["chunk"], parts)]
        rows.append((size, number, None, None, int(totals.sum()), int((totals > 0).sum())))
        return pd.DataFrame(rows, columns=["size", "range", "chunk", "counts", "tokens", "distinct"]).astype({"chunk": "Int64", "tokens": "Int64", "distinct": "Int64"})

    # Hashes within a range have fewer leading bits; what is kept are their next 48.
    shift = max(0, 64 - (ranges.bit_length() - 1) - 8 * GRAM_BYTES)
    asked = chunks.select("chunk", "training", "lengths", "packed").mapInPandas(ask, "size int, range int, chunk long, grams binary, counts binary")
    answers = asked.groupBy("size", "range").applyInPandas(answer, "size int, range int, chunk long, counts binary, tokens long, distinct long")
    return stored(answers, "corpus-counts")


def chunk_counts(answers: pd.DataFrame, size: int) -> np.ndarray:
    rows = answers[answers["size"] == size].sort_values("range")
    return np.concatenate([np.frombuffer(zlib.decompress(c), dtype="<u8") for c in rows["counts"]]).astype(float)


def context_bucket(counts: np.ndarray) -> np.ndarray:
    """0 for unseen contexts, then 1 + the whole part of log2 of the count."""
    return np.minimum(np.where(counts > 0, 1 + np.log2(np.maximum(counts, 1)), 0).astype(np.int64), CONTEXTS - 1)


def share(part: np.ndarray, whole: np.ndarray | float) -> np.ndarray:
    return np.where(whole > 0, part / np.maximum(whole, 1), 0.0)


def held_out_cells(tokens: Tokens, training: np.ndarray, words: np.ndarray, pairs: np.ndarray, total: int) -> pd.DataFrame:
    """Training tokens by context bucket and by both estimates, after deleting the counts of their own text."""
    owners = tokens.owners()
    learns = np.asarray(training, dtype=bool)[owners]

    def without_own(place: np.ndarray, counts: np.ndarray, asked: np.ndarray) -> np.ndarray:
        width = len(counts)
        keys, times = np.unique(owners * width + place, return_counts=True)
        wanted = owners * width + asked
        at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
        return counts[asked] - np.where(keys[at] == wanted, times[at], 0)

    context = without_own(tokens.word, words, tokens.context)[learns]
    word = without_own(tokens.word, words, tokens.word)[learns]
    pair = without_own(tokens.pair, pairs, tokens.pair)[learns]
    own_size = np.diff(tokens.bounds)[owners][learns]

    def level(p: np.ndarray) -> np.ndarray:  # -1 for 0
        return np.where(p > 0, np.round(-np.log2(np.where(p > 0, p, 1)) * STEPS), -1).astype(np.int64)

    cells = pd.DataFrame({"context": context_bucket(context), "pair": level(share(pair, context)), "word": level(share(word, total - own_size))})
    return cells.value_counts().rename("times").reset_index()


def fit_mixture(cells: pd.DataFrame, distinct: int, rounds: int = 60) -> np.ndarray:
    """Weights of the pair, word and uniform estimates for each context bucket, by expectation-maximisation."""
    weights = np.full((CONTEXTS, 3), 1 / 3)
    chances = [np.where(cells[c] >= 0, 2.0 ** (-cells[c].to_numpy(float) / STEPS), 0.0) for c in ("pair", "word")]
    estimates = np.column_stack([*chances, np.full(len(cells), 1 / (distinct + 1))])
    context, times = cells["context"].to_numpy(np.int64), cells["times"].to_numpy(float)
    for _ in range(rounds if len(cells) else 0):
        parts = weights[context] * estimates
        parts *= (times / parts.sum(axis=1))[:, None]
        sums = np.column_stack([np.bincount(context, parts[:, i], CONTEXTS) for i in range(3)]) + 0.1
        weights = sums / sums.sum(axis=1, keepdims=True)
    weights[0, 0] = 0  # nothing is known after an unseen context
    return weights / weights.sum(axis=1, keepdims=True)


def score_texts(
    docs: DataFrame, training: str = "training", most_chars: int = 8_000_000, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Log10 probability of every whole text under a model of the rows where ``training`` is true.

    Returns the id, ``n_tokens`` (words and one end), ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` (add-one word frequencies) and ``score`` (this model).  All training
    texts are counted, and all of them shape the mixture weights, so the scores don't depend on how the
    rows are partitioned.

    NULL and empty texts consist of the end token.  NULL in ``training`` counts as false.  Without
    training texts all tokens are unknown and scores are 0.  Repeated rows are counted and scored each.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"), F.coalesce(F.col(training), F.lit(False)).alias("training"))
    chunks = text_table(rows, most_chars)
    answers = corpus_counts(chunks, max(1, chunks.count()))
    totals = answers.where("chunk IS NULL AND size = 1").agg(F.sum("tokens"), F.sum("distinct")).first()
    total, distinct = (int(totals[0] or 0), int(totals[1] or 0))
    asked = answers.where("chunk IS NOT NULL").select("chunk", "size", "range", "counts")

    def read(texts: pd.DataFrame, counts: pd.DataFrame) -> tuple[Tokens, np.ndarray, np.ndarray]:
        tokens = read_tokens(texts["packed"].iloc[0], np.asarray(texts["lengths"].iloc[0]))
        return tokens, chunk_counts(counts, 1), chunk_counts(counts, 2)

    def observe(texts: pd.DataFrame, counts: pd.DataFrame) -> pd.DataFrame:
        tokens, words, pairs = read(texts, counts)
        return held_out_cells(tokens, texts["training"].iloc[0], words, pairs, total)

    def score(texts: pd.DataFrame, counts: pd.DataFrame) -> pd.DataFrame:
        tokens, words, pairs = read(texts, counts)
        word, context = words[tokens.word], words[tokens.context]
        mixed = weights[context_bucket(context)]
        chance = mixed[:, 0] * share(pairs[tokens.pair], context) + mixed[:, 1] * share(word, total) + mixed[:, 2] / (distinct + 1)
        base = np.log10((word + 1) / (total + distinct + 1))
        begins = tokens.bounds[:-1]
        return pd.DataFrame(
            {
                "doc_id": texts["ids"].iloc[0], "n_tokens": np.diff(tokens.bounds), "n_known": np.add.reduceat((word > 0).astype(np.int64), begins),
                "train_tokens": total, "base_score": np.add.reduceat(base, begins), "score": np.add.reduceat(np.log10(chance), begins),
            }
        )

    together = chunks.groupBy("chunk").cogroup(asked.groupBy("chunk"))
    held_out = together.applyInPandas(observe, "context long, pair long, word long, times long")
    cells = held_out.groupBy("context", "pair", "word").agg(F.sum("times").alias("times")).toPandas()
    weights = fit_mixture(cells, distinct) if total else np.tile([0.0, 0.0, 1.0], (CONTEXTS, 1))
    schema = f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return together.applyInPandas(score, schema).withColumnRenamed("doc_id", id_col)
