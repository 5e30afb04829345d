"""Near-duplicate documents by b-bit MinHash.

A document is the set of its runs of five words.  Documents whose minima agree in a whole band become
candidates.  Their similarity is first estimated by counting equal low bits of the packed minima,
corrected for chance agreement, and then confirmed on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roundlake.llm.components import component_of, merged_groups, tree_roots
from roundlake.llm.storage import stored
from roundlake.llm.words import mix, shingle_sets, split_words, text_chunks

ROWS = 5  # minima in a band
BANDS = 38  # a pair of similarity 0.75 shares a band with probability 0.99997
LOW_BITS = 2  # bits kept of each minimum
MINIMA = 640  # the first BANDS * ROWS make the bands, all make the estimate: its standard error is 0.02
PLANE_WORDS = MINIMA // 64
SMALL_SET = 20  # sets up to this size are compared without an estimate

# One random multiplier, offset and seed for each minimum.
_random = np.random.default_rng(20_111)
_draws = _random.integers(0, 1 << 32, size=(2, MINIMA), dtype=np.uint32)
MULTIPLIERS, OFFSETS = _draws[0] | np.uint32(1), _draws[1]
SEEDS = _random.integers(0, 1 << 64, size=MINIMA, dtype=np.uint64)

SKETCH_SCHEMA = "doc_id long, n_shingles long, digest binary, low_bits array<long>, bands array<long>"


def minima(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of each hash function over a set of shingles."""
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(MINIMA, 0xFFFFFFFF, dtype=np.uint32)
    for begin in range(0, len(values), 256):
        part = values[begin : begin + 256]
        np.minimum(least, (MULTIPLIERS[:, None] * part[None, :] + OFFSETS[:, None]).min(axis=1), out=least)
    return least


def pack_low_bits(least: np.ndarray) -> np.ndarray:
    """The low bits of the minima, all lowest bits first, then all second ones, as 64-bit integers.

    Each minimum is mixed with its own seed first.  The low bits of a product depend only on the low bits
    of its factors, so two shingles would otherwise agree by chance in all minima or in none.
    """
    mixed = mix(least.astype(np.uint64) ^ SEEDS)
    planes = [np.packbits(((mixed >> np.uint64(bit)) & np.uint64(1)).astype(np.uint8)) for bit in range(LOW_BITS)]
    return np.concatenate(planes).view(np.int64)


def band_keys(least: np.ndarray) -> np.ndarray:
    rows = least[: BANDS * ROWS].reshape(BANDS, ROWS).astype(np.uint64)
    keys = np.arange(1, BANDS + 1, dtype=np.uint64)
    for column in range(ROWS):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + rows[:, column])
    return keys.view(np.int64)


def sketches(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): set size, digest of the set, packed low bits and band keys."""

    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part in text_chunks(batch):
                rows = []
                for doc_id, shingles in zip(part["doc_id"], shingle_sets(split_words(part["text"]), shingle_words)):
                    if len(shingles):
                        least = minima(shingles)
                        digest = blake2b(shingles.tobytes(), digest_size=16).digest()
                        rows.append((doc_id, len(shingles), digest, pack_low_bits(least), band_keys(least)))
                    else:
                        rows.append((doc_id, 0, None, None, None))
                yield pd.DataFrame(rows, columns=["doc_id", "n_shingles", "digest", "low_bits", "bands"])

    return docs.mapInPandas(sketch, SKETCH_SCHEMA)


def estimated_similarity(one: Column, other: Column) -> Column:
    """Similarity from the share of minima whose low bits all agree, less those that agree by chance."""
    differing = F.lit(0)
    for word in range(PLANE_WORDS):
        unequal = F.lit(0).cast("long")
        for bit in range(LOW_BITS):
            at = bit * PLANE_WORDS + word
            unequal = unequal.bitwiseOR(one[at].bitwiseXOR(other[at]))
        differing = differing + F.bit_count(unequal)
    chance = 0.5**LOW_BITS
    return ((1 - differing / MINIMA) - chance) / (1 - chance)


def looks_similar(a: str, b: str, least: float) -> Column:
    """Whether the estimate reaches ``least``; small sets always pass, as comparing them costs little."""
    is_small = F.greatest(f"{a}.n", f"{b}.n") <= SMALL_SET
    return is_small | (estimated_similarity(F.col(f"{a}.low_bits"), F.col(f"{b}.low_bits")) >= least)


def compared(pairs: DataFrame, texts: DataFrame, percent: int, shingle_words: int) -> DataFrame:
    """The ``pairs`` (a, b) with ``common``, how many shingles their full sets share, and whether they are ``similar``."""
    both = (
        pairs.join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a")
        .join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b")
    )

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part in text_chunks(batch, "text_a"):
                rows = []
                lefts, rights = (shingle_sets(split_words(part[c]), shingle_words) for c in ("text_a", "text_b"))
                for a, b, left, right in zip(part["a"], part["b"], lefts, rights):
                    common = len(np.intersect1d(left, right, assume_unique=True))
                    rows.append((a, b, common, 100 * common >= percent * (len(left) + len(right) - common)))
                yield pd.DataFrame(rows, columns=["a", "b", "common", "similar"])

    return both.mapInPandas(compare, "a long, b long, common long, similar boolean")


def could_be_similar(a: str, b: str, percent: int) -> Column:
    """Whether two sets can reach the similarity, given what each shares with its ``reference`` set.

    If both were compared with the same set, they share no more than the smaller of their parts within
    it and the smaller of their parts outside it.
    """
    one, other = ({c: F.col(f"{side}.{c}") for c in ("n", "reference", "common")} for side in (a, b))
    most = F.least(one["common"], other["common"]) + F.least(one["n"] - one["common"], other["n"] - other["common"])
    return (one["reference"] != other["reference"]) | (100 * most >= percent * (one["n"] + other["n"] - most))


def apart(pairs: DataFrame, groups: DataFrame) -> DataFrame:
    """The pairs (a, b) whose members lie in different groups."""
    both = component_of(component_of(pairs, "a", groups, "group_a"), "b", groups, "group_b")
    return both.where("group_a != group_b").select("a", "b")


def near_duplicates(
    docs: DataFrame,
    percent: int = 75,
    shingle_words: int = 5,
    tolerance: float = 0.085,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Group documents linked by a Jaccard similarity of ``percent`` or more.

    Returns one row per input row: the id, ``n_shingles`` (size of its set), ``component_id`` (the
    smallest id it is linked with, directly or through others) and ``kept`` (whether that is its own).

    Documents with equal sets are one class and only its smallest id is compared with others.  Members
    of a band bucket are compared with its smallest one, the hub.  Then members of the same bucket that
    still lie in different groups are compared with one another, so no candidate is left out, and large
    groups of copies need no comparisons within the group.  ``tolerance`` is how far an
    estimate may lie below the threshold before a pair is dropped unseen (over four standard errors).

    Texts without words (NULL, empty, white space) have an empty set and are linked with nothing.
    Shorter texts than ``shingle_words`` have one shingle.  Rows that share an id must share the text;
    each is returned.  An empty table gives an empty result.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    every = stored(sketches(texts, shingle_words), "sketches")
    classes = every.where("digest IS NOT NULL").groupBy("digest").agg(F.min("doc_id").alias("first_id"))
    members = every.select("doc_id", "n_shingles", "digest").join(classes, "digest", "left")
    first = stored(
        every.join(classes.select(F.col("first_id").alias("doc_id")), "doc_id", "left_semi").dropDuplicates(["doc_id"]),
        "class-sketches",
    )

    placed = first.select("doc_id", F.explode("bands").alias("band"))
    hubs = placed.groupBy("band").agg(F.min("doc_id").alias("hub"), F.max("doc_id").alias("last")).where("hub < last").select("band", "hub")
    buckets = stored(placed.join(hubs, "band"), "buckets")
    sketched = first.select("doc_id", F.col("n_shingles").alias("n"), "low_bits", "bands")
    sizes_and_bits = sketched.drop("bands")
    in_buckets = stored(texts.join(buckets.select("doc_id").distinct(), "doc_id", "left_semi").dropDuplicates(["doc_id"]), "candidate-texts")

    def likely(pairs: DataFrame) -> DataFrame:
        """Candidates that the set sizes and packed bits don't rule out."""
        a, b = sizes_and_bits.alias("a"), sizes_and_bits.alias("b")
        joined = pairs.alias("p").join(a, F.col("p.a") == F.col("a.doc_id")).join(b, F.col("p.b") == F.col("b.doc_id"))
        sizes_fit = 100 * F.least("a.n", "b.n") >= percent * F.greatest("a.n", "b.n")
        return joined.where(sizes_fit & looks_similar("a", "b", percent / 100 - tolerance)).select("p.a", "p.b")

    # Each document first meets the smallest hub of its buckets, then the hubs it isn't grouped with yet.
    to_hubs = buckets.where("doc_id != hub").select(F.col("doc_id").alias("a"), F.col("hub").alias("b"))
    first_hub = to_hubs.groupBy("a").agg(F.min("b").alias("b"))
    met = stored(compared(first_hub, in_buckets, percent, shingle_words), "first-hubs")
    groups = tree_roots(met.where("similar").select(F.col("a").alias("node"), F.col("b").alias("parent")))
    others = likely(apart(to_hubs, groups).distinct())
    groups = merged_groups(groups, compared(others, in_buckets, percent, shingle_words).where("similar"))

    # Then the members of a bucket that still belong to different groups meet one another.  Those of the
    # bucket's largest group only meet the members outside it, so a large group costs no pairs of its own.
    grouped = stored(component_of(buckets, "doc_id", groups, "component"), "grouped-buckets")
    parts = grouped.groupBy("band", "component").agg(F.count("*").alias("size"))
    largest = parts.groupBy("band").agg(F.max(F.struct("size", "component")).alias("top"), F.sum("size").alias("members"))
    mixed = largest.where("top.size < members AND members > 2").select("band", F.col("top.component").alias("main"))
    references = met.select(F.col("a").alias("doc_id"), F.col("b").alias("met"), "common")
    open_buckets = (
        grouped.where("doc_id != hub")
        .join(mixed, "band")
        .join(sketched, "doc_id")
        .join(references, "doc_id", "left")
        .select("*", F.coalesce("met", "doc_id").alias("reference"), F.coalesce("common", "n").alias("shared"))
        .drop("met", "common")
        .withColumnRenamed("shared", "common")
    )
    a, b = open_buckets.where("component != main").alias("a"), open_buckets.alias("b")
    rest = a.join(
        b,
        (F.col("a.band") == F.col("b.band"))
        & (F.col("a.component") != F.col("b.component"))
        & ((F.col("b.component") == F.col("b.main")) | (F.col("a.doc_id") > F.col("b.doc_id")))
        & (100 * F.least("a.n", "b.n") >= percent * F.greatest("a.n", "b.n"))
        & could_be_similar("a", "b", percent)
        & looks_similar("a", "b", percent / 100 - tolerance)
        & (F.array_intersect("a.bands", "b.bands")[0] == F.col("a.band")),  # once, in the first shared bucket
    ).select(F.col("a.doc_id").alias("a"), F.col("b.doc_id").alias("b"))
    groups = merged_groups(groups, compared(stored(rest, "pairs"), in_buckets, percent, shingle_words).where("similar"))

    found = members.join(groups, F.col("first_id") == F.col("node"), "left")
    component = F.coalesce("component", "first_id", "doc_id")
    return found.select(
        F.col("doc_id").alias(id_col), "n_shingles", component.alias("component_id"), (F.col("doc_id") == component).alias("kept")
    )
