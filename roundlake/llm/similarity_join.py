"""Documents with nearly equal sets of word runs, found by an exact join on grouped prefixes.

All shingles have one global order, rare ones first.  Two sets as similar as asked for share a shingle
within the first few of each, the prefix.  Documents whose prefixes and sizes agree form a group; pairs of
groups are ruled out by what their members have in common, and only members of the rest are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from hashlib import blake2b

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roundlake.llm.components import component_of, merged_groups, tree_roots
from roundlake.llm.near_dedup import apart, compared
from roundlake.llm.storage import stored
from roundlake.llm.words import shingle_sets, split_words, text_chunks

LISTED = 0.2  # share of all shingles that come first in the order; most prefixes hold no others
PARITY_WORDS = 8  # 64-bit integers
ODD = [f"odd{i}" for i in range(PARITY_WORDS)]
EVEN = [f"even{i}" for i in range(PARITY_WORDS)]
LOOK_BACK = (1, 2, 3, 4)

SETS_SCHEMA = "doc_id long, n long, digest binary, parities array<long>, n_first long, listed array<long>"


def parities(shingles: np.ndarray) -> np.ndarray:
    """For each of 512 classes of shingles, whether their number is odd.

    Every shingle in only one of two sets changes one bit, so sets differ in at least as many shingles as bits.
    """
    classes = (shingles % np.uint64(64 * PARITY_WORDS)).astype(np.int64)
    odd = np.bincount(classes, minlength=64 * PARITY_WORDS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def set_summaries(docs: DataFrame, percent: int, shingle_words: int) -> DataFrame:
    """Size, digest and parities of each set, and the shingles that its prefix is chosen from.

    These are the shingles in the first part of the order (``n_first`` of them), or all if they don't
    fill the prefix.
    """
    limit = np.uint64(int(LISTED * 2**64))

    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part in text_chunks(batch):
                rows = []
                for doc_id, shingles in zip(part["doc_id"], shingle_sets(split_words(part["text"]), shingle_words)):
                    shingles.sort()
                    size, n_first = len(shingles), int(np.searchsorted(shingles, limit))
                    if size:
                        listed = shingles[:n_first] if n_first >= size - -(-percent * size // 100) + 1 else shingles
                        digest = blake2b(shingles.tobytes(), digest_size=16).digest()
                        rows.append((doc_id, size, digest, parities(shingles), n_first, listed.view(np.int64)))
                    else:
                        rows.append((doc_id, 0, None, None, 0, None))
                yield pd.DataFrame(rows, columns=["doc_id", "n", "digest", "parities", "n_first", "listed"])

    return docs.mapInPandas(summarize, SETS_SCHEMA)


def prefixes(sets: DataFrame, percent: int) -> DataFrame:
    """``doc_id`` and the ``prefix`` of each set without its shingles that no other set lists.

    Each item has the ``shingle`` and its place ``at`` in the ordered set, from 0.  Sets without any are left out.
    """
    listed = sets.select("doc_id", F.explode("listed").alias("shingle"))
    shared = listed.groupBy("shingle").agg(F.count("*").alias("sets")).where("sets > 1")
    later = ~F.col("shingle").between(0, int(LISTED * 2**64) - 1)  # hashes are unsigned, columns signed
    items = listed.join(shared, "shingle").select("doc_id", F.struct(later.alias("later"), "sets", "shingle").alias("item"))
    ordered = items.groupBy("doc_id").agg(F.array_sort(F.collect_list("item")).alias("items"), F.count_if(~F.col("item.later")).alias("first"))
    # Shingles of one set only come before the shared ones of their part of the order.
    alone_first, alone = F.col("n_first") - F.col("first"), F.col("n_listed") - F.size("items")
    placed = F.transform(
        "items",
        lambda item, i: F.struct(item["shingle"].alias("shingle"), (i + F.when(item["later"], alone).otherwise(alone_first)).alias("at")),
    )
    sizes = sets.select("doc_id", "n", "n_first", F.size("listed").alias("n_listed"))
    length = F.expr(f"n - CEIL({percent} * n / 100) + 1")
    found = ordered.join(sizes, "doc_id").select("doc_id", F.filter(placed, lambda item: item["at"] < length).alias("prefix"))
    return found.where(F.size("prefix") > 0)


def most_differing(a: str, b: str, percent: int) -> Column:
    """How many shingles may be in only one of two similar sets, at most."""
    total = F.col(f"{a}.n") + F.col(f"{b}.n")
    return total - 2 * F.ceil(percent * total / (100 + percent))


def with_parities(sets: DataFrame) -> DataFrame:
    """Parities as plain columns: the bits that are set in ``odd0``, ... and those that aren't in ``even0``, ..."""
    odd = [F.col("parities")[i].alias(name) for i, name in enumerate(ODD)]
    return sets.select("*", *odd).select("*", *[F.bitwise_not(o).alias(e) for o, e in zip(ODD, EVEN)]).drop("parities")


def never_null(rows: DataFrame) -> DataFrame:
    """Tell Spark that parities are never NULL, which makes comparing them much cheaper."""
    return rows.withColumns({c: F.coalesce(c, F.lit(0).cast("long")) for c in ODD + EVEN})


def surely_differing(a: str, b: str) -> Column:
    """Number of parities that differ between any member of one group and any of the other."""
    bits = F.lit(0)
    for odd, even in zip(ODD, EVEN):
        one, other = (F.col(f"{x}.{odd}").bitwiseAND(F.col(f"{y}.{even}")) for x, y in ((a, b), (b, a)))
        bits = bits + F.bit_count(one.bitwiseOR(other))
    return bits


def grouped(members: DataFrame) -> DataFrame:
    """One row per ``group``: its size ``n``, ``prefix``, and the parities that are odd or even in all members."""
    common = [F.bit_and(c).alias(c) for c in ODD + EVEN]
    return members.groupBy("group").agg(F.first("n").alias("n"), F.first("prefix").alias("prefix"), *common)


def from_trees(roots: DataFrame) -> DataFrame:
    """Name each component (``node``, ``component``) after its smallest member instead of its root."""
    every = roots.union(roots.select("component", "component")).distinct()
    names = every.groupBy("component").agg(F.min("node").alias("name"))
    return stored(every.join(names, "component").select("node", F.col("name").alias("component")), "components")


def similar_sets(
    docs: DataFrame, percent: int = 90, shingle_words: int = 3, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Link documents whose sets of ``shingle_words`` words in a row have a Jaccard similarity of ``percent`` or more.

    Returns one row per input row: the id, ``n_shingles`` (size of its set) and ``component_id`` (the
    smallest id it is linked with, directly or through others; its own without links).

    Documents with equal sets are one class and only its smallest id is compared.  A document first meets
    the first member of its group, a group the first one of each bucket of a shared shingle.  Then all
    others that share a bucket but are not linked yet are compared, so no link between components is
    missed, and large groups of copies need no comparisons of every pair.

    Texts without words (NULL, empty, white space) have an empty set and are linked with nothing.  Texts
    shorter than ``shingle_words`` have one shingle.  Rows that share an id must share the text; each is
    returned.  Further columns are ignored, an empty table gives an empty result.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    every = stored(set_summaries(texts, percent, shingle_words), "sets")
    classes = every.where("digest IS NOT NULL").groupBy("digest").agg(F.min("doc_id").alias("first_id"))
    firsts = classes.select(F.col("first_id").alias("doc_id"))
    sets = stored(every.join(firsts, "doc_id", "left_semi").dropDuplicates(["doc_id"]), "distinct-sets")

    with_prefix = stored(prefixes(sets, percent).join(with_parities(sets.select("doc_id", "n", "parities")), "doc_id"), "prefixes")
    alike = [F.xxhash64(F.lit(seed), "n", "prefix").alias(name) for seed, name in ((1, "s1"), (2, "s2"))]
    signed = with_prefix.select("*", *alike)
    members = stored(signed.join(signed.groupBy("s1", "s2").agg(F.min("doc_id").alias("group")), ["s1", "s2"]).drop("s1", "s2"), "members")
    members = never_null(members)
    groups = stored(grouped(members), "prefix-groups")
    candidates = stored(texts.join(members.select("doc_id"), "doc_id", "left_semi").dropDuplicates(["doc_id"]), "candidate-texts")

    def confirmed(pairs: DataFrame) -> DataFrame:
        """Pairs (a, b) whose full sets are similar."""
        return compared(pairs, candidates, percent, shingle_words).where("similar").select("a", "b")

    def links(pairs: DataFrame) -> DataFrame:
        """The same, after ruling out pairs by their parities."""
        possible = (
            pairs.join(members.alias("x"), F.col("a") == F.col("x.doc_id"))
            .join(members.alias("y"), F.col("b") == F.col("y.doc_id"))
            .where(surely_differing("x", "y") <= most_differing("x", "y", percent))
        )
        return confirmed(possible.select("a", "b"))

    # A group meets the head of its first bucket, its members meet its first one.  The head has the fewest
    # shingles of its own before those it shares, so edited copies of a text meet the least edited one.
    placed = groups.select("group", F.struct(F.col("prefix.at")[0], "group").alias("rank"), F.explode("prefix.shingle").alias("shingle"))
    heads = placed.groupBy("shingle").agg(F.min("rank").alias("head"), F.count("*").alias("groups")).where("groups > 1").select("shingle", "head")
    to_heads = placed.join(heads, "shingle").where("rank != head").select(F.col("group").alias("a"), "head").distinct()
    to_heads = stored(to_heads, "heads")
    to_first = to_heads.groupBy("a").agg(F.min("head").alias("head")).select("a", "head.group")
    to_first = to_first.union(members.where("doc_id != group").select("doc_id", "group"))
    components = from_trees(tree_roots(links(to_first.toDF("a", "b")).selectExpr("a AS node", "b AS parent")))
    components = merged_groups(components, links(apart(to_heads.selectExpr("a", "head.group AS b"), components)))

    # Then groups that share a bucket and are not all linked yet.
    linked = component_of(members.drop("prefix"), "doc_id", components, "component")
    spans = linked.groupBy("group").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    open_groups = stored(groups.join(spans, "group"), "open-groups")
    earlier = [F.get("prefix.shingle", F.col("place") - back).alias(f"earlier{back}") for back in LOOK_BACK]
    spread = never_null(open_groups).select("*", F.posexplode("prefix").alias("place", "item")).select("*", "item.*", *earlier)
    mixed = spread.groupBy("shingle").agg(F.min("low").alias("low"), F.max("high").alias("high")).where("low < high").select("shingle")
    in_mixed = spread.join(mixed, "shingle", "left_semi")
    a, b = in_mixed.alias("a"), in_mixed.alias("b")
    # A pair counts in the bucket of its first common shingle; most others can be told from the ones just before.
    met_earlier = reduce(Column.__or__, [F.coalesce(F.col(f"a.earlier{k}") == F.col(f"b.earlier{k}"), F.lit(False)) for k in LOOK_BACK])
    group_pairs = a.join(
        b,
        (F.col("a.shingle") == F.col("b.shingle"))
        & (F.col("a.group") > F.col("b.group"))
        & (F.least("a.low", "b.low") < F.greatest("a.high", "b.high"))
        & ~met_earlier
        & (100 * F.least("a.n", "b.n") >= percent * F.greatest("a.n", "b.n"))
        & (F.col("a.at") + F.col("b.at") <= most_differing("a", "b", percent))
        & (surely_differing("a", "b") <= most_differing("a", "b", percent))
        & (F.array_intersect("a.prefix.shingle", "b.prefix.shingle")[0] == F.col("a.shingle")),
    ).select(F.col("a.group").alias("group_a"), F.col("b.group").alias("group_b"))
    within = spans.where("low < high").selectExpr("group AS group_a", "group AS group_b")
    x, y = never_null(linked).alias("x"), never_null(linked).alias("y")
    pairs = group_pairs.union(within).join(x, F.col("group_a") == F.col("x.group")).join(
        y,
        (F.col("group_b") == F.col("y.group"))
        & (F.col("x.component") != F.col("y.component"))
        & ((F.col("group_a") != F.col("group_b")) | (F.col("x.doc_id") > F.col("y.doc_id")))
        & (surely_differing("x", "y") <= most_differing("x", "y", percent)),
    ).select(F.col("x.doc_id").alias("a"), F.col("y.doc_id").alias("b"))
    components = merged_groups(components, confirmed(stored(pairs, "member-pairs")))

    found = every.join(classes, "digest", "left").join(components, F.col("first_id") == F.col("node"), "left")
    component = F.coalesce("component", "first_id", "doc_id")
    return found.select(F.col("doc_id").alias(id_col), F.col("n").alias("n_shingles"), component.alias("component_id"))
