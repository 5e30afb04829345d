"""Prefix trie of conversations: which openings they share, and how much text is repeated that way.

Totals of subtrees are summed in bands of a fixed number of levels.  A node is counted for its ancestors
within its band only.  Then the totals of the nodes that start a band, complete from the deepest band up,
are counted for their ancestors in the band above.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from hashlib import sha256

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roundlake.llm.storage import stored

KEY = ["k1", "k2"]  # two hashes of all turns from the start up to a node; both 0 at the root


def conversation_prefixes(turns: DataFrame, conversations: DataFrame, height: int) -> DataFrame:
    """One row per conversation and number of leading turns (``depth``), from 0 on.

    ``above`` lists the node's ancestors in its band, or those in the band above if it starts one.
    ``ends`` tells whether the conversation has no further turn.
    """
    said = [F.coalesce(c, F.lit("")) for c in ("role", "text")]
    hashes = [F.xxhash64(F.lit(seed), *said).alias(name) for seed, name in ((1, "t1"), (2, "t2"))]
    said_turns = turns.where("conv_id IS NOT NULL").select(
        "conv_id", F.lit(True).alias("is_turn"), "turn", *hashes, F.length(said[1]).cast("long").alias("chars")
    )
    starts = conversations.selectExpr("conv_id", "false", "CAST(NULL AS LONG)", "0L", "0L", "0L")
    in_order = Window.partitionBy("conv_id").orderBy("is_turn", "turn", "t1", "t2")
    placed = said_turns.union(starts).select(
        "*", (F.row_number().over(in_order) - 1).alias("depth"), F.lead("chars").over(in_order).isNull().alias("ends")
    )
    # Turns are hashed with their places, so their order matters although the hashes are combined by XOR.
    upto = Window.partitionBy("conv_id").orderBy("depth")
    keys = [F.bit_xor(F.when(F.col("is_turn"), F.xxhash64("depth", t)).otherwise(0)).over(upto) for t in ("t1", "t2")]
    keyed = placed.select("conv_id", "depth", "chars", "ends", *[key.alias(name) for key, name in zip(keys, KEY)])
    recent = keyed.withColumn("recent", F.collect_list(F.struct(*KEY)).over(upto.rowsBetween(-height, -1)))
    wanted = f"IF(depth % {height} > 0, depth % {height}, size(recent))"
    return recent.withColumn("above", F.expr(f"slice(recent, size(recent) - {wanted} + 1, {wanted})")).drop("recent")


def totals_of_ancestors(nodes: DataFrame) -> DataFrame:
    """Count each node's ``leaves`` and ``saved`` for all nodes in ``above``, and the node as a child of the last one."""
    spread = nodes.select("leaves", "saved", F.size("above").alias("n"), F.posexplode("above").alias("at", "node"))
    return spread.select("node.*", "leaves", "saved", (F.col("at") == F.col("n") - 1).cast("long").alias("children"))


def summed(totals: DataFrame) -> DataFrame:
    return totals.groupBy(*KEY).agg(*[F.sum(c).alias(c) for c in ("leaves", "saved", "children")])


def subtree_totals(nodes: DataFrame, height: int) -> DataFrame:
    """Leaves, saved text and children of every node, from rows with the node's own ``leaves`` and ``saved``."""
    own = nodes.select(*KEY, "leaves", "saved", F.lit(0).cast("long").alias("children"))
    in_bands = stored(summed(own.union(totals_of_ancestors(nodes.where(f"depth % {height} > 0")))), "band-totals")
    band_starts = nodes.where(f"depth > 0 AND depth % {height} = 0").select("depth", *KEY, "above").join(in_bands, KEY)
    deepest = nodes.agg(F.max("depth")).first()[0] or 0
    complete = []
    for depth in range(deepest // height * height, 0, -height):
        band = band_starts.where(F.col("depth") == depth).select(*KEY, "above", "leaves", "saved")
        if complete:
            below = complete[-1].groupBy(F.col("above")[0].alias("node")).agg(F.sum("leaves").alias("l"), F.sum("saved").alias("s"))
            band = band.join(below.select("node.*", "l", "s"), KEY, "left").select(
                *KEY, "above", *[(F.col(c) + F.coalesce(more, F.lit(0))).alias(c) for c, more in (("leaves", "l"), ("saved", "s"))]
            )
        complete.append(stored(band, "band-starts"))
    if not complete:
        return in_bands
    return summed(in_bands.union(totals_of_ancestors(reduce(DataFrame.union, complete))))


def digests_of_ends(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ids of the conversations that end at each node, in order and joined by commas.

    Ids are joined in batches of a global sort, so a node where very many conversations end is dealt over
    many tasks; only hashing the joined ids goes through one, as a stream.
    """

    def join(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch.assign(ids=batch["conv_id"].astype(str)).groupby(KEY, sort=False)
            yield texts.agg(first=("conv_id", "first"), ids=("ids", ",".join)).reset_index()

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        node, state = None, None
        for batch in batches:
            done = []
            for k1, k2, ids in zip(batch["k1"], batch["k2"], batch["ids"]):
                if (k1, k2) == node:
                    state.update(b",")
                else:
                    if node:
                        done.append((*node, state.hexdigest()))
                    node, state = (k1, k2), sha256()
                state.update(ids.encode())
            yield pd.DataFrame(done, columns=[*KEY, "ends_sha256"])
        if node:
            yield pd.DataFrame([(*node, state.hexdigest())], columns=[*KEY, "ends_sha256"])

    in_order = ends.repartitionByRange(*KEY, "conv_id").sortWithinPartitions(*KEY, "conv_id")
    joined = in_order.mapInPandas(join, "k1 long, k2 long, first long, ids string")
    return joined.repartition(*KEY).sortWithinPartitions(*KEY, "first").mapInPandas(digest, "k1 long, k2 long, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, height: int = 32) -> DataFrame:
    """The trie of all conversations in ``turns`` (conv_id, turn, role, text), one row per node.

    A node is a distinct sequence of leading turns, each a role and a text; the root is the empty one.
    Its members are the conversations that start with it.  The columns: ``conv_id`` (smallest member),
    ``depth`` (turns), ``parent_conv_id`` (that of its parent; NULL for the root), ``n_convs`` (members),
    ``n_children``, ``n_leaves`` (childless nodes in its subtree, itself included), ``saved_chars``
    (length of text in its subtree that members repeat after another one) and ``ends_sha256`` (digest
    of the members without further turns).  (conv_id, depth) identifies a node.

    Turns go by ``turn``, NULL first; equal ones go in a fixed order and repeated rows count as turns.  NULL roles
    and texts count as empty.  Rows without a conv_id are left out, further columns are ignored.  ``conversations`` (conv_id) may
    add conversations without turns.  Without any conversation the result is empty.  A node is counted for
    up to ``height`` ancestors at once, and the number of steps is the longest conversation over ``height``.
    """
    ids = turns.select("conv_id") if conversations is None else turns.select("conv_id").union(conversations.select("conv_id"))
    prefixes = stored(conversation_prefixes(turns, ids.where("conv_id IS NOT NULL").distinct(), height), "prefixes")
    members = prefixes.groupBy("depth", *KEY).agg(
        F.min("conv_id").alias("conv_id"),
        F.count("*").alias("n_convs"),
        F.first("chars").alias("chars"),
        F.first("above").alias("above"),
        F.min("ends").cast("long").alias("leaves"),
    )
    nodes = stored(members.withColumn("saved", (F.col("n_convs") - 1) * F.col("chars")), "nodes")
    parents = nodes.select(F.struct(*KEY).alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    found = (
        nodes.select("depth", *KEY, "conv_id", "n_convs", F.try_element_at("above", F.lit(-1)).alias("parent"))
        .join(parents, "parent", "left")
        .join(subtree_totals(nodes, height), KEY)
        .join(digests_of_ends(prefixes.where("ends").select(*KEY, "conv_id")), KEY, "left")
    )
    return found.select(
        "conv_id",
        F.col("depth").cast("long").alias("depth"),
        "parent_conv_id",
        "n_convs",
        F.col("children").alias("n_children"),
        F.col("leaves").alias("n_leaves"),
        F.col("saved").alias("saved_chars"),
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )
