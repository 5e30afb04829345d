"""Mix document sources to target weights by weighted fair queueing.

Every source is a queue served in proportion to its weight.  A document's virtual finish
time is the number of words its source has served by then, divided by the source's weight.
Serving all queues up to one common virtual time gives each source its weighted share of the
budget, and a source that runs dry leaves its share to the others.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roundlake.llm.storage import stored

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Words of a text; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(
    sizes: DataFrame, weights: Sequence[float], budget_share: float, max_repeats: int
) -> DataFrame:
    """Per source: its weight, its target in words and the virtual time at which the budget is used up.

    ``sizes`` has ``source`` and ``source_size``.  Weights are dealt to the sources in code-point
    order (NULL last), repeating.  A source can serve at most ``max_repeats`` times its size, so the
    closing time T solves sum(min(weight * T, max_repeats * size)) = budget.  With the sources in the
    order in which they run dry, T is the first solution that no later source contradicts.
    """
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    drying = Window.orderBy("dry_at", "rank")
    everything = Window.partitionBy()
    weight_of = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("rank") % len(weights) + 1).cast("int"))
    queues = (
        sizes.withColumn("rank", F.row_number().over(in_order) - 1)
        .withColumn("weight", weight_of)
        .withColumn("most", F.col("source_size") * F.lit(float(max_repeats)))
        .withColumn("dry_at", F.col("most") / F.col("weight"))
        .withColumn("budget", F.sum("source_size").over(everything) * F.lit(float(budget_share)))
        .withColumn("dry_words", F.sum("most").over(drying) - F.col("most"))
        .withColumn("open_weight", F.sum("weight").over(everything) - F.sum("weight").over(drying) + F.col("weight"))
        .withColumn("candidate", (F.col("budget") - F.col("dry_words")) / F.col("open_weight"))
    )
    first = F.min(F.when(F.col("candidate") <= F.col("dry_at"), F.struct("dry_at", "rank", "candidate"))).over(everything)
    closing = F.coalesce(first["candidate"], F.max("dry_at").over(everything))
    return queues.withColumn("closing_time", closing).select(
        "source", "source_size", "weight", "closing_time",
        F.least(F.col("weight") * F.col("closing_time"), F.col("most")).alias("target"),
    )


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = (3.0, 1.0, 2.0),
    budget_share: float = 1.5,
    max_repeats: int = 2,
    seed: int = 17,
    slices: int = 1024,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """How many words of each document the mix takes.

    Returns one row per input row: the id, ``size`` (words), ``source_size``, ``target`` (words the
    mix wants of the source), ``taken`` (0 up to ``max_repeats`` times ``size``) and ``finish_time``
    (virtual finish time of the first copy), in order of ``finish_time``.  The document in service
    when the budget is used up is taken in part, so each source meets its target to the word.

    Documents are queued in the order of a seeded hash of their id, so reruns agree.  Running totals
    are built from ``slices`` hash ranges per source, so no task has to hold a whole source.
    NULL and empty texts have size 0 and are never taken; NULL is a source of its own; repeated rows
    are queued one after the other.  An empty table gives an empty result.
    """
    shuffled = F.xxhash64(F.lit(seed), F.col(id_col))
    sized = stored(
        docs.select(
            F.col(id_col).alias("id"), F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size"),
            shuffled.alias("place"), F.pmod(F.shiftright(shuffled, 20), F.lit(slices)).alias("slice"),
        ),
        "mix-sizes",
    )
    slice_sizes = sized.groupBy("source", "slice").agg(F.sum("size").alias("slice_size"))
    totals = slice_sizes.groupBy("source").agg(F.sum("slice_size").alias("source_size"))
    targets = source_targets(totals, weights, budget_share, max_repeats)
    before = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        slice_sizes.withColumn("offset", F.coalesce(F.sum("slice_size").over(before), F.lit(0)))
        .alias("o")
        .join(targets.alias("t"), F.col("o.source").eqNullSafe(F.col("t.source")))
        .select("o.source", "slice", "offset", "source_size", "weight", "closing_time", "target")
    )
    in_slice = Window.partitionBy("d.source", "d.slice").orderBy("place", "id", "size").rowsBetween(Window.unboundedPreceding, 0)
    queued = (
        sized.alias("d")
        .join(offsets.alias("o"), F.col("d.source").eqNullSafe(F.col("o.source")) & (F.col("d.slice") == F.col("o.slice")))
        .withColumn("served", F.col("offset") + F.sum("size").over(in_slice))
    )
    wanted = F.round("target").cast("long")
    taken = sum(
        (
            F.greatest(F.lit(0), F.least(F.col("size"), wanted - F.col("served") + F.col("size") - F.lit(copy) * F.col("source_size")))
            for copy in range(max_repeats)
        ),
        F.lit(0),
    )
    return queued.select(
        F.col("id").alias(id_col), "size", "source_size", "target",
        taken.cast("long").alias("taken"), (F.col("served") / F.col("weight")).alias("finish_time"),
    ).orderBy("finish_time", id_col)


def mixed_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", whole_texts: bool = False, **settings) -> DataFrame:
    """The documents of the mix: a text taken twice comes twice, one taken in part keeps its first words.

    Columns are those of ``docs``.  Takes the settings of ``mix_sources``.  Words taken from rows that
    share an id are spread evenly over these rows.  A cut text has its words joined by single spaces.
    With ``whole_texts`` no text is cut: one that would be taken in part comes whole or not at all,
    whichever is nearer, so sources meet their targets nearly.
    """
    shares = (
        mix_sources(docs, id_col=id_col, text_col=text_col, **settings)
        .groupBy(F.col(id_col).alias("id"))
        .agg(F.floor(F.sum("taken") / F.count("*")).alias("taken"), F.max("size").alias("size"))
        .where("taken > 0")
    )
    if whole_texts:
        shares = shares.withColumn("taken", F.round(F.try_divide("taken", "size")).cast("long") * F.col("size")).where("taken > 0")
    doc_text = F.col("doc")[text_col]
    rest = F.col("taken") - F.col("copy") * F.col("size")
    first_words = F.array_join(F.slice(F.regexp_extract_all(doc_text, F.lit(WORD), F.lit(0)), F.lit(1), rest.cast("int")), " ")
    return (
        docs.select(F.struct("*").alias("doc"))
        .join(shares, F.col("doc")[id_col].eqNullSafe(F.col("id")))
        .withColumn("copy", F.explode(F.sequence(F.lit(0), F.expr("cast((taken - 1) div size as int)"))))
        .withColumn("mixed_text", F.when(rest >= F.col("size"), doc_text).otherwise(first_words))
        .select(*[F.col("mixed_text").alias(c) if c == text_col else F.col("doc")[c].alias(c) for c in docs.columns])
    )
