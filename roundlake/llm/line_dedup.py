"""Remove boilerplate lines that many distinct sites carry.

A line is boilerplate when it occurs on many sites, however often each site repeats it.  HyperLogLog
sketches of the sites count them in one aggregation, with small mergeable state per line.  Lines whose
estimate lies near the threshold are counted again exactly, so the decision itself is exact.

A text copied to many sites has shared lines as well.  They are told from boilerplate by the documents
around them, so copies stay whole and short documents still lose their boilerplate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roundlake.llm.storage import stored

ARTICLE_CHARS = 200  # shared lines of a document that take less are notices, not an article


def text_lines(text: Column) -> Column:
    return F.split(text, "\n")


def line_key(line: Column) -> Column:
    return F.xxhash64(F.trim(line))


def site_spread(occurrences: DataFrame, min_sites: int, sketch_bits: int = 10, margin: float = 0.15) -> DataFrame:
    """Lines found on at least ``min_sites`` distinct sites: ``line`` and ``sites``.

    ``occurrences`` has ``line`` and ``site``; NULL sites don't count.  ``margin`` is the relative
    distance from the threshold below which an estimate is replaced by an exact count.  It covers over
    four standard errors of a sketch with ``2 ** sketch_bits`` registers.
    """
    estimates = (
        occurrences.where("site IS NOT NULL")
        .groupBy("line")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(sketch_bits))).alias("sites"))
        .where(F.col("sites") >= F.floor(F.lit(min_sites * (1 - margin))))
    )
    estimates = stored(estimates, "line-spread")
    is_near = F.col("sites") <= F.ceil(F.lit(min_sites * (1 + margin)))
    near = estimates.where(is_near).select("line")
    exact = (
        occurrences.where("site IS NOT NULL")
        .join(near, "line", "left_semi")
        .groupBy("line", "site").count()
        .groupBy("line").agg(F.count("*").alias("sites"))
    )
    return estimates.where(~is_near).unionByName(exact.where(F.col("sites") >= min_sites))


def boilerplate(hits: DataFrame) -> DataFrame:
    """The shared lines that belong to different texts rather than to copies of one: ``line``.

    ``hits`` has a row for each shared ``line`` of a document ``row``, with the ``chars`` it takes there,
    the document's ``size``, ``site``, and its first and last other line.  A line is boilerplate if at least
    half of its documents consist mostly of lines of their own.  So are notices that only occur on short
    pages, if both the first and the last lines of their documents differ in at least half of them.  An article that
    sites took over can look like that too.  It is told by the length of the shared lines in its documents, and by
    being on each site about once, where boilerplate recurs.
    """
    shared_part = F.sum("chars").over(Window.partitionBy("row"))
    return (
        hits.withColumn("passage", shared_part)
        .withColumn("is_own", (2 * F.col("passage") <= F.col("size")).cast("int"))
        .groupBy("line")
        .agg(
            F.count("*").alias("docs"), F.sum("is_own").alias("own"),
            F.approx_count_distinct("first").alias("firsts"), F.approx_count_distinct("last").alias("lasts"),
            F.approx_count_distinct("site").alias("sites"), F.avg("passage").alias("passage"),
        )
        .withColumn("is_article", (F.col("passage") >= ARTICLE_CHARS) & (F.col("docs") < 2 * F.col("sites")))
        .where("2 * own >= docs OR 2 * least(firsts, lasts) >= docs AND least(firsts, lasts) > 1 AND NOT is_article")
        .select("line")
    )


def remove_shared_lines(
    docs: DataFrame,
    min_sites: int = 8,
    min_chars: int = 20,
    max_removed: float = 0.5,
    id_col: str = "doc_id",
    text_col: str = "text",
    site_col: str = "source",
) -> DataFrame:
    """Remove from every document the lines that at least ``min_sites`` sites carry.

    Returns the columns of ``docs`` with the cleaned text, and ``removed_lines``, the number of lines
    taken out.  Lines are compared without surrounding spaces; those under ``min_chars`` characters
    stay.  Boilerplate goes from every document, however little remains.  Shared lines that come from
    copies of one text go too, unless a document would lose more than the share ``max_removed`` of its
    characters: then it is such a copy itself, and finding copies is the task of near-duplicate detection.

    NULL texts stay NULL and NULL sites don't count towards a line's spread.  Repeated rows are each
    cleaned alike.  An empty table gives an empty result.
    """
    doc_lines = F.filter(text_lines(F.col(text_col)), lambda line: F.length(F.trim(line)) >= min_chars)
    found = F.transform(doc_lines, lambda line: F.struct(line_key(line).alias("line"), (F.length(line) + 1).alias("chars")))
    occurrences = stored(
        docs.select(
            F.col(id_col).alias("id"), F.col(site_col).alias("site"), F.length(text_col).alias("size"),
            F.monotonically_increasing_id().alias("row"), found.alias("found"),
        )
        .withColumn("ends", F.array(*[F.get("found", at)["line"] for at in (F.lit(0), F.lit(1), F.size("found") - 1, F.size("found") - 2)]))
        .select("id", "site", "size", "row", "ends", F.explode("found").alias("found"))
        .select("id", "site", "size", "row", "ends", "found.*"),
        "line-sites",
    )
    shared = site_spread(occurrences.select("line", "site"), min_sites)

    def other(at: int) -> Column:
        return F.when(F.col("ends")[at] != F.col("line"), F.col("ends")[at]).otherwise(F.col("ends")[at + 1])

    hits = stored(
        occurrences.join(shared, "line", "left_semi")
        .groupBy("row", "line")
        .agg(F.first("id").alias("id"), F.first("site").alias("site"), F.first("size").alias("size"), F.sum("chars").alias("chars"), F.first(other(0)).alias("first"), F.first(other(2)).alias("last")),
        "shared-lines",
    )
    always = boilerplate(hits).withColumn("always", F.col("line"))
    of_docs = hits.select("id", "line").join(always, "line", "left").groupBy("id").agg(F.collect_set("line").alias("shared"), F.collect_set("always").alias("always"))
    text = F.col("doc")[text_col]
    lines = text_lines(text)

    def without(keys: str) -> Column:
        return F.filter(lines, lambda line: (F.length(F.trim(line)) < min_chars) | ~F.array_contains(F.col(keys), line_key(line)))

    is_copy = F.length(F.array_join("kept", "\n")) < (1 - max_removed) * F.length(text)
    return (
        docs.select(F.struct("*").alias("doc"))
        .join(of_docs, F.col("doc")[id_col].eqNullSafe(F.col("id")), "left")
        .withColumn("kept", F.when(F.col("shared").isNotNull(), without("shared")))
        .withColumn("kept", F.when(is_copy, without("always")).otherwise(F.col("kept")))
        .select(
            *[F.coalesce(F.array_join("kept", "\n"), text).alias(c) if c == text_col else F.col("doc")[c].alias(c) for c in docs.columns],
            F.coalesce(F.size(lines) - F.when(F.col("kept").isNotNull(), F.size("kept")), F.lit(0)).alias("removed_lines"),
        )
    )
