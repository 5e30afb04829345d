"""Exact token totals for every context limit, from one histogram of document lengths."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roundlake.llm.storage import stored
from roundlake.llm.tokens import tokenizer_json, worker_encoder
from roundlake.llm.words import text_chunks


def length_histogram(docs: DataFrame, tokenizer_path: str | None = None, text_col: str = "text") -> DataFrame:
    """Documents per number of tokens: ``tokens`` and ``documents``.

    NULL and empty texts have 0 tokens.  Every task sends one row per distinct length.
    """
    definition = docs.sparkSession.sparkContext.broadcast(tokenizer_json(tokenizer_path))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, found = worker_encoder(definition.value), Counter()
        for batch in batches:
            for part in text_chunks(batch):
                found.update(np.diff(encoder.encode(part["text"])[1]).tolist())
        yield pd.DataFrame({"tokens": list(found.keys()), "documents": list(found.values())}, dtype="int64")

    lengths = docs.select(F.col(text_col).alias("text")).mapInPandas(count, "tokens long, documents long")
    return lengths.groupBy("tokens").agg(F.sum("documents").alias("documents"))


def context_limits(histogram: DataFrame, block: int = 512) -> DataFrame:
    """What each context limit keeps of the corpus, from suffix sums over the length histogram.

    One row per length that occurs, taken as the limit: ``context_limit``, ``documents`` of exactly
    that length, ``longer_documents``, ``fitting_tokens`` (in documents that fit), ``kept_tokens`` (all
    documents cut to the limit), ``lost_tokens`` and ``quantile``, the share of documents that fit.
    Between two listed lengths, ``kept_tokens`` grows by ``longer_documents`` per token, so the rows
    answer every limit.

    Sums run first over blocks of lengths and then within each block, so no task holds the histogram.
    """
    sized = stored(histogram.withColumn("block", F.floor(F.col("tokens") / block)).withColumn("total", F.col("tokens") * F.col("documents")), "lengths")
    above = Window.orderBy(F.col("block").desc()).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    blocks = (
        sized.groupBy("block")
        .agg(F.sum("documents").alias("block_documents"), F.sum("total").alias("block_total"))
        .select(
            "block",
            F.coalesce(F.sum("block_documents").over(above), F.lit(0)).alias("documents_above"),
            F.coalesce(F.sum("block_total").over(above), F.lit(0)).alias("tokens_above"),
            F.sum("block_documents").over(everything).alias("all_documents"),
            F.sum("block_total").over(everything).alias("all_tokens"),
        )
    )
    longer = Window.partitionBy("block").orderBy(F.col("tokens").desc()).rowsBetween(Window.unboundedPreceding, -1)
    summed = (
        sized.join(blocks, "block")
        .withColumn("longer_documents", F.col("documents_above") + F.coalesce(F.sum("documents").over(longer), F.lit(0)))
        .withColumn("longer_tokens", F.col("tokens_above") + F.coalesce(F.sum("total").over(longer), F.lit(0)))
    )
    fitting = F.col("all_tokens") - F.col("longer_tokens")
    kept = fitting + F.col("longer_documents") * F.col("tokens")
    return summed.select(
        F.col("tokens").alias("context_limit"), "documents", "longer_documents",
        fitting.alias("fitting_tokens"), kept.alias("kept_tokens"), (F.col("all_tokens") - kept).alias("lost_tokens"),
        (1 - F.col("longer_documents") / F.col("all_documents")).alias("quantile"),
    )
