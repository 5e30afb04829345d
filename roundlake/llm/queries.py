"""Each operation applied to its whole table in a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roundlake.llm.interpolation import score_texts
from roundlake.llm.language import fit_language_filters, identify_languages
from roundlake.llm.line_dedup import remove_shared_lines
from roundlake.llm.mixing import mix_sources
from roundlake.llm.near_dedup import near_duplicates
from roundlake.llm.neighbours import nearest_neighbours
from roundlake.llm.packing import pack_documents
from roundlake.llm.sampling import fold
from roundlake.llm.search import search_similar
from roundlake.llm.similarity_join import similar_sets
from roundlake.llm.token_counts import context_limits, length_histogram
from roundlake.llm.toxicity import fit_toxicity, score_toxicity


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def cross_site_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without the lines that many sites share."""
    cleaned = remove_shared_lines(read(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "source", "text", "removed_lines")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words the weighted mix takes of each document."""
    return mix_sources(read(spark, data_dir, "documents"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pieces of all documents in training sequences of 4096 tokens."""
    return pack_documents(read(spark, data_dir, "documents"), with_tokens=False)


def token_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token totals of all documents for every context limit."""
    return context_limits(length_histogram(read(spark, data_dir, "documents")))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return near_duplicates(read(spark, data_dir, "documents"))


def nearly_equal_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of documents with nearly equal three-word runs that each document belongs to."""
    return similar_sets(read(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from two of three folds of the labelled ones."""
    docs = read(spark, data_dir, "documents")
    filters = fit_language_filters(docs.where(fold(F.col("doc_id"), 3) != 1))
    found = identify_languages(docs, filters)
    return found.select("doc_id", (fold(F.col("doc_id"), 3) == 1).alias("held_out"), "lang_pred", "score")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from two of three folds of the labelled ones."""
    docs = read(spark, data_dir, "documents")
    labels = read(spark, data_dir, "labels").where(fold(F.col("doc_id"), 3) != 1)
    scored = score_toxicity(docs, fit_toxicity(docs, labels))
    held_out = (fold(F.col("doc_id"), 3) == 1).alias("held_out")
    return scored.select("doc_id", held_out, "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability of every document under a model learned from six of seven folds."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text", (fold(F.col("doc_id"), 7) != 2).alias("training"))
    scored = score_texts(docs)
    return scored.select("doc_id", (fold(F.col("doc_id"), 7) == 2).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    return nearest_neighbours(read(spark, data_dir, "embeddings"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best matches by BM25 of every twentieth document."""
    return search_similar(read(spark, data_dir, "documents"))
