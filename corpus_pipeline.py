"""From raw documents to packed training sequences.

Each stage takes the documents its predecessor kept.  Between stages they are written as Parquet below
the cluster's shared folder, so a stage can be repeated by itself.

    from corpus_pipeline import run
    sequences = run(spark, "/data/corpus")

The folder holds the tables ``documents`` and ``labels`` (toxicity labels for some documents).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roundlake.llm.line_dedup import remove_shared_lines
from roundlake.llm.mixing import mixed_documents
from roundlake.llm.near_dedup import near_duplicates
from roundlake.llm.packing import pack_documents
from roundlake.llm.storage import stored
from roundlake.llm.toxicity import fit_toxicity, score_toxicity

TOXIC_FROM = 0.7


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out documents whose toxicity score reaches ``TOXIC_FROM``."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    toxic = score_toxicity(docs, fit_toxicity(docs, labels)).where(F.col("score") >= TOXIC_FROM).select("doc_id")
    return docs.join(toxic, "doc_id", "left_anti").select(docs.columns)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take boilerplate lines that many sources share out of the texts."""
    cleaned = remove_shared_lines(docs)
    return with_length(cleaned.select(docs.columns))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies, and one row of each id.

    Only texts of ids that occur more than once are gathered by id.
    """
    found = near_duplicates(docs).groupBy("doc_id").agg(F.min("kept").alias("kept"), F.count("*").alias("rows"))
    affected = stored(found.where("doc_id IS NOT NULL AND (NOT kept OR rows > 1)"), "copies")
    single = docs.join(affected, "doc_id", "left_anti").select(docs.columns)
    repeated = affected.where("kept")
    if repeated.isEmpty():
        return single
    return single.unionByName(docs.join(repeated, "doc_id", "left_semi").select(docs.columns).dropDuplicates(["doc_id"]))


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources meet their weights."""
    return with_length(mixed_documents(docs, whole_texts=True))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into sequences of 4096 tokens."""
    return pack_documents(docs)


def with_length(docs: DataFrame) -> DataFrame:
    """Bring the stored text length up to date, where there is one."""
    return docs.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else docs


STAGES = [
    ("toxicity", drop_toxic),
    ("shared lines", drop_shared_lines),
    ("near copies", drop_near_copies),
    ("source mix", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``data_dir``; returns the packed pieces."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
