"""Helpers shared by the named jobs."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roundlake.functions.timefn import utc_date
from roundlake.operators.ingest import accept_documents
from roundlake.session import shared_folder
from roundlake.sources.lakehouse import Lakehouse
from roundlake.sources.tables import MATCH_DOCUMENTS, read_table


def run_lakehouse(spark: SparkSession, lake: Lakehouse | None = None) -> Lakehouse:
    """The given lakehouse, or a fresh one for this run below the shared folder.

    A fresh one gets its own folder and catalog database names, so runs in the
    same session never write into each other's tables.
    """
    if lake is not None:
        return lake
    token = uuid.uuid4().hex[:10]
    return Lakehouse(spark, f"{shared_folder(spark)}/roundlake/run-{token}", database_prefix=f"rl{token}_")


def delivered_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every delivered match document, as received."""
    return read_table(spark, data_dir, MATCH_DOCUMENTS)


def accepted_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents bronze loading accepts (see ``operators.ingest``)."""
    return accept_documents(delivered_documents(spark, data_dir))


def one_document_per_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """One accepted document of each match, always the same one.

    The choice is made on ids, arrival days and places in the files, so whole documents are read once and
    only to keep or skip them.
    """
    docs = delivered_documents(spark, data_dir)
    placed = docs.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row"))
    place = F.struct(utc_date("received_at").alias("day"), "_file", "_row")
    first = placed.where("id IS NOT NULL").groupBy("id").agg(F.min(place).alias("p")).select("id", "p._file", "p._row")
    return placed.join(first, ["id", "_file", "_row"], "left_semi").select(*docs.columns)
