"""Second loads, restarts and copies that arrive in separate files."""

from __future__ import annotations

import os
import uuid

import pytest
from pyspark.sql import functions as F

from roundlake.functions.timefn import utc_date
from roundlake.plans import bronze, modeling, silver
from roundlake.plans.common import delivered_documents
from roundlake.session import shared_folder
from roundlake.sources.lakehouse import Lakehouse
from roundlake.streaming.silver_stream import start_silver_stream
from tests.conftest import data_root


def new_lake(spark, root: str | None = None) -> Lakehouse:
    """A lakehouse with database names of its own, as a new session with an empty catalog would see it."""
    token = uuid.uuid4().hex[:8]
    return Lakehouse(spark, root or f"{shared_folder(spark)}/roundlake-tests/{token}", database_prefix=f"rp{token}_")


def counts(lake: Lakehouse) -> dict[str, int]:
    return {r["table_name"]: r["row_count"] for r in silver.silver_counts(lake).collect()}


def test_silver_survives_a_restart(spark, odd_dir):
    lake = new_lake(spark)
    silver.silver_publish(spark, odd_dir, lake)
    first = counts(lake)
    restarted = new_lake(spark, lake.root)
    silver.publish_silver(restarted, spark.read.parquet(lake.path("bronze", "matches")))
    assert counts(restarted) == first and first["rounds"] > 0


def test_bronze_and_quarantine_stay_apart_over_several_loads(spark, odd_dir):
    lake = new_lake(spark)
    docs = delivered_documents(spark, odd_dir)
    day, cut = utc_date("received_at"), F.lit("2020-06-01").cast("date")
    for part in (docs.where(day < cut), docs.where(day >= cut)):
        bronze.bronze_ingest(lake, part)
    held, refused = lake.read("bronze", "matches"), lake.read("bronze", "quarantine")
    assert held.count() + refused.count() == docs.count()
    keys = ["id", "received_at", "source_file"]
    assert held.select(keys).intersect(refused.select(keys)).count() == 0


def test_stream_keeps_copies_from_separate_input_files(spark, odd_dir):
    """Two same-day copies of each match, delivered in different partitions, streamed one file at a time."""
    docs = delivered_documents(spark, odd_dir).where("id IS NOT NULL").dropDuplicates(["id"])
    twice = docs.repartition(3).union(docs.repartition(2))
    streamed, batch = new_lake(spark), new_lake(spark)
    for lake in (streamed, batch):
        bronze.bronze_ingest(lake, twice)
    start_silver_stream(spark, streamed, f"{streamed.root}/_checkpoint", files_per_batch=1).awaitTermination()
    silver.publish_silver(batch, batch.read("bronze", "matches"))
    assert counts(streamed) == counts(batch)


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_row_split_has_the_wanted_share(spark, folder):
    rows = modeling.train_test_split(spark, os.path.join(data_root(), folder))
    assert abs(rows.agg(F.avg((F.col("split") == "test").cast("int"))).first()[0] - 0.25) <= 0.02
