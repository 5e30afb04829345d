"""The silver stream resumes after a stop and adds each match once."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import functions as F

from roundlake.functions.timefn import utc_date
from roundlake.operators import flatten
from roundlake.operators.ingest import accept_documents
from roundlake.plans import bronze, silver
from roundlake.plans.common import delivered_documents
from roundlake.session import shared_folder
from roundlake.sources.lakehouse import Lakehouse
from roundlake.streaming import silver_stream
from roundlake.streaming.silver_stream import start_silver_stream


def test_stream_resumes_and_matches_batch(spark, odd_dir):
    token = uuid.uuid4().hex[:8]
    lake = Lakehouse(spark, f"{shared_folder(spark)}/roundlake-tests/{token}", database_prefix=f"st{token}_")
    checkpoint = f"{lake.root}/_checkpoints/silver"
    docs = delivered_documents(spark, odd_dir)
    day = utc_date("received_at")
    cut = F.lit("2020-06-01").cast("date")
    bronze.bronze_ingest(lake, docs.where(day < cut))
    start_silver_stream(spark, lake, checkpoint, files_per_batch=1).awaitTermination()
    first = {r["table_name"]: r["row_count"] for r in silver.silver_counts(lake).collect()}
    # A restart with no new bronze files processes nothing.
    start_silver_stream(spark, lake, checkpoint, files_per_batch=1).awaitTermination()
    assert {r["table_name"]: r["row_count"] for r in silver.silver_counts(lake).collect()} == first
    bronze.bronze_ingest(lake, docs.where(day >= cut))
    start_silver_stream(spark, lake, checkpoint, files_per_batch=2).awaitTermination()
    streamed = {r["table_name"]: r["row_count"] for r in silver.silver_counts(lake).collect()}
    batch = {r["table_name"]: r["row_count"] for r in silver.silver_publish(spark, odd_dir).collect()}
    assert streamed == batch
    # Replaying a batch (as after a failure between write and commit) adds nothing.
    silver.publish_silver(lake, lake.read("bronze", "matches"))
    assert {r["table_name"]: r["row_count"] for r in silver.silver_counts(lake).collect()} == batch


def test_stream_reads_only_needed_fields(spark, odd_dir, monkeypatch):
    """Silver tables get a plain scan of the new files, which Spark narrows to the fields of each table."""
    token = uuid.uuid4().hex[:8]
    lake = Lakehouse(spark, f"{shared_folder(spark)}/roundlake-tests/{token}", database_prefix=f"st{token}_")
    bronze.bronze_ingest(lake, delivered_documents(spark, odd_dir))
    seen = []
    monkeypatch.setattr(silver_stream, "publish_silver", lambda lake, docs: seen.extend(docs.inputFiles()))
    start_silver_stream(spark, lake, f"{lake.root}/_checkpoints/silver").awaitTermination()
    assert sorted(seen) == sorted(lake.read("bronze", "matches").inputFiles()) != []


def test_publishing_reads_only_periods_of_new_documents(spark, odd_dir, monkeypatch):
    """Known ids are looked up in the partitions of the documents' own periods, in every table."""
    token = uuid.uuid4().hex[:8]
    lake = Lakehouse(spark, f"{shared_folder(spark)}/roundlake-tests/{token}", database_prefix=f"st{token}_")
    docs = accept_documents(delivered_documents(spark, odd_dir))
    late = docs.where("received_at >= '2021-01-01'")
    tables = ("smokes", "rounds")
    silver.publish_silver(lake, docs.where("received_at < '2021-01-01'"), tables)
    plans, append = [], Lakehouse.append

    def planned(self, rows, layer, name):
        plans.append(rows._jdf.queryExecution().executedPlan().toString())
        append(self, rows, layer, name)

    monkeypatch.setattr(Lakehouse, "append", planned)
    for part in (late, late, docs.limit(0)):
        silver.publish_silver(lake, part, tables)
    assert len(plans) == 6
    assert all(re.search(r"PartitionFilters: \[[^]]*arrival_period#\d+ (IN|=|INSET)", plan) for plan in plans[:4])
    for name in tables:
        assert silver.read_silver(lake, name).count() == flatten.SILVER_TABLES[name](docs).count()
