"""Tables kept from run to run: cleaned kills, corrections of re-parsed matches, the bronze stream, scores of later matches."""

from __future__ import annotations

import datetime as dt
import re
import uuid
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from roundlake.config import DEFAULT_SETTINGS
from roundlake.functions.timefn import utc_date
from roundlake.operators import flatten, models
from roundlake.operators.ingest import accept_documents
from roundlake.plans import analysis, bronze, gold, modeling
from roundlake.plans.common import delivered_documents
from roundlake.session import shared_folder
from roundlake.sources.lakehouse import Lakehouse
from roundlake.sources.tables import MAP_CALIBRATION, read_table
from roundlake.streaming import bronze_stream
from roundlake.streaming.bronze_stream import accept_load, accepted_arrivals, start_bronze_stream
from tests.conftest import rows_multiset

CUT = dt.datetime(2021, 1, 1, tzinfo=dt.timezone.utc)


def new_lake(spark) -> Lakehouse:
    token = uuid.uuid4().hex[:8]
    return Lakehouse(spark, f"{shared_folder(spark)}/roundlake-tests/{token}", database_prefix=f"st{token}_")


def same_rows(one, other) -> bool:
    return rows_multiset(one.select(*other.columns).collect()) == rows_multiset(other.collect())


@pytest.fixture(scope="module")
def stored(spark, odd_dir):
    """A lakehouse whose gold table was filled in two loads."""
    lake = new_lake(spark)
    summary = gold.gold_kills_publish(spark, odd_dir, lake)
    return lake, {r["map_name"]: r for r in summary.collect()}


def test_stored_kills_equal_those_cleaned_from_documents(spark, odd_dir, stored):
    lake, summary = stored
    from_documents = analysis.clean_kills(spark, odd_dir)
    assert same_rows(gold.read_clean_kills(lake, "de_harbor"), from_documents)
    assert summary["de_harbor"]["kills"] == from_documents.count()
    assert summary["de_glacier"]["placed"] == 0 < summary["de_glacier"]["kills"]
    frame = analysis.analysis_frame(spark, odd_dir)
    assert {m: r["kills"] for m, r in summary.items()} == {r["map_name"]: r["count"] for r in frame.groupBy("map_name").count().collect()}


def test_jobs_read_stored_kills(spark, odd_dir, stored):
    settings = replace(DEFAULT_SETTINGS, lake=stored[0])
    for job in (modeling.feature_target, analysis.landmark_kill_summary):
        from_stored = job(spark, odd_dir, settings)
        assert same_rows(from_stored, job(spark, odd_dir))
        assert "match_documents" not in from_stored._jdf.queryExecution().optimizedPlan().toString()


def test_publishing_again_adds_nothing(spark, odd_dir, stored):
    lake, _ = stored
    before = gold.read_clean_kills(lake).count()
    gold.publish_clean_kills(lake, read_table(spark, odd_dir, MAP_CALIBRATION))
    assert gold.read_clean_kills(lake).count() == before > 0


def test_new_kills_are_found_without_shuffling_stored_ones(spark, odd_dir, monkeypatch):
    """A second load looks up its few new matches where it reads the kills; the table is as from one load."""
    docs, calibration = delivered_documents(spark, odd_dir), read_table(spark, odd_dir, MAP_CALIBRATION)
    one, two = new_lake(spark), new_lake(spark)
    gold.load_and_publish(one, docs, calibration)
    last = dt.datetime(2021, 6, 1, tzinfo=dt.timezone.utc)
    early, late = gold.deliveries_around(docs, last)
    gold.load_and_publish(two, early, calibration)
    plans, append = [], Lakehouse.append

    def planned(self, rows, layer, name):
        if layer == gold.GOLD:
            plans.append(rows._jdf.queryExecution().executedPlan().toString())
        append(self, rows, layer, name)

    monkeypatch.setattr(Lakehouse, "append", planned)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "20k")
    try:
        gold.load_and_publish(two, late, calibration)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert [len(re.findall(r"BroadcastHashJoin \[id.*LeftSemi", plan)) for plan in plans] == [2]
    assert same_rows(gold.read_clean_kills(two), gold.read_clean_kills(one))


def expected_documents(docs):
    """What bronze holds after corrections, by a plain rule: the latest document, or all accepted ones if none came later."""
    accepted = accept_documents(docs)
    held = accepted.groupBy("id").agg(F.max("received_at").alias("held_at"))
    late = docs.join(held, "id").where("received_at > held_at").drop("held_at")
    latest = late.groupBy("id").agg(F.max_by(F.struct(*docs.columns), "received_at").alias("d")).select("d.*")
    return accepted.join(latest, "id", "left_anti").select(docs.columns).unionByName(latest), latest


@pytest.mark.parametrize("files_per_load", [7, 10_000])
def test_bronze_stream_accepts_what_batches_accept(spark, odd_dir, files_per_load):
    lake, docs = new_lake(spark), delivered_documents(spark, odd_dir)
    inbox, checkpoint = f"{lake.root}/inbox", f"{lake.root}/_checkpoint"
    arrivals = docs.withColumn("arrival_day", F.trunc(utc_date("received_at"), "quarter"))
    # Folders of a quarter each arrive one by one; every file of a folder may be its own load.
    for day in [r[0] for r in arrivals.select("arrival_day").distinct().orderBy("arrival_day").collect()]:
        folder = arrivals.where(F.col("arrival_day") == day).repartition(3)
        folder.sortWithinPartitions("received_at").write.mode("append").partitionBy("arrival_day").parquet(inbox)
        if files_per_load > 7:
            start_bronze_stream(spark, lake, inbox, docs.schema, checkpoint, files_per_load).awaitTermination()
    start_bronze_stream(spark, lake, inbox, docs.schema, checkpoint, files_per_load).awaitTermination()
    expected = accept_documents(docs).select("id", "map_name", "received_at", "source_file")
    assert same_rows(accepted_arrivals(lake), expected)
    assert lake.read("bronze", "quarantine").count() == docs.count() - expected.count()


def test_repeated_load_and_later_delivery_add_nothing(spark, odd_dir):
    lake, docs = new_lake(spark), delivered_documents(spark, odd_dir)
    early, late = docs.where(F.col("received_at") < F.lit(CUT)), docs.where(F.col("received_at") >= F.lit(CUT))
    for load, part in ((0, early), (1, late), (1, late)):
        accept_load(lake, part, load)
    expected = accept_documents(docs).count()
    accept_load(lake, docs.withColumn("received_at", F.col("received_at") + F.expr("INTERVAL 2000 DAYS")), 2)
    assert accepted_arrivals(lake).count() == expected
    assert lake.read("bronze", "quarantine").count() == 2 * docs.count() - expected


def test_load_with_odd_rows(spark):
    """Copies of the first day stay; rows without an id or an arrival time are refused."""
    lake = new_lake(spark)
    first, second = dt.datetime(2021, 1, 1, 12), dt.datetime(2021, 1, 2, 12)
    # Made-up arrivals.
    rows = [("a", first, "1"), ("a", first, "2"), ("a", second, "3"), (None, first, "4"), ("b", None, "5"), (" a", second, "6")]
    docs = spark.createDataFrame([(*r, "m") for r in rows], "id string, received_at timestamp, source_file string, map_name string")
    accept_load(lake, docs.limit(0), 0)
    assert lake.read("bronze", "matches").count() == lake.read("bronze", "quarantine").count() == 0
    accept_load(lake, docs, 1)
    assert sorted(r["source_file"] for r in accepted_arrivals(lake).collect()) == ["1", "2", "6"]
    refused = {(r["source_file"], r["reason"]) for r in lake.read("bronze", "quarantine").collect()}
    assert refused == {("3", "known_id"), ("4", "null_id"), ("5", "known_id")}


def test_bronze_stream_scans_only_needed_fields(spark, odd_dir, monkeypatch):
    """A load gets a plain scan of its files, which Spark narrows to the fields in use; paths may hold any character."""
    lake, docs, seen = new_lake(spark), delivered_documents(spark, odd_dir), []
    inbox = f"{lake.root}/in box%20+"
    docs.withColumn("arrival_day", F.trunc(utc_date("received_at"), "year")).write.partitionBy("arrival_day").parquet(inbox)
    monkeypatch.setattr(bronze_stream, "accept_load", lambda lake, docs, load: seen.extend(docs.inputFiles()))
    start_bronze_stream(spark, lake, inbox, docs.schema, f"{lake.root}/_checkpoint").awaitTermination()
    assert sorted(seen) == sorted(spark.read.parquet(inbox).inputFiles()) != []


def test_later_matches_are_scored_by_the_saved_model(spark, odd_dir, monkeypatch):
    monkeypatch.setattr(models, "DEEP", models.TreeParams("deep", 3, 3, 0.3))
    settings = replace(DEFAULT_SETTINGS, lake=new_lake(spark))
    scores = modeling.score_new_matches(spark, odd_dir, settings)
    features = modeling.feature_target(spark, odd_dir)
    received = accept_documents(delivered_documents(spark, odd_dir)).groupBy("id").agg(F.min("received_at").alias("at"))
    new = features.join(received.where(F.col("at") >= F.lit(CUT)), "id", "left_semi")
    assert same_rows(scores.select("id", "kill_index", "winner"), new.select("id", "kill_index", "winner"))
    assert scores.where("win_chance NOT BETWEEN 0 AND 1 OR model != int(win_chance >= 0.5)").count() == 0
