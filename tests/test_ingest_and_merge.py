"""Bronze acceptance, insert-only merge and silver publishing laws."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import functions as F

from roundlake.functions.timefn import utc_date
from roundlake.operators.ingest import accept_documents, accepted_rows, arrival_decisions, refused_rows
from roundlake.operators.merge import insert_only_merge
from roundlake.plans import bronze, silver
from roundlake.plans.common import delivered_documents, run_lakehouse
from roundlake.session import scratch_folder, shared_folder
from roundlake.sources.lakehouse import Lakehouse


def fresh_lake(spark) -> Lakehouse:
    token = uuid.uuid4().hex[:8]
    return Lakehouse(spark, f"{shared_folder(spark)}/roundlake-tests/{token}", database_prefix=f"t{token}_")


def test_merge_laws(spark):
    lake = fresh_lake(spark)
    first = spark.createDataFrame([("a", 1), ("a", 2), ("b", 1)], "id string, v int")
    insert_only_merge(lake, first, "silver", "t")
    insert_only_merge(lake, first, "silver", "t")
    changed = spark.createDataFrame([("a", 99)], "id string, v int")
    insert_only_merge(lake, changed, "silver", "t")
    new = spark.createDataFrame([("c", 1), ("c", 1), ("c", 2), (None, 5)], "id string, v int")
    insert_only_merge(lake, new, "silver", "t")
    rows = sorted((r["id"], r["v"]) for r in lake.read("silver", "t").collect())
    assert rows == [("a", 1), ("a", 2), ("b", 1), ("c", 1), ("c", 1), ("c", 2)]


def test_first_load_rejects_null_ids(spark):
    lake = fresh_lake(spark)
    insert_only_merge(lake, spark.createDataFrame([(None, 1), ("x", 2)], "id string, v int"), "silver", "t")
    assert [r["id"] for r in lake.read("silver", "t").collect()] == ["x"]


def test_daily_batches_equal_one_pass(spark, odd_dir):
    docs = delivered_documents(spark, odd_dir).select("id", "received_at", "source_file")
    days = sorted(r[0] for r in docs.select(utc_date("received_at")).distinct().collect())
    lake = fresh_lake(spark)
    for day in days:
        bronze.bronze_ingest(lake, docs.where(utc_date("received_at") == F.lit(day)))
    loaded = sorted(tuple(r) for r in lake.read("bronze", "matches").select("id", "received_at", "source_file").collect())
    one_pass = sorted(tuple(r) for r in accept_documents(docs).collect())
    assert loaded == one_pass
    refused = refused_rows(docs, arrival_decisions(docs)).count()
    assert len(one_pass) + refused == docs.count()


def test_documents_without_copies_are_read_once(spark):
    """Made-up deliveries: ``a`` comes again on a later day, ``held`` came before this delivery."""
    path = scratch_folder(spark, "deliveries")
    days = [("a", 1), ("b", 1), ("a", 2), (None, 2), ("held", 2)]
    rows = [(i, dt.datetime(2021, 1, day, 12), f"{i}-{day}") for i, day in days]
    spark.createDataFrame(rows, "id string, received_at timestamp, source_file string").write.parquet(path)
    docs = spark.read.parquet(path)
    decisions = arrival_decisions(docs, spark.createDataFrame([("held",), (None,)], "id string")).checkpoint()
    accepted = accepted_rows(docs, decisions)
    assert sorted(r["source_file"] for r in accepted.collect()) == ["a-1", "b-1"]
    assert accepted._jdf.queryExecution().optimizedPlan().toString().count("parquet") == 1
    refused = {(r["source_file"], r["reason"]) for r in refused_rows(docs, decisions).collect()}
    assert refused == {("a-2", "known_id"), ("None-2", "null_id"), ("held-2", "known_id")}


def test_quarantine_and_bronze_partition_the_input(spark, odd_dir):
    lake = fresh_lake(spark)
    rejected = bronze.rejected_documents(spark, odd_dir, lake)
    assert rejected.count() + lake.read("bronze", "matches").count() == delivered_documents(spark, odd_dir).count()
    assert {r["reason"] for r in rejected.collect()} <= {"null_id", "known_id"}


def test_silver_rerun_adds_nothing(spark, odd_dir):
    lake = fresh_lake(spark)
    first = {r["table_name"]: r["row_count"] for r in silver.silver_publish(spark, odd_dir, lake).collect()}
    silver.publish_silver(lake, lake.read("bronze", "matches"))
    again = {r["table_name"]: r["row_count"] for r in silver.silver_counts(lake).collect()}
    assert first == again
    assert first["flames"] == first["incendiaries"] + first["molotovs"]
    assert first["bomb_planted"] == first["rounds"] == first["bomb_defused"]


def test_insert_new_matches_laws(spark, odd_dir):
    out = bronze.insert_new_matches(spark, odd_dir)
    docs = delivered_documents(spark, odd_dir)
    cut = F.lit(dt.datetime(2021, 1, 1, tzinfo=dt.timezone.utc)).cast("timestamp")
    target_ids = {r[0] for r in docs.where((F.col("received_at") < cut) & F.col("id").isNotNull()).select("id").collect()}
    inserted = [r["id"] for r in out.collect()]
    assert all(i is not None and i not in target_ids for i in inserted)


def test_side_players_make_up_players(spark, small_dir):
    from roundlake.plans.analysis import side_team_players

    both = side_team_players(spark, small_dir, "T").unionByName(side_team_players(spark, small_dir, "CT"))
    players = silver.player_match_stats(spark, small_dir, run_lakehouse(spark))
    assert sorted(map(tuple, both.collect()), key=str) == sorted(map(tuple, players.collect()), key=str)


def test_join_within_documents_equals_table_join(spark, odd_dir, small_dir):
    from roundlake.plans.analysis import kills_with_rounds

    for folder in (odd_dir, small_dir):
        a = kills_with_rounds(spark, folder)
        b = kills_with_rounds(spark, folder, within_documents=True)
        assert a.columns == b.columns
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_documents_stay_where_they_are_read_beyond_the_broadcast_limit(spark):
    """Only refused and repeated arrivals are joined, not one row for each match."""
    made_up = spark.range(3000).selectExpr("concat('made-up-match-', id) AS id", "timestamp'2020-05-01' AS received_at", "'x' AS source_file")
    decisions = arrival_decisions(made_up).checkpoint()
    limits = ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold")
    before = {name: spark.conf.get(name, None) for name in limits}
    try:
        for name in limits:
            spark.conf.set(name, "10000")
        accepted = accepted_rows(made_up, decisions)
        assert accepted.count() == 3000
        assert "SortMergeJoin" not in accepted._jdf.queryExecution().executedPlan().toString()
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
