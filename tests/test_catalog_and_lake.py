"""Catalog refresh and lake sync laws."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import functions as F

from roundlake.plans import lake
from roundlake.session import shared_folder
from roundlake.sources.lakehouse import Lakehouse
from roundlake.sources.tables import LAKE_OBJECTS


def scratch(spark) -> str:
    return f"{shared_folder(spark)}/roundlake-tests/{uuid.uuid4().hex[:8]}"


def test_sync_copies_missing_files_once(spark, tmp_path):
    src = tmp_path / "lake"
    dst = tmp_path / "mirror"
    listing = [
        ("lake", "lakehouse/silver/kills/part-1.parquet", 10),
        ("lake", "lakehouse/silver/gr/flames/part-2.parquet", 20),
        ("lake", "lakehouse/bronze/part-3.parquet", 30),
        ("lake", "lakehouse/bronze/part-3.parquet", 30),
        ("lake", "lakehouse/bronze/_delta_log/0.checkpoint.parquet", 5),
        ("lake", "lakehouse/gold/part-9.parquet", 5),
        ("mirror", "matches/silver/kills/part-1.parquet", 11),
        ("mirror", "matches/silver/old/part-0.parquet", 7),
    ]
    for store, key, size in listing:
        if store == "lake":
            path = src / key
            path.parent.mkdir(parents=True, exist_ok=True)
            path.write_bytes(bytes(size))
    objects = spark.createDataFrame(listing, "store string, key string, size long").withColumn(
        "modified_at", F.current_timestamp()
    )
    token = uuid.uuid4().hex[:8]
    store = Lakehouse(spark, str(tmp_path / "tables"), database_prefix=f"s{token}_")
    first = lake.sync_lake(spark, objects, store, str(src), str(dst))
    copied = sorted(r["mirror_key"] for r in first.collect())
    assert copied == ["matches/bronze/part-3.parquet", "matches/silver/gr/flames/part-2.parquet"]
    assert os.path.getsize(dst / "matches/silver/gr/flames/part-2.parquet") == 20
    second = lake.sync_lake(spark, objects, store, str(src), str(dst))
    assert second.count() == 0


def test_inventory_lists_files_without_reading_them(spark, tmp_path):
    for key, size in [("bronze/part-1.parquet", 3), ("silver/kills/part-2.parquet", 4), ("silver/kills/_SUCCESS", 0)]:
        path = tmp_path / key
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(bytes(size))
    listing = lake.lake_inventory(spark, str(tmp_path), "lake", "lakehouse", "*.parquet")
    got = sorted((r["key"], r["size"]) for r in listing.collect())
    assert got == [("lakehouse/bronze/part-1.parquet", 3), ("lakehouse/silver/kills/part-2.parquet", 4)]
    manifest = lake.data_files(listing, "lake").collect()
    assert {r["table_dir"] for r in manifest} == {"", "kills/"}


def test_calibration_csv(spark, tmp_path):
    from roundlake.sources.tables import calibration_csv

    # Made-up calibration values in the CSV layout with an unnamed first column.
    (tmp_path / "maps.csv").write_text(",EndX,EndY,ResX,ResY,StartX,StartY\nde_test,100,200,1024,1024,-50,-60\n")
    row = calibration_csv(spark, str(tmp_path / "maps.csv")).first()
    assert tuple(row) == ("de_test", 100, 200, 1024, 1024, -50, -60)
