"""Column functions on small hand-built rows, including odd values."""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import functions as F
from roundlake.functions.geometry import world_to_pixel_x, world_to_pixel_y
from roundlake.functions.lake_keys import is_replicated, key_file_name, key_layer, key_table_dir
from roundlake.functions.teams import canonical_team, has_value, is_ct, is_focus, round_winner_team
from roundlake.functions.text import blank_to_null, capitalize, strip_whitespace


def col(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_canonical_team_rules_apply_in_order_before_trimming(spark):
    raw = ["Vortex ONYX", "onyx", "kraken-", " kraken-", "kraken gaming", " ", None, "ONYX ", " Team ONYX ", "Alpha "]
    assert col(spark, raw, canonical_team) == ["ONYX", "onyx", "KRK", "kraken-", "KRK", None, None, "ONYX", "ONYX", "Alpha"]


def test_side_flag_only_exact_ct(spark):
    assert col(spark, ["CT", "T", " CT", "ct", None], is_ct) == [1, 0, 0, 0, 0]


def test_assist_flag_counts_empty_name(spark):
    assert col(spark, [None, "", "name"], has_value) == [0, 1, 1]


def test_strip_removes_unicode_whitespace(spark):
    raw = ["\tname ", " x y　", "   ", None, "a"]
    assert col(spark, raw, blank_to_null) == ["name", "x y", None, None, "a"]
    assert col(spark, ["\n x \r"], strip_whitespace) == ["x"]


def test_capitalize_like_python(spark):
    assert col(spark, ["HARBOR", "harbor", "dust2", "a"], capitalize) == ["Harbor", "Harbor", "Dust2", "A"]


def test_round_winner_and_focus(spark):
    df = spark.createDataFrame(
        [("CT", "ONYX", "Beta"), (None, "Beta", " ONYX Esports"), (" CT", "ONYX", "Beta"), ("t", "Beta", None)],
        "side string, ct string, t string",
    )
    out = df.select(round_winner_team("side", "ct", "t").alias("w")).select(
        "w", is_focus(F.col("w"), "ONYX").alias("f")
    ).collect()
    assert [tuple(r) for r in out] == [("ONYX", 1), (" ONYX Esports", 1), ("Beta", 0), (None, 0)]


def test_pixel_projection_corners_and_nulls(spark):
    df = spark.createDataFrame(
        [(-1960.0, -1062.0), (2797.0, 3800.0), (0.0, 0.0), (None, 5.0)], "x double, y double"
    )
    s = {"sx": -1960, "sy": -1062, "ex": 2797, "ey": 3800, "r": 1024}
    lit = {k: F.lit(v) for k, v in s.items()}
    rows = df.select(
        world_to_pixel_x(F.col("x"), lit["sx"], lit["ex"], lit["r"]).alias("px"),
        world_to_pixel_y(F.col("y"), lit["sy"], lit["ey"], lit["r"]).alias("py"),
    ).collect()
    assert rows[0]["px"] == 0.0 and rows[0]["py"] == 1024.0
    assert rows[1]["px"] == 1024.0 and rows[1]["py"] == 0.0
    assert abs(rows[2]["px"] - 421.913) < 1e-3 and abs(rows[2]["py"] - 800.329) < 1e-3
    assert rows[3]["px"] is None


def test_pixel_projection_positive_start_and_zero_width(spark):
    df = spark.createDataFrame([(100.0,)], "x double")
    out = df.select(
        world_to_pixel_x(F.col("x"), F.lit(100), F.lit(200), F.lit(1024)).alias("a"),
        world_to_pixel_x(F.col("x"), F.lit(100), F.lit(100), F.lit(1024)).alias("b"),
    ).first()
    assert out["a"] == 0.0 and out["b"] is None


# Made-up markup shaped like the results site, for the extraction tests.
RESULT_PAGE = (
    '<html><div class="result-con" data-x="1"><a href="/matches/1/alpha-vs-beta"><div class="result">r</div></a></div>'
    '<div class="sidebar"><a href="/matches/2/decoy">upcoming</a></div>'
    '<div class="result-con"><img src="/a.png"/><a href="/matches/3/gamma">g</a></div>'
    '<div class="result-con-extra"><a href="/matches/4/not-a-result">x</a></div></html>'
)
MATCH_PAGE = (
    '<div class="team1-gradient"><img title="Alpha"/></div><div class="team2-gradient"><img title="Beta &amp; Co"/></div>'
    '<div class="date">21st of August 2020</div><div class="event text-ellipsis"><a title="Summer Cup">Summer Cup</a></div>'
    '<div class="stream-box"><a href="/download/demo/1">Demo</a></div>'
    '<div class="stats-menu-link"><div>All maps</div></div>'
    '<div class="stats-menu-link"><div>MIRAGE</div><div>mrg</div></div>'
    '<div class="stats-menu-link"><div>inferno</div><div>inf</div></div>'
    '<div class="stats-menu-link"><div>Mirage</div></div>'
)


def test_lake_key_routing(spark):
    keys = [
        "lakehouse/silver/gr/flames/part-1.parquet",
        "lakehouse/bronze/part-2.parquet",
        "lakehouse/bronze/_delta_log/0001.checkpoint.parquet",
        "lakehouse/gold/x/part-3.parquet",
        "lakehouse/silver/kills/_SUCCESS",
        "lakehouse/silver",
    ]
    df = spark.createDataFrame([(k,) for k in keys], "k string")
    rows = df.select(
        is_replicated(F.col("k")).alias("ok"), key_layer(F.col("k")).alias("layer"),
        key_table_dir(F.col("k")).alias("dir"), key_file_name(F.col("k")).alias("name"),
    ).collect()
    assert [r["ok"] for r in rows] == [True, True, False, False, True, False]
    assert (rows[0]["layer"], rows[0]["dir"], rows[0]["name"]) == ("silver", "gr/flames/", "part-1.parquet")
    assert rows[1]["dir"] == ""
