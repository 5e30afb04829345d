"""Approximate jobs against exact brute-force results on the same rows."""

from __future__ import annotations

import bisect

from pyspark.sql import functions as F

from roundlake.functions.text import blank_to_null
from roundlake.plans import analysis, bronze
from roundlake.plans.common import delivered_documents


def rank_ok(values: list[float], got: float, q: float, tolerance: float = 0.01) -> bool:
    """``got`` is an element whose rank lies within ``tolerance`` of the exact quantile's rank."""
    values = sorted(values)
    n = len(values)
    lo = bisect.bisect_left(values, got)
    hi = bisect.bisect_right(values, got)
    if lo == hi:
        return False
    target = q * n
    return lo - tolerance * n - 1 <= target <= hi + tolerance * n + 1


def test_victim_quantiles(spark, odd_dir):
    got = {r["map_name"]: r for r in analysis.approx_victim_position_quantiles(spark, odd_dir).collect()}
    px = analysis._kill_pixels(spark, odd_dir).where(F.col("start_x").isNotNull())
    by_map: dict[str, tuple[list, list]] = {}
    for r in px.select("map_name", "victim_px", "victim_py").collect():
        xs, ys = by_map.setdefault(r["map_name"], ([], []))
        if r["victim_px"] is not None:
            xs.append(r["victim_px"])
        if r["victim_py"] is not None:
            ys.append(r["victim_py"])
    assert set(got) == {m for m, (xs, ys) in by_map.items() if xs or ys}
    for m, (xs, ys) in by_map.items():
        for q in (25, 50, 75):
            assert rank_ok(xs, got[m][f"q{q}_x"], q / 100)
            assert rank_ok(ys, got[m][f"q{q}_y"], q / 100)


def test_engagement_distance(spark, small_dir):
    got = {(r["map_name"], r["weapon_name"]): r for r in analysis.engagement_distance_by_weapon(spark, small_dir).collect()}
    kills = analysis._kills(spark, small_dir).select(
        "map_name", blank_to_null("weapon_name").alias("w"), "killer_x", "killer_y", "victim_x", "victim_y"
    ).collect()
    groups: dict[tuple, list[float]] = {}
    for r in kills:
        if None in (r["killer_x"], r["killer_y"], r["victim_x"], r["victim_y"]):
            continue
        d = ((r["killer_x"] - r["victim_x"]) ** 2 + (r["killer_y"] - r["victim_y"]) ** 2) ** 0.5
        groups.setdefault((r["map_name"], r["w"]), []).append(d)
    assert set(got) == set(groups)
    for key, values in groups.items():
        assert got[key]["kills"] == len(values)
        for q in (25, 50, 75):
            assert rank_ok(values, got[key][f"q{q}"], q / 100)


def test_approx_match_count_within_five_percent(spark, small_dir):
    exact = delivered_documents(spark, small_dir).where(F.col("id").isNotNull()).select("id").distinct().count()
    approx = bronze.approx_match_count(spark, small_dir).first()["matches"]
    assert abs(approx - exact) <= 0.05 * exact
