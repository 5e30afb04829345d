"""Reports on single kills against plain Python over the same matches."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from roundlake.operators import flatten
from roundlake.plans import duels, reports
from roundlake.plans.common import one_document_per_match


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def matches(spark, small_dir, odd_dir, request):
    folder = {"sf0.001": small_dir, "odd": odd_dir}[request.param]
    docs = one_document_per_match(spark, folder)
    return folder, docs, [k.asDict() for k in flatten.kills(docs).orderBy("id", "kill_index").collect()]


def milliseconds(kill: dict) -> int | None:
    return None if kill["seconds"] is None or not math.isfinite(kill["seconds"]) else round(kill["seconds"] * 1000)


def is_trade(kill: dict, earlier: dict) -> bool:
    if None in (kill["killed_name"], kill["killer_side"], milliseconds(kill), milliseconds(earlier)):
        return False
    same = earlier["killer_name"] == kill["killed_name"] and earlier["killed_side"] == kill["killer_side"]
    return same and 0 <= milliseconds(kill) - milliseconds(earlier) <= 5000


def test_trades_equal_a_search_of_each_round(spark, matches):
    folder, docs, kills = matches
    rounds, trades, stated = defaultdict(list), Counter(), defaultdict(list)
    for kill in kills:
        before = rounds[(kill["id"], kill["round_number"])]
        if kill["round_number"] is not None and any(is_trade(kill, earlier) for earlier in before):
            trades[(kill["id"], kill["killer_name"])] += 1
        before.append(kill)
    for player in flatten.players(docs).where("name IS NOT NULL").collect():
        stated[(player["id"], player["name"])].append(player["trade_kill_count"])
    expected = {k: (sum(filter(None, v)) if any(c is not None for c in v) else None, trades[k]) for k, v in stated.items()}
    found = {(r["id"], r["name"]): (r["stated"], r["recomputed"]) for r in duels.trade_kill_reconciliation(spark, folder).collect()}
    assert found == expected and sum(trades.values()) > 0


def test_one_kill_can_avenge_two_teammates(spark):
    # Made-up kills: b avenges two teammates 5 seconds after the first death; a second later it would be too late.
    rows = [(0, "x", "T", "a", "CT", 10.0), (1, "x", "T", "c", "CT", 12.0), (2, "b", "CT", "x", "T", 15.0), (3, "b", "CT", "y", "T", 15.1)]
    kills = spark.createDataFrame(
        [("m", 1, *row) for row in rows],
        "id string, round_number long, kill_index int, killer_name string, killer_side string, killed_name string, killed_side string, seconds double",
    )
    assert [r["kill_index"] for r in duels.trade_kills(kills).collect()] == [2]
    assert duels.trade_kills(kills.where("kill_index != 1"), 4.999).count() == 0


def test_impact_follows_the_win_rates(spark, matches):
    folder, docs, _ = matches
    rates = {(r["map_name"], r["ct_deaths"], r["t_deaths"]): r for r in reports.round_state_win_rate(spark, folder).collect()}
    for name in {key[0] for key in rates}:
        first = [r for (m, ct, t), r in rates.items() if m == name and ct + t == 1]
        rates[(name, 0, 0)] = {"ct_win_rate": sum(r["ct_wins"] for r in first) / sum(r["rounds"] for r in first)}
    expected = defaultdict(lambda: [0, 0, 0.0, 0.0])
    for s in reports.round_states(docs).collect():
        ct = s["killed_side"] == "CT"
        after, before = (rates[(s["map_name"], s["ct_deaths"] - d * ct, s["t_deaths"] - d * (not ct))]["ct_win_rate"] for d in (0, 1))
        for place, role in enumerate(("killer", "killed")):
            if s[f"{role}_name"] is not None:
                row = expected[s[f"{role}_name"]]
                row[place] += 1
                row[place + 2] += {"CT": 1, "T": -1}.get(s[f"{role}_side"], 0) * (after - before)
    found = {r["name"]: list(r)[1:] for r in duels.player_round_impact(spark, folder).collect()}
    assert found.keys() == expected.keys() and found
    assert all(found[name] == pytest.approx(expected[name], abs=1e-9) for name in found)


def solved_scores(kills: Counter) -> dict[str, float]:
    """Scores from the linear equations that define them."""
    names = sorted({name for pair in kills for name in pair})
    place, passed = {name: i for i, name in enumerate(names)}, np.zeros((len(names), len(names)))
    for (killer, victim), count in kills.items():
        passed[place[killer], place[victim]] = count
    deaths = passed.sum(axis=0)
    passed = np.where(deaths > 0, passed / np.maximum(deaths, 1), 1 / len(names))
    return dict(zip(names, np.linalg.solve(np.eye(len(names)) - 0.85 * passed, np.full(len(names), 0.15 / len(names))).tolist()))


def test_scores_solve_their_equations(spark, matches):
    folder, _, kills = matches
    counted = Counter((k["killer_name"], k["killed_name"]) for k in kills if None not in (k["killer_name"], k["killed_name"]))
    counted = Counter({pair: n for pair, n in counted.items() if pair[0] != pair[1]})
    found = duels.player_duel_rank(spark, folder).collect()
    assert {r["name"]: r["score"] for r in found} == pytest.approx(solved_scores(counted), rel=1e-3)
    assert sum(r["kills"] for r in found) == sum(r["deaths"] for r in found) == sum(counted.values())


@pytest.mark.parametrize("pairs", [
    [],
    [("a", "b")],  # b never kills, a never dies
    [("a", "b"), ("b", "c"), ("c", "d"), ("d", "e")],
    [("a", "b"), ("b", "a"), ("c", "a"), ("b", "d"), ("d", "b"), ("d", "b")],  # two teams that only kill each other
    [("a", "b"), ("b", "a"), ("c", "a"), ("c", "d"), ("d", "c")],  # one group feeds another
])
def test_scores_of_small_tables(spark, pairs):
    kills = Counter(pairs)
    rows = spark.createDataFrame([(*pair, n) for pair, n in kills.items()], "killer string, victim string, kills long")
    found = {r["name"]: r["score"] for r in duels.duel_scores(rows).collect()}
    assert found == (pytest.approx(solved_scores(kills), rel=1e-3) if pairs else {})


def test_planted_rounds_equal_a_count_in_each_document(spark, matches):
    folder, docs, _ = matches
    expected = defaultdict(lambda: [0, 0, 0, 0])
    for doc in docs.select("map_name", "kills", "rounds").collect():
        for r in doc["rounds"] or []:
            plant = r["bomb_planted"]
            if plant is None or plant["seconds"] is None or math.isnan(plant["seconds"]):
                continue
            before = Counter(
                k["killed_side"] for k in doc["kills"] or []
                if r["number"] is not None and k["round_number"] == r["number"] and k["seconds"] is not None and k["seconds"] <= plant["seconds"]
            )
            row = expected[(doc["map_name"], plant["site"], before["CT"], before["T"])]
            for i, counts in enumerate((True, r["bomb_defused"] is not None, r["bomb_exploded"] is not None, r["winner_side"] == "CT")):
                row[i] += counts
    found = {tuple(r)[:4]: list(r)[4:] for r in reports.post_plant_win_rate(spark, folder).collect()}
    assert found == {key: [*row, row[3] / row[0]] for key, row in expected.items()} and found
