"""Match and player reports against plain Python over the same matches, and catalog upkeep."""

from __future__ import annotations

import datetime as dt
import uuid
from collections import Counter, defaultdict

import pytest

from roundlake.operators import flatten
from roundlake.plans import reports
from roundlake.plans.common import accepted_documents, one_document_per_match


@pytest.fixture(scope="module")
def rounds(spark, small_dir):
    docs = one_document_per_match(spark, small_dir)
    assert docs.count() == accepted_documents(spark, small_dir).select("id").distinct().count() > 0
    return {(r["id"], r["round_number"]): r for r in flatten.rounds(docs).collect()}


def test_scoreboard_counts_every_round_once(spark, small_dir, rounds):
    rows = reports.match_scoreboard(spark, small_dir).collect()
    assert len({(r["id"], r["team"]) for r in rows}) == len(rows)
    named = Counter(i for (i, _), r in rounds.items() if (r["team_ct_name"] or "").strip() and (r["team_t_name"] or "").strip())
    played = Counter(i for i, _ in rounds)
    won = Counter()
    for r in rows:
        won[r["id"]] += r["won"]
        assert r["ct_won"] <= r["ct_rounds"] <= r["rounds"]
        assert r["result"] == ("win" if 2 * r["won"] > r["rounds"] else "draw" if 2 * r["won"] == r["rounds"] else "loss")
    complete = [i for i in played if named[i] == played[i]]
    assert complete and all(won[i] == played[i] for i in complete)


def test_round_states_equal_replayed_kills(spark, small_dir, rounds):
    kills = flatten.kills(one_document_per_match(spark, small_dir)).orderBy("id", "kill_index").collect()
    deaths, expected = defaultdict(lambda: [0, 0]), defaultdict(lambda: [0, 0])
    for k in kills:
        key = (k["id"], k["round_number"])
        if key in rounds and k["killed_side"] in ("CT", "T"):
            deaths[key][k["killed_side"] == "T"] += 1
            state = expected[(k["map_name"], *deaths[key])]
            state[0] += 1
            state[1] += rounds[key]["winner_side"] == "CT"
    found = {(r["map_name"], r["ct_deaths"], r["t_deaths"]): [r["rounds"], r["ct_wins"]] for r in reports.round_state_win_rate(spark, small_dir).collect()}
    assert found == expected


def test_utility_counts_known_sides_only(spark, small_dir):
    rows = reports.utility_by_landmark(spark, small_dir).collect()
    docs = one_document_per_match(spark, small_dir)
    thrown = flatten.smokes(docs).where("thrower_side IN ('CT', 'T') AND X IS NOT NULL AND Y IS NOT NULL").count()
    smokes = sum(r["throws"] for r in rows if r["kind"] == "smoke")
    assert 0 < smokes <= thrown
    assert all(r["wins"] <= r["rounds"] <= r["throws"] for r in rows)


def test_player_form_follows_player_totals(spark, small_dir):
    rows = reports.player_quarter_form(spark, small_dir).orderBy("name", "quarter").collect()
    players = flatten.players(one_document_per_match(spark, small_dir)).where("name IS NOT NULL").collect()
    assert sum(r["kills"] for r in rows) == sum(p["kill_count"] or 0 for p in players)
    assert sum(r["matches"] for r in rows) == len({(p["id"], p["name"]) for p in players})
    for a, b in zip(rows, rows[1:]):
        if a["name"] == b["name"] and None not in (a["kills_per_round"], b["kills_per_round"]):
            assert b["change"] == pytest.approx(b["kills_per_round"] - a["kills_per_round"])
        elif a["name"] != b["name"]:
            assert b["change"] is None


def page(url: str, html: str, day: int):
    return (url, html, dt.datetime(2022, 1, day))
