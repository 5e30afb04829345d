"""Joining kills to rounds and cleaning the result for analysis."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roundlake.config import AnalysisSettings, DEFAULT_SETTINGS
from roundlake.functions.geometry import world_to_pixel_x, world_to_pixel_y
from roundlake.functions.teams import canonical_team, has_value, is_ct, is_focus, round_winner_team
from roundlake.functions.text import blank_to_null
from roundlake.operators.dimensions import CALIBRATION_COLUMNS, with_calibration
from roundlake.operators import flatten
from roundlake.operators.flatten import KILL_COLUMNS

ROUND_CONTEXT = (
    "tick", "end_tick", "end_reason", "winner_side", "kills_count", "winner_name", "team_t_name",
    "team_ct_name", "equipement_value_team_t", "equipement_value_team_ct", "start_money_team_t",
    "start_money_team_ct", "duration",
)

ANALYSIS_COLUMNS = (
    "id", "kill_index", "killer_side", "killer_team", "killed_side", "killed_team", "killer_name",
    "killed_name", "assister_name", "killer_x", "killer_y", "round_number", "victim_x", "victim_y",
    "seconds", "element", "type", "weapon_name", "time_death_seconds", "map_name", "end_reason",
    "winner_side", "winner_name", "team_t_name", "team_ct_name", "equipement_value_team_t",
    "equipement_value_team_ct", "start_money_team_t", "start_money_team_ct", "duration",
)

TEAM_COLUMNS = ("killer_team", "killed_team", "team_t_name", "team_ct_name")
SIDE_COLUMNS = ("killer_side", "killed_side", "winner_side")


def filter_map(df: DataFrame, map_name: str) -> DataFrame:
    """Rows of one map (exact name); placed before trimming so it reaches the scan."""
    return df.where(F.col("map_name") == F.lit(map_name))


def kills_with_rounds(kills: DataFrame, rounds: DataFrame) -> DataFrame:
    """Inner join of kills to their round on ``(id, round_number)``.

    NULL keys never match, so kills without a round drop out; every matching
    pair gives a row.  The kill's ``map_name`` is kept.
    """
    r = rounds.select("id", "round_number", *ROUND_CONTEXT)
    return kills.join(r, on=["id", "round_number"], how="inner").select(*KILL_COLUMNS, *ROUND_CONTEXT)


def kills_with_rounds_in_documents(docs: DataFrame) -> DataFrame:
    """The kill-round join computed inside each document, without a shuffle.

    ``docs`` must carry ``copies`` (see ``accept_documents(with_copies=True)``).
    For a match accepted once, each kill is paired with the rounds of its own
    document whose number equals its round number, which is exactly the
    table join restricted to that id.  Matches accepted more than once (rare
    same-day re-deliveries) need pairs across copies, so only their rows go
    through the shuffled join on ``(id, round_number)``.
    """
    single = docs.where(F.col("copies") == 1)
    slim_rounds = F.transform(
        "rounds",
        lambda r: F.struct(
            *[
                (F.when(r["kills"].isNotNull(), F.size(r["kills"])) if c == "kills_count" else r[c]).alias(c)
                for c in ("number", *ROUND_CONTEXT)
            ]
        ),
    )
    slim = single.select("id", "map_name", "kills", slim_rounds.alias("rs"))

    def pairs_of(kill: Column, index: Column) -> Column:
        matching = F.filter(F.col("rs"), lambda r: r["number"] == kill["round_number"])
        return F.transform(matching, lambda r: F.struct(index.alias("kill_index"), kill.alias("k"), r.alias("r")))

    local = slim.select("id", "map_name", F.inline(F.flatten(F.transform("kills", pairs_of))))
    k, r = F.col("k"), F.col("r")
    hp, w = k["heatmap_point"], k["weapon"]
    kill_fields = {
        "killer_x": hp["killer_x"], "killer_y": hp["killer_y"], "victim_x": hp["victim_x"],
        "victim_y": hp["victim_y"], "element": w["element"], "type": w["type"], "weapon_name": w["weapon_name"],
    }
    cols = []
    for c in KILL_COLUMNS:
        if c in ("id", "map_name"):
            cols.append(F.col(c))
        elif c == "kill_index":
            cols.append(F.col("kill_index").cast("int").alias(c))
        elif c in kill_fields:
            cols.append(kill_fields[c].alias(c))
        else:
            cols.append(k[c].alias(c))
    in_documents = local.select(*cols, *[r[c].alias(c) for c in ROUND_CONTEXT])
    repeated = docs.where(F.col("copies") > 1).drop("copies")
    across = kills_with_rounds(flatten.kills(repeated), flatten.rounds(repeated))
    return in_documents.unionByName(across)


def analysis_columns(joined: DataFrame) -> DataFrame:
    """The kill-round columns the analyses use, in analysis order."""
    return joined.select(*ANALYSIS_COLUMNS)


def round_winner_flag(df: DataFrame, settings: AnalysisSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Add ``winner_team`` (raw name of the round's winner) and ``winner`` (1 for the focus team)."""
    team = round_winner_team("winner_side", "team_ct_name", "team_t_name")
    return df.select(
        "*",
        team.alias("winner_team"),
        is_focus(team, settings.focus_team, settings.aliases).alias("winner"),
    )


def pixel_expressions() -> dict[str, Column]:
    """Killer and victim pixel positions from joined calibration columns (``start_x`` ...)."""
    sx, sy, ex, ey, rx, ry = (F.col(c) for c in CALIBRATION_COLUMNS)
    return {
        "killer_px": world_to_pixel_x(F.col("killer_x"), sx, ex, rx),
        "killer_py": world_to_pixel_y(F.col("killer_y"), sy, ey, ry),
        "victim_px": world_to_pixel_x(F.col("victim_x"), sx, ex, rx),
        "victim_py": world_to_pixel_y(F.col("victim_y"), sy, ey, ry),
    }


def pixel_columns(df: DataFrame) -> DataFrame:
    """Add killer and victim pixel positions from a joined calibration."""
    return df.select("*", *[e.alias(n) for n, e in pixel_expressions().items()])


def clean_kills(
    frame: DataFrame, calibration: DataFrame, settings: AnalysisSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Cleaned kill rows of the focus map, which is kept before any trimming, so the filter reaches the scan."""
    return cleaned(filter_map(frame, settings.focus_map), calibration, settings)


def cleaned(
    frame: DataFrame, calibration: DataFrame, settings: AnalysisSettings = DEFAULT_SETTINGS, carry: tuple[str, ...] = ()
) -> DataFrame:
    """Cleaned kill rows of all maps in ``frame``; columns in ``carry`` are appended unchanged.

    In order: label the round winner from the raw names, flag assists,
    canonicalise team names, turn sides into CT flags, project positions to
    pixels with the map's own calibration, and strip every remaining string
    column (empty becomes NULL).  All of it is one projection after the
    calibration lookup.
    """
    df = with_calibration(frame, calibration)
    winner = is_focus(round_winner_team("winner_side", "team_ct_name", "team_t_name"), settings.focus_team, settings.aliases)
    pixels = pixel_expressions()
    replaced: dict[str, Column] = {
        "killer_x": pixels["killer_px"],
        "killer_y": pixels["killer_py"],
        "victim_x": pixels["victim_px"],
        "victim_y": pixels["victim_py"],
    }
    for c in TEAM_COLUMNS:
        replaced[c] = canonical_team(c, settings.aliases)
    for c in SIDE_COLUMNS:
        replaced[c] = is_ct(c)
    types = dict(frame.dtypes)
    cols = []
    for c in ANALYSIS_COLUMNS:
        if c in replaced:
            cols.append(replaced[c].alias(c))
        elif types[c] == "string" and c != "id":
            cols.append(blank_to_null(c).alias(c))
        else:
            cols.append(F.col(c))
    return df.select(*cols, winner.alias("winner"), has_value("assister_name").alias("has_assist"), *carry)
