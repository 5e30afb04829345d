"""Flatten nested match documents into the ten silver event tables.

Every function takes documents (one row per accepted delivery) and returns a
flat table; ``carry`` names document columns to append to every row (the
silver tables carry the arrival day they are stored by).  All unnesting is an inner ``explode``: a NULL or empty array
gives no rows.  Unnesting runs inside each scan task, so none of these
tables needs a shuffle; nested-column pruning lets each one read only the
fields it projects.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Column names of the silver tables, in table order.
FIRE_COLUMNS = ("id", "thrower_name", "thrower_side", "round_number", "X", "Y", "thrower_steamid", "tick", "seconds")
SMOKE_COLUMNS = ("id", "thrower_name", "thrower_side", "round_number", "X", "Y", "thrower_steamid", "seconds")
KILL_COLUMNS = (
    "id", "kill_index", "map_name", "killer_side", "killer_team", "killed_side", "killed_team",
    "killer_name", "killed_name", "assister_name", "killer_x", "killer_y", "round_number",
    "victim_x", "victim_y", "seconds", "element", "type", "weapon_name", "time_death_seconds",
)
ROUND_COLUMNS = (
    "id", "map_name", "round_number", "tick", "end_tick", "end_reason", "winner_side", "kills_count",
    "winner_name", "team_t_name", "team_ct_name", "equipement_value_team_t", "equipement_value_team_ct",
    "start_money_team_t", "start_money_team_ct", "bomb_defused_count", "bomb_exploded_count",
    "bomb_planted_count", "flashbang_thrown_count", "smoke_thrown_count", "he_thrown_count",
    "molotov_thrown_count", "incendiary_thrown_count", "duration", "damage_health_count",
    "damage_armor_count", "average_health_damage_per_player",
)
PLAYER_COLUMNS = (
    "id", "map_name", "name", "team_name", "avg_time_death", "deaths", "entry_hold_kill_loss_count",
    "entry_hold_kill_won_count", "entry_kill_loss_count", "entry_kill_won_count", "entry_kills",
    "kill_count", "kill_per_round", "trade_kill_count",
)
BOMB_EVENT_FIELDS = ("player_name", "site", "tick", "seconds")
BOMB_COLUMNS = (
    "id", "map_name", "round_number", "end_reason", "winner_side", "winner_name", "team_t_name",
    "team_ct_name", *BOMB_EVENT_FIELDS, "equipement_value_team_ct", "start_money_team_t",
    "start_money_team_ct", "bomb_defused_count", "bomb_exploded_count", "bomb_planted_count",
)


def array_length(col: Column) -> Column:
    """Length of an array: 0 when empty, NULL when the array is NULL."""
    return F.when(col.isNotNull(), F.size(col))


def _fires(docs: DataFrame, field: str, carry: tuple[str, ...] = ()) -> DataFrame:
    g = F.col("g")
    return docs.select("id", *carry, F.explode(field).alias("g")).select(
        "id",
        g["thrower_name"].alias("thrower_name"),
        g["thrower_side"].alias("thrower_side"),
        g["round_number"].alias("round_number"),
        g["heatmap_point"]["X"].alias("X"),
        g["heatmap_point"]["Y"].alias("Y"),
        g["thrower_steamid"].alias("thrower_steamid"),
        g["tick"].alias("tick"),
        g["seconds"].alias("seconds"),
        *carry,
    )


def incendiaries(docs: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per incendiary grenade thrown (no map column)."""
    return _fires(docs, "incendiaries", carry)


def molotovs(docs: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per molotov thrown."""
    return _fires(docs, "molotovs", carry)


def flames(docs: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Incendiaries followed by molotovs; duplicates kept, no column telling them apart."""
    return incendiaries(docs, carry).unionByName(molotovs(docs, carry))


def smokes(docs: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per smoke, unnested from ``rounds[].smokes_started[]``.

    ``round_number`` is the smoke's own field, not its parent round's number.
    """
    s = F.col("s")
    return (
        docs.select("id", *carry, F.explode("rounds").alias("r"))
        .select("id", *carry, F.explode("r.smokes_started").alias("s"))
        .select(
            "id",
            s["thrower_name"].alias("thrower_name"),
            s["thrower_side"].alias("thrower_side"),
            s["round_number"].alias("round_number"),
            s["heatmap_point"]["X"].alias("X"),
            s["heatmap_point"]["Y"].alias("Y"),
            s["thrower_steamid"].alias("thrower_steamid"),
            s["seconds"].alias("seconds"),
            *carry,
        )
    )


def kills(docs: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per kill; ``kill_index`` is the kill's 0-based position in the document.

    Positions and weapon fields are lifted out of their structs and are NULL
    when the struct is NULL.  ``(id, kill_index)`` identifies a kill row.
    """
    k = F.col("k")
    hp = k["heatmap_point"]
    w = k["weapon"]
    return docs.select("id", "map_name", *carry, F.posexplode("kills").alias("kill_index", "k")).select(
        "id",
        F.col("kill_index").cast("int").alias("kill_index"),
        "map_name",
        k["killer_side"].alias("killer_side"),
        k["killer_team"].alias("killer_team"),
        k["killed_side"].alias("killed_side"),
        k["killed_team"].alias("killed_team"),
        k["killer_name"].alias("killer_name"),
        k["killed_name"].alias("killed_name"),
        k["assister_name"].alias("assister_name"),
        hp["killer_x"].alias("killer_x"),
        hp["killer_y"].alias("killer_y"),
        k["round_number"].alias("round_number"),
        hp["victim_x"].alias("victim_x"),
        hp["victim_y"].alias("victim_y"),
        k["seconds"].alias("seconds"),
        w["element"].alias("element"),
        w["type"].alias("type"),
        w["weapon_name"].alias("weapon_name"),
        k["time_death_seconds"].alias("time_death_seconds"),
        *carry,
    )


def rounds(docs: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per round; ``kills_count`` is the length of the round's kill list."""
    r = F.col("r")
    copied = [c for c in ROUND_COLUMNS if c not in ("id", "map_name", "round_number", "kills_count")]
    cols = {c: r[c].alias(c) for c in copied}
    cols["round_number"] = r["number"].alias("round_number")
    cols["kills_count"] = array_length(r["kills"]).alias("kills_count")
    return docs.select("id", "map_name", *carry, F.explode("rounds").alias("r")).select(
        "id", "map_name", *[cols[c] for c in ROUND_COLUMNS[2:]], *carry
    )


def team_players(docs: DataFrame, side: str = "T", carry: tuple[str, ...] = ()) -> DataFrame:
    """Players of the team that started on ``side`` (``"T"`` or ``"CT"``).

    ``deaths`` and ``entry_kills`` become the lengths of those arrays.
    """
    team = {"T": "team_t", "CT": "team_ct"}[side.upper()]
    p = F.col("p")
    lengths = {"deaths", "entry_kills"}
    return docs.select("id", "map_name", *carry, F.explode(f"{team}.team_players").alias("p")).select(
        "id",
        "map_name",
        *[
            (array_length(p[c]) if c in lengths else p[c]).alias(c)
            for c in PLAYER_COLUMNS[2:]
        ],
        *carry,
    )


def players(docs: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Players of both teams; no side column."""
    return team_players(docs, "T", carry).unionByName(team_players(docs, "CT", carry))


def bomb_events(docs: DataFrame, event: str, carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per round with round context and the fields of ``event``.

    ``event`` is ``bomb_planted``, ``bomb_defused`` or ``bomb_exploded``;
    its fields are NULL for rounds where it did not happen.
    """
    r = F.col("r")
    ev = r[event]
    cols = []
    for c in BOMB_COLUMNS[2:]:
        if c == "round_number":
            cols.append(r["number"].alias(c))
        elif c in BOMB_EVENT_FIELDS:
            cols.append(ev[c].alias(c))
        else:
            cols.append(r[c].alias(c))
    return docs.select("id", "map_name", *carry, F.explode("rounds").alias("r")).select("id", "map_name", *cols, *carry)


def bomb_planted(docs: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    return bomb_events(docs, "bomb_planted", carry)


def bomb_defused(docs: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    return bomb_events(docs, "bomb_defused", carry)


def bomb_exploded(docs: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    return bomb_events(docs, "bomb_exploded", carry)


# Column order of each silver table.
TABLE_COLUMNS = {
    "incendiaries": FIRE_COLUMNS,
    "molotovs": FIRE_COLUMNS,
    "flames": FIRE_COLUMNS,
    "smokes": SMOKE_COLUMNS,
    "kills": KILL_COLUMNS,
    "rounds": ROUND_COLUMNS,
    "players": PLAYER_COLUMNS,
    "bomb_planted": BOMB_COLUMNS,
    "bomb_defused": BOMB_COLUMNS,
    "bomb_exploded": BOMB_COLUMNS,
}

# Tables stored in one folder per map, so a filter on the map skips the others.
MAP_PARTITIONED = ("kills", "rounds", "players", "bomb_planted", "bomb_defused", "bomb_exploded")

# The silver tables, in publishing order: table name -> flattening function.
SILVER_TABLES = {
    "incendiaries": incendiaries,
    "molotovs": molotovs,
    "flames": flames,
    "smokes": smokes,
    "kills": kills,
    "rounds": rounds,
    "players": players,
    "bomb_planted": bomb_planted,
    "bomb_defused": bomb_defused,
    "bomb_exploded": bomb_exploded,
}
