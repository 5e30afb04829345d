"""Reference SQL for the jobs whose result can be stated as a plain query.

Each constant computes, in DuckDB SQL over the input tables registered as
views under their own names, the rows the job of the same name returns.  The
SQL is written independently of the Spark plans (flat set logic, window
ranking, explicit pair enumeration) so the tests can compare the two.
"""

from __future__ import annotations

from roundlake.config import DEFAULT_SETTINGS
from roundlake.functions.text import UNICODE_WHITESPACE

FOCUS = DEFAULT_SETTINGS.focus_team
MAP = DEFAULT_SETTINGS.focus_map
LANDMARK = DEFAULT_SETTINGS.focus_landmark

WS = " || ".join(f"chr({ord(c)})" for c in UNICODE_WHITESPACE)


def strip(expr: str) -> str:
    return f"nullif(trim({expr}, {WS}), '')"


def canon(expr: str) -> str:
    rules = []
    for rule in DEFAULT_SETTINGS.aliases:
        if rule.kind == "contains":
            cond = " OR ".join(f"contains({expr}, '{p}')" for p in rule.patterns)
        else:
            cond = f"{expr} IN ({', '.join(repr(p) for p in rule.patterns)})"
        rules.append(f"WHEN {cond} THEN '{rule.canonical}'")
    return strip(f"CASE {' '.join(rules)} ELSE {expr} END")


def focus(expr: str) -> str:
    return f"CASE WHEN {canon(expr)} = '{FOCUS}' THEN 1 ELSE 0 END"


def ct(expr: str) -> str:
    return f"CASE WHEN {expr} = 'CT' THEN 1 ELSE 0 END"


ACCEPTED = """
docs AS (
  SELECT *, CAST(timezone('UTC', received_at) AS DATE) AS arrival_day FROM match_documents
),
first_arrival AS (
  SELECT id, min(arrival_day) AS first_day FROM docs WHERE id IS NOT NULL GROUP BY id
),
accepted AS (
  SELECT d.* EXCLUDE (arrival_day) FROM docs d
  JOIN first_arrival f ON d.id = f.id AND d.arrival_day = f.first_day
)"""

KILLS = """
kill_items AS (
  SELECT id, map_name, unnest(kills) AS k, generate_subscripts(kills, 1) - 1 AS kill_index FROM accepted
),
kills_flat AS (
  SELECT id, CAST(kill_index AS INTEGER) AS kill_index, map_name,
    k.killer_side AS killer_side, k.killer_team AS killer_team, k.killed_side AS killed_side,
    k.killed_team AS killed_team, k.killer_name AS killer_name, k.killed_name AS killed_name,
    k.assister_name AS assister_name, k.heatmap_point.killer_x AS killer_x,
    k.heatmap_point.killer_y AS killer_y, k.round_number AS round_number,
    k.heatmap_point.victim_x AS victim_x, k.heatmap_point.victim_y AS victim_y,
    k.seconds AS seconds, k.weapon.element AS element, k.weapon.type AS type,
    k.weapon.weapon_name AS weapon_name, k.time_death_seconds AS time_death_seconds
  FROM kill_items
)"""

ROUNDS = """
round_items AS (
  SELECT id, map_name, unnest(rounds) AS r FROM accepted
),
rounds_flat AS (
  SELECT id, map_name, r.number AS round_number, r.tick AS tick, r.end_tick AS end_tick,
    r.end_reason AS end_reason, r.winner_side AS winner_side, CAST(len(r.kills) AS INTEGER) AS kills_count,
    r.winner_name AS winner_name, r.team_t_name AS team_t_name, r.team_ct_name AS team_ct_name,
    r.equipement_value_team_t AS equipement_value_team_t, r.equipement_value_team_ct AS equipement_value_team_ct,
    r.start_money_team_t AS start_money_team_t, r.start_money_team_ct AS start_money_team_ct,
    r.bomb_defused_count AS bomb_defused_count, r.bomb_exploded_count AS bomb_exploded_count,
    r.bomb_planted_count AS bomb_planted_count, r.flashbang_thrown_count AS flashbang_thrown_count,
    r.smoke_thrown_count AS smoke_thrown_count, r.he_thrown_count AS he_thrown_count,
    r.molotov_thrown_count AS molotov_thrown_count, r.incendiary_thrown_count AS incendiary_thrown_count,
    r.duration AS duration, r.damage_health_count AS damage_health_count,
    r.damage_armor_count AS damage_armor_count,
    r.average_health_damage_per_player AS average_health_damage_per_player
  FROM round_items
)"""

JOINED = """
joined AS (
  SELECT k.*, r.tick, r.end_tick, r.end_reason, r.winner_side, r.kills_count, r.winner_name,
    r.team_t_name, r.team_ct_name, r.equipement_value_team_t, r.equipement_value_team_ct,
    r.start_money_team_t, r.start_money_team_ct, r.duration
  FROM kills_flat k JOIN rounds_flat r ON k.id = r.id AND k.round_number = r.round_number
),
frame AS (
  SELECT id, kill_index, killer_side, killer_team, killed_side, killed_team, killer_name,
    killed_name, assister_name, killer_x, killer_y, round_number, victim_x, victim_y, seconds,
    element, type, weapon_name, time_death_seconds, map_name, end_reason, winner_side,
    winner_name, team_t_name, team_ct_name, equipement_value_team_t, equipement_value_team_ct,
    start_money_team_t, start_money_team_ct, duration
  FROM joined
)"""


def _px(v: str, axis: str) -> str:
    if axis == "x":
        return f"(f.{v} - c.start_x) / nullif(CAST(c.end_x AS DOUBLE) - c.start_x, 0) * c.res_x"
    return f"c.res_y - (f.{v} - c.start_y) / nullif(CAST(c.end_y AS DOUBLE) - c.start_y, 0) * c.res_y"


CLEAN = f"""
clean AS (
  SELECT f.id, f.kill_index, {ct('f.killer_side')} AS killer_side, {canon('f.killer_team')} AS killer_team,
    {ct('f.killed_side')} AS killed_side, {canon('f.killed_team')} AS killed_team,
    {strip('f.killer_name')} AS killer_name, {strip('f.killed_name')} AS killed_name,
    {strip('f.assister_name')} AS assister_name,
    {_px('killer_x', 'x')} AS killer_x, {_px('killer_y', 'y')} AS killer_y, f.round_number,
    {_px('victim_x', 'x')} AS victim_x, {_px('victim_y', 'y')} AS victim_y, f.seconds, f.element, f.type,
    {strip('f.weapon_name')} AS weapon_name, f.time_death_seconds, {strip('f.map_name')} AS map_name,
    {strip('f.end_reason')} AS end_reason, {ct('f.winner_side')} AS winner_side,
    {strip('f.winner_name')} AS winner_name, {canon('f.team_t_name')} AS team_t_name,
    {canon('f.team_ct_name')} AS team_ct_name, f.equipement_value_team_t, f.equipement_value_team_ct,
    f.start_money_team_t, f.start_money_team_ct, f.duration,
    {focus("CASE WHEN f.winner_side = 'CT' THEN f.team_ct_name ELSE f.team_t_name END")} AS winner,
    CASE WHEN f.assister_name IS NULL THEN 0 ELSE 1 END AS has_assist
  FROM frame f LEFT JOIN map_calibration c ON f.map_name = c.map_name
  WHERE f.map_name = '{MAP}'
),
clean_rows AS (
  SELECT *, row_number() OVER () AS rid FROM clean
),
labelled AS (
  SELECT c.*, l.landmark,
    sqrt((c.victim_x - l.px) * (c.victim_x - l.px) + (c.victim_y - l.py) * (c.victim_y - l.py)) AS distance
  FROM clean_rows c
  LEFT JOIN map_landmarks l
    ON l.map_name = c.map_name AND c.victim_x IS NOT NULL AND c.victim_y IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY c.rid ORDER BY distance, l.ordinal) = 1
)"""

BASE = "WITH " + ",".join([ACCEPTED, KILLS, ROUNDS, JOINED, CLEAN]) + "\n"

# Silver tables ------------------------------------------------------------------------

KILL_EVENTS = BASE + "SELECT * FROM kills_flat"

ROUND_RESULTS = BASE + "SELECT * FROM rounds_flat"

_FIRE = """SELECT id, g.thrower_name AS thrower_name, g.thrower_side AS thrower_side,
  g.round_number AS round_number, g.heatmap_point.X AS X, g.heatmap_point.Y AS Y,
  g.thrower_steamid AS thrower_steamid, g.tick AS tick, g.seconds AS seconds
FROM (SELECT id, unnest({field}) AS g FROM accepted)"""

INCENDIARY_THROWS = BASE + _FIRE.format(field="incendiaries")
MOLOTOV_THROWS = BASE + _FIRE.format(field="molotovs")
FLAME_THROWS = BASE + _FIRE.format(field="incendiaries") + "\nUNION ALL\n" + _FIRE.format(field="molotovs")

SMOKE_THROWS = BASE + """SELECT id, s.thrower_name AS thrower_name, s.thrower_side AS thrower_side,
  s.round_number AS round_number, s.heatmap_point.X AS X, s.heatmap_point.Y AS Y,
  s.thrower_steamid AS thrower_steamid, s.seconds AS seconds
FROM (SELECT id, unnest(r.smokes_started) AS s FROM (SELECT id, unnest(rounds) AS r FROM accepted))"""

_PLAYERS = """SELECT id, map_name, p.name AS name, p.team_name AS team_name, p.avg_time_death AS avg_time_death,
  CAST(len(p.deaths) AS INTEGER) AS deaths, p.entry_hold_kill_loss_count AS entry_hold_kill_loss_count,
  p.entry_hold_kill_won_count AS entry_hold_kill_won_count, p.entry_kill_loss_count AS entry_kill_loss_count,
  p.entry_kill_won_count AS entry_kill_won_count, CAST(len(p.entry_kills) AS INTEGER) AS entry_kills,
  p.kill_count AS kill_count, p.kill_per_round AS kill_per_round, p.trade_kill_count AS trade_kill_count
FROM (SELECT id, map_name, unnest({team}.team_players) AS p FROM accepted)"""

PLAYER_MATCH_STATS = BASE + _PLAYERS.format(team="team_t") + "\nUNION ALL\n" + _PLAYERS.format(team="team_ct")
SIDE_TEAM_PLAYERS = BASE + _PLAYERS.format(team="team_t")

_BOMB = """SELECT id, map_name, r.number AS round_number, r.end_reason AS end_reason, r.winner_side AS winner_side,
  r.winner_name AS winner_name, r.team_t_name AS team_t_name, r.team_ct_name AS team_ct_name,
  r.{event}.player_name AS player_name, r.{event}.site AS site, r.{event}.tick AS tick,
  r.{event}.seconds AS seconds, r.equipement_value_team_ct AS equipement_value_team_ct,
  r.start_money_team_t AS start_money_team_t, r.start_money_team_ct AS start_money_team_ct,
  r.bomb_defused_count AS bomb_defused_count, r.bomb_exploded_count AS bomb_exploded_count,
  r.bomb_planted_count AS bomb_planted_count
FROM round_items"""

BOMB_PLANTS = BASE + _BOMB.format(event="bomb_planted")
BOMB_DEFUSALS = BASE + _BOMB.format(event="bomb_defused")
BOMB_EXPLOSIONS = BASE + _BOMB.format(event="bomb_exploded")

SILVER_PUBLISH = BASE + f"""SELECT * FROM (VALUES ('placeholder', 0)) t(table_name, row_count) WHERE false
UNION ALL SELECT 'incendiaries', count(*) FROM ({_FIRE.format(field='incendiaries')})
UNION ALL SELECT 'molotovs', count(*) FROM ({_FIRE.format(field='molotovs')})
UNION ALL SELECT 'flames', (SELECT count(*) FROM ({_FIRE.format(field='incendiaries')})) + (SELECT count(*) FROM ({_FIRE.format(field='molotovs')}))
UNION ALL SELECT 'smokes', count(*) FROM (SELECT unnest(r.smokes_started) FROM round_items)
UNION ALL SELECT 'kills', count(*) FROM kills_flat
UNION ALL SELECT 'rounds', count(*) FROM rounds_flat
UNION ALL SELECT 'players', count(*) FROM ({_PLAYERS.format(team='team_t')} UNION ALL {_PLAYERS.format(team='team_ct')})
UNION ALL SELECT 'bomb_planted', count(*) FROM rounds_flat
UNION ALL SELECT 'bomb_defused', count(*) FROM rounds_flat
UNION ALL SELECT 'bomb_exploded', count(*) FROM rounds_flat"""

# Bronze --------------------------------------------------------------------------------

BRONZE_INGEST = BASE + "SELECT id, map_name, received_at, source_file FROM accepted"

BRONZE_MATCH_COUNT = BASE + "SELECT count(DISTINCT id) AS matches FROM accepted"

REJECTED_DOCUMENTS = BASE + """SELECT id, received_at, source_file, 'null_id' AS reason FROM match_documents WHERE id IS NULL
UNION ALL
SELECT d.id, d.received_at, d.source_file, 'known_id' AS reason
FROM docs d JOIN first_arrival f ON d.id = f.id WHERE d.arrival_day > f.first_day"""

INSERT_NEW_MATCHES = """SELECT s.id, s.received_at, s.source_file FROM match_documents s
WHERE s.received_at >= TIMESTAMPTZ '2021-01-01 00:00:00+00' AND s.id IS NOT NULL
  AND s.id NOT IN (SELECT id FROM match_documents
                   WHERE received_at < TIMESTAMPTZ '2021-01-01 00:00:00+00' AND id IS NOT NULL)"""

# Analysis ------------------------------------------------------------------------------

KILLS_WITH_ROUNDS = BASE + "SELECT * FROM joined"
ANALYSIS_FRAME = BASE + "SELECT * FROM frame"

CANONICAL_TEAM_NAMES = BASE + f"""SELECT raw_name, {canon('raw_name')} AS team FROM (
  SELECT team_t_name AS raw_name FROM rounds_flat UNION SELECT team_ct_name FROM rounds_flat
) WHERE raw_name IS NOT NULL"""

ROUND_WINNER_FLAGS = BASE + f"""SELECT id, round_number, winner_team, {focus('winner_team')} AS winner FROM (
  SELECT id, round_number, CASE WHEN winner_side = 'CT' THEN team_ct_name ELSE team_t_name END AS winner_team
  FROM rounds_flat)"""

SIDE_FLAGS = BASE + f"SELECT id, kill_index, {ct('killer_side')} AS killer_ct, {ct('killed_side')} AS killed_ct FROM kills_flat"
ASSIST_FLAGS = BASE + "SELECT id, kill_index, CASE WHEN assister_name IS NULL THEN 0 ELSE 1 END AS has_assist FROM kills_flat"

TRIMMED_KILL_STRINGS = BASE + f"""SELECT id, kill_index, {strip('map_name')} AS map_name, {strip('killer_side')} AS killer_side,
  {strip('killer_team')} AS killer_team, {strip('killed_side')} AS killed_side, {strip('killed_team')} AS killed_team,
  {strip('killer_name')} AS killer_name, {strip('killed_name')} AS killed_name, {strip('assister_name')} AS assister_name,
  killer_x, killer_y, round_number, victim_x, victim_y, seconds, element, type,
  {strip('weapon_name')} AS weapon_name, time_death_seconds FROM kills_flat"""

KILLS_WITH_CALIBRATION = BASE + """SELECT k.id, k.kill_index, k.map_name, c.start_x, c.start_y, c.end_x, c.end_y, c.res_x, c.res_y
FROM kills_flat k LEFT JOIN map_calibration c ON k.map_name = c.map_name"""

PIXEL_POSITIONS = BASE + f"""SELECT f.id, f.kill_index, {_px('killer_x', 'x')} AS killer_px, {_px('killer_y', 'y')} AS killer_py,
  {_px('victim_x', 'x')} AS victim_px, {_px('victim_y', 'y')} AS victim_py
FROM kills_flat f LEFT JOIN map_calibration c ON f.map_name = c.map_name"""

CALIBRATION_WIDE = """SELECT parameter,
  max(CASE WHEN map_name = 'de_canyon' THEN v END) AS de_canyon,
  max(CASE WHEN map_name = 'de_citadel' THEN v END) AS de_citadel,
  max(CASE WHEN map_name = 'de_foundry' THEN v END) AS de_foundry,
  max(CASE WHEN map_name = 'de_harbor' THEN v END) AS de_harbor,
  max(CASE WHEN map_name = 'de_lagoon' THEN v END) AS de_lagoon,
  max(CASE WHEN map_name = 'de_orchard' THEN v END) AS de_orchard,
  max(CASE WHEN map_name = 'de_quarry' THEN v END) AS de_quarry
FROM (UNPIVOT map_calibration ON end_x, end_y, res_x, res_y, start_x, start_y INTO NAME parameter VALUE v)
GROUP BY parameter"""

CLEAN_KILLS = BASE + "SELECT * FROM clean"
NEAREST_LANDMARK = BASE + "SELECT id, kill_index, victim_x, victim_y, landmark, distance FROM labelled"

KILLS_AT_LANDMARK = BASE + f"""SELECT id, kill_index, killer_name, killed_name, killer_team, killed_team, weapon_name,
  victim_x, victim_y, round_number, winner FROM labelled WHERE landmark = '{LANDMARK}'"""

LANDMARK_KILL_SUMMARY = BASE + f"""SELECT l.landmark, l.ordinal, count(b.rid) AS kills,
  CAST(coalesce(sum(b.winner), 0) AS BIGINT) AS focus_wins,
  CASE WHEN count(b.rid) = 0 THEN NULL ELSE coalesce(sum(b.winner), 0) / count(b.rid) END AS win_rate
FROM map_landmarks l LEFT JOIN labelled b ON b.landmark = l.landmark
WHERE l.map_name = '{MAP}' GROUP BY l.landmark, l.ordinal"""

MAP_POINTS = BASE + f"""SELECT id, kill_index, victim_x AS x, victim_y AS y,
  CASE WHEN killer_team = '{FOCUS}' THEN 'r' ELSE 'b' END AS color FROM clean"""

KILL_DENSITY_GRID = BASE + f"""SELECT map_name, cell_x, cell_y, count(*) AS kills, CAST(sum(focus) AS BIGINT) AS focus_kills FROM (
  SELECT f.map_name, CAST(floor(({_px('victim_x', 'x')}) / 32) AS INTEGER) AS cell_x,
    CAST(floor(({_px('victim_y', 'y')}) / 32) AS INTEGER) AS cell_y, {focus('f.killer_team')} AS focus,
    {_px('victim_x', 'x')} AS px, {_px('victim_y', 'y')} AS py, c.res_x, c.res_y
  FROM kills_flat f JOIN map_calibration c ON f.map_name = c.map_name)
WHERE px IS NOT NULL AND py IS NOT NULL AND px >= 0 AND px < res_x AND py >= 0 AND py < res_y
GROUP BY map_name, cell_x, cell_y"""

FOCUS_ROUND_WIN_RATE = BASE + f"""SELECT map_name, side, count(*) AS rounds, CAST(sum(winner) AS BIGINT) AS wins,
  sum(winner) / count(*) AS win_rate FROM (
  SELECT map_name, 'T' AS side, {focus("CASE WHEN winner_side = 'CT' THEN team_ct_name ELSE team_t_name END")} AS winner
  FROM rounds_flat WHERE {canon('team_t_name')} = '{FOCUS}'
  UNION ALL
  SELECT map_name, 'CT' AS side, {focus("CASE WHEN winner_side = 'CT' THEN team_ct_name ELSE team_t_name END")} AS winner
  FROM rounds_flat WHERE {canon('team_ct_name')} = '{FOCUS}')
GROUP BY map_name, side"""

WEAPON_OUTCOME_COUNTS = BASE + f"""SELECT map_name, {strip('weapon_name')} AS weapon_name, count(*) AS kills,
  CAST(sum({focus('killer_team')}) AS BIGINT) AS focus_kills,
  CAST(sum({focus('killer_team')} * {focus("CASE WHEN winner_side = 'CT' THEN team_ct_name ELSE team_t_name END")}) AS BIGINT) AS focus_kills_won
FROM joined GROUP BY 1, 2"""

_ONE_COPY = """
one_copy AS (
  SELECT a.* FROM accepted a
  WHERE a.received_at = (SELECT min(b.received_at) FROM accepted b WHERE b.id = a.id)
),
k1 AS (SELECT DISTINCT ON (id, kill_index) id, kill_index, round_number, killer_name
       FROM (SELECT id, generate_subscripts(kills, 1) - 1 AS kill_index, unnest(kills).round_number AS round_number,
                    unnest(kills).killer_name AS killer_name FROM one_copy)),
r1 AS (SELECT DISTINCT ON (id, round_number) id, round_number, kills_count
       FROM (SELECT id, unnest(rounds).number AS round_number, CAST(len(unnest(rounds).kills) AS INTEGER) AS kills_count FROM one_copy)),
p1 AS (SELECT DISTINCT ON (id, name) id, name, kill_count FROM (
       SELECT id, unnest(team_t.team_players).name AS name, unnest(team_t.team_players).kill_count AS kill_count FROM one_copy
       UNION ALL
       SELECT id, unnest(team_ct.team_players).name, unnest(team_ct.team_players).kill_count FROM one_copy))"""

KILL_COUNT_RECONCILIATION = BASE.rstrip() + "," + _ONE_COPY + """
SELECT r.id, r.round_number, r.kills_count AS stated, coalesce(c.n, 0) AS recorded
FROM r1 r LEFT JOIN (SELECT id, round_number, count(*) AS n FROM k1 GROUP BY 1, 2) c
  ON r.id = c.id AND r.round_number = c.round_number
WHERE r.kills_count IS DISTINCT FROM coalesce(c.n, 0)
UNION ALL
SELECT c.id, c.round_number, NULL, c.n
FROM (SELECT id, round_number, count(*) AS n FROM k1 GROUP BY 1, 2) c
WHERE NOT EXISTS (SELECT 1 FROM r1 r WHERE r.id = c.id AND r.round_number = c.round_number)"""

PLAYER_KILL_RECONCILIATION = BASE.rstrip() + "," + _ONE_COPY + """
SELECT p.id, p.name, p.kill_count AS stated,
  (SELECT count(*) FROM k1 WHERE k1.id = p.id AND k1.killer_name = p.name) AS recorded
FROM p1 p
WHERE p.kill_count IS DISTINCT FROM (SELECT count(*) FROM k1 WHERE k1.id = p.id AND k1.killer_name = p.name)"""

OPENING_KILL_WIN_RATE = BASE + f"""SELECT map_name, side, opening, count(*) AS rounds, CAST(sum(won) AS BIGINT) AS wins,
  sum(won) / count(*) AS win_rate FROM (
  SELECT map_name,
    CASE WHEN {focus('team_t_name')} = 1 THEN 'T' WHEN {focus('team_ct_name')} = 1 THEN 'CT' END AS side,
    CASE WHEN {focus('killer_team')} = 1 THEN 'focus' ELSE 'opponent' END AS opening,
    {focus("CASE WHEN winner_side = 'CT' THEN team_ct_name ELSE team_t_name END")} AS won
  FROM (SELECT DISTINCT ON (id, round_number) * FROM joined ORDER BY id, round_number, kill_index))
WHERE side IS NOT NULL GROUP BY 1, 2, 3"""

# Features ------------------------------------------------------------------------------

CANDIDATE_FEATURES = BASE + """SELECT id, kill_index, killer_side, killer_team, killed_side, killed_team, killer_name,
  killed_name, killer_x, killer_y, round_number, victim_x, victim_y, seconds, element, type, weapon_name,
  time_death_seconds, team_t_name, team_ct_name, equipement_value_team_t, equipement_value_team_ct,
  start_money_team_t, start_money_team_ct, duration, has_assist FROM clean"""

_FEATURES = """killer_side, killer_team, killed_side, killed_team, killer_name, killed_name, killer_x, killer_y,
  round_number, victim_x, victim_y, weapon_name, team_t_name, team_ct_name, equipement_value_team_t,
  equipement_value_team_ct, start_money_team_t, start_money_team_ct"""

FEATURE_TARGET = BASE + f"SELECT id, kill_index, {_FEATURES}, winner FROM clean"

_COMPLETE_COLUMNS = [
    "kill_index", "killer_side", "killer_team", "killed_side", "killed_team", "killer_name", "killed_name",
    "killer_x", "killer_y", "round_number", "victim_x", "victim_y", "seconds", "element", "type", "weapon_name",
    "time_death_seconds", "map_name", "end_reason", "winner_side", "winner_name", "team_t_name", "team_ct_name",
    "equipement_value_team_t", "equipement_value_team_ct", "start_money_team_t", "start_money_team_ct",
    "duration", "winner", "has_assist",
]
_DOUBLE_COLUMNS = {"killer_x", "killer_y", "victim_x", "victim_y", "seconds", "time_death_seconds", "duration"}

COMPLETE_ROWS = BASE + "SELECT id, " + ", ".join(_COMPLETE_COLUMNS) + " FROM clean WHERE " + " AND ".join(
    f"{c} IS NOT NULL" + (f" AND NOT isnan({c})" if c in _DOUBLE_COLUMNS else "") for c in _COMPLETE_COLUMNS
)

HOLDOUT_MATCH = BASE + """SELECT id, kill_index,
  CASE WHEN id = (SELECT min(id) FROM clean) THEN 'holdout' ELSE 'rest' END AS part FROM clean"""

_STRING_FEATURES = ("killer_team", "killed_team", "killer_name", "killed_name", "weapon_name", "team_t_name", "team_ct_name")

LABEL_DICTIONARY = BASE + "SELECT column_name, value, CAST(row_number() OVER (PARTITION BY column_name ORDER BY fid, fki) - 1 AS INTEGER) AS code FROM (\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, {c} AS value, min(id) AS fid, arg_min(kill_index, id) AS fki FROM ("
    f"SELECT {c}, id, kill_index, row_number() OVER (PARTITION BY {c} ORDER BY id, kill_index) AS rn "
    f"FROM clean WHERE id <> (SELECT min(id) FROM clean)) WHERE rn = 1 GROUP BY {c}"
    for c in _STRING_FEATURES
) + ")"

# Lake ----------------------------------------------------------------------------------

_ROUTED = """
SELECT store, key, split_part(key, '/', 2) AS layer,
  CASE WHEN len(string_split(key, '/')) > 3
       THEN array_to_string(string_split(key, '/')[3:len(string_split(key, '/')) - 1], '/') || '/' ELSE '' END AS table_dir,
  string_split(key, '/')[-1] AS file_name
FROM (SELECT DISTINCT store, key FROM lake_objects)
WHERE len(string_split(key, '/')) >= 3 AND split_part(key, '/', 2) IN ('bronze', 'silver')
  AND NOT coalesce(list_bool_or(list_transform(string_split(key, '/')[3:len(string_split(key, '/')) - 1], lambda s: starts_with(s, '_'))), false)"""

LAKE_ROUTES = _ROUTED

_MANIFEST = """SELECT r.key AS path, r.layer, r.table_dir, r.file_name, s.length
FROM ({routed}) r JOIN (SELECT store, key, max(size) AS length FROM lake_objects GROUP BY 1, 2) s
  ON r.store = s.store AND r.key = s.key
WHERE r.store = '{store}' AND ends_with(r.key, 'parquet')"""

LAKE_MANIFEST = _MANIFEST.format(routed=_ROUTED, store="lake")

MISSING_LAKE_FILES = f"""SELECT * FROM ({LAKE_MANIFEST}) m
WHERE NOT EXISTS (SELECT 1 FROM ({_MANIFEST.format(routed=_ROUTED, store='mirror')}) x
                  WHERE x.layer = m.layer AND x.table_dir = m.table_dir AND x.file_name = m.file_name)"""

LAKE_SYNC = f"""SELECT path, 'matches/' || layer || '/' || table_dir || file_name AS mirror_key, length
FROM ({MISSING_LAKE_FILES})"""

LAKE_LAYER_SIZES = f"""SELECT r.store, r.layer, r.table_dir, count(*) AS files, CAST(sum(s.size) AS BIGINT) AS bytes
FROM ({_ROUTED}) r JOIN (SELECT store, key, max(size) AS size FROM lake_objects GROUP BY 1, 2) s
  ON r.store = s.store AND r.key = s.key
WHERE ends_with(r.file_name, 'parquet') GROUP BY 1, 2, 3"""


def reference_sql() -> dict[str, str]:
    """Job name -> DuckDB SQL stating that job's result."""
    return {
        "kill_events": KILL_EVENTS,
        "round_results": ROUND_RESULTS,
        "incendiary_throws": INCENDIARY_THROWS,
        "molotov_throws": MOLOTOV_THROWS,
        "flame_throws": FLAME_THROWS,
        "smoke_throws": SMOKE_THROWS,
        "player_match_stats": PLAYER_MATCH_STATS,
        "side_team_players": SIDE_TEAM_PLAYERS,
        "bomb_plants": BOMB_PLANTS,
        "bomb_defusals": BOMB_DEFUSALS,
        "bomb_explosions": BOMB_EXPLOSIONS,
        "silver_publish": SILVER_PUBLISH,
        "silver_stream_publish": SILVER_PUBLISH,
        "bronze_ingest": BRONZE_INGEST,
        "bronze_match_count": BRONZE_MATCH_COUNT,
        "rejected_documents": REJECTED_DOCUMENTS,
        "insert_new_matches": INSERT_NEW_MATCHES,
        "kills_with_rounds": KILLS_WITH_ROUNDS,
        "analysis_frame": ANALYSIS_FRAME,
        "canonical_team_names": CANONICAL_TEAM_NAMES,
        "round_winner_flags": ROUND_WINNER_FLAGS,
        "side_flags": SIDE_FLAGS,
        "assist_flags": ASSIST_FLAGS,
        "trimmed_kill_strings": TRIMMED_KILL_STRINGS,
        "kills_with_calibration": KILLS_WITH_CALIBRATION,
        "pixel_positions": PIXEL_POSITIONS,
        "calibration_wide": CALIBRATION_WIDE,
        "clean_kills": CLEAN_KILLS,
        "nearest_landmark": NEAREST_LANDMARK,
        "kills_at_landmark": KILLS_AT_LANDMARK,
        "landmark_kill_summary": LANDMARK_KILL_SUMMARY,
        "map_points": MAP_POINTS,
        "kill_density_grid": KILL_DENSITY_GRID,
        "focus_round_win_rate": FOCUS_ROUND_WIN_RATE,
        "weapon_outcome_counts": WEAPON_OUTCOME_COUNTS,
        "opening_kill_win_rate": OPENING_KILL_WIN_RATE,
        "kill_count_reconciliation": KILL_COUNT_RECONCILIATION,
        "player_kill_reconciliation": PLAYER_KILL_RECONCILIATION,
        "candidate_features": CANDIDATE_FEATURES,
        "feature_target": FEATURE_TARGET,
        "complete_rows": COMPLETE_ROWS,
        "holdout_match": HOLDOUT_MATCH,
        "label_dictionary": LABEL_DICTIONARY,
        "lake_routes": LAKE_ROUTES,
        "lake_manifest": LAKE_MANIFEST,
        "missing_lake_files": MISSING_LAKE_FILES,
        "lake_sync": LAKE_SYNC,
        "lake_layer_sizes": LAKE_LAYER_SIZES,
    }
