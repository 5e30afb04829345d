"""Analysis jobs over kills and rounds: cleaning, positions, landmarks and summaries.

Each job reads the deliveries of a data folder, keeps the documents bronze
accepts, flattens what it needs and returns a DataFrame.  Filters on the map
sit before any trimming, so they reach the document scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roundlake.config import AnalysisSettings, DEFAULT_SETTINGS
from roundlake.functions.geometry import grid_cell
from roundlake.functions.teams import canonical_team, has_value, is_ct, is_focus
from roundlake.functions.text import blank_to_null, clean_string_columns
from roundlake.operators import cleaning, flatten
from roundlake.operators.dimensions import nearest_landmark_columns, with_calibration
from roundlake.operators.ingest import accept_documents
from roundlake.plans import gold
from roundlake.plans.bronze import bronze_ingest
from roundlake.plans.common import accepted_documents, delivered_documents, run_lakehouse
from roundlake.plans.silver import publish_silver, read_silver
from roundlake.sources.lakehouse import Lakehouse
from roundlake.sources.tables import MAP_CALIBRATION, MAP_LANDMARKS, read_table


def _kills(spark: SparkSession, data_dir: str) -> DataFrame:
    return flatten.kills(accepted_documents(spark, data_dir))


def _rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    return flatten.rounds(accepted_documents(spark, data_dir))


def _calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, MAP_CALIBRATION)


def _landmarks(spark: SparkSession, data_dir: str, map_name: str | None = None) -> DataFrame:
    lm = read_table(spark, data_dir, MAP_LANDMARKS).select("map_name", "ordinal", "landmark", "px", "py")
    return lm if map_name is None else lm.where(F.col("map_name") == F.lit(map_name))


def kills_with_rounds(spark: SparkSession, data_dir: str, within_documents: bool = False) -> DataFrame:
    """Every kill joined to its round's outcome, teams and economy.

    By default a join on ``(id, round_number)``.  With ``within_documents``
    the pairs are formed inside each document instead, so kill rows are not
    shuffled; that trades the shuffle for per-kill array work and pays off
    only where shuffling the kill table is the bottleneck.
    """
    if within_documents:
        docs = accept_documents(delivered_documents(spark, data_dir), with_copies=True)
        return cleaning.kills_with_rounds_in_documents(docs)
    return cleaning.kills_with_rounds(_kills(spark, data_dir), _rounds(spark, data_dir))


def analysis_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kill-round rows narrowed to the analysis columns, with row identity kept."""
    return cleaning.analysis_columns(kills_with_rounds(spark, data_dir))


def canonical_team_names(spark: SparkSession, data_dir: str, settings: AnalysisSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Each distinct raw team name of the rounds table with its canonical name."""
    rounds = _rounds(spark, data_dir)
    names = (
        rounds.select(F.col("team_t_name").alias("raw_name"))
        .unionByName(rounds.select(F.col("team_ct_name").alias("raw_name")))
        .where(F.col("raw_name").isNotNull())
        .distinct()
    )
    return names.select("raw_name", canonical_team("raw_name", settings.aliases).alias("team"))


def round_winner_flags(spark: SparkSession, data_dir: str, settings: AnalysisSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Per round: the winning team's raw name and whether it is the focus team."""
    flagged = cleaning.round_winner_flag(_rounds(spark, data_dir), settings)
    return flagged.select("id", "round_number", "winner_team", F.col("winner").cast("int").alias("winner"))


def side_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Killer and victim sides as 1 for exactly ``CT``, else 0."""
    return _kills(spark, data_dir).select(
        "id", "kill_index", is_ct("killer_side").alias("killer_ct"), is_ct("killed_side").alias("killed_ct")
    )


def assist_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """1 when the kill had an assister (an empty name counts), else 0."""
    return _kills(spark, data_dir).select("id", "kill_index", has_value("assister_name").alias("has_assist"))


def trimmed_kill_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kill rows with every text column but ``id`` stripped, empty text as NULL."""
    return clean_string_columns(_kills(spark, data_dir), exclude=("id",))


def kills_with_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each kill with its own map's calibration, NULL for uncalibrated maps."""
    joined = with_calibration(_kills(spark, data_dir).select("id", "kill_index", "map_name"), _calibration(spark, data_dir))
    return joined.select("id", "kill_index", "map_name", "start_x", "start_y", "end_x", "end_y", "res_x", "res_y")


def _kill_pixels(spark: SparkSession, data_dir: str) -> DataFrame:
    kills = _kills(spark, data_dir).select(
        "id", "kill_index", "map_name", "killer_team", "killer_x", "killer_y", "victim_x", "victim_y"
    )
    return cleaning.pixel_columns(with_calibration(kills, _calibration(spark, data_dir)))


def pixel_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Killer and victim positions in pixels of each kill's own map image."""
    return _kill_pixels(spark, data_dir).select("id", "kill_index", "killer_px", "killer_py", "victim_px", "victim_py")


def calibration_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibration transposed: one row per parameter, one column per map."""
    cal = _calibration(spark, data_dir)
    maps = sorted(r[0] for r in cal.select("map_name").distinct().collect())
    long = cal.unpivot("map_name", list(cleaning.CALIBRATION_COLUMNS), "parameter", "value")
    wide = long.groupBy("parameter").pivot("map_name", maps).agg(F.first("value"))
    return wide.select("parameter", *[F.col(f"`{m}`").cast("int").alias(m) for m in maps])


def clean_kills(spark: SparkSession, data_dir: str, settings: AnalysisSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Cleaned kill rows of the focus map (see ``operators.cleaning.clean_kills``).

    They are read from the stored table if ``settings`` names its lakehouse.
    """
    if settings.lake is not None:
        return gold.read_clean_kills(settings.lake, settings.focus_map)
    return cleaning.clean_kills(analysis_frame(spark, data_dir), _calibration(spark, data_dir), settings)


def _labelled(spark: SparkSession, data_dir: str, settings: AnalysisSettings, clean: DataFrame | None = None) -> DataFrame:
    clean = clean if clean is not None else clean_kills(spark, data_dir, settings)
    return nearest_landmark_columns(clean, _landmarks(spark, data_dir, settings.focus_map), "victim_x", "victim_y")


def nearest_landmark(spark: SparkSession, data_dir: str, settings: AnalysisSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Each cleaned kill with the landmark nearest to the victim and its distance."""
    return _labelled(spark, data_dir, settings).select("id", "kill_index", "victim_x", "victim_y", "landmark", "distance")


LANDMARK_KILL_COLUMNS = (
    "id", "kill_index", "killer_name", "killed_name", "killer_team", "killed_team", "weapon_name",
    "victim_x", "victim_y", "round_number", "winner",
)


def kills_at_landmark_frame(clean: DataFrame, landmarks: DataFrame, landmark: str) -> DataFrame:
    labelled = nearest_landmark_columns(clean, landmarks, "victim_x", "victim_y")
    return labelled.where(F.col("landmark") == F.lit(landmark)).select(*LANDMARK_KILL_COLUMNS)


def kills_at_landmark(
    spark: SparkSession,
    data_dir: str,
    settings: AnalysisSettings = DEFAULT_SETTINGS,
    lake: Lakehouse | None = None,
) -> DataFrame:
    """Which kills on the focus map happened at the focus landmark, and did the focus team win.

    The full pipeline: deliveries are ingested to bronze, the kills and
    rounds silver tables are published from it, the silver tables are joined
    and cleaned, kills are labelled with their nearest landmark, and the
    result is written as a table and returned.
    """
    lake = run_lakehouse(spark, lake)
    bronze_ingest(lake, delivered_documents(spark, data_dir))
    publish_silver(lake, lake.read("bronze", "matches"), ("kills", "rounds"))
    # Both tables are stored per map; a match's rounds share its map, so
    # filtering both sides first is exact and prunes the other maps' folders.
    kills = cleaning.filter_map(read_silver(lake, "kills"), settings.focus_map)
    rounds = cleaning.filter_map(read_silver(lake, "rounds"), settings.focus_map)
    frame = cleaning.analysis_columns(cleaning.kills_with_rounds(kills, rounds))
    clean = cleaning.clean_kills(frame, _calibration(spark, data_dir), settings)
    result = kills_at_landmark_frame(clean, _landmarks(spark, data_dir, settings.focus_map), settings.focus_landmark)
    lake.overwrite(result, "gold", "kills_at_landmark")
    return lake.read("gold", "kills_at_landmark")


def landmark_kill_summary(spark: SparkSession, data_dir: str, settings: AnalysisSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Per landmark of the focus map: kills, focus-team round wins among them, win rate."""
    labelled = _labelled(spark, data_dir, settings).where(F.col("landmark").isNotNull())
    counts = labelled.groupBy("landmark").agg(
        F.count(F.lit(1)).alias("kills"), F.sum(F.col("winner")).cast("long").alias("focus_wins")
    )
    lms = _landmarks(spark, data_dir, settings.focus_map).select("landmark", "ordinal")
    out = lms.join(counts, on="landmark", how="left").select(
        "landmark",
        "ordinal",
        F.coalesce(F.col("kills"), F.lit(0)).cast("long").alias("kills"),
        F.coalesce(F.col("focus_wins"), F.lit(0)).cast("long").alias("focus_wins"),
    )
    return out.withColumn("win_rate", F.try_divide(F.col("focus_wins").cast("double"), F.col("kills").cast("double")))


def map_points(spark: SparkSession, data_dir: str, settings: AnalysisSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Victim pixel positions coloured ``r`` when the focus team made the kill, else ``b``."""
    clean = clean_kills(spark, data_dir, settings)
    color = F.when(F.col("killer_team") == F.lit(settings.focus_team), F.lit("r")).otherwise(F.lit("b"))
    return clean.select("id", "kill_index", F.col("victim_x").alias("x"), F.col("victim_y").alias("y"), color.alias("color"))


def kill_density_grid(
    spark: SparkSession, data_dir: str, cell_size: int = 32, settings: AnalysisSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Kills per map and pixel grid cell, with the focus team's share, over all calibrated maps."""
    px = _kill_pixels(spark, data_dir)
    inside = (
        F.col("victim_px").isNotNull() & F.col("victim_py").isNotNull()
        & (F.col("victim_px") >= 0) & (F.col("victim_px") < F.col("res_x"))
        & (F.col("victim_py") >= 0) & (F.col("victim_py") < F.col("res_y"))
    )
    cells = px.where(inside).select(
        "map_name",
        grid_cell(F.col("victim_px"), cell_size).alias("cell_x"),
        grid_cell(F.col("victim_py"), cell_size).alias("cell_y"),
        is_focus(F.col("killer_team"), settings.focus_team, settings.aliases).alias("focus"),
    )
    return cells.groupBy("map_name", "cell_x", "cell_y").agg(
        F.count(F.lit(1)).alias("kills"), F.sum("focus").cast("long").alias("focus_kills")
    )


def approx_victim_position_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles of victim pixel positions per calibrated map."""
    px = _kill_pixels(spark, data_dir).where(
        F.col("start_x").isNotNull() & (F.col("victim_px").isNotNull() | F.col("victim_py").isNotNull())
    )
    probs = [0.25, 0.5, 0.75]
    agg = px.groupBy("map_name").agg(
        F.percentile_approx("victim_px", probs, accuracy).alias("qx"),
        F.percentile_approx("victim_py", probs, accuracy).alias("qy"),
    )
    return agg.select(
        "map_name",
        *[F.col("qx")[i].alias(f"q{int(p * 100)}_x") for i, p in enumerate(probs)],
        *[F.col("qy")[i].alias(f"q{int(p * 100)}_y") for i, p in enumerate(probs)],
    )


def focus_round_win_rate(spark: SparkSession, data_dir: str, settings: AnalysisSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Per map and side the focus team played: rounds, wins and win rate."""
    rounds = cleaning.round_winner_flag(_rounds(spark, data_dir), settings)
    sides = F.array(
        F.struct(F.lit("T").alias("side"), is_focus(F.col("team_t_name"), settings.focus_team, settings.aliases).alias("plays")),
        F.struct(F.lit("CT").alias("side"), is_focus(F.col("team_ct_name"), settings.focus_team, settings.aliases).alias("plays")),
    )
    played = (
        rounds.select("map_name", "winner", F.explode(sides).alias("s"))
        .where(F.col("s.plays") == 1)
        .select("map_name", F.col("s.side").alias("side"), "winner")
    )
    out = played.groupBy("map_name", "side").agg(
        F.count(F.lit(1)).alias("rounds"), F.sum("winner").cast("long").alias("wins")
    )
    return out.withColumn("win_rate", F.col("wins") / F.col("rounds"))


def one_copy_per_match(docs: DataFrame) -> DataFrame:
    """Keep, for each id, the copies delivered first (exact copies share that time).

    Flattened rows of those copies are then deduplicated by their row keys.
    """
    first = docs.groupBy("id").agg(F.min("received_at").alias("received_at"))
    return docs.join(first, on=["id", "received_at"], how="left_semi")


def kill_count_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rounds whose stated kill count differs from the kills recorded, and kills without a round.

    One copy of each match is used.  A round whose stated count is NULL
    cannot be confirmed and is reported.
    """
    docs = one_copy_per_match(accepted_documents(spark, data_dir))
    rounds = (
        flatten.rounds(docs).select("id", "round_number", "kills_count").dropDuplicates(["id", "round_number"])
        .withColumn("_in_rounds", F.lit(True))
    )
    recorded = (
        flatten.kills(docs).select("id", "kill_index", "round_number").dropDuplicates(["id", "kill_index"])
        .groupBy("id", "round_number").agg(F.count(F.lit(1)).alias("recorded"))
    )
    joined = rounds.join(recorded, on=["id", "round_number"], how="full_outer").select(
        "id",
        "round_number",
        F.col("kills_count").cast("int").alias("stated"),
        F.coalesce(F.col("recorded"), F.lit(0)).cast("long").alias("recorded"),
        F.col("_in_rounds").isNotNull().alias("_in_rounds"),
    )
    differs = ~F.col("stated").cast("long").eqNullSafe(F.col("recorded"))
    return joined.where(~F.col("_in_rounds") | differs).drop("_in_rounds")


def player_kill_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Players whose stated kill count differs from the kills recorded with them as killer."""
    docs = one_copy_per_match(accepted_documents(spark, data_dir))
    players = flatten.players(docs).select("id", "name", "kill_count").dropDuplicates(["id", "name"])
    recorded = (
        flatten.kills(docs).select("id", "kill_index", "killer_name").dropDuplicates(["id", "kill_index"])
        .groupBy("id", F.col("killer_name").alias("name")).agg(F.count(F.lit(1)).alias("recorded"))
    )
    joined = players.join(recorded, on=["id", "name"], how="left").select(
        "id", "name", F.col("kill_count").alias("stated"), F.coalesce(F.col("recorded"), F.lit(0)).cast("long").alias("recorded")
    )
    return joined.where(~F.col("stated").eqNullSafe(F.col("recorded")))


def weapon_outcome_counts(spark: SparkSession, data_dir: str, settings: AnalysisSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Per map and weapon: kills, focus-team kills, and those in rounds the focus team won."""
    joined = cleaning.round_winner_flag(kills_with_rounds(spark, data_dir), settings)
    focus = is_focus(F.col("killer_team"), settings.focus_team, settings.aliases)
    rows = joined.select(
        "map_name",
        blank_to_null("weapon_name").alias("weapon_name"),
        focus.alias("focus"),
        (focus * F.col("winner")).alias("focus_won"),
    )
    return rows.groupBy("map_name", "weapon_name").agg(
        F.count(F.lit(1)).alias("kills"),
        F.sum("focus").cast("long").alias("focus_kills"),
        F.sum("focus_won").cast("long").alias("focus_kills_won"),
    )


def side_team_players(spark: SparkSession, data_dir: str, side: str = "T") -> DataFrame:
    """Players of the team that started on ``side``, with death and entry-kill counts."""
    return flatten.team_players(accepted_documents(spark, data_dir), side)


def opening_kill_win_rate(spark: SparkSession, data_dir: str, settings: AnalysisSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Per map and focus-team side: round win rate when the focus team makes (or concedes) the first kill.

    The first kill of a round is its kill with the lowest position in the
    document; a round counts once however often its match was delivered.
    ``opening`` is ``'focus'`` when the focus team made that kill, else
    ``'opponent'``.  Rounds the focus team did not play are left out.
    """
    joined = kills_with_rounds(spark, data_dir)
    first = joined.groupBy("id", "round_number").agg(
        F.min_by(
            F.struct("map_name", "killer_team", "winner_side", "team_t_name", "team_ct_name"), F.col("kill_index")
        ).alias("k")
    )
    k = F.col("k")
    t_focus = is_focus(k["team_t_name"], settings.focus_team, settings.aliases)
    ct_focus = is_focus(k["team_ct_name"], settings.focus_team, settings.aliases)
    winner_team = F.when(k["winner_side"] == F.lit("CT"), k["team_ct_name"]).otherwise(k["team_t_name"])
    rows = first.select(
        k["map_name"].alias("map_name"),
        F.when(t_focus == 1, F.lit("T")).when(ct_focus == 1, F.lit("CT")).alias("side"),
        F.when(is_focus(k["killer_team"], settings.focus_team, settings.aliases) == 1, F.lit("focus"))
        .otherwise(F.lit("opponent")).alias("opening"),
        is_focus(winner_team, settings.focus_team, settings.aliases).alias("won"),
    ).where(F.col("side").isNotNull())
    out = rows.groupBy("map_name", "side", "opening").agg(
        F.count(F.lit(1)).alias("rounds"), F.sum("won").cast("long").alias("wins")
    )
    return out.withColumn("win_rate", F.col("wins") / F.col("rounds"))


def engagement_distance_by_weapon(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles of killer-to-victim distance (world units) per map and weapon.

    Weapon names are trimmed (empty becomes NULL, its own group); kills
    without both positions are left out.
    """
    kills = _kills(spark, data_dir)
    dx = F.col("killer_x") - F.col("victim_x")
    dy = F.col("killer_y") - F.col("victim_y")
    rows = kills.select(
        "map_name", blank_to_null("weapon_name").alias("weapon_name"), F.sqrt(dx * dx + dy * dy).alias("distance")
    ).where(F.col("distance").isNotNull())
    out = rows.groupBy("map_name", "weapon_name").agg(
        F.count(F.lit(1)).alias("kills"),
        F.percentile_approx("distance", [0.25, 0.5, 0.75], accuracy).alias("q"),
    )
    return out.select(
        "map_name", "weapon_name", "kills",
        F.col("q")[0].alias("q25"), F.col("q")[1].alias("q50"), F.col("q")[2].alias("q75"),
    )
