"""Match and player reports: scores, man-advantage odds, grenades, form and missing demos.

A match can be delivered in several accepted copies; the reports count each match once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roundlake.config import AnalysisSettings, DEFAULT_SETTINGS
from roundlake.functions.geometry import world_to_pixel_x, world_to_pixel_y
from roundlake.functions.teams import canonical_team, is_ct
from roundlake.functions.timefn import utc_date
from roundlake.operators import cleaning, flatten
from roundlake.operators.dimensions import nearest_landmark_columns, with_calibration
from roundlake.plans.catalog import build_catalog
from roundlake.plans.common import accepted_documents, one_document_per_match
from roundlake.sources.tables import MAP_CALIBRATION, MAP_LANDMARKS, SITE_PAGES, read_table


def match_scoreboard(spark: SparkSession, data_dir: str, settings: AnalysisSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Per match and team: rounds played and won, in total and as CT, and the match result.

    A round that names one team on both sides counts once for it, as won.
    """
    ct, t = (canonical_team(c, settings.aliases) for c in ("team_ct_name", "team_t_name"))
    rounds = flatten.rounds(one_document_per_match(spark, data_dir)).select(
        "id", "map_name", ct.alias("ct"), t.alias("t"), (is_ct("winner_side") == 1).alias("ct_wins")
    )
    same = F.col("ct").eqNullSafe(F.col("t"))
    sides = F.array(
        F.struct(F.col("ct").alias("team"), F.lit(1).alias("as_ct"), (F.col("ct_wins") | same).cast("int").alias("won")),
        F.struct(F.when(~same, F.col("t")).alias("team"), F.lit(0).alias("as_ct"), (~F.col("ct_wins")).cast("int").alias("won")),
    )
    scores = (
        rounds.select("id", "map_name", F.inline(sides))
        .where(F.col("team").isNotNull())
        .groupBy("id", "team", "map_name")
        .agg(
            F.count("*").alias("rounds"),
            F.sum("won").alias("won"),
            F.sum("as_ct").alias("ct_rounds"),
            F.sum(F.col("as_ct") * F.col("won")).alias("ct_won"),
        )
    )
    doubled = 2 * F.col("won")
    result = F.when(doubled > F.col("rounds"), "win").when(doubled == F.col("rounds"), "draw").otherwise("loss")
    return scores.withColumn("result", result)


def round_states(docs: DataFrame) -> DataFrame:
    """Each kill with its round's deaths on both sides so far, this one included, and whether CT won the round.

    Kills whose victim has no known side change no state and are left out.
    """
    kills = flatten.kills(docs).where(F.col("killed_side").isin("CT", "T"))
    joined = cleaning.kills_with_rounds(kills, flatten.rounds(docs))
    so_far = Window.partitionBy("id", "round_number").orderBy("kill_index").rowsBetween(Window.unboundedPreceding, 0)
    ct_death = is_ct("killed_side")
    return joined.select(
        "map_name", "killer_name", "killer_side", "killed_name", "killed_side",
        F.sum(ct_death).over(so_far).cast("int").alias("ct_deaths"),
        F.sum(1 - ct_death).over(so_far).cast("int").alias("t_deaths"),
        is_ct("winner_side").alias("ct_win"),
    )


def state_win_rates(states: DataFrame) -> DataFrame:
    """Rounds that reached each state of a map, and the share of them that CT won."""
    out = states.groupBy("map_name", "ct_deaths", "t_deaths").agg(F.count("*").alias("rounds"), F.sum("ct_win").alias("ct_wins"))
    return out.withColumn("ct_win_rate", F.col("ct_wins") / F.col("rounds"))


def round_state_win_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often CT wins a round after each combination of deaths on the two sides, per map."""
    return state_win_rates(round_states(one_document_per_match(spark, data_dir)))


def post_plant_win_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often CT still wins once the bomb is planted, by map, site and deaths on both sides until then.

    Kills are counted inside their document, so only the totals are shuffled.  Rounds whose plant has no time
    don't count, and neither do kills without one.
    """
    docs = one_document_per_match(spark, data_dir)
    planted = docs.select("map_name", "kills", F.explode("rounds").alias("r")).where(
        F.col("r.bomb_planted.seconds").isNotNull() & ~F.isnan("r.bomb_planted.seconds")
    )

    def deaths(side: str) -> Column:
        def before_plant(kill: Column) -> Column:
            in_round = kill["round_number"] == F.col("r.number")
            return in_round & (kill["killed_side"] == side) & (kill["seconds"] <= F.col("r.bomb_planted.seconds"))

        return F.coalesce(flatten.array_length(F.filter("kills", before_plant)), F.lit(0))

    states = planted.select(
        "map_name", F.col("r.bomb_planted.site").alias("site"), deaths("CT").alias("ct_deaths"), deaths("T").alias("t_deaths"),
        F.col("r.bomb_defused").isNotNull().alias("defused"), F.col("r.bomb_exploded").isNotNull().alias("exploded"),
        is_ct("r.winner_side").alias("ct_win"),
    )
    out = states.groupBy("map_name", "site", "ct_deaths", "t_deaths").agg(
        F.count("*").alias("rounds"), F.count_if("defused").alias("defused"), F.count_if("exploded").alias("exploded"), F.sum("ct_win").alias("ct_wins")
    )
    return out.withColumn("ct_win_rate", F.col("ct_wins") / F.col("rounds"))


def utility_by_landmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smokes and fire grenades by the landmark they land at, with the throwing side's round wins."""
    docs = one_document_per_match(spark, data_dir)
    carry = ("map_name",)
    thrown = (
        flatten.smokes(docs, carry).select("id", "map_name", "round_number", "thrower_side", "X", "Y", F.lit("smoke").alias("kind"))
        .unionByName(flatten.flames(docs, carry).select("id", "map_name", "round_number", "thrower_side", "X", "Y", F.lit("fire").alias("kind")))
        .where(F.col("thrower_side").isin("CT", "T"))
    )
    placed = with_calibration(thrown, read_table(spark, data_dir, MAP_CALIBRATION)).select(
        "id", "map_name", "round_number", "kind", F.col("thrower_side").alias("side"),
        world_to_pixel_x(F.col("X"), F.col("start_x"), F.col("end_x"), F.col("res_x")).alias("px"),
        world_to_pixel_y(F.col("Y"), F.col("start_y"), F.col("end_y"), F.col("res_y")).alias("py"),
    )
    labelled = nearest_landmark_columns(placed, read_table(spark, data_dir, MAP_LANDMARKS), "px", "py").where("landmark IS NOT NULL")
    # One row per round and place before the join, so rounds need no distinct count.
    group = ("map_name", "landmark", "kind", "side")
    per_round = labelled.groupBy("id", "round_number", *group).agg(F.count("*").alias("throws"))
    winners = flatten.rounds(docs).select("id", "round_number", F.when(is_ct("winner_side") == 1, "CT").otherwise("T").alias("winner"))
    out = per_round.join(winners, ["id", "round_number"], "left").groupBy(*group).agg(
        F.sum("throws").alias("throws"),
        F.count("winner").alias("rounds"),
        F.count_if(F.col("winner") == F.col("side")).alias("wins"),
    )
    return out.withColumn("win_rate", F.try_divide(F.col("wins").cast("double"), F.col("rounds").cast("double")))


def player_quarter_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per player and calendar quarter: matches, rounds, kills, deaths and opening duels.

    ``change`` is the kill rate less that of the player's latest earlier quarter with a match.
    """
    docs = one_document_per_match(spark, data_dir).select(
        "id", "map_name", "team_t", "team_ct",
        F.trunc(utc_date("played_at"), "quarter").alias("quarter"),
        F.coalesce(flatten.array_length(F.col("rounds")), F.lit(0)).alias("match_rounds"),
    )
    players = flatten.players(docs, ("quarter", "match_rounds")).where("name IS NOT NULL AND quarter IS NOT NULL")
    sums = {"kills": "kill_count", "deaths": "deaths", "opening_won": "entry_kill_won_count", "opening_lost": "entry_kill_loss_count"}
    per_match = players.groupBy("name", "quarter", "id").agg(
        F.max("match_rounds").alias("rounds"), *[F.sum(F.coalesce(c, F.lit(0))).alias(n) for n, c in sums.items()]
    )
    form = per_match.groupBy("name", "quarter").agg(
        F.count("*").alias("matches"), F.sum("rounds").alias("rounds"), *[F.sum(n).cast("long").alias(n) for n in sums]
    )
    rate = F.try_divide(F.col("kills").cast("double"), F.col("rounds").cast("double"))
    earlier = F.lag("kills_per_round").over(Window.partitionBy("name").orderBy("quarter"))
    return form.withColumn("kills_per_round", rate).withColumn("change", F.col("kills_per_round") - earlier)


def demo_coverage(spark: SparkSession, data_dir: str, settings: AnalysisSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Per catalogued match and map: how many delivered matches it may be; 0 means the demo is still missing.

    Date, map and both teams must agree.  A delivered match without a team's name fits any team there.
    """
    catalog = build_catalog(read_table(spark, data_dir, SITE_PAGES), settings)
    teams = F.split(F.replace("Match", F.lit("&amp;"), F.lit("&")), r" vs\. ", 2)
    wanted = catalog.select(
        "Link", "Date", "Download",
        canonical_team(F.get(teams, F.lit(0)), settings.aliases).alias("team1"),
        canonical_team(F.get(teams, F.lit(1)), settings.aliases).alias("team2"),
        F.explode(F.array_distinct(F.split("Maps", ", "))).alias("map"),
    ).where("map != ''")
    delivered = accepted_documents(spark, data_dir).select(
        "id",
        utc_date("played_at").alias("day"),
        F.lower(F.regexp_replace("map_name", "^de_", "")).alias("played_map"),
        canonical_team("team_t.team_name", settings.aliases).alias("t"),
        canonical_team("team_ct.team_name", settings.aliases).alias("ct"),
    )

    def fits(team: str, name: str) -> Column:
        return F.col(team).isNull() | (F.col(team) == F.col(name))

    either_way = (fits("t", "team1") & fits("ct", "team2")) | (fits("t", "team2") & fits("ct", "team1"))
    found = wanted.join(delivered, (F.col("Date") == F.col("day")) & (F.lower("map") == F.col("played_map")) & either_way, "left")
    return found.groupBy("Link", "map", "Date", "Download").agg(F.count_distinct("id").alias("documents"))
