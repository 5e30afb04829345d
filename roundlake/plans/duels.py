"""What single kills say about players: trades, effect on the round, and the strength of those they beat.

A match can be delivered in several accepted copies; these reports count each match once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roundlake.operators import flatten
from roundlake.plans.common import one_document_per_match
from roundlake.plans.reports import round_states, state_win_rates

TRADE_SECONDS = 5.0


# Trades ------------------------------------------------------------------------------------


def trade_kills(kills: DataFrame, seconds: float = TRADE_SECONDS) -> DataFrame:
    """Kills whose victim had killed a teammate of the killer in the same round at most ``seconds`` before.

    Times are compared in whole milliseconds, both ends included.  A kill that avenges several teammates is
    returned once.  Kills without a time, name or side are no trades.
    """
    time = F.round(F.col("seconds") * 1000).try_cast("long")
    avenged = kills.select(
        "id", "round_number", F.col("killer_name").alias("killed_name"), F.col("killed_side").alias("killer_side"),
        F.col("kill_index").alias("earlier_index"), time.alias("earlier"),
    )
    later = kills.withColumn("_time", time)
    waited = F.col("_time") - F.col("earlier")
    same = [later[c] == avenged[c] for c in ("id", "round_number", "killed_name", "killer_side")]
    in_time = (F.col("earlier_index") < F.col("kill_index")) & waited.between(0, round(seconds * 1000))
    return later.join(avenged, reduce(Column.__and__, same, in_time), "left_semi").select(*kills.columns)


def trade_kill_reconciliation(spark: SparkSession, data_dir: str, seconds: float = TRADE_SECONDS) -> DataFrame:
    """Each player's trade kills in a match as its document states them, and as its kills show them."""
    docs = one_document_per_match(spark, data_dir)
    stated = flatten.players(docs).where("name IS NOT NULL").groupBy("id", "name").agg(F.sum("trade_kill_count").alias("stated"))
    trades = trade_kills(flatten.kills(docs), seconds).groupBy("id", F.col("killer_name").alias("name")).agg(F.count("*").alias("found"))
    return stated.join(trades, ["id", "name"], "left").select("id", "name", "stated", F.coalesce("found", F.lit(0)).alias("recomputed"))


# Effect on the round -----------------------------------------------------------------------


def player_impact(states: DataFrame) -> DataFrame:
    """How far each player's kills and deaths moved their side's chance of winning the round.

    A kill moves CT's chance from its rate in the state before to that in the state after it; a round starts
    at the map's share of rounds won by CT.  ``states`` is the result of ``round_states``.
    """
    rates = state_win_rates(states)
    opened = rates.where(F.col("ct_deaths") + F.col("t_deaths") == 1).groupBy("map_name")
    start = opened.agg((F.sum("ct_wins") / F.sum("rounds")).alias("ct_win_rate"))
    zero = F.lit(0)
    known = rates.select("map_name", "ct_deaths", "t_deaths", "ct_win_rate").unionByName(
        start.select("map_name", zero.alias("ct_deaths"), zero.alias("t_deaths"), "ct_win_rate")
    )
    ct_death = (F.col("killed_side") == "CT").cast("int")
    kills = states.withColumns({"ct_before": F.col("ct_deaths") - ct_death, "t_before": F.col("t_deaths") - 1 + ct_death})
    before = known.toDF("map_name", "ct_before", "t_before", "rate_before")
    moved = kills.join(known, ["map_name", "ct_deaths", "t_deaths"]).join(before, ["map_name", "ct_before", "t_before"])
    swing = F.col("ct_win_rate") - F.col("rate_before")

    def change(side: str) -> Column:
        return F.when(F.col(side) == "CT", swing).when(F.col(side) == "T", -swing).otherwise(0.0)

    roles = F.array(
        F.struct(F.col("killer_name").alias("name"), F.lit(1).alias("kill"), change("killer_side").alias("change")),
        F.struct(F.col("killed_name").alias("name"), F.lit(0).alias("kill"), change("killed_side").alias("change")),
    )
    is_kill = F.col("kill") == 1
    return moved.select(F.inline(roles)).where("name IS NOT NULL").groupBy("name").agg(
        F.count_if(is_kill).alias("kills"),
        F.count_if(~is_kill).alias("deaths"),
        F.sum(F.when(is_kill, F.col("change")).otherwise(0.0)).alias("kill_impact"),
        F.sum(F.when(is_kill, 0.0).otherwise(F.col("change"))).alias("death_impact"),
    )


def player_round_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each player's kills and deaths moved their side's chance of winning rounds, over all maps."""
    return player_impact(round_states(one_document_per_match(spark, data_dir)))


# Strength of opponents ---------------------------------------------------------------------


def duel_scores(duels: DataFrame, damping: float = 0.85, tolerance: float = 5e-4, steps: int = 2) -> DataFrame:
    """Score players by whom they beat: each victim hands its score on to its killers, by their share of its deaths.

    ``duels`` has one row per ``killer``, ``victim`` and their ``kills``.  With probability ``1 - damping`` a
    score goes to all players alike, as does the score of players who never died.  Scores add up to 1.

    What reaches a player over longer and longer chains of kills is added up, ``steps`` links at a time.  The
    least and greatest ratio between two such sums bound what all later ones can still add for every player, so
    the job ends when both bounds agree within ``tolerance`` and takes their mean.
    """
    duels = duels.checkpoint()
    deaths = duels.groupBy(F.col("victim").alias("name")).agg(F.sum("kills").alias("deaths"))
    shares = duels.join(deaths, F.col("victim") == F.col("name")).select(
        "killer", "victim", (damping * F.col("kills") / F.col("deaths")).alias("share")
    ).checkpoint()
    kills = duels.groupBy(F.col("killer").alias("name")).agg(F.sum("kills").alias("kills"))
    players = kills.join(deaths, "name", "full").na.fill(0, ["kills", "deaths"])
    ratings = players.select("*", F.lit(1.0).alias("score"), F.lit(0.0).alias("added"), F.lit(1.0).alias("last")).checkpoint()
    while True:
        links, last = [], ratings.where("last > 0").select("name", "last")
        for _ in range(steps):
            passed = shares.join(last, F.col("victim") == F.col("name"))
            last = passed.groupBy(F.col("killer").alias("name")).agg(F.sum(F.col("share") * F.col("last")).alias("last"))
            links.append(last)
        more = reduce(DataFrame.unionByName, [link.withColumn("step", F.lit(i)) for i, link in enumerate(links, 1)])
        more = more.groupBy("name").agg(F.sum("last").alias("more"), F.sum(F.when(F.col("step") == steps, F.col("last"))).alias("last"))
        ratings = ratings.withColumnRenamed("added", "before").drop("last").join(more, "name", "left").na.fill(0.0, ["more", "last"]).select(
            "name", "kills", "deaths", (F.col("score") + F.col("more")).alias("score"), F.col("more").alias("added"), "last", "before"
        ).checkpoint()
        ratio = F.try_divide("added", "before")
        low, high = ratings.where("added > 0").agg(F.min(ratio), F.max(ratio)).first()
        if high is None:
            if ratings.where("added > 0").isEmpty():  # no chain of kills is that long
                rest = 0.0
                break
        elif high < 1:
            least, most = low / (1 - low), high / (1 - high)
            rest = (least + most) / 2
            open_share = (most - least) / 2 * F.col("added") / F.col("score")
            if ratings.agg(F.max(open_share)).first()[0] <= tolerance:
                break
        ratings = ratings.drop("before")
    full = ratings.withColumn("score", F.col("score") + rest * F.col("added"))
    total = full.agg(F.sum("score")).first()[0] or 1.0
    return full.select("name", "kills", "deaths", (F.col("score") / total).alias("score"))


def player_duel_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kills, deaths and score of every player; kills of highly rated players raise the score more."""
    kills = flatten.kills(one_document_per_match(spark, data_dir)).where("killer_name != killed_name")
    duels = kills.groupBy(F.col("killer_name").alias("killer"), F.col("killed_name").alias("victim")).agg(F.count("*").alias("kills"))
    return duel_scores(duels)
