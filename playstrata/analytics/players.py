"""Player reports: lifetime profiles, spend rankings and gap-based sessionisation."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playstrata.functions.times import MINUTE, seconds_between
from playstrata.operators.intervals import merge_intervals
from playstrata.operators.joins import lookup
from playstrata.operators.rows import filter_not_null
from playstrata.operators.scans import Scan, SegmentedScan
from playstrata.operators.skew import SkewedKey
from playstrata.operators.timing import finished, with_timestamps
from playstrata.sources.scratch import materialize
from playstrata.sources.warehouse import Table

PROFILES_TABLE = Table("gold", "player_profiles")


def build_player_profiles(activity: DataFrame) -> DataFrame:
    """Build a lifetime summary of each player from raw activity.

    The favourite game is the one with the most records, with ties broken by lowest GameID.
    """
    # Each measure uses the same function for both partial and final aggregation.
    measures = {
        "first_start": (F.min, F.col("StartTime")),
        "last_start": (F.max, F.col("StartTime")),
        "seconds": (F.sum, seconds_between("StartTime", "EndTime")),
        "experience": (F.sum, F.col("ExperiencePoints")),
        "currency_spent": (F.sum, F.col("CurrencySpent")),
        "top_level": (F.max, F.col("Level")),
    }
    game_sort_key = F.when(
        F.isnotnull("GameID"), F.struct(-F.col("activities"), "GameID")
    )
    return (
        with_timestamps(filter_not_null(activity, "PlayerID"))
        .groupBy("PlayerID", "GameID")
        .agg(
            F.count("*").alias("activities"),
            *(agg_fn(value).alias(name) for name, (agg_fn, value) in measures.items()),
        )
        .groupBy("PlayerID")
        .agg(
            F.sum("activities").alias("activities"),
            F.count("GameID").alias("games"),
            *(agg_fn(name).alias(name) for name, (agg_fn, _) in measures.items()),
            F.min(game_sort_key)["GameID"].alias("favourite_game"),
        )
        .withColumn("seconds", F.col("seconds") / MINUTE)
        .withColumnRenamed("seconds", "total_minutes")
    )


def rank_players_by_spend(activity: DataFrame) -> DataFrame:
    """Rank all players by total positive spend, with cumulative player and spend shares.

    The shares include everyone who spent as much or more. Ranks are computed on distinct amounts
    to avoid sending all players, or the many with zero spend, through a single task.
    """
    # Materialize because this is read twice and floating-point sums can differ between evaluations.
    player_spend = materialize(
        filter_not_null(activity, "PlayerID")
        .groupBy("PlayerID")
        .agg(F.sum(F.greatest("CurrencySpent", F.lit(0.0))).alias("spent"))
    )
    spend_distribution = player_spend.groupBy("spent").agg(
        F.count("*").alias("players"), F.sum("spent").alias("money")
    )
    spend_ranks = (
        SegmentedScan(spend_distribution, [], [-F.col("spent")])
        .sums("players", "money")
        .rows()
        .select(
            "spent",
            (F.col("players_so_far") - F.col("players") + 1).alias("spend_rank"),
            (F.col("players_so_far") / F.col("players_total")).alias("player_share"),
            F.try_divide("money_so_far", "money_total").alias("spend_share"),
        )
    )
    return lookup(player_spend, spend_ranks, "spent")


def merge_sessions_by_gap(
    activity: DataFrame, max_gap_seconds: int = 30 * MINUTE
) -> DataFrame:
    """Merge each player's sessions into sittings, splitting on gaps over ``max_gap_seconds``.

    ``covered_seconds`` counts overlapping time once and excludes gaps.
    """

    def sessionise(
        intervals: DataFrame,
        scan_cls: type[Scan],
        count_distinct: Callable[[str], Column],
    ) -> DataFrame:
        return (
            merge_intervals(intervals, "PlayerID", max_gap_seconds, scan_cls)
            .groupBy(
                "PlayerID", F.timestamp_seconds("run_start").alias("sitting_start")
            )
            .agg(
                F.timestamp_seconds(F.max("end")).alias("sitting_end"),
                count_distinct("SessionID").cast("bigint").alias("sessions"),
                count_distinct("GameID").cast("bigint").alias("games"),
                F.sum("new_seconds").alias("covered_seconds"),
            )
        )

    # collect_set avoids an extra shuffle, but hot keys use count_distinct as their sets may be
    # too large.
    return SkewedKey.sampled(activity, "PlayerID").apply(
        finished(activity, shortest=0).select(
            "PlayerID", "SessionID", "GameID", "start", "end"
        ),
        partial(sessionise, count_distinct=lambda name: F.size(F.collect_set(name))),
        partial(sessionise, count_distinct=F.count_distinct),
    )
