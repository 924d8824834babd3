"""Approximate aggregations using fixed-size sketches built map-side, before any shuffle."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playstrata.functions.times import minutes_between, utc_date, utc_month
from playstrata.operators.rows import evaluate_once, filter_not_null
from playstrata.operators.sampling import stratified_sample
from playstrata.operators.timing import filter_valid_start_time, with_timestamps
from playstrata.plans.silver import join_games
from playstrata.sources.warehouse import Table

PLAYER_SKETCHES_TABLE = Table("gold", "daily_player_sketches")

# 2 ** 14 HyperLogLog buckets: at most 16 KB per sketch, with a standard error of 0.8%.
_SKETCH_BITS = 14

# The relative rank error of each quantile is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 2000
_QUANTILES = {"p50_minutes": 0.5, "p90_minutes": 0.9, "p99_minutes": 0.99}


def daily_player_sketches(activity: DataFrame, games: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of players for each genre and play date."""
    plays = filter_valid_start_time(filter_not_null(activity, "PlayerID")).select(
        "GameID",
        utc_date("StartTime").alias("play_date"),
        F.xxhash64("PlayerID").alias("player"),
    )
    return (
        join_games(plays, games, "Genre")
        .groupBy("Genre", "play_date")
        .agg(F.hll_sketch_agg("player", _SKETCH_BITS).alias("sketch"))
    )


def estimate_distinct_players(sketches: DataFrame) -> DataFrame:
    """Estimate daily, monthly and all-time distinct players per genre by merging daily sketches."""
    grain = F.get(F.lit(["day", "month", "all"]), F.bit_count(F.grouping_id()))
    grouping_sets = [["Genre", "month", "play_date"], ["Genre", "month"], ["Genre"]]
    return (
        sketches.withColumn("month", F.trunc("play_date", "month"))
        .groupingSets(grouping_sets, *grouping_sets[0])
        .agg(
            grain.alias("grain"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_players"),
        )
        .select(
            "grain",
            F.coalesce("play_date", "month").alias("period_start"),
            "Genre",
            "approx_players",
        )
    )


def estimate_duration_quantiles(activity: DataFrame, games: DataFrame) -> DataFrame:
    """Compute the count and approximate p50, p90 and p99 of durations per genre and play mode."""
    durations = with_timestamps(activity).withColumn(
        "minutes", evaluate_once(minutes_between("StartTime", "EndTime"))
    )
    quantiles = F.percentile_approx(
        "minutes", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        join_games(filter_not_null(durations, "minutes"), games, "Genre")
        .groupBy("Genre", "PlayMode")
        .agg(
            F.count("*").alias("activities"),
            *(quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)),
        )
    )


def estimate_frequent_games(activity: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Find heavy hitters: games with roughly ``min_share`` or more of a month's records.

    The frequent-items sketch is sized for an error of at most ``0.1 * min_share``, and the cutoff
    is ``0.9 * min_share``. Every game at or above ``min_share`` is returned, and none below
    ``0.8 * min_share``.
    """
    share_threshold = 0.9 * min_share
    top_k = math.ceil(1 / (0.8 * min_share))
    max_items_tracked = math.ceil(50 / min_share)
    top_games = F.call_function(
        "approx_top_k", F.col("GameID"), F.lit(top_k), F.lit(max_items_tracked)
    )
    return (
        filter_valid_start_time(filter_not_null(activity, "GameID"))
        .groupBy(utc_month("StartTime").alias("play_month"))
        .agg(top_games.alias("top"), F.count("*").alias("month_activities"))
        .select(
            "play_month",
            F.inline("top").alias("GameID", "approx_activities"),
            "month_activities",
        )
        .filter(
            F.col("approx_activities") >= share_threshold * F.col("month_activities")
        )
    )


def sample_activity_by_play_mode(
    activity: DataFrame,
    seed: int = 0,
    downsample_factor: int = 100,
    min_records: int = 100,
) -> DataFrame:
    """Sample one in ``downsample_factor`` records, stratified by play mode.

    Each stratum contributes at least ``min_records`` records, or all of them if it has fewer.
    """

    def get_sample_size(row_count: Column) -> Column:
        return F.least(
            row_count,
            F.greatest(F.ceil(row_count / downsample_factor), F.lit(min_records)),
        )

    return stratified_sample(activity, "PlayMode", get_sample_size, seed)
