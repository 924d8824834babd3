"""Player engagement and retention metrics.

A player is active on the UTC date of each session start. Activity is first deduplicated by player
and day or week, so window partition sizes are bounded by the number of calendar periods.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playstrata.functions.times import utc_date, utc_week
from playstrata.operators.rows import filter_not_null
from playstrata.operators.timing import filter_valid_start_time

_ROLLING_WINDOW_DAYS = (1, 7, 30)


def rolling_active_players(activity: DataFrame) -> DataFrame:
    """Compute exact 1-, 7- and 30-day active player counts and new players per active date.

    For any date, each player is counted only through their most recent active day. This makes the
    counts additive, avoiding a distinct count, so only aggregated rows rather than individual
    players are exploded across up to 30 dates.
    """
    max_window_days = max(_ROLLING_WINDOW_DAYS)
    player_window = Window.partitionBy("PlayerID").orderBy("day")
    days_until_next = F.datediff(F.lead("day").over(player_window), "day")
    exploded_counts = (
        _get_active_players(activity, utc_date("StartTime").alias("day"))
        .select(
            "day",
            F.least(days_until_next, F.lit(max_window_days)).alias("stands_for"),
            F.lag("day").over(player_window).isNull().alias("is_new"),
        )
        .groupBy("day", "stands_for", "is_new")
        .count()
        .withColumn("age", F.explode(F.sequence(F.lit(0), F.col("stands_for") - 1)))
    )

    def count_players(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    return (
        exploded_counts.groupBy(F.date_add("day", "age").alias("play_date"))
        .agg(
            *(
                count_players(F.col("age") < days).alias(f"players_{days}d")
                for days in _ROLLING_WINDOW_DAYS
            ),
            count_players(F.col("is_new") & (F.col("age") == 0)).alias("new_players"),
        )
        .filter(F.col("players_1d") > 0)
        .withColumn(
            "stickiness", F.col("players_1d") / F.col(f"players_{max_window_days}d")
        )
    )


def cohort_retention(activity: DataFrame) -> DataFrame:
    """Compute weekly retention for cohorts defined by each player's first active week."""
    cohort_week = F.min("week").over(Window.partitionBy("PlayerID"))
    week_offset = (F.datediff("week", "cohort_week") / 7).cast("int")
    # Every player is active in their first week, so the maximum weekly count is the cohort size.
    cohort_size = F.max("active_players").over(Window.partitionBy("cohort_week"))
    return (
        _get_active_players(activity, utc_week("StartTime").alias("week"))
        .withColumn("cohort_week", cohort_week)
        .groupBy("cohort_week", week_offset.alias("week_offset"))
        .agg(F.count("*").alias("active_players"))
        .select(
            "cohort_week",
            "week_offset",
            cohort_size.alias("cohort_size"),
            "active_players",
        )
        .withColumn("retention", F.col("active_players") / F.col("cohort_size"))
    )


def play_streaks(activity: DataFrame) -> DataFrame:
    """Summarise each player's streaks of consecutive active days and longest inactivity gap.

    Ties for the longest streak are broken by earliest start date.
    """
    player_window = Window.partitionBy("PlayerID").orderBy("day")
    streaks = (
        _get_active_players(activity, utc_date("StartTime").alias("day"))
        .withColumns(
            {
                "streak": F.date_sub("day", F.row_number().over(player_window)),
                "absence": F.datediff("day", F.lag("day").over(player_window)) - 1,
            }
        )
        .groupBy("PlayerID", "streak")
        .agg(
            F.count("*").alias("days"),
            F.min("day").alias("day"),
            F.max("absence").alias("absence"),
        )
    )
    return streaks.groupBy("PlayerID").agg(
        F.sum("days").alias("active_days"),
        F.count("*").alias("streaks"),
        F.max("days").alias("longest_streak"),
        F.min(F.struct(-F.col("days"), "day"))["day"].alias("longest_from"),
        F.coalesce(F.max("absence"), F.lit(0)).cast("bigint").alias("longest_absence"),
    )


def _get_active_players(activity: DataFrame, period: Column) -> DataFrame:
    return (
        filter_valid_start_time(filter_not_null(activity, "PlayerID"))
        .select("PlayerID", period)
        .distinct()
    )
