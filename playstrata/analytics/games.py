"""Per-game duration, economy, audience and leaderboard reports, including uncatalogued games."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playstrata.functions.measures import sum_or_zero
from playstrata.functions.times import minutes_between, utc_date
from playstrata.operators.joins import lookup
from playstrata.operators.quantiles import exact_quantiles
from playstrata.operators.rows import evaluate_once, filter_not_null, top_n_per_group
from playstrata.operators.set_overlap import overlapping_sets
from playstrata.operators.skew import SkewedKey
from playstrata.operators.timing import filter_valid_start_time, with_timestamps
from playstrata.sources.scratch import materialize_with_aggregate


def duration_percentiles(activity: DataFrame) -> DataFrame:
    """Compute the exact p50, p90, p99 and maximum session duration per game."""
    durations = with_timestamps(filter_not_null(activity, "GameID")).withColumn(
        "minutes", evaluate_once(minutes_between("StartTime", "EndTime"))
    )
    probabilities = {
        "p50_minutes": 0.5,
        "p90_minutes": 0.9,
        "p99_minutes": 0.99,
        "max_minutes": 1,
    }
    game_key = SkewedKey.sampled(activity, "GameID")
    percentiles = exact_quantiles(durations, game_key, "minutes", probabilities)
    return percentiles.withColumnRenamed("value_count", "activities")


def experience_outliers(
    activity: DataFrame, min_records: int = 30, iqr_multiplier: float = 3
) -> DataFrame:
    """Return records whose experience exceeds ``Q3 + iqr_multiplier * IQR`` for their game.

    Games with fewer than ``min_records`` non-null values are skipped.
    """
    xp_records = filter_not_null(activity, "GameID", "ExperiencePoints").select(
        "SessionID", "PlayerID", "GameID", "ExperiencePoints"
    )
    game_key = SkewedKey.sampled(activity, "GameID")
    experience = F.col("ExperiencePoints")
    upper_fence = F.col("q3") + iqr_multiplier * (F.col("q3") - F.col("q1"))
    thresholds, min_threshold = materialize_with_aggregate(
        exact_quantiles(
            xp_records, game_key, "ExperiencePoints", {"q1": 0.25, "q3": 0.75, "top": 1}
        )
        .filter((F.col("value_count") >= min_records) & (F.col("top") > upper_fence))
        .select("GameID", upper_fence.alias("upper_fence")),
        F.min("upper_fence"),
    )
    candidates = xp_records.filter(experience > F.lit(min_threshold))
    return lookup(candidates, thresholds, "GameID").filter(
        experience > F.col("upper_fence")
    )


def daily_economy(activity: DataFrame) -> DataFrame:
    """Compute daily currency earned, spent and net per game, plus 7-day net and running balance.

    Activity is aggregated to one row per game and day before the window functions are applied.
    """
    game_window = Window.partitionBy("GameID").orderBy(F.unix_date("play_date"))
    return (
        filter_valid_start_time(filter_not_null(activity, "GameID"))
        .groupBy("GameID", utc_date("StartTime").alias("play_date"))
        .agg(
            sum_or_zero("CurrencyEarned").alias("earned"),
            sum_or_zero("CurrencySpent").alias("spent"),
        )
        .withColumn("net", F.col("earned") - F.col("spent"))
        .withColumns(
            {
                "net_7d": F.sum("net").over(
                    game_window.rangeBetween(-6, Window.currentRow)
                ),
                "balance": F.sum("net").over(game_window),
            }
        )
    )


def leaderboards(activity: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each game's ``top_n`` players by experience, breaking ties by lowest PlayerID.

    Only the maximum value per session is counted, so duplicate records never inflate a score.
    """
    scores = (
        filter_not_null(activity, "GameID", "PlayerID", "SessionID", "ExperiencePoints")
        .groupBy("GameID", "PlayerID", "SessionID")
        .agg(F.max("ExperiencePoints").alias("experience"))
        .groupBy("GameID", "PlayerID")
        .agg(F.sum("experience").alias("experience"), F.count("*").alias("sessions"))
    )
    order_by = [F.desc("experience"), "PlayerID"]
    ranked = top_n_per_group(scores, ["GameID"], order_by, top_n, "board_position")
    return ranked.select(
        "GameID", "board_position", "PlayerID", "experience", "sessions"
    )


def audience_overlap(activity: DataFrame) -> DataFrame:
    """Compute the Jaccard index for each pair of games with at least two players in common."""
    audiences = (
        filter_not_null(activity, "GameID", "PlayerID")
        .select(F.col("GameID").alias("set"), F.col("PlayerID").alias("member"))
        .distinct()
    )
    union_size = F.col("size_a") + F.col("size_b") - F.col("shared")
    return overlapping_sets(audiences).select(
        F.col("set_a").alias("game_a"),
        F.col("set_b").alias("game_b"),
        F.col("shared").alias("shared_players"),
        F.col("size_a").alias("players_a"),
        F.col("size_b").alias("players_b"),
        (F.col("shared") / union_size).alias("jaccard"),
    )
