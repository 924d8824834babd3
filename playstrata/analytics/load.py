"""Session concurrency and hourly load metrics for capacity planning."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playstrata.functions.times import HOUR
from playstrata.operators.intervals import peak_concurrency, aggregate_by_hour
from playstrata.operators.rows import filter_not_null
from playstrata.operators.skew import SkewedKey
from playstrata.operators.timing import finished
from playstrata.plans.silver import join_games


def peak_concurrent_sessions(activity: DataFrame) -> DataFrame:
    """Compute each game's distinct session count, peak concurrency and earliest peak time."""
    sessions = finished(filter_not_null(activity, "GameID")).select(
        "GameID", "SessionID", "start", "end"
    )
    return peak_concurrency(sessions, SkewedKey.sampled(activity, "GameID")).select(
        "GameID",
        F.col("intervals").alias("sessions"),
        F.col("peak").alias("peak_sessions"),
        F.timestamp_seconds("peak_second").alias("peak_at"),
    )


def hourly_play_time(activity: DataFrame, games: DataFrame) -> DataFrame:
    """Count the records overlapping each UTC hour and sum their seconds within it, per genre."""
    intervals = join_games(finished(activity), games, "Genre")
    return aggregate_by_hour(intervals, "Genre").select(
        F.timestamp_seconds(F.col("hour") * HOUR).alias("hour_start"),
        "Genre",
        F.col("intervals").alias("activities"),
        F.col("seconds").alias("play_seconds"),
    )
