"""Entry points that run the approximate queries on the input tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from playstrata.approximate import estimates
from playstrata.sources.tables import PLAYERS_ACTIVITY, read_activity_and_games
from playstrata.sources.warehouse import Warehouse, create_scratch_warehouse


def approx_distinct_players(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write a sketch per genre and day, and return daily, monthly and all-time player estimates."""
    warehouse = warehouse or create_scratch_warehouse(spark)
    sketches = estimates.daily_player_sketches(
        *read_activity_and_games(spark, data_dir)
    )
    warehouse.replace(estimates.PLAYER_SKETCHES_TABLE, sketches)
    return estimates.estimate_distinct_players(
        warehouse.read(estimates.PLAYER_SKETCHES_TABLE)
    )


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate session duration quantiles per genre and play mode."""
    return estimates.estimate_duration_quantiles(
        *read_activity_and_games(spark, data_dir)
    )


def approx_heavy_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return games that account for roughly 0.5% or more of a month's activity."""
    return estimates.estimate_frequent_games(PLAYERS_ACTIVITY.read(spark, data_dir))


def stratified_activity_sample(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Return a reproducible, weighted 1% activity sample, stratified to retain rare play modes."""
    return estimates.sample_activity_by_play_mode(
        PLAYERS_ACTIVITY.read(spark, data_dir), seed
    )
