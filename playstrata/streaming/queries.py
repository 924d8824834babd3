"""Streaming jobs that process the input tables in a data directory until all rows are consumed.

By default, jobs write to a new scratch warehouse. With a persistent ``warehouse`` they resume from
their last checkpoint, and with a trigger interval ``every`` they run indefinitely.
"""

from pyspark.sql import DataFrame, SparkSession

from playstrata.plans import bronze, gold, silver
from playstrata.schemas import ACTIVITY_FIELDS, GAMES, PLAYERS
from playstrata.sources.landing import parse_landed_records, create_scratch_landing
from playstrata.sources.tables import GAMES_INFO, LANDING_FILES, PLAYERS_ACTIVITY
from playstrata.sources.warehouse import Warehouse, create_scratch_warehouse
from playstrata.streaming import activity, layers, matching
from playstrata.streaming.runner import await_termination


def stream_bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the landing directory into both bronze tables and return the activity table."""
    warehouse = create_scratch_warehouse(spark)
    layers.load_new_files(
        warehouse, create_scratch_landing(LANDING_FILES.read(spark, data_dir))
    )
    return warehouse.read(bronze.ACTIVITY_TABLE).drop("run")


def stream_silver_activities(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    every: str | None = None,
) -> DataFrame:
    """Stream activity records into the silver layer and return the resulting table."""
    warehouse = warehouse or create_scratch_warehouse(spark)
    activity_df = PLAYERS_ACTIVITY.stream(spark, data_dir)
    await_termination(layers.start_silver(warehouse, activity_df, every=every))
    return warehouse.read(silver.ACTIVITY_TABLE)


def stream_gold_metrics(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    every: str | None = None,
) -> DataFrame:
    """Stream activity records into the three gold reports and return their union."""
    warehouse = warehouse or create_scratch_warehouse(spark)
    games_df = GAMES_INFO.read(spark, data_dir)
    activity_df = PLAYERS_ACTIVITY.stream(spark, data_dir)
    await_termination(layers.start_gold(warehouse, activity_df, games_df, every=every))
    return gold.read_combined_reports(warehouse)


def stream_activity_dedupe(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    every: str | None = None,
) -> DataFrame:
    """Deduplicate the activity stream and return the distinct records."""
    warehouse = warehouse or create_scratch_warehouse(spark)
    activity_df = PLAYERS_ACTIVITY.stream(spark, data_dir)
    await_termination(activity.start_dedupe(warehouse, activity_df, every=every))
    return warehouse.read(activity.DISTINCT_TABLE).select(*ACTIVITY_FIELDS)


def stream_hourly_activity(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    every: str | None = None,
) -> DataFrame:
    """Aggregate the activity stream by hour, quarantining late records, and return the metrics."""
    warehouse = warehouse or create_scratch_warehouse(spark)
    activity_df = PLAYERS_ACTIVITY.stream(spark, data_dir)
    await_termination(activity.start_hourly(warehouse, activity_df, every=every))
    return warehouse.read(activity.HOURLY_TABLE).drop("play_date")


def stream_open_sessions(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    every: str | None = None,
) -> DataFrame:
    """Track sessions in the activity stream and return those still open when it ends."""
    warehouse = warehouse or create_scratch_warehouse(spark)
    activity_df = PLAYERS_ACTIVITY.stream(spark, data_dir)
    await_termination(activity.start_open_sessions(warehouse, activity_df, every=every))
    return warehouse.read(activity.OPEN_SESSIONS_TABLE).drop("last_landed_on")


def stream_activity_game_match(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    every: str | None = None,
) -> DataFrame:
    """Join the landed activity and game streams and return each activity's match result."""
    warehouse = warehouse or create_scratch_warehouse(spark)
    files_df = LANDING_FILES.stream(spark, data_dir)
    activity_df = parse_landed_records(files_df, PLAYERS)
    games_df = parse_landed_records(files_df, GAMES)
    await_termination(
        matching.start_matching(warehouse, activity_df, games_df, every=every)
    )
    return warehouse.read(matching.MATCHES_TABLE).drop("landing_date")
