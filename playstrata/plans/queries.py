"""Entry points that run the layer jobs and their steps on the input tables in a data directory.

Jobs that write tables use the given ``warehouse``, or a new scratch warehouse by default, and
return the data they wrote.
"""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playstrata.plans import bronze, export, gold, refresh, silver
from playstrata.schemas import ACTIVITY_FIELDS, GAMES, PLAYERS, Dataset
from playstrata.sources.landing import read_landing, create_scratch_landing, write_files
from playstrata.sources.scratch import scratch_folder
from playstrata.sources.tables import (
    GAMES_INFO,
    LANDING_FILES,
    PLAYERS_ACTIVITY,
    split_by_arrival,
)
from playstrata.sources.warehouse import Warehouse, create_scratch_warehouse

_GENRE_COMPARISON_SQL = """
    WITH catalogued AS (
        SELECT Genre, count(GameID) AS games FROM IDENTIFIER(:games) GROUP BY Genre
    )
    SELECT report.Genre,
           report.Avg_SessionDuration_minutes AS genre_minutes,
           (SELECT Avg_SessionDuration_minutes FROM IDENTIFIER(:sessions)) AS overall_minutes,
           genre_minutes - overall_minutes AS difference_minutes,
           catalogued.games
    FROM IDENTIFIER(:genres) AS report
    JOIN catalogued ON report.Genre <=> catalogued.Genre
"""


def bronze_layer_job(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load all landing files into both bronze tables and return the activity table."""
    warehouse = warehouse or create_scratch_warehouse(spark)
    bronze.run(warehouse, create_scratch_landing(LANDING_FILES.read(spark, data_dir)))
    return warehouse.read(bronze.ACTIVITY_TABLE)


def silver_layer_job(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write the raw tables to bronze, clean them into silver and return the activity table."""
    warehouse = warehouse or create_scratch_warehouse(spark)
    games = GAMES_INFO.read(spark, data_dir)
    activity = _read_activity(spark, data_dir)
    warehouse.replace_all({bronze.GAMES_TABLE: games, bronze.ACTIVITY_TABLE: activity})
    silver.run(warehouse)
    return warehouse.read(silver.ACTIVITY_TABLE)


def gold_layer_job(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write silver, build the three gold tables from it and return their union."""
    warehouse = warehouse or create_scratch_warehouse(spark)
    silver.write_tables(
        warehouse, GAMES_INFO.read(spark, data_dir), _read_activity(spark, data_dir)
    )
    gold.run(warehouse)
    return gold.read_combined_reports(warehouse)


def daily_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process all landing files through bronze, silver and gold and return the combined reports."""
    return gold.read_combined_reports(
        refresh.refresh_scratch_warehouse(LANDING_FILES.read(spark, data_dir))
    )


def daily_refresh_inferred(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`daily_refresh` with schema inference, which preserves mistyped numbers.

    The quest total is cast to double because its inferred type depends on the input files.
    """
    warehouse = refresh.refresh_scratch_warehouse(
        LANDING_FILES.read(spark, data_dir), infer_schema=True
    )
    quests_col = "Total_QuestsCompleted"
    return gold.read_combined_reports(warehouse).withColumn(
        quests_col, F.col(quests_col).cast("double")
    )


def daily_refresh_load_log(
    spark: SparkSession,
    data_dir: str,
    first_run_at: datetime = datetime(2024, 5, 4, 20, tzinfo=UTC),
) -> DataFrame:
    """Refresh one warehouse at ``first_run_at`` and after the last file; return the load log."""
    warehouse = create_scratch_warehouse(spark)
    landing = scratch_folder(spark, "landing")
    for batch_df in split_by_arrival(LANDING_FILES.read(spark, data_dir), first_run_at):
        write_files(batch_df, landing)
        refresh.refresh(warehouse, landing, refresh.NO_WAIT_RETRY_POLICY)
    return refresh.read_load_log(warehouse)


def json_ingest_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the game landing files into bronze, keeping each row's source path."""
    return _ingest(spark, data_dir, GAMES)


def json_ingest_activities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the activity landing files into bronze, keeping each row's source path."""
    return _ingest(spark, data_dir, PLAYERS)


def land_json_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all activity as hourly JSON files and read it back with each file's batch hour."""
    landing = scratch_folder(spark, "landing")
    export.write_to_landing(PLAYERS_ACTIVITY.read(spark, data_dir), PLAYERS, landing)
    batch_hour = export.batch_hour("source_path").alias("batch_hour")
    return read_landing(spark, landing, PLAYERS).select(*ACTIVITY_FIELDS, batch_hour)


def clean_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the silver game catalog: one row per game, with rating labels."""
    return silver.clean_games(GAMES_INFO.read(spark, data_dir))


def clean_activities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the silver activity records with level labels, timestamps and session durations."""
    return silver.clean_activities(_read_activity(spark, data_dir))


def session_duration_local_zone(
    spark: SparkSession, data_dir: str, zone: str = "Europe/Paris"
) -> DataFrame:
    """Return each record's UTC start, end and duration, parsing naive timestamps in ``zone``."""
    return silver.with_duration(_read_activity(spark, data_dir), zone).select(
        "SessionID",
        F.col("StartTime").alias("start_utc"),
        F.col("EndTime").alias("end_utc"),
        "SessionDuration",
    )


def join_activities_games(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write and return the wide silver table of activity enriched with game attributes."""
    warehouse = warehouse or create_scratch_warehouse(spark)
    games = GAMES_INFO.read(spark, data_dir)
    silver.write_wide_activity(warehouse, games, _read_activity(spark, data_dir))
    return warehouse.read(silver.WIDE_ACTIVITY_TABLE)


def session_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the overall session report."""
    return gold.session_metrics(clean_activities(spark, data_dir))


def game_genre_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the genre report."""
    return gold.game_genre_metrics(
        clean_activities(spark, data_dir), clean_games(spark, data_dir)
    )


def player_level_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the player level report."""
    return gold.player_level_metrics(clean_activities(spark, data_dir))


def catalog_sql(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write silver and gold, then compare per-genre and overall mean session duration in SQL."""
    warehouse = warehouse or create_scratch_warehouse(spark)
    silver.write_tables(
        warehouse, GAMES_INFO.read(spark, data_dir), _read_activity(spark, data_dir)
    )
    gold.run(warehouse)
    return warehouse.sql(
        _GENRE_COMPARISON_SQL,
        games=warehouse.name(silver.GAMES_TABLE),
        sessions=warehouse.name(gold.SESSION_TABLE),
        genres=warehouse.name(gold.GENRE_TABLE),
    )


def _read_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return PLAYERS_ACTIVITY.read(spark, data_dir).drop("landed_at")


def _ingest(spark: SparkSession, data_dir: str, dataset: Dataset) -> DataFrame:
    warehouse = create_scratch_warehouse(spark)
    files = LANDING_FILES.read(spark, data_dir).filter(
        F.col("path").startswith(dataset.folder)
    )
    bronze.run(
        warehouse, create_scratch_landing(files), [dataset], keep_source_path=True
    )
    return warehouse.read(bronze.get_table(dataset))
