"""Incremental jobs that run on the input tables in a data directory.

Input records are replayed in batches by ``landed_at`` and written to the given ``warehouse``, or
to a new scratch warehouse if none is provided.
"""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playstrata.incremental import activity, compaction, erasure, files, games, reports
from playstrata.operators.rows import union_by_name
from playstrata.plans import bronze, gold, refresh, silver
from playstrata.sources.landing import write_files
from playstrata.sources.scratch import materialize, scratch_folder, working_folder
from playstrata.sources.tables import (
    GAMES_INFO,
    GAMES_UPDATES,
    LANDING_FILES,
    PLAYERS_ACTIVITY,
    read_files_for_parsing,
    split_by_arrival,
)
from playstrata.sources.warehouse import Warehouse, create_scratch_warehouse
from playstrata.streaming import layers

# Default cutoffs for splitting each feed into an early and a late batch.
CATALOGUE_CUTOFF = datetime(2024, 3, 1, tzinfo=UTC)
ACTIVITY_CUTOFF = datetime(2024, 4, 1, 20, tzinfo=UTC)
LANDING_CUTOFF = datetime(2024, 5, 4, 20, tzinfo=UTC)

# Start times of the first two runs in jobs that run three times.
RUN_TIMES = (LANDING_CUTOFF, datetime(2024, 5, 6, 20, tzinfo=UTC))

DORMANCY_CUTOFF = datetime(2024, 2, 1, tzinfo=UTC)


def bronze_incremental_load(
    spark: SparkSession, data_dir: str, cutoff: datetime = LANDING_CUTOFF
) -> DataFrame:
    """Append only new files to bronze over three runs and return each file's run and row count."""
    warehouse = create_scratch_warehouse(spark)
    landing_dir = scratch_folder(spark, "landing")
    early_df, late_df = split_by_arrival(LANDING_FILES.read(spark, data_dir), cutoff)
    for run_id, batch_df in enumerate([early_df, late_df, None], start=1):
        if batch_df is not None:
            write_files(batch_df, landing_dir)
        files.load_new_files(warehouse, landing_dir, run_id)
    return layers.loaded_files(warehouse)


def warehouse_catch_up(
    spark: SparkSession, data_dir: str, run_times: Sequence[datetime] = RUN_TIMES
) -> DataFrame:
    """Run a full refresh, then load new files incrementally. Return the reports after each run."""
    warehouse = create_scratch_warehouse(spark)
    landing_dir = scratch_folder(spark, "landing")
    results = []
    batches = split_by_arrival(LANDING_FILES.read(spark, data_dir), *run_times)
    for run_id, batch_df in enumerate(batches, start=1):
        write_files(batch_df, landing_dir)
        if run_id == 1:
            refresh.refresh(warehouse, landing_dir, refresh.NO_WAIT_RETRY_POLICY)
        else:
            files.catch_up(warehouse, landing_dir, run_id)
        reports_df = gold.read_combined_reports(warehouse).select(
            F.lit(run_id).alias("run"), "*"
        )
        results.append(materialize(reports_df))
    return union_by_name(results)


def snapshot_reads(
    spark: SparkSession,
    data_dir: str,
    run_times: Sequence[datetime] = RUN_TIMES,
    keep_versions: int = 2,
) -> DataFrame:
    """Run three refreshes and return the rows in each retained snapshot of silver activity."""
    warehouse = create_scratch_warehouse(spark, keep_versions)
    landing_dir = scratch_folder(spark, "landing")
    batches = split_by_arrival(LANDING_FILES.read(spark, data_dir), *run_times)
    snapshots = []
    for batch_df in batches:
        write_files(batch_df, landing_dir)
        run_id = refresh.refresh(warehouse, landing_dir, refresh.NO_WAIT_RETRY_POLICY)
        snapshot_df = spark.table(warehouse.name(silver.ACTIVITY_TABLE))
        snapshots.append(
            snapshot_df.select(F.lit(run_id).alias("opened_after_run"), "*")
        )
    return union_by_name(snapshots[-keep_versions:])


def dormant_player_erasure(
    spark: SparkSession, data_dir: str, cutoff: datetime = DORMANCY_CUTOFF
) -> DataFrame:
    """Build all layers, erase players inactive since ``cutoff`` and return silver activity."""
    warehouse = create_scratch_warehouse(spark)
    sources = {bronze.GAMES_TABLE: GAMES_INFO, bronze.ACTIVITY_TABLE: PLAYERS_ACTIVITY}
    warehouse.replace_all(
        {table: source.read(spark, data_dir) for table, source in sources.items()}
    )
    silver.run(warehouse)
    gold.run(warehouse)
    erasure.erase_dormant_players(warehouse, cutoff)
    return warehouse.read(silver.ACTIVITY_TABLE).select(*silver.ACTIVITY_COLUMNS)


def landing_compaction(
    spark: SparkSession, data_dir: str, target_bytes: int = compaction.TARGET_FILE_BYTES
) -> DataFrame:
    """Compact small files into a few splittable files and return counts per dataset and day."""
    output_path = f"{scratch_folder(spark, 'compaction')}/records"
    return compaction.compact(
        read_files_for_parsing(spark, data_dir), output_path, target_bytes
    )


def silver_games_upsert(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = CATALOGUE_CUTOFF,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Write the silver catalogue, upsert the updates in two batches and return the result."""
    warehouse = warehouse or create_scratch_warehouse(spark)
    warehouse.replace(
        silver.GAMES_TABLE, silver.clean_games(GAMES_INFO.read(spark, data_dir))
    )
    for updates_df in split_by_arrival(GAMES_UPDATES.read(spark, data_dir), cutoff):
        games.upsert_games(warehouse, updates_df)
    return warehouse.read(silver.GAMES_TABLE).drop("rating_code")


def silver_sessions_upsert(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = ACTIVITY_CUTOFF,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Upsert activity in two batches and return the current record for each session."""
    warehouse = warehouse or create_scratch_warehouse(spark)
    batches = split_by_arrival(PLAYERS_ACTIVITY.read(spark, data_dir), cutoff)
    for batch_id, batch_df in enumerate(batches, start=1):
        activity.merge_sessions(warehouse, batch_df, batch_id)
    return activity.read_current_sessions(warehouse)


def silver_late_backfill(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = ACTIVITY_CUTOFF,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Load activity by play date, backfill late-arriving rows and report the additions per date."""
    warehouse = warehouse or create_scratch_warehouse(spark)
    early_df, late_df = split_by_arrival(PLAYERS_ACTIVITY.read(spark, data_dir), cutoff)
    activity.add_by_play_date(warehouse, early_df, batch=1)
    activity.add_by_play_date(warehouse, late_df, batch=2)
    return activity.backfill_report(warehouse, batch=2)


def gold_incremental_refresh(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Refresh the genre report in monthly increments and return its state after each one."""
    warehouse = warehouse or create_scratch_warehouse(spark)
    warehouse.replace(
        silver.GAMES_TABLE, silver.clean_games(GAMES_INFO.read(spark, data_dir))
    )
    games_df = warehouse.read(silver.GAMES_TABLE)
    activity_df = silver.clean_activities(PLAYERS_ACTIVITY.read(spark, data_dir))

    with working_folder(spark):
        # If there is no activity, process one empty increment so the tables are still created.
        increments = reports.split_monthly_increments(activity_df) or {0: activity_df}
        for month_start, month_df in increments.items():
            tables = [gold.GENRE_TABLE]
            reports.add_increment(
                warehouse, month_df, games_df, month_start, tables, on_full_run=False
            )

    history_df = reports.genre_metrics_by_increment(
        warehouse.read(reports.TOTALS_TABLE)
    )
    landing_month = F.date_from_unix_date("increment").alias("landing_month")
    return history_df.select(landing_month, *history_df.drop("increment").columns)


def session_metrics_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the session report as of each 20:00 run, recovering history lost to overwrites."""
    activity_df = silver.clean_activities(PLAYERS_ACTIVITY.read(spark, data_dir))
    return reports.session_metrics_by_run(activity_df)


def session_metrics_without_resends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the session report before and after deduplicating resent records."""
    raw_df = PLAYERS_ACTIVITY.read(spark, data_dir)
    return reports.compare_session_metrics(
        records=silver.clean_activities(raw_df),
        sessions=silver.clean_activities(activity.deduplicate_sessions(raw_df)),
    )


def games_snapshot_diff(
    spark: SparkSession, data_dir: str, baseline_time: datetime = CATALOGUE_CUTOFF
) -> DataFrame:
    """Return field-level changes to the catalogue since ``baseline_time``."""
    return games.snapshot_diff(
        *_read_catalogue_and_updates(spark, data_dir), baseline_time
    )


def games_change_history(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write and return every version of each game with its validity period (SCD Type 2)."""
    warehouse = warehouse or create_scratch_warehouse(spark)
    history_df = games.change_history(*_read_catalogue_and_updates(spark, data_dir))
    warehouse.replace(games.HISTORY_TABLE, history_df)
    return warehouse.read(games.HISTORY_TABLE)


def genre_metrics_as_of_play(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the genre report using each game's genre at the time of the session."""
    raw_df = PLAYERS_ACTIVITY.read(spark, data_dir)
    return games.genre_metrics_as_of_play(
        raw_df, *_read_catalogue_and_updates(spark, data_dir)
    )


def _read_catalogue_and_updates(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return GAMES_INFO.read(spark, data_dir), GAMES_UPDATES.read(spark, data_dir)
