"""Data quality queries over the input tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playstrata.operators.rows import union_by_name
from playstrata.plans.refresh import refresh_scratch_warehouse
from playstrata.quality import (
    drift,
    keys,
    landed_files,
    profiles,
    progress,
    reconciliation,
    salvage,
    validation,
)
from playstrata.schemas import DATASETS
from playstrata.sources.inference import infer_fields
from playstrata.sources.landing import (
    read_file_table,
    read_landing,
    create_scratch_landing,
    small_file_scans,
)
from playstrata.sources.scratch import materialize
from playstrata.sources.tables import (
    GAMES_INFO,
    GAMES_UPDATES,
    LANDING_FILES,
    PLAYERS_ACTIVITY,
    read_activity_and_games,
    read_files_for_parsing,
)
from playstrata.sources.warehouse import Warehouse, create_scratch_warehouse


def landing_file_audit(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Classify landed files, quarantine those that lose records on load, and return the audit."""
    warehouse = warehouse or create_scratch_warehouse(spark)
    landed_files.audit(warehouse, read_files_for_parsing(spark, data_dir))
    return warehouse.read(landed_files.AUDIT_TABLE)


def landing_file_salvage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write intact records from corrupt files to new landing files; return the recovered rows."""
    warehouse = create_scratch_warehouse(spark)
    landing_dir = create_scratch_landing(LANDING_FILES.read(spark, data_dir))
    landed_files.audit(warehouse, read_files_for_parsing(spark, data_dir))
    salvage.salvage(warehouse, landing_dir)
    is_salvaged = F.col("_metadata.file_name").endswith(salvage.SALVAGED_SUFFIX)
    return union_by_name(
        read_landing(spark, landing_dir, dataset)
        .filter(is_salvaged)
        .select(
            F.lit(dataset.folder).alias("dataset"), "source_path", *dataset.schema.names
        )
        for dataset in DATASETS
    )


def landing_resent_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicates of earlier files, which cause records to be loaded twice."""
    return landed_files.find_duplicate_files(read_files_for_parsing(spark, data_dir))


def landing_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer field names and types from a landing folder without a declared schema."""
    landing_dir = create_scratch_landing(LANDING_FILES.read(spark, data_dir))
    with small_file_scans(spark):
        return materialize(infer_fields(read_file_table(spark, landing_dir)))


def landing_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report undeclared, missing and mistyped fields per day to show when the schema changed."""
    return landed_files.detect_schema_drift(read_files_for_parsing(spark, data_dir))


def landing_delivery_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each dataset's two-hourly delivery schedule."""
    return landed_files.find_delivery_gaps(LANDING_FILES.read(spark, data_dir))


def activity_quarantine(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Store valid and invalid activity separately; return invalid rows with rejection reasons."""
    warehouse = warehouse or create_scratch_warehouse(spark)
    validation.quarantine_invalid_activity(
        warehouse, PLAYERS_ACTIVITY.read(spark, data_dir)
    )
    return warehouse.read(validation.QUARANTINE_TABLE)


def games_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find game catalogue values that are missing or outside their documented domain."""
    return validation.validate_games(GAMES_INFO.read(spark, data_dir))


def dedupe_conflicting_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate updates to one whole record per game, with the number of candidate records."""
    return keys.resolve_game_conflicts(GAMES_UPDATES.read(spark, data_dir))


def orphan_activities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find activity that the genre report drops because its game is not in the catalogue."""
    return keys.find_orphan_activity(*read_activity_and_games(spark, data_dir))


def misspelt_game_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphaned GameIDs that match a game when trimmed and compared case-insensitively."""
    return keys.misspelt_game_ids(*read_activity_and_games(spark, data_dir))


def repeated_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate SessionIDs and report whether their records match."""
    return keys.find_duplicate_sessions(PLAYERS_ACTIVITY.read(spark, data_dir))


def session_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report fields that differ between a session's records, whose first value may not be final."""
    return keys.count_session_corrections(PLAYERS_ACTIVITY.read(spark, data_dir))


def level_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count level decreases between a player's sessions per game, a sign of lost progress."""
    return progress.count_level_regressions(PLAYERS_ACTIVITY.read(spark, data_dir))


def overlapping_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find overlapping sessions per player, a sign of shared accounts or clock skew."""
    return keys.find_overlapping_sessions(PLAYERS_ACTIVITY.read(spark, data_dir))


def activity_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each activity column: nulls, distinct values, range and maximum string length."""
    return profiles.profile_columns(
        PLAYERS_ACTIVITY.read(spark, data_dir).drop("landed_at")
    )


def activity_value_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure week-over-week value drift per field, which can occur without a type change."""
    return drift.compute_weekly_drift(PLAYERS_ACTIVITY.read(spark, data_dir))


def arrival_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the arrival lag of each day's records to show when its metrics are final."""
    return profiles.compute_arrival_lag(PLAYERS_ACTIVITY.read(spark, data_dir))


def delivery_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare activity delivery sizes with the prior week to detect partial or duplicated data."""
    return profiles.delivery_volumes(PLAYERS_ACTIVITY.read(spark, data_dir))


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh a scratch warehouse from the landed files and reconcile its layers."""
    files = LANDING_FILES.read(spark, data_dir)
    return reconciliation.reconcile(refresh_scratch_warehouse(files), files)
