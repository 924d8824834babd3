"""Streaming jobs for the bronze, silver and gold layers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from playstrata.incremental.reports import TOTALS_TABLE, add_increment
from playstrata.operators.rows import union_by_name
from playstrata.plans import bronze, gold, silver
from playstrata.schemas import DATASETS
from playstrata.sources.landing import small_file_scans, stream_landing
from playstrata.sources.warehouse import Warehouse
from playstrata.streaming.runner import append_to, for_each_batch, await_termination


def load_new_files(
    warehouse: Warehouse, landing_dir: str, run_id: int = 1, every: str | None = None
) -> None:
    """Ingest each landing file into bronze exactly once, tagged with ``source_path`` and ``run``.

    Processed paths are persisted in the checkpoint, and Spark keeps all of them in memory.
    For histories of many millions of files, ``incremental.files`` avoids this overhead.
    """
    with small_file_scans(warehouse.spark):
        await_termination(start_bronze(warehouse, landing_dir, run_id, every))
    for table in bronze.TABLES:
        warehouse.spark.catalog.refreshTable(warehouse.name(table))


def start_bronze(
    warehouse: Warehouse, landing_dir: str, run_id: int = 1, every: str | None = None
) -> list[StreamingQuery]:
    """Start the streaming queries for :func:`load_new_files` without blocking."""
    streams = {
        bronze.get_table(dataset): stream_landing(warehouse.spark, landing_dir, dataset)
        for dataset in DATASETS
    }
    return [
        append_to(warehouse, table, stream_df.withColumn("run", F.lit(run_id)), every)
        for table, stream_df in streams.items()
    ]


def loaded_files(warehouse: Warehouse) -> DataFrame:
    """Count the rows ingested by :func:`load_new_files` per source file, table and run."""
    bronze_df = union_by_name(
        warehouse.read(table).select(
            "source_path", F.lit(table.name).alias("table_name"), "run"
        )
        for table in bronze.TABLES
    )
    return bronze_df.groupBy(*bronze_df.columns).agg(F.count("*").alias("row_count"))


def start_silver(
    warehouse: Warehouse, activity_df: DataFrame, every: str | None = None
) -> list[StreamingQuery]:
    """Clean a raw activity stream and append it to silver, including late and invalid rows."""
    cleaned_df = silver.clean_activities(activity_df).select(
        *silver.ACTIVITY_COLUMNS, "landed_at"
    )
    return [append_to(warehouse, silver.ACTIVITY_TABLE, cleaned_df, every)]


def start_gold(
    warehouse: Warehouse,
    activity_df: DataFrame,
    games_df: DataFrame,
    every: str | None = None,
) -> list[StreamingQuery]:
    """Maintain the three gold tables from a raw activity stream and a static raw games table.

    Each micro-batch incrementally updates the stored totals. It is aggregated by game before the
    join with games, which a stream-static join followed by a streaming aggregation would not allow.
    """
    cleaned_games_df = silver.clean_games(games_df)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        add_increment(
            warehouse, batch_df, cleaned_games_df, batch_id, on_full_run=False
        )

    # Column pruning does not cross the foreachBatch boundary, so select only the required columns.
    projected_df = silver.clean_activities(activity_df).select(
        "GameID", "Level", "SessionDuration", *gold.MEASURES
    )
    return [for_each_batch(warehouse, TOTALS_TABLE, projected_df, process_batch, every)]
