"""Daily refresh: run bronze, silver and gold in order, with retries and a journal for resuming.

Scheduling is left to the caller.
"""

import json
import logging
import time
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from playstrata.plans import bronze, gold, silver
from playstrata.sources.landing import create_scratch_landing
from playstrata.sources.warehouse import Table, Warehouse, create_scratch_warehouse

logger = logging.getLogger(__name__)

# One row per layer attempt, with row counts on success or the error on failure.
JOURNAL_TABLE = Table("ops", "refresh_journal")
JOURNAL_SCHEMA = StructType(
    [
        StructField("run", IntegerType()),
        StructField("layer", StringType()),
        StructField("attempt", IntegerType()),
        StructField("ended_at", TimestampType()),
        StructField("row_counts", MapType(StringType(), LongType())),
        StructField("error", StringType()),
    ]
)

LayerJob = Callable[[], Mapping[str, int]]


@dataclass(frozen=True)
class RetryPolicy:
    """The maximum number of retries for a failed layer and the delay before each one."""

    retries: int = 2
    wait_seconds: float = 300

    def __post_init__(self) -> None:
        if self.retries < 0 or self.wait_seconds < 0:
            raise ValueError("retries and wait_seconds must not be negative")


# For interactive runs rather than scheduled ones.
NO_WAIT_RETRY_POLICY = RetryPolicy(wait_seconds=0)


class LayerFailedError(RuntimeError):
    """Raised when a layer exhausts its retries. Downstream layers are not run."""


def refresh(
    warehouse: Warehouse,
    landing: str,
    policy: RetryPolicy = RetryPolicy(),
    *,
    resume: bool = False,
    infer_schema: bool = False,
) -> int:
    """Rebuild all seven tables from the entire landing folder and return the run number.

    With ``resume``, continue the latest run from its first incomplete layer instead. With
    ``infer_schema``, bronze infers its schema from the files and keeps undeclared fields.
    """
    jobs: dict[str, LayerJob] = {
        "bronze": lambda: bronze.run(warehouse, landing, infer_schema=infer_schema),
        "silver": lambda: silver.run(warehouse),
        "gold": lambda: gold.run(warehouse),
    }
    run, attempts, completed_layers = _get_latest_run(warehouse)
    if not (resume and run):
        run = run + 1
        attempts = {}
        completed_layers = set()
    for layer, job in jobs.items():
        if layer in completed_layers:
            logger.info("Run %d: %s is already finished", run, layer)
        else:
            _run_layer(warehouse, run, layer, job, attempts.get(layer, 0) + 1, policy)
    return run


def refresh_scratch_warehouse(
    files: DataFrame, infer_schema: bool = False
) -> Warehouse:
    """Write a file table to a landing folder and refresh a new scratch warehouse from it."""
    warehouse = create_scratch_warehouse(files.sparkSession)
    refresh(
        warehouse,
        create_scratch_landing(files),
        NO_WAIT_RETRY_POLICY,
        infer_schema=infer_schema,
    )
    return warehouse


def read_journal(warehouse: Warehouse) -> DataFrame:
    """Return all layer attempts across all runs."""
    return warehouse.read_or_empty(JOURNAL_TABLE, JOURNAL_SCHEMA)


def read_load_log(warehouse: Warehouse) -> DataFrame:
    """Return the number of rows written per run and table."""
    table_counts = F.explode("row_counts").alias("table_name", "row_count")
    return read_journal(warehouse).select("run", "layer", table_counts)


def _get_latest_run(warehouse: Warehouse) -> tuple[int, dict[str, int], set[str]]:
    """Return the latest run's number (0 if none), attempts per layer and completed layers."""
    if not warehouse.exists(JOURNAL_TABLE):
        return 0, {}, set()
    journal_df = read_journal(warehouse)
    run = journal_df.agg(F.max("run")).first()[0] or 0
    layer_statuses = (
        journal_df.filter(F.col("run") == run)
        .groupBy("layer")
        .agg(
            F.max("attempt").alias("attempts"),
            F.bool_or(F.isnull("error")).alias("finished"),
        )
        .collect()
    )
    completed_layers = {row.layer for row in layer_statuses if row.finished}
    return run, {row.layer: row.attempts for row in layer_statuses}, completed_layers


def _run_layer(
    warehouse: Warehouse,
    run: int,
    layer: str,
    job: LayerJob,
    first: int,
    policy: RetryPolicy,
) -> None:
    last_attempt = first + policy.retries
    for attempt in range(first, last_attempt + 1):
        try:
            row_counts = job()
        except Exception as error:
            summary = f"{type(error).__name__}: {error}".splitlines()[0]
            logger.warning(
                "Run %d: attempt %d at %s failed. %s", run, attempt, layer, summary
            )
            _append_journal_entry(
                warehouse, run=run, layer=layer, attempt=attempt, error=summary
            )
            if attempt == last_attempt:
                raise LayerFailedError(
                    f"Run {run} stopped at {layer}, attempt {attempt}"
                ) from error
            time.sleep(policy.wait_seconds)
        else:
            _append_journal_entry(
                warehouse, run=run, layer=layer, attempt=attempt, row_counts=row_counts
            )
            return


def _append_journal_entry(warehouse: Warehouse, **values: object) -> None:
    entry = F.from_json(F.lit(json.dumps(values)), JOURNAL_SCHEMA)
    timestamped_entry = entry.withField("ended_at", F.current_timestamp())
    single_row_df = warehouse.spark.range(1, numPartitions=1)
    warehouse.append(
        JOURNAL_TABLE, single_row_df.select(F.inline(F.array(timestamped_entry)))
    )
