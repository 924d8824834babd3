"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from playstrata.session import scoped_settings
from playstrata.sources.storage import Folder

# Shuffle files are not needed for recovery once a step is materialized, so clean them up eagerly.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_steps_folder: ContextVar[str | None] = ContextVar("steps_folder", default=None)


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique temporary path that is accessible to all executors."""
    parent = _steps_folder.get() or f"{_shared_folder(spark).rstrip('/')}/playstrata"
    return f"{parent}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write the DataFrame to shared storage and read it back.

    This truncates lineage in a way that survives executor loss, guarantees that downstream reads
    see the same values, and gives the optimizer accurate size statistics for join planning.
    """
    spark = df.sparkSession
    location = scratch_folder(spark, "rows")
    df.write.parquet(location)
    return spark.read.schema(df.schema).parquet(location)


def materialize_with_aggregate(
    df: DataFrame, aggregate: Column
) -> tuple[DataFrame, Any]:
    """:func:`materialize` the DataFrame and compute one aggregate in the same pass."""
    observation = Observation()
    materialized_df = materialize(df.observe(observation, aggregate.alias("value")))
    return materialized_df, observation.get["value"]


def materialize_steps(
    spark: SparkSession, build_df: Callable[[], DataFrame]
) -> DataFrame:
    """:func:`materialize` the result of ``build_df`` and delete its intermediate results."""
    location = scratch_folder(spark, "rows")
    with working_folder(spark), scoped_settings(spark, _SHUFFLE_CLEANUP_SETTINGS):
        df = build_df()
        df.write.parquet(location)
    return spark.read.schema(df.schema).parquet(location)


@contextmanager
def working_folder(spark: SparkSession) -> Iterator[None]:
    """Store the block's intermediate data in a temporary folder that is deleted on exit."""
    folder = scratch_folder(spark, "steps")
    token = _steps_folder.set(folder)
    try:
        yield
    finally:
        _steps_folder.reset(token)
        Folder(spark, folder).remove()


def _shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="playstrata-"))
    return sc.getCheckpointDir()
