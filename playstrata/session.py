"""Spark session setup."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

# Spark's default timestamp encoding has no statistics, which prevents data skipping by time.
WRITE_SETTINGS = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}

# With the default file open cost, a task reads at most 32 files and writes a tiny output file.
SMALL_FILE_SETTINGS = {"spark.sql.files.openCostInBytes": str(256 * 1024)}

BASE_SETTINGS = {
    **WRITE_SETTINGS,
    **SMALL_FILE_SETTINGS,
    # Results do not depend on the time zone, but timestamps parse faster and display as UTC.
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Above 2,000 shuffle partitions Spark averages block sizes, which would hide data skew.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Recording the Python call site of every expression takes longer than building the plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

# Static settings for each table format, which must be set before the session is created.
FORMAT_SETTINGS = {
    "delta": {
        "spark.sql.extensions": "io.delta.sql.DeltaSparkSessionExtension",
        "spark.sql.catalog.spark_catalog": "org.apache.spark.sql.delta.catalog.DeltaCatalog",
    },
}


def session_settings(table_format: str = "parquet") -> dict[str, str]:
    """Return the recommended Spark settings for a warehouse stored in ``table_format``."""
    return BASE_SETTINGS | FORMAT_SETTINGS.get(table_format, {})


def build_session(
    table_format: str = "parquet", overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session with the recommended settings; master and sizing come from the launcher."""
    settings = session_settings(table_format) | dict(overrides or {})
    return SparkSession.builder.appName("playstrata").config(map=settings).getOrCreate()


def parallelism(spark: SparkSession) -> int:
    """Return the larger of the shuffle partition count and the default parallelism."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


@contextmanager
def scoped_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply runtime settings, restoring the previous values on exit."""
    current = {key: spark.conf.get(key, None) for key in settings}
    overridden = {
        key: value for key, value in current.items() if value != settings[key]
    }
    for key in overridden:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key, value in overridden.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def create_isolated_session(
    spark: SparkSession, settings: Mapping[str, str]
) -> SparkSession:
    """Create a session with the caller's config plus ``settings``; other queries are unaffected."""
    session = spark.newSession()
    initial_settings = session.conf.getAll
    for key, value in (spark.conf.getAll | dict(settings)).items():
        if initial_settings.get(key) != value and session.conf.isModifiable(key):
            session.conf.set(key, value)
    return session


def run_concurrently(
    spark: SparkSession, jobs: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent jobs concurrently so that small jobs do not leave the cluster idle.

    Jobs inherit the caller's job group. All jobs finish before the first failure is raised.
    """
    with ThreadPoolExecutor() as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]
