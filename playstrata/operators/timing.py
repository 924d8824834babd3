"""Timestamp parsing and filtering for activity records.

These functions accept raw records with string timestamps and silver records, which need no parsing.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playstrata.functions.times import parse_time
from playstrata.operators.rows import evaluate_once, filter_not_null

_TIME_COLUMNS = ("StartTime", "EndTime")


def with_timestamps(activity: DataFrame, timezone: str = "UTC") -> DataFrame:
    """Parse ``StartTime`` and ``EndTime`` as timestamps; unparseable values become null."""
    unparsed_cols = [
        name
        for name, dtype in activity.dtypes
        if name in _TIME_COLUMNS and dtype != "timestamp"
    ]
    return activity.withColumns(
        {name: parse_time(name, timezone) for name in unparsed_cols}
    )


def filter_valid_start_time(activity: DataFrame) -> DataFrame:
    """Apply :func:`with_timestamps` and keep the records with a valid ``StartTime``."""
    parsed_df = with_timestamps(activity).withColumn(
        "StartTime", evaluate_once(F.col("StartTime"))
    )
    return filter_not_null(parsed_df, "StartTime")


def finished(activity: DataFrame, shortest: int = 1) -> DataFrame:
    """Keep records lasting at least ``shortest`` seconds; add epoch-second ``start`` and ``end``."""
    return (
        with_timestamps(activity)
        .withColumn("start", evaluate_once(F.unix_seconds("StartTime")))
        .withColumn("end", evaluate_once(F.unix_seconds("EndTime")))
        .filter(F.col("end") - F.col("start") >= shortest)
    )
