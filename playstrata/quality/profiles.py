"""Data profiling for raw activity: column statistics, arrival lag and delivery volumes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, NumericType, StructField

from playstrata.functions.measures import sum_or_zero
from playstrata.functions.times import (
    DAY,
    HOUR,
    WEEK,
    period_number,
    seconds_between,
    utc_date,
)
from playstrata.operators.rows import union_by_name
from playstrata.operators.timing import filter_valid_start_time
from playstrata.schemas import DELIVERY_INTERVAL_HOURS
from playstrata.sources.scratch import materialize_with_aggregate

# Each type has its own struct field, keeping distinct counts exact for integers above 2 ** 53.
_SLOT_TYPES = {"whole": "bigint", "real": "double", "text": "string"}


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's null count, exact distinct count, and range or maximum string length.

    All columns are profiled in one scan. Values are pre-aggregated into counts, so only distinct
    values are shuffled and frequent values cause no skew.
    """
    value_structs = F.array(
        *(
            _profile_value_struct(position, field)
            for position, field in enumerate(df.schema)
        )
    )
    histogram = (
        df.select(F.inline(value_structs)).groupBy("position", *_SLOT_TYPES).count()
    )
    column_positions = df.sparkSession.range(len(df.columns), numPartitions=1).toDF(
        "position"
    )

    numeric_value = F.coalesce("whole", "real")
    frequency = F.col("count")
    is_null = numeric_value.isNull() & F.isnull("text")
    mean = F.try_divide(
        F.sum(numeric_value * frequency),
        F.sum(F.when(numeric_value.isNotNull(), frequency)),
    )
    return (
        union_by_name([histogram, column_positions])
        .groupBy(
            F.get(F.lit(df.columns), F.col("position").cast("int")).alias("column_name")
        )
        .agg(
            sum_or_zero(frequency).alias("row_count"),
            sum_or_zero(F.when(is_null, frequency)).alias("null_count"),
            F.count_if(~is_null).alias("distinct_count"),
            F.min(numeric_value).alias("min_value"),
            F.max(numeric_value).alias("max_value"),
            mean.alias("mean_value"),
            F.max(F.length("text")).cast("bigint").alias("max_length"),
        )
    )


def compute_arrival_lag(activity: DataFrame) -> DataFrame:
    """Summarize the lag between session start and record arrival for each play date."""
    lag = seconds_between("StartTime", "landed_at")
    return (
        filter_valid_start_time(activity)
        .groupBy(utc_date("StartTime").alias("play_date"))
        .agg(
            F.count("*").alias("records"),
            F.count_if(lag < 0).alias("early"),
            F.count_if(lag.between(0, DAY)).alias("within_day"),
            F.count_if(lag.between(DAY + 1, WEEK)).alias("within_week"),
            F.count_if(lag > WEEK).alias("later"),
            F.max(lag).alias("max_lag_seconds"),
            F.avg(lag).alias("mean_lag_seconds"),
        )
    )


def delivery_volumes(
    df: DataFrame, lookback_days: int = 7, factor: float = 2
) -> DataFrame:
    """Compare each delivery slot's record count with its mean over the previous ``lookback_days``.

    The ``volume`` is ``low`` or ``high`` if they differ by more than ``factor``, else ``normal``.
    Slots are omitted if they lack a full lookback window or if both values are 0.
    """
    interval = DELIVERY_INTERVAL_HOURS * HOUR
    slots_per_day = DAY // interval
    slot_counts, (first_slot, last_slot) = materialize_with_aggregate(
        df.groupBy(period_number("landed_at", interval).alias("slot")).count(),
        F.struct(F.min("slot"), F.max("slot")),
    )
    day_offset = F.col("days_later")
    actual_count = F.col("records")
    baseline_count = F.col("usual_records")
    volume = (
        F.when(actual_count * factor < baseline_count, "low")
        .when(actual_count > baseline_count * factor, "high")
        .otherwise("normal")
    )
    return (
        slot_counts.withColumn(
            "days_later", F.explode(F.sequence(F.lit(0), F.lit(lookback_days)))
        )
        .withColumn("slot", F.col("slot") + day_offset * slots_per_day)
        .filter(
            F.col("slot").between(
                F.lit(first_slot) + lookback_days * slots_per_day, F.lit(last_slot)
            )
        )
        .groupBy(F.timestamp_seconds(F.col("slot") * interval).alias("slot_start"))
        .agg(
            sum_or_zero(F.when(day_offset == 0, F.col("count"))).alias("records"),
            (sum_or_zero(F.when(day_offset > 0, F.col("count"))) / lookback_days).alias(
                "usual_records"
            ),
        )
        .withColumn("volume", volume)
    )


def _profile_value_struct(position: int, field: StructField) -> Column:
    if isinstance(field.dataType, NumericType):
        target_slot = "whole" if isinstance(field.dataType, IntegralType) else "real"
    else:
        target_slot = "text"
    value_cols = (
        (F.col(field.name) if slot == target_slot else F.lit(None))
        .cast(data_type)
        .alias(slot)
        for slot, data_type in _SLOT_TYPES.items()
    )
    return F.struct(F.lit(position).alias("position"), *value_cols)
