"""Detect distribution drift in fields whose type is unchanged, e.g. after a unit or code change."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playstrata.functions.measures import sum_or_zero
from playstrata.functions.times import utc_week
from playstrata.schemas import ACTIVITY_RANGES, ACTIVITY_TYPES, PLAY_MODES

_CATEGORIES = {"ActivityType": ACTIVITY_TYPES, "PlayMode": PLAY_MODES}


def compute_weekly_drift(activity: DataFrame, num_bins: int = 10) -> DataFrame:
    """Compute the week-over-week ``shift`` per landing week and numeric or categorical field.

    ``shift`` is the total variation distance, from 0 to 1: the fraction of records that would have
    to change bins for the two distributions to match. Numeric fields use ``num_bins`` equal-width
    bins over their expected range, plus underflow and overflow bins. Categorical fields use one
    bin per documented code and one for all other codes. Nulls have their own bin. A week is
    omitted if the previous week has no records.

    The bins are fixed, so one scan reduces any amount of activity to a few hundred counts per week.
    """
    if num_bins < 1:
        raise ValueError("bins must be positive")
    bin_exprs = {
        **{
            name: _range_bin(F.col(name), *bounds, num_bins)
            for name, bounds in ACTIVITY_RANGES.items()
        },
        **{
            name: _category_bin(F.col(name), codes)
            for name, codes in _CATEGORIES.items()
        },
    }
    bin_counts = (
        activity.withColumn("week", utc_week("landed_at"))
        .select(
            "week", F.posexplode(F.array(*bin_exprs.values())).alias("position", "bin")
        )
        .groupBy("week", "position", "bin")
        .count()
    )
    comparison_weeks = F.posexplode(F.array("week", F.date_add("week", 7)))
    field = F.get(F.lit(list(bin_exprs)), "position").alias("field")
    keys = ["landing_week", "field"]
    count_cols = ["records", "previous_records"]
    current_fraction, previous_fraction = (
        F.try_divide(count_col, F.sum(count_col).over(Window.partitionBy(*keys)))
        for count_col in count_cols
    )
    return (
        bin_counts.select(
            comparison_weeks.alias("weeks_ago", "landing_week"), field, "bin", "count"
        )
        .groupBy(*keys, "bin")
        .agg(
            *(
                sum_or_zero(
                    F.when(F.col("weeks_ago") == weeks_ago, F.col("count"))
                ).alias(count_col)
                for weeks_ago, count_col in enumerate(count_cols)
            )
        )
        .withColumn("shift", F.abs(current_fraction - previous_fraction) / 2)
        .groupBy(*keys)
        .agg(*(F.sum(name).alias(name) for name in (*count_cols, "shift")))
        .filter(F.isnotnull("shift"))
    )


def _range_bin(value: Column, low: int, high: int, num_bins: int) -> Column:
    bin_index = F.floor((value - low) * num_bins / (high - low + 1))
    return F.when(value < low, -1).when(value > high, num_bins).otherwise(bin_index)


def _category_bin(value: Column, codes: tuple[str, ...]) -> Column:
    return F.array_position(F.lit(list(codes)), value)
