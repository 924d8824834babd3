"""Level band reports: custom band comparison and the player progression funnel."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playstrata.functions.labels import Band
from playstrata.functions.times import HOUR
from playstrata.operators.joins import lookup
from playstrata.operators.rows import filter_not_null, union_by_name
from playstrata.operators.timing import filter_valid_start_time
from playstrata.plans import gold
from playstrata.plans.silver import (
    STANDARD_LEVEL_BANDS,
    level_label,
    with_duration,
    join_games,
)

# Contiguous bands covering exactly the documented level range, 1 to 100.
GAPLESS_LEVEL_BANDS = (
    Band("Beginner", 1, 29),
    Band("Mid-Level", 30, 59),
    Band("Advanced", 60, 100),
)


def compare_level_bands(activity: DataFrame, bands: Sequence[Band]) -> DataFrame:
    """Compute level metrics from raw activity by standard label and custom ``bands`` label."""
    labels = {
        "standard_label": level_label(F.col("Level")),
        "custom_label": level_label(F.col("Level"), bands),
    }
    totals = gold.aggregate_activity(
        with_duration(activity).withColumns(labels), *labels
    )
    return totals.groupBy(*labels).agg(
        F.sum("activities").alias("activities"), *gold.level_aggregates()
    )


def progression_funnel(activity: DataFrame, games: DataFrame) -> DataFrame:
    """Compute beginners, conversions to each higher band and mean time to convert, per genre.

    Progression is tracked per player and game. A funnel step is reached at the earliest session
    in its band that starts strictly after the previous step.
    """
    keys = ["PlayerID", "GameID"]

    def get_band_starts(band: Band) -> DataFrame:
        band_activity = filter_not_null(activity, *keys).filter(
            band.holds(F.col("Level"))
        )
        return filter_valid_start_time(band_activity).select(
            *keys, F.unix_seconds("StartTime").alias("second")
        )

    first_band, *later_bands = STANDARD_LEVEL_BANDS
    earliest_start = F.min("second").alias("reached")
    beginners = get_band_starts(first_band).groupBy(*keys).agg(earliest_start)
    steps = [beginners.withColumn("began", F.col("reached"))]
    for band in later_bands:
        later_starts = lookup(get_band_starts(band), steps[-1], keys).filter(
            F.col("second") > F.col("reached")
        )
        steps.append(later_starts.groupBy(*keys, "began").agg(earliest_start))
    funnel = union_by_name(
        step.withColumn("step", F.lit(number)) for number, step in enumerate(steps, 1)
    )

    def avg_hours_to_step(step: int) -> Column:
        return (
            F.avg(F.when(F.col("step") == step, F.col("reached") - F.col("began")))
            / HOUR
        )

    return (
        join_games(funnel, games, "Genre")
        .groupBy("Genre")
        .agg(
            F.count_if(F.col("step") == 1).alias("beginners"),
            F.count_if(F.col("step") == 2).alias("reached_mid"),
            F.count_if(F.col("step") == 3).alias("reached_advanced"),
            avg_hours_to_step(2).alias("avg_hours_to_mid"),
            avg_hours_to_step(3).alias("avg_hours_to_advanced"),
        )
    )
