"""Exact quantiles per group."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playstrata.operators.rows import filter_not_null
from playstrata.operators.scans import Scan
from playstrata.operators.skew import SkewedKey


def exact_quantiles(
    df: DataFrame, key: SkewedKey, column: str, probabilities: Mapping[str, float]
) -> DataFrame:
    """Return each key's non-null ``value_count`` and one quantile per named probability.

    With n values sorted and indexed from 0, quantile p lies at position p * (n - 1), interpolated
    linearly. Spark's built-in ``percentile`` holds all values of a group in one task's memory; this
    ranks them with a cumulative count, pre-aggregating duplicate values for hot keys.
    """
    value = F.col(column)
    first_position = F.col("count_so_far") - F.col("count")

    def build_quantile_expr(probability: float) -> Column:
        position = probability * (F.col("count_total") - 1)
        lower = F.max(F.when(first_position <= F.floor(position), value))
        upper = F.max(F.when(first_position <= F.ceil(position), value))
        return F.least(
            lower + (upper - lower) * F.max(position - F.floor(position)), upper
        )

    quantile_exprs = [
        build_quantile_expr(float(p)).alias(name) for name, p in probabilities.items()
    ]

    def compute_quantiles(value_counts: DataFrame, scan_cls: type[Scan]) -> DataFrame:
        ranked_df = scan_cls(value_counts, [key.name], [column]).sums("count").rows()
        return ranked_df.groupBy(key.name).agg(
            F.sum("count").alias("value_count"), *quantile_exprs
        )

    return key.apply(
        filter_not_null(df, column).select(key.name, column),
        lambda values, scan_cls: compute_quantiles(
            values.withColumn("count", F.lit(1)), scan_cls
        ),
        lambda values, scan_cls: compute_quantiles(
            values.groupBy(key.name, column).count(), scan_cls
        ),
    )
