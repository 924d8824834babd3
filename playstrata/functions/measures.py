"""Store means as sums and counts so partial aggregates can be merged without loss.

``partial_mean`` defines the two aggregates to store. The other functions merge any number of
partial aggregates at any grain, such as per game, day or micro-batch.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def partial_mean(value: Column, name: str) -> list[Column]:
    """Return the ``<name>_sum`` and ``<name>_count`` aggregates over non-null values."""
    return [F.sum(value).alias(f"{name}_sum"), F.count(value).alias(f"{name}_count")]


def merged_mean(name: str, unit: int = 1) -> Column:
    """Merge partial aggregates into a mean divided by ``unit``, or null if there are no values."""
    return F.try_divide(F.sum(f"{name}_sum"), F.sum(f"{name}_count") * unit)


def rounded_mean(name: str, unit: int = 1) -> Column:
    """Round :func:`merged_mean` to the nearest integer, with ties rounded away from zero."""
    return F.round(merged_mean(name, unit))


def sum_or_zero(value: Column | str) -> Column:
    """Sum the non-null values, returning 0 if there are none."""
    return F.coalesce(F.sum(value), F.lit(0))
