"""Helpers for filtering, deduplicating, unioning and exploding rows."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playstrata.session import parallelism

_RANGE_CHUNK = 4096


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of ``columns``. Unlike ``dropna``, allows predicate pushdown."""
    return df.filter(
        reduce(lambda left, right: left & right, map(F.isnotnull, columns))
    )


def date_partition_filter(df: DataFrame, column: str) -> Column:
    """Return a predicate matching rows whose date ``column`` is null or appears in ``df``.

    The dates are collected as literals to enable partition pruning; the date range bounds how many
    there are. They are collected as days since the epoch, which works for any year.
    """
    epoch_day = F.unix_date(column)
    distinct_days = [row[0] for row in df.select(epoch_day).distinct().collect()]
    return epoch_day.isin(distinct_days) | epoch_day.isNull()


def evaluate_once(expr: Column) -> Column:
    """Wrap an expensive ``withColumn`` expression so it is evaluated once per input row.

    Use it for a column that is later filtered on or repeated over many rows. Spark may re-evaluate
    a plain projection for each such use, e.g. when it pushes a filter through it. Exploding a
    single-element array acts as an optimizer barrier.
    """
    return F.explode(F.array(expr))


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def rebalance(df: DataFrame, *columns: str) -> DataFrame:
    """Rebalance by ``columns`` before a write, to avoid small files and split skewed partitions."""
    return df.hint("rebalance", *columns)


def deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column] = ()
) -> DataFrame:
    """Keep one whole row per key, treating null as a regular key value.

    Keeps the first row according to ``order_by``, or an arbitrary row if no ordering is given.
    """
    if not order_by:
        return df.dropDuplicates(list(keys))
    return top_n_per_group(df, keys, order_by, 1, "_position").drop("_position")


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    count: int,
    rank_col: str,
) -> DataFrame:
    """Return each group's first ``count`` rows by ``order_by``, numbered from 1 in ``rank_col``.

    For counts up to ``spark.sql.optimizer.windowGroupLimitThreshold`` (1,000), Spark applies the
    limit before the shuffle too, so even a huge group shuffles only ``count`` rows from each task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= count)


def explode_range(
    df: DataFrame, first: Column, last: Column, output_col: str
) -> DataFrame:
    """Repeat each row per integer from ``first`` to ``last`` inclusive, stored in ``output_col``.

    An empty range produces no rows. Ranges are split into chunks and repartitioned across tasks,
    so a very long range neither exhausts memory nor runs in a single task.
    """
    first = first.cast("bigint")
    last = last.cast("bigint")
    chunks = df.filter(first <= last).withColumn(
        "_chunk", F.explode(F.sequence(first, last, F.lit(_RANGE_CHUNK)))
    )
    chunk_end = F.least(F.col("_chunk") + (_RANGE_CHUNK - 1), last)
    return (
        # Set the partition count explicitly, or Spark would coalesce the small unexploded chunks.
        chunks.repartition(parallelism(df.sparkSession), *chunks.columns)
        .withColumn(output_col, F.explode(F.sequence("_chunk", chunk_end)))
        .drop("_chunk")
    )
