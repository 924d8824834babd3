"""Cumulative aggregations (prefix scans) over each key's ordered rows, such as running sums.

:class:`Scan` uses a plain window, which sorts all rows of a key in one task. :class:`SegmentedScan`
returns the same results for a key of any size, at the cost of materializing the rows once.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from typing import Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from playstrata.sources.scratch import materialize_with_aggregate

_PRECEDING_FRAME = (Window.unboundedPreceding, -1)
_CUMULATIVE_FRAME = (Window.unboundedPreceding, Window.currentRow)
_UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)


class Scan:
    """Window aggregations over each non-null key's rows, sorted ascending by ``order_by``.

    Ties are ordered arbitrarily. Each method adds columns and returns the scan for chaining;
    :meth:`rows` returns the result.
    """

    def __init__(
        self, df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
    ) -> None:
        self._rows = df
        self._window = Window.partitionBy(*keys).orderBy(*order_by)

    def rows(self) -> DataFrame:
        """Return the input rows with all added columns."""
        return self._rows

    def latest(self, name: str, value: Column) -> Self:
        """Add column ``name`` with the last non-null ``value`` in the key's preceding rows."""
        return self._add(
            {
                name: _last_non_null(value).over(
                    self._window.rowsBetween(*_PRECEDING_FRAME)
                )
            }
        )

    def greatest(self, name: str, value: Column) -> Self:
        """Add column ``name`` with the maximum ``value`` in the key's preceding rows."""
        return self._add(
            {name: F.max(value).over(self._window.rowsBetween(*_PRECEDING_FRAME))}
        )

    def sums(self, *columns: str) -> Self:
        """Add the inclusive running sum ``<column>_so_far`` and the per-key ``<column>_total``."""
        return self._add(_window_sums(columns, self._window, _CUMULATIVE_FRAME))

    def _add(self, columns: Mapping[str, Column]) -> Self:
        self._rows = self._rows.withColumns(dict(columns))
        return self


class SegmentedScan(Scan):
    """A :class:`Scan` that distributes each key across many tasks.

    The rows are globally sorted and split into segments. Each segment is scanned independently,
    then merged with the aggregate of the key's preceding segments. Only that carry-in value is
    computed per key, from one summary row per segment. For n rows, segments hold about sqrt(n),
    so neither step puts much more than that in a single window partition.
    """

    def __init__(
        self, df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
    ) -> None:
        # Salt the last sort key to spread even identical rows. Materialize to keep row IDs stable.
        salted_df = df.withColumn(
            "_place", F.xxhash64(F.spark_partition_id(), *df.columns)
        )
        indexed_df, row_count = materialize_with_aggregate(
            salted_df.repartitionByRange(*keys, *order_by, "_place")
            .sortWithinPartitions(*keys, *order_by)
            .withColumn("_place", F.monotonically_increasing_id()),
            F.count("*"),
        )
        segment_id = F.call_function(
            "div", F.col("_place"), F.lit(math.isqrt(row_count) + 1)
        )
        super().__init__(
            indexed_df.withColumn("_segment", segment_id),
            [*keys, "_segment"],
            ["_place"],
        )
        self._segment_keys = [*keys, "_segment"]
        self._segments = Window.partitionBy(*keys).orderBy("_segment")

    def rows(self) -> DataFrame:
        return self._rows.drop("_place", "_segment")

    def latest(self, name: str, value: Column) -> Self:
        last_in_segment = F.max_by(value, F.when(value.isNotNull(), F.col("_place")))
        carry_expr = _last_non_null(name).over(
            self._segments.rowsBetween(*_PRECEDING_FRAME)
        )
        self._carry({name: last_in_segment}, {name: carry_expr})
        super().latest(name, value)
        return self._correct([name], F.coalesce)

    def greatest(self, name: str, value: Column) -> Self:
        carry_expr = F.max(name).over(self._segments.rowsBetween(*_PRECEDING_FRAME))
        self._carry({name: F.max(value)}, {name: carry_expr})
        super().greatest(name, value)
        return self._correct([name], F.greatest)

    def sums(self, *columns: str) -> Self:
        segment_aggs = {column: F.sum(column) for column in columns}
        self._carry(
            segment_aggs, _window_sums(columns, self._segments, _PRECEDING_FRAME)
        )
        super().sums(*columns)
        self._correct(
            [f"{column}_so_far" for column in columns],
            lambda local_sum, offset: local_sum + offset,
        )
        return self._correct(
            [f"{column}_total" for column in columns], lambda _, total: total
        )

    def _carry(
        self, segment_aggs: Mapping[str, Column], carry_exprs: Mapping[str, Column]
    ) -> None:
        """Compute carry-in values from per-segment aggregates and join them onto each row."""
        carry_df = (
            self._rows.groupBy(*self._segment_keys)
            .agg(*(expr.alias(name) for name, expr in segment_aggs.items()))
            .select(
                *self._segment_keys,
                *(expr.alias(f"_carried_{name}") for name, expr in carry_exprs.items()),
            )
        )
        self._rows = self._rows.join(carry_df, self._segment_keys)

    def _correct(
        self, names: Sequence[str], merge: Callable[[Column, Column], Column]
    ) -> Self:
        """Merge each segment's local results with its carry-in values."""
        carry_cols = {name: f"_carried_{name}" for name in names}
        self._add(
            {
                name: merge(F.col(name), F.col(carry_col))
                for name, carry_col in carry_cols.items()
            }
        )
        self._rows = self._rows.drop(*carry_cols.values())
        return self


def _last_non_null(value: Column | str) -> Column:
    return F.last(value, ignorenulls=True)


def _window_sums(
    columns: Sequence[str], window: WindowSpec, frame: tuple[int, int]
) -> dict[str, Column]:
    window_specs = {
        "so_far": window.rowsBetween(*frame),
        "total": window.rowsBetween(*_UNBOUNDED_FRAME),
    }
    return {
        f"{column}_{suffix}": F.coalesce(F.sum(column).over(window_spec), F.lit(0))
        for column in columns
        for suffix, window_spec in window_specs.items()
    }
