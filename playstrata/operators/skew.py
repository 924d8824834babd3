"""Detection and handling of hot keys, which have too many rows for a single task."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playstrata.operators.rows import filter_not_null
from playstrata.operators.scans import Scan, SegmentedScan
from playstrata.session import parallelism

# Expected number of sampled rows for a key at the hot-key threshold.
_SAMPLED_ROWS = 100

# A segmented scan needs extra passes, which pay off once a key has this many tasks' worth of rows.
_HOT_KEY_TASK_RATIO = 1.5

# A key with fewer rows is never worth splitting, regardless of parallelism.
_MIN_HOT_KEY_ROWS = 2_000

KeyedTransform = Callable[[DataFrame, type[Scan]], DataFrame]


@dataclass(frozen=True)
class SkewedKey:
    """A key column and its ``hot`` values, which affect performance but never results."""

    name: str
    hot: tuple[object, ...] = ()

    @classmethod
    def sampled(
        cls, df: DataFrame, name: str, skew_factor: float = _HOT_KEY_TASK_RATIO
    ) -> "SkewedKey":
        """Detect keys with at least ``skew_factor`` times the average number of rows per task.

        The session's parallelism bounds the number of hot keys, regardless of data size. Pass a
        materialized table, since ``df`` is counted and then read again to sample its key column.
        """
        hot_threshold = max(
            skew_factor * df.count() / parallelism(df.sparkSession), _MIN_HOT_KEY_ROWS
        )
        sample_df = (
            filter_not_null(df, name)
            .select(name)
            .sample(_SAMPLED_ROWS / hot_threshold, seed=0)
        )
        hot_keys = (
            sample_df.groupBy(name).count().filter(F.col("count") >= _SAMPLED_ROWS)
        )
        return cls(name, tuple(sorted(row[name] for row in hot_keys.collect())))

    def apply(
        self,
        df: DataFrame,
        transform: KeyedTransform,
        hot_transform: KeyedTransform | None = None,
    ) -> DataFrame:
        """Apply a transform that processes each key independently, dropping rows with a null key.

        Regular keys are shuffled once, so all their aggregations and windows run in the same task.
        Hot keys stay distributed, and use a segmented scan and ``hot_transform``, if given.
        """
        non_null_df = filter_not_null(df, self.name)
        is_hot = F.col(self.name).isin(*self.hot)
        regular_df = transform(non_null_df.filter(~is_hot).repartition(self.name), Scan)
        if not self.hot:
            return regular_df
        return regular_df.unionByName(
            (hot_transform or transform)(non_null_df.filter(is_hot), SegmentedScan)
        )
