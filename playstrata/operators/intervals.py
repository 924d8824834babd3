"""Sweep-line operators for time intervals.

An interval is a row with ``start`` (inclusive) and ``end`` (exclusive) in epoch seconds. These
operators avoid pairwise comparisons, so their cost scales with input size plus output size.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playstrata.functions.times import HOUR
from playstrata.operators.joins import lookup
from playstrata.operators.rows import explode_range
from playstrata.operators.scans import Scan
from playstrata.operators.skew import SkewedKey
from playstrata.sources.scratch import materialize


def peak_concurrency(intervals: DataFrame, key: SkewedKey) -> DataFrame:
    """Return each key's distinct interval count, ``peak`` concurrency and first ``peak_second``."""

    def get_deltas(df: DataFrame) -> DataFrame:
        return _explode_boundaries(df.distinct(), key.name).withColumn(
            "change", 2 * F.col("opens") - 1
        )

    def sum_deltas_per_second(df: DataFrame) -> DataFrame:
        sums = (F.sum(name).alias(name) for name in ("opens", "change"))
        return get_deltas(df).groupBy(key.name, "second").agg(*sums)

    def find_peak(deltas: DataFrame, scan_cls: type[Scan]) -> DataFrame:
        running_totals = (
            scan_cls(deltas, [key.name], ["second", "change"]).sums("change").rows()
        )
        first_peak = F.min(
            F.struct((-F.col("change_so_far")).alias("negated"), "second")
        )
        return running_totals.groupBy(key.name).agg(
            F.sum("opens").alias("intervals"),
            (-first_peak["negated"]).alias("peak"),
            first_peak["second"].alias("peak_second"),
        )

    return key.apply(
        intervals,
        lambda df, scan_cls: find_peak(get_deltas(df), scan_cls),
        lambda df, scan_cls: find_peak(sum_deltas_per_second(df), scan_cls),
    )


def merge_intervals(
    intervals: DataFrame, key: str, max_gap: int, scan_cls: type[Scan]
) -> DataFrame:
    """Sessionize each key's intervals into runs, splitting on gaps over ``max_gap`` seconds.

    Adds ``run_start``, which identifies the interval's run, and ``new_seconds``, the part of the
    interval not covered by any earlier one.
    """
    start = F.col("start")
    end = F.col("end")
    prev_max_end = F.col("_reached")
    new_run_start = F.when(
        prev_max_end.isNull() | (start - prev_max_end > max_gap), start
    )
    scan = (
        scan_cls(intervals, [key], ["start"])
        .greatest("_reached", end)
        .latest("run_start", new_run_start)
    )
    output_cols = {
        "run_start": F.coalesce(new_run_start, "run_start"),
        "new_seconds": F.greatest(end - F.greatest(start, prev_max_end), F.lit(0)),
    }
    return scan.rows().withColumns(output_cols).drop("_reached")


def overlapping_pairs(
    intervals: DataFrame, key: SkewedKey, label_col: str
) -> DataFrame:
    """Return each key's overlapping label pairs as ``earlier``, ``later`` and ``overlap`` seconds.

    A label's intervals are merged into one span, from first start to last end, which must not be
    empty. With spans indexed by start time, those starting inside a given span form a contiguous
    index range. Only that range is joined, so every candidate pair is a match.
    """
    key_col = key.name

    def get_spans(df: DataFrame) -> DataFrame:
        return df.groupBy(key_col, label_col).agg(
            F.min("start").alias("start"), F.max("end").alias("end")
        )

    def index_spans(spans: DataFrame, scan_cls: type[Scan]) -> DataFrame:
        boundaries = _explode_boundaries(spans, key_col, label_col)
        running_totals = (
            scan_cls(boundaries, [key_col], ["second", "opens"]).sums("opens").rows()
        )
        return running_totals.groupBy(key_col, label_col).agg(
            F.min("second").alias("start"),
            F.max("second").alias("end"),
            F.min("opens_so_far").alias("number"),
            F.max("opens_so_far").alias("last_inside"),
        )

    indexed_spans = materialize(
        key.apply(
            intervals.select(key_col, label_col, "start", "end"),
            lambda df, scan_cls: index_spans(
                _filter_overlapping(get_spans(df), key_col), scan_cls
            ),
            lambda df, scan_cls: index_spans(get_spans(df), scan_cls),
        )
    )
    earlier_spans = indexed_spans.drop("start").withColumnsRenamed(
        {label_col: "earlier", "end": "earlier_end"}
    )
    candidates = explode_range(
        earlier_spans, F.col("number") + 1, F.col("last_inside"), "number"
    )
    return lookup(
        candidates, indexed_spans.drop("last_inside"), [key_col, "number"]
    ).select(
        key_col,
        "earlier",
        F.col(label_col).alias("later"),
        (F.least("earlier_end", "end") - F.col("start")).alias("overlap"),
    )


def aggregate_by_hour(intervals: DataFrame, key: str) -> DataFrame:
    """Count active ``intervals`` and sum their ``seconds`` per key and epoch ``hour``.

    Each interval emits rows for its first and last hour only, regardless of length. A running count
    fills in the hours between. Its window has one row per key and hour, so the date range bounds
    its size.
    """
    first_hour = F.floor(F.col("start") / HOUR)
    last_hour = F.floor((F.col("end") - 1) / HOUR)

    def make_boundary(hour: Column, opens: int, unused_seconds: Column) -> Column:
        return F.struct(
            hour.alias("hour"),
            F.lit(opens).alias("opens"),
            unused_seconds.alias("unused"),
        )

    boundaries = F.array(
        make_boundary(first_hour, 1, F.col("start") - first_hour * HOUR),
        make_boundary(last_hour, 0, (last_hour + 1) * HOUR - F.col("end")),
    )
    hour_window = Window.partitionBy(key).orderBy("hour")
    boundary_hours = (
        intervals.select(key, F.inline(boundaries))
        .groupBy(key, "hour")
        .agg(
            F.sum("opens").alias("opened"),
            F.sum(1 - F.col("opens")).alias("closed"),
            F.sum("unused").alias("unused"),
        )
        .withColumn(
            "continuing", F.sum(F.col("opened") - F.col("closed")).over(hour_window)
        )
        .withColumn("next_hour", F.lead("hour").over(hour_window))
    )
    fill_end_hour = F.when(F.col("continuing") > 0, F.col("next_hour") - 1).otherwise(
        F.col("hour")
    )
    is_boundary = (F.col("covered") == F.col("hour")).cast("int")
    active_count = F.col("continuing") + is_boundary * F.col("closed")
    return explode_range(
        boundary_hours, F.col("hour"), fill_end_hour, "covered"
    ).select(
        key,
        F.col("covered").alias("hour"),
        active_count.alias("intervals"),
        (active_count * HOUR - is_boundary * F.col("unused")).alias("seconds"),
    )


def _explode_boundaries(intervals: DataFrame, *columns: str) -> DataFrame:
    """Emit two rows per interval: the ``second`` it starts (``opens`` 1) and ends (``opens`` 0)."""
    boundaries = F.posexplode(F.array("end", "start")).alias("opens", "second")
    return intervals.select(*columns, boundaries)


def _filter_overlapping(intervals: DataFrame, key: str) -> DataFrame:
    """Keep intervals that overlap another, usually a small fraction. Unsuitable for hot keys."""
    start_window = Window.partitionBy(key).orderBy("start")
    prev_max_end = F.max("end").over(
        start_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    has_overlap = (prev_max_end > F.col("start")) | (
        F.lead("start").over(start_window) < F.col("end")
    )
    return (
        intervals.withColumn("_overlaps", has_overlap)
        .filter("_overlaps")
        .drop("_overlaps")
    )
