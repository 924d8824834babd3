"""Deterministic sampling with exact sample sizes."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playstrata.functions.hashes import FINGERPRINT_COLUMNS, fingerprint
from playstrata.operators.joins import lookup
from playstrata.operators.rows import explode_range, union_by_name
from playstrata.sources.scratch import materialize, materialize_steps

# Number of equal-width bins per stratum for the sampling hash (``_ticket``), which lies in [0, 1).
_BINS = 2**14

# Filters are applied at the scan as literals. Hash bucketing bounds their size, and collisions can
# only cause false positives.
_STRATUM_SLOTS = 2**10
_FINGERPRINT_SLOTS = 2**20


def stratified_sample(
    df: DataFrame,
    stratum_col: str,
    sample_size: Callable[[Column], Column],
    seed: int,
    margin: float = 6,
) -> DataFrame:
    """Sample exactly ``sample_size(n)`` of each stratum's n rows and add their ``sample_weight``.

    Each row is hashed from the seed, its values and its index among duplicate rows, and the rows
    with the lowest hashes are selected. The sample is therefore uniform and independent of row
    order and partitioning. Only fingerprints are shuffled in full, to index the duplicates.

    Hashes are ranked only up to a threshold, ``margin`` standard deviations above the expected
    cutoff, which is raised if a stratum has too few candidates. This does not affect the result.
    """
    fingerprinted_df = df.withColumns(fingerprint(df.columns)).withColumn(
        "_in", F.struct(stratum_col)
    )

    def draw_sample() -> DataFrame:
        copies = materialize(
            fingerprinted_df.groupBy("_in", *FINGERPRINT_COLUMNS).count()
        )
        stratum_sizes = copies.groupBy("_in").agg(F.sum("count").alias("_rows"))
        target_size = F.least("_rows", sample_size(F.col("_rows")))
        strata = materialize(stratum_sizes.withColumn("_places", target_size))
        selected_fingerprints = materialize(
            _select_lowest_hashes(
                _select_candidates(copies, strata, seed, margin), strata
            )
            .groupBy("_in", *FINGERPRINT_COLUMNS, "sample_weight")
            .agg(F.count("*").alias("_drawn"), F.max("_ticket").alias("_ticket"))
        )
        prefiltered_df = fingerprinted_df.filter(
            _sample_prefilter(selected_fingerprints, seed)
        )
        matched_df = lookup(
            prefiltered_df, selected_fingerprints.drop("_in"), FINGERPRINT_COLUMNS
        ).distinct()
        sample_df = explode_range(matched_df, F.lit(1), F.col("_drawn"), "_copy")
        return sample_df.select(*df.columns, "sample_weight")

    return materialize_steps(df.sparkSession, draw_sample)


def _ticket(copy: Column, seed: int) -> Column:
    hashed = F.xxhash64(F.lit(seed), copy.cast("bigint"), *FINGERPRINT_COLUMNS)
    return F.shiftrightunsigned(hashed, 11) / 2.0**53


def _stratum_upper_bound(df: DataFrame, value: Column) -> Column:
    """Return a per-stratum literal that is at least the stratum's maximum ``value`` in ``df``."""
    bucket = F.pmod(F.hash("_in"), F.lit(_STRATUM_SLOTS))
    max_by_bucket = dict(df.groupBy(bucket).agg(F.max(value)).collect())
    bounds_csv = ",".join(str(max_by_bucket.get(i, 0)) for i in range(_STRATUM_SLOTS))
    return F.get(F.split(F.lit(bounds_csv), ",").cast("array<double>"), bucket)


def _select_candidates(
    copies: DataFrame, strata: DataFrame, seed: int, margin: float
) -> DataFrame:
    """Return each stratum's lowest hashes: at least its target sample size, with a small excess."""
    duplicates = explode_range(copies, F.lit(2), F.col("count"), "_copy")
    indexed_df = union_by_name([copies.withColumn("_copy", F.lit(1)), duplicates])
    hashed_df = indexed_df.withColumn("_ticket", _ticket(F.col("_copy"), seed))
    threshold = (F.col("_places") + margin * (F.sqrt("_places") + 1)) / F.col("_rows")
    while True:
        candidates = materialize(
            hashed_df.filter(
                F.col("_ticket") <= _stratum_upper_bound(strata, threshold)
            )
        )
        quota_deltas = union_by_name(
            [strata, candidates.select("_in", F.lit(-1).alias("_places"))]
        )
        shortfalls = quota_deltas.groupBy("_in").agg(F.sum("_places").alias("_places"))
        if shortfalls.filter(F.col("_places") > 0).isEmpty():
            return candidates
        threshold *= 2


def _select_lowest_hashes(candidates: DataFrame, strata: DataFrame) -> DataFrame:
    """Select each stratum's lowest hashes, binning first to avoid sorting a stratum in one task."""
    binned_df = candidates.withColumn("_bin", F.floor(F.col("_ticket") * _BINS))
    cumulative_count = F.sum("count").over(Window.partitionBy("_in").orderBy("_bin"))
    bin_quotas = lookup(binned_df.groupBy("_in", "_bin").count(), strata, "_in").select(
        "_in",
        "_bin",
        (F.col("_places") - cumulative_count + F.col("count")).alias("_left"),
        F.try_divide("_rows", "_places").alias("sample_weight"),
    )
    hash_window = Window.partitionBy("_in", "_bin").orderBy(
        "_ticket", *FINGERPRINT_COLUMNS
    )
    joined_df = lookup(binned_df, bin_quotas, ["_in", "_bin"])
    return joined_df.withColumn("_place", F.row_number().over(hash_window)).filter(
        "_place <= _left"
    )


def _sample_prefilter(selected_fingerprints: DataFrame, seed: int) -> Column:
    """Return a scan-time predicate that matches all selected rows, with few false positives.

    The hash of a row's first copy can be computed from its values. The few rows selected only
    through a later duplicate are matched by fingerprint.
    """
    is_within_bound = _ticket(F.lit(1), seed) <= _stratum_upper_bound(
        selected_fingerprints, F.col("_ticket")
    )
    bucket_sql = f"pmod({FINGERPRINT_COLUMNS[0]}, {_FINGERPRINT_SLOTS})"
    buckets = [
        row[0]
        for row in selected_fingerprints.filter(~is_within_bound)
        .selectExpr(bucket_sql)
        .distinct()
        .collect()
    ]
    return (
        is_within_bound | F.expr(f"{bucket_sql} IN ({', '.join(map(str, buckets))})")
        if buckets
        else is_within_bound
    )
