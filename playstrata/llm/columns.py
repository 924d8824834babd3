"""Column expressions shared by the corpus operators."""

import json
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playstrata.llm.arrays import iter_chunks

_MAX_RANGES = 65_536
_SAMPLES_PER_RANGE = 16


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once even if ``func`` uses it in a loop."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def text_or_empty(text: Column | str) -> Column:
    """Replace null text with an empty string."""
    return F.coalesce(text, F.lit(""))


def content_hash(text: Column | str) -> Column:
    """Return the first 16 bytes of the text's SHA-256 hash, treating null as empty."""
    return F.unhex(F.substring(F.sha2(text_or_empty(text), 256), 1, 32))


def map_texts(
    text: Column | str, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Apply ``func`` to a text column as an Arrow UDF, in small chunks to limit memory usage."""

    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(chunk) for chunk in iter_chunks(texts)])

    return F.arrow_udf(apply_in_chunks, return_type)(text)


def in_hash_sample(key: str, fraction: float) -> Column:
    """Return a predicate that deterministically samples about ``fraction`` of the key values."""
    return F.shiftrightunsigned(F.xxhash64(key), 11) < F.lit(fraction * 2.0**53)


def compute_range_bounds(df: DataFrame, key: str, rows_per_range: int) -> list[int]:
    """Return ascending lower bounds on an integer key that split the rows into balanced ranges.

    The first bound is the minimum key. Unlike those of ``repartitionByRange``, the bounds depend
    only on the data. Their count is capped at 65,536, so very large tables get larger ranges.
    """
    row_count, min_key = df.agg(F.count(key), F.min(key)).first()
    num_ranges = min(row_count // rows_per_range, _MAX_RANGES)
    if num_ranges < 2:
        return [] if min_key is None else [min_key]
    sample_df = df.select(key).filter(
        in_hash_sample(key, num_ranges * _SAMPLES_PER_RANGE / row_count)
    )
    values = sorted(
        {min_key, *sample_df.dropna().distinct().toArrow()[key].to_pylist()}
    )
    return sorted({values[i * len(values) // num_ranges] for i in range(num_ranges)})


def range_partition_id(key: str, lower_bounds: list[int]) -> Column:
    """Binary search for the index of the last bound at or below the key, or 0 if there is none."""
    bounds_col = F.from_json(F.lit(json.dumps(lower_bounds)), "array<bigint>")
    steps = F.lit([2**power for power in range(len(lower_bounds).bit_length(), -1, -1)])
    return F.aggregate(
        steps,
        F.lit(0),
        lambda i, step: F.when(
            F.get(bounds_col, i + step) <= F.col(key), i + step
        ).otherwise(i),
    )
