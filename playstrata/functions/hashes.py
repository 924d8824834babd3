"""Hash-based row fingerprints."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

FINGERPRINT_COLUMNS = ("fingerprint_high", "fingerprint_low")


def fingerprint(columns: Sequence[str]) -> dict[str, Column]:
    """Return a 128-bit hash of ``columns``, split across the two ``FINGERPRINT_COLUMNS``.

    The probability of any collision among a trillion distinct rows is about 1e-15.
    """
    # xxhash64 skips nulls, so include null flags to capture their positions.
    hash_inputs = [*map(F.col, columns), *map(F.isnull, columns)]
    return {name: F.xxhash64(F.lit(name), *hash_inputs) for name in FINGERPRINT_COLUMNS}
