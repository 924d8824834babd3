"""Many-to-one joins that handle skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playstrata.operators.rows import filter_not_null, union_by_name
from playstrata.operators.scans import Scan
from playstrata.operators.skew import SkewedKey


def lookup(
    df: DataFrame, dimension: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` with a ``dimension`` that has one row per key. Null keys never match.

    Dimensions grow with the data, so there is no broadcast hint: Spark broadcasts one only while
    its size is under the threshold. Above it, adaptive query execution (AQE) splits a skewed
    partition across tasks. AQE skips this optimisation if an adjacent aggregation shares the join's
    partitioning, which is the usual case here. Null-safe equality is planned on derived keys, so
    it gives the join its own shuffles and prevents the skewed partitioning from being reused.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    key_aliases = {key: f"_lookup_{key}" for key in join_keys}
    lookup_df = filter_not_null(dimension, *join_keys).withColumnsRenamed(key_aliases)
    if how in ("inner", "left_semi"):
        df = filter_not_null(df, *join_keys)
    join_conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return df.join(lookup_df, join_conditions, how).drop(*key_aliases.values())


def lookup_skewed(df: DataFrame, dimension: DataFrame, key: SkewedKey) -> DataFrame:
    """Run an inner :func:`lookup`, using a broadcast join for hot keys to avoid shuffling them.

    AQE splits a skewed key only once it spans hundreds of megabytes and several tasks. This
    broadcasts the single dimension row of each hot key, at the cost of a second scan.
    """
    if not key.hot:
        return lookup(df, dimension, key.name)
    is_hot = F.col(key.name).isin(*key.hot)
    hot_joined_df = lookup(
        df.filter(is_hot), F.broadcast(dimension.filter(is_hot)), key.name
    )
    return union_by_name(
        [lookup(df.filter(~is_hot), dimension, key.name), hot_joined_df]
    )


def lookup_as_of(
    df: DataFrame, versions: DataFrame, key: SkewedKey, at: str, valid_from: str
) -> DataFrame:
    """Join each row to the latest version of its key as of time ``at`` (point-in-time join).

    ``versions`` has one row per key and ``valid_from``, where null means valid from the start.
    Rows with a null key, a null time or no matching version are dropped. Versions are unioned with
    the rows and forward-filled in time order, so a row is never compared with all its versions.
    """
    attribute_cols = [
        name for name in versions.columns if name not in (key.name, valid_from)
    ]
    version_events = versions.select(
        key.name,
        F.col(valid_from).alias(at),
        F.struct(*attribute_cols).alias("_version"),
    )
    is_input_row = F.col("_version").isNull()

    def forward_fill(timeline: DataFrame, scan_cls: type[Scan]) -> DataFrame:
        return (
            scan_cls(timeline, [key.name], [at, is_input_row])
            .latest("_valid", F.col("_version"))
            .rows()
            .filter(is_input_row & F.col("_valid").isNotNull())
            .select(*df.columns, "_valid.*")
        )

    return key.apply(
        union_by_name([filter_not_null(df, at), version_events]), forward_fill
    )
