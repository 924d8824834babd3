import pytest
from pyspark.sql import functions as F

from playstrata.operators.joins import lookup, lookup_as_of
from playstrata.session import scoped_settings
from tests.comparison import executed_plan, collect_rows
from tests.records import create_df


@pytest.mark.parametrize(
    ("how", "expected"),
    [
        ("inner", [("a", 1), ("a", 1)]),
        ("left", [(None, None), ("A", None), ("a", 1), ("a", 1)]),
        ("left_anti", [(None,), ("A",)]),
    ],
)
def test_lookup_matches_only_exact_non_null_keys(spark, how, expected):
    fact_df = create_df(spark, "key string", [("a",), ("a",), ("A",), (None,)])
    dimension_df = create_df(spark, "key string, value int", [("a", 1), (None, 2)])
    assert collect_rows(lookup(fact_df, dimension_df, "key", how)) == expected


def test_lookup_uses_skew_join_when_dimension_is_too_large_to_broadcast(spark):
    skew_join_settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.shuffle.partitions": "40",
    }
    join_key = (
        F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 5000).alias("key")
    )
    fact_df = spark.range(90_000, numPartitions=8).select(
        join_key, F.md5(F.col("id").cast("string"))
    )
    dimension_df = (
        spark.range(10_000).select((F.col("id") % 5000).alias("key")).distinct()
    )
    with scoped_settings(spark, skew_join_settings):
        assert "skew=true" in executed_plan(lookup(fact_df, dimension_df, "key"))


def test_as_of_lookup_returns_latest_version_at_or_before_event_time(spark, key):
    versions = [
        ("a", None, "first"),
        ("a", 10, None),
        ("a", 20, "third"),
        ("b", 10, "only"),
    ]
    events = [
        ("a", 9),
        ("a", 10),
        ("a", 20),
        ("a", 20),
        ("a", None),
        ("b", 9),
        ("b", 99),
        (None, 9),
    ]
    result_df = lookup_as_of(
        create_df(spark, "key string, time int", events),
        create_df(spark, "key string, since int, value string", versions),
        key,
        at="time",
        valid_from="since",
    )
    assert collect_rows(result_df) == [
        ("a", 9, "first"),
        ("a", 10, None),
        ("a", 20, "third"),
        ("a", 20, "third"),
        ("b", 99, "only"),
    ]
