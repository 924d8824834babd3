from pyspark.sql import functions as F

from playstrata.operators.rows import explode_range, deduplicate_by_key, top_n_per_group
from tests.comparison import executed_plan, collect_rows
from tests.records import create_df

ROWS = [("a", 1, None), ("a", None, 2), (None, 3, 3), (None, 4, 4)]


def test_deduplicate_by_key_does_not_mix_values_across_rows(spark):
    deduplicated = collect_rows(
        deduplicate_by_key(create_df(spark, "key string, x int, y int", ROWS), ["key"])
    )
    assert [row[0] for row in deduplicated] == [None, "a"]
    assert set(deduplicated) <= set(ROWS)


def test_deduplicate_by_key_keeps_first_row_in_sort_order(spark):
    df = create_df(spark, "key string, x int, y int", ROWS)
    assert collect_rows(deduplicate_by_key(df, ["key"], [F.desc("x")])) == [
        (None, 4, 4),
        ("a", 1, None),
    ]


def test_top_n_per_group_applies_partial_limit_before_shuffle(spark):
    df = spark.range(100).withColumn("key", F.col("id") % 2)
    top_df = top_n_per_group(df, ["key"], [F.desc("id")], 2, "place")
    assert collect_rows(top_df) == [(96, 0, 2), (97, 1, 2), (98, 0, 1), (99, 1, 1)]
    assert "row_number(), 2, Partial" in executed_plan(top_df)


def test_explode_range_handles_empty_and_multi_chunk_ranges(spark):
    ranges_df = create_df(
        spark, "low int, high int", [(3, 2), (5, 5), (None, 1), (-1, 10_000)]
    )
    exploded_df = explode_range(ranges_df, F.col("low"), F.col("high"), "n").select(
        "low", "n"
    )
    assert collect_rows(exploded_df) == [*((-1, n) for n in range(-1, 10_001)), (5, 5)]


def test_explode_range_distributes_long_range_across_partitions(spark):
    exploded_df = explode_range(spark.range(1), F.lit(1), F.lit(1_000_000), "number")
    partition_sizes = [
        row["count"]
        for row in exploded_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 1_000_000 and max(partition_sizes) < 250_000
