import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from playstrata.operators.scans import Scan, SegmentedScan
from playstrata.operators.skew import SkewedKey
from tests.comparison import assert_same_rows, collect_rows, collect_values
from tests.records import create_df


@pytest.mark.parametrize("scan", [Scan, SegmentedScan])
def test_scans_match_sequential_aggregation_per_key(spark, scan):
    rng = random.Random(1)
    rows = [
        (
            rng.choice("aaaabc"),
            position,
            rng.choice([None] * 8 + [rng.randrange(-50, 50)]),
        )
        for position in range(300)
    ]
    expected = []
    for _, group in groupby(sorted(rows), key=lambda row: row[0]):
        group, seen = list(group), []
        total = sum(value or 0 for *_, value in group)
        for row in group:
            preceding_stats = (seen[-1] if seen else None, max(seen, default=None))
            seen += [row[2]] if row[2] is not None else []
            expected.append((*row, *preceding_stats, sum(seen), total))

    value_column = F.col("value")
    scan_builder = scan(
        create_df(spark, "key string, place int, value bigint", rows),
        ["key"],
        ["place"],
    )
    result_df = (
        scan_builder.latest("last", value_column)
        .greatest("most", value_column)
        .sums("value")
        .rows()
    )
    added_columns = ["last", "most", "value_so_far", "value_total"]
    assert_same_rows(
        collect_rows(result_df.select("key", "place", "value", *added_columns)),
        expected,
    )


def test_segmented_scan_running_sum_increments_across_duplicate_rows(spark):
    ones_df = spark.range(500).select(F.lit("k").alias("key"), F.lit(1).alias("one"))
    result_df = SegmentedScan(ones_df, ["key"], ["one"]).sums("one").rows()
    assert sorted(collect_values(result_df.select("one_so_far"))) == list(range(1, 501))


def test_sampling_detects_only_the_hot_key(spark):
    key_column = F.when(F.col("id") % 3 == 0, -1).when(
        F.col("id") % 3 == 1, F.col("id") % 1000
    )
    assert SkewedKey.sampled(
        spark.range(90_000).select(key_column.alias("key")), "key"
    ).hot == (-1,)


def test_hot_key_spans_partitions_and_regular_key_is_colocated(spark):
    input_df = spark.range(80, numPartitions=4).select((F.col("id") % 2).alias("key"))

    def with_partition_id(df, _):
        return df.withColumn("task", F.spark_partition_id())

    result_df = SkewedKey("key", hot=(1,)).apply(input_df, with_partition_id)
    assert collect_rows(result_df.groupBy("key").agg(F.count_distinct("task"))) == [
        (0, 1),
        (1, 4),
    ]
