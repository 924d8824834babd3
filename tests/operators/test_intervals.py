import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from playstrata.functions.times import HOUR
from playstrata.operators import intervals
from tests.comparison import assert_same_rows, collect_rows
from tests.records import create_df

INTERVAL_SCHEMA = "key string, label int, start bigint, end bigint"


@pytest.fixture(scope="module")
def spans() -> list[tuple]:
    rng = random.Random(2)
    starts = [rng.randrange(-100, 200) for _ in range(150)]
    return [
        (rng.choice("aaabc"), label, start, start + rng.choice([1, 2, 3, 5, 20]))
        for label, start in enumerate(starts)
    ]


def test_peak_concurrency_matches_brute_force(spark, spans, key):
    expected = []
    for group_key in "abc":
        group_ranges = [
            range(start, end)
            for span_key, _, start, end in spans
            if span_key == group_key
        ]
        concurrency = Counter(second for seconds in group_ranges for second in seconds)
        first_peak = min(concurrency, key=lambda second: (-concurrency[second], second))
        expected.append(
            (group_key, len(group_ranges), concurrency[first_peak], first_peak)
        )
    with_duplicates_df = create_df(spark, INTERVAL_SCHEMA, spans + spans[:20])
    assert collect_rows(intervals.peak_concurrency(with_duplicates_df, key)) == expected


def test_overlapping_pairs_match_brute_force(spark, spans, key):
    expected = [
        (a[0], a[1], b[1], overlap)
        for a, b in combinations(spans, 2)
        if a[0] == b[0] and (overlap := min(a[3], b[3]) - max(a[2], b[2])) > 0
    ]
    pairs_df = intervals.overlapping_pairs(
        create_df(spark, INTERVAL_SCHEMA, spans + spans[:20]), key, "label"
    )
    label_columns = ("earlier", "later")
    ordered_pairs_df = pairs_df.select(
        "key", F.least(*label_columns), F.greatest(*label_columns), "overlap"
    )
    assert_same_rows(collect_rows(ordered_pairs_df), expected)


def test_merged_intervals_cover_each_second_once(spark, spans, key):
    expected = Counter()
    for group_key in "abc":
        covered = {
            s
            for span_key, _, start, end in spans
            if span_key == group_key
            for s in range(start, end)
        }
        for second in sorted(covered):
            if covered.isdisjoint(range(second - 3, second)):
                run_key = (group_key, second)
            expected[run_key] += 1
    merged_df = key.apply(
        create_df(spark, INTERVAL_SCHEMA, spans),
        lambda df, scan: intervals.merge_intervals(df, "key", 2, scan),
    )
    runs_df = merged_df.groupBy("key", "run_start").sum("new_seconds")
    assert_same_rows(
        collect_rows(runs_df),
        [(*run_key, seconds) for run_key, seconds in expected.items()],
    )


def test_aggregate_by_hour_splits_short_and_very_long_intervals(spark):
    spans = [
        ("a", 0, -10, 10),
        ("a", 1, 0, HOUR),
        ("a", 2, 5, 6),
        ("a", 3, 9 * HOUR - 1, 11 * HOUR),
        (None, 4, 1800, 5000 * HOUR + 1),
    ]
    counts, seconds = Counter(), Counter()
    for group_key, _, start, end in spans:
        for hour in range(start // HOUR, (end - 1) // HOUR + 1):
            counts[group_key, hour] += 1
            seconds[group_key, hour] += min(end, (hour + 1) * HOUR) - max(
                start, hour * HOUR
            )
    hourly_df = intervals.aggregate_by_hour(
        create_df(spark, INTERVAL_SCHEMA, spans), "key"
    )
    assert_same_rows(
        collect_rows(hourly_df),
        [(*bucket, counts[bucket], seconds[bucket]) for bucket in counts],
    )
