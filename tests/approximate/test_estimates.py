"""Test that each estimate is within its stated error bound of the exact value."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from playstrata.approximate import estimates, queries
from tests.comparison import collect_rows, fetch_sql_rows

EXACT_PLAYERS_SQL = """
    WITH {layers},
    plays AS (SELECT * FROM matched WHERE PlayerID IS NOT NULL AND play_date IS NOT NULL)
    SELECT 'day', play_date, Genre, count(DISTINCT PlayerID) FROM plays GROUP BY ALL
    UNION ALL
    SELECT 'month', date_trunc('month', play_date)::DATE, Genre, count(DISTINCT PlayerID)
    FROM plays GROUP BY ALL
    UNION ALL
    SELECT 'all', NULL, Genre, count(DISTINCT PlayerID) FROM plays GROUP BY ALL
"""
SORTED_DURATIONS_SQL = """
    WITH {layers}
    SELECT Genre, PlayMode, list(minutes ORDER BY minutes) FROM matched
    WHERE minutes IS NOT NULL GROUP BY ALL
"""
MONTHLY_COUNTS_SQL = """
    WITH {layers}
    SELECT date_trunc('month', play_date)::DATE, GameID, count(*) FROM activity
    WHERE play_date IS NOT NULL AND GameID IS NOT NULL GROUP BY ALL
"""


def test_distinct_players(spark, any_dir):
    exact = {row[:3]: row[3] for row in fetch_sql_rows(EXACT_PLAYERS_SQL, any_dir)}
    estimated = collect_rows(queries.approx_distinct_players(spark, any_dir))
    assert len(estimated) == len(exact)
    assert {row[:3]: row[3] for row in estimated} == pytest.approx(
        exact, rel=0.05, abs=2
    )


def test_distinct_players_with_high_cardinality_and_overlap_between_days(spark):
    activity_df = spark.range(400_000).select(
        F.hex(F.col("id") % 300_000).alias("PlayerID"),
        F.lit("g").alias("GameID"),
        F.when(F.col("id") < 200_000, "2024-03-01")
        .otherwise("2024-03-02")
        .alias("StartTime"),
    )
    games_df = spark.range(1).select(
        F.lit("g").alias("GameID"), F.lit("RPG").alias("Genre")
    )
    counts_df = estimates.estimate_distinct_players(
        estimates.daily_player_sketches(activity_df, games_df)
    )
    expected = [300_000, 200_000, 200_000, 300_000]
    assert [row[3] for row in collect_rows(counts_df)] == pytest.approx(
        expected, rel=0.03
    )


def test_duration_quantiles(spark, any_dir):
    exact = {row[:2]: row[2] for row in fetch_sql_rows(SORTED_DURATIONS_SQL, any_dir)}
    estimated = collect_rows(queries.approx_duration_quantiles(spark, any_dir))
    assert len(estimated) == len(exact)
    for genre, mode, count, *quantiles in estimated:
        durations = exact[genre, mode]
        assert count == len(durations) and quantiles == sorted(quantiles)
        for probability, value in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            assert value in durations
            assert bisect_right(durations, value) >= (probability - 0.005) * count - 1
            assert bisect_left(durations, value) <= (probability + 0.005) * count + 1


def test_frequent_games(spark, any_dir):
    exact = {row[:2]: row[2] for row in fetch_sql_rows(MONTHLY_COUNTS_SQL, any_dir)}
    monthly_totals = Counter(month for month, _ in Counter(exact).elements())
    estimated = collect_rows(queries.approx_heavy_games(spark, any_dir))
    heavy_hitters = {
        key for key, count in exact.items() if count >= 0.005 * monthly_totals[key[0]]
    }
    assert heavy_hitters <= {row[:2] for row in estimated}
    for month, game_id, estimate, total in estimated:
        assert total == monthly_totals[month] and exact[month, game_id] >= 0.004 * total
        assert abs(estimate - exact[month, game_id]) <= 0.001 * total


def test_frequent_games_when_cardinality_exceeds_sketch_capacity(spark):
    bucket = F.col("id") % 2000
    game_id_col = (
        F.when(bucket < 10, "heavy").when(bucket < 17, "light").otherwise(F.hex("id"))
    )
    activity_df = spark.range(400_000).select(
        game_id_col.alias("GameID"), F.lit("2024-03-01").alias("StartTime")
    )
    ((_, game_id, estimate, total),) = collect_rows(
        estimates.estimate_frequent_games(activity_df)
    )
    assert (game_id, estimate, total) == (
        "heavy",
        pytest.approx(2000, abs=400),
        400_000,
    )


def test_stratified_sample_has_exact_sizes_and_preserves_landing_time_distribution(
    spark, any_dir
):
    population = fetch_sql_rows("SELECT * FROM players_activity", any_dir)
    sample = collect_rows(queries.stratified_activity_sample(spark, any_dir))
    assert Counter(row[:-1] for row in sample) <= Counter(population)
    for mode, stratum_size in Counter(row[-2] for row in population).items():
        expected_size = min(stratum_size, max(100, math.ceil(stratum_size / 100)))
        stratum_sample = [row for row in sample if row[-3] == mode]
        assert [row[-1] for row in stratum_sample] == [
            stratum_size / expected_size
        ] * expected_size
        landing_times = sorted(row[-1] for row in population if row[-2] == mode)
        sample_cdf = (
            np.searchsorted(
                sorted(row[-2] for row in stratum_sample), landing_times, "right"
            )
            / expected_size
        )
        population_cdf = (
            np.searchsorted(landing_times, landing_times, "right") / stratum_size
        )
        assert np.abs(sample_cdf - population_cdf).max() <= 3 / math.sqrt(expected_size)
