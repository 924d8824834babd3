import numpy as np
import pytest

from playstrata.models import queries, segments
from tests.comparison import assert_same_rows, collect_rows, fetch_sql_rows
from tests.records import create_activity_df, make_activity

PLAY_STYLE_FEATURES_SQL = """
    SELECT PlayerID, ln(1 + avg(EnemiesDefeated)), ln(1 + avg(QuestsCompleted)),
           ln(1 + avg(DistanceTraveled)), ln(1 + avg(ChatMessagesSent)), ln(1 + avg(CurrencySpent))
    FROM players_activity
    WHERE PlayerID IS NOT NULL AND ActivityType = 'Playing' AND EnemiesDefeated >= 0
      AND QuestsCompleted >= 0 AND DistanceTraveled >= 0 AND ChatMessagesSent >= 0
      AND CurrencySpent >= 0
    GROUP BY PlayerID
"""


def test_features_are_log_transformed_means(spark, any_dir):
    features_df = queries.player_segments(spark, any_dir).drop("segment")
    assert_same_rows(
        collect_rows(features_df), fetch_sql_rows(PLAY_STYLE_FEATURES_SQL, any_dir)
    )


def test_clustering_produces_five_compact_segments(spark, data_dir):
    results = np.array(
        [row[1:] for row in collect_rows(queries.player_segments(spark, data_dir))]
    )
    points = results[:, :5] / results[:, :5].std(axis=0)
    labels = results[:, 5].astype(int)
    assert set(labels) == set(range(5))
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(5)])
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == labels).mean() >= 0.95
    within_cluster_sse = ((points - centroids[labels]) ** 2).sum()
    assert within_cluster_sse <= 0.55 * ((points - points.mean(axis=0)) ** 2).sum()


@pytest.mark.parametrize("players", [1, 3])
def test_players_with_identical_features_share_a_segment(spark, players):
    activity_df = create_activity_df(
        spark, [make_activity(PlayerID=f"p{n}") for n in range(players)]
    )
    assert (
        collect_rows(segments.segment_players(activity_df).select("segment"))
        == [(0,)] * players
    )


def test_raises_when_clustering_does_not_converge(spark):
    records = [
        make_activity(PlayerID=str(n), EnemiesDefeated=n, QuestsCompleted=n % 7)
        for n in range(60)
    ]
    with pytest.raises(RuntimeError, match="did not settle"):
        segments.segment_players(create_activity_df(spark, records), max_iterations=1)
