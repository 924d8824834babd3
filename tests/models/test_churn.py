from datetime import date

import numpy as np
from pyspark.sql import functions as F

from playstrata.functions.times import parse_time
from playstrata.models import churn, queries
from playstrata.sources.tables import PLAYERS_ACTIVITY
from tests.comparison import assert_same_rows, collect_rows, fetch_sql_rows
from tests.records import create_activity_df, parse_timestamp, make_activity

CHURN_LABELS_SQL = """
    WITH {layers}
    SELECT PlayerID, NOT bool_or(play_date BETWEEN '2024-04-01' AND '2024-04-14') FROM activity
    WHERE PlayerID IS NOT NULL
    GROUP BY PlayerID HAVING bool_or(play_date BETWEEN '2024-03-04' AND '2024-03-31')
"""


def test_churned_players_rank_above_retained_players(spark, data_dir):
    predictions = collect_rows(queries.churn_prediction(spark, data_dir))
    assert_same_rows(
        [row[:2] for row in predictions], fetch_sql_rows(CHURN_LABELS_SQL, data_dir)
    )
    assert all(0 <= probability <= 1 for *_, probability in predictions)
    churned_scores, retained_scores = (
        [p for _, churned, p in predictions if churned == label]
        for label in (True, False)
    )
    roc_auc = (
        np.sign(np.subtract.outer(churned_scores, retained_scores)).mean() + 1
    ) / 2
    assert roc_auc >= 0.75


def test_data_after_cutoff_does_not_leak_into_model(spark, data_dir):
    activity_df = PLAYERS_ACTIVITY.read(spark, data_dir)
    history_df = activity_df.filter(
        parse_time("StartTime") < F.lit(parse_timestamp("2024-04-01T00:00"))
    )
    full_predictions, history_predictions = (
        collect_rows(churn.predict_churn(df, queries.CUT_OFF).drop("churned"))
        for df in (activity_df, history_df)
    )
    assert_same_rows(full_predictions, history_predictions)


def test_probability_defaults_to_one_half_without_training_data(spark):
    session_starts = [
        ("p", "2024-03-31T23:59:59"),
        ("p", "2024-04-15"),
        ("q", "n/a"),
        (None, "2024-03-30"),
    ]
    activity_df = create_activity_df(
        spark,
        [
            make_activity(PlayerID=player_id, StartTime=start)
            for player_id, start in session_starts
        ],
    )
    assert collect_rows(churn.predict_churn(activity_df, date(2024, 4, 1))) == [
        ("p", True, 0.5)
    ]
