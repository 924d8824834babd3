from statistics import fmean

from playstrata.models import durations, queries
from tests.comparison import assert_same_rows, collect_rows, fetch_sql_rows
from tests.records import create_activity_df, game, create_games_df, make_activity

HOLDOUT_SESSIONS_SQL = """
    WITH {layers} SELECT SessionID, start_at, minutes FROM activity WHERE start_at >= '2024-04-01'
"""
TRAINING_MEDIAN_SQL = """
    WITH {layers}
    SELECT median(minutes) FROM activity
    WHERE start_at < '2024-04-01' AND minutes BETWEEN 30 AND 300
"""


def test_every_holdout_session_gets_a_prediction_in_typical_range(spark, any_dir):
    predictions = collect_rows(queries.session_duration_model(spark, any_dir))
    assert_same_rows(
        [row[:3] for row in predictions], fetch_sql_rows(HOLDOUT_SESSIONS_SQL, any_dir)
    )
    assert all(30 <= row[3] <= 300 for row in predictions)


def test_model_outperforms_median_baseline_on_holdout_sessions(spark, data_dir):
    ((median,),) = fetch_sql_rows(TRAINING_MEDIAN_SQL, data_dir)
    predictions_df = queries.session_duration_model(spark, data_dir)
    in_range_rows = collect_rows(
        predictions_df.filter("actual_minutes BETWEEN 30 AND 300")
    )
    model_mae = fmean(
        abs(actual - predicted) for *_, actual, predicted in in_range_rows
    )
    assert model_mae <= 0.9 * fmean(
        abs(actual - median) for *_, actual, _ in in_range_rows
    )


def test_session_outcomes_do_not_leak_into_predictions(spark):
    holdout_records = [
        make_activity(
            StartTime="2024-04-01T00:00:00", EndTime=end, ExperiencePoints=points
        )
        for end, points in (
            ("2024-04-01T00:30:00", 1.0),
            ("2024-04-02", 1e6),
            (None, None),
        )
    ]
    activity_df = create_activity_df(spark, [make_activity(), *holdout_records])
    games_df = create_games_df(spark, [game()])
    predictions_df = durations.predict_durations(activity_df, games_df, queries.CUT_OFF)
    assert_same_rows(
        collect_rows(predictions_df.select("predicted_minutes")), [(60.0,)] * 3
    )
