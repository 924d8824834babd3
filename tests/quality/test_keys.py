from playstrata.quality import keys
from tests.comparison import collect_rows
from tests.records import create_activity_df, at, make_activity


def test_session_corrections_distinguish_changed_values_from_filled_nulls(spark):
    session_versions = {
        "re-sent": [{}, {"landed_at": at("2024-04-01T00:00")}],
        "closed": [{"EndTime": None, "CurrencySpent": -0.0}, {"CurrencySpent": 0.0}],
        "corrected": [{"Deaths": 2**60}, {"Deaths": 2**60 + 1}],
        "both": [{"Deaths": None}, {"Deaths": 1}, {"Deaths": 2}],
        None: [{"Level": 1}, {"Level": 2}],
    }
    records = [
        make_activity(SessionID=session_id, **version)
        for session_id in session_versions
        for version in session_versions[session_id]
    ]
    corrections_df = keys.count_session_corrections(create_activity_df(spark, records))
    assert collect_rows(corrections_df) == [("Deaths", 2, 2, 1), ("EndTime", 1, 0, 1)]
