from datetime import date

from playstrata.quality.drift import compute_weekly_drift
from tests.comparison import assert_same_rows, collect_rows
from tests.records import create_activity_df, at, make_activity


def test_unit_or_code_change_causes_drift_only_in_affected_field(spark):
    sunday = at("2024-03-03T22:00")
    monday = at("2024-03-04T00:00")
    records = [
        make_activity(landed_at=sunday),
        *[make_activity(CurrencySpent=20_000.0, landed_at=monday)] * 2,
        make_activity(
            CurrencySpent=20_000.0, PlayMode="SOLO", Deaths=2**63 - 1, landed_at=monday
        ),
        make_activity(CurrencySpent=20_000.0, Deaths=None, landed_at=monday),
        make_activity(Level=99, landed_at=at("2024-03-18T00:00")),
    ]
    drift_df = compute_weekly_drift(create_activity_df(spark, records))
    assert set(collect_rows(drift_df.drop("field", "shift"))) == {
        (date(2024, 3, 4), 4, 1)
    }
    drifted_fields = collect_rows(drift_df.filter("shift > 0").select("field", "shift"))
    assert_same_rows(
        drifted_fields, [("CurrencySpent", 1.0), ("Deaths", 0.5), ("PlayMode", 0.25)]
    )
