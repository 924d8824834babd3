import pytest

from playstrata.models import bots, queries
from tests.comparison import collect_rows
from tests.records import create_activity_df, make_activity


def sessions(player_id, hours, **overrides):
    days = range(1, 11)
    start_times = (
        f"2024-03-{day:02}T{hour:02}:00:00" for day in days for hour in hours
    )
    return [
        make_activity(PlayerID=player_id, StartTime=start, **overrides)
        for start in start_times
    ]


def test_flags_only_accounts_with_multiple_signals_and_enough_sessions(spark):
    records = [
        *sessions("farmer", range(0, 24, 4), ChatMessagesSent=0, CurrencyEarned=5000.0),
        *sessions("shift worker", range(0, 24, 4)),
        *sessions("quiet", [20], ChatMessagesSent=0),
        *[make_activity(PlayerID="re-sent", ChatMessagesSent=0, CurrencyEarned=5000.0)]
        * 100,
        *(record for n in range(60) for record in sessions(f"regular {n}", [19])),
    ]
    scores_df = bots.score_accounts(create_activity_df(spark, records))
    scores = {row.PlayerID: row for row in scores_df.collect()}
    assert [player_id for player_id, row in scores.items() if row.is_suspect] == [
        "farmer"
    ]
    farmer = scores["farmer"]
    assert (farmer.clock_spread, farmer.silent_share) == pytest.approx((1, 1))
    assert farmer.earnings_anomaly > 0.9
    assert scores["quiet"].clock_spread == pytest.approx(0, abs=1e-9)
    assert scores["re-sent"].sessions == 1


def test_all_signals_are_between_0_and_1(spark, any_dir):
    signals_df = queries.bot_account_detection(spark, any_dir).drop(
        "PlayerID", "sessions"
    )
    values = [value for row in collect_rows(signals_df) for value in row]
    assert values and all(0 <= value <= 1 for value in values)
