import uuid
from dataclasses import replace

import pytest

from playstrata.plans.silver import clean_activities
from playstrata.quality import keys, validation
from playstrata.schemas import ACTIVITY_RANGES, SESSION_MINUTES_RANGE
from playstrata.sources.synthetic import SyntheticFeed
from tests.comparison import collect_rows
from tests.records import at, parse_timestamp

FEED = SyntheticFeed(
    parse_timestamp("2024-05-20T22:00"), deliveries=3, activities_per_delivery=1500
)


def test_synthetic_records_pass_all_quality_checks(spark):
    games_df = FEED.games(spark)
    activity_df = FEED.activities(spark)
    assert validation.validate_games(games_df).isEmpty()
    assert collect_rows(
        validation.with_rejection_reasons(activity_df).groupBy("reasons").count()
    ) == [("", 4500)]
    assert keys.find_duplicate_sessions(activity_df).isEmpty()
    played_games_df = activity_df.select("GameID", "landed_at").distinct()
    assert collect_rows(played_games_df) == collect_rows(
        games_df.select("GameID", "landed_at")
    )


def test_values_cover_documented_ranges(spark):
    activity_pdf = FEED.activities(spark).toPandas()
    assert all(
        activity_pdf[field].between(*bounds).all()
        for field, bounds in ACTIVITY_RANGES.items()
    )
    assert set(activity_pdf["Level"]) == set(range(1, 101))
    assert {uuid.UUID(player_id).version for player_id in activity_pdf["PlayerID"]} == {
        4
    }
    assert activity_pdf["StartTime"].str.startswith("2024-05").all()
    session_minutes = clean_activities(FEED.activities(spark)).toPandas()[
        "SessionDuration"
    ]
    assert (session_minutes.min(), session_minutes.max()) == SESSION_MINUTES_RANGE


def test_delivery_depends_only_on_timestamp_and_seed(spark):
    all_rows = set(collect_rows(FEED.activities(spark)))
    second_delivery_feed = replace(
        FEED, first_delivery=parse_timestamp("2024-05-21T00:00"), deliveries=1
    )
    assert set(collect_rows(second_delivery_feed.activities(spark))) < all_rows
    assert all_rows.isdisjoint(
        collect_rows(replace(second_delivery_feed, seed=1).activities(spark))
    )


def test_feed_rejects_naive_timestamp_and_zero_games():
    with pytest.raises(ValueError, match="zone"):
        SyntheticFeed(at("2024-05-20T22:00"))
    with pytest.raises(ValueError, match="at least one"):
        replace(FEED, games_per_delivery=0)
