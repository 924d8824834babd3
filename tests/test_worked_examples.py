"""Check reports against hand-calculated results for small edge-case datasets."""

from datetime import date, timedelta

import pytest

from playstrata.cli import discover_queries
from playstrata.sources.tables import GAMES_INFO, LANDING_FILES, PLAYERS_ACTIVITY
from tests.comparison import collect_rows
from tests.records import at, append_input_file, game, make_landed_file, make_activity

MONDAY = date(2024, 1, 1)


@pytest.fixture
def report(spark, tmp_path):
    def run_report(name, activities=(), games=(game(),), files=()):
        for table, rows in (
            (PLAYERS_ACTIVITY, activities),
            (GAMES_INFO, games),
            (LANDING_FILES, files),
        ):
            append_input_file(tmp_path, table, rows)
        return collect_rows(discover_queries()[name](spark, str(tmp_path)))

    return run_report


def day(offset):
    return MONDAY + timedelta(offset)


def make_daily_activities(**days_by_player):
    return [
        make_activity(PlayerID=player_id, StartTime=str(day(n)))
        for player_id, days in days_by_player.items()
        for n in days
    ]


def test_rolling_active_player_windows_end_after_days_7_and_30(report):
    assert report(
        "active_players_rolling", make_daily_activities(a=[0, 0], b=[6, 7, 29, 30])
    ) == [
        (day(0), 1, 1, 1, 1, 1.0),
        (day(6), 1, 2, 2, 1, 0.5),
        (day(7), 1, 1, 2, 0, 0.5),
        (day(29), 1, 1, 2, 0, 0.5),
        (day(30), 1, 1, 1, 0, 1.0),
    ]


def test_cohort_weeks_end_on_sunday_and_may_have_gaps(report):
    assert report(
        "cohort_retention", make_daily_activities(a=[0, 6, 21], b=[6, 7], c=[7])
    ) == [
        (day(0), 0, 2, 2, 1.0),
        (day(0), 1, 2, 1, 0.5),
        (day(0), 3, 2, 1, 0.5),
        (day(7), 0, 1, 1, 1.0),
    ]


def test_longest_streak_breaks_ties_by_earliest_start(report):
    assert report(
        "play_streaks", make_daily_activities(a=[0, 2, 3, 3, 9, 10], b=[5])
    ) == [
        ("a", 5, 3, 2, day(2), 5),
        ("b", 1, 1, 1, day(5), 0),
    ]


def test_funnel_requires_increasing_timestamps_and_excludes_levels_30_and_60(report):
    steps_by_player = {
        "all steps": [(29, "00:00:00"), (31, "02:00:00"), (61, "06:00:00")],
        "same second": [(1, "00:00:00.1"), (59, "00:00:00.9"), (61, "01:00:00")],
        "on the bounds": [
            (1, "00:00:00"),
            (30, "01:00:00"),
            (59, "04:00:00"),
            (60, "05:00:00"),
        ],
        "no beginner": [(30, "00:00:00"), (40, "01:00:00")],
    }
    activities = [
        make_activity(PlayerID=player_id, Level=level, StartTime=f"2024-01-01T{time}")
        for player_id, steps in steps_by_player.items()
        for level, time in steps
    ]
    assert report("level_progression_funnel", activities) == [
        ("RPG", 3, 2, 1, 3.0, 6.0)
    ]


def test_scorecard_ignores_negative_durations_and_counts(report):
    activities = [
        make_activity(EnemiesDefeated=5, Deaths=0),
        make_activity(
            ActivityType="AFK",
            EndTime="2024-03-01T10:30:00",
            EnemiesDefeated=1,
            Deaths=4,
        ),
        make_activity(
            ActivityType=None, EndTime="2024-03-01T10:30:00", EnemiesDefeated=-1
        ),
        make_activity(
            ActivityType="In-Queue", EndTime="2024-03-01T09:00:00", Deaths=None
        ),
    ]
    assert report(
        "game_scorecard", activities, [game(), game(), game(GameID="unplayed")]
    ) == [
        ("g", "RPG", 4, 3600, 1800, 0, 1800, 0.5, 1.5),
        ("unplayed", "RPG", 0, 0, 0, 0, 0, None, None),
    ]


def test_leaderboard_deduplicates_sessions_and_breaks_ties_by_player_id(report):
    tied_activities = [make_activity(PlayerID=player_id) for player_id in "abcdefghiZ"]
    sessions = [("s", 300.0), ("s", 400.0), ("t", 200.0), (None, 900.0)]
    leader_activities = [
        make_activity(PlayerID="z", SessionID=session_id, ExperiencePoints=xp)
        for session_id, xp in sessions
    ]
    assert report("game_leaderboards", tied_activities + leader_activities) == [
        ("g", 1, "z", 600.0, 2),
        *(
            ("g", rank, player_id, 500.0, 1)
            for rank, player_id in enumerate("Zabcdefgh", start=2)
        ),
    ]


def test_tied_spenders_share_a_rank_and_leave_a_gap(report):
    spending = [
        ("a", 25.0),
        ("a", 25.0),
        ("b", 25.0),
        ("c", 25.0),
        ("c", -9.0),
        ("d", None),
    ]
    activities = [
        make_activity(PlayerID=player_id, CurrencySpent=amount)
        for player_id, amount in spending
    ]
    assert report("player_spend_ranking", activities) == [
        ("a", 50.0, 1, 0.25, 0.5),
        ("b", 25.0, 2, 0.75, 1.0),
        ("c", 25.0, 2, 0.75, 1.0),
        ("d", 0.0, 4, 1.0, 1.0),
    ]


def test_delivery_volume_is_anomalous_only_below_half_or_above_double_baseline(report):
    last_day_counts_by_hour = {0: 4, 2: 5, 4: 0, 6: 1}
    activities = [
        make_activity(landed_at=at(f"{day(offset)}T0{hour}:00"))
        for offset in range(8)
        for hour, record_count in last_day_counts_by_hour.items()
        for _ in range(record_count if offset == 7 else 2)
    ]
    assert report("delivery_volumes", activities) == [
        (at("2024-01-08T00:00"), 4, 2.0, "normal"),
        (at("2024-01-08T02:00"), 5, 2.0, "high"),
        (at("2024-01-08T04:00"), 0, 2.0, "low"),
        (at("2024-01-08T06:00"), 1, 2.0, "normal"),
    ]


def test_misspelt_ids_differ_only_by_case_or_surrounding_spaces(report):
    activities = [
        make_activity(GameID=game_id)
        for game_id in ("ab", "AB", "AB", " cd ", "a b", None)
    ]
    games = [game(GameID=game_id) for game_id in ("ab", "Ab", "cd", "cd")]
    assert report("misspelt_game_ids", activities, games) == [
        (" cd ", 1, "cd", 1),
        ("AB", 2, "Ab", 2),
    ]


def test_resent_files_are_non_empty_duplicates_within_same_dataset(report):
    resent_at = "2024-05-01T02:05:00"
    files = [
        make_landed_file("Games/day/z.json", [game(), game()]),
        make_landed_file("Games/day/a.json", [game(), game()], resent_at),
        make_landed_file("Players/day/a.json", [game(), game()], resent_at),
        *(make_landed_file(f"Games/day/empty{i}.json", []) for i in range(2)),
    ]
    expected = [("Games/day/a.json", "Games", at(resent_at), 2, "Games/day/z.json")]
    assert report("landing_resent_files", files=files) == expected
