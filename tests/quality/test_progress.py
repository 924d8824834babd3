from playstrata.quality.progress import count_level_regressions
from tests.comparison import collect_rows
from tests.records import create_activity_df, make_activity


def test_counts_level_regressions_only_between_start_times_in_same_game(spark):
    day_levels = [
        (1, 10),
        (2, 40),
        (2, 40),
        (2, 5),
        (3, 15),
        (4, 15),
        (5, -1),
        (6, None),
        (7, 16),
    ]
    records = [
        make_activity(StartTime=f"2024-03-0{day}", Level=level)
        for day, level in day_levels
    ]
    ignored_records = [
        make_activity(GameID="other", StartTime="2024-03-08", Level=1),
        make_activity(StartTime="n/a", Level=1),
    ]
    assert collect_rows(
        count_level_regressions(create_activity_df(spark, records + ignored_records))
    ) == [("g", 4, 1, 1, 25)]
