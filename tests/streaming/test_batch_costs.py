"""Test that each micro-batch writes few files and rewrites only the affected partitions."""

from collections import Counter
from posixpath import dirname

import pytest

from playstrata.incremental import activity as merging
from playstrata.session import scoped_settings
from playstrata.sources.tables import LANDING_FILES, PLAYERS_ACTIVITY
from playstrata.streaming import activity, matching, queries
from tests.records import (
    create_activity_df,
    at,
    append_input_file,
    game,
    make_landed_file,
    make_activity,
    get_file_mtimes,
)

DAYS = ("2024-01-01", "2024-04-01", "2024-07-01")


@pytest.fixture(autouse=True)
def many_shuffle_partitions(spark):
    with scoped_settings(spark, {"spark.sql.shuffle.partitions": "24"}):
        yield


def make_activities_for_day(day, session_numbers, **overrides):
    fields = {"StartTime": day, "EndTime": None} | overrides
    return [
        make_activity(SessionID=f"{day}/{number}", **fields)
        for number in session_numbers
    ]


def make_batches():
    initial_batch = [
        record
        for day in DAYS
        for record in make_activities_for_day(day, range(200), landed_at=at(day))
    ]
    return initial_batch, make_activities_for_day(
        DAYS[0], [0], EndTime=DAYS[0], landed_at=at(DAYS[0])
    )


def assert_only_the_first_day_changed(mtimes_before, mtimes_after):
    assert list(Counter(map(dirname, mtimes_before)).values()) == [1] * len(DAYS)
    changed_paths = {path for path, _ in mtimes_before.items() ^ mtimes_after.items()}
    assert changed_paths and all(DAYS[0] in path for path in changed_paths)


def test_merge_sessions_rewrites_only_affected_partition(spark, warehouse):
    mtimes_per_batch = []
    for batch_id, records in enumerate(make_batches()):
        merging.merge_sessions(warehouse, create_activity_df(spark, records), batch_id)
        mtimes_per_batch.append(
            get_file_mtimes(warehouse.location(merging.SESSIONS_TABLE))
        )
    assert_only_the_first_day_changed(*mtimes_per_batch)


@pytest.mark.parametrize(
    ("stream", "table"),
    [
        (queries.stream_activity_dedupe, activity.DISTINCT_TABLE),
        (queries.stream_open_sessions, activity.OPEN_SESSIONS_TABLE),
    ],
)
def test_activity_streams_rewrite_only_affected_partition(
    spark, warehouse, tmp_path, stream, table
):
    mtimes_per_batch = []
    for records in make_batches():
        append_input_file(tmp_path, PLAYERS_ACTIVITY, records)
        stream(spark, str(tmp_path), warehouse)
        mtimes_per_batch.append(get_file_mtimes(warehouse.location(table)))
    assert_only_the_first_day_changed(*mtimes_per_batch)


def test_matching_late_row_and_redelivered_game_rewrites_only_affected_partition(
    spark, warehouse, tmp_path
):
    initial_files = [
        make_landed_file(
            f"Players/{day}/a.json", make_activities_for_day(day, range(200)), day
        )
        for day in DAYS
    ]
    initial_files.append(make_landed_file("Games/day/a.json", game(), DAYS[0]))
    late_files = [
        make_landed_file("Players/day/late.json", make_activity(), DAYS[0]),
        make_landed_file("Games/day/again.json", game(), DAYS[1]),
    ]
    mtimes_per_batch = []
    for files in (initial_files, late_files):
        append_input_file(tmp_path, LANDING_FILES, files)
        queries.stream_activity_game_match(spark, str(tmp_path), warehouse)
        mtimes_per_batch.append(
            get_file_mtimes(warehouse.location(matching.MATCHES_TABLE))
        )
    assert_only_the_first_day_changed(*mtimes_per_batch)
