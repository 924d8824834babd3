from datetime import date

import pytest

from playstrata.incremental import activity
from playstrata.plans import silver
from tests.comparison import executed_plan, collect_rows
from tests.crashes import dying_after
from tests.records import create_activity_df, at, make_activity, get_file_mtimes

JANUARY = at("2024-01-02T00:00")
MARCH = at("2024-03-02T00:00")
MAY = at("2024-05-02T00:00")

BATCHES = {
    1: [
        make_activity(SessionID="settled", landed_at=JANUARY),
        make_activity(SessionID="closed first", Deaths=1, landed_at=MARCH),
        make_activity(
            SessionID="closed later", Deaths=1, EndTime=None, landed_at=MARCH
        ),
        make_activity(SessionID="corrected", Deaths=9, landed_at=MARCH),
        make_activity(SessionID="tied", Level=70, Deaths=1, landed_at=MARCH),
        make_activity(SessionID=None, landed_at=MARCH),
    ],
    2: [
        make_activity(SessionID="closed first", Deaths=2, EndTime="n/a", landed_at=MAY),
        make_activity(SessionID="closed later", Deaths=2, landed_at=MAY),
        make_activity(SessionID="corrected", Deaths=None, landed_at=MAY),
        make_activity(SessionID="tied", Level=40, Deaths=2, landed_at=MARCH),
        make_activity(SessionID=None, landed_at=MAY),
    ],
}


@pytest.mark.parametrize("order", [(1, 2, 1), (2, 1, 2)])
def test_merge_is_idempotent_and_order_independent(spark, warehouse, order):
    for batch_id in order:
        activity.merge_sessions(
            warehouse, create_activity_df(spark, BATCHES[batch_id]), batch_id
        )
    assert collect_rows(
        activity.read_current_sessions(warehouse).select("SessionID", "Level", "Deaths")
    ) == [
        ("closed first", "Beginner", 1),
        ("closed later", "Beginner", 2),
        ("corrected", "Beginner", None),
        ("settled", "Beginner", 1),
        ("tied", "Advanced", 1),
    ]
    assert warehouse.read(activity.MISSING_SESSION_ID_TABLE).count() == 2


def test_merge_recovers_all_sessions_after_crash_during_partition_swap(
    spark, warehouse
):
    initial_records = [
        make_activity(SessionID="bystander", Deaths=1),
        make_activity(SessionID="corrected", Deaths=1),
    ]
    correction_df = create_activity_df(
        spark, [make_activity(SessionID="corrected", Deaths=2, landed_at=MAY)]
    )
    activity.merge_sessions(warehouse, create_activity_df(spark, initial_records), 1)
    with dying_after(moves=2):
        activity.merge_sessions(warehouse, correction_df, 2)
    assert get_file_mtimes(warehouse.location(activity.SESSIONS_TABLE)) == {}

    activity.merge_sessions(warehouse, correction_df, 2)
    merged_df = activity.read_current_sessions(warehouse).select("SessionID", "Deaths")
    assert collect_rows(merged_df) == [("bystander", 1), ("corrected", 2)]


def test_merge_does_not_rewrite_unaffected_partitions(spark, warehouse):
    january_partition = (
        warehouse.location(activity.SESSIONS_TABLE) / "first_seen_week=2024-01-01"
    )
    activity.merge_sessions(warehouse, create_activity_df(spark, BATCHES[1]), 1)
    mtimes_before = get_file_mtimes(january_partition)
    activity.merge_sessions(warehouse, create_activity_df(spark, BATCHES[2]), 2)
    assert get_file_mtimes(january_partition) == mtimes_before != {}


def test_merge_uses_a_single_shuffle(spark, warehouse, monkeypatch):
    replace_partitions = warehouse.replace_partitions
    shuffle_counts = []

    def replace_partitions_spy(table, df):
        if table == activity.SESSIONS_TABLE:
            shuffle_counts.append(executed_plan(df).count("- Exchange "))
        return replace_partitions(table, df)

    monkeypatch.setattr(warehouse, "replace_partitions", replace_partitions_spy)
    for batch_id, records in BATCHES.items():
        activity.merge_sessions(warehouse, create_activity_df(spark, records), batch_id)
    assert shuffle_counts == [1, 1]


def test_replayed_backfill_matches_full_rebuild_without_rewriting_earlier_files(
    spark, warehouse
):
    initial_records = [
        make_activity(StartTime=start) for start in ("2024-03-01", "2024-03-02", "n/a")
    ]
    late_records = [
        make_activity(StartTime=start)
        for start in ("2024-03-02", "2024-03-03T00:30:00+01:00", None)
    ]
    activity.add_by_play_date(
        warehouse, create_activity_df(spark, initial_records), batch=1
    )
    mtimes_before = get_file_mtimes(warehouse.location(activity.ACTIVITY_BY_DATE_TABLE))
    for _ in range(2):
        activity.add_by_play_date(
            warehouse, create_activity_df(spark, late_records), batch=2
        )

    mtimes_after = get_file_mtimes(warehouse.location(activity.ACTIVITY_BY_DATE_TABLE))
    assert mtimes_before.items() < mtimes_after.items()
    rebuilt_df = silver.clean_activities(
        create_activity_df(spark, initial_records + late_records)
    )
    stored_df = spark.table(warehouse.name(activity.ACTIVITY_BY_DATE_TABLE))
    assert collect_rows(stored_df.select(*rebuilt_df.columns)) == collect_rows(
        rebuilt_df
    )
    assert collect_rows(
        activity.backfill_report(warehouse, batch=2).drop("total_minutes")
    ) == [
        (None, 1, 1, 2),
        (date(2024, 3, 1), 1, 0, 1),
        (date(2024, 3, 2), 1, 2, 3),
    ]
