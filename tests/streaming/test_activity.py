import pytest

from playstrata.plans import silver
from playstrata.sources.tables import PLAYERS_ACTIVITY
from playstrata.streaming import activity, layers
from playstrata.streaming.runner import await_termination
from tests.comparison import collect_rows
from tests.records import at, append_input_file, make_activity


def test_allowed_lateness_is_one_day_inclusive(spark, warehouse, tmp_path):
    start_times = ["2024-03-01T10:00:00", "2024-03-01T09:59:59.999999", "n/a"]
    records = [
        make_activity(StartTime=start, landed_at=at("2024-03-02T10:00"))
        for start in start_times
    ]
    append_input_file(tmp_path, PLAYERS_ACTIVITY, records)
    await_termination(
        activity.start_hourly(warehouse, PLAYERS_ACTIVITY.stream(spark, str(tmp_path)))
    )
    hourly_df = warehouse.read(activity.HOURLY_TABLE).drop("play_date")
    assert collect_rows(hourly_df) == [
        (at("2024-03-01T10:00"), "Solo", 1, 500.0, 200.0)
    ]
    rejected_df = warehouse.read(activity.REJECTED_TABLE).select("StartTime")
    assert collect_rows(rejected_df) == [(start,) for start in start_times[1:]]


def test_open_sessions_can_be_queried_while_stream_runs(spark, warehouse, tmp_path):
    def ingest_and_get_open_sessions(*records):
        append_input_file(tmp_path, PLAYERS_ACTIVITY, records)
        query.processAllAvailable()
        table_name = warehouse.name(activity.OPEN_SESSIONS_TABLE)
        return collect_rows(
            warehouse.sql(f"SELECT SessionID, records FROM {table_name}")
        )

    append_input_file(tmp_path, PLAYERS_ACTIVITY, [])
    stream_df = PLAYERS_ACTIVITY.stream(spark, str(tmp_path))
    (query,) = activity.start_open_sessions(warehouse, stream_df, every="0 seconds")
    try:
        assert ingest_and_get_open_sessions(
            make_activity(EndTime=None), make_activity(EndTime="n/a")
        ) == [("s", 2)]
        assert ingest_and_get_open_sessions(
            make_activity(), make_activity(SessionID="t", EndTime=None)
        ) == [("t", 1)]
        assert ingest_and_get_open_sessions(make_activity(EndTime=None)) == [("t", 1)]
    finally:
        query.stop()


def test_stream_rejects_table_written_by_batch_job(spark, warehouse, awkward_dir):
    warehouse.replace(silver.ACTIVITY_TABLE, spark.range(1))
    with pytest.raises(ValueError, match="no stream wrote"):
        layers.start_silver(warehouse, PLAYERS_ACTIVITY.stream(spark, awkward_dir))


def test_restarted_stream_rejects_table_overwritten_by_batch_job(
    spark, warehouse, tmp_path
):
    append_input_file(tmp_path, PLAYERS_ACTIVITY, [make_activity()])
    await_termination(
        layers.start_silver(warehouse, PLAYERS_ACTIVITY.stream(spark, str(tmp_path)))
    )
    warehouse.replace(silver.ACTIVITY_TABLE, spark.range(1))
    with pytest.raises(ValueError, match="no stream wrote"):
        layers.start_silver(warehouse, PLAYERS_ACTIVITY.stream(spark, str(tmp_path)))
