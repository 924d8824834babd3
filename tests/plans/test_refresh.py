import logging
from unittest.mock import DEFAULT, patch

import pytest
from pyspark.sql import functions as F

from playstrata import Warehouse
from playstrata.plans import bronze, gold, refresh, silver
from playstrata.sources.landing import create_scratch_landing
from tests.comparison import collect_rows
from tests.records import (
    create_landing_files_df,
    game,
    make_landed_file,
    make_activity,
    get_file_mtimes,
)

INPUT_TABLES = (*bronze.TABLES, *silver.TABLES)
TABLES = (*INPUT_TABLES, *gold.TABLES)
EXPECTED_LEVEL_REPORT = [("Beginner", 3.0, 2.0), ("Unknown", None, None)]


@pytest.fixture(scope="module")
def landing(spark):
    files = [
        make_landed_file("Games/day/a.json", [game(), game()]),
        make_landed_file("Players/day/a.json", [make_activity(), make_activity()]),
        make_landed_file("Players/day/cut_off.json", "[{"),
    ]
    return create_scratch_landing(create_landing_files_df(spark, files))


def attempts(warehouse):
    journal_df = refresh.read_journal(warehouse)
    return collect_rows(journal_df.select("run", "layer", "attempt", F.isnull("error")))


def test_refresh_is_idempotent_and_logs_every_table(spark, warehouse, landing, caplog):
    with caplog.at_level(logging.INFO, "playstrata"):
        assert refresh.refresh(warehouse, landing, refresh.NO_WAIT_RETRY_POLICY) == 1
    assert all(f"rows to {warehouse.name(table)}" in caplog.text for table in TABLES)
    assert all(f"Read {warehouse.name(table)}" in caplog.text for table in INPUT_TABLES)

    first_run_rows = [collect_rows(warehouse.read(table)) for table in TABLES]
    assert [len(rows) for rows in first_run_rows] == [2, 3, 1, 3, 1, 1, 2]
    assert refresh.refresh(warehouse, landing, refresh.NO_WAIT_RETRY_POLICY) == 2
    assert [
        collect_rows(spark.table(warehouse.name(table))) for table in TABLES
    ] == first_run_rows


def test_transient_failure_is_retried_after_five_minutes(warehouse, landing):
    flaky_gold_run = patch.object(
        gold, "run", wraps=gold.run, side_effect=[OSError("timed out"), DEFAULT]
    )
    with flaky_gold_run, patch.object(refresh, "time") as mock_time:
        refresh.refresh(warehouse, landing)
    mock_time.sleep.assert_called_once_with(300)
    assert {(1, "gold", 1, False), (1, "gold", 2, True)} < set(attempts(warehouse))
    assert collect_rows(warehouse.read(gold.LEVEL_TABLE)) == EXPECTED_LEVEL_REPORT


def test_persistent_failure_aborts_run_and_restart_resumes_from_failed_layer(
    spark, warehouse, landing
):
    with patch.object(silver, "run", side_effect=OSError), pytest.raises(
        refresh.LayerFailedError
    ):
        refresh.refresh(warehouse, landing, refresh.NO_WAIT_RETRY_POLICY)
    assert not any(map(warehouse.exists, gold.TABLES))
    bronze_mtimes = get_file_mtimes(warehouse.root / "bronze")

    restarted_warehouse = Warehouse(
        spark, str(warehouse.root), prefix=warehouse.prefix, scratch=True
    )
    assert (
        refresh.refresh(
            restarted_warehouse, landing, refresh.NO_WAIT_RETRY_POLICY, resume=True
        )
        == 1
    )
    assert get_file_mtimes(warehouse.root / "bronze") == bronze_mtimes
    assert (
        collect_rows(restarted_warehouse.read(gold.LEVEL_TABLE))
        == EXPECTED_LEVEL_REPORT
    )
    assert attempts(restarted_warehouse) == [
        (1, "bronze", 1, True),
        (1, "gold", 1, True),
        *((1, "silver", attempt, False) for attempt in (1, 2, 3)),
        (1, "silver", 4, True),
    ]
