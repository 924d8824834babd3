import logging

import pytest

from playstrata.incremental import files
from playstrata.plans import bronze, gold, refresh, silver
from playstrata.sources.landing import create_scratch_landing, write_files
from tests.comparison import collect_rows
from tests.crashes import dying_after
from tests.records import create_landing_files_df, game, make_landed_file, make_activity

TABLES = (*bronze.TABLES, *silver.TABLES, *gold.TABLES)

INITIAL_FILES = [
    make_landed_file("Games/2024-05-02/a.json", [game()]),
    make_landed_file(
        "Players/2024-05-02/a b.json", [make_activity(), make_activity(GameID="late")]
    ),
]
LATER_FILES = [
    make_landed_file(
        "Games/2024-05-03/a.json", [game(), game(GameID="late", Genre="FPS")]
    ),
    make_landed_file("Players/1999-01-01/[old] 100%.json", [make_activity(Level=70)]),
    make_landed_file("Players/2024-05-02/cut.json", "[{"),
]


def read_catalog_tables(warehouse):
    return [
        collect_rows(warehouse.spark.table(warehouse.name(table))) for table in TABLES
    ]


def test_incremental_load_matches_full_refresh_after_crashes(spark, warehouse, caplog):
    landing_dir = create_scratch_landing(create_landing_files_df(spark, INITIAL_FILES))
    refresh.refresh(warehouse, landing_dir, refresh.NO_WAIT_RETRY_POLICY)
    write_files(create_landing_files_df(spark, LATER_FILES), landing_dir)
    with caplog.at_level(logging.INFO, "playstrata"):
        caplog.clear()
        for crash_point in (1, 1, 2, 2):
            with dying_after(crash_point):
                files.catch_up(warehouse, landing_dir)
        files.catch_up(warehouse, landing_dir)
    for table in (bronze.ACTIVITY_TABLE, silver.ACTIVITY_TABLE, gold.GAME_TOTALS_TABLE):
        assert len(warehouse.parts(table)) == 2 and len(warehouse.versions(table)) == 1
    assert f"Wrote 2 rows to {warehouse.name(silver.ACTIVITY_TABLE)}" in caplog.text

    incremental_tables = read_catalog_tables(warehouse)
    refresh.refresh(warehouse, landing_dir, refresh.NO_WAIT_RETRY_POLICY)
    assert read_catalog_tables(warehouse) == incremental_tables
    files.catch_up(warehouse, landing_dir)
    assert read_catalog_tables(warehouse) == incremental_tables


def test_batched_load_preserves_inferred_schema(spark, warehouse, tmp_path):
    def write_landing_file(file_name, ping):
        record = game(source_path=file_name, Ping=ping, ping=-ping)
        (tmp_path / "Games/day" / file_name).write_text(
            make_landed_file(file_name, record)["body"]
        )

    for dataset in ("Games", "Players"):
        (tmp_path / dataset / "day").mkdir(parents=True)
    write_landing_file("a.json", 1)
    bronze.run(warehouse, str(tmp_path), infer_schema=True)
    write_landing_file("b%41 {1}.json", 2)
    write_landing_file("c*.json", 3)
    for _ in range(2):
        files.load_new_files(warehouse, str(tmp_path), files_per_batch=1)
    bronze_df = warehouse.read(bronze.GAMES_TABLE).select(
        "source_path", "Ping", "ping_2"
    )
    assert collect_rows(bronze_df) == [
        ("a.json", 1, -1),
        ("b%41 {1}.json", 2, -2),
        ("c*.json", 3, -3),
    ]


def test_rejects_table_without_ingestion_ledger(spark, warehouse):
    warehouse.replace(bronze.GAMES_TABLE, spark.range(1))
    with pytest.raises(ValueError, match="no ledger"):
        files.load_new_files(
            warehouse,
            create_scratch_landing(create_landing_files_df(spark, INITIAL_FILES)),
        )
