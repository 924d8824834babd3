"""Test exactly-once processing across stream restarts, out-of-order input and batch replays."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from playstrata import Warehouse
from playstrata.sources.landing import write_files
from playstrata.streaming import layers, queries
from tests.comparison import collect_rows
from tests.records import create_landing_files_df, game, make_landed_file, make_activity

STREAMS = (
    queries.stream_silver_activities,
    queries.stream_gold_metrics,
    queries.stream_activity_dedupe,
    queries.stream_hourly_activity,
    queries.stream_open_sessions,
    queries.stream_activity_game_match,
)


def simulate_restart_before_last_commit(warehouse: Warehouse) -> Warehouse:
    """Reopen the warehouse as if each stream crashed between its last write and checkpoint commit."""
    warehouse_root = Path(str(warehouse.root).removeprefix("file:"))
    for commits_dir in warehouse_root.glob("_checkpoints/*/*/commits"):
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
            (commits_dir / name).unlink(missing_ok=True)
    return Warehouse(
        warehouse.spark, str(warehouse.root), prefix=warehouse.prefix, scratch=True
    )


def test_interrupted_load_ingests_each_path_exactly_once(spark, warehouse, tmp_path):
    file_batches = [
        [make_landed_file("Players/day/a.json", [make_activity(), make_activity()])],
        [
            make_landed_file("Players/day/b.json", [make_activity(), make_activity()]),
            make_landed_file("Games/day/a.json", "["),
        ],
        [
            make_landed_file("Players/day/a.json", [make_activity()]),
            make_landed_file("Games/day/b.json", game()),
        ],
    ]
    catalog_row_counts = []
    for run_id, files in enumerate(file_batches, start=1):
        write_files(create_landing_files_df(spark, files), str(tmp_path))
        layers.load_new_files(warehouse, str(tmp_path), run_id)
        catalog_row_counts.append(
            spark.table(f"{warehouse.prefix}bronze.players_activity").count()
        )
        if run_id == 2:
            warehouse = simulate_restart_before_last_commit(warehouse)
    assert catalog_row_counts == [2, 4, 4]
    assert collect_rows(layers.loaded_files(warehouse)) == [
        ("Games/day/a.json", "games_info", 2, 1),
        ("Games/day/b.json", "games_info", 3, 1),
        ("Players/day/a.json", "players_activity", 1, 2),
        ("Players/day/b.json", "players_activity", 2, 2),
    ]
