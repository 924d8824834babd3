import logging
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from playstrata import Warehouse
from playstrata.incremental.erasure import ErasureIncomplete, erase_dormant_players
from playstrata.plans import bronze, gold, silver
from tests.comparison import collect_rows
from tests.records import (
    create_activity_df,
    at,
    game,
    create_games_df,
    parse_timestamp,
    make_activity,
)

CUT_OFF = parse_timestamp("2024-02-01T00:00")
PLAYS = [
    *(
        make_activity(PlayerID=player_id, landed_at=at("2024-01-31T22:00"))
        for player_id in ("gone", "Gone", None)
    ),
    make_activity(PlayerID="gone", landed_at=at("2024-01-01T00:00")),
    make_activity(PlayerID="Gone", landed_at=at("2024-02-01T00:00")),
]


@pytest.fixture
def filled(spark, warehouse):
    warehouse.replace(bronze.GAMES_TABLE, create_games_df(spark, [game()]))
    warehouse.replace(bronze.ACTIVITY_TABLE, create_activity_df(spark, PLAYS))
    silver.run(warehouse)
    gold.run(warehouse)
    return warehouse


def test_erased_player_is_absent_from_files_and_logs(filled, caplog):
    with caplog.at_level(logging.INFO, "playstrata"):
        erased_counts = [
            list(erase_dormant_players(filled, CUT_OFF).values()) for _ in range(2)
        ]
    assert erased_counts == [[2, 2], [0, 0]]
    assert "Erased 2 rows" in caplog.text and "gone" not in caplog.text
    paths = Path(str(filled.root).removeprefix("file:")).rglob("*.parquet")
    player_ids = {
        row.get("PlayerID") for path in paths for row in pq.read_table(path).to_pylist()
    }
    assert player_ids == {"Gone", None}
    assert collect_rows(
        filled.read(gold.GENRE_TABLE).select("Total_QuestsCompleted")
    ) == [(6,)]


def test_incomplete_erasure_error_lists_table_versions_from_earlier_run(spark, filled):
    reopened_warehouse = Warehouse(
        spark, str(filled.root), prefix=filled.prefix, scratch=True
    )
    with pytest.raises(ErasureIncomplete, match="bronze/players_activity/v00000001"):
        erase_dormant_players(reopened_warehouse, CUT_OFF)
    assert reopened_warehouse.read(silver.ACTIVITY_TABLE).count() == 3
