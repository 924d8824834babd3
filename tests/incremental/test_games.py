from datetime import timedelta

import pytest

from playstrata.incremental import games
from playstrata.plans import silver
from tests.comparison import collect_rows
from tests.records import at, game, create_games_df, parse_timestamp, create_updates_df

FEBRUARY = at("2024-02-01T00:00")
APRIL = at("2024-04-01T00:00")

BATCHES = {
    1: [
        game(GameID="changed", Genre="FPS", landed_at=FEBRUARY),
        game(GameID="tied", Rating="e", landed_at=FEBRUARY),
        game(GameID=None, Genre="MMO", landed_at=FEBRUARY),
    ],
    2: [
        game(GameID="changed", Genre=None, landed_at=APRIL),
        game(GameID="tied", Rating="T", landed_at=FEBRUARY),
    ],
}


@pytest.mark.parametrize("order", [(1, 2, 1), (2, 1, 2)])
def test_upsert_is_idempotent_and_order_independent(spark, warehouse, order):
    games_df = create_games_df(
        spark, [game(GameID=game_id) for game_id in ("changed", "kept", None)]
    )
    warehouse.replace(silver.GAMES_TABLE, silver.clean_games(games_df))
    for batch_id in order:
        games.upsert_games(warehouse, create_updates_df(spark, BATCHES[batch_id]))
    merged_df = spark.table(warehouse.name(silver.GAMES_TABLE))
    assert collect_rows(
        merged_df.select("GameID", "Genre", "Rating", "updated_at")
    ) == [
        (None, "RPG", "Everyone", None),
        ("changed", None, "Everyone", APRIL),
        ("kept", "RPG", "Everyone", None),
        ("tied", "RPG", "NoRating", FEBRUARY),
    ]


def test_reverted_change_appears_in_history_but_not_snapshot_diff(spark):
    games_df = create_games_df(spark, [game()])
    updates_df = create_updates_df(
        spark, [game(Genre=None, landed_at=FEBRUARY), game(landed_at=APRIL)]
    )
    assert games.snapshot_diff(
        games_df, updates_df, parse_timestamp("2024-01-01T00:00")
    ).isEmpty()
    history_df = games.change_history(games_df, updates_df)
    assert collect_rows(
        history_df.select("version", "Genre", "valid_from", "valid_to", "is_current")
    ) == [
        (1, "RPG", None, FEBRUARY, False),
        (2, None, FEBRUARY, APRIL, False),
        (3, "RPG", APRIL, None, True),
    ]


def test_change_history_handles_skewed_key(spark):
    timestamps = [FEBRUARY + timedelta(seconds=n) for n in range(6000)]
    updates = [
        game(Game_Length=n // 2 % 3, landed_at=timestamp)
        for n, timestamp in enumerate(timestamps)
    ]
    history_df = games.change_history(
        create_games_df(spark, [game()]), create_updates_df(spark, updates)
    )
    boundaries = [None, *timestamps[::2], None]
    expected = [
        (n, boundaries[n - 1], boundaries[n]) for n in range(1, len(boundaries))
    ]
    assert (
        collect_rows(history_df.select("version", "valid_from", "valid_to")) == expected
    )
