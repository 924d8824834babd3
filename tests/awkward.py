"""Synthetic input tables with a high rate of edge cases and invalid data.

One player and one game each account for a third of the activity, and one record is duplicated
hundreds of times. Timestamps are coarse-grained, so sessions often share a start time, are
adjacent or tie.
"""

import json
import random
from datetime import datetime, timedelta
from pathlib import Path

from playstrata.schemas import ACTIVITY_FIELDS, GAME_ATTRIBUTES, GENRES
from playstrata.sources.tables import (
    GAMES_INFO,
    GAMES_UPDATES,
    LANDING_FILES,
    PLAYERS_ACTIVITY,
)
from tests.records import append_input_file, game, make_landed_file, make_activity

# The last two IDs sort in opposite orders by code point and by UTF-16 code unit.
EDGE_CASE_IDS = ["", " ", "G1", "g1 ", "～", "\U0001f3ae"]
GAME_IDS = [f"g{i}" for i in range(30)] + EDGE_CASE_IDS
PLAYER_IDS = [f"p{i}" for i in range(400)] + EDGE_CASE_IDS
INVALID_TIMESTAMPS = [
    "",
    "n/a",
    "2024",
    "2024-02-30T10:00:00",
    "01/03/2024",
    "1709287200",
    "10:00",
]

_FIRST_DAY = datetime(2024, 1, 1)


def write_tables(data_dir: Path) -> None:
    """Write all four input tables."""
    rng = random.Random(7)
    catalogue = [
        _random_game(rng, game_id) for game_id in [*GAME_IDS[:-9], *EDGE_CASE_IDS, None]
    ]
    append_input_file(
        data_dir, GAMES_INFO, catalogue + catalogue[::3] + catalogue[:1] * 20
    )
    append_input_file(data_dir, GAMES_UPDATES, _random_game_updates(rng))
    activity = [_random_activity(rng) for _ in range(7500)]
    activity += activity[:200] + activity[7:8] * 400
    activity += [
        make_activity(
            StartTime="1969-12-31T23:30:00.5", EndTime="1970-01-01T00:30:00.25"
        ),
        make_activity(
            SessionID="ancient", StartTime="0001-01-01T00:00:00", EndTime=None
        ),
        make_activity(
            SessionID="gap",
            StartTime="2024-03-31T02:30:00",
            EndTime="2024-03-31 03:45:00",
        ),
        dict.fromkeys(ACTIVITY_FIELDS),
    ]
    for part in range(3):
        append_input_file(data_dir, PLAYERS_ACTIVITY, activity[part::3])
    append_input_file(data_dir, LANDING_FILES, _random_landing_files(rng, catalogue))


def _random_game(rng: random.Random, game_id: str | None) -> dict:
    return game(
        GameID=game_id,
        Genre=rng.choice([*GENRES[:3], "rpg", "", None]),
        Publisher=rng.choice(["Studio", "studio", "", "ゲーム", None]),
        Rating=rng.choice(["E", "T", "M", "e", " E", "Teen", None]),
        Game_Length=rng.choice([0, 7, 99, -1, 1200, None]),
        ReleaseDate=rng.choice(
            ["2020-02-29", "2024-03-01", "2023-02-30", " 2020-01-01", None]
        ),
    )


def _random_game_updates(rng: random.Random) -> list[dict]:
    updates = [
        _random_game(rng, rng.choice([*GAME_IDS, *["g0"] * 18, None]))
        | {"landed_at": _FIRST_DAY + timedelta(days=10 * rng.randrange(12))}
        for _ in range(200)
    ]
    noop_updates = [
        row | {"landed_at": row["landed_at"] + timedelta(hours=2)}
        for row in updates[:30]
    ]
    return (
        updates + updates[:10] + noop_updates + [game(**dict.fromkeys(GAME_ATTRIBUTES))]
    )


def _random_activity(rng: random.Random) -> dict:
    start = _FIRST_DAY + timedelta(minutes=30 * rng.randrange(48 * 118))
    end = start + timedelta(
        minutes=rng.choice([30, 30, 45, 60, 60, 90, 150, 300, 0, -60, 3000])
    )
    lag = timedelta(hours=rng.choice([2, 4, 6, 24, 26, 168, 400, -4]))
    record = make_activity(
        PlayerID="p0" if rng.random() < 0.36 else rng.choice(PLAYER_IDS),
        GameID="g0" if rng.random() < 0.36 else rng.choice(GAME_IDS),
        SessionID=f"s{rng.randrange(20_000)}",
        StartTime=_random_timestamp_text(rng, start),
        EndTime=_random_timestamp_text(rng, end),
        ActivityType=rng.choice(
            ["Playing", "Playing", "AFK", "In-Queue", " AFK", 'a\n"b"\\']
        ),
        Level=rng.choice([1, 29, 30, 31, 59, 60, 61, 100, 0, 101]),
        ExperiencePoints=rng.choice([1e6, -5.0, *[float(rng.randrange(1000))] * 30]),
        CurrencyEarned=rng.randrange(-10, 400) / 4,
        CurrencySpent=rng.choice([0.0, -0.0, 0.0, 10.0, 20.5, -3.0]),
        QuestsCompleted=rng.choice([0, 1, 2, 3, 4, 20, 2**40]),
        EnemiesDefeated=rng.randrange(-1, 50),
        Deaths=rng.randrange(-1, 3),
        PlayMode=rng.choice(["Solo", "Co-op", "Co-op", "PvP", "PVP", ""]),
    )
    null_fields = {field: None for field in ACTIVITY_FIELDS if rng.random() < 0.02}
    return (
        record
        | null_fields
        | {"landed_at": start.replace(hour=start.hour // 2 * 2, minute=0) + lag}
    )


def _random_timestamp_text(rng: random.Random, timestamp: datetime) -> str:
    iso_text = timestamp.isoformat()
    rare_variants = [
        f" {timestamp} ",
        f"{iso_text}Z",
        f"{iso_text}.{rng.randrange(1_000_000):06}",
        f"{(timestamp + timedelta(hours=5, minutes=30)).isoformat()}+05:30",
        iso_text[:10],
        rng.choice(INVALID_TIMESTAMPS),
    ]
    return rng.choice(rare_variants) if rng.random() < 0.25 else iso_text


def _random_landing_files(rng: random.Random, catalogue: list[dict]) -> list[dict]:
    def generate_activities(count: int) -> list[dict]:
        records = (_random_activity(rng) for _ in range(count))
        return [
            {field: record[field] for field in ACTIVITY_FIELDS} for record in records
        ]

    # Deliberately includes malformed files and type mismatches.
    contents = [
        *(generate_activities(25) for _ in range(6)),
        *[generate_activities(3)] * 3,
        make_activity(),
        [],
        [{}],
        "",
        " \r\n\t",
        "upload failed",
        "17",
        [make_activity(), 17],
        json.dumps(generate_activities(4), indent=2)[:-40],
        json.dumps(generate_activities(2)) + json.dumps(generate_activities(1)),
        json.dumps(generate_activities(2), indent=1, sort_keys=True).replace(
            "\n", "\r\n"
        ),
        [
            make_activity(Level="7", Deaths=7.0, ExperiencePoints=7),
            make_activity(PlayerID=12, PlayMode=True),
            make_activity(),
        ],
        [
            make_activity(level=3, Region=None, Tags=["a"], Device={"os": "x"}, Ping=1),
            make_activity(Ping=1.5),
        ],
        [{"GameID": "g0", "Level": 45}],
    ]

    def make_part_file(folder: str, part: int, content: object) -> dict:
        landed_at = datetime(2024, 5, 3, 0, 5) + timedelta(hours=2 * (part * part % 41))
        return make_landed_file(
            f"{folder}/{landed_at.date()}/part_{part}.json",
            content,
            landed_at.isoformat(),
        )

    game_contents = [
        catalogue[:10],
        catalogue[5:20],
        catalogue[20:-1],
        catalogue[:10],
        [],
        "",
    ]
    invalid_paths = [
        "Players/x.json",
        "Players/a/b/c.json",
        "players/a/b.json",
        "Players/a/b.json.tmp",
    ]
    special_char_paths = [
        "Players/a b/50%+1.json",
        "Players/_late/.x.json",
        "Players/day=1/10:00 é.json",
    ]
    return [
        *(
            make_part_file("Players", part, content)
            for part, content in enumerate(contents)
        ),
        *(
            make_part_file("Games", part, content)
            for part, content in enumerate(game_contents, start=1)
        ),
        *(
            make_landed_file(path, generate_activities(2), "2024-05-04T20:00:00")
            for path in invalid_paths + special_char_paths
        ),
    ]
