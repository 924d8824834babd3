"""Builders for small input tables. All IDs, names and values are synthetic test data."""

import json
import uuid
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from playstrata.sources.tables import (
    GAMES_INFO,
    GAMES_UPDATES,
    LANDING_FILES,
    PLAYERS_ACTIVITY,
    InputTable,
)


def at(text: str) -> datetime:
    """Parse an ISO timestamp as it appears in collected results: naive and implicitly UTC."""
    return datetime.fromisoformat(text)


def parse_timestamp(text: str) -> datetime:
    """Parse an ISO timestamp into a timezone-aware UTC datetime for use as an argument."""
    return at(text).replace(tzinfo=UTC)


def game(**overrides: object) -> dict:
    """Build a valid game record, then apply ``overrides``."""
    return {
        "GameID": "g",
        "Genre": "RPG",
        "Publisher": "Studio",
        "Rating": "E",
        "Game_Length": 10,
        "ReleaseDate": "2020-01-01",
    } | overrides


def make_activity(**overrides: object) -> dict:
    """Build a valid one-hour activity record, then apply ``overrides``."""
    return {
        "PlayerID": "p",
        "GameID": "g",
        "SessionID": "s",
        "StartTime": "2024-03-01T10:00:00",
        "EndTime": "2024-03-01T11:00:00",
        "ActivityType": "Playing",
        "Level": 10,
        "ExperiencePoints": 500.0,
        "AchievementsUnlocked": 1,
        "CurrencyEarned": 300.0,
        "CurrencySpent": 200.0,
        "QuestsCompleted": 2,
        "EnemiesDefeated": 3,
        "ItemsCollected": 4,
        "Deaths": 1,
        "DistanceTraveled": 50.0,
        "ChatMessagesSent": 5,
        "TeamEventsParticipated": 0,
        "SkillLevelUp": 0,
        "PlayMode": "Solo",
    } | overrides


def make_landed_file(
    path: str, content: object, landed_at: str = "2024-05-01T00:05:00"
) -> dict:
    """Build a landed file record, serializing non-string ``content`` as pretty-printed JSON."""
    body = content if isinstance(content, str) else json.dumps(content, indent=2)
    return {"path": path, "landed_at": at(landed_at), "body": body}


def create_games_df(spark: SparkSession, records: Iterable[dict]) -> DataFrame:
    return _records_to_df(spark, GAMES_INFO, records)


def create_updates_df(spark: SparkSession, records: Iterable[dict]) -> DataFrame:
    return _records_to_df(spark, GAMES_UPDATES, records)


def create_activity_df(spark: SparkSession, records: Iterable[dict]) -> DataFrame:
    return _records_to_df(spark, PLAYERS_ACTIVITY, records)


def create_landing_files_df(spark: SparkSession, records: Iterable[dict]) -> DataFrame:
    return _records_to_df(spark, LANDING_FILES, records)


def create_df(
    spark: SparkSession, schema_ddl: str, rows: Iterable[Sequence]
) -> DataFrame:
    """Rows under a column list such as ``"key string, value int"``."""
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema))


def append_input_file(
    data_dir: Path, table: InputTable, records: Iterable[dict]
) -> None:
    """Append records to an input table under ``data_dir`` as a single Parquet file."""
    table_dir = data_dir / f"{table.name}.parquet"
    table_dir.mkdir(exist_ok=True)
    # Write to a hidden file and rename it so a running stream never reads a partial file.
    pq.write_table(
        _records_to_arrow(table, records, zoned=False), table_dir / ".partial"
    )
    (table_dir / ".partial").rename(table_dir / f"{uuid.uuid4().hex}.parquet")


def get_file_mtimes(location: object) -> dict[str, int]:
    """Return modification times by relative path for non-hidden files under a local directory."""
    root = Path(str(location).removeprefix("file:"))
    files = (path for path in root.rglob("[!._]*") if path.is_file())
    return {str(path.relative_to(root)): path.stat().st_mtime_ns for path in files}


def _records_to_df(
    spark: SparkSession, table: InputTable, records: Iterable[dict]
) -> DataFrame:
    return spark.createDataFrame(_records_to_arrow(table, records, zoned=True))


def _records_to_arrow(
    table: InputTable, records: Iterable[dict], zoned: bool
) -> pa.Table:
    landed_records = [
        {"landed_at": at("2024-03-01T12:00:00")} | record for record in records
    ]
    return pa.Table.from_pylist(
        landed_records, to_arrow_schema(table.schema, timestamp_utc=zoned)
    )
