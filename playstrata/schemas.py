"""Declared schemas and documented field values for the two source datasets."""

from dataclasses import dataclass

from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

GAME_SCHEMA = StructType(
    [
        StructField("GameID", StringType()),
        StructField("Genre", StringType()),
        StructField("Publisher", StringType()),
        StructField("Rating", StringType()),
        StructField("Game_Length", LongType()),
        StructField("ReleaseDate", StringType()),
    ]
)

ACTIVITY_SCHEMA = StructType(
    [
        StructField("PlayerID", StringType()),
        StructField("GameID", StringType()),
        StructField("SessionID", StringType()),
        StructField("StartTime", StringType()),
        StructField("EndTime", StringType()),
        StructField("ActivityType", StringType()),
        StructField("Level", LongType()),
        StructField("ExperiencePoints", DoubleType()),
        StructField("AchievementsUnlocked", LongType()),
        StructField("CurrencyEarned", DoubleType()),
        StructField("CurrencySpent", DoubleType()),
        StructField("QuestsCompleted", LongType()),
        StructField("EnemiesDefeated", LongType()),
        StructField("ItemsCollected", LongType()),
        StructField("Deaths", LongType()),
        StructField("DistanceTraveled", DoubleType()),
        StructField("ChatMessagesSent", LongType()),
        StructField("TeamEventsParticipated", LongType()),
        StructField("SkillLevelUp", LongType()),
        StructField("PlayMode", StringType()),
    ]
)

GAME_FIELDS = tuple(GAME_SCHEMA.names)
GAME_ATTRIBUTES = tuple(name for name in GAME_FIELDS if name != "GameID")
ACTIVITY_FIELDS = tuple(ACTIVITY_SCHEMA.names)
ACTIVITY_NUMERIC_FIELDS = tuple(
    field.name for field in ACTIVITY_SCHEMA if field.dataType != StringType()
)

# Documented categorical values and inclusive numeric ranges.
GENRES = ("MMO", "FPS", "RPG", "Adventure", "Strategy")
RATING_LABELS = {"E": "Everyone", "T": "Teen", "M": "Mature"}
ACTIVITY_TYPES = ("Playing", "AFK", "In-Queue")
PLAY_MODES = ("Solo", "Co-op", "PvP")
GAME_LENGTH_RANGE = (0, 99)
LEVEL_RANGE = (1, 100)
SESSION_MINUTES_RANGE = (30, 300)

# Typical range (inclusive) of each numeric activity field.
ACTIVITY_RANGES = {
    "Level": LEVEL_RANGE,
    "ExperiencePoints": (100, 10_000),
    "AchievementsUnlocked": (0, 10),
    "CurrencyEarned": (100, 5_000),
    "CurrencySpent": (0, 3_000),
    "QuestsCompleted": (0, 20),
    "EnemiesDefeated": (0, 50),
    "ItemsCollected": (0, 100),
    "Deaths": (0, 10),
    "DistanceTraveled": (1, 10_000),
    "ChatMessagesSent": (0, 100),
    "TeamEventsParticipated": (0, 5),
    "SkillLevelUp": (0, 10),
}

DELIVERY_INTERVAL_HOURS = 2


@dataclass(frozen=True)
class Dataset:
    """A source dataset's landing folder, table name and record schema."""

    folder: str
    table_name: str
    schema: StructType


GAMES = Dataset("Games", "games_info", GAME_SCHEMA)
PLAYERS = Dataset("Players", "players_activity", ACTIVITY_SCHEMA)
DATASETS = (GAMES, PLAYERS)
