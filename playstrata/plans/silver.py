"""Silver layer: deduplicate games, map codes to labels, parse timestamps and add durations."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType, StructType

from playstrata.functions.labels import Band, bucketize, recode
from playstrata.functions.times import minutes_between
from playstrata.operators.joins import lookup, lookup_skewed
from playstrata.operators.rows import filter_not_null, deduplicate_by_key
from playstrata.operators.skew import SkewedKey
from playstrata.operators.timing import with_timestamps
from playstrata.plans import bronze
from playstrata.schemas import (
    ACTIVITY_FIELDS,
    GAME_ATTRIBUTES,
    GAMES,
    PLAYERS,
    RATING_LABELS,
)
from playstrata.sources.warehouse import Table, Warehouse

GAMES_TABLE = Table("silver", "games_info")
ACTIVITY_TABLE = Table("silver", "players_activity")
TABLES = (GAMES_TABLE, ACTIVITY_TABLE)
WIDE_ACTIVITY_TABLE = Table("silver", "activities_with_games")

ACTIVITY_COLUMNS = (*ACTIVITY_FIELDS, "SessionDuration")

# Level bands for the standard reports. Bounds are exclusive, so levels 30 and 60 are Unknown.
STANDARD_LEVEL_BANDS = (
    Band("Beginner", high=30, inclusive=False),
    Band("Mid-Level", 30, 60, inclusive=False),
    Band("Advanced", low=60, inclusive=False),
)

# In the wide table join, a game whose activity would fill this fraction of a task is treated as
# a hot key and is not shuffled to a single partition.
_HOT_GAME_TASK_RATIO = 0.5


def rating_label(rating: Column) -> Column:
    """Map the exact codes E, T and M to Everyone, Teen and Mature, and all else to NoRating."""
    return recode(rating, RATING_LABELS, "NoRating")


def level_label(level: Column, bands: Sequence[Band] = STANDARD_LEVEL_BANDS) -> Column:
    """Return the label of the band containing ``level``, or Unknown."""
    return bucketize(level, bands, "Unknown")


def clean_games(games: DataFrame, prefer: Sequence[Column] = ()) -> DataFrame:
    """Deduplicate games to one intact row per GameID, including null, and map ratings to labels.

    ``prefer`` is the sort order used to choose between conflicting versions of a game.
    """
    deduplicated_df = deduplicate_by_key(games, ["GameID"], prefer)
    return deduplicated_df.withColumn("Rating", rating_label(F.col("Rating")))


def with_duration(activity: DataFrame, zone: str = "UTC") -> DataFrame:
    """Parse start and end times (naive ones in ``zone``) and add SessionDuration in minutes."""
    duration = minutes_between("StartTime", "EndTime")
    return with_timestamps(activity, zone).withColumn("SessionDuration", duration)


def clean_activities(activity: DataFrame, zone: str = "UTC") -> DataFrame:
    """Map levels to labels, parse timestamps and add durations, without dropping any records."""
    return with_duration(activity, zone).withColumn(
        "Level", level_label(F.col("Level"))
    )


def build_game_dimension(games: DataFrame, *attributes: str) -> DataFrame:
    """Return one row per non-null GameID, pruning columns to ``attributes`` before the shuffle."""
    return deduplicate_by_key(
        filter_not_null(games, "GameID").select("GameID", *attributes), ["GameID"]
    )


def join_games(df: DataFrame, games: DataFrame, *attributes: str) -> DataFrame:
    """Inner join game ``attributes`` onto ``df``, deduplicating games to avoid fan-out."""
    return lookup(df, build_game_dimension(games, *attributes), "GameID")


def write_tables(
    warehouse: Warehouse, games: DataFrame, activity: DataFrame
) -> dict[str, int]:
    """Clean raw games and activity, write both silver tables and return their row counts."""
    cleaned_tables = {
        GAMES_TABLE: clean_games(games),
        ACTIVITY_TABLE: clean_activities(activity),
    }
    return warehouse.replace_all(cleaned_tables)


def write_wide_activity(
    warehouse: Warehouse, games: DataFrame, activity: DataFrame
) -> int:
    """Inner join cleaned activity with game attributes and write the result to the wide table."""
    cleaned_games = clean_games(games).select("GameID", *GAME_ATTRIBUTES)
    join_key = SkewedKey.sampled(activity, "GameID", _HOT_GAME_TASK_RATIO)
    wide_df = lookup_skewed(clean_activities(activity), cleaned_games, join_key)
    return warehouse.replace(WIDE_ACTIVITY_TABLE, wide_df)


def run(warehouse: Warehouse) -> dict[str, int]:
    """Rebuild both silver tables from the bronze tables and return their row counts."""
    lineage = {ACTIVITY_TABLE: warehouse.derived_from(bronze.ACTIVITY_TABLE)}
    activity = _clean_bronze_activity(warehouse.read(bronze.ACTIVITY_TABLE))
    cleaned_tables = {
        GAMES_TABLE: _clean_bronze_games(warehouse),
        ACTIVITY_TABLE: activity,
    }
    return warehouse.replace_all(cleaned_tables, lineage)


def catch_up(warehouse: Warehouse) -> None:
    """Produce the same tables as :func:`run` incrementally, cleaning only new bronze activity."""
    warehouse.replace(GAMES_TABLE, _clean_bronze_games(warehouse))
    warehouse.follow(bronze.ACTIVITY_TABLE, ACTIVITY_TABLE, _clean_bronze_activity)


def _clean_bronze_games(warehouse: Warehouse) -> DataFrame:
    return clean_games(
        _conform_to_schema(warehouse.read(bronze.GAMES_TABLE), GAMES.schema)
    )


def _clean_bronze_activity(activity: DataFrame) -> DataFrame:
    return clean_activities(_conform_to_schema(activity, PLAYERS.schema))


def _conform_to_schema(df: DataFrame, declared_schema: StructType) -> DataFrame:
    """Make an inferred schema compatible with the declared one, keeping undeclared columns.

    Inference omits fields absent from every record, and a single quoted number makes the whole
    column a string. Missing fields are added as nulls, and such strings are cast to double, with
    null for unparseable values.
    """
    actual_types = {field.name: field.dataType for field in df.schema}
    conformed_cols = {}
    for field in declared_schema:
        expects_string = field.dataType == StringType()
        if field.name not in actual_types:
            conformed_cols[field.name] = F.lit(None).cast(field.dataType)
        elif not isinstance(
            actual_types[field.name], StringType if expects_string else NumericType
        ):
            string_col = F.col(field.name).cast("string")
            conformed_cols[field.name] = (
                string_col if expects_string else string_col.try_cast("double")
            )
    return df.withColumns(conformed_cols)
