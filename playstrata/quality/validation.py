"""Validation of raw records against the documented schemas."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playstrata import schemas
from playstrata.functions.times import parse_date, parse_time, seconds_between
from playstrata.operators.rows import evaluate_once, deduplicate_by_key
from playstrata.sources.warehouse import Table, Warehouse

ACCEPTED_TABLE = Table("bronze", "accepted_activity")
QUARANTINE_TABLE = Table("ops", "quarantined_activity")


def with_rejection_reasons(activity: DataFrame) -> DataFrame:
    """Add ``reasons``, a comma-separated list of failed rules that is empty for valid records."""
    required_fields = [name for name in schemas.ACTIVITY_FIELDS if name != "EndTime"]
    parsed_times = {"_start": parse_time("StartTime"), "_end": parse_time("EndTime")}
    start_col, end_col = parsed_times
    rules = {
        "missing_field": F.greatest(*map(F.isnull, required_fields)),
        "bad_time": (F.isnull(start_col) & F.isnotnull("StartTime"))
        | (F.isnull(end_col) & F.isnotnull("EndTime")),
        "ends_before_start": seconds_between(start_col, end_col) < 0,
        "unknown_category": ~F.col("ActivityType").isin(*schemas.ACTIVITY_TYPES)
        | ~F.col("PlayMode").isin(*schemas.PLAY_MODES),
        "out_of_range": ~F.col("Level").between(*schemas.LEVEL_RANGE)
        | (F.least(*schemas.ACTIVITY_NUMERIC_FIELDS) < 0),
    }
    reasons = F.concat_ws(
        ",", *(F.when(is_violated, rule) for rule, is_violated in rules.items())
    )
    return (
        activity.withColumns(parsed_times)
        .withColumn("reasons", evaluate_once(reasons))
        .drop(*parsed_times)
    )


def quarantine_invalid_activity(
    warehouse: Warehouse, activity: DataFrame
) -> dict[str, int]:
    """Split records into the accepted and quarantine tables; return both row counts."""
    validated = with_rejection_reasons(activity)
    is_valid = F.col("reasons") == ""
    return warehouse.replace_all(
        {
            ACCEPTED_TABLE: validated.filter(is_valid).drop("reasons"),
            QUARANTINE_TABLE: validated.filter(~is_valid),
        }
    )


def validate_games(games: DataFrame) -> DataFrame:
    """Return one row per game and field whose value is ``missing`` or ``invalid``."""
    rules = {
        "GameID": F.col("GameID") != "",
        "Genre": F.col("Genre").isin(*schemas.GENRES),
        "Publisher": F.col("Publisher") != "",
        "Rating": F.col("Rating").isin(*schemas.RATING_LABELS),
        "Game_Length": F.col("Game_Length").between(*schemas.GAME_LENGTH_RANGE),
        "ReleaseDate": parse_date(F.col("ReleaseDate")).isNotNull(),
    }

    def validate_field(field: str) -> Column:
        return F.struct(
            F.lit(field).alias("field"),
            F.when(F.isnull(field), "missing")
            .when(~rules[field], "invalid")
            .alias("problem"),
            F.col(field).cast("string").alias("raw_value"),
        )

    return (
        deduplicate_by_key(games, ["GameID"])
        .select("GameID", F.inline(F.array(*map(validate_field, rules))))
        .filter(F.col("problem").isNotNull())
    )
