"""Synthetic deliveries of any size, for demos and warehouse load tests.

Every value is derived from a hash of the seed, delivery time, record number and field name, so the
output is deterministic regardless of cluster, partitioning or task retries.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playstrata import schemas
from playstrata.functions.times import DAY, HOUR, MINUTE, utc_date, utc_month

PUBLISHERS = tuple(f"Studio {number:02}" for number in range(1, 16))

_TEN_YEARS_IN_DAYS = 3652
_ROWS_PER_TASK = 1_000_000


@dataclass(frozen=True)
class SyntheticFeed:
    """A series of deliveries two hours apart, each with new games and activity for those games."""

    first_delivery: datetime
    deliveries: int = 1
    games_per_delivery: int = 10
    activities_per_delivery: int = 10_000
    seed: int = 0

    def __post_init__(self) -> None:
        if self.first_delivery.tzinfo is None:
            raise ValueError("first_delivery needs a time zone")
        if (
            min(self.deliveries, self.games_per_delivery, self.activities_per_delivery)
            < 1
        ):
            raise ValueError("A feed needs at least one delivery, game and activity")

    def games(self, spark: SparkSession) -> DataFrame:
        """Generate game records released up to ten years before their ``landed_at``."""
        return _RecordGenerator(self.seed).games(
            self._numbered(spark, self.games_per_delivery)
        )

    def activities(self, spark: SparkSession) -> DataFrame:
        """Generate activity records that start earlier in the month of their ``landed_at``."""
        generator = _RecordGenerator(self.seed)
        base_df = self._numbered(spark, self.activities_per_delivery)
        return generator.activities(
            base_df, generator.game_among(self.games_per_delivery)
        )

    def _numbered(self, spark: SparkSession, rows_per_delivery: int) -> DataFrame:
        total_rows = self.deliveries * rows_per_delivery
        offset = (
            F.floor(F.col("id") / rows_per_delivery)
            * schemas.DELIVERY_INTERVAL_HOURS
            * HOUR
        )
        return spark.range(
            total_rows, numPartitions=total_rows // _ROWS_PER_TASK + 1
        ).select(
            (F.col("id") % rows_per_delivery).alias("number"),
            F.timestamp_seconds(int(self.first_delivery.timestamp()) + offset).alias(
                "landed_at"
            ),
        )


@dataclass(frozen=True)
class _RecordGenerator:
    """Generates one record per input row, uniquely keyed by ``landed_at`` and ``number``."""

    seed: int

    def games(self, base_df: DataFrame) -> DataFrame:
        age_in_days = self._between("ReleaseDate", 0, _TEN_YEARS_IN_DAYS).cast("int")
        values = {
            "GameID": self._uuid("GameID", F.col("number")),
            "Genre": self._one_of("Genre", schemas.GENRES),
            "Publisher": self._one_of("Publisher", PUBLISHERS),
            "Rating": self._one_of("Rating", list(schemas.RATING_LABELS)),
            "Game_Length": self._between("Game_Length", *schemas.GAME_LENGTH_RANGE),
            "ReleaseDate": F.date_sub(utc_date("landed_at"), age_in_days),
        }
        return _to_records(base_df, schemas.GAMES, values)

    def activities(self, base_df: DataFrame, game_id: Column) -> DataFrame:
        month_start = F.unix_date(utc_month("landed_at")).cast("bigint") * DAY
        random_start = self._between(
            "StartTime", month_start, F.unix_seconds("landed_at")
        )
        start = F.col("start")
        minutes = self._between("EndTime", *schemas.SESSION_MINUTES_RANGE)
        values = {
            "PlayerID": self._uuid("PlayerID", F.col("number")),
            "GameID": game_id,
            "SessionID": self._uuid("SessionID", F.col("number")),
            "StartTime": _format_iso_timestamp(start),
            "EndTime": _format_iso_timestamp(start + minutes * MINUTE),
            "ActivityType": self._one_of("ActivityType", schemas.ACTIVITY_TYPES),
            "PlayMode": self._one_of("PlayMode", schemas.PLAY_MODES),
            **{
                name: self._between(name, *bounds)
                for name, bounds in schemas.ACTIVITY_RANGES.items()
            },
        }
        return _to_records(
            base_df.withColumn("start", random_start), schemas.PLAYERS, values
        )

    def game_among(self, num_games: int) -> Column:
        """Return the ID of one of the first ``num_games`` games in the same delivery."""
        return self._uuid("GameID", self._between("game", 0, num_games - 1))

    def _between(self, field: str, low: Column | int, high: Column | int) -> Column:
        hash_value = F.xxhash64(F.lit(self.seed), F.lit(field), "landed_at", "number")
        return low + F.pmod(hash_value, F.lit(high - low + 1))

    def _one_of(self, field: str, choices: Sequence[str]) -> Column:
        return F.get(
            F.lit(list(choices)), self._between(field, 0, len(choices) - 1).cast("int")
        )

    def _uuid(self, field: str, number: Column) -> Column:
        key = F.concat_ws(
            "/", F.lit(self.seed), F.lit(field), F.unix_seconds("landed_at"), number
        )
        pattern = "(.{8})(.{4}).(.{3}).(.{3})(.{12})"
        return F.regexp_replace(F.md5(key), pattern, "$1-$2-4$3-a$4-$5")


def _to_records(
    df: DataFrame, dataset: schemas.Dataset, values: dict[str, Column]
) -> DataFrame:
    fields = (
        values[field.name].cast(field.dataType).alias(field.name)
        for field in dataset.schema
    )
    return df.select(*fields, "landed_at")


def _format_iso_timestamp(epoch_seconds: Column) -> Column:
    epoch_ntz = F.lit("1970-01-01").cast("timestamp_ntz")
    timestamp_str = F.timestamp_add("SECOND", epoch_seconds, epoch_ntz).cast("string")
    return F.replace(timestamp_str, F.lit(" "), F.lit("T"))
