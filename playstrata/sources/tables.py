"""The four raw input tables in a data directory, each a Parquet file or folder ``<name>.parquet``.

Tables are read with explicit schemas. This avoids a schema inference job and interprets the
timezone-naive ``landed_at`` as UTC, regardless of the session time zone.
"""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampType

from playstrata.schemas import ACTIVITY_SCHEMA, GAME_SCHEMA
from playstrata.sources.storage import Folder

# Approximate input size limit per micro-batch when a stream processes a backlog.
STREAM_BATCH_BYTES = 256 * 1024**3

# Spark's default maxFileAge would skip files over a week older than the newest file seen.
FILE_STREAM_OPTIONS = {
    "maxFileAge": "36500d",
    "maxBytesPerTrigger": str(STREAM_BATCH_BYTES),
}

_LANDED_AT = StructField("landed_at", TimestampType())


@dataclass(frozen=True)
class InputTable:
    """A raw input table that supports batch and streaming reads."""

    name: str
    schema: StructType

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the full table."""
        return self.read_files(spark, f"{data_dir}/{self.name}.parquet")

    def read_files(self, spark: SparkSession, location: str) -> DataFrame:
        """Read a Parquet file or folder using this table's schema."""
        return spark.read.schema(self.schema).parquet(location)

    def stream(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table as a stream; files added to its folder arrive as new micro-batches."""
        if not Folder(spark, f"{data_dir}/{self.name}.parquet").exists():
            raise FileNotFoundError(f"{data_dir} holds no table {self.name}")
        # A file stream accepts a single file only through a glob, hence the braces.
        pattern = f"{data_dir}/{{{self.name}.parquet}}"
        return (
            spark.readStream.schema(self.schema)
            .options(**FILE_STREAM_OPTIONS)
            .parquet(pattern)
        )


GAMES_INFO = InputTable("games_info", GAME_SCHEMA)
GAMES_UPDATES = InputTable("games_updates", StructType([*GAME_SCHEMA, _LANDED_AT]))
PLAYERS_ACTIVITY = InputTable(
    "players_activity", StructType([*ACTIVITY_SCHEMA, _LANDED_AT])
)
LANDING_FILES = InputTable(
    "landing_files",
    StructType(
        [
            StructField("path", StringType()),
            _LANDED_AT,
            StructField("body", StringType()),
        ]
    ),
)
INPUT_TABLES = (GAMES_INFO, GAMES_UPDATES, PLAYERS_ACTIVITY, LANDING_FILES)


def read_activity_and_games(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the raw activity and games tables, the inputs to most reports."""
    return PLAYERS_ACTIVITY.read(spark, data_dir), GAMES_INFO.read(spark, data_dir)


def read_files_for_parsing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the landing files table, repartitioning if the scan would leave most cores idle.

    Input splits are based on compressed size, which greatly underestimates the cost of parsing
    JSON. A table that already has enough partitions is not shuffled.
    """
    files_df = LANDING_FILES.read(spark, data_dir)
    parallelism = spark.sparkContext.defaultParallelism
    return (
        files_df.repartition(parallelism, "path")
        if files_df.rdd.getNumPartitions() < parallelism / 2
        else files_df
    )


def split_by_arrival(df: DataFrame, *cutoffs: datetime) -> list[DataFrame]:
    """Split rows by ``landed_at``: one batch before each ascending cutoff, then the remainder."""
    batches = []
    for cutoff in cutoffs:
        is_before_cutoff = F.col("landed_at") < F.lit(cutoff)
        batches.append(df.filter(is_before_cutoff))
        df = df.filter(~is_before_cutoff)
    return [*batches, df]
