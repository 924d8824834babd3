"""Compact many small JSON array files into fewer, splittable JSON Lines files."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playstrata.functions.json_text import extract_record_lines
from playstrata.functions.measures import sum_or_zero
from playstrata.functions.times import utc_date
from playstrata.operators.rows import evaluate_once
from playstrata.session import scoped_settings
from playstrata.sources.landing import filter_delivered_files
from playstrata.sources.scratch import materialize_with_aggregate
from playstrata.sources.storage import Folder

TARGET_FILE_BYTES = 128 * 1024**2

_PARTITION_COLUMNS = ["dataset", "landing_date"]

# Each row is a whole file, so a default-sized Arrow batch would hold thousands of files in memory.
_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": str(1024**2)}


def compact(
    files_df: DataFrame, output_path: str, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Overwrite ``output_path`` with a file table's records, partitioned by dataset and day.

    All fields are preserved, including undeclared ones. Whole source files are range-partitioned
    into chunks of about ``target_bytes``, so high-volume days produce many files and low-volume
    days just one. Returns one row per output partition with its source file count and counts read
    back from the output.
    """
    if target_bytes < 1:
        raise ValueError("target_bytes must be positive")
    spark = files_df.sparkSession
    sources = (
        filter_delivered_files(files_df)
        .withColumn("lines", evaluate_once(extract_record_lines(F.col("body"))))
        .filter(F.array_size("lines") > 0)
        .select(
            "dataset",
            utc_date("landed_at").alias("landing_date"),
            F.xxhash64("path").alias("place"),
            F.array_join("lines", "\n").alias("text"),
        )
    )
    with scoped_settings(spark, _ARROW_BATCH_CONF):
        sources, total_bytes = materialize_with_aggregate(
            sources, sum_or_zero(F.octet_length("text"))
        )
    num_partitions = max(1, math.ceil(total_bytes / target_bytes))
    repartitioned = sources.repartitionByRange(
        num_partitions, *_PARTITION_COLUMNS, "place"
    ).drop("place")
    with Folder(spark, output_path).replacement() as staging:
        repartitioned.write.partitionBy(*_PARTITION_COLUMNS).text(str(staging))
    source_counts = sources.groupBy(*_PARTITION_COLUMNS).agg(
        F.count("*").alias("source_files")
    )
    return source_counts.join(
        _summarize_compacted_output(spark, output_path), _PARTITION_COLUMNS, "left"
    )


def _summarize_compacted_output(spark: SparkSession, output_path: str) -> DataFrame:
    return (
        spark.read.schema("GameID string, dataset string, landing_date date")
        .json(output_path)
        .withColumn("file", F.col("_metadata.file_name"))
        .groupBy(*_PARTITION_COLUMNS)
        .agg(
            F.count("*").alias("records"),
            F.count_distinct("GameID").alias("game_ids"),
            F.count_distinct("file").alias("output_files"),
        )
    )
