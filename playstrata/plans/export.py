"""Export records to the landing zone as JSON array files, in the format a source would deliver."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playstrata.functions.times import utc_date, utc_hour, utc_hour_of_day
from playstrata.operators.joins import lookup
from playstrata.schemas import Dataset
from playstrata.sources.landing import write_files
from playstrata.sources.scratch import materialize

RECORDS_PER_FILE = 10_000

# Size shards below the limit, so hash variance rarely overflows one into a second, tiny file.
_TARGET_FILL_RATIO = 0.9


def pack_into_files(
    records: DataFrame, dataset: Dataset, limit: int = RECORDS_PER_FILE
) -> DataFrame:
    """Batch records into ``(path, body)`` files by their ``landed_at`` hour.

    Each file is one JSON array of at most ``limit`` objects. Each hour is hash-sharded in
    proportion to its row count, so a high-volume hour is spread across many tasks. The hash is
    salted with the input partition ID, which also spreads large numbers of identical records.
    """
    if limit < 1:
        raise ValueError("A file must be allowed at least one record")
    hour = F.coalesce(
        utc_hour("landed_at"), F.raise_error(F.lit("A record has no landed_at"))
    )
    json_lines = records.select(
        hour.alias("hour"),
        F.to_json(F.struct(*dataset.schema.names), {"ignoreNullFields": "false"}).alias(
            "line"
        ),
        F.spark_partition_id().alias("origin"),
    )
    shard_counts = records.groupBy(hour.alias("hour")).agg(
        F.ceil(F.count("*") / (limit * _TARGET_FILL_RATIO)).alias("shards")
    )
    row_index = (
        F.row_number().over(Window.partitionBy("hour", "shard").orderBy("hash")) - 1
    )
    batches = (
        # Materialize the counts so Spark has size statistics to decide whether to broadcast them.
        lookup(json_lines, materialize(shard_counts), "hour")
        .withColumn("hash", F.xxhash64("line", "origin"))
        .withColumn("shard", F.pmod("hash", F.col("shards")))
        .withColumn("part", F.floor(row_index / limit))
        .groupBy("hour", "shard", "part")
        .agg(F.array_join(F.collect_list("line"), ",\n").alias("objects"))
    )
    path = F.format_string(
        f"{dataset.folder}/%1$s/{dataset.table_name}_%1$s_%2$02d_%3$d-%4$d.json",
        utc_date("hour").cast("string"),
        utc_hour_of_day("hour"),
        "shard",
        "part",
    )
    body = F.concat(F.lit("[\n"), "objects", F.lit("\n]\n"))
    return batches.select(path.alias("path"), body.alias("body"))


def write_to_landing(
    records: DataFrame,
    dataset: Dataset,
    landing_path: str,
    limit: int = RECORDS_PER_FILE,
) -> int:
    """Write records to date directories under ``landing_path``; return the number of files."""
    return write_files(pack_into_files(records, dataset, limit), landing_path)


def batch_hour(path: Column | str) -> Column:
    """Parse the UTC batch hour from a landing file's name."""
    date_hour = F.regexp_extract(path, r"_(\d{4}-\d\d-\d\d_\d\d)[^/]*\z", 1)
    iso_timestamp = F.concat(
        F.replace(date_hour, F.lit("_"), F.lit("T")), F.lit(":00:00Z")
    )
    return iso_timestamp.try_cast("timestamp")
