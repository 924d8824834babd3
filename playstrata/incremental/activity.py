"""Load activity batches into silver without rewriting unaffected partitions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playstrata.functions.times import parse_time, utc_date, utc_week
from playstrata.operators.rows import (
    filter_not_null,
    date_partition_filter,
    rebalance,
    union_by_name,
)
from playstrata.plans.silver import ACTIVITY_COLUMNS, clean_activities
from playstrata.schemas import ACTIVITY_FIELDS
from playstrata.session import scoped_settings
from playstrata.sources.warehouse import Table, Warehouse

ACTIVITY_BY_DATE_TABLE = Table(
    "silver", "activity_by_play_date", ("play_date", "batch")
)
SESSIONS_TABLE = Table("silver", "sessions", ("first_seen_week",))
MISSING_SESSION_ID_TABLE = Table("ops", "activity_without_session", ("batch",))

# Fields modified by cleaning. Sessions also store their raw values for tie-breaking.
_CLEANED_FIELDS = ("StartTime", "EndTime", "Level")

# Session rows are mostly random IDs, which compress poorly with Spark's default codec.
_COMPRESSION_CONF = {"spark.sql.parquet.compression.codec": "zstd"}


def add_by_play_date(warehouse: Warehouse, activity: DataFrame, batch: int) -> int:
    """Clean a batch, write it partitioned by play date, and return its row count.

    Late data is accepted regardless of age. Each batch has its own subpartition within a date, so
    no existing rows are read or rewritten, and replaying a batch overwrites only its own output.
    """
    partition_columns = {"play_date": utc_date("StartTime"), "batch": F.lit(batch)}
    cleaned = clean_activities(activity).withColumns(partition_columns)
    return warehouse.replace_partitions(
        ACTIVITY_BY_DATE_TABLE, rebalance(cleaned, "play_date")
    )


def backfill_report(warehouse: Warehouse, batch: int) -> DataFrame:
    """Report minutes played and row counts (before ``batch``, added and total) per play date."""
    return (
        warehouse.read(ACTIVITY_BY_DATE_TABLE)
        .groupBy("play_date")
        .agg(
            F.count_if(F.col("batch") < batch).alias("rows_before"),
            F.count_if(F.col("batch") == batch).alias("rows_added"),
            F.count("*").alias("rows_after"),
            F.sum("SessionDuration").alias("total_minutes"),
        )
    )


def deduplicate_sessions(activity: DataFrame, *aggregates: Column) -> DataFrame:
    """Return one raw record per SessionID, with any ``aggregates`` computed over all its records.

    Records with a valid EndTime take precedence, followed by the latest delivery, then the
    greatest raw values.
    """
    is_closed = parse_time("EndTime").isNotNull().alias("closed")
    best_record = F.max(F.struct(is_closed, "landed_at", *ACTIVITY_FIELDS)).alias(
        "winner"
    )
    sessions = (
        filter_not_null(activity, "SessionID")
        .groupBy("SessionID")
        .agg(best_record, *aggregates)
    )
    return sessions.drop("SessionID").select("winner.*", "*").drop("winner", "closed")


def merge_sessions(warehouse: Warehouse, activity: DataFrame, batch: int) -> None:
    """Upsert a batch into the silver sessions table using :func:`deduplicate_sessions`.

    Batches may be replayed or arrive in any order. Records without a SessionID go to a side table.

    A session stays in the partition of the week it was first seen. Duplicates arrive within weeks,
    so a batch rewrites a few recent partitions and reads only the IDs from older ones.

    Full records are shuffled once, by SessionID. Each task deduplicates and writes its own
    records, producing one file per week.
    """
    missing_id_rows = activity.filter(F.isnull("SessionID")).withColumn(
        "batch", F.lit(batch)
    )
    warehouse.replace_partitions(MISSING_SESSION_ID_TABLE, rebalance(missing_id_rows))

    incoming = filter_not_null(activity, "SessionID").withColumns(
        {"first_seen_week": utc_week("landed_at"), "is_new": F.lit(True)}
    )
    merged = _resolve_current_records(incoming)
    warehouse.recover(SESSIONS_TABLE)
    if warehouse.exists(SESSIONS_TABLE):
        merged = _merge_affected_partitions(
            warehouse.read(SESSIONS_TABLE, merged.schema), incoming
        )
    with scoped_settings(warehouse.spark, _COMPRESSION_CONF):
        warehouse.replace_partitions(SESSIONS_TABLE, merged)


def read_current_sessions(warehouse: Warehouse) -> DataFrame:
    """Read the sessions table without its internal merge columns."""
    return warehouse.read(SESSIONS_TABLE).select(*ACTIVITY_COLUMNS, "landed_at")


def _merge_affected_partitions(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the merged rows for partitions with new or redelivered sessions.

    Partitions are identified using ID hashes, which are smaller than the IDs. A hash collision only
    selects an extra partition, whose sessions have no incoming duplicates and remain unchanged.
    """
    id_hash = F.xxhash64("SessionID").alias("id_hash")
    incoming_hashes = incoming.select(id_hash).distinct()
    matched = existing.select(id_hash, "first_seen_week").join(
        incoming_hashes, "id_hash", "left_semi"
    )
    weeks = union_by_name(df.select("first_seen_week") for df in (matched, incoming))
    affected = existing.filter(date_partition_filter(weeks, "first_seen_week"))
    raw_columns = {name: F.col("raw")[name] for name in _CLEANED_FIELDS} | {
        "is_new": F.lit(False)
    }
    return _resolve_current_records(
        union_by_name([incoming, affected.withColumns(raw_columns)])
    )


def _resolve_current_records(candidates: DataFrame) -> DataFrame:
    """Deduplicate and clean sessions. Existing ones keep their week; new ones use their earliest."""
    partition_week = F.min(F.struct("is_new", "first_seen_week"))["first_seen_week"]
    records = deduplicate_sessions(candidates, partition_week.alias("first_seen_week"))
    return clean_activities(records.withColumn("raw", F.struct(*_CLEANED_FIELDS)))
