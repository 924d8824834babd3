"""Stateful streaming jobs over raw activity.

Results are independent of arrival order and micro-batch boundaries. No job uses a watermark, which
would drop rows based on what arrived earlier. Each job pre-aggregates before the shuffle, so it
tolerates heavily skewed keys.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from playstrata.functions.hashes import FINGERPRINT_COLUMNS, fingerprint
from playstrata.functions.times import (
    DAY,
    add_seconds,
    parse_time,
    utc_date,
    utc_hour,
    utc_month,
)
from playstrata.operators.rows import filter_not_null, date_partition_filter, rebalance
from playstrata.operators.timing import filter_valid_start_time
from playstrata.schemas import ACTIVITY_FIELDS
from playstrata.sources.scratch import materialize, working_folder
from playstrata.sources.warehouse import Table, Warehouse
from playstrata.streaming.runner import append_to, for_each_batch, upsert_to

DISTINCT_TABLE = Table("bronze", "distinct_activity", ("play_month", "batch"))
HOURLY_TABLE = Table("gold", "hourly_activity", ("play_date",))
REJECTED_TABLE = Table("ops", "set_aside_activity")
OPEN_SESSIONS_TABLE = Table("silver", "open_sessions", ("last_landed_on",))


def start_dedupe(
    warehouse: Warehouse, activity_df: DataFrame, every: str | None = None
) -> list[StreamingQuery]:
    """Deduplicate the activity stream, no matter how far apart duplicates arrive.

    The target table serves as the deduplication state. ``dropDuplicates`` would keep all history in
    the state store and shuffle every duplicate of a record to the same task. Duplicates share a
    start time, so each batch is compared only with fingerprints in its ``play_month`` partitions.
    """
    play_month = utc_month(parse_time("StartTime"))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        metadata_columns = {
            **fingerprint(ACTIVITY_FIELDS),
            "play_month": play_month,
            "batch": F.lit(batch_id),
        }
        deduped_df = batch_df.distinct().withColumns(metadata_columns)
        join_keys = list(FINGERPRINT_COLUMNS)
        with working_folder(warehouse.spark):
            if warehouse.exists(DISTINCT_TABLE):
                deduped_df = materialize(deduped_df)
                partition_filter = date_partition_filter(deduped_df, "play_month") & (
                    F.col("batch") < batch_id
                )
                existing_df = warehouse.read(DISTINCT_TABLE, deduped_df.schema).filter(
                    partition_filter
                )
                # The batch is the small join side, which avoids shuffling existing fingerprints.
                duplicate_keys_df = materialize(
                    existing_df.select(*join_keys).join(
                        deduped_df, join_keys, "left_semi"
                    )
                )
                deduped_df = deduped_df.join(
                    duplicate_keys_df, join_keys, "left_anti"
                ).select(*deduped_df.columns)
            warehouse.replace_partitions(
                DISTINCT_TABLE, rebalance(deduped_df, "play_month")
            )

    projected_df = activity_df.select(*ACTIVITY_FIELDS)
    return [
        for_each_batch(warehouse, DISTINCT_TABLE, projected_df, process_batch, every)
    ]


def start_hourly(
    warehouse: Warehouse,
    activity_df: DataFrame,
    grace_seconds: int = DAY,
    every: str | None = None,
) -> list[StreamingQuery]:
    """Maintain activity counts and totals by start hour and play mode.

    A record is routed to the rejected table instead if its start time cannot be parsed or it
    landed more than ``grace_seconds`` after that time.
    """

    def is_on_time(start: Column) -> Column:
        return (F.col("landed_at") <= add_seconds(start, grace_seconds)).eqNullSafe(
            True
        )

    hourly_df = (
        filter_valid_start_time(activity_df)
        .filter(is_on_time(F.col("StartTime")))
        .groupBy(utc_hour("StartTime").alias("hour_start"), "PlayMode")
        .agg(
            F.count("*").alias("activities"),
            F.sum("ExperiencePoints").alias("experience"),
            F.sum("CurrencySpent").alias("currency_spent"),
        )
        .withColumn("play_date", utc_date("hour_start"))
    )
    rejected_df = activity_df.filter(~is_on_time(parse_time("StartTime")))
    return [
        upsert_to(
            warehouse, HOURLY_TABLE, hourly_df, ["hour_start", "PlayMode"], every
        ),
        append_to(warehouse, REJECTED_TABLE, rejected_df, every),
    ]


def start_open_sessions(
    warehouse: Warehouse, activity_df: DataFrame, every: str | None = None
) -> list[StreamingQuery]:
    """Maintain a table of open sessions, those for which no record has a valid end time.

    Closed sessions stay in the state store so that a late open record cannot reopen them. Closing
    records add no player, game or start time, so most sessions store little more than their ID.
    """
    is_open = ~F.col("closes")
    sessions_df = (
        filter_not_null(activity_df, "SessionID")
        .withColumn("closes", parse_time("EndTime").isNotNull())
        .groupBy("SessionID")
        .agg(
            F.min(F.when(is_open, F.col("PlayerID"))).alias("PlayerID"),
            F.min(F.when(is_open, F.col("GameID"))).alias("GameID"),
            F.min(F.when(is_open, parse_time("StartTime"))).alias("started_at"),
            F.max("landed_at").alias("last_landed"),
            F.count("*").alias("records"),
            F.bool_or("closes").alias("closed"),
        )
        .withColumn("last_landed_on", utc_date("last_landed"))
    )
    return [
        upsert_to(
            warehouse, OPEN_SESSIONS_TABLE, sessions_df, ["SessionID"], every, "closed"
        )
    ]
