"""Helpers to start and await streaming queries that write to the warehouse.

Each query is checkpointed in the warehouse under its table name, so a restart resumes from that
checkpoint. ``every`` is a trigger interval such as ``"1 minute"``; without one, the query
processes all available data and stops.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from playstrata.operators.rows import date_partition_filter, rebalance, union_by_name
from playstrata.session import WRITE_SETTINGS, scoped_settings
from playstrata.sources.scratch import materialize, materialize_steps, working_folder
from playstrata.sources.warehouse import Table, Warehouse

# Use RocksDB to keep state that never expires on disk, and checkpoint only its changelog.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count would cost an extra lookup per write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def append_to(
    warehouse: Warehouse, table: Table, stream_df: DataFrame, every: str | None
) -> StreamingQuery:
    """Append a stream to a table with exactly-once semantics. It must be the only writer."""
    # File sink readers only see files in the metadata log, so pre-existing rows would be hidden.
    has_log = (
        warehouse.transactional
        or (warehouse.location(table) / "_spark_metadata").exists()
    )
    if warehouse.exists(table) and not (
        has_log and warehouse.checkpoint(table).exists()
    ):
        raise ValueError(
            f"{warehouse.name(table)} already holds rows that no stream wrote"
        )
    writer = stream_df.writeStream.format(warehouse.table_format).partitionBy(
        *table.partition_by
    )
    query = _start(
        warehouse, table, writer.option("path", str(warehouse.location(table))), every
    )
    warehouse.register(table, stream_df.schema)
    return query


def for_each_batch(
    warehouse: Warehouse,
    table: Table,
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, int], object],
    every: str | None,
) -> StreamingQuery:
    """Pass each micro-batch's new or updated rows to ``write_batch``, which must be idempotent."""
    # Without a checkpoint, batch IDs restart at 0 and would overwrite data stored under those IDs.
    if warehouse.exists(table) and not warehouse.checkpoint(table).exists():
        raise ValueError(
            f"{warehouse.name(table)} holds rows, but its stream has no checkpoint"
        )
    writer = stream_df.writeStream.outputMode("update").foreachBatch(write_batch)
    return _start(warehouse, table, writer, every)


def upsert_to(
    warehouse: Warehouse,
    table: Table,
    stream_df: DataFrame,
    keys: Sequence[str],
    every: str | None,
    delete_flag_col: str | None = None,
) -> StreamingQuery:
    """Upsert the output of a streaming aggregation into a table, matching rows on ``keys``.

    A row whose boolean column ``delete_flag_col`` is true deletes its key from the table instead.
    The table must be partitioned by a single date column. Each micro-batch rewrites only the
    partitions that gain or lose a row, and reads only the key columns of the others.
    """
    (partition_col,) = table.partition_by

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        warehouse.recover(table)
        with working_folder(warehouse.spark):
            # Materialize the batch to move it out of the streaming session, where AQE is disabled.
            changes_df = materialize_steps(warehouse.spark, lambda: batch_df)
            upserts_df = (
                changes_df.filter(~F.col(delete_flag_col)).drop(delete_flag_col)
                if delete_flag_col
                else changes_df
            )
            target_df = warehouse.read_or_empty(table, upserts_df.schema)
            join_condition = [
                target_df[key].eqNullSafe(changes_df[key]) for key in keys
            ]
            outdated_df = target_df.join(changes_df, join_condition, "left_semi")
            dates_df = materialize(
                union_by_name(
                    [
                        outdated_df.select(partition_col),
                        upserts_df.select(partition_col),
                    ]
                ).distinct()
            )
            unchanged_df = target_df.filter(
                date_partition_filter(dates_df, partition_col)
            ).join(changes_df, join_condition, "left_anti")
            affected_partitions = [
                row[0]
                for row in dates_df.select(
                    F.col(partition_col).cast("string")
                ).collect()
            ]
            merged_df = rebalance(
                union_by_name([upserts_df, unchanged_df]), partition_col
            )
            warehouse.replace_partitions(
                table, merged_df, even_if_empty=affected_partitions
            )

    return for_each_batch(warehouse, table, stream_df, upsert_batch, every)


def await_termination(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    active_queries = list(queries)
    try:
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]
    finally:
        for query in active_queries:
            query.stop()


def _start(
    warehouse: Warehouse, table: Table, writer: DataStreamWriter, every: str | None
) -> StreamingQuery:
    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = writer.option("checkpointLocation", str(warehouse.checkpoint(table)))
    with scoped_settings(warehouse.spark, _STATE_SETTINGS | WRITE_SETTINGS):
        return writer.trigger(**trigger).start()
