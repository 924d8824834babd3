"""Warehouse tables, accessible by catalog name or by path."""

import logging
import threading
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from playstrata.session import WRITE_SETTINGS, scoped_settings, run_concurrently
from playstrata.sources import catalog
from playstrata.sources.scratch import scratch_folder
from playstrata.sources.storage import Folder

logger = logging.getLogger(__name__)

# The three medallion layers, plus a database for logs, audits and quarantined records.
LAYERS = ("bronze", "silver", "gold", "ops")

# Formats that manage their own schema and partition metadata, and commit atomically.
TRANSACTIONAL_FORMATS = ("delta",)

# Callback that writes metadata to the given folder, committed atomically with the data.
Note = Callable[[Folder], object]


@dataclass(frozen=True)
class Table:
    """A warehouse table definition: layer, name and partition columns."""

    layer: str
    name: str
    partition_by: tuple[str, ...] = ()


class Warehouse:
    """A warehouse with one database per layer and each table at ``<root>/<layer>/<table>``.

    Every write registers its table, so it is immediately queryable with SQL. ``prefix`` is
    prepended to database names so that several warehouses can share a catalog. The database names
    of a ``scratch`` warehouse can be reclaimed by the next warehouse that needs them. Concurrent
    writes to the same table are not supported.

    Overwriting an unpartitioned, non-transactional table creates a new numbered version, so active
    readers keep their snapshot. Versions older than the latest ``keep_versions`` are expired.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        table_format: str = "parquet",
        prefix: str = "",
        scratch: bool = False,
        keep_versions: int = 2,
    ) -> None:
        if keep_versions < 1:
            raise ValueError("At least the current version must be kept")
        self.spark = spark
        self.root = Folder(spark, root)
        self.table_format = table_format
        self.prefix = prefix
        self.scratch = scratch
        self.transactional = table_format in TRANSACTIONAL_FORMATS
        self.keep_versions = keep_versions
        self._own_versions: set[str] = set()
        self._queried_parts: dict[str, str] = {}
        self._schemas: dict[Table, StructType] = {}
        self._catalog_lock = threading.Lock()

    def name(self, table: Table) -> str:
        """Return the table's qualified catalog name."""
        return f"{self.prefix}{table.layer}.{table.name}"

    def location(self, table: Table) -> Folder:
        """Return the table's current data folder: its latest version, if it is versioned."""
        return (self.versions(table) or [self._home(table)])[-1]

    def versions(self, table: Table) -> list[Folder]:
        """Return the table's stored versions, oldest first."""
        return self._home(table).numbered()

    def parts(self, table: Table) -> list[Folder]:
        """Return the current version, if any, followed by the batches appended to it."""
        return [
            part
            for latest in self.versions(table)[-1:]
            for part in (latest, *latest.numbered())
        ]

    def tables(self) -> list[Table]:
        """List all stored tables, without partitioning information."""
        return [
            Table(layer, name)
            for layer in LAYERS
            for name in (self.root / layer).subfolders()
        ]

    def checkpoint(self, table: Table) -> Folder:
        """Return the checkpoint location of the streaming query that writes the table."""
        return self.root / f"_checkpoints/{table.layer}/{table.name.lower()}"

    def exists(self, table: Table) -> bool:
        """Return whether the table exists in storage."""
        return self._home(table).exists()

    def read(self, table: Table, schema: StructType | None = None) -> DataFrame:
        """Read a table by path, bypassing the catalog."""
        reader = self.spark.read.format(self.table_format)
        schema = schema or self._schemas.get(table)
        if schema and not self.transactional:
            reader = reader.schema(schema)
        versions = self.versions(table)
        location = str(versions[-1] if versions else self._home(table))
        df = reader.load(location, recursiveFileLookup=bool(versions))
        logger.info("Read %s from %s", self.name(table), location)
        return df

    def read_or_empty(self, table: Table, schema: StructType) -> DataFrame:
        """Read a table, or return an empty DataFrame with ``schema`` if it does not exist."""
        if self.exists(table):
            return self.read(table, schema)
        return self.spark.createDataFrame([], schema).limit(0)

    def replace(
        self, table: Table, df: DataFrame, metadata_writer: Note | None = None
    ) -> int:
        """Overwrite a table and return the row count. A failed write preserves the existing data.

        For versioned tables, ``metadata_writer`` stores metadata with the new version.
        """
        table_root = self._home(table)
        if self.transactional:
            row_count = self._write(
                table, df, table_root, "overwrite", overwriteSchema="true"
            )
        elif table.partition_by:
            self.recover(table)
            with table_root.replacement() as staging:
                row_count = self._write(table, df, staging, "errorifexists")
        else:
            row_count = self._write_numbered(table, df, table_root, metadata_writer)
            self._own_versions.add(str(self.location(table)))
        self._publish(table, df.schema, row_count)
        self.expire(table, self.keep_versions)
        return row_count

    def replace_all(
        self,
        tables: Mapping[Table, DataFrame],
        metadata_writers: Mapping[Table, Note] | None = None,
    ) -> dict[str, int]:
        """Overwrite independent tables concurrently and return row counts by table name."""
        get_metadata_writer = (metadata_writers or {}).get
        jobs = [
            partial(self.replace, table, tables[table], get_metadata_writer(table))
            for table in tables
        ]
        with scoped_settings(self.spark, WRITE_SETTINGS):
            counts = run_concurrently(self.spark, jobs)
        return {table.name: count for table, count in zip(tables, counts, strict=True)}

    def add_batch(
        self, table: Table, df: DataFrame, metadata_writer: Note | None = None
    ) -> int:
        """Atomically append rows and metadata to the current version; return the row count."""
        if not self.versions(table):
            raise ValueError(f"{self.name(table)} has no version to add a batch to")
        row_count = self._write_numbered(
            table, df, self.location(table), metadata_writer
        )
        return self._publish(table, df.schema, row_count)

    def derived_from(self, source: Table) -> Note:
        """Return a callback that marks current ``source`` data as processed for :meth:`follow`."""
        markers = [self._origin(source, part) for part in self.parts(source)[-1:]]
        return lambda metadata_folder: [
            (metadata_folder / marker).create() for marker in markers
        ]

    def follow(
        self, source: Table, target: Table, transform: Callable[[DataFrame], DataFrame]
    ) -> int:
        """Apply ``transform`` to unprocessed ``source`` batches and append them to ``target``.

        If the target was not derived from the current source version, it is fully rebuilt instead.
        Returns the number of rows written.
        """
        parts = self.parts(source)
        metadata_writer = self.derived_from(source)
        markers = {
            name
            for latest in self.parts(target)[-1:]
            for name in get_metadata_folder(latest).subfolders()
        }
        offsets = [
            offset
            for offset, part in enumerate(parts, 1)
            if self._origin(source, part) in markers
        ]
        if not offsets:
            return self.replace(target, transform(self.read(source)), metadata_writer)
        if not (pending_paths := [str(part) for part in parts[offsets[0] :]]):
            return 0
        return self.add_batch(
            target,
            transform(self.spark.read.load(pending_paths, self.table_format)),
            metadata_writer,
        )

    def expire(self, table: Table, keep: int) -> None:
        """Delete versions written by this instance that are older than the latest ``keep``.

        Versions from earlier runs are never deleted here; use :meth:`expired` to list them.
        """
        for version in self.versions(table)[:-keep]:
            if str(version) in self._own_versions:
                version.remove()
                self._own_versions.remove(str(version))

    def expired(self, table: Table, keep: int) -> list[Folder]:
        """List the table's versions older than the latest ``keep`` and its archived partitions."""
        return [*self.versions(table)[:-keep], *self._home(table).set_aside()]

    def replace_partitions(
        self, table: Table, df: DataFrame, even_if_empty: Sequence[str] = ()
    ) -> int:
        """Overwrite the partitions present in ``df``, leaving all other files untouched.

        For tables with a single partition column, ``even_if_empty`` lists date or numeric
        partition values to overwrite even if ``df`` has no rows for them.

        For non-transactional formats, Spark's built-in overwrite deletes each partition before
        moving in its replacement, so a crash in between would lose data. Here, :meth:`recover`
        completes an interrupted commit.
        """
        if not table.partition_by:
            raise ValueError(f"{self.name(table)} has no partitions")
        table_root = self._home(table)
        levels = len(table.partition_by)
        if self.transactional:
            options = {"partitionOverwriteMode": "dynamic"}
            if even_if_empty:
                values = ", ".join(map(repr, even_if_empty))
                options = {"replaceWhere": f"{table.partition_by[0]} IN ({values})"}
            row_count = self._write(table, df, table_root, "overwrite", **options)
            return self._publish(table, df.schema, row_count)
        self.recover(table)
        with table_root.partial_replacement(levels) as staging:
            row_count = self._write(table, df, staging, "errorifexists")
            for value in even_if_empty:
                (staging / f"{table.partition_by[0]}={value}").create()
            partitions = staging.descendants(levels)
        return self._publish(table, df.schema, row_count, partitions)

    def recover(self, table: Table) -> None:
        """Complete a :meth:`replace_partitions` commit that was interrupted by a crash.

        Overwrites do this automatically. A writer that first reads the table must call this
        before reading.
        """
        if table.partition_by and not self.transactional:
            recovered = self._home(table).recover(len(table.partition_by))
            if recovered and self.spark.catalog.tableExists(self.name(table)):
                self.spark.catalog.recoverPartitions(self.name(table))

    def append(self, table: Table, df: DataFrame) -> int:
        """Append rows to a table, as a batch if it is versioned, and return the row count."""
        if self.versions(table):
            return self.add_batch(table, df)
        row_count = self._write(table, df, self._home(table), "append")
        return self._publish(table, df.schema, row_count)

    def register(
        self, table: Table, schema: StructType, partitions: Sequence[str] | None = None
    ) -> None:
        """Register a table in the catalog, or update its entry with all or the given partitions."""
        catalog_args = (
            self.spark,
            self.name(table),
            self.location(table),
            self.table_format,
        )
        self._claim_database(table.layer)
        self._schemas[table] = schema
        if self.transactional:
            catalog.register_existing_table(*catalog_args)
        else:
            catalog.create_or_update_table(
                *catalog_args, schema, table.partition_by, partitions
            )

    def sql(self, query: str, **parameters: object) -> DataFrame:
        """Run SQL against the latest data in all layers, whichever job or stream wrote it.

        A versioned table's file listing is refreshed only when the table has changed.
        """
        for table in self.tables():
            self._adopt(table)
        return self.spark.sql(query, args=parameters)

    def _home(self, table: Table) -> Folder:
        """Return the table's root folder, lowercased to match its catalog entry."""
        return self.root / f"{table.layer}/{table.name.lower()}"

    def _origin(self, source: Table, part: Folder) -> str:
        return "from" + str(part).removeprefix(str(self._home(source))).replace(
            "/", "-"
        )

    def _adopt(self, table: Table) -> None:
        name, parts = self.name(table), self.parts(table)
        self._claim_database(table.layer)
        if not self.spark.catalog.tableExists(name):
            self._enter(table, versioned=bool(parts))
        elif not parts:
            self.spark.catalog.refreshTable(name)
        elif str(parts[-1]) not in {self._queried_parts.get(name), *self._own_versions}:
            catalog.set_table_location(self.spark, name, parts[0])
        if parts:
            self._queried_parts[name] = str(parts[-1])

    def _enter(self, table: Table, versioned: bool) -> None:
        name = self.name(table)
        catalog.register_existing_table(
            self.spark, name, self.location(table), self.table_format, versioned
        )
        is_partitioned = any(
            column.isPartition for column in self.spark.catalog.listColumns(name)
        )
        if is_partitioned and not self.transactional:
            self.spark.catalog.recoverPartitions(name)

    def _write(
        self, table: Table, df: DataFrame, target: Folder, mode: str, **options: str
    ) -> int:
        observation = Observation()
        writer = df.observe(observation, F.count("*").alias("rows")).write
        with scoped_settings(df.sparkSession, WRITE_SETTINGS):
            writer.save(
                str(target),
                self.table_format,
                mode,
                list(table.partition_by),
                **options,
            )
        return observation.get["rows"]

    def _write_numbered(
        self, table: Table, df: DataFrame, target: Folder, metadata_writer: Note | None
    ) -> int:
        with target.next_numbered(self.root / f"{table.layer}/_staging") as staging:
            row_count = self._write(table, df, staging, "errorifexists")
            if metadata_writer:
                metadata_writer(get_metadata_folder(staging))
        return row_count

    def _publish(
        self,
        table: Table,
        schema: StructType,
        row_count: int,
        partitions: list[str] | None = None,
    ) -> int:
        self.register(table, schema, partitions)
        logger.info("Wrote %d rows to %s", row_count, self.name(table))
        return row_count

    def _claim_database(self, layer: str) -> None:
        with self._catalog_lock:
            catalog.claim_database(
                self.spark, self.prefix + layer, self.root / layer, self.scratch
            )


def create_scratch_warehouse(spark: SparkSession, keep_versions: int = 2) -> Warehouse:
    """Create an empty warehouse in the shared scratch folder.

    Database names are unprefixed unless a persistent warehouse uses them in the same catalog.
    """
    prefix = (
        ""
        if all(catalog.is_available(spark, layer) for layer in LAYERS)
        else "scratch_"
    )
    root = scratch_folder(spark, "warehouse")
    return Warehouse(
        spark, root, prefix=prefix, scratch=True, keep_versions=keep_versions
    )


def get_metadata_folder(part: Folder) -> Folder:
    """Return the metadata folder of a version or batch, which is hidden from data readers."""
    return part / "_notes"
