"""Catalog registration for tables whose files are managed by the warehouse.

All tables are external, so these operations never modify data files.
"""

from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from playstrata.sources.storage import Folder

_PERSISTENT_COMMENT = "playstrata layer"
_SCRATCH_COMMENT = "playstrata scratch layer"

# Each batch appended to a table version is stored in its own subfolder.
_RECURSIVE_LOOKUP_CLAUSE = "OPTIONS (recursiveFileLookup 'true')"

# Spark's placeholder for null in partition folder names.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def is_available(spark: SparkSession, database: str) -> bool:
    """Return whether the database name is unused or can be reclaimed from a scratch warehouse."""
    catalog = spark.catalog
    return (
        not catalog.databaseExists(database)
        or catalog.getDatabase(database).description == _SCRATCH_COMMENT
    )


def claim_database(
    spark: SparkSession, database: str, location: Folder, is_scratch: bool
) -> None:
    """Register ``database`` at ``location``, reclaiming it from a scratch warehouse if needed."""
    comment = _sql_literal(_SCRATCH_COMMENT if is_scratch else _PERSISTENT_COMMENT)
    path = _sql_literal(str(location))
    if not spark.catalog.databaseExists(database):
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {database} COMMENT {comment} LOCATION {path}"
        )
        return
    existing = spark.catalog.getDatabase(database)
    if existing.locationUri in (str(location), location.uri):
        return
    if existing.description != _SCRATCH_COMMENT:
        raise ValueError(
            f"Database {database} belongs to {existing.locationUri}; "
            f"give the warehouse at {location.parent} a prefix of its own"
        )
    for table in spark.sql(f"SHOW TABLES IN {database}").collect():
        if not table.isTemporary:
            _drop_table(spark, f"{database}.{table.tableName}")
    spark.sql(f"ALTER DATABASE {database} SET LOCATION {path}")
    if not is_scratch:
        spark.sql(f"COMMENT ON DATABASE {database} IS {comment}")


def create_or_update_table(
    spark: SparkSession,
    name: str,
    location: Folder,
    table_format: str,
    schema: StructType,
    partition_by: Sequence[str],
    written_partitions: Sequence[str] | None = None,
) -> None:
    """Register a table of plain files, or sync its location, schema and partitions with them.

    If ``written_partitions`` lists the newly written partition folders, only those partitions are
    added to an existing table.
    """
    column_types = {field.name: field.dataType.simpleString() for field in schema}
    table_exists = spark.catalog.tableExists(name)
    if table_exists:
        set_table_location(spark, name, location)
        if dict(spark.table(name).dtypes) != column_types:
            _drop_table(spark, name)
            table_exists = False
    if not table_exists:
        layout_clause = (
            f"PARTITIONED BY ({', '.join(partition_by)})"
            if partition_by
            else _RECURSIVE_LOOKUP_CLAUSE
        )
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({schema.toNullable().toDDL()}) "
            f"USING {table_format} {layout_clause} LOCATION {_sql_literal(str(location))}"
        )
    if partition_by and (written_partitions is None or not table_exists):
        spark.catalog.recoverPartitions(name)
    elif written_partitions:
        partitions = " ".join(
            _partition_clause(location, folder) for folder in written_partitions
        )
        spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {partitions}")


def register_existing_table(
    spark: SparkSession,
    name: str,
    location: Folder,
    table_format: str,
    versioned: bool = False,
) -> None:
    """Register a table if absent, inferring its schema and partitioning from the stored files."""
    options = _RECURSIVE_LOOKUP_CLAUSE if versioned else ""
    path = _sql_literal(str(location))
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} USING {table_format} {options} LOCATION {path}"
    )


def set_table_location(spark: SparkSession, name: str, location: Folder) -> None:
    """Atomically point a table at ``location`` so that new readers see its current files."""
    _require_external(spark, name)
    spark.sql(f"ALTER TABLE {name} SET LOCATION {_sql_literal(str(location))}")


def _partition_clause(location: Folder, folder: str) -> str:
    pairs = (part.split("=", 1) for part in folder.split("/"))
    partition_spec = (
        f"{column} = {'null' if value == _NULL_PARTITION else _sql_literal(unquote(value))}"
        for column, value in pairs
    )
    return f"PARTITION ({', '.join(partition_spec)}) LOCATION {_sql_literal(str(location / folder))}"


def _drop_table(spark: SparkSession, name: str) -> None:
    _require_external(spark, name)
    spark.sql(f"DROP TABLE {name}")


def _require_external(spark: SparkSession, name: str) -> None:
    if spark.catalog.getTable(name).tableType != "EXTERNAL":
        raise ValueError(
            f"{name} is managed by the catalog, so it cannot be registered anew"
        )


def _sql_literal(text: str) -> str:
    escaped = text.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"
