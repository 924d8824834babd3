"""Bronze layer: ingest all raw records from the landing zone unchanged."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from playstrata.schemas import DATASETS, GAMES, PLAYERS, Dataset
from playstrata.sources.inference import with_inferred_schemas
from playstrata.sources.landing import (
    list_source_paths,
    read_file_table,
    read_landing,
    small_file_scans,
)
from playstrata.sources.warehouse import Note, Table, Warehouse, get_metadata_folder

# Holds each row's file path during ingestion, since a source field may be named ``source_path``.
PATH_COLUMN = "_playstrata_path"

_LOADED_FILES_KEY = "loaded_files"


def get_table(dataset: Dataset) -> Table:
    """Return the bronze table that a dataset is loaded into."""
    return Table("bronze", dataset.table_name)


GAMES_TABLE = get_table(GAMES)
ACTIVITY_TABLE = get_table(PLAYERS)
TABLES = (GAMES_TABLE, ACTIVITY_TABLE)


def run(
    warehouse: Warehouse,
    landing_path: str,
    datasets: Sequence[Dataset] = DATASETS,
    *,
    infer_schema: bool = False,
    keep_source_path: bool = False,
) -> dict[str, int]:
    """Overwrite the bronze tables with a full load of the landing zone; return their row counts.

    With ``infer_schema``, schemas are inferred in an extra pass over all files. Each table stores
    a ledger of loaded files (see :func:`read_ledger`), from which incremental loads resume.
    """
    spark = warehouse.spark
    tables = {}
    metadata_writers = {}
    with small_file_scans(spark):
        if infer_schema:
            datasets = with_inferred_schemas(
                datasets, read_file_table(spark, landing_path)
            )
        for dataset in datasets:
            records = read_landing(spark, landing_path, dataset, PATH_COLUMN)
            metadata_writers[get_table(dataset)] = build_ledger_metadata(
                records, landing_path
            )
            if not keep_source_path:
                records = records.drop(PATH_COLUMN)
            elif "source_path" not in map(str.lower, records.columns):
                records = records.withColumnRenamed(PATH_COLUMN, "source_path")
            tables[get_table(dataset)] = records
        return warehouse.replace_all(tables, metadata_writers)


def build_ledger_metadata(records: DataFrame, landing_path: str) -> Note:
    """Return a callback that writes the source file paths of ``records`` as table metadata."""
    return lambda metadata_dir: list_source_paths(records, landing_path).write.parquet(
        str(metadata_dir / _LOADED_FILES_KEY)
    )


def read_ledger(warehouse: Warehouse, table: Table) -> DataFrame:
    """Return the ``source_path`` of every file loaded into a bronze table."""
    ledger_paths = [
        get_metadata_folder(part) / _LOADED_FILES_KEY for part in warehouse.parts(table)
    ]
    if not ledger_paths or not ledger_paths[0].exists():
        raise ValueError(
            f"{warehouse.name(table)} has no ledger of files; load it in full first"
        )
    return warehouse.spark.read.schema("source_path string").parquet(
        *map(str, ledger_paths)
    )
