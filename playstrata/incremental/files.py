"""Incrementally ingest new files into bronze and propagate their records to silver and gold.

Each bronze write commits its source file paths atomically with its rows. The ledger therefore stays
consistent after any interruption, and full and incremental runs can be interleaved.
Files are loaded regardless of age, and no step holds the full path history in memory.
"""

from collections.abc import Iterator
from dataclasses import replace
from itertools import islice

from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from playstrata.plans import bronze, gold, silver
from playstrata.schemas import DATASETS, Dataset
from playstrata.sources.landing import (
    SOURCE_NAME_KEY,
    list_deliveries,
    read_landing,
    small_file_scans,
)
from playstrata.sources.scratch import materialize, scratch_folder, working_folder
from playstrata.sources.storage import Folder
from playstrata.sources.warehouse import Warehouse

FILES_PER_BATCH = 100_000

_FOLDERS_PER_LISTING = 32


def catch_up(warehouse: Warehouse, landing: str, run_id: int = 1) -> None:
    """Update all seven tables to match a full refresh, without rereading old activity.

    Gold stores totals per game, so earlier activity is attributed to late-arriving games.
    """
    load_new_files(warehouse, landing, run_id)
    silver.catch_up(warehouse)
    gold.catch_up(warehouse)


def load_new_files(
    warehouse: Warehouse,
    landing: str,
    run_id: int = 1,
    files_per_batch: int = FILES_PER_BATCH,
) -> None:
    """Load each landed file missing from its bronze table's ledger, regardless of folder date.

    Tables created here include ``source_path`` and ``run`` columns. Tables created by a full load
    keep their existing schema.
    """
    if warehouse.transactional:
        raise ValueError(
            "Only tables of plain files keep a ledger; load this one with a stream"
        )
    with small_file_scans(warehouse.spark), working_folder(warehouse.spark):
        for dataset in DATASETS:
            if not warehouse.exists(bronze.get_table(dataset)):
                _load_files(warehouse, landing, dataset, run_id, locations=None)
                continue
            new_files = _list_new_files(warehouse, landing, dataset)
            while locations := list(islice(new_files, files_per_batch)):
                _load_files(warehouse, landing, dataset, run_id, locations)


def _list_new_files(
    warehouse: Warehouse, landing: str, dataset: Dataset
) -> Iterator[str]:
    spark = warehouse.spark
    ledger = bronze.read_ledger(warehouse, bronze.get_table(dataset))
    root = Folder(spark, landing) / dataset.folder
    listing_path = scratch_folder(spark, "listing")
    date_folders = [root / name for name in root.subfolders()]
    for start in range(0, len(date_folders), _FOLDERS_PER_LISTING):
        files_df = list_deliveries(
            spark, landing, date_folders[start : start + _FOLDERS_PER_LISTING]
        )
        files_df.write.parquet(listing_path, mode="append")
    if date_folders:
        new_files = materialize(
            spark.read.parquet(listing_path).join(ledger, "source_path", "left_anti")
        )
        yield from (row.location for row in new_files.toLocalIterator())


def _load_files(
    warehouse: Warehouse,
    landing: str,
    dataset: Dataset,
    run_id: int,
    locations: list[str] | None,
) -> None:
    """Append the files at ``locations`` to the dataset's table, or initialize it from all files."""
    table = bronze.get_table(dataset)
    existing_schema = warehouse.read(table).schema if locations else StructType()
    inferred_schema = StructType(
        [field for field in existing_schema if SOURCE_NAME_KEY in field.metadata]
    )
    typed_dataset = replace(dataset, schema=inferred_schema or dataset.schema)
    records = read_landing(
        warehouse.spark, landing, typed_dataset, bronze.PATH_COLUMN, locations
    )
    lineage_columns = {"source_path": F.col(bronze.PATH_COLUMN), "run": F.lit(run_id)}
    missing_columns = set(existing_schema.names or lineage_columns) - set(
        records.columns
    )
    df = records.withColumns(
        {
            name: value
            for name, value in lineage_columns.items()
            if name in missing_columns
        }
    )
    write_table = warehouse.add_batch if locations else warehouse.replace
    write_table(
        table,
        df.drop(bronze.PATH_COLUMN),
        bronze.build_ledger_metadata(records, landing),
    )
