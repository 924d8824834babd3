"""Read corpus tables, each stored as a ``<name>.parquet`` file or folder in the data directory."""

from pyspark.sql import DataFrame, SparkSession

from playstrata.sources.storage import Folder

# Below this size, a table may have too few files and row groups to use all cores.
_SMALL_TABLE_BYTES = 16 * 2**20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, repartitioning it across all cores only if it is small."""
    docs = read_table(spark, data_dir, "documents")
    parallelism = spark.sparkContext.defaultParallelism
    is_small = (
        Folder(spark, f"{data_dir}/documents.parquet").size() < _SMALL_TABLE_BYTES
    )
    return docs.repartition(parallelism, "doc_id") if is_small else docs
