"""I/O for the landing folder, where deliveries arrive as ``<Dataset>/<date>/<name>.json``.

Landed files have two representations: the folder itself, which Spark's JSON source loads, and a
*file table* with one ``(path, landed_at, body)`` row per file, which audits use.
``read_file_table`` and ``write_files`` convert between the two.

Spark skips names that start with ``_`` or ``.``, and Hadoop rejects colons. To let any path
round-trip, ``write_files`` percent-encodes unsafe names and prefixes them with a marker. Unmarked
names, such as those written directly by a source, are read unchanged.
"""

import functools
import logging
import posixpath
import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from playstrata.functions.json_text import STRICT_JSON_OPTIONS, is_blank, parse_records
from playstrata.functions.measures import sum_or_zero
from playstrata.schemas import DATASETS, Dataset
from playstrata.session import SMALL_FILE_SETTINGS, parallelism, scoped_settings
from playstrata.sources.scratch import scratch_folder
from playstrata.sources.storage import Folder, literal_glob
from playstrata.sources.tables import FILE_STREAM_OPTIONS

logger = logging.getLogger(__name__)

_FOLDERS = "|".join(dataset.folder for dataset in DATASETS)
_DELIVERY_PATH = rf"^({_FOLDERS})/[^/]+/[^/]*\.json\z"
_FILE_URI = "_metadata.file_path"
_ENCODED_MARKER = "~encoded~"

# Column in which Spark's JSON source stores the raw text of a file that it cannot parse.
CORRUPT_FIELD = "_corrupt_record"

# Metadata key for an inferred column's original field name in the source files.
SOURCE_NAME_KEY = "landed_name"

# Executors list a folder tree in parallel, whereas a glob is expanded one folder at a time.
_LIST_OPTIONS = {"recursiveFileLookup": "true", "pathGlobFilter": "*.json"}
_READ_OPTIONS = _LIST_OPTIONS | STRICT_JSON_OPTIONS


def small_file_scans(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager that tunes scans for large numbers of small files."""
    listing_settings = {
        # Even a few date folders hold too many files to list sequentially.
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "4",
        # By default a stream launches one listing task per new file.
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            parallelism(spark)
        ),
    }
    return scoped_settings(spark, SMALL_FILE_SETTINGS | listing_settings)


def dataset_from_path(path: Column | str) -> Column:
    """Extract the dataset folder from a relative path; null if it is outside the landing layout."""
    return F.nullif(F.regexp_extract(path, _DELIVERY_PATH, 1), F.lit(""))


def filter_delivered_files(files: DataFrame) -> DataFrame:
    """Filter a file table to paths that match the landing layout and add a ``dataset`` column."""
    return files.withColumn("dataset", dataset_from_path("path")).filter(
        F.col("dataset").isNotNull()
    )


def read_landing(
    spark: SparkSession,
    landing_dir: str,
    dataset: Dataset,
    path_column: str = "source_path",
    locations: Sequence[str] | None = None,
) -> DataFrame:
    """Read a dataset's landed records, with each file's relative path in ``path_column``.

    Only the first JSON value in a file is read. A corrupt file yields one all-null row and a blank
    file yields none. Given ``locations`` from :func:`list_deliveries`, only those files are read.
    """
    paths = [*map(literal_glob, locations or [f"{landing_dir}/{dataset.folder}"])]
    with small_file_scans(spark):
        if not any(SOURCE_NAME_KEY in field.metadata for field in dataset.schema):
            reader = spark.read.options(multiLine=True, **_READ_OPTIONS).schema(
                dataset.schema
            )
            return _filter_delivery_rows(reader.json(paths), landing_dir, path_column)
        # Bypass the JSON source for inferred schemas: it rejects names that differ only in case,
        # and rereads the file for every number in a string column and every corrupt row.
        files = _filter_delivery_rows(
            spark.read.load(paths, "binaryFile", **_LIST_OPTIONS), landing_dir
        )
    body = F.col("content").cast("string")
    path = F.col("source_path").alias(path_column)
    return files.filter(~is_blank(body)).select(
        F.inline(_parse_records(body, dataset.schema)), path
    )


def list_deliveries(
    spark: SparkSession, landing_dir: str, folders: Sequence[Folder]
) -> DataFrame:
    """List each file's ``location`` and ``source_path`` in the date folders without opening it."""
    with small_file_scans(spark):
        paths = [literal_glob(str(folder)) for folder in folders]
        files = spark.read.load(paths, "binaryFile", **_LIST_OPTIONS)
    return _filter_delivery_rows(files, landing_dir).select(
        F.col("path").alias("location"), "source_path"
    )


def list_source_paths(records: DataFrame, landing_dir: str) -> DataFrame:
    """List each input ``source_path`` of a :func:`read_landing` result without opening files."""
    input_files = pa.table({"uri": pa.array(records.inputFiles(), pa.string())})
    files = records.sparkSession.createDataFrame(input_files).coalesce(
        input_files.num_rows // 1_000_000 + 1
    )
    return _filter_delivery_rows(files, landing_dir, uri="uri").select("source_path")


def list_hidden_deliveries(spark: SparkSession, landing_dir: str) -> list[str]:
    """List delivery paths that Spark skips because a segment starts with ``_`` or ``.``."""
    root = Folder(spark, landing_dir)
    patterns = ("*/[_.]*.json", "[_.]*/*.json")
    globs = (
        f"{dataset.folder}/{pattern}" for dataset in DATASETS for pattern in patterns
    )
    return sorted({path for glob in globs for path in root.matches(glob)})


def stream_landing(
    spark: SparkSession, landing_dir: str, dataset: Dataset
) -> DataFrame:
    """Stream the same rows as :func:`read_landing` as files arrive."""
    reader = spark.readStream.options(
        multiLine=True, **_READ_OPTIONS, **FILE_STREAM_OPTIONS
    )
    records = reader.schema(dataset.schema).json(f"{landing_dir}/{dataset.folder}")
    return _filter_delivery_rows(records, landing_dir)


def parse_landed_records(files: DataFrame, dataset: Dataset) -> DataFrame:
    """Parse a file table into the same records as :func:`read_landing`, with ``landed_at``."""
    body = F.col("body")
    return files.filter(
        (dataset_from_path("path") == dataset.folder) & ~is_blank(body)
    ).select(F.inline(_parse_records(body, dataset.schema)), "landed_at")


def read_file_table(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Read a landing folder as a file table. Spark's file scan skips zero-byte files."""
    with small_file_scans(spark):
        files = (
            spark.read.format("binaryFile")
            .option("recursiveFileLookup", True)
            .load(landing_dir)
        )
    relative_path = F.regexp_replace(
        _FILE_URI, f"{_root_pattern(spark, landing_dir)}/", ""
    )
    return files.select(
        _decode_path(relative_path).alias("path"),
        F.col("modificationTime").alias("landed_at"),
        F.col("content").cast("string").alias("body"),
    )


def write_files(files: DataFrame, landing_dir: str) -> int:
    """Write each row of a file table to its path under ``landing_dir``; return the file count.

    Spark's writers cannot set file names, so executors write through Arrow. Each file is moved
    into place when complete, which is safe for both task retries and streaming readers.
    """
    root = Folder(files.sparkSession, landing_dir)
    for dataset in DATASETS:
        (root / dataset.folder).create()
    uri = re.sub(r"^s3[an]:", "s3:", root.uri)

    def encode_segment(segment: str) -> str:
        is_safe = quote(segment) == segment and not segment.startswith(
            ("_", ".", _ENCODED_MARKER)
        )
        return segment if is_safe else _ENCODED_MARKER + quote(segment)

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base_path = FileSystem.from_uri(uri)
        create_folder = functools.cache(filesystem.create_dir)
        for batch in batches:
            for path, body in zip(
                batch["path"].to_pylist(), batch["body"], strict=True
            ):
                target_path = "/".join(
                    [base_path, *map(encode_segment, path.split("/"))]
                )
                folder = posixpath.dirname(target_path)
                temp_path = f"{folder}/.{uuid.uuid4().hex}"
                create_folder(folder)
                with filesystem.open_output_stream(temp_path) as stream:
                    stream.write(body.as_buffer())
                filesystem.move(temp_path, target_path)
            yield pa.record_batch({"files": [batch.num_rows]})

    batch_counts = files.select("path", "body").mapInArrow(
        write_batches, "files bigint"
    )
    file_count = batch_counts.agg(sum_or_zero("files")).first()[0]
    logger.info("Wrote %d files to %s", file_count, root)
    return file_count


def create_scratch_landing(files: DataFrame) -> str:
    """Write a file table to a new landing folder in the shared working folder; return its path."""
    landing_dir = scratch_folder(files.sparkSession, "landing")
    write_files(files, landing_dir)
    return landing_dir


def _to_source_schema(schema: StructType) -> StructType:
    """Return the schema with the original field names used in the source files."""
    names = (field.metadata.get(SOURCE_NAME_KEY, field.name) for field in schema)
    return StructType(
        [StructField(name, field.dataType) for name, field in zip(names, schema)]
    )


def _parse_records(body: Column, schema: StructType) -> Column:
    """Parse a non-blank file into the same rows that Spark's JSON source would produce."""
    corrupt_row = F.lit(None).cast(schema)
    if CORRUPT_FIELD in schema.names:
        values = (
            body if name == CORRUPT_FIELD else F.lit(None) for name in schema.names
        )
        corrupt_row = F.struct(*values).cast(schema)
    parsed = F.transform(
        parse_records(body, _to_source_schema(schema)), lambda row: row.cast(schema)
    )
    return F.coalesce(parsed, F.array(corrupt_row))


def _filter_delivery_rows(
    df: DataFrame,
    landing_dir: str,
    path_column: str = "source_path",
    uri: str = _FILE_URI,
) -> DataFrame:
    """Keep rows from files directly under a date folder and add their relative path."""
    delivery_pattern = (
        rf"{_root_pattern(df.sparkSession, landing_dir)}(?:/[^/]++){{3}}\z"
    )
    path = _decode_path(F.substring_index(uri, "/", -3))
    return df.filter(F.col(uri).rlike(delivery_pattern)).withColumn(path_column, path)


def _root_pattern(spark: SparkSession, landing_dir: str) -> str:
    """Build a regex matching the ``landing_dir`` prefix of a file URI, regardless of scheme."""
    return rf"^[^/]*+(?://[^/]*+)?+(?:/[^/]++){{{Folder(spark, landing_dir).depth}}}"


def _decode_path(uri_path: Column) -> Column:
    """Percent-decode part of a file URI, then decode any segments marked as encoded."""

    def decode_segment(segment: Column) -> Column:
        decoded = _percent_decode(F.substr(segment, F.lit(len(_ENCODED_MARKER) + 1)))
        return F.when(segment.startswith(_ENCODED_MARKER), decoded).otherwise(segment)

    segments = F.transform(F.split(_percent_decode(uri_path), "/"), decode_segment)
    is_unencoded = ~uri_path.contains("%") & ~uri_path.contains(_ENCODED_MARKER)
    return F.when(is_unencoded, uri_path).otherwise(F.array_join(segments, "/"))


def _percent_decode(text: Column) -> Column:
    return F.coalesce(F.try_url_decode(F.replace(text, F.lit("+"), F.lit("%2B"))), text)
