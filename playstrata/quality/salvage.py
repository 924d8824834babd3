"""Recovery of records that are dropped when quarantined files are loaded.

A load reads no records from a truncated or malformed file, and only the first of two concatenated
arrays. Intact records before and after any corruption can be written to valid files next to the
corrupt ones. Sources often resend records after a failure, so records that already load are
excluded, and those repeated across corrupt files or segments are deduplicated.
"""

import json
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playstrata.functions.json_text import (
    RECORD_SEPARATOR_PATTERN,
    record_count,
    parse_records,
)
from playstrata.operators.joins import lookup
from playstrata.operators.rows import deduplicate_by_key
from playstrata.quality.landed_files import QUARANTINE_TABLE
from playstrata.schemas import ACTIVITY_FIELDS, DATASETS, GAME_FIELDS
from playstrata.sources.landing import (
    dataset_from_path,
    read_file_table,
    small_file_scans,
    write_files,
)
from playstrata.sources.scratch import materialize, working_folder
from playstrata.sources.warehouse import Warehouse

SALVAGED_SUFFIX = ".salvaged.json"

_DECLARED_FIELDS = frozenset(ACTIVITY_FIELDS + GAME_FIELDS)

# Matches the start of a JSON object. If the group matches, it is a field value, not a record.
_OBJECT_START = re.compile(r'(":\s*)?\{(?=\s*")')


def salvage(warehouse: Warehouse, landing_dir: str) -> int:
    """Recover records from the last audit's quarantine; return the number of files written.

    The next load picks up the new landing files. Their records then count as delivered, so
    rerunning creates no duplicates.
    """
    spark = warehouse.spark
    corrupt_files = warehouse.read(QUARANTINE_TABLE)
    with small_file_scans(spark), working_folder(spark):
        files = materialize(
            salvage_files(corrupt_files, read_file_table(spark, landing_dir))
        )
        return write_files(files, landing_dir)


def salvage_files(
    corrupt_files: DataFrame, landed_files: DataFrame | None = None
) -> DataFrame:
    """Build a valid file ``(path, body)`` for each corrupt one with intact records a load drops.

    A record is excluded if loading ``landed_files`` (default: ``corrupt_files``) already yields a
    record of the same dataset with the same values in all declared fields.
    """
    extracted = corrupt_files.select(
        "path", F.posexplode(_extract_missed_records(F.col("body")))
    )
    dataset = F.coalesce(dataset_from_path("path"), "path").alias("dataset")
    records = extracted.select("path", "pos", "col.*", dataset)
    parseable = records.filter(record_count(F.col("text")) == 1)
    deduplicated = deduplicate_by_key(
        parseable, ["dataset", "content", "copy"], [F.col("path"), F.col("pos")]
    )
    loaded_digests = (corrupt_files if landed_files is None else landed_files).select(
        F.explode(_loaded_row_digests(F.col("body"))).alias("row")
    )
    with_digest = deduplicated.withColumn(
        "row", F.get(_loaded_row_digests(F.col("text")), 0)
    )
    records_json = F.array_join(
        F.sort_array(F.collect_list(F.struct("pos", "text")))["text"], ",\n"
    )
    missed_records = lookup(with_digest, loaded_digests.distinct(), "row", "left_anti")
    return missed_records.groupBy(
        F.concat("path", F.lit(SALVAGED_SUFFIX)).alias("path")
    ).agg(F.concat(F.lit("["), records_json, F.lit("]")).alias("body"))


def _loaded_row_digests(body: Column) -> Column:
    """Hash each bronze row parsed from ``body`` with the schema of the dataset in ``path``."""

    def hash_row(row: Column) -> Column:
        return F.unhex(F.md5(F.to_json(row, {"ignoreNullFields": "false"})))

    folder = dataset_from_path("path")
    rows = {dataset.folder: parse_records(body, dataset.schema) for dataset in DATASETS}
    return F.coalesce(
        *(F.when(folder == name, F.transform(rows[name], hash_row)) for name in rows)
    )


def _extract_missed_records(body: Column) -> Column:
    """Extract the intact records after those that a load reads, each with its raw ``text``.

    ``content`` is the normalized JSON, and ``copy`` numbers duplicates within an intact segment of
    one array. Spark's parsers do not report where a value ends, so Python's JSON decoder is used
    to locate the records.
    """

    def reject_constant(constant: str) -> None:
        raise ValueError(f"{constant} is not JSON")

    def decode_at(text: str, start: int) -> tuple[object, int]:
        """Return the JSON value at ``start`` and its end offset, or ``(None, 0)`` if malformed."""
        try:
            return json.JSONDecoder(parse_constant=reject_constant).raw_decode(
                text, start
            )
        except (ValueError, RecursionError):
            return None, 0

    def find_next_record(text: str, offset: int) -> int:
        """Return the offset of the next intact record, or ``len(text)`` if there is none.

        In malformed JSON, only a declared field distinguishes a record from a nested object.
        """
        for match in _OBJECT_START.finditer(text, offset):
            if not match[1] and _DECLARED_FIELDS & set(
                decode_at(text, match.start())[0] or ()
            ):
                return match.start()
        return len(text)

    def iter_intact_records(text: str) -> Iterator[tuple[str, str, int]]:
        occurrences, position, last_end = Counter(), 0, 0
        while (start := RECORD_SEPARATOR_PATTERN.match(text, position).end()) < len(
            text
        ):
            value, position = decode_at(text, start)
            if not position:
                position = find_next_record(text, last_end)
            elif isinstance(value, dict):
                if text[last_end:start].strip(", \t\r\n"):
                    occurrences.clear()
                content = json.dumps(value, sort_keys=True)
                last_end = position
                occurrences[content] += 1
                yield text[start:position], content, occurrences[content]

    def extract_batch(bodies: pa.Array, loaded_counts: pa.Array) -> pa.Array:
        record_type = pa.struct(
            {"text": pa.string(), "content": pa.string(), "copy": pa.int64()}
        )
        files = zip(bodies.to_pylist(), loaded_counts.to_pylist(), strict=True)
        return pa.array(
            [[*iter_intact_records(text)][skip:] for text, skip in files],
            pa.list_(record_type),
        )

    extract_udf = F.arrow_udf(
        extract_batch, "array<struct<text: string, content: string, copy: bigint>>"
    )
    return extract_udf(F.make_valid_utf8(body), record_count(body))
