"""Audits of the landing folder, represented as a file table ``(path, landed_at, body)``."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playstrata.functions import json_text
from playstrata.functions.times import HOUR, period_number, utc_date
from playstrata.operators.joins import lookup
from playstrata.schemas import DATASETS, DELIVERY_INTERVAL_HOURS
from playstrata.sources.inference import extract_record_schemas
from playstrata.sources.landing import dataset_from_path, filter_delivered_files
from playstrata.sources.scratch import materialize
from playstrata.sources.warehouse import Table, Warehouse

AUDIT_TABLE = Table("ops", "landing_file_audit")
QUARANTINE_TABLE = Table("ops", "quarantined_files")


def classify_files(files: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return each file's dataset, status, record count and size, plus ``passthrough_cols``.

    The status is the first match among ``ignored`` (outside the landing layout), ``blank``,
    ``broken``, ``trailing`` (text follows the first JSON value), ``empty`` and ``ok``.
    """
    body = F.col("body")
    record_count = F.col("records")
    status = (
        F.when(F.col("dataset").isNull(), "ignored")
        .when(json_text.is_blank(body), "blank")
        .when(record_count.isNull(), "broken")
        .when(json_text.has_trailing_text(body), "trailing")
        .when(record_count == 0, "empty")
        .otherwise("ok")
    )
    loadable_count = F.when(
        dataset_from_path("path").isNotNull(), json_text.record_count(body)
    ).cast("bigint")
    return files.withColumns(
        {"dataset": dataset_from_path("path"), "records": loadable_count}
    ).select(
        "path",
        "dataset",
        status.alias("status"),
        F.coalesce(record_count, F.lit(0)).alias("records"),
        F.octet_length(body).cast("bigint").alias("size_bytes"),
        *passthrough_cols,
    )


def audit(warehouse: Warehouse, files: DataFrame) -> None:
    """Write the audit table and quarantine the contents of files that would lose records on load.

    The files are read once, and the contents of valid files never leave the task that read them.
    """
    should_quarantine = F.col("status").isin("broken", "trailing")
    quarantined_body = F.when(should_quarantine, F.col("body"))
    classified_df = materialize(
        classify_files(files, "body").withColumn("body", quarantined_body)
    )
    quarantined_df = classified_df.filter(should_quarantine).select(
        "path", "status", "body"
    )
    warehouse.replace_all(
        {AUDIT_TABLE: classified_df.drop("body"), QUARANTINE_TABLE: quarantined_df}
    )


def find_duplicate_files(files: DataFrame) -> DataFrame:
    """Find files whose contents are identical to an earlier file at ``original_path``.

    Ingestion identifies files by path, so the ``records`` in these files are double-counted.
    """
    dedup_keys = ["dataset", "digest"]
    digests = materialize(
        filter_delivered_files(files).select(
            "path",
            "dataset",
            "landed_at",
            json_text.record_count(F.col("body")).cast("bigint").alias("records"),
            F.sha2("body", 256).alias("digest"),
        )
    ).filter(F.col("records") > 0)
    first_path = F.min(F.struct("landed_at", "path"))["path"]
    original_files = digests.groupBy(*dedup_keys).agg(first_path.alias("original_path"))
    is_duplicate = F.col("path") != F.col("original_path")
    return (
        lookup(digests, original_files, dedup_keys).filter(is_duplicate).drop("digest")
    )


def detect_schema_drift(files: DataFrame) -> DataFrame:
    """Count the records and files that violate the schema, per dataset, landing date and field.

    The ``issue`` is ``undeclared``, ``missing`` (explicit nulls count as present) or ``mistyped``.
    """
    declared_types = _declared_types(F.col("dataset"))
    field = F.col("field")
    declared_type = F.try_element_at(declared_types, field)
    actual_type = F.try_element_at("types", field)
    is_compatible = (actual_type == declared_type) | (
        (actual_type == "bigint") & (declared_type == "double")
    )
    issue = (
        F.when(declared_type.isNull(), "undeclared")
        .when(~F.map_contains_key("types", field), "missing")
        .when(~is_compatible, "mistyped")
    )
    field_names = F.array_union(F.map_keys("types"), F.map_keys(declared_types))
    return (
        extract_record_schemas(files, json_text.parse_record_maps(F.col("body")))
        .withColumn("field", F.explode(field_names))
        .withColumn("issue", issue)
        .filter(F.col("issue").isNotNull())
        .groupBy(
            "dataset", utc_date("landed_at").alias("landing_date"), "field", "issue"
        )
        .agg(F.sum("records").alias("records"), F.count_distinct("path").alias("files"))
    )


def find_delivery_gaps(
    files: DataFrame, interval: int = DELIVERY_INTERVAL_HOURS * HOUR
) -> DataFrame:
    """Find ranges of consecutive delivery slots in which a dataset received no files.

    Every dataset is expected in each slot between the first and last delivery across all datasets.
    Sentinel slots just outside that range let leading and trailing gaps be handled like any other.
    The window processes one row per slot, regardless of the number of files.
    """
    delivered_slots = (
        filter_delivered_files(files)
        .select("dataset", period_number("landed_at", interval).alias("slot"))
        .distinct()
    )
    sentinel_slots = (
        delivered_slots.agg(
            F.array(F.min("slot") - 1, F.max("slot") + 1).alias("slots")
        )
        .select(F.explode("slots").alias("slot"))
        .withColumn(
            "dataset", F.explode(F.lit([dataset.folder for dataset in DATASETS]))
        )
    )
    first_missed_slot = (
        F.lag("slot").over(Window.partitionBy("dataset").orderBy("slot")) + 1
    )
    return (
        delivered_slots.unionByName(sentinel_slots)
        .select(
            "dataset",
            F.timestamp_seconds(first_missed_slot * interval).alias("gap_start"),
            F.timestamp_seconds(F.col("slot") * interval).alias("gap_end"),
            (F.col("slot") - first_missed_slot).alias("missed_slots"),
        )
        .filter(F.col("missed_slots") > 0)
    )


def _declared_types(folder: Column) -> Column:
    """Return a map from field name to declared type for the dataset in ``folder``."""
    schemas = []
    for dataset in DATASETS:
        types = [field.dataType.simpleString() for field in dataset.schema]
        types_by_name = F.map_from_arrays(F.lit(dataset.schema.names), F.lit(types))
        schemas += [F.lit(dataset.folder), types_by_name]
    return F.try_element_at(F.create_map(*schemas), folder)
