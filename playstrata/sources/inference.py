"""Schema inference for landed files.

The rules match those of Spark's JSON source. Spark's built-in inference is not used because it
takes minutes on just a few thousand multi-line files.
"""

from collections.abc import Mapping, Sequence
from dataclasses import replace
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from playstrata.functions import json_text
from playstrata.operators.rows import evaluate_once
from playstrata.schemas import Dataset
from playstrata.sources.landing import (
    CORRUPT_FIELD,
    SOURCE_NAME_KEY,
    dataset_from_path,
    filter_delivered_files,
)

# All other inferred types are loaded as strings; arrays and objects become JSON strings.
_INFERRED_SPARK_TYPES = {
    "bigint": LongType(),
    "double": DoubleType(),
    "boolean": BooleanType(),
}


def extract_record_schemas(files: DataFrame, records: Column) -> DataFrame:
    """Return the distinct record schemas in each delivered file, usually just one.

    The ``records`` argument is the array of a file's records. In the result, ``types`` maps field
    names to observed types and ``records`` counts the records with that schema.
    """
    names = F.map_keys("record")
    types = json_text.infer_value_types(F.col("record"))
    return (
        filter_delivered_files(files)
        .select("path", "landed_at", F.explode(records).alias("record"))
        .groupBy("path", "landed_at", names.alias("names"), types.alias("types"))
        .agg(F.count("*").alias("records"))
        .withColumn("dataset", evaluate_once(dataset_from_path("path")))
        .withColumn("types", evaluate_once(_map_with_last_values("names", "types")))
    )


def infer_fields(files: DataFrame) -> DataFrame:
    """Infer each dataset's top-level fields and the common type of their non-null values.

    A mix of bigint and double widens to double; other mixes and all-null fields become string.
    A corrupt file contributes only the ``_corrupt_record`` field.
    """
    corrupt_fallback = F.array(
        F.create_map(F.lit(CORRUPT_FIELD), F.lit(None).cast("string"))
    )
    records = F.coalesce(json_text.parse_record_maps(F.col("body")), corrupt_fallback)
    fields = (
        extract_record_schemas(
            files.filter(~json_text.is_blank(F.col("body"))), records
        )
        .select("dataset", F.explode("types").alias("field", "written"))
        .distinct()
    )
    data_type = (
        F.when(F.count("written") == 1, F.max("written"))
        .when(F.bool_and(F.col("written").isin("bigint", "double")), "double")
        .otherwise("string")
    )
    return fields.groupBy("dataset", "field").agg(data_type.alias("data_type"))


def with_inferred_schemas(
    datasets: Sequence[Dataset], files: DataFrame, max_fields: int = 10_000
) -> list[Dataset]:
    """Return the datasets with schemas inferred from a file table.

    A dataset without records keeps its declared schema. Raises ``ValueError`` if there are more
    than ``max_fields`` field names, for example when a source uses IDs as keys.
    """
    inferred = infer_fields(files).take(max_fields + 1)
    if len(inferred) > max_fields:
        raise ValueError(
            f"The files hold more than {max_fields} field names; declare a schema"
        )
    return [
        _with_fields(
            dataset,
            {f.field: f.data_type for f in inferred if f.dataset == dataset.folder},
        )
        for dataset in datasets
    ]


def _map_with_last_values(keys_col: str, values_col: str) -> Column:
    def get_last_value(key: Column) -> Column:
        return F.element_at(
            values_col, -F.array_position(F.reverse(keys_col), key).cast("int")
        )

    distinct_keys = F.array_distinct(keys_col)
    return F.map_from_arrays(distinct_keys, F.transform(distinct_keys, get_last_value))


def _with_fields(dataset: Dataset, field_types: Mapping[str, str]) -> Dataset:
    """Return the dataset with a schema built from the inferred field types.

    Table column names cannot differ only in case, so all but one of the colliding names get a
    numeric suffix. Declared names are reserved: they are never suffixed or given to another field.
    """
    if field_types.keys() <= {CORRUPT_FIELD}:
        return dataset
    field_by_column = {
        name.lower(): name
        for name in [*sorted(field_types, reverse=True), *dataset.schema.names]
    }
    fields = []
    for name in sorted(field_types):
        candidates = (f"{name}_{suffix}" if suffix > 1 else name for suffix in count(1))
        column = next(
            candidate
            for candidate in candidates
            if field_by_column.setdefault(candidate.lower(), name) == name
        )
        data_type = _INFERRED_SPARK_TYPES.get(field_types[name], StringType())
        fields.append(StructField(column, data_type, metadata={SOURCE_NAME_KEY: name}))
    return replace(dataset, schema=StructType(fields))
