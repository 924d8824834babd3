"""Parse the contents of landed JSON files using the same rules as Spark's JSON source.

Records come from a file's first JSON value, which must be an array of objects or a single object.
Anything else is blank or malformed, and functions that return records return null for it.
A byte-order mark is skipped. If a record has duplicate keys, the last value is used.
"""

import json
import re
from collections.abc import Callable, Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructType

# Spark's parser accepts these two JSON extensions by default.
STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

RECORD_SEPARATOR_PATTERN = re.compile(r"[\ufeff \t\r\n\[\],]*")

_WHITESPACE = " \t\r\n"
_BYTE_ORDER_MARK = "\ufeff"
_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_NUMBER_PATTERN = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+"


def is_blank(body: Column) -> Column:
    """Check whether the text is empty or contains only JSON whitespace."""
    return F.ltrim(_strip_bom(body), F.lit(_WHITESPACE)) == ""


def parse_records(body: Column, schema: StructType) -> Column:
    """Parse records into an array of ``schema`` structs; missing or mistyped values become null.

    String fields preserve numbers exactly as written and store arrays or objects as compact JSON.
    """
    text = _strip_bom(body)
    if names := [field.name for field in schema if field.dataType == StringType()]:
        keys = "|".join(
            re.escape(json.dumps(name, ensure_ascii=False)[1:]) for name in names
        )
        text = F.regexp_replace(
            text, rf'("(?:{keys})\s*+:\s*+)({_NUMBER_PATTERN})', '$1"$2"'
        )
    return _evaluate_once(
        F.from_json(text, ArrayType(schema), STRICT_JSON_OPTIONS),
        lambda records: F.when(F.forall(records, F.isnotnull), records),
    )


def record_count(body: Column) -> Column:
    """Count the records without decoding their fields."""
    return F.array_size(parse_records(body, StructType()))


def parse_record_maps(body: Column) -> Column:
    """Parse records into maps for :func:`infer_value_types`, including undeclared fields.

    Each field maps to its JSON text. String values are emptied to distinguish them from other types.
    """
    prefix_pattern = rf'\G((?:[^"]++|{_STRING_PATTERN}(?=\s*+:))*+)'
    text = F.regexp_replace(_strip_bom(body), prefix_pattern + _STRING_PATTERN, '$1""')
    parsed_array = F.from_json(text, "array<map<string, string>>", STRICT_JSON_OPTIONS)
    parsed_object = F.from_json(text, "map<string, string>", STRICT_JSON_OPTIONS)
    return F.when(
        record_count(body).isNotNull(), F.coalesce(parsed_array, F.array(parsed_object))
    )


def extract_record_lines(body: Column) -> Column:
    """Extract each record's raw text, removing line breaks and indentation between tokens.

    Uses Python's decoder because Spark's parsers do not expose end offsets and reformat numbers.
    """

    def iter_lines(text: str) -> Iterator[str]:
        decoder = json.JSONDecoder(parse_int=str, parse_float=str)
        end = 0
        while True:
            start = RECORD_SEPARATOR_PATTERN.match(text, end).end()
            _, end = decoder.raw_decode(text, start)
            yield re.sub(r"[\r\n][ \t\r\n]*", "", text[start:end])

    def split_records(texts: pa.Array, counts: pa.Array) -> pa.Array:
        files = zip((text.as_py() for text in texts), counts.to_pylist(), strict=True)
        lines = [
            None if n is None else list(islice(iter_lines(text), n))
            for text, n in files
        ]
        return pa.array(lines, pa.list_(pa.string()))

    return F.arrow_udf(split_records, "array<string>")(
        F.make_valid_utf8(body), record_count(body)
    )


def has_trailing_text(body: Column) -> Column:
    """Check for non-whitespace text after a valid first JSON value.

    Spark's parsers stop after the first value, so the text is wrapped to make them continue. Only
    a single value is valid both as the content of an array and as the value of an object member.
    """
    array_length = F.json_array_length(
        F.concat(F.lit("["), _strip_bom(body), F.lit("]"))
    )
    object_keys = F.json_object_keys(
        F.concat(F.lit('{"value":'), _strip_bom(body), F.lit("}"))
    )
    return array_length.isNull() | object_keys.isNull()


def infer_value_types(record: Column) -> Column:
    """Infer the type of each value in a record from :func:`parse_record_maps`, in key order.

    Types are string, bigint, double, boolean, array or struct, or null for a JSON null. A number
    of any length is a double if it has a fraction, even ``.0``, or an exponent.
    """

    def infer_type(text: Column) -> Column:
        return (
            F.when(text == "", "string")
            .when(F.ltrim(text, F.lit("-0123456789")) == "", "bigint")
            .when(text.isin("true", "false"), "boolean")
            .when(text.startswith("["), "array")
            .when(text.startswith("{"), "struct")
            .when(text.isNotNull(), "double")
        )

    return F.transform(F.map_values(record), infer_type)


def _strip_bom(body: Column) -> Column:
    return F.when(
        body.startswith(_BYTE_ORDER_MARK), F.substr(body, F.lit(2))
    ).otherwise(body)


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to an expensive ``value``, evaluating the value only once."""
    return F.transform(F.array(value), func)[0]
