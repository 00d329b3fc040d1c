"""Typed access to JSON bodies through Spark's VARIANT type.

`from_json` with a fixed schema is too lossy for untrusted responses: it coerces numbers to strings, and
one mismatched element nulls the whole array. A variant preserves each value's JSON type and precision.
"""

from __future__ import annotations

import json

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegralType

from latelane.functions.parsing import parse_whole_number

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "broken",
}


def parse_top_level_values(body: Column, fallback_schema: str) -> Column:
    """Parse the top-level JSON values in `body` into an array, or return null if any part is malformed.

    The variant parser stops after the first complete value. Wrapping the body in brackets forces it
    to read to the end, so trailing garbage is detected.

    It also rejects duplicate keys and very large strings, which are valid JSON. Rejected bodies are
    therefore parsed again, reading only the fields in `fallback_schema`, whose leaf types are variants.
    """
    array_json = F.concat(F.lit("["), body, F.lit("]"))
    object_json = F.concat(F.lit('{"values":'), array_json, F.lit("}"))
    syntax_check = F.from_json(
        object_json, "values array<struct<>>, broken string", _STRICT_JSON_OPTIONS
    )
    projected = F.from_json(
        array_json, f"array<struct<{fallback_schema}>>", _STRICT_JSON_OPTIONS
    )
    fallback = F.when(syntax_check["broken"].isNull(), F.to_variant_object(projected))
    return F.coalesce(F.try_parse_json(array_json), fallback).try_cast("array<variant>")


def get_single_object(body: Column, values: Column) -> Column:
    """Return the parsed object if `body` is exactly one JSON object. `values` comes from `parse_top_level_values`."""
    trimmed = F.btrim(body, F.lit(" \t\r\n"))
    return F.when(
        (F.array_size(values) == 1) & trimmed.startswith("{") & trimmed.endswith("}"),
        F.get(values, 0),
    )


def get_value_at(document: Column, path: str) -> Column:
    """Return the value at `path`, or null if it is missing."""
    return F.try_variant_get(document, path, "variant")


def get_array_at(document: Column, path: str) -> Column:
    """Return the array at `path`, or null if it is missing or not an array."""
    return F.try_variant_get(document, path, "array<variant>")


def as_text(value: Column) -> Column:
    """Return the decoded JSON string, or null for any other type."""
    return F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))


def as_number_string(value: Column) -> Column:
    """Return a JSON number as a string, or null for any other type, including quoted numbers."""
    return F.regexp_substr(F.to_json(value), F.lit(r"\A-?\d.*"))


def cast_number_string(text: Column, data_type: DataType) -> Column:
    """Cast `as_number_string` output to `data_type`; null on overflow or if an integral type gets a fractional value."""
    type_name = data_type.simpleString()
    return (
        parse_whole_number(text, type_name)
        if isinstance(data_type, IntegralType)
        else text.try_cast(type_name)
    )


def as_number(value: Column, data_type: DataType) -> Column:
    """Cast a JSON number to `data_type`, or return null if the value is not a number or does not fit."""
    return cast_number_string(as_number_string(value), data_type)


def json_literal(value: list | dict, data_type: str) -> Column:
    """Build a single literal from a list or dict. Unlike `lit`, this takes one call and keeps generated code reusable."""
    return F.from_json(F.lit(json.dumps(value)), data_type)
