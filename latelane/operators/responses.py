"""Parsing and validation of stored responses from the geocoding, weather archive and live weather APIs.

Each `validate_*` function parses the body once and adds the extracted fields and an `outcome`:

    request_failed   the status is missing or not 200, regardless of the body
    malformed        the body is not a single complete JSON object
    no_match         the geocoding API returned no results
    incomplete       a weather response is missing some readings
    ok               the response is valid

An invalid response affects only its own rows and never fails the job.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from latelane.functions import json_values as js
from latelane.functions.parsing import parse_iso_date
from latelane.functions.weather import weather_condition
from latelane.scaling import spread
from latelane.schemas import HISTORICAL_WEATHER_SCHEMA, WEATHER_LOG_SCHEMA

OK = "ok"
OUT_OF_RANGE = "out_of_range"

# JSON path of each column in the archive and live weather responses.
ARCHIVE_ARRAY_PATHS = {
    "date": "$.daily.time",
    "precipitation_mm": "$.daily.precipitation_sum",
    "temp_mean_c": "$.daily.temperature_2m_mean",
    "weather_code": "$.daily.weathercode",
}
LIVE_NUMERIC_PATHS = {
    "temp_c": "$.main.temp",
    "wind_speed_ms": "$.wind.speed",
    "humidity_pct": "$.main.humidity",
}
LIVE_STRING_PATHS = {
    "condition": "$.weather[0].main",
    "description": "$.weather[0].description",
}
# Response schema of each API, limited to the fields that are used.
_GEOCODE_FIELDS = "results: array<struct<name: variant, country: variant, latitude: variant, longitude: variant>>"
_ARCHIVE_FIELDS = "daily: struct<time: variant, precipitation_sum: variant, temperature_2m_mean: variant, weathercode: variant>"
_LIVE_FIELDS = (
    "main: struct<temp: variant, humidity: variant>, wind: struct<speed: variant>, "
    "weather: array<struct<main: variant, description: variant>>"
)


def is_ok() -> Column:
    """Return whether a response passed validation."""
    return F.col("outcome") == OK


def validate_geocode_responses(responses: DataFrame) -> DataFrame:
    """Add the `outcome` and the top result (`best`) to each geocoding response."""
    top_result = js.get_value_at(F.col("document"), "$.results[0]")
    return _validate_responses(
        responses,
        _GEOCODE_FIELDS,
        {"best": top_result},
        F.col("best").isNotNull(),
        "no_match",
    )


def validate_archive_responses(responses: DataFrame) -> DataFrame:
    """Add the `outcome` and the four daily arrays to each archive response. Array lengths must match."""
    daily_arrays = {
        name: js.get_array_at(F.col("document"), path)
        for name, path in ARCHIVE_ARRAY_PATHS.items()
    }
    day_count, *reading_counts = map(F.array_size, daily_arrays)
    lengths_match = reduce(and_, (size == day_count for size in reading_counts))
    return _validate_responses(
        responses, _ARCHIVE_FIELDS, daily_arrays, lengths_match, "incomplete"
    )


def validate_live_responses(responses: DataFrame) -> DataFrame:
    """Add the `outcome` and the five readings, as raw JSON values, to each live weather response."""
    raw_values = {
        name: js.get_value_at(F.col("document"), path)
        for name, path in (LIVE_NUMERIC_PATHS | LIVE_STRING_PATHS).items()
    }
    parsed_values = [
        js.as_number_string(F.col(name)) for name in LIVE_NUMERIC_PATHS
    ] + [js.as_text(F.col(name)) for name in LIVE_STRING_PATHS]
    return _validate_responses(
        responses,
        _LIVE_FIELDS,
        raw_values,
        reduce(and_, (value.isNotNull() for value in parsed_values)),
        "incomplete",
    )


def extract_geocode_matches(validated: DataFrame) -> DataFrame:
    """Extract the top result of each valid response from `validate_geocode_responses`. Missing fields are null."""
    top_result = F.col("best")
    return validated.filter(is_ok()).select(
        "response_id",
        "order_city",
        "fetched_at",
        js.as_text(js.get_value_at(top_result, "$.name")).alias("matched_name"),
        js.as_text(js.get_value_at(top_result, "$.country")).alias("country"),
        js.as_number(js.get_value_at(top_result, "$.latitude"), DoubleType()).alias(
            "latitude"
        ),
        js.as_number(js.get_value_at(top_result, "$.longitude"), DoubleType()).alias(
            "longitude"
        ),
    )


def explode_archive_days(validated: DataFrame) -> DataFrame:
    """Explode valid responses from `validate_archive_responses` into labelled daily rows, keeping duplicate dates."""
    entry = F.col("entry")
    readings_schema = HISTORICAL_WEATHER_SCHEMA[2:]
    entries = F.posexplode(F.arrays_zip(*ARCHIVE_ARRAY_PATHS)).alias("index", "entry")
    return (
        validated.filter(is_ok())
        .select("response_id", "order_city", "fetched_at", entries)
        .select(
            "response_id",
            (F.col("index") + 1).alias("position"),
            "order_city",
            "fetched_at",
            entry["date"].cast("string").alias("date"),
            *(
                js.as_number_string(entry[name]).alias(name)
                for name in readings_schema.names
            ),
        )
        .withColumn("date", parse_iso_date(F.col("date")))
        .withColumns(
            {
                field.name: js.cast_number_string(F.col(field.name), field.dataType)
                for field in readings_schema
            }
        )
        .withColumn("weather_condition", weather_condition())
    )


def decode_live_responses(responses: DataFrame) -> DataFrame:
    """Add the weather log columns and the `outcome` to each live weather response.

    A complete response with a number that overflows its column type is marked `out_of_range`.
    Only invalid responses keep their body.
    """
    numeric_columns = {
        name: js.as_number(F.col(name), WEATHER_LOG_SCHEMA[name].dataType)
        for name in LIVE_NUMERIC_PATHS
    }
    string_columns = {name: js.as_text(F.col(name)) for name in LIVE_STRING_PATHS}
    typed = validate_live_responses(responses).withColumns(
        {"pulled_at_utc": F.col("fetched_at"), **numeric_columns, **string_columns}
    )
    all_in_range = reduce(and_, (F.col(name).isNotNull() for name in numeric_columns))
    validated = _with_outcome(
        typed, F.when(is_ok() & ~all_in_range, OUT_OF_RANGE).otherwise(F.col("outcome"))
    )
    return nullify_valid_bodies(validated)


def nullify_valid_bodies(validated: DataFrame) -> DataFrame:
    """Set `body` to null for valid responses to save storage. Invalid responses keep it for debugging."""
    return validated.withColumn("body", F.when(~is_ok(), F.col("body")))


def extract_live_readings(decoded: DataFrame) -> DataFrame:
    """Return `response_id` and the weather log columns for valid `decode_live_responses` rows, deduplicated."""
    return (
        decoded.filter(is_ok())
        .select("response_id", *WEATHER_LOG_SCHEMA.names)
        .distinct()
    )


def get_rejected_responses(validated: DataFrame) -> DataFrame:
    """Return the distinct responses that failed validation, with the columns needed for debugging."""
    city_column = "city" if "city" in validated.columns else "order_city"
    return (
        validated.filter(~is_ok())
        .select("response_id", city_column, "fetched_at", "status", "body", "outcome")
        .distinct()
    )


def _validate_responses(
    responses: DataFrame,
    fields_ddl: str,
    extracted_columns: dict[str, Column],
    is_complete: Column,
    incomplete_outcome: str,
) -> DataFrame:
    body = F.col("body")
    request_succeeded = F.col("status").eqNullSafe(200)
    parsed = (
        spread(responses)
        .withColumn(
            "values",
            F.when(request_succeeded, js.parse_top_level_values(body, fields_ddl)),
        )
        .withColumn("document", js.get_single_object(body, F.col("values")))
        .withColumns(extracted_columns)
    )
    outcome = (
        F.when(~request_succeeded, "request_failed")
        .when(F.col("document").isNull(), "malformed")
        .when(is_complete, OK)
        .otherwise(incomplete_outcome)
    )
    return _with_outcome(parsed, outcome).drop("values", "document")


def _with_outcome(responses: DataFrame, outcome: Column) -> DataFrame:
    """Set `outcome` by exploding a single-element array to block predicate pushdown.

    The optimizer would otherwise push later filters on `outcome` down to the scan, re-parsing
    the body for every field that the outcome depends on.
    """
    return responses.withColumn("outcome", F.explode(F.array(outcome)))
