"""Strict parsing of string columns into typed values.

Spark's casts are lenient: they accept `1e3` as a number and `2024` as a timestamp. Each parser here
validates the format before casting. Malformed, invalid or out-of-range values become null
instead of failing the job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    FractionalType,
    IntegralType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

# Strings that represent a missing value in exports (matched exactly).
MISSING_MARKERS = ("", "NA", "N/A", "NULL", "NaN")

INTEGER = r"-?\d+"
PLAIN_DECIMAL = r"-?\d+(?:\.\d+)?"
_WHOLE_DECIMAL = r"-?\d+(?:\.0+)?"
_ISO_DAY = r"(?!0000)\d{4}-\d\d-\d\d"
_ISO_SECOND = rf"{_ISO_DAY} \d\d:\d\d:\d\d"
_ISO_FRACTION = rf"{_ISO_DAY}[T ]\d\d:\d\d:\d\d(?:\.\d+)?"
_ISO_INSTANT = rf"{_ISO_DAY}[T ]\d\d:\d\d(?::\d\d(?:\.\d+)?)?(?:Z|[+-]\d\d(?::?\d\d)?)"
_MONTH_FIRST = r"(\d\d?)/(\d\d?)/((?!0000)\d{4}) (\d\d?:\d\d)"


def matches_pattern(text: Column, pattern: str) -> Column:
    """Return whether `text` fully matches the regex `pattern`."""
    return text.rlike(rf"\A{pattern}\z")


def _matches_trimmed(text: Column, pattern: str) -> Column:
    return matches_pattern(text, f" *{pattern} *")


def nullify_missing(text: Column, markers: Sequence[str] = MISSING_MARKERS) -> Column:
    """Replace missing-value markers with null, leaving other values unchanged."""
    return F.when(~text.isin(*markers), text)


def parse_whole_number(text: Column, data_type: str = "int") -> Column:
    """Parse a plain decimal as an integer: `3.0` becomes 3, while `2.5` becomes null."""
    return F.when(
        _matches_trimmed(text, _WHOLE_DECIMAL),
        F.substring_index(text, ".", 1).try_cast(data_type),
    )


def parse_decimal(text: Column, data_type: str) -> Column:
    """Parse a plain decimal, rounding half away from zero to the scale of `data_type`."""
    return F.when(_matches_trimmed(text, PLAIN_DECIMAL), text.try_cast(data_type))


def parse_local_timestamp(
    text: Column, allow_fractional_seconds: bool = False
) -> Column:
    """Parse `M/d/yyyy H:mm` or `yyyy-MM-dd HH:mm:ss` as a `timestamp_ntz`.

    `allow_fractional_seconds` also accepts ISO 8601 fractional seconds and the `T` separator, as other systems export.
    """
    iso_text = F.when(
        _matches_trimmed(text, _MONTH_FIRST),
        F.regexp_replace(text, _MONTH_FIRST, "$3-$1-$2 $4"),
    ).when(
        _matches_trimmed(
            text, _ISO_FRACTION if allow_fractional_seconds else _ISO_SECOND
        ),
        text,
    )
    return iso_text.try_cast("timestamp_ntz")


def parse_offset_timestamp(text: Column) -> Column:
    """Parse an ISO 8601 timestamp with a UTC offset."""
    with_seconds = F.regexp_replace(text, r"([T ]\d\d:\d\d)(?=[Z+-])", "$1:00")
    return F.when(
        _matches_trimmed(text, _ISO_INSTANT), with_seconds.try_cast("timestamp_ltz")
    )


def parse_iso_date(text: Column) -> Column:
    """Parse a date in strict `yyyy-MM-dd` format."""
    return F.when(matches_pattern(text, _ISO_DAY), text.try_cast("date"))


def parse_as(
    text: Column, data_type: DataType, allow_fractional_seconds: bool = False
) -> Column:
    """Parse `text` as `data_type`."""
    match data_type:
        case StringType():
            return nullify_missing(text)
        case IntegralType():
            return parse_whole_number(text, data_type.simpleString())
        case FractionalType():
            return parse_decimal(text, data_type.simpleString())
        case TimestampNTZType():
            return parse_local_timestamp(text, allow_fractional_seconds)
        case TimestampType():
            return parse_offset_timestamp(text)
        case DateType():
            return parse_iso_date(F.trim(text))
    raise TypeError(f"Text cannot be read as {data_type.simpleString()}.")
