"""Date and time expressions for orders and readings. All are independent of the session time zone."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from latelane.schemas import ORDERED_AT

SECONDS_PER_DAY = 86_400
MICROS_PER_HOUR = 3_600_000_000


def order_day() -> Column:
    """Return the order date of an order line."""
    return F.col(ORDERED_AT).cast("date")


def order_month() -> Column:
    """Truncate the order timestamp to the start of its month."""
    return F.trunc(order_day(), "month").cast("timestamp_ntz")


def ordered_before(cutoff_date: date) -> Column:
    """Return a filter for lines ordered before `cutoff_date` that supports Parquet predicate pushdown."""
    return F.col(ORDERED_AT) < F.lit(cutoff_date.isoformat()).cast("timestamp_ntz")


def shift_month(month_start: Column, num_months: Column | int) -> Column:
    """Return the start of the month `num_months` after `month_start`."""
    return F.add_months(month_start.cast("date"), num_months).cast("timestamp_ntz")


def utc_day(instant: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(instant) / SECONDS_PER_DAY).cast("int")
    )


def utc_midnight(day: Column) -> Column:
    """Return the timestamp of 00:00 UTC on `day`."""
    return F.timestamp_seconds(F.unix_date(day).cast("long") * SECONDS_PER_DAY)


def as_utc_instant(local_ts: Column) -> Column:
    """Convert a `timestamp_ntz` to a `timestamp_ltz`, interpreting it as UTC."""
    since_epoch = local_ts - F.lit("1970-01-01").cast("timestamp_ntz")
    return F.timestamp_seconds(since_epoch.cast("decimal(20,6)"))


def as_utc_wall_clock(instant: Column) -> Column:
    """Convert a `timestamp_ltz` to a `timestamp_ntz` in UTC."""
    return F.timestamp_add(
        "MICROSECOND", F.unix_micros(instant), F.lit("1970-01-01").cast("timestamp_ntz")
    )


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the exact number of microseconds from `start` to `end`."""
    return F.unix_micros(end) - F.unix_micros(start)
