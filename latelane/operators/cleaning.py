"""Clean raw exports and untyped records into typed order lines."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from latelane.functions import lateness
from latelane.functions.calendar import order_day
from latelane.functions.parsing import (
    parse_as,
    parse_local_timestamp,
    parse_whole_number,
)
from latelane.functions.ratios import percentage
from latelane.scaling import prevent_broadcast
from latelane.schemas import (
    CLEAN_SHIPMENTS_SCHEMA,
    DAY_COUNT_COLUMNS,
    ORDERED_AT,
    SHIPMENTS_SCHEMA,
    SHIPPED_AT,
    get_text_limits,
)
from latelane.sources.csv_files import LATIN_1
from latelane.sources.landed_files import parse_text_records, with_headers

log = logging.getLogger(__name__)


def conform(
    records: DataFrame, schema: StructType, fractions: bool = False
) -> DataFrame:
    """Select and cast `records` to exactly the columns and types of `schema`, matching by name.

    Strings are parsed strictly; missing columns and unparseable values become null. With
    `fractions`, local timestamps may include fractional seconds.
    """
    source_types = {field.name: field.dataType for field in records.schema}

    def cast_field(field: StructField) -> Column:
        if field.name not in source_types:
            return F.lit(None).cast(field.dataType)
        if isinstance(source_types[field.name], StringType):
            return parse_as(F.col(field.name), field.dataType, fractions)
        return F.col(field.name).try_cast(field.dataType)

    return records.select(*(cast_field(field).alias(field.name) for field in schema))


def parse_timestamps(
    records: DataFrame, columns: Sequence[str] = (ORDERED_AT, SHIPPED_AT)
) -> DataFrame:
    """Parse `columns`, where present, as local timestamps. Invalid values become null; no rows are dropped."""
    return records.withColumns(
        {
            name: parse_local_timestamp(F.col(name))
            for name in columns
            if name in records.columns
        }
    )


def with_lateness(shipments: DataFrame) -> DataFrame:
    """Add the lateness columns in their storage types: `is_late` as 0 or 1, and `delay_days`."""
    return shipments.withColumns(
        {
            "is_late": lateness.is_late().cast("int"),
            "delay_days": lateness.delay().try_cast("int"),
        }
    )


def select_available(
    records: DataFrame, columns: Sequence[str] = tuple(CLEAN_SHIPMENTS_SCHEMA.names)
) -> DataFrame:
    """Select the `columns` that exist, in the given order, and log a warning for any that are missing."""
    missing = [name for name in columns if name not in records.columns]
    if missing:
        log.warning("The input lacks these columns: %s.", ", ".join(missing))
    return records.select(*(name for name in columns if name not in missing))


def clean_records(
    records: DataFrame, schema: StructType = CLEAN_SHIPMENTS_SCHEMA
) -> DataFrame:
    """Conform string records to `schema` and derive their lateness. Both day count columns are required."""
    missing = [name for name in DAY_COUNT_COLUMNS if name not in records.columns]
    if missing:
        raise ValueError(f"Lateness cannot be derived without {' and '.join(missing)}.")
    return with_lateness(conform(records, schema))


def overlong_columns(schema: StructType) -> Column:
    """Return the comma-separated names of a row's string columns that exceed their length limit; empty if none."""
    return F.concat_ws(
        ",",
        *(
            F.when(F.length(name) > limit, name)
            for name, limit in get_text_limits(schema).items()
        ),
    )


def validate_export_headers(exports: DataFrame) -> DataFrame:
    """Add each export's parsed header and the validation columns `missing`, `has_clash` and `usable`."""
    expected = F.array(*map(F.lit, sorted(SHIPMENTS_SCHEMA.names)))
    is_missing_day_count = F.arrays_overlap(
        "missing", F.array(*map(F.lit, DAY_COUNT_COLUMNS))
    )
    return (
        with_headers(exports, LATIN_1)
        .withColumn("missing", F.array_except(expected, "names"))
        .withColumn("has_clash", F.size(F.array_distinct("names")) < F.size("names"))
        .withColumn("usable", ~F.col("has_clash") & ~is_missing_day_count)
    )


def audit_headers(exports: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Return one row per export with its normalised column names, validation results and `passthrough_columns`."""
    return validate_export_headers(exports).select(
        "file_id",
        F.array_join("names", ",").alias("column_names"),
        F.array_join("missing", ",").alias("missing_columns"),
        "has_clash",
        "usable",
        *passthrough_columns,
    )


def map_header_names(exports: DataFrame) -> DataFrame:
    """Return one row per header field of each export, with its normalised column name."""
    fields = F.posexplode(F.arrays_zip("header", "names")).alias("index", "field")
    return (
        with_headers(exports, LATIN_1)
        .select("file_id", fields)
        .select(
            "file_id",
            (F.col("index") + 1).alias("position"),
            F.col("field.header").alias("header"),
            F.col("field.names").alias("column_name"),
        )
    )


def parse_export_records(
    exports: DataFrame, columns: Sequence[str] = tuple(SHIPMENTS_SCHEMA.names)
) -> DataFrame:
    """Parse the data rows of all usable exports into the given string columns."""
    return parse_text_records(
        validate_export_headers(exports).filter("usable"), columns, LATIN_1
    )


def clean_exports(exports: DataFrame) -> DataFrame:
    """Return one typed order line, with lateness columns, for each data row of each usable export."""
    return clean_records(parse_export_records(exports))


def summarize_exports(exports: DataFrame) -> DataFrame:
    """Compute control totals for each usable export, including header-only files."""
    file_counts = (
        parse_export_records(exports, DAY_COUNT_COLUMNS)
        .withColumns(
            {name: parse_whole_number(F.col(name)) for name in DAY_COUNT_COLUMNS}
        )
        .groupBy("file_id")
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(lateness.is_late()).alias("late_rows"),
        )
    )
    return (
        validate_export_headers(exports)
        .filter("usable")
        .select("file_id", F.size("names").alias("column_count"))
        .join(prevent_broadcast(file_counts), "file_id", "left")
        .fillna(0, ["row_count", "late_rows"])
        .withColumn("late_pct", percentage("late_rows", "row_count"))
    )


def export_date_range(exports: DataFrame) -> DataFrame:
    """Return the first and last order date across all exports with exactly one order timestamp column."""
    files = with_headers(exports, LATIN_1).filter(
        F.size(F.filter("names", lambda name: name == ORDERED_AT)) == 1
    )
    days = parse_timestamps(parse_text_records(files, [ORDERED_AT], LATIN_1)).select(
        order_day().alias("day")
    )
    return days.agg(
        F.min("day").cast("string").alias("start_date"),
        F.max("day").cast("string").alias("end_date"),
        F.count("day").alias("dated_rows"),
    )
