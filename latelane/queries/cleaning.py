"""Queries for the full cleaning job, its individual steps and data quality checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from latelane.operators import cleaning, quality
from latelane.plans import clean
from latelane.schemas import DAY_COUNT_COLUMNS, ORDERED_AT, SHIPPED_AT
from latelane.session import resolve_output_dir
from latelane.sources.inputs import read_input


def clean_shipments(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Clean all export files into one typed CSV output, and return its rows."""
    return clean.clean_exports(
        read_input(spark, data_dir, "shipment_exports"),
        resolve_output_dir(spark, out_dir),
    ).output


def export_header_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each export's header is valid for cleaning and report its missing columns."""
    return cleaning.audit_headers(read_input(spark, data_dir, "shipment_exports"))


def clean_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the columns, rows and late rate of each valid export for reconciliation with its source."""
    return cleaning.summarize_exports(read_input(spark, data_dir, "shipment_exports"))


def order_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date range of the exported orders."""
    return cleaning.export_date_range(read_input(spark, data_dir, "shipment_exports"))


def csv_scan_latin1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode and parse every record of the valid exports into string columns."""
    return cleaning.parse_export_records(
        read_input(spark, data_dir, "shipment_exports")
    )


def csv_scan_projected(
    spark: SparkSession,
    data_dir: str,
    columns: tuple[str, ...] = ("order_id", ORDERED_AT),
) -> DataFrame:
    """Parse the valid exports, selecting only the given columns."""
    return cleaning.parse_export_records(
        read_input(spark, data_dir, "shipment_exports"), columns
    )


def normalize_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each export's header fields to normalized column names."""
    return cleaning.map_header_names(read_input(spark, data_dir, "shipment_exports"))


def parse_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each raw record's order and shipping timestamps; unparseable values become null."""
    records = read_input(spark, data_dir, "raw_shipments")
    return cleaning.parse_timestamps(
        records.select("record_id", ORDERED_AT, SHIPPED_AT)
    )


def late_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order line's day counts and the derived `is_late` flag."""
    return cleaning.with_lateness(read_input(spark, data_dir, "shipments")).select(
        "order_id", *DAY_COUNT_COLUMNS, "is_late"
    )


def delay_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order line's day counts and the derived delay in days."""
    order_lines = cleaning.with_lateness(read_input(spark, data_dir, "shipments"))
    return order_lines.select("order_id", *DAY_COUNT_COLUMNS, "delay_days")


def select_available(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the columns of the cleaned schema that are present in the upcoming shipments."""
    return cleaning.select_available(read_input(spark, data_dir, "upcoming_shipments"))


def unreadable_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each invalid raw field with the reason, for correction at the source."""
    return quality.find_invalid_fields(read_input(spark, data_dir, "raw_shipments"))


def csv_scan_inferred(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the data type of each column in each weather log file."""
    return quality.infer_column_types(read_input(spark, data_dir, "weather_log_files"))


def shipment_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incomplete, duplicate and internally inconsistent order lines."""
    return quality.shipment_quality_report(read_input(spark, data_dir, "shipments"))


def repair_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize region, city and shipping mode spellings so that reports group their variants together."""
    return quality.normalize_spellings(read_input(spark, data_dir, "shipments"))
