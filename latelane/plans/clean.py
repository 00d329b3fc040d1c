"""Cleaning job: convert raw exports into a single typed CSV table of order lines."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from latelane.operators import cleaning
from latelane.plans.result import JobResult, finish_job
from latelane.scaling import run_concurrently
from latelane.schemas import CLEAN_SHIPMENTS_SCHEMA, SHIPMENTS_SCHEMA
from latelane.sources.csv_files import LATIN_1, read_csv
from latelane.sources.publishing import register_current_version
from latelane.sources.tables import CSV, Table

log = logging.getLogger(__name__)


def cleaned_shipments_table(spark: SparkSession, out_dir: str) -> Table:
    """Return the job's output table, stored as UTF-8 CSV with a header."""
    return Table(spark, f"{out_dir}/shipments_clean", CLEAN_SHIPMENTS_SCHEMA, CSV)


def typed_shipments_table(spark: SparkSession, out_dir: str) -> Table:
    """Return the Parquet copy of the output, which lets downstream stages avoid reparsing the CSV."""
    return Table(spark, f"{out_dir}/shipments_typed", CLEAN_SHIPMENTS_SCHEMA)


def clean_exports(
    exports: DataFrame, out_dir: str, keep_typed: bool = False
) -> JobResult:
    """Clean a DataFrame of export files, parsing each with its own header, and overwrite the output.

    Files that have missing columns or are rejected are listed in `export_faults`. With `keep_typed`,
    `typed_shipments_table` is overwritten as well.
    """
    spark = exports.sparkSession

    def write_order_lines() -> dict:
        order_lines = cleaning.clean_exports(exports)
        if keep_typed:
            typed_table = typed_shipments_table(spark, out_dir)
            typed_table.replace(order_lines)
            order_lines = typed_table.read()
        return _store(order_lines, out_dir)

    write_metrics, fault_counts = run_concurrently(
        spark, write_order_lines, lambda: _write_export_faults(exports, out_dir)
    )
    return finish_job(
        "clean",
        cleaned_shipments_table(spark, out_dir).read(),
        **write_metrics,
        **fault_counts,
    )


def clean_csv(
    spark: SparkSession, path: str, out_dir: str, multiline: bool = False
) -> JobResult:
    """Clean a Latin-1 CSV file of any size, or a directory of files with the same header, and overwrite the output."""
    records = cleaning.select_available(
        read_csv(spark, path, LATIN_1, multiline), SHIPMENTS_SCHEMA.names
    )
    write_metrics = _store(cleaning.clean_records(records), out_dir)
    return finish_job(
        "clean", cleaned_shipments_table(spark, out_dir).read(), **write_metrics
    )


def _store(order_lines: DataFrame, out_dir: str) -> dict:
    output_table = cleaned_shipments_table(order_lines.sparkSession, out_dir)
    write_metrics = output_table.replace(order_lines, late_share=F.avg("is_late"))
    register_current_version(output_table)
    return write_metrics


def _write_export_faults(exports: DataFrame, out_dir: str) -> dict[str, int]:
    faults = cleaning.audit_headers(exports).filter(
        ~F.col("usable") | (F.col("missing_columns") != "")
    )
    write_metrics = Table(
        exports.sparkSession, f"{out_dir}/export_faults", faults.schema
    ).replace(faults, refused=F.count_if(~F.col("usable")))
    rejected_count = write_metrics["refused"]
    incomplete_count = write_metrics["rows"] - write_metrics["refused"]
    if write_metrics["rows"]:
        log.warning(
            "%d exports are refused and %d more lack columns; see export_faults.",
            rejected_count,
            incomplete_count,
        )
    return {"refused_files": rejected_count, "incomplete_files": incomplete_count}
