"""Jobs that load and maintain stored tables. Update jobs initialize their table from the input on the first run."""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from latelane.functions.calendar import order_day, utc_day
from latelane.operators import quality
from latelane.operators.cleaning import clean_records, with_lateness
from latelane.operators.weather_history import label_conditions
from latelane.plans import load, revisions, weather_log
from latelane.plans.refresh import FullRefresh
from latelane.scaling import checkpoint_as_parquet, map_concurrently, spread
from latelane.schemas import SHIPMENT_RECORDS_SCHEMA, WEATHER_LOG_SCHEMA
from latelane.session import resolve_output_dir
from latelane.sources.inputs import read_input, read_inputs
from latelane.sources.layout import LAYOUTS, clustered_table
from latelane.sources.publishing import publish
from latelane.sources.tables import CSV, Table
from latelane.sources.warehouse import Warehouse


def full_refresh(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the pipeline from raw inputs to loaded tables and the weather report, resuming any interrupted run."""
    return FullRefresh(spark, data_dir, resolve_output_dir(spark, out_dir)).run().output


def create_tables(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Create the warehouse tables and profile the input columns against each target schema."""
    warehouse = Warehouse(spark, f"{resolve_output_dir(spark, out_dir)}/warehouse")
    load.create_tables(warehouse)
    profiles = (
        quality.profile_columns(
            read_input(spark, data_dir, name), warehouse.read(name).schema
        ).select(F.lit(name).alias("table_name"), "*")
        for name in load.LOAD_TARGETS
    )
    return reduce(DataFrame.unionByName, profiles)


def table_reload(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Overwrite the warehouse shipments table and return its contents."""
    return _load(
        load.LOAD_TARGETS["shipments"],
        with_lateness(read_input(spark, data_dir, "shipments")),
        out_dir,
    )


def table_append(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append all readings to the warehouse weather log without deduplicating, and return the table."""
    return _load(
        load.LOAD_TARGETS["weather_log"],
        read_input(spark, data_dir, "weather_log"),
        out_dir,
    )


def conform_schema(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Cast raw records to the `shipment_records` schema and overwrite that table, quarantining invalid rows."""
    records = clean_records(
        spread(read_input(spark, data_dir, "raw_shipments")), SHIPMENT_RECORDS_SCHEMA
    )
    target = load.LoadTarget("shipment_records", SHIPMENT_RECORDS_SCHEMA, load.RELOAD)
    return _load(target, checkpoint_as_parquet(records), out_dir)


def csv_sink_overwrite(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the labelled weather history as CSV, replacing the previous export, and read it back."""
    history = label_conditions(read_input(spark, data_dir, "historical_weather"))
    return publish(
        history, f"{resolve_output_dir(spark, out_dir)}/history_export", CSV
    ).read()


def csv_sink_append(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append the readings to a CSV export and return the full export. Skip the write if the input is empty."""
    export = Table(
        spark,
        f"{resolve_output_dir(spark, out_dir)}/log_export",
        WEATHER_LOG_SCHEMA,
        CSV,
    )
    readings = read_input(spark, data_dir, "weather_log")
    if not readings.isEmpty():
        export.append(readings)
    return export.read()


def clustered_layout(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the three tables clustered by lookup key, and return the row count and date range per key value."""
    root = f"{resolve_output_dir(spark, out_dir)}/clustered"
    tables = {name: clustered_table(spark, root, name).table for name in LAYOUTS}
    map_concurrently(
        spark,
        lambda name: tables[name].replace(read_input(spark, data_dir, name)),
        tables,
    )
    shipments, log, history = (table.read() for table in tables.values())
    lookup_stats = (
        _contents("shipments_region", shipments, "order_region", order_day()),
        _contents("shipments_mode", shipments, "shipping_mode", order_day()),
        _contents("log_city", log, "city", utc_day("pulled_at_utc")),
        _contents("history_city", history, "order_city", F.col("date")),
    )
    return reduce(DataFrame.unionByName, lookup_stats)


def append_hub_weather(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    backlog_until: date = date(2025, 2, 1),
) -> DataFrame:
    """Append new hub readings to the CSV log, processing the backlog first, and return the log."""
    responses, hubs = read_inputs(spark, data_dir, "current_responses", "hubs")
    output_root = resolve_output_dir(spark, out_dir)
    weather_log.append_hub_weather(
        responses, hubs, output_root, landed_before=backlog_until
    )
    return weather_log.append_hub_weather(responses, hubs, output_root).output


def backfill_weather_log(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Backfill the weather log table with missing readings from the CSV log files, and return it."""
    log, log_files = read_inputs(spark, data_dir, "weather_log", "weather_log_files")
    log_table = weather_log.daily_log_table(
        spark, f"{resolve_output_dir(spark, out_dir)}/weather_log"
    ).create(log)
    return weather_log.backfill(log_table, log_files).output


def compact_weather_log(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate the weather log table and return it with conflicting readings flagged."""
    log_table = weather_log.daily_log_table(
        spark, f"{resolve_output_dir(spark, out_dir)}/weather_log"
    )
    return weather_log.compact(
        log_table.create(read_input(spark, data_dir, "weather_log"))
    ).output


def upsert_historical_weather(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the archive responses into the weather history table and return it."""
    history, responses = read_inputs(
        spark, data_dir, "historical_weather", "archive_responses"
    )
    history_table = revisions.revised_history_table(
        spark, f"{resolve_output_dir(spark, out_dir)}/historical_weather"
    ).create(history)
    return revisions.upsert_history(history_table, responses).output


def merge_restated_orders(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge the raw batch into the shipments table by order, and return the table."""
    shipments, raw_records = read_inputs(spark, data_dir, "shipments", "raw_shipments")
    shipments_table = revisions.shipments_table(
        spark, f"{resolve_output_dir(spark, out_dir)}/shipments"
    ).create(shipments)
    return revisions.merge_restated_orders(shipments_table, raw_records).output


def refresh_monthly_summary(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge the raw batch into the shipments table, refresh the affected months, and return the full summary."""
    shipments, raw_records = read_inputs(spark, data_dir, "shipments", "raw_shipments")
    output_root = resolve_output_dir(spark, out_dir)
    shipments_table = revisions.shipments_table(
        spark, f"{output_root}/shipments"
    ).create(shipments)
    summary_table = revisions.monthly_summary_table(
        spark, f"{output_root}/monthly_summary"
    )
    revisions.refresh_monthly_summary(summary_table, shipments_table)
    revisions.merge_restated_orders(shipments_table, raw_records)
    return revisions.refresh_monthly_summary(summary_table, shipments_table).output


def _load(target: load.LoadTarget, rows: DataFrame, out_dir: str | None) -> DataFrame:
    output_root = resolve_output_dir(rows.sparkSession, out_dir)
    warehouse = Warehouse(rows.sparkSession, f"{output_root}/warehouse")
    load.load_rows(warehouse, target, rows, f"{output_root}/quarantine")
    return warehouse.read(target.name)


def _contents(lookup_name: str, rows: DataFrame, key: str, day: Column) -> DataFrame:
    return rows.groupBy(
        F.lit(lookup_name).alias("lookup"), F.col(key).alias("lookup_value")
    ).agg(
        F.count("*").alias("row_count"),
        F.min(day).alias("first_day"),
        F.max(day).alias("last_day"),
    )
