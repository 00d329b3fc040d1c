"""Streaming jobs. Each call processes the input files added since the previous call and returns the stored result."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from latelane.operators.risk import scores_as_of
from latelane.queries.diagnostics import HISTORY_END
from latelane.session import resolve_output_dir
from latelane.sources.inputs import read_input, stream_input
from latelane.streaming import feed, hub_weather, orders


def stream_weather_log(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse incoming live weather responses into log rows, one row per response."""
    responses = stream_input(spark, data_dir, "current_responses")
    return feed.log_responses(
        responses, f"{resolve_output_dir(spark, out_dir)}/response_log"
    )


def stream_append_new_only(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append new readings, deduplicating by city and timestamp."""
    readings = stream_input(spark, data_dir, "weather_log")
    return feed.append_new_readings(
        readings, f"{resolve_output_dir(spark, out_dir)}/unique_readings"
    )


def stream_pull_health(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count the feed's failed and late responses per seven-day window."""
    responses = stream_input(spark, data_dir, "current_responses")
    return feed.update_fetch_health(
        responses, f"{resolve_output_dir(spark, out_dir)}/pull_health"
    )


def stream_latest_hub_weather(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain a table of the latest reading for each hub."""
    readings = stream_input(spark, data_dir, "weather_log")
    return hub_weather.update_latest_readings(
        readings, f"{resolve_output_dir(spark, out_dir)}/weather_board"
    )


def stream_hub_daily_weather(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain a daily temperature and wind summary for each hub."""
    readings = stream_input(spark, data_dir, "weather_log")
    return hub_weather.update_daily_summaries(
        readings, f"{resolve_output_dir(spark, out_dir)}/hub_days"
    )


def stream_bad_weather_spells(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Track the duration of bad weather spells at each hub."""
    readings = stream_input(spark, data_dir, "weather_log")
    return hub_weather.update_bad_weather_spells(
        readings, f"{resolve_output_dir(spark, out_dir)}/bad_weather_spells"
    )


def stream_clean_shipments(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Clean incoming shipment exports, skipping redelivered files."""
    exports = stream_input(spark, data_dir, "shipment_exports")
    return orders.clean_landing_exports(
        exports, f"{resolve_output_dir(spark, out_dir)}/landed_shipments"
    )


def stream_risk_score(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update lane risk scores with each micro-batch of shipped order lines."""
    shipments = stream_input(spark, data_dir, "shipments")
    return orders.live_risk_scores(
        shipments, f"{resolve_output_dir(spark, out_dir)}/live_risk_scores"
    )


def stream_high_risk_alerts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: date = HISTORY_END,
) -> DataFrame:
    """Emit an alert for each new order line in a high-risk lane."""
    scores = scores_as_of(read_input(spark, data_dir, "shipments"), cutoff)
    order_lines = stream_input(spark, data_dir, "upcoming_shipments")
    return orders.append_high_risk_alerts(
        order_lines, scores, f"{resolve_output_dir(spark, out_dir)}/high_risk_alerts"
    )


def stream_order_weather_alerts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Emit an alert for each new order line whose city has snow or a thunderstorm on the order date."""
    order_lines, readings = (
        stream_input(spark, data_dir, table)
        for table in ("upcoming_shipments", "weather_log")
    )
    return orders.append_severe_weather_alerts(
        order_lines,
        readings,
        f"{resolve_output_dir(spark, out_dir)}/severe_weather_alerts",
    )
