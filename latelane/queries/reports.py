"""Dashboard report queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from latelane.operators import reports, weather_effects
from latelane.plans import dashboard
from latelane.session import resolve_output_dir
from latelane.sources.inputs import read_input, read_inputs
from latelane.sources.publishing import publish


def on_time_kpi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the headline KPIs: on-time rate, average delay and order line count."""
    return reports.on_time_kpi(read_input(spark, data_dir, "shipments"))


def late_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the late rate and delay by region."""
    return reports.late_by_region(read_input(spark, data_dir, "shipments"))


def late_by_shipping_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the late rate and delay by shipping mode."""
    return reports.late_by_shipping_mode(read_input(spark, data_dir, "shipments"))


def late_by_category_top15(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15 product categories with the highest late rates."""
    return reports.late_by_category(read_input(spark, data_dir, "shipments"), top=15)


def monthly_late_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute shipment volume and late rate by month."""
    return reports.monthly_late_trend(read_input(spark, data_dir, "shipments"))


def risk_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a risk score per lane that combines delay frequency and severity."""
    return reports.risk_score(read_input(spark, data_dir, "shipments"))


def late_by_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lateness metrics by the destination's weather condition on the order date."""
    return weather_effects.late_by_weather(
        *read_inputs(spark, data_dir, "shipments", "historical_weather")
    )


def late_by_order_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the late rate by order quantity."""
    return reports.late_by_order_size(read_input(spark, data_dir, "shipments"))


def carrier_scorecard(
    spark: SparkSession, data_dir: str, markets: tuple[str, ...] = reports.MARKETS
) -> DataFrame:
    """Pivot late rates, with one row per shipping mode and one column per market."""
    return reports.carrier_scorecard(read_input(spark, data_dir, "shipments"), markets)


def order_level_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each order as on time, partly late or late."""
    return reports.order_level_lateness(read_input(spark, data_dir, "shipments"))


def dashboard_cube(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Publish lateness metrics for every combination of the month, region, shipping mode and segment filters."""
    cube = reports.dashboard_cube(read_input(spark, data_dir, "shipments"))
    return publish(
        cube, f"{resolve_output_dir(spark, out_dir)}/dashboard_cube", database=database
    ).read()


def publish_dashboard_reports(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Publish the seven dashboard reports together, and return their control totals."""
    shipments, history = read_inputs(spark, data_dir, "shipments", "historical_weather")
    published_reports = dashboard.publish_reports(
        shipments, history, f"{resolve_output_dir(spark, out_dir)}/reports", database
    )
    return dashboard.compute_control_totals(published_reports)
