"""Standard lateness reports.

Reports accept either order lines or pre-aggregated metrics (see `tally`), so several reports can
share one scan of the input. Strings are compared exactly, nulls form their own group and duplicate
rows are all counted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from latelane.functions import lateness
from latelane.functions.aggregates import total
from latelane.functions.calendar import order_month
from latelane.functions.lateness import (
    MIN_VOLUME,
    SIZE_BAND_STARTS,
    LATENESS_METRICS,
    avg_delay_days,
    late_pct,
)
from latelane.functions.ratios import percentage
from latelane.schemas import LANE_KEY

MARKETS = ("Aurvane", "Belmorra", "Cendrath", "Dovrelle", "Elsunia")
DASHBOARD_FILTERS = ("order_month", *LANE_KEY, "customer_segment")


def tally(shipments: DataFrame, *keys: Column | str) -> DataFrame:
    """Aggregate the four lateness metrics by `keys`, from order lines or finer-grained aggregates.

    `order_month` is a valid key; for order lines it is derived from the order date.
    """
    if set(LATENESS_METRICS) <= set(shipments.columns):
        return shipments.groupBy(*keys).agg(*lateness.sum_lateness_metrics())
    keys = [
        (
            order_month().alias(key)
            if isinstance(key, str) and key == "order_month"
            else key
        )
        for key in keys
    ]
    return shipments.groupBy(*keys).agg(*lateness.lateness_aggregates())


def asc_sort_keys(*columns: str) -> list[Column]:
    """Return tie-breaking sort keys: ascending by code point, with nulls last."""
    return [F.asc_nulls_last(column) for column in columns]


def on_time_kpi(shipments: DataFrame) -> DataFrame:
    """Return one row with the on-time rate, mean delay and volume. Unknown delays count as on time."""
    on_time_count = F.col("total_shipments") - F.col("late_shipments")
    return tally(shipments).select(
        percentage(on_time_count, "total_shipments").alias("on_time_pct"),
        avg_delay_days(),
        "total_shipments",
    )


def late_by_region(shipments: DataFrame) -> DataFrame:
    """Return the late count, late rate and mean delay per region, highest late rate first."""
    return (
        tally(shipments, "order_region")
        .select(
            "order_region",
            "total_shipments",
            "late_shipments",
            late_pct(),
            avg_delay_days(),
        )
        .orderBy(F.desc("late_pct"), *asc_sort_keys("order_region"))
    )


def late_by_shipping_mode(shipments: DataFrame) -> DataFrame:
    """Return the late rate and mean delay per shipping mode, highest late rate first."""
    return (
        tally(shipments, "shipping_mode")
        .select("shipping_mode", "total_shipments", late_pct(), avg_delay_days())
        .orderBy(F.desc("late_pct"), *asc_sort_keys("shipping_mode"))
    )


def late_by_category(shipments: DataFrame, top: int = 15) -> DataFrame:
    """Return the `top` categories by rounded late rate, with no minimum volume."""
    return (
        tally(shipments, "category_name")
        .select("category_name", "total_shipments", late_pct())
        .orderBy(F.desc("late_pct"), *asc_sort_keys("category_name"))
        .limit(top)
    )


def monthly_late_trend(shipments: DataFrame) -> DataFrame:
    """Return the volume and late rate for each month that has orders, with the null month last."""
    return (
        tally(shipments, "order_month")
        .select("order_month", "total_shipments", late_pct())
        .orderBy(*asc_sort_keys("order_month"))
    )


def score_lanes(shipments: DataFrame, min_volume: int = MIN_VOLUME) -> DataFrame:
    """Return the late rate, mean delay and risk score of each lane with more than `min_volume` lines, unsorted."""
    return (
        tally(shipments, *LANE_KEY)
        .filter(F.col("total_shipments") > min_volume)
        .select(
            *LANE_KEY,
            "total_shipments",
            late_pct(),
            avg_delay_days(),
            lateness.risk_score(),
        )
    )


def risk_score(shipments: DataFrame, min_volume: int = MIN_VOLUME) -> DataFrame:
    """Return the output of `score_lanes` sorted by descending risk score, with null scores first."""
    return score_lanes(shipments, min_volume).orderBy(
        F.desc_nulls_first("risk_score"), *asc_sort_keys(*LANE_KEY)
    )


def late_by_order_size(
    shipments: DataFrame, band_starts: Sequence[int] = SIZE_BAND_STARTS
) -> DataFrame:
    """Return the late rate and mean delay per order quantity band."""
    return tally(shipments, lateness.size_band(band_starts).alias("size_band")).select(
        "size_band", "total_shipments", late_pct(), avg_delay_days()
    )


def carrier_scorecard(
    shipments: DataFrame, markets: Sequence[str] = MARKETS
) -> DataFrame:
    """Return each shipping mode's late rate pivoted by `markets`, plus its overall late rate."""

    def late_rate(condition: Column | None = None) -> Column:
        return percentage(
            total("late_shipments", condition), total("total_shipments", condition)
        )

    market_rates = [
        late_rate(F.col("market") == market).alias(market.lower()) for market in markets
    ]
    mode_market_metrics = tally(shipments, "shipping_mode", "market")
    return mode_market_metrics.groupBy("shipping_mode").agg(
        *market_rates, late_rate().alias("all_markets")
    )


def dashboard_cube(
    shipments: DataFrame, dimensions: Sequence[str] = DASHBOARD_FILTERS
) -> DataFrame:
    """Compute lateness metrics for every combination of `dimensions`, including subtotals.

    `rolled_up` is the grouping ID, which distinguishes subtotals from null values. It has one bit per
    dimension, most significant first. The cube runs on pre-aggregated metrics rather than order lines.
    """
    return (
        tally(shipments, *dimensions)
        .cube(*dimensions)
        .agg(
            F.grouping_id().cast("int").alias("rolled_up"),
            *lateness.sum_lateness_metrics(),
        )
        .select(
            "rolled_up",
            *dimensions,
            "total_shipments",
            "late_shipments",
            late_pct(),
            avg_delay_days(),
        )
    )


def order_level_lateness(shipments: DataFrame) -> DataFrame:
    """Aggregate lateness and late sales per order. Requires order lines, not pre-aggregated metrics."""
    orders = (
        shipments.filter(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(
            F.count("*").alias("line_count"),
            F.count_if(lateness.is_late()).alias("late_lines"),
            F.max(lateness.delay()).try_cast("int").alias("max_delay_days"),
            total("sales").cast("decimal(38,2)").alias("order_sales"),
            total("sales", lateness.is_late())
            .cast("decimal(38,2)")
            .alias("late_sales"),
        )
    )
    late_lines = F.col("late_lines")
    outcome = F.when(late_lines == 0, "on_time").when(
        late_lines == F.col("line_count"), "late"
    )
    return orders.withColumn("outcome", outcome.otherwise("partly_late"))
