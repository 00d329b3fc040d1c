"""Lane risk ranking, high-risk flagging, point-in-time scoring and backtesting."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from latelane.functions.aggregates import total
from latelane.functions.calendar import order_day, ordered_before
from latelane.functions.lateness import (
    HIGH_RISK_THRESHOLD,
    MIN_VOLUME,
    LATENESS_METRICS,
    avg_delay_days,
    late_pct,
    risk_score,
    lateness_aggregates,
)
from latelane.operators.promises import day_count_range_aggs, with_structural_flag
from latelane.operators.reports import asc_sort_keys, score_lanes, tally
from latelane.scaling import as_lookup, numbered
from latelane.schemas import LANE_KEY, ORDERED_AT, SHIPPED_AT


def operational_risk_ranking(
    shipments: DataFrame, min_volume: int = MIN_VOLUME
) -> DataFrame:
    """Rank lanes by risk, excluding shipping modes that are late only because of their promised shipping time."""
    lane_metrics = shipments.groupBy(*LANE_KEY).agg(
        *lateness_aggregates(), *day_count_range_aggs()
    )
    return (
        with_structural_flag(lane_metrics, min_volume)
        .filter(~F.col("is_structural") & (F.col("total_shipments") > min_volume))
        .select(
            *LANE_KEY, "total_shipments", late_pct(), avg_delay_days(), risk_score()
        )
        .orderBy(F.desc_nulls_last("risk_score"), *asc_sort_keys(*LANE_KEY))
        .transform(numbered, "risk_rank")
        .withColumn("risk_rank", F.col("risk_rank").cast("int"))
    )


def scores_as_of(
    shipments: DataFrame, cutoff: date, min_volume: int = MIN_VOLUME
) -> DataFrame:
    """Eagerly compute a lookup table of lane risk scores from orders placed before `cutoff`."""
    return as_lookup(
        score_lanes(shipments.filter(ordered_before(cutoff)), min_volume).select(
            *LANE_KEY, "risk_score"
        )
    )


def flag_high_risk(
    shipments: DataFrame, scores: DataFrame, threshold: float = HIGH_RISK_THRESHOLD
) -> DataFrame:
    """Add `risk_score` and `is_high_risk` to batch or streaming order lines. Both are null for unscored lanes."""
    return shipments.join(scores, list(LANE_KEY), "left").withColumn(
        "is_high_risk", F.col("risk_score") >= threshold
    )


def point_in_time_risk(shipments: DataFrame, min_volume: int = MIN_VOLUME) -> DataFrame:
    """Score each lane on each of its order dates, using only data available at the start of that day.

    An order line becomes available the day after it is both ordered and shipped. Metrics are assigned
    to that date and accumulated as running totals per lane, which avoids a range self-join.
    """
    shipping_day = F.col(SHIPPED_AT).cast("date")
    available_from = F.when(
        shipping_day.isNotNull(), F.date_add(F.greatest(order_day(), shipping_day), 1)
    )
    dated_shipments = shipments.dropna(subset=[*LANE_KEY, ORDERED_AT])
    is_availability_date = F.col("role") == 1
    cumulative_window = Window.partitionBy(*LANE_KEY).orderBy("order_day")
    return (
        tally(
            dated_shipments,
            *LANE_KEY,
            order_day().alias("ordered_on"),
            available_from.alias("known_from"),
        )
        .select(
            *LANE_KEY,
            *LATENESS_METRICS,
            F.posexplode(F.array("ordered_on", "known_from")).alias(
                "role", "order_day"
            ),
        )
        .filter(F.col("order_day").isNotNull())
        .groupBy(*LANE_KEY, "order_day")
        .agg(
            F.bool_or(~is_availability_date).alias("has_orders"),
            *(
                total(name, is_availability_date).alias(name)
                for name in LATENESS_METRICS
            ),
        )
        .withColumns(
            {name: F.sum(name).over(cumulative_window) for name in LATENESS_METRICS}
        )
        .filter("has_orders")
        .select(
            *LANE_KEY,
            "order_day",
            F.col("total_shipments").alias("history_rows"),
            F.when(F.col("total_shipments") > min_volume, risk_score()).alias(
                "risk_score"
            ),
        )
    )


def risk_score_backtest(
    shipments: DataFrame,
    cutoff: date,
    thresholds: Sequence[int] = range(0, 101, 10),
    min_volume: int = MIN_VOLUME,
) -> DataFrame:
    """Return a confusion matrix per threshold, scoring lanes on orders before `cutoff` and testing on the rest."""
    is_history = F.col("is_history")
    is_scorable = (
        (F.col("total_shipments") > min_volume)
        & F.col(LANE_KEY[0]).isNotNull()
        & F.col(LANE_KEY[1]).isNotNull()
    )
    lane_metrics = (
        tally(
            shipments.filter(F.col(ORDERED_AT).isNotNull()),
            *LANE_KEY,
            ordered_before(cutoff).alias("is_history"),
        )
        .groupBy(*LANE_KEY)
        .agg(
            *(total(name, is_history).alias(name) for name in LATENESS_METRICS),
            total("late_shipments", ~is_history).alias("late"),
            total(
                F.col("total_shipments") - F.col("late_shipments"), ~is_history
            ).alias("punctual"),
        )
        .select(F.when(is_scorable, risk_score()).alias("score"), "late", "punctual")
    )
    # A zero-count placeholder keeps every threshold in the result when the input is empty.
    placeholder_lane = shipments.sparkSession.range(1).select(F.lit(0).alias("late"))
    is_flagged = F.col("score") >= F.col("threshold")
    return (
        lane_metrics.unionByName(placeholder_lane, allowMissingColumns=True)
        .withColumn("threshold", F.explode(F.lit(list(thresholds))))
        .groupBy("threshold")
        .agg(
            total("late", is_flagged).alias("true_positives"),
            total("punctual", is_flagged).alias("false_positives"),
            total("late", ~is_flagged).alias("false_negatives"),
            total("punctual", ~is_flagged).alias("true_negatives"),
            total(F.col("late") + F.col("punctual"), F.col("score").isNull()).alias(
                "unscored"
            ),
        )
    )
