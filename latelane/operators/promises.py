"""Identify unrealistic delivery SLAs and evaluate alternatives."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from latelane.functions.aggregates import most_frequent, total
from latelane.functions.lateness import (
    MIN_VOLUME,
    delay,
    has_day_counts,
    late_pct,
    lateness_aggregates,
)
from latelane.schemas import DAY_COUNT_COLUMNS, LANE_KEY, PROMISED_DAYS, ACTUAL_DAYS


def day_count_range_aggs() -> list[Column]:
    """Return min and max aggregates for both day counts, over the lines where both are non-null."""
    valid_counts = {
        name: F.when(has_day_counts(), F.col(name)) for name in DAY_COUNT_COLUMNS
    }
    return [
        F.min(days).alias(f"least_{name}") for name, days in valid_counts.items()
    ] + [F.max(days).alias(f"greatest_{name}") for name, days in valid_counts.items()]


def with_structural_flag(
    aggregates: DataFrame, min_volume: int = MIN_VOLUME
) -> DataFrame:
    """Add `is_structural` to per-mode or per-lane aggregates that include `day_count_range_aggs`.

    A mode is structurally late if more than `min_volume` lines have both day counts and all miss
    the same SLA by the same amount. This indicates consistent operations and an unrealistic SLA.
    """
    mode_window = Window.partitionBy("shipping_mode")
    min_actual, min_promised = (
        F.min(f"least_{name}").over(mode_window) for name in DAY_COUNT_COLUMNS
    )
    max_actual, max_promised = (
        F.max(f"greatest_{name}").over(mode_window) for name in DAY_COUNT_COLUMNS
    )
    has_fixed_delay = (
        (min_actual == max_actual)
        & (min_promised == max_promised)
        & (min_actual > min_promised)
    )
    return aggregates.withColumn(
        "is_structural",
        (F.sum("delay_rows").over(mode_window) > min_volume) & has_fixed_delay,
    )


def sla_diagnosis(shipments: DataFrame, min_volume: int = MIN_VOLUME) -> DataFrame:
    """Report whether each mode is structurally late and, if so, propose an SLA it would meet."""
    mode_stats = shipments.groupBy("shipping_mode").agg(
        *lateness_aggregates(),
        *day_count_range_aggs(),
        F.min(ACTUAL_DAYS).alias("min_real"),
        F.max(ACTUAL_DAYS).alias("max_real"),
    )
    return with_structural_flag(mode_stats, min_volume).select(
        "shipping_mode",
        F.col("total_shipments").alias("n"),
        "min_real",
        "max_real",
        late_pct(),
        "is_structural",
        F.when(F.col("is_structural"), F.col(f"least_{ACTUAL_DAYS}")).alias(
            "proposed_days"
        ),
    )


def sla_what_if(
    shipments: DataFrame, extra_days: Sequence[int] = (0, 1, 2, 3)
) -> DataFrame:
    """Compute each mode's late rate and late sales with its SLA extended by each of `extra_days`."""
    still_late = F.col("delay") > F.col("extra_days")
    return (
        shipments.groupBy("shipping_mode", delay().alias("delay"))
        .agg(F.count("*").alias("lines"), F.sum("sales").alias("sales"))
        .withColumn("extra_days", F.explode(F.lit(list(extra_days))))
        .groupBy("shipping_mode", "extra_days")
        .agg(
            total("lines").alias("total_shipments"),
            total("lines", still_late).alias("late_shipments"),
            total("sales", still_late).cast("decimal(38,2)").alias("late_sales"),
        )
        .select(
            "shipping_mode",
            "extra_days",
            "total_shipments",
            "late_shipments",
            late_pct(),
            "late_sales",
        )
    )


def recommended_promise(
    shipments: DataFrame,
    percentiles: Sequence[int] = (50, 90, 99),
    min_volume: int = MIN_VOLUME,
) -> DataFrame:
    """Return each lane's most frequent SLA and the shortest SLA it would meet at each percentile.

    Percentiles are exact and computed from a histogram of days, which avoids sorting individual order lines.
    """
    lane_window = Window.partitionBy(*LANE_KEY)
    same_sla_window = lane_window.orderBy(PROMISED_DAYS).rangeBetween(
        Window.currentRow, Window.currentRow
    )
    histogram = (
        shipments.filter(F.col(ACTUAL_DAYS).isNotNull())
        .groupBy(*LANE_KEY, *DAY_COUNT_COLUMNS)
        .count()
        .withColumns(
            {
                "n": F.sum("count").over(lane_window),
                "arrived": F.sum("count").over(lane_window.orderBy(ACTUAL_DAYS)),
                "promise_lines": F.sum("count").over(same_sla_window),
            }
        )
    )
    percentile_aggs = [
        F.min(
            F.when(F.col("arrived") * 100 >= F.col("n") * percent, F.col(ACTUAL_DAYS))
        ).alias(f"days_p{percent}")
        for percent in percentiles
    ]
    return (
        histogram.filter(F.col("n") > min_volume)
        .groupBy(*LANE_KEY, "n")
        .agg(
            most_frequent(PROMISED_DAYS, "promise_lines").alias("current_days"),
            *percentile_aggs,
        )
    )
