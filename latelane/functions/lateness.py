"""The definition of a late shipment and the metrics derived from it.

Every report aggregates order lines into four additive metrics. These can be rolled up to any
coarser grain or across micro-batches, and the rates and risk score are computed from them.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction
from math import lcm

from pyspark.sql import Column
from pyspark.sql import functions as F

from latelane.functions.aggregates import total
from latelane.functions.ratios import percentage, rounded_ratio, wide
from latelane.schemas import PROMISED_DAYS, ACTUAL_DAYS

LATENESS_METRICS = ("total_shipments", "late_shipments", "delay_rows", "delay_sum")

# The risk score is a weighted sum of late percentage and average delay, at ten points per day of delay.
LATE_WEIGHT = 0.7
DELAY_WEIGHT = 0.3
POINTS_PER_DAY = 10
# A group needs more rows than this for its rates to be considered reliable.
MIN_VOLUME = 30
# Scores at or above this threshold are high risk.
HIGH_RISK_THRESHOLD = 60
# Inclusive lower bound on the quantity in each order-size band.
SIZE_BAND_STARTS = (1, 2, 4, 6)


def is_late() -> Column:
    """Return whether actual days exceed promised days; false if either is null."""
    return F.coalesce(F.col(ACTUAL_DAYS) > F.col(PROMISED_DAYS), F.lit(False))


def delay() -> Column:
    """Return the delay in days as a bigint: 0 if early or on time, null if either day count is null."""
    diff_days = F.col(ACTUAL_DAYS).cast("long") - F.col(PROMISED_DAYS)
    return F.when(diff_days < 0, 0).otherwise(diff_days)


def has_day_counts() -> Column:
    """Return whether actual and promised days are both non-null."""
    return F.col(ACTUAL_DAYS).isNotNull() & F.col(PROMISED_DAYS).isNotNull()


def lateness_aggregates() -> list[Column]:
    """Return aggregate expressions that compute the four lateness metrics from order lines."""
    return [
        F.count("*").alias("total_shipments"),
        F.count_if(is_late()).alias("late_shipments"),
        F.count(delay()).alias("delay_rows"),
        total(delay()).alias("delay_sum"),
    ]


def stored_line_metrics() -> dict[str, Column]:
    """Return the lateness metrics for each cleaned order line from its stored `is_late` and `delay_days`."""
    values = (
        F.lit(1),
        F.zeroifnull("is_late"),
        F.col("delay_days").isNotNull(),
        F.zeroifnull("delay_days"),
    )
    return {name: value.cast("long") for name, value in zip(LATENESS_METRICS, values)}


def line_metrics() -> dict[str, Column]:
    """Return the four lateness metrics for each order line."""
    values = (F.lit(1), is_late(), has_day_counts(), F.zeroifnull(delay()))
    return {name: value.cast("long") for name, value in zip(LATENESS_METRICS, values)}


def sum_lateness_metrics() -> list[Column]:
    """Return aggregate expressions that roll up precomputed lateness metrics."""
    return [total(name).alias(name) for name in LATENESS_METRICS]


def late_pct() -> Column:
    """Compute the percentage of late lines from the lateness metrics, to one decimal place."""
    return percentage("late_shipments", "total_shipments").alias("late_pct")


def avg_delay_days() -> Column:
    """Compute the average non-null delay from the lateness metrics, to two decimal places. On-time lines count as 0."""
    return rounded_ratio("delay_sum", "delay_rows", 2).alias("avg_delay_days")


def risk_score(
    late_weight: float = LATE_WEIGHT, delay_weight: float = DELAY_WEIGHT
) -> Column:
    """Compute the weighted sum of late percentage and average delay from the lateness metrics, to one decimal place.

    Both terms share a common denominator, so only the final score is rounded. A group
    that is always one day late scores 73.0, and there is no upper bound.
    """
    late_coef = Fraction(str(late_weight)) * 100
    delay_coef = Fraction(str(delay_weight)) * POINTS_PER_DAY
    common_denom = lcm(late_coef.denominator, delay_coef.denominator)
    total_rows, late_rows, delay_rows, delay_sum = map(wide, LATENESS_METRICS)
    numerator = late_rows * delay_rows * int(
        late_coef * common_denom
    ) + delay_sum * total_rows * int(delay_coef * common_denom)
    return rounded_ratio(numerator, total_rows * delay_rows * common_denom, 1).alias(
        "risk_score"
    )


def size_band(lower_bounds: Sequence[int] = SIZE_BAND_STARTS) -> Column:
    """Bucket the order quantity into a size band, such as `below 1`, `1`, `2-3`, `6+` or `unknown`."""
    quantity = F.col("order_item_quantity")
    band = F.when(quantity.isNull(), "unknown").when(
        quantity < lower_bounds[0], f"below {lower_bounds[0]}"
    )
    for lower, upper in zip(lower_bounds, lower_bounds[1:]):
        band = band.when(
            quantity < upper,
            str(lower) if upper == lower + 1 else f"{lower}-{upper - 1}",
        )
    return band.otherwise(f"{lower_bounds[-1]}+")
