"""Ratios of counts.

Floating-point division can round ties incorrectly: 201/200 is stored just below 1.005 and
would round down. Published figures are therefore rounded using integer arithmetic.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def wide(value: Column | str) -> Column:
    """Cast an integer to `decimal(38,0)` so that products of row counts cannot overflow."""
    return (F.col(value) if isinstance(value, str) else value).cast("decimal(38,0)")


def rounded_ratio(
    numerator: Column | str, denominator: Column | str, decimal_places: int
) -> Column:
    """Divide two non-negative integers, rounding half up. Return null if `denominator` is 0."""
    scale = 10**decimal_places
    divisor = wide(denominator)
    scaled_ratio = F.call_function(
        "div", wide(numerator) * (2 * scale) + divisor, F.nullifzero(divisor * 2)
    )
    return scaled_ratio / float(scale)


def percentage(count: Column | str, total: Column | str) -> Column:
    """Return `count` as a percentage of `total` to one decimal place, or null if `total` is 0."""
    return rounded_ratio(wide(count) * 100, total, 1)


def percentage_point_diff(pct: Column, baseline_pct: Column) -> Column:
    """Subtract two percentages with one decimal place, rounding away floating-point error."""
    return F.rint((pct - baseline_pct) * 10) / 10


def z_score(
    count: Column, total: Column, baseline_count: Column, baseline_total: Column
) -> Column:
    """Return the pooled two-proportion z-score, or null if both proportions are 0 or both are 1."""
    pooled_rate = (count + baseline_count) / (total + baseline_total)
    standard_error = F.sqrt(
        pooled_rate * (1 - pooled_rate) * (1 / total + 1 / baseline_total)
    )
    return F.try_divide(count / total - baseline_count / baseline_total, standard_error)
