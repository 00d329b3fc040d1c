"""Lateness breakdowns by factor, geography and combinations of factors."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction
from functools import reduce
from itertools import combinations
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from latelane.functions.aggregates import total
from latelane.functions.json_values import json_literal
from latelane.functions.lateness import (
    MIN_VOLUME,
    LATENESS_METRICS,
    late_pct,
    sum_lateness_metrics,
)
from latelane.functions.ratios import percentage_point_diff, wide
from latelane.operators.reports import tally
from latelane.scaling import (
    as_lookup,
    checkpoint,
    checkpoint_measured,
    estimate_row_bytes,
    spread_by_size,
)

FACTORS = (
    "order_region",
    "shipping_mode",
    "market",
    "category_name",
    "customer_segment",
    "department_name",
)
SEGMENT_FACTORS = (
    "order_region",
    "order_city",
    "shipping_mode",
    "category_name",
    "customer_segment",
)
GEOGRAPHY_LEVELS = ("market", "order_region", "order_country", "order_city")


def factor_spread(
    shipments: DataFrame, factors: Sequence[str] = FACTORS, min_volume: int = MIN_VOLUME
) -> DataFrame:
    """Rank the string columns in `factors` by the range of late rates across their values."""
    # An unpartitioned window is safe here because there is only one row per factor.
    rank_window = Window.orderBy(F.desc("spread"), "dimension")
    return (
        tally(shipments, *factors)
        .unpivot(list(LATENESS_METRICS), list(factors), "dimension", "value")
        .filter(F.col("value").isNotNull())
        .transform(tally, "dimension", "value")
        .filter(F.col("total_shipments") > min_volume)
        .select("dimension", late_pct())
        .groupBy("dimension")
        .agg(F.min("late_pct").alias("min_pct"), F.max("late_pct").alias("max_pct"))
        .withColumn("spread", percentage_point_diff(F.col("max_pct"), F.col("min_pct")))
        .withColumn("spread_rank", F.row_number().over(rank_window))
    )


def geography_drilldown(
    shipments: DataFrame, levels: Sequence[str] = GEOGRAPHY_LEVELS
) -> DataFrame:
    """Return each location in the hierarchy with its share of its parent's late lines and its rank among siblings.

    A parent can have many children, so ranks come from a histogram of sibling late counts instead of
    sorting the locations. The histogram has O(sqrt(n)) rows for n order lines.
    """
    depth = F.col("depth")
    late_count = F.col("late_shipments")
    parent_key = F.struct(
        *(
            F.when(depth > level, F.col(name)).alias(name)
            for level, name in enumerate(levels, 1)
        )
    )
    locations = checkpoint(
        tally(shipments, *levels)
        .groupingSets([levels[:end] for end in range(1, len(levels) + 1)], *levels)
        .agg(
            (len(levels) - F.bit_count(F.grouping_id())).alias("depth"),
            *sum_lateness_metrics(),
        )
        .select("depth", *levels, "total_shipments", "late_shipments")
    ).withColumn("parent", parent_key)
    join_keys = ["depth", "parent", "late_shipments"]
    sibling_window = Window.partitionBy("depth", "parent")
    higher_ranked_count = F.sum("count").over(
        sibling_window.orderBy(late_count.desc())
    ) - F.col("count")
    rankings = (
        locations.groupBy(*join_keys)
        .count()
        .select(
            *join_keys,
            F.try_divide(
                late_count, F.sum(late_count * F.col("count")).over(sibling_window)
            ).alias("parent_late_share"),
            (higher_ranked_count + 1).cast("int").alias("late_rank"),
        )
    )
    return locations.join(as_lookup(rankings), join_keys).select(
        "depth",
        *levels,
        "total_shipments",
        "late_shipments",
        "parent_late_share",
        "late_rank",
    )


def high_risk_segments(
    shipments: DataFrame,
    factors: Sequence[str] = SEGMENT_FACTORS,
    partition_factor: str = "order_city",
    max_factors: int = 3,
    min_lift: float = 1.25,
    min_volume: int = MIN_VOLUME,
) -> DataFrame:
    """Find segments of up to `max_factors` factors whose late rate is at least `min_lift` times the overall rate.

    A null factor in the result means any value. Lift is compared using integer arithmetic, so a
    segment exactly at the threshold qualifies.

    `partition_factor` is the highest-cardinality factor. Segments that include it are aggregated and
    filtered after a single shuffle on that column; the rest come from a small aggregate without it.
    The shuffle's partition count scales with the data, so larger inputs add tasks instead of enlarging them.
    """
    other_factors = [name for name in factors if name != partition_factor]
    base_metrics = tally(shipments, *factors)
    base_metrics, base_stats = checkpoint_measured(
        base_metrics, size=total(estimate_row_bytes(base_metrics))
    )
    coarse_metrics, totals = checkpoint_measured(
        tally(base_metrics, *other_factors),
        lines=total("total_shipments"),
        late=total("late_shipments"),
    )
    subsets = [
        subset
        for size in range(max_factors + 1)
        for subset in combinations(other_factors, size)
    ]
    fine_subsets = [subset for subset in subsets if len(subset) < max_factors]
    fine_metrics = (
        base_metrics.filter(F.col(partition_factor).isNotNull())
        .transform(
            spread_by_size, base_stats["size"] * len(fine_subsets), partition_factor
        )
        .withColumn(
            "volume",
            F.sum("total_shipments").over(Window.partitionBy(partition_factor)),
        )
        .filter(F.col("volume") > min_volume)
    )
    segments = _aggregate_segments(
        fine_metrics, other_factors, fine_subsets, partition_factor
    )
    observed = wide("late_shipments") * totals["lines"]
    expected = wide("total_shipments") * totals["late"]
    lift_threshold = Fraction(str(min_lift))
    return (
        segments.unionByName(
            _aggregate_segments(coarse_metrics, other_factors, subsets[1:]),
            allowMissingColumns=True,
        )
        .filter(F.col("total_shipments") > min_volume)
        .filter(
            (expected > 0)
            & (
                observed * lift_threshold.denominator
                >= expected * lift_threshold.numerator
            )
        )
        .select(*factors, "total_shipments", "late_shipments")
        .withColumn(
            "lift", F.try_divide(observed.cast("double"), expected.cast("double"))
        )
    )


def _aggregate_segments(
    metrics: DataFrame,
    factors: Sequence[str],
    subsets: Sequence[Sequence[str]],
    *partition_keys: str,
) -> DataFrame:
    """Aggregate lateness metrics by `partition_keys` and each subset of `factors`, skipping null factor values.

    Unlike grouping sets, `explode` preserves the partitioning by `partition_keys`, avoiding another shuffle.
    """
    subset_masks = json_literal(
        [[name in subset for name in factors] for subset in subsets],
        "array<array<boolean>>",
    )
    in_subset = {
        name: F.col("chosen")[position] for position, name in enumerate(factors)
    }
    return (
        metrics.withColumn("chosen", F.explode(subset_masks))
        .filter(
            reduce(
                and_,
                (~in_subset[name] | F.col(name).isNotNull() for name in factors),
                F.lit(True),
            )
        )
        .transform(
            tally,
            *partition_keys,
            *(F.when(in_subset[name], F.col(name)).alias(name) for name in factors),
        )
    )
