"""Approximate aggregations using sketches whose size is independent of the row count."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from latelane.functions.calendar import order_month
from latelane.functions.lateness import is_late

# Log2 of the number of HyperLogLog buckets; the standard error is about 0.8%.
SKETCH_BITS = 14
_ROLLUP_LEVELS = {
    "region_month": ("order_region", "order_month"),
    "region": ("order_region",),
    "all": (),
}
_SKETCHED_ENTITIES = ("order", "late_order", "city")


def find_frequent_cities(shipments: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Return cities that account for at least `min_share` of the order lines with a non-null city.

    A Misra-Gries summary with `2 / min_share` counters has no false negatives. A second pass counts
    only its candidates, so the reported counts are exact and no task keeps a counter for every city.
    """
    city = F.col("order_city")
    non_null_cities = shipments.select(city).filter(city.isNotNull())
    candidates = non_null_cities.freqItems(["order_city"], min_share / 2).first()[0]
    counts = non_null_cities.groupBy(
        F.when(city.isin(candidates), city).alias("order_city")
    ).count()
    return (
        counts.agg(
            F.collect_list(F.struct(city, "count")).alias("candidates"),
            F.sum("count").alias("lines"),
        )
        .select(F.inline("candidates"), "lines")
        .filter(city.isNotNull() & (F.col("count") / F.col("lines") >= min_share))
        .select(city, F.col("count").alias("estimated_count"))
    )


def build_hll_sketches(shipments: DataFrame, bits: int = SKETCH_BITS) -> DataFrame:
    """Build mergeable HyperLogLog sketches of orders, late orders and cities per region and month."""
    order_id = F.col("order_id")
    # HLL sketches ignore empty strings, so prefix city names to make sure they are all counted.
    values = (order_id, F.when(is_late(), order_id), F.concat(F.lit("@"), "order_city"))
    return shipments.groupBy("order_region", order_month().alias("order_month")).agg(
        *(
            F.hll_sketch_agg(value, bits).alias(f"{name}_sketch")
            for name, value in zip(_SKETCHED_ENTITIES, values)
        )
    )


def estimate_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct counts per region and month, per region and overall from `build_hll_sketches` output."""
    estimates = [
        F.hll_sketch_estimate(F.hll_union_agg(f"{name}_sketch")).alias(f"{name}_count")
        for name in _SKETCHED_ENTITIES
    ]
    by_region_month, by_region, overall = (
        sketches.groupBy(*keys).agg(*estimates).select(F.lit(level).alias("level"), "*")
        for level, keys in _ROLLUP_LEVELS.items()
    )
    return by_region_month.unionByName(by_region, allowMissingColumns=True).unionByName(
        overall, allowMissingColumns=True
    )


def sales_percentiles(
    shipments: DataFrame,
    percentiles: Sequence[int] = (50, 90, 99),
    accuracy: int = 2000,
) -> DataFrame:
    """Estimate sales percentiles by shipping mode and late flag, with relative rank error at most `1 / accuracy`."""
    estimates = F.percentile_approx(
        "sales", [percent / 100 for percent in percentiles], accuracy
    )
    return (
        shipments.filter(F.col("sales").isNotNull())
        .groupBy("shipping_mode", is_late().cast("int").alias("is_late"))
        .agg(
            F.count("*").alias("n"),
            *(
                estimates[i].alias(f"p{percent}")
                for i, percent in enumerate(percentiles)
            ),
        )
    )
