"""Sampling, bootstrapping and reweighting of order lines.

Random numbers are derived by hashing row values with a seed, so results are independent of
input partitioning and task retries.
"""

from __future__ import annotations

from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from latelane.functions.aggregates import total
from latelane.functions.lateness import (
    DELAY_WEIGHT,
    LATE_WEIGHT,
    MIN_VOLUME,
    POINTS_PER_DAY,
    has_day_counts,
    is_late,
)
from latelane.functions.weather import weather_condition
from latelane.operators.reports import tally
from latelane.operators.weather_effects import aggregate_by_city_day
from latelane.scaling import (
    as_lookup,
    checkpoint,
    checkpoint_measured,
    collect_columns,
    prevent_broadcast,
    with_join_hint,
    estimate_row_bytes,
)
from latelane.schemas import CITY_DAY_KEY, LANE_KEY

RAKING_MARGINS = ("market", "order_month", "shipping_mode")
MAX_RAKING_CELLS = 5_000_000
# Initial oversampling margin above each quota, in standard deviations.
_SPARE_DEVIATIONS = 6
# Expected number of copies the prefilter samples for a row at the cutoff; a quarter of this is enough to pass.
_SCREENED_COPIES = 128
_FINGERPRINT_COLUMNS = ["print_high", "print_low"]


def stratified_sample(
    shipments: DataFrame, per_lane: int = 200, seed: int = 0
) -> DataFrame:
    """Sample up to `per_lane` rows per lane with equal probability, without replacement, and add their `weight`.

    Each row gets an exponentially distributed sort key, and the smallest keys fill each stratum's quota. Only rows
    within a cutoff are sorted, and the cutoff is raised until every quota is met. Duplicate rows share a
    fingerprint, so their smallest keys are generated directly as exponential order statistics.
    """
    hash_inputs = [
        expr
        for name in shipments.columns
        for expr in (F.col(name).isNull(), F.col(name))
    ]
    fingerprints = [
        F.xxhash64(F.lit(name), *hash_inputs).alias(name)
        for name in _FINGERPRINT_COLUMNS
    ]
    copies = F.col("copies")
    quota = F.col("quota")
    sort_key = F.col("wait")
    copy_number = F.col("arrival")

    def draw_exponential(draw_number: Column) -> Column:
        return -F.log(_deterministic_uniform(seed, *_FINGERPRINT_COLUMNS, draw_number))

    quotas = _allocate_sample_sizes(shipments, per_lane, seed).filter(quota > 0)
    quotas, quota_stats = checkpoint_measured(
        quotas, lines=total(quota), size=F.sum(estimate_row_bytes(quotas))
    )
    stratum_keys = [F.struct(*LANE_KEY).alias("lane"), is_late().alias("late")]
    lines = shipments.select(F.struct("*").alias("line"), *stratum_keys, *fingerprints)
    lines = lines.join(with_join_hint(quotas, quota_stats["size"]), ["lane", "late"])
    fingerprint_window = Window.partitionBy(*_FINGERPRINT_COLUMNS).orderBy(copy_number)
    for attempt in count():
        sample_fraction = (
            (quota + _SPARE_DEVIATIONS * (F.sqrt(quota) + 1))
            * 2**attempt
            / F.col("candidates")
        )
        cutoff = F.when(sample_fraction < 1, -F.log1p(-sample_fraction)).otherwise(
            float("inf")
        )
        candidate_fingerprints = as_lookup(
            _find_frequent_fingerprints(
                lines, draw_exponential(F.lit(1)) / cutoff, seed
            )
        )
        sample, sample_stats = checkpoint_measured(
            lines.join(candidate_fingerprints, _FINGERPRINT_COLUMNS, "left_semi")
            .groupBy(*lines.columns)
            .agg(F.count("*").alias("copies"))
            .withColumn(
                "arrival",
                F.explode(F.sequence(F.lit(1), F.least(copies, quota).cast("int"))),
            )
            # The gap to the next key is the minimum of `copies - copy_number + 1` exponential draws.
            .withColumn(
                "wait",
                F.sum(draw_exponential(copy_number) / (copies - copy_number + 1)).over(
                    fingerprint_window
                ),
            )
            .filter(sort_key <= cutoff)
            .withColumn(
                "place",
                F.row_number().over(
                    Window.partitionBy("lane", "late").orderBy(
                        sort_key, *_FINGERPRINT_COLUMNS
                    )
                ),
            )
            .filter(F.col("place") <= quota)
            .select("line.*", "weight"),
            lines=F.count("*"),
        )
        if sample_stats["lines"] == quota_stats["lines"]:
            return sample


def _find_frequent_fingerprints(
    lines: DataFrame, min_count: Column, seed: int
) -> DataFrame:
    """Return fingerprints that occur at least `min_count` times, possibly with a few false positives.

    Rows are sampled at a rate inversely proportional to `min_count`, so the shuffle grows only
    logarithmically with the row count. The probability of missing a fingerprint is below 1e-22.
    """
    return (
        lines.select(*_FINGERPRINT_COLUMNS, min_count.alias("needed"))
        .filter(F.rand(seed) * F.col("needed") < _SCREENED_COPIES)
        .groupBy(*_FINGERPRINT_COLUMNS, "needed")
        .count()
        .filter(F.col("count") >= F.least("needed", F.lit(_SCREENED_COPIES / 4)))
        .select(*_FINGERPRINT_COLUMNS)
    )


def _allocate_sample_sizes(shipments: DataFrame, per_lane: int, seed: int) -> DataFrame:
    """Return the population size, sample size and weight for each lane's late and on-time strata.

    Allocation is proportional, so the sample preserves the lane's late rate. Stochastic rounding
    gives every row in a lane the same inclusion probability.
    """
    line_count = F.col("total_shipments")
    sample_size = F.least("total_shipments", F.lit(per_lane))
    late_count = F.col("late_shipments")
    late_quota = F.floor(
        sample_size * late_count / line_count + _deterministic_uniform(seed, *LANE_KEY)
    )
    return (
        tally(shipments, *LANE_KEY)
        .withColumn("late", F.explode(F.lit([True, False])))
        .select(
            F.struct(*LANE_KEY).alias("lane"),
            "late",
            F.when(F.col("late"), late_quota)
            .otherwise(sample_size - late_quota)
            .alias("quota"),
            F.when(F.col("late"), late_count)
            .otherwise(line_count - late_count)
            .alias("candidates"),
            (line_count / sample_size).alias("weight"),
        )
    )


def risk_score_intervals(
    shipments: DataFrame,
    confidence: float = 0.95,
    replicates: int = 400,
    seed: int = 0,
    min_orders: int = MIN_VOLUME,
) -> DataFrame:
    """Return each lane's unrounded risk score with a bootstrap confidence interval, resampling by order.

    Lines within an order are correlated, so resampling individual lines would give intervals that are
    too narrow. This is a Poisson bootstrap: each order gets a Poisson(1) weight in each replicate.
    Orders with identical metrics are interchangeable, so a group of `n` gets a single Poisson(n) weight,
    which makes the cost of the replicates nearly independent of input size.
    """
    line_count = F.col("total_shipments")
    order_count = F.col("orders")
    risk_points = 100 * LATE_WEIGHT * F.col(
        "late_shipments"
    ) + POINTS_PER_DAY * DELAY_WEIGHT * F.col("delay_sum")
    order_groups = checkpoint(
        tally(
            shipments.filter(has_day_counts()).dropna(subset=["order_id", *LANE_KEY]),
            *LANE_KEY,
            "order_id",
        )
        .groupBy(*LANE_KEY, line_count, risk_points.alias("points"))
        .agg(F.count("*").alias("orders"))
    )

    def weighted_score(weight: Column) -> Column:
        return F.try_divide(F.sum(weight * F.col("points")), F.sum(weight * line_count))

    lane_scores = order_groups.groupBy(*LANE_KEY).agg(
        F.sum(order_count).alias("order_count"),
        weighted_score(order_count).alias("risk_score"),
    )

    def draw_poisson_weights(group_hashes: pa.Array, group_sizes: pa.Array) -> pa.Array:
        seeds = group_hashes.to_numpy().view(np.uint64)
        draws = [
            np.random.default_rng(group_seed).poisson(mean, replicates)
            for group_seed, mean in zip(seeds, group_sizes.to_numpy())
        ]
        return pa.array(draws, pa.list_(pa.int64()))

    bootstrap_weights = F.arrow_udf(draw_poisson_weights, "array<long>")(
        F.xxhash64(F.lit(seed), *LANE_KEY, line_count, "points"), order_count
    )
    tail_prob = (1 - confidence) / 2
    # Integer weights keep the sums exact, so the result does not depend on aggregation order.
    intervals = (
        order_groups.select(
            "*", F.posexplode(bootstrap_weights).alias("replicate", "times")
        )
        .groupBy(*LANE_KEY, "replicate")
        .agg(weighted_score(F.col("times")).alias("score"))
        .groupBy(*LANE_KEY)
        .agg(
            F.percentile("score", tail_prob).alias("score_low"),
            F.percentile("score", 1 - tail_prob).alias("score_high"),
        )
    )
    return lane_scores.filter(F.col("order_count") > min_orders).join(
        intervals, list(LANE_KEY)
    )


def reweight_weather_sample(
    shipments: DataFrame, history: DataFrame, iterations: int = 20
) -> DataFrame:
    """Return late rates per weather condition, reweighting rows with weather data to match the population.

    Weather data covers only the busiest cities. Raking scales the sample weights to each margin in
    turn: market, month and shipping mode. All rows in a cell share a weight, so after one scan the
    iterations run only on the three-way contingency table, whose size does not grow with the row count.
    """
    worst_weather = (
        history.filter(F.col("weather_code").isNotNull())
        .groupBy(*CITY_DAY_KEY)
        .agg(F.max("weather_code").alias("weather_code"))
        .select(*CITY_DAY_KEY, weather_condition().alias("weather_condition"))
    )
    in_sample = F.col("weather_condition").isNotNull()
    line_count = F.col("total_shipments")
    weight = F.col("weight")
    cell_metrics = checkpoint(
        aggregate_by_city_day(shipments, *RAKING_MARGINS)
        .join(prevent_broadcast(worst_weather), list(CITY_DAY_KEY), "left")
        .transform(tally, *RAKING_MARGINS, "weather_condition")
        .withColumns({margin: F.xxhash64(margin) for margin in RAKING_MARGINS})
    )
    contingency_table = cell_metrics.groupBy(*RAKING_MARGINS).agg(
        total(line_count).alias("lines"), total(line_count, in_sample).alias("sampled")
    )
    contingency_table = collect_columns(
        contingency_table, MAX_RAKING_CELLS, "combinations of market, month and mode"
    )
    raking_factors = contingency_table.select(RAKING_MARGINS).append_column(
        "factor", pa.array(_rake(contingency_table, iterations))
    )
    raking_factors = with_join_hint(
        shipments.sparkSession.createDataFrame(raking_factors),
        2 * raking_factors.nbytes,
    )
    return (
        cell_metrics.filter(in_sample)
        .join(raking_factors, list(RAKING_MARGINS))
        .withColumn("weight", line_count * F.col("factor"))
        .groupBy("weather_condition")
        .agg(
            total(line_count).alias("sample_rows"),
            F.sum(weight).alias("weighted_shipments"),
            (
                100
                * F.sum(weight * F.col("late_shipments") / line_count)
                / F.sum(weight)
            ).alias("weighted_late_pct"),
        )
    )


def _rake(contingency_table: pa.Table, iterations: int) -> np.ndarray:
    """Compute the per-row sample weight for each cell using iterative proportional fitting."""
    population_counts = contingency_table["lines"].to_numpy()
    sample_counts = contingency_table["sampled"].to_numpy()
    margin_codes = [
        np.unique(contingency_table[margin].to_numpy(), return_inverse=True)[1]
        for margin in RAKING_MARGINS
    ]
    factors = np.ones(len(contingency_table))
    has_samples = sample_counts > 0
    for codes in margin_codes * iterations:
        target_totals = np.bincount(codes, population_counts)
        weighted_totals = np.bincount(codes, sample_counts * factors)
        factors[has_samples] *= (
            target_totals[codes[has_samples]] / weighted_totals[codes[has_samples]]
        )
    return factors


def _deterministic_uniform(seed: int, *keys: Column | str) -> Column:
    """Return a uniform pseudorandom number in the open interval (0, 1), determined by `seed` and `keys`."""
    return (F.shiftrightunsigned(F.xxhash64(F.lit(seed), *keys), 12) + 0.5) / 2.0**52
