"""Lateness risk per city, adjusted for shipping mode mix, with small cities shrunk toward the mean."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from latelane.functions.json_values import json_literal
from latelane.functions.lateness import sum_lateness_metrics
from latelane.operators.reports import tally
from latelane.scaling import checkpoint, checkpoint_measured, collect_bounded

MAX_MODES = 100_000
_ANDERSON_HISTORY_SIZE = 10
_MAX_STEPS = 500


def city_risk_factors(
    shipments: DataFrame, prior_late: float = 30.0, tolerance: float = 1e-7
) -> DataFrame:
    """Estimate each city's `risk_factor`: observed over expected late lines, with `prior_late` added to both.

    The expected count comes from the rates of the city's shipping modes. A mode's rate is in turn its late count
    divided by the sum of its lines' city factors, so the two are solved jointly. Each iteration makes one pass
    over the cities; only per-mode aggregates are collected to the driver.
    """
    cells = checkpoint(
        tally(
            shipments.dropna(subset=["order_city", "shipping_mode"]),
            "order_city",
            "shipping_mode",
        )
    )
    late_modes_df = tally(cells, "shipping_mode").filter(F.col("late_shipments") > 0)
    modes = collect_bounded(late_modes_df, MAX_MODES, "shipping modes")
    mode_names = [mode.shipping_mode for mode in modes]
    late_counts, total_counts = (
        np.array([mode[name] for mode in modes], float)
        for name in ("late_shipments", "total_shipments")
    )
    # Modes that are never late have rate 0 and can be omitted, so a city's mix has at most `MAX_MODES` entries.
    mode_lines = F.struct("shipping_mode", F.col("total_shipments").alias("lines"))
    mix_entry = F.when(F.col("shipping_mode").isin(mode_names), mode_lines)
    cities, metrics = checkpoint_measured(
        cells.groupBy("order_city").agg(
            *sum_lateness_metrics(), F.collect_list(mix_entry).alias("mix")
        ),
        cities=F.count("*"),
    )

    def compute_risk_factor(log_rates: np.ndarray) -> Column:
        rates = json_literal(
            dict(zip(mode_names, np.exp(log_rates))), "map<string,double>"
        )
        expected = F.aggregate(
            "mix",
            F.lit(0.0),
            lambda acc, entry: acc + entry.lines * rates[entry.shipping_mode],
        )
        return ((F.col("late_shipments") + prior_late) / (expected + prior_late)).alias(
            "risk_factor"
        )

    def update_log_rates(log_rates: np.ndarray) -> np.ndarray:
        """Re-estimate the log rates from the current city factors, normalised to mean 1 as they are at convergence."""
        city_sentinel = F.struct(
            F.lit(None).cast("string").alias("shipping_mode"),
            F.lit(1).cast("long").alias("lines"),
        )
        exposures = dict(
            cities.select("mix", compute_risk_factor(log_rates))
            .select("risk_factor", F.inline(F.concat("mix", F.array(city_sentinel))))
            .groupBy("shipping_mode")
            .agg(F.sum(F.col("lines") * F.col("risk_factor")))
            .collect()
        )
        mean_factor = exposures[None] / metrics["cities"]
        return np.log(
            late_counts
            * mean_factor
            / np.array([exposures[name] for name in mode_names])
        )

    initial_log_rates = np.log(late_counts / total_counts)
    fitted_log_rates = (
        find_fixed_point(update_log_rates, initial_log_rates, tolerance)
        if modes
        else initial_log_rates
    )
    return cities.select(
        "order_city",
        "total_shipments",
        "late_shipments",
        compute_risk_factor(fitted_log_rates),
    )


def find_fixed_point(
    update: Callable[[np.ndarray], np.ndarray], point: np.ndarray, tolerance: float
) -> np.ndarray:
    """Find a fixed point of `update` using Anderson acceleration.

    Plain fixed-point iteration can converge slowly: for large cities, a change in a mode's rate is almost cancelled
    by the opposite change in its cities' factors. Extrapolating from recent iterations avoids this.
    """
    points = []
    residuals = []
    history_size = min(_ANDERSON_HISTORY_SIZE, len(point))
    for _ in range(_MAX_STEPS):
        residual = update(point) - point
        points = [*points[-history_size:], point]
        residuals = [*residuals[-history_size:], residual]
        point_diffs = np.diff(points, axis=0).T
        residual_diffs = np.diff(residuals, axis=0).T
        mixing_weights = np.linalg.lstsq(residual_diffs, residual, rcond=None)[0]
        step = residual - (point_diffs + residual_diffs) @ mixing_weights
        step_size = np.abs(step).max()
        point = point + step / max(step_size, 1.0)
        if len(points) > 1 and step_size < tolerance:
            return point
    raise ArithmeticError(f"The rates did not settle within {_MAX_STEPS} steps.")
