"""Adjusted odds ratios of late delivery by region, shipping mode, order size and weather."""

from __future__ import annotations

import math

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from latelane.functions.lateness import has_day_counts
from latelane.models.additive import AdditiveFit
from latelane.models.features import TrainingCells, identity_factors
from latelane.operators.weather_effects import aggregate_by_weather
from latelane.schemas import LANE_KEY

BULK_QUANTITY_THRESHOLD = 5
FACTORS = (*LANE_KEY, "order_size", "weather_condition")
_RESULT_SCHEMA = pa.schema(
    {
        "factor": pa.string(),
        "factor_value": pa.string(),
        "n": pa.int64(),
        "odds_ratio": pa.float64(),
    }
)


def fit_late_odds_ratios(
    shipments: DataFrame, weather_history: DataFrame, l2_penalty: float = 0.0005
) -> DataFrame:
    """Fit a logistic regression on order lines joined to weather and return each factor value's odds ratio.

    The fit minimises the mean log loss plus `l2_penalty` times the sum of squared coefficients.
    Regularisation keeps the ratio finite for a mode that is always late.
    """
    valid_lines = shipments.filter(has_day_counts()).dropna(
        subset=[*LANE_KEY, "order_item_quantity"]
    )
    order_size = F.when(
        F.col("order_item_quantity") > BULK_QUANTITY_THRESHOLD, "bulk"
    ).otherwise("small")
    training = TrainingCells.of(
        aggregate_by_weather(
            valid_lines.withColumn("order_size", order_size),
            weather_history,
            *LANE_KEY,
            "order_size",
        ),
        identity_factors(FACTORS),
        target=F.col("late_shipments"),
        lines=F.col("total_shipments"),
    )
    fit = AdditiveFit(training, logistic=True)
    # If all lines have the same label, the intercept alone explains it and every coefficient stays 0.
    if 0 < (training.cells.agg(F.sum("target")).first()[0] or 0) < training.lines:
        fit.adjust(
            F.col("lines"), 2 * l2_penalty * training.lines, intercept_penalty=0.0
        )
    rows = [
        dict(
            zip(
                _RESULT_SCHEMA.names,
                (
                    *term.split("=", 1),
                    training.lines_per_term[term],
                    math.exp(coefficient),
                ),
            )
        )
        for term, coefficient in fit.model().effects.items()
    ]
    return shipments.sparkSession.createDataFrame(
        pa.Table.from_pylist(rows, _RESULT_SCHEMA)
    )
