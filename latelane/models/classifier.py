"""Predict the probability that an order line will be late, using features available at order time.

The model is a logistic regression with one coefficient per factor level. A ridge penalty shrinks rare
levels toward zero, and levels unseen in training contribute nothing. Very large groups of identical lines are
down-weighted during fitting; each shipping mode is then calibrated to its late rate over all lines.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping
from datetime import date

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from latelane.functions.calendar import order_day, ordered_before
from latelane.functions.json_values import json_literal
from latelane.functions.lateness import has_day_counts, is_late
from latelane.models.additive import AdditiveFit, AdditiveModel
from latelane.models.evaluation import (
    HoldoutResult,
    ModeMeans,
    evaluate_probabilities,
    split_by_order_time,
)
from latelane.models.features import (
    ORDER_FACTORS,
    WEATHER_FACTORS,
    TrainingCells,
    identity_factors,
    factor_columns,
    terms_sql,
)
from latelane.operators.reports import tally
from latelane.operators.weather_history import label_conditions
from latelane.scaling import as_lookup, checkpoint
from latelane.schemas import CITY_DAY_KEY

log = logging.getLogger(__name__)

# A factor level with about this many lines is shrunk to half of its unregularised effect.
PRIOR_LINES = 50.0
# Promised days are nearly collinear with mode, and market with region; either would split one attribution in two.
EXPLAINED_FACTORS = {
    name: expr
    for name, expr in ORDER_FACTORS.items()
    if name not in ("promised_days", "market")
}
_LIFT_SCHEMA = pa.schema(
    dict(
        model=pa.string(),
        training_rows=pa.int64(),
        test_rows=pa.int64(),
        auc=pa.float64(),
        brier=pa.float64(),
    )
)


def train(
    shipments: DataFrame, factors: Mapping[str, str] = ORDER_FACTORS
) -> AdditiveModel:
    """Train on all lines with a known outcome. The model includes its feature preparation."""
    return _fit_model(_cells(shipments, factors))


def score(
    model: AdditiveModel, lines: DataFrame, output_col: str = "late_probability"
) -> DataFrame:
    """Add each line's probability of being late, which is never null."""
    return model.predict(lines, output_col)


def evaluate_holdout(shipments: DataFrame, cutoff: date) -> HoldoutResult:
    """Train on the orders before `cutoff` and evaluate on the later ones."""
    training, test = split_by_order_time(shipments, cutoff)
    predictions = score(train(training), test)
    with_baseline = ModeMeans.of(training, baseline=is_late().cast("int")).attach(
        predictions
    )
    result = HoldoutResult(
        predictions,
        *evaluate_probabilities(with_baseline, "late_probability", "baseline"),
    )
    log.info(
        "Lateness model on later orders: %s; baseline: %s.",
        result.model,
        result.baseline,
    )
    return result


def explain_predictions(
    shipments: DataFrame, lines: DataFrame, threshold: float = 0.6, max_reasons: int = 3
) -> DataFrame:
    """Train on `shipments` and return the top risk factors for each flagged line.

    A line is flagged if its probability is at least `threshold`. It gets up to `max_reasons` rows, ranked
    by `odds_factor`: the factor level's odds ratio for lateness, relative to the
    average training line. For an additive model these are the exact Shapley values.
    """
    training = _cells(shipments, EXPLAINED_FACTORS)
    model = _fit_model(training)
    effects = json_literal(_centred_effects(model, training), "map<string,double>")
    contributions = F.transform(
        F.expr(terms_sql(EXPLAINED_FACTORS)),
        lambda term: F.struct(
            F.try_element_at(effects, term).alias("effect"), term.alias("term")
        ),
    )
    top_contributions = F.slice(F.sort_array(contributions, asc=False), 1, max_reasons)
    term_parts = F.split("reason.term", "=", 2)
    return (
        score(model, lines)
        .filter(F.col("late_probability") >= threshold)
        .select(
            "line_id",
            "late_probability",
            F.posexplode(top_contributions).alias("index", "reason"),
        )
        .filter((F.col("reason.effect") > 0) | (F.col("index") == 0))
        .select(
            "line_id",
            "late_probability",
            (F.col("index") + 1).alias("reason_rank"),
            F.get(term_parts, 0).alias("factor"),
            F.get(term_parts, 1).alias("factor_value"),
            F.exp("reason.effect").alias("odds_factor"),
        )
    )


def weather_lift(
    shipments: DataFrame, weather_history: DataFrame, cutoff: date
) -> DataFrame:
    """Measure how much order-day weather features improve the model on orders placed on or after `cutoff`.

    Two models, `orders_only` and `with_weather`, are trained and tested on the same lines: those
    with weather data, each counted once. `auc_gain` and `brier_gain` are relative to `orders_only`, so positive
    values suggest that more weather data is worth fetching.
    """
    daily_weather = weather_history.groupBy(*CITY_DAY_KEY).agg(
        F.max("weather_code").alias("weather_code"),
        F.avg("precipitation_mm").alias("precipitation_mm"),
        F.avg("temp_mean_c").alias("temp_mean_c"),
    )
    lines = shipments.withColumn("date", order_day()).join(
        as_lookup(label_conditions(daily_weather)), list(CITY_DAY_KEY)
    )
    feature_sets = {
        "orders_only": ORDER_FACTORS,
        "with_weather": ORDER_FACTORS | WEATHER_FACTORS,
    }
    group_keys = [
        *factor_columns(feature_sets["with_weather"]),
        ordered_before(cutoff).alias("is_training"),
    ]
    cells = checkpoint(tally(lines.filter(has_day_counts()), *group_keys))
    test = cells.filter(~F.col("is_training"))
    for name, factors in feature_sets.items():
        training = TrainingCells.of(
            cells.filter("is_training"),
            identity_factors(factors),
            F.col("late_shipments"),
            F.col("total_shipments"),
        )
        test = score(_fit_model(training), test, name)
    model_metrics = evaluate_probabilities(test, *feature_sets)
    rows = [
        {"model": name, "training_rows": training.lines, **metrics}
        for name, metrics in zip(feature_sets, model_metrics)
    ]
    return shipments.sparkSession.createDataFrame(
        pa.Table.from_pylist(rows, _LIFT_SCHEMA)
    ).withColumns(
        {
            "auc_gain": F.col("auc") - F.lit(model_metrics[0]["auc"]),
            "brier_gain": F.lit(model_metrics[0]["brier"]) - F.col("brier"),
        }
    )


def _cells(shipments: DataFrame, factors: Mapping[str, str]) -> TrainingCells:
    return TrainingCells.of(
        shipments.filter(has_day_counts()), factors, is_late().cast("int")
    )


def _fit_model(training: TrainingCells) -> AdditiveModel:
    if not training.lines:
        log.warning(
            "No line has a known outcome to learn from, so the model will always answer 0.5."
        )
    # A line with predicted probability 0.5 contributes 1/4 to the Hessian of the loss.
    penalty = PRIOR_LINES / 4
    fit = AdditiveFit(training, logistic=True).adjust(
        training.trusted_lines(), penalty, intercept_penalty=1 / 4
    )
    return fit.adjust(
        F.col("lines"),
        penalty,
        intercept_penalty=training.lines + 1,
        only=["shipping_mode"],
    ).model()


def _centred_effects(model: AdditiveModel, training: TrainingCells) -> dict[str, float]:
    """Centre each term's coefficient by subtracting its factor's mean coefficient over the training lines."""
    effects = model.effects
    mean_effects = dict.fromkeys(training.factors, 0.0)
    for term, effect in effects.items():
        mean_effects[term.partition("=")[0]] += (
            effect * training.lines_per_term[term] / training.lines
        )
    return {
        term: effect - mean_effects[term.partition("=")[0]]
        for term, effect in effects.items()
    }
