"""Sketches, samples and fitted models."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from latelane.models import city_factors, classifier, delay, forecast, odds
from latelane.operators import sampling, sketches
from latelane.operators.cleaning import with_lateness
from latelane.plans import scoring
from latelane.queries.diagnostics import TEST_START
from latelane.schemas import LANE_KEY, ORDERED_AT
from latelane.session import resolve_output_dir
from latelane.sources.inputs import read_input, read_inputs
from latelane.sources.publishing import publish


def approx_top_cities(
    spark: SparkSession, data_dir: str, share: float = 0.01
) -> DataFrame:
    """Find cities that account for at least `share` of all order lines, using bounded memory."""
    return sketches.find_frequent_cities(
        read_input(spark, data_dir, "shipments"), share
    )


def approx_distinct_orders(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store HLL sketches per region and month, and estimate distinct orders and cities at three aggregation levels."""
    sketches_df = sketches.build_hll_sketches(read_input(spark, data_dir, "shipments"))
    return sketches.estimate_distinct_counts(
        publish(
            sketches_df, f"{resolve_output_dir(spark, out_dir)}/order_sketches"
        ).read()
    )


def approx_sales_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and upper percentiles of sales for late and on-time order lines per shipping mode."""
    return sketches.sales_percentiles(read_input(spark, data_dir, "shipments"))


def stratified_dashboard_sample(
    spark: SparkSession, data_dir: str, per_lane: int = 200, seed: int = 0
) -> DataFrame:
    """Draw a weighted, stratified sample that covers every lane and is small enough for a desktop tool."""
    return sampling.stratified_sample(
        read_input(spark, data_dir, "shipments"), per_lane, seed
    )


def risk_score_intervals(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Estimate a 95% confidence interval for each lane's risk score."""
    return sampling.risk_score_intervals(
        read_input(spark, data_dir, "shipments"), seed=seed
    )


def reweight_weather_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute late rates by weather condition, reweighted because only some cities have weather data."""
    return sampling.reweight_weather_sample(
        *read_inputs(spark, data_dir, "shipments", "historical_weather")
    )


def city_risk_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each city's lateness relative to what its shipping mode mix predicts, including low-volume cities."""
    return city_factors.city_risk_factors(read_input(spark, data_dir, "shipments"))


def late_odds_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate adjusted odds ratios of lateness for each region, shipping mode, order size and weather condition."""
    return odds.fit_late_odds_ratios(
        *read_inputs(spark, data_dir, "shipments", "historical_weather")
    )


def late_classifier_holdout(
    spark: SparkSession, data_dir: str, cutoff: date = TEST_START
) -> DataFrame:
    """Train on order lines before the cutoff and return predicted and actual lateness from the cutoff onward."""
    holdout_result = classifier.evaluate_holdout(
        read_input(spark, data_dir, "shipments"), cutoff
    )
    return with_lateness(holdout_result.predictions).select(
        "order_id", ORDERED_AT, *LANE_KEY, "is_late", "late_probability"
    )


def delay_days_regression(
    spark: SparkSession, data_dir: str, cutoff: date = TEST_START
) -> DataFrame:
    """Train on order lines before the cutoff and return predicted and actual delay from the cutoff onward."""
    holdout_result = delay.holdout(read_input(spark, data_dir, "shipments"), cutoff)
    return with_lateness(holdout_result.predictions).select(
        "order_id", ORDERED_AT, *LANE_KEY, "delay_days", "predicted_delay"
    )


def score_upcoming_with_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train and save the lateness model, then use it to score upcoming order lines and store the probabilities."""
    shipments, upcoming_df = read_inputs(
        spark, data_dir, "shipments", "upcoming_shipments"
    )
    resolved_dir = resolve_output_dir(spark, out_dir)
    return scoring.score_lines(
        scoring.train_and_save(shipments, resolved_dir), upcoming_df, resolved_dir
    ).output


def explain_late_predictions(
    spark: SparkSession, data_dir: str, threshold: float = 0.6
) -> DataFrame:
    """Return the top three contributing features for each upcoming order line predicted to be late."""
    return classifier.explain_predictions(
        *read_inputs(spark, data_dir, "shipments", "upcoming_shipments"), threshold
    )


def weather_model_lift(
    spark: SparkSession, data_dir: str, cutoff: date = TEST_START
) -> DataFrame:
    """Compare the lateness model's holdout performance with and without weather features."""
    return classifier.weather_lift(
        *read_inputs(spark, data_dir, "shipments", "historical_weather"), cutoff
    )


def late_volume_forecast(
    spark: SparkSession, data_dir: str, start: date = TEST_START
) -> DataFrame:
    """Forecast four weeks of late order lines per shipping mode and day, alongside the actual counts."""
    return forecast.late_volume_forecast(
        read_input(spark, data_dir, "shipments"), start
    )
