"""Weather jobs: parse API responses, maintain the weather history and analyze the effect on late deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from latelane.operators import (
    geocoding,
    hubs,
    live_weather,
    responses,
    weather_effects,
    weather_history,
)
from latelane.plans import enrich, review
from latelane.session import resolve_output_dir
from latelane.sources.inputs import read_input, read_inputs

_SHIPMENT_WEATHER_INPUTS = ("shipments", "historical_weather")


def split_failed_responses(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write valid and rejected responses separately, and return the outcome of each response."""
    response_dfs = read_inputs(
        spark, data_dir, "geocode_responses", "archive_responses", "current_responses"
    )
    outcomes = enrich.split_responses(
        *response_dfs, resolve_output_dir(spark, out_dir)
    ).output
    return outcomes.select("source", "response_id", "outcome")


def parse_current_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the reading from each valid live weather response."""
    return responses.extract_live_readings(
        responses.decode_live_responses(
            read_input(spark, data_dir, "current_responses")
        )
    )


def parse_daily_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each valid archive response into one row per day."""
    validated_responses = responses.validate_archive_responses(
        read_input(spark, data_dir, "archive_responses")
    )
    return responses.explode_archive_days(validated_responses).drop("fetched_at")


def weather_code_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weather history with each WMO code mapped to a condition label."""
    return weather_history.label_conditions(
        read_input(spark, data_dir, "historical_weather")
    )


def union_weather_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the stored history with all fetched batches, keeping overlapping rows."""
    history, archive_responses = read_inputs(
        spark, data_dir, "historical_weather", "archive_responses"
    )
    return weather_history.union_batches(
        history,
        responses.explode_archive_days(
            responses.validate_archive_responses(archive_responses)
        ),
    )


def weather_request_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan weather archive requests for each geocoded city over the order date range."""
    geocode_responses, shipments = read_inputs(
        spark, data_dir, "geocode_responses", "shipments"
    )
    return geocoding.weather_request_plan(
        geocoding.get_located_cities(geocode_responses), shipments
    )


def build_historical_weather(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write and return the daily weather for the geocoded top cities.

    If `out_dir` is given, it must contain the city list written by `geocode_top_cities`. Otherwise,
    both jobs run in a scratch directory.
    """
    shipments, archive_responses = read_inputs(
        spark, data_dir, "shipments", "archive_responses"
    )
    output_root = resolve_output_dir(spark, out_dir)
    if out_dir is None:
        enrich.geocode_top_cities(
            shipments, read_input(spark, data_dir, "geocode_responses"), output_root
        )
    return enrich.build_history(shipments, archive_responses, output_root).output


def reviewed_weather_history(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    city_list: str | None = None,
) -> DataFrame:
    """Publish daily weather for cities whose geocoding match is approved by rule or in a manually edited list."""
    inputs = read_inputs(
        spark, data_dir, "shipments", "geocode_responses", "archive_responses"
    )
    return review.reviewed_history(
        *inputs, resolve_output_dir(spark, out_dir), city_list
    ).output


def borrow_nearby_weather(
    spark: SparkSession, data_dir: str, max_km: float = 100.0
) -> DataFrame:
    """Return the weather per city and order date, imputing gaps from the nearest city with data within `max_km`."""
    shipments, history, geocode_responses = read_inputs(
        spark, data_dir, *_SHIPMENT_WEATHER_INPUTS, "geocode_responses"
    )
    return hubs.impute_nearby_weather(
        shipments, history, geocoding.get_located_cities(geocode_responses), max_km
    )


def missing_weather_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gaps in each city's weather history as date ranges to backfill."""
    return weather_history.find_missing_date_ranges(
        *read_inputs(spark, data_dir, "historical_weather", "shipments")
    )


def next_weather_requests(
    spark: SparkSession, data_dir: str, budget: int = 100
) -> DataFrame:
    """Select up to `budget` archive requests that add weather coverage for the most order lines."""
    shipments, history, geocode_responses = read_inputs(
        spark, data_dir, *_SHIPMENT_WEATHER_INPUTS, "geocode_responses"
    )
    return weather_effects.next_weather_requests(
        shipments, history, geocoding.get_located_cities(geocode_responses), budget
    )


def shipment_weather_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each order line to the weather at its destination on the order date."""
    return weather_effects.join_weather(
        *read_inputs(spark, data_dir, *_SHIPMENT_WEATHER_INPUTS)
    )


def weather_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many order lines the weather analyses cover and why the rest are excluded."""
    return weather_effects.weather_coverage(
        *read_inputs(spark, data_dir, *_SHIPMENT_WEATHER_INPUTS)
    )


def weather_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether each condition's late rate differs significantly from the clear-weather baseline."""
    return weather_effects.weather_significance(
        *read_inputs(spark, data_dir, *_SHIPMENT_WEATHER_INPUTS)
    )


def weather_adjusted_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each condition's effect on the odds of late delivery, controlling for city and shipping mode."""
    return weather_effects.weather_adjusted_odds(
        *read_inputs(spark, data_dir, *_SHIPMENT_WEATHER_INPUTS)
    )


def promise_window_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize lateness by the number of bad weather days between the order and promised delivery dates."""
    return weather_effects.promise_window_weather(
        *read_inputs(spark, data_dir, *_SHIPMENT_WEATHER_INPUTS)
    )


def weather_delay_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate delays with precipitation and temperature for each city."""
    return weather_effects.weather_delay_correlation(
        *read_inputs(spark, data_dir, *_SHIPMENT_WEATHER_INPUTS)
    )


def upcoming_live_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each upcoming order line to its city's latest reading as of the order time."""
    order_lines = live_weather.join_weather_as_of_order(
        *read_inputs(spark, data_dir, "upcoming_shipments", "weather_log")
    )
    return order_lines.select(
        "line_id", "order_city", "pulled_at_utc", "condition", "temp_c"
    )


def hub_pull_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the completeness of each hub's daily weather fetches."""
    return live_weather.hub_pull_completeness(
        *read_inputs(spark, data_dir, "hubs", "weather_log")
    )


def live_vs_archive_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare live readings with the archive for each city and date present in both."""
    return live_weather.compare_with_archive(
        *read_inputs(spark, data_dir, "weather_log", "historical_weather")
    )
