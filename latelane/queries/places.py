"""Queries for city and hub names, coordinates and distances."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from latelane.models import hub_sites
from latelane.operators import geocoding, hubs, quality, responses
from latelane.plans import enrich
from latelane.session import resolve_output_dir
from latelane.sources.inputs import read_input, read_inputs


def top_cities(
    spark: SparkSession, data_dir: str, top: int = geocoding.TOP_CITIES
) -> DataFrame:
    """Return the top destination cities by order line count."""
    return geocoding.top_cities(read_input(spark, data_dir, "shipments"), top)


def parse_geocode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the best match from each valid geocoding response."""
    validated_df = responses.validate_geocode_responses(
        read_input(spark, data_dir, "geocode_responses")
    )
    return responses.extract_geocode_matches(validated_df).drop("fetched_at")


def geocode_top_cities(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    top: int = geocoding.TOP_CITIES,
) -> DataFrame:
    """Save and return the highest-volume cities with their coordinates."""
    shipments, responses_df = read_inputs(
        spark, data_dir, "shipments", "geocode_responses"
    )
    return enrich.geocode_top_cities(
        shipments, responses_df, resolve_output_dir(spark, out_dir), top
    ).output


def geocode_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's geocode match, flagged as suspect if its orders ship to a different country."""
    responses_df, shipments = read_inputs(
        spark, data_dir, "geocode_responses", "shipments"
    )
    return geocoding.flag_country_mismatches(
        geocoding.get_latest_matches(responses_df), shipments
    )


def city_name_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find inconsistent or ambiguous city names that are unreliable as join keys."""
    return quality.find_city_name_conflicts(read_input(spark, data_dir, "shipments"))


def nearest_hub(spark: SparkSession, data_dir: str, max_km: float = 100.0) -> DataFrame:
    """Find the nearest hub within `max_km` of each geocoded city, so the city can use its weather data."""
    responses_df, hubs_df = read_inputs(spark, data_dir, "geocode_responses", "hubs")
    return hubs.nearest_hub(geocoding.get_located_cities(responses_df), hubs_df, max_km)


def hub_weather_zones(
    spark: SparkSession, data_dir: str, max_km: float = 5.0
) -> DataFrame:
    """Cluster nearby hubs that could share a single weather API request."""
    return hubs.assign_weather_zones(read_input(spark, data_dir, "hubs"), max_km)


def choose_weather_hubs(
    spark: SparkSession, data_dir: str, sites: int = 6
) -> DataFrame:
    """Choose weather collection sites based on shipment volume and assign each city to a site."""
    shipments, responses_df = read_inputs(
        spark, data_dir, "shipments", "geocode_responses"
    )
    return hub_sites.choose_sites(
        shipments, geocoding.get_located_cities(responses_df), sites
    )
