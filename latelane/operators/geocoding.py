"""Rank destination cities by volume, resolve their coordinates and plan weather requests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from latelane.functions.aggregates import get_max_row_per_key, most_frequent
from latelane.functions.calendar import order_day
from latelane.operators.responses import (
    extract_geocode_matches,
    validate_geocode_responses,
)
from latelane.scaling import prevent_broadcast

TOP_CITIES = 10
MATCH_COLUMNS = ("matched_name", "country", "latitude", "longitude")


def count_lines_by_city(shipments: DataFrame) -> DataFrame:
    """Count order lines per non-null destination city."""
    lines_with_city = shipments.filter(F.col("order_city").isNotNull())
    return lines_with_city.groupBy("order_city").agg(
        F.count("*").alias("shipment_count")
    )


def sort_by_volume_desc(cities: DataFrame) -> DataFrame:
    """Sort cities by descending volume, breaking ties by ascending name."""
    return cities.orderBy(F.desc("shipment_count"), "order_city")


def top_cities(shipments: DataFrame, top: int = TOP_CITIES) -> DataFrame:
    """Return the `top` cities by order line count."""
    return sort_by_volume_desc(count_lines_by_city(shipments)).limit(top)


def get_latest_matches(responses: DataFrame) -> DataFrame:
    """Return each city's match from its latest valid response. Nulls are not filled from older responses."""
    latest = get_max_row_per_key(
        extract_geocode_matches(validate_geocode_responses(responses)),
        ["order_city"],
        ["fetched_at", "response_id"],
    )
    return latest.select("order_city", *MATCH_COLUMNS)


def get_located_cities(responses: DataFrame) -> DataFrame:
    """Return the cities whose latest geocode match has both coordinates."""
    return (
        get_latest_matches(responses)
        .select("order_city", "latitude", "longitude")
        .dropna()
    )


def order_date_bounds(shipments: DataFrame) -> Column:
    """Return a scalar subquery for the `first` and `last` order date; both are null if no line has a date."""
    return shipments.agg(
        F.struct(F.min(order_day()).alias("first"), F.max(order_day()).alias("last"))
    ).scalar()


def weather_request_plan(cities: DataFrame, shipments: DataFrame) -> DataFrame:
    """Build one weather archive request per geocoded city, covering the full order date range."""
    return cities.withColumn("period", order_date_bounds(shipments)).select(
        "order_city",
        "latitude",
        "longitude",
        F.col("period.first").cast("string").alias("start_date"),
        F.col("period.last").cast("string").alias("end_date"),
    )


def flag_country_mismatches(matches: DataFrame, shipments: DataFrame) -> DataFrame:
    """Flag geocode matches whose country differs from the city's most frequent order country."""
    most_frequent_countries = (
        shipments.filter(
            F.col("order_city").isNotNull() & F.col("order_country").isNotNull()
        )
        .groupBy("order_city", "order_country")
        .count()
        .groupBy("order_city")
        .agg(most_frequent("order_country", "count").alias("order_country"))
    )
    return matches.join(
        prevent_broadcast(most_frequent_countries), "order_city", "left"
    ).withColumn("is_suspect", F.col("country") != F.col("order_country"))
