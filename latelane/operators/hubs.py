"""Nearest-hub lookup, nearest-neighbour weather imputation and weather zone assignment."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from latelane.functions.calendar import order_day
from latelane.functions.sphere import chord_length, grid_cell, unit_vector
from latelane.functions.weather import weather_condition
from latelane.operators.components import find_connected_components
from latelane.operators.proximity import nearby_sites
from latelane.scaling import (
    as_lookup,
    checkpoint,
    checkpoint_as_parquet,
    prevent_broadcast,
)
from latelane.schemas import CITY_DAY_KEY

# Number of nearest source cities to try per location before searching all cities with weather on that date.
MAX_FALLBACK_CITIES = 6
_LOCATION_DAY_KEY = ["lat", "lon", "date"]
_SOURCE_DAY_KEY = ["source_city", "date"]


def nearest_hub(cities: DataFrame, hubs: DataFrame, max_km: float = 100.0) -> DataFrame:
    """Return each geocoded city's nearest `hub` and its `distance_km`; null if none is within `max_km`.

    Distance ties are broken by ascending hub name.
    """
    cities = cities.select(
        "order_city", F.col("latitude").alias("lat"), F.col("longitude").alias("lon")
    )
    sites = hubs.groupBy(
        F.col("lat").alias("site_lat"), F.col("lon").alias("site_lon")
    ).agg(F.min("city").alias("hub"))
    nearest = (
        nearby_sites(
            cities.select("lat", "lon").distinct(),
            sites,
            max_km,
            side=2 * chord_length(max_km),
        )
        .groupBy("lat", "lon")
        .agg(F.min(F.struct("distance_km", "hub")).alias("nearest"))
        .select("lat", "lon", "nearest.hub", "nearest.distance_km")
    )
    return cities.join(as_lookup(nearest), ["lat", "lon"], "left").select(
        "order_city", "hub", "distance_km"
    )


def impute_nearby_weather(
    shipments: DataFrame,
    weather_history: DataFrame,
    cities: DataFrame,
    max_km: float = 100.0,
) -> DataFrame:
    """Return weather per city and order date, imputing gaps from the nearest source within `max_km`, else null.

    Only geocoded `cities` can be imputation sources or targets, and imputed values are not propagated. If a city
    has several codes for a day, the highest is used. Distance ties are broken by ascending source city name.

    Distances are constant, so each city's primary source is resolved once: itself if it has any weather data,
    otherwise the nearest city that does. Only dates missing from the primary source need a further search.
    """
    keys = list(CITY_DAY_KEY)
    has_code = F.col("weather_code").isNotNull()
    valid_history = weather_history.dropna(
        subset=[*keys, "weather_code"]
    ).withColumnRenamed("order_city", "source_city")
    weather = checkpoint(
        valid_history.groupBy(*_SOURCE_DAY_KEY).agg(
            F.max("weather_code").alias("weather_code")
        )
    )
    geocoded = checkpoint(cities.select("order_city", "latitude", "longitude"))
    locations = geocoded.toDF("order_city", "lat", "lon")
    covered_cities = checkpoint(
        weather.select(F.col("source_city").alias("order_city")).distinct()
    )
    sources = checkpoint(
        locations.join(
            prevent_broadcast(covered_cities), "order_city"
        ).withColumnRenamed("order_city", "city")
    )
    primary_sources = (
        nearest_hub(
            geocoded.join(prevent_broadcast(covered_cities), "order_city", "left_anti"),
            sources,
            max_km,
        )
        .filter(F.col("hub").isNotNull())
        .withColumnRenamed("hub", "source_city")
        .unionByName(
            covered_cities.withColumns(
                {"source_city": F.col("order_city"), "distance_km": F.lit(0.0)}
            )
        )
        .join(prevent_broadcast(locations), "order_city", "left")
    )
    city_days = (
        shipments.withColumn("date", order_day())
        .dropna(subset=keys)
        .groupBy(*keys)
        .count()
    )
    city_days = city_days.join(as_lookup(primary_sources), "order_city", "left").join(
        prevent_broadcast(weather), _SOURCE_DAY_KEY, "left"
    )
    city_days = checkpoint_as_parquet(city_days)
    missing_days = city_days.filter(~has_code)
    fallback_weather = _find_nearest_weather(
        missing_days.select(*_LOCATION_DAY_KEY).dropna().distinct(),
        sources,
        weather,
        max_km,
    )
    imputed = missing_days.join(
        as_lookup(fallback_weather), _LOCATION_DAY_KEY, "left"
    ).select(*keys, "count", "borrowed.*")
    return (
        city_days.filter(has_code)
        .select(*keys, "count", "source_city", "distance_km", "weather_code")
        .unionByName(imputed)
        .withColumnsRenamed({"date": "order_day", "count": "total_shipments"})
        .withColumn("weather_condition", F.when(has_code, weather_condition()))
    )


def _find_nearest_weather(
    location_days: DataFrame, sources: DataFrame, weather: DataFrame, max_km: float
) -> DataFrame:
    """Return the nearest source's weather as `borrowed` for each location and date, omitting unmatched rows."""
    candidate = F.when(
        F.col("weather_code").isNotNull(),
        F.struct("distance_km", "source_city", "weather_code"),
    )
    best_match = F.min(candidate).alias("borrowed")
    is_matched = F.col("borrowed").isNotNull()
    fallback_cities = _find_nearest_source_cities(
        location_days.select("lat", "lon").distinct(), sources, max_km
    )
    first_pass = checkpoint(
        location_days.join(as_lookup(fallback_cities), ["lat", "lon"])
        .join(prevent_broadcast(weather), _SOURCE_DAY_KEY, "left")
        .groupBy(*_LOCATION_DAY_KEY)
        .agg(best_match, F.count("*").alias("asked"))
    )
    matched = first_pass.filter(is_matched).drop("asked")
    # For locations with fewer than MAX_FALLBACK_CITIES candidates, every source in range has already been checked.
    unmatched = first_pass.filter(
        ~is_matched & (F.col("asked") == MAX_FALLBACK_CITIES)
    ).select(*_LOCATION_DAY_KEY)
    if unmatched.isEmpty():
        return matched
    sites = (
        weather.join(
            as_lookup(unmatched.select("date").distinct()), "date", "left_semi"
        )
        .join(
            as_lookup(sources.toDF("source_city", "site_lat", "site_lon")),
            "source_city",
        )
        .groupBy("site_lat", "site_lon", "date")
        .agg(F.min(F.struct("source_city", "weather_code")).alias("lender"))
    )
    candidates = nearby_sites(
        unmatched, sites, max_km, side=2 * chord_length(max_km), layer="date"
    )
    return matched.unionByName(
        candidates.select(*_LOCATION_DAY_KEY, "distance_km", "lender.*")
        .groupBy(*_LOCATION_DAY_KEY)
        .agg(best_match)
    )


def _find_nearest_source_cities(
    locations: DataFrame, sources: DataFrame, max_km: float
) -> DataFrame:
    """Return up to `MAX_FALLBACK_CITIES` sources within `max_km` of each location, ranked by distance, then name."""
    site_key = ["site_lat", "site_lon"]
    location_window = Window.partitionBy("lat", "lon")

    def filter_top_ranked(df: DataFrame, rank: Column) -> DataFrame:
        return (
            df.withColumn("turn", rank)
            .filter(F.col("turn") <= MAX_FALLBACK_CITIES)
            .drop("turn")
        )

    name_rank = F.row_number().over(
        Window.partitionBy(*site_key).orderBy("source_city")
    )
    site_cities = filter_top_ranked(sources.toDF("source_city", *site_key), name_rank)
    return (
        nearby_sites(
            locations,
            site_cities.select(*site_key).distinct(),
            max_km,
            side=2 * chord_length(max_km),
            nearest=MAX_FALLBACK_CITIES,
        )
        .transform(
            filter_top_ranked, F.rank().over(location_window.orderBy("distance_km"))
        )
        .join(as_lookup(site_cities), site_key)
        .drop(*site_key)
        .transform(
            filter_top_ranked,
            F.row_number().over(location_window.orderBy("distance_km", "source_city")),
        )
    )


def assign_weather_zones(hubs: DataFrame, max_km: float = 5.0) -> DataFrame:
    """Group hubs into zones: the connected components formed by linking hubs at most `max_km` apart.

    Grid cells are small enough that all hubs in a cell are connected, so cells replace hubs as graph
    nodes. Each cell and zone is identified by its minimum hub name.
    """
    side = 0.999 * chord_length(max_km) / math.sqrt(3)
    hub_cells = hubs.withColumn("home", grid_cell(unit_vector("lat", "lon"), side))
    hub_cells = hub_cells.join(
        as_lookup(hub_cells.groupBy("home").agg(F.min("city").alias("node"))), "home"
    )
    locations = hub_cells.select("lat", "lon", "node").distinct()
    edges = nearby_sites(
        locations, locations.toDF("site_lat", "site_lon", "site_node"), max_km, side
    )
    roots = as_lookup(find_connected_components(edges.select("node", "site_node")))
    hub_zones = hub_cells.join(roots, "node", "left").select(
        "city", F.coalesce("root", "node").alias("zone_city")
    )
    zone_sizes = hub_zones.groupBy("zone_city").agg(F.count("*").alias("zone_size"))
    return hub_zones.join(as_lookup(zone_sizes), "zone_city").select(
        "city", "zone_city", "zone_size"
    )
