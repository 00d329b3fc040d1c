"""Select live weather pull sites by clustering shipment destinations."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from latelane.functions.json_values import json_literal
from latelane.functions.sphere import AXES, to_degrees, unit_vector
from latelane.operators.geocoding import sort_by_volume_desc, count_lines_by_city
from latelane.scaling import checkpoint, prevent_broadcast

_MATRIX_TYPE = "array<array<double>>"


def choose_sites(
    shipments: DataFrame,
    geocoded_cities: DataFrame,
    max_sites: int = 6,
    tolerance_degrees: float = 0.05,
) -> DataFrame:
    """Assign each geocoded city with order lines to the nearest of up to `max_sites` pull sites.

    Runs volume-weighted spherical k-means. Centroids are initialised at the highest-volume cities and
    every iteration lowers the cost, so the result is at least as good as picking those cities. Each
    iteration makes one pass over the cities and collects one vector sum per site.
    """
    weight = F.col("shipment_count")
    point = F.col("point")
    cities = checkpoint(
        count_lines_by_city(shipments)
        .join(prevent_broadcast(geocoded_cities), "order_city")
        .select(
            "order_city", weight, unit_vector("latitude", "longitude").alias("point")
        )
    )
    centroids = np.array(
        [city.point for city in sort_by_volume_desc(cities).take(max_sites)]
    ).reshape(-1, len(AXES))
    converged = not len(centroids)
    while not converged:
        sums = sorted(
            cities.groupBy(_nearest_centroid_index(centroids))
            .agg(*(F.sum(weight * point[a]) for a in AXES))
            .collect()
        )
        active_centroids = centroids[[row[0] for row in sums]]
        vector_sums = np.array([row[1:] for row in sums])
        norms = np.linalg.norm(vector_sums, axis=1, keepdims=True)
        new_centroids = np.divide(
            vector_sums, norms, out=active_centroids.copy(), where=norms > 0
        )
        converged = (new_centroids * active_centroids).sum(axis=1).min() >= math.cos(
            math.radians(tolerance_degrees)
        )
        centroids = active_centroids if converged else new_centroids
    site_coords = json_literal(
        [to_degrees(*centroid) for centroid in centroids], _MATRIX_TYPE
    )[F.col("index")]
    return cities.withColumn("index", _nearest_centroid_index(centroids)).select(
        "order_city",
        weight,
        (F.col("index") + 1).alias("site_id"),
        site_coords[0].alias("site_lat"),
        site_coords[1].alias("site_lon"),
    )


def _nearest_centroid_index(centroids: np.ndarray) -> Column:
    """Return the index of the centroid nearest to a city's `point`, i.e. the one with the largest dot product."""
    point = F.col("point")
    dot_products = F.transform(
        json_literal(centroids.tolist(), _MATRIX_TYPE),
        lambda centroid: sum(centroid[i] * point[axis] for i, axis in enumerate(AXES)),
    )
    return (F.array_position(dot_products, F.array_max(dot_products)) - 1).cast("int")
