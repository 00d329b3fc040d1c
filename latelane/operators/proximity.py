"""Exact nearest-neighbour search on the sphere, using a spatial grid to avoid a cross join."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from latelane.functions.sphere import (
    AXES,
    chord_length,
    great_circle_km,
    grid_cell,
    length,
    unit_vector,
)
from latelane.scaling import (
    as_lookup,
    checkpoint,
    checkpoint_measured,
    with_join_hint,
    estimate_row_bytes,
)

# Cells with more sites than this are subdivided instead of searched exhaustively.
CELL_CAPACITY = 32
_CELL_SUBDIVISIONS = 4
# Distance tolerance on the unit sphere. Cells of this size or smaller are not subdivided.
_RESOLUTION = 1e-12


def nearby_sites(
    locations: DataFrame,
    sites: DataFrame,
    radius_km: float,
    side: float,
    layer: str | None = None,
    nearest: int = 1,
) -> DataFrame:
    """Return location-site pairs at most `radius_km` apart, with their `distance_km`.

    `locations` must be unique on `lat` and `lon`, and `sites` on `site_lat` and `site_lon`. Space is
    partitioned into cubes with edge length `side`. The result may omit pairs within the radius, but includes
    at least the `nearest` closest in-range sites per location and cube. If `layer` names a column in both
    inputs, such as a date, only rows with the same value are paired.

    Sparse cubes are searched exhaustively. Dense cubes are subdivided, and subcells are pruned
    if they cannot contain a site closer than the best candidates found so far.
    """
    chord_radius = chord_length(radius_km) + _RESOLUTION
    sites = sites.withColumn("site_point", unit_vector("site_lat", "site_lon"))
    layer_key = F.col(layer) if layer else F.lit(0)
    sites = sites.withColumn(
        "cell", grid_cell(F.col("site_point"), side).withField("layer", layer_key)
    )
    sites = sites.drop(layer) if layer else sites
    probes = _explode_to_nearby_cubes(
        locations.withColumn("point", unit_vector("lat", "lon")),
        chord_radius,
        side,
        layer_key,
    )
    if layer:
        sites = checkpoint(
            sites.join(as_lookup(probes.select("cell").distinct()), "cell", "left_semi")
        )
    candidate_dfs = []
    while True:
        dense_cells = (
            sites.groupBy("cell")
            .count()
            .filter((F.col("count") > CELL_CAPACITY) & F.lit(side > _RESOLUTION))
        )
        dense_cells, metrics = checkpoint_measured(
            dense_cells, size=F.sum(estimate_row_bytes(dense_cells))
        )
        if not metrics["size"]:
            candidate_dfs.append(probes.join(as_lookup(sites), "cell"))
            break
        dense_cells = with_join_hint(dense_cells, metrics["size"])
        candidate_dfs.append(
            probes.join(as_lookup(sites.join(dense_cells, "cell", "left_anti")), "cell")
        )
        side /= _CELL_SUBDIVISIONS
        subcell = grid_cell(F.col("site_point"), side).withField(
            "layer", F.col("cell.layer")
        )
        sites = checkpoint(
            sites.join(dense_cells, "cell", "left_semi").withColumn("part", subcell)
        )
        probes = checkpoint(
            _refine_to_candidate_subcells(probes, sites, chord_radius, nearest)
        )
        sites = sites.drop("cell").withColumnRenamed("part", "cell")
    return (
        reduce(DataFrame.unionByName, candidate_dfs)
        .withColumn(
            "distance_km",
            great_circle_km(*map(F.col, ("lat", "lon", "site_lat", "site_lon"))),
        )
        .filter(F.col("distance_km") <= radius_km)
        .drop("cube", "cell", "point", "site_point")
    )


def _explode_to_nearby_cubes(
    locations: DataFrame, chord_radius: float, side: float, layer: Column
) -> DataFrame:
    """Explode each location into one row per grid cube within `chord_radius` along each axis."""
    for axis in AXES:
        centre = F.col("point")[axis]
        locations = locations.withColumn(
            axis,
            F.explode(
                F.sequence(
                    F.floor((centre - chord_radius) / side),
                    F.floor((centre + chord_radius) / side),
                )
            ),
        )
    cube = F.struct(*AXES, layer.alias("layer"))
    return locations.withColumns({"cube": cube, "cell": cube}).drop(*AXES)


def _refine_to_candidate_subcells(
    probes: DataFrame, sites: DataFrame, chord_radius: float, nearest: int
) -> DataFrame:
    """Replace each probe's dense cell with the subcells that may contain one of the cube's `nearest` sites."""
    point, site = F.col("point"), F.col("site_point")
    subcells = sites.groupBy("cell", "part").agg(
        F.min(site).alias("sample"),
        F.struct(*(F.min(site[axis]).alias(axis) for axis in AXES)).alias("low"),
        F.struct(*(F.max(site[axis]).alias(axis) for axis in AXES)).alias("high"),
    )
    sample_distance = length(*(F.col("sample")[axis] - point[axis] for axis in AXES))
    bbox_distance = length(
        *(
            F.greatest(
                F.col("low")[a] - point[a], point[a] - F.col("high")[a], F.lit(0.0)
            )
            for a in AXES
        )
    )
    cube_window = Window.partitionBy("lat", "lon", "cube").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    # With fewer than `nearest` subcells in range, none can be pruned.
    upper_bound = F.coalesce(
        F.nth_value("to_sample", nearest).over(cube_window.orderBy("to_sample")),
        F.lit(chord_radius),
    )
    return (
        probes.join(as_lookup(subcells), "cell")
        .withColumns({"to_sample": sample_distance, "to_box": bbox_distance})
        .filter(F.col("to_box") <= chord_radius)
        .withColumn("best", upper_bound)
        .filter(F.col("to_box") <= F.col("best") + _RESOLUTION)
        .withColumn("cell", F.col("part"))
        .select(*probes.columns)
    )
