"""Exact similarity links within and between large vector clusters, without materialising all pairs."""

from __future__ import annotations

from math import acos, cos

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from latelane.llm.vectors import to_scaled_matrix, l2_normalise
from latelane.scaling import (
    as_lookup,
    checkpoint,
    checkpoint_as_parquet,
    checkpoint_measured,
    with_join_hint,
)

TILE_ROWS = 1024
# Keep the core this far inside the triangle inequality bound, so that rounding error cannot affect results.
_MARGIN = 1e-9
# Pad tile radii by this much, since rounding error is amplified for angles near 0.
_ANGLE_MARGIN = 1e-6


def find_linked_clusters(
    members: DataFrame, threshold: float, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Return linked cluster pairs (`crowd`, `other`) per block, given `block`, `crowd`, `node` and `embedding`.

    Clusters are split into tiles. Each tile pair is compared exactly in a separate task, unless the centres and
    radii prove that no pair of their vectors has a cosine similarity of at least `threshold`.
    """
    clusters = members.groupBy("block", "crowd").agg(
        F.ceil(F.count("*") / tile_rows).alias("tiles")
    )
    blocks = clusters.groupBy("block").agg(
        F.count("*").alias("size"), F.ceil(F.sum("tiles") / tile_rows).alias("panels")
    )
    members = members.join(
        as_lookup(
            clusters.join(as_lookup(blocks.filter("size > 1")), "block").drop("block")
        ),
        "crowd",
    )
    tile = F.struct("crowd", F.pmod(F.xxhash64("node"), "tiles").alias("number"))
    members = members.select("block", "panels", tile.alias("tile"), "embedding")
    tile_type = members.schema["tile"].dataType.simpleString()
    bounding_balls = members.groupBy("tile").applyInArrow(
        _compute_bounding_ball,
        f"block long, panels long, tile {tile_type}, centre array<double>, radius double",
    )

    # Hash the centres into buckets (`panel`) and compare bucket pairs, so that no task holds a whole block's centres.
    bounding_balls = bounding_balls.withColumn(
        "panel", F.pmod(F.xxhash64("tile"), "panels")
    )
    bounding_balls = bounding_balls.select(
        "*", F.explode(F.sequence(F.lit(0), F.col("panels") - 1))
    )
    bounding_balls = bounding_balls.withColumns(
        {"low": F.least("panel", "col"), "high": F.greatest("panel", "col")}
    )
    candidate_pairs = bounding_balls.groupBy("block", "low", "high").applyInArrow(
        lambda rows: _find_candidate_tile_pairs(rows, threshold),
        f"first {tile_type}, second {tile_type}",
    )
    pair_members = members.join(
        as_lookup(
            candidate_pairs.withColumn("tile", F.explode(F.array("first", "second")))
        ),
        "tile",
    )
    cluster_links = pair_members.groupBy("first", "second").applyInArrow(
        lambda rows: _find_tile_pair_link(rows, threshold), "crowd long, other long"
    )
    return checkpoint_as_parquet(cluster_links.distinct())


def count_intra_cluster_links(
    members: DataFrame, threshold: float, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Return partial counts (`node`, `links`) to sum by node, given `crowd`, `node`, `copies` and `embedding`.

    The sum counts the copies of the cluster's other nodes with a cosine similarity of at least `threshold`. Core
    members, those within half the threshold angle of the centroid, all link to each other and need only be counted.
    Each tile of non-core members is compared with every tile, with a separate task for each pair.
    """
    members = checkpoint(_mark_core(members, cos(acos(threshold) / 2) + _MARGIN))
    is_core = F.col("core")
    cluster_stats = members.groupBy("crowd").agg(
        F.sum(F.when(is_core, F.col("copies"))).alias("core_copies"),
        F.ceil(F.count_if(is_core) / tile_rows).alias("core_tiles"),
        F.ceil(F.count_if(~is_core) / tile_rows).alias("rim_tiles"),
    )
    members = members.join(as_lookup(cluster_stats), "crowd")
    core_links = members.filter(is_core).select(
        "node", (F.col("core_copies") - F.col("copies")).alias("links")
    )

    # Non-core tiles (`rim_tiles`) are numbered first.
    node_hash = F.xxhash64("node")
    non_core_tiles = F.col("rim_tiles")
    tile = F.when(is_core, non_core_tiles + F.pmod(node_hash, "core_tiles")).otherwise(
        F.pmod(node_hash, non_core_tiles)
    )
    num_tile_pairs = non_core_tiles + F.when(is_core, 0).otherwise(F.col("core_tiles"))
    pair_members = members.filter(non_core_tiles > 0).select(
        "crowd",
        "node",
        "copies",
        "embedding",
        tile.alias("tile"),
        F.explode(F.sequence(F.lit(0), num_tile_pairs - 1)),
    )
    pair_members = pair_members.withColumns(
        {"low": F.least("tile", "col"), "high": F.greatest("tile", "col")}
    ).drop("col")
    non_core_links = pair_members.groupBy("crowd", "low", "high").applyInArrow(
        lambda rows: _count_tile_pair_links(rows, threshold), "node long, links long"
    )
    return core_links.union(non_core_links)


def _compute_bounding_ball(rows: pa.Table) -> pa.Table:
    """Return a tile's most central vector and the largest angle from it to any other vector in the tile."""
    vectors = l2_normalise(to_scaled_matrix(rows["embedding"]))
    centre = vectors[(vectors @ vectors.sum(axis=0)).argmax()]
    radius = np.arccos((vectors @ centre).min().clip(-1, 1)) + _ANGLE_MARGIN
    tile_keys = rows.select(["block", "panels", "tile"]).take([0])
    return tile_keys.append_column("centre", pa.array([centre])).append_column(
        "radius", pa.array([radius])
    )


def _find_candidate_tile_pairs(bounding_balls: pa.Table, threshold: float) -> pa.Table:
    """Return cross-cluster tile pairs, one tile from each bucket, that the triangle inequality cannot prune."""
    tiles = bounding_balls["tile"].combine_chunks()
    centres = l2_normalise(to_scaled_matrix(bounding_balls["centre"]))
    cluster = tiles.field("crowd").to_numpy()
    bucket = bounding_balls["panel"].to_numpy()
    radius = bounding_balls["radius"].to_numpy()
    low, high = (
        np.flatnonzero(bucket == bounding_balls[name].to_numpy())
        for name in ("low", "high")
    )
    min_angles = (
        np.arccos((centres[low] @ centres[high].T).clip(-1, 1))
        - radius[low, None]
        - radius[high]
    )
    is_unique_pair = np.where(
        bucket[low, None] == bucket[high],
        cluster[low, None] < cluster[high],
        cluster[low, None] != cluster[high],
    )
    left, right = np.nonzero(is_unique_pair & (min_angles <= acos(threshold)))
    return pa.table({"first": tiles.take(low[left]), "second": tiles.take(high[right])})


def _find_tile_pair_link(rows: pa.Table, threshold: float) -> pa.Table:
    """Return the cluster ids of two tiles if any vector pair across them meets `threshold`, else an empty table."""
    cluster = rows["tile"].combine_chunks().field("crowd").to_numpy()
    vectors = l2_normalise(to_scaled_matrix(rows["embedding"]))
    in_first_tile = cluster == cluster.min()
    is_linked = (vectors[in_first_tile] @ vectors[~in_first_tile].T >= threshold).any()
    return pa.table({"crowd": [cluster.min()], "other": [cluster.max()]})[
        : int(is_linked)
    ]


def _mark_core(members: DataFrame, min_cosine: float) -> DataFrame:
    """Add the `core` flag. Any centre gives correct counts; the mean direction leaves the fewest non-core members."""

    def dot(left: Column, right: Column) -> Column:
        return F.aggregate(
            F.zip_with(left, right, lambda x, y: x * y),
            F.lit(0.0),
            lambda acc, x: acc + x,
        )

    max_abs = F.greatest(
        F.abs(F.array_min("embedding")), F.abs(F.array_max("embedding"))
    ).cast("double")
    scaled = F.zip_with(
        "embedding",
        F.array_repeat(max_abs, F.size("embedding")),
        lambda x, scale: x / scale,
    )
    members = members.withColumn("scaled", scaled)
    sums = (
        members.select("crowd", F.posexplode("scaled"))
        .groupBy("crowd", "pos")
        .agg(F.sum("col").alias("sum"))
    )
    centroids = sums.groupBy("crowd").agg(
        F.sort_array(F.collect_list(F.struct("pos", "sum")))["sum"].alias("centre")
    )
    centroids, metrics = checkpoint_measured(
        centroids, size=F.sum(8 * F.size("centre") + 64)
    )
    vector = F.col("scaled")
    centroid = F.col("centre")
    is_core = dot(vector, centroid) > min_cosine * F.sqrt(
        dot(vector, vector) * dot(centroid, centroid)
    )
    return (
        members.join(with_join_hint(centroids, metrics["size"]), "crowd")
        .withColumn("core", is_core)
        .drop("scaled", "centre")
    )


def _count_tile_pair_links(rows: pa.Table, threshold: float) -> pa.Table:
    node, copies, tile = (rows[name].to_numpy() for name in ("node", "copies", "tile"))
    low, high = (
        np.flatnonzero(tile == rows[name].to_numpy()) for name in ("low", "high")
    )
    vectors = l2_normalise(to_scaled_matrix(rows["embedding"]))
    adjacency = (vectors[low] @ vectors[high].T >= threshold) & (
        node[low, None] != node[high]
    )
    link_counts = np.zeros(len(rows), np.int64)
    link_counts[low], link_counts[high] = (
        adjacency @ copies[high],
        copies[low] @ adjacency,
    )
    return pa.table({"node": node, "links": link_counts})
