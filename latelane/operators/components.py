"""Connected components of a graph stored as an edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from latelane.scaling import (
    as_lookup,
    checkpoint_as_parquet,
    checkpoint_measured,
    with_join_hint,
    estimate_row_bytes,
)


def find_connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each `node` in a two-column edge list to its `root`, the smallest node in its component.

    Roots themselves are omitted. The graph is contracted by alternating large-star and
    small-star steps (Kiveris et al., "Connected Components in MapReduce and Beyond", 2014). The edge
    count never grows, and a path of length n converges in about log(n) iterations.
    """
    endpoint_columns = edge_list.columns
    edges = edge_list.select(
        F.greatest(*endpoint_columns).alias("node"),
        F.least(*endpoint_columns).alias("root"),
    )
    while True:
        edges = checkpoint_as_parquet(
            edges.filter(F.col("node") != F.col("root")).distinct()
        )
        node_entry = F.struct(
            F.col("node").alias("root"), F.col("root").alias("smallest")
        )
        root_entry = F.struct("root", F.col("root").alias("smallest"))
        neighbourhoods = (
            edges.select(F.inline(F.array(node_entry, root_entry)))
            .groupBy("root")
            .agg(F.min("smallest").alias("smallest"), F.count("*").alias("degree"))
        )
        # At convergence the graph is a star forest, so every node with a smaller neighbour has degree 1.
        is_unconverged = (F.col("smallest") < F.col("root")) & (F.col("degree") > 1)
        neighbourhoods, metrics = checkpoint_measured(
            neighbourhoods,
            unsettled=F.count_if(is_unconverged),
            size=F.sum(estimate_row_bytes(neighbourhoods)),
        )
        if not metrics["unsettled"]:
            return edges
        large_star = edges.join(with_join_hint(neighbourhoods, metrics["size"]), "root")
        edges = _small_star(large_star.select("node", F.col("smallest").alias("root")))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to its minimum neighbour."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("smallest"))
    new_node = F.when(F.col("root") == F.col("smallest"), F.col("node")).otherwise(
        F.col("root")
    )
    return edges.join(as_lookup(min_neighbours), "node").select(
        new_node.alias("node"), F.col("smallest").alias("root")
    )
