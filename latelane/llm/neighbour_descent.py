"""Near-duplicate detection for embeddings using NN-descent (Dong, Charikar and Li, 2011).

Each distinct vector keeps a list of its nearest neighbours so far, initialised from random projection
leaves. A neighbour's neighbour is likely a neighbour, so each step self-joins the graph: the neighbours of
each pivot are compared, and closer pairs replace more distant ones. Entries at or above the threshold are
called links. Comparisons use sketches, and pairs that the sketches cannot decide are verified exactly.

A neighbour list that fills with links grows up to a limit. Nodes at that limit are saturated and form dense
clusters, whose intra- and inter-cluster links are counted exactly without being materialised. Once a step adds
almost no new links, recall is audited by comparing samples of the saturated and unsaturated nodes with all
rows. If either sample misses the recall target, the descent restarts with new projections.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from latelane.llm.arrays import to_list_array, iter_slices, to_star_edges
from latelane.llm.crowds import count_intra_cluster_links, find_linked_clusters
from latelane.llm.frames import hash_sample
from latelane.llm.sketches import (
    SKETCH_SCHEMA,
    decode_sketches,
    add_exact_cosines,
    classify_pairs,
    sketch_columns,
)
from latelane.llm.vectors import (
    to_scaled_matrix,
    group_by_length,
    deduplicate_embeddings,
    l2_normalise,
)
from latelane.operators.components import find_connected_components
from latelane.scaling import (
    as_lookup,
    checkpoint,
    checkpoint_as_parquet,
    prevent_broadcast,
)

_LOG = logging.getLogger(__name__)

_PROPOSAL_FIELDS = {
    "node": "long",
    "other": "long",
    "cosine": "double",
    "doubtful": "boolean",
    "bridge": "boolean",
}
# Approximate maximum size of a candidate group, as a multiple of the leaf size.
_MAX_GROUP_LEAVES = 4
# The descent has converged when at most this fraction of the links is new after a step.
_CONVERGENCE_THRESHOLD = 0.001
_AUDIT_CELLS = 1 << 21


@dataclass(frozen=True)
class NNDescentConfig:
    """NN-descent search settings. `neighbours` is the base neighbour list size and `max_neighbours` is its limit."""

    threshold: float = 0.93
    neighbours: int = 6
    max_neighbours: int = 48
    projections: int = 8
    leaf_size: int = 128
    max_steps: int = 12
    audit_size: int = 2_000
    target_recall: float = 0.99
    max_restarts: int = 4

    def __post_init__(self):
        if not 0 < self.threshold < 1 or not 0 < self.neighbours < self.max_neighbours:
            raise ValueError(
                "The threshold must lie between 0 and 1, and neighbours between 0 and max_neighbours."
            )


def embedding_groups(
    embeddings: DataFrame, config: NNDescentConfig = NNDescentConfig()
) -> DataFrame:
    """Link vectors with the same non-null `label` whose double-precision cosine similarity meets the threshold.

    Returns one row per `vec_id` with `n_links` (the number of other vectors linked directly), `component_id`
    (the smallest id in its connected component) and `kept` (whether that id is its own). `audited_recall` is
    the mean fraction of true links found for sampled vectors, excluding exact duplicates, or 1 if they have
    no true links. Saturated and unsaturated vectors are sampled separately, and the lower recall is reported.

    Null, empty and zero vectors and those with a null or non-finite element have no links, and vectors of
    different lengths are never linked. Duplicate ids are reduced to their smallest valid vector. Null ids
    produce a single row with no links and `kept` false. Other columns are not read. Empty input produces
    empty output.
    """
    vectors = deduplicate_embeddings(
        embeddings.filter(F.col("label").isNotNull()), "label"
    )
    # Identical vectors share one node. The digest is the join key back to their ids, so nodes need not carry them.
    block = F.xxhash64("label", F.size("embedding"))
    digest = F.struct(
        *(
            F.xxhash64(F.lit(half), "label", "embedding").alias(f"half_{half}")
            for half in (0, 1)
        )
    )
    vectors = checkpoint_as_parquet(
        vectors.select(
            "vec_id", "embedding", block.alias("block"), digest.alias("digest")
        )
    )
    duplicate_groups = vectors.groupBy("digest", "block", "embedding")
    nodes = duplicate_groups.agg(
        F.min("vec_id").alias("node"), F.count("*").alias("copies")
    )
    nodes = checkpoint_as_parquet(nodes)
    linked_nodes, recall = _refine_graph(nodes, config)
    linked_vectors = vectors.select("vec_id", "digest").join(linked_nodes, "digest")
    ids = embeddings.select(F.col("vec_id").cast("long")).distinct()
    component_id = F.coalesce("root", "vec_id")
    return ids.join(prevent_broadcast(linked_vectors), "vec_id", "left").select(
        "vec_id",
        F.zeroifnull("links").alias("n_links"),
        component_id.alias("component_id"),
        F.coalesce(component_id == F.col("vec_id"), F.lit(False)).alias("kept"),
        F.lit(recall).alias("audited_recall"),
    )


def _refine_graph(nodes: DataFrame, config: NNDescentConfig) -> tuple[DataFrame, float]:
    """Run NN-descent and return the `_linked_nodes` result as a lookup table, along with its audited recall.

    The graph has one row per `node` with its neighbour list (`near`), the number of `links` in that list,
    and the cosine a candidate must exceed to enter it (`bar`). An entry is `fresh` until it is used in a step.
    """
    graph, bridges = None, []
    sketches = checkpoint_as_parquet(
        _sketch_nodes(nodes.select("node", "block", "embedding"))
    )
    for attempt in range(config.max_restarts + 1):
        members = _split_large_groups(
            _build_leaf_groups(sketches, config, attempt), config, salt=attempt
        )
        for step in range(config.max_steps + 1):
            proposals = _verify_proposals(
                checkpoint_as_parquet(_local_join(members, config)), nodes, config
            )
            bridges.append(proposals.filter("bridge").select("node", "other"))
            graph = checkpoint_as_parquet(
                _merge_proposals(graph, proposals.filter(~F.col("bridge")), config)
            )
            links = _explode_neighbours(graph.filter(~_is_saturated(config))).filter(
                F.col("cosine") >= config.threshold
            )
            new_count, total_count = links.agg(
                F.count_if("fresh"), F.count("*")
            ).first()
            _LOG.info(
                "Start %d, step %d: %d of %d listed links are new.",
                attempt,
                step,
                new_count,
                total_count,
            )
            if step and new_count <= _CONVERGENCE_THRESHOLD * total_count:
                break
            candidates = _split_large_groups(
                _build_neighbour_groups(graph, config), config, salt=step
            )
            members = _with_node_state(candidates, sketches, graph, config)
        linked_nodes = as_lookup(
            _linked_nodes(nodes, graph, reduce(DataFrame.union, bridges), config)
        )
        recall = _estimate_recall(nodes, graph, linked_nodes, config, attempt)
        if recall >= config.target_recall:
            break
    else:
        _LOG.warning(
            "The audited recall is %.3f, below the target of %.3f.",
            recall,
            config.target_recall,
        )
    return linked_nodes, recall


def _sketch_nodes(nodes: DataFrame) -> DataFrame:
    """Return each `node` and its `block`, with the embedding replaced by a sketch."""

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (rows for batch in batches for rows in group_by_length(batch)):
            yield pa.record_batch(
                {
                    "node": rows["node"],
                    "block": rows["block"],
                    **sketch_columns(rows["embedding"]),
                }
            )

    return nodes.mapInArrow(sketch_batches, f"node long, block long, {SKETCH_SCHEMA}")


def _build_leaf_groups(
    sketches: DataFrame, config: NNDescentConfig, attempt: int
) -> DataFrame:
    """Bucket vectors into candidate groups using random hyperplanes. Each restart doubles the projections."""
    num_projections = config.projections << attempt
    depths = sketches.groupBy("block").agg(
        F.ceil(F.log2(F.count("*") / config.leaf_size)).alias("depth")
    )
    sketches_with_depth = sketches.join(as_lookup(depths), "block")

    def assign_leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (
            rows for batch in batches for rows in group_by_length(batch, "sketch")
        ):
            vectors = decode_sketches(rows["sketch"])
            depth = rows["depth"].to_numpy()
            leaves = np.zeros((len(rows), num_projections), np.int64)
            for level in range(depth.max()):
                hyperplanes = np.random.default_rng([attempt, level]).standard_normal(
                    (vectors.shape[1], num_projections)
                )
                leaves += ((vectors @ hyperplanes > 0) & (level < depth)[:, None]) * (
                    1 << level
                )
            yield rows.append_column(
                "leaves",
                to_list_array(
                    leaves.ravel(), np.arange(len(rows) + 1) * num_projections
                ),
            )

    schema = sketches_with_depth.withColumn(
        "leaves", F.lit(None).cast("array<long>")
    ).schema
    leaves = sketches_with_depth.mapInArrow(assign_leaves, schema).select(
        "*", F.posexplode("leaves")
    )
    initial_state = [
        F.lit(-2.0).alias("bar"),
        F.array().cast("array<long>").alias("known"),
    ]
    group_id = F.xxhash64("block", "pos", "col").alias("meeting")
    return leaves.select(
        group_id, "node", F.lit(True).alias("fresh"), "sketch", "blur", *initial_state
    )


def _build_neighbour_groups(graph: DataFrame, config: NNDescentConfig) -> DataFrame:
    """Build a candidate group from each pivot's forward and reverse neighbours.

    A saturated list cannot gain links, so it contributes only its nearest `config.neighbours` entries.
    """
    neighbours = F.when(
        _is_saturated(config), F.slice("near", 1, config.neighbours)
    ).otherwise(F.col("near"))
    directions = (("node", "other"), ("other", "node"))
    edges = F.array(
        *(
            F.struct(F.col(src).alias("meeting"), F.col(dst).alias("node"))
            for src, dst in directions
        )
    )
    candidates = _explode_neighbours(graph.withColumn("near", neighbours)).select(
        F.inline(edges), "fresh"
    )
    return candidates.groupBy("meeting", "node").agg(F.max("fresh").alias("fresh"))


def _with_node_state(
    members: DataFrame, sketches: DataFrame, graph: DataFrame, config: NNDescentConfig
) -> DataFrame:
    """Add each member's sketch, cosine cutoff (`bar`) and current neighbours (`known`, empty if saturated)."""
    known_neighbours = (
        F.when(_is_saturated(config), F.array())
        .otherwise(F.col("near.other"))
        .alias("known")
    )
    states = sketches.drop("block").join(
        prevent_broadcast(graph.select("node", "bar", known_neighbours)), "node"
    )
    return members.join(prevent_broadcast(states), "node")


def _split_large_groups(
    members: DataFrame, config: NNDescentConfig, salt: int
) -> DataFrame:
    """Salt oversized candidate groups, such as a leaf full of near duplicates or the neighbours of a hub node."""
    num_buckets = F.ceil(F.count("*") / (_MAX_GROUP_LEAVES * config.leaf_size)).alias(
        "parts"
    )
    large_groups = as_lookup(
        members.groupBy("meeting").agg(num_buckets).filter(F.col("parts") > 1)
    )
    bucket = F.pmod(F.xxhash64("meeting", "node", F.lit(salt)), "parts")
    return (
        members.join(large_groups, "meeting", "left")
        .withColumn("meeting", F.xxhash64("meeting", bucket))
        .drop("parts")
    )


def _local_join(members: DataFrame, config: NNDescentConfig) -> DataFrame:
    """Compare all pairs in each candidate group (`meeting`) and propose those that would improve a neighbour list."""

    def compare_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (
            rows
            for batch in _rebatch_by_group(batches)
            for rows in group_by_length(batch, "sketch")
        ):
            proposals = list(_generate_proposals(rows, config))
            if proposals:
                yield pa.record_batch(
                    list(map(np.concatenate, zip(*proposals))),
                    names=list(_PROPOSAL_FIELDS),
                )

    partitioned = members.repartition("meeting").sortWithinPartitions("meeting", "node")
    return partitioned.mapInArrow(
        compare_groups, ", ".join(map(" ".join, _PROPOSAL_FIELDS.items()))
    )


def _verify_proposals(
    proposals: DataFrame, nodes: DataFrame, config: NNDescentConfig
) -> DataFrame:
    """Compute exact cosines for uncertain pairs so they are classified correctly against the threshold."""
    uncertain_pairs = proposals.filter("doubtful").select("node", "other", "bridge")
    certain_pairs = proposals.filter(~F.col("doubtful")).drop("doubtful")
    if uncertain_pairs.isEmpty():
        return certain_pairs
    verified_pairs = checkpoint_as_parquet(add_exact_cosines(uncertain_pairs, nodes))
    return certain_pairs.unionByName(
        verified_pairs.filter(~F.col("bridge") | (F.col("cosine") >= config.threshold))
    )


def _rebatch_by_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted input so that no candidate group spans two batches."""
    pending = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        group_ids = rows["meeting"].to_numpy()
        last_group_start = np.searchsorted(group_ids, group_ids[-1])
        pending = [rows[last_group_start:]]
        yield rows[:last_group_start]
    yield from pending


def _generate_proposals(
    rows: pa.RecordBatch, config: NNDescentConfig
) -> Iterator[tuple[np.ndarray, ...]]:
    """For each group, yield each member's best new neighbours and bridge edges that keep saturated nodes connected."""
    group_ids, nodes, is_fresh, cutoffs = (
        np.asarray(rows[name]) for name in ("meeting", "node", "fresh", "bar")
    )
    vectors = decode_sketches(rows["sketch"])
    sketch_errors = rows["blur"].to_numpy()
    known_ids = rows["known"].values.to_numpy()
    known_offsets = rows["known"].offsets.to_numpy()
    known_row_idx = np.repeat(np.arange(len(rows)), np.diff(known_offsets))
    for start, end in pairwise(
        [0, *(np.flatnonzero(group_ids[1:] != group_ids[:-1]) + 1), len(rows)]
    ):
        member_ids = nodes[start:end]
        is_new = is_fresh[start:end]
        cutoff = cutoffs[start:end, None]
        if len(member_ids) < 2 or not is_new.any():
            continue
        cosines = vectors[start:end] @ vectors[start:end].T
        np.fill_diagonal(cosines, -np.inf)
        is_linked, is_uncertain = classify_pairs(
            cosines, sketch_errors[start:end], config.threshold
        )
        if is_linked.any() or is_uncertain.any():
            left, right = _find_bridges(is_linked, is_uncertain)
            yield member_ids[left], member_ids[right], cosines[
                left, right
            ], is_uncertain[left, right], np.ones(len(left), bool)
        is_candidate = (cosines > cutoff) & (
            is_new[:, None] | is_new | is_linked
        ) | is_uncertain & (cutoff < config.threshold)
        known_slice = slice(known_offsets[start], known_offsets[end])
        positions = np.searchsorted(member_ids, known_ids[known_slice]).clip(
            max=len(member_ids) - 1
        )
        in_group = member_ids[positions] == known_ids[known_slice]
        is_candidate[
            known_row_idx[known_slice][in_group] - start, positions[in_group]
        ] = False
        if len(member_ids) > config.neighbours + 1:
            is_likely_link = is_candidate & (is_linked | is_uncertain)
            is_candidate = _select_nearest(
                cosines, is_candidate, config.neighbours
            ) | _select_nearest(cosines, is_likely_link, config.max_neighbours)
        left, right = np.nonzero(is_candidate)
        yield member_ids[left], member_ids[right], cosines[left, right], is_uncertain[
            left, right
        ], np.zeros(len(left), bool)


def _select_nearest(
    cosines: np.ndarray, is_candidate: np.ndarray, k: int
) -> np.ndarray:
    """Return a mask of each row's `k` nearest candidates, without a full sort."""
    if is_candidate.sum(axis=1).max() <= k:
        return is_candidate
    is_top_k = np.zeros_like(is_candidate)
    np.put_along_axis(
        is_top_k,
        np.where(is_candidate, -cosines, np.inf).argpartition(k)[:, :k],
        True,
        axis=1,
    )
    return is_top_k & is_candidate


def _find_bridges(is_linked: np.ndarray, is_uncertain: np.ndarray) -> np.ndarray:
    """Return a spanning forest of a group's confirmed links, plus uncertain pairs that would join two components."""
    leaves, roots = to_star_edges(*np.nonzero(is_linked))
    component_ids = np.arange(len(is_linked))
    component_ids[leaves] = roots
    return np.hstack(
        [
            (leaves, roots),
            np.nonzero(is_uncertain & (component_ids[:, None] < component_ids)),
        ]
    )


def _merge_proposals(
    graph: DataFrame | None, proposals: DataFrame, config: NNDescentConfig
) -> DataFrame:
    """Keep each node's nearest existing or proposed neighbours. Only links can extend a list past its base size."""
    entries = proposals.select("node", "cosine", "other", F.lit(True).alias("fresh"))
    if graph is not None:
        entries = entries.unionByName(
            _explode_neighbours(graph).withColumn("fresh", F.lit(False))
        )
    entries = entries.groupBy("node", "other").agg(
        F.max("cosine").alias("cosine"), F.min("fresh").alias("fresh")
    )
    rank = F.row_number().over(
        Window.partitionBy("node").orderBy(F.desc("cosine"), "other")
    )
    is_linked = F.col("cosine") >= config.threshold
    graph = (
        entries.withColumn("rank", rank)
        .filter(
            (F.col("rank") <= config.max_neighbours)
            & (is_linked | (F.col("rank") <= config.neighbours))
        )
        .groupBy("node")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("cosine", "other", "fresh")), asc=False
            ).alias("near"),
            F.count_if(is_linked).alias("links"),
            F.min("cosine").alias("worst"),
        )
    )
    link_cutoff = float(np.nextafter(config.threshold, -1))
    cutoff = F.when(_is_saturated(config), 2.0).when(
        F.size("near") < config.neighbours, -2.0
    )
    return graph.select(
        "node",
        "near",
        "links",
        cutoff.otherwise(F.least("worst", F.lit(link_cutoff))).alias("bar"),
    )


def _estimate_recall(
    nodes: DataFrame,
    graph: DataFrame,
    linked_nodes: DataFrame,
    config: NNDescentConfig,
    seed: int,
) -> float:
    """Estimate the mean per-node recall of `linked_nodes` by comparing sampled nodes with all nodes.

    Sampling is stratified by saturation and the lower recall is returned, so neither stratum masks the other's misses.
    """
    saturated_nodes = as_lookup(
        graph.filter(_is_saturated(config)).select(
            "node", F.lit(True).alias("saturated")
        )
    )
    strata = (
        nodes.select("node", "block", "embedding").join(saturated_nodes, "node", how)
        for how in ("semi", "anti")
    )
    samples = (
        hash_sample(stratum, "node", config.audit_size, seed).toArrow()
        for stratum in strata
    )
    sample_batches = list(
        group_by_length(pa.concat_tables(samples, promote_options="default"))
    )

    def count_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries = {}
        for rows in sample_batches:
            node_ids, blocks, vectors = (
                rows["node"].to_numpy(),
                rows["block"].to_numpy(),
                l2_normalise(to_scaled_matrix(rows["embedding"])),
            )
            queries |= {
                block: (node_ids[blocks == block], vectors[blocks == block])
                for block in np.unique(blocks)
            }
        for rows in (rows for batch in batches for rows in group_by_length(batch)):
            node_ids, blocks, vectors = (
                rows["node"].to_numpy(),
                rows["block"].to_numpy(),
                l2_normalise(to_scaled_matrix(rows["embedding"])),
            )
            copy_counts = rows["copies"].to_numpy()
            for block in queries.keys() & set(np.unique(blocks)):
                (query_ids, query_vectors), members = queries[block], np.flatnonzero(
                    blocks == block
                )
                for chunk in iter_slices(len(members), _AUDIT_CELLS // len(query_ids)):
                    is_linked = (
                        query_vectors @ vectors[members[chunk]].T >= config.threshold
                    )
                    counts = (
                        is_linked & (query_ids[:, None] != node_ids[members[chunk]])
                    ) @ copy_counts[members[chunk]]
                    yield pa.record_batch(
                        {"node": query_ids[counts > 0], "actual": counts[counts > 0]}
                    )

    partial_counts = nodes.drop("digest").mapInArrow(
        count_links, "node long, actual long"
    )
    # Safe to broadcast: the row count is bounded by the sample size.
    true_counts = F.broadcast(
        partial_counts.groupBy("node").agg(F.sum("actual").alias("actual"))
    )
    audited = (
        nodes.join(true_counts, "node")
        .join(linked_nodes, "digest", "left")
        .join(saturated_nodes, "node", "left")
    )
    node_recall = (F.zeroifnull("links") - (F.col("copies") - 1)) / F.col("actual")
    recall = (
        audited.groupBy("saturated")
        .agg(F.avg(node_recall).alias("share"))
        .agg(F.min("share"))
        .first()[0]
    )
    return 1.0 if recall is None else recall


def _linked_nodes(
    nodes: DataFrame, graph: DataFrame, bridges: DataFrame, config: NNDescentConfig
) -> DataFrame:
    """Return the `digest`, number of `links` and component `root` of each node with links or exact duplicates.

    An unsaturated list holds all of its node's links, so only links between two saturated nodes need counting.
    Saturated lists accept no new entries, so linked dense clusters may never have been compared. They are
    merged before counting.
    """
    links = _explode_neighbours(graph.filter(~_is_saturated(config))).filter(
        F.col("cosine") >= config.threshold
    )
    links = (
        links.select("node", "other").union(links.select("other", "node")).distinct()
    )
    saturated_nodes = as_lookup(graph.filter(_is_saturated(config)).select("node"))

    def assign_components(roots: DataFrame) -> tuple[DataFrame, DataFrame]:
        nodes_with_root = nodes.join(as_lookup(roots), "node", "left").withColumn(
            "root", F.coalesce("root", "node")
        )
        cluster_members = nodes_with_root.join(
            saturated_nodes, "node"
        ).withColumnRenamed("root", "crowd")
        return nodes_with_root, checkpoint(
            cluster_members.select("block", "crowd", "node", "copies", "embedding")
        )

    roots = find_connected_components(bridges)
    nodes_with_root, cluster_members = assign_components(roots)
    missed_links = find_linked_clusters(cluster_members, config.threshold)
    if not missed_links.isEmpty():
        nodes_with_root, cluster_members = assign_components(
            find_connected_components(roots.union(missed_links))
        )
    link_counts = (
        links.join(
            prevent_broadcast(nodes.select(F.col("node").alias("other"), "copies")),
            "other",
        )
        .select("node", F.col("copies").alias("links"))
        .union(nodes.filter(F.col("copies") > 1).select("node", F.col("copies") - 1))
        .union(count_intra_cluster_links(cluster_members, config.threshold))
        .groupBy("node")
        .agg(F.sum("links").alias("links"))
    )
    return nodes_with_root.join(prevent_broadcast(link_counts), "node").select(
        "digest", "links", "root"
    )


def _explode_neighbours(graph: DataFrame) -> DataFrame:
    return graph.select("node", F.inline("near"))


def _is_saturated(config: NNDescentConfig) -> Column:
    return F.col("links") >= config.max_neighbours
