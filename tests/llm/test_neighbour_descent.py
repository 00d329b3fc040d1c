from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from latelane.llm import inputs, queries
from latelane.llm.crowds import count_intra_cluster_links, find_linked_clusters
from latelane.llm.neighbour_descent import (
    NNDescentConfig,
    _estimate_recall,
    embedding_groups,
)
from latelane.llm.sketches import decode_sketches, classify_pairs, sketch_columns
from latelane.llm.vectors import l2_normalise
from tests.llm import corpus


def sample_cluster_vectors(rng, centre, count, noise):
    return l2_normalise(
        centre / np.linalg.norm(centre)
        + noise * l2_normalise(rng.standard_normal((count, len(centre))))
    )


def compute_exact_links(vectors, labels):
    adjacency = (
        l2_normalise(vectors) @ l2_normalise(vectors).T >= 0.93
    ) & np.equal.outer(labels, labels)
    np.fill_diagonal(adjacency, False)
    return adjacency


def collect_embedding_groups(spark, vectors, labels, config):
    return (
        embedding_groups(corpus.make_embeddings_df(spark, vectors, labels), config)
        .orderBy("vec_id")
        .toPandas()
    )


def make_similar_pairs(rng, count, cosine):
    basis = np.linalg.qr(rng.standard_normal((2 * count, 2 * count)))[0]
    return np.vstack(
        [basis[:count], cosine * basis[:count] + np.sqrt(1 - cosine**2) * basis[count:]]
    )


def test_pairs_duplicates_and_dense_clusters_match_brute_force(spark):
    rng = np.random.default_rng(0)
    centres = rng.standard_normal((40, 32))
    clusters = [
        sample_cluster_vectors(rng, centre, 2 + i % 4, 0.22)
        for i, centre in enumerate(centres[:36])
    ]
    clusters += [
        sample_cluster_vectors(rng, centres[36], 300, 0.1),
        sample_cluster_vectors(rng, centres[37], 30, 0.15),
        np.tile(centres[38], (70, 1)),
    ]
    vectors = np.vstack(
        [
            *clusters,
            sample_cluster_vectors(rng, centres[38], 3, 0.1),
            rng.standard_normal((500, 32)),
        ]
    )
    vectors = vectors[rng.permutation(len(vectors))]
    labels = (rng.random(len(vectors)) < 0.1).astype(int).tolist()
    adjacency = compute_exact_links(vectors, labels)
    result = collect_embedding_groups(spark, vectors, labels, NNDescentConfig())
    assert list(result.n_links) == list(adjacency.sum(axis=1))
    assert list(result.component_id) == corpus.connected_components(
        len(vectors), zip(*np.nonzero(adjacency))
    )
    assert list(result.kept) == list(result.vec_id == result.component_id) and set(
        result.audited_recall
    ) == {1.0}


def test_descent_and_recall_audit_recover_from_poor_initialisation(spark):
    rng = np.random.default_rng(1)
    vectors = rng.standard_normal((400, 4))
    labels = [0] * 400
    expected = compute_exact_links(vectors, labels).sum(axis=1)
    weak_init_config = NNDescentConfig(projections=2, leaf_size=8, target_recall=0.98)
    initial = collect_embedding_groups(
        spark, vectors, labels, replace(weak_init_config, max_steps=0, max_restarts=0)
    )
    refined = collect_embedding_groups(spark, vectors, labels, weak_init_config)
    assert initial.n_links.sum() < 0.9 * expected.sum()
    assert initial.audited_recall[0] == pytest.approx(
        (initial.n_links / expected)[expected > 0].mean()
    )
    assert (
        refined.n_links <= expected
    ).all() and refined.n_links.sum() >= 0.98 * expected.sum()


def test_dense_cluster_does_not_mask_missing_pairs_in_recall_audit(spark):
    rng = np.random.default_rng(6)
    pairs = make_similar_pairs(rng, 12, 0.935)
    vectors = np.vstack(
        [pairs, sample_cluster_vectors(rng, rng.standard_normal(24), 1_900, 1e-4)]
    )
    result = collect_embedding_groups(
        spark, vectors, [0] * len(vectors), NNDescentConfig(projections=2, max_steps=0)
    )
    assert (result.n_links[:24].sum(), result.audited_recall[0]) == (24, 1.0)


def test_recall_estimate_counts_all_links_of_saturated_nodes(spark):
    vectors = sample_cluster_vectors(np.random.default_rng(7), np.ones(8), 101, 0.01)
    rows = [(node, node, 0, 1, vector) for node, vector in enumerate(vectors.tolist())]
    nodes_df = spark.createDataFrame(
        rows, "node long, digest long, block long, copies long, embedding array<double>"
    )
    graph_df = nodes_df.select("node", F.lit(48).alias("links"))
    link_counts_df = nodes_df.select("digest", F.lit(60).alias("links"))
    assert _estimate_recall(
        nodes_df, graph_df, link_counts_df, NNDescentConfig(), 0
    ) == pytest.approx(0.6)


@pytest.mark.parametrize("width", [2, 64, 768])
def test_sketches_resolve_most_pairs_without_misclassification(width):
    rng = np.random.default_rng(width)
    vectors = sample_cluster_vectors(
        rng, rng.standard_normal(width), 300, rng.uniform(0, 0.5, (300, 1))
    )
    columns = sketch_columns(pa.array(vectors.tolist()))
    decoded = decode_sketches(columns["sketch"])
    is_match, is_uncertain = classify_pairs(
        decoded @ decoded.T, columns["blur"].to_numpy(), 0.93
    )
    assert (is_match == (vectors @ vectors.T >= 0.93))[
        ~is_uncertain
    ].all() and is_uncertain.mean() < 0.1


def test_pairs_near_threshold_are_classified_correctly(spark):
    basis = np.linalg.qr(np.random.default_rng(3).standard_normal((80, 80)))[0]
    cosines = 0.93 + np.tile([1e-9, -1e-9], 20)[:, None]
    vectors = np.vstack(
        [basis[:40], cosines * basis[:40] + np.sqrt(1 - cosines**2) * basis[40:]]
    )
    result = collect_embedding_groups(spark, vectors, [0] * 80, NNDescentConfig())
    assert list(result.n_links) == [1, 0] * 40
    assert list(result.component_id) == [
        vec_id if vec_id % 2 else vec_id % 40 for vec_id in range(80)
    ]


def test_intra_cluster_link_counts_are_exact_for_core_and_border_points(spark):
    rng = np.random.default_rng(2)
    centre = rng.standard_normal(16)
    vectors = np.vstack(
        [
            sample_cluster_vectors(rng, centre, 60, 0.1),
            sample_cluster_vectors(rng, centre, 60, 0.3),
        ]
    )
    cluster_ids = rng.integers(2, size=120)
    copy_counts = rng.integers(1, 4, size=120)
    rows = list(
        zip(cluster_ids.tolist(), range(120), copy_counts.tolist(), vectors.tolist())
    )
    members_df = spark.createDataFrame(
        rows, "crowd long, node long, copies long, embedding array<double>"
    )
    link_counts_df = (
        count_intra_cluster_links(members_df, 0.93, tile_rows=8)
        .groupBy("node")
        .agg(F.sum("links"))
        .orderBy("node")
    )
    assert [link_count for _, link_count in link_counts_df.collect()] == list(
        compute_exact_links(vectors, cluster_ids) @ copy_counts
    )


def test_linked_clusters_missed_by_descent_are_merged_and_counted(spark):
    rng = np.random.default_rng(4)
    vectors = np.vstack(
        [
            sample_cluster_vectors(rng, centre, 60, 1e-4)
            for centre in make_similar_pairs(rng, 10, 0.94)
        ]
    )
    labels = [0] * len(vectors)
    result = collect_embedding_groups(
        spark, vectors, labels, NNDescentConfig(projections=1, max_restarts=0)
    )
    assert (result.kept.sum(), set(result.n_links)) == (10, {119})
    assert list(result.component_id) == corpus.connected_components(
        len(vectors), zip(*np.nonzero(compute_exact_links(vectors, labels)))
    )


def test_inter_cluster_links_match_brute_force(spark):
    rng = np.random.default_rng(5)
    vectors = np.vstack(
        [
            sample_cluster_vectors(rng, centre, 10, 0.2)
            for centre in rng.standard_normal((30, 4))
        ]
    )
    cluster_ids = np.arange(300) // 10
    rows = list(
        zip(
            (cluster_ids % 2).tolist(),
            cluster_ids.tolist(),
            range(300),
            vectors.tolist(),
        )
    )
    members_df = spark.createDataFrame(
        rows, "block long, crowd long, node long, embedding array<double>"
    )
    expected = {
        (src, dst)
        for src, dst in cluster_ids[
            np.argwhere(compute_exact_links(vectors, cluster_ids % 2))
        ]
        if src < dst
    }
    assert expected and sorted(
        map(tuple, find_linked_clusters(members_df, 0.93, tile_rows=4).collect())
    ) == sorted(expected)


def test_embedding_groups_handles_edge_case_rows(spark):
    linked_rows = [
        (1, [1.0, 0.0], 5),
        (1, [1.0, 0.0], 5),
        (2, [1e300, 1e290], 5),
        (3, [1e-300, 0.0], 5),
    ]
    vectors = [
        None,
        [],
        [0.0, 0.0],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 0.0],
        [1.0, 0.0, 0.0],
    ]
    isolated_rows = [(10 + i, vector, 5) for i, vector in enumerate(vectors)]
    isolated_rows += [
        (20, [1.0, 0.0], None),
        (21, [1.0, 0.0], None),
        (22, [1.0, 0.0], 6),
    ]
    schema = "vec_id long, embedding array<double>, label int"
    embeddings_df = spark.createDataFrame(
        [*linked_rows, *isolated_rows, (None, [1.0, 0.0], 5)], schema
    )
    result = (
        embedding_groups(corpus.with_conflicting_columns(embeddings_df))
        .orderBy("vec_id")
        .collect()
    )
    expected = [
        (None, 0, None, False),
        (1, 2, 1, True),
        (2, 2, 1, False),
        (3, 2, 1, False),
    ]
    assert [row[:4] for row in result] == expected + [
        (row[0], 0, row[0], True) for row in isolated_rows
    ]


def test_empty_input_returns_no_rows(spark):
    assert embedding_groups(corpus.make_embeddings_df(spark, [])).count() == 0


def test_query_does_not_link_unrelated_vectors(spark, small_dir):
    embeddings = (
        inputs.read_table(spark, small_dir, "embeddings").orderBy("vec_id").toPandas()
    )
    result = (
        queries.embedding_near_duplicates(spark, small_dir).orderBy("vec_id").toPandas()
    )
    assert list(result.n_links) == list(
        compute_exact_links(
            np.stack(embeddings.embedding), embeddings.label.to_numpy()
        ).sum(axis=1)
    )
