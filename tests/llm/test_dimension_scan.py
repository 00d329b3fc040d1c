import numpy as np
import pytest

from latelane.llm import inputs, queries
from latelane.llm.dimension_scan import build_index, search, compute_pruned_distances
from latelane.llm.vectors import l2_normalise
from tests.llm import corpus


def check_scores_and_get_recall(result, vectors, query_ids, k=5):
    """Validate the cosine scores and their ranking, and return recall@k."""
    cosines = l2_normalise(vectors) @ l2_normalise(vectors).T
    np.fill_diagonal(cosines, -np.inf)
    assert list(result.query_id) == list(np.repeat(query_ids, k)) and list(
        result["rank"]
    ) == [*range(1, k + 1)] * len(query_ids)
    assert list(result.score) == pytest.approx(
        list(cosines[result.query_id, result.vec_id]), abs=1e-12
    )
    assert (np.diff(result.score.to_numpy().reshape(-1, k)) <= 0).all()
    return (
        result.score >= np.repeat(np.sort(cosines[query_ids])[:, -k], k) - 1e-12
    ).mean()


def test_query_meets_and_reports_target_recall(spark, sample_root):
    data_dir = str(sample_root / "sf0.1")
    vectors = np.stack(
        inputs.read_table(spark, data_dir, "embeddings")
        .orderBy("vec_id")
        .toPandas()
        .embedding
    )
    result = (
        queries.nearest_neighbours(spark, data_dir)
        .orderBy("query_id", "rank")
        .toPandas()
    )
    recall = check_scores_and_get_recall(
        result, vectors.astype(float), np.arange(0, len(vectors), 50)
    )
    assert recall >= 0.95 and result.audited_recall[0] == pytest.approx(recall)


def test_search_splits_large_inverted_list_and_breaks_ties_by_lowest_id(spark):
    rng = np.random.default_rng(0)
    vectors = rng.standard_normal((300, 40))
    vectors[::3] = vectors[0]
    embeddings_df = corpus.make_embeddings_df(spark, vectors)
    result = (
        search(build_index(embeddings_df), embeddings_df, piece_rows=32)
        .orderBy("query_id", "rank")
        .toPandas()
    )
    assert check_scores_and_get_recall(result, vectors, np.arange(300)) >= 0.93
    assert list(result[result.query_id == 6].vec_id) == [0, 3, 9, 12, 15]


def test_search_matches_vectors_of_same_dimension(spark):
    rng = np.random.default_rng(2)
    vectors_8d = rng.standard_normal((30, 8))
    vectors_20d = rng.standard_normal((10, 20))
    embeddings_df = corpus.make_embeddings_df(spark, [*vectors_8d, *vectors_20d])
    result = (
        search(build_index(embeddings_df), embeddings_df)
        .orderBy("query_id", "rank")
        .toPandas()
    )
    assert result.query_id.nunique() == 40 and set(result.audited_recall) == {1.0}
    result_8d = result[result.query_id < 30]
    result_20d = result[result.query_id >= 30]
    result_20d = result_20d.assign(
        query_id=result_20d.query_id - 30, vec_id=result_20d.vec_id - 30
    )
    assert (
        check_scores_and_get_recall(result_8d, vectors_8d, np.arange(30))
        == check_scores_and_get_recall(result_20d, vectors_20d, np.arange(10))
        == 1
    )


def test_distant_candidates_are_pruned_early():
    rng = np.random.default_rng(1)
    query_vectors = l2_normalise(rng.standard_normal((50, 64)))
    candidate_vectors = l2_normalise(
        np.vstack(
            [
                query_vectors + 0.03 * rng.standard_normal(query_vectors.shape),
                rng.standard_normal((500, 64)),
            ]
        )
    )
    exact = 2 - 2 * query_vectors @ candidate_vectors.T
    distances = compute_pruned_distances(
        np.hsplit(query_vectors, 4),
        np.hsplit(candidate_vectors, 4),
        np.full(50, 0.1),
        2.1,
    )
    assert (np.isfinite(distances) == (exact <= 0.1)).all()
    assert distances[exact <= 0.1] == pytest.approx(exact[exact <= 0.1], abs=1e-5)
    # This pair differs only in the first block, so the estimate exceeds the bound but the exact distance does not.
    query = np.hsplit(np.zeros((1, 64)), 4)
    candidate = np.hsplit(0.9 * np.eye(1, 64), 4)
    assert compute_pruned_distances(query, candidate, np.ones(1), 2.1) == np.inf
    assert compute_pruned_distances(
        query, candidate, np.ones(1), np.inf
    ) == pytest.approx(0.81)


def test_search_skips_invalid_rows_and_returns_all_candidates_when_fewer_than_k(spark):
    valid_rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (2, [0.0, 1e300]),
        (3, [-1e-300, 0.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("-inf"), 1.0],
        [1.0, 0.0, 0.0],
    ]
    embeddings = [*valid_rows, *enumerate(invalid_vectors, 10), (None, [1.0, 0.0])]
    embeddings = spark.createDataFrame(
        embeddings, "vec_id long, embedding array<double>"
    )
    embeddings = corpus.with_conflicting_columns(embeddings)
    index = build_index(embeddings)
    result = [
        row[:4]
        for row in search(index, embeddings).orderBy("query_id", "rank").collect()
    ]
    assert result == [
        (1, 1, 2, 0),
        (1, 2, 3, -1),
        (2, 1, 1, 0),
        (2, 2, 3, 0),
        (3, 1, 2, 0),
        (3, 2, 1, -1),
    ]
    assert search(index, embeddings.limit(0)).count() == 0


@pytest.mark.parametrize("vectors", [[], [[1.0, 2.0]]])
def test_search_without_candidates_returns_no_rows(spark, vectors):
    embeddings_df = corpus.make_embeddings_df(spark, vectors)
    assert search(build_index(embeddings_df), embeddings_df).count() == 0
