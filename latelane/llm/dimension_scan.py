"""Approximate nearest neighbour search by cosine: an inverted file (IVF) index with adaptive dimension sampling.

After a random rotation, the first few coordinates of a difference vector are an unbiased sample of all of them (Gao
and Long, 2023). The index stores rotated unit vectors in blocks of dimensions. A scan accumulates distances block by
block, and prunes a candidate as soon as a hypothesis test rejects that it could enter the query's top k.

Neither the queries nor the index are broadcast: both are shuffled on the probed list and cogrouped in chunks of
bounded size. The number of lists to probe is calibrated by a brute-force search on a sample of the queries.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import reduce
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from latelane.functions.json_values import json_literal
from latelane.llm.arrays import to_list_array, concat_ranges, iter_slices
from latelane.llm.frames import hash_sample
from latelane.llm.vectors import to_scaled_matrix, deduplicate_embeddings, l2_normalise
from latelane.scaling import (
    as_lookup,
    checkpoint,
    checkpoint_as_parquet,
    checkpoint_measured,
)

_LOG = logging.getLogger(__name__)

RESULT_SCHEMA = (
    "query_id long, rank int, vec_id long, score double, audited_recall double"
)
_HITS_SCHEMA = "query_id long, vec_id long, score double"
_LLOYD_STEPS = 10
_SAMPLE_PER_LIST = 20
_CANDIDATE_BATCH_SIZE = 512
_MAX_CELLS_PER_BATCH = 1 << 21
_MIN_CHUNK_ROWS = 128
# Tolerance for single-precision squared distances, so that rounding error never breaks a tie.
_PRUNING_TOLERANCE = 1e-4
# Scan the nearest eighth of a query's lists first, to get a tight pruning bound for the rest.
_FIRST_SHARE = 8


@dataclass(frozen=True)
class Codebook:
    """The rotation matrix and the centroid of each inverted list in rotated space."""

    rotation: np.ndarray
    centres: np.ndarray

    def rotate(self, vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
        return (l2_normalise(to_scaled_matrix(vectors)) @ self.rotation).astype(
            np.float32
        )

    def nearest_lists(self, rotated: np.ndarray, num_lists: int) -> np.ndarray:
        """Return the `num_lists` nearest lists for each vector, ordered by distance."""
        list_ids = []
        for batch_slice in iter_slices(
            len(rotated), _MAX_CELLS_PER_BATCH // len(self.centres)
        ):
            distances = -(rotated[batch_slice] @ self.centres.T)
            list_ids.append(
                distances.argmin(axis=1)[:, None]
                if num_lists == 1
                else distances.argsort(kind="stable")[:, :num_lists]
            )
        return np.vstack(list_ids).astype(np.int32)


@dataclass(frozen=True)
class Index:
    """An IVF index. `rows` has `vec_id`, `embedding`, `list`, and the rotated vector in `block_0`, `block_1`..."""

    rows: DataFrame
    codebook: Codebook
    list_sizes: np.ndarray


def build_index(
    embeddings: DataFrame,
    block_width: int = 16,
    max_sample: int = 50_000,
    seed: int = 0,
) -> dict[int, Index]:
    """Build one index per embedding dimension, with about sqrt(n) inverted lists for n valid vectors.

    Each index's centroids are fitted on at most `max_sample` vectors, twenty or more per list. See
    `deduplicate_embeddings` for how null and duplicate ids are handled.
    """
    vectors = checkpoint_as_parquet(deduplicate_embeddings(embeddings))
    counts_by_dim = sorted(vectors.groupBy(F.size("embedding")).count().collect())
    return {
        dim: _build_index_for_dimension(
            vectors, dim, count, block_width, max_sample, seed
        )
        for dim, count in counts_by_dim
    }


def _build_index_for_dimension(
    vectors: DataFrame,
    dim: int,
    num_vectors: int,
    block_width: int,
    max_sample: int,
    seed: int,
) -> Index:
    """Build the index for the `num_vectors` vectors of dimension `dim`."""
    vectors = vectors.filter(F.size("embedding") == dim)
    sample = (
        hash_sample(vectors, "vec_id", max_sample, seed)
        .select("embedding")
        .toArrow()["embedding"]
    )
    codebook = _fit_codebook(
        sample, max(1, min(isqrt(num_vectors), len(sample) // _SAMPLE_PER_LIST)), seed
    )
    block_slices = {
        f"block_{i}": block_slice
        for i, block_slice in enumerate(iter_slices(dim, block_width))
    }

    def assign_to_lists(embedding: pa.Array) -> pa.Array:
        rotated = codebook.rotate(embedding)
        blocks = [
            _matrix_to_list_array(rotated[:, block_slice])
            for block_slice in block_slices.values()
        ]
        columns = [codebook.nearest_lists(rotated, 1).ravel(), *blocks]
        return pa.StructArray.from_arrays(columns, ["list", *block_slices])

    assignment = F.arrow_udf(
        assign_to_lists,
        ", ".join(["list int", *(f"{name} array<float>" for name in block_slices)]),
    )("embedding")
    index_df = checkpoint_as_parquet(
        vectors.withColumn("placed", assignment).select(
            "vec_id", "embedding", "placed.*"
        )
    )
    return Index(index_df, codebook, _list_sizes(index_df, len(codebook.centres)))


def search(
    indexes: Mapping[int, Index],
    queries: DataFrame,
    k: int = 5,
    target_recall: float = 0.95,
    audit_queries: int = 256,
    epsilon: float = 2.1,
    piece_rows: int = 2048,
) -> DataFrame:
    """Find the approximate `k` nearest neighbours of each query (`vec_id`, `embedding`), excluding its own id.

    Returns `query_id`, a 1-based `rank`, `vec_id` and `score`, the double-precision cosine similarity of the original
    vectors. Ties go to the smaller id, and a query gets fewer rows only if too few vectors share its dimension.
    `audited_recall` is the recall measured on a sample of at most `audit_queries` queries of that
    dimension; the search widens until it reaches `target_recall`. A larger `epsilon` prunes fewer candidates.

    Queries are cleaned like the indexed vectors: invalid vectors and null ids are dropped, and
    duplicates are removed. Other columns are ignored. The result is empty if there is no index or no query.
    """
    if k < 1 or audit_queries < 1 or epsilon <= 0 or not 0 < target_recall <= 1:
        raise ValueError(
            "k, audit_queries and caution must be positive, and target_recall in (0, 1]."
        )
    queries = deduplicate_embeddings(queries).withColumnRenamed("vec_id", "query_id")
    queries, metrics = checkpoint_measured(
        queries, widths=F.collect_set(F.size("embedding"))
    )
    results = []
    for dim in sorted(indexes.keys() & set(metrics["widths"])):
        dim_queries = queries.filter(F.size("embedding") == dim)
        results.append(
            _search_index(
                indexes[dim],
                dim_queries,
                k,
                target_recall,
                audit_queries,
                epsilon,
                piece_rows,
            )
        )
    return (
        reduce(DataFrame.union, results)
        if results
        else queries.sparkSession.createDataFrame([], RESULT_SCHEMA)
    )


def _search_index(
    index: Index,
    queries: DataFrame,
    k: int,
    target_recall: float,
    audit_queries: int,
    epsilon: float,
    piece_rows: int,
) -> DataFrame:
    """Search one index with queries of its dimension, widening the search until sampled recall meets the target."""
    query_sample = (
        hash_sample(queries, "query_id", audit_queries).toArrow().sort_by("query_id")
    )
    ground_truth = (
        _brute_force_search(index.rows, query_sample, k)
        if len(query_sample)
        else query_sample
    )
    if not len(ground_truth):
        return queries.sparkSession.createDataFrame([], RESULT_SCHEMA)
    num_lists = len(index.list_sizes)
    # Aim halfway between the target recall and 1 to allow for pruned neighbours and sampling error.
    num_probes = max(
        _min_probes_for_recall(
            index, query_sample, ground_truth, (1 + target_recall) / 2
        ),
        _min_probes_for_k(index, k),
    )
    true_pairs = F.broadcast(
        queries.sparkSession.createDataFrame(
            ground_truth.select(["query_id", "vec_id", "list"])
        )
    )
    while True:
        results = _probe_index(index, queries, k, num_probes, epsilon, piece_rows).join(
            true_pairs, ["query_id", "vec_id"], "left"
        )
        results, metrics = checkpoint_measured(results, confirmed=F.count("list"))
        recall = metrics["confirmed"] / len(ground_truth)
        _LOG.info(
            "Probing %d of %d lists found %.3f of the true neighbours.",
            num_probes,
            num_lists,
            recall,
        )
        if recall >= target_recall or epsilon == np.inf:
            return results.select(
                "query_id",
                "rank",
                "vec_id",
                "score",
                F.lit(recall).alias("audited_recall"),
            )
        num_probes, epsilon = min(2 * num_probes, num_lists), (
            np.inf if num_probes == num_lists else 1.5 * epsilon
        )


def compute_pruned_distances(
    query_blocks: list[np.ndarray],
    candidate_blocks: list[np.ndarray],
    bounds: np.ndarray,
    epsilon: float,
) -> np.ndarray:
    """Return query-by-candidate squared distances, with infinity for pairs pruned against the query's bound."""
    total_dims = sum(block.shape[1] for block in query_blocks)
    scanned_dims = 0
    distances = np.zeros((len(bounds), len(candidate_blocks[0])), np.float32)
    is_active = np.ones(distances.shape, bool)
    for query_block, candidate_block in zip(query_blocks, candidate_blocks):
        # While many pairs remain unpruned, one matrix product is cheaper than indexing them individually.
        if is_active.mean() > 1 / 16:
            distances += (
                (query_block**2).sum(axis=1)[:, None]
                + (candidate_block**2).sum(axis=1)
                - 2 * query_block @ candidate_block.T
            )
        else:
            query_idx, candidate_idx = np.nonzero(is_active)
            distances[query_idx, candidate_idx] += (
                (query_block[query_idx] - candidate_block[candidate_idx]) ** 2
            ).sum(axis=1)
        scanned_dims += query_block.shape[1]
        bound_ratio = min(
            1.0, scanned_dims / total_dims * (1 + epsilon / np.sqrt(scanned_dims)) ** 2
        )
        is_active &= distances <= (bounds * bound_ratio + _PRUNING_TOLERANCE)[:, None]
    return np.where(is_active, distances, np.inf)


def _fit_codebook(sample: pa.ChunkedArray, num_lists: int, seed: int) -> Codebook:
    """Draw a random rotation and fit spherical k-means, initialised from the sample's first distinct vectors."""
    dim = len(sample[0])
    rotation = np.linalg.qr(np.random.default_rng(seed).standard_normal((dim, dim)))[0]
    rotated = (l2_normalise(to_scaled_matrix(sample)) @ rotation).astype(np.float32)
    centroids = rotated[
        np.sort(np.unique(rotated, axis=0, return_index=True)[1])[:num_lists]
    ]
    for _ in range(_LLOYD_STEPS):
        assignments = Codebook(rotation, centroids).nearest_lists(rotated, 1).ravel()
        sums = np.column_stack(
            [np.bincount(assignments, column, len(centroids)) for column in rotated.T]
        )
        is_nonzero = np.linalg.norm(sums, axis=1) > 0
        centroids[is_nonzero] = l2_normalise(sums[is_nonzero])
    return Codebook(rotation, centroids.astype(np.float64))


def _min_probes_for_recall(
    index: Index, query_sample: pa.Table, ground_truth: pa.Table, recall: float
) -> int:
    """Return the fewest lists per query that cover a `recall` fraction of the sample's true neighbours."""
    probe_order = index.codebook.nearest_lists(
        index.codebook.rotate(query_sample["embedding"]), len(index.list_sizes)
    )
    query_idx = np.searchsorted(
        query_sample["query_id"].to_numpy(), ground_truth["query_id"].to_numpy()
    )
    return 1 + int(
        np.quantile(
            probe_order.argsort(axis=1)[query_idx, ground_truth["list"].to_numpy()],
            recall,
            method="higher",
        )
    )


def _min_probes_for_k(index: Index, k: int) -> int:
    """Return the fewest probes for which even the smallest lists hold `k` candidates besides the query itself."""
    return min(
        1 + int(np.searchsorted(np.sort(index.list_sizes).cumsum(), k + 1)),
        len(index.list_sizes),
    )


def _probe_index(
    index: Index,
    queries: DataFrame,
    k: int,
    num_probes: int,
    epsilon: float,
    piece_rows: int,
) -> DataFrame:
    """Scan each query's nearest lists, then scan the rest using the k-th best score so far as a pruning bound."""
    initial_probes = -(-num_probes // _FIRST_SHARE)
    unbounded = queries.withColumn("floor", F.lit(-1.0))
    top_k = _select_top_k(
        _scan_lists(index, unbounded, slice(0, initial_probes), k, epsilon, piece_rows),
        k,
    )
    if initial_probes == num_probes:
        return top_k
    top_k = checkpoint(top_k)
    min_scores = top_k.filter(F.col("rank") == k).select(
        "query_id", F.col("score").alias("floor")
    )
    bounded = queries.join(as_lookup(min_scores), "query_id", "left").fillna(
        {"floor": -1.0}
    )
    return _select_top_k(
        top_k.drop("rank").union(
            _scan_lists(
                index,
                bounded,
                slice(initial_probes, num_probes),
                k,
                epsilon,
                piece_rows,
            )
        ),
        k,
    )


def _scan_lists(
    index: Index,
    queries: DataFrame,
    probe_range: slice,
    k: int,
    epsilon: float,
    piece_rows: int,
) -> DataFrame:
    """Return hits from the `probe_range` slice of each query's nearest lists.

    Each list and its queries are salted into chunks of at most `piece_rows` and twice the mean size.
    Every query chunk is cogrouped with every chunk of the list.
    """
    codebook = index.codebook

    def select_lists(embedding: pa.Array) -> pa.Array:
        return _matrix_to_list_array(
            codebook.nearest_lists(codebook.rotate(embedding), probe_range.stop)[
                :, probe_range
            ]
        )

    def count_chunks(sizes: np.ndarray) -> Column:
        chunk_rows = min(piece_rows, max(_MIN_CHUNK_ROWS, int(2 * sizes.mean())))
        return json_literal((-(-sizes // chunk_rows)).tolist(), "array<long>")[
            F.col("list")
        ]

    def salt_and_replicate(
        df: DataFrame, key: str, num_salts: Column, num_replicas: Column
    ) -> DataFrame:
        df = df.filter(num_replicas > 0).withColumn(
            "own", F.pmod(F.xxhash64(key), num_salts)
        )
        return df.withColumn("other", F.explode(F.sequence(F.lit(0), num_replicas - 1)))

    queries_with_lists = checkpoint(
        queries.withColumn("list", F.arrow_udf(select_lists, "array<int>")("embedding"))
    )
    probes = queries_with_lists.withColumn("list", F.explode("list"))
    query_chunks = count_chunks(_list_sizes(probes, len(index.list_sizes)))
    list_chunks = count_chunks(index.list_sizes)
    query_groups = salt_and_replicate(
        probes, "query_id", query_chunks, list_chunks
    ).groupBy("list", "own", "other")
    candidate_groups = salt_and_replicate(
        index.rows, "vec_id", list_chunks, query_chunks
    ).groupBy("list", "other", "own")
    return query_groups.cogroup(candidate_groups).applyInArrow(
        lambda left, right: _scan_chunk(left, right, codebook, k, epsilon), _HITS_SCHEMA
    )


def _scan_chunk(
    queries: pa.Table, candidates: pa.Table, codebook: Codebook, k: int, epsilon: float
) -> pa.Table:
    """Return the hits for `queries` in one chunk of a list, tightening the pruning bounds after each batch."""
    if not len(queries) or not len(candidates):
        return pa.schema(
            {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
        ).empty_table()
    candidates = candidates.sort_by("vec_id")
    columns = [
        candidates[name].combine_chunks()
        for name in candidates.column_names
        if name.startswith("block_")
    ]
    blocks = [
        column.flatten().to_numpy().reshape(len(candidates), -1) for column in columns
    ]
    query_blocks = np.hsplit(
        codebook.rotate(queries["embedding"]),
        np.cumsum([block.shape[1] for block in blocks[:-1]]),
    )
    top_k = _TopKAccumulator(queries, k, queries["floor"].to_numpy())
    for batch_slice in iter_slices(len(candidates), _CANDIDATE_BATCH_SIZE):
        candidate_blocks = [block[batch_slice] for block in blocks]
        top_k.offer(
            candidates[batch_slice],
            compute_pruned_distances(
                query_blocks, candidate_blocks, 2 - 2 * top_k.floors, epsilon
            ),
        )
    return top_k.hits()


def _brute_force_search(
    index_df: DataFrame, query_sample: pa.Table, k: int
) -> pa.Table:
    """Return the exact nearest neighbours of a small query sample, with the list that contains each neighbour."""

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top_k = _TopKAccumulator(query_sample, k, np.full(len(query_sample), -1.0))
        query_vectors = l2_normalise(to_scaled_matrix(query_sample["embedding"]))
        for batch in batches:
            for batch_slice in iter_slices(
                len(batch), _MAX_CELLS_PER_BATCH // len(query_sample)
            ):
                top_k.offer(
                    batch[batch_slice],
                    2
                    - 2
                    * query_vectors
                    @ l2_normalise(to_scaled_matrix(batch["embedding"][batch_slice])).T,
                )
        yield from top_k.hits().to_batches()

    ground_truth = _select_top_k(
        index_df.select("vec_id", "embedding").mapInArrow(
            search_partition, _HITS_SCHEMA
        ),
        k,
    )
    return (
        index_df.select("vec_id", "list")
        .join(F.broadcast(ground_truth), "vec_id")
        .toArrow()
    )


class _TopKAccumulator:
    """Tracks the top `k` candidates for each query, ranked by exact cosine similarity and then by id."""

    def __init__(self, queries: pa.Table, k: int, min_scores: np.ndarray):
        self._ids = queries["query_id"].to_numpy()
        self._vectors = to_scaled_matrix(queries["embedding"])
        self._k = k
        self._kept = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)
        self.floors = min_scores.copy()

    def offer(
        self, candidates: pa.Table | pa.RecordBatch, distances: np.ndarray
    ) -> None:
        """Compute exact scores for candidates whose finite approximate distance could place them in the top k."""
        ids = candidates["vec_id"].to_numpy()
        vectors = to_scaled_matrix(candidates["embedding"])
        k = self._k
        distances[self._ids[:, None] == ids] = np.inf
        kth = min(k, len(ids)) - 1
        cutoff = np.minimum(
            np.partition(distances, kth, axis=1)[:, kth], 2 - 2 * self.floors
        )
        pair_queries, pair_candidates = np.nonzero(
            distances <= cutoff[:, None] + _PRUNING_TOLERANCE
        )
        for batch_slice in iter_slices(
            len(pair_queries), _MAX_CELLS_PER_BATCH // vectors.shape[1]
        ):
            left = self._vectors[pair_queries[batch_slice]]
            right = vectors[pair_candidates[batch_slice]]
            cosines = (left * right).sum(axis=1) / (
                np.linalg.norm(left, axis=1) * np.linalg.norm(right, axis=1)
            )
            query_idx, vec_ids, scores = map(
                np.concatenate,
                zip(
                    self._kept,
                    (
                        pair_queries[batch_slice],
                        ids[pair_candidates[batch_slice]],
                        cosines,
                    ),
                ),
            )
            order, rank = np.lexsort((vec_ids, -scores, query_idx)), concat_ranges(
                0, np.bincount(query_idx)
            )
            self._kept = tuple(
                column[order[rank < k]] for column in (query_idx, vec_ids, scores)
            )
            np.maximum.at(
                self.floors,
                query_idx[order[rank == k - 1]],
                scores[order[rank == k - 1]],
            )

    def hits(self) -> pa.Table:
        query_idx, vec_ids, scores = self._kept
        return pa.table(
            {"query_id": self._ids[query_idx], "vec_id": vec_ids, "score": scores}
        )


def _select_top_k(hits: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return hits.withColumn("rank", rank).filter(F.col("rank") <= k)


def _list_sizes(df: DataFrame, num_lists: int) -> np.ndarray:
    sizes = dict(df.groupBy("list").count().collect())
    return np.array([sizes.get(list_id, 0) for list_id in range(num_lists)])


def _matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return to_list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])
