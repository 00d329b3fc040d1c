"""Near-duplicate detection using SimHash and a meet-in-the-middle search.

Two fingerprints are within Hamming distance `d` if and only if some variant is within `ceil(d / 2)` of one
and `floor(d / 2)` of the other. Each distinct fingerprint therefore emits all its variants within half the
radius, a shuffle co-locates equal variants, and the colliding pairs are deduplicated and verified.

At distance 3 that is 2,081 variants, several times the size of a document. To reduce shuffle size, variants
are bucketed into cells: the shuffle key is a variant's low bits, and one row represents all of a fingerprint's
variants in a cell. They are expanded after the shuffle. Skewed cells are split on additional bits, down to
single variants if necessary, so task size does not grow with the corpus or with a group of duplicates.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce
from itertools import combinations, islice, repeat
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from latelane.functions.json_values import json_literal
from latelane.llm.arrays import KeyIndex, iter_slices, to_star_edges
from latelane.llm.frames import document_key, unique_column_name
from latelane.llm.texts import map_texts
from latelane.operators.components import find_connected_components
from latelane.scaling import (
    as_lookup,
    checkpoint_as_parquet,
    checkpoint_measured,
    with_join_hint,
    estimate_row_bytes,
)

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
MAX_VARIANTS_PER_CELL = 2_000_000

_BITS = 64
_SEED = 42
# Sections end on a word boundary and are short enough for their per-bit counts to fit in uint16.
_SECTION = re.compile(rb".{1,131000}\S*", re.DOTALL)
# A cell with over _SKEW_FACTOR times the target variant count is split on _SPLIT_BITS additional bits.
_SKEW_FACTOR = 4
_SPLIT_BITS = 8


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute the SimHash: the bits set in more than half of the XXH64 shingle hashes, duplicates included.

    Text is split on ASCII whitespace, with A-Z lowercased. A text with fewer than `shingle_words` words is
    treated as one shingle, and a text with no words returns 0.
    """
    bit_counts, num_shingles, words = np.zeros(_BITS, np.int64), 0, []
    for section in _SECTION.finditer(text):
        words += section[0].lower().split()
        shingles = map(
            b" ".join,
            zip(*(islice(words, offset, None) for offset in range(shingle_words))),
        )
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), "<u8"
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, _BITS)
            .sum(axis=0, dtype=np.uint16)
        )
        num_shingles, words = num_shingles + len(hashes), words[len(hashes) :]
    if words and not num_shingles:
        return xxhash.xxh64_intdigest(b" ".join(words), _SEED)
    return int.from_bytes(np.packbits(2 * bit_counts > num_shingles), "little")


def simhash_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    variants_per_cell: int = MAX_VARIANTS_PER_CELL,
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` (a signed long) and `component_id` (its component's smallest id).

    All fingerprints within Hamming distance `max_distance` are connected; `variants_per_cell` only
    controls task size. Null and empty texts have fingerprint 0 and are matched like any other. Duplicate
    rows are preserved. Rows with a null id are matched too, but `component_id` is null only if every id in
    the component is null. Other columns are not read. Empty input returns an empty DataFrame.
    """
    components = _assign_components(
        docs, shingle_words, max_distance, variants_per_cell
    )
    return components.select(
        "key.doc_id", "fingerprint", F.col("keeper.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Deduplicate documents, keeping the row with the smallest id in each `simhash_groups` component unchanged.

    Ties between equal or null ids are broken by a hash of the row's contents.
    """
    decisions = (
        _assign_components(docs, shingle_words, max_distance, MAX_VARIANTS_PER_CELL)
        .groupBy("key", (F.col("key") == F.col("keeper")).alias("stays"))
        .count()
        .filter(~F.col("stays") | (F.col("count") > 1))
        .drop("count")
    )
    decisions, metrics = checkpoint_measured(
        decisions,
        size=F.sum(estimate_row_bytes(decisions)),
        repeated=F.count_if("stays"),
    )
    key_col = unique_column_name(docs, "key")
    keep_col = unique_column_name(docs, "stays")
    decisions = with_join_hint(decisions.toDF(key_col, keep_col), metrics["size"])
    flagged_docs = docs.withColumn(key_col, document_key()).join(
        decisions, key_col, "left"
    )
    retained_docs = flagged_docs.filter(F.col(keep_col).isNull())
    if metrics["repeated"]:
        row = F.struct("*")
        duplicates = flagged_docs.filter(F.col(keep_col)).select(
            F.col(key_col).alias("key"), row.alias("row")
        )
        deduplicated = duplicates.groupBy("key").agg(
            F.min_by("row", F.xxhash64(F.to_json("row"))).alias("row")
        )
        retained_docs = retained_docs.union(deduplicated.select("row.*"))
    return retained_docs.drop(key_col, keep_col)


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int, variants_per_cell: int
) -> DataFrame:
    """Return each row's `key`, `fingerprint` and `keeper` (the smallest key in its connected component)."""
    if shingle_words < 1 or not 0 <= max_distance <= 6:
        raise ValueError(
            "Shingles need at least one word, and the distance must be between 0 and 6 bits."
        )

    def compute_fingerprints(texts: pa.Array) -> np.ndarray:
        fingerprints = [
            fingerprint(text, shingle_words)
            for text in texts.cast(pa.large_binary()).to_pylist()
        ]
        return np.array(fingerprints, np.uint64).view(np.int64)

    hashed_docs = checkpoint_as_parquet(
        docs.select(
            document_key().alias("key"),
            map_texts(compute_fingerprints, "long").alias("fingerprint"),
        )
    )
    distinct_df, metrics = checkpoint_measured(
        hashed_docs.groupBy("fingerprint").agg(
            F.min("key").alias("first"), F.count("*").alias("rows")
        ),
        count=F.count("*"),
    )
    cell_rows = _assign_cells(
        distinct_df.select("fingerprint"),
        metrics["count"],
        (max_distance + 1) // 2,
        variants_per_cell,
    )
    edges = cell_rows.groupBy("depth", "cell").applyInArrow(
        lambda cell: _find_collision_edges(cell, max_distance),
        "fingerprint long, partner long",
    )
    roots = as_lookup(find_connected_components(edges).toDF("fingerprint", "root"))

    def add_root(df: DataFrame) -> DataFrame:
        return df.join(roots, "fingerprint", "left").withColumn(
            "root", F.coalesce("root", "fingerprint")
        )

    components = (
        add_root(distinct_df)
        .groupBy("root")
        .agg(F.min("first").alias("keeper"), F.sum("rows").alias("rows"))
    )
    assignments = add_root(hashed_docs).join(
        as_lookup(components.filter(F.col("rows") > 1)), "root", "left"
    )
    return assignments.select(
        "key", "fingerprint", F.coalesce("keeper", "key").alias("keeper")
    )


def _assign_cells(
    fingerprints: DataFrame, count: int, radius: int, variants_per_cell: int
) -> DataFrame:
    """Return one row per `fingerprint` and `cell` (the low `depth` bits) in which it has variants within `radius`."""
    ball_size = _hamming_ball_size(_BITS, radius)
    depth = (count * ball_size // variants_per_cell).bit_length()
    cell_rows = _split(
        fingerprints.withColumn("cell", F.lit(0).cast("long")), 0, depth, radius
    )
    finalised_dfs = []
    while True:
        variant_counts = json_literal(
            [
                _hamming_ball_size(_BITS - depth, radius - flips)
                for flips in range(radius + 1)
            ],
            "array<long>",
        )
        cell_sizes = cell_rows.groupBy("cell").agg(
            F.sum(variant_counts[_count_flipped_bits(depth)]).alias("load")
        )
        # A single variant comes from at most `ball_size` fingerprints, so splitting always terminates.
        skewed_cells = cell_sizes.filter(
            F.col("load") > max(_SKEW_FACTOR * variants_per_cell, ball_size)
        ).select("cell")
        skewed_cells, metrics = checkpoint_measured(
            skewed_cells, size=F.sum(estimate_row_bytes(skewed_cells))
        )
        if not metrics["size"]:
            return reduce(DataFrame.unionByName, finalised_dfs, cell_rows)
        skewed_cells = with_join_hint(skewed_cells, metrics["size"])
        next_depth = min(depth + _SPLIT_BITS, _BITS)
        finalised_dfs.append(cell_rows.join(skewed_cells, "cell", "anti"))
        cell_rows = _split(
            checkpoint_as_parquet(cell_rows.join(skewed_cells, "cell", "semi")),
            depth,
            next_depth,
            radius,
        )
        depth = next_depth


def _split(cell_rows: DataFrame, depth: int, next_depth: int, radius: int) -> DataFrame:
    """Split each row into finer cells using its variants' bits in `[depth, next_depth)`."""
    masks = [
        _generate_flip_masks(range(depth, next_depth), radius - flips)
        .view(np.int64)
        .tolist()
        for flips in range(radius + 1)
    ]
    exploded = cell_rows.withColumn(
        "flip",
        F.explode(
            json_literal(masks, "array<array<long>>")[_count_flipped_bits(depth)]
        ),
    )
    new_bits = (
        F.col("fingerprint")
        .bitwiseAND(_bit_range_mask(depth, next_depth))
        .bitwiseXOR(F.col("flip"))
    )
    return exploded.select(
        "fingerprint",
        F.col("cell").bitwiseOR(new_bits).alias("cell"),
        F.lit(next_depth).alias("depth"),
    )


def _find_collision_edges(cell_rows: pa.Table, max_distance: int) -> pa.Table:
    """Expand one cell's variants and return a spanning forest of the fingerprints whose variants collide."""
    depth = cell_rows["depth"][0].as_py()
    fingerprints = cell_rows["fingerprint"].to_numpy()
    cell = cell_rows["cell"].to_numpy()
    base_variants = (fingerprints & ~_bit_range_mask(0, depth) | cell).view(np.uint64)
    flip_counts = np.bitwise_count(fingerprints.view(np.uint64) ^ base_variants)

    def iter_variants(radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for flips in range(radius + 1):
            masks = _generate_flip_masks(range(depth, _BITS), radius - flips)
            rows = np.flatnonzero(flip_counts == flips)
            for batch in iter_slices(len(rows), 65_536 // len(masks)):
                yield np.repeat(rows[batch], len(masks)), (
                    base_variants[rows[batch], None] ^ masks
                ).ravel()

    forest = np.empty((2, 0), np.int64)
    if build_batches := list(iter_variants(max_distance // 2)):
        build_rows, build_variants = map(np.concatenate, zip(*build_batches))
        index = KeyIndex(build_variants)
        for probe_rows, probe_variants in iter_variants((max_distance + 1) // 2):
            probe_idx, build_idx = index.matches(probe_variants)
            pairs = np.array(
                np.divmod(
                    np.unique(
                        probe_rows[probe_idx] * len(fingerprints)
                        + build_rows[build_idx]
                    ),
                    len(fingerprints),
                )
            )
            distance = np.bitwise_count(
                (fingerprints[pairs[0]] ^ fingerprints[pairs[1]]).view(np.uint64)
            )
            forest = np.array(
                to_star_edges(
                    *np.hstack(
                        [forest, pairs[:, (distance > 0) & (distance <= max_distance)]]
                    )
                )
            )
    return pa.table(
        {"fingerprint": fingerprints[forest[0]], "partner": fingerprints[forest[1]]}
    )


def _count_flipped_bits(depth: int) -> Column:
    """Return the Hamming distance between a fingerprint's low `depth` bits and its cell."""
    return F.bit_count(
        F.col("fingerprint")
        .bitwiseAND(_bit_range_mask(0, depth))
        .bitwiseXOR(F.col("cell"))
    )


def _generate_flip_masks(bits: range, radius: int) -> np.ndarray:
    """Return every mask with at most `radius` of the given bit positions set."""
    subsets = (
        subset
        for size in range(radius + 1)
        for subset in combinations([1 << bit for bit in bits], size)
    )
    return np.fromiter(map(sum, subsets), np.uint64)


def _hamming_ball_size(bits: int, radius: int) -> int:
    return sum(comb(bits, size) for size in range(radius + 1))


def _bit_range_mask(low: int, high: int) -> int:
    """Return a mask of the bits in `[low, high)` as a signed 64-bit integer."""
    return int(np.uint64((1 << high) - (1 << low)).view(np.int64))
