import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash

from latelane.llm import inputs, queries, simhash
from tests.llm import corpus


def plain_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [" ".join(words[start : start + 3]) for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = np.array(
        [xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes & np.uint64(1 << bit)) > len(hashes)
    )


def reference_components(fingerprints, max_distance):
    fingerprints = np.array(fingerprints, np.uint64)
    return corpus.connected_components(
        len(fingerprints),
        zip(
            *np.nonzero(
                np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= max_distance
            )
        ),
    )


def make_near_duplicate_chain():
    """Return shuffled texts built by successive one-word edits, so groups form chains at any Hamming distance."""
    rng, texts = random.Random(3), []
    for _ in range(6):
        words = corpus.random_prose(rng, 4).split()
        for _ in range(30):
            words[rng.randrange(len(words))] = corpus.random_word(rng)
            texts.append(" ".join(words))
    rng.shuffle(texts)
    return texts


def test_query_matches_brute_force(spark, medium_dir):
    texts = [
        row.text
        for row in inputs.read_table(spark, medium_dir, "documents")
        .orderBy("doc_id")
        .collect()
    ]
    fingerprints = list(map(plain_fingerprint, texts))
    result = (
        queries.simhash_near_duplicates(spark, medium_dir).orderBy("doc_id").collect()
    )
    assert [row.fingerprint for row in result] == [
        f"{fingerprint:016x}" for fingerprint in fingerprints
    ]
    assert [row.component_id for row in result] == reference_components(fingerprints, 3)


@pytest.mark.parametrize(
    ("distance", "cell_variants"), [(0, 10), (1, 500), (3, 5_000), (4, 50_000)]
)
def test_components_match_reference_across_distances_and_cell_sizes(
    spark, distance, cell_variants
):
    texts = make_near_duplicate_chain()
    groups_df = simhash.simhash_groups(
        corpus.make_documents_df(spark, texts), 3, distance, cell_variants
    ).orderBy("doc_id")
    expected = reference_components(list(map(plain_fingerprint, texts)), distance)
    assert [row.component_id for row in groups_df.collect()] == expected and len(
        set(expected)
    ) < len(texts)


def test_skewed_cell_is_split_without_losing_variants(spark):
    rng = random.Random(5)
    fingerprints = {rng.getrandbits(54) << 9 for _ in range(200)}
    fingerprints_df = spark.createDataFrame(
        [(fingerprint,) for fingerprint in fingerprints], "fingerprint long"
    )
    variants_per_cell = Counter()
    assignments_df = simhash._assign_cells(
        fingerprints_df, len(fingerprints), 2, 10_000
    )
    for fingerprint, cell, depth in assignments_df.select(
        "fingerprint", "cell", "depth"
    ).collect():
        variants_per_cell[depth, cell] += simhash._hamming_ball_size(
            64 - depth, 2 - (fingerprint % (1 << depth) ^ cell).bit_count()
        )
    assert max(
        variants_per_cell.values()
    ) <= 40_000 and variants_per_cell.total() == 2_081 * len(fingerprints)


def test_simhash_groups_handles_edge_case_rows(spark):
    result = simhash.simhash_groups(corpus.make_edge_case_documents_df(spark)).collect()
    expected = [
        (doc_id, plain_fingerprint(text))
        for doc_id, text in corpus.make_edge_case_rows()
    ]
    assert Counter(
        (row.doc_id, row.fingerprint % 2**64) for row in result
    ) == Counter(expected)
    assert all(
        row.component_id == (row.doc_id if row.fingerprint else 0) for row in result
    )


def test_deduplication_keeps_one_unchanged_row_per_group(spark):
    docs_df = corpus.make_edge_case_documents_df(spark)
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected = {
        row for row in corpus.make_edge_case_rows() if plain_fingerprint(row[1])
    } | {(0, None)}
    assert Counter(
        (row.doc_id, row.text) for row in deduplicated_df.collect()
    ) == Counter(expected)


def test_empty_input_returns_no_rows(spark):
    assert (
        simhash.drop_near_duplicates(corpus.make_documents_df(spark, [])).count() == 0
    )
