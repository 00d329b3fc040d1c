import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from latelane.llm import inputs, packing, queries
from latelane.llm.packing import (
    assemble_sequences,
    tokenise_and_split,
    place_pieces,
    plan_best_fit,
)
from latelane.scaling import as_lookup
from tests.llm import corpus


def reference_best_fit(lengths, capacity):
    """Pack chunks one at a time with best-fit decreasing and return the sorted sequence lengths."""
    sequence_lengths = []
    for length in sorted(lengths, reverse=True):
        candidates = [used for used in sequence_lengths if used + length <= capacity]
        if candidates:
            sequence_lengths[sequence_lengths.index(max(candidates))] += length
        else:
            sequence_lengths.append(length)
    return sorted(sequence_lengths)


def reference_chunks(rows, capacity, tokenizer_name=inputs.PACKING_TOKENIZER):
    tokenizer = Tokenizer.from_file(inputs.tokenizer_file(tokenizer_name))
    for doc_id, text in rows:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for chunk_index, end in enumerate(range(len(token_ids), 0, -capacity)[::-1]):
            start = max(end - capacity, 0)
            yield doc_id, chunk_index, start, end - start, token_ids[
                start:end
            ].tobytes()


def check_contiguous_and_get_lengths(placements):
    """Assert that (sequence, offset, length) placements are contiguous and return the sorted sequence lengths."""
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    return sorted(sequence_lengths.values())


@settings(max_examples=300, deadline=None)
@given(st.dictionaries(st.integers(1, 24), st.integers(1, 30)))
def test_histogram_plan_matches_reference_best_fit(histogram):
    placements = [
        (
            s.first_sequence + i // s.per_sequence,
            s.first_offset + i % s.per_sequence * s.length,
            s.length,
        )
        for s in plan_best_fit(histogram, 24)
        for i in range(s.pieces)
    ]
    assert Counter(length for _, _, length in placements) == histogram
    assert check_contiguous_and_get_lengths(placements) == reference_best_fit(
        Counter(histogram).elements(), 24
    )


def test_query_packs_every_token_once_using_best_fit(spark, small_dir):
    rows = (
        inputs.read_table(spark, small_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    expected = [
        (*chunk[:4], zlib.crc32(chunk[4])) for chunk in reference_chunks(rows, 2048)
    ]
    result = queries.packed_sequences(spark, small_dir).collect()
    assert sorted(row[:5] for row in result) == sorted(expected)
    sequence_lengths = check_contiguous_and_get_lengths(
        (row.sequence_id, row.offset, row.length) for row in result
    )
    assert sequence_lengths == reference_best_fit([row.length for row in result], 2048)


def test_edge_case_rows_are_split_packed_and_assembled(spark):
    chunks_df = tokenise_and_split(
        corpus.make_edge_case_documents_df(spark),
        inputs.tokenizer_file(inputs.PACKING_TOKENIZER),
        256,
    )
    packed_df = place_pieces(
        chunks_df.withColumn("rank", chunks_df.piece).withColumn(
            "offset", chunks_df.piece
        ),
        256,
    )
    result = packed_df.orderBy("sequence_id", "offset").collect()
    assert Counter(row[:5] for row in result) == Counter(
        reference_chunks(corpus.make_edge_case_rows(), 256)
    )
    assert (
        max(
            check_contiguous_and_get_lengths(
                (row.sequence_id, row.offset, row.length) for row in result
            )
        )
        == 256
    )
    sequences = assemble_sequences(packed_df).orderBy("sequence_id").collect()
    assert b"".join(row.ids for row in sequences) == b"".join(row.ids for row in result)
    assert [doc_id for row in sequences for doc_id in row.doc_ids] == [
        row.doc_id for row in result
    ]


def test_only_skewed_lengths_are_ranked_in_multiple_groups(spark, monkeypatch):
    groups_per_length = Counter()

    def count_groups(offsets_df):
        groups_per_length.update(row.length for row in offsets_df.collect())
        return as_lookup(offsets_df)

    monkeypatch.setattr(packing, "as_lookup", count_groups)
    chunks_df = spark.range(30_000).selectExpr(
        "id AS doc_id", "0 AS piece", "if(id % 3 = 0, 512, id % 499 + 1) AS length"
    )
    result = place_pieces(chunks_df, 512).collect()
    assert sorted(row.doc_id for row in result) == list(range(30_000))
    assert (
        max(
            check_contiguous_and_get_lengths(
                (row.sequence_id, row.offset, row.length) for row in result
            )
        )
        == 512
    )
    assert groups_per_length.pop(512) > 64 and set(groups_per_length.values()) == {1}


def test_other_tokenizer_types_encode_whole_texts(spark):
    tokenizer_name = "word_bpe_49k.json"
    texts = ["Hello,  World's end.", None]
    result = tokenise_and_split(
        corpus.make_documents_df(spark, texts), inputs.tokenizer_file(tokenizer_name), 4
    ).collect()
    assert sorted(map(tuple, result)) == sorted(
        reference_chunks(enumerate(texts), 4, tokenizer_name)
    )


def test_empty_input_returns_no_rows_and_invalid_lengths_raise(spark):
    schema = "doc_id long, piece int, length long"
    assert place_pieces(spark.createDataFrame([], schema)).count() == 0
    with pytest.raises(ValueError, match="3 pieces"):
        place_pieces(
            spark.createDataFrame(
                [(1, 0, 0), (2, 0, None), (3, 0, 9), (4, 0, 8)], schema
            ),
            8,
        )
