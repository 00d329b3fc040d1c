import base64
import hashlib
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from latelane.llm import byte_bpe, chunks, inputs, queries
from tests.llm import corpus

EDGE_CASE_FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0  　'.,-_aZé1²語🙂́",
    "'s",
    "'ll",
    " the",
    "  ",
    "à",
    "Å",
]


@pytest.fixture(scope="module")
def model():
    return byte_bpe.load_model(inputs.tokenizer_file(inputs.ENCODING_RANKS))


@pytest.fixture(scope="module")
def codec(model):
    return byte_bpe._Codec(model)


@pytest.fixture(scope="module")
def expected_ids():
    lines = Path(inputs.tokenizer_file(inputs.ENCODING_RANKS)).read_bytes().splitlines()
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    encoding = tiktoken.Encoding(
        "own", pat_str=chunks.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


@settings(max_examples=400, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join),
        min_size=1,
        max_size=5,
    )
)
def test_token_ids_match_tiktoken_at_split_boundaries(codec, expected_ids, texts):
    ids = codec.encode(pa.array(["skipped", *texts])[1:])
    assert ids.to_pylist() == list(map(expected_ids, texts))
    assert codec.decode(ids).to_pylist() == [text.encode() for text in texts]


def test_token_ids_match_tiktoken_across_scripts_and_new_code_points(
    codec, expected_ids
):
    characters = map(
        chr, [*range(0x3400), *range(0xA000, 0xAC00), *range(0xF900, 0x34000, 11)]
    )
    texts = [f"a{character}'s {character} 1{character}'t" for character in characters]
    assert codec.encode(pa.array(texts)).to_pylist() == list(map(expected_ids, texts))


def test_chunk_cache_eviction_does_not_change_token_ids(
    model, expected_ids, monkeypatch
):
    monkeypatch.setattr(chunks, "_REMEMBERED_ID_BYTES", 30)
    encode = byte_bpe._Codec(model).encode
    for text in ("one two", "two three one", "four one two five six", "one two"):
        assert encode(pa.array([text])).to_pylist() == [expected_ids(text)]


def test_merges_follow_rank_order_and_in_vocab_pre_tokens_are_not_split():
    codec = byte_bpe._Codec(
        byte_bpe.serialise_model(
            [bytes([byte]) for byte in range(256)] + [b"bc", b"ab", b"xyz"]
        )
    )
    assert codec.encode(pa.array(["abc", "xyz", "xyzz"])).to_pylist() == [
        [97, 256],
        [258],
        [120, 121, 122, 122],
    ]
    with pytest.raises(ValueError, match="256"):
        byte_bpe.serialise_model([b"a"])


def test_edge_case_rows_round_trip(spark, model, expected_ids):
    docs_df = corpus.make_edge_case_documents_df(spark)
    rows = byte_bpe.decode(byte_bpe.encode(docs_df, model), model).collect()
    assert Counter((row.doc_id, row.text) for row in rows) == Counter(
        corpus.make_edge_case_rows()
    )
    assert all(
        row.ids == expected_ids(row.text or "")
        and row.decoded == (row.text or "").encode()
        for row in rows
    )
    assert byte_bpe.round_trip(docs_df.limit(0), model).count() == 0


def test_unknown_ids_decode_to_null(spark, model, expected_ids):
    id_sequences = [expected_ids("fine"), [], None, [None], [-1], [5, 50_256]]
    decoded_df = byte_bpe.decode(
        spark.createDataFrame(
            [(ids,) for ids in id_sequences], "ids array<long>"
        ).coalesce(1),
        model,
    )
    assert [row.decoded for row in decoded_df.collect()] == [
        b"fine",
        b"",
        None,
        None,
        None,
        None,
    ]


def test_round_trip_query_digests_match_tiktoken(spark, small_dir, expected_ids):
    def compute_count_and_digests(text):
        ids = expected_ids(text)
        return len(ids), *(
            hashlib.sha256(value.encode()).hexdigest()
            for value in (",".join(map(str, ids)), text)
        )

    expected = [
        (row.doc_id, *compute_count_and_digests(row.text))
        for row in inputs.read_table(spark, small_dir, "documents").collect()
    ]
    assert sorted(
        map(tuple, queries.byte_bpe_round_trip(spark, small_dir).collect())
    ) == sorted(expected)
