"""Byte-level BPE tokenisation from a ranks file, backed by SentencePiece.

SentencePiece merges the adjacent pair whose concatenation has the highest score, leftmost first. With each byte
mapped to one character, each token scored by its negative rank and no normalisation, this is equivalent to
rank-based byte-pair encoding. The model is serialised directly from the vocabulary, without training.
"""

from __future__ import annotations

import base64
import codecs
import struct
from collections.abc import Iterator, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from latelane.llm.arrays import to_list_array, lengths_to_offsets
from latelane.llm.chunks import (
    BYTE_CHARACTERS,
    ENCODING_BLOCK_BYTES,
    SPLIT_PATTERN,
    ChunkEncoder,
    bytes_to_piece,
    is_word,
)
from latelane.llm.frames import unique_column_name
from latelane.llm.texts import map_texts_with_setup

# SentencePiece requires a piece for unknown input. No byte maps to this one, so it is never produced.
_UNKNOWN_PIECE = "\N{DOUBLE QUESTION MARK}"
# Field numbers and enum values from SentencePiece's protobuf schema.
_MODEL_FIELDS = {"pieces": 1, "trainer_spec": 2, "normalizer_spec": 3}
_PIECE_FIELDS = {"piece": 1, "score": 2, "type": 3}
_TRAINER_FIELDS = {"model_type": 3, "vocab_size": 4, "unk_id": 40}
_NORMALIZER_FIELDS = {
    "name": 1,
    "add_dummy_prefix": 3,
    "remove_extra_whitespaces": 4,
    "escape_whitespaces": 5,
}
_BPE_MODEL = 2
_UNKNOWN_TYPE = 2


def load_model(ranks_path: str) -> bytes:
    """Build a model from a local file with one base64 token and rank per line. Executors do not need the file."""
    lines = filter(None, map(bytes.split, Path(ranks_path).read_bytes().splitlines()))
    ranked_tokens = sorted(
        (int(rank), base64.b64decode(token)) for token, rank in lines
    )
    if [rank for rank, _ in ranked_tokens] != list(range(len(ranked_tokens))):
        raise ValueError(
            f"The ranks in {ranks_path} must count from 0 without gaps or repeats."
        )
    return serialise_model([token for _, token in ranked_tokens])


def serialise_model(tokens: Sequence[bytes]) -> bytes:
    """Serialise a SentencePiece BPE model, using each token's index in `tokens` as its id and rank."""
    if len({token for token in tokens if len(token) == 1}) < 256:
        raise ValueError("A byte-level vocabulary must hold all 256 single bytes.")
    pieces = [
        _encode_message(_PIECE_FIELDS, piece=bytes_to_piece(token), score=-float(rank))
        for rank, token in enumerate(tokens)
    ]
    pieces.append(
        _encode_message(_PIECE_FIELDS, piece=_UNKNOWN_PIECE, type=_UNKNOWN_TYPE)
    )
    return b"".join(
        _encode_message(_MODEL_FIELDS, pieces=piece) for piece in pieces
    ) + _encode_message(
        _MODEL_FIELDS,
        trainer_spec=_encode_message(
            _TRAINER_FIELDS,
            model_type=_BPE_MODEL,
            vocab_size=len(pieces),
            unk_id=len(tokens),
        ),
        normalizer_spec=_encode_message(
            _NORMALIZER_FIELDS,
            name="identity",
            add_dummy_prefix=0,
            remove_extra_whitespaces=0,
            escape_whitespaces=0,
        ),
    )


def encode(docs: DataFrame, model: bytes) -> DataFrame:
    """Add an `ids` column with each full text split by `SPLIT_PATTERN` and encoded without special tokens.

    Null or empty text produces no tokens. Only `text` is read and there is no shuffle, so null ids and
    duplicate rows pass through, and empty input gives empty output.
    """
    ids = map_texts_with_setup(
        lambda: _Codec(model).encode, "array<int>", ENCODING_BLOCK_BYTES
    )
    return docs.withColumn("ids", ids)


def decode(df: DataFrame, model: bytes) -> DataFrame:
    """Decode `ids` into a binary `decoded` column. A partial token sequence may end mid-character.

    The result is null if `ids` is null, or contains a null or an out-of-vocabulary id.
    """

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(_Codec(model).decode, batches)

    return df.withColumn("decoded", F.arrow_udf(decode_batches, "binary")("ids"))


def round_trip(docs: DataFrame, model: bytes) -> DataFrame:
    """Apply `encode` and then `decode` in a single Python UDF."""

    def setup():
        codec = _Codec(model)

        def encode_and_decode(texts: pa.Array) -> pa.Array:
            ids = codec.encode(texts)
            return pa.StructArray.from_arrays(
                [ids, codec.decode(ids)], ["ids", "decoded"]
            )

        return encode_and_decode

    temp_col = unique_column_name(docs, "trip")
    result = map_texts_with_setup(
        setup, "struct<ids:array<int>,decoded:binary>", ENCODING_BLOCK_BYTES
    )
    return (
        docs.withColumn(temp_col, result)
        .withColumns({name: F.col(temp_col)[name] for name in ("ids", "decoded")})
        .drop(temp_col)
    )


class _Codec:
    """Per-task encoder and decoder with its own copy of the model."""

    def __init__(self, model: bytes):
        self._processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = self._processor.id_to_piece(list(range(self._processor.unk_id())))
        char_to_byte = {
            ord(character): byte for byte, character in enumerate(BYTE_CHARACTERS)
        }
        self._tokens = pa.array(
            [
                codecs.charmap_encode(piece, "strict", char_to_byte)[0]
                for piece in pieces
            ],
            pa.binary(),
        )
        self._whole = {piece: [rank] for rank, piece in enumerate(pieces)}
        # This regex engine classifies Unicode letters and numbers the same way as tiktoken; Python's engines do not.
        self._split = Split(Regex(SPLIT_PATTERN), "isolated").pre_tokenize_str
        self.encode = ChunkEncoder(self._encode_chunks)

    def _encode_chunks(self, chunks: list[str]) -> pa.ListArray:
        matches = [
            [chunk] if is_word(chunk) else [match for match, _ in self._split(chunk)]
            for chunk in chunks
        ]
        pre_tokens = [
            bytes_to_piece(match.encode())
            for chunk_matches in matches
            for match in chunk_matches
        ]
        merged_ids = self._processor.encode(pre_tokens, num_threads=1)
        # A pre-token already in the vocabulary maps to a single id, even if no merge sequence produces it.
        ids = pa.array(
            list(map(self._whole.get, pre_tokens, merged_ids)), pa.list_(pa.int32())
        )
        return to_list_array(
            ids.values,
            ids.offsets.to_numpy()[lengths_to_offsets(list(map(len, matches)))],
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        in_vocab = pc.and_(
            pc.greater_equal(ids.values, 0), pc.less(ids.values, len(self._tokens))
        )
        tokens = to_list_array(
            self._tokens.take(pc.if_else(in_vocab, ids.values, None)),
            ids.offsets.to_numpy(),
        )
        return pc.if_else(ids.is_valid(), pc.binary_join(tokens, b""), None)


def _encode_message(
    field_numbers: dict[str, int], /, **fields: int | float | str | bytes
) -> bytes:
    """Encode fields in the Protocol Buffers wire format."""
    encoded = b""
    for name, value in fields.items():
        if isinstance(value, int):
            wire_type, payload = 0, _encode_varint(value)
        elif isinstance(value, float):
            wire_type, payload = 5, struct.pack("<f", value)
        else:
            content = value.encode() if isinstance(value, str) else value
            wire_type = 2
            payload = _encode_varint(len(content)) + content
        encoded += _encode_varint(field_numbers[name] << 3 | wire_type) + payload
    return encoded


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 0x80
        else bytes([value & 0x7F | 0x80]) + _encode_varint(value >> 7)
    )
