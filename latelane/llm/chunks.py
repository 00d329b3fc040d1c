"""Per-task caching of token ids, so that repeated words are encoded only once.

Byte-level BPE encodes every match of its split pattern independently. A text can therefore be split at any
position that no match can span, and concatenating the chunks' ids gives exactly the ids of the full text.
"""

from __future__ import annotations

import codecs
import re
from collections.abc import Callable, Sequence
from itertools import count, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from latelane.llm.arrays import to_list_array, iter_slices

# Standard pre-tokenisation pattern for byte-level BPE vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Standard byte-to-character mapping: visible Latin-1 maps to itself, and other bytes count up from U+0100.
_NON_PRINTABLE_BYTES = [
    byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
]
BYTE_CHARACTERS = "".join(
    chr(
        0x100 + _NON_PRINTABLE_BYTES.index(byte)
        if byte in _NON_PRINTABLE_BYTES
        else byte
    )
    for byte in range(256)
)
ENCODING_BLOCK_BYTES = 4 * 1024 * 1024

# A task clears its cache once the ids exceed this size, at about 700,000 chunks in 100 MB of memory.
_REMEMBERED_ID_BYTES = 14 * 1024 * 1024
_CHUNKS_PER_CALL = 10_000
# The last two UTF-8 bytes of each non-ASCII whitespace character.
_UNICODE_SPACE_SUFFIXES = [
    int.from_bytes(c.encode()[-2:], "big")
    for c in map(chr, range(0x80, 0x3001))
    if c.isspace()
]


def bytes_to_piece(token: bytes) -> str:
    """Convert token bytes to a string using the `BYTE_CHARACTERS` mapping."""
    return codecs.charmap_decode(token, "strict", BYTE_CHARACTERS)[0]


def is_word(chunk: str) -> bool:
    """Return whether a chunk is all letters after an optional space: a single match that needs no splitting."""
    return chunk.removeprefix(" ").isalpha()


class ChunkEncoder:
    """Encodes batches of texts as lists of token ids, calling `encode` only on uncached chunks.

    `encode` must split by `SPLIT_PATTERN`. Texts are never split inside or next to any of the `special_tokens`.
    """

    def __init__(
        self,
        encode: Callable[[list[str]], pa.ListArray],
        special_tokens: Sequence[str] = (),
    ):
        self._encode = encode
        self._special = special_tokens
        self._numbers: dict[str, int] = {}
        self._ids = pa.array([], pa.list_(pa.int32()))

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        if self._ids.nbytes > _REMEMBERED_ID_BYTES:
            self._numbers, self._ids = {}, self._ids[:0]
        chunks, chunk_offsets = self._cut(texts.cast(pa.large_string()))
        dict_encoded = chunks.dictionary_encode()
        unique_chunks = dict_encoded.dictionary.to_numpy(zero_copy_only=False)
        cache_indices = np.fromiter(
            map(self._numbers.get, unique_chunks, repeat(-1)),
            np.int64,
            len(unique_chunks),
        )
        uncached = unique_chunks[cache_indices < 0].tolist()
        cache_indices[cache_indices < 0] = len(self._ids) + np.arange(len(uncached))
        self._numbers.update(zip(uncached, count(len(self._ids))))
        encoded = [
            self._encode(uncached[batch_slice])
            for batch_slice in iter_slices(len(uncached), _CHUNKS_PER_CALL)
        ]
        self._ids = pa.concat_arrays([self._ids, *encoded])
        ids = self._ids.take(cache_indices).take(dict_encoded.indices)
        return to_list_array(ids.values, ids.offsets.to_numpy()[chunk_offsets])

    def _cut(self, texts: pa.LargeStringArray) -> tuple[pa.Array, np.ndarray]:
        """Return all chunks in order, and the offsets that delimit each text's chunks.

        Splits occur between an ASCII letter and a following ASCII non-letter, and before a space that
        follows a non-whitespace character.
        """
        _, offsets, data_buffer = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64)[
            texts.offset : texts.offset + len(texts) + 1
        ]
        data = np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]]
        offsets = offsets - offsets[0]
        is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80) | (
            data[:-1] > 0x20
        ) & (data[1:] == 0x20)
        after_multibyte = np.flatnonzero(is_boundary[1:] & (data >= 0x80)) + 1
        is_boundary[after_multibyte] = ~np.isin(
            data[after_multibyte - 2].astype(int) << 8 | data[after_multibyte - 1],
            _UNICODE_SPACE_SUFFIXES,
        )
        for token in self._special:
            for row in pc.indices_nonzero(pc.match_substring(texts, token)).to_pylist():
                pattern = re.compile(b"(?=(%b))" % re.escape(token.encode()))
                for match in pattern.finditer(data, offsets[row], offsets[row + 1]):
                    is_boundary[match.start() : match.end(1) + 1] = False
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        chunks = pa.LargeStringArray.from_buffers(
            len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
        )
        return chunks, np.searchsorted(boundaries, offsets)
