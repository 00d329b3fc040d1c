"""Helpers for applying vectorised functions to full texts in blocks of bounded size."""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from latelane.llm.arrays import GOLDEN_RATIO_64, mix_hash, lengths_to_offsets

BLOCK_BYTES = 512 * 1024
# Intermediate arrays take up to 50 times the size of their text, so longer texts are processed in sections.
SECTION_BYTES = 256 * 1024
BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 3 * 1024 * 1024

# Character classes. Letters come first, then digits, so one comparison tests for letters or alphanumerics.
LOWER, UPPER, DIGIT, PUNCTUATION, SYMBOL, CONTROL, SPACE = range(7)
# ASCII punctuation used in prose. All other ASCII punctuation is classified as SYMBOL.
_PROSE_PUNCTUATION = ".,;:!?'\"()-"


def _classify_character(character: str) -> int:
    category = unicodedata.category(character)
    if character.isspace():
        return SPACE
    if category[0] in "LM":
        return UPPER if category == "Lu" else LOWER
    if category[0] == "P" and (
        character in _PROSE_PUNCTUATION or not character.isascii()
    ):
        return PUNCTUATION
    return {"N": DIGIT, "C": CONTROL}.get(category[0], SYMBOL)


# Lookups clip to the last entry, an ideograph, because nearly all assigned code points beyond it are ideographs too.
_CHAR_CLASS_TABLE = np.array(
    [_classify_character(chr(code)) for code in range(0x20001)], np.uint8
)


def sanitised_text() -> Column:
    """Return the `text` column with nulls replaced by empty strings and invalid UTF-8 replaced by U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit("")))


def iter_text_blocks(
    texts: pa.Array, block_bytes: int = BLOCK_BYTES
) -> Iterator[slice]:
    """Yield slices that group whole texts into blocks of at most `block_bytes`, excluding each block's first text."""
    ends = np.cumsum(pc.binary_length(texts).to_numpy() + 1, dtype=np.int64)
    starts = np.flatnonzero(np.diff(ends // block_bytes, prepend=-1))
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(texts)])
    )


class TextSections:
    """A zero-copy split of texts into `parts`, at least one per text. `owners` maps each part to its text's index.

    A part ends at the first match of the ASCII regex `boundary_pattern` after `SECTION_BYTES`, or where its text ends.
    `firsts` holds the index of each text's first part, followed by the total number of parts.
    """

    def __init__(self, texts: pa.Array, boundary_pattern: bytes):
        texts = texts.cast(pa.large_string())
        _, offsets, content = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64)[
            texts.offset : texts.offset + len(texts) + 1
        ]
        search = re.compile(boundary_pattern).search
        part_counts = np.ones(len(texts), np.int64)
        split_offsets = []
        for text_idx in np.flatnonzero(np.diff(offsets) > SECTION_BYTES):
            start, end = offsets[text_idx : text_idx + 2]
            while match := search(content, start + SECTION_BYTES, end):
                split_offsets.append(start := match.end())
                part_counts[text_idx] += 1
        part_offsets = np.sort(np.append(offsets, np.array(split_offsets, np.int64)))
        self.parts = pa.LargeStringArray.from_buffers(
            len(part_offsets) - 1, pa.py_buffer(part_offsets), content
        )
        self.owners = np.repeat(np.arange(len(texts)), part_counts)
        self.firsts = lengths_to_offsets(part_counts)

    def map(self, func: Callable, *columns: np.ndarray) -> list:
        """Apply `func` to each block of parts and the matching slices of `columns`, returning one result per block."""
        return [
            func(self.parts[block], *(column[block] for column in columns))
            for block in iter_text_blocks(self.parts)
        ]

    def gather(
        self, func: Callable[[pa.Array, np.ndarray], tuple[np.ndarray, ...]]
    ) -> list[np.ndarray]:
        """Apply `func` to each block of parts and their `owners`, then concatenate each output array across blocks."""
        return list(map(np.concatenate, zip(*self.map(func, self.owners))))


def map_texts(
    func: Callable[[pa.Array], pa.Array | np.ndarray], return_type: str
) -> Column:
    """Apply `func` to `sanitised_text` as an Arrow UDF, one block of texts at a time."""
    return map_texts_with_setup(lambda: func, return_type)


def map_texts_with_setup(
    start: Callable[[], Callable], return_type: str, block_bytes: int = BLOCK_BYTES
) -> Column:
    """Like `map_texts`, for a function that is expensive to initialise: each task calls `start` once to create it.

    A task holds several copies of a batch outside the JVM heap, so the default batch size of 64 MB would
    exhaust executor memory. This sets `BATCH_BYTES_CONFIG_KEY` to a smaller size unless the session already sets it.
    """
    conf = SparkSession.active().conf
    if conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        conf.set(BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        func = start()
        for texts in batches:
            for block in iter_text_blocks(texts, block_bytes):
                values = func(texts[block])
                yield values if isinstance(values, pa.Array) else pa.array(values)
        # The Python worker is reused by other tasks, so release this task's memory.
        del func
        pa.default_memory_pool().release_unused()

    # Mark the UDF nondeterministic so the optimiser does not copy it into filters and evaluate it twice.
    return F.arrow_udf(apply, return_type).asNondeterministic()(sanitised_text())


class CodePointBlock:
    """A block of texts stored as one array of code points, with a newline after each text."""

    def __init__(self, texts: pa.Array):
        strings = texts.to_pylist()
        self.codes = np.frombuffer(
            "\n".join([*strings, ""]).encode("utf-32-le"), np.uint32
        )
        self.offsets = lengths_to_offsets([len(string) + 1 for string in strings])
        self.kinds = _CHAR_CLASS_TABLE.take(self.codes, mode="clip")
        self._polynomial = None

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return a 64-bit polynomial hash of each span, in O(1) per span once the first call caches the prefix sums."""
        self._polynomial = self._polynomial or self._running_sums()
        prefix_sums, inverse_powers = self._polynomial
        return mix_hash(
            (prefix_sums[ends] - prefix_sums[starts]) * inverse_powers[starts]
        )

    def _running_sums(self) -> tuple[np.ndarray, np.ndarray]:
        powers = np.full(len(self.codes) + 1, GOLDEN_RATIO_64, np.uint64)
        np.cumprod(powers, out=powers)
        prefix_sums = np.zeros_like(powers)
        np.multiply(self.codes + np.uint32(1), powers[:-1], out=prefix_sums[1:])
        powers *= np.uint64(pow(GOLDEN_RATIO_64, -len(powers), 1 << 64))
        return np.cumsum(prefix_sums, out=prefix_sums), powers[::-1]

    def owners(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each position. `positions` must be sorted in ascending order."""
        counts = np.diff(np.searchsorted(positions, self.offsets))
        return np.repeat(np.arange(len(counts)), counts)
