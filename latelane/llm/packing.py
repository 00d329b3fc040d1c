"""Best-fit packing of tokenised documents into training sequences, planned on a histogram of lengths.

Best-fit decreasing treats pieces of equal length as interchangeable, so it can run on their counts (Krell
et al., 2021). The plan size depends only on the sequence length. Each piece is assigned a slot by its rank
among pieces of the same length, which gives the same result as a single global best-fit pass.

Token ids are stored as binary values of little-endian uint32, the format that data loaders read.
"""

from __future__ import annotations

import json
from bisect import bisect_left, insort
from collections.abc import Callable, Mapping
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import tokenizers
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from latelane.functions.json_values import json_literal
from latelane.llm.arrays import to_list_array, lengths_to_offsets
from latelane.llm.chunks import (
    ENCODING_BLOCK_BYTES,
    ChunkEncoder,
    bytes_to_piece,
    is_word,
)
from latelane.llm.texts import map_texts_with_setup
from latelane.scaling import as_lookup, checkpoint_as_parquet

SEQUENCE_TOKENS = 2048

_ID_BYTES = 4
# Approximate bounds for ranking: the minimum total number of groups and the maximum pieces per group.
_MIN_RANK_GROUPS = 256
_RANK_GROUP_PIECES = 100_000


class SlotAllocation(NamedTuple):
    """Slots for `pieces` equal-length pieces starting at `first_rank`, `per_sequence` in each consecutive sequence."""

    length: int
    first_rank: int
    pieces: int
    first_sequence: int
    per_sequence: int
    first_offset: int


def tokenise_and_split(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = SEQUENCE_TOKENS,
    eos_id: int = 0,
) -> DataFrame:
    """Tokenise each full text, append `eos_id`, and split the result only if it exceeds `capacity`.

    Returns `doc_id`, `piece` (zero-based), `start` (token offset in the document), `length` and `ids`. Only a
    document's first piece can be shorter than `capacity`. A null or empty text yields just the EOS token.
    Every row is treated as a document, including duplicates and rows with null ids. Other columns are not
    read. `tokenizer_path` is a local file in the `tokenizers` format and is only needed on the driver.
    """
    if capacity < 1:
        raise ValueError("A sequence must hold at least one token.")
    create_encoder = _encoder_factory(Path(tokenizer_path).read_text(encoding="utf-8"))

    def setup():
        encode = create_encoder()
        return lambda texts: _cut(encode(texts), capacity, eos_id)

    pieces = map_texts_with_setup(
        setup, "array<struct<start:long,length:long,ids:binary>>", ENCODING_BLOCK_BYTES
    )
    tokenised = docs.select("doc_id", pieces.alias("pieces"))
    return tokenised.select(
        "doc_id", F.posexplode("pieces").alias("piece", "cut")
    ).select("doc_id", "piece", "cut.*")


def place_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add `sequence_id` and `offset` to rows with `doc_id`, `piece` and `length`. Sequences fill from 0 without gaps.

    Pieces of equal length are assigned slots in an order determined by `doc_id` and `piece`; duplicate rows
    get separate slots. Empty input produces empty output. Raises ValueError if any length is null or outside
    the range 1 to `capacity`.
    """
    spark = pieces.sparkSession
    rows = pieces.drop("sequence_id", "offset")
    rows = checkpoint_as_parquet(
        rows.select(
            F.struct("*").alias("row"), F.monotonically_increasing_id().alias("seen")
        )
    )
    rows = rows.withColumn("length", F.col("row.length"))
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    histogram = dict(rows.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length between 1 and {capacity}."
        )
    slots = np.array(plan_best_fit(histogram, capacity), np.int64).reshape(
        -1, len(SlotAllocation._fields)
    )
    plan = spark.createDataFrame(pa.table(dict(zip(SlotAllocation._fields, slots.T))))
    slot_idx = F.col("rank") - F.col("first_rank")
    placed_pieces = (
        _rank_within_length(rows, histogram)
        .join(F.broadcast(plan), "length")
        .filter((slot_idx >= 0) & (slot_idx < F.col("pieces")))
    )
    return placed_pieces.select(
        "row.*",
        (
            F.col("first_sequence")
            + F.call_function("div", slot_idx, F.col("per_sequence"))
        ).alias("sequence_id"),
        (
            F.col("first_offset") + slot_idx % F.col("per_sequence") * F.col("length")
        ).alias("offset"),
    )


def assemble_sequences(placed_pieces: DataFrame) -> DataFrame:
    """Return one row per `sequence_id` with its `ids`, plus its pieces' `doc_ids` and `offsets` for attention masks."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    ids = F.aggregate("parts.ids", F.lit(b""), lambda acc, part: F.concat(acc, part))
    sequences = placed_pieces.groupBy("sequence_id").agg(parts)
    return sequences.select(
        "sequence_id",
        ids.alias("ids"),
        F.col("parts.doc_id").alias("doc_ids"),
        F.col("parts.offset").alias("offsets"),
    )


def plan_best_fit(histogram: Mapping[int, int], capacity: int) -> list[SlotAllocation]:
    """Build a best-fit decreasing packing plan from a histogram of piece lengths.

    Consecutive sequences with the same layout form one block. Each length adds at most three blocks, and a
    block's free space at least halves whenever it receives pieces, so the plan has O(capacity log capacity) entries.
    """
    plan, next_sequence = [], 0
    blocks: list[tuple[int, int, int]] = []
    for length, total in sorted(histogram.items(), reverse=True):
        rank = 0
        while rank < total:
            best_fit_idx = bisect_left(blocks, (length,))
            if best_fit_idx < len(blocks):
                free_space, first_sequence, num_sequences = blocks.pop(best_fit_idx)
            else:
                free_space = capacity
                first_sequence = next_sequence
                num_sequences = -((rank - total) // (capacity // length))
                next_sequence += num_sequences
            per_sequence = free_space // length
            num_assigned = min(total - rank, per_sequence * num_sequences)
            plan.append(
                SlotAllocation(
                    length,
                    rank,
                    num_assigned,
                    first_sequence,
                    per_sequence,
                    capacity - free_space,
                )
            )
            rank += num_assigned
            num_full, remainder = divmod(num_assigned, per_sequence)
            num_partial = int(remainder > 0)
            for block_size, num_pieces in (
                (num_full, per_sequence),
                (num_partial, remainder),
                (num_sequences - num_full - num_partial, 0),
            ):
                if block_size and free_space > num_pieces * length:
                    insort(
                        blocks,
                        (free_space - num_pieces * length, first_sequence, block_size),
                    )
                first_sequence += block_size
    return plan


def _rank_within_length(rows: DataFrame, histogram: Mapping[int, int]) -> DataFrame:
    """Add a zero-based `rank` within each length.

    Each length is salted into a number of groups proportional to its count. Frequent lengths therefore do not
    skew a single task, and rare lengths add only one row each to the table of group offsets.
    """
    group_size = min(
        _RANK_GROUP_PIECES, sum(histogram.values()) // _MIN_RANK_GROUPS + 1
    )
    groups_per_length = [
        histogram.get(length, 0) // group_size + 1
        for length in range(max(histogram, default=0) + 1)
    ]
    # Salt null document ids with the generated row id (`seen`) so they do not all hash to one group.
    row_hash = F.xxhash64(
        "row.doc_id", "row.piece", F.when(F.col("row.doc_id").isNull(), F.col("seen"))
    )
    rows = rows.withColumn(
        "group",
        F.pmod(
            row_hash, json_literal(groups_per_length, "array<long>")[F.col("length")]
        ),
    )
    rank_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("group")
    ) - F.col("count")
    group_offsets = (
        rows.groupBy("length", "group")
        .count()
        .select("length", "group", rank_offset.alias("earlier"))
    )
    rank_in_group = F.row_number().over(
        Window.partitionBy("length", "group").orderBy("row.doc_id", "row.piece", "seen")
    )
    return rows.join(as_lookup(group_offsets), ["length", "group"]).withColumn(
        "rank", F.col("earlier") + rank_in_group - 1
    )


def _encoder_factory(
    tokenizer_json: str,
) -> Callable[[], Callable[[pa.Array], pa.ListArray]]:
    """Return a factory that creates each task's encoder. Plain byte-level tokenizers use chunked encoding."""
    config = json.loads(tokenizer_json)
    byte_level_config = {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "use_regex": True,
    }
    special_tokens = [token["content"] for token in config.get("added_tokens", ())]
    is_byte_level = (
        byte_level_config.items() <= (config.get("pre_tokenizer") or {}).items()
    )
    use_chunk_encoder = (
        is_byte_level
        and not config.get("normalizer")
        and not any(map(str.isalpha, special_tokens))
    )

    def create_encoder():
        tokenizer = tokenizers.Tokenizer.from_str(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenise_word = tokenizer.model.tokenize

        def encode_text(text: str) -> list[int]:
            return tokenizer.encode(text, add_special_tokens=False).ids

        def encode_chunk(chunk: str) -> list[int]:
            # Calling the model directly takes a third of the time of the full tokenizer pipeline.
            if is_word(chunk):
                return [
                    token.id for token in tokenise_word(bytes_to_piece(chunk.encode()))
                ]
            return encode_text(chunk)

        if use_chunk_encoder:
            return ChunkEncoder(
                lambda chunks: pa.array(
                    map(encode_chunk, chunks), pa.list_(pa.int32())
                ),
                special_tokens,
            )
        return lambda texts: pa.array(
            map(encode_text, texts.to_pylist()), pa.list_(pa.int32())
        )

    return create_encoder


def _cut(ids: pa.ListArray, capacity: int, eos_id: int) -> pa.ListArray:
    offsets = ids.offsets.to_numpy()
    tokens = np.insert(ids.values.to_numpy(), offsets[1:], eos_id).astype("<u4")
    doc_lengths = np.diff(offsets).astype(np.int64) + 1
    piece_counts = -(-doc_lengths // capacity)
    piece_offsets = lengths_to_offsets(piece_counts)
    lengths = np.full(piece_offsets[-1], capacity)
    lengths[piece_offsets[:-1]] = doc_lengths - (piece_counts - 1) * capacity
    token_offsets = lengths_to_offsets(lengths)
    starts = token_offsets[:-1] - np.repeat(
        token_offsets[piece_offsets[:-1]], piece_counts
    )
    buffers = [None, pa.py_buffer(token_offsets * _ID_BYTES), pa.py_buffer(tokens)]
    binary_ids = pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers).cast(
        pa.binary()
    )
    return to_list_array(
        pa.StructArray.from_arrays(
            [starts, lengths, binary_ids], ["start", "length", "ids"]
        ),
        piece_offsets,
    )
