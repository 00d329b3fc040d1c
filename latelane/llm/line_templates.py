"""Line deduplication by log-template parsing, based on the fixed-depth parse tree of Drain (He et al., 2017).

Each line is routed to a leaf by its token count and leading tokens, with tokens that contain a digit masked
as wildcards. Within a leaf, fields shared by many documents stay constant and the rest also become
wildcards. The result is the line's template, and lines whose template recurs across documents are dropped.

Drain updates a leaf's templates one line at a time. This implementation infers them from frequency counts,
so the result is independent of line order and a skewed leaf is never collected into a single task.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from latelane.llm.arrays import (
    combine_hashes,
    to_list_array,
    lengths_to_offsets,
    segment_sums,
    concat_ranges,
    find_true_runs,
)
from latelane.llm.frames import document_key, unique_column_name
from latelane.llm.texts import (
    DIGIT,
    SPACE,
    UPPER,
    CodePointBlock,
    TextSections,
    map_texts,
)
from latelane.scaling import (
    as_lookup,
    checkpoint_as_parquet,
    checkpoint_measured,
    with_join_hint,
    estimate_row_bytes,
)

_PARSED_LINES_SCHEMA = (
    "array<struct<number:int,leaf:long,shape:long,fields:array<int>>>"
)
# A field is variable if the fields that identify the line's template are at least this many times as frequent.
_VARIABLE_RATIO = 2


def drop_recurring_lines(
    docs: DataFrame,
    min_documents: int = 5,
    leading_tokens: int = 2,
    similarity: float = 0.5,
    max_fields: int = 24,
    keep_first: bool = False,
    report: str | None = "removed_lines",
) -> DataFrame:
    """Remove lines from `text` whose template occurs in at least `min_documents` distinct texts.

    The zero-based numbers of the removed lines are written to the column named by `report`. `similarity` is
    the minimum fraction of fields after the leading tokens that a template keeps constant. Each field is one
    token, unless more than `max_fields` tokens remain, in which case they are split evenly into that many
    fields. With `keep_first`, each template is retained in the document with the smallest id that contains
    it, so one copy of widely duplicated content is preserved.

    Lines are delimited by line feeds. Blank lines are always kept, and a line with no digit-free word must
    match token for token. Identical texts count once and get the same edits regardless of id, including null
    ids. No rows are dropped: null and empty texts are unchanged, and a text with every line removed becomes
    empty. Empty input produces empty output.
    """
    if (
        min_documents < 2
        or leading_tokens < 1
        or max_fields < 1
        or not 0 < similarity <= 1
    ):
        raise ValueError(
            "Templates need 2 or more documents, a leading token, a field and a similarity in (0, 1]."
        )
    parsed = map_texts(
        lambda texts: _parse_lines(texts, leading_tokens, max_fields),
        _PARSED_LINES_SCHEMA,
    )
    lines = docs.select(document_key().alias("key"), parsed.alias("lines")).select(
        "key", F.inline("lines")
    )
    lines = checkpoint_as_parquet(lines)
    frequent_leaves = (
        lines.groupBy("leaf")
        .count()
        .filter(F.col("count") >= min_documents)
        .select("leaf")
    )
    templates = _infer_templates(
        lines.join(as_lookup(frequent_leaves), "leaf", "semi"),
        min_documents,
        similarity,
    )
    line_templates = checkpoint_as_parquet(
        lines.join(as_lookup(templates), "shape").select("key", "number", "template")
    )
    recurring_templates = (
        line_templates.groupBy("template")
        .agg(
            F.count_distinct("key.digest").alias("texts"),
            F.min("key")["digest"].alias("first"),
        )
        .filter(F.col("texts") >= min_documents)
    )
    lines_to_remove = line_templates.join(as_lookup(recurring_templates), "template")
    return _remove_lines(
        docs,
        (
            lines_to_remove.filter(F.col("key.digest") != F.col("first"))
            if keep_first
            else lines_to_remove
        ),
        report,
    )


def _parse_lines(texts: pa.Array, leading_tokens: int, max_fields: int) -> pa.Array:
    """Return the line number, leaf hash, full-line hash (`shape`) and field hashes of each non-blank line."""
    sections = TextSections(texts, rb"\n")
    cumulative_newlines = lengths_to_offsets(
        pc.count_substring(sections.parts, "\n").to_numpy()
    )
    start_line_numbers = (
        cumulative_newlines[:-1] - cumulative_newlines[sections.firsts[sections.owners]]
    )
    parsed_blocks = sections.map(
        lambda parts, line_numbers: _parse_block(
            parts, line_numbers, leading_tokens, max_fields
        ),
        start_line_numbers,
    )
    parsed = pa.concat_arrays(parsed_blocks)
    return to_list_array(parsed.values, parsed.offsets.to_numpy()[sections.firsts])


def _parse_block(
    texts: pa.Array,
    start_line_numbers: np.ndarray,
    leading_tokens: int,
    max_fields: int,
) -> pa.Array:
    characters = CodePointBlock(texts)
    starts, ends = find_true_runs(characters.kinds != SPACE)
    token_offsets = np.append(starts, len(characters.codes))
    line_starts = np.append(0, np.flatnonzero(characters.codes == ord("\n")) + 1)
    token_counts = np.diff(np.searchsorted(starts, line_starts))
    non_blank_lines = np.flatnonzero(token_counts)
    token_counts = token_counts[non_blank_lines]

    has_digit = segment_sums(characters.kinds == DIGIT, token_offsets, bool)
    is_word = segment_sums(characters.kinds <= UPPER, token_offsets, bool) & ~has_digit
    is_wildcard = has_digit & np.repeat(
        segment_sums(is_word, lengths_to_offsets(token_counts), bool), token_counts
    )
    positions = concat_ranges(0, token_counts)
    token_hashes = combine_hashes(
        np.where(is_wildcard, 1, characters.hashes(starts, ends)), positions
    )

    # Segment 0 of each line holds the leading tokens; the remaining segments are its fields.
    trailing_counts = np.maximum(token_counts - leading_tokens, 0)
    field_counts = np.minimum(trailing_counts, max_fields)
    segment_offsets = lengths_to_offsets(field_counts + 1)
    field_idx = (
        (positions - leading_tokens)
        * np.repeat(field_counts, token_counts)
        // np.repeat(trailing_counts.clip(1), token_counts)
    )
    segment_idx = np.repeat(segment_offsets[:-1], token_counts) + np.where(
        positions < leading_tokens, 0, field_idx + 1
    )
    segment_hashes = segment_sums(
        token_hashes, lengths_to_offsets(np.bincount(segment_idx)), np.uint64
    )
    field_hashes = (
        np.delete(segment_hashes, segment_offsets[:-1]).astype(np.uint32).view(np.int32)
    )

    text_idx = characters.owners(line_starts[non_blank_lines])
    first_lines = np.searchsorted(line_starts, characters.offsets)
    columns = {
        "number": (
            start_line_numbers[text_idx] + non_blank_lines - first_lines[text_idx]
        ).astype(np.int32),
        "leaf": combine_hashes(segment_hashes[segment_offsets[:-1]], token_counts).view(
            np.int64
        ),
        "shape": segment_sums(segment_hashes, segment_offsets, np.uint64).view(
            np.int64
        ),
        "fields": to_list_array(field_hashes, lengths_to_offsets(field_counts)),
    }
    parsed = pa.StructArray.from_arrays(list(columns.values()), list(columns))
    return to_list_array(parsed, np.searchsorted(text_idx, np.arange(len(texts) + 1)))


def _infer_templates(
    lines: DataFrame, min_documents: int, similarity: float
) -> DataFrame:
    """Return the `template` of each `shape` that shares enough fields with other documents to recur."""
    # Grouping directly by `leaf` would prevent AQE from splitting a skewed leaf in the upstream join.
    shapes = lines.groupBy("shape", F.struct("leaf", "fields").alias("parts"))
    shapes = shapes.agg(F.count_distinct("key.digest").alias("texts")).select(
        "shape", "parts.*", "texts"
    )
    # The leaf counts as one extra field, shared by all of its lines.
    min_constant_fields = (
        (1 + F.ceil(F.size("fields") * similarity)).cast("int").alias("needed")
    )
    fields = (
        checkpoint_as_parquet(shapes)
        .select(
            "shape",
            "leaf",
            "texts",
            min_constant_fields,
            F.posexplode(F.array_prepend("fields", 0)),
        )
        .select(
            "shape", "texts", "needed", F.xxhash64("leaf", "pos", "col").alias("field")
        )
    )
    frequent_fields = (
        fields.groupBy("field")
        .agg(F.sum("texts").alias("support"))
        .filter(F.col("support") >= min_documents)
    )
    ranked = (
        fields.join(as_lookup(frequent_fields), "field")
        .groupBy("shape", "needed")
        .agg(
            F.sort_array(F.collect_list(F.struct("support", "field")), asc=False).alias(
                "common"
            )
        )
        .filter(F.size("common") >= F.col("needed"))
    )
    template_support = F.element_at("common", F.col("needed"))["support"]
    constant_fields = F.filter(
        "common", lambda field: field["support"] * _VARIABLE_RATIO > template_support
    )
    return ranked.select(
        "shape", F.xxhash64(constant_fields["field"]).alias("template")
    )


def _remove_lines(
    docs: DataFrame, lines_to_remove: DataFrame, report: str | None
) -> DataFrame:
    """Remove the lines identified by `key` and `number` in `lines_to_remove` from their documents."""
    key_col, numbers_col, lines_col = (
        unique_column_name(docs, name) for name in ("key", "doomed_numbers", "lines")
    )
    edits = lines_to_remove.groupBy("key").agg(
        F.sort_array(F.collect_set("number")).alias("numbers")
    )
    edits, metrics = checkpoint_measured(
        edits,
        size=F.sum(estimate_row_bytes(edits.select("key")) + 8 * F.size("numbers")),
    )
    edits = with_join_hint(edits.toDF(key_col, numbers_col), metrics["size"])
    retained_numbers = F.array_except(
        F.sequence(F.lit(0), F.size(lines_col) - 1), numbers_col
    )
    cleaned_text = F.array_join(
        F.transform(retained_numbers, lambda number: F.get(lines_col, number)), "\n"
    )
    cleaned_docs = (
        docs.join(edits, document_key() == F.col(key_col), "left")
        .withColumn(
            lines_col, F.when(F.col(numbers_col).isNotNull(), F.split("text", "\n"))
        )
        .withColumn(
            "text",
            F.when(F.col(numbers_col).isNotNull(), cleaned_text).otherwise(
                F.col("text")
            ),
        )
        .withColumn(numbers_col, F.coalesce(numbers_col, F.array().cast("array<int>")))
        .drop(key_col, lines_col)
    )
    return (
        cleaned_docs.withColumn(report, F.col(numbers_col)) if report else cleaned_docs
    ).drop(numbers_col)
