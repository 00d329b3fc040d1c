"""Secret detection using regex rules and formats inferred from labelled credentials.

The rules match secrets with explicit markers, such as `password=...`. A probabilistic automaton is also
inferred for each kind of labelled credential. Every credential-like span is scored by its likelihood ratio
under the best automaton versus a plain-text model, which detects the same formats without a marker.
If no hand-labelled credentials are available, `find_rule_matches` extracts labelled examples from the corpus.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from latelane.llm.arrays import (
    lengths_to_offsets,
    segment_sums,
    concat_ranges,
    find_true_runs,
)
from latelane.llm.automata import (
    ALPHABET,
    END,
    HEAD_LENGTH,
    Automaton,
    Example,
    infer_automaton,
)
from latelane.llm.texts import CodePointBlock, TextSections, map_texts
from latelane.scaling import collect_bounded

# Maps each kind to (pattern, minimum secret length). The pattern's `secret` group captures the span.
RULES = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?(?P<secret>[A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(?P<secret>AKIA[A-Z0-9]+)", 20),
    "hex": (r"(?P<secret>[0-9a-f]{24,})", 24),
}
# Kind assigned to spans detected only by an inferred format.
INFERRED_KIND = "grammar"
# Only score candidates at least as long as the shortest secret that a rule can match.
MIN_LENGTH = min(min_length for _, min_length in RULES.values())
MIN_BITS = 16.0

_MAX_KINDS = 200
_SPANS_SCHEMA = (
    "array<struct<kind:string,start:long,end:long,bits:double,match_start:long>>"
)
_SYMBOLS = np.array(
    [
        ALPHABET.index(chr(code)) if chr(code) in ALPHABET else END
        for code in range(129)
    ],
    np.uint8,
)
# Markov chain for plain text (words, numbers, identifiers, paths) over digit, lowercase, uppercase and punctuation.
# Rows are the previous character class and columns the next. The last row also covers the start of a span.
_PLAIN_TEXT_TRANSITIONS = (
    (0.85, 0.04, 0.02, 0.09),
    (0.02, 0.87, 0.04, 0.07),
    (0.02, 0.38, 0.55, 0.05),
    (0.20, 0.55, 0.20, 0.05),
)


def find_rule_matches(docs: DataFrame) -> DataFrame:
    """Return the `kind` and `secret` of every rule match in each document's full text."""

    def extract_matches(texts: pa.Array) -> pa.Array:
        matches_by_row = [[] for _ in range(len(texts))]
        for row, kind, match in _apply_rules(texts):
            matches_by_row[row].append((kind, match["secret"]))
        return pa.array(
            matches_by_row,
            pa.list_(pa.struct({"kind": pa.string(), "secret": pa.string()})),
        )

    matches_col = map_texts(extract_matches, "array<struct<kind:string,secret:string>>")
    return docs.select(matches_col.alias("matches")).select(F.inline("matches"))


def infer_formats(
    credentials: DataFrame, max_examples: int = 500
) -> dict[str, Automaton]:
    """Infer an automaton for each `kind` from up to `max_examples` distinct `secret` values, sampled by hash.

    Leading and trailing `=` and `.` are trimmed. Rows with nulls, empty values and values with characters
    outside `ALPHABET` are skipped. Values may have any length. Empty input returns no formats.
    """
    secret = F.btrim("secret", F.lit(".="))
    is_valid = F.col("kind").isNotNull() & secret.rlike(
        rf"\A[{re.escape(ALPHABET)}]++\z"
    )
    # Encode the tail as symbol counts to keep rows small regardless of the secret's length.
    tail = F.substr(secret, F.lit(HEAD_LENGTH + 1))
    counts = F.transform(
        F.lit(list(ALPHABET)),
        lambda symbol: F.length(tail) - F.length(F.replace(tail, symbol)),
    )
    example_cols = F.substring(secret, 1, HEAD_LENGTH).alias("head"), F.when(
        tail != "", counts
    ).alias("tail")
    examples = (
        credentials.filter(is_valid)
        .select("kind", F.xxhash64(secret).alias("lot"), *example_cols)
        .distinct()
    )
    # Apply the limit within each partition first, so a frequent kind is never sorted in full by one task.
    examples = examples.withColumn("task", F.spark_partition_id())
    for partition_cols in (["kind", "task"], ["kind"]):
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy("lot", "head", "tail")
        )
        examples = examples.withColumn("turn", row_number).filter(
            F.col("turn") <= max_examples
        )
    examples_by_kind: dict[str, list[Example]] = {}
    for row in collect_bounded(
        examples, _MAX_KINDS * max_examples, "example credentials"
    ):
        examples_by_kind.setdefault(row["kind"], []).append(
            Example(row["head"], tuple(row["tail"] or ()))
        )
    return {
        kind: infer_automaton(secrets)
        for kind, secrets in sorted(examples_by_kind.items())
    }


def find_secrets(
    docs: DataFrame,
    formats: Mapping[str, Automaton],
    min_length: int = MIN_LENGTH,
    min_bits: float = MIN_BITS,
) -> DataFrame:
    """Add a `secrets` column of detected spans, each with `kind`, `start` and `end` (in code points), and `bits`.

    Every rule match produces a span, and spans may overlap. A candidate of at least `min_length` characters that
    the rules do not fully cover is added if its log2 likelihood ratio versus plain text is at least `min_bits`.
    That score is stored in `bits`. Spans are sorted by start, with ties in `RULES` order and inferred spans last.
    `match_start` is the start of the full match: the key name for an assignment, otherwise `start`.

    Null and empty texts have no spans. Only `text` is read and there is no shuffle, so null ids and duplicate
    rows pass through. Empty input returns an empty DataFrame.
    """
    int64 = pa.int64()
    span_type = pa.struct(
        {
            "kind": pa.string(),
            "start": int64,
            "end": int64,
            "bits": pa.float64(),
            "match_start": int64,
        }
    )

    def find_spans(texts: pa.Array) -> pa.Array:
        return pa.array(
            _scan_texts(texts, formats, min_length, min_bits), pa.list_(span_type)
        )

    return docs.withColumn("secrets", map_texts(find_spans, _SPANS_SCHEMA))


def redact_secrets(
    docs: DataFrame,
    formats: Mapping[str, Automaton],
    placeholder: str = "[SECRET]",
    min_length: int = MIN_LENGTH,
    min_bits: float = MIN_BITS,
) -> DataFrame:
    """Replace `find_secrets` spans in `text` with `placeholder`, merging overlaps. All rows and null texts are kept."""

    def redact(texts: pa.Array) -> pa.Array:
        redacted = [None] * len(texts)
        for row, spans in enumerate(_scan_texts(texts, formats, min_length, min_bits)):
            if spans:
                redacted[row] = _redact_spans(texts[row].as_py(), spans, placeholder)
        return pa.array(redacted, pa.string())

    return docs.withColumn("text", F.coalesce(map_texts(redact, "string"), "text"))


def _redact_spans(text: str, spans: list[tuple], placeholder: str) -> str:
    segments, cursor = [], 0
    for _, start, end, *_ in spans:
        if start >= cursor:
            segments.append(text[cursor:start])
        cursor = max(cursor, end)
    return placeholder.join([*segments, text[cursor:]])


def _apply_rules(texts: pa.Array) -> Iterator[tuple[int, str, re.Match]]:
    """Yield each rule's leftmost non-overlapping matches, prefiltering texts with Arrow's faster regex engine."""
    for kind, (pattern, min_length) in RULES.items():
        for row in pc.indices_nonzero(
            pc.match_substring_regex(texts, pattern)
        ).to_pylist():
            matches = re.finditer(pattern, texts[row].as_py(), re.ASCII)
            yield from (
                (row, kind, match)
                for match in matches
                if len(match["secret"]) >= min_length
            )


def _scan_texts(
    texts: pa.Array, formats: Mapping[str, Automaton], min_length: int, min_bits: float
) -> list[list[tuple]]:
    """Return each text's spans. Spans never contain a newline, so sections split on one are scanned independently."""
    sections = TextSections(texts, rb"\n")
    spans = [[] for _ in range(len(texts))]
    offsets = lengths_to_offsets(pc.utf8_length(sections.parts).to_numpy())
    shifts = offsets[:-1] - offsets[sections.firsts[sections.owners]]
    results = chain.from_iterable(
        sections.map(lambda parts: _scan_block(parts, formats, min_length, min_bits))
    )
    for row, shift, section_spans in zip(sections.owners, shifts, results):
        spans[row] += [
            (kind, start + shift, end + shift, bits, match_start + shift)
            for kind, start, end, bits, match_start in section_spans
        ]
    return spans


def _scan_block(
    texts: pa.Array, formats: Mapping[str, Automaton], min_length: int, min_bits: float
) -> list[list]:
    block = CodePointBlock(texts)
    spans = [[] for _ in range(len(texts))]
    covered = np.zeros(len(block.codes), bool)
    for row, kind, match in _apply_rules(texts):
        start, end = match.span("secret")
        spans[row].append((kind, start, end, None, match.start()))
        covered[block.offsets[row] :][start:end] = True
    symbols = _SYMBOLS.take(block.codes, mode="clip")
    starts, ends = _find_candidate_spans(symbols, min_length)
    scores = _format_log_likelihood_ratio(symbols, starts, ends, formats)
    hits = np.flatnonzero(scores >= min_bits)
    for row, start, end, score in zip(
        block.owners(starts[hits]), starts[hits], ends[hits], scores[hits]
    ):
        if not covered[start:end].all():
            offset = block.offsets[row]
            spans[row].append(
                (INFERRED_KIND, start - offset, end - offset, score, start - offset)
            )
    return [sorted(text_spans, key=lambda span: span[1]) for text_spans in spans]


def _find_candidate_spans(
    symbols: np.ndarray, min_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Find runs of at least `min_length` credential characters. A dot counts only between two non-dot ones."""
    is_dot = symbols == ALPHABET.index(".")
    in_span = (symbols != END) & ~is_dot
    in_span[1:-1] |= in_span[:-2] & is_dot[1:-1] & in_span[2:]
    starts, ends = find_true_runs(in_span)
    return starts[ends - starts >= min_length], ends[ends - starts >= min_length]


def _format_log_likelihood_ratio(
    symbols: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    formats: Mapping[str, Automaton],
) -> np.ndarray:
    """Return each span's log2 likelihood ratio under its best-matching format versus plain text."""
    best_scores = np.full(len(starts), -np.inf)
    for automaton in formats.values():
        np.maximum(
            best_scores,
            automaton.log_likelihoods(
                symbols, starts, ends, beyond=_plain_text_log_likelihood
            ),
            out=best_scores,
        )
    return best_scores - _plain_text_log_likelihood(symbols, starts, ends)


def _plain_text_log_likelihood(
    symbols: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    read: np.ndarray | int = 0,
) -> np.ndarray:
    """Return each span's log2 likelihood under the plain-text model, conditioned on its first `read` characters."""
    char_classes = np.array(
        [
            0 if c.isdigit() else 1 if c.islower() else 2 if c.isupper() else 3
            for c in ALPHABET
        ]
    )
    transition_log_probs = np.log2(
        np.array(_PLAIN_TEXT_TRANSITIONS) / np.bincount(char_classes)
    )
    lengths = ends - starts
    positions = concat_ranges(starts + read, lengths - read)
    offsets = lengths_to_offsets(lengths - read)
    prev_classes, next_classes = (
        char_classes.take(symbols[pos], mode="clip")
        for pos in (positions - 1, positions)
    )
    # Apply a length penalty to plain text too: the probability of ending after n characters decays as 1 / n^2.
    length_log_probs = np.log2(np.maximum(read, MIN_LENGTH) / (lengths * (lengths + 1)))
    return (
        segment_sums(
            transition_log_probs[prev_classes, next_classes], offsets, np.float64
        )
        + length_log_probs
    )
