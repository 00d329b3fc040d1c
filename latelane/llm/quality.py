"""Text quality classifier using histogram gradient-boosted trees over full-text statistics.

The features use no word lists, so one model works for all languages. Scoring is a single pass without a shuffle.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from latelane.llm.arrays import (
    combine_hashes,
    to_list_array,
    lengths_to_offsets,
    segment_sums,
    find_true_runs,
)
from latelane.llm.boosting import Forest, fit_forest
from latelane.llm.frames import unique_column_name, labelled_sample
from latelane.llm.texts import (
    CONTROL,
    DIGIT,
    LOWER,
    PUNCTUATION,
    SPACE,
    SYMBOL,
    UPPER,
    CodePointBlock,
    TextSections,
    map_texts,
)

KEEP_THRESHOLD = 0.3

_SHARE_FEATURE_CLASSES = {
    "lower_share": LOWER,
    "upper_share": UPPER,
    "digit_share": DIGIT,
    "punctuation_share": PUNCTUATION,
    "symbol_share": SYMBOL,
    "control_share": CONTROL,
}
# Words up to this length are mostly function words, in any language that has them.
_SHORT_WORD_LENGTH = 3
_LONG_WORD_LENGTH = 20
_SHORT_LINE_WORDS = 4


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 50_000,
    num_trees: int = 80,
    max_depth: int = 4,
    max_bins: int = 256,
    learning_rate: float = 0.15,
) -> Forest:
    """Train on at most `max_examples` examples from `labels` (`doc_id`, `label`; 1 means high quality).

    Features are extracted on the executors, so the texts are never collected to the driver. See `labelled_sample`
    for the handling of null, duplicate and conflicting labels. With no training examples, every text scores 0.5.
    """

    def extract_features(texts: pa.Array) -> pa.Array:
        matrix = _build_feature_matrix(texts)
        return to_list_array(
            matrix.ravel(), np.arange(len(texts) + 1) * matrix.shape[1]
        )

    features = map_texts(extract_features, "array<double>").alias("statistics")
    examples = (
        labelled_sample(docs, labels, max_examples).select("label", features).toArrow()
    )
    num_features = _build_feature_matrix(pa.array([""])).shape[1]
    feature_matrix = (
        examples["statistics"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, num_features)
    )
    targets = examples["label"].to_numpy()
    # Sort the examples so that rounding, and therefore tie-breaking between splits, is independent of partitioning.
    order = np.lexsort([targets, *feature_matrix.T])
    return fit_forest(
        feature_matrix[order],
        targets[order],
        num_trees,
        max_depth,
        max_bins,
        learning_rate,
    )


def score_quality(
    docs: DataFrame, model: Forest, output_col: str = "score"
) -> DataFrame:
    """Add `output_col` with the predicted probability that each full text is high quality.

    A null text is scored as an empty string, whose features are all 0. Only `text` is read, so null ids and
    duplicate rows are scored normally and identical texts get the same score. Empty input produces empty output.
    """
    return docs.withColumn(
        output_col,
        map_texts(
            lambda texts: model.probabilities(_build_feature_matrix(texts)), "double"
        ),
    )


def filter_by_quality(
    docs: DataFrame, model: Forest, threshold: float = KEEP_THRESHOLD
) -> DataFrame:
    """Return the rows whose `score_quality` score is at least `threshold`, with their columns unchanged."""
    score_col = unique_column_name(docs, "score")
    return (
        score_quality(docs, model, score_col)
        .filter(F.col(score_col) >= threshold)
        .drop(score_col)
    )


def text_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Return the model features by name, with one value per text. Blank lines are not counted as lines."""
    section_stats = TextSections(texts, rb"\n").gather(_compute_section_stats)
    (
        section_text_idx,
        section_sizes,
        class_counts,
        word_text_idx,
        word_hashes,
        word_lengths,
        first_classes,
        last_classes,
        line_hashes,
        words_per_line,
    ) = section_stats
    last_word_idx = lengths_to_offsets(words_per_line)[1:] - 1
    line_text_idx = word_text_idx[last_word_idx]
    bigram_starts = np.flatnonzero(word_text_idx[1:] == word_text_idx[:-1])

    def count(text_idx: np.ndarray, weights: np.ndarray | None = None) -> np.ndarray:
        return np.bincount(text_idx, weights, len(texts))

    def mean(text_idx: np.ndarray, values: np.ndarray) -> np.ndarray:
        return count(text_idx, values) / np.maximum(count(text_idx), 1)

    def compute_repetition_features(
        unit: str, text_idx: np.ndarray, hashes: np.ndarray
    ) -> dict[str, np.ndarray]:
        unique_keys, frequencies = np.unique(
            text_idx << 40 | (hashes >> np.uint64(24)).view(np.int64),
            return_counts=True,
        )
        max_repeats = np.zeros(len(texts), np.int64)
        total = np.maximum(count(text_idx), 1)
        np.maximum.at(max_repeats, unique_keys >> 40, frequencies - 1)
        return {
            f"repeated_{unit}_share": count(unique_keys >> 40, frequencies - 1) / total,
            f"top_{unit}_share": max_repeats / total,
        }

    char_counts = count(section_text_idx, section_sizes)
    return {
        "characters": char_counts,
        "words": count(word_text_idx),
        "lines": count(line_text_idx),
        **{
            name: count(section_text_idx, counts) / char_counts.clip(1)
            for name, counts in zip(_SHARE_FEATURE_CLASSES, class_counts.T)
        },
        "word_length": mean(word_text_idx, word_lengths),
        "short_word_share": mean(
            word_text_idx,
            (word_lengths <= _SHORT_WORD_LENGTH) & (first_classes <= UPPER),
        ),
        "long_word_share": mean(word_text_idx, word_lengths >= _LONG_WORD_LENGTH),
        "capitalised_share": mean(word_text_idx, first_classes == UPPER),
        "non_word_share": mean(word_text_idx, first_classes > UPPER),
        "symbol_ending_share": mean(word_text_idx, last_classes == SYMBOL),
        "stutter_share": mean(
            word_text_idx[bigram_starts],
            word_hashes[bigram_starts] == word_hashes[bigram_starts + 1],
        ),
        "line_words": mean(line_text_idx, words_per_line),
        "short_line_share": mean(line_text_idx, words_per_line <= _SHORT_LINE_WORDS),
        "punctuated_line_share": mean(
            line_text_idx, last_classes[last_word_idx] == PUNCTUATION
        ),
        **compute_repetition_features("word", word_text_idx, word_hashes),
        **compute_repetition_features(
            "pair",
            word_text_idx[bigram_starts],
            combine_hashes(word_hashes[bigram_starts], word_hashes[bigram_starts + 1]),
        ),
        **compute_repetition_features("line", line_text_idx, line_hashes),
    }


def _compute_section_stats(
    parts: pa.Array, owners: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Compute section-, word- and line-level statistics.

    Per section: text index, size and character class counts. Per word: text index, hash, length, and the
    classes of its first and last characters. Per line: hash and word count.
    """
    characters = CodePointBlock(parts)
    char_classes = characters.kinds
    offsets = characters.offsets
    starts, ends = find_true_runs(char_classes != SPACE)
    line_bounds = np.unique(
        np.searchsorted(
            starts, np.append(0, np.flatnonzero(characters.codes == ord("\n")))
        )
    )
    return (
        owners,
        np.diff(offsets) - 1,
        np.column_stack(
            [
                segment_sums(char_classes == char_class, offsets)
                for char_class in _SHARE_FEATURE_CLASSES.values()
            ]
        ),
        owners[characters.owners(starts)],
        characters.hashes(starts, ends),
        (ends - starts).astype(np.int32),
        char_classes[starts],
        char_classes[ends - 1],
        characters.hashes(starts[line_bounds[:-1]], ends[line_bounds[1:] - 1]),
        np.diff(line_bounds),
    )


def _build_feature_matrix(texts: pa.Array) -> np.ndarray:
    return np.column_stack(list(text_statistics(texts).values()))
