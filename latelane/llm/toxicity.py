"""A toxicity classifier regularised by counterfactual logit pairing (Garg et al., 2019).

The model is a logistic regression on the unigrams, word prefixes and bigrams of the full text. Abuse
often names its target, so an unregularised fit learns to treat identity terms as toxic. To reduce this bias,
every labelled sentence with an identity term is paired with counterfactuals about other groups, and the loss
includes the squared logit difference within each pair.

Weights are non-negative, so harmless words around an insult cannot cancel it. A long text gets the maximum
score of its passages, so weak features that are far apart cannot add up to a false positive either. Passages
and bigrams do not cross the boundaries at which `TextSections` splits a very long text.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from latelane.llm.arrays import (
    KeyIndex,
    combine_hashes,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    find_true_runs,
    sigmoid,
)
from latelane.llm.counterfactuals import IDENTITY_TERMS, IdentitySwapper
from latelane.llm.frames import labelled_sample
from latelane.llm.texts import (
    DIGIT,
    CodePointBlock,
    TextSections,
    iter_text_blocks,
    map_texts_with_setup,
)
from latelane.scaling import checkpoint_measured

# Word prefixes of these lengths approximate stems, so that an unseen inflection is still recognised.
_STEM_LENGTHS = (3, 4, 5, 6, 7, 8)
# Feature selection thresholds: the minimum toxic-to-clean frequency ratio and the minimum G statistic.
_MIN_LIFT = 3.0
_MIN_EVIDENCE = 15.14
# Abusive text is repetitive, so up to this many occurrences of a feature per text count toward selection.
_MAX_REPEATS = 3
_PASSAGE_WORDS = 1_000
_SECTION_END = rb"\s"
_L1_PENALTY = 0.3
_L2_PENALTY = 0.1
_OPTIMISER_STEPS = 400
_ROW_SCHEMA = "label int, cues array<int>, amounts array<float>"


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted classifier: the selected feature hashes (`cues`), their weights and the intercept."""

    cues: np.ndarray
    weights: np.ndarray
    intercept: float


@dataclass(frozen=True)
class _SparseMatrix:
    """A sparse matrix in coordinate (COO) format, sorted by row."""

    row: np.ndarray
    column: np.ndarray
    value: np.ndarray
    shape: tuple[int, int]

    def times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.row, self.value * vector[self.column], self.shape[0])

    def transposed_times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.column, self.value * vector[self.row], self.shape[1])

    def majorant(self) -> _SparseMatrix:
        """Return a matrix whose `transposed_times(h)` is a diagonal upper bound on `X' diag(h) X`."""
        abs_values = np.abs(self.value)
        return _SparseMatrix(
            self.row,
            self.column,
            abs_values * np.bincount(self.row, abs_values, self.shape[0])[self.row],
            self.shape,
        )


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    max_features: int = 20_000,
    fairness: float = 5.0,
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
    num_swaps: int = 3,
) -> ToxicityModel:
    """Fit the classifier on at most `max_examples` of `labels` (`doc_id`, `label`; 1 is toxic).

    Spark counts all features of the examples and selects the top `max_features` by G statistic. Only the
    examples' selected features and the distinct counterfactual differences are collected for the fit.
    `fairness` is the weight of the logit pairing penalty; 0 gives a plain logistic regression.

    See `labelled_sample` for null, duplicate and conflicting labels. Unless both classes are present, all texts
    get the same score, which is 0.25 if there are no examples.
    """
    swapper = IdentitySwapper(identity_terms, num_swaps)
    examples, class_counts = checkpoint_measured(
        labelled_sample(docs, labels, max_examples).distinct(),
        toxic=F.count_if(F.col("label") == 1),
        clean=F.count_if(F.col("label") == 0),
    )
    features = _select_features(
        examples, class_counts["toxic"], class_counts["clean"], max_features
    )
    rows = examples.mapInArrow(
        lambda batches: _generate_training_rows(batches, features, swapper), _ROW_SCHEMA
    )
    rows = rows.groupBy(rows.columns).count().toArrow()
    labelled_rows = rows.filter(rows["label"].is_valid())
    pair_diffs = rows.filter(rows["label"].is_null())
    weights, intercept = _minimise_loss(
        _to_sparse_matrix(labelled_rows, len(features)),
        labelled_rows["label"].to_numpy(),
        labelled_rows["count"].to_numpy(),
        _to_sparse_matrix(pair_diffs, len(features)),
        pair_diffs["count"].to_numpy() * fairness / num_swaps,
    )
    return ToxicityModel(features[weights > 0], weights[weights > 0], intercept)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, output_col: str = "score"
) -> DataFrame:
    """Add each text's toxicity probability as `output_col`, in one pass without a shuffle.

    A null or empty text has no features and gets the lowest score. Only `text` is read, so rows with null ids and
    duplicate rows are scored normally, and identical texts get the same score. Empty input gives empty output.
    """

    def make_scorer():
        feature_index = KeyIndex(model.cues)

        def compute_max_passage_logits(section_texts: pa.Array) -> np.ndarray:
            passage_ids, hashes, passage_offsets = _extract_features(
                section_texts, _PASSAGE_WORDS
            )
            matched, feature_ids = feature_index.matches(hashes)
            logits = _build_log_count_matrix(
                passage_ids[matched],
                feature_ids,
                (passage_offsets[-1], len(model.cues)),
            ).times(model.weights)
            return np.maximum.reduceat(logits, passage_offsets[:-1])

        def score(texts: pa.Array) -> np.ndarray:
            sections = TextSections(texts, _SECTION_END)
            logits = np.concatenate(sections.map(compute_max_passage_logits))
            return sigmoid(
                model.intercept + np.maximum.reduceat(logits, sections.firsts[:-1])
            )

        return score

    return docs.withColumn(output_col, map_texts_with_setup(make_scorer, "double"))


def _extract_features(
    texts: pa.Array, max_passage_words: int = 2**62
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the passage id and hash of every unigram, word prefix and bigram, and each text's passage offset.

    A text is split into equal passages of at most `max_passage_words`; by default it is a single passage.
    """
    characters = CodePointBlock(pc.utf8_lower(texts))
    starts, ends = find_true_runs(characters.kinds <= DIGIT)
    text_ids = characters.owners(starts)
    word_hashes = characters.hashes(starts, ends)
    word_counts = np.bincount(text_ids, minlength=len(texts))
    passage_counts = np.maximum(-(-word_counts // max_passage_words), 1)
    passage_offsets = lengths_to_offsets(passage_counts)
    passage_ids = (
        passage_offsets[text_ids]
        + concat_ranges(0, word_counts)
        * passage_counts[text_ids]
        // word_counts[text_ids]
    )
    bigram_starts = np.flatnonzero(text_ids[1:] == text_ids[:-1])
    features = [
        (passage_ids, word_hashes),
        (
            passage_ids[bigram_starts],
            combine_hashes(word_hashes[bigram_starts], word_hashes[bigram_starts + 1]),
        ),
    ]
    for length in _STEM_LENGTHS:
        long_words = np.flatnonzero(ends - starts > length)
        features.append(
            (
                passage_ids[long_words],
                ~characters.hashes(starts[long_words], starts[long_words] + length),
            )
        )
    feature_passage_ids, feature_hashes = zip(*features)
    return (
        np.concatenate(feature_passage_ids),
        np.concatenate(feature_hashes),
        passage_offsets,
    )


def _build_log_count_matrix(
    row_ids: np.ndarray, feature_ids: np.ndarray, shape: tuple[int, int]
) -> _SparseMatrix:
    """Build a sparse row-by-feature matrix of `log2(1 + count)`."""
    flat_indices, counts = np.unique(
        row_ids * shape[1] + feature_ids, return_counts=True
    )
    return _SparseMatrix(*np.divmod(flat_indices, shape[1]), np.log2(1 + counts), shape)


def _cue_matrix(
    texts: pa.Array, feature_index: KeyIndex, num_features: int
) -> _SparseMatrix:
    def match_features(
        section_texts: pa.Array, text_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        section_ids, hashes, _ = _extract_features(section_texts)
        matched, feature_ids = feature_index.matches(hashes)
        return text_ids[section_ids[matched]], feature_ids

    return _build_log_count_matrix(
        *TextSections(texts, _SECTION_END).gather(match_features),
        (len(texts), num_features),
    )


def _feature_counts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, feature hash and occurrence count of each distinct (text, feature) pair."""

    def sum_counts(
        text_ids: np.ndarray, hashes: np.ndarray, occurrences: np.ndarray | None = None
    ) -> tuple[np.ndarray, ...]:
        _, first_indices, inverse = np.unique(
            combine_hashes(hashes, text_ids), return_index=True, return_inverse=True
        )
        return (
            text_ids[first_indices],
            hashes[first_indices],
            np.bincount(inverse, occurrences),
        )

    def count_features(
        section_texts: pa.Array, text_ids: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        section_ids, hashes, _ = _extract_features(section_texts)
        return sum_counts(text_ids[section_ids], hashes)

    sections = TextSections(texts, _SECTION_END)
    counts = sections.gather(count_features)
    return sum_counts(*counts) if len(sections.parts) > len(texts) else tuple(counts)


def _select_features(
    examples: DataFrame, num_toxic: int, num_clean: int, max_features: int
) -> np.ndarray:
    """Select the features that are significantly more frequent in toxic examples, using lift and a G-test."""
    if not num_toxic or not num_clean:
        return np.empty(0, np.uint64)

    def count_by_label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in iter_text_blocks(batch["text"]):
                text_ids, hashes, occurrences = _feature_counts(batch["text"][block])
                features, feature_ids = np.unique(hashes, return_inverse=True)
                bin_ids = 2 * feature_ids + batch["label"][block].to_numpy()[text_ids]
                sums = np.bincount(
                    bin_ids, occurrences.clip(max=_MAX_REPEATS), 2 * len(features)
                ).astype(np.int64)
                yield pa.record_batch(
                    {
                        "feature": features.view(np.int64),
                        "toxic": sums[1::2],
                        "clean": sums[::2],
                    }
                )

    counts = examples.mapInArrow(count_by_label, "feature long, toxic long, clean long")
    counts = counts.groupBy("feature").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )
    toxic, clean = F.col("toxic"), F.col("clean")
    pooled_rate = (toxic + clean) / (num_toxic + num_clean)
    frequencies = ((toxic, pooled_rate * num_toxic), (clean, pooled_rate * num_clean))
    g_statistic = 2 * sum(
        F.when(observed > 0, observed * F.log(observed / expected)).otherwise(0.0)
        for observed, expected in frequencies
    )
    significant_features = counts.filter(
        (toxic / num_toxic >= _MIN_LIFT * clean / num_clean)
        & (g_statistic >= _MIN_EVIDENCE)
    )
    top_features = (
        significant_features.orderBy(g_statistic.desc(), "feature")
        .limit(max_features)
        .select("feature")
        .toArrow()
    )
    return top_features["feature"].to_numpy().view(np.uint64)


def _generate_training_rows(
    batches: Iterator[pa.RecordBatch], features: np.ndarray, swapper: IdentitySwapper
) -> Iterator[pa.RecordBatch]:
    """Yield each example's features with its label, and each counterfactual pair's difference with a null label."""
    feature_index = KeyIndex(features)
    num_features = len(features)

    def to_record_batch(matrix: _SparseMatrix, labels: pa.Array) -> pa.RecordBatch:
        offsets = np.searchsorted(matrix.row, np.arange(len(labels) + 1))
        columns = matrix.column.astype(np.int32)
        values = matrix.value.astype(np.float32)
        return pa.record_batch(
            {
                "label": labels,
                "cues": to_list_array(columns, offsets),
                "amounts": to_list_array(values, offsets),
            }
        )

    for batch in batches:
        for block in iter_text_blocks(batch["text"]):
            texts = batch["text"][block]
            yield to_record_batch(
                _cue_matrix(texts, feature_index, num_features), batch["label"][block]
            )
            identity_texts = texts.filter(
                pc.match_substring_regex(texts, swapper.any_term, ignore_case=True)
            )
            if pairs := [
                pair
                for text in identity_texts.to_pylist()
                for pair in swapper.pairs(text)
            ]:
                original, counterfactual = (
                    _cue_matrix(pa.array(sentences), feature_index, num_features)
                    for sentences in zip(*pairs)
                )
                yield to_record_batch(
                    _subtract_sparse(original, counterfactual),
                    pa.nulls(len(pairs), pa.int32()),
                )


def _subtract_sparse(left: _SparseMatrix, right: _SparseMatrix) -> _SparseMatrix:
    num_columns = left.shape[1]
    flat_indices, inverse = np.unique(
        np.hstack(
            [matrix.row * num_columns + matrix.column for matrix in (left, right)]
        ),
        return_inverse=True,
    )
    diff = np.bincount(inverse, np.hstack([left.value, -right.value]))
    return _SparseMatrix(
        *np.divmod(flat_indices[diff != 0], num_columns), diff[diff != 0], left.shape
    )


def _to_sparse_matrix(rows: pa.Table, num_features: int) -> _SparseMatrix:
    feature_ids = rows["cues"].combine_chunks()
    values = rows["amounts"].combine_chunks()
    row_ids = np.repeat(np.arange(len(rows)), feature_ids.value_lengths().to_numpy())
    return _SparseMatrix(
        row_ids,
        feature_ids.flatten().to_numpy().astype(np.intp),
        values.flatten().to_numpy(),
        (len(rows), num_features),
    )


def _minimise_loss(
    examples: _SparseMatrix,
    labels: np.ndarray,
    counts: np.ndarray,
    pair_diffs: _SparseMatrix,
    pair_weights: np.ndarray,
) -> tuple[np.ndarray, float]:
    """Fit non-negative weights and an intercept by minimising log loss with logit pairing and elastic net penalties.

    Uses projected gradient descent with momentum, preconditioned by a diagonal bound on the Hessian.
    The intercept is the last parameter and has a prior of two pseudo-observations with a toxic rate of 0.25.
    """
    majorant = examples.majorant()
    penalty_curvature = (
        2 * pair_diffs.majorant().transposed_times(pair_weights) + _L2_PENALTY
    )

    def take_gradient_step(params: np.ndarray) -> np.ndarray:
        weights, intercept = params[:-1], params[-1]
        predicted = sigmoid(intercept + examples.times(weights))
        errors = counts * (predicted - labels)
        curvature = 2 * counts * predicted * (1 - predicted)
        gradient = examples.transposed_times(errors) + 2 * pair_diffs.transposed_times(
            pair_weights * pair_diffs.times(weights)
        )
        weight_step = (gradient + _L1_PENALTY + _L2_PENALTY * weights) / (
            majorant.transposed_times(curvature) + penalty_curvature
        )
        intercept_step = (errors.sum() + 2 * sigmoid(intercept) - 0.5) / (
            curvature.sum() + 0.5
        )
        return np.append(
            np.maximum(weights - weight_step.clip(-0.5, 0.5), 0),
            intercept - np.clip(intercept_step, -0.5, 0.5),
        )

    params = lookahead = np.zeros(examples.shape[1] + 1)
    steps_since_restart = 0
    for _ in range(_OPTIMISER_STEPS):
        next_params = take_gradient_step(lookahead)
        steps_since_restart = (
            0
            if (lookahead - next_params) @ (next_params - params) > 0
            else steps_since_restart + 1
        )
        params, lookahead = next_params, next_params + steps_since_restart / (
            steps_since_restart + 3
        ) * (next_params - params)
    return params[:-1], float(params[-1])
