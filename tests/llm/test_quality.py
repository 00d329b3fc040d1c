import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from latelane.llm import inputs, queries
from latelane.llm.boosting import fit_forest
from latelane.llm.frames import labelled_sample
from latelane.llm.quality import (
    fit_quality_model,
    filter_by_quality,
    score_quality,
    text_statistics,
)
from tests.llm import corpus


@pytest.fixture(scope="module")
def model(spark, medium_dir):
    docs_df = inputs.read_table(spark, medium_dir, "documents")
    return fit_quality_model(
        docs_df, inputs.training_labels(spark, medium_dir, "quality")
    )


def test_forest_learns_interaction_and_matches_reference_traversal():
    features = np.random.default_rng(0).uniform(-1, 1, (3_000, 4))
    labels = ((features[:, 0] > 0.2) ^ (features[:, 2] > -0.3)).astype(int)
    forest = fit_forest(
        features[:2_500], labels[:2_500], trees=30, depth=3, bins=64, rate=0.3
    )

    def reference_predict(row):
        logit = forest.base
        for feature, threshold, leaf in zip(
            forest.feature, forest.threshold, forest.leaf
        ):
            node = 0
            while node < len(feature):
                node = 2 * node + (2 if row[feature[node]] > threshold[node] else 1)
            logit += leaf[node - len(feature)]
        return 1 / (1 + np.exp(-logit))

    probabilities = forest.probabilities(features[2_500:])
    assert probabilities == pytest.approx(
        [reference_predict(row) for row in features[2_500:]]
    )
    assert ((probabilities > 0.5) == labels[2_500:]).mean() > 0.97


def test_statistics_match_hand_computed_values():
    stats = text_statistics(pa.array(["", "Go go go ##\n\nend.\n end.", " \n"]))
    assert all(values[0] == 0 for values in stats.values())
    expected = {
        "characters": 23,
        "words": 6,
        "lines": 3,
        "symbol_share": 2 / 23,
        "word_length": 16 / 6,
        "stutter_share": 2 / 5,
        "punctuated_line_share": 2 / 3,
        "repeated_word_share": 2 / 6,
        "repeated_line_share": 1 / 3,
    }
    assert {name: stats[name][1] for name in expected} == pytest.approx(expected)


def test_statistics_are_independent_of_other_texts_in_batch():
    texts = [text or "" for text in corpus.EDGE_CASE_TEXTS] + [
        corpus.random_prose(random.Random(0))
    ]
    batch_stats = text_statistics(pa.array(texts))
    for i, text in enumerate(texts):
        single_stats = text_statistics(pa.array([text]))
        assert all(
            single_stats[name][0] == values[i] for name, values in batch_stats.items()
        )


def test_labelled_sample_respects_limit_and_ignores_invalid_labels(spark):
    rows = [(1, "b"), (1, "a"), (2, "c"), (3, None), (4, "d"), (None, "e")]
    docs_df = spark.createDataFrame(rows, "doc_id long, text string")
    labels = [(1, 1), (1, 1), (2, 0), (2, 1), (3, 0), (4, None), (4, 7), (None, 1)]
    labels = spark.createDataFrame(labels, "doc_id long, label int")
    assert sorted(map(tuple, labelled_sample(docs_df, labels, 10).collect())) == [
        ("", 0),
        ("a", 1),
    ]
    assert labelled_sample(docs_df, labels, 1).count() == 1


def test_held_out_documents_are_classified_accurately(spark, medium_dir):
    scored = queries.quality_scores(spark, medium_dir).toPandas()
    assert list(scored.held_out) == [
        zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in scored.doc_id
    ]
    held_out = scored[scored.held_out].merge(
        inputs.read_table(spark, medium_dir, "labels").toPandas()
    )
    assert (held_out.predicted == held_out.quality).mean() > 0.97
    training_ids = {
        row.doc_id
        for row in inputs.training_labels(spark, medium_dir, "quality").collect()
    }
    assert not training_ids & set(held_out.doc_id)


def test_edge_case_rows_are_scored_and_filter_preserves_columns(spark, model):
    docs_df = corpus.make_edge_case_documents_df(spark)
    rows = score_quality(docs_df, model).collect()
    assert len(rows) == len(corpus.make_edge_case_rows()) and all(
        0 <= row.score <= 1 for row in rows
    )
    assert len({row.score for row in rows if not row.text}) == 1
    filtered_df = filter_by_quality(docs_df, model)
    assert (
        filtered_df.columns == docs_df.columns
        and corpus.get_executed_plan(filtered_df).count("ArrowEvalPython") == 1
    )
    assert [row.score for row in filtered_df.collect()] == ["mine"] * sum(
        row.score >= 0.3 for row in rows
    )


def test_scores_default_to_half_without_training_data(spark):
    docs_df = corpus.make_documents_df(spark, ["a", None])
    model = fit_quality_model(
        docs_df.limit(0), spark.createDataFrame([], "doc_id long, label int")
    )
    assert [row.score for row in score_quality(docs_df, model).collect()] == [0.5, 0.5]
    assert score_quality(docs_df.limit(0), model).count() == 0
