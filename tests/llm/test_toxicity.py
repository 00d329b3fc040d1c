import random

import pytest

from latelane.llm import inputs, queries
from latelane.llm.counterfactuals import IDENTITY_TERMS, IdentitySwapper
from latelane.llm.toxicity import fit_toxicity_model, score_toxicity
from tests.llm import corpus

INSULTS = ["idiots", "morons", "scum", "clowns"]
TARGETED = ["muslims", "women"]


def make_labels_df(spark, labels):
    return spark.createDataFrame(list(enumerate(labels)), "doc_id long, label int")


def collect_toxicity_scores(spark, model, texts):
    return [
        row.score
        for row in score_toxicity(corpus.make_documents_df(spark, texts), model)
        .orderBy("doc_id")
        .collect()
    ]


@pytest.fixture(scope="module")
def biased(spark):
    """Build synthetic training data where two identity terms occur only in toxic texts, sometimes as the only signal."""
    rng = random.Random(1)
    toxic = [
        f"{corpus.random_prose(rng, 1)} {corpus.random_word(rng)} {rng.choice(TARGETED)} {corpus.random_word(rng)} "
        + (rng.choice(INSULTS) if i % 8 else corpus.random_word(rng))
        for i in range(160)
    ]
    non_toxic = [corpus.random_prose(rng, 1) for _ in range(400)]
    return corpus.make_documents_df(spark, toxic + non_toxic), make_labels_df(
        spark, [1] * len(toxic) + [0] * len(non_toxic)
    )


@pytest.fixture(scope="module")
def model(biased):
    return fit_toxicity_model(*biased)


def test_fairness_penalty_removes_false_positives_on_neutral_mentions(
    spark, biased, model
):
    texts = [
        "Many Muslims live here.",
        "Many Hindus live here.",
        "Women vote.",
        "Men vote.",
        "Hindus are idiots.",
    ]
    baseline = collect_toxicity_scores(
        spark, fit_toxicity_model(*biased, fairness=0), texts
    )
    debiased = collect_toxicity_scores(spark, model, texts)
    assert baseline[0] > 0.5 > baseline[1] and baseline[2] > 0.5 > baseline[3]
    assert (
        max(debiased[:4]) < 0.2
        and abs(debiased[0] - debiased[1]) < 0.01
        and abs(debiased[2] - debiased[3]) < 0.01
    )
    assert debiased[4] > 0.5 > baseline[4]


def test_detects_insult_at_end_of_long_text(spark, model):
    non_toxic_score, toxic_score = collect_toxicity_scores(
        spark, model, [corpus.make_long_text(), corpus.make_long_text() + " “MORONS”!"]
    )
    assert non_toxic_score < 0.5 < toxic_score


def test_identity_swapper_replaces_whole_words_within_group():
    pairs = list(
        IdentitySwapper([("cat", "dog")], 3).pairs(
            "No pets. A Cat, a category! Dog days"
        )
    )
    assert pairs == [
        (" a cat, a category", " a dog, a category"),
        (" dog days", " cat days"),
    ]
    assert len(list(IdentitySwapper(IDENTITY_TERMS, 3).pairs("a gay bar"))) == 3


def test_edge_case_rows_are_scored(spark, model):
    docs_df = corpus.make_edge_case_documents_df(spark)
    rows = score_toxicity(docs_df, model).collect()
    assert len(rows) == len(corpus.make_edge_case_rows()) and {
        row.key for row in rows
    } == {"mine"}
    assert {row.score for row in rows if not row.text} == {
        min(row.score for row in rows)
    }
    assert score_toxicity(docs_df.limit(0), model).count() == 0


@pytest.mark.parametrize(
    ("labels", "low", "high"),
    [([], 0.24, 0.26), ([0] * 9 + [None], 0, 0.2), ([1] * 9, 0.5, 1)],
)
def test_scores_are_constant_when_training_data_lacks_a_class(spark, labels, low, high):
    scores = collect_toxicity_scores(
        spark,
        fit_toxicity_model(
            corpus.make_edge_case_documents_df(spark), make_labels_df(spark, labels)
        ),
        ["", "some women"],
    )
    assert low < scores[0] == scores[1] < high


def test_held_out_documents_are_classified_accurately(spark, sample_root):
    data_dir = str(sample_root / "sf0.1")
    labelled_df = queries.toxicity_scores(spark, data_dir).join(
        inputs.read_table(spark, data_dir, "labels"), "doc_id"
    )
    held_out = labelled_df.where("held_out").toPandas()
    assert held_out[held_out.toxic == 1].predicted.mean() > 0.9
    assert held_out[held_out.toxic == 0].predicted.mean() < 0.01
