"""All credentials in this file are fake test data."""

import hashlib
import random
import re
import string
from collections import Counter

import numpy as np
import pytest

from latelane.llm import inputs, queries
from latelane.llm.automata import ALPHABET, infer_automaton
from latelane.llm.secret_scan import (
    find_secrets,
    infer_formats,
    redact_secrets,
    find_rule_matches,
)
from tests.llm import corpus

HEX = "0123456789abcdef"
MIXED = string.ascii_letters + string.digits


def random_string(rng, characters, length):
    return "".join(rng.choices(characters, k=length))


def plain_spans(text, group=2):
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    spans = [
        ("assign", *m.span(group))
        for m in re.finditer(assignment_pattern, text, re.I | re.A)
        if len(m[2]) >= 6
    ]
    spans += [
        ("access", *m.span())
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) >= 20
    ]
    spans += [
        ("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24
    ]
    return sorted(spans, key=lambda span: span[1])


def collect_secret_spans(spark, texts, formats):
    rows = (
        find_secrets(corpus.make_documents_df(spark, texts), formats)
        .orderBy("doc_id")
        .collect()
    )
    return [[span[:3] for span in row.secrets] for row in rows]


def log_likelihood_bits(automaton, text):
    return automaton.log_likelihoods(
        np.array([*map(ALPHABET.index, text)]), np.array([0]), np.array([len(text)])
    )[0]


@pytest.fixture(scope="module")
def formats(spark):
    rng = random.Random(0)
    training_texts = [
        f"password={random_string(rng, HEX, 18)}. API_KEY: 'zq_{random_string(rng, MIXED, 24)}'"
        for _ in range(150)
    ]
    return infer_formats(
        find_rule_matches(corpus.make_documents_df(spark, training_texts))
    )


def test_automaton_merges_compatible_states_and_separates_formats():
    rng = random.Random(1)
    examples = [f"n-{random_string(rng, string.digits, 10)}" for _ in range(200)]
    examples += [f"U-{random_string(rng, 'GHJKMNPQRS', 14)}" for _ in range(200)]
    automaton = infer_automaton(examples)
    assert len(automaton.successor) == 1 + 12 + 16 + 1
    assert log_likelihood_bits(automaton, "n-0192837465") == pytest.approx(
        -1 - 10 * np.log2(10), abs=4
    )
    assert (
        log_likelihood_bits(automaton, "n-0192837465")
        > max(
            log_likelihood_bits(automaton, "U-0192837465"),
            log_likelihood_bits(automaton, "n-019283746"),
        )
        + 8
    )
    assert np.exp2(automaton.log_probability[:-1]).sum(axis=1) == pytest.approx(
        1, abs=1e-5
    )
    assert (
        infer_automaton(examples[::-1]).log_probability == automaton.log_probability
    ).all()


def test_detects_credentials_without_keywords_and_ignores_lookalikes(spark, formats):
    rng = random.Random(2)
    secrets = [random_string(rng, HEX, 18) for _ in range(100)] + [
        f"zq_{random_string(rng, MIXED, 24)}" for _ in range(100)
    ]
    non_secrets = [
        random_string(rng, string.digits, length)
        for length in (16, 18)
        for _ in range(50)
    ]
    non_secrets += [
        "internationalisation",
        "getElementsByClassName2",
        "src/main/java/Example.java",
        corpus.make_long_text(),
    ]
    result = collect_secret_spans(
        spark, [f"Sé {value}." for value in secrets + non_secrets], formats
    )
    assert (
        sum(
            spans == [("grammar", 3, 3 + len(value))]
            for spans, value in zip(result, secrets)
        )
        >= 190
    )
    assert not any(result[len(secrets) :])


def test_long_tokens_are_learnt_and_redacted_without_keywords(spark):
    rng = random.Random(3)
    training_texts = [
        f"token=eyJ{random_string(rng, MIXED, 297)} password={random_string(rng, HEX, 18)}"
        for _ in range(100)
    ]
    inferred_formats = infer_formats(
        find_rule_matches(corpus.make_documents_df(spark, training_texts))
    )
    secret_texts = [
        f"Bearer eyJ{random_string(rng, MIXED, length - 3)} sent"
        for length in (300, 250, 5_000)
    ]
    non_secrets = [
        "/".join(corpus.random_word(rng) for _ in range(60)),
        "-".join(map(str, range(100))),
        "-" * 300,
    ]
    redacted = (
        redact_secrets(
            corpus.make_documents_df(spark, secret_texts + non_secrets),
            inferred_formats,
        )
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text for row in redacted] == ["Bearer [SECRET] sent"] * 3 + non_secrets


def test_automaton_fits_entire_long_example_with_bounded_state_count(spark):
    secret = "x" * 200 + "7" * 100_000
    automaton = infer_formats(
        spark.createDataFrame([("a", secret)], "kind string, secret string")
    )["a"]
    assert len(automaton.successor) == 202 and log_likelihood_bits(
        automaton, secret
    ) > log_likelihood_bits(automaton, secret[:200] + "8" * 100)
    assert (
        automaton.log_probability == infer_automaton([secret]).log_probability
    ).all()


def test_candidate_longer_than_training_examples_is_scored_by_prefix(spark, formats):
    rng = random.Random(4)
    texts = [
        prefix + random_string(rng, MIXED, 297)
        for prefix in ("zq_", "iVBORw0KGgo")
        for _ in range(100)
    ]
    result = collect_secret_spans(spark, texts, formats)
    assert result[:100].count([("grammar", 0, 300)]) >= 80
    prefix_result = collect_secret_spans(spark, [text[:27] for text in texts], formats)
    assert (
        not any(
            spans
            for spans, prefix_spans in zip(result, prefix_result)
            if not prefix_spans
        )
        and result[100:].count([]) >= 99
    )


def test_detects_short_credentials_and_ignores_short_words(spark):
    rng = random.Random(5)
    training_texts = [
        f"passwd=q7Z{random_string(rng, string.digits, length)}"
        for length in (3, 8)
        for _ in range(100)
    ]
    inferred_formats = infer_formats(
        find_rule_matches(corpus.make_documents_df(spark, training_texts))
    )
    result = collect_secret_spans(
        spark,
        ["try q7Z481", "try q7Z48120937", f"481209 {corpus.random_prose(rng, 30)}"],
        inferred_formats,
    )
    assert result == [[("grammar", 4, 10)], [("grammar", 4, 15)], []]


def test_rule_spans_use_leftmost_matches_and_code_point_offsets(spark, formats):
    texts = [
        f'🙂 é ToKeN" =  "{"ab12" * 10}" and AKIA{"X7" * 8}, AKIA{"X" * 15}',
        "token:token:abcdef passwd=short ſecret=abcdefgh toKen=abcdefgh apikey=a.b/c=",
        f"{'f' * 23} {'0' * 24}G{'a' * 100_000}\nsecret\n=abcdefgh",
    ]
    expected = list(map(plain_spans, texts))
    assert collect_secret_spans(spark, texts, formats) == expected and list(
        map(len, expected)
    ) == [3, 1, 2]


def test_redaction_merges_overlapping_spans_and_preserves_edge_case_rows(
    spark, formats
):
    secret_docs_df = corpus.make_documents_df(
        spark, [f'token = "{"ab12" * 10}", then 3fa9c07e1b5d82e6a4.', "AKIA" + "Z9" * 8]
    )
    redacted = [
        row.text
        for row in redact_secrets(secret_docs_df, formats).orderBy("doc_id").collect()
    ]
    assert redacted == ['token = "[SECRET]", then [SECRET].', "[SECRET]"]
    docs_df = corpus.make_edge_case_documents_df(spark)
    assert Counter(redact_secrets(docs_df, formats).collect()) == Counter(
        docs_df.collect()
    )
    assert [row.secrets for row in find_secrets(docs_df, formats).collect()] == [
        []
    ] * len(corpus.make_edge_case_rows())


def test_invalid_examples_yield_no_formats_and_rules_still_apply(spark):
    rows = [
        (None, "abcdef"),
        ("a", None),
        ("a", "..."),
        ("a", "é" * 20),
        ("a", "x" * 201 + "é"),
    ]
    assert (
        infer_formats(spark.createDataFrame(rows, "kind string, secret string")) == {}
    )
    assert infer_formats(find_rule_matches(corpus.make_documents_df(spark, []))) == {}
    assert collect_secret_spans(spark, ["secret=abcdef", None], {}) == [
        [("assign", 7, 13)],
        [],
    ]
    assert collect_secret_spans(spark, [], {}) == []


def test_query_includes_every_rule_span(spark, medium_dir):
    texts = [
        row.text
        for row in inputs.read_table(spark, medium_dir, "documents")
        .orderBy("doc_id")
        .collect()
    ]
    for row, text in zip(
        queries.secret_spans(spark, medium_dir).orderBy("doc_id").collect(),
        texts,
        strict=True,
    ):
        expected_spans = [
            f"{kind}:{start}:{end}" for kind, start, end in plain_spans(text, group=0)
        ]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(expected_spans).encode()).hexdigest()
        )
        assert set(expected_spans) <= set(row.spans.split(","))
        assert row[1:4] == tuple(
            sum(span.startswith(kind) for span in expected_spans)
            for kind in ("assign", "access", "hex")
        )


def test_query_assignment_span_starts_at_key_name(spark, tmp_path):
    secret_text = f'é token = "{"ab12" * 6}"'
    corpus.make_documents_df(
        spark, [secret_text, "\n" * 300_000 + secret_text, None]
    ).write.parquet(str(tmp_path / "documents.parquet"))
    result = queries.secret_spans(spark, str(tmp_path)).orderBy("doc_id").collect()
    expected = ["assign:2:35,hex:11:35", "assign:300002:300035,hex:300011:300035", ""]
    assert [row.spans for row in result] == expected
    assert [row.base_sha256 for row in result] == [
        hashlib.sha256(spans.encode()).hexdigest() for spans in expected
    ]
