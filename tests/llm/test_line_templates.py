import math
import random
from collections import Counter, defaultdict

from latelane.llm import inputs, queries
from latelane.llm.line_templates import drop_recurring_lines
from tests.llm import corpus


def reference_removed_lines(texts, min_documents=5, prefix_length=2, max_fields=24):
    """Return the line numbers to remove from each text, using strings and dictionaries instead of hashes."""

    def parse_line(line):
        tokens = line.split()
        digit_mask = [any(map(str.isdigit, token)) for token in tokens]
        if any(
            any(map(str.isalpha, token)) and not has_digit
            for token, has_digit in zip(tokens, digit_mask)
        ):
            tokens = [
                None if has_digit else token
                for token, has_digit in zip(tokens, digit_mask)
            ]
        suffix = tokens[prefix_length:]
        fields = defaultdict(tuple)
        for position, token in enumerate(suffix):
            fields[position * min(len(suffix), max_fields) // len(suffix)] += (token,)
        leaf_key = (len(tokens), *tokens[:prefix_length])
        return (leaf_key, *((leaf_key, *field) for field in fields.items()))

    lines_by_text = {
        text: {
            n: parse_line(line)
            for n, line in enumerate(text.split("\n"))
            if line.split()
        }
        for text in set(texts)
    }
    support = Counter(
        field
        for lines in lines_by_text.values()
        for fields in set(lines.values())
        for field in fields
    )

    def extract_template(fields):
        frequent = sorted(
            (field for field in fields if support[field] >= min_documents),
            key=support.get,
            reverse=True,
        )
        min_fields = 1 + math.ceil((len(fields) - 1) / 2)
        if len(frequent) >= min_fields:
            return frozenset(
                field
                for field in frequent
                if 2 * support[field] > support[frequent[min_fields - 1]]
            )

    doc_frequency = Counter(
        template
        for lines in lines_by_text.values()
        for template in set(map(extract_template, lines.values()))
        if template
    )
    return [
        [
            n
            for n, fields in lines_by_text[text].items()
            if doc_frequency[extract_template(fields)] >= min_documents
        ]
        for text in texts
    ]


def cleaned_texts(spark, texts, **options):
    cleaned_df = drop_recurring_lines(corpus.make_documents_df(spark, texts), **options)
    return [row.text for row in cleaned_df.orderBy("doc_id").collect()]


def test_query_matches_reference_implementation(spark, medium_dir):
    texts = [
        row.text
        for row in inputs.read_table(spark, medium_dir, "documents")
        .orderBy("doc_id")
        .collect()
    ]
    result = queries.deduplicated_lines(spark, medium_dir).orderBy("doc_id").collect()
    for row, text, removed in zip(
        result, texts, reference_removed_lines(texts), strict=True
    ):
        assert row.removed_lines == ",".join(map(str, removed))
        assert row.text == "\n".join(
            line
            for line_number, line in enumerate(text.split("\n"))
            if line_number not in removed
        )
    assert 0 < sum(row.n_removed > 0 for row in result) < len(result) / 2


def test_templates_generalise_over_variable_numbers_and_words(spark):
    rng = random.Random(2)
    bodies = [
        f"{corpus.random_prose(rng)}\n\n{n} {n + 1}\nPosted by {corpus.random_sentence(rng, 7)}"
        for n in range(12)
    ]
    texts = [
        f"Page {i} of 40\n{body}\n"
        f"Posted by {corpus.random_word(rng)} in the forum {rng.choice('ABCD')} on {i}/3/2024"
        for i, body in enumerate(bodies)
    ]
    assert cleaned_texts(spark, texts) == bodies


def test_document_frequency_counts_distinct_texts(spark):
    rng = random.Random(4)
    duplicates = [corpus.random_prose(rng)] * 9
    repeated_within_doc = ["\n".join(["Sing it again"] * 9)]
    below_threshold = [
        f"{corpus.random_prose(rng)}\nOnly four of us have this" for _ in range(4)
    ]
    assert (
        cleaned_texts(spark, duplicates + repeated_within_doc + below_threshold)
        == duplicates + repeated_within_doc + below_threshold
    )


def test_keep_first_preserves_recurring_line_in_first_text(spark):
    texts = [
        "a\nRead more here",
        "b\nRead more here",
        "Read  more here\r",
        "a\nRead more here",
    ]
    assert cleaned_texts(spark, texts, min_documents=3, keep_first=True) == [
        texts[0],
        "b",
        "",
        texts[0],
    ]


def test_removes_only_recurring_line_from_edge_case_rows(spark):
    rows = [
        (doc_id, text and f"{text}\nAll rights reserved")
        for doc_id, text in corpus.make_edge_case_rows()
    ]
    docs_df = corpus.with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id long, text string")
    )
    cleaned_df = drop_recurring_lines(docs_df)
    assert cleaned_df.columns == [*docs_df.columns, "removed_lines"]
    assert Counter((row.doc_id, row.text) for row in cleaned_df.collect()) == Counter(
        corpus.make_edge_case_rows()
    )


def test_empty_input_and_blank_texts_are_unchanged(spark):
    assert cleaned_texts(spark, []) == []
    assert cleaned_texts(spark, [None, "", "\n"]) == [None, "", "\n"]
