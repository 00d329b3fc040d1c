"""Test that processing text in sections preserves results and limits memory to a small multiple of the text size."""

import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
import tokenizers

from latelane.llm import (
    inputs,
    line_templates,
    packing,
    quality,
    secret_scan,
    simhash,
    texts,
    toxicity,
)
from latelane.llm.arrays import KeyIndex
from latelane.llm.automata import infer_automaton
from latelane.llm.chunks import ChunkEncoder
from tests.llm import corpus

SAMPLES = [
    *(text or "" for text in corpus.EDGE_CASE_TEXTS),
    corpus.random_prose(random.Random(0), 30) + "\n",
    "",
    "é\n\n" * 50,
]
# These credentials are fake test data.
KEYS = [f"zq_{random.Random(seed).getrandbits(80):020X}" for seed in range(30)]
SAMPLES.append(
    "".join(f"née {key}\npassword = hunter{i}\n" for i, key in enumerate(KEYS))
)
TEXT_ANALYZERS = {
    "secrets": lambda batch: secret_scan._scan_texts(
        batch, {"zq": infer_automaton(KEYS)}, 12, 16.0
    ),
    "statistics": lambda batch: quality._build_feature_matrix(batch).tolist(),
    "lines": lambda batch: line_templates._parse_lines(batch, 2, 24),
    "fingerprints": lambda batch: [
        simhash.fingerprint(text.encode()) for text in batch.to_pylist()
    ],
}


def test_sections_concatenate_to_original_texts(monkeypatch):
    monkeypatch.setattr(texts, "SECTION_BYTES", 5)
    sections = texts.TextSections(pa.array(["not in the slice", *SAMPLES])[1:], rb"\s")
    parts_by_text = np.split(
        sections.parts.to_numpy(zero_copy_only=False), sections.firsts[1:-1]
    )
    assert list(map("".join, parts_by_text)) == SAMPLES and len(sections.parts) > 100
    assert all(part[-1].isspace() for parts in parts_by_text for part in parts[:-1])


@pytest.mark.parametrize("size", [1, 7, 300])
@pytest.mark.parametrize("measure", TEXT_ANALYZERS)
def test_results_are_independent_of_section_size(monkeypatch, measure, size):
    expected = TEXT_ANALYZERS[measure](pa.array(SAMPLES))
    monkeypatch.setattr(texts, "SECTION_BYTES", size)
    monkeypatch.setattr(
        simhash, "_SECTION", re.compile(rb".{1,%d}\S*" % size, re.DOTALL)
    )
    assert TEXT_ANALYZERS[measure](pa.array(SAMPLES)) == expected


def test_word_counts_are_aggregated_across_sections(monkeypatch):
    monkeypatch.setattr(texts, "SECTION_BYTES", 20)
    batch, (_, word_key, _) = pa.array(
        ["oaf " * 63, "", "oaf"]
    ), toxicity._feature_counts(pa.array(["oaf"]))
    text_indices, keys, counts = toxicity._feature_counts(batch)
    assert dict(zip(text_indices[keys == word_key], counts[keys == word_key])) == {
        0: 63,
        2: 1,
    }
    assert list(
        toxicity._cue_matrix(batch, KeyIndex(word_key), 1).times(np.ones(1))
    ) == [6, 0, 1]


def test_text_with_special_tokens_is_tokenised_in_small_chunks():
    tokenizer = tokenizers.Tokenizer.from_file(
        inputs.tokenizer_file(inputs.PACKING_TOKENIZER)
    )
    special_token = "<|endoftext|>"
    text = "".join(
        random.Random(2).choices(
            [special_token, "<|end", "|>", " ", "\n", "'s", "word", "é", "7"], k=5_000
        )
    )
    token_ids = packing._encoder_factory(tokenizer.to_str())()(pa.array([text]))
    assert token_ids.to_pylist() == [
        tokenizer.encode(text, add_special_tokens=False).ids
    ]
    length_encoder = ChunkEncoder(
        lambda chunks: pa.array([[len(chunk)] for chunk in chunks], token_ids.type),
        [special_token],
    )
    assert max(length_encoder(pa.array([text]))[0].as_py()) < 1_000


@pytest.mark.parametrize(
    ("measure", "multiple"),
    [
        (TEXT_ANALYZERS["statistics"], 20),
        (TEXT_ANALYZERS["lines"], 5),
        (TEXT_ANALYZERS["secrets"], 5),
        (TEXT_ANALYZERS["fingerprints"], 5),
        (
            lambda batch: toxicity._cue_matrix(
                batch, KeyIndex(np.ones(1, np.uint64)), 1
            ),
            5,
        ),
    ],
)
def test_peak_memory_is_bounded_for_large_text(measure, multiple):
    batch = pa.array([corpus.random_prose(random.Random(1), 200) * 200])
    tracemalloc.start()
    try:
        measure(batch)
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak < multiple * batch.nbytes
