"""Small test corpora. All text is synthetic."""

import random

import numpy as np
from pyspark.sql import functions as F

SYLLABLES = "ba de ki lo mu na pe ri so tu va ze an el or us ing ter".split()
FUNCTION_WORDS = "the of and to in a is it".split()
# Names that collide with the operators' intermediate and output columns.
CONFLICTING_COLUMN_NAMES = (
    "score key stays row lines numbers trip ids decoded secrets slot shard fingerprint root pieces length node list"
).split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n\t\r\n",
    "one",
    "Two WORDS",
    "ÀÉÎ İstanbul ſtraße 語言模型 🙂🙂   no break　 \x85 \x1c end",
    "nul\x00inside and a form\x0cfeed\x0btab",
    "x" * 70_000,
    "it's  they'll   'quoted' 3.14 <|endoftext|> a\n b \n\n  c  ",
]


def random_word(rng):
    return "".join(rng.choices(SYLLABLES, k=rng.randint(2, 4)))


def random_sentence(rng, num_words=12):
    words = [
        rng.choice(FUNCTION_WORDS) if rng.random() < 0.3 else random_word(rng)
        for _ in range(num_words)
    ]
    return " ".join(words).capitalize() + "."


def random_prose(rng, num_lines=3):
    return "\n".join(
        " ".join(random_sentence(rng, rng.randint(6, 16)) for _ in range(3))
        for _ in range(num_lines)
    )


def make_long_text():
    """Generate text that spans more than one block."""
    return random_prose(random.Random(99), 3_000)


def make_documents_df(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def make_edge_case_rows():
    """Build rows covering edge-case texts, a very long text, a duplicate row, a duplicate ID and null IDs."""
    rng = random.Random(7)
    duplicate_row = (100, random_prose(rng))
    texts = [*EDGE_CASE_TEXTS, make_long_text()]
    return [
        *enumerate(texts),
        duplicate_row,
        duplicate_row,
        (100, random_prose(rng)),
        (None, random_prose(rng)),
        (None, None),
    ]


def make_edge_case_documents_df(spark):
    return with_conflicting_columns(
        spark.createDataFrame(make_edge_case_rows(), "doc_id long, text string")
    )


def with_conflicting_columns(df):
    return df.withColumns({name: F.lit("mine") for name in CONFLICTING_COLUMN_NAMES})


def make_embeddings_df(spark, vectors, labels=None):
    labels = [0] * len(vectors) if labels is None else labels
    rows = [
        (vec_id, np.asarray(v).tolist(), label)
        for vec_id, (v, label) in enumerate(zip(vectors, labels))
    ]
    return spark.createDataFrame(
        rows, "vec_id long, embedding array<double>, label int"
    )


def connected_components(num_nodes, edges):
    """Return the smallest node ID in each node's connected component."""
    parent = list(range(num_nodes))

    def find(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for left, right in edges:
        low, high = sorted((find(int(left)), find(int(right))))
        parent[high] = low
    return [find(node) for node in range(num_nodes)]


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
