import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from latelane.llm import inputs
from latelane.scaling import checkpoint_as_parquet
from tests.llm import corpus

# Fake credential used only for testing.
LEAKED_SECRET = "password=4be1a09c77d2f3e856"
FOOTER = "Subscribe to our newsletter, issue"


def run_pipeline_stages(spark, docs_df, data_dir):
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        docs_df = results[name] = checkpoint_as_parquet(stage(spark, docs_df, data_dir))
    return results


@pytest.fixture(scope="module")
def articles(spark, medium_dir):
    high_quality_df = inputs.read_table(spark, medium_dir, "labels").filter(
        "quality = 1"
    )
    docs_df = inputs.read_table(spark, medium_dir, "documents").join(
        high_quality_df, "doc_id", "semi"
    )
    return [
        row.text
        for row in docs_df.filter("n_chars between 3000 and 6000")
        .orderBy("doc_id")
        .take(9)
    ]


def test_each_stage_transforms_previous_stage_output(spark, medium_dir, articles):
    texts_with_footer = [
        f"{text}\n{FOOTER} {index}" for index, text in enumerate(articles[:7])
    ]
    low_quality_text = " ".join(f"{word}###" for word in articles[0].split())
    docs_df = corpus.make_documents_df(
        spark,
        [
            *texts_with_footer,
            articles[7],
            articles[7],
            f"{articles[8]} {LEAKED_SECRET}",
            low_quality_text,
        ],
    )
    docs_df = docs_df.withColumn("n_chars", F.length("text").cast("long"))
    *cleaned_dfs, packed_df = run_pipeline_stages(spark, docs_df, medium_dir).values()
    assert all(df.dtypes == docs_df.dtypes for df in cleaned_dfs)
    stage_rows = [{row.doc_id: row for row in df.collect()} for df in cleaned_dfs]
    assert set(stage_rows[0]) == set(stage_rows[1]) == set(range(10)) and set(
        stage_rows[2]
    ) == set(stage_rows[3]) == set(range(10)) - {8}
    assert [doc_id for doc_id, row in stage_rows[1].items() if FOOTER in row.text] == [
        0
    ]
    assert stage_rows[3][9].text.endswith("password=[SECRET]")
    assert all(
        row.n_chars == len(row.text) for rows in stage_rows for row in rows.values()
    )
    assert {row.doc_id for row in packed_df.collect()} == set(stage_rows[3])


def test_all_stages_handle_edge_case_rows_and_conflicting_columns(spark, small_dir):
    docs_df = corpus.make_edge_case_documents_df(spark).withColumn(
        "n_chars", F.lit(None).cast("long")
    )
    *cleaned_dfs, packed_df = run_pipeline_stages(
        spark, docs_df.withColumn("removed_lines", F.lit(1)), small_dir
    ).values()
    assert all(df.columns == [*docs_df.columns, "removed_lines"] for df in cleaned_dfs)
    assert packed_df.filter("piece = 0").count() == cleaned_dfs[-1].count() > 0


def test_empty_input_produces_empty_output_at_every_stage(spark, small_dir):
    docs_df = inputs.read_table(spark, small_dir, "documents").limit(0)
    assert [
        df.count() for df in run_pipeline_stages(spark, docs_df, small_dir).values()
    ] == [0] * 5


def test_pipeline_packs_most_documents(spark, small_dir):
    packed_df = corpus_pipeline.run(spark, small_dir)
    assert 140 < packed_df.filter("piece = 0").count() < 190
    assert (
        packed_df.groupBy("sequence_id")
        .agg(F.sum("length").alias("tokens"))
        .filter("tokens > 2048")
        .isEmpty()
    )
