"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the output of the previous stage, and the input directory.
All stages except the last preserve the input schema and update `n_chars` whenever `text` changes.
Nulls, empty texts, ties and duplicate rows are handled by each stage's underlying operator.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from latelane.cli import run_queries
from latelane.llm import line_templates, packing, quality, secret_scan, simhash
from latelane.llm.inputs import (
    PACKING_TOKENIZER,
    read_documents,
    read_table,
    tokenizer_file,
    training_labels,
)
from latelane.scaling import checkpoint_as_parquet


def drop_poor_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality documents using a model trained on the labelled documents in `sf_dir`."""
    model = quality.fit_quality_model(
        read_table(spark, sf_dir, "documents"),
        training_labels(spark, sf_dir, "quality"),
    )
    return quality.filter_by_quality(docs, model)


def drop_recurring_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove recurring lines from all but the first document that contains them. No documents are dropped.

    Keeping the first occurrence prevents every copy of a widely duplicated article from being emptied before dedup.
    """
    cleaned_df = line_templates.drop_recurring_lines(docs, keep_first=True, report=None)
    return _update_char_count(cleaned_df)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each SimHash cluster (3-word shingles, linked at Hamming distance <= 3)."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder, using formats inferred from `docs`. No documents are dropped."""
    formats = secret_scan.infer_formats(secret_scan.find_rule_matches(docs))
    return _update_char_count(secret_scan.redact_secrets(docs, formats))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids, their checksum and its position in a training sequence."""
    chunks_df = packing.tokenise_and_split(docs, tokenizer_file(PACKING_TOKENIZER))
    return packing.place_pieces(chunks_df.withColumn("ids_crc32", F.crc32("ids")))


STAGES = [
    ("quality_classifier", drop_poor_documents),
    ("line_dedup", drop_recurring_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("secret_scan", redact_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, checkpointing each result as Parquet in the shared directory."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = checkpoint_as_parquet(stage(spark, docs, sf_dir))
    return docs


def _update_char_count(docs: DataFrame) -> DataFrame:
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars",
        F.coalesce(F.length("text").cast(docs.schema["n_chars"].dataType), "n_chars"),
    )


if __name__ == "__main__":
    run_queries("corpus_pipeline", {"run": run})
