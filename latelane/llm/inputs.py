"""Input tables and vocabulary files for training-data jobs."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from latelane.scaling import spread

PACKING_TOKENIZER = "byte_bpe_50k.json"
ENCODING_RANKS = "byte_bpe_multi_50k.tiktoken"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read `documents`, `labels` or `embeddings` from `<data_dir>/<table>.parquet`."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all `documents`, repartitioning if there are too few files to use every core."""
    return spread(read_table(spark, data_dir, "documents"))


def held_out() -> Column:
    """Return whether a document is in the 20% holdout set, whose labels are never used for training."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False)
    )


def training_labels(spark: SparkSession, data_dir: str, label_col: str) -> DataFrame:
    """Read `label_col` from `labels` as `label`, excluding the holdout set."""
    return (
        read_table(spark, data_dir, "labels")
        .filter(~held_out())
        .select("doc_id", F.col(label_col).alias("label"))
    )


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> str:
    """Return a vocabulary file's path in `tokenizer_dir`, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)
