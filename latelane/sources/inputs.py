"""Read input tables, each stored as a Parquet file or directory named `<table>.parquet`."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from latelane.schemas import INPUT_SCHEMAS
from latelane.sources.filesystem import FileSystem


def read_input(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table with its declared schema. Files are listed once, so later additions are not picked up."""
    path = f"{data_dir}/{table}.parquet"
    if not FileSystem(spark, path).exists(path):
        raise FileNotFoundError(
            f"The input table {table} is missing: there is nothing at {path}."
        )
    return spark.read.schema(INPUT_SCHEMAS[table]).parquet(path)


def read_inputs(spark: SparkSession, data_dir: str, *tables: str) -> list[DataFrame]:
    """Read multiple input tables in the given order."""
    return [read_input(spark, data_dir, table) for table in tables]


def stream_input(
    spark: SparkSession, data_dir: str, table: str, batch_bytes: int = 256 * 1024**3
) -> DataFrame:
    """Read an input table as a file stream, processing up to about `batch_bytes` per micro-batch."""
    reader = spark.readStream.schema(INPUT_SCHEMAS[table]).option(
        "maxBytesPerTrigger", batch_bytes
    )
    # A file moved into place keeps its old modification time and must still be processed.
    reader = reader.option("maxFileAge", "36500d")
    # The braces make the path a glob pattern, so the file source also accepts a single file.
    return reader.parquet(f"{data_dir}/{{{table}.parquet}}")


def compute_input_fingerprint(spark: SparkSession, data_dir: str, *tables: str) -> str:
    """Return a short hash that changes whenever files in these tables are added, removed or rewritten."""
    fs = FileSystem(spark, data_dir)
    file_metadata = [
        (
            sorted(read_input(spark, data_dir, table).inputFiles()),
            fs.stamp(f"{data_dir}/{table}.parquet"),
        )
        for table in tables
    ]
    return hashlib.sha256(repr(file_metadata).encode()).hexdigest()[:16]
