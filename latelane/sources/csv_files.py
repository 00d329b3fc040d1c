"""Read CSV files that share a header using Spark's splittable CSV source."""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from latelane.functions.names import tidy_name

LATIN_1 = "ISO-8859-1"
UTF_8 = "UTF-8"

# Quotes are escaped by doubling, backslashes are literal and whitespace is preserved.
CSV_DIALECT = {
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# Hadoop's local file system writes a checksum next to each file, so reads fail after a manual edit.
NO_CHECKSUM_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


def normalize_column_names(df: DataFrame) -> DataFrame:
    """Normalize all column names. Raise `ValueError` if the normalized names collide."""
    return df.toDF(*_normalize_header(df.columns))


def read_csv(
    spark: SparkSession,
    paths: str | list[str],
    encoding: str = UTF_8,
    multiline: bool = False,
) -> DataFrame:
    """Read CSV files with headers as string columns with normalized names. Unused columns are pruned.

    A mismatched header fails the read instead of misaligning columns; use `landed_files` for
    files with differing headers. `multiline` allows line breaks inside quoted fields,
    but prevents splitting a file across tasks.
    """
    options = {**CSV_DIALECT, "encoding": encoding, "multiLine": multiline}
    header = [
        field or "" for field in spark.read.options(**options).csv(paths).first() or ()
    ]
    _normalize_header(header)
    schema = StructType([StructField(field, StringType()) for field in header])
    return normalize_column_names(
        spark.read.options(**options).csv(
            paths, schema, header=True, enforceSchema=False
        )
    )


def _normalize_header(header: Sequence[str]) -> list[str]:
    names = [tidy_name(field) for field in header]
    duplicates = sorted(name for name, count in Counter(names).items() if count > 1)
    if duplicates:
        raise ValueError(
            f"Several columns would get the same name: {', '.join(duplicates)}."
        )
    return names
