"""Parse CSV files stored in a binary column, using each file's own header.

Upstream producers may reorder, rename or omit columns, but Spark's CSV source applies one header
to all files. This module resolves column positions once per file and splits lines with built-in
expressions. Each record is a single line terminated by LF or CRLF.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from latelane.functions.names import tidy_header
from latelane.scaling import spread
from latelane.sources.csv_files import UTF_8

# Matches a comma and the next field. Possessive quantifiers avoid a stack overflow on long quoted fields.
_CSV_FIELD_PATTERN = r',((?:"[^"]*+(?:""[^"]*+)*+"?)?+[^,]*+)'


def read_landed_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the files under `path` as binary content, one row per file. Each file is limited to 2 GB."""
    return (
        spark.read.format("binaryFile")
        .load(path)
        .select(
            F.xxhash64("path").alias("file_id"),
            F.substring_index("path", "/", -1).alias("file_name"),
            F.col("modificationTime").alias("landed_at"),
            "content",
        )
    )


def with_headers(files: DataFrame, encoding: str) -> DataFrame:
    """Add each file's `header` fields and their normalized `names`. Both arrays are empty for an empty file."""
    first_line = F.substring_index(F.col("content").cast("string"), "\n", 1).cast(
        "binary"
    )
    line = F.col("header_line")
    header = F.when(line == "", F.array().cast("array<string>")).otherwise(
        F.transform(split_fields(line), unquote)
    )
    return (
        files.withColumn(
            "header_line", _strip_carriage_return(_decode(first_line, encoding))
        )
        .withColumn("header", header)
        .withColumn("names", F.transform("header", tidy_header))
        .drop("header_line")
    )


def explode_data_lines(
    files: DataFrame, encoding: str, *passthrough_cols: str
) -> DataFrame:
    """Return one row per non-empty data line, with `file_id`, `line_number` and the still-quoted `fields`.

    The header is line 1. Columns in `passthrough_cols` are copied to every line of their file.
    """
    indexed_line = F.posexplode(
        F.split(_decode(F.col("content"), encoding), "\n")
    ).alias("index", "line")
    lines = files.select("file_id", *passthrough_cols, indexed_line).filter(
        (F.col("index") > 0) & ~F.col("line").isin("", "\r")
    )
    fields = split_fields(_strip_carriage_return(F.col("line")))
    return spread(lines, "file_id", "index", source=files).select(
        "file_id",
        *passthrough_cols,
        (F.col("index") + 1).alias("line_number"),
        fields.alias("fields"),
    )


def parse_text_records(
    files: DataFrame, columns: Sequence[str], encoding: str
) -> DataFrame:
    """Parse each data line into `file_id`, `line_number` and the requested `columns` as strings.

    `files` must come from `with_headers`. Columns missing from a file or a short line are null.
    """
    names = F.array(*map(F.lit, columns))
    positions = F.transform(
        names, lambda name: (F.array_position("names", name) - 1).cast("int")
    )
    lines = explode_data_lines(
        files.withColumn("positions", positions), encoding, "positions"
    )
    selected_cols = [
        unquote(F.get("fields", F.col("positions")[i])).alias(name)
        for i, name in enumerate(columns)
    ]
    return lines.select("file_id", "line_number", *selected_cols)


def split_fields(line: Column) -> Column:
    """Split a CSV line into fields, preserving their quotes."""
    quoted_split = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(_CSV_FIELD_PATTERN), 1
    )
    return F.when(line.contains('"'), quoted_split).otherwise(F.split(line, ","))


def unquote(field: Column) -> Column:
    """Strip the enclosing quotes from a CSV field and unescape doubled quotes."""
    return F.when(
        field.startswith('"'), F.regexp_replace(field, r'\A"|"("?)', "$1")
    ).otherwise(field)


def _strip_carriage_return(line: Column) -> Column:
    return F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(line)


def _decode(content: Column, encoding: str) -> Column:
    """Decode bytes to a string. Invalid UTF-8 produces replacement characters instead of failing the job."""
    return (
        F.make_valid_utf8(content.cast("string"))
        if encoding == UTF_8
        else F.decode(content, encoding)
    )
