"""Helpers for building test inputs and comparing results."""

import math
import uuid
from datetime import datetime, timezone
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from latelane.schemas import INPUT_SCHEMAS, PROMISED_DAYS, ACTUAL_DAYS


def utc(*parts):
    return datetime(*parts, tzinfo=timezone.utc)


def make_order_line(real=None, promised=None, **columns):
    """Build an order line with the given actual and promised days. Unspecified columns are null."""
    return {ACTUAL_DAYS: real, PROMISED_DAYS: promised, **columns}


def _to_arrow_table(table, rows):
    return pa.Table.from_pylist(list(rows), to_arrow_schema(INPUT_SCHEMAS[table]))


def make_input_df(spark, table, rows):
    """Create a DataFrame from dicts using an input table's schema."""
    return spark.createDataFrame(_to_arrow_table(table, rows), INPUT_SCHEMAS[table])


def append_input_file(data_dir, table, rows):
    """Append rows to an input table as a new Parquet file."""
    table_dir = Path(data_dir) / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        _to_arrow_table(table, rows), table_dir / f"{uuid.uuid4().hex}.parquet"
    )


def write_inputs(data_dir, **tables):
    """Write all input tables to `data_dir` and return its path. Unspecified tables are empty."""
    for table in INPUT_SCHEMAS:
        append_input_file(data_dir, table, tables.get(table, []))
    return str(data_dir)


def read_rows(data_dir, table):
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def read_stored_table(path):
    """Return the rows from the latest completed write to a Parquet table."""
    return pq.read_table(max(Path(path).glob("*/_COMPLETE")).parent).to_pylist()


def run_sql(data_dir, statement):
    """Run a SQL statement against the input tables in DuckDB and return the rows as dicts."""
    with duckdb.connect() as connection:
        for table in INPUT_SCHEMAS:
            path = Path(data_dir) / f"{table}.parquet"
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table)
        result = connection.execute(statement)
        column_names = [column[0] for column in result.description]
        return [dict(zip(column_names, row)) for row in result.fetchall()]


def collect_rows(df):
    """Collect a DataFrame as dicts, returning TimestampType values as timezone-aware datetimes."""
    return df.toArrow().to_pylist()


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(timezone.utc)
    return value + 0 if isinstance(value, Decimal) else value


def _sort_key(row):
    non_float_values = [(v is None, v) for v in row if not isinstance(v, float)]
    return repr(non_float_values), [round(v, 6) for v in row if isinstance(v, float)]


def assert_same_rows(actual, expected, ordered=False, tolerance=1e-9):
    """Assert that a DataFrame has the same columns and rows as the expected dicts, including duplicates."""
    if expected:
        assert actual.columns == list(expected[0])
    actual_rows, expected_rows = (
        [tuple(map(_normalize_value, row.values())) for row in rows]
        for rows in (collect_rows(actual), expected)
    )
    if not ordered:
        actual_rows = sorted(actual_rows, key=_sort_key)
        expected_rows = sorted(expected_rows, key=_sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        for a, b in zip(actual_row, expected_row):
            is_close = (
                isinstance(a, float)
                and b is not None
                and math.isclose(a, b, rel_tol=tolerance, abs_tol=1e-9)
            )
            assert a == b or is_close, f"{actual_row} is not {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def get_physical_plan(df):
    """Return a DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def get_operator_row_counts(df, operator, metric="numOutputRows"):
    """Return the row count of each physical plan node named `operator`. Collect `df` first."""
    nodes = [df._jdf.queryExecution().executedPlan()]
    counts = []
    for node in nodes:
        name, children = node.nodeName(), node.children()
        nodes += map(children.apply, range(children.size()))
        if name == operator:
            counts.append(node.metrics().apply(metric).value())
        elif name == "AdaptiveSparkPlan":
            nodes.append(node.executedPlan())
        elif name.endswith("QueryStage"):
            nodes.append(node.plan())
    return counts
