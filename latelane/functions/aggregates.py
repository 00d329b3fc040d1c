"""General-purpose aggregates. All use partial aggregation before the shuffle, so they tolerate skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def total(value: Column | str, condition: Column | None = None) -> Column:
    """Sum `value` over the rows matching `condition`, returning 0 instead of null if there are none."""
    return F.coalesce(
        F.sum(value if condition is None else F.when(condition, _to_column(value))),
        F.lit(0),
    )


def most_frequent(value: Column | str, frequency_col: str) -> Column:
    """Return the non-null `value` with the highest `frequency_col`, breaking ties by the smallest value."""
    value = _to_column(value)
    return F.min(
        F.when(value.isNotNull(), F.struct(-F.col(frequency_col), value.alias("value")))
    )["value"]


def get_max_row_per_key(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the single highest row by `order_cols` for each key, with nulls ranked lowest.

    Unlike a `row_number` window, this avoids shuffling all of a key's rows to one partition and supports streaming.
    """
    other_cols = [name for name in df.columns if name not in (*keys, *order_cols)]
    max_df = df.groupBy(*keys).agg(
        F.max(F.struct(*order_cols, *other_cols)).alias("winner")
    )
    return max_df.select(*keys, "winner.*").select(*df.columns)


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value
