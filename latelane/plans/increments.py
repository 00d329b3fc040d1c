"""Idempotent incremental loads that append only rows missing from the target table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from latelane.scaling import prevent_broadcast
from latelane.sources.tables import Table


def null_safe_anti_join(
    df: DataFrame, existing_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of `df` whose `keys` are not in `existing_df`, treating nulls as equal.

    Existing keys are deduplicated first, so a heavily repeated key does not skew
    the shuffle.
    """
    existing_keys = (
        existing_df.select(*keys).distinct().toDF(*(f"seen_{key}" for key in keys))
    )
    return df.join(
        prevent_broadcast(existing_keys),
        [df[key].eqNullSafe(existing_keys[f"seen_{key}"]) for key in keys],
        "left_anti",
    )


def find_new_rows(
    table: Table, df: DataFrame, keys: Sequence[str], tidy: bool = True
) -> tuple[DataFrame, list[str]]:
    """Return the rows of `df` whose `keys` are not in the partitioned `table`, and the partitions `df` maps to.

    The keys must determine the partition. Only affected partitions are read, and with `tidy` their small
    files are periodically compacted, so cost scales with the incoming rows rather than the table's history.
    """
    df, affected_partitions = table.locate(df)
    if tidy:
        table.merge_small_writes(affected_partitions)
    return (
        null_safe_anti_join(df, table.read(affected_partitions), keys),
        affected_partitions,
    )


def append_new_rows(
    table: Table, df: DataFrame, keys: Sequence[str], tidy: bool = True
) -> int:
    """Deduplicate `df` on `keys`, append the rows whose keys are not in `table`, and return the number appended."""
    df = df.dropDuplicates(list(keys))
    if table.exists():
        df, _ = find_new_rows(table, df, keys, tidy)
    return table.append(df)["rows"]
