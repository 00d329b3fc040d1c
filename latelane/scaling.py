"""Utilities for running jobs safely at scale: size-based join hints, checkpoints and bounded collects."""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterator
from concurrent.futures import ThreadPoolExecutor
from itertools import accumulate
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from latelane.functions.json_values import json_literal
from latelane.session import new_scratch_dir, get_shared_dir

BROADCAST_LIMIT_BYTES = 32 * 1024 * 1024
TASK_LIMIT_BYTES = 256 * 1024 * 1024
_BYTES_PER_FIELD = 16
# Skip the size scan when Spark's estimate exceeds the broadcast limit by this factor.
_SKIP_MEASUREMENT_FACTOR = 32


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize `rows` in the shared checkpoint directory, so the result survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_measured(
    rows: DataFrame, /, **measures: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint `rows` and return the result with the named aggregates, observed in the same pass."""
    observation = Observation()
    checkpointed_df = checkpoint(
        rows.observe(
            observation, *(value.alias(name) for name, value in measures.items())
        )
    )
    return checkpointed_df, observation.get


def checkpoint_as_parquet(rows: DataFrame, **write_options: str) -> DataFrame:
    """Checkpoint to Parquet. This resets Spark's size estimate, which iterative joins would square each iteration."""
    path = new_scratch_dir(rows.sparkSession)
    rows.write.options(**write_options).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def estimate_row_bytes(rows: DataFrame) -> Column:
    """Estimate each row's in-memory size, erring on the high side. Arrays and maps are not supported."""
    leaf_fields = [
        leaf
        for field in rows.schema
        for leaf in _iter_leaf_fields(F.col(field.name), field.dataType)
    ]
    lengths = [
        F.octet_length(col)
        for col, data_type in leaf_fields
        if isinstance(data_type, (StringType, BinaryType))
    ]
    return sum(
        map(F.zeroifnull, lengths),
        F.lit(_BYTES_PER_FIELD * (len(leaf_fields) + 1)).cast("long"),
    )


def _iter_leaf_fields(
    value: Column, kind: DataType
) -> Iterator[tuple[Column, DataType]]:
    if isinstance(kind, (ArrayType, MapType)):
        raise TypeError(f"The size of a {kind.simpleString()} cannot be measured.")
    if isinstance(kind, StructType):
        for field in kind:
            yield from _iter_leaf_fields(value[field.name], field.dataType)
    else:
        yield value, kind


def prevent_broadcast(rows: DataFrame) -> DataFrame:
    """Add a sort-merge hint so that a join side that grows with the data is never auto-broadcast.

    Spark estimates from compressed file sizes, which can make millions of rows look small.
    """
    return rows.hint("merge")


def measure_size_bytes(rows: DataFrame) -> int:
    """Sum `estimate_row_bytes` in one pass, or return Spark's estimate if it is far above the broadcast limit."""
    estimated_bytes = int(
        str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    if not can_broadcast(estimated_bytes // _SKIP_MEASUREMENT_FACTOR):
        return estimated_bytes
    return rows.agg(F.sum(estimate_row_bytes(rows))).first()[0] or 0


def can_broadcast(size_bytes: int | None) -> bool:
    """Return whether the measured size is within the broadcast limit."""
    return (size_bytes or 0) <= BROADCAST_LIMIT_BYTES


def with_join_hint(rows: DataFrame, size_bytes: int | None) -> DataFrame:
    """Add a join hint to the right side of a join based on its measured size.

    A small side is broadcast to avoid shuffling the left side. A larger one uses a sort-merge
    join, where adaptive query execution (AQE) splits skewed partitions.
    """
    return F.broadcast(rows) if can_broadcast(size_bytes) else prevent_broadcast(rows)


def as_lookup(rows: DataFrame) -> DataFrame:
    """Checkpoint `rows`, measure their size and apply `with_join_hint`.

    Spark's own estimate of an aggregated or exploded side can be off by orders of magnitude,
    and it does not split skewed partitions in a join that is fed directly by an aggregation.
    """
    checkpointed_df, metrics = checkpoint_measured(
        rows, size=F.sum(estimate_row_bytes(rows))
    )
    return with_join_hint(checkpointed_df, metrics["size"])


def spread(rows: DataFrame, *keys: str, source: DataFrame | None = None) -> DataFrame:
    """Repartition before expensive per-row work if `source` (default: `rows`) has fewer partitions than cores."""
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    num_partitions = (
        (rows if source is None else source).select().rdd.getNumPartitions()
    )
    return (
        rows.repartition(parallelism, *keys) if num_partitions < parallelism else rows
    )


def spread_by_size(rows: DataFrame, size_bytes: int, *keys: str) -> DataFrame:
    """Repartition `rows` by `keys`, splitting `size_bytes` into partitions of at most about `TASK_LIMIT_BYTES`.

    Spark sizes tasks by their compressed input, which is a poor predictor of memory usage.
    """
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(max(parallelism, size_bytes // TASK_LIMIT_BYTES + 1), *keys)


def collect_bounded(rows: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a small result, such as model terms, to the driver. Raise `ValueError` if it exceeds `limit` rows."""
    collected_rows = rows.limit(limit + 1).collect()
    if len(collected_rows) > limit:
        raise ValueError(f"Expected at most {limit} {description}, but there are more.")
    return collected_rows


def collect_columns(rows: DataFrame, limit: int, description: str) -> pa.Table:
    """Like `collect_bounded`, but return an Arrow table, which uses far less memory for numeric summaries."""
    arrow_table = rows.limit(limit + 1).toArrow()
    if len(arrow_table) > limit:
        raise ValueError(f"Expected at most {limit} {description}, but there are more.")
    return arrow_table


def map_concurrently(
    spark: SparkSession, action: Callable[[Any], Any], items: Collection
) -> list:
    """Apply `action` to a few independent items concurrently, so straggler tasks do not leave cores idle."""
    with ThreadPoolExecutor(max(len(items), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
    return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list:
    """Run independent `steps` with `map_concurrently` and return their results in input order."""
    return map_concurrently(spark, lambda step: step(), steps)


def numbered(ordered: DataFrame, name: str) -> DataFrame:
    """Add 1-based row numbers to sorted rows, avoiding the single-partition shuffle of a global window."""
    # The generated ID holds the partition ID in its upper bits and the row's index within it in the lower 33.
    indexed_df = checkpoint(ordered.withColumn(name, F.monotonically_increasing_id()))
    partition_id = F.shiftright(name, 33)
    row_index = F.col(name).bitwiseAND(2**33 - 1)
    row_counts = dict(sorted(indexed_df.groupBy(partition_id).count().collect()))
    offsets = json_literal(
        dict(zip(row_counts, accumulate(row_counts.values(), initial=1))),
        "map<string,long>",
    )
    return indexed_df.withColumn(name, offsets[partition_id.cast("string")] + row_index)
