"""Helpers for running `availableNow` streaming queries and writing micro-batches idempotently."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from latelane.plans.increments import null_safe_anti_join, find_new_rows
from latelane.scaling import checkpoint
from latelane.sources.tables import Table


def run_available_now(writer: DataStreamWriter, output_path: str) -> None:
    """Process all available input, then stop. The checkpoint is stored at `<output_path>_progress`."""
    writer.option("checkpointLocation", f"{output_path}_progress").trigger(
        availableNow=True
    ).start().awaitTermination()


def run_foreach_batch(
    stream_df: DataFrame,
    output_table: Table,
    batch_handler: Callable[[DataFrame, str], object],
    output_mode: str = "append",
) -> None:
    """Call `batch_handler` with each available micro-batch and a label that is stable across replays."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # The query ID is stored in the checkpoint, so labels never collide with those from a fresh checkpoint.
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        batch_handler(batch_df, f"{query_id}-{batch_id}")

    run_available_now(
        stream_df.writeStream.outputMode(output_mode).foreachBatch(process_batch),
        output_table.path,
    )


def append_batch_idempotently(path: str, rows: DataFrame, label: str) -> int:
    """Append to the unpartitioned table at `path` unless `label` is already committed; return the appended row count."""
    table = Table(rows.sparkSession, path, rows.schema)
    return 0 if table.has(label) else table.append(rows, label)["rows"]


def upsert_streaming_aggregate(
    updates_df: DataFrame, path: str, keys: Sequence[str]
) -> DataFrame:
    """Upsert each update of a streaming aggregate into the table at `path`, and return that table's rows."""
    table = Table(updates_df.sparkSession, path, updates_df.schema)

    def upsert(batch_df: DataFrame, _label: str) -> None:
        changed_df = checkpoint(batch_df)
        table.replace(
            changed_df.unionByName(null_safe_anti_join(table.read(), changed_df, keys))
        )

    run_foreach_batch(updates_df, table, upsert, "update")
    return table.read()


@contextmanager
def first_sightings(
    ledger: Table, rows: DataFrame, keys: Sequence[str]
) -> Iterator[tuple[DataFrame, list[str]]]:
    """Yield the rows whose keys are not yet in `ledger`, and the ledger partitions that `rows` affect.

    `rows` must already be deduplicated. The `with` block merges the new rows into its output with a
    labelled write; on exit they are appended to `ledger`. If the job fails in between, the replay
    finds the label, skips the output write and updates the ledger.
    """
    new_df, affected_partitions = find_new_rows(ledger, rows, keys)
    if ledger.exists():
        new_df = checkpoint(new_df)
    yield new_df, affected_partitions
    ledger.append(new_df)
