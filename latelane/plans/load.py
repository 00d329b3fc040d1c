"""Load job: load input CSV files into typed tables in the warehouse or a relational database."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from latelane.operators.cleaning import conform, overlong_columns
from latelane.scaling import run_concurrently, checkpoint_as_parquet, map_concurrently
from latelane.schemas import (
    CLEAN_SHIPMENTS_SCHEMA,
    LABELLED_WEATHER_SCHEMA,
    WEATHER_LOG_SCHEMA,
)
from latelane.sources.csv_files import read_csv
from latelane.sources.database import Database
from latelane.sources.filesystem import FileSystem
from latelane.sources.layout import sort_by_lookup_keys
from latelane.sources.tables import COMPACT_PARQUET, CSV, Table
from latelane.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

RELOAD, APPEND, SKIP = "reload", "append", "skip"


@dataclass(frozen=True)
class LoadTarget:
    """A target table's name, schema and load mode (reload or append)."""

    name: str
    schema: StructType
    action: str


# Shipments and history arrive as full snapshots, while the weather log is append-only.
LOAD_TARGETS = {
    target.name: target
    for target in (
        LoadTarget("shipments", CLEAN_SHIPMENTS_SCHEMA, RELOAD),
        LoadTarget("weather_log", WEATHER_LOG_SCHEMA, APPEND),
        LoadTarget("historical_weather", LABELLED_WEATHER_SCHEMA, RELOAD),
    )
}


@dataclass(frozen=True)
class Load:
    """The action taken and row counts for a single table load."""

    table_name: str
    action: str
    rows_loaded: int = 0
    rows_refused: int = 0


def create_tables(store: Warehouse | Database) -> None:
    """Create the three target tables if they do not exist."""
    for target in LOAD_TARGETS.values():
        store.create_table(target.name, target.schema)


def load_rows(
    store: Warehouse | Database,
    target: LoadTarget,
    rows: DataFrame,
    quarantine_dir: str,
) -> Load:
    """Load typed `rows`, creating the table if needed. Warehouse loads are sorted by lookup key.

    Strings over the length limit are never truncated. Their rows are quarantined, with the offending
    column names, before existing data is modified. `rows` is read more than once, so
    parsed text should be staged as Parquet first.
    """
    checked_rows = rows.select(
        *target.schema.names, overlong_columns(target.schema).alias("too_long")
    )
    quarantine_table = Table(
        rows.sparkSession, f"{quarantine_dir}/{target.name}", checked_rows.schema
    )
    write_quarantine = (
        quarantine_table.replace if target.action == RELOAD else quarantine_table.append
    )
    write_target = store.reload if target.action == RELOAD else store.append
    _, rejected_count = run_concurrently(
        rows.sparkSession,
        lambda: store.create_table(target.name, target.schema),
        lambda: write_quarantine(checked_rows.filter(F.col("too_long") != ""))["rows"],
    )
    valid_rows = checked_rows.filter(F.col("too_long") == "").drop("too_long")
    loaded_count = write_target(
        target.name,
        (
            sort_by_lookup_keys(target.name, valid_rows)
            if isinstance(store, Warehouse)
            else valid_rows
        ),
    )
    log.info(
        "%s %s: %d rows loaded, %d set aside.",
        target.action,
        target.name,
        loaded_count,
        rejected_count,
    )
    return Load(target.name, target.action, loaded_count, rejected_count)


def load_all(
    store: Warehouse | Database,
    input_paths: Mapping[str, str],
    quarantine_dir: str,
    multiline: bool = False,
) -> list[Load]:
    """Load each table from its path in `input_paths`, skipping tables with no input.

    A path can be a UTF-8 CSV file with a header, a directory of such files, or another job's CSV output.
    Columns are matched by name, and missing columns are filled with nulls.
    """

    def load_table(target: LoadTarget) -> Load:
        records = _read_load_input(store.spark, input_paths.get(target.name), multiline)
        if records is None:
            log.warning("There is no input for %s, so it stays as it is.", target.name)
            return Load(target.name, SKIP)
        typed_rows = checkpoint_as_parquet(
            conform(records, target.schema, fractions=True),
            **COMPACT_PARQUET.write_options,
        )
        return load_rows(store, target, typed_rows, quarantine_dir)

    create_tables(store)
    # Concurrent changes to a relational database's catalog can deadlock, so load its tables sequentially.
    if isinstance(store, Database):
        return [load_table(target) for target in LOAD_TARGETS.values()]
    return map_concurrently(store.spark, load_table, LOAD_TARGETS.values())


def _read_load_input(
    spark: SparkSession, path: str | None, multiline: bool
) -> DataFrame | None:
    """Read the CSV records at `path` as strings, or return None if the input is missing or has no header."""
    if path is None or not FileSystem(spark, path).exists(path):
        return None
    job_output_dirs = Table(spark, path, StructType(), CSV).folders()
    records = read_csv(
        spark, job_output_dirs or path, multiline=multiline or bool(job_output_dirs)
    )
    return records if records.columns else None
