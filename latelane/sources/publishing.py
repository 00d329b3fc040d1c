"""Stable references to outputs that other tools read.

Each run writes to a new directory, so a published output has two references that never change: a table name
in Spark's catalog, and a `_CURRENT` pointer file under its path, which holds the current directory's location.
"""

from __future__ import annotations

import logging
import re

from pyspark.sql import DataFrame

from latelane.sources.filesystem import FileSystem
from latelane.sources.tables import PARQUET, FileFormat, Table
from latelane.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

POINTER_FILE = "_CURRENT"


def publish(
    df: DataFrame,
    path: str,
    file_format: FileFormat = PARQUET,
    database: str | None = None,
) -> Table:
    """Overwrite the table at `path` with the rows and schema of `df`, and register the new version."""
    table = Table(df.sparkSession, path, df.schema, file_format)
    table.replace(df)
    register_current_version(table, database)
    return table


def register_current_version(table: Table, database: str | None = None) -> None:
    """Update the pointer file and catalog entry to the table's current version after an overwrite."""
    fs = FileSystem(table.spark, table.path)
    (current_dir,), (warehouse, name) = table.folders(), _resolve_catalog_entry(
        table, database
    )
    fs.rewrite_text(f"{table.path}/{POINTER_FILE}", fs.absolute(current_dir))
    warehouse.expose(name, table)
    log.info("Published %s as %s.", table.path, warehouse.qualified(name))


def get_qualified_name(table: Table, database: str | None = None) -> str:
    """Return the qualified SQL name, derived from the table's directory and `database` or the parent directory."""
    warehouse, name = _resolve_catalog_entry(table, database)
    return warehouse.qualified(name)


def _resolve_catalog_entry(table: Table, database: str | None) -> tuple[Warehouse, str]:
    parent, _, name = (
        FileSystem(table.spark, table.path).absolute(table.path).rpartition("/")
    )
    return Warehouse(table.spark, f"{parent}/", database), re.sub(
        r"\W", "_", name, flags=re.ASCII
    )
