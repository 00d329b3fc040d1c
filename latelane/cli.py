"""Command-line interface. Run with `python -m latelane`, or `spark-submit latelane/__main__.py` on a cluster."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import date
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from latelane.plans import clean, dashboard, load
from latelane.queries.catalog import get_entry_points
from latelane.schemas import HISTORICAL_WEATHER_SCHEMA
from latelane.session import build_session
from latelane.sources.database import Database
from latelane.sources.landed_files import read_landed_files
from latelane.sources.publishing import publish
from latelane.sources.tables import CSV, PARQUET
from latelane.sources.warehouse import Warehouse

FORMATS = {"parquet": PARQUET, "csv": CSV}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a CLI command, creating a SparkSession if none is provided."""
    parser = argparse.ArgumentParser(
        "latelane", description="Late-delivery analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    _add_file_commands(subparsers)
    _add_query_commands(subparsers, get_entry_points())
    _execute_command(parser, argv, spark)


def run_queries(program: str, queries: Mapping[str, Callable[..., DataFrame]]) -> None:
    """Run the CLI for custom query functions that take a SparkSession and an input directory."""
    parser = argparse.ArgumentParser(program)
    _add_query_commands(
        parser.add_subparsers(dest="command", required=True, metavar="COMMAND"), queries
    )
    _execute_command(parser, None, None)


def _execute_command(
    parser: argparse.ArgumentParser,
    argv: Sequence[str] | None,
    spark: SparkSession | None,
) -> None:
    options = vars(parser.parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("latelane").setLevel(logging.INFO)
    name = options.pop("command")
    handler = options.pop("run")
    handler(spark or build_session(f"{parser.prog} {name}"), **options)


def _add_subcommand(
    subparsers: argparse.Action,
    name: str,
    handler: Callable,
    doc_source: Callable | None = None,
):
    description = inspect.getdoc(doc_source or handler).replace("%", "%%")
    subparser = subparsers.add_parser(
        name, help=description.splitlines()[0], description=description
    )
    subparser.set_defaults(run=handler)
    return subparser


def _add_file_commands(subparsers: argparse.Action) -> None:
    clean_parser = _add_subcommand(subparsers, "clean_files", _clean_files)
    clean_parser.add_argument("path", help="a Latin-1 CSV file, or a folder of them")
    clean_parser.add_argument("--out-dir", required=True)
    clean_parser.add_argument(
        "--mixed-headers", action="store_true", help="read each file by its own header"
    )
    clean_parser.add_argument(
        "--multiline",
        action="store_true",
        help="allow line breaks inside quoted fields",
    )

    load_parser = _add_subcommand(subparsers, "load_files", _load_files)
    for name in load.LOAD_TARGETS:
        load_parser.add_argument(
            _to_cli_flag(name), metavar="CSV", help=f"the hand-off for the table {name}"
        )
    load_parser.add_argument(
        "--multiline",
        action="store_true",
        help="allow line breaks inside quoted fields",
    )

    publish_parser = _add_subcommand(subparsers, "publish_loaded", _publish_reports)

    pipeline_parser = _add_subcommand(
        subparsers, "files_to_dashboard", _run_file_pipeline
    )
    pipeline_parser.add_argument(
        "path", help="a folder of Latin-1 CSV exports, each with its own header"
    )
    pipeline_parser.add_argument(
        "history", help="the daily weather history, as Parquet"
    )

    for subparser in (load_parser, publish_parser, pipeline_parser):
        subparser.add_argument(
            "--out-dir",
            required=True,
            help="holds the warehouse, the quarantine and the reports",
        )
        subparser.add_argument("--database", help="the warehouse's name in the catalog")
    for subparser in (load_parser, pipeline_parser):
        subparser.add_argument(
            "--jdbc-url", help="the address of a relational database to load"
        )
        subparser.add_argument(
            "--jdbc-properties",
            metavar="JSON_FILE",
            help="connection settings, such as the password",
        )


def _add_query_commands(
    subparsers: argparse.Action, queries: Mapping[str, Callable[..., DataFrame]]
) -> None:
    for name, query in queries.items():
        subparser = _add_subcommand(subparsers, name, partial(_run_query, query), query)
        subparser.add_argument("data_dir", help="the folder of input tables")
        for param in list(inspect.signature(query).parameters.values())[2:]:
            subparser.add_argument(
                _to_cli_flag(param.name),
                default=param.default,
                **_infer_argument_kwargs(param.default),
            )
        subparser.add_argument(
            "--save",
            metavar="PATH",
            help="store the result instead of showing its first rows",
        )
        subparser.add_argument("--save-format", choices=FORMATS, default="parquet")


def _to_cli_flag(name: str) -> str:
    return "--" + name.replace("_", "-")


def _infer_argument_kwargs(default: object) -> dict:
    """Infer the `add_argument` keyword arguments from a parameter's default value."""
    if default is None:
        return {}
    help_kwargs = {"help": "default: %(default)s"}
    if isinstance(default, bool):
        return {"action": argparse.BooleanOptionalAction}
    if isinstance(default, tuple):
        return {"nargs": "+", **help_kwargs}
    return {
        "type": date.fromisoformat if isinstance(default, date) else type(default),
        **help_kwargs,
    }


def _run_query(
    query: Callable[..., DataFrame],
    spark: SparkSession,
    data_dir: str,
    save: str | None,
    save_format: str,
    **options,
) -> None:
    result_df = query(spark, data_dir, **options)
    if save:
        print(*publish(result_df, save, FORMATS[save_format]).folders())
    else:
        result_df.show(50, truncate=False)


def _clean_files(
    spark: SparkSession, path: str, out_dir: str, mixed_headers: bool, multiline: bool
) -> None:
    """Clean raw CSV exports on disk into `shipments_clean`."""
    if mixed_headers:
        clean.clean_exports(read_landed_files(spark, path), out_dir)
    else:
        clean.clean_csv(spark, path, out_dir, multiline)


def _load_files(
    spark: SparkSession,
    out_dir: str,
    multiline: bool,
    database: str | None,
    jdbc_url: str | None,
    jdbc_properties: str | None,
    **handoffs: str | None,
) -> None:
    """Load hand-off CSV files into the three typed tables; tables without a file are left unchanged.

    If a JDBC URL is given, load into that database instead of the warehouse.
    """
    store = _build_jdbc_database(spark, jdbc_url, jdbc_properties) or Warehouse(
        spark, f"{out_dir}/warehouse", database
    )
    load.load_all(store, handoffs, f"{out_dir}/quarantine", multiline)


def _publish_reports(spark: SparkSession, out_dir: str, database: str | None) -> None:
    """Publish the seven dashboard reports from previously loaded warehouse tables."""
    dashboard.publish_loaded(
        Warehouse(spark, f"{out_dir}/warehouse", database), out_dir
    )


def _run_file_pipeline(
    spark: SparkSession,
    path: str,
    history: str,
    out_dir: str,
    database: str | None,
    jdbc_url: str | None,
    jdbc_properties: str | None,
) -> None:
    """Clean raw CSV exports on disk, reload the typed tables and publish the seven dashboard reports."""
    weather_df = spark.read.schema(HISTORICAL_WEATHER_SCHEMA).parquet(history)
    warehouse = Warehouse(spark, f"{out_dir}/warehouse", database)
    dashboard.refresh_from_files(
        path,
        weather_df,
        warehouse,
        out_dir,
        _build_jdbc_database(spark, jdbc_url, jdbc_properties),
    )


def _build_jdbc_database(
    spark: SparkSession, url: str | None, properties_file: str | None
) -> Database | None:
    properties = (
        json.loads(Path(properties_file).read_text()) if properties_file else None
    )
    return Database(spark, url, properties) if url else None
