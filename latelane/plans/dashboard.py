"""Analysis job: publish the seven standard dashboard reports."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from latelane.functions.aggregates import total
from latelane.functions.calendar import order_month
from latelane.functions.lateness import stored_line_metrics
from latelane.operators import reports
from latelane.operators.weather_effects import late_by_weather
from latelane.operators.weather_history import label_conditions
from latelane.plans import clean, load
from latelane.plans.result import JobResult, finish_job
from latelane.scaling import checkpoint, map_concurrently
from latelane.schemas import LANE_KEY
from latelane.sources.database import Database
from latelane.sources.landed_files import read_landed_files
from latelane.sources.publishing import publish
from latelane.sources.tables import Table
from latelane.sources.warehouse import Warehouse

REPORT_KEYS = ("report", *LANE_KEY, "category_name", "order_month", "weather_condition")
REPORT_MEASURES = (
    "total_shipments",
    "late_shipments",
    "on_time_pct",
    "late_pct",
    "avg_delay_days",
    "risk_score",
)


def refresh_from_files(
    exports_path: str,
    history: DataFrame,
    warehouse: Warehouse,
    out_dir: str,
    database: Database | None = None,
) -> JobResult:
    """Clean a directory of raw CSV exports, reload the tables and publish the dashboard reports.

    This is a full refresh, so the result depends only on the current files. If a relational
    `database` is given, it is loaded with the same two tables as the warehouse.
    """
    spark = warehouse.spark
    clean_result = clean.clean_exports(
        read_landed_files(spark, exports_path), out_dir, keep_typed=True
    )
    shipments = clean.typed_shipments_table(spark, out_dir).read()
    tables = {"shipments": shipments, "historical_weather": label_conditions(history)}

    def reload_table(name: str) -> load.Load:
        return load.load_rows(
            warehouse, load.LOAD_TARGETS[name], tables[name], f"{out_dir}/quarantine"
        )

    load_results = map_concurrently(spark, reload_table, tables)
    for name in tables if database else ():
        database.create_table(name, load.LOAD_TARGETS[name].schema)
        database.reload(name, warehouse.read(name))
    return finish_job(
        "dashboard",
        publish_loaded(warehouse, out_dir),
        cleaned=clean_result.figures["rows"],
        loads=load_results,
    )


def publish_loaded(warehouse: Warehouse, out_dir: str) -> DataFrame:
    """Publish the reports using only the warehouse tables, then read them back by name and return their union.

    Reports are registered in the warehouse's database. The source tables may come from an earlier session.
    """
    for name in ("shipments", "historical_weather"):
        warehouse.create_table(name, load.LOAD_TARGETS[name].schema)
    shipments = warehouse.read("shipments").withColumns(
        {"order_month": order_month(), **stored_line_metrics()}
    )
    report_tables = publish_reports(
        shipments,
        warehouse.read("historical_weather"),
        f"{out_dir}/reports",
        warehouse.database,
    )
    report_dfs = (
        warehouse.read(name)
        .withColumnRenamed("shipments_in_condition", "total_shipments")
        .withColumn("report", F.lit(name))
        for name in report_tables
    )
    return reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), report_dfs
    ).select(*REPORT_KEYS, *REPORT_MEASURES)


def publish_reports(
    shipments: DataFrame, history: DataFrame, out_dir: str, database: str | None = None
) -> dict[str, Table]:
    """Overwrite one table per report under `out_dir` and register each under a fixed name in the catalog's `database`.

    A DataFrame retains its file listing from read time, so all reports see the same snapshot of the
    inputs. Six of them share a single scan of the order lines; the weather report needs a second.
    """
    shipment_metrics = checkpoint(
        reports.tally(shipments, "order_month", *LANE_KEY, "category_name")
    )
    report_dfs = {
        "on_time_kpi": reports.on_time_kpi(shipment_metrics),
        "late_by_region": reports.late_by_region(shipment_metrics),
        "late_by_shipping_mode": reports.late_by_shipping_mode(shipment_metrics),
        "late_by_category_top15": reports.late_by_category(shipment_metrics),
        "monthly_late_trend": reports.monthly_late_trend(shipment_metrics),
        "risk_score": reports.risk_score(shipment_metrics),
        "late_by_weather": late_by_weather(shipments, history),
    }

    def publish_report(name: str) -> Table:
        return publish(report_dfs[name], f"{out_dir}/{name}", database=database)

    return dict(
        zip(
            report_dfs,
            map_concurrently(shipments.sparkSession, publish_report, report_dfs),
        )
    )


def compute_control_totals(report_tables: dict[str, Table]) -> DataFrame:
    """Read back each published report and return its row count and the number of order lines it covers."""

    def compute_totals(name: str, table: Table) -> DataFrame:
        volume_column = (
            "total_shipments"
            if "total_shipments" in table.schema.names
            else "shipments_in_condition"
        )
        return table.read().agg(
            F.lit(name).alias("report"),
            F.count("*").alias("row_count"),
            total(volume_column).alias("shipments_covered"),
        )

    return reduce(
        DataFrame.unionByName,
        (compute_totals(name, table) for name, table in report_tables.items()),
    )
