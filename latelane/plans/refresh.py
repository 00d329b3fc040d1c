"""The whole sequence from raw inputs to the published reports, restartable at every stage."""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from latelane.operators.weather_effects import worst_weather_first
from latelane.plans import clean, dashboard, enrich, load
from latelane.plans.increments import null_safe_anti_join
from latelane.plans.result import JobResult, finish_job
from latelane.plans.weather_log import extract_file_readings
from latelane.scaling import checkpoint, checkpoint_measured, map_concurrently
from latelane.schemas import READING_KEY
from latelane.sources.filesystem import FileSystem
from latelane.sources.inputs import compute_input_fingerprint, read_input
from latelane.sources.tables import Table
from latelane.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

INPUTS = (
    "shipment_exports",
    "geocode_responses",
    "archive_responses",
    "weather_log_files",
)
REPORT_COLUMNS = "weather_condition string, shipments_in_condition bigint, late_pct double, avg_delay_days double"


class FullRefresh:
    """Clean, geocode, build the history, load the warehouse and publish the standing reports.

    Each stage reads only inputs and stored outputs, and leaves a note with its row count when it
    is done. A run with the same `run_id` skips those stages. By default the id is a fingerprint of
    the input files, so a restart resumes and new input starts afresh. Stages that do not depend on
    each other run side by side.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        out_dir: str,
        run_id: str | None = None,
        database: str | None = None,
    ):
        self.spark = spark
        self.data_dir = data_dir
        self.out_dir = out_dir
        self.run_id = run_id or compute_input_fingerprint(spark, data_dir, *INPUTS)
        self.warehouse = Warehouse(spark, f"{out_dir}/warehouse", database)
        self.weather_report = Table(
            spark,
            f"{out_dir}/reports/late_by_weather",
            StructType.fromDDL(REPORT_COLUMNS),
        )

    def run(self) -> JobResult:
        """Run the unfinished stages; return the weather report and every stage's row count."""
        load.create_tables(self.warehouse)
        files = FileSystem(self.spark, self.out_dir)
        notes = self._notes_folder(files)

        def in_turn(stages: list[Callable[[], int]]) -> dict[str, int]:
            for stage in stages:
                if files.exists(note := f"{notes}/{stage.__name__}"):
                    log.info("Stage %s is done already.", stage.__name__)
                else:
                    files.write_text(note, str(stage()))
            return {
                stage.__name__: int(files.read_text(f"{notes}/{stage.__name__}"))
                for stage in stages
            }

        counts = in_turn([self.clean])
        branches = (
            [self.geocode, self.history, self.load_history],
            [self.load_shipments],
            [self.load_log],
        )
        for branch in map_concurrently(self.spark, in_turn, branches):
            counts |= branch
        counts |= in_turn([self.report])
        return finish_job(
            "full refresh", worst_weather_first(self.weather_report.read()), **counts
        )

    def clean(self) -> int:
        return clean.clean_exports(
            self._input("shipment_exports"), self.out_dir, keep_typed=True
        ).figures["rows"]

    def geocode(self) -> int:
        answers = self._input("geocode_responses")
        return enrich.geocode_top_cities(
            self._cleaned(), answers, self.out_dir
        ).figures["rows"]

    def history(self) -> int:
        return enrich.build_history(
            self._cleaned(), self._input("archive_responses"), self.out_dir
        ).figures["rows"]

    def load_shipments(self) -> int:
        return self._load("shipments", self._cleaned())

    def load_history(self) -> int:
        history = enrich.weather_history_table(self.spark, self.out_dir)
        return (
            self._load("historical_weather", checkpoint(history.read()))
            if history.exists()
            else 0
        )

    def load_log(self) -> int:
        """The log files are cumulative, so only readings that the table lacks are appended."""
        readings, _ = extract_file_readings(
            self._input("weather_log_files"), f"{self.out_dir}/keyless_log_lines"
        )
        pulled = F.col("pulled_at_utc")
        readings, found = checkpoint_measured(
            readings, earliest=F.min(F.unix_micros(pulled))
        )
        recent = self.warehouse.read("weather_log").filter(
            pulled >= F.timestamp_micros(F.lit(found["earliest"] or 0))
        )
        return self._load(
            "weather_log",
            checkpoint(null_safe_anti_join(readings, recent, READING_KEY)),
        )

    def report(self) -> int:
        shipments = self.warehouse.read("shipments")
        history = self.warehouse.read("historical_weather")
        dashboard.publish_reports(
            shipments, history, f"{self.out_dir}/reports", self.warehouse.database
        )
        return self.weather_report.read().count()

    def _notes_folder(self, files: FileSystem) -> str:
        """Only the latest run can be resumed, because any run after it has replaced its outputs."""
        runs = files.children(f"{self.out_dir}/runs")
        resumable = runs and runs[-1].partition("-")[2] == self.run_id
        folder = f"{self.out_dir}/runs/" + (
            runs[-1] if resumable else f"{len(runs) + 1:06d}-{self.run_id}"
        )
        files.make_folder(folder)
        return folder

    def _input(self, table: str) -> DataFrame:
        return read_input(self.spark, self.data_dir, table)

    def _cleaned(self) -> DataFrame:
        return clean.typed_shipments_table(self.spark, self.out_dir).read()

    def _load(self, name: str, rows: DataFrame) -> int:
        return load.load_rows(
            self.warehouse, load.LOAD_TARGETS[name], rows, f"{self.out_dir}/quarantine"
        ).rows_loaded
