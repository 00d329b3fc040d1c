"""Jobs that maintain the live weather log: daily append, backfill and compaction."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from latelane.functions.calendar import utc_day, utc_midnight
from latelane.operators import live_weather, responses
from latelane.plans.increments import append_new_rows, find_new_rows
from latelane.plans.result import JobResult, finish_job
from latelane.scaling import as_lookup, checkpoint, prevent_broadcast, map_concurrently
from latelane.schemas import HUB_RESPONSES_SCHEMA, READING_KEY, WEATHER_LOG_SCHEMA
from latelane.sources.tables import CSV, Table, day_partition

log = logging.getLogger(__name__)

COMPACTED_LOG_SCHEMA = (
    StructType(list(WEATHER_LOG_SCHEMA))
    .add("copies", "long")
    .add("is_conflict", "boolean")
)
DECODED_RESPONSES_SCHEMA = StructType(
    [*HUB_RESPONSES_SCHEMA, *(f for f in WEATHER_LOG_SCHEMA if f.name != "city")]
).add("outcome", "string")


def daily_log_table(
    spark: SparkSession, path: str, schema: StructType = WEATHER_LOG_SCHEMA
) -> Table:
    """Return the Parquet table of readings, partitioned by the UTC date of `pulled_at_utc`."""
    return Table(spark, path, schema, partition=day_partition(utc_day("pulled_at_utc")))


def append_hub_weather(
    responses_df: DataFrame,
    hubs: DataFrame,
    out_dir: str,
    landed_before: date | None = None,
) -> JobResult:
    """Append valid, unprocessed hub responses to the CSV log, including late-arriving ones.

    New responses are decoded once into a ledger partitioned by day, then copied to the log or to `failed_pulls`.
    If a run stops between these steps, the next run completes it. `landed_before` sets an exclusive cutoff at
    midnight UTC on that date. A run with no valid responses appends nothing to the log.
    """
    spark = responses_df.sparkSession
    output_table = Table(spark, f"{out_dir}/hub_weather", WEATHER_LOG_SCHEMA, CSV)
    ledger = Table(
        spark,
        f"{out_dir}/hub_answers",
        DECODED_RESPONSES_SCHEMA,
        partition=day_partition(utc_day("fetched_at")),
    )
    if landed_before is not None:
        responses_df = responses_df.filter(
            F.col("landed_at") < utc_midnight(F.lit(landed_before))
        )
    keys_to_load = hubs.select("city")
    if ledger.exists():
        _apply_latest_ledger_write(ledger, output_table, f"{out_dir}/failed_pulls")
        new_responses, _ = find_new_rows(
            ledger,
            responses_df.select("response_id", "city", "fetched_at").distinct(),
            ["response_id"],
        )
        keys_to_load = new_responses.join(
            prevent_broadcast(keys_to_load), "city", "left_semi"
        ).select("response_id")
    ledger.append(
        responses.decode_live_responses(responses_df).join(
            as_lookup(keys_to_load), keys_to_load.columns, "left_semi"
        )
    )
    added_count, failed_count = _apply_latest_ledger_write(
        ledger, output_table, f"{out_dir}/failed_pulls"
    )
    return finish_job(
        "hub weather", output_table.read(), rows=added_count, failed=failed_count
    )


def _apply_latest_ledger_write(
    ledger: Table, output_table: Table, failed_path: str
) -> list[int]:
    """Idempotently append the readings and failures from the latest ledger write; return the rows added for each."""
    latest_write = ledger.latest_write()
    if not latest_write.is_append:
        return [0, 0]
    decoded_df = ledger.read_write(latest_write)
    label = str(latest_write.number)
    rejected_df = responses.get_rejected_responses(decoded_df)
    dfs_by_table = {
        output_table: responses.extract_live_readings(decoded_df),
        Table(ledger.spark, failed_path, rejected_df.schema): rejected_df,
    }

    def append_once(table: Table) -> int:
        return (
            0
            if table.has(label) or dfs_by_table[table].isEmpty()
            else table.append(dfs_by_table[table], label)["rows"]
        )

    return map_concurrently(ledger.spark, append_once, dfs_by_table)


def extract_file_readings(
    log_files: DataFrame, quarantine_path: str
) -> tuple[DataFrame, int]:
    """Return CSV log readings deduplicated by city and timestamp, and the count quarantined for missing either."""
    records = checkpoint(live_weather.parse_log_files(log_files))
    missing_key_df = live_weather.get_records_missing_key(records)
    quarantined_count = Table(
        log_files.sparkSession, quarantine_path, missing_key_df.schema
    ).replace(missing_key_df)["rows"]
    return live_weather.get_latest_file_readings(records), quarantined_count


def backfill(log_table: Table, log_files: DataFrame) -> JobResult:
    """Append missing readings from cumulative CSV log files to a `daily_log_table`, regardless of their age."""
    readings, quarantined_count = extract_file_readings(
        log_files, f"{log_table.path}_keyless_lines"
    )
    added_count = append_new_rows(log_table, readings, READING_KEY, tidy=False)
    return finish_job(
        "backfill",
        log_table.read(),
        rows_added=added_count,
        set_aside=quarantined_count,
    )


def compact(log_table: Table) -> JobResult:
    """Deduplicate and overwrite a log table. Readers see the previous version until the write completes."""
    compacted_table = Table(
        log_table.spark,
        log_table.path,
        COMPACTED_LOG_SCHEMA,
        partition=log_table.partition,
    )
    write_metrics = compacted_table.replace(
        live_weather.compact_log(compacted_table.read()),
        copies=F.sum("copies"),
        conflicts=F.count_if("is_conflict"),
    )
    return finish_job("compact", compacted_table.read(), **write_metrics)
