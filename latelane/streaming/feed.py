"""Streaming jobs that ingest the live weather feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from latelane.functions.calendar import (
    MICROS_PER_HOUR,
    micros_between,
    utc_day,
    utc_midnight,
)
from latelane.operators import responses
from latelane.operators.live_weather import has_reading_key
from latelane.plans.increments import append_new_rows
from latelane.plans.weather_log import daily_log_table
from latelane.scaling import checkpoint
from latelane.schemas import HUB_RESPONSES_SCHEMA, READING_KEY, WEATHER_LOG_SCHEMA
from latelane.sources.tables import Table, day_partition, month_partition
from latelane.streaming.batches import (
    append_batch_idempotently,
    first_sightings,
    run_foreach_batch,
)

RESPONSE_LOG_SCHEMA = StructType(
    [HUB_RESPONSES_SCHEMA["response_id"], *WEATHER_LOG_SCHEMA]
)
HEALTH_COUNT_COLUMNS = ("responses", "failed", "landed_late")


def log_responses(responses_df: DataFrame, path: str) -> DataFrame:
    """Decode live responses and append the valid ones to the log at `path`, deduplicated by `response_id`.

    Rejected responses go to `<path>_rejects` with their rejection reason, also deduplicated.
    """
    log_table = daily_log_table(responses_df.sparkSession, path, RESPONSE_LOG_SCHEMA)

    def process_batch(batch_df: DataFrame, _label: str) -> None:
        decoded_df = checkpoint(responses.decode_live_responses(batch_df))
        rejected_df = responses.get_rejected_responses(decoded_df)
        rejects_table = Table(
            log_table.spark,
            f"{path}_rejects",
            rejected_df.schema,
            partition=month_partition(utc_day("fetched_at")),
        )
        append_new_rows(rejects_table, rejected_df, ["response_id"])
        append_new_rows(
            log_table, responses.extract_live_readings(decoded_df), ["response_id"]
        )

    run_foreach_batch(responses_df, log_table, process_batch)
    return log_table.read()


def append_new_readings(readings_df: DataFrame, path: str) -> DataFrame:
    """Append the first reading received for each city and timestamp to the log at `path`.

    Rows missing either key column go to `<path>_keyless`.
    """
    log_table = daily_log_table(readings_df.sparkSession, path)

    def process_batch(batch_df: DataFrame, label: str) -> None:
        append_batch_idempotently(
            f"{path}_keyless", batch_df.filter(~has_reading_key()), label
        )
        append_new_rows(log_table, batch_df.filter(has_reading_key()), READING_KEY)

    run_foreach_batch(readings_df, log_table, process_batch)
    return log_table.read()


def update_fetch_health(
    responses_df: DataFrame, path: str, window_days: int = 7, late_after_hours: int = 1
) -> DataFrame:
    """Update total, failed and late response counts per sliding window of `window_days`, aligned to UTC midnight."""
    response_flags_df = responses_df.select(
        "response_id",
        "fetched_at",
        (~F.col("status").eqNullSafe(200)).alias("failed"),
        (
            micros_between("fetched_at", "landed_at")
            > late_after_hours * MICROS_PER_HOUR
        ).alias("landed_late"),
    )

    def compute_partial_window_counts(df: DataFrame) -> DataFrame:
        """Pre-aggregate by day, so overlapping windows replicate one row per day rather than every response."""
        window = F.window("day", f"{window_days} days", "1 day")
        return (
            df.groupBy(utc_midnight(utc_day("fetched_at")).alias("day"))
            .agg(
                F.count("*").alias("responses"),
                *(F.count_if(name).alias(name) for name in HEALTH_COUNT_COLUMNS[1:]),
            )
            .select(
                window.start.alias("window_start"),
                window.end.alias("window_end"),
                *HEALTH_COUNT_COLUMNS,
            )
        )

    spark = responses_df.sparkSession
    ledger = Table(
        spark,
        f"{path}_ledger",
        response_flags_df.schema,
        partition=day_partition(utc_day("fetched_at")),
    )
    health_table = Table(
        spark, path, compute_partial_window_counts(response_flags_df).schema
    )

    def process_batch(batch_df: DataFrame, label: str) -> None:
        with first_sightings(ledger, batch_df.distinct(), ["response_id"]) as (
            new_df,
            _,
        ):
            if not health_table.has(label):
                grouped = (
                    health_table.read()
                    .unionByName(compute_partial_window_counts(new_df))
                    .groupBy("window_start", "window_end")
                )
                health_table.replace(
                    grouped.agg(
                        *(F.sum(name).alias(name) for name in HEALTH_COUNT_COLUMNS)
                    ),
                    label,
                )

    run_foreach_batch(response_flags_df, health_table, process_batch)
    return health_table.read()
