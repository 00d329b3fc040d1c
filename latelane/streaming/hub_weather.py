"""Streaming aggregations of hub readings: daily summaries, latest readings and bad weather spells."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from latelane.functions.aggregates import get_max_row_per_key
from latelane.functions.calendar import MICROS_PER_HOUR, micros_between, utc_day
from latelane.functions.weather import BAD_LIVE_CONDITIONS
from latelane.operators.live_weather import READING_VALUE_COLUMNS, has_reading_key
from latelane.plans.weather_log import daily_log_table
from latelane.schemas import READING_KEY, WEATHER_LOG_SCHEMA
from latelane.sources.tables import Table, day_partition, month_partition
from latelane.streaming.batches import (
    first_sightings,
    run_foreach_batch,
    upsert_streaming_aggregate,
)


def update_latest_readings(readings_df: DataFrame, path: str) -> DataFrame:
    """Upsert the latest reading for each city, breaking timestamp ties by the greatest values."""
    latest_df = get_max_row_per_key(
        readings_df.filter(has_reading_key()),
        ["city"],
        ["pulled_at_utc", *READING_VALUE_COLUMNS],
    )
    return upsert_streaming_aggregate(latest_df, path, ["city"])


def update_daily_summaries(readings_df: DataFrame, path: str) -> DataFrame:
    """Incrementally aggregate distinct readings by city and UTC day. Late readings update their day's summary."""
    spark = readings_df.sparkSession
    ledger = daily_log_table(spark, f"{path}_ledger")
    summary_table = Table(
        spark,
        path,
        _merge_daily_summaries(_to_daily_summaries(readings_df)).schema,
        partition=day_partition(F.col("pull_day")),
    )

    def process_batch(batch_df: DataFrame, label: str) -> None:
        with first_sightings(ledger, batch_df.distinct(), WEATHER_LOG_SCHEMA.names) as (
            new_df,
            affected_days,
        ):
            if not summary_table.has(label):
                summary_table.replace_partitions(
                    _merge_daily_summaries(
                        summary_table.read(affected_days).unionByName(
                            _to_daily_summaries(new_df)
                        )
                    ),
                    affected_days,
                    label,
                )

    run_foreach_batch(
        readings_df.filter(has_reading_key()), summary_table, process_batch
    )
    mean_temp = F.try_divide(F.col("temp_sum").cast("double"), "temp_readings").alias(
        "mean_temp_c"
    )
    return summary_table.read().select(
        "city",
        "pull_day",
        "readings",
        "min_temp_c",
        "max_temp_c",
        mean_temp,
        "max_wind_ms",
    )


def update_bad_weather_spells(
    readings_df: DataFrame, path: str, max_gap_hours: int = 36
) -> DataFrame:
    """Sessionize each city's rain, snow or thunder readings into spells with gaps under `max_gap_hours`.

    Spells are partitioned by end month. A batch can only extend or merge spells that end near
    or after its earliest reading, so earlier partitions are not rewritten.
    """
    spark = readings_df.sparkSession
    bad_weather_df = readings_df.filter(
        has_reading_key() & F.col("condition").isin(*BAD_LIVE_CONDITIONS)
    )
    bad_weather_df = bad_weather_df.select(
        *READING_KEY, (F.col("condition") == "Snow").alias("had_snow")
    )
    ledger = daily_log_table(
        spark, f"{path}_ledger", bad_weather_df.select(*READING_KEY).schema
    )
    spells_table = Table(
        spark,
        path,
        _to_spells(bad_weather_df, 0).schema,
        partition=month_partition(utc_day("spell_end")),
    )

    def process_batch(batch_df: DataFrame, label: str) -> None:
        with first_sightings(
            ledger, batch_df.select(*READING_KEY).distinct(), READING_KEY
        ) as (new_df, affected_days):
            if affected_days and not spells_table.has(label):
                lookback_start = date.fromisoformat(affected_days[0]) - timedelta(
                    days=1, hours=max_gap_hours
                )
                affected_months = [
                    month
                    for month in spells_table.partitions()
                    if month >= lookback_start.replace(day=1).isoformat()
                ]
                # A duplicate key does not increase the reading count, but its row may still set `had_snow`.
                intervals_df = _to_spells(
                    new_df.withColumn("had_snow", F.lit(False)), 1
                ).unionByName(_to_spells(batch_df, 0))
                merged_df = _merge_spells(
                    spells_table.read(affected_months).unionByName(intervals_df),
                    max_gap_hours,
                )
                spells_table.replace_partitions(merged_df, affected_months, label)

    run_foreach_batch(bad_weather_df, spells_table, process_batch)
    return spells_table.read()


def _to_daily_summaries(readings_df: DataFrame) -> DataFrame:
    """Convert each reading to a partial daily summary."""
    return readings_df.select(
        "city",
        utc_day("pulled_at_utc").alias("pull_day"),
        F.lit(1).alias("readings"),
        F.col("temp_c").isNotNull().cast("int").alias("temp_readings"),
        *(
            F.col("temp_c").alias(name)
            for name in ("temp_sum", "min_temp_c", "max_temp_c")
        ),
        F.col("wind_speed_ms").alias("max_wind_ms"),
    )


def _merge_daily_summaries(summaries_df: DataFrame) -> DataFrame:
    return summaries_df.groupBy("city", "pull_day").agg(
        *(F.sum(name).alias(name) for name in ("readings", "temp_readings")),
        F.sum("temp_sum").cast("decimal(18,2)").alias("temp_sum"),
        F.min("min_temp_c").alias("min_temp_c"),
        *(F.max(name).alias(name) for name in ("max_temp_c", "max_wind_ms")),
    )


def _to_spells(readings_df: DataFrame, reading_count: int) -> DataFrame:
    """Convert each reading to a zero-length spell with the given `reading_count`."""
    bounds = (
        F.col("pulled_at_utc").alias(name) for name in ("spell_start", "spell_end")
    )
    return readings_df.select(
        "city", *bounds, F.lit(reading_count).cast("long").alias("readings"), "had_snow"
    )


def _merge_spells(intervals_df: DataFrame, max_gap_hours: int) -> DataFrame:
    """Merge each city's intervals that overlap or are less than `max_gap_hours` apart.

    Intervals that start in the same time bucket of that length always share a spell and are pre-aggregated.
    The window function therefore sees at most one row per bucket, however often a city is polled.
    """
    max_gap_micros = max_gap_hours * MICROS_PER_HOUR
    aggregates = (
        F.min("spell_start").alias("spell_start"),
        F.max("spell_end").alias("spell_end"),
        F.sum("readings").alias("readings"),
        F.bool_or("had_snow").alias("had_snow"),
    )
    city_window = Window.partitionBy("city").orderBy("spell_start")
    max_previous_end = F.max("spell_end").over(
        city_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals_df.groupBy(
            "city", F.floor(F.unix_seconds("spell_start") / (3600 * max_gap_hours))
        )
        .agg(*aggregates)
        .withColumn(
            "follows_gap",
            micros_between(max_previous_end, "spell_start") >= max_gap_micros,
        )
        .withColumn("spell", F.count_if("follows_gap").over(city_window))
        .groupBy("city", "spell")
        .agg(*aggregates)
        .drop("spell")
    )
