"""Build daily city weather history from archive responses, upsert revisions and find gaps."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from latelane.functions.aggregates import get_max_row_per_key
from latelane.functions.weather import weather_condition
from latelane.operators.geocoding import order_date_bounds
from latelane.operators.responses import explode_archive_days
from latelane.scaling import as_lookup, prevent_broadcast
from latelane.schemas import (
    CITY_DAY_KEY,
    HISTORICAL_WEATHER_SCHEMA,
    LABELLED_WEATHER_SCHEMA,
)

READING_COLUMNS = ("precipitation_mm", "temp_mean_c", "weather_code")


def label_conditions(history: DataFrame) -> DataFrame:
    """Add each day's `weather_condition`."""
    return history.withColumn("weather_condition", weather_condition())


def union_batches(*batches: DataFrame) -> DataFrame:
    """Label daily weather batches and union them by column name, without deduplicating."""
    return reduce(
        DataFrame.unionByName,
        (label_conditions(b).select(*LABELLED_WEATHER_SCHEMA.names) for b in batches),
    )


def get_latest_daily_weather(validated_responses: DataFrame) -> DataFrame:
    """Return the latest record per city and valid date from validated archive responses.

    Records are ranked by fetch time, then response id, then position in the response, all descending.
    """
    daily_weather = (
        explode_archive_days(validated_responses)
        .drop("weather_condition")
        .filter(F.col("date").isNotNull())
    )
    return get_max_row_per_key(
        daily_weather, CITY_DAY_KEY, ["fetched_at", "response_id", "position"]
    ).select(*HISTORICAL_WEATHER_SCHEMA.names)


def build_order_period_history(
    validated_responses: DataFrame, shipments: DataFrame
) -> DataFrame:
    """Filter the output of `get_latest_daily_weather` to the order period and label its conditions."""
    return (
        get_latest_daily_weather(validated_responses)
        .withColumn("period", order_date_bounds(shipments))
        .filter(F.col("date").between(F.col("period.first"), F.col("period.last")))
        .drop("period")
        .transform(label_conditions)
    )


def merge_history_revisions(history: DataFrame, revisions: DataFrame) -> DataFrame:
    """Upsert `revisions`, which must have one row per city and date, into `history`.

    A revision replaces all existing rows with the same key. `action` records whether a row was `kept`,
    `updated` or `inserted`. `revisions` is read twice, so checkpoint it if it is expensive to compute.
    """
    keys = list(CITY_DAY_KEY)
    history = history.select(*HISTORICAL_WEATHER_SCHEMA.names)
    unchanged_rows = history.join(
        as_lookup(revisions.select(*keys)), keys, "left_anti"
    ).withColumn("action", F.lit("kept"))
    existing_keys = (
        history.select(*keys).distinct().withColumn("action", F.lit("updated"))
    )
    return unchanged_rows.unionByName(
        revisions.join(prevent_broadcast(existing_keys), keys, "left").fillna(
            "inserted", "action"
        )
    )


def find_missing_date_ranges(history: DataFrame, shipments: DataFrame) -> DataFrame:
    """Find ranges of consecutive missing dates within the order period for each city in `history`."""
    period_start = F.col("period.first")
    period_end = F.col("period.last")
    day = F.col("day")
    day_before_start = F.date_sub(period_start, 1)
    # Map out-of-range rows to the day before the period, so a city with no in-range rows is still reported.
    covered_days = (
        history.filter(F.col("order_city").isNotNull())
        .withColumn("period", order_date_bounds(shipments))
        .select(
            "order_city",
            F.when(F.col("date").between(period_start, period_end), F.col("date"))
            .otherwise(day_before_start)
            .alias("day"),
        )
        .distinct()
        .withColumn("period", order_date_bounds(shipments))
    )
    city_window = Window.partitionBy("order_city").orderBy("day")
    boundary_columns = {
        "previous": F.coalesce(F.lag(day).over(city_window), day_before_start),
        "is_final": F.lead(day).over(city_window).isNull(),
    }
    gap_before = F.struct(
        F.date_add("previous", 1).alias("start_date"),
        F.date_sub(day, 1).alias("end_date"),
    )
    gap_at_end = F.when(
        F.col("is_final"),
        F.struct(F.date_add(day, 1).alias("start_date"), period_end.alias("end_date")),
    )
    return (
        covered_days.withColumns(boundary_columns)
        .select("order_city", F.inline(F.array(gap_before, gap_at_end)))
        .withColumn("missing_days", F.datediff("end_date", "start_date") + 1)
        .filter(F.col("missing_days") > 0)
    )
