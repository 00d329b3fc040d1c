"""Parse, deduplicate, validate and query the log of live hub weather readings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from latelane.functions.aggregates import get_max_row_per_key, total
from latelane.functions.calendar import (
    MICROS_PER_HOUR,
    as_utc_instant,
    micros_between,
    utc_day,
)
from latelane.functions.parsing import parse_offset_timestamp, nullify_missing
from latelane.functions.weather import weather_condition
from latelane.operators.cleaning import conform
from latelane.scaling import (
    as_lookup,
    checkpoint,
    checkpoint_measured,
    prevent_broadcast,
)
from latelane.schemas import (
    HISTORICAL_WEATHER_SCHEMA,
    ORDERED_AT,
    READING_KEY,
    WEATHER_LOG_SCHEMA,
)
from latelane.sources.csv_files import UTF_8
from latelane.sources.landed_files import parse_text_records, with_headers

READING_VALUE_COLUMNS = tuple(
    name for name in WEATHER_LOG_SCHEMA.names if name not in READING_KEY
)


def has_reading_key() -> Column:
    """Return whether a log row has a non-null city and timestamp."""
    return F.col("city").isNotNull() & F.col("pulled_at_utc").isNotNull()


def parse_log_files(files: DataFrame) -> DataFrame:
    """Parse CSV log files into string records with their `file_id` and `line_number`."""
    return parse_text_records(
        with_headers(files, UTF_8), WEATHER_LOG_SCHEMA.names, UTF_8
    )


def get_records_missing_key(records: DataFrame) -> DataFrame:
    """Return the raw records from `parse_log_files` that lack a city or a parseable timestamp."""
    return records.filter(
        nullify_missing(F.col("city")).isNull()
        | parse_offset_timestamp(F.col("pulled_at_utc")).isNull()
    )


def get_latest_file_readings(records: DataFrame) -> DataFrame:
    """Cast `parse_log_files` records and deduplicate by city and time, keeping the highest (file_id, line_number)."""
    lineage_columns = ("file_id", "line_number")
    typed = conform(
        records,
        StructType(
            [*(records.schema[name] for name in lineage_columns), *WEATHER_LOG_SCHEMA]
        ),
    )
    return get_max_row_per_key(
        typed.filter(has_reading_key()), READING_KEY, lineage_columns
    ).drop(*lineage_columns)


def compact_log(log: DataFrame) -> DataFrame:
    """Deduplicate the log, counting each row's `copies` and flagging conflicting rows with the same key.

    Existing `copies` counts are preserved, so compaction is idempotent.
    """
    copies = F.coalesce("copies", F.lit(1)) if "copies" in log.columns else F.lit(1)
    deduplicated = log.groupBy(*WEATHER_LOG_SCHEMA.names).agg(
        F.sum(copies).alias("copies")
    )
    conflicts = (
        deduplicated.filter(has_reading_key())
        .groupBy(*READING_KEY)
        .agg((F.count("*") > 1).alias("is_conflict"))
        .filter("is_conflict")
    )
    return (
        deduplicated.join(as_lookup(conflicts), list(READING_KEY), "left")
        .fillna(False, "is_conflict")
        .select(*WEATHER_LOG_SCHEMA.names, "copies", "is_conflict")
    )


def hub_pull_completeness(hubs: DataFrame, log: DataFrame) -> DataFrame:
    """Report each hub's pulled, missed and rerun days and longest outage over the log's UTC date range."""
    city_days, day_range = checkpoint_measured(
        log.groupBy("city", utc_day("pulled_at_utc").alias("day"))
        .agg(
            F.min("pulled_at_utc").alias("first_pull"),
            F.max("pulled_at_utc").alias("last_pull"),
        )
        .filter(F.col("day").isNotNull()),
        **_day_range_aggs("day"),
    )
    start, end = _day_range_literals(day_range)
    gap_before = (
        F.datediff("day", F.lag("day").over(Window.partitionBy("city").orderBy("day")))
        - 1
    )
    pull_stats = (
        city_days.withColumn("gap", gap_before)
        .groupBy("city")
        .agg(
            F.count("*").cast("int").alias("days_pulled"),
            F.count_if(F.col("first_pull") < F.col("last_pull"))
            .cast("int")
            .alias("rerun_days"),
            F.max("gap").alias("inner_gap"),
            F.min("day").alias("first_day"),
            F.max("last_pull").alias("last_pull"),
        )
    )
    period_days = F.zeroifnull(F.datediff(end, start) + 1)
    gaps = (
        "inner_gap",
        F.datediff("first_day", start),
        F.datediff(end, utc_day("last_pull")),
    )
    return (
        hubs.join(prevent_broadcast(pull_stats), "city", "left")
        .fillna(0, ["days_pulled", "rerun_days"])
        .select(
            "city",
            "days_pulled",
            (period_days - F.col("days_pulled")).alias("days_missed"),
            "rerun_days",
            F.coalesce(F.greatest(*gaps), period_days).alias("longest_gap_days"),
            "last_pull",
        )
    )


def join_weather_as_of_order(
    order_lines: DataFrame, log: DataFrame, max_age_hours: int = 48
) -> DataFrame:
    """As-of join each order line to its city's latest reading, if at most `max_age_hours` old at order time.

    Readings and distinct order times are unioned into one timeline per city, partitioned by hour to
    avoid sorting a high-volume city in a single task. Each order gets the latest reading so far in
    its hour, or else one forward-filled from earlier hours. Order times are interpreted as UTC, and
    timestamp ties between readings are broken by highest temperature.
    """
    join_keys = ["order_city", "at"]
    order_lines = order_lines.withColumn("at", as_utc_instant(F.col(ORDERED_AT)))
    readings = log.select(
        F.col("city").alias("order_city"),
        F.col("pulled_at_utc").alias("at"),
        F.struct("pulled_at_utc", "temp_c", "condition").alias("reading"),
    )
    timeline = checkpoint(
        readings.unionByName(order_lines.select(*join_keys), allowMissingColumns=True)
        .dropna(subset=join_keys)
        .groupBy(*join_keys)
        .agg(
            F.max("reading").alias("reading"),
            F.bool_or(F.col("reading").isNull()).alias("has_order"),
        )
        .withColumn("hour", F.floor(F.unix_seconds("at") / 3600))
    )
    prior_hours_window = (
        Window.partitionBy("order_city")
        .orderBy("hour")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    forward_filled = (
        timeline.groupBy("order_city", "hour")
        .agg(F.max("reading").alias("reading"))
        .select(
            "order_city",
            "hour",
            F.max("reading").over(prior_hours_window).alias("reading"),
        )
    )
    # Forward-filled readings have a null `at`, so they sort first within their hour.
    hour_window = Window.partitionBy("order_city", "hour").orderBy(
        F.asc_nulls_first("at")
    )
    matched_readings = (
        timeline.unionByName(forward_filled, allowMissingColumns=True)
        .withColumn("reading", F.max("reading").over(hour_window))
        .filter(
            F.col("has_order")
            & (
                micros_between("reading.pulled_at_utc", "at")
                <= max_age_hours * MICROS_PER_HOUR
            )
        )
        .select(
            *join_keys, "reading.pulled_at_utc", "reading.condition", "reading.temp_c"
        )
    )
    return order_lines.join(as_lookup(matched_readings), join_keys, "left").drop("at")


def compare_with_archive(log: DataFrame, weather_history: DataFrame) -> DataFrame:
    """Return the pair count and mean absolute temperature difference per live and archived condition.

    Distinct rows are paired by city and date, but the pairs are never materialised. Temperatures from both
    sides are sorted together, and each live value's differences are derived from running counts and sums.
    """
    live, day_range = checkpoint_measured(
        log.filter(has_reading_key())
        .distinct()
        .groupBy(
            "city",
            utc_day("pulled_at_utc").alias("date"),
            "condition",
            F.col("temp_c").alias("temp"),
        )
        .agg(F.count("*").alias("live_rows")),
        **_day_range_aggs("date"),
    )
    group_keys = ["city", "date", "weather_condition"]
    archived = checkpoint(
        weather_history.select(*HISTORICAL_WEATHER_SCHEMA.names)
        .filter(F.col("date").between(*_day_range_literals(day_range)))
        .distinct()
        .withColumns(
            {"city": F.col("order_city"), "weather_condition": weather_condition()}
        )
        .groupBy(*group_keys, F.col("temp_mean_c").alias("temp"))
        .agg(
            F.count("*").alias("rows"),
            F.count("temp_mean_c").alias("known"),
            F.sum("temp_mean_c").alias("degrees"),
        )
        .dropna(subset=["city", "date"])
    )
    # The join fans out each aggregated live row once per archived condition on its date, at most seven times.
    merged = live.join(
        prevent_broadcast(archived.select(*group_keys).distinct()), ["city", "date"]
    ).unionByName(archived, True)
    running_window = (
        Window.partitionBy(*group_keys)
        .orderBy("temp")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def colder_minus_warmer(column: str) -> Column:
        return 2 * F.zeroifnull(F.sum(column).over(running_window)) - F.sum(
            column
        ).over(full_window)

    live_rows = F.col("live_rows")
    return (
        merged.select(
            F.col("condition").alias("live_condition"),
            "weather_condition",
            "live_rows",
            F.sum("rows").over(full_window).alias("partners"),
            F.when(F.col("temp").isNotNull(), F.sum("known").over(full_window)).alias(
                "compared"
            ),
            (
                F.col("temp") * colder_minus_warmer("known")
                - colder_minus_warmer("degrees")
            ).alias("gaps"),
        )
        .filter(live_rows.isNotNull())
        .groupBy("live_condition", "weather_condition")
        .agg(
            total(live_rows * F.col("partners")).alias("pair_count"),
            F.try_divide(
                F.sum(live_rows * F.col("gaps")).cast("double"),
                F.sum(live_rows * F.col("compared")),
            ).alias("mean_abs_temp_gap"),
        )
    )


def _day_range_aggs(column: str) -> dict[str, Column]:
    return {"first": F.min(F.unix_date(column)), "last": F.max(F.unix_date(column))}


def _day_range_literals(day_range: dict[str, int | None]) -> list[Column]:
    """Convert `_day_range_aggs` results to date literals, which enable file skipping in scans."""
    return [
        F.date_from_unix_date(F.lit(day_range[bound])) for bound in ("first", "last")
    ]
