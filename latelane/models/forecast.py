"""Forecast daily late order line volume per shipping mode."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from latelane.functions.aggregates import total
from latelane.functions.calendar import order_day, ordered_before
from latelane.functions.lateness import MIN_VOLUME
from latelane.operators.reports import tally

LEVEL_WEEKS = 4
PROFILE_WEEKS = 52
# Pseudocount of late lines added to each weekday to smooth the profile of low-volume modes.
PROFILE_PRIOR_WEIGHT = 200
NUM_BACKTESTS = 6


def late_volume_forecast(
    shipments: DataFrame,
    start: date,
    horizon_days: int = 28,
    min_volume: int = MIN_VOLUME,
) -> DataFrame:
    """Return forecast and actual late line counts per mode and day for `horizon_days` from `start`.

    Two candidate models are compared. The flat model repeats the mean of the last four weeks. The seasonal
    model distributes their median weekly total using the last year's weekday medians, so it tracks sustained
    growth but is robust to outliers. Each mode uses the model with the lower backtest error before `start`.
    """
    offset = F.col("offset")
    origin = F.col("origin")
    step = F.col("step")
    late = F.col("late_shipments")
    in_lookback = offset >= -(7 * PROFILE_WEEKS + NUM_BACKTESTS * horizon_days)
    eligible = shipments.filter(
        ordered_before(start + timedelta(horizon_days))
        & F.col("shipping_mode").isNotNull()
    )
    origins = (
        tally(
            eligible,
            "shipping_mode",
            F.datediff(order_day(), F.lit(start)).alias("offset"),
        )
        .groupBy("shipping_mode")
        .agg(
            total("total_shipments", offset < 0).alias("history"),
            F.min(offset).alias("first"),
            F.map_from_entries(
                F.collect_list(F.when(in_lookback, F.struct(offset, late)))
            ).alias("counts"),
        )
        .filter(F.col("history") > min_volume)
        .withColumn(
            "origin",
            F.explode(
                F.lit([-fold * horizon_days for fold in range(NUM_BACKTESTS + 1)])
            ),
        )
        .withColumn(
            "weeks",
            F.least(F.floor((origin - F.col("first")) / 7), F.lit(PROFILE_WEEKS)).cast(
                "int"
            ),
        )
        .filter((origin == 0) | (F.col("weeks") >= LEVEL_WEEKS))
    )
    daily = _with_candidate_forecasts(origins).withColumn(
        "step", F.explode(F.sequence(F.lit(0), F.lit(horizon_days - 1)))
    )
    actual = _late_count_at(origin + step)
    flat = F.col("flat")
    seasonal = F.col("seasonal")[step % 7]
    gain = F.when(origin < 0, F.abs(flat - actual) - F.abs(seasonal - actual))
    daily = daily.select(
        "shipping_mode",
        origin,
        step,
        flat,
        seasonal.alias("seasonal"),
        actual.alias("actual_late"),
        gain.alias("gain"),
    )
    best_forecast = F.when(
        F.sum("gain").over(Window.partitionBy("shipping_mode")) > 0, F.col("seasonal")
    ).otherwise(flat)
    return (
        daily.withColumn("forecast_late", best_forecast)
        .filter(origin == 0)
        .select(
            "shipping_mode",
            F.date_add(F.lit(start), step).alias("order_day"),
            "actual_late",
            "forecast_late",
        )
    )


def _with_candidate_forecasts(origins: DataFrame) -> DataFrame:
    """Add the `flat` forecast and a seven-day `seasonal` forecast, using only data before `origin`."""
    weekdays = F.sequence(F.lit(0), F.lit(6))
    weeks = F.greatest("weeks", F.lit(1))

    def late_count(weeks_ago: Column, weekday: Column) -> Column:
        return _late_count_at(F.col("origin") - 7 * weeks_ago + weekday)

    def smoothed_weekday_weight(weekday: Column) -> Column:
        counts = F.transform(
            F.sequence(F.lit(1), weeks),
            lambda weeks_ago: late_count(weeks_ago, weekday),
        )
        return _array_median(counts) * weeks + PROFILE_PRIOR_WEIGHT

    def week_total(weeks_ago: Column) -> Column:
        return _array_sum(
            F.transform(weekdays, lambda weekday: late_count(weeks_ago, weekday))
        )

    recent = F.col("recent")
    profile = F.col("profile")
    seasonal = F.transform(
        profile, lambda weight: _array_median(recent) * weight / _array_sum(profile)
    )
    return (
        origins.withColumn(
            "recent", F.transform(F.sequence(F.lit(1), F.lit(LEVEL_WEEKS)), week_total)
        )
        .withColumn("profile", F.transform(weekdays, smoothed_weekday_weight))
        .withColumns(
            {"flat": _array_sum(recent) / (7 * LEVEL_WEEKS), "seasonal": seasonal}
        )
    )


def _late_count_at(offset: Column) -> Column:
    return F.zeroifnull(F.try_element_at("counts", offset))


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, value: acc + value)


def _array_median(values: Column) -> Column:
    sorted_values = F.sort_array(values)
    size = F.size(values)
    return (
        sorted_values[F.shiftright(size - 1, 1)] + sorted_values[F.shiftright(size, 1)]
    ) / 2
