"""Analyses of how lateness relates to weather at the destination.

Order lines match weather on exact city and order date. Duplicate keys on either side fan out,
as in a regular join. Only `join_weather` returns the row-level join. The analyses either broadcast
the history when it is small enough, or pre-aggregate both sides by city and date, so that
high-volume cities do not skew the join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from latelane.functions.aggregates import total
from latelane.functions.calendar import order_day
from latelane.functions.lateness import (
    MIN_VOLUME,
    LATENESS_METRICS,
    avg_delay_days,
    delay,
    has_day_counts,
    late_pct,
    line_metrics,
)
from latelane.functions.ratios import percentage, wide, z_score
from latelane.functions.weather import (
    BAD_CONDITIONS,
    CLEAR,
    CONDITIONS,
    weather_condition,
)
from latelane.operators.cleaning import with_lateness
from latelane.operators.reports import tally
from latelane.operators.weather_history import READING_COLUMNS, label_conditions
from latelane.scaling import (
    can_broadcast,
    prevent_broadcast,
    with_join_hint,
    measure_size_bytes,
)
from latelane.schemas import CITY_DAY_KEY, ORDERED_AT, PROMISED_DAYS


def join_weather(shipments: DataFrame, history: DataFrame) -> DataFrame:
    """Inner join order lines to weather on city and order date, dropping lines without a match.

    The history is broadcast if it is small enough. Otherwise both sides enter the join directly from a
    shuffle, so adaptive query execution can split skewed partitions.
    """
    order_lines = with_lateness(shipments).withColumn("date", order_day())
    weather = with_join_hint(label_conditions(history), measure_size_bytes(history))
    return order_lines.join(weather, list(CITY_DAY_KEY)).select(
        "order_id",
        ORDERED_AT,
        "order_city",
        "shipping_mode",
        "is_late",
        "delay_days",
        *READING_COLUMNS,
        "weather_condition",
    )


def aggregate_by_city_day(shipments: DataFrame, *keys: Column | str) -> DataFrame:
    """Aggregate lateness metrics by city, order `date` and any additional keys."""
    return tally(shipments, "order_city", order_day().alias("date"), *keys)


def aggregate_by_weather(
    shipments: DataFrame, history: DataFrame, *keys: str, counted: Column | None = None
) -> DataFrame:
    """Aggregate lateness metrics by `keys` and `weather_condition`, with the join semantics of `join_weather`.

    The optional `counted` predicate selects the order lines that count towards `total_shipments`.
    """
    history = history.select(*CITY_DAY_KEY, "weather_code")
    size_bytes = measure_size_bytes(history)
    missing_metrics = {
        name: value
        for name, value in line_metrics().items()
        if name not in shipments.columns
    }
    shipment_metrics = shipments.withColumns({"date": order_day(), **missing_metrics})
    if counted is not None:
        shipment_metrics = shipment_metrics.withColumn(
            "total_shipments", counted.cast("long")
        )
    if not can_broadcast(size_bytes):
        shipment_metrics = tally(
            shipment_metrics,
            *CITY_DAY_KEY,
            *(key for key in keys if key not in CITY_DAY_KEY),
        )
    return (
        shipment_metrics.join(
            with_join_hint(_count_conditions(history), size_bytes), list(CITY_DAY_KEY)
        )
        .withColumns({name: F.col(name) * F.col("rows") for name in LATENESS_METRICS})
        .transform(tally, *keys, "weather_condition")
    )


def late_by_weather(shipments: DataFrame, history: DataFrame) -> DataFrame:
    """Compute the late rate and mean delay per weather condition, highest late rate first.

    By this report's established definition, the denominator counts only lines with an order id, while
    the numerator counts all late lines. The rate can therefore exceed 100%.
    """
    return (
        aggregate_by_weather(shipments, history, counted=F.col("order_id").isNotNull())
        .select(
            "weather_condition",
            F.col("total_shipments").alias("shipments_in_condition"),
            late_pct(),
            avg_delay_days(),
        )
        .transform(worst_weather_first)
    )


def worst_weather_first(report: DataFrame) -> DataFrame:
    """Sort a `late_by_weather` report by late rate descending, nulls first, then by condition."""
    return report.orderBy(F.desc_nulls_first("late_pct"), "weather_condition")


def coverage_by_city(shipments: DataFrame, history: DataFrame) -> DataFrame:
    """Count `lines` per city, split into `no_key`, `matched` and `unmatched`, and flag cities present in `history`."""
    line_keys = shipments.select(
        "order_city", order_day().alias("date"), F.lit(True).alias("is_line")
    )
    weather_keys = history.select(*CITY_DAY_KEY, F.lit(False).alias("is_line"))
    has_key = F.col("order_city").isNotNull() & F.col("date").isNotNull()
    has_weather = F.col("has_weather")
    return (
        line_keys.unionByName(weather_keys)
        .groupBy(*CITY_DAY_KEY)
        .agg(
            F.count_if("is_line").alias("lines"),
            F.bool_or(~F.col("is_line")).alias("has_weather"),
        )
        .groupBy("order_city")
        .agg(
            F.bool_or(has_weather).alias("is_known"),
            total("lines").alias("lines"),
            total("lines", ~has_key).alias("no_key"),
            total("lines", has_key & has_weather).alias("matched"),
            total("lines", has_key & ~has_weather).alias("unmatched"),
            F.min(F.when(~has_weather, F.col("date"))).alias("first_unmatched"),
            F.max(F.when(~has_weather, F.col("date"))).alias("last_unmatched"),
        )
    )


def next_weather_requests(
    shipments: DataFrame,
    history: DataFrame,
    geocoded_cities: DataFrame,
    max_requests: int = 100,
) -> DataFrame:
    """Return up to `max_requests` archive requests, one per geocoded city, that cover the most unmatched order lines."""
    return (
        coverage_by_city(shipments, history)
        .filter(F.col("unmatched") > 0)
        .join(prevent_broadcast(geocoded_cities), "order_city")
        .select(
            *geocoded_cities.columns,
            F.col("first_unmatched").alias("start_date"),
            F.col("last_unmatched").alias("end_date"),
            F.col("unmatched").alias("lines_gained"),
        )
        .orderBy(F.desc("lines_gained"), "order_city")
        .limit(max_requests)
    )


def weather_coverage(shipments: DataFrame, history: DataFrame) -> DataFrame:
    """Return a single-row summary of order lines matched to weather, with unmatched counts by reason."""
    is_known = F.col("is_known")
    return coverage_by_city(shipments, history).agg(
        total("lines").alias("total_shipments"),
        total("matched").alias("matched"),
        percentage(total("matched"), total("lines")).alias("matched_pct"),
        total("no_key").alias("no_key"),
        total("unmatched", ~is_known).alias("city_absent"),
        total("unmatched", is_known).alias("day_absent"),
    )


def weather_significance(
    shipments: DataFrame,
    history: DataFrame,
    baseline: str = CLEAR,
    min_sample_size: int = MIN_VOLUME,
) -> DataFrame:
    """Compare each condition's late rate with that of `baseline` using a pooled two-proportion z-test."""
    n, late, baseline_n, baseline_late = map(
        F.col, ("total_shipments", "late_shipments", "base_total", "base_late")
    )
    condition_metrics = aggregate_by_weather(shipments, history)
    return _with_baseline_counts(condition_metrics, baseline).select(
        "weather_condition",
        n.alias("n"),
        (100 * (late / n - baseline_late / baseline_n)).alias("diff_pct"),
        z_score(late, n, baseline_late, baseline_n).alias("z"),
        (n < min_sample_size).alias("small_sample"),
    )


def weather_adjusted_odds(
    shipments: DataFrame, history: DataFrame, baseline: str = CLEAR
) -> DataFrame:
    """Compute each condition's Mantel-Haenszel odds ratio of lateness against `baseline`, stratified by city and mode."""
    stratum_keys = ("order_city", "shipping_mode")
    condition_metrics = aggregate_by_weather(shipments, history, *stratum_keys)
    n, late, baseline_n, baseline_late = map(
        F.col, ("total_shipments", "late_shipments", "base_total", "base_late")
    )
    is_comparable = baseline_n.isNotNull() & F.col("shipping_mode").isNotNull()
    concordant = total(
        late / (n + baseline_n) * (baseline_n - baseline_late), is_comparable
    )
    discordant = total((n - late) / (n + baseline_n) * baseline_late, is_comparable)
    return (
        _with_baseline_counts(condition_metrics, baseline, *stratum_keys)
        .filter(F.col("weather_condition") != baseline)
        .groupBy("weather_condition")
        .agg(
            F.count_if(is_comparable).alias("strata"),
            F.try_divide(concordant, discordant).alias("odds_ratio"),
        )
    )


def promise_window_weather(shipments: DataFrame, history: DataFrame) -> DataFrame:
    """Compute the late rate by shipping mode and number of bad-weather days from order to promised delivery.

    Includes only order lines with weather for the entire window. Running totals per city reduce a
    window of any length to two lookups, one at each end.
    """
    city_window = Window.partitionBy("order_city").orderBy("day")
    running_totals = (
        history.dropna(subset=list(CITY_DAY_KEY))
        .groupBy("order_city", F.unix_date("date").cast("long").alias("day"))
        .agg(
            F.max(weather_condition().isin(*BAD_CONDITIONS).cast("int")).alias("is_bad")
        )
        .withColumns(
            {
                "rank": F.row_number().over(city_window),
                "bad_so_far": F.sum("is_bad").over(city_window),
            }
        )
    )
    # Gaps and islands: day number minus rank is constant within a run of consecutive days.
    island_days = running_totals.select(
        "order_city",
        "day",
        (F.col("day") - F.col("rank")).alias("stretch"),
        "is_bad",
        "bad_so_far",
    )
    window_starts = island_days.select(
        "order_city",
        "day",
        "stretch",
        (F.col("bad_so_far") - F.col("is_bad")).alias("bad_before"),
    )
    delivery_windows = (
        aggregate_by_city_day(
            shipments.filter(F.col(PROMISED_DAYS) >= 0), "shipping_mode", PROMISED_DAYS
        )
        .withColumn("day", F.unix_date("date").cast("long"))
        .join(prevent_broadcast(window_starts), ["order_city", "day"])
        .withColumn("day", F.col("day") + F.col(PROMISED_DAYS))
        .join(prevent_broadcast(island_days), ["order_city", "day", "stretch"])
    )
    bad_days = (F.col("bad_so_far") - F.col("bad_before")).cast("int").alias("bad_days")
    return tally(delivery_windows, "shipping_mode", bad_days).select(
        "shipping_mode", "bad_days", "total_shipments", late_pct()
    )


def weather_delay_correlation(
    shipments: DataFrame, history: DataFrame, min_volume: int = MIN_VOLUME
) -> DataFrame:
    """Compute each city's correlation of delay with precipitation and temperature, and the slope in days per mm.

    The required sums factor into one partial aggregate per join side. They are stored as whole-number
    decimals so that zero variance is detected exactly.
    """
    delay_days = delay().cast("decimal(10,0)")
    precipitation, temperature = (
        (F.col(name) * 100).cast("decimal(8,0)")
        for name in ("precipitation_mm", "temp_mean_c")
    )
    line_sums = (
        shipments.filter(has_day_counts())
        .groupBy("order_city", order_day().alias("date"))
        .agg(F.count("*").alias("lines"), *_power_sums(days=delay_days))
    )
    weather_sums = (
        history.dropna(subset=["precipitation_mm", "temp_mean_c"])
        .groupBy(*CITY_DAY_KEY)
        .agg(
            F.count("*").alias("readings"),
            *_power_sums(rain=precipitation, heat=temperature),
        )
    )
    products = {
        "n": ("lines", "readings"),
        **{name: (name, "readings") for name in ("days", "days_days")},
        **{
            name: ("lines", name) for name in ("rain", "rain_rain", "heat", "heat_heat")
        },
        **{f"days_{name}": ("days", name) for name in ("rain", "heat")},
    }
    city_sums = (
        line_sums.join(prevent_broadcast(weather_sums), list(CITY_DAY_KEY))
        .groupBy("order_city")
        .agg(
            *(
                F.sum(wide(left) * wide(right)).alias(name)
                for name, (left, right) in products.items()
            )
        )
        .filter(F.col("n") > min_volume)
    )

    def correlate_with_delay(reading: str) -> Column:
        denominator = F.sqrt(_co_moment("days", "days") * _co_moment(reading, reading))
        return F.try_divide(_co_moment("days", reading), denominator)

    return city_sums.select(
        "order_city",
        F.col("n").cast("long").alias("n"),
        correlate_with_delay("rain").alias("precipitation_corr"),
        correlate_with_delay("heat").alias("temp_corr"),
        F.try_divide(
            100 * _co_moment("days", "rain"), _co_moment("rain", "rain")
        ).alias("days_per_mm"),
    )


def _count_conditions(history: DataFrame) -> DataFrame:
    """Count weather `rows` per city, date and condition.

    Groups by city and date only, so a downstream join can reuse that shuffle.
    """
    counts = (
        F.struct(
            F.lit(name).alias("weather_condition"),
            F.count_if(F.col("weather_condition") == name).alias("rows"),
        )
        for name in CONDITIONS
    )
    return (
        label_conditions(history)
        .groupBy(*CITY_DAY_KEY)
        .agg(F.array(*counts).alias("counts"))
        .select(*CITY_DAY_KEY, F.inline("counts"))
        .filter(F.col("rows") > 0)
    )


def _with_baseline_counts(
    condition_metrics: DataFrame, baseline: str, *stratum_keys: str
) -> DataFrame:
    """Add the `baseline` condition's counts to each row in its stratum. Expects one row per stratum and condition."""
    is_baseline = F.col("weather_condition") == baseline
    stratum_window = Window.partitionBy(*stratum_keys)
    return condition_metrics.withColumns(
        {
            "base_total": F.max(F.when(is_baseline, F.col("total_shipments"))).over(
                stratum_window
            ),
            "base_late": F.max(F.when(is_baseline, F.col("late_shipments"))).over(
                stratum_window
            ),
        }
    )


def _power_sums(**columns: Column) -> list[Column]:
    """Return two aggregates for each column `v`: its sum as `v` and its sum of squares as `v_v`."""
    return [
        aggregate
        for name, column in columns.items()
        for aggregate in (
            F.sum(column).alias(name),
            F.sum(column * column).alias(f"{name}_{name}"),
        )
    ]


def _co_moment(x: str, y: str) -> Column:
    """Return the covariance times `n` squared, using exact decimals up to 38 digits and doubles on overflow."""
    n, sum_x, sum_y, sum_xy = map(F.col, ("n", x, y, f"{x}_{y}"))
    exact = F.try_subtract(F.try_multiply(n, sum_xy), F.try_multiply(sum_x, sum_y))
    return F.coalesce(
        exact.cast("double"), n.cast("double") * sum_xy - sum_x.cast("double") * sum_y
    )
