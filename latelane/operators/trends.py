"""Late-rate trends, and checks that distinguish real changes from data gaps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from latelane.functions.aggregates import total
from latelane.functions.calendar import order_day, shift_month
from latelane.functions.lateness import MIN_VOLUME, has_day_counts, late_pct
from latelane.functions.ratios import percentage, percentage_point_diff, z_score
from latelane.operators.geocoding import order_date_bounds
from latelane.operators.reports import tally
from latelane.schemas import DAY_COUNT_COLUMNS, LANE_KEY, ORDERED_AT


def monthly_dip(shipments: DataFrame, margin: float = 1.5) -> DataFrame:
    """Return monthly late rates, flagging months at least `margin` percentage points below both adjacent months."""

    def value_at_offset(offset: int, column: str) -> Column:
        return F.max(F.when(F.col("step") == offset, F.col(column)))

    def exceeds_by_margin(adjacent_column: str) -> Column:
        return (
            percentage_point_diff(F.col(adjacent_column), F.col("late_pct")) >= margin
        )

    # Explode each month into its own group and both adjacent ones; `step` is its offset from the group's month.
    return (
        tally(_drop_null_order_dates(shipments), "order_month")
        .select("*", late_pct(), F.explode(F.lit([-1, 0, 1])).alias("step"))
        .groupBy(shift_month(F.col("order_month"), -F.col("step")).alias("order_month"))
        .agg(
            value_at_offset(0, "total_shipments").alias("total_shipments"),
            value_at_offset(0, "late_pct").alias("late_pct"),
            value_at_offset(-1, "late_pct").alias("prev_pct"),
            value_at_offset(1, "late_pct").alias("next_pct"),
        )
        .filter(F.col("total_shipments").isNotNull())
        .withColumn(
            "is_dip",
            F.coalesce(
                exceeds_by_margin("prev_pct") & exceeds_by_margin("next_pct"),
                F.lit(False),
            ),
        )
    )


def coverage_gaps(shipments: DataFrame) -> DataFrame:
    """Find single-month gaps, where a region has no order lines but has some in both adjacent months."""
    region_window = Window.partitionBy("order_region").orderBy("order_month")
    month = F.col("order_month")
    return (
        tally(
            _drop_null_order_dates(shipments).filter(F.col("order_region").isNotNull()),
            "order_region",
            "order_month",
        )
        .withColumns(
            {
                "resumes": F.lead(month).over(region_window),
                "next_n": F.lead("total_shipments").over(region_window),
            }
        )
        .filter(F.col("resumes") == shift_month(month, 2))
        .select(
            "order_region",
            shift_month(month, 1).alias("order_month"),
            F.col("total_shipments").alias("prev_n"),
            "next_n",
        )
    )


def mix_adjusted_trend(shipments: DataFrame) -> DataFrame:
    """Compare each month's late rate with the rate expected from its lane mix."""
    lane_window = Window.partitionBy(*LANE_KEY)
    baseline_rate = F.sum("late_shipments").over(lane_window) / F.sum(
        "total_shipments"
    ).over(lane_window)
    line_count = F.sum("total_shipments")
    return (
        tally(_drop_null_order_dates(shipments), "order_month", *LANE_KEY)
        .withColumn("expected_late", F.col("total_shipments") * baseline_rate)
        .groupBy("order_month")
        .agg(
            line_count.alias("total_shipments"),
            F.count_distinct("order_region").alias("regions"),
            (100 * F.sum("late_shipments") / line_count).alias("late_pct"),
            (100 * F.sum("expected_late") / line_count).alias("expected_pct"),
        )
        .withColumn("late_ratio", F.try_divide("late_pct", "expected_pct"))
    )


def rolling_late_rate(shipments: DataFrame, days: int = 28) -> DataFrame:
    """Compute the late rate per city and order date over the trailing `days` calendar days, including that date."""
    trailing_window = (
        Window.partitionBy("order_city").orderBy("day_number").rangeBetween(1 - days, 0)
    )
    total_column = f"shipments_{days}d"
    late_column = f"late_{days}d"
    return (
        tally(
            _drop_null_order_dates(shipments).filter(F.col("order_city").isNotNull()),
            "order_city",
            order_day().alias("order_day"),
        )
        .withColumn("day_number", F.unix_date("order_day"))
        .select(
            "order_city",
            "order_day",
            F.col("total_shipments").alias("day_shipments"),
            F.sum("total_shipments").over(trailing_window).alias(total_column),
            F.sum("late_shipments").over(trailing_window).alias(late_column),
        )
        .withColumn(f"late_pct_{days}d", percentage(late_column, total_column))
    )


def lane_surges(
    shipments: DataFrame,
    weeks: int = 12,
    min_z: float = 3.0,
    min_orders: int = MIN_VOLUME,
) -> DataFrame:
    """Find weeks in which a lane's late-order rate spikes above its baseline over the preceding `weeks`.

    Counts orders rather than order lines, since the lines of one order are late together and would
    cause false positives. The week and its baseline each need more than `min_orders` orders, and the
    increase must reach `min_z` in a two-proportion z-test.
    """
    baseline_window = (
        Window.partitionBy(*LANE_KEY).orderBy("day_number").rangeBetween(-7 * weeks, -1)
    )
    orders, late_orders, baseline_orders, baseline_late = map(
        F.col, ("orders", "late_orders", "usual_orders", "usual_late")
    )
    valid_lines = _drop_null_order_dates(shipments).filter(
        has_day_counts() & F.col("order_id").isNotNull()
    )
    return (
        tally(
            valid_lines,
            *LANE_KEY,
            F.trunc(order_day(), "week").alias("order_week"),
            "order_id",
        )
        .groupBy(*LANE_KEY, "order_week")
        .agg(
            F.count("*").alias("orders"),
            F.count_if(F.col("late_shipments") > 0).alias("late_orders"),
        )
        .withColumn("day_number", F.unix_date("order_week"))
        .withColumns(
            {
                "usual_orders": F.sum(orders).over(baseline_window),
                "usual_late": F.sum(late_orders).over(baseline_window),
            }
        )
        .filter(
            F.col("usual_orders").isNotNull()
            & (F.least(orders, baseline_orders) > min_orders)
        )
        .select(
            *LANE_KEY,
            "order_week",
            orders,
            percentage(late_orders, orders).alias("late_pct"),
            percentage(baseline_late, baseline_orders).alias("usual_pct"),
            z_score(late_orders, orders, baseline_late, baseline_orders).alias("z"),
        )
        .filter(F.col("z") >= min_z)
    )


def _drop_null_order_dates(shipments: DataFrame) -> DataFrame:
    return shipments.filter(F.col(ORDERED_AT).isNotNull())


def overdue_backlog(shipments: DataFrame) -> DataFrame:
    """Compute each lane's end-of-day backlog of open and overdue order lines over the order period.

    Uses running totals to avoid exploding each line into daily rows. A line emits at most three deltas:
    when it is ordered, becomes overdue and is delivered. Days with no open lines are omitted.
    """
    actual_days, promised_days = map(F.col, DAY_COUNT_COLUMNS)
    start_day = F.col("ordered")
    line_count = F.col("lines")
    sales = F.col("sales")
    measures = ("open_shipments", "overdue_shipments", "overdue_sales")

    def build_delta(day: Column, *amounts: Column | int) -> Column:
        return F.struct(
            day.alias("day"),
            *(F.lit(amount).alias(name) for amount, name in zip(amounts, measures)),
        )

    deltas = F.array(
        build_delta(start_day, line_count, 0, 0),
        F.when(
            promised_days < actual_days,
            build_delta(
                start_day + F.greatest(promised_days, F.lit(0)), 0, line_count, sales
            ),
        ),
        F.when(
            promised_days < actual_days,
            build_delta(start_day + actual_days, -line_count, -line_count, -sales),
        ).otherwise(build_delta(start_day + actual_days, -line_count, 0, 0)),
    )
    lane_window = Window.partitionBy(*LANE_KEY).orderBy("day")
    last_day = F.unix_date(order_date_bounds(shipments)["last"])
    return (
        shipments.filter(F.col(ORDERED_AT).isNotNull() & (actual_days > 0))
        .groupBy(
            *LANE_KEY,
            *DAY_COUNT_COLUMNS,
            F.unix_date(order_day()).cast("long").alias("ordered"),
        )
        .agg(F.count("*").alias("lines"), total("sales").alias("sales"))
        .select(*LANE_KEY, F.inline(deltas))
        .filter(F.col("day").isNotNull())
        .groupBy(*LANE_KEY, "day")
        .agg(*(F.sum(name).alias(name) for name in measures))
        .withColumns(
            {
                "next": F.lead("day").over(lane_window),
                **{name: F.sum(name).over(lane_window) for name in measures},
            }
        )
        .withColumn("until", F.least(F.col("next") - 1, last_day))
        .filter((F.col("open_shipments") > 0) & (F.col("day") <= F.col("until")))
        .withColumn("day", F.explode(F.sequence("day", "until")))
        .select(
            *LANE_KEY,
            F.date_from_unix_date(F.col("day").cast("int")).alias("backlog_day"),
            *measures,
        )
        .withColumn("overdue_sales", F.col("overdue_sales").cast("decimal(38,2)"))
    )
