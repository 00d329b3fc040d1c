"""Tests for operator thresholds and tie-breaking, using inputs small enough to verify by hand."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from latelane.operators import (
    cleaning,
    geocoding,
    live_weather,
    promises,
    reports,
    risk,
    segments,
    trends,
)
from latelane.operators.weather_effects import late_by_weather
from latelane.schemas import ORDERED_AT, ACTUAL_DAYS, SHIPMENTS_SCHEMA, SHIPPED_AT
from tests.support import make_input_df, make_order_line, collect_rows, utc


@pytest.fixture
def lines(spark):
    return lambda rows: make_input_df(spark, "shipments", rows)


def collect_by_key(df, key_col, value_col):
    return {row[key_col]: row[value_col] for row in collect_rows(df)}


def make_late_and_on_time_lines(late, on_time, **fields):
    return [make_order_line(2, 1, **fields)] * late + [
        make_order_line(1, 1, **fields)
    ] * on_time


def test_risk_score_requires_more_than_thirty_lines_per_lane_and_is_uncapped(lines):
    rows = (
        [make_order_line(2, 1, order_region="too small")] * 30
        + [make_order_line(2, 1, order_region="one day")] * 31
        + [make_order_line(21, 1, order_region="twenty days")] * 31
        + [make_order_line(order_region="unknown")] * 31
        + [
            make_order_line(actual_days, 1, order_region="gaps")
            for actual_days in (3, 1, None, None)
        ]
        * 10
    )
    scores = collect_by_key(
        reports.risk_score(lines(rows)), "order_region", "risk_score"
    )
    assert list(scores.items()) == [
        ("unknown", None),
        ("twenty days", 130.0),
        ("one day", 73.0),
        ("gaps", 20.5),
    ]


def test_top_n_breaks_ties_by_ascending_name(lines):
    df = lines(
        [
            make_order_line(2, 1, category_name=name, order_city=name)
            for name in (None, "b", "Z", "É", "a")
        ]
    )
    assert [
        row.category_name for row in reports.late_by_category(df, top=3).collect()
    ] == ["Z", "a", "b"]
    assert [row.order_city for row in geocoding.top_cities(df, top=9).collect()] == [
        "Z",
        "a",
        "b",
        "É",
    ]


def test_weather_report_volume_excludes_null_order_ids(spark, lines):
    day = {ORDERED_AT: datetime(2024, 1, 1, 23, 59)}
    rows = [
        make_order_line(2, 1, order_id=order_id, order_city=city, **day)
        for order_id, city in zip((1, None, None), "AAB")
    ]
    history = [
        dict(order_city=city, date=date(2024, 1, 1), weather_code=code)
        for city, code in zip("AB", (0, 61))
    ]
    report = late_by_weather(
        lines(rows), make_input_df(spark, "historical_weather", history)
    )
    assert list(map(tuple, report.collect())) == [
        ("Rain", 0, None, 1.0),
        ("Clear", 1, 200.0, 1.0),
    ]


def test_monthly_dip_threshold_is_inclusive(lines):
    late_per_thousand = {1: 581, 2: 566, 3: 581, 4: 567, 5: 600, 7: 100, 8: 600}
    rows = [
        row
        for month, late in late_per_thousand.items()
        for row in make_late_and_on_time_lines(
            late, 1000 - late, **{ORDERED_AT: datetime(2024, month, 9)}
        )
    ]
    dips = collect_by_key(trends.monthly_dip(lines(rows)), "order_month", "is_dip")
    assert [month.month for month, is_dip in dips.items() if is_dip] == [2]


def test_surge_detection_counts_orders_rather_than_lines(lines):
    def make_week_rows(week_index, late_orders):
        monday = {ORDERED_AT: datetime(2024, 1, 1) + timedelta(weeks=week_index)}
        return [
            make_order_line(
                1 + (n < late_orders), 1, order_id=100 * week_index + n, **monday
            )
            for n in range(50)
        ]

    rows = (
        make_week_rows(0, 10)
        + make_week_rows(1, 12)
        + make_week_rows(1, 12)[:1] * 500
        + make_week_rows(2, 30)
        + make_week_rows(30, 50)
    )
    (surge,) = collect_rows(trends.lane_surges(lines(rows)))
    assert (surge["order_week"], surge["late_pct"], surge["usual_pct"]) == (
        date(2024, 1, 15),
        60.0,
        22.0,
    )


def test_single_deviating_line_classifies_lateness_as_operational(lines):
    rows = [
        make_order_line(2, 1, shipping_mode=mode) for mode in ("steady", "varies", None)
    ] * 31
    rows += [
        make_order_line(9, None, shipping_mode="steady"),
        make_order_line(3, 1, shipping_mode="varies"),
    ]
    proposed = collect_by_key(
        promises.sla_diagnosis(lines(rows)), "shipping_mode", "proposed_days"
    )
    assert proposed == {"steady": 2, "varies": None, None: 2}
    assert collect_by_key(
        risk.operational_risk_ranking(lines(rows)), "shipping_mode", "risk_rank"
    ) == {"varies": 1}


def test_segment_lift_threshold_is_inclusive(lines):
    rows = make_late_and_on_time_lines(
        25, 35, order_region="on the limit"
    ) + make_late_and_on_time_lines(15, 45, order_region="below")
    assert collect_by_key(
        segments.high_risk_segments(lines(rows)), "order_region", "lift"
    ) == {"on the limit": 1.25}


def test_point_in_time_risk_includes_lines_from_the_day_after_shipping(lines):
    def make_line(order_day, shipped_at):
        timestamps = {ORDERED_AT: datetime(2024, 1, order_day), SHIPPED_AT: shipped_at}
        return make_order_line(2, 1, order_region="R", shipping_mode="M", **timestamps)

    rows = [make_line(1, datetime(2024, 1, 3))] * 31 + [
        make_line(3, None),
        make_line(4, None),
    ]
    scores = collect_by_key(
        risk.point_in_time_risk(lines(rows)), "order_day", "risk_score"
    )
    assert scores == {
        date(2024, 1, 1): None,
        date(2024, 1, 3): None,
        date(2024, 1, 4): 73.0,
    }


def test_as_of_join_uses_inclusive_48_hour_lookback(spark):
    epsilon = timedelta(microseconds=1)
    pulled_at = datetime(2025, 1, 1, 12, 20)
    order_times = [
        pulled_at - epsilon,
        pulled_at,
        pulled_at + timedelta(hours=48),
        pulled_at + timedelta(hours=48) + epsilon,
    ]
    upcoming = [
        {"line_id": i, "order_city": "A", ORDERED_AT: ordered_at}
        for i, ordered_at in enumerate(order_times)
    ]
    readings = [
        {"city": "A", "pulled_at_utc": utc(2025, 1, 1, 12, 20), "temp_c": temp}
        for temp in (None, Decimal(-3))
    ]
    inputs = make_input_df(spark, "upcoming_shipments", upcoming), make_input_df(
        spark, "weather_log", readings
    )
    result = live_weather.join_weather_as_of_order(*inputs)
    assert collect_by_key(result, "line_id", "temp_c") == {
        0: None,
        1: -3,
        2: -3,
        3: None,
    }


def test_missing_columns_are_logged_on_select_and_null_filled_on_conform(spark, caplog):
    records = spark.sql(
        "SELECT '7.0' AS order_item_quantity, 'x' AS note, '12' AS order_id"
    )
    assert cleaning.select_available(records).columns == [
        "order_id",
        "order_item_quantity",
    ]
    assert "market" in caplog.text
    (row,) = collect_rows(cleaning.conform(records, SHIPMENTS_SCHEMA))
    assert row == dict.fromkeys(SHIPMENTS_SCHEMA.names) | {
        "order_id": 12,
        "order_item_quantity": 7,
    }
    with pytest.raises(ValueError, match=ACTUAL_DAYS):
        cleaning.clean_records(records)
