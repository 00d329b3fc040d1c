"""Tests for column expressions against hand-computed values and exact fractions."""

import math
from datetime import date, datetime
from decimal import Decimal
from fractions import Fraction

import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    DecimalType,
    IntegerType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from latelane.functions import calendar, lateness, names, parsing, sphere, weather
from latelane.sources.landed_files import split_fields, unquote
from tests.support import make_input_df, make_order_line, collect_rows, utc


def evaluate(spark, column_fn, values, arrow_type=None):
    table = pa.table({"value": pa.array(values, arrow_type)})
    result_df = spark.createDataFrame(table).select(
        column_fn(F.col("value")).alias("result")
    )
    return [row["result"] for row in collect_rows(result_df)]


def round_half_up(value, scale):
    return math.floor(value * 10**scale + Fraction(1, 2)) / 10**scale


@st.composite
def tallies(draw):
    line_count = draw(st.integers(1, 10**12))
    delay_count = draw(st.integers(1, line_count))
    late_count = draw(st.integers(0, delay_count))
    return (
        line_count,
        late_count,
        delay_count,
        draw(st.integers(late_count, 1000 * late_count)),
    )


@settings(max_examples=8, deadline=None, database=None)
@given(st.lists(tallies(), min_size=1, max_size=100))
@example([(200, 201 // 2, 200, 201), (200, 57, 200, 57), (2000, 1, 2000, 1)])
def test_metrics_round_exact_fractions_half_up(spark, groups):
    metrics_df = spark.createDataFrame(
        pa.table(list(zip(*groups)), names=lateness.LATENESS_METRICS)
    )
    actual = metrics_df.select(
        lateness.late_pct(), lateness.avg_delay_days(), lateness.risk_score()
    ).collect()
    for row, (line_count, late_count, delay_count, delay_sum) in zip(actual, groups):
        late_pct = Fraction(100 * late_count, line_count)
        avg_delay = Fraction(delay_sum, delay_count)
        assert tuple(row) == (
            round_half_up(late_pct, 1),
            round_half_up(avg_delay, 2),
            round_half_up(late_pct * 7 / 10 + 3 * avg_delay, 1),
        )


def test_null_day_count_is_not_late_and_has_null_delay(spark):
    lines_df = make_input_df(
        spark,
        "shipments",
        [
            make_order_line(5, 4),
            make_order_line(4, 4),
            make_order_line(2, 4),
            make_order_line(None, 4),
            make_order_line(2**31 - 1, -1),
        ],
    )
    actual = lines_df.select(lateness.is_late(), lateness.delay()).collect()
    assert list(map(tuple, actual)) == [
        (True, 1),
        (False, 0),
        (False, 0),
        (False, None),
        (True, 2**31),
    ]


def test_size_bands_use_inclusive_lower_bounds(spark):
    lines_df = make_input_df(
        spark,
        "shipments",
        [{"order_item_quantity": n} for n in (None, 4, 5, 6, 99, 100)],
    )
    bands = [
        row[0] for row in lines_df.select(lateness.size_band([5, 6, 100])).collect()
    ]
    assert bands == ["unknown", "below 5", "5", "6-99", "6-99", "100+"]


def test_weather_ranges_include_both_bounds(spark):
    expected = {
        "Clear": [0, 1],
        "Cloudy": [2, 3],
        "Fog": [45, 48],
        "Rain": [51, 67],
        "Snow": [71, 77],
        "Storm": [80, 99],
        "Other": [-1, 4, 44, 49, 50, 68, 70, 78, 79, 100, None],
    }
    labels = {code: label for label, codes in expected.items() for code in codes}
    assert evaluate(
        spark, lambda _: weather.weather_condition("value"), list(labels)
    ) == list(labels.values())


@pytest.mark.parametrize(
    "kind, cases",
    [
        (
            IntegerType(),
            {
                "3.0": 3,
                " -4 ": -4,
                "2.5": None,
                "1e2": None,
                "3\n": None,
                "2147483648": None,
                "٣": None,
            },
        ),
        (
            DecimalType(5, 2),
            {
                "1.005": Decimal("1.01"),
                "-1.005": Decimal("-1.01"),
                "999.995": None,
                "1,5": None,
            },
        ),
        (StringType(), {"NA": None, "": None, " NA": " NA", "null": "null"}),
        (
            DateType(),
            {"2024-02-29": date(2024, 2, 29), "2023-02-29": None, "2024": None},
        ),
        (
            TimestampNTZType(),
            {
                "1/2/2018 0:00": datetime(2018, 1, 2),
                "3/10/2024 2:30": datetime(2024, 3, 10, 2, 30),
                "2/30/2018 0:00": None,
            },
        ),
        (
            TimestampType(),
            {
                "2024-01-01T23:00:00.000001-08:00": utc(2024, 1, 2, 7, 0, 0, 1),
                "2024-01-01T10:30+0530": utc(2024, 1, 1, 5),
                "2024-01-01T10:00:00": None,
            },
        ),
    ],
)
def test_strings_are_parsed_strictly(spark, kind, cases):
    assert evaluate(
        spark, lambda text: parsing.parse_as(text, kind), list(cases)
    ) == list(cases.values())


def test_header_normalization_matches_in_python_and_spark(spark):
    cases = {
        " Days for shipping (real) ": "days_for_shipping_real",
        "A  B": "a__b",
        "Año-1": "ao1",
        "\t\xa0 x": "x",
    }
    assert (
        list(map(names.tidy_name, cases))
        == evaluate(spark, names.tidy_header, list(cases))
        == list(cases.values())
    )


def test_name_keys_strip_diacritics_but_keep_distinct_letters(spark):
    cases = {" SÃO Yrrela ": "sao yrrela", "São": "sao", "Øster": "øster", None: None}
    assert evaluate(spark, names.name_key, list(cases)) == list(cases.values())


@settings(max_examples=8, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.text('a, "\\$é', max_size=6), min_size=1, max_size=5),
        min_size=1,
        max_size=60,
    )
)
def test_csv_fields_round_trip_through_quoting_and_splitting(spark, records):
    def quote_field(field):
        return (
            '"' + field.replace('"', '""') + '"' if {",", '"'} & set(field) else field
        )

    lines = [",".join(map(quote_field, fields)) for fields in records]
    assert (
        evaluate(spark, lambda text: F.transform(split_fields(text), unquote), lines)
        == records
    )


def test_utc_day_ignores_session_timezone(spark):
    timestamps = [
        utc(2025, 1, 1),
        utc(2024, 12, 31, 23, 59, 59, 999_999),
        utc(1969, 12, 31, 23, 59, 59, 500_000),
    ]
    assert evaluate(spark, calendar.utc_day, timestamps) == [
        timestamp.date() for timestamp in timestamps
    ]


def test_timestamp_in_session_dst_gap_round_trips_through_utc(spark):
    dst_gap_time = datetime(2024, 3, 10, 2, 30, 0, 1)
    timestamps = evaluate(
        spark,
        lambda text: calendar.as_utc_instant(text.cast("timestamp_ntz")),
        [str(dst_gap_time)],
    )
    assert timestamps == [utc(2024, 3, 10, 2, 30, 0, 1)]
    assert evaluate(spark, calendar.as_utc_wall_clock, timestamps) == [dst_gap_time]


def test_great_circle_distance_handles_antimeridian(spark):
    def compute_distance_along_equator(lon):
        return sphere.great_circle_km(F.lit(0.0), F.lit(179.5), F.lit(0.0), lon)

    km_per_degree = math.pi * 6371 / 180
    distances = evaluate(spark, compute_distance_along_equator, [179.5, -179.5, -0.5])
    assert distances == [
        0,
        pytest.approx(km_per_degree),
        pytest.approx(180 * km_per_degree),
    ]
