"""Small test datasets with many edge cases. All data, including the corrupted text, is synthetic."""

import csv
import io
import json
import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from latelane.schemas import (
    ORDERED_AT,
    PROMISED_DAYS,
    ACTUAL_DAYS,
    SHIPMENTS_SCHEMA,
    SHIPPED_AT,
    WEATHER_LOG_SCHEMA,
)
from tests.support import utc

CITIES = (
    ["Port Ávila"] * 6
    + ["Birk"] * 3
    + ["Cowes, Old Town", "port avila ", "PORT ÁVILA", "", "NA", 'The "Hook"']
)
RARE_CITIES = [f"Hamlet {letter}" for letter in "abcdefg"] + [
    "back\\slash",
    "x" * 101,
    None,
]
REGIONS = ["North"] * 4 + ["South"] * 3 + ["north ", "", None, None]
SHIPPING_MODES = ["Road"] * 4 + ["Air"] * 2 + ["Sea", "ROAD", None, None]
WEATHER_CODES = [
    0,
    0,
    0,
    1,
    2,
    3,
    4,
    44,
    45,
    48,
    49,
    50,
    51,
    67,
    68,
    70,
    71,
    77,
    78,
    79,
    80,
    99,
    100,
    -1,
    None,
]
CONDITIONS = [
    "Rain",
    "Snow",
    "Thunderstorm",
    "Clear",
    "Clear",
    "snow",
    "Snow ",
    "",
    None,
]
# Date ranges covering a leap day, both daylight saving transitions, a skipped month and both default cutoffs.
DAYS = [
    start + timedelta(offset)
    for start in (
        date(2024, 2, 26),
        date(2024, 3, 7),
        date(2024, 5, 1),
        date(2024, 9, 27),
        date(2024, 10, 30),
    )
    for offset in range(7)
] + [date(2024, 12, 31), date(2025, 1, 1)]

NULL_MARKERS = [None, "", "NA", "N/A", "NULL", "NaN"]
INTEGER_STRINGS = (
    ["1", "2", "3", "4", "5"] * 5
    + NULL_MARKERS
    + [
        "3.0",
        "3.000",
        "2.5",
        " 4 ",
        "-1",
        "-0",
        "007",
        "+3",
        "3.",
        ".5",
        "1e2",
        "two",
        "\t3",
        "2147483647",
        "2147483648",
        "-2147483648",
        "9" * 45,
        " ",
        "na",
        "NA ",
    ]
)
AMOUNT_STRINGS = (
    ["19.95", "7"] * 6
    + NULL_MARKERS
    + [
        "1.005",
        "-1.005",
        "0.004999",
        "99999999.994",
        "99999999.995",
        "£3.10",
        "1,249.50",
        " 2.50 ",
        "1e3",
        "0." + "4" * 50,
    ]
)
TIMESTAMP_STRINGS = (
    [f"{day.month}/{day.day}/{day.year} 2:30" for day in DAYS]
    + NULL_MARKERS
    + [
        "2024-03-10 02:30:00",
        "03/09/2024 23:59",
        " 3/8/2024 0:00 ",
        "2/30/2024 1:00",
        "2/29/2023 1:00",
        "13/1/2024 1:00",
        "3/8/2024 24:00",
        "3/8/2024 1:5",
        "3/8/24 1:00",
        "2024-03-08",
        "2024-3-8 01:00:00",
        "2024-03-08T01:00:00",
        "2024-03-08 01:00:60",
        "2024-03-08 01:00:00.5",
        "3/8/2024 1:00:00",
        "1/1/0000 1:00",
        "soon",
    ]
)
HEADERS = {
    ORDERED_AT: "order date (DateOrders)",
    SHIPPED_AT: "shipping date (DateOrders)",
    ACTUAL_DAYS: " Days for shipping (real) ",
    PROMISED_DAYS: "Days for shipment (scheduled)",
    "order_id": 'Order "Id",',
    "note": "Porter's  Nº",
}
MALFORMED_BODIES = [
    None,
    "",
    "<html>",
    "null",
    "[]",
    "7",
    "{}",
    "{'results': [{}]}",
    '{"results": [{"na',
    "{} {}",
]


def generate_tables(seed=0):
    """Generate rows for every input table, keyed by table name."""
    pick = random.Random(seed)
    shipments = _with_duplicates(pick, [_random_shipment(pick) for _ in range(1500)])
    return {
        "shipments": shipments,
        "upcoming_shipments": [
            {"line_id": line_id, **_random_shipment(pick)} for line_id in range(300)
        ],
        "raw_shipments": [
            {
                **_random_raw_shipment(pick),
                "record_id": record_id,
                "order_id": pick.choice([None, *range(380, 420)]),
            }
            for record_id in range(300)
        ],
        "shipment_exports": _files(
            pick, [_random_export_file(pick, file_id) for file_id in range(14)]
        ),
        "historical_weather": _with_duplicates(
            pick,
            [
                _random_historical_weather(pick, city, day)
                for city, day in _random_city_days(pick)
            ],
        ),
        "geocode_responses": _random_responses(pick, 90, _random_geocode_body),
        "archive_responses": _random_responses(pick, 70, _random_archive_body),
        "hubs": [
            {"city": city, **dict(zip(("lat", "lon"), _random_coordinates(pick)))}
            for city in _hub_names()
        ],
        "weather_log": _with_duplicates(
            pick, [_random_reading(pick) for _ in range(600)]
        ),
        "weather_log_files": _files(
            pick, [_random_log_file(pick, file_id) for file_id in range(8)]
        ),
        "current_responses": _with_duplicates(
            pick, _random_responses(pick, 300, _random_current_weather_body)
        ),
    }


def _with_duplicates(pick, rows):
    rows = rows + pick.choices(rows, k=len(rows) // 10) + rows[:1] * 20
    pick.shuffle(rows)
    return rows


def _sometimes_null(pick, value):
    return None if pick.random() < 0.05 else value


def _random_city(pick):
    return pick.choice(RARE_CITIES if pick.random() < 0.08 else CITIES)


def _hub_names():
    return sorted(set(CITIES[:-1])) + [f"Hub {index}" for index in range(60)]


def _random_naive_timestamp(pick):
    since_midnight = pick.choice(
        [timedelta(0), timedelta(hours=2.5), timedelta(hours=12), timedelta(1, 0, -1)]
    )
    return datetime.combine(pick.choice(DAYS), datetime.min.time()) + since_midnight


def _random_utc_timestamp(pick):
    return _random_naive_timestamp(pick).replace(tzinfo=utc(2024, 1, 1).tzinfo)


def _random_amount(pick, max_unscaled):
    return _sometimes_null(
        pick, Decimal(pick.randint(-max_unscaled // 5, max_unscaled)).scaleb(-2)
    )


def _random_shipment(pick):
    mode = pick.choice(SHIPPING_MODES)
    ordered_at = _random_naive_timestamp(pick)
    actual_days, promised_days = (
        (2, 1) if mode == "Air" else (pick.randint(-1, 6), pick.randint(-1, 4))
    )
    if mode == "Sea" and pick.random() < 0.1:
        actual_days, promised_days = pick.choice(
            [(2**31 - 1, -5), (3, 2**31 - 1), (-(2**31), 1)]
        )
    return {
        "order_id": _sometimes_null(pick, pick.randrange(400)),
        ORDERED_AT: _sometimes_null(pick, ordered_at),
        SHIPPED_AT: _sometimes_null(pick, ordered_at + timedelta(pick.randint(-2, 4))),
        "order_region": pick.choice(REGIONS),
        "order_country": pick.choice(["Ardia", "Ardia", "Érin", None]),
        "order_city": _random_city(pick),
        "market": pick.choice(
            ["Aurvane"] * 9 + ["Elsunia"] * 6 + ["aurvane", "m" * 51, None]
        ),
        "shipping_mode": mode,
        "late_delivery_risk": pick.choice([0, 1, 2, None]),
        ACTUAL_DAYS: _sometimes_null(pick, actual_days),
        PROMISED_DAYS: _sometimes_null(pick, promised_days),
        "order_item_quantity": _sometimes_null(pick, pick.randint(-1, 8)),
        "sales": _random_amount(pick, 9_999_999_999),
        "category_name": _sometimes_null(pick, f"Category {pick.randrange(20)}"),
        "customer_segment": pick.choice(["Home", "Trade", None]),
        "department_name": pick.choice(
            ["Yard", "two\nlines", "two\r\nlines", " padded ", None]
        ),
    }


def _random_raw_shipment(pick):
    def random_text(*typical_values):
        return pick.choice(
            NULL_MARKERS + [" NA", "é" * 50, "é" * 51, "y" * 101]
            if pick.random() < 0.1
            else typical_values
        )

    record = {
        name: random_text("Plain", 'A "quoted", text', "ends in \\", " padded ")
        for name in SHIPMENTS_SCHEMA.names
    }
    record |= {
        name: pick.choice(TIMESTAMP_STRINGS) for name in (ORDERED_AT, SHIPPED_AT)
    }
    integer_columns = (
        "order_id",
        "late_delivery_risk",
        ACTUAL_DAYS,
        PROMISED_DAYS,
        "order_item_quantity",
    )
    record |= {name: pick.choice(INTEGER_STRINGS) for name in integer_columns}
    return record | {
        "sales": pick.choice(AMOUNT_STRINGS),
        "order_city": _random_city(pick),
        "shipping_mode": random_text(*SHIPPING_MODES),
    }


def _build_csv_text(pick, rows):
    """Serialize rows as CSV with mixed line endings, injecting empty rows and rows with missing or extra fields."""
    lines = []
    for index, row in enumerate(rows):
        fault = pick.randrange(25) if index else None
        row = {0: row[:3], 1: [*row, "surplus"], 2: []}.get(fault, row)
        buffer = io.StringIO()
        quoting = pick.choice([csv.QUOTE_MINIMAL] * 4 + [csv.QUOTE_ALL])
        csv.writer(
            buffer, quoting=quoting, lineterminator=pick.choice(["\n", "\r\n"])
        ).writerow(row)
        lines.append(buffer.getvalue())
    return "".join(lines).rstrip("\r\n") if pick.random() < 0.5 else "".join(lines)


def _random_export_file(pick, file_id):
    columns = [*SHIPMENTS_SCHEMA.names, "note"]
    pick.shuffle(columns)
    missing_columns = {1: ["market", "sales"], 2: [ACTUAL_DAYS], 3: [ORDERED_AT]}.get(
        file_id, []
    )
    columns = [name for name in columns if name not in missing_columns] + {
        4: ["order_city"],
        5: [ORDERED_AT],
    }.get(file_id, [])
    header = [HEADERS.get(name, name.replace("_", " ").title()) for name in columns]
    notes = ["", "", "", 'gate "B", ' * 2000, "next\x85line"]
    records = [
        _random_raw_shipment(pick) | {"note": pick.choice(notes)}
        for _ in range(0 if file_id == 6 else 40)
    ]
    text = (
        ""
        if file_id == 7
        else _build_csv_text(
            pick, [header, *([record[name] for name in columns] for record in records)]
        )
    )
    return text.encode("latin-1")


def _files(pick, contents):
    """Build file rows, adding two redelivered files, a renamed copy and an existing name with different content."""
    named_files = [
        (f"file_{file_id}.csv", content) for file_id, content in enumerate(contents)
    ]
    named_files += [
        named_files[0],
        named_files[-1],
        ("renamed.csv", contents[0]),
        (named_files[0][0], contents[1]),
    ]
    return [
        {
            "file_id": file_id,
            "file_name": name,
            "landed_at": _random_utc_timestamp(pick),
            "content": content,
        }
        for file_id, (name, content) in enumerate(named_files)
    ]


def _random_city_days(pick):
    city_days = [
        (city, day)
        for city in ("Port Ávila", "Birk", "", "NA")
        for day in DAYS
        if pick.random() < 0.9
    ]
    edge_cases = [
        ("Hamlet a", None),
        ("Hamlet b", date(2020, 1, 1)),
        ("Birk", date(2030, 1, 1)),
    ]
    edge_cases += [(None, DAYS[0]), (None, None)]
    return city_days + pick.choices(city_days, k=25) + edge_cases


def _random_historical_weather(pick, city, day):
    return {
        "order_city": city,
        "date": day,
        "precipitation_mm": (
            Decimal("0.10") if city == "Birk" else _random_amount(pick, 3000)
        ),
        "temp_mean_c": _random_amount(pick, 3000),
        "weather_code": pick.choice(WEATHER_CODES),
    }


def _random_reading(pick):
    return {
        "pulled_at_utc": _sometimes_null(pick, _random_utc_timestamp(pick)),
        "city": _random_city(pick),
        "temp_c": _random_amount(pick, pick.choice([2, 3000])),
        "condition": pick.choice(CONDITIONS),
        "description": pick.choice(["low, grey", "", "d" * 151, None]),
        "wind_speed_ms": _random_amount(pick, 2000),
        "humidity_pct": _sometimes_null(pick, pick.randint(-5, 120)),
    }


def _random_log_file(pick, file_id):
    def random_raw_reading():
        naive_timestamp = _random_naive_timestamp(pick).isoformat()
        timestamps = [
            naive_timestamp + offset
            for offset in ("+00:00", "+00:00", "+00:00", "Z", "-12:00", "+02:30")
        ]
        return {
            "pulled_at_utc": pick.choice(
                timestamps
                if file_id < 3
                else [*timestamps, naive_timestamp, "2024-02-30T01:00:00+00:00", "NA"]
            ),
            "city": _random_city(pick),
            "temp_c": pick.choice(
                ["3", "-0.5", "NaN"] if file_id < 3 else AMOUNT_STRINGS
            ),
            "condition": pick.choice(CONDITIONS),
            "description": pick.choice(["low, grey", " 雪 ", "N/A"]),
            "wind_speed_ms": (
                "" if file_id == 1 else pick.choice(["4", "999.995", "2.345"])
            ),
            "humidity_pct": pick.choice(
                ["58", "-3", ""] if file_id < 2 else ["58.0", "58", "58.5"]
            ),
        }

    columns = pick.sample(WEATHER_LOG_SCHEMA.names, 6 if file_id == 4 else 7)
    readings = [random_raw_reading() for _ in range(0 if file_id == 5 else 60)]
    text = (
        ""
        if file_id == 6
        else _build_csv_text(
            pick, [columns, *([row[name] for name in columns] for row in readings)]
        )
    )
    return text.encode()


def _random_responses(pick, count, make_body):
    responses = []
    for response_id in range(count):
        city = _random_city(pick) or "Nowhere"
        fetched_at = utc(2025, 1, 29) + timedelta(hours=24 * pick.randrange(4))
        body = json.dumps(
            make_body(pick),
            indent=pick.choice([None, 1]),
            ensure_ascii=pick.random() < 0.5,
        )
        if pick.random() < 0.15:
            body = pick.choice(
                [
                    *MALFORMED_BODIES,
                    body[:-1],
                    body + "}",
                    body + ", {}",
                    f"[{body}]",
                    f" \n{body}\n",
                ]
            )
        delay = pick.choice(
            [
                timedelta(0),
                timedelta(hours=1),
                timedelta(hours=1, microseconds=1),
                timedelta(6),
            ]
        )
        responses.append(
            {
                "response_id": response_id,
                "order_city": city,
                "city": city,
                "fetched_at": fetched_at - timedelta(microseconds=response_id % 2),
                "landed_at": fetched_at + delay,
                "status": pick.choice([200] * 12 + [500, 204, None]),
                "body": body,
            }
        )
    return responses


def _random_coordinates(pick):
    """Generate coordinates near the date line, a pole, or where the equator meets the prime meridian."""
    lat, lon = pick.choice(
        [(10.0, 179.99), (10.0, -179.99), (89.9, pick.uniform(-180, 180)), (0.0, 0.0)]
    )
    jitter = pick.choice([0, 0.05, 0.05, 1.5])
    wrapped_lon = (lon + pick.uniform(-jitter, jitter) + 180) % 360 - 180
    return round(min(90, lat + pick.uniform(-jitter, jitter)), 4), round(wrapped_lon, 4)


def _random_geocode_body(pick):
    def random_result():
        fields = {
            "name": 'Sán "X"',
            "country": pick.choice(["Ardia", "Érin", None]),
            "rank": [1],
        }
        fields |= dict(
            zip(
                ("latitude", "longitude"),
                pick.choice([_random_coordinates(pick)] * 5 + [(50, -3)]),
            )
        )
        return {key: value for key, value in fields.items() if pick.random() < 0.93}

    return {
        "results": pick.choice(
            [[random_result(), random_result()]] * 8 + [[], None, "none", {"name": "X"}]
        )
    }


def _random_archive_body(pick):
    size = pick.choice([0, 30, 30, 30])
    days = [day.isoformat() for day in DAYS]
    days += ["2020-01-01", "2024-02-30", "2024-3-8", "2024-03-08T00:00", 20240308, None]
    measurements = [
        1.5,
        0,
        12.25,
        1.005,
        -1.005,
        999.994,
        999.995,
        9999.995,
        1e-7,
        1e30,
        "wet",
        "1.5",
        True,
        None,
    ]
    daily = {
        "time": pick.choices(days, k=size),
        "precipitation_sum": pick.choices(measurements, k=size),
        "temperature_2m_mean": pick.choices(measurements, k=size),
        "weathercode": pick.choices([*WEATHER_CODES, 61.0, 2.5, 2**31, "61"], k=size),
    }
    invalid_fields = {
        0: {"weathercode": [1]},
        1: {"time": None},
        2: {"precipitation_sum": "none"},
    }.get(pick.randrange(20), {})
    return {
        "elevation": 3,
        "daily": pick.choice([daily | invalid_fields] * 15 + [[], {}]),
    }


def _random_current_weather_body(pick):
    def maybe_edge_case(default, *edge_cases):
        return pick.choice(edge_cases) if pick.random() < 0.12 else default

    primary_condition = {
        "main": maybe_edge_case("Rain", 5, None, "", "NA"),
        "description": maybe_edge_case("wet", None, "", ' "a", \\b\r\n', "雪"),
    }
    return {
        "weather": maybe_edge_case(
            [primary_condition, {"main": "Mist", "description": "second"}],
            [],
            primary_condition,
            [None],
        ),
        "main": {
            "temp": maybe_edge_case(
                round(pick.uniform(-9, 30), 3),
                7,
                -1.005,
                999.995,
                "warm",
                "3.5",
                None,
                False,
            ),
            "humidity": maybe_edge_case(58, 58.0, 58.5, 2**31, "58"),
        },
        "wind": maybe_edge_case({"speed": 2.345}, {}, 3, {"speed": 1e-9}),
    }
