"""Pure Python reference implementations of queries that are hard to express in SQL: CSV bytes, JSON and distances.

Each query function takes the input directory and returns rows as dicts. They use standard library parsers
and all-pairs comparisons, and share no logic with the Spark jobs.
"""

import csv
import json
import math
import re
from collections import Counter, defaultdict
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Context, Decimal
from fractions import Fraction

from latelane import schemas
from latelane.schemas import ORDERED_AT, PROMISED_DAYS, ACTUAL_DAYS, SHIPPED_AT
from tests.support import read_rows

NULL_MARKERS = (None, "", "NA", "N/A", "NULL", "NaN")
SHORT_TEXT_COLUMNS = ("market", "shipping_mode", "customer_segment")
DAILY_ARRAY_FIELDS = ("time", "precipitation_sum", "temperature_2m_mean", "weathercode")


def rounded_ratio(numerator, denominator, scale):
    if not denominator:
        return None
    return (
        math.floor(Fraction(numerator * 10**scale, denominator) + Fraction(1, 2))
        / 10**scale
    )


def try_cast_number(value, kind):
    """Cast a Decimal to the Spark type named by `kind`, returning None if the cast fails."""
    if not isinstance(value, Decimal):
        return None
    if kind.startswith("decimal"):
        rounded = value.quantize(Decimal("0.01"), ROUND_HALF_UP, Context(prec=200))
        return rounded if abs(rounded) < 10 ** (int(kind[8:-3]) - 2) else None
    limit = 2 ** (31 if kind == "int" else 63)
    return int(value) if value == int(value) and -limit <= value < limit else None


def _try_parse(parse, *args):
    try:
        return parse(*args)
    except (ValueError, TypeError):
        return None


def parse_value(text, kind):
    if text in NULL_MARKERS or not isinstance(text, str):
        return None if text in NULL_MARKERS else text
    if kind == "string":
        return text
    text = text.strip(" ")
    if kind == "timestamp":
        timestamp = _try_parse(datetime.fromisoformat, text.replace("Z", "+00:00"))
        return timestamp if timestamp and timestamp.tzinfo else None
    if kind == "timestamp_ntz":
        if re.fullmatch(r"\S+/\d{4} \d+:\d\d", text):
            return _try_parse(datetime.strptime, text, "%m/%d/%Y %H:%M")
        return (
            _try_parse(datetime.strptime, text, "%Y-%m-%d %H:%M:%S")
            if len(text) == 19
            else None
        )
    return (
        try_cast_number(Decimal(text), kind)
        if re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", text)
        else None
    )


def cast_record(record, schema):
    row = {
        field.name: parse_value(record.get(field.name), field.dataType.simpleString())
        for field in schema
    }
    if "is_late" in row:
        days = delay(row)
        row.update(
            is_late=int(bool(days)),
            delay_days=days if days is not None and days < 2**31 else None,
        )
    return row


def delay(row):
    return (
        None
        if None in (row[ACTUAL_DAYS], row[PROMISED_DAYS])
        else max(row[ACTUAL_DAYS] - row[PROMISED_DAYS], 0)
    )


def is_too_long(name, value):
    return isinstance(value, str) and len(value) > (
        50 if name in SHORT_TEXT_COLUMNS else 100
    )


def fits_table(row):
    return not any(is_too_long(*item) for item in row.items())


def condition(code):
    bounds = {
        "Clear": (0, 1),
        "Cloudy": (2, 3),
        "Fog": (45, 48),
        "Rain": (51, 67),
        "Snow": (71, 77),
        "Storm": (80, 99),
    }
    return next(
        (
            name
            for name, (low, high) in bounds.items()
            if code is not None and low <= code <= high
        ),
        "Other",
    )


def select_columns(row, *names):
    return {name: row[name] for name in names}


class CsvFile:
    def __init__(self, row, encoding):
        self.id = row["file_id"]
        self.identity = (row["file_name"], row["content"])
        lines = [
            next(csv.reader([line]))
            for line in re.split(r"\r?\n", row["content"].decode(encoding))
        ]
        self.header = lines[0]
        self.names = [
            re.sub(r"[^a-z0-9_]", "", "_".join(field.strip().lower().split(" ")))
            for field in self.header
        ]
        self.lines = {
            line_number: fields
            for line_number, fields in enumerate(lines[1:], 2)
            if fields
        }
        self.records = [dict(zip(self.names, fields)) for fields in self.lines.values()]
        self.has_clash = len(set(self.names)) < len(self.names)
        self.usable = not self.has_clash and {ACTUAL_DAYS, PROMISED_DAYS} <= set(
            self.names
        )


def _read_exports(data_dir):
    return [CsvFile(row, "latin-1") for row in read_rows(data_dir, "shipment_exports")]


def _read_log_files(data_dir):
    return sorted(
        (CsvFile(row, "utf-8") for row in read_rows(data_dir, "weather_log_files")),
        key=lambda f: f.id,
    )


def _cleaned(files):
    return [
        cast_record(record, schemas.CLEAN_SHIPMENTS_SCHEMA)
        for file in files
        if file.usable
        for record in file.records
    ]


def clean_shipments(data_dir):
    return _cleaned(_read_exports(data_dir))


def stream_clean_shipments(data_dir):
    return _cleaned({file.identity: file for file in _read_exports(data_dir)}.values())


def export_header_audit(data_dir):
    return [
        {
            "file_id": file.id,
            "column_names": ",".join(file.names),
            "missing_columns": ",".join(
                sorted(set(schemas.SHIPMENTS_SCHEMA.names) - set(file.names))
            ),
            "has_clash": file.has_clash,
            "usable": file.usable,
        }
        for file in _read_exports(data_dir)
    ]


def normalize_columns(data_dir):
    return [
        {
            "file_id": file.id,
            "position": position,
            "header": header,
            "column_name": name,
        }
        for file in _read_exports(data_dir)
        for position, (header, name) in enumerate(zip(file.header, file.names), 1)
    ]


def csv_scan_latin1(data_dir, columns=schemas.SHIPMENTS_SCHEMA.names):
    return [
        {
            "file_id": file.id,
            "line_number": line_number,
            **{name: record.get(name) for name in columns},
        }
        for file in _read_exports(data_dir)
        if file.usable
        for line_number, record in zip(file.lines, file.records)
    ]


def csv_scan_projected(data_dir):
    return csv_scan_latin1(data_dir, ["order_id", ORDERED_AT])


def clean_summary(data_dir):
    def summarize_file(file):
        row_count = len(file.records)
        late_count = sum(row["is_late"] for row in _cleaned([file]))
        counts = {
            "column_count": len(file.names),
            "row_count": row_count,
            "late_rows": late_count,
        }
        return {
            "file_id": file.id,
            **counts,
            "late_pct": rounded_ratio(100 * late_count, row_count, 1),
        }

    return [summarize_file(file) for file in _read_exports(data_dir) if file.usable]


def order_date_range(data_dir):
    records = [
        record
        for file in _read_exports(data_dir)
        if file.names.count(ORDERED_AT) == 1
        for record in file.records
    ]
    timestamps = filter(
        None,
        (parse_value(record.get(ORDERED_AT), "timestamp_ntz") for record in records),
    )
    days = [timestamp.date().isoformat() for timestamp in timestamps]
    return [
        {
            "start_date": min(days, default=None),
            "end_date": max(days, default=None),
            "dated_rows": len(days),
        }
    ]


def _read_typed_records(data_dir):
    return [
        cast_record(record, schemas.SHIPMENT_RECORDS_SCHEMA)
        for record in read_rows(data_dir, "raw_shipments")
    ]


def parse_timestamps(data_dir):
    return [
        select_columns(row, "record_id", ORDERED_AT, SHIPPED_AT)
        for row in _read_typed_records(data_dir)
    ]


def conform_schema(data_dir):
    return list(filter(fits_table, _read_typed_records(data_dir)))


def unreadable_fields(data_dir):
    errors = []
    for record in read_rows(data_dir, "raw_shipments"):
        for name, value in cast_record(record, schemas.SHIPMENTS_SCHEMA).items():
            if is_too_long(name, value) or (
                value is None and record[name] not in NULL_MARKERS
            ):
                problem = (
                    "too_long"
                    if value
                    else (
                        "bad_time" if name in (ORDERED_AT, SHIPPED_AT) else "bad_number"
                    )
                )
                error = {
                    "column_name": name,
                    "raw_value": record[name],
                    "problem": problem,
                }
                errors.append(select_columns(record, "record_id") | error)
    return errors


def merge_restated_orders(data_dir):
    incoming_rows = [
        select_columns(row, *schemas.SHIPMENTS_SCHEMA.names)
        for row in _read_typed_records(data_dir)
        if row["order_id"] is not None
    ]
    restated_ids = {row["order_id"] for row in incoming_rows}
    return [
        row
        for row in read_rows(data_dir, "shipments")
        if row["order_id"] not in restated_ids
    ] + incoming_rows


def refresh_monthly_summary(data_dir):
    delays_by_group = defaultdict(list)
    for row in merge_restated_orders(data_dir):
        month = row[ORDERED_AT] and datetime(
            row[ORDERED_AT].year, row[ORDERED_AT].month, 1
        )
        delays_by_group[month, row["order_region"], row["shipping_mode"]].append(
            delay(row)
        )
    return [
        {
            **dict(zip(("order_month", *schemas.LANE_KEY), key)),
            "total_shipments": len(delays),
            "late_shipments": sum(map(bool, delays)),
            "delay_rows": len(delays) - delays.count(None),
            "delay_sum": sum(filter(None, delays)),
        }
        for key, delays in delays_by_group.items()
    ]


def csv_scan_inferred(data_dir):
    type_checks = {
        "empty": lambda text: False,
        "integer": re.compile(r"-?[0-9]+").fullmatch,
        "decimal": re.compile(r"-?[0-9]+(\.[0-9]+)?").fullmatch,
        "timestamp": lambda text: parse_value(text, "timestamp"),
        "text": lambda text: True,
    }
    columns = []
    for file in _read_log_files(data_dir):
        for index, name in enumerate(file.header):
            values = [
                line[index]
                for line in file.lines.values()
                if index < len(line) and line[index] not in NULL_MARKERS
            ]
            inferred_type = next(
                type_name
                for type_name, check in type_checks.items()
                if all(map(check, values))
            )
            profile = {
                "column_name": name,
                "inferred_type": inferred_type,
                "filled": len(values),
            }
            columns.append({"file_id": file.id, "position": index + 1, **profile})
    return columns


def backfill_weather_log(data_dir):
    existing_rows = read_rows(data_dir, "weather_log")
    rows = (
        cast_record(record, schemas.WEATHER_LOG_SCHEMA)
        for file in _read_log_files(data_dir)
        for record in file.records
    )
    latest_by_key = {(row["city"], row["pulled_at_utc"]): row for row in rows}
    existing_keys = {(row["city"], row["pulled_at_utc"]) for row in existing_rows}
    return existing_rows + [
        row
        for key, row in latest_by_key.items()
        if None not in key and key not in existing_keys
    ]


def _get_nested(value, *path):
    for key in path:
        if isinstance(key, int):
            value = value[key] if isinstance(value, list) and value else None
        else:
            value = value.get(key) if isinstance(value, dict) else None
    return value


def _extract_current_weather(payload):
    return {
        "temp_c": _get_nested(payload, "main", "temp"),
        "condition": _get_nested(payload, "weather", 0, "main"),
        "description": _get_nested(payload, "weather", 0, "description"),
        "wind_speed_ms": _get_nested(payload, "wind", "speed"),
        "humidity_pct": _get_nested(payload, "main", "humidity"),
    }


def _classify_response(source, status, payload):
    if status != 200:
        return "request_failed"
    if not isinstance(payload, dict):
        return "malformed"
    if source == "geocode":
        return (
            "ok"
            if isinstance(payload.get("results"), list) and payload["results"]
            else "no_match"
        )
    if source == "archive":
        daily_arrays = [
            _get_nested(payload, "daily", name) for name in DAILY_ARRAY_FIELDS
        ]
        is_complete = all(
            isinstance(values, list) and len(values) == len(daily_arrays[0])
            for values in daily_arrays
        )
    else:
        is_complete = [
            type(value) for value in _extract_current_weather(payload).values()
        ] == [Decimal, str, str, Decimal, Decimal]
    return "ok" if is_complete else "incomplete"


def _read_classified_responses(data_dir, source):
    """Yield (response, payload, outcome) tuples, deduplicated by response ID and ordered oldest first."""
    responses = {
        row["response_id"]: row for row in read_rows(data_dir, f"{source}_responses")
    }.values()
    for response in sorted(
        responses, key=lambda row: (row["fetched_at"], row["response_id"])
    ):
        payload = _try_parse(
            json.JSONDecoder(parse_float=Decimal, parse_int=Decimal).decode,
            response["body"],
        )
        yield response, payload, _classify_response(source, response["status"], payload)


def _read_valid_responses(data_dir, source):
    return [
        (response, payload)
        for response, payload, outcome in _read_classified_responses(data_dir, source)
        if outcome == "ok"
    ]


def split_failed_responses(data_dir):
    return [
        {"source": source, "response_id": response["response_id"], "outcome": outcome}
        for source in ("geocode", "archive", "current")
        for response, _, outcome in _read_classified_responses(data_dir, source)
    ]


def parse_current_weather(data_dir):
    readings = []
    for response, payload in _read_valid_responses(data_dir, "current"):
        values = _extract_current_weather(payload)
        for name in ("temp_c", "wind_speed_ms", "humidity_pct"):
            values[name] = try_cast_number(
                values[name], schemas.WEATHER_LOG_SCHEMA[name].dataType.simpleString()
            )
        if None not in values.values():
            key = {
                "response_id": response["response_id"],
                "pulled_at_utc": response["fetched_at"],
                "city": response["city"],
            }
            readings.append(key | values)
    return readings


def stream_weather_log(data_dir):
    return parse_current_weather(data_dir)


def append_hub_weather(data_dir):
    hub_cities = {hub["city"] for hub in read_rows(data_dir, "hubs")}
    return [
        select_columns(row, *schemas.WEATHER_LOG_SCHEMA.names)
        for row in parse_current_weather(data_dir)
        if row["city"] in hub_cities
    ]


def parse_geocode(data_dir):
    def flatten_match(response, top_match):
        names = {
            "matched_name": top_match.get("name"),
            "country": top_match.get("country"),
        }
        coords = {
            name: _try_parse(float, top_match.get(name))
            for name in ("latitude", "longitude")
        }
        return select_columns(response, "response_id", "order_city") | names | coords

    return [
        flatten_match(response, payload["results"][0])
        for response, payload in _read_valid_responses(data_dir, "geocode")
    ]


def matches(data_dir):
    columns = ("matched_name", "country", "latitude", "longitude")
    return {
        row["order_city"]: select_columns(row, *columns)
        for row in parse_geocode(data_dir)
    }


def get_city_coordinates(data_dir):
    city_coords = {
        city: (match["latitude"], match["longitude"])
        for city, match in matches(data_dir).items()
    }
    return {city: coords for city, coords in city_coords.items() if None not in coords}


def _rank_by_frequency(values):
    return sorted(
        Counter(value for value in values if value is not None).items(),
        key=lambda item: (-item[1], item[0]),
    )


def geocode_top_cities(data_dir, shipments=None):
    shipments, city_matches = (
        read_rows(data_dir, "shipments") if shipments is None else shipments
    ), matches(data_dir)
    top_cities = _rank_by_frequency(row["order_city"] for row in shipments)[:10]
    return [
        {"order_city": city, "shipment_count": count, **city_matches[city]}
        for city, count in top_cities
        if city in city_matches
    ]


def geocode_review(data_dir):
    countries_by_city = defaultdict(list)
    for row in read_rows(data_dir, "shipments"):
        countries_by_city[row["order_city"]].append(row["order_country"])
    review_rows = []
    for city, match in matches(data_dir).items():
        top_country = next(
            (country for country, _ in _rank_by_frequency(countries_by_city[city])),
            None,
        )
        is_suspect = (
            None
            if None in (top_country, match["country"])
            else top_country != match["country"]
        )
        review_rows.append(
            {
                "order_city": city,
                **match,
                "order_country": top_country,
                "is_suspect": is_suspect,
            }
        )
    return review_rows


def _get_order_date_bounds(shipments):
    days = [row[ORDERED_AT].date() for row in shipments if row[ORDERED_AT]]
    return min(days, default=None), max(days, default=None)


def weather_request_plan(data_dir):
    start_date, end_date = (
        day and day.isoformat()
        for day in _get_order_date_bounds(read_rows(data_dir, "shipments"))
    )
    return [
        {
            "order_city": city,
            "latitude": lat,
            "longitude": lon,
            "start_date": start_date,
            "end_date": end_date,
        }
        for city, (lat, lon) in get_city_coordinates(data_dir).items()
    ]


def next_weather_requests(data_dir):
    existing_keys = {
        (row["order_city"], row["date"])
        for row in read_rows(data_dir, "historical_weather")
    }
    city_coords = get_city_coordinates(data_dir)
    missing_days_by_city = defaultdict(list)
    for row in read_rows(data_dir, "shipments"):
        city, day = row["order_city"], row[ORDERED_AT] and row[ORDERED_AT].date()
        if city in city_coords and day and (city, day) not in existing_keys:
            missing_days_by_city[city].append(day)
    columns = (
        "order_city",
        "latitude",
        "longitude",
        "start_date",
        "end_date",
        "lines_gained",
    )
    ranked = sorted(
        missing_days_by_city.items(), key=lambda item: (-len(item[1]), item[0])
    )
    return [
        dict(zip(columns, (city, *city_coords[city], min(days), max(days), len(days))))
        for city, days in ranked[:100]
    ]


def parse_daily_weather(data_dir):
    return [
        {
            "response_id": response["response_id"],
            "position": position,
            "order_city": response["order_city"],
            "date": _try_parse(date.fromisoformat, day),
            "precipitation_mm": try_cast_number(precipitation, "decimal(6,2)"),
            "temp_mean_c": try_cast_number(temperature, "decimal(5,2)"),
            "weather_code": try_cast_number(code, "int"),
            "weather_condition": condition(try_cast_number(code, "int")),
        }
        for response, payload in _read_valid_responses(data_dir, "archive")
        for position, (day, precipitation, temperature, code) in enumerate(
            zip(*(payload["daily"][name] for name in DAILY_ARRAY_FIELDS)), 1
        )
    ]


def union_weather_batches(data_dir):
    rows = read_rows(data_dir, "historical_weather") + parse_daily_weather(data_dir)
    columns = schemas.HISTORICAL_WEATHER_SCHEMA.names
    return [
        select_columns(row, *columns)
        | {"weather_condition": condition(row["weather_code"])}
        for row in rows
    ]


def _get_latest_daily_weather(data_dir):
    return {
        (row["order_city"], row["date"]): row
        for row in parse_daily_weather(data_dir)
        if row["date"]
    }


def build_historical_weather(data_dir, shipments=None):
    shipments = read_rows(data_dir, "shipments") if shipments is None else shipments
    cities = {row["order_city"] for row in geocode_top_cities(data_dir, shipments)}
    start_date, end_date = _get_order_date_bounds(shipments)
    return [
        select_columns(row, *schemas.LABELLED_WEATHER_SCHEMA.names)
        for (city, day), row in _get_latest_daily_weather(data_dir).items()
        if city in cities and start_date and start_date <= day <= end_date
    ]


def reviewed_weather_history(data_dir):
    city_coords, (start_date, end_date) = get_city_coordinates(
        data_dir
    ), _get_order_date_bounds(read_rows(data_dir, "shipments"))
    country_by_valid_city = {
        row["order_city"]: row["country"]
        for row in geocode_review(data_dir)
        if not row["is_suspect"]
    }
    return [
        {
            "order_city": city,
            "country": country_by_valid_city[city],
            **select_columns(row, *schemas.LABELLED_WEATHER_SCHEMA.names),
        }
        for (city, day), row in _get_latest_daily_weather(data_dir).items()
        if city in country_by_valid_city
        and city in city_coords
        and start_date
        and start_date <= day <= end_date
    ]


def upsert_historical_weather(data_dir):
    existing_rows = read_rows(data_dir, "historical_weather")
    updates = _get_latest_daily_weather(data_dir)
    existing_keys = {(row["order_city"], row["date"]) for row in existing_rows}
    return [
        row | {"action": "kept"}
        for row in existing_rows
        if (row["order_city"], row["date"]) not in updates
    ] + [
        select_columns(row, *schemas.HISTORICAL_WEATHER_SCHEMA.names)
        | {"action": "updated" if key in existing_keys else "inserted"}
        for key, row in updates.items()
    ]


def full_refresh(data_dir):
    shipments = clean_shipments(data_dir)
    history = {
        (row["order_city"], row["date"]): row
        for row in build_historical_weather(data_dir, shipments)
    }
    rows_by_condition = defaultdict(list)
    for row in filter(fits_table, shipments):
        weather = history.get(
            (row["order_city"], row[ORDERED_AT] and row[ORDERED_AT].date())
        )
        if weather:
            rows_by_condition[weather["weather_condition"]].append(row)
    report = []
    for name, rows in rows_by_condition.items():
        shipment_count = sum(row["order_id"] is not None for row in rows)
        delays = [delay(row) for row in rows if delay(row) is not None]
        report.append(
            {
                "weather_condition": name,
                "shipments_in_condition": shipment_count,
                "late_pct": rounded_ratio(
                    100 * sum(map(bool, delays)), shipment_count, 1
                ),
                "avg_delay_days": rounded_ratio(sum(delays), len(delays), 2),
            }
        )
    return report


def point(lat, lon):
    lat, lon = math.radians(lat), math.radians(lon)
    return math.cos(lat) * math.cos(lon), math.cos(lat) * math.sin(lon), math.sin(lat)


def _great_circle_km(first, second):
    return 2 * 6371 * math.asin(min(1.0, math.dist(first, second) / 2))


def _read_hub_points(data_dir):
    return {
        hub["city"]: point(hub["lat"], hub["lon"])
        for hub in read_rows(data_dir, "hubs")
    }


def nearest_hub(data_dir):
    hub_points = _read_hub_points(data_dir)
    results = []
    for city, coords in get_city_coordinates(data_dir).items():
        city_point = point(*coords)
        distances = (
            (_great_circle_km(city_point, hub_point), hub)
            for hub, hub_point in hub_points.items()
        )
        distance, hub = min(
            (pair for pair in distances if pair[0] <= 100), default=(None, None)
        )
        results.append({"order_city": city, "hub": hub, "distance_km": distance})
    return results


def borrow_nearby_weather(data_dir):
    points = {
        city: point(*coords) for city, coords in get_city_coordinates(data_dir).items()
    }
    codes_by_day = defaultdict(dict)
    for row in read_rows(data_dir, "historical_weather"):
        city, code, codes_by_city = (
            row["order_city"],
            row["weather_code"],
            codes_by_day[row["date"]],
        )
        if code is not None:
            codes_by_city[city] = max(code, codes_by_city.get(city, code))
    shipments = (
        row
        for row in read_rows(data_dir, "shipments")
        if None not in (row["order_city"], row[ORDERED_AT])
    )
    results = []
    for (city, day), count in Counter(
        (row["order_city"], row[ORDERED_AT].date()) for row in shipments
    ).items():
        candidates = [
            (_great_circle_km(points[city], points[other]), other)
            for other in codes_by_day[day]
            if {city, other} <= points.keys()
        ]
        candidates = (
            [(0.0, city)]
            if city in codes_by_day[day]
            else [pair for pair in candidates if pair[0] <= 100]
        )
        distance, source_city = min(candidates, default=(None, None))
        code = codes_by_day[day][source_city] if candidates else None
        weather = {
            "weather_code": code,
            "weather_condition": condition(code) if candidates else None,
        }
        city_day = {"order_city": city, "order_day": day, "total_shipments": count}
        results.append(
            {**city_day, "source_city": source_city, "distance_km": distance, **weather}
        )
    return results


def hub_weather_zones(data_dir):
    unvisited, zones = _read_hub_points(data_dir), []
    while unvisited:
        zone = [unvisited.popitem()]
        for _, current_point in zone:
            neighbors = [
                hub
                for hub, hub_point in unvisited.items()
                if _great_circle_km(current_point, hub_point) <= 5
            ]
            zone.extend((hub, unvisited.pop(hub)) for hub in neighbors)
        zones += [
            {"city": hub, "zone_city": min(zone)[0], "zone_size": len(zone)}
            for hub, _ in zone
        ]
    return zones
