"""Schemas for all input and stored tables.

Order timestamps are timezone-naive; fetch and landing timestamps are timezone-aware.
All fields are nullable and no key constraints are enforced.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

ORDERED_AT = "order_date_dateorders"
SHIPPED_AT = "shipping_date_dateorders"
ACTUAL_DAYS = "days_for_shipping_real"
PROMISED_DAYS = "days_for_shipment_scheduled"
DAY_COUNT_COLUMNS = (ACTUAL_DAYS, PROMISED_DAYS)

# A lane is a destination region served by one shipping mode; risk is scored per lane.
LANE_KEY = ("order_region", "shipping_mode")
CITY_DAY_KEY = ("order_city", "date")
READING_KEY = ("city", "pulled_at_utc")


def _schema(**types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


def _field_types(
    schema: StructType, without: tuple[str, ...] = ()
) -> dict[str, DataType]:
    return {field.name: field.dataType for field in schema if field.name not in without}


CLEAN_SHIPMENTS_SCHEMA = _schema(
    order_id=LongType(),
    order_date_dateorders=TimestampNTZType(),
    shipping_date_dateorders=TimestampNTZType(),
    order_region=StringType(),
    order_country=StringType(),
    order_city=StringType(),
    market=StringType(),
    shipping_mode=StringType(),
    late_delivery_risk=IntegerType(),
    days_for_shipping_real=IntegerType(),
    days_for_shipment_scheduled=IntegerType(),
    is_late=IntegerType(),
    delay_days=IntegerType(),
    order_item_quantity=IntegerType(),
    sales=DecimalType(10, 2),
    category_name=StringType(),
    customer_segment=StringType(),
    department_name=StringType(),
)
SHIPMENTS_SCHEMA = _schema(
    **_field_types(CLEAN_SHIPMENTS_SCHEMA, without=("is_late", "delay_days"))
)
SHIPMENT_RECORDS_SCHEMA = _schema(
    record_id=LongType(), **_field_types(CLEAN_SHIPMENTS_SCHEMA)
)
UPCOMING_SHIPMENTS_SCHEMA = _schema(
    line_id=LongType(),
    **_field_types(
        SHIPMENTS_SCHEMA, without=(SHIPPED_AT, "late_delivery_risk", ACTUAL_DAYS)
    ),
)
RAW_SHIPMENTS_SCHEMA = _schema(
    record_id=LongType(),
    order_id=LongType(),
    **dict.fromkeys(
        _field_types(SHIPMENTS_SCHEMA, without=("order_id",)), StringType()
    ),
)

WEATHER_LOG_SCHEMA = _schema(
    pulled_at_utc=TimestampType(),
    city=StringType(),
    temp_c=DecimalType(5, 2),
    condition=StringType(),
    description=StringType(),
    wind_speed_ms=DecimalType(5, 2),
    humidity_pct=IntegerType(),
)
HISTORICAL_WEATHER_SCHEMA = _schema(
    order_city=StringType(),
    date=DateType(),
    precipitation_mm=DecimalType(6, 2),
    temp_mean_c=DecimalType(5, 2),
    weather_code=IntegerType(),
)
LABELLED_WEATHER_SCHEMA = _schema(
    **_field_types(HISTORICAL_WEATHER_SCHEMA), weather_condition=StringType()
)
GEOCODED_CITIES_SCHEMA = _schema(
    order_city=StringType(),
    shipment_count=LongType(),
    matched_name=StringType(),
    country=StringType(),
    latitude=DoubleType(),
    longitude=DoubleType(),
)
HUBS_SCHEMA = _schema(city=StringType(), lat=DoubleType(), lon=DoubleType())

LANDED_FILES_SCHEMA = _schema(
    file_id=LongType(),
    file_name=StringType(),
    landed_at=TimestampType(),
    content=BinaryType(),
)
CITY_RESPONSES_SCHEMA = _schema(
    response_id=LongType(),
    order_city=StringType(),
    fetched_at=TimestampType(),
    status=IntegerType(),
    body=StringType(),
)
HUB_RESPONSES_SCHEMA = _schema(
    response_id=LongType(),
    city=StringType(),
    fetched_at=TimestampType(),
    landed_at=TimestampType(),
    status=IntegerType(),
    body=StringType(),
)

INPUT_SCHEMAS = {
    "shipments": SHIPMENTS_SCHEMA,
    "upcoming_shipments": UPCOMING_SHIPMENTS_SCHEMA,
    "raw_shipments": RAW_SHIPMENTS_SCHEMA,
    "shipment_exports": LANDED_FILES_SCHEMA,
    "historical_weather": HISTORICAL_WEATHER_SCHEMA,
    "geocode_responses": CITY_RESPONSES_SCHEMA,
    "archive_responses": CITY_RESPONSES_SCHEMA,
    "hubs": HUBS_SCHEMA,
    "weather_log": WEATHER_LOG_SCHEMA,
    "weather_log_files": LANDED_FILES_SCHEMA,
    "current_responses": HUB_RESPONSES_SCHEMA,
}

# Maximum length, in characters, of string columns in the warehouse.
DEFAULT_TEXT_LIMIT = 100
TEXT_LIMITS = {
    "market": 50,
    "shipping_mode": 50,
    "customer_segment": 50,
    "condition": 50,
    "description": 150,
    "weather_condition": 30,
}


def get_text_limits(schema: StructType) -> dict[str, int]:
    """Return the maximum length of each string column in `schema`."""
    return {
        field.name: TEXT_LIMITS.get(field.name, DEFAULT_TEXT_LIMIT)
        for field in schema
        if isinstance(field.dataType, StringType)
    }
