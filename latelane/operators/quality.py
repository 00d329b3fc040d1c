"""Data quality checks that catch input problems before they affect reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType, StructField, StructType

from latelane.functions.aggregates import most_frequent, total
from latelane.functions.lateness import is_late
from latelane.functions.names import name_key
from latelane.functions.parsing import (
    INTEGER,
    PLAIN_DECIMAL,
    matches_pattern,
    parse_offset_timestamp,
    parse_as,
    nullify_missing,
)
from latelane.scaling import as_lookup, checkpoint, prevent_broadcast, spread
from latelane.schemas import (
    DAY_COUNT_COLUMNS,
    ORDERED_AT,
    SHIPMENTS_SCHEMA,
    SHIPPED_AT,
    get_text_limits,
)
from latelane.sources.csv_files import UTF_8
from latelane.sources.landed_files import explode_data_lines, unquote, with_headers

NAME_COLUMNS = ("order_region", "order_city", "shipping_mode")


def shipment_quality_report(shipments: DataFrame) -> DataFrame:
    """Return one row per quality check with the number of order lines that fail it.

    Duplicate detection compares all columns only for rows that share a hash, so the count is
    exact without holding most rows in memory.
    """
    failure_conditions = {
        f"null_{name}": F.col(name).isNull() for name in SHIPMENTS_SCHEMA.names
    } | {
        "shipped_before_ordered": F.col(SHIPPED_AT) < F.col(ORDERED_AT),
        "negative_days": F.least(*DAY_COUNT_COLUMNS) < 0,
        "quantity_below_one": F.col("order_item_quantity") < 1,
        "risk_flag_disagrees": F.col("late_delivery_risk") != is_late().cast("int"),
    }
    failure_counts = shipments.agg(
        F.count("*").alias("total_rows"),
        *(
            F.count_if(condition).alias(name)
            for name, condition in failure_conditions.items()
        ),
    )
    check_names = [*failure_conditions, "repeated_row"]
    return (
        failure_counts.unionByName(
            _count_duplicates(shipments.select(*SHIPMENTS_SCHEMA.names)),
            allowMissingColumns=True,
        )
        .agg(*(total(name).alias(name) for name in ("total_rows", *check_names)))
        .unpivot("total_rows", check_names, "check_name", "failed_rows")
        .select("check_name", "failed_rows", "total_rows")
    )


def _count_duplicates(df: DataFrame) -> DataFrame:
    """Return a single row with the duplicate count in `repeated_row`, excluding first occurrences."""
    hashed = df.withColumn("digest", F.xxhash64(*df.columns))
    duplicate_hashes = (
        hashed.groupBy("digest").count().filter(F.col("count") > 1).select("digest")
    )
    row_counts = (
        hashed.join(as_lookup(duplicate_hashes), "digest", "left_semi")
        .groupBy(*df.columns)
        .count()
    )
    return row_counts.agg(total(F.col("count") - 1).alias("repeated_row"))


def find_invalid_fields(
    records: DataFrame, schema: StructType = SHIPMENTS_SCHEMA
) -> DataFrame:
    """Return one row per string field that fails to parse as its `schema` type or is too long to load."""
    max_lengths = get_text_limits(schema)

    def validate_field(field: StructField) -> Column:
        raw_value = F.col(field.name)
        if field.name in max_lengths:
            problem = F.when(F.length(raw_value) > max_lengths[field.name], "too_long")
        else:
            parse_failed = (
                nullify_missing(raw_value).isNotNull()
                & parse_as(raw_value, field.dataType).isNull()
            )
            problem = F.when(
                parse_failed,
                "bad_number" if isinstance(field.dataType, NumericType) else "bad_time",
            )
        return F.struct(
            F.lit(field.name).alias("column_name"),
            raw_value.alias("raw_value"),
            problem.alias("problem"),
        )

    string_columns = {
        field.name for field in records.schema if isinstance(field.dataType, StringType)
    }
    validation_results = F.array(
        *(validate_field(field) for field in schema if field.name in string_columns)
    )
    return (
        spread(records)
        .select("record_id", F.inline(validation_results))
        .filter(F.col("problem").isNotNull())
    )


def profile_columns(df: DataFrame, schema: StructType) -> DataFrame:
    """Return the type, length limit, non-null count and over-length count of each column in `schema`."""
    max_lengths = get_text_limits(schema)

    def profile_field(field: StructField) -> Column:
        max_length = F.lit(max_lengths.get(field.name)).cast("int")
        return F.struct(
            F.lit(field.name).alias("column_name"),
            F.lit(field.dataType.simpleString()).alias("data_type"),
            max_length.alias("max_length"),
            F.count(field.name).alias("filled_rows"),
            F.count_if(F.length(F.col(field.name).cast("string")) > max_length).alias(
                "too_long_rows"
            ),
        )

    return (
        df.to(schema)
        .agg(F.array(*map(profile_field, schema)).alias("columns"))
        .select(F.inline("columns"))
    )


def infer_column_types(files: DataFrame, encoding: str = UTF_8) -> DataFrame:
    """Infer the narrowest type that fits all non-missing values in each column of each CSV file."""
    value = F.col("value")
    type_matches = (
        explode_data_lines(files, encoding)
        .select("file_id", F.posexplode("fields").alias("index", "field"))
        .select("file_id", "index", unquote(F.col("field")).alias("value"))
        .filter(nullify_missing(value).isNotNull())
        .groupBy("file_id", "index")
        .agg(
            F.count("*").alias("filled"),
            F.every(matches_pattern(value, INTEGER)).alias("integer"),
            F.every(matches_pattern(value, PLAIN_DECIMAL)).alias("decimal"),
            F.every(
                (value == F.trim(value)) & parse_offset_timestamp(value).isNotNull()
            ).alias("timestamp"),
        )
    )
    narrowest_type = F.coalesce(
        *(F.when(F.col(name), name) for name in ("integer", "decimal", "timestamp")),
        F.lit("text"),
    )
    return (
        with_headers(files, encoding)
        .select("file_id", F.posexplode("header").alias("index", "column_name"))
        .join(prevent_broadcast(type_matches), ["file_id", "index"], "left")
        .select(
            "file_id",
            (F.col("index") + 1).alias("position"),
            "column_name",
            F.when(F.col("filled").isNull(), "empty")
            .otherwise(narrowest_type)
            .alias("inferred_type"),
            F.zeroifnull("filled").alias("filled"),
        )
    )


def find_city_name_conflicts(shipments: DataFrame) -> DataFrame:
    """Find city names that are unreliable join keys because they have multiple spellings or countries."""
    spelling_keys = ["city_key", "order_city"]
    city_counts = (
        shipments.filter(F.col("order_city").isNotNull())
        .groupBy("order_city", "order_country")
        .count()
        .withColumn("city_key", name_key(F.col("order_city")))
        .groupingSets(
            [spelling_keys, [*spelling_keys, "order_country"]],
            *spelling_keys,
            "order_country",
        )
        .agg(
            F.sum("count").alias("lines"),
            (F.grouping("order_country") == 1).alias("is_spelling"),
        )
    )
    is_spelling_subtotal = F.col("is_spelling")
    return (
        city_counts.groupBy("city_key")
        .agg(
            most_frequent(
                F.when(is_spelling_subtotal, F.col("order_city")), "lines"
            ).alias("main_spelling"),
            F.count_if(is_spelling_subtotal).alias("spellings"),
            F.count_distinct("order_country").alias("countries"),
            total("lines", is_spelling_subtotal).alias("total_shipments"),
        )
        .filter((F.col("spellings") > 1) | (F.col("countries") > 1))
    )


def normalize_spellings(
    shipments: DataFrame, columns: Sequence[str] = NAME_COLUMNS
) -> DataFrame:
    """Replace each name in `columns` with its most frequent spelling, breaking ties in ascending order.

    Spellings match if they differ only in case, accents or leading and trailing spaces. The lookup
    holds only non-canonical variants, so the join stays small regardless of the number of names.
    """
    spelling_counts = checkpoint(
        shipments.unpivot([], list(columns), "column", "spelling")
        .filter(F.col("spelling").isNotNull())
        .groupBy("column", "spelling")
        .count()
        .withColumn("key", name_key(F.col("spelling")))
    )
    canonical = spelling_counts.groupBy("column", "key").agg(
        most_frequent("spelling", "count").alias("usual")
    )
    variants = checkpoint(
        spelling_counts.join(prevent_broadcast(canonical), ["column", "key"]).filter(
            F.col("spelling") != F.col("usual")
        )
    )
    normalized = shipments
    for name in columns:
        corrections = as_lookup(
            variants.filter(F.col("column") == name).select(
                F.col("spelling").alias(name), "usual"
            )
        )
        normalized = (
            normalized.join(corrections, name, "left")
            .withColumn(name, F.coalesce("usual", name))
            .drop("usual")
        )
    return normalized.select(*shipments.columns)
