"""Geocode review job: save all matches, exclude incorrect ones, and publish weather for the remaining cities."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from latelane.operators import geocoding, responses, weather_history
from latelane.plans.enrich import write_rejected_responses
from latelane.plans.result import JobResult, finish_job
from latelane.scaling import as_lookup, checkpoint, checkpoint_measured
from latelane.schemas import GEOCODED_CITIES_SCHEMA, LABELLED_WEATHER_SCHEMA
from latelane.sources.filesystem import FileSystem
from latelane.sources.publishing import register_current_version, publish
from latelane.sources.tables import CSV, EDITABLE_CSV, Table

log = logging.getLogger(__name__)

REVIEWED_HISTORY_SCHEMA = StructType(
    [
        LABELLED_WEATHER_SCHEMA[0],
        GEOCODED_CITIES_SCHEMA["country"],
        *LABELLED_WEATHER_SCHEMA[1:],
    ]
)
_REQUIRED_COLUMNS = ("order_city", "country", "latitude", "longitude")


def save_city_list(
    shipments: DataFrame, geocode_responses: DataFrame, out_dir: str
) -> DataFrame:
    """Publish each city's geocode match and `is_suspect` flag to the `city_review` CSV for manual editing."""
    flagged_df = checkpoint(
        geocoding.flag_country_mismatches(
            geocoding.get_latest_matches(geocode_responses), shipments
        )
    )
    publish(
        flagged_df.orderBy(F.desc("is_suspect"), "order_city"),
        f"{out_dir}/city_review",
        EDITABLE_CSV,
    )
    return flagged_df


def read_city_list(spark: SparkSession, path: str) -> DataFrame:
    """Read a reviewed city list from a CSV with a header, a directory of them, or a published list edited in place."""
    fs = FileSystem(spark, path)
    if not fs.exists(path):
        raise FileNotFoundError(
            f"The reviewed city list is missing: there is nothing at {path}."
        )
    table_dirs = Table(spark, path, StructType(), EDITABLE_CSV).folders()
    cities = spark.read.options(**EDITABLE_CSV.read_options).csv(table_dirs or path)
    if missing_columns := [
        name for name in _REQUIRED_COLUMNS if name not in cities.columns
    ]:
        raise ValueError(
            f"The reviewed city list at {path} lacks these columns: {', '.join(missing_columns)}."
        )
    typed_columns = (
        F.col(name).try_cast(GEOCODED_CITIES_SCHEMA[name].dataType).alias(name)
        for name in _REQUIRED_COLUMNS
    )
    return cities.select(*typed_columns)


def reviewed_history(
    shipments: DataFrame,
    geocode_responses: DataFrame,
    archive_responses: DataFrame,
    out_dir: str,
    city_list: str | None = None,
) -> JobResult:
    """Overwrite `reviewed_history` with daily weather for the approved cities over the order date range.

    A city is approved if it has coordinates and is in the manually edited `city_list` or, when no list is given,
    is not flagged as suspect. The other cities are written to `removed_cities`. If there are no valid archive
    responses, the existing history is left unchanged.
    """
    spark = shipments.sparkSession
    edited_df = read_city_list(spark, city_list) if city_list else None
    matches = save_city_list(shipments, geocode_responses, out_dir)
    approved_df = (
        matches.filter(~F.col("is_suspect").eqNullSafe(True))
        if edited_df is None
        else edited_df
    )
    geocoded_df = approved_df.dropna(subset=["latitude", "longitude"])
    cities = as_lookup(
        geocoded_df.groupBy("order_city").agg(F.min("country").alias("country"))
    )
    removed_df = matches.join(cities, "order_city", "left_anti")
    removed_count = Table(
        spark, f"{out_dir}/removed_cities", removed_df.schema
    ).replace(removed_df)["rows"]

    validated_df = responses.nullify_valid_bodies(
        responses.validate_archive_responses(archive_responses)
    )
    validated_df, response_counts = checkpoint_measured(
        validated_df, usable=F.count_if(responses.is_ok())
    )
    metrics = {
        "rows": 0,
        "removed_cities": removed_count,
        "rejected": write_rejected_responses(
            validated_df, f"{out_dir}/archive_rejects"
        ),
    }
    output_table = Table(
        spark, f"{out_dir}/reviewed_history", REVIEWED_HISTORY_SCHEMA, CSV
    )
    if response_counts["usable"]:
        daily_weather = weather_history.build_order_period_history(
            validated_df.join(cities, "order_city", "left_semi"), shipments
        )
        metrics |= output_table.replace(daily_weather.join(cities, "order_city"))
        register_current_version(output_table)
    else:
        log.warning(
            "No archive answer is usable, so the reviewed history stays as it was."
        )
    return finish_job("reviewed history", output_table.read(), **metrics)
