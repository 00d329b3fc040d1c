"""Enrichment jobs: geocode the top cities by volume, build their weather history and quarantine invalid responses."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from latelane.operators import geocoding, responses, weather_history
from latelane.plans.result import JobResult, finish_job
from latelane.scaling import as_lookup, run_concurrently, checkpoint_measured
from latelane.schemas import (
    CITY_RESPONSES_SCHEMA,
    GEOCODED_CITIES_SCHEMA,
    LABELLED_WEATHER_SCHEMA,
)
from latelane.sources.publishing import register_current_version
from latelane.sources.tables import CSV, EDITABLE_CSV, Table

log = logging.getLogger(__name__)


def geocoded_cities_table(spark: SparkSession, out_dir: str) -> Table:
    """Return the `geocode_top_cities` output table. Delete a row manually to exclude a bad match from the next job."""
    return Table(
        spark, f"{out_dir}/top_cities_geocoded", GEOCODED_CITIES_SCHEMA, EDITABLE_CSV
    )


def weather_history_table(spark: SparkSession, out_dir: str) -> Table:
    """Return the `build_history` output table."""
    return Table(spark, f"{out_dir}/weather_history", LABELLED_WEATHER_SCHEMA, CSV)


def geocode_top_cities(
    shipments: DataFrame,
    geocode_responses: DataFrame,
    out_dir: str,
    top_n: int = geocoding.TOP_CITIES,
) -> JobResult:
    """Write the `top_n` cities with their geocoding match. Unmatched cities are reported, not replaced by others."""
    city_names = F.collect_list("order_city")
    top_cities, city_metrics = checkpoint_measured(
        geocoding.top_cities(shipments, top_n), names=city_names
    )
    geocode_responses = geocode_responses.filter(
        F.col("order_city").isin(city_metrics["names"])
    )
    matched_cities = F.broadcast(top_cities).join(
        geocoding.get_latest_matches(geocode_responses), "order_city"
    )
    output_table = geocoded_cities_table(shipments.sparkSession, out_dir)
    rejected_count, write_metrics = run_concurrently(
        output_table.spark,
        lambda: write_rejected_responses(
            responses.validate_geocode_responses(geocode_responses),
            f"{out_dir}/geocode_rejects",
        ),
        lambda: output_table.replace(
            geocoding.sort_by_volume_desc(matched_cities).limit(top_n), names=city_names
        ),
    )
    register_current_version(output_table)
    unmatched_names = sorted(set(city_metrics["names"]) - set(write_metrics["names"]))
    if unmatched_names:
        log.warning("No place match for %s.", ", ".join(unmatched_names))
    geocoded_cities = geocoding.sort_by_volume_desc(output_table.read()).limit(top_n)
    return finish_job(
        "geocode",
        geocoded_cities,
        rows=write_metrics["rows"],
        unmatched=unmatched_names,
        rejected=rejected_count,
    )


def build_history(
    shipments: DataFrame, archive_responses: DataFrame, out_dir: str
) -> JobResult:
    """Rebuild the daily weather history of the geocoded cities for the order period.

    If none of their archive responses is valid, the existing output is left unchanged.
    """
    spark = shipments.sparkSession
    cities_table = geocoded_cities_table(spark, out_dir)
    output_table = weather_history_table(spark, out_dir)
    if not cities_table.exists():
        raise FileNotFoundError(
            f"There is no list of geocoded cities at {cities_table.path}; run the geocoding job first."
        )
    archive_responses = archive_responses.join(
        as_lookup(cities_table.read().select("order_city")), "order_city", "left_semi"
    )
    validated_responses = responses.nullify_valid_bodies(
        responses.validate_archive_responses(archive_responses)
    )
    validated_responses, response_metrics = checkpoint_measured(
        validated_responses, usable=F.count_if(responses.is_ok())
    )

    def write_history() -> dict[str, int]:
        if not response_metrics["usable"]:
            log.warning(
                "No archive answer is usable, so the weather history stays as it was."
            )
            return {"rows": 0}
        metrics = output_table.replace(
            weather_history.build_order_period_history(validated_responses, shipments)
        )
        register_current_version(output_table)
        return metrics

    rejected_count, write_metrics = run_concurrently(
        spark,
        lambda: write_rejected_responses(
            validated_responses, f"{out_dir}/archive_rejects"
        ),
        write_history,
    )
    return finish_job(
        "history", output_table.read(), **write_metrics, rejected=rejected_count
    )


def split_responses(
    geocode_responses: DataFrame,
    archive_responses: DataFrame,
    live_responses: DataFrame,
    out_dir: str,
) -> JobResult:
    """Write each service's deduplicated responses to `usable` and `rejected` partitions.

    Both retain the status and body, with the reason in `outcome`, and are written in a single pass.
    """
    validated_by_source = {
        "geocode": responses.validate_geocode_responses(geocode_responses),
        "archive": responses.validate_archive_responses(archive_responses),
        "current": responses.validate_live_responses(live_responses).withColumnRenamed(
            "city", "order_city"
        ),
    }
    geocode_df, archive_df, live_df = (
        df.select(
            F.lit(source).alias("source"), *CITY_RESPONSES_SCHEMA.names, "outcome"
        )
        for source, df in validated_by_source.items()
    )
    all_responses = geocode_df.unionByName(archive_df).unionByName(live_df.distinct())
    validation_status = F.when(responses.is_ok(), "usable").otherwise("rejected")
    output_table = Table(
        all_responses.sparkSession,
        f"{out_dir}/responses",
        all_responses.schema,
        partition=validation_status,
        gather=False,
    )
    write_metrics = output_table.replace(
        all_responses, rejected=F.count_if(~responses.is_ok())
    )
    return finish_job("split responses", output_table.read(), **write_metrics)


def write_rejected_responses(validated_responses: DataFrame, path: str) -> int:
    """Overwrite the table at `path` with the responses that failed validation and return their count."""
    rejected_responses = responses.get_rejected_responses(validated_responses)
    count = Table(
        validated_responses.sparkSession, path, rejected_responses.schema
    ).replace(rejected_responses)["rows"]
    if count:
        log.warning("%d answers are unusable; see %s.", count, path)
    return count
