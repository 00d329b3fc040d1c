"""Streaming jobs for orders: cleaning incoming exports, updating risk scores and generating alerts."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from latelane.functions.aggregates import get_max_row_per_key
from latelane.functions.calendar import order_day, utc_day
from latelane.functions.lateness import HIGH_RISK_THRESHOLD, MIN_VOLUME, risk_score
from latelane.functions.weather import SEVERE_LIVE_CONDITIONS
from latelane.operators import cleaning
from latelane.operators.reports import tally
from latelane.operators.risk import flag_high_risk
from latelane.plans.increments import append_new_rows
from latelane.scaling import as_lookup
from latelane.schemas import CLEAN_SHIPMENTS_SCHEMA, LANE_KEY
from latelane.sources.tables import Table, day_partition
from latelane.streaming.batches import (
    append_batch_idempotently,
    run_available_now,
    first_sightings,
    run_foreach_batch,
    upsert_streaming_aggregate,
)

log = logging.getLogger(__name__)

FILE_IDENTITY_SCHEMA = StructType().add("file_name", "string").add("digest", "string")


def clean_landing_exports(exports_df: DataFrame, path: str) -> DataFrame:
    """Clean export files into the table at `path`, deduplicating files by name and content.

    Only names and digests are compared, so deduplication does not shuffle file contents. Rejected
    files are listed in `<path>_refused`.
    """
    spark = exports_df.sparkSession
    shipments_table = Table(spark, path, CLEAN_SHIPMENTS_SCHEMA)
    ledger = Table(
        spark,
        f"{path}_ledger",
        FILE_IDENTITY_SCHEMA,
        partition=F.substring("digest", 1, 1),
    )

    def process_batch(batch_df: DataFrame, label: str) -> None:
        audited_df = cleaning.audit_headers(
            batch_df.withColumn("digest", F.sha2("content", 256)),
            *FILE_IDENTITY_SCHEMA.names,
        )
        deduplicated_df = get_max_row_per_key(
            audited_df, FILE_IDENTITY_SCHEMA.names, ["file_id"]
        )
        with first_sightings(ledger, deduplicated_df, FILE_IDENTITY_SCHEMA.names) as (
            new_df,
            _,
        ):
            rejected_count = append_batch_idempotently(
                f"{path}_refused", new_df.filter(~F.col("usable")), label
            )
            if rejected_count:
                log.warning(
                    "%d exports are refused; see %s_refused.", rejected_count, path
                )
            new_exports_df = batch_df.join(
                as_lookup(new_df.select("file_id")), "file_id", "left_semi"
            )
            append_batch_idempotently(
                path, cleaning.clean_exports(new_exports_df), label
            )

    run_foreach_batch(exports_df, shipments_table, process_batch)
    return shipments_table.read()


def live_risk_scores(
    shipments_df: DataFrame, path: str, min_volume: int = MIN_VOLUME
) -> DataFrame:
    """Upsert risk scores for lanes with more than `min_volume` order lines so far. The state is one row per lane."""
    scores_df = (
        tally(shipments_df, *LANE_KEY)
        .filter(F.col("total_shipments") > min_volume)
        .select(*LANE_KEY, "total_shipments", "late_shipments", risk_score())
    )
    return upsert_streaming_aggregate(scores_df, path, LANE_KEY)


def append_high_risk_alerts(
    order_lines_df: DataFrame,
    scores_df: DataFrame,
    path: str,
    threshold: float = HIGH_RISK_THRESHOLD,
) -> DataFrame:
    """Append an alert for each order line whose lane scores at least `threshold` in the static `scores_df`.

    The job is stateless, and Spark's file sink writes each batch exactly once.
    """
    high_risk_df = flag_high_risk(order_lines_df, scores_df, threshold).filter(
        "is_high_risk"
    )
    alerts_df = high_risk_df.select(
        "line_id", "order_id", *LANE_KEY, "sales", "risk_score"
    )
    run_available_now(
        alerts_df.writeStream.format("parquet").option("path", path), path
    )
    return order_lines_df.sparkSession.read.schema(alerts_df.schema).parquet(path)


def append_severe_weather_alerts(
    order_lines_df: DataFrame, readings_df: DataFrame, path: str
) -> DataFrame:
    """Append one alert for each order line with a snow or thunder reading in its city on its order day.

    Either side may arrive arbitrarily late. A stream-stream join would hold every order line in the
    state store indefinitely, so both sides are stored in tables partitioned by day instead, and each
    batch joins only the partitions that received data.
    """
    spark = order_lines_df.sparkSession
    join_keys = ["order_city", "order_day"]
    orders_df = order_lines_df.select(
        "line_id",
        "order_id",
        "order_city",
        order_day().alias("order_day"),
        "shipping_mode",
    )
    severe_weather_df = readings_df.filter(
        F.col("condition").isin(*SEVERE_LIVE_CONDITIONS)
    ).select(
        F.col("city").alias("order_city"), utc_day("pulled_at_utc").alias("order_day")
    )
    orders_table, severe_days_table, alerts_table = (
        Table(spark, location, df.schema, partition=day_partition(F.col("order_day")))
        for location, df in (
            (f"{path}_orders", orders_df),
            (f"{path}_severe_days", severe_weather_df),
            (path, orders_df),
        )
    )

    def process_batch(batch_df: DataFrame, label: str) -> None:
        batch_df, affected_days = alerts_table.locate(batch_df)
        if not orders_table.has(label):
            orders_table.append(batch_df.filter("is_order"), label)
        append_new_rows(
            severe_days_table,
            batch_df.filter(~F.col("is_order")).select(*join_keys),
            join_keys,
        )
        days_to_join = set(affected_days) & set(orders_table.partitions())
        matched_df = orders_table.read(days_to_join).join(
            as_lookup(severe_days_table.read(days_to_join)), join_keys, "left_semi"
        )
        append_new_rows(alerts_table, matched_df, ["line_id"])

    events_df = orders_df.withColumn("is_order", F.lit(True)).unionByName(
        severe_weather_df.withColumn("is_order", F.lit(False)), True
    )
    run_foreach_batch(events_df.dropna(subset=join_keys), alerts_table, process_batch)
    return alerts_table.read()
