"""Jobs that apply incremental updates to existing tables without a full reload."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType, TimestampNTZType

from latelane.functions.lateness import LATENESS_METRICS
from latelane.operators import responses, weather_history
from latelane.operators.cleaning import conform
from latelane.operators.reports import tally
from latelane.plans.enrich import write_rejected_responses
from latelane.plans.result import JobResult, finish_job
from latelane.scaling import as_lookup, checkpoint, checkpoint_measured, spread
from latelane.schemas import (
    HISTORICAL_WEATHER_SCHEMA,
    LANE_KEY,
    ORDERED_AT,
    SHIPMENTS_SCHEMA,
)
from latelane.sources.tables import Table, month_partition

log = logging.getLogger(__name__)

REVISED_HISTORY_SCHEMA = StructType(list(HISTORICAL_WEATHER_SCHEMA)).add(
    "action", "string"
)
MONTHLY_SUMMARY_SCHEMA = StructType(
    [
        StructField("order_month", TimestampNTZType()),
        *(SHIPMENTS_SCHEMA[name] for name in LANE_KEY),
        *(StructField(name, LongType()) for name in LATENESS_METRICS),
    ]
)


def shipments_table(spark: SparkSession, path: str) -> Table:
    """Return the table of order lines, partitioned by order month."""
    return Table(
        spark, path, SHIPMENTS_SCHEMA, partition=month_partition(F.col(ORDERED_AT))
    )


def revised_history_table(spark: SparkSession, path: str) -> Table:
    """Return the table of daily weather per city, with the latest merge's action recorded on each row."""
    return Table(spark, path, REVISED_HISTORY_SCHEMA)


class RestatementBatch:
    """A batch of complete restated orders, as raw string records, to merge into the `current` order lines.

    Each order in the batch replaces all existing lines of that order. `months` lists the order month
    partitions that lose or gain lines; only those need to be rewritten.
    """

    def __init__(self, records: DataFrame, current: DataFrame):
        order_month = month_partition(F.col(ORDERED_AT))
        self.lines, batch_metrics = checkpoint_measured(
            conform(spread(records), SHIPMENTS_SCHEMA).filter(
                F.col("order_id").isNotNull()
            ),
            lines=F.count("*"),
            months=F.collect_set(order_month),
        )
        self._orders = as_lookup(self.lines.select("order_id").distinct())
        superseded_df = current.join(self._orders, "order_id", "left_semi")
        self.rows_removed, months_with_deletes = superseded_df.agg(
            F.count("*"), F.collect_set(order_month)
        ).first()
        self.rows_added = batch_metrics["lines"]
        self.months = sorted({*months_with_deletes, *batch_metrics["months"]})

    def applied_to(self, affected_df: DataFrame) -> DataFrame:
        """Apply the batch to the existing lines of the affected months and return the merged lines."""
        return affected_df.join(self._orders, "order_id", "left_anti").unionByName(
            self.lines
        )


def merge_restated_orders(target_table: Table, records: DataFrame) -> JobResult:
    """Merge a batch of restated orders into a `shipments_table`. Records without an order ID are quarantined.

    All affected partitions are replaced in one atomic write, so an order is never partially updated,
    even if it moves to another month.
    """
    missing_id_df = records.filter(F.col("order_id").isNull())
    quarantined_count = Table(
        target_table.spark, f"{target_table.path}_without_order", missing_id_df.schema
    ).replace(missing_id_df)["rows"]
    batch = RestatementBatch(records, target_table.read())
    target_table.replace_partitions(
        batch.applied_to(target_table.read(batch.months)), batch.months
    )
    return finish_job(
        "merge orders",
        target_table.read(),
        rows_removed=batch.rows_removed,
        rows_added=batch.rows_added,
        set_aside=quarantined_count,
        months=batch.months,
    )


def monthly_summary_table(spark: SparkSession, path: str) -> Table:
    """Return the table of lateness metrics per order month and lane, partitioned like `shipments_table`."""
    return Table(
        spark,
        path,
        MONTHLY_SUMMARY_SCHEMA,
        partition=month_partition(F.col("order_month")),
    )


def refresh_monthly_summary(summary_table: Table, source_table: Table) -> JobResult:
    """Update a `monthly_summary_table` with all changes to a `shipments_table` since the last refresh.

    The summary's label records the last source write processed. Only months changed after that write are
    read, and they are recomputed in full rather than adjusted by deltas, so the refresh is idempotent.
    """
    summary_write = summary_table.latest_write()
    source_write = source_table.latest_write()
    deleted_months = set(summary_table.partitions()) - set(source_table.partitions())
    months = sorted(
        {
            *source_table.partitions(
                changed_after=int(summary_write.label) if summary_write else 0
            ),
            *deleted_months,
        }
    )
    if months:
        summary_table.replace_partitions(
            tally(source_table.read(months), "order_month", *LANE_KEY),
            months,
            str(source_write.number),
        )
    return finish_job("monthly summary", summary_table.read(), months=months)


def upsert_history(target_table: Table, responses_df: DataFrame) -> JobResult:
    """Upsert daily weather from archive responses into a `revised_history_table`, keyed by city and date.

    A single response can span the entire history, so the table is rewritten in full.
    """
    validated_df = checkpoint(
        responses.nullify_valid_bodies(
            responses.validate_archive_responses(responses_df)
        )
    )
    rejected_count = write_rejected_responses(
        validated_df, f"{target_table.path}_rejects"
    )
    revisions, revision_metrics = checkpoint_measured(
        weather_history.get_latest_daily_weather(validated_df), days=F.count("*")
    )
    if not revision_metrics["days"]:
        log.warning(
            "No archive answer holds a usable day, so the history stays as it was."
        )
        return finish_job(
            "upsert history",
            target_table.read().withColumn("action", F.lit("kept")),
            rejected=rejected_count,
        )
    write_metrics = target_table.replace(
        weather_history.merge_history_revisions(target_table.read(), revisions),
        updated=F.count_if(F.col("action") == "updated"),
        inserted=F.count_if(F.col("action") == "inserted"),
    )
    return finish_job(
        "upsert history", target_table.read(), **write_metrics, rejected=rejected_count
    )
