"""Diagnostic queries that explain the reports: SLAs, risk, trends and segments."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from latelane.operators import promises, risk, segments, trends
from latelane.schemas import LANE_KEY
from latelane.sources.inputs import read_input, read_inputs

# Default cutoffs: the end of the history used to score upcoming order lines, and the start of the test period.
HISTORY_END = date(2025, 1, 1)
TEST_START = date(2024, 10, 1)


def factor_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each factor's importance by the spread of late rates across its values."""
    return segments.factor_spread(read_input(spark, data_dir, "shipments"))


def geography_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the locations that contribute the most late order lines to their parent, from market down to city."""
    return segments.geography_drilldown(read_input(spark, data_dir, "shipments"))


def high_risk_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all segments of up to three factors whose late rate is at least 1.25 times the baseline."""
    return segments.high_risk_segments(read_input(spark, data_dir, "shipments"))


def sla_diagnosis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify shipping modes that are late only because their SLA is unachievable."""
    return promises.sla_diagnosis(read_input(spark, data_dir, "shipments"))


def sla_what_if(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate each shipping mode's late rate and late sales with its SLA extended by up to three days."""
    return promises.sla_what_if(read_input(spark, data_dir, "shipments"))


def recommended_promise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SLA in days that each lane could meet with 50, 90 and 99 percent reliability."""
    return promises.recommended_promise(read_input(spark, data_dir, "shipments"))


def operational_risk_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank lanes with operationally actionable lateness by descending risk."""
    return risk.operational_risk_ranking(read_input(spark, data_dir, "shipments"))


def flag_high_risk_shipments(
    spark: SparkSession, data_dir: str, cutoff: date = HISTORY_END
) -> DataFrame:
    """Return each upcoming order line with its lane's risk score and a high-risk flag."""
    shipments, upcoming_df = read_inputs(
        spark, data_dir, "shipments", "upcoming_shipments"
    )
    flagged_df = risk.flag_high_risk(upcoming_df, risk.scores_as_of(shipments, cutoff))
    return flagged_df.select(
        "line_id", "order_id", *LANE_KEY, "risk_score", "is_high_risk"
    )


def point_in_time_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each lane's daily risk score without look-ahead bias."""
    return risk.point_in_time_risk(read_input(spark, data_dir, "shipments"))


def risk_score_backtest(
    spark: SparkSession, data_dir: str, cutoff: date = TEST_START
) -> DataFrame:
    """Backtest each alert threshold against orders placed on or after the cutoff."""
    return risk.risk_score_backtest(read_input(spark, data_dir, "shipments"), cutoff)


def monthly_dip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly trend, flagging months with an anomalously low late rate."""
    return trends.monthly_dip(read_input(spark, data_dir, "shipments"))


def coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find months in which a region's data appears to be missing."""
    return trends.coverage_gaps(read_input(spark, data_dir, "shipments"))


def mix_adjusted_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much of each month's late rate is explained by its lane mix."""
    return trends.mix_adjusted_trend(read_input(spark, data_dir, "shipments"))


def rolling_late_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each city's late rate over a rolling four-week window."""
    return trends.rolling_late_rate(read_input(spark, data_dir, "shipments"))


def lane_surges(spark: SparkSession, data_dir: str, min_z: float = 3.0) -> DataFrame:
    """Find weeks in which a lane's lateness spiked above its recent baseline."""
    return trends.lane_surges(read_input(spark, data_dir, "shipments"), min_z=min_z)


def daily_overdue_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count open order lines per lane and day, along with the number and value of those overdue."""
    return trends.overdue_backlog(read_input(spark, data_dir, "shipments"))
