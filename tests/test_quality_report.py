"""Tests that duplicate rows are counted exactly without holding all rows in memory."""

from pyspark.sql import functions as F

from latelane import scaling
from latelane.operators.quality import shipment_quality_report
from tests.support import make_input_df, get_operator_row_counts


def get_duplicate_row_check(report):
    return next(row[1:] for row in report.collect() if row.check_name == "repeated_row")


def test_only_candidate_duplicates_are_grouped_by_all_columns(spark):
    report = shipment_quality_report(
        make_input_df(
            spark, "shipments", [{"order_id": n % 4_990} for n in range(5_000)]
        )
    )
    assert get_duplicate_row_check(report) == (10, 5_000)
    assert max(get_operator_row_counts(report, "HashAggregate")) < 500


def test_hash_collisions_are_not_counted_as_duplicates(spark, monkeypatch):
    # xxhash64 skips nulls, so rows with the same value in different columns collide.
    lines = make_input_df(
        spark,
        "shipments",
        [{"market": "A"}, {"order_city": "A"}, {"order_city": "A"}, {}, {}, {}],
    )
    assert lines.select(F.xxhash64(*lines.columns)).distinct().count() == 2
    assert get_duplicate_row_check(shipment_quality_report(lines)) == (3, 6)
    monkeypatch.setattr(scaling, "BROADCAST_LIMIT_BYTES", -1)
    assert get_duplicate_row_check(shipment_quality_report(lines)) == (3, 6)
