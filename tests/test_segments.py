"""Tests that the high-risk segment search scales with the number of dimension value combinations."""

from latelane import scaling
from latelane.operators.segments import high_risk_segments
from tests.support import assert_same_rows, make_input_df, make_order_line, collect_rows


def test_partition_count_scales_with_cardinality_without_changing_results(
    spark, monkeypatch
):
    def find_segments(num_cities):
        rows = [
            make_order_line(
                n % 2, 0, order_city=str(n % num_cities), category_name=str(n % 7)
            )
            for n in range(40 * num_cities)
        ]
        return high_risk_segments(make_input_df(spark, "shipments", rows))

    num_cities = 4 * spark.sparkContext.defaultParallelism
    expected = collect_rows(find_segments(num_cities))
    assert len(expected) == num_cities // 2
    monkeypatch.setattr(scaling, "TASK_LIMIT_BYTES", 40_000)
    assert_same_rows(find_segments(num_cities), expected)
    assert (
        find_segments(4 * num_cities).rdd.getNumPartitions()
        > 3 * find_segments(num_cities).rdd.getNumPartitions()
    )
