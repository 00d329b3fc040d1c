"""Tests for query plan scalability: column pruning, shuffle counts and size-based broadcasts."""

import re
from datetime import date, datetime
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from latelane import scaling, session
from latelane.operators import sampling, weather_effects
from latelane.plans.increments import null_safe_anti_join
from latelane.queries.catalog import get_entry_points
from latelane.queries.plain_sql import load_sql
from latelane.schemas import DAY_COUNT_COLUMNS, LANE_KEY, ORDERED_AT
from latelane.sources.inputs import read_input
from latelane.sources.tables import Table
from tests import awkward
from tests.support import (
    assert_same_rows,
    make_input_df,
    append_input_file,
    get_physical_plan,
    collect_rows,
    run_sql,
)

QUERIES = get_entry_points()


def scanned_columns(spark, df):
    plan = spark._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )
    return [
        set(re.findall(r"(\w+):", schema))
        for schema in re.findall(r"ReadSchema: struct<(.*)>", plan)
    ]


@pytest.mark.parametrize(
    "name, keys",
    [
        ("on_time_kpi", []),
        ("risk_score", ["order_region", "shipping_mode"]),
        ("sla_diagnosis", ["shipping_mode"]),
        ("recommended_promise", ["order_region", "shipping_mode"]),
        (
            "risk_score_backtest",
            ["order_region", "shipping_mode", "order_date_dateorders"],
        ),
        ("rolling_late_rate", ["order_city", "order_date_dateorders"]),
    ],
)
def test_reports_use_one_pruned_scan_and_partially_aggregate_before_shuffle(
    spark, small_dir, name, keys
):
    result = QUERIES[name](spark, small_dir)
    assert scanned_columns(spark, result) == [{*DAY_COUNT_COLUMNS, *keys}]
    assert "partial_count" in get_physical_plan(result).rpartition("Exchange")[2]


@pytest.mark.parametrize("name", ["late_by_category_top15", "top_cities"])
def test_top_n_queries_avoid_full_sort(spark, small_dir, name):
    assert "TakeOrderedAndProject" in get_physical_plan(QUERIES[name](spark, small_dir))


@pytest.mark.parametrize(
    "name", ["parse_geocode", "parse_daily_weather", "parse_current_weather"]
)
def test_each_response_body_is_parsed_once(spark, small_dir, name):
    assert get_physical_plan(QUERIES[name](spark, small_dir)).count("parseJson") == 1


@pytest.mark.parametrize(
    "name, table",
    [
        ("csv_scan_latin1", "shipment_exports"),
        ("parse_geocode", "geocode_responses"),
        ("parse_daily_weather", "archive_responses"),
    ],
)
def test_decoding_avoids_shuffles_and_python_udfs_with_one_task_per_core(
    spark, tmp_path, name, table
):
    for _ in range(spark.sparkContext.defaultParallelism):
        append_input_file(tmp_path, table, awkward.generate_tables()[table][:1])
    assert not re.search(
        "Exchange|Python", get_physical_plan(QUERIES[name](spark, str(tmp_path)))
    )


@pytest.mark.parametrize(
    "name, later_shuffles", [("late_by_weather", 2), ("weather_delay_correlation", 1)]
)
def test_large_weather_joins_reuse_aggregation_shuffles(
    spark, small_dir, monkeypatch, name, later_shuffles
):
    monkeypatch.setattr(scaling, "BROADCAST_LIMIT_BYTES", -1)
    plan = get_physical_plan(QUERIES[name](spark, small_dir))
    assert "Broadcast" not in plan and plan.count("Exchange") == 2 + later_shuffles


@pytest.mark.parametrize("name", ["late_by_weather", "weather_adjusted_odds"])
def test_weather_reports_are_correct_when_history_exceeds_broadcast_limit(
    spark, data_dir, monkeypatch, name
):
    monkeypatch.setattr(scaling, "BROADCAST_LIMIT_BYTES", -1)
    assert_same_rows(QUERIES[name](spark, data_dir), run_sql(data_dir, load_sql(name)))


def test_join_with_missing_table_is_eliminated(spark, tmp_path):
    df = spark.range(5)
    empty_df = Table(spark, str(tmp_path), df.schema).read()
    assert "Join" not in get_physical_plan(
        null_safe_anti_join(df, empty_df, ["id"]).union(
            null_safe_anti_join(empty_df, df, ["id"])
        )
    )


def test_lookup_broadcast_uses_measured_rather_than_estimated_size(spark):
    def get_join_plan(width):
        text = F.repeat(F.col("id").cast("string"), width).alias("text")
        lookup_df = spark.range(100).select("id", F.struct(text).alias("note"))
        return get_physical_plan(
            spark.range(10**7).join(scaling.as_lookup(lookup_df), "id")
        )

    assert "BroadcastHashJoin" in get_join_plan(10)
    assert "SortMergeJoin" in get_join_plan(scaling.BROADCAST_LIMIT_BYTES // 100)


@pytest.mark.parametrize(
    "name",
    [
        "flag_high_risk_shipments",
        "geography_drilldown",
        "upcoming_live_weather",
        "nearest_hub",
        "shipment_weather_join",
    ],
)
def test_results_are_unchanged_when_broadcast_is_disabled(
    spark, small_dir, monkeypatch, name
):
    expected = collect_rows(QUERIES[name](spark, small_dir))
    monkeypatch.setattr(scaling, "BROADCAST_LIMIT_BYTES", -1)
    result = QUERIES[name](spark, small_dir)
    assert "Broadcast" not in get_physical_plan(result)
    assert_same_rows(result, expected)


def test_large_sample_sorts_only_rows_below_sampling_threshold(spark, monkeypatch):
    window_input_counts = []
    original_checkpoint = sampling.checkpoint_measured

    def count_window_input(df, /, **metrics):
        node = df._jdf.queryExecution().analyzed()
        while node.nodeName() != "Window" and node.children().nonEmpty():
            node = node.children().head()
        if node.nodeName() == "Window":
            dataset = getattr(spark._jvm, "org.apache.spark.sql.classic.Dataset")
            window_input_counts.append(
                dataset.ofRows(spark._jsparkSession, node.child()).count()
            )
        return original_checkpoint(df, **metrics)

    monkeypatch.setattr(sampling, "checkpoint_measured", count_window_input)
    lines = make_input_df(
        spark, "shipments", [{"order_id": max(i, 20_000)} for i in range(60_000)]
    )
    assert sampling.stratified_sample(lines, per_lane=2_000).count() == 2_000
    assert len(window_input_counts) == 1 and window_input_counts[0] < 2_600


def test_sample_prefilter_reduces_shuffle_and_handles_duplicate_groups_of_any_size(
    spark, monkeypatch
):
    aggregate_input_counts = []

    def count_aggregate_input(df):
        node = df._jdf.queryExecution().analyzed()
        while node.nodeName() != "Aggregate":
            node = node.children().head()
        dataset = getattr(spark._jvm, "org.apache.spark.sql.classic.Dataset")
        aggregate_input_counts.append(
            dataset.ofRows(spark._jsparkSession, node.child()).count()
        )
        return scaling.as_lookup(df)

    monkeypatch.setattr(sampling, "as_lookup", count_aggregate_input)
    # Half the rows are unique; the rest form groups of one to several thousand identical rows.
    order_id = F.when(F.col("id") % 2 == 0, F.col("id")).otherwise(
        -F.floor(30 * F.log("id")) - 1
    )
    lines = spark.range(400_000).select(
        order_id.alias("order_id"),
        *(F.lit(1).alias(n) for n in (*LANE_KEY, *DAY_COUNT_COLUMNS)),
    )
    prefiltered_sample = collect_rows(sampling.stratified_sample(lines, per_lane=20))
    monkeypatch.setattr(sampling, "_SCREENED_COPIES", float("inf"))
    assert_same_rows(sampling.stratified_sample(lines, per_lane=20), prefiltered_sample)
    assert 4 < sum(row["order_id"] < 0 for row in prefiltered_sample) < 16
    assert aggregate_input_counts[0] < 40_000 and aggregate_input_counts[1] == 400_000


def test_low_sampling_threshold_is_increased_without_changing_the_sample(
    spark, small_dir, monkeypatch
):
    lines = read_input(spark, small_dir, "shipments")
    expected = collect_rows(sampling.stratified_sample(lines, per_lane=10))
    monkeypatch.setattr(sampling, "_SPARE_DEVIATIONS", 0)
    assert_same_rows(sampling.stratified_sample(lines, per_lane=10), expected)


def test_weather_join_splits_skewed_key_across_tasks(spark, monkeypatch):
    monkeypatch.setattr(scaling, "BROADCAST_LIMIT_BYTES", -1)
    skew_session = spark.newSession()
    for setting in (
        "advisoryPartitionSizeInBytes",
        "skewJoin.skewedPartitionThresholdInBytes",
    ):
        skew_session.conf.set(f"spark.sql.adaptive.{setting}", "10k")
    day = {ORDERED_AT: datetime(2024, 1, 1)}
    rows = [
        {"order_id": n, "order_city": str(n % 50 * (n % 3 == 0)), **day}
        for n in range(30_000)
    ]
    weather_rows = [
        {"order_city": str(city), "date": date(2024, 1, 1)} for city in range(50)
    ]
    lines = make_input_df(skew_session, "shipments", rows)
    history = make_input_df(skew_session, "historical_weather", weather_rows)
    joined = weather_effects.join_weather(lines, history)
    assert len(joined.collect()) == len(rows) and "skew=true" in get_physical_plan(
        joined
    )


def test_size_check_skips_scan_when_input_is_clearly_too_large_to_broadcast(spark):
    assert not scaling.can_broadcast(scaling.measure_size_bytes(spark.range(10**15)))


def test_row_numbers_are_consecutive_across_empty_partitions(spark):
    sorted_df = spark.range(0, 120, numPartitions=12).filter("id < 25 OR id >= 100")
    assert [
        row.place
        for row in scaling.numbered(sorted_df, "place").orderBy("id").collect()
    ] == list(range(1, 46))


def test_collect_bounded_raises_when_row_limit_is_exceeded(spark):
    assert len(scaling.collect_bounded(spark.range(5), 5, "rows")) == 5
    with pytest.raises(ValueError, match="at most 5 rows"):
        scaling.collect_bounded(spark.range(10**12), 5, "rows")


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=session.CHECKPOINT_DIR_KEY):
        session.get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_scratch_dirs_are_under_shared_checkpoint_dir(spark):
    assert session.new_scratch_dir(spark).startswith(
        spark.conf.get(session.CHECKPOINT_DIR_KEY)
    )
