"""Tests that streaming results are independent of micro-batch boundaries and restarts."""

from datetime import timedelta

import pytest

from latelane.queries import streams
from latelane.queries.plain_sql import load_sql, list_sql_queries
from tests import awkward, brute_force
from tests.support import (
    assert_same_rows,
    append_input_file,
    read_stored_table,
    collect_rows,
    run_sql,
    utc,
    write_inputs,
)


@pytest.mark.parametrize(
    "name, inputs, last_write",
    [
        ("stream_weather_log", ["current_responses"], "response_log/"),
        ("stream_pull_health", ["current_responses"], "_ledger"),
        ("stream_latest_hub_weather", ["weather_log"], "weather_board"),
        ("stream_hub_daily_weather", ["weather_log"], "_ledger"),
        ("stream_bad_weather_spells", ["weather_log"], "_ledger"),
        ("stream_clean_shipments", ["shipment_exports"], "_ledger"),
        ("stream_risk_score", ["shipments"], "live_risk_scores"),
        ("stream_high_risk_alerts", ["upcoming_shipments"], None),
        (
            "stream_order_weather_alerts",
            ["upcoming_shipments", "weather_log"],
            "severe_weather_alerts/",
        ),
    ],
)
def test_batching_restarts_and_replays_do_not_change_results(
    spark, tmp_path, stopped_at, name, inputs, last_write
):
    tables = awkward.generate_tables()
    output_dir = tmp_path / "out"
    data_dir = write_inputs(
        tmp_path / "in", **tables | {table: tables[table][::2] for table in inputs}
    )

    def run_stream():
        return getattr(streams, name)(spark, data_dir, str(output_dir))

    run_stream()
    for table in inputs:
        append_input_file(data_dir, table, tables[table][1::2])
    if last_write:
        with stopped_at(last_write):
            run_stream()
    run_stream()
    # Deleting the last batch's checkpoint commit file makes Spark replay it, even though it was fully written.
    for commit_file in output_dir.glob("*_progress/commits/*1*"):
        commit_file.unlink()
    has_sql = name in list_sql_queries()
    expected = (
        run_sql(data_dir, load_sql(name))
        if has_sql
        else getattr(brute_force, name)(data_dir)
    )
    assert expected
    assert_same_rows(run_stream(), expected)


def test_deduplication_keeps_first_arrival_and_accepts_late_readings(spark, tmp_path):
    def ingest_readings(*readings):
        append_input_file(
            tmp_path,
            "weather_log",
            [
                dict(zip(("city", "pulled_at_utc", "humidity_pct"), row))
                for row in readings
            ],
        )
        return streams.stream_append_new_only(
            spark, str(tmp_path), str(tmp_path / "out")
        )

    now = utc(2025, 1, 1)
    ingest_readings(("A", now, 1), ("A", now, 1), (None, now, 2))
    assert [
        row["humidity_pct"]
        for row in read_stored_table(tmp_path / "out" / "unique_readings_keyless")
    ] == [2]
    stored_df = ingest_readings(
        ("A", now, 3),
        ("A", now + timedelta(microseconds=1), 4),
        ("A", utc(2001, 1, 1), 5),
        ("a", now, 6),
    )
    assert sorted(row["humidity_pct"] for row in collect_rows(stored_df)) == [
        1,
        4,
        5,
        6,
    ]


def test_late_reading_merges_two_stored_spells_across_month_boundary(spark, tmp_path):
    start = utc(2025, 1, 31, 6)

    def ingest_readings(*readings):
        rows = [
            {
                "city": "A",
                "pulled_at_utc": start + timedelta(hours=h),
                "condition": condition,
            }
            for h, condition in readings
        ]
        append_input_file(tmp_path, "weather_log", rows)
        spells = collect_rows(
            streams.stream_bad_weather_spells(
                spark, str(tmp_path), str(tmp_path / "out")
            )
        )
        return sorted(
            (s["spell_end"] - s["spell_start"], s["readings"], s["had_snow"])
            for s in spells
        )

    assert (
        ingest_readings((0, "Rain"), (18, "Clear"), (36, "Rain"))
        == [(timedelta(0), 1, False)] * 2
    )
    assert ingest_readings((35, "Thunderstorm"), (36, "Snow")) == [
        (timedelta(hours=36), 3, True)
    ]


def test_redelivered_failed_response_is_rejected_once(spark, tmp_path):
    for _ in range(2):
        append_input_file(
            tmp_path,
            "current_responses",
            [{"response_id": 1, "fetched_at": utc(2025, 1, 1), "status": 500}],
        )
        streams.stream_weather_log(spark, str(tmp_path), str(tmp_path / "out"))
    assert (
        spark.read.parquet(
            str(tmp_path / "out" / "response_log_rejects"), recursiveFileLookup=True
        ).count()
        == 1
    )
