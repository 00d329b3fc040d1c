"""Whole jobs: what they store beside their output, and how they behave when rerun or stopped.

The faulty records and broken answers in here are made up for the tests.
"""

import csv
import json
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from latelane.plans import clean, enrich, load, revisions, weather_log
from latelane.plans.refresh import FullRefresh
from latelane.queries import places, storage, weather
from latelane.schemas import ORDERED_AT
from latelane.sources.warehouse import Warehouse
from tests import awkward, brute_force
from tests.support import (
    assert_same_rows,
    make_input_df,
    append_input_file,
    make_order_line,
    read_stored_table,
    collect_rows,
    utc,
    write_inputs,
)

RAW_CSV = (
    "Order City,Days for shipping (real),Days for shipment (scheduled),order date (DateOrders),Note\r\n"
    '"Bogotá, ""D.C.""",5,4,1/2/2018 0:00,x\\\r\n'
    "NA,3.0,4,2/30/2018 0:00,\r\n"
)


def make_current_weather_response(number, day, city="Hub", status=200):
    sky = [{"main": "Rain", "description": "wet"}]
    body = json.dumps(
        {"weather": sky, "main": {"temp": number, "humidity": 5}, "wind": {"speed": 1}}
    )
    moment = utc(2025, 1, day)
    return dict(
        response_id=number,
        city=city,
        fetched_at=moment,
        landed_at=moment,
        status=status,
        body=body,
    )


def test_one_raw_file_is_cleaned_and_a_rerun_replaces_the_output(
    spark, tmp_path, caplog
):
    (tmp_path / "raw.csv").write_bytes(RAW_CSV.encode("latin-1"))
    for _ in range(2):
        result = clean.clean_csv(
            spark, str(tmp_path / "raw.csv"), str(tmp_path / "new" / "folder")
        )
    assert result.figures == {"rows": 2, "late_share": 0.5} and "market" in caplog.text
    found = result.output.select("order_city", ORDERED_AT, "delay_days").collect()
    assert list(map(tuple, found)) == [
        ('Bogotá, "D.C."', datetime(2018, 1, 2), 1),
        (None, None, 0),
    ]


def test_clashing_or_differing_headers_stop_a_plain_csv_read(spark, tmp_path):
    (tmp_path / "clash.csv").write_text("Order City,order city\nA,B\n")
    with pytest.raises(ValueError, match="order_city"):
        clean.clean_csv(spark, str(tmp_path / "clash.csv"), str(tmp_path / "out"))
    (tmp_path / "part_1.csv").write_bytes(RAW_CSV.encode("latin-1"))
    (tmp_path / "part_2.csv").write_bytes(
        RAW_CSV.replace("Order City", "Market").encode("latin-1")
    )
    with pytest.raises(Exception, match="header does not conform"):
        clean.clean_csv(spark, str(tmp_path / "part_*.csv"), str(tmp_path / "out"))


def test_refused_and_incomplete_exports_are_listed(spark, tmp_path):
    result = clean.clean_exports(
        make_input_df(
            spark, "shipment_exports", awkward.generate_tables()["shipment_exports"]
        ),
        str(tmp_path),
    )
    assert (result.figures["refused_files"], result.figures["incomplete_files"]) == (
        4,
        3,
    )
    faults = read_stored_table(tmp_path / "export_faults")
    assert sorted(row["file_id"] for row in faults if not row["usable"]) == [2, 4, 5, 7]


def test_each_table_loads_in_its_own_mode_and_misfits_are_quarantined(spark, tmp_path):
    contents = {
        "shipments": f"sales,market,{ORDERED_AT},extra\n1.5,{'é' * 50},2024-01-02T03:04:05.5,x\n2,{'é' * 51},,\n",
        "weather_log": "city,pulled_at_utc,humidity_pct\nOslo,2025-01-01T01:00:00+01:00,58.0\r\n",
        "historical_weather": "order_city,date\nOslo,2024-02-29\n",
    }
    for name, text in contents.items():
        (tmp_path / f"{name}.csv").write_text(text, encoding="utf-8")
    paths = {name: str(tmp_path / f"{name}.csv") for name in contents}
    store = Warehouse(spark, str(tmp_path / "tables"))
    load.load_all(store, paths, str(tmp_path / "quarantine"))
    paths["historical_weather"] = str(tmp_path / "absent.csv")
    loads = load.load_all(store, paths, str(tmp_path / "quarantine"))
    assert loads == [
        load.Load("shipments", "reload", 1, 1),
        load.Load("weather_log", "append", 1, 0),
        load.Load("historical_weather", "skip"),
    ]
    (shipment,), readings, (day,) = (
        collect_rows(store.read(name)) for name in contents
    )
    assert (shipment["sales"], shipment["order_id"]) == (Decimal("1.50"), None)
    assert (shipment[ORDERED_AT], day["date"]) == (
        datetime(2024, 1, 2, 3, 4, 5, 500_000),
        date(2024, 2, 29),
    )
    assert [(row["pulled_at_utc"], row["humidity_pct"]) for row in readings] == [
        (utc(2025, 1, 1), 58)
    ] * 2
    (refused,) = read_stored_table(tmp_path / "quarantine" / "shipments")
    assert (refused["sales"], refused["too_long"]) == (2, "market")


def test_declaring_the_tables_shows_how_the_input_fits_and_leaves_stored_rows_alone(
    spark, tmp_path
):
    data_dir = write_inputs(
        tmp_path / "in", shipments=[{"market": "m" * 50}, {"market": "m" * 51}, {}]
    )
    stored = storage.table_reload(spark, data_dir, str(tmp_path / "out"))
    columns = storage.create_tables(spark, data_dir, str(tmp_path / "out")).collect()
    assert len(columns) == sum(
        len(target.schema) for target in load.LOAD_TARGETS.values()
    )
    assert [tuple(row) for row in columns if row.filled_rows] == [
        ("shipments", "market", "string", 50, 2, 1)
    ]
    assert stored.count() == 2


def test_the_history_needs_geocoded_cities_and_outlasts_an_outage(spark, tmp_path):
    tables = awkward.generate_tables()
    out_dir = str(tmp_path)
    inputs = ("shipments", "geocode_responses", "archive_responses")
    shipments, geocodes, archives = (
        make_input_df(spark, name, tables[name]) for name in inputs
    )
    with pytest.raises(FileNotFoundError, match="geocoding job"):
        enrich.build_history(shipments, archives, out_dir)
    with pytest.raises(FileNotFoundError, match="geocode_responses"):
        weather.weather_request_plan(spark, out_dir)
    enrich.geocode_top_cities(shipments, geocodes, out_dir)
    built = collect_rows(enrich.build_history(shipments, archives, out_dir).output)
    outage = make_input_df(
        spark,
        "archive_responses",
        [row | {"status": 503} for row in tables["archive_responses"]],
    )
    assert built
    assert_same_rows(enrich.build_history(shipments, outage, out_dir).output, built)
    rejects = read_stored_table(tmp_path / "archive_rejects")
    assert {(row["status"], row["outcome"]) for row in rejects} == {
        (503, "request_failed")
    }


def test_the_daily_append_takes_each_answer_once_and_writes_nothing_without_one(
    spark, tmp_path
):
    hubs = make_input_df(spark, "hubs", [{"city": "Hub"}])

    def run(answers):
        return weather_log.append_hub_weather(
            make_input_df(spark, "current_responses", answers), hubs, str(tmp_path)
        )

    answers = [
        make_current_weather_response(1, 1, status=500),
        make_current_weather_response(2, 1, city="Elsewhere"),
    ]
    assert (
        run(answers).figures == {"rows": 0, "failed": 1}
        and not (tmp_path / "hub_weather").exists()
    )
    answers += [make_current_weather_response(3, 2)] * 2
    assert run(answers).figures["rows"] == 1
    first_files = {
        path: path.read_bytes() for path in (tmp_path / "hub_weather").glob("*/*.csv")
    }
    assert sorted(
        row.temp_c
        for row in run([*answers, make_current_weather_response(4, 3)]).output.collect()
    ) == [3, 4]
    assert all(path.read_bytes() == content for path, content in first_files.items())
    assert b"\n2025-01-02T00:00:00.000000+00:00,Hub,3.00,Rain,wet,1.00,5\n" in b"".join(
        first_files.values()
    )


def test_the_daily_append_takes_answers_that_appear_late_and_completes_a_stopped_run(
    spark, tmp_path, stopped_at
):
    hubs = make_input_df(spark, "hubs", [{"city": "Hub"}])

    def run(*answers):
        return weather_log.append_hub_weather(
            make_input_df(spark, "current_responses", answers), hubs, str(tmp_path)
        )

    first = make_current_weather_response(1, 5)
    failure = make_current_weather_response(2, 5, status=500)
    equal = make_current_weather_response(3, 5)
    earlier = make_current_weather_response(4, 2)
    run(first, failure)
    with stopped_at("hub_weather"):
        run(first, failure, equal)
    assert sorted(
        row.temp_c for row in run(first, failure, equal, earlier).output.collect()
    ) == [1, 3, 4]
    assert len(list((tmp_path / "failed_pulls").iterdir())) == 1


def test_repeated_keys_and_huge_unused_fields_leave_an_answer_usable(spark, tmp_path):
    daily = {
        "time": ["2024-01-01"],
        "precipitation_sum": [1.005],
        "temperature_2m_mean": [None],
        "weathercode": [3],
    }
    bodies = {
        "current_responses": make_current_weather_response(1, 1)["body"],
        "geocode_responses": json.dumps(
            {"results": [{"name": "Oslo", "latitude": 59.9}]}
        ),
        "archive_responses": json.dumps({"daily": daily}),
    }

    def answers(body):
        repeated = body.replace("{", '{"id":1,"id":1,')
        outer, _, inner = body.rpartition("{")
        huge = f'{outer}{{"note":"{"x" * 21_000_000}",{inner}'
        broken = [
            repeated[:-1],
            f"{repeated} x",
            f"{repeated},{repeated}",
            repeated.replace('"', "'"),
        ]
        variants = [
            body,
            repeated,
            huge,
            *broken,
            '{"id":1,"id":1,"results":[],"daily":7,"main":{"temp":"1"}}',
        ]
        return [
            make_current_weather_response(number, 1) | {"body": text}
            for number, text in enumerate(variants)
        ]

    data_dir = write_inputs(
        tmp_path, **{table: answers(body) for table, body in bodies.items()}
    )
    for query in (
        weather.split_failed_responses,
        weather.parse_current_weather,
        weather.parse_daily_weather,
    ):
        assert_same_rows(
            query(spark, data_dir), getattr(brute_force, query.__name__)(data_dir)
        )
    assert [
        row.latitude for row in places.parse_geocode(spark, data_dir).collect()
    ] == [59.9] * 3


def test_an_empty_batch_adds_nothing_to_the_csv_export(spark, tmp_path):
    assert (
        storage.csv_sink_append(
            spark, write_inputs(tmp_path / "in"), str(tmp_path / "out")
        ).count()
        == 0
    )
    assert not (tmp_path / "out").exists()


def test_a_load_parses_its_file_once(spark, tmp_path, monkeypatch):
    (tmp_path / "lines.csv").write_text(f"order_id,market\n1,fits\n2,{'x' * 51}\n")
    parsed = spark.sparkContext.accumulator(0)
    conform = load.conform
    seen = F.udf(lambda: parsed.add(1) or True, "boolean").asNondeterministic()
    monkeypatch.setattr(
        load,
        "conform",
        lambda rows, schema, fractions: conform(rows.filter(seen()), schema, fractions),
    )
    store = Warehouse(spark, str(tmp_path / "tables"))
    loads = load.load_all(
        store, {"shipments": str(tmp_path / "lines.csv")}, str(tmp_path / "quarantine")
    )
    assert loads[0] == load.Load("shipments", "reload", 1, 1) and parsed.value == 2


def test_the_summary_equals_the_merged_lines_after_three_deliveries(spark, tmp_path):
    stored = [make_order_line(2, 1, order_id=1, **{ORDERED_AT: datetime(2024, 1, 5)})]
    out = str(tmp_path / "out")
    deliveries = [
        (storage.refresh_monthly_summary, 2, "1/6/2024 0:00"),
        (storage.merge_restated_orders, 1, "2/1/2024 0:00"),
        (storage.refresh_monthly_summary, 3, "2/2/2024 0:00"),
    ]
    for number, (job, order, day) in enumerate(deliveries):
        records = [{"order_id": order, ORDERED_AT: day}]
        cells = job(
            spark,
            write_inputs(
                tmp_path / f"in{number}", shipments=stored, raw_shipments=records
            ),
            out,
        )
    assert sorted(
        (row.order_month.month, row.total_shipments) for row in cells.collect()
    ) == [(1, 1), (2, 2)]


def delete_city_line(saved_list, city):
    """Delete a city's line as a person would, with an editor that also changes the line ends."""
    (file,) = max(saved_list.glob("*-replace")).glob("*.csv")
    with file.open(newline="", encoding="utf-8") as text:
        kept = [fields for fields in csv.reader(text) if fields[0] != city]
    with file.open("w", newline="", encoding="utf-8") as text:
        csv.writer(text).writerows(kept)


def test_cities_that_are_struck_out_by_hand_get_no_weather(spark, small_dir, tmp_path):
    def cities(history):
        return {row.order_city for row in history.collect()}

    out = str(tmp_path)
    struck, *others = cities(weather.reviewed_weather_history(spark, small_dir, out))
    delete_city_line(tmp_path / "city_review", struck)
    assert cities(
        weather.reviewed_weather_history(spark, small_dir, out, f"{out}/city_review")
    ) >= set(others)
    assert struck not in cities(
        spark.read.csv(
            (tmp_path / "reviewed_history" / "_CURRENT").read_text(), header=True
        )
    )
    assert struck in {
        row["order_city"] for row in read_stored_table(tmp_path / "removed_cities")
    }
    with pytest.raises(FileNotFoundError, match="reviewed city list"):
        weather.reviewed_weather_history(spark, small_dir, out, f"{out}/absent.csv")

    places.geocode_top_cities(spark, small_dir, out)
    struck, *others = cities(weather.build_historical_weather(spark, small_dir, out))
    delete_city_line(tmp_path / "top_cities_geocoded", struck)
    assert cities(weather.build_historical_weather(spark, small_dir, out)) == set(
        others
    )


def test_a_stopped_or_repeated_backfill_adds_nothing_twice(spark, tmp_path, stopped_at):
    content = (
        b"city,pulled_at_utc\nA,2025-01-01T01:00:00+01:00\nA,2020-01-01T00:00:00Z\n"
    )
    content += b"NA,2020-01-01T00:00:00Z\nA,noon\n"
    files = make_input_df(
        spark, "weather_log_files", [{"file_id": 1, "content": content}]
    )
    known = make_input_df(
        spark, "weather_log", [{"city": "A", "pulled_at_utc": utc(2025, 1, 1)}] * 2
    )
    stored = weather_log.daily_log_table(spark, str(tmp_path / "log")).create(known)
    with stopped_at("-append"):
        weather_log.backfill(stored, files)
    assert weather_log.backfill(stored, files).figures == {
        "rows_added": 1,
        "set_aside": 2,
    }
    assert weather_log.backfill(stored, files).output.count() == 3


def test_compaction_loses_nothing_when_stopped_and_keeps_its_counts_when_repeated(
    spark, tmp_path, stopped_at
):
    rows = [
        {"city": "A", "pulled_at_utc": utc(2025, 1, 1), "humidity_pct": value}
        for value in (1, 1, 2)
    ]
    stored = weather_log.daily_log_table(spark, str(tmp_path)).create(
        make_input_df(spark, "weather_log", rows)
    )
    with stopped_at("-replace"):
        weather_log.compact(stored)
    assert stored.read().count() == 3
    for _ in range(2):
        assert weather_log.compact(stored).figures == {
            "rows": 2,
            "copies": 3,
            "conflicts": 2,
        }


def test_an_order_moves_between_months_in_one_step_and_other_months_stay(
    spark, tmp_path, stopped_at
):
    old = [
        make_order_line(2, 1, order_id=month, **{ORDERED_AT: datetime(2024, month, 5)})
        for month in (1, 2, 2)
    ]
    shipments = make_input_df(spark, "shipments", old)
    delivered = [
        {"order_id": 2, ORDERED_AT: "3/1/2024 0:00"},
        {"order_id": None, ORDERED_AT: "1/1/2024 0:00"},
    ]
    records = make_input_df(spark, "raw_shipments", delivered)
    stored = revisions.shipments_table(spark, str(tmp_path / "lines")).create(shipments)
    summary = revisions.monthly_summary_table(spark, str(tmp_path / "summary"))
    revisions.refresh_monthly_summary(summary, stored)
    january = [table.folders(["2024-01-01"]) for table in (stored, summary)]
    with stopped_at("-patch"):
        revisions.merge_restated_orders(stored, records)
    assert_same_rows(stored.read(), collect_rows(shipments))
    for removed in (2, 1):
        figures = revisions.merge_restated_orders(stored, records).figures
        cells = revisions.refresh_monthly_summary(summary, stored).output
        assert (
            figures["rows_removed"],
            figures["rows_added"],
            figures["set_aside"],
        ) == (removed, 1, 1)
        assert sorted(
            (row.order_id, row[ORDERED_AT].month) for row in stored.read().collect()
        ) == [(1, 1), (2, 3)]
        assert sorted(
            (row.order_month.month, row.total_shipments) for row in cells.collect()
        ) == [(1, 1), (3, 1)]
    assert [table.folders(["2024-01-01"]) for table in (stored, summary)] == january


def test_merging_archive_answers_again_or_in_vain_changes_no_reading(spark, tmp_path):
    tables = awkward.generate_tables()
    stored = revisions.revised_history_table(spark, str(tmp_path / "history"))
    stored.create(
        make_input_df(spark, "historical_weather", tables["historical_weather"])
    )
    answers = make_input_df(spark, "archive_responses", tables["archive_responses"])
    merged = collect_rows(
        revisions.upsert_history(stored, answers).output.drop("action")
    )
    assert_same_rows(
        revisions.upsert_history(stored, answers).output.drop("action"), merged
    )
    folders = stored.folders()
    assert_same_rows(
        revisions.upsert_history(stored, answers.filter("status = 500")).output.drop(
            "action"
        ),
        merged,
    )
    assert stored.folders() == folders


def test_a_refresh_resumes_after_a_stop_and_starts_afresh_on_new_input(
    spark, tmp_path, stopped_at
):
    tables = awkward.generate_tables()
    data_dir = write_inputs(tmp_path / "in", **tables)
    out = tmp_path / "out"
    with stopped_at("/load_log"):
        FullRefresh(spark, data_dir, str(out)).run()
    resumed = FullRefresh(spark, data_dir, str(out))
    readings = resumed.warehouse.read("weather_log").count()
    result = resumed.run()
    assert_same_rows(result.output, brute_force.full_refresh(data_dir))
    assert (
        result.figures["clean"]
        == len(brute_force.clean_shipments(data_dir))
        > result.figures["load_shipments"]
    )
    assert len(list((out / "shipments_clean").glob("*-replace"))) == 1
    assert len(list((out / "reports").glob("*/_CURRENT"))) == 7

    append_input_file(
        data_dir, "shipment_exports", [tables["shipment_exports"][0] | {"file_id": 99}]
    )
    assert_same_rows(
        FullRefresh(spark, data_dir, str(out)).run().output,
        brute_force.full_refresh(data_dir),
    )
    assert 0 < readings == resumed.warehouse.read("weather_log").count()
