"""End-to-end CLI tests, from raw input files to published reports."""

from datetime import date

import pytest

from latelane.cli import main
from latelane.queries.catalog import get_entry_points
from tests.support import read_stored_table


def test_help_lists_every_entry_point(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert set(get_entry_points()) <= set(capsys.readouterr().out.split())


def test_query_accepts_parameters_as_cli_options(spark, small_dir, tmp_path, capsys):
    main(["top_cities", small_dir, "--top", "3", "--save", str(tmp_path)], spark)
    assert len(read_stored_table(tmp_path)) == 3
    main(["carrier_scorecard", small_dir, "--markets", "Elsunia", "Nowhere"], spark)
    assert "|elsunia|nowhere|all_markets|" in capsys.readouterr().out


def test_raw_files_are_cleaned_loaded_and_queryable_with_sql(spark, tmp_path):
    raw_dir = tmp_path / "raw"
    out_dir = tmp_path / "out"
    raw_dir.mkdir()
    header = "Order City,Days for shipping (real),Days for shipment (scheduled)"
    (raw_dir / "a.csv").write_bytes(f"{header}\nLeón,3,1\n".encode("latin-1"))
    (raw_dir / "b.csv").write_bytes(
        b"DAYS FOR SHIPMENT SCHEDULED,DAYS FOR SHIPPING REAL,ORDER CITY\n3,1,Oslo"
    )
    main(
        ["clean_files", str(raw_dir), "--out-dir", str(out_dir), "--mixed-headers"],
        spark,
    )
    main(
        [
            "load_files",
            f"--shipments={out_dir}/shipments_clean",
            f"--out-dir={out_dir}",
            "--database=logistics",
        ],
        spark,
    )
    assert dict(
        spark.sql("SELECT order_city, delay_days FROM logistics.shipments").collect()
    ) == {"León": 2, "Oslo": 0}
    for _ in range(2):
        main(
            ["publish_loaded", f"--out-dir={out_dir}", "--database=fresh_catalog"],
            spark,
        )
    assert len(list(out_dir.glob("reports/*/_CURRENT"))) == 7
    assert list(map(tuple, spark.table("fresh_catalog.on_time_kpi").collect())) == [
        (50.0, 1.0, 2)
    ]
