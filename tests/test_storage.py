"""Tests for table storage, the clustered layout, the warehouse and the relational database."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from latelane.operators.cleaning import with_lateness
from latelane.plans import load
from latelane.plans.increments import append_new_rows
from latelane.schemas import LANE_KEY, SHIPMENTS_SCHEMA, WEATHER_LOG_SCHEMA
from latelane.sources.filesystem import FileSystem
from latelane.sources.inputs import read_input
from latelane.sources.layout import clustered_table
from latelane.sources.publishing import get_qualified_name, publish
from latelane.sources.tables import CSV, MAX_COMMITS_PER_PARTITION, PARQUET, Table
from latelane.sources.warehouse import Warehouse
from tests import awkward
from tests.support import (
    assert_same_rows,
    make_input_df,
    get_physical_plan,
    collect_rows,
)

ID_SCHEMA = StructType().add("id", "long")


def ids(df):
    return sorted(row.id for row in df.collect())


def test_self_overwrite_preserves_snapshot_for_existing_readers(spark, tmp_path):
    table = Table(spark, str(tmp_path), ID_SCHEMA)
    assert not table.exists() and ids(table.read()) == []
    snapshot_df = table.create(spark.range(3)).create(spark.range(9)).read()
    assert table.replace(
        snapshot_df.select((F.col("id") * 10).alias("id")), most=F.max("id")
    ) == {"rows": 3, "most": 20}
    table.append(spark.range(1), "extra")
    assert (ids(snapshot_df), ids(table.read())) == ([0, 1, 2], [0, 0, 10, 20])
    assert table.has("extra") and table.retired_folders() == [
        f"{tmp_path}/000001-replace"
    ]


def test_uncommitted_writes_are_not_visible(spark, tmp_path, stopped_at):
    table = Table(spark, str(tmp_path), ID_SCHEMA).create(spark.range(3))
    with pytest.raises(Exception, match="broken row"):
        table.replace(
            spark.range(9).filter(F.assert_true(F.col("id") < 8, "broken row").isNull())
        )
    with stopped_at("append"):
        table.append(spark.range(5), "lost")
    assert ids(table.read()) == [0, 1, 2] and not table.has("lost")


def test_replace_partitions_overwrites_or_clears_only_target_partitions(
    spark, tmp_path
):
    table = Table(
        spark,
        str(tmp_path),
        ID_SCHEMA,
        partition=F.floor(F.col("id") / 10).cast("string"),
    )
    unchanged_dirs = table.create(spark.range(0, 30, 5)).folders(["0"])
    table.replace_partitions(spark.range(11, 12), ["1", "2"])
    table.append(spark.range(12, 13))
    assert ids(table.read()) == [0, 5, 11, 12] and ids(table.read(["1"])) == [11, 12]
    assert table.folders(["0"]) == unchanged_dirs


def test_partition_lookup_filesystem_calls_stay_constant_across_appends(
    spark, tmp_path, monkeypatch
):
    calls, calls_per_batch = [], []
    for name in ("exists", "children", "read_text"):
        original = getattr(FileSystem, name)
        monkeypatch.setattr(
            FileSystem,
            name,
            lambda fs, path, original=original: calls.append(path)
            or original(fs, path),
        )
    table = Table(spark, str(tmp_path), ID_SCHEMA, partition=F.lit("all"), gather=False)
    for batch in range(MAX_COMMITS_PER_PARTITION + 3):
        calls.clear()
        append_new_rows(table, spark.range(batch, batch + 2, numPartitions=1), ["id"])
        calls_per_batch.append(len(calls))
    assert calls_per_batch[1] == calls_per_batch[10] == calls_per_batch[-1]
    assert len(table.folders()) == 4 and ids(table.read()) == list(
        range(len(calls_per_batch) + 1)
    )


@pytest.mark.parametrize("file_format", [PARQUET, CSV])
def test_current_pointer_and_catalog_name_resolve_to_latest_version(
    spark, tmp_path, file_format
):
    for size in (5, 3):
        table = publish(spark.range(size), str(tmp_path / "my-numbers"), file_format)
    current_path = (tmp_path / "my-numbers" / "_CURRENT").read_text()
    assert ids(
        spark.read.load(current_path, file_format.name, ID_SCHEMA, header=True)
    ) == [0, 1, 2]
    assert ids(spark.sql(f"SELECT id FROM {get_qualified_name(table)}")) == [0, 1, 2]


def test_lookup_on_loaded_table_skips_most_files(spark, small_dir, tmp_path):
    small_files_session = spark.newSession()
    small_files_session.conf.set("spark.sql.files.maxRecordsPerFile", 40)
    warehouse = Warehouse(small_files_session, str(tmp_path))
    lines = with_lateness(read_input(small_files_session, small_dir, "shipments"))
    rows_loaded = load.load_rows(
        warehouse, load.LOAD_TARGETS["shipments"], lines, str(tmp_path / "quarantine")
    ).rows_loaded
    matched_df = warehouse.read("shipments").filter(
        F.col("order_region") == lines.dropna().first().order_region
    )
    assert matched_df.collect()
    scan = matched_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() < rows_loaded / 3


def test_csv_table_round_trip_is_lossless(spark, tmp_path):
    rows = awkward.generate_tables()["shipments"]
    table = Table(spark, str(tmp_path), SHIPMENTS_SCHEMA, CSV).create(
        make_input_df(spark, "shipments", rows)
    )
    assert_same_rows(table.read(), rows)


def test_clustered_lookup_prunes_files_and_returns_all_matching_rows(
    spark, small_dir, tmp_path
):
    shipments = read_input(spark, small_dir, "shipments")
    clustered = clustered_table(spark, str(tmp_path), "shipments")
    clustered.table.replace(shipments)
    sample_row = shipments.dropna().first()
    for key, value in [
        *((key, sample_row[key]) for key in LANE_KEY),
        ("order_region", None),
    ]:
        matched_df = clustered.lookup(**{key: value})
        assert_same_rows(
            matched_df, collect_rows(shipments.filter(F.col(key).eqNullSafe(value)))
        )
        assert (
            len(matched_df.inputFiles()) <= len(clustered.table.read().inputFiles()) / 3
        )
        assert f"({key}" in get_physical_plan(matched_df).partition("PushedFilters")[2]


def test_new_catalog_registers_existing_table_data(spark, tmp_path):
    first, second = (
        Warehouse(spark, str(tmp_path), name)
        for name in ("first_catalog", "second_catalog")
    )
    first.create_table("numbers", ID_SCHEMA)
    first.reload("numbers", spark.range(2))
    first.append("numbers", spark.range(1))
    second.create_table("numbers", ID_SCHEMA)
    assert ids(spark.sql("SELECT id FROM second_catalog.numbers")) == [0, 0, 1]
