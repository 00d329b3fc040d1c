from collections import Counter

import pytest
import xxhash

from latelane.llm import queries
from latelane.llm.sharding import (
    TABLE_SLOTS,
    assign_shards,
    build_lookup_table,
    shard_names,
)
from tests.llm import corpus


def reference_slot(key, num_slots):
    unsigned_hash = xxhash.xxh64_intdigest(key.encode(), 42)
    return (unsigned_hash - (unsigned_hash >> 63 << 64)) % num_slots


def test_lookup_table_is_balanced_and_independent_of_shard_order():
    names = shard_names(37)
    slot_counts = Counter(build_lookup_table(names)).values()
    assert len(slot_counts) == 37 and max(slot_counts) - min(slot_counts) == 1
    assert build_lookup_table(names[::-1]) == build_lookup_table(names)


def test_adding_shard_remaps_few_slots_between_existing_shards():
    before = build_lookup_table(shard_names(50))
    after = build_lookup_table(shard_names(51))
    extra_remaps = sum(
        old != new and new != "shard-00050" for old, new in zip(before, after)
    )
    assert extra_remaps < 0.01 * TABLE_SLOTS


@pytest.mark.parametrize(
    ("shards", "slots"),
    [(["a"], 9), (["a"], 1), ([], 7), (["a", "a"], 7), (list("abc"), 2)],
)
def test_lookup_table_rejects_invalid_arguments(shards, slots):
    with pytest.raises(ValueError):
        build_lookup_table(shards, slots)


def test_edge_case_rows_are_assigned_by_lookup_table_without_shuffle(spark):
    docs_df = corpus.make_edge_case_documents_df(spark)
    lookup_table = build_lookup_table(shard_names(3), 101)
    sharded_df = assign_shards(docs_df, shard_names(3), 101)
    assert "hashpartitioning" not in corpus.get_executed_plan(sharded_df) and sorted(
        sharded_df.columns
    ) == sorted(docs_df.columns)
    rows = sharded_df.collect()
    expected_slots = [
        reference_slot(row.text or "" if row.doc_id is None else str(row.doc_id), 101)
        for row in rows
    ]
    assert len(rows) == len(corpus.make_edge_case_rows())
    assert [(row.slot, row.shard) for row in rows] == [
        (slot, lookup_table[slot]) for slot in expected_slots
    ]
    assert assign_shards(docs_df.limit(0), ["only"]).count() == 0


def test_written_shards_contain_every_document_once(spark, medium_dir, tmp_path):
    sharded_df = queries.document_shards(
        spark, medium_dir, shards=4, out_dir=str(tmp_path)
    )
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert sorted(written_df.select(sharded_df.columns).collect()) == sorted(
        sharded_df.collect()
    )
    assert all(
        200 < count < 300 for _, count in written_df.groupBy("shard").count().collect()
    )
