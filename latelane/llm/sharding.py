"""Sharding with Maglev consistent hashing (Eisenbud et al., "Maglev", 2016).

Each shard's name determines a preference order over the slots of a prime-sized lookup table. Shards claim
their next preferred free slot in round-robin order, so their slot counts differ by at most one, and adding
or removing a shard leaves nearly all other slot assignments unchanged.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import count, cycle, islice
from math import isqrt

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from latelane.llm.texts import sanitised_text

TABLE_SLOTS = 65_537
# With short shard names, the largest table takes about 50 MB when it is broadcast.
MAX_TABLE_SLOTS = 1_000_003


def shard_names(num_shards: int) -> list[str]:
    """Return `num_shards` shard names. Existing names stay stable as the count grows."""
    return [f"shard-{index:05d}" for index in range(num_shards)]


def build_lookup_table(
    shards: Sequence[str], num_slots: int = TABLE_SLOTS
) -> list[str]:
    """Build the slot-to-shard lookup table. The result does not depend on the order of `shards`.

    Keep `num_slots` constant across runs, and at least about 100 times the number of shards.
    """
    if not 2 <= num_slots <= MAX_TABLE_SLOTS or any(
        num_slots % divisor == 0 for divisor in range(2, isqrt(num_slots) + 1)
    ):
        raise ValueError(
            f"The number of slots must be a prime up to {MAX_TABLE_SLOTS}, not {num_slots}."
        )
    if not 0 < len(set(shards)) == len(shards) <= num_slots:
        raise ValueError(
            f"Expected between 1 and {num_slots} shards with different names."
        )
    round_robin = cycle(
        [(shard, _slot_permutation(shard, num_slots)) for shard in sorted(shards)]
    )
    table = [None] * num_slots
    for shard, preferences in islice(round_robin, num_slots):
        table[next(slot for slot in preferences if table[slot] is None)] = shard
    return table


def _slot_permutation(shard: str, num_slots: int) -> Iterator[int]:
    """Return a shard's slot preference order. It covers every slot, as the stride is coprime to a prime table size."""
    offset, stride = (xxhash.xxh64_intdigest(shard.encode(), seed) for seed in (0, 1))
    return (
        position % num_slots
        for position in count(offset % num_slots, stride % (num_slots - 1) + 1)
    )


def assign_shards(
    docs: DataFrame, shards: Sequence[str], num_slots: int = TABLE_SLOTS
) -> DataFrame:
    """Add `slot` and `shard` columns using a broadcast join with the lookup table.

    The slot is a hash of `doc_id`, so a large source or group of duplicates spreads across all shards, and
    editing a text does not change its shard. Rows with a null id are hashed by text, treating null text as empty.
    Duplicate rows are preserved and share a shard. Empty input returns an empty DataFrame.
    """
    shard_by_slot = build_lookup_table(shards, num_slots)
    lookup_df = docs.sparkSession.createDataFrame(
        pa.table({"slot": range(num_slots), "shard": shard_by_slot})
    )
    shard_key = F.coalesce(F.col("doc_id").cast("string"), sanitised_text())
    hashed_docs = docs.drop("slot", "shard").withColumn(
        "slot", F.pmod(F.xxhash64(shard_key), F.lit(num_slots))
    )
    return hashed_docs.join(
        F.broadcast(lookup_df), hashed_docs["slot"] == lookup_df["slot"]
    ).drop(lookup_df["slot"])


def write_shards(sharded_docs: DataFrame, path: str) -> None:
    """Write the output of `assign_shards` as Parquet, partitioned by shard. `path` must not already exist.

    Adaptive query execution splits a large shard across several tasks, each of which writes one file.
    """
    sharded_docs.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)
