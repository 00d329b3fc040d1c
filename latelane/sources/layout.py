"""Clustered Parquet layouts that speed up lookups through partition pruning and data skipping."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from latelane.schemas import (
    HISTORICAL_WEATHER_SCHEMA,
    LANE_KEY,
    ORDERED_AT,
    SHIPMENTS_SCHEMA,
    WEATHER_LOG_SCHEMA,
)
from latelane.sources.tables import Table

# Maps each table name to its schema, string lookup key columns and time column.
LAYOUTS = {
    "shipments": (SHIPMENTS_SCHEMA, LANE_KEY, ORDERED_AT),
    "weather_log": (WEATHER_LOG_SCHEMA, ("city",), "pulled_at_utc"),
    "historical_weather": (HISTORICAL_WEATHER_SCHEMA, ("order_city",), "date"),
}


class ClusteredTable:
    """A table partitioned by the hash buckets of its keys and sorted by keys and time.

    A lookup on any key reads only that bucket's partitions. Rows within them are range-sorted, so
    Parquet statistics skip other keys and times, and a hot key spans many files. Partitioning by
    bucket rather than by value limits the partition count and keeps nulls distinct from empty strings.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        time: str,
        num_buckets: int = 8,
    ):
        self.keys = keys
        self.time = time
        self.buckets = num_buckets
        partition = F.concat_ws("-", *(self._bucket(F.col(key)) for key in keys))
        self.table = Table(
            spark, path, schema, partition=partition, sort_by=(*keys, time)
        )

    def lookup(self, **values: str | None) -> DataFrame:
        """Return the rows matching the given key values. A time filter on the result is also pushed down."""
        key_positions = {key: self.keys.index(key) for key in values}
        bucket_ids = (
            self.table.spark.range(1)
            .select(*(self._bucket(F.lit(v)).alias(k) for k, v in values.items()))
            .first()
        )
        partitions = [
            name
            for name in self.table.partitions()
            if all(
                name.split("-")[key_positions[key]] == bucket_ids[key] for key in values
            )
        ]
        df = self.table.read(partitions)
        for key, value in values.items():
            df = df.filter(
                F.col(key).isNull() if value is None else F.col(key) == value
            )
        return df

    def _bucket(self, value: Column) -> Column:
        return F.pmod(F.xxhash64(value.cast("string")), self.buckets).cast("string")


def clustered_table(
    spark: SparkSession, root: str, name: str, num_buckets: int = 8
) -> ClusteredTable:
    """Return the `ClusteredTable` under `root` for a table defined in `LAYOUTS`."""
    return ClusteredTable(spark, f"{root}/{name}", *LAYOUTS[name], num_buckets)


def sort_by_lookup_keys(name: str, df: DataFrame) -> DataFrame:
    """Range-partition and sort a table in `LAYOUTS`, so any reader can skip files using Parquet statistics."""
    if name not in LAYOUTS:
        return df
    _, keys, time_col = LAYOUTS[name]
    # The partition ID acts as a salt, so rows with identical keys and time can span multiple partitions.
    return df.repartitionByRange(
        *keys, time_col, F.spark_partition_id()
    ).sortWithinPartitions(*keys, time_col)
