"""File-based tables with atomic commits, so an interrupted job cannot corrupt them.

Spark's overwrite mode deletes the old files before it writes the new ones, so a failure in
between loses both. Here every commit is an ordinary Spark write into a new versioned directory:

    weather_log/000001-replace/    full overwrite
    weather_log/000002-append/     appended rows
    weather_log/000003-patch/      partition overwrite

A directory is committed once it contains a `_COMPLETE` marker, which stores a snapshot of the active
directories, so the cost of opening a table does not grow with its history. Nothing is ever deleted, so a
job may read the table it overwrites; `retired_folders` lists obsolete directories for a retention policy.
Concurrent writers are not supported.
"""

from __future__ import annotations

import json
import re
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from latelane.scaling import checkpoint_measured
from latelane.sources.csv_files import CSV_DIALECT, NO_CHECKSUM_OPTIONS
from latelane.sources.filesystem import FileSystem

_COMMIT_DIR_PATTERN = re.compile(r"(\d+)-(replace|append|patch)(?:-(.+))?")
_COMMIT_MARKER = "_COMPLETE"
_PARTITION_COLUMN = "part"
UNDATED_PARTITION = "undated"
MAX_COMMITS_PER_PARTITION = 16


class FileFormat(NamedTuple):
    name: str
    write_options: Mapping[str, str]
    read_options: Mapping[str, str]


_CSV_COMMON_OPTIONS = {
    **CSV_DIALECT,
    "header": "true",
    "lineSep": "\n",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timeZone": "UTC",
}
PARQUET = FileFormat("parquet", {}, {})
COMPACT_PARQUET = FileFormat("parquet", {"compression": "zstd"}, {})
# Strings may contain line breaks, and multiline CSV is not splittable, so files are kept small. An empty
# field always reads as null; setting a sentinel nullValue preserves quoted empty strings.
CSV = FileFormat(
    "csv",
    write_options={**_CSV_COMMON_OPTIONS, "maxRecordsPerFile": "1000000"},
    read_options={**_CSV_COMMON_OPTIONS, "multiLine": "true", "nullValue": "\uffff"},
)
# Multiline CSV is already unsplittable, so gzip costs no read parallelism.
GZIPPED_CSV = CSV._replace(write_options={**CSV.write_options, "compression": "gzip"})
# CSV that can be edited in place by hand. Editors may change line endings, so the reader auto-detects them.
EDITABLE_CSV = FileFormat(
    "csv",
    write_options={**CSV.write_options, **NO_CHECKSUM_OPTIONS},
    read_options={
        name: value for name, value in CSV.read_options.items() if name != "lineSep"
    }
    | NO_CHECKSUM_OPTIONS,
)


def day_partition(day: Column) -> Column:
    """Return the daily partition value, such as `2025-01-31`."""
    return F.coalesce(day.cast("date").cast("string"), F.lit(UNDATED_PARTITION))


def month_partition(day: Column) -> Column:
    """Return the monthly partition value as the first day of the month, such as `2025-01-01`."""
    return day_partition(F.trunc(day.cast("date"), "month"))


class Commit(NamedTuple):
    number: int
    label: str | None
    name: str
    is_append: bool


class _Snapshot(NamedTuple):
    """Active commit names for each partition and for the whole table. `whole` is None after a patch."""

    partitions: dict[str, list[str]]
    whole: list[str] | None


@dataclass(eq=False)
class Table:
    """A versioned table stored at `path`.

    `partition` is the partition expression, such as `day_partition(...)`. It must have low cardinality,
    because jobs list the partitions. Rows are rebalanced into evenly sized files per partition, unless
    `gather` is False, which suits tables with few partitions. `sort_by` sorts rows across those files.

    Each write returns metrics: `rows`, the number of rows written, and any additional named aggregates.
    To make a write idempotent, give it a `label` and check for that label with `has` first.
    """

    spark: SparkSession
    path: str
    schema: StructType
    file_format: FileFormat = PARQUET
    partition: Column | None = None
    sort_by: Sequence[str] = ()
    gather: bool = True

    def __post_init__(self) -> None:
        self.schema = self.schema.toNullable()

    def exists(self) -> bool:
        return self.latest_write() is not None

    def latest_write(self) -> Commit | None:
        """Return the latest completed commit, if any."""
        return next(filter(self._is_complete, reversed(self._all_writes())), None)

    def has(self, label: str) -> bool:
        """Return whether a completed commit has this label."""
        return any(
            commit.label == label and self._is_complete(commit)
            for commit in self._all_writes()
        )

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the current snapshot, optionally limited to `partitions`. A missing table reads as empty."""
        return self._read(self.folders(partitions))

    def read_write(self, commit: Commit) -> DataFrame:
        """Read the rows written by a single commit."""
        return self._read([f"{self.path}/{commit.name}"])

    def folders(self, partitions: Collection[str] | None = None) -> list[str]:
        """Return the data directories of the current snapshot, for external readers."""
        partition_commits, table_commits = self._contents()
        if partitions is None and table_commits is not None:
            return [f"{self.path}/{commit}" for commit in table_commits]
        selected = (
            name
            for name in partition_commits
            if partitions is None or name in partitions
        )
        return [
            f"{self.path}/{commit}/{_PARTITION_COLUMN}={name}"
            for name in selected
            for commit in partition_commits[name]
        ]

    def partitions(self, changed_after: int = 0) -> list[str]:
        """List the partitions modified after version `changed_after` (all partitions by default)."""
        partition_commits = self._contents().partitions
        return sorted(
            name
            for name, commits in partition_commits.items()
            if int(commits[-1].partition("-")[0]) > changed_after
        )

    def locate(self, df: DataFrame) -> tuple[DataFrame, list[str]]:
        """Checkpoint `df` and return it with the partitions its rows belong to."""
        checkpointed_df, metrics = checkpoint_measured(
            df, partitions=F.collect_set(self.partition)
        )
        return checkpointed_df, sorted(metrics["partitions"])

    def retired_folders(self) -> list[str]:
        """List the directories of earlier commits that the current snapshot does not reference."""
        latest, (partition_commits, table_commits) = (
            self.latest_write(),
            self._contents(),
        )
        active_commits = set(table_commits or ()).union(*partition_commits.values())
        earlier_commits = (
            commit
            for commit in self._all_writes()
            if latest and commit.number < latest.number
        )
        return [
            f"{self.path}/{commit.name}"
            for commit in earlier_commits
            if commit.name not in active_commits
        ]

    def create(self, df: DataFrame) -> Table:
        """Create the table from `df` if it does not exist."""
        if not self.exists():
            self.replace(df)
        return self

    def replace(
        self, df: DataFrame, label: str | None = None, **metric_exprs: Column
    ) -> dict[str, Any]:
        """Overwrite the table with `df`. Use `replace(read())` to compact many small commits."""
        return self._write("replace", df, label, metric_exprs)

    def append(
        self, df: DataFrame, label: str | None = None, **metric_exprs: Column
    ) -> dict[str, Any]:
        """Append `df`, leaving existing rows unchanged."""
        return self._write("append", df, label, metric_exprs)

    def replace_partitions(
        self, df: DataFrame, partitions: Collection[str], label: str | None = None
    ) -> dict[str, Any]:
        """Atomically overwrite `partitions` with `df`. Listed partitions with no rows in `df` are emptied."""
        return self._write("patch", df, label, {}, partitions)

    def merge_small_writes(self, partitions: Collection[str]) -> None:
        """Compact any of `partitions` that are fragmented by many appends, to keep reads cheap."""
        partition_commits = self._contents().partitions
        if fragmented := [
            name
            for name in partitions
            if len(partition_commits.get(name, ())) >= MAX_COMMITS_PER_PARTITION
        ]:
            self.replace_partitions(self.read(fragmented), fragmented)

    def _read(self, paths: list[str]) -> DataFrame:
        if not paths:
            return self.spark.createDataFrame(
                to_arrow_schema(self.schema).empty_table(), self.schema
            )
        reader = self.spark.read.format(self.file_format.name).options(
            **self.file_format.read_options
        )
        return (
            reader.schema(self.schema).option("recursiveFileLookup", True).load(paths)
        )

    def _write(
        self,
        mode: str,
        df: DataFrame,
        label: str | None,
        metric_exprs: Mapping[str, Column],
        overwritten_partitions: Collection[str] = (),
    ) -> dict[str, Any]:
        version = max((commit.number for commit in self._all_writes()), default=0) + 1
        commit_name = f"{version:06d}-{mode}" + (f"-{label}" if label else "")
        commit_dir = f"{self.path}/{commit_name}"
        observation = Observation()
        aggregates = [
            expr.alias(name)
            for name, expr in {"rows": F.count("*"), **metric_exprs}.items()
        ]
        writer = self._arrange(df).observe(observation, *aggregates).write
        if self.partition is not None:
            writer = writer.partitionBy(_PARTITION_COLUMN)
        writer.format(self.file_format.name).options(
            **self.file_format.write_options
        ).save(commit_dir)
        for name in overwritten_partitions:
            self._files.make_folder(f"{commit_dir}/{_PARTITION_COLUMN}={name}")
        metrics = observation.get
        partition_commits, table_commits = (
            ({}, []) if mode == "replace" else self._contents()
        )
        for column, _, name in (
            child.partition("=") for child in self._files.children(commit_dir)
        ):
            if column == _PARTITION_COLUMN:
                partition_commits[name] = [
                    *(partition_commits.get(name, ()) if mode == "append" else ()),
                    commit_name,
                ]
        if mode == "patch":
            table_commits = None
        elif table_commits is not None and (metrics["rows"] or not table_commits):
            table_commits.append(commit_name)
        self._files.write_text(
            f"{commit_dir}/{_COMMIT_MARKER}",
            json.dumps(_Snapshot(partition_commits, table_commits)._asdict()),
        )
        return metrics

    def _arrange(self, df: DataFrame) -> DataFrame:
        """Conform `df` to the table schema and repartition it for evenly sized files in each partition."""
        df = df.to(self.schema)
        if self.partition is None:
            return df
        df = df.withColumn(_PARTITION_COLUMN, self.partition)
        if not self.sort_by:
            return df.hint("rebalance", _PARTITION_COLUMN) if self.gather else df
        # The Spark partition ID reduces skew by splitting rows that tie on all other range keys.
        repartitioned_df = df.repartitionByRange(
            _PARTITION_COLUMN, *self.sort_by, F.spark_partition_id()
        )
        return repartitioned_df.sortWithinPartitions(_PARTITION_COLUMN, *self.sort_by)

    @cached_property
    def _files(self) -> FileSystem:
        return FileSystem(self.spark, self.path)

    def _all_writes(self) -> list[Commit]:
        matches = filter(
            None, map(_COMMIT_DIR_PATTERN.fullmatch, self._files.children(self.path))
        )
        return sorted(
            Commit(int(match[1]), match[3], match[0], match[2] == "append")
            for match in matches
        )

    def _is_complete(self, commit: Commit) -> bool:
        return self._files.exists(f"{self.path}/{commit.name}/{_COMMIT_MARKER}")

    def _contents(self) -> _Snapshot:
        latest = self.latest_write()
        if latest is None:
            return _Snapshot({}, [])
        return _Snapshot(
            **json.loads(
                self._files.read_text(f"{self.path}/{latest.name}/{_COMMIT_MARKER}")
            )
        )
