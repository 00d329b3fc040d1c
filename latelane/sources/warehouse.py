"""Typed tables in Spark's catalog, which analysts and dashboards query by name."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from latelane.schemas import get_text_limits
from latelane.sources.filesystem import FileSystem
from latelane.sources.tables import COMPACT_PARQUET, Table


class Warehouse:
    """A catalog database of Parquet tables with explicit schemas, stored under `root`.

    A reload writes a new directory and then updates the table's location, so readers see the old
    data until the write completes, and the schema is preserved. The default database name is
    derived from `root`.
    """

    def __init__(self, spark: SparkSession, root: str, database: str | None = None):
        self.spark = spark
        self.root = FileSystem(spark, root).absolute(root)
        self.database = (
            database
            or f"latelane_{hashlib.sha256(self.root.encode()).hexdigest()[:12]}"
        )

    def create_table(self, name: str, schema: StructType) -> None:
        """Create a table if it does not exist, reusing any data an earlier session wrote under `root`."""
        if self.spark.catalog.tableExists(self.qualified(name)):
            return
        table = Table(self.spark, f"{self.root}/{name}", schema)
        (location,) = table.create(table.read()).folders()
        column_types = {field.name: field.dataType.simpleString() for field in schema}
        column_types |= {
            column: f"VARCHAR({limit})"
            for column, limit in get_text_limits(schema).items()
        }
        columns_ddl = ", ".join(
            f"{_quote_identifier(column)} {sql_type}"
            for column, sql_type in column_types.items()
        )
        self._create_database()
        self.spark.sql(
            f"CREATE TABLE {self.qualified(name)} ({columns_ddl}) USING parquet LOCATION {_quote_sql_string(location)}"
        )

    def qualified(self, name: str) -> str:
        """Return the quoted, database-qualified table name for use in SQL."""
        return f"{_quote_identifier(self.database)}.{_quote_identifier(name)}"

    def read(self, name: str) -> DataFrame:
        return self.spark.table(self.qualified(name))

    def reload(self, name: str, df: DataFrame) -> int:
        """Overwrite a table and return the number of rows written. The caller must validate string lengths."""
        table = Table(
            self.spark, f"{self.root}/{name}", self._schema(name), COMPACT_PARQUET
        )
        row_count = table.replace(df)["rows"]
        self.expose(name, table)
        return row_count

    def expose(self, name: str, table: Table) -> None:
        """Register the current version of `table` as `name`. The table must only use full overwrites."""
        (location,), file_format = table.folders(), table.file_format
        location = FileSystem(self.spark, location).absolute(location)
        if self.spark.catalog.tableExists(self.qualified(name)):
            self.spark.sql(
                f"ALTER TABLE {self.qualified(name)} SET LOCATION {_quote_sql_string(location)}"
            )
        else:
            self._create_database()
            self.spark.catalog.createTable(
                self.qualified(name),
                location,
                file_format.name,
                table.schema,
                **file_format.read_options,
            )

    def append(self, name: str, df: DataFrame) -> int:
        """Append `df` without deduplicating and return the number of rows written."""
        observation = Observation()
        observed_df = df.to(self._schema(name)).observe(
            observation, F.count("*").alias("rows")
        )
        observed_df.write.insertInto(self.qualified(name))
        return observation.get["rows"]

    def _create_database(self) -> None:
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(self.database)} LOCATION {_quote_sql_string(self.root)}"
        )

    def _schema(self, name: str) -> StructType:
        return StructType(
            [
                StructField(field.name, field.dataType)
                for field in self.read(name).schema
            ]
        )


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
