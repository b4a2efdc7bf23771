"""Protocols for the table storage backends used by jobs."""

from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from starmart.schema import TableSpec


class TableStore(Protocol):
    """A store of named tables, backed by a directory, a catalog database or a relational database schema."""

    spark: SparkSession

    def exists(self, name: str) -> bool:
        """Return whether the table exists and can be read."""

    def read(self, name: str) -> DataFrame:
        """Read the full table."""

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the table's data and schema with ``df`` and return the stored table."""

    def append(self, name: str, df: DataFrame) -> None:
        """Append rows, matching columns by name. Create the table if it does not exist."""

    def drop(self, name: str) -> None:
        """Drop the table if it exists."""


class Database(TableStore, Protocol):
    """A store whose tables are created with an explicit schema before they are loaded."""

    def create(self, table: TableSpec) -> None:
        """Create an empty table with the declared column types."""

    def truncate(self, name: str) -> None:
        """Delete all rows, keeping the table definition."""

    def count(self, name: str) -> int:
        """Return the table's row count."""
