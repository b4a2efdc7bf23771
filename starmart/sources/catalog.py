"""Table storage in the Spark session catalog, where SQL users and BI tools can query tables by name."""

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from starmart.operators.columns import align_columns
from starmart.schema import TableSpec
from starmart.sources.scratch import PARQUET_OPTIONS, new_scratch_path


class CatalogStore:
    """A store for Parquet tables in one catalog database, which is created if it does not exist."""

    def __init__(self, spark: SparkSession, database: str, location: str | None = None):
        self.spark = spark
        self._database = database
        if location:
            spark.sql(
                "CREATE DATABASE IF NOT EXISTS IDENTIFIER(?) LOCATION ?",
                [database, location],
            )
        else:
            spark.sql("CREATE DATABASE IF NOT EXISTS IDENTIFIER(?)", [database])

    def exists(self, name: str) -> bool:
        return self.spark.catalog.tableExists(self._qualified(name))

    def count(self, name: str) -> int:
        return self.read(name).count()

    def read(self, name: str) -> DataFrame:
        return self.spark.table(self._qualified(name))

    def create(self, table: TableSpec) -> None:
        columns = ", ".join(
            f"`{name}` {data_type}" for name, data_type in table.declared_types.items()
        )
        options = ", ".join(
            f"{name} '{value}'" for name, value in PARQUET_OPTIONS.items()
        )
        self.spark.sql(
            f"CREATE TABLE {self._qualified(table.name)} ({columns}) USING parquet OPTIONS ({options})"
        )

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        df.write.saveAsTable(
            self._qualified(name), "parquet", "overwrite", **PARQUET_OPTIONS
        )
        return self.read(name)

    def append(self, name: str, df: DataFrame) -> None:
        if self.exists(name):
            align_columns(df, self.read(name).schema).write.insertInto(
                self._qualified(name)
            )
        else:
            df.write.saveAsTable(self._qualified(name), "parquet", **PARQUET_OPTIONS)

    def truncate(self, name: str) -> None:
        self.spark.sql(f"TRUNCATE TABLE {self._qualified(name)}")

    def drop(self, name: str) -> None:
        self.spark.sql(f"DROP TABLE IF EXISTS {self._qualified(name)}")

    def _qualified(self, name: str) -> str:
        return f"`{self._database}`.`{name}`"


@contextmanager
def scratch_catalog(spark: SparkSession) -> Iterator[CatalogStore]:
    """Create a temporary catalog database in scratch space and drop it on exit."""
    database = f"starmart_{uuid4().hex}"
    store = CatalogStore(spark, database, new_scratch_path(spark, "catalog"))
    try:
        yield store
    finally:
        spark.sql(f"DROP DATABASE {database} CASCADE")
