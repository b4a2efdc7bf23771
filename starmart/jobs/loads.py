"""Table load strategies: timestamped appends, constraint-validated loads and clustered writes."""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.columns import add_load_timestamp
from starmart.operators.constraints import LOADED, screen_rows
from starmart.plans import tables
from starmart.schema import TableSpec
from starmart.session import run_concurrently, map_concurrently
from starmart.sources.folders import FolderStore
from starmart.sources.scratch import materialize
from starmart.sources.stores import Database, TableStore


def append_load(
    store: TableStore, name: str, df: DataFrame, load_time: datetime | None = None
) -> None:
    """Append rows with a load timestamp, matching columns by name and creating the table if it does not exist."""
    store.append(name, add_load_timestamp(df, load_time))


def load_typed_table(
    df: DataFrame, table: TableSpec, database: Database, quarantine: TableStore
) -> None:
    """Recreate the table from its spec and load the valid rows. Invalid rows are quarantined with their ``outcome``."""
    validated = materialize(screen_rows(df, table))
    is_valid = F.col("outcome") == LOADED
    database.drop(table.name)
    database.create(table)
    run_concurrently(
        df.sparkSession,
        [
            lambda: database.append(
                table.name, validated.where(is_valid).drop("outcome")
            ),
            lambda: quarantine.replace(table.name, validated.where(~is_valid)),
        ],
    )


def write_clustered(
    store: FolderStore,
    name: str,
    df: DataFrame,
    date_key: str,
    lookup_columns: Sequence[str],
    month_column: str,
) -> DataFrame:
    """Write rows partitioned by the month of ``date_key`` and sorted by ``lookup_columns``, in place of indexes.

    ``month_column`` holds yyyyMM, or 0 for a null date. Filters on it benefit from partition pruning, and filters on
    the first lookup column skip most files using their statistics. Range partitioning spreads a large month across
    many write tasks. End ``lookup_columns`` with a unique column to spread a skewed lookup value in the same way.
    """
    month = F.coalesce(F.floor(F.col(date_key) / 100), F.lit(0)).cast("int")
    sort_columns = [month_column, *lookup_columns]
    clustered = (
        df.withColumn(month_column, month)
        .repartitionByRange(*sort_columns)
        .sortWithinPartitions(*sort_columns)
    )
    return store.draft(name, clustered, partition_by=[month_column]).publish()


def cluster_facts(
    star: Mapping[str, DataFrame],
    store: FolderStore,
    lookup_columns: Sequence[str] = ("customer_key",),
) -> dict[str, DataFrame]:
    """Write and return the three fact tables, partitioned by ``purchase_month`` and sorted by ``lookup_columns``."""
    sort_columns_by_table = {
        fact.name: [*lookup_columns, fact.primary_key] for fact in tables.FACTS
    }

    def write_fact(name: str) -> DataFrame:
        return write_clustered(
            store,
            name,
            star[name],
            "purchase_date_key",
            sort_columns_by_table[name],
            "purchase_month",
        )

    return map_concurrently(store.spark, write_fact, sort_columns_by_table)
