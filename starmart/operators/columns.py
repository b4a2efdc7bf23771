"""Helpers to rename, validate, cast and default columns. None of them shuffles or triggers a Spark job."""

import logging
from collections import Counter
from collections.abc import Iterable, Mapping
from datetime import datetime, timezone
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starmart.functions.names import column
from starmart.functions.times import (
    TIME_FORMAT,
    TIMESTAMP,
    parse_timestamp,
    timestamp_literal,
)

log = logging.getLogger(__name__)

LOAD_TIME = "created_at"


class MissingColumnsError(ValueError):
    """Raised when required columns are missing. ``missing`` maps each table to its missing columns."""

    def __init__(self, missing: Mapping[str, list[str]]):
        super().__init__(
            "; ".join(
                f"{table_name} lacks {', '.join(columns)}"
                for table_name, columns in missing.items()
            )
        )
        self.missing = dict(missing)


def require_columns(
    df: DataFrame, required: Iterable[str], table_name: str = "the input"
) -> DataFrame:
    """Return ``df`` unchanged, or raise an error listing all missing required columns. Extra columns are allowed."""
    require_all_columns({table_name: df}, {table_name: required})
    return df


def require_all_columns(
    tables: Mapping[str, DataFrame], required: Mapping[str, Iterable[str]]
) -> None:
    """Validate several tables at once, reporting all missing columns in a single error."""
    missing = {
        table_name: missing_cols
        for table_name, columns in required.items()
        if (
            missing_cols := [
                name for name in columns if name not in tables[table_name].columns
            ]
        )
    }
    if missing:
        raise MissingColumnsError(missing)


def normalize_columns(
    df: DataFrame, renames: Mapping[str, str] | None = None
) -> DataFrame:
    """Strip and lower-case column names, replace spaces and hyphens with underscores, then apply ``renames``.

    Renames of missing columns are ignored. Raises ``ValueError`` if the result has duplicate column names.
    """
    names = [
        name.strip().lower().translate(str.maketrans(" -", "__")) for name in df.columns
    ]
    names = [(renames or {}).get(name, name) for name in names]
    duplicates = [name for name, count in Counter(names).items() if count > 1]
    if duplicates:
        raise ValueError(f"Several columns would be named {', '.join(duplicates)}")
    return df if names == df.columns else df.toDF(*names)


def conform_to_schema(df: DataFrame, dtypes: Mapping[str, str]) -> DataFrame:
    """Select exactly the declared columns, in order, and cast them to their declared types."""
    return require_columns(df, dtypes).select(
        *(column(name).cast(dtype) for name, dtype in dtypes.items())
    )


def align_columns(df: DataFrame, schema: StructType) -> DataFrame:
    """Align ``df`` to an existing table's schema by name. Missing columns become null; unknown ones raise an error."""
    unknown_cols = [name for name in df.columns if name not in schema.names]
    if unknown_cols:
        raise ValueError(f"The table has no column {', '.join(unknown_cols)}")
    dtypes = {field.name: field.dataType.simpleString() for field in schema}
    return conform_to_schema(with_optional_columns(df, dtypes), dtypes)


def with_optional_columns(df: DataFrame, dtypes: Mapping[str, str]) -> DataFrame:
    """Add any missing columns from ``dtypes`` as typed nulls."""
    return df.withColumns(
        {
            name: F.lit(None).cast(dtype)
            for name, dtype in dtypes.items()
            if name not in df.columns
        }
    )


def all_not_null(columns: Iterable[str]) -> Column:
    """Return a predicate that is true when all the given columns are non-null."""
    return reduce(and_, (column(name).isNotNull() for name in columns), F.lit(True))


def drop_null_rows(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Drop rows with a null in any of the columns. Unlike ``dropna``, the filter is pushed down to the Parquet scan."""
    return df.where(all_not_null(columns))


def get_existing_columns(df: DataFrame, columns: Iterable[str]) -> list[str]:
    """Return the given columns that exist in ``df``, logging a warning for each missing one."""
    existing_cols = []
    for name in columns:
        if name in df.columns:
            existing_cols.append(name)
        else:
            log.warning("Skipping the absent column %s", name)
    return existing_cols


def parse_timestamps(
    df: DataFrame, columns: Iterable[str], time_format: str | None = TIME_FORMAT
) -> DataFrame:
    """Convert columns to timezone-naive timestamps. Invalid strings become null; missing columns are logged and skipped."""
    dtypes = dict(df.dtypes)
    return df.withColumns(
        {
            name: (
                parse_timestamp(name, time_format)
                if dtypes[name] == "string"
                else column(name).cast(TIMESTAMP)
            )
            for name in get_existing_columns(df, columns)
        }
    )


def add_load_timestamp(df: DataFrame, load_time: datetime | None = None) -> DataFrame:
    """Add a ``created_at`` column that is constant for the whole load, defaulting to the current UTC time."""
    return df.withColumn(
        LOAD_TIME, timestamp_literal(load_time or datetime.now(timezone.utc))
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def create_literal_df(
    spark: SparkSession, rows: Iterable[tuple], dtypes: Mapping[str, str]
) -> DataFrame:
    """Create a small or empty DataFrame from literals. Unlike ``createDataFrame``, this starts no Python workers."""
    structs = F.array(*(F.struct(*map(F.lit, row)) for row in rows))
    fields = ", ".join(f"{name} {dtype}" for name, dtype in dtypes.items())
    return spark.range(1, numPartitions=1).select(
        F.inline(structs.cast(f"array<struct<{fields}>>"))
    )
