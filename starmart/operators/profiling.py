"""Table profiling: row counts, data types, missing values and unparseable timestamps. Each table is scanned once."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.names import column
from starmart.functions.text import lower_text, strip_text, title_text, upper_text
from starmart.functions.times import parse_iso_timestamp, parse_timestamp
from starmart.operators.columns import drop_null_rows, get_existing_columns, union_all

_TIME_AUDIT_SCHEMA = (
    "column_name string, null_count bigint, valid_count bigint, invalid_count bigint, "
    "earliest timestamp_ntz, latest timestamp_ntz"
)


def aggregate_columns(
    rows: DataFrame,
    columns: Sequence[str],
    build_metrics: Callable[[str], Sequence[Column]],
) -> DataFrame:
    """Return one row for each of ``columns``, with ``column_name`` and the aliased aggregates from ``build_metrics``."""
    column_metrics = [
        F.struct(F.lit(name).alias("column_name"), *build_metrics(name))
        for name in columns
    ]
    return rows.agg(F.array(*column_metrics).alias("_columns")).select(
        F.inline("_columns")
    )


def describe_tables(
    tables: Mapping[str, DataFrame], describe: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``describe`` to each table and union the results, adding a ``table_name`` column."""
    return union_all(
        describe(rows).select(F.lit(name).alias("table_name"), "*")
        for name, rows in tables.items()
    )


def count_rows_per_table(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``table_name`` and ``row_count`` for each table."""
    return describe_tables(
        tables, lambda rows: rows.agg(F.count("*").alias("row_count"))
    )


def count_total_rows(tables: Mapping[str, DataFrame]) -> int:
    """Return the total row count across all tables."""
    return count_rows_per_table(tables).agg(F.sum("row_count")).first()[0]


def profile_columns(rows: DataFrame) -> DataFrame:
    """Return each column's position, data type and null count (including NaN), along with the table's row count."""
    dtypes = dict(rows.dtypes)

    def build_metrics(name: str) -> list[Column]:
        is_missing = column(name).isNull()
        if dtypes[name] in ("float", "double"):
            is_missing |= column(name).isNaN()
        return [
            F.lit(rows.columns.index(name) + 1).alias("position"),
            F.lit(dtypes[name]).alias("data_type"),
            F.count("*").alias("row_count"),
            F.count_if(is_missing).alias("null_count"),
        ]

    return aggregate_columns(rows, rows.columns, build_metrics)


def profile_table(rows: DataFrame) -> DataFrame:
    """Return one row with the table's ``row_count``, ``column_count`` and ``null_cells``."""
    return profile_columns(rows).agg(
        F.max("row_count").alias("row_count"),
        F.max("position").alias("column_count"),
        F.sum("null_count").alias("null_cells"),
    )


def profile_repeats(rows: DataFrame) -> DataFrame:
    """Return one row with ``row_count``, the duplicate count (``repeated_rows``) and the ``most_copies`` of any row."""
    row_counts = rows.groupBy(*map(column, rows.columns)).agg(
        F.count("*").alias("_copies")
    )
    return row_counts.agg(
        F.sum("_copies").alias("row_count"),
        F.sum(F.col("_copies") - 1).alias("repeated_rows"),
        F.max("_copies").alias("most_copies"),
    ).fillna(0)


def audit_timestamps(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count null, valid and invalid timestamp strings per column, and report the earliest and latest valid values.

    Missing columns are skipped with a warning.
    """
    columns = get_existing_columns(rows, columns)
    if not columns:
        return rows.sparkSession.createDataFrame([], _TIME_AUDIT_SCHEMA)

    def build_metrics(name: str) -> list[Column]:
        raw = column(name)
        parsed = column(f"_parsed_{name}")
        return [
            F.count_if(raw.isNull()).alias("null_count"),
            F.count(parsed).alias("valid_count"),
            (F.count(raw) - F.count(parsed)).alias("invalid_count"),
            F.min(parsed).alias("earliest"),
            F.max(parsed).alias("latest"),
        ]

    parsed_df = rows.withColumns(
        {f"_parsed_{name}": parse_timestamp(name) for name in columns}
    )
    return aggregate_columns(parsed_df, columns, build_metrics)


def recover_timestamps(rows: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Count each value that fails strict parsing, by column and ``key``, and reparse it as an ISO timestamp.

    ``recovered_at`` is null for values that are still unparseable. Only values that fail strict parsing are shuffled.
    """
    raw_values = rows.unpivot(key, list(columns), "column_name", "raw_text")
    parse_failures = raw_values.where(
        F.col("raw_text").isNotNull() & parse_timestamp("raw_text").isNull()
    )
    failure_counts = parse_failures.groupBy("column_name", key, "raw_text").agg(
        F.count("*").alias("row_count")
    )
    return failure_counts.withColumn("recovered_at", parse_iso_timestamp("raw_text"))


def profile_text_variants(rows: DataFrame, name: str) -> DataFrame:
    """Return each distinct non-null value of a string column with its row count and normalized forms."""
    value_counts = (
        drop_null_rows(rows, [name])
        .groupBy(column(name).alias("raw_text"))
        .agg(F.count("*").alias("row_count"))
    )
    return value_counts.select(
        "raw_text",
        strip_text("raw_text").alias("stripped"),
        title_text("raw_text").alias("title_text"),
        upper_text("raw_text").alias("upper_text"),
        lower_text("raw_text").alias("lower_text"),
        "row_count",
    )
