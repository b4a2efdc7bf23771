"""Fixed-size sketches for statistics whose exact computation would shuffle every distinct value."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.names import ColumnOrName, column
from starmart.operators.profiling import aggregate_columns

# 2^14 registers: at most 16 kB per sketch and a standard error of about 0.8%.
SKETCH_PRECISION = 14


def distinct_sketch(value: ColumnOrName) -> Column:
    """Aggregate the non-null values into a mergeable HyperLogLog sketch.

    Values are hashed first because the sketch supports only a few data types and ignores empty strings.
    """
    value = column(value)
    return F.hll_sketch_agg(
        F.when(value.isNotNull(), F.xxhash64(value)), SKETCH_PRECISION
    )


def estimate_cardinalities(rows: DataFrame) -> DataFrame:
    """Return each column's exact non-null count and approximate distinct count."""

    def build_metrics(name: str) -> list[Column]:
        return [
            F.count(column(name)).alias("value_count"),
            F.hll_sketch_estimate(distinct_sketch(name)).alias("approx_distinct"),
        ]

    return aggregate_columns(rows, rows.columns, build_metrics)


def find_frequent_values(
    rows: DataFrame, columns: Sequence[str], min_support: float
) -> DataFrame:
    """Return the values that account for at least ``min_support`` of their column's non-null rows, with row counts.

    The first pass finds candidates using ``2 / min_support`` counters per column, with no false negatives. The second
    computes exact counts for those candidates only, so the long tail of rare values is never shuffled.
    """
    string_df = rows.select(*(column(name).cast("string") for name in columns))
    candidates = string_df.freqItems(list(columns), min_support / 2).first()
    entries = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.when(
                column(name).isin([value for value in values if value is not None]),
                column(name),
            ).alias("key_value"),
            column(name).isNotNull().alias("_present"),
        )
        for name, values in zip(columns, candidates)
    ]
    counts = (
        string_df.select(F.inline(F.array(*entries)))
        .where("_present")
        .groupBy("column_name", "key_value")
        .agg(F.count("*").alias("row_count"))
        .withColumn(
            "value_count", F.sum("row_count").over(Window.partitionBy("column_name"))
        )
    )
    return counts.where(
        F.col("key_value").isNotNull()
        & (F.col("row_count") / F.col("value_count") >= min_support)
    )
