"""Row numbers, running totals and medians over a global sort order.

An unpartitioned window would move the whole table into one task. Instead, the table is range-partitioned, sorted and
materialized, and each partition is offset by the totals of the preceding ones. Only per-partition totals are collected
to the driver.
"""

from collections.abc import Callable, Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.names import ColumnOrName
from starmart.sources.scratch import materialize

_RANGE = "_range"
_ROW = "_row_in_range"
_ORIGIN = "_origin"
_COPY = "_copy"

# The low 33 bits of monotonically_increasing_id hold the row index within a partition.
_ROW_INDEX_MASK = (1 << 33) - 1


def sort_by_key(rows: DataFrame, *keys: str) -> DataFrame:
    """Sort ascending with nulls last. Strings are compared by code point."""
    return rows.orderBy(*map(F.asc_nulls_last, keys))


def preview(rows: DataFrame, n: int = 5, order_by: Sequence[str] = ()) -> DataFrame:
    """Return up to ``n`` rows for inspection. The result is deterministic only if ``order_by`` is given."""
    return (sort_by_key(rows, *order_by) if order_by else rows).limit(n)


def get_top_n_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    n: int,
    name: str,
) -> DataFrame:
    """Return the top ``n`` rows of each group, with a 1-based row number in column ``name``.

    Spark applies the limit in each task before the shuffle, so a large group shuffles only ``n`` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return rows.withColumn(name, row_number).where(F.col(name) <= n)


def number_rows(
    rows: DataFrame, name: str, order_by: Sequence[ColumnOrName] = (), start: int = 1
) -> DataFrame:
    """Prepend a consecutive bigint row number beginning at ``start``. Materializes the rows eagerly.

    Without ``order_by``, rows are sorted by all columns, so numbering is deterministic even for a table with no key.
    """
    partitioned = _materialize_range_partitions(
        rows, order_by or [F.asc_nulls_last(col_name) for col_name in rows.columns]
    )
    offset = _compute_partition_offsets(partitioned, {name: F.count("*")})[name]
    return partitioned.select((offset + F.col(_ROW) + start).alias(name), *rows.columns)


def aggregate_and_number_groups(
    rows: DataFrame,
    key: str,
    aggregate: Callable[[DataFrame], DataFrame],
    sizes: Mapping[str, Column],
) -> DataFrame:
    """Aggregate to one row per key and number the groups in key order, in one shuffle. Materializes the rows eagerly.

    ``aggregate`` may only group and window by ``key``. All rows for a key go to one task, so there must be no hot keys.
    For each entry in ``sizes``, a group reserves that many consecutive ids (the size must be at least 1) and stores the
    first in the named column. Ids start at 1.
    """
    sort_order = F.asc_nulls_last(key)
    groups = aggregate(rows.repartitionByRange(sort_order)).sortWithinPartitions(
        sort_order
    )
    for name, size in sizes.items():
        # Explode each row, number the copies and keep the first. A running sum would need another shuffle.
        exploded = groups.withColumn(_COPY, F.explode(F.sequence(F.lit(1), size)))
        numbered = exploded.withColumn(
            name, F.monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK)
        )
        groups = numbered.where(F.col(_COPY) == 1).drop(_COPY)
    partitioned = materialize(groups.withColumn(_RANGE, F.spark_partition_id()))
    offsets = _compute_partition_offsets(
        partitioned, {name: F.sum(size) for name, size in sizes.items()}
    )
    return partitioned.withColumns(
        {name: offsets[name] + F.col(name) + 1 for name in sizes}
    ).drop(_RANGE)


def add_running_totals(
    rows: DataFrame,
    order_by: Sequence[ColumnOrName],
    sum_cols: Mapping[str, ColumnOrName],
) -> DataFrame:
    """Add a running total column, including the current row, for each entry in ``sum_cols``. Nulls count as 0."""
    partitioned = _materialize_range_partitions(rows, order_by)
    totals = {
        name: F.sum(F.coalesce(value, F.lit(0))) for name, value in sum_cols.items()
    }
    offsets = _compute_partition_offsets(partitioned, totals)
    window = (
        Window.partitionBy(_RANGE)
        .orderBy(_ROW)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return partitioned.select(
        *rows.columns,
        *((offsets[name] + totals[name].over(window)).alias(name) for name in sum_cols),
    )


def compute_group_medians(
    rows: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Compute the exact median of each of ``columns`` per group, ignoring nulls.

    Spark's ``median`` buffers a group's values in one task's memory. Instead, this sorts globally so that each group has
    consecutive row numbers, even across partitions, and selects the middle rows by position.
    """
    values = rows.unpivot(list(keys), list(columns), "_measure", "_value").where(
        F.col("_value").isNotNull()
    )
    ordered = number_rows(values, "_position")
    bound_sums = ordered.groupBy(*keys, "_measure").agg(
        (F.min("_position") + F.max("_position")).alias("_ends")
    )
    midpoints = F.array(F.shiftright("_ends", 1), F.shiftright(F.col("_ends") + 1, 1))
    median_positions = materialize(
        bound_sums.select(F.explode(midpoints).alias("_position"))
    )
    median_rows = ordered.join(median_positions, "_position", "left_semi")
    medians = [
        F.avg(F.when(F.col("_measure") == name, F.col("_value"))).alias(name)
        for name in columns
    ]
    return median_rows.groupBy(*keys).agg(*medians)


def _materialize_range_partitions(
    rows: DataFrame, order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Range-partition, sort and materialize the rows with their partition id and index within the partition.

    Materializing is required because each evaluation would sample different range boundaries. The source partition id
    breaks ties so that many equal rows spread across partitions; unlike a random salt, it is stable across task retries.
    """
    return materialize(
        rows.withColumn(_ORIGIN, F.spark_partition_id())
        .repartitionByRange(*order_by, _ORIGIN)
        .sortWithinPartitions(*order_by)
        .select(
            *rows.columns,
            F.spark_partition_id().alias(_RANGE),
            F.monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK).alias(_ROW),
        )
    )


def _compute_partition_offsets(
    partitioned: DataFrame, aggregates: Mapping[str, Column]
) -> dict[str, Column]:
    """Return an expression for each aggregate's total over all partitions preceding the current row's partition."""
    partition_totals = partitioned.groupBy(_RANGE).agg(
        *(aggregate.alias(name) for name, aggregate in aggregates.items())
    )
    by_partition = {row[_RANGE]: row for row in partition_totals.collect()}
    offset_exprs = {}
    for name, dtype in partition_totals.dtypes[1:]:
        totals = (
            by_partition[index][name] if index in by_partition else 0
            for index in range(max(by_partition, default=0))
        )
        offsets = ",".join(map(str, accumulate(totals, initial=0)))
        offset_exprs[name] = F.get(
            F.split(F.lit(offsets), ",").cast(f"array<{dtype}>"), F.col(_RANGE)
        )
    return offset_exprs
