"""Transaction-grain fact lines, built directly from the sources.

An order's lines are the Cartesian product of its order rows and its details (items or payments), repeated once per
detail of the other type (``copies``). All shuffles and key lookups happen before that fan-out: each order is sorted as
one nested row, and a line's key is the line count of all preceding orders plus its position within its own order.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.operators.columns import union_all
from starmart.operators.joins import join_details, splittable_join
from starmart.operators.ordering import number_rows, add_running_totals
from starmart.plans.facts import LINE_KEY
from starmart.sources.scratch import materialize


class LineInputs(NamedTuple):
    """The line inputs for a subset of orders, each with ``order_id``. Hot orders are too large to nest in one row."""

    order_rows: DataFrame
    details: DataFrame
    others: DataFrame
    hot: bool


class OrderLines:
    """Materializes the nested orders, sorted by order id. The last entry in ``subsets`` may be hot.

    For both regular and hot orders, lines are numbered by order id, then order row columns, then detail columns.
    """

    def __init__(self, subsets: Sequence[LineInputs]):
        self._hot = subsets[-1] if subsets[-1].hot else None
        nested = _nest_by_order(subsets[0]).where(F.lit(not subsets[0].hot))
        orders = materialize(
            union_all([nested, _count_lines_per_order(self._hot)])
            if self._hot
            else nested
        )
        nested_line_count = F.when(F.isnotnull("details"), F.col("line_count"))
        sum_cols = {
            "fact_order_key": F.lit(1),
            "lines_so_far": "line_count",
            "nested_so_far": nested_line_count,
        }
        self._orders = add_running_totals(orders, ["order_id"], sum_cols)

    def multiply_out(self, add_keys: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Expand the orders into numbered lines with ``fact_order_key``. ``add_keys`` receives each detail row once."""
        details = self._orders.select("*", F.inline("details")).drop("details")
        if self._hot is None:
            return _explode_lines(add_keys(details))
        hot_orders = self._orders.where(F.isnull("details")).select(
            "order_id", "fact_order_key", "nested_so_far"
        )
        keyed = add_keys(
            union_all(
                [details, splittable_join(self._hot.details, hot_orders, "order_id")]
            )
        )
        return union_all(
            [
                _explode_lines(keyed),
                self._hot_lines(keyed.where(F.isnull("place")).drop("order_rows")),
            ]
        )

    def _hot_lines(self, keyed: DataFrame) -> DataFrame:
        """Expand hot orders with joins, then use a range sort to assign the line keys not used by nested orders."""
        order_rows, details, other_details, _ = self._hot
        lines = join_details(
            keyed, [order_rows, other_details.select("order_id")], "order_id"
        )
        numbered = number_rows(
            lines,
            LINE_KEY,
            ["order_id", *_sort_order(order_rows), *_sort_order(details)],
        )
        return numbered.withColumn(LINE_KEY, F.col(LINE_KEY) + F.col("nested_so_far"))


def _nest_by_order(inputs: LineInputs) -> DataFrame:
    """Return one nested row per order found in all three inputs. Duplicate order rows are interleaved for each detail."""
    order_window, detail_window = (
        Window.partitionBy("order_id").orderBy(_sort_order(rows)) for rows in inputs[:2]
    )

    def collect_structs(
        rows: DataFrame, name: str, **position_cols: Column
    ) -> DataFrame:
        indexed = rows.withColumns(position_cols)
        return indexed.groupBy("order_id").agg(
            F.collect_list(F.struct(*indexed.drop("order_id").columns)).alias(name)
        )

    offset = F.rank().over(order_window) - 1
    tie_count = F.count("*").over(order_window) - F.rank().over(order_window) + 1
    order_rows = collect_structs(
        inputs.order_rows,
        "order_rows",
        before=offset,
        alike=tie_count,
        turn=F.row_number().over(order_window) - offset,
    )
    details = collect_structs(
        inputs.details,
        "details",
        place=F.row_number().over(detail_window).cast("bigint") - 1,
    )
    orders = details.join(
        _count_rows_per_order(inputs.others, "copies"), "order_id"
    ).join(order_rows, "order_id")
    return orders.withColumn(
        "line_count", F.col("copies") * F.size("order_rows") * F.size("details")
    )


def _count_lines_per_order(inputs: LineInputs) -> DataFrame:
    row_counts, detail_counts, copy_counts = map(
        _count_rows_per_order, inputs, ["rows", "units", "copies"]
    )
    line_count = (F.col("rows") * F.col("units") * F.col("copies")).alias("line_count")
    return (
        row_counts.join(detail_counts, "order_id")
        .join(copy_counts, "order_id")
        .select("order_id", line_count)
    )


def _explode_lines(details: DataFrame) -> DataFrame:
    lines = details.select("*", F.inline("order_rows")).withColumn(
        "copy", F.explode(F.sequence(F.lit(1), "copies"))
    )
    row_offset = F.col("before") * F.expr("line_count div size(order_rows)")
    detail_offset = (F.col("place") * F.col("alike") + F.col("turn") - 1) * F.col(
        "copies"
    )
    order_offset = F.col("lines_so_far") - F.col("line_count")
    return lines.withColumn(
        LINE_KEY, order_offset + row_offset + detail_offset + F.col("copy")
    )


def _count_rows_per_order(rows: DataFrame, name: str) -> DataFrame:
    return rows.groupBy("order_id").agg(F.count("*").alias(name))


def _sort_order(rows: DataFrame) -> list[Column]:
    return [F.asc_nulls_last(name) for name in rows.columns if name != "order_id"]
