"""Pro rata allocation of monetary amounts among group members, in whole cents.

Each member is assigned an interval of its group's cumulative weight. Its share is the whole cents due at the interval's
end minus those due at its start. Every share is therefore less than a cent from its exact value, a group's shares sum
to the amount, and the intervals can be reused for any number of amounts without ranking the remainders of each.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.money import MONEY_TOTAL_TYPE
from starmart.functions.names import ColumnOrName, column
from starmart.operators.joins import splittable_join
from starmart.operators.ordering import add_running_totals

WEIGHT_INTERVAL = "stretch"

_CENTS_TYPE = "decimal(24,0)"


def add_weight_intervals(
    members: DataFrame, key: str, order_by: str, weight_col: str, hot: bool = True
) -> DataFrame:
    """Add ``WEIGHT_INTERVAL``: each member's cumulative ``start`` and ``end``, and its group's total weight (``whole``).

    ``key`` and ``order_by`` identify a member, and ``weight_col`` is a monetary amount. Null and negative weights count
    as 0, and a group with zero total weight is weighted equally. Set ``hot=False`` if no group is very large.
    """
    weights = {
        "_by_value": F.greatest(_to_cents(weight_col), F.lit(0)),
        "_by_head": F.lit(1).cast(_CENTS_TYPE),
    }
    add_intervals = _add_intervals_by_prefix_sum if hot else _add_intervals_by_window
    with_intervals = add_intervals(
        members.where(F.col(key).isNotNull()), key, order_by, weights
    )
    interval = F.when(F.col("_by_value.whole") > 0, F.col("_by_value")).otherwise(
        F.col("_by_head")
    )
    return with_intervals.select(*members.columns, interval.alias(WEIGHT_INTERVAL))


def allocate_amount(amount: ColumnOrName) -> Column:
    """Return a member's share of a group amount based on its ``WEIGHT_INTERVAL``. Refunds and payments round symmetrically."""
    interval = F.col(WEIGHT_INTERVAL)
    start, end = (
        F.call_function("div", _to_cents(amount) * interval[bound], interval["whole"])
        for bound in ("start", "end")
    )
    return ((end - start).cast(_CENTS_TYPE) / 100).cast(MONEY_TOTAL_TYPE)


def _add_intervals_by_window(
    members: DataFrame, key: str, order_by: str, weights: dict[str, Column]
) -> DataFrame:
    window = Window.partitionBy(key).orderBy(order_by)
    running_frame = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_frame = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return members.withColumns(
        {
            name: _build_interval(
                weight,
                F.sum(weight).over(running_frame),
                F.sum(weight).over(full_frame),
            )
            for name, weight in weights.items()
        }
    )


def _add_intervals_by_prefix_sum(
    members: DataFrame, key: str, order_by: str, weights: dict[str, Column]
) -> DataFrame:
    """Derive intervals from a global running total by subtracting each group's starting offset."""
    running_totals = add_running_totals(members, [key, order_by], weights)
    group_stats = running_totals.groupBy(key).agg(
        *(
            F.min(F.col(name) - weight).alias(f"{name}_from")
            for name, weight in weights.items()
        ),
        *(F.sum(weight).alias(f"{name}_whole") for name, weight in weights.items()),
    )
    intervals = {
        name: _build_interval(
            weight, F.col(name) - F.col(f"{name}_from"), F.col(f"{name}_whole")
        )
        for name, weight in weights.items()
    }
    return splittable_join(running_totals, group_stats, key).withColumns(intervals)


def _build_interval(weight: Column, end: Column, total_weight: Column) -> Column:
    fields = {"start": end - weight, "end": end, "whole": total_weight}
    return F.struct(
        *(value.cast(_CENTS_TYPE).alias(name) for name, value in fields.items())
    )


def _to_cents(amount: ColumnOrName) -> Column:
    return (column(amount) * 100).cast(_CENTS_TYPE)
