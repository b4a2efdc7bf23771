"""Helpers for monetary amounts. Exact decimals keep totals independent of how rows are partitioned."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from starmart.functions.names import ColumnOrName, column

MONEY_TYPE = "decimal(14,2)"
MONEY_TOTAL_TYPE = "decimal(24,2)"


def to_money_total(value: ColumnOrName) -> Column:
    """Cast an amount to ``MONEY_TOTAL_TYPE``, replacing null with 0."""
    return F.coalesce(column(value), F.lit(0)).cast(MONEY_TOTAL_TYPE)


def total(value: ColumnOrName) -> Column:
    """Aggregate function: return the sum of the amounts, or 0 if all are null."""
    return to_money_total(F.sum(column(value)))


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide as doubles, returning null for a zero denominator. Decimal division would lose precision."""
    return F.try_divide(
        column(numerator).cast("double"), column(denominator).cast("double")
    )
