"""Helpers for referencing columns by name."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def column(value: ColumnOrName) -> Column:
    """Convert a name to a ``Column``, escaping dots and backticks. A ``Column`` is returned unchanged."""
    if isinstance(value, Column):
        return value
    return F.col("`" + value.replace("`", "``") + "`")
