"""Deduplicate to one row or value per key.

``dropDuplicates`` and ``first`` depend on row order within a partition. These functions use an explicit ordering, so
results are deterministic. They are aggregations: each task reduces a key to one candidate before the shuffle.
"""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def deduplicate_keep_first(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str] = ()
) -> DataFrame:
    """Keep the first row per key, sorting by ``order_by`` and then the other columns in schema order, nulls last."""
    sort_cols = [
        *order_by,
        *(name for name in df.columns if name not in (*keys, *order_by)),
    ]
    sort_fields = [
        field
        for name in sort_cols
        for field in (F.isnull(name).alias(f"_no_{name}"), F.col(name))
    ]
    return _select_row_per_key(df, keys, F.min(F.struct(*sort_fields)))


def deduplicate_keep_latest(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Keep the row with the highest ``order_by`` values for each key. Nulls sort lowest."""
    other_cols = [name for name in df.columns if name not in (*keys, *order_by)]
    return _select_row_per_key(df, keys, F.max(F.struct(*order_by, *other_cols)))


def first_known(name: str, order_by: str | None = None) -> Column:
    """Aggregate a column to its first non-null value by ``order_by``, or to its minimum if no ordering is given."""
    if order_by is None:
        return F.min(name).alias(name)
    return F.min_by(name, F.when(F.col(name).isNotNull(), F.col(order_by))).alias(name)


def compute_group_mode(df: DataFrame, keys: Sequence[str], name: str) -> DataFrame:
    """Return a column's most frequent non-null value per key, breaking ties by the smallest value.

    ``mode`` would hold all of a key's distinct values in one task's memory; here they are counted as rows.
    """
    counts = (
        df.where(F.col(name).isNotNull())
        .groupBy(*keys, name)
        .agg((-F.count("*")).alias("_rarity"))
    )
    return deduplicate_keep_first(counts, keys, ["_rarity"]).drop("_rarity")


def drop_nearby_duplicates(df: DataFrame) -> DataFrame:
    """Drop exact duplicates within each Arrow batch of a partition, without a shuffle.

    A batch ``distinct`` already deduplicates map-side. A streaming one does not, and shuffles all copies of a row to
    one task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.Table.from_batches([batch]).group_by(
                batch.schema.names, use_threads=False
            )
            yield from groups.aggregate([]).to_batches()

    return df.mapInArrow(deduplicate_batches, df.schema)


def _select_row_per_key(
    df: DataFrame, keys: Sequence[str], agg_expr: Column
) -> DataFrame:
    return (
        df.groupBy(*keys)
        .agg(agg_expr.alias("_winner"))
        .select(*keys, "_winner.*")
        .select(*df.columns)
    )
