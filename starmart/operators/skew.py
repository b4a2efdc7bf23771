"""Detection and isolation of hot keys, which have too many rows for one task.

Sampling only determines which code path handles a key. Every row is processed, and both paths give the same result.
"""

from collections.abc import Iterable, Sequence
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.operators.columns import union_all

HOT_KEY_ROW_THRESHOLD = 20_000
_SAMPLE_FRACTION = 0.01

# Hot keys become literals in the query plan, so collect at most this many per table, most frequent first.
_MAX_COLLECTED_KEYS = 1000


class KeySubset(NamedTuple):
    """Several tables filtered to the same set of keys, with a flag indicating whether those keys are hot."""

    tables: list[DataFrame]
    hot: bool


def find_hot_keys(
    tables: Sequence[DataFrame], key: str, row_threshold: int = HOT_KEY_ROW_THRESHOLD
) -> dict[Any, int]:
    """Map each key estimated to reach ``row_threshold`` in any table to the index of the table where it is most frequent."""
    tagged_keys = union_all(
        df.select(key, F.lit(index).alias("_table")) for index, df in enumerate(tables)
    )
    sample_counts = (
        tagged_keys.sample(_SAMPLE_FRACTION, seed=0).groupBy(key, "_table").count()
    )
    hot_keys = sample_counts.where(
        F.col("count") >= row_threshold * _SAMPLE_FRACTION
    ).orderBy(F.desc("count"))
    return {
        value: index
        for value, index, _ in reversed(
            hot_keys.take(_MAX_COLLECTED_KEYS * len(tables))
        )
    }


def separate_hot_keys(
    tables: Sequence[DataFrame], key: str, row_threshold: int = HOT_KEY_ROW_THRESHOLD
) -> list[KeySubset]:
    """Split the tables into a subset of regular keys and, if there are any, a subset of hot keys.

    The regular subset is partitioned by the key, so deduplication, aggregation and joins on it share one shuffle. The
    hot subset is not repartitioned, leaving downstream steps to pre-aggregate and split it. If there are too many hot
    keys to collect, all keys are treated as hot.
    """
    hot_keys = find_hot_keys(tables, key, row_threshold)
    if len(hot_keys) >= _MAX_COLLECTED_KEYS:
        return [KeySubset(list(tables), hot=True)]
    is_hot = _isin_null_safe(key, hot_keys)
    regular = KeySubset(
        [df.where(~is_hot).repartition(key) for df in tables], hot=False
    )
    return (
        [regular, KeySubset([df.where(is_hot) for df in tables], hot=True)]
        if hot_keys
        else [regular]
    )


def _isin_null_safe(key: str, values: Iterable) -> Column:
    values = list(values)
    return F.when(F.isnull(key), None in values).otherwise(
        F.col(key).isin([v for v in values if v is not None])
    )
