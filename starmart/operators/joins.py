"""Equi-joins that handle skewed join keys.

No broadcast hints are used. Spark broadcasts a side that is below the broadcast threshold; otherwise it shuffles both
sides, and adaptive query execution (AQE) splits skewed partitions across tasks. Spark cannot predict that an aggregate
will be small, so callers materialize it first to avoid shuffling the large side.
"""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.columns import union_all

_DIGEST = "_key_digest"
_BLOCK = "_block"
_FOUND = "_found"
_BLOCK_BITS = 6


def splittable_join(
    left: DataFrame, right: DataFrame, keys: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform ``left.join(right, keys, how)`` with a plan that always allows AQE to split a hot key.

    Spark splits a skewed partition only if both sides come directly from a shuffle and no downstream step relies on the
    join's partitioning. That excludes a side just grouped by the key, or a subsequent join or aggregation on it. Adding
    a hash of the key to the join keys gives the join its own partitioning, which satisfies both conditions. Inner joins
    can be split on either side; left, semi and anti joins only on the left.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    types_match = all(
        left.schema[key].dataType == right.schema[key].dataType for key in keys
    )
    key_hash = F.hash(
        *(key if types_match else F.col(key).cast("string") for key in keys)
    )
    return (
        left.withColumn(_DIGEST, key_hash)
        .join(right.withColumn(_DIGEST, key_hash), [_DIGEST, *keys], how)
        .drop(_DIGEST)
    )


def lookup(
    df: DataFrame, dimension: DataFrame, key: str, *attributes: str
) -> DataFrame:
    """Left join a dimension's attributes. The row count is preserved if ``key`` is unique in the dimension."""
    return splittable_join(df, dimension.select(key, *attributes), key, "left")


def resolve_surrogate_keys(
    df: DataFrame,
    row_id_col: str,
    natural_keys: Sequence[str],
    add_keys: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Replace ``natural_keys`` with the columns that ``add_keys`` looks up, shuffling the other columns only once.

    The lookups carry only the columns they need plus ``row_id_col``, which must be unique, non-null and deterministic.
    Results are joined back in blocks of consecutive row ids to preserve locality. Adjacent rows are often similar, so
    they compress better in downstream shuffles and files.
    """
    block_id = F.shiftright(row_id_col, _BLOCK_BITS).alias(_BLOCK)
    resolved = add_keys(df)
    entry = F.struct(row_id_col, F.struct(*resolved.drop(*df.columns).columns)).alias(
        _FOUND
    )
    blocks = resolved.select(block_id, entry).repartition(_BLOCK).groupBy(_BLOCK)
    key_maps = blocks.agg(F.map_from_entries(F.collect_list(_FOUND)).alias(_FOUND))
    payload = df.drop(*natural_keys)
    joined = payload.select("*", block_id).join(key_maps, _BLOCK, "left")
    return joined.withColumn(_FOUND, F.col(_FOUND)[F.col(row_id_col)]).select(
        *payload.columns, f"{_FOUND}.*"
    )


def semi_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Return the rows of ``left`` with a matching key in ``right``."""
    return splittable_join(left, right.select(key).distinct(), key, "left_semi").select(
        *left.columns
    )


def anti_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Return the rows of ``left`` with no matching key in ``right``. Null keys never match."""
    return splittable_join(left, right.select(key).distinct(), key, "left_anti").select(
        *left.columns
    )


def join_details(
    parents: DataFrame,
    details: Sequence[DataFrame],
    key: str,
    how: str = "inner",
    hot: bool = True,
) -> DataFrame:
    """Join each detail table to ``parents`` with an ``inner`` or ``left`` join. Set ``hot=False`` if no key is skewed.

    Spark cannot split the right side of a left join. For hot keys, each detail table is therefore padded with a
    null-filled row for every unmatched parent key, so that inner joins give the same result.
    """
    if not hot:
        return reduce(
            lambda joined, detail: joined.join(detail, key, how), details, parents
        )
    if how == "inner":
        return reduce(
            lambda joined, detail: splittable_join(joined, detail, key),
            details,
            parents,
        )
    parent_keys = parents.select(key).distinct()
    padded = [
        union_all([df, parent_keys.join(df.select(key).distinct(), key, "left_anti")])
        for df in details
    ]
    return union_all(
        [join_details(parents, padded, key), parents.where(F.col(key).isNull())]
    )
