"""Upsert changes into a keyed table and diff table snapshots.

Only the changed keys are joined to the target table. When there are few enough, Spark broadcasts them and the
target is not shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.times import timestamp_literal
from starmart.operators.columns import union_all
from starmart.operators.joins import semi_join, anti_join, lookup
from starmart.operators.ordering import number_rows
from starmart.sources.scratch import materialize


def assign_stable_surrogate_keys(
    target: DataFrame, changes: DataFrame, key: str, surrogate_key: str
) -> DataFrame:
    """Add a surrogate key and ``load_action`` to ``changes`` (one row per key) without renumbering the target.

    Existing keys retain their surrogate key and are marked ``updated``. New keys are marked ``inserted`` and numbered
    consecutively after the current maximum, in key order.
    """
    changes = materialize(
        lookup(changes, semi_join(target, changes, key), key, surrogate_key)
    )
    max_surrogate_key = target.agg(F.max(surrogate_key)).first()[0] or 0
    is_new = F.col(surrogate_key).isNull()
    inserted = number_rows(
        changes.where(is_new).drop(surrogate_key),
        surrogate_key,
        [key],
        start=max_surrogate_key + 1,
    )
    changes_by_action = {"updated": changes.where(~is_new), "inserted": inserted}
    return union_all(
        df.withColumn("load_action", F.lit(action))
        for action, df in changes_by_action.items()
    )


def upsert_with_stable_keys(
    target: DataFrame, changes: DataFrame, key: str, surrogate_key: str
) -> DataFrame:
    """Upsert ``changes`` using ``assign_stable_surrogate_keys``, marking all other target rows as ``kept``."""
    changes = assign_stable_surrogate_keys(target, changes, key, surrogate_key)
    return union_all(
        [
            anti_join(target, changes, key).withColumn("load_action", F.lit("kept")),
            changes,
        ]
    )


def diff_tables(
    before: DataFrame, after: DataFrame, key: str, compare_cols: Sequence[str]
) -> DataFrame:
    """Return one row per ``added``, ``changed`` or ``removed`` key, with its values in ``old`` and ``new`` structs.

    For changed rows, ``changed_columns`` lists the compared columns that differ. Comparisons are null-safe.
    """
    old, new = F.col("old"), F.col("new")
    joined = before.select(key, F.struct(*compare_cols).alias("old")).join(
        after.select(key, F.struct(*compare_cols).alias("new")), key, "full"
    )
    in_both = old.isNotNull() & new.isNotNull()
    diff_exprs = [
        F.when(in_both & ~old[name].eqNullSafe(new[name]), name)
        for name in compare_cols
    ]
    return joined.where(~old.eqNullSafe(new)).select(
        key,
        F.when(in_both, "changed")
        .when(old.isNull(), "added")
        .otherwise("removed")
        .alias("change_type"),
        F.array_compact(F.array(*diff_exprs)).alias("changed_columns"),
        old,
        new,
    )


def split_by_time(df: DataFrame, time_col: str, num_batches: int) -> list[DataFrame]:
    """Split a backlog into ``num_batches`` batches covering equal intervals of a non-null time column, oldest first."""
    min_time, max_time = df.agg(F.min(time_col), F.max(time_col)).first()
    if min_time is None:
        return [df]
    batches = []
    for index in range(1, num_batches):
        is_before_cutoff = F.col(time_col) < timestamp_literal(
            min_time + (max_time - min_time) * index / num_batches
        )
        batches.append(df.where(is_before_cutoff))
        df = df.where(~is_before_cutoff)
    return [*batches, df]
