"""Slowly changing dimensions (SCD Type 2): versions with validity intervals, and point-in-time lookups.

A window partitioned by key would put a hot key's entire history in one task, and a range join would compare each of
its facts with each of its versions. Both operators instead use row positions in a table globally sorted by key and
time, so adjacent rows can be matched with equi-joins.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.columns import drop_null_rows, union_all
from starmart.operators.joins import lookup, splittable_join
from starmart.operators.ordering import number_rows, add_running_totals


def build_scd2_versions(
    states: DataFrame, key: str, attributes: Sequence[str]
) -> DataFrame:
    """Collapse observed states into numbered SCD2 versions, starting a new one only when an attribute changes.

    ``states`` has one row per key and ``valid_from``, where null means an unbounded start. ``valid_to`` is exclusive
    and equals the next version's start. Only the latest version has a null ``valid_to`` and ``is_current`` set.
    """
    state = F.struct(key, *attributes)
    states = number_rows(states, "_state", [key, F.asc_nulls_first("valid_from")])
    previous_states = states.select(
        (F.col("_state") + 1).alias("_state"), state.alias("_previous")
    )
    changed_states = states.join(previous_states, "_state", "left").where(
        ~state.eqNullSafe(F.col("_previous"))
    )

    versions = number_rows(changed_states.drop("_previous"), "_version", ["_state"])
    version_ends = versions.select(
        key,
        (F.col("_version") - 1).alias("_version"),
        F.col("valid_from").alias("valid_to"),
    )
    first_versions = versions.groupBy(key).agg(F.min("_version").alias("_first"))
    return lookup(
        versions.join(version_ends, ["_version", key], "left"),
        first_versions,
        key,
        "_first",
    ).select(
        key,
        (F.col("_version") - F.col("_first") + 1).cast("int").alias("version"),
        *attributes,
        "valid_from",
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
    )


def lookup_as_of(
    df: DataFrame,
    versions: DataFrame,
    key: str,
    time_col: str,
    attributes: Sequence[str],
) -> DataFrame:
    """Add attributes from the key's version where ``valid_from <= time_col < valid_to``. Null bounds are unbounded.

    The attributes are null if the timestamp is null or no version matches. A key's versions must not overlap. Versions
    and input rows are sorted together, so a running count of versions identifies the latest one started as of each row.
    """
    version_starts = drop_null_rows(versions, [key]).select(
        key,
        F.col("valid_from").alias(time_col),
        F.struct("valid_to", *attributes).alias("_version"),
    )
    timeline = union_all(
        [
            version_starts.withColumn("_is_start", F.lit(1)),
            df.withColumn("_is_start", F.lit(0)),
        ]
    )
    timeline = add_running_totals(
        timeline,
        [key, F.asc_nulls_first(time_col), F.desc("_is_start")],
        {"_started": "_is_start"},
    )
    matched = splittable_join(
        timeline.where(F.col("_is_start") == 0).drop("_version"),
        timeline.where(F.col("_is_start") == 1).select("_started", key, "_version"),
        ["_started", key],
        "left",
    )
    valid_to = F.col("_version.valid_to")
    is_in_range = F.col(time_col).isNotNull() & (
        valid_to.isNull() | (F.col(time_col) < valid_to)
    )
    return matched.select(
        *df.columns,
        *(
            F.when(is_in_range, F.col("_version")[name]).alias(name)
            for name in attributes
        ),
    )
