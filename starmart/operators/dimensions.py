"""Build cleaned dimension tables with gapless surrogate keys, and the date dimension."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.text import strip_text
from starmart.functions.times import calendar_attributes, day_of
from starmart.operators.columns import drop_null_rows, parse_timestamps, require_columns
from starmart.operators.dedupe import deduplicate_keep_first
from starmart.operators.joins import lookup
from starmart.operators.ordering import number_rows


@dataclass(frozen=True)
class Dimension:
    """Spec for building a dimension from staged rows. ``attributes`` maps each column to its cleaning function."""

    surrogate_key: str
    natural_key: str
    attributes: Mapping[str, Callable[[str], Column]]

    def tidy(self, df: DataFrame, *passthrough_cols: str) -> DataFrame:
        """Drop rows with a null natural key, trim the key and clean the attributes. Keep ``passthrough_cols`` as is."""
        require_columns(df, [self.natural_key, *self.attributes])
        cleaners = {self.natural_key: strip_text, **self.attributes}
        cleaned_cols = [clean(name).alias(name) for name, clean in cleaners.items()]
        return drop_null_rows(df, [self.natural_key]).select(
            *cleaned_cols, *passthrough_cols
        )

    def members(self, df: DataFrame, order_by: Sequence[str] = ()) -> DataFrame:
        """Return the first cleaned row per natural key, by ``order_by`` then attributes, without a surrogate key."""
        return deduplicate_keep_first(
            self.tidy(df, *order_by), [self.natural_key], order_by
        ).drop(*order_by)

    def build(self, df: DataFrame, order_by: Sequence[str] = ()) -> DataFrame:
        """Build the dimension, assigning surrogate keys 1..N in natural key order."""
        return number_rows(
            self.members(df, order_by), self.surrogate_key, [self.natural_key]
        )

    def keys(self, df: DataFrame) -> DataFrame:
        """Return only the natural and surrogate keys. This is all a fact table needs and far cheaper than ``build``."""
        return number_rows(
            self.tidy(df).select(self.natural_key).distinct(), self.surrogate_key
        )

    def conflicts(self, df: DataFrame) -> DataFrame:
        """Return natural keys with conflicting cleaned rows (``members`` keeps only one) and the columns that differ."""

        def flag_conflict(name: str) -> Column:
            is_partially_null = F.count(name).between(1, F.count("*") - 1)
            return F.when(is_partially_null | (F.min(name) != F.max(name)), name)

        conflicting_cols = F.array_compact(
            F.array(*map(flag_conflict, self.attributes))
        )
        return (
            self.tidy(df)
            .distinct()
            .groupBy(F.col(self.natural_key).alias("natural_key"))
            .agg(
                F.count("*").alias("variants"),
                conflicting_cols.alias("disputed_columns"),
            )
            .where(F.col("variants") > 1)
        )


def get_distinct_dates(df: DataFrame, time_cols: Sequence[str]) -> DataFrame:
    """Return the distinct dates across the time columns as ``full_date``, in a single scan."""
    parsed = parse_timestamps(require_columns(df, time_cols), time_cols)
    dates = parsed.select(
        F.explode(F.array(*map(day_of, time_cols))).alias("full_date")
    )
    return drop_null_rows(dates, ["full_date"]).distinct()


def build_date_dimension(df: DataFrame, time_cols: Sequence[str]) -> DataFrame:
    """Build a sparse date dimension with one row per date found in any of the time columns."""
    attributes = calendar_attributes("full_date")
    return get_distinct_dates(df, time_cols).select(
        *(expr.alias(name) for name, expr in attributes.items())
    )


def resolve_date_keys(
    df: DataFrame, date_dim: DataFrame, key_mapping: Mapping[str, str]
) -> DataFrame:
    """Add a date key for each time column in ``key_mapping``, or null if the date is not in ``date_dim``.

    ``key_mapping`` maps each new key column to its time column, which is parsed if it is still a string.
    """
    df = parse_timestamps(
        require_columns(df, key_mapping.values()), key_mapping.values()
    )
    for key, time_col in key_mapping.items():
        date_keys = date_dim.select(
            F.col("full_date").alias("_day"), F.col("date_key").alias(key)
        )
        df = lookup(
            df.withColumn("_day", day_of(time_col)), date_keys, "_day", key
        ).drop("_day")
    return df
