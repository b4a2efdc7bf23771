"""Daily order volume forecasts by customer state: a per-state trend multiplied by shared weekly seasonality."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.times import day_of
from starmart.plans.tables import PURCHASED
from starmart.sources.scratch import materialize

# Days above this multiple of the median volume for their weekday and season are sale days, excluded from the trend.
_SALE_SPIKE_FACTOR = 2.5
_SEASON_DAYS = 182

# A slope fitted on a short history is mostly noise, so it is shrunk towards zero: by half at this many days.
_TREND_DAYS = 28


def forecast_daily_orders(
    placed_orders: DataFrame, last_day: date, horizon: int = 28, half_life: float = 182
) -> DataFrame:
    """Return predicted and actual orders for ``horizon`` days after ``last_day``, for each state with orders by then.

    The model is fitted on all days up to ``last_day``, with missing days filled with 0. Observation weights decay
    exponentially, halving every ``half_life`` days.
    """
    counts = placed_orders.groupBy(
        "customer_state", day_of(PURCHASED).alias("day")
    ).agg(F.count("*").alias("orders"))
    counts = materialize(counts)
    past_counts = counts.where(F.col("day") <= last_day)
    first_day = past_counts.agg(F.min("day")).first()[0] or last_day
    date_spine = F.explode(
        F.sequence(F.lit(first_day), F.lit(last_day + timedelta(horizon)))
    )
    series = (
        past_counts.select("customer_state").distinct().withColumn("day", date_spine)
    )
    series = series.join(counts, ["customer_state", "day"], "left").fillna(0)
    series = series.withColumns(
        {"weekday": F.weekday("day"), "days_ahead": F.datediff("day", F.lit(last_day))}
    )
    history = series.where(F.col("days_ahead") <= 0)
    future = series.where(F.col("days_ahead") > 0)

    non_sale_days = _exclude_sale_days(history)
    weekday_means = non_sale_days.groupBy("weekday").agg(
        F.avg("all_orders").alias("usual")
    )
    trends = (
        history.join(non_sale_days, "day", "left_semi")
        .join(weekday_means, "weekday")
        .groupBy("customer_state")
        .agg(
            *_trend_aggregates(
                F.col("days_ahead").cast("double"),
                F.try_divide("orders", "usual"),
                half_life,
            )
        )
    )
    predicted = (F.col("level") + F.col("slope") * F.col("days_ahead")) * F.col("usual")
    return (
        future.join(trends, "customer_state", "left")
        .join(weekday_means, "weekday", "left")
        .select(
            "customer_state",
            F.col("day").alias("forecast_date"),
            F.col("orders").alias("actual_orders"),
            F.greatest(predicted, F.lit(0.0)).alias("predicted_orders"),
        )
    )


def _trend_aggregates(day: Column, volume: Column, half_life: float) -> list[Column]:
    """Return aggregate expressions for the ``slope`` and ``level`` (day 0 intercept) of a weighted ridge regression."""
    weight = F.when(volume.isNotNull(), F.pow(2.0, day / half_life))

    def mean(value: Column) -> Column:
        return F.try_divide(F.sum(weight * value), F.sum(weight))

    penalty = F.try_divide(F.lit(_TREND_DAYS**3 / 12), F.sum(weight))
    slope = F.try_divide(
        mean(day * volume) - mean(day) * mean(volume),
        mean(day * day) - mean(day) ** 2 + penalty,
    )
    return [slope.alias("slope"), (mean(volume) - slope * mean(day)).alias("level")]


def _exclude_sale_days(history: DataFrame) -> DataFrame:
    """Return daily order totals across all states, excluding sale days."""
    season = F.floor(-F.col("days_ahead") / _SEASON_DAYS).alias("season")
    totals = history.groupBy("day", "weekday", season).agg(
        F.sum("orders").alias("all_orders")
    )
    totals = totals.withColumn(
        "typical", F.median("all_orders").over(Window.partitionBy("weekday", "season"))
    )
    return materialize(
        totals.where(F.col("all_orders") <= _SALE_SPIKE_FACTOR * (F.col("typical") + 1))
    )
