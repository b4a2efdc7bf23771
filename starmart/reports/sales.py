"""Revenue reports by period, category, product, merchant and payment type.

All windows run over rows pre-aggregated by day or month, so the date range bounds their partition sizes.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.money import to_money_total, safe_divide, total
from starmart.functions.text import title_text
from starmart.functions.times import day_of, month_index, month_key, period_labels
from starmart.operators.columns import drop_null_rows
from starmart.operators.joins import semi_join, lookup
from starmart.operators.ordering import add_running_totals, get_top_n_per_group
from starmart.plans.dimensions import UNKNOWN_LABEL
from starmart.plans.staging import CANCELED
from starmart.plans.tables import PURCHASED, SHIPPED, SHIPPING_LIMIT
from starmart.sources.scratch import materialize

# A product gets the first class whose threshold exceeds the cumulative revenue percentage of higher-ranked products.
ABC_THRESHOLDS = {"A": 80, "B": 95}

PRICE_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def expand_rollup_levels(monthly: DataFrame, grains: Sequence[str]) -> DataFrame:
    """Explode each monthly row into one row per ``period`` grain, for both its ``customer_state`` and ``all``."""
    labels = period_labels("purchase_month")
    by_period = monthly.withColumn(
        "period", F.explode(F.array(*(labels[grain] for grain in grains)))
    )
    return by_period.withColumn(
        "customer_state", F.explode(F.array("customer_state", F.lit("all")))
    )


def revenue_rollup(purchases: DataFrame) -> DataFrame:
    """Aggregate orders, distinct buyers and revenue by month, quarter, year and state, with all subtotals.

    Sums are rolled up from monthly aggregates. Distinct buyer counts are not additive, so those rows are repartitioned
    by buyer before being exploded into rollup levels, which avoids shuffling the 8x expanded data.
    """
    group_keys = ["period", "customer_state"]
    grains = ["month", "quarter", "year", "all"]
    month = month_key(PURCHASED).alias("purchase_month")
    buyer_key = "customer_unique_id"
    purchases = materialize(
        purchases.select(
            month,
            "customer_state",
            buyer_key,
            "total_item_value",
            "total_payment_value",
        )
    )
    monthly = purchases.groupBy("purchase_month", "customer_state").agg(
        F.count("*").alias("orders"),
        F.sum("total_item_value").alias("items"),
        F.sum("total_payment_value").alias("paid"),
    )
    totals = (
        expand_rollup_levels(monthly, grains)
        .groupBy(*group_keys)
        .agg(
            F.sum("orders").alias("order_count"),
            total("items").alias("item_value"),
            total("paid").alias("payment_value"),
        )
    )
    monthly_buyers = (
        purchases.select("purchase_month", "customer_state", buyer_key)
        .distinct()
        .repartition(buyer_key)
    )
    buyer_counts = (
        expand_rollup_levels(monthly_buyers, grains)
        .groupBy(*group_keys)
        .agg(F.count_distinct(buyer_key).alias("buyer_count"))
    )
    return totals.join(buyer_counts, group_keys).select(
        *group_keys, "order_count", "buyer_count", "item_value", "payment_value"
    )


def category_monthly_revenue(
    units: DataFrame, products: DataFrame, translations: DataFrame
) -> DataFrame:
    """Compute monthly units, revenue and month-over-month growth for each category, with its English name."""
    monthly = (
        lookup(
            _filter_dated_sales(units), products, "product_id", "product_category_name"
        )
        .groupBy(_category(), month_key(PURCHASED).alias("purchase_month"))
        .agg(F.count("*").alias("units"), total("price").alias("revenue"))
    )
    previous_month_window = (
        Window.partitionBy("category")
        .orderBy(month_index("purchase_month"))
        .rangeBetween(-1, -1)
    )
    monthly = monthly.withColumn(
        "previous", F.sum("revenue").over(previous_month_window)
    )
    english_names = translations.groupBy(
        title_text("product_category_name").alias("category")
    ).agg(F.min("product_category_name_english").alias("english_name"))
    growth = safe_divide(F.col("revenue") - F.col("previous"), "previous")
    return monthly.join(english_names, "category", "left").select(
        "category",
        "purchase_month",
        "english_name",
        "units",
        "revenue",
        growth.alias("growth"),
    )


def top_products_per_category(
    units: DataFrame, products: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` products by revenue for each category and year."""
    yearly = (
        _filter_dated_sales(units)
        .groupBy("product_id", F.year(PURCHASED).alias("purchase_year"))
        .agg(
            F.count("*").alias("units"),
            F.count_distinct("order_id").alias("order_count"),
            total("price").alias("revenue"),
        )
        .join(
            products.withColumnRenamed("product_category_name", "category"),
            "product_id",
        )
    )
    top_products = get_top_n_per_group(
        yearly,
        ["category", "purchase_year"],
        [F.desc("revenue"), "product_id"],
        top_n,
        "position",
    )
    return top_products.select(
        "category",
        "purchase_year",
        "position",
        "product_id",
        "units",
        "order_count",
        "revenue",
    )


def product_abc_classes(units: DataFrame, products: DataFrame) -> DataFrame:
    """Rank products with positive revenue and assign ABC classes by cumulative revenue share."""
    revenues = (
        _exclude_canceled(units)
        .groupBy("product_id")
        .agg(total("price").alias("revenue"))
        .where(F.col("revenue") > 0)
    )
    revenues = materialize(revenues.join(products, "product_id", "left_semi"))
    total_revenue = revenues.agg(F.sum("revenue")).scalar()
    ranked = add_running_totals(
        revenues,
        [F.desc("revenue"), "product_id"],
        {"position": F.lit(1), "so_far": "revenue"},
    )
    preceding_revenue = to_money_total(F.col("so_far") - F.col("revenue"))
    class_exprs = [
        F.when(preceding_revenue * 100 < to_money_total("whole") * threshold, name)
        for name, threshold in ABC_THRESHOLDS.items()
    ]
    return ranked.withColumn("whole", total_revenue).select(
        "product_id",
        "revenue",
        "position",
        safe_divide("so_far", "whole").alias("cumulative_share"),
        F.coalesce(*class_exprs, F.lit("C")).alias("abc_class"),
    )


def merchant_scorecard(
    units: DataFrame, merchants: DataFrame, products: DataFrame
) -> DataFrame:
    """Compute sales, product, cancellation and late shipment metrics per merchant, including those with no sales."""
    is_cancelled = F.col("lifecycle_status") == "cancelled"
    listed_products = products.select("product_id", F.lit(True).alias("is_listed"))
    metrics = (
        lookup(units, listed_products, "product_id", "is_listed")
        .groupBy("merchant_id")
        .agg(
            F.count("*").alias("units"),
            F.count_distinct("order_id").alias("order_count"),
            F.count_distinct(F.when(F.col("is_listed"), F.col("product_id"))).alias(
                "product_count"
            ),
            F.count_distinct(F.when(is_cancelled, F.col("order_id"))).alias(
                "cancelled_orders"
            ),
            total(F.when(~is_cancelled, F.col("price"))).alias("revenue"),
            F.count_if(F.col(SHIPPED) > F.col(SHIPPING_LIMIT)).alias("late_units"),
            F.max(PURCHASED).alias("last_sale_at"),
        )
    )
    return (
        merchants.select("merchant_id", "merchant_state")
        .join(metrics, "merchant_id", "left")
        .fillna(0)
    )


def merchant_rolling_revenue(units: DataFrame, merchants: DataFrame) -> DataFrame:
    """Compute each known merchant's daily revenue, with totals over the last 7 and 30 calendar days and to date."""
    daily = _filter_dated_sales(units).groupBy(
        "merchant_id", day_of(PURCHASED).alias("purchase_date")
    )
    daily = semi_join(
        daily.agg(total("price").alias("revenue")), merchants, "merchant_id"
    )
    merchant_window = Window.partitionBy("merchant_id").orderBy("day_number")

    def sum_revenue_from(day_offset: int) -> Column:
        return to_money_total(
            F.sum("revenue").over(merchant_window.rangeBetween(day_offset, 0))
        )

    rolling_totals = {
        "revenue_7d": sum_revenue_from(-6),
        "revenue_30d": sum_revenue_from(-29),
        "revenue_to_date": sum_revenue_from(Window.unboundedPreceding),
    }
    return (
        daily.withColumn("day_number", F.unix_date("purchase_date"))
        .withColumns(rolling_totals)
        .drop("day_number")
    )


def payment_mix(payments: DataFrame, labels: DataFrame) -> DataFrame:
    """Compute each payment type's share of monthly payment value. ``labels`` maps raw types to normalized labels."""
    monthly = (
        lookup(
            drop_null_rows(payments, [PURCHASED]),
            materialize(labels),
            "payment_type",
            "label",
        )
        .groupBy(
            month_key(PURCHASED).alias("purchase_month"),
            F.col("label").alias("payment_type"),
        )
        .agg(
            F.count("*").alias("payment_count"),
            F.count_distinct("order_id").alias("order_count"),
            total("payment_value").alias("payment_value"),
        )
    )
    month_total = F.sum("payment_value").over(Window.partitionBy("purchase_month"))
    return monthly.withColumn("value_share", safe_divide("payment_value", month_total))


def price_quantiles(items: DataFrame, products: DataFrame) -> DataFrame:
    """Estimate the median and upper quantiles of unit prices per category, with a rank error of at most 0.1%."""
    quantiles = F.percentile_approx("price", list(PRICE_QUANTILES.values()), 1000)
    return (
        lookup(
            drop_null_rows(items, ["price"]),
            products,
            "product_id",
            "product_category_name",
        )
        .groupBy(_category())
        .agg(F.count("*").alias("units"), quantiles.alias("prices"))
        .select(
            "category",
            "units",
            *(
                F.col("prices")[index].alias(name)
                for index, name in enumerate(PRICE_QUANTILES)
            )
        )
    )


def _category() -> Column:
    return F.coalesce("product_category_name", F.lit(UNKNOWN_LABEL)).alias("category")


def _exclude_canceled(units: DataFrame) -> DataFrame:
    return units.where(~F.col("order_status").eqNullSafe(CANCELED))


def _filter_dated_sales(units: DataFrame) -> DataFrame:
    return drop_null_rows(_exclude_canceled(units), [PURCHASED])
