"""Market basket analysis: frequent product pairs, frequent category itemsets and product PageRank."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.baskets import (
    materialize_basket_items,
    find_frequent_itemsets,
    compute_item_pagerank,
    find_frequent_pairs,
)
from starmart.operators.joins import lookup, splittable_join
from starmart.plans.dimensions import UNKNOWN_LABEL


def products_bought_together(items: DataFrame) -> DataFrame:
    """Return product pairs that co-occur in at least two orders, with their lift (observed / expected frequency)."""
    basket_items = materialize_basket_items(items, "order_id", "product_id")
    item_counts = basket_items.groupBy("item").count()
    pairs = find_frequent_pairs(basket_items).toDF(
        "product_a", "product_b", "pair_orders"
    )
    for side in "ab":
        counts = item_counts.toDF(f"product_{side}", f"orders_{side}")
        pairs = lookup(pairs, counts, *counts.columns)
    basket_count = basket_items.agg(F.count_distinct("basket").cast("double")).scalar()
    lift_denominator = F.col("orders_a").cast("double") * F.col("orders_b")
    return pairs.select(
        "product_a",
        "product_b",
        "pair_orders",
        "orders_a",
        "orders_b",
        (F.col("pair_orders") * basket_count / lift_denominator).alias("lift"),
    )


def product_rank(items: DataFrame) -> DataFrame:
    """Compute each product's PageRank in the co-purchase graph. Central products are good cross-selling candidates."""
    return compute_item_pagerank(
        materialize_basket_items(items, "order_id", "product_id")
    ).withColumnRenamed("item", "product_id")


def frequent_category_sets(
    items: DataFrame,
    products: DataFrame,
    min_support: Fraction = Fraction("0.002"),
    min_orders: int = 3,
) -> DataFrame:
    """Find all itemsets of known categories that meet the minimum support and order count."""
    categorized_products = products.where(
        F.col("product_category_name") != UNKNOWN_LABEL
    )
    basket_items = materialize_basket_items(
        splittable_join(items, categorized_products, "product_id"),
        "order_id",
        "product_category_name",
    )
    return find_frequent_itemsets(basket_items, min_support, min_orders).select(
        F.col("items").alias("categories"),
        F.array_size("items").alias("set_size"),
        F.col("baskets").alias("order_count"),
        "support",
    )
