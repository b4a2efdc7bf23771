"""Recommend products that a buyer has not purchased yet.

A product's score is the probability that it is the buyer's next purchase, based on three signals: overall sales,
sales within each category the buyer has purchased from, and frequent co-purchases with products they already own.
The top N per buyer is exact without scoring every buyer-product pair: a product with no co-purchase signal can only
qualify if it is among the top unpurchased best sellers, overall or in one of the buyer's categories.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.text import empty_to_null
from starmart.operators.baskets import (
    materialize_basket_items,
    symmetrize_pairs,
    collapse_equivalent_items,
    find_frequent_pairs,
    group_equivalent_items,
)
from starmart.operators.columns import drop_null_rows, union_all
from starmart.operators.joins import (
    semi_join,
    join_details,
    anti_join,
    lookup,
    splittable_join,
)
from starmart.operators.ordering import number_rows, get_top_n_per_group
from starmart.operators.skew import separate_hot_keys
from starmart.plans import facts, staging, tables
from starmart.plans.marketplace import Marketplace
from starmart.plans.tables import PURCHASED
from starmart.session import run_concurrently
from starmart.sources.scratch import materialize

BUYER_KEY = "customer_unique_id"

# Smoothing prior for buyer affinities: this many pseudo-purchases, distributed like overall market sales.
PRIOR_PURCHASES = 4

# A co-purchased product must appear in at least this fraction of the source product's orders (the rule's
# confidence). Each rule adds confidence * weight to the co-purchased product's score.
MIN_CONFIDENCE = 0.05
CO_PURCHASE_WEIGHT = 0.01

# Name of the ranking across all products. It cannot collide with a category, as categories are in title case.
_OVERALL_RANKING = "all"

# Buyers with more products than this are treated as skewed and scored across multiple tasks. Scores are unaffected.
_BULK_PRODUCTS = 50


def build_purchase_history(marketplace: Marketplace) -> DataFrame:
    """Return one row per order and catalogue product for known buyers, with the category and purchase time."""
    customers = marketplace.customers.select(
        "customer_id", empty_to_null(BUYER_KEY).alias(BUYER_KEY)
    )
    sources = [
        staging.validate_source(marketplace.table(spec.name), spec)
        for spec in (tables.RAW_ORDERS, tables.RAW_ITEMS)
    ]
    order_products = union_all(
        _ordered_products(*part.tables, part.hot)
        for part in separate_hot_keys(sources, "order_id")
    )
    items = splittable_join(
        order_products, drop_null_rows(customers, [BUYER_KEY]), "customer_id"
    )
    return splittable_join(items, marketplace.products, "product_id").select(
        BUYER_KEY,
        "order_id",
        "product_id",
        F.col("product_category_name").alias("category"),
        PURCHASED,
    )


def recommend(purchases: DataFrame, count: int = 10) -> DataFrame:
    """Return each buyer's top ``count`` unpurchased products by ``position``; fewer only if no others ever sold."""
    purchases = materialize(
        purchases.select(BUYER_KEY, "order_id", "product_id", "category")
    )
    owned_products = materialize(purchases.drop("order_id").distinct())
    rankings, bulk_buyers, co_purchases = run_concurrently(
        owned_products.sparkSession,
        [
            lambda: _rank_products(owned_products),
            lambda: _find_bulk_buyers(owned_products),
            lambda: _find_co_purchases(purchases, count),
        ],
    )
    category_rankings = (
        rankings.where(F.col("ranking") != _OVERALL_RANKING)
        .withColumnRenamed("product_id", "other")
        .drop("rank")
    )
    co_purchases = materialize(
        splittable_join(co_purchases, category_rankings, "other")
    )
    candidate_dfs = [
        _build_colocated_candidates(
            anti_join(owned_products, bulk_buyers, BUYER_KEY),
            rankings,
            co_purchases,
            count,
        )
    ]
    if not bulk_buyers.isEmpty():
        candidate_dfs.append(
            _build_skewed_candidates(
                materialize(semi_join(owned_products, bulk_buyers, BUYER_KEY)),
                rankings,
                co_purchases,
                count,
            )
        )
    return union_all(_rank_candidates(df, count) for df in candidate_dfs)


def _ordered_products(orders: DataFrame, items: DataFrame, hot: bool) -> DataFrame:
    products = staging.clean_items(items).select("order_id", "product_id").distinct()
    return join_details(
        facts.order_headers(staging.clean_orders(orders)),
        [products],
        "order_id",
        hot=hot,
    )


def _rank_candidates(candidates: DataFrame, count: int) -> DataFrame:
    """Score the candidates, exclude products flagged as owned, and keep the top ``count`` per buyer."""
    # Candidates from the overall ranking are scored without the category term. If that term matters, the product is
    # also a candidate from its category's ranking, and the higher affinity is used.
    affinity = F.coalesce(
        F.col("bought") * F.col("category_share"), F.lit(0)
    ) + PRIOR_PURCHASES * F.col("market_share")
    co_purchase_score = CO_PURCHASE_WEIGHT * F.coalesce(F.sum("share"), F.lit(0))
    scored = (
        candidates.groupBy(BUYER_KEY, "product_id")
        .agg(
            (
                F.max(affinity / (F.col("all_bought") + PRIOR_PURCHASES))
                + co_purchase_score
            ).alias("score"),
            F.max("is_owned").alias("is_owned"),
        )
        .where(F.col("is_owned").isNull())
    )
    top_products = get_top_n_per_group(
        scored, [BUYER_KEY], [F.desc("score"), "product_id"], count, "position"
    )
    return top_products.select(BUYER_KEY, "position", "product_id", "score")


def _find_bulk_buyers(owned_products: DataFrame) -> DataFrame:
    return materialize(
        owned_products.groupBy(BUYER_KEY)
        .count()
        .where(F.col("count") > _BULK_PRODUCTS)
        .select(BUYER_KEY)
    )


def _build_colocated_candidates(
    owned_products: DataFrame, rankings: DataFrame, co_purchases: DataFrame, count: int
) -> DataFrame:
    """Combine owned products, co-purchases and best sellers for non-bulk buyers, partitioned by buyer.

    Best sellers make up most of the rows, so they are joined after the shuffle, from the top few of each ranking.
    """
    product_cols = ["product_id", "category_share", "market_share"]
    best_sellers = rankings.where(F.col("rank") <= _BULK_PRODUCTS + count)
    best_sellers = materialize(
        best_sellers.select("ranking", "rank", F.struct(*product_cols).alias("head"))
    )
    co_purchase_candidates = splittable_join(
        owned_products, co_purchases, "product_id"
    ).withColumn("product_id", F.col("other"))
    candidates = union_all(
        [
            _explode_rankings(owned_products).withColumn("is_owned", F.lit(True)),
            co_purchase_candidates,
        ]
    )

    # Use an explicit partition count so AQE does not coalesce partitions whose rows are about to be exploded.
    candidates = candidates.repartition(
        int(owned_products.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        BUYER_KEY,
    )
    owned_product_id = F.when(F.col("is_owned"), F.col("product_id"))
    ranking_window = Window.partitionBy(BUYER_KEY, "ranking")
    candidates = candidates.withColumns(
        {
            "bought": F.count("is_owned").over(ranking_window),
            "is_first": owned_product_id
            == F.min(owned_product_id).over(ranking_window),
            "all_bought": F.count_if(F.col("ranking") == _OVERALL_RANKING).over(
                Window.partitionBy(BUYER_KEY)
            ),
        }
    )
    # Keep every row as rank 0. A buyer's first product in a ranking also explodes into that ranking's best sellers.
    max_rank = F.when(F.col("is_first"), F.col("bought") + count).otherwise(0)
    candidates = candidates.withColumn(
        "rank", F.explode(F.sequence(F.lit(0), max_rank))
    ).join(best_sellers, ["ranking", "rank"], "left")
    product_exprs = {
        name: F.coalesce(F.col("head")[name], F.col(name)) for name in product_cols
    }
    return candidates.withColumns(
        {**product_exprs, "is_owned": F.when(F.isnull("head"), F.col("is_owned"))}
    )


def _build_skewed_candidates(
    owned_products: DataFrame, rankings: DataFrame, co_purchases: DataFrame, count: int
) -> DataFrame:
    """Combine owned products, co-purchases and best sellers using joins that can split a buyer across tasks."""
    affinities = _compute_buyer_affinities(owned_products)
    candidate_dfs = [
        _get_best_seller_candidates(owned_products, affinities, rankings, count),
        _get_co_purchase_candidates(owned_products, affinities, co_purchases),
    ]
    return union_all(
        [*candidate_dfs, owned_products.withColumn("is_owned", F.lit(True))]
    )


def _explode_rankings(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "ranking", F.explode(F.array("category", F.lit(_OVERALL_RANKING)))
    )


def _compute_buyer_affinities(owned_products: DataFrame) -> DataFrame:
    """Count each buyer's products per ranking (``bought``) and in total (``all_bought``)."""
    counts = (
        _explode_rankings(owned_products)
        .groupBy(BUYER_KEY, "ranking")
        .agg(F.count("*").alias("bought"))
    )
    totals = owned_products.groupBy(BUYER_KEY).agg(F.count("*").alias("all_bought"))
    return materialize(lookup(counts, totals, BUYER_KEY, "all_bought"))


def _rank_products(owned_products: DataFrame) -> DataFrame:
    """Rank products by buyer count, per category and overall, and compute their category and market shares."""
    products = _explode_rankings(
        owned_products.groupBy("product_id", "category").agg(
            F.count("*").alias("buyers")
        )
    )
    ordered = number_rows(
        products, "place", ["ranking", F.desc("buyers"), "product_id"]
    )
    totals = ordered.groupBy("ranking").agg(
        F.min("place").alias("first_place"), F.sum("buyers").alias("all_buyers")
    )
    return materialize(
        lookup(ordered, totals, *totals.columns).select(
            "ranking",
            (F.col("place") - F.col("first_place") + 1).alias("rank"),
            "product_id",
            F.when(
                F.col("ranking") != _OVERALL_RANKING,
                F.col("buyers") / F.col("all_buyers"),
            ).alias("category_share"),
            (F.col("buyers") / max(owned_products.count(), 1)).alias("market_share"),
        )
    )


def _find_co_purchases(purchases: DataFrame, count: int) -> DataFrame:
    """For each product, find the ``other`` products in at least two of its orders with ``share >= MIN_CONFIDENCE``.

    Equivalent products (those in exactly the same orders) are always owned together, so one representative carries
    the group's combined share. As candidates they tie within a category, so only the first ``count`` by ID can be
    recommended.
    """
    basket_ids, item_ids = run_concurrently(
        purchases.sparkSession,
        [
            lambda: _assign_surrogate_ids(purchases, "order_id", "basket"),
            lambda: _assign_surrogate_ids(purchases, "product_id", "item"),
        ],
    )
    encoded_purchases = splittable_join(
        splittable_join(purchases, item_ids, "product_id"), basket_ids, "order_id"
    )
    basket_items = materialize_basket_items(encoded_purchases, "basket", "item")
    item_groups = group_equivalent_items(basket_items)
    basket_items = collapse_equivalent_items(basket_items, item_groups)
    order_counts = basket_items.groupBy("item", "weight").count()
    pairs = lookup(
        symmetrize_pairs(find_frequent_pairs(basket_items.drop("weight"))),
        order_counts,
        "item",
        "weight",
        "count",
    )
    confidence = F.col("shared") / F.col("count")
    rules = pairs.where(confidence >= MIN_CONFIDENCE).select(
        "item", "other", confidence * F.col("weight")
    )

    products = splittable_join(
        purchases.select("product_id", "category").distinct(), item_ids, "product_id"
    )
    eligible = get_top_n_per_group(
        item_groups.join(products, "item"),
        ["twin", "category"],
        ["product_id"],
        count,
        "place",
    )
    eligible = eligible.select("twin", F.col("product_id").alias("other"))
    rules = splittable_join(rules.toDF("item", "twin", "share"), item_ids, "item")
    return materialize(
        splittable_join(rules, eligible, "twin").select("product_id", "share", "other")
    )


def _assign_surrogate_ids(df: DataFrame, key: str, name: str) -> DataFrame:
    """Assign each distinct key a numeric ID to reduce shuffle size. Materialize the result so the IDs stay stable."""
    return materialize(
        df.select(key).distinct().withColumn(name, F.monotonically_increasing_id())
    )


def _get_best_seller_candidates(
    owned_products: DataFrame, affinities: DataFrame, rankings: DataFrame, count: int
) -> DataFrame:
    """Return a superset of the top ``count`` unpurchased products in each ranking a buyer has purchased from.

    These rank either at the top or just below an owned product, which avoids building one long list per buyer.
    """
    owned_ranks = splittable_join(
        splittable_join(owned_products, rankings, "product_id"),
        affinities,
        [BUYER_KEY, "ranking"],
    )
    start_ranks = union_all(
        [
            affinities.withColumn("rank", F.lit(0)),
            owned_ranks.select(*affinities.columns, "rank"),
        ]
    )
    max_rank = F.col("bought") + count
    next_ranks = F.explode(
        F.sequence(F.col("rank") + 1, F.least(F.col("rank") + count, max_rank))
    )
    candidate_ranks = start_ranks.where(F.col("rank") < max_rank).select(
        *affinities.columns, next_ranks.alias("rank")
    )
    return splittable_join(candidate_ranks, rankings, ["ranking", "rank"])


def _get_co_purchase_candidates(
    owned_products: DataFrame, affinities: DataFrame, co_purchases: DataFrame
) -> DataFrame:
    """Return the co-purchases of each owned product, with the buyer's affinity for their category."""
    candidates = splittable_join(owned_products, co_purchases, "product_id")
    candidates = splittable_join(
        candidates, affinities.drop("all_bought"), [BUYER_KEY, "ranking"], "left"
    )
    candidates = lookup(
        candidates,
        affinities.where(F.col("ranking") == _OVERALL_RANKING),
        BUYER_KEY,
        "all_bought",
    )
    return candidates.withColumn("product_id", F.col("other"))
