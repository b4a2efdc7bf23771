"""Buyer analytics: RFM scoring, cohort retention, distinct buyer estimates and identity resolution."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.money import to_money_total, total
from starmart.functions.text import empty_to_null, strip_text
from starmart.functions.times import day_of, month_index, month_key
from starmart.operators.columns import drop_null_rows
from starmart.operators.components import find_component_roots
from starmart.operators.joins import lookup, splittable_join
from starmart.operators.ordering import add_running_totals
from starmart.operators.sketches import distinct_sketch
from starmart.plans.tables import PURCHASED
from starmart.reports.sales import expand_rollup_levels
from starmart.sources.scratch import materialize

BUYER_ID = "customer_unique_id"
SCORE_LEVELS = 5


def compute_buyer_measures(purchases: DataFrame) -> DataFrame:
    """Compute each buyer's order count, total spend and recency in days relative to the dataset's latest purchase."""
    buyers = (
        drop_null_rows(purchases, [BUYER_ID])
        .groupBy(BUYER_ID)
        .agg(
            F.max(day_of(PURCHASED)).alias("last_day"),
            F.count("*").alias("order_count"),
            total("total_payment_value").alias("total_spent"),
        )
    )
    buyers = materialize(buyers)
    recency = F.datediff(buyers.agg(F.max("last_day")).scalar(), "last_day")
    return buyers.select(
        BUYER_ID, recency.alias("recency_days"), "order_count", "total_spent"
    )


def compute_rfm_scores(buyers: DataFrame) -> DataFrame:
    """Score each measure from ``compute_buyer_measures`` from 1 to 5, by the share of buyers ranked strictly lower.

    Only distinct values are sorted to find the minimum value for each score. Buyers are then compared against these
    few thresholds, which avoids shuffling them again.
    """
    metrics = {
        "recency_score": to_money_total(-F.col("recency_days")),
        "frequency_score": to_money_total("order_count"),
        "monetary_score": F.col("total_spent"),
    }
    value_counts = (
        buyers.withColumns(metrics)
        .unpivot([], list(metrics), "score", "merit")
        .groupBy("score", "merit")
        .count()
    )
    ranked = add_running_totals(value_counts, ["score", "merit"], {"so_far": "count"})

    # Each measure counts every buyer once, so taking the running total modulo the buyer count resets it per measure.
    buyer_count = max(buyers.count(), 1)
    lower_ranked_count = (F.col("so_far") - F.col("count")) % buyer_count
    level = (F.floor(lower_ranked_count * SCORE_LEVELS / buyer_count) + 1).alias(
        "level"
    )
    thresholds = (
        ranked.groupBy("score", level).agg(F.min("merit").alias("least")).collect()
    )
    scores = dict.fromkeys(metrics, F.lit(1))
    for row in thresholds:
        scores[row.score] = F.greatest(
            scores[row.score], F.when(metrics[row.score] >= row.least, row.level)
        )
    return buyers.withColumns(scores)


def cohort_retention(purchases: DataFrame) -> DataFrame:
    """Compute monthly active buyers, retention and payment value for each first-purchase-month cohort."""
    activity = (
        drop_null_rows(purchases, [BUYER_ID])
        .groupBy(BUYER_ID, month_key(PURCHASED).alias("month"))
        .agg(F.sum("total_payment_value").alias("paid"))
        .withColumn("cohort_month", F.min("month").over(Window.partitionBy(BUYER_ID)))
    )
    months_since = (month_index("month") - month_index("cohort_month")).alias(
        "months_since"
    )
    cohort_metrics = (
        activity.groupBy("cohort_month", months_since)
        .agg(F.count("*").alias("active_buyers"), total("paid").alias("payment_value"))
        .withColumn(
            "cohort_size",
            F.max("active_buyers").over(Window.partitionBy("cohort_month")),
        )
    )
    retention = (F.col("active_buyers") / F.col("cohort_size")).alias("retention")
    return cohort_metrics.select(
        "cohort_month",
        "months_since",
        "cohort_size",
        "active_buyers",
        retention,
        "payment_value",
    )


def build_monthly_buyer_sketches(placed_orders: DataFrame) -> DataFrame:
    """Build an order count and an HLL sketch of buyer IDs per month and state, excluding null buyer IDs."""
    return (
        drop_null_rows(placed_orders, [BUYER_ID])
        .groupBy(month_key(PURCHASED).alias("purchase_month"), "customer_state")
        .agg(F.count("*").alias("orders"), distinct_sketch(BUYER_ID).alias("buyers"))
    )


def estimate_buyers(sketches: DataFrame) -> DataFrame:
    """Merge sketches into order counts and approximate distinct buyers by month, year and state, with all subtotals."""
    return (
        expand_rollup_levels(sketches, ["month", "year", "all"])
        .groupBy("period", "customer_state")
        .agg(
            F.sum("orders").alias("order_count"),
            F.hll_sketch_estimate(F.hll_union_agg("buyers")).alias("approx_buyers"),
        )
    )


def resolve_identity_groups(customers: DataFrame) -> DataFrame:
    """Group accounts connected by shared buyer IDs, labeling each with its group's minimum account ID and size.

    Only accounts with multiple buyer IDs create edges, so only those enter the iterative connected components search.
    """
    id_mappings = customers.select(
        empty_to_null(strip_text("customer_id")).alias("customer_id"),
        empty_to_null(strip_text(BUYER_ID)).alias("person"),
    )
    id_mappings = drop_null_rows(id_mappings, ["customer_id"])
    accounts = id_mappings.groupBy("customer_id").agg(
        F.min("person").alias("node"),
        (F.min("person") != F.max("person")).alias("is_link"),
    )
    accounts = materialize(accounts)
    edges = splittable_join(
        id_mappings, accounts.where("is_link"), "customer_id"
    ).select("node", "person")

    members = lookup(accounts, find_component_roots(edges), "node", "root")
    members = members.select("customer_id", F.coalesce("root", "node").alias("root"))
    groups = members.groupBy("root").agg(
        F.min("customer_id").alias("group_id"), F.count("*").alias("group_size")
    )
    return lookup(members, groups, "root", "group_id", "group_size").select(
        "customer_id",
        F.coalesce("group_id", "customer_id").alias("group_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
    )
