"""Logistics reports: delivery performance, order backlog, review scores by delay, zip locations and freight routes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.geo import great_circle_km
from starmart.functions.money import to_money_total, safe_divide, total
from starmart.functions.text import empty_to_null, strip_text, title_text, upper_text
from starmart.functions.times import day_of, days_between, month_key, parse_timestamp
from starmart.operators.columns import drop_null_rows
from starmart.operators.dedupe import deduplicate_keep_latest, compute_group_mode
from starmart.operators.joins import lookup, splittable_join
from starmart.operators.ordering import compute_group_medians, add_running_totals
from starmart.plans.staging import UNKNOWN
from starmart.plans.tables import DELIVERED, ESTIMATED_DELIVERY, PURCHASED
from starmart.sources.scratch import materialize

ZIP = "zip_code_prefix"


def delivery_performance(placed_orders: DataFrame) -> DataFrame:
    """Compute delivery times and late order counts for delivered orders by purchase month and state.

    Durations are whole days, so the exact median stores one counter per distinct duration rather than every order.
    """
    delivery_days = days_between(PURCHASED, DELIVERED)
    return (
        placed_orders.where(
            (F.col("lifecycle_status") == "delivered") & F.col(DELIVERED).isNotNull()
        )
        .groupBy(month_key(PURCHASED).alias("purchase_month"), "customer_state")
        .agg(
            F.count("*").alias("delivered_orders"),
            F.count_if(days_between(ESTIMATED_DELIVERY, DELIVERED) > 0).alias(
                "late_orders"
            ),
            F.avg(delivery_days).alias("mean_days"),
            F.median(delivery_days).alias("median_days"),
            F.max(delivery_days).alias("max_days"),
        )
    )


def open_order_backlog(orders: DataFrame) -> DataFrame:
    """Compute daily opened and closed order counts, plus the count and payment value of orders awaiting delivery.

    The backlog is a running total of open and close events, which avoids generating a row per order per open day.
    """
    status = F.col("lifecycle_status")
    payment_value = F.col("total_payment_value")
    has_delivery_date = F.col(DELIVERED).isNotNull()
    is_trackable = (status != "delivered") | has_delivery_date
    tracked_orders = drop_null_rows(orders, [PURCHASED]).where(
        (status != "cancelled") & is_trackable
    )
    close_date = F.when(has_delivery_date, day_of(F.greatest(PURCHASED, DELIVERED)))
    events = [
        F.struct(event_date.alias("snapshot_date"), F.lit(delta).alias("step"))
        for event_date, delta in [(day_of(PURCHASED), 1), (close_date, -1)]
    ]
    daily_activity = materialize(
        drop_null_rows(
            tracked_orders.select(F.inline(F.array(*events)), payment_value),
            ["snapshot_date"],
        )
        .groupBy("snapshot_date")
        .agg(
            F.count_if(F.col("step") > 0).alias("opened_orders"),
            F.count_if(F.col("step") < 0).alias("closed_orders"),
            total(F.col("step") * payment_value).alias("value_change"),
        )
    )
    date_range = daily_activity.agg(
        F.sequence(F.min("snapshot_date"), F.max("snapshot_date")).alias("days")
    )
    all_days = (
        date_range.select(F.explode("days").alias("snapshot_date"))
        .join(daily_activity, "snapshot_date", "left")
        .fillna(0)
    )
    deltas = {
        "open_orders": F.col("opened_orders") - F.col("closed_orders"),
        "open_value": "value_change",
    }
    backlog = add_running_totals(all_days, ["snapshot_date"], deltas)
    return backlog.withColumn("open_value", to_money_total("open_value")).drop(
        "value_change"
    )


def review_scores_by_delay(reviews: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute the mean score by days late, using each order's latest answered review (lowest score on ties)."""
    score = F.col("review_score")
    valid_reviews = reviews.where(score.between(1, 5)).select(
        "order_id",
        score,
        parse_timestamp("review_answer_timestamp").alias("answered_at"),
        (-score).alias("severity"),
    )
    return (
        deduplicate_keep_latest(
            valid_reviews, ["order_id"], ["answered_at", "severity"]
        )
        .join(drop_null_rows(orders, [DELIVERED, ESTIMATED_DELIVERY]), "order_id")
        .groupBy(days_between(ESTIMATED_DELIVERY, DELIVERED).alias("days_late"))
        .agg(
            F.count("*").alias("reviewed_orders"),
            F.avg(score).alias("mean_score"),
            F.count_if(score <= 2).alias("low_score_orders"),
        )
    )


def clean_geolocation(geolocation: DataFrame) -> DataFrame:
    """Deduplicate geolocation records, keep those with a zip prefix and valid coordinates, and normalize place names."""
    has_valid_coordinates = F.col("geolocation_lat").between(-90, 90) & F.col(
        "geolocation_lng"
    ).between(-180, 180)
    locations = geolocation.where(has_valid_coordinates).distinct()
    return locations.select(
        strip_text("geolocation_zip_code_prefix").alias(ZIP),
        F.col("geolocation_lat").alias("latitude"),
        F.col("geolocation_lng").alias("longitude"),
        empty_to_null(title_text("geolocation_city")).alias("city"),
        empty_to_null(upper_text("geolocation_state")).alias("state"),
    ).where(F.col(ZIP) != "")


def compute_zip_coordinates(locations: DataFrame) -> DataFrame:
    """Compute each zip prefix's median latitude and longitude, which are robust to outliers."""
    return compute_group_medians(locations, [ZIP], ["latitude", "longitude"])


def zip_locations(locations: DataFrame) -> DataFrame:
    """Build a geography dimension with each zip prefix's median coordinates and most frequent city and state."""
    locations = materialize(locations)
    name_modes = compute_group_mode(
        locations.unpivot(ZIP, ["city", "state"], "part", "name"), [ZIP, "part"], "name"
    )
    place_names = (
        name_modes.groupBy(ZIP).pivot("part", ["city", "state"]).agg(F.min("name"))
    )
    counts = locations.groupBy(ZIP).agg(F.count("*").alias("reading_count"))
    return counts.join(compute_zip_coordinates(locations), ZIP).join(
        place_names, ZIP, "left"
    )


def freight_by_route(
    items: DataFrame,
    order_headers: DataFrame,
    customers: DataFrame,
    merchants: DataFrame,
    zip_coordinates: DataFrame,
) -> DataFrame:
    """Aggregate units, freight and mean shipping distance by merchant state and customer state."""
    destinations = splittable_join(
        order_headers.select("order_id", "customer_id"), customers, "customer_id"
    )
    shipments = splittable_join(
        drop_null_rows(items, ["freight_value"]), destinations, "order_id"
    )
    routes = (
        splittable_join(shipments, merchants.drop("country"), "merchant_id")
        .fillna(UNKNOWN, ["merchant_state", "customer_state"])
        .groupBy(
            "merchant_state", "customer_state", f"merchant_{ZIP}", f"customer_{ZIP}"
        )
        .agg(F.count("*").alias("units"), F.sum("freight_value").alias("freight"))
    )
    for side in ("merchant", "customer"):
        coordinates = zip_coordinates.select(ZIP, "latitude", "longitude").toDF(
            f"{side}_{ZIP}", f"{side}_lat", f"{side}_lng"
        )
        routes = lookup(routes, coordinates, *coordinates.columns)
    routes = routes.withColumn(
        "km",
        great_circle_km("merchant_lat", "merchant_lng", "customer_lat", "customer_lng"),
    )
    geocoded_units = F.sum(F.when(F.col("km").isNotNull(), F.col("units")).otherwise(0))
    return routes.groupBy("merchant_state", "customer_state").agg(
        F.sum("units").alias("units"),
        total("freight").alias("freight_value"),
        geocoded_units.alias("located_units"),
        safe_divide(F.sum(F.col("km") * F.col("units")), geocoded_units).alias(
            "mean_km"
        ),
    )
