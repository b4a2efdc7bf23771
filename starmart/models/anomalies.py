"""Order anomaly ranking with a histogram-based outlier score (Goldstein and Dengel, 2012).

Each feature is modelled as a histogram whose bins double in width. A value's score grows with the rarity of its bin and
its distance from the common bins. An order's score is the L2 norm of its feature scores, so one extreme deviation
outweighs many small ones. Unlike distance from the mean, this score is robust to outliers and identifies the feature
that contributes most.
"""

from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.money import total
from starmart.functions.times import seconds_between
from starmart.operators.ordering import number_rows
from starmart.plans.tables import APPROVED, DELIVERED, PURCHASED, SHIPPED
from starmart.sources.scratch import materialize

# A bin is common if its count is at least this fraction of the feature's highest bin count.
_COMMON_BIN_MIN_SHARE = 0.05


def build_order_features(
    order_headers: DataFrame, items: DataFrame, payments: DataFrame
) -> DataFrame:
    """Build amount, basket size, payment and timing features for each order. Missing values are null."""
    item_stats = items.groupBy("order_id").agg(
        F.count("*").alias("units"),
        total("price").alias("item_value"),
        total("freight_value").alias("freight_value"),
        F.min("price").alias("lowest_price"),
    )
    payment_stats = payments.groupBy("order_id").agg(
        F.count("*").alias("payments"),
        F.max("payment_installments").alias("installments"),
        total("payment_value").alias("paid"),
    )
    intervals = {
        "hours_to_approve": (PURCHASED, APPROVED),
        "hours_to_ship": (PURCHASED, SHIPPED),
        "hours_in_transit": (SHIPPED, DELIVERED),
    }
    return (
        order_headers.join(item_stats, "order_id", "left")
        .join(payment_stats, "order_id", "left")
        .select(
            *item_stats.columns,
            "payments",
            "installments",
            (F.col("paid") - F.col("item_value") - F.col("freight_value")).alias(
                "overpayment"
            ),
            *(
                (seconds_between(*endpoints) / 3600).alias(name)
                for name, endpoints in intervals.items()
            ),
        )
    )


def rank_anomalies(features: DataFrame, key: str) -> DataFrame:
    """Add ``anomaly_score``, ``position`` (most anomalous first) and ``main_reason`` to each row.

    All columns except ``key`` are numeric features. Null values contribute 0 to the score.
    """
    features = materialize(features)
    names = [name for name in features.columns if name != key]
    bins = features.select(
        *(_signed_log_bin(name).alias(name) for name in names)
    ).unpivot([], names, "feature", "bin")
    # Safe to collect: a double spans only about 2,000 bins, regardless of row count.
    histograms = (
        bins.where(F.col("bin").isNotNull()).groupBy("feature", "bin").count().collect()
    )

    scores = {}
    for name in names:
        counts = {
            row.bin: row["count"] for row in histograms if row.feature == name
        } or {0: 1}
        scores[name] = F.coalesce(
            F.get(F.lit(_score_bins(counts)), _signed_log_bin(name) - min(counts)),
            F.lit(0.0),
        )
    score_structs = [
        F.struct(score.alias("size"), F.lit(name).alias("name"))
        for name, score in scores.items()
    ]
    top_feature = F.array_max(F.array(*score_structs))
    scored = features.select(
        key,
        F.sqrt(sum(score**2 for score in scores.values())).alias("anomaly_score"),
        F.when(top_feature["size"] > 0, top_feature["name"]).alias("main_reason"),
        *names,
    )
    return number_rows(scored, "position", [F.desc("anomaly_score"), key])


def _score_bins(counts: dict[int, int]) -> list[float]:
    """Score each bin, lowest to highest, as its log inverse frequency plus its distance from the common bins."""
    max_count = max(counts.values())
    common_bins = [
        index
        for index, count in counts.items()
        if count >= _COMMON_BIN_MIN_SHARE * max_count
    ]
    return [
        log(max_count / counts.get(index, 1))
        + max(min(common_bins) - index, index - max(common_bins), 0)
        for index in range(min(counts), max(counts) + 1)
    ]


def _signed_log_bin(col_name: str) -> Column:
    """Return the signed log2 bin index: 0 for zero, 1 for magnitudes in (0, 1], 2 for (1, 3], 3 for (3, 7], etc."""
    value = F.col(col_name).cast("double")
    return (F.signum(value) * F.ceil(F.log2(F.abs(value) + 1))).try_cast("int")
