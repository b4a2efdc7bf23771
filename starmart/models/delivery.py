"""Prediction of delivery duration and late-delivery risk at purchase time.

Both models target-encode destination, origin, route and merchant using historical delivery times. The encoding
statistics are joined from a table, so they scale to any number of merchants, and then feed a linear model. Order-level
features use only what is known at purchase time.
"""

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.ml import Estimator
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.times import (
    SECONDS_PER_DAY,
    days_between,
    seconds_between,
    timestamp_literal,
)
from starmart.operators.columns import drop_null_rows, union_all
from starmart.operators.joins import lookup
from starmart.plans.marketplace import Marketplace
from starmart.plans.staging import UNKNOWN, deduplicate_source
from starmart.plans.tables import DELIVERED, ESTIMATED_DELIVERY, PURCHASED, RAW_ITEMS
from starmart.sources.folders import FolderStore
from starmart.sources.scratch import materialize

log = logging.getLogger(__name__)

_CATEGORICAL_FEATURES = ("customer_state", "merchant_state", "route", "merchant_id")

# Target-encoding smoothing: a pseudo-count of average orders that shrinks rare levels towards the global mean.
_PRIOR_ORDERS = 10


@dataclass(frozen=True)
class DeliveryModel:
    """A model saved with its target-encoding statistics in a new, dedicated folder."""

    folder: str
    model_type: type
    uses_promise: bool

    def train(self, orders: DataFrame, label: Column, estimator: Estimator) -> None:
        """Train on delivered orders with leave-one-out target encoding, and save the model."""
        log_days = F.log1p(F.greatest("actual_days", F.lit(0.0)))
        orders = orders.withColumn(
            "slowness", log_days - (orders.agg(F.avg(log_days)).first()[0] or 0.0)
        )
        stats = orders.unpivot(
            "slowness", list(_CATEGORICAL_FEATURES), "factor", "level"
        ).groupBy("factor", "level")
        stats = stats.agg(
            F.sum("slowness").alias("total"), F.count("*").alias("orders")
        )
        stats = FolderStore(orders.sparkSession, self.folder).replace(
            "track_records", stats
        )

        examples = self._with_features(
            orders, stats, own_part=F.col("slowness"), own_orders=1
        )
        examples = materialize(
            examples.select("features", label.cast("double").alias("label"))
        )
        estimator.fit(union_all([examples, self._neutral_examples(orders)])).save(
            f"{self.folder}/weights"
        )

    def score(self, orders: DataFrame) -> DataFrame:
        """Score orders with the saved model."""
        stats = FolderStore(orders.sparkSession, self.folder).read("track_records")
        model = self.model_type.load(f"{self.folder}/weights")
        return model.transform(
            self._with_features(orders, stats, own_part=F.lit(0), own_orders=0)
        )

    def _order_features(self) -> list[Column]:
        features = [
            (F.col("customer_state") == F.col("merchant_state")).cast("double"),
            F.log1p(F.greatest("freight", F.lit(0.0))),
            F.col("freight").isNull().cast("double"),
        ]
        if self.uses_promise:
            features.append(
                F.log1p(
                    F.greatest(days_between(PURCHASED, ESTIMATED_DELIVERY), F.lit(0))
                )
            )
        return features

    def _with_features(
        self, orders: DataFrame, stats: DataFrame, own_part: Column, own_orders: int
    ) -> DataFrame:
        encodings = []
        for feature in _CATEGORICAL_FEATURES:
            level_stats = stats.where(F.col("factor") == feature).select(
                "level", "total", "orders"
            )
            level_stats = level_stats.toDF(
                feature, f"{feature}_total", f"{feature}_orders"
            )
            orders = lookup(orders, level_stats, *level_stats.columns)
            encoded = (F.col(f"{feature}_total") - own_part) / (
                F.col(f"{feature}_orders") - own_orders + _PRIOR_ORDERS
            )
            encodings.append(F.coalesce(encoded, F.lit(0.0)))
        return orders.withColumn(
            "features", array_to_vector(F.array(*encodings, *self._order_features()))
        )

    def _neutral_examples(self, orders: DataFrame) -> DataFrame:
        """Return one all-zero example per label, a weak prior that lets the fit succeed with no training data."""
        zeros = F.array_repeat(
            F.lit(0.0), len(_CATEGORICAL_FEATURES) + len(self._order_features())
        )
        labels = orders.sparkSession.range(2, numPartitions=1)
        return labels.select(
            array_to_vector(zeros).alias("features"),
            F.col("id").cast("double").alias("label"),
        )


def get_delivered_orders(market: Marketplace) -> DataFrame:
    """Return one row per order with purchase and delivery timestamps, attributed to its first item's merchant."""
    items = deduplicate_source(market.table(RAW_ITEMS.name), RAW_ITEMS)
    first_item = F.min(
        F.when(
            F.col("merchant_id").isNotNull(), F.struct("order_item_id", "merchant_id")
        )
    )
    shipments = items.groupBy("order_id").agg(
        first_item["merchant_id"].alias("merchant_id"),
        F.avg("freight_value").cast("double").alias("freight"),
    )
    orders = drop_null_rows(market.order_headers, [PURCHASED, DELIVERED]).join(
        shipments, "order_id", "left"
    )
    orders = lookup(orders, market.customers, "customer_id", "customer_state")
    orders = lookup(orders, market.merchants, "merchant_id", "merchant_state")
    return orders.fillna(
        UNKNOWN, ["customer_state", "merchant_state", "merchant_id"]
    ).select(
        "order_id",
        PURCHASED,
        ESTIMATED_DELIVERY,
        "customer_state",
        "merchant_state",
        F.concat_ws(">", "merchant_state", "customer_state").alias("route"),
        "merchant_id",
        "freight",
        (seconds_between(PURCHASED, DELIVERED) / SECONDS_PER_DAY).alias("actual_days"),
        (days_between(ESTIMATED_DELIVERY, DELIVERED) > 0).alias("is_late"),
    )


def predict_late_delivery(
    orders: DataFrame, cutoff: datetime, model_folder: str
) -> DataFrame:
    """Train on orders purchased before ``cutoff`` and predict the probability of late delivery for the rest."""
    train_df, test_df = _split_train_test(
        drop_null_rows(orders, [ESTIMATED_DELIVERY]), cutoff
    )
    model = DeliveryModel(model_folder, LogisticRegressionModel, uses_promise=True)
    model.train(
        train_df,
        F.col("is_late"),
        LogisticRegression(regParam=0.001, maxIter=25, tol=1e-4),
    )
    late_probability = vector_to_array(F.col("probability"))[1].alias(
        "late_probability"
    )
    scored = materialize(
        model.score(test_df).select("order_id", "is_late", late_probability)
    )
    labelled = scored.withColumn("label", F.col("is_late").cast("double"))
    auc = BinaryClassificationEvaluator(rawPredictionCol="late_probability").evaluate(
        labelled
    )
    log.info("Late deliveries: area under the ROC curve %.3f", auc)
    return scored


def predict_delivery_days(
    orders: DataFrame, cutoff: datetime, model_folder: str
) -> DataFrame:
    """Train on orders purchased before ``cutoff`` and predict the delivery time in days for the rest.

    Durations are log-transformed, so the fit targets the median and is robust to outliers such as lost parcels.
    """
    train_df, test_df = _split_train_test(
        orders.where(F.col("actual_days") >= 0), cutoff
    )
    model = DeliveryModel(model_folder, LinearRegressionModel, uses_promise=False)
    model.train(
        train_df,
        F.log1p("actual_days"),
        LinearRegression(regParam=0.001, solver="normal"),
    )
    predicted_days = F.greatest(F.expm1("prediction"), F.lit(0.0)).alias(
        "predicted_days"
    )
    scored = materialize(
        model.score(test_df).select("order_id", "actual_days", predicted_days)
    )
    mae = scored.agg(
        F.avg(F.abs(F.col("predicted_days") - F.col("actual_days")))
    ).first()[0]
    log.info("Delivery days: mean absolute error %s", mae)
    return scored


def _split_train_test(
    orders: DataFrame, cutoff: datetime
) -> tuple[DataFrame, DataFrame]:
    orders = materialize(orders)
    is_train = F.col(PURCHASED) < timestamp_literal(cutoff)
    return orders.where(is_train), orders.where(~is_train)
