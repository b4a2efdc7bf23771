"""Buyer segmentation by recency, frequency and monetary value (RFM)."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.session import run_concurrently
from starmart.sources.scratch import materialize
from starmart.sources.stores import TableStore

SEGMENTS_TABLE = "buyer_segments"

_RFM_COLUMNS = ("recency_days", "order_count", "total_spent")
_SCALED_COLUMNS = [f"{name}_z" for name in _RFM_COLUMNS]


def segment_buyers(
    buyers: DataFrame, store: TableStore, num_segments: int = 5, num_runs: int = 3
) -> DataFrame:
    """Assign each buyer a 1-based ``segment`` and write the segment centroids and sizes to ``buyer_segments``.

    The features are heavily skewed, so they are log-transformed and standardised. K-means can converge to a poor
    local optimum, so the lowest-cost model of ``num_runs`` runs is used.
    """
    features = materialize(_standardize(buyers)).withColumn(
        "features", array_to_vector(F.array(*_SCALED_COLUMNS))
    )
    if features.isEmpty():
        segmented = features.withColumn("segment", F.lit(1))
    else:
        fit_tasks = [
            partial(
                KMeans(k=num_segments, seed=seed, maxIter=40, tol=0.005).fit, features
            )
            for seed in range(num_runs)
        ]
        best_model = min(
            run_concurrently(store.spark, fit_tasks),
            key=lambda model: model.summary.trainingCost,
        )
        segmented = best_model.transform(features).withColumn(
            "segment", F.col("prediction") + 1
        )
    centroid_exprs = [F.avg(name).alias(name) for name in _SCALED_COLUMNS]
    store.replace(
        SEGMENTS_TABLE,
        segmented.groupBy("segment").agg(F.count("*").alias("buyers"), *centroid_exprs),
    )
    return segmented.select(*buyers.columns, "segment")


def _standardize(buyers: DataFrame) -> DataFrame:
    log_features = [
        F.log1p(F.greatest(F.col(name).cast("double"), F.lit(0.0)))
        for name in _RFM_COLUMNS
    ]
    stats = buyers.agg(
        *(F.struct(F.avg(value), F.stddev_pop(value)) for value in log_features)
    ).first()
    z_scores = [
        (value - mean) / stddev if stddev else F.lit(0.0)
        for value, (mean, stddev) in zip(log_features, stats)
    ]
    return buyers.withColumns(dict(zip(_SCALED_COLUMNS, z_scores)))
