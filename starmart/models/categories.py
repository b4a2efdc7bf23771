"""Product category prediction from weight, size and photo count.

Scoring every category for every product would require a cross join. Instead, the measures are bucketed into grids of
several widths, and each cell's most frequent category becomes a candidate, however rare it is overall. Gaussian naive
Bayes then selects among the candidates from a product's cells. The model is two tables, applied with equi-joins.
"""

import logging
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.text import strip_text
from starmart.operators.dedupe import compute_group_mode
from starmart.operators.joins import splittable_join
from starmart.operators.ordering import number_rows
from starmart.plans.dimensions import UNKNOWN_LABEL
from starmart.plans.tables import PRODUCT_MEASURES
from starmart.sources.scratch import materialize

log = logging.getLogger(__name__)

# Cell widths in standard deviations, and the number of shifted grids per width.
_CELL_WIDTHS, _SHIFTS = (0.5, 1.0, 1.5, 2.5), 7
# Smoothing prior, weighted as one product, that prevents zero variance in rare categories.
_PRIOR_VARIANCE = 0.3


def suggest_categories(
    products: DataFrame, raw_products: DataFrame, num_folds: int = 5
) -> DataFrame:
    """Return each product's ``known_category``, if any, and its ``predicted_category``.

    Products are split into three or more folds, and each fold is scored by a model trained on the others. Predictions
    for labelled products are therefore out-of-fold, and their agreement with the labels is held-out accuracy.
    """
    category = F.col("product_category_name")
    label = F.when(~category.isin(UNKNOWN_LABEL, ""), category).alias("known_category")
    features = materialize(
        products.select("product_id", label).join(
            _log_measures(raw_products), "product_id", "left"
        )
    )
    with_folds = _assign_folds(
        _standardize_measures(features), num_folds
    ).withColumnRenamed("known_category", "category")
    other_folds = F.array_remove(
        F.lit(list(range(num_folds))), F.col("fold").cast("int")
    )
    examples = with_folds.where(F.col("category").isNotNull()).withColumn(
        "fold", F.explode(other_folds)
    )

    cell_modes = compute_group_mode(
        _assign_grid_cells(examples), ["fold", "cell"], "category"
    )
    candidates = splittable_join(
        _assign_grid_cells(with_folds.drop("category")), cell_modes, ["fold", "cell"]
    ).drop("cell")
    scored = splittable_join(
        candidates, materialize(_compute_category_stats(examples)), ["fold", "category"]
    )
    best_category = F.max_by("category", F.struct(_log_likelihood(), "category")).alias(
        "predicted_category"
    )
    predictions = features.join(
        scored.groupBy("product_id").agg(best_category), "product_id", "left"
    )
    predictions = materialize(
        predictions.select("product_id", "known_category", "predicted_category")
    )
    accuracy = predictions.agg(
        F.avg((F.col("known_category") == F.col("predicted_category")).cast("int"))
    ).first()[0]
    log.info("Product categories: held-out accuracy %s", accuracy)
    return predictions


def _log_measures(raw_products: DataFrame) -> DataFrame:
    """Return the log of each measure's maximum per product. Non-positive values become null."""
    by_product = raw_products.groupBy(strip_text("product_id").alias("product_id"))
    return by_product.agg(
        *(F.log(F.max(name)).alias(name) for name in PRODUCT_MEASURES)
    )


def _standardize_measures(products: DataFrame) -> DataFrame:
    """Convert measures to z-scores, imputing missing values with the mean."""
    stats = products.agg(
        *(F.array(F.avg(name), F.stddev_pop(name)) for name in PRODUCT_MEASURES)
    ).first()
    return products.withColumns(
        {
            name: F.coalesce(
                (F.col(name) - round(mean or 0, 6)) / (round(stddev or 0, 6) or 1),
                F.lit(0.0),
            )
            for name, (mean, stddev) in zip(PRODUCT_MEASURES, stats)
        }
    )


def _assign_folds(products: DataFrame, num_folds: int) -> DataFrame:
    """Assign folds by product id hash, falling back to round-robin if all labelled products land in one fold."""
    is_labelled = F.col("known_category").isNotNull()
    hashed = products.withColumn("fold", F.pmod(F.hash("product_id"), F.lit(num_folds)))
    if hashed.where(is_labelled).select("fold").distinct().count() != 1:
        return hashed
    numbered = number_rows(products, "turn", ["known_category", "product_id"])
    return numbered.withColumn(
        "fold",
        F.when(is_labelled, F.col("turn") % (num_folds - 1)).otherwise(num_folds - 1),
    )


def _assign_grid_cells(products: DataFrame) -> DataFrame:
    """Return one row per product and grid, with its ``cell``. The null-width grid is a single catch-all cell."""
    grids = [
        [None, 0.0],
        *(
            [width, shift / _SHIFTS]
            for width in _CELL_WIDTHS
            for shift in range(_SHIFTS)
        ),
    ]
    width, shift = F.col("grid")[0], F.col("grid")[1]
    cell_coords = [
        F.floor(F.col(name) / width + shift * axis)
        for axis, name in enumerate(PRODUCT_MEASURES, 1)
    ]
    exploded = products.withColumn("grid", F.explode(F.lit(grids)))
    return exploded.withColumn("cell", F.xxhash64("grid", *cell_coords)).drop("grid")


def _compute_category_stats(examples: DataFrame) -> DataFrame:
    count = F.count("*")
    means = [F.avg(name).alias(f"mean_{name}") for name in PRODUCT_MEASURES]
    variances = [
        (F.var_pop(name) + _PRIOR_VARIANCE / count).alias(f"variance_{name}")
        for name in PRODUCT_MEASURES
    ]
    return examples.groupBy("fold", "category").agg(
        count.alias("size"), *means, *variances
    )


def _log_likelihood() -> Column:
    def gaussian_deviance(name: str) -> Column:
        variance = F.col(f"variance_{name}")
        return (F.col(name) - F.col(f"mean_{name}")) ** 2 / variance + F.log(variance)

    return F.log("size") - reduce(add, map(gaussian_deviance, PRODUCT_MEASURES)) / 2
