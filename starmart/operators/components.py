"""Connected components via large-star/small-star (Kiveris et al., "Connected Components in MapReduce and Beyond").

The iteration count is logarithmic in the length of the longest path, and the edge count never grows. A node's
neighbours are only ever aggregated to their minimum, so no task has to collect a large component.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.joins import splittable_join
from starmart.sources.scratch import materialize, replace_checkpoint


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component. Roots themselves get no row.

    ``edges`` must have two columns of the same type, holding the endpoints of undirected edges.
    """
    directed_edges = materialize(_orient_edges(edges, *edges.columns).distinct())
    while not _is_star_forest(directed_edges):
        directed_edges = replace_checkpoint(
            directed_edges, _small_star(_large_star(directed_edges)).distinct()
        )
    return directed_edges.toDF("node", "root")


def _orient_edges(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Drop self-loops and direct each edge from its ``high`` endpoint to its ``low`` endpoint."""
    endpoints = [
        F.greatest(src_col, dst_col).alias("high"),
        F.least(src_col, dst_col).alias("low"),
    ]
    return edges.where(F.col(src_col) != F.col(dst_col)).select(*endpoints)


def _get_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = splittable_join(
        edges,
        _get_min_neighbours(edges).withColumnRenamed("high", "low"),
        "low",
        "left",
    )
    return joined.select("high", F.coalesce("least", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    joined = splittable_join(edges, _get_min_neighbours(edges), "high")
    high = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(F.col("low"))
    return joined.select(high.alias("high"), F.col("least").alias("low"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has degree one."""
    endpoints = edges.unpivot([], ["high", "low"], "end", "node")
    degrees = endpoints.groupBy("node").agg(
        F.count("*").alias("edges"), F.bool_or(F.col("end") == "high").alias("points")
    )
    return degrees.where(F.col("points") & (F.col("edges") > 1)).isEmpty()
