"""Group near-duplicate documents by the connected components of a word-shingle similarity graph.

Documents with identical shingle sets are deduplicated first. The chosen-path join then builds candidate *clusters*
from sketches alone, and links are verified against the full sets only within each cluster. Tasks emit just enough
links to connect their matching documents, so no stage materializes every pair in a group.
"""

from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm import shingles
from starmart.llm.arrays import pack_rows
from starmart.llm.chosen_path import LINK_SCHEMA, ForestConfig, find_candidate_links
from starmart.llm.frames import (
    map_batches,
    map_groups,
    deduplicate_by_key,
    store,
    sanitize_text,
)
from starmart.operators.components import find_component_roots
from starmart.operators.joins import lookup, splittable_join

# Blocks are sized to hold about block_size times this many shingles, which bounds memory use per task.
_TYPICAL_SHINGLE_COUNT = 1000


def near_duplicate_groups(
    docs: DataFrame,
    config: ForestConfig = ForestConfig(),
    width: int = 5,
    block_size: int = 300,
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_shingles``, ``component_id`` (its group's minimum id) and ``kept`` flag.

    Two documents are linked if their sets of ``width``-word shingles have a Jaccard similarity of at least
    ``config.threshold``. Texts are never truncated. A null text, or one without words, has an empty set and no links.
    Rows with a null id are dropped, and rows sharing an id are deduplicated by keeping the minimum text. Other columns
    are ignored, and empty input produces empty output. Each task compares about ``2 * block_size`` documents at a time.
    """
    texts = deduplicate_by_key(
        docs.select(F.col("doc_id").cast("bigint"), sanitize_text().alias("text"))
    )
    schema = "doc_id bigint, n_shingles bigint, fingerprint binary, sketch binary"
    sketches = store(map_batches(texts, partial(_sketch_batch, width), schema))
    agg_exprs = [
        F.min("doc_id").alias("doc_id"),
        *(F.first(name).alias(name) for name in ("n_shingles", "sketch")),
    ]
    distinct_sets = store(
        sketches.where(F.col("n_shingles") > 0).groupBy("fingerprint").agg(*agg_exprs)
    )

    roots = find_component_roots(
        find_candidate_links(distinct_sets.select("doc_id", "sketch"), config)
    )
    clusters = roots.union(roots.select("root", "root").distinct()).toDF(
        "doc_id", "cluster"
    )
    load = F.least(
        F.greatest(F.col("n_shingles") / _TYPICAL_SHINGLE_COUNT, F.lit(1)) / block_size,
        F.lit(1),
    ).alias("load")
    members = store(
        clusters.join(distinct_sets.select("doc_id", load), "doc_id").join(
            texts, "doc_id"
        )
    )
    verify_fn = partial(
        _verify_candidates, width, Fraction(config.threshold).limit_denominator(10**6)
    )
    components = _verify_clusters(
        members, lambda df: map_groups(df, "task", verify_fn, LINK_SCHEMA)
    )

    fingerprint_roots = lookup(
        distinct_sets, components.toDF("doc_id", "root"), "doc_id", "root"
    )
    fingerprint_roots = fingerprint_roots.select(
        "fingerprint", F.coalesce("root", "doc_id").alias("root")
    )
    component_id = F.coalesce("root", "doc_id")
    return lookup(sketches, fingerprint_roots, "fingerprint", "root").select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        (F.col("doc_id") == component_id).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, config: ForestConfig = ForestConfig(), width: int = 5
) -> DataFrame:
    """Keep one row per near-duplicate group, preserving all columns. Rows with a null id are always kept."""
    unique_docs = deduplicate_by_key(docs)
    duplicate_ids = store(
        near_duplicate_groups(unique_docs, config, width)
        .where(~F.col("kept"))
        .select("doc_id")
    )
    deduplicated_docs = unique_docs.join(duplicate_ids, "doc_id", "left_anti")
    return docs.where(F.col("doc_id").isNull()).unionByName(deduplicated_docs)


def _verify_clusters(members: DataFrame, compare_fn) -> DataFrame:
    """Compute the exact connected components within each cluster, in the format of ``find_component_roots``.

    Nearly every cluster fits in one block and needs a single comparison task. In larger clusters, each document is
    first hashed to two blocks, which connects most duplicates into one *core* component at linear cost. Only the
    *outliers*, the documents outside the core, are then compared with the entire cluster, block by block.
    """
    block_counts = store(
        members.groupBy("cluster").agg(F.ceil(F.sum("load")).alias("blocks"))
    )
    block_ids = F.array_distinct(
        F.array(*(_block_id(F.col("blocks"), seed) for seed in (1, 2)))
    )
    components = find_component_roots(
        compare_fn(
            _build_comparison_tasks(
                splittable_join(members, block_counts, "cluster"), block_ids
            )
        )
    )
    large_clusters = block_counts.where(F.col("blocks") > 1)
    if large_clusters.isEmpty():
        return components

    assignments = splittable_join(members.drop("text"), large_clusters, "cluster")
    assignments = assignments.join(components.toDF("doc_id", "root"), "doc_id", "left")
    assignments = store(assignments.withColumn("root", F.coalesce("root", "doc_id")))
    component_loads = assignments.groupBy("cluster", "root").agg(
        F.sum("load").alias("load")
    )
    cluster_splits = component_loads.groupBy("cluster").agg(
        F.max_by("root", F.struct("load", "root")).alias("core"),
        F.ceil(F.max("load")).alias("core_blocks"),
        F.ceil(F.sum("load") - F.max("load")).alias("stray_blocks"),
    )
    cluster_splits = store(cluster_splits.where(F.col("stray_blocks") > 0))
    if cluster_splits.isEmpty():
        return components
    unresolved_docs = splittable_join(assignments, cluster_splits, "cluster").join(
        members.select("doc_id", "text"), "doc_id"
    )
    return find_component_roots(
        components.union(
            compare_fn(
                _build_comparison_tasks(unresolved_docs, _block_pairs_with_outliers())
            )
        )
    )


def _block_pairs_with_outliers() -> Column:
    """Return the block pairs for a document, excluding core-core pairs. Outlier blocks are numbered first."""
    num_outlier_blocks = F.col("stray_blocks")
    num_core_blocks = F.col("core_blocks")
    is_outlier = F.col("root") != F.col("core")
    block_id = F.when(is_outlier, _block_id(num_outlier_blocks, 3)).otherwise(
        num_outlier_blocks + _block_id(num_core_blocks, 3)
    )
    other_ids = F.sequence(
        F.lit(0),
        F.when(is_outlier, num_outlier_blocks + num_core_blocks).otherwise(
            num_outlier_blocks
        )
        - 1,
    )
    return F.transform(
        other_ids,
        lambda other_id: F.array(
            F.least(block_id, other_id), F.greatest(block_id, other_id)
        ),
    )


def _block_id(num_blocks: Column, seed: int) -> Column:
    return F.pmod(F.xxhash64(F.lit(seed), "doc_id"), num_blocks)


def _build_comparison_tasks(members: DataFrame, block_keys: Column) -> DataFrame:
    exploded = members.select(
        "doc_id", "text", "cluster", F.explode(block_keys).alias("place")
    )
    return exploded.select(
        F.xxhash64("cluster", "place").alias("task"), "doc_id", "text"
    )


def _sketch_batch(width: int, batch: pa.RecordBatch) -> dict:
    hashes, offsets = shingles.build_shingle_sets(batch["text"], width)
    return {
        "doc_id": batch["doc_id"],
        "n_shingles": np.diff(offsets),
        "fingerprint": pack_rows(shingles.compute_fingerprints(hashes, offsets)),
        "sketch": pack_rows(shingles.compute_minhash_sketches(hashes, offsets)),
    }


def _verify_candidates(width: int, threshold: Fraction, group: pa.RecordBatch) -> dict:
    hashes, offsets = shingles.build_shingle_sets(group["text"], width)
    sizes = np.diff(offsets)
    intersections = shingles.intersection_sizes(hashes, offsets)
    adjacency = (
        intersections * threshold.denominator
        >= (sizes[:, None] + sizes - intersections) * threshold.numerator
    )
    return shingles.spanning_links(group["doc_id"].to_numpy(), adjacency)
