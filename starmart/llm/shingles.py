"""Word shingling, MinHash sketches, and exact set comparisons within a bounded group of documents."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starmart.llm.arrays import (
    run_start_mask,
    distinct_per_segment,
    flatten_bytes,
    mix_hash,
    offsets_to_segment_ids,
    concat_ranges,
    hash_words,
)

SKETCH_SIZE = 128
SKETCH_TYPE = np.uint16

_SHINGLES_PER_CHUNK = 2048


def build_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the 64-bit hashes of each text's distinct ``width``-word shingles, and the per-text offsets.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A non-blank text with fewer than ``width``
    words produces a single shingle.
    """
    word_hashes, offsets = hash_words(*flatten_bytes(pc.ascii_lower(texts)))
    counts = np.diff(offsets)
    counts = np.maximum(counts - width + 1, np.minimum(counts, 1))
    starts = concat_ranges(offsets[:-1], counts)
    text_ends = np.repeat(offsets[1:], counts)
    shingles = np.zeros(len(starts), np.uint64)
    for step in range(width):
        shingles = mix_hash(
            shingles
            + word_hashes.take(starts + step, mode="clip") * (starts + step < text_ends)
        )
    return distinct_per_segment(shingles, np.append(0, np.cumsum(counts)))


def compute_minhash_sketches(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return each set's MinHash sketch: the low 16 bits of its minimum under each of ``SKETCH_SIZE`` hash functions."""
    non_empty = np.flatnonzero(np.diff(offsets))
    hashes = shingles.astype(np.uint32)
    starts = offsets[non_empty]
    sketches = np.zeros((len(offsets) - 1, SKETCH_SIZE), SKETCH_TYPE)
    for position, multiplier in enumerate(
        mix_hash(np.arange(SKETCH_SIZE)).astype(np.uint32) | 1
    ):
        sketches[non_empty, position] = np.minimum.reduceat(hashes * multiplier, starts)
    return sketches


def compute_fingerprints(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a 128-bit fingerprint of each set, for detecting identical sets."""
    non_empty = np.flatnonzero(np.diff(offsets))
    fingerprints = np.zeros((len(offsets) - 1, 2), np.uint64)
    fingerprints[non_empty] = np.column_stack(
        [
            np.add.reduceat(hashes, offsets[non_empty])
            for hashes in (shingles, mix_hash(shingles))
        ]
    )
    return fingerprints


def intersection_sizes(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return pairwise intersection sizes, computed as the incidence matrix of shared shingles times its transpose."""
    num_sets = len(offsets) - 1
    order = np.argsort(shingles)
    is_run_start = run_start_mask(shingles[order])
    is_shared = ~(is_run_start & np.roll(is_run_start, -1))
    set_ids = offsets_to_segment_ids(offsets)[order[is_shared]]
    shingle_ids = np.cumsum(is_run_start[is_shared])
    sizes = np.zeros((num_sets, num_sets))
    split_points = np.flatnonzero(np.diff(shingle_ids // _SHINGLES_PER_CHUNK)) + 1
    for rows, columns in zip(
        np.split(set_ids, split_points),
        np.split(shingle_ids % _SHINGLES_PER_CHUNK, split_points),
    ):
        incidence = np.zeros((num_sets, columns.max(initial=0) + 1), np.float32)
        incidence[rows, columns] = 1
        sizes += incidence @ incidence.T
    np.fill_diagonal(sizes, np.diff(offsets))
    return sizes.astype(np.int64)


def spanning_links(ids: np.ndarray, adjacency: np.ndarray) -> dict:
    """Link each id to the smallest id in its connected component of the symmetric ``adjacency`` matrix.

    Self-links are omitted, so the result preserves connectivity with fewer edges than there are ids.
    """
    roots = np.full(len(ids), -1)
    for root in np.argsort(ids):
        frontier = np.array([root] if roots[root] < 0 else [], int)
        while len(frontier):
            roots[frontier] = root
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (roots < 0))
    is_non_root = ids != ids[roots]
    return {"doc_id": ids[is_non_root], "partner": ids[roots][is_non_root]}
