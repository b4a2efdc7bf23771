"""Content and page metadata feature views for document quality classification.

Each view is a short vector with one byte per feature, so the corpus is read once and its views are cheap to store.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm import arrays
from starmart.llm.frames import map_batches, sanitize_text
from starmart.operators.columns import with_optional_columns

VIEWS = ("content", "metadata")

_NUM_BUCKETS = 256
_VIEW_DIMENSIONS = {"content": 2 * _NUM_BUCKETS, "metadata": _NUM_BUCKETS}
_METADATA_COLUMN_TYPES = {"source": "string", "lang": "string", "n_chars": "bigint"}
_THERMOMETER_STEPS = 16


def build_feature_views(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and both packed views per row. Missing ``source``, ``lang`` and ``n_chars`` default to null."""
    prepared_docs = with_optional_columns(docs, _METADATA_COLUMN_TYPES).select(
        F.col("doc_id").cast("bigint"),
        sanitize_text().alias("text"),
        F.xxhash64(F.lit("source"), "source").alias("source"),
        F.xxhash64(F.lit("lang"), "lang").alias("lang"),
        F.greatest(F.col("n_chars").try_cast("bigint"), F.lit(0)).alias("n_chars"),
    )
    return map_batches(
        prepared_docs,
        _featurize_batch,
        "doc_id bigint, content binary, metadata binary",
    )


def unpack_view(batch: pa.RecordBatch | pa.Table, view: str) -> np.ndarray:
    """Unpack one view into a feature matrix scaled to [0, 1]."""
    packed = (
        batch[view].combine_chunks() if isinstance(batch, pa.Table) else batch[view]
    )
    return arrays.unpack_rows(packed, np.uint8, _VIEW_DIMENSIONS[view]) * np.float32(
        1 / 255
    )


def _featurize_batch(batch: pa.RecordBatch) -> dict:
    data, offsets = arrays.flatten_bytes(batch["text"])
    word_hashes, word_offsets = arrays.hash_words(data, offsets)
    previous_bytes = np.roll(data, 1)
    previous_bytes[offsets[offsets < len(data)]] = arrays.SPACE
    bigram_buckets = (
        (previous_bytes.astype(np.uint32) << 8 | data) * np.uint32(0x9E3779B1)
    ) >> 24
    content_features = [
        _sqrt_bucket_frequencies(bigram_buckets, offsets),
        _sqrt_bucket_frequencies(
            (word_hashes % _NUM_BUCKETS).astype(np.int64), word_offsets
        ),
    ]
    views = {
        "content": np.hstack(content_features),
        "metadata": _extract_metadata_features(
            batch, data, offsets, np.diff(word_offsets)
        ),
    }
    packed = {
        name: arrays.pack_rows(np.rint(255 * matrix).astype(np.uint8))
        for name, matrix in views.items()
    }
    return {"doc_id": batch["doc_id"], **packed}


def _sqrt_bucket_frequencies(buckets: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the square root of each bucket's relative frequency in each text."""
    counts = np.bincount(
        arrays.offsets_to_segment_ids(offsets) * _NUM_BUCKETS + buckets,
        minlength=(len(offsets) - 1) * _NUM_BUCKETS,
    )
    return np.sqrt(
        counts.reshape(-1, _NUM_BUCKETS) / np.maximum(np.diff(offsets), 1)[:, None]
    )


def _extract_metadata_features(
    batch: pa.RecordBatch,
    data: np.ndarray,
    offsets: np.ndarray,
    word_counts: np.ndarray,
) -> np.ndarray:
    """Extract source, language, size and layout features. None encodes which words or characters the page uses."""
    starts, ends, line_offsets = arrays.find_runs(data != ord("\n"), offsets)
    line_counts = np.maximum(np.diff(line_offsets), 1)
    distinct_line_counts = np.diff(
        arrays.distinct_per_segment(
            arrays.hash_spans(data, starts, ends), line_offsets
        )[1]
    )
    layout_features = np.hstack(
        [
            _thermometer_encode(np.log2(1.0 + batch["n_chars"].to_numpy()), 2, 18),
            _thermometer_encode(np.log2(line_counts), 0, 12),
            _thermometer_encode(np.log2(1 + word_counts / line_counts), 1, 9),
            _thermometer_encode(
                pc.utf8_length(batch["text"]).to_numpy() / np.maximum(word_counts, 1),
                4,
                12,
            ),
            _thermometer_encode(1 - distinct_line_counts / line_counts, 0, 1),
        ]
    )
    categorical_features = np.zeros(
        (len(batch), _VIEW_DIMENSIONS["metadata"] - layout_features.shape[1])
    )
    for name in ("source", "lang"):
        categorical_features[
            np.arange(len(batch)),
            batch[name].to_numpy() % categorical_features.shape[1],
        ] = 1
    return np.hstack([layout_features, categorical_features])


def _thermometer_encode(values: np.ndarray, low: float, high: float) -> np.ndarray:
    """Apply piecewise-linear thermometer encoding so a linear model can fit nonlinear relationships."""
    return np.clip(
        (values[:, None] - low) / (high - low) * _THERMOMETER_STEPS
        - np.arange(_THERMOMETER_STEPS),
        0,
        1,
    )
