"""Exact substring deduplication using suffix arrays.

A *window* is a substring of ``min_length`` bytes. A single suffix array over the corpus would need many times the
corpus size, so suffixes are first partitioned into small buckets, with identical windows always in the same bucket:

1. A window's *anchor* is its minimizer, the substring with the smallest hash. Consecutive windows with the same anchor
   form a *passage*.
2. A window can only be a duplicate if its anchor is, so only passages with repeated anchors are extracted as candidates.
3. Passages are bucketed by anchor and deduplicated, keeping the earliest. Oversized buckets are repartitioned by longer
   anchors, and finally by whole windows, so that a frequent line or passage cannot overload a task.
4. Identical windows are adjacent in a bucket's suffix array, and the earliest is reported as the first occurrence. As in
   step 2, a passage skips the sort if none of its longer anchors recurs: all its windows are first occurrences.

Every candidate window from step 2 that is not reported is a duplicate. Hashes are only used for routing: windows are
compared byte for byte.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    run_start_mask,
    find_runs,
    flatten_bytes,
    mix_hash,
    offsets_to_segment_ids,
    concat_ranges,
)
from starmart.llm.frames import (
    map_batches,
    map_partitions,
    deduplicate_by_key,
    repartition_by_key,
    store,
)
from starmart.llm.suffix_array import build_suffix_arrays
from starmart.operators.columns import union_all
from starmart.operators.joins import splittable_join
from starmart.sources.scratch import release

_SORT_BATCH_BYTES = 1 << 19
_SPAN_SCHEMA = "doc_id bigint, start int, windows int"
_LOCATION_SCHEMA = f"anchor bigint, uses int, {_SPAN_SCHEMA}"
_PASSAGE_SCHEMA = f"{_LOCATION_SCHEMA}, data binary"
_RESULT_SCHEMA = "doc_id bigint, n_bytes bigint, removed array<struct<start: bigint, end: bigint>>, kept binary"


def remove_repeats(
    docs: DataFrame, min_length: int = 100, bucket_bytes: int = 2048
) -> DataFrame:
    """Remove every ``min_length``-byte substring that also starts earlier in its document or in a lower ``doc_id``.

    Returns one row per ``doc_id`` with the UTF-8 length of its ``text`` (``n_bytes``), the maximal ``removed`` spans as
    ``start`` and ``end`` offsets, and the remaining bytes (``kept``). Duplicates may overlap, never cross document
    boundaries, and are detected against the original input. Texts are never truncated, and null is treated as empty.
    Rows with a null id are dropped, and rows that share an id are deduplicated to the minimum text. Other columns are
    ignored, and empty input produces empty output.
    """
    texts = deduplicate_by_key(
        docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    )
    texts = texts.select(
        "doc_id", F.lit(0).alias("start"), F.col("text").cast("binary").alias("data")
    )
    anchor_lengths = sorted(
        {max(min_length // 3, 1), min_length - min_length // 8, min_length}
    )

    locations = map_batches(
        texts,
        partial(_locate_passages, min_length, anchor_lengths[0]),
        _LOCATION_SCHEMA,
    )
    repeated_anchors = store(
        locations.groupBy("anchor")
        .agg(F.sum("uses").alias("uses"))
        .where("uses > 1")
        .select("anchor")
    )
    candidates = store(
        _group_spans_by_document(
            splittable_join(locations, repeated_anchors, "anchor", "left_semi"),
            "suspects",
        )
    )
    passages = map_batches(
        texts.join(candidates, "doc_id"),
        partial(_extract_candidate_passages, min_length),
        _PASSAGE_SCHEMA,
    )

    first_occurrences = []
    for next_anchor_length in [*anchor_lengths[1:], None]:
        find_first_occurrences = partial(
            _find_first_occurrences, min_length, next_anchor_length or min_length
        )
        passages = _deduplicate_passages(passages)
        bucket_sizes = passages.groupBy("anchor").agg(
            F.sum(F.col("windows") + min_length - 1).alias("size")
        )
        skewed_anchors = (
            store(bucket_sizes.where(F.col("size") > bucket_bytes).select("anchor"))
            if next_anchor_length
            else None
        )
        if skewed_anchors is None or skewed_anchors.isEmpty():
            first_occurrences.append(find_first_occurrences(passages))
            break
        first_occurrences.append(
            find_first_occurrences(
                splittable_join(passages, skewed_anchors, "anchor", "left_anti")
            )
        )
        skewed_passages = splittable_join(
            passages, skewed_anchors, "anchor", "left_semi"
        )
        passages = map_batches(
            skewed_passages,
            partial(_reanchor_passages, min_length, next_anchor_length),
            _PASSAGE_SCHEMA,
        )

    candidates = candidates.select(
        "doc_id", F.arrays_zip("suspects.start", "suspects.windows").alias("suspects")
    )
    doc_spans = candidates.join(
        _group_spans_by_document(union_all(first_occurrences), "originals"),
        "doc_id",
        "left",
    )
    return map_batches(
        texts.join(doc_spans, "doc_id", "left"),
        partial(_remove_duplicate_spans, min_length),
        _RESULT_SCHEMA,
    )


def _group_spans_by_document(spans: DataFrame, name: str) -> DataFrame:
    """Collect each document's spans into an array column, whose length is bounded by the document length."""
    return spans.groupBy("doc_id").agg(
        F.collect_list(F.struct(*spans.drop("doc_id").columns)).alias(name)
    )


def _deduplicate_passages(passages: DataFrame) -> DataFrame:
    """Deduplicate passages, keeping the earliest occurrence, and materialize the result.

    The input is materialized first so that the passage shuffle and the text shuffle never coexist.
    """
    materialized = store(passages)
    earliest = F.min(F.struct("doc_id", "start")).alias("earliest")
    deduplicated = materialized.groupBy("anchor", "windows", "data").agg(earliest)
    deduplicated = store(deduplicated.select("anchor", "earliest.*", "windows", "data"))
    release(materialized)
    return deduplicated


def _find_first_occurrences(
    min_length: int, anchor_length: int, passages: DataFrame
) -> DataFrame:
    """Return the spans of windows that are first occurrences."""

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in _rebatch_by_bucket(batches):
            is_candidate = _has_recurring_anchor(min_length, anchor_length, batch)
            yield {
                name: batch[name].filter(~is_candidate)
                for name in ("doc_id", "start", "windows")
            }
            if is_candidate.any():
                yield _first_occurrences(min_length, batch.filter(is_candidate))

    return store(
        map_partitions(
            repartition_by_key(passages, "anchor").sortWithinPartitions("anchor"),
            process_partition,
            _SPAN_SCHEMA,
        )
    )


def _rebatch_by_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by anchor so that no bucket is split across batches."""
    pending = None
    for batch in batches:
        pending = batch if pending is None else pa.concat_batches([pending, batch])
        anchors = pending["anchor"].to_numpy()
        if pending.nbytes >= _SORT_BATCH_BYTES and (
            last_bucket_start := int(anchors.searchsorted(anchors[-1]))
        ):
            yield pending[:last_bucket_start]
            pending = pending[last_bucket_start:]
    if pending is not None:
        yield pending


def _has_recurring_anchor(
    min_length: int, anchor_length: int, passages: pa.RecordBatch
) -> np.ndarray:
    """Return a mask of passages with an anchor of ``anchor_length`` that occurs more than once in the batch."""
    locations = _locate_passages(min_length, anchor_length, passages)
    anchor_ids = np.unique(locations["anchor"], return_inverse=True)[1]
    recurring_positions = locations["at"][
        np.bincount(anchor_ids, locations["uses"])[anchor_ids] > 1
    ]
    return (
        np.diff(recurring_positions.searchsorted(flatten_bytes(passages["data"])[1]))
        > 0
    )


def _first_occurrences(min_length: int, passages: pa.RecordBatch) -> dict:
    passages = passages.sort_by(
        [(name, "ascending") for name in ("anchor", "doc_id", "start")]
    )
    data, offsets = flatten_bytes(passages["data"])
    is_window_start = np.zeros(len(data), bool)
    is_window_start[concat_ranges(offsets[:-1], passages["windows"].to_numpy())] = True
    suffix_order = build_suffix_arrays(
        data, offsets[np.append(run_start_mask(passages["anchor"].to_numpy()), True)]
    )
    suffix_order = suffix_order[is_window_start[suffix_order]]
    windows = np.ndarray(
        len(data) - min_length + 1, f"S{min_length}", data, strides=(1,)
    )
    # Passages within a bucket are in corpus order, so the lowest position among identical windows is the first occurrence.
    is_first_occurrence = np.zeros(len(data), bool)
    is_first_occurrence[
        np.minimum.reduceat(
            suffix_order, np.flatnonzero(run_start_mask(windows[suffix_order]))
        )
    ] = True
    starts, ends, span_offsets = find_runs(is_first_occurrence, offsets)
    return _to_document_spans(
        passages, offsets, offsets_to_segment_ids(span_offsets), starts, ends - starts
    )


def _to_document_spans(
    batch: pa.RecordBatch,
    offsets: np.ndarray,
    row_indices: np.ndarray,
    at: np.ndarray,
    window_counts: np.ndarray,
) -> dict:
    """Convert positions in a batch's flattened bytes to document-relative spans."""
    starts = batch["start"].to_numpy()[row_indices] + at - offsets[row_indices]
    return {
        "doc_id": batch["doc_id"].take(row_indices),
        "start": starts,
        "windows": window_counts,
    }


def _locate_passages(
    min_length: int, anchor_length: int, batch: pa.RecordBatch
) -> dict:
    """Return each row's passages and their positions (``at``) in the batch's flattened bytes.

    ``uses`` is 2 if the anchor recurs within the passage, and 1 otherwise.
    """
    data, offsets = flatten_bytes(batch["data"])
    hashes_per_window = min_length - anchor_length + 1
    hashes = mix_hash(
        _rolling_reduce(data.astype(np.uint64), anchor_length, _combine_hashes)
    )
    anchors = _rolling_reduce(
        hashes, hashes_per_window, lambda left, right, _: np.minimum(left, right)
    )

    ends = np.maximum(offsets[1:] - min_length + 1, offsets[:-1])
    boundaries = np.union1d(
        np.flatnonzero(run_start_mask(anchors)), np.concatenate([offsets, ends])
    )
    row_indices = offsets.searchsorted(boundaries[:-1], "right") - 1
    # In periodic text an anchor's run is unbounded, so split runs at the length a single occurrence can cover.
    passage_counts = np.where(
        boundaries[:-1] < ends[row_indices],
        -(-np.diff(boundaries) // hashes_per_window),
        0,
    )
    starts = boundaries[:-1].repeat(passage_counts) + hashes_per_window * concat_ranges(
        0, passage_counts
    )
    window_counts = np.minimum(
        boundaries[1:].repeat(passage_counts) - starts, hashes_per_window
    )

    anchor_exit_positions = np.flatnonzero(hashes[: len(anchors)] == anchors)
    anchor_recurs = anchor_exit_positions.searchsorted(
        starts + window_counts - 1
    ) > anchor_exit_positions.searchsorted(starts)
    spans = _to_document_spans(
        batch, offsets, row_indices.repeat(passage_counts), starts, window_counts
    )
    return {
        "anchor": anchors[starts].view(np.int64),
        "uses": 1 + anchor_recurs,
        "at": starts,
        **spans,
    }


def _rolling_reduce(values: np.ndarray, width: int, combine) -> np.ndarray:
    """Reduce each sliding window of ``width`` values, doubling the covered width on each pass."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = combine(values[:-step], values[step:], covered)
        covered = covered + step
    return values


def _combine_hashes(left: np.ndarray, right: np.ndarray, width: int) -> np.ndarray:
    return left * (mix_hash(np.array([width]))[0] | np.uint64(1)) + right


def _reanchor_passages(
    min_length: int, anchor_length: int, batch: pa.RecordBatch
) -> dict:
    locations = _locate_passages(min_length, anchor_length, batch)
    return {
        **locations,
        "data": _slice_bytes(
            flatten_bytes(batch["data"])[0],
            locations["at"],
            locations["windows"] + min_length - 1,
        ),
    }


def _extract_candidate_passages(min_length: int, batch: pa.RecordBatch) -> dict:
    data, offsets = flatten_bytes(batch["data"])
    row_indices, locations = _flatten_struct_lists(batch["suspects"])
    passage_bytes = _slice_bytes(
        data,
        offsets[row_indices] + locations["start"],
        locations["windows"] + min_length - 1,
    )
    return {
        **locations,
        "doc_id": batch["doc_id"].take(row_indices),
        "data": passage_bytes,
    }


def _slice_bytes(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
    max_length = lengths.max(initial=1)
    sliding_view = np.lib.stride_tricks.sliding_window_view(
        np.pad(data, (0, max_length)), max_length
    )
    return to_binary_array(
        sliding_view[starts][np.arange(max_length) < lengths[:, None]],
        lengths_to_offsets(lengths),
    )


def _remove_duplicate_spans(min_length: int, batch: pa.RecordBatch) -> dict:
    data, offsets = flatten_bytes(batch["data"])

    def build_window_mask(name: str) -> np.ndarray:
        row_indices, window_spans = _flatten_struct_lists(batch[name])
        mask = np.zeros(len(data), bool)
        mask[
            concat_ranges(
                offsets[row_indices] + window_spans["start"], window_spans["windows"]
            )
        ] = True
        return mask

    is_duplicate = np.pad(
        build_window_mask("suspects") & ~build_window_mask("originals"),
        (min_length - 1, 0),
    )
    is_removed = _rolling_reduce(
        is_duplicate, min_length, lambda left, right, _: left | right
    )
    starts, ends, span_offsets = find_runs(is_removed, offsets)
    doc_starts = offsets[offsets_to_segment_ids(span_offsets)]
    spans = pa.StructArray.from_arrays(
        [starts - doc_starts, ends - doc_starts], ["start", "end"]
    )
    return {
        "doc_id": batch["doc_id"],
        "n_bytes": np.diff(offsets),
        "removed": pa.ListArray.from_arrays(span_offsets, spans),
        "kept": to_binary_array(
            data[~is_removed], offsets - lengths_to_offsets(ends - starts)[span_offsets]
        ),
    }


def _flatten_struct_lists(lists: pa.Array) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Flatten lists of structs into each struct's parent row index and one array per field."""
    row_indices = offsets_to_segment_ids(
        lengths_to_offsets(pc.list_value_length(lists).fill_null(0).to_numpy())
    )
    structs = lists.flatten()
    return row_indices, {
        field.name: structs.field(field.name).to_numpy() for field in structs.type
    }
