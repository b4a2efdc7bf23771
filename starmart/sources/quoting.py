"""Executor-side CSV parsing: track quote state and find record boundaries in blocks of lines."""

import sys
from bisect import bisect_left
from collections.abc import Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Fragment kinds: a complete record, the end of a record from an earlier block, or a record still open at block end.
WHOLE, ENDING, UNFINISHED = range(3)

# Maps each file to one tuple per block: (start offset, ends inside quotes, cumulative count of completed records).
BlockStates = dict[object, list[tuple[int, bool, int]]]

_QUOTE, _COMMA, _CR, _LF = b'",\r\n'


def find_records(
    data: np.ndarray, quoted: bool
) -> tuple[np.ndarray, np.ndarray, int | None]:
    """Return the start and end offsets of records ending in ``data``, and the start of an unterminated one, if any.

    An even-length run of quotes leaves the quote state unchanged. An odd-length run closes an open quoted field, and
    opens one only at the start of a field. So an odd run after a delimiter or line break toggles the state, and any
    other odd run resets it to unquoted.
    """
    quote_offsets = np.flatnonzero(data == _QUOTE)
    run_bounds = np.flatnonzero(
        np.diff(quote_offsets, prepend=-2, append=len(data) + 1) > 1
    )
    odd_run_starts = quote_offsets[run_bounds[:-1][np.diff(run_bounds) % 2 == 1]]
    is_toggle = np.append(True, np.isin(data[odd_run_starts - 1], [_COMMA, _CR, _LF]))
    run_indices = np.arange(len(is_toggle))
    in_quotes = (
        run_indices
        - np.maximum.accumulate(np.where(is_toggle, -int(quoted), run_indices))
    ) % 2 == 1

    line_breaks = np.flatnonzero((data == _CR) | (data == _LF))
    ends = line_breaks[~in_quotes[odd_run_starts.searchsorted(line_breaks)]]
    starts = np.append(0, ends + 1)
    is_non_empty = starts[:-1] < ends
    return (
        starts[:-1][is_non_empty],
        ends[is_non_empty],
        int(starts[-1]) if in_quotes[-1] else None,
    )


def measure_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each block's ``ends_quoted`` flag and ``records`` count for both initial states: unquoted, then quoted."""
    for (file_name, block), chunks in groupby(_iter_chunks(batches), itemgetter(0, 1)):
        quoted, record_counts = [False, True], [0, 0]
        for *_, data in chunks:
            for i in range(2):
                _, ends, unfinished_start = find_records(data, quoted[i])
                quoted[i], record_counts[i] = (
                    unfinished_start is not None,
                    record_counts[i] + len(ends),
                )
        block_stats = {
            "block": [block],
            "ends_quoted": [quoted],
            "records": [record_counts],
        }
        yield pa.record_batch({"file_name": pa.repeat(file_name, 1), **block_stats})


def split_blocks(
    batches: Iterator[pa.RecordBatch], states: BlockStates, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split blocks into fragments with ``record_no`` and ``kind``. ``data`` is null if it exceeds ``max_bytes``."""
    for (file_name, block), chunks in groupby(_iter_chunks(batches), itemgetter(0, 1)):
        file_states = states[file_name.as_py()] if block else [(-1, False, 0)]
        _, quoted, record_count = file_states[bisect_left(file_states, (block,)) - 1]
        for data, kinds in _iter_fragments(
            (data for *_, data in chunks), quoted, max_bytes
        ):
            block_columns = {
                "file_name": pa.repeat(file_name, len(data)),
                "block": np.full(len(data), block),
            }
            yield pa.record_batch(
                {
                    **block_columns,
                    "record_no": record_count + 1 + np.arange(len(data)),
                    "data": data,
                    "kind": kinds,
                }
            )
            record_count += len(data)


def _iter_fragments(
    chunks: Iterator[np.ndarray], quoted: bool, max_bytes: int
) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Yield one block's record fragments and their kinds.

    At most ``max_bytes + 1`` bytes of an unterminated record are buffered, enough to detect that it is oversized.
    """
    buffer = np.empty(0, np.uint8)
    first_kind = ENDING if quoted else WHOLE
    for chunk in chunks:
        starts, ends, unfinished_start = find_records(chunk, quoted)
        if len(ends):
            starts = starts + len(buffer)
            kinds = np.full(len(ends), WHOLE, np.int8)
            starts[0] -= len(buffer)
            kinds[0], first_kind = first_kind, WHOLE
            yield _slice_bytes(
                np.concatenate([buffer, chunk]), starts, ends + len(buffer), max_bytes
            ), kinds
            buffer = buffer[:0]
        if quoted := unfinished_start is not None:
            buffer = np.concatenate(
                [buffer, chunk[unfinished_start:][: max_bytes + 1 - len(buffer)]]
            )
    if quoted:
        yield _slice_bytes(
            buffer, np.array([0]), np.array([len(buffer)]), max_bytes
        ), np.array([UNFINISHED], np.int8)


def _slice_bytes(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, max_bytes: int
) -> pa.Array:
    offsets = np.column_stack([starts, ends]).astype(np.int32).ravel()
    with_gaps = pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    )
    return with_gaps.take(
        pa.array(2 * np.arange(len(starts)), mask=ends - starts > max_bytes)
    )


def _iter_chunks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.Scalar, int, np.ndarray]]:
    """Yield (file name, block offset, bytes) for each run of consecutive lines from the same file and block."""
    for batch in filter(len, batches):
        files = batch["file_name"]
        blocks = batch["block"].to_numpy()
        lines = batch["line"].cast(pa.large_binary())
        is_boundary = pc.not_equal(files[1:], files[:-1]).to_numpy(
            zero_copy_only=False
        ) | (blocks[1:] != blocks[:-1])
        _, offsets, data = lines.buffers()
        offsets = np.frombuffer(offsets, np.int64)[lines.offset :]
        data = np.frombuffer(data, np.uint8)
        for start, end in pairwise([0, *(np.flatnonzero(is_boundary) + 1), len(batch)]):
            yield files[start], int(blocks[start]), data[offsets[start] : offsets[end]]
