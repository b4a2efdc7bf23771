"""Vectorized helpers for processing a batch of texts as one flat array.

Throughout this module, ``offsets`` holds the ``n + 1`` boundaries of ``n`` consecutive segments of such an array.
"""

import unicodedata

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = ord(" ")

# The increment and multipliers of the SplitMix64 generator.
_GOLDEN, _MIX_1, _MIX_2 = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)
_LOW_BYTES = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix_hash(values: np.ndarray) -> np.ndarray:
    """Hash integers to well-distributed uint64 values with SplitMix64. Distinct inputs never collide."""
    mixed = values.astype(np.uint64, copy=False) + _GOLDEN
    for shift, multiplier in ((30, _MIX_1), (27, _MIX_2)):
        mixed ^= mixed >> shift
        mixed *= multiplier
    return mixed ^ (mixed >> 31)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to offsets."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    shifts = (starts + lengths - lengths.cumsum()).repeat(lengths)
    return shifts + np.arange(len(shifts))


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat bytes and offsets of a string or binary array. Nulls are treated as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array with one value per segment of ``data``."""
    byte_offsets = (offsets * data.itemsize).astype(np.int32)
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def pack_rows(matrix: np.ndarray) -> pa.Array:
    """Pack each row of a matrix into one binary value."""
    return to_binary_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def unpack_rows(values: pa.Array, dtype: type, width: int) -> np.ndarray:
    """Unpack binary values into a matrix. This is the inverse of ``pack_rows``."""
    return flatten_bytes(values)[0].view(dtype).reshape(-1, width)


def normalize_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return lowercased code points and their offsets. Anything but a letter, mark or digit becomes a space."""
    data, _ = flatten_bytes(texts)
    codes = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
    alphabet = [*range(128), *np.flatnonzero(np.bincount(codes[codes > 127])).tolist()]
    lookup_table = np.full(alphabet[-1] + 1, SPACE, "<u4")
    for code in alphabet:
        if unicodedata.category(chr(code))[0] in "LMN":
            lookup_table[code] = ord(chr(code).lower()[0])
    return lookup_table.take(codes), lengths_to_offsets(
        pc.utf8_length(texts).fill_null(0).to_numpy()
    )


def find_runs(
    mask: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the starts and ends of maximal True runs within each segment, and the offsets of each segment's runs."""
    is_boundary = np.ones(len(mask) + 1, bool)
    is_boundary[1:-1] = mask[1:] != mask[:-1]
    is_boundary[offsets] = True
    starts = np.flatnonzero(mask & is_boundary[:-1])
    return (
        starts,
        np.flatnonzero(mask & is_boundary[1:]) + 1,
        np.searchsorted(starts, offsets),
    )


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte span, reading it in 8-byte chunks."""
    chunks = np.ndarray(
        len(data) + 1,
        "<u8",
        np.concatenate([data, np.zeros(8, np.uint8)]),
        strides=(1,),
    )

    def hash_chunks(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        return mix_hash(
            (chunks[positions] & _LOW_BYTES[np.minimum(remaining, 8)])
            + remaining.astype(np.uint64) * _MIX_1
        )

    hashes = hash_chunks(starts, ends - starts)
    long_spans = np.flatnonzero(ends - starts > 8)
    extra_chunks = (ends[long_spans] - starts[long_spans] - 1) // 8
    positions = np.repeat(starts[long_spans], extra_chunks) + 8 * concat_ranges(
        1, extra_chunks
    )
    hashes[long_spans] += np.add.reduceat(
        hash_chunks(positions, np.repeat(ends[long_spans], extra_chunks) - positions),
        lengths_to_offsets(extra_chunks)[:-1],
    )
    return hashes


def hash_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Split each text on ASCII whitespace and return the word hashes with their per-text offsets."""
    starts, ends, word_offsets = find_runs(
        (data != SPACE) & ((data < 0x09) | (data > 0x0D)), offsets
    )
    return hash_spans(data, starts, ends), word_offsets


def distinct_per_segment(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate each segment, returning the values and their new offsets."""
    sorted_values = values.copy()
    for start, end in zip(offsets.tolist(), offsets[1:].tolist()):
        sorted_values[start:end].sort()
    is_first = run_start_mask(sorted_values)
    is_first[offsets[offsets < len(sorted_values)]] = True
    return sorted_values[is_first], lengths_to_offsets(is_first)[offsets]
