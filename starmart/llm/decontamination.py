"""Detect benchmark contamination in a corpus using approximate string matching with pigeonhole filtering.

An item allowed ``k`` edits is split into ``k + 1`` pieces, so every occurrence contains at least one piece unchanged.
An Aho-Corasick automaton finds all exact piece hits, and Myers' bit-parallel edit distance verifies the surrounding
text. The same principle makes verification cheap (Navarro and Baeza-Yates): some *section* of ``s`` adjacent pieces
must have fewer than ``s`` edits, and a section fits in one machine word, so all hits in a batch first go through a
vectorized prefilter.

Texts are lowercased before comparison, and each run of non-alphanumeric characters is collapsed to one space. The
corpus is never shuffled: the items are sent to the tasks in blocks of bounded size.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.arrays import (
    SPACE,
    lengths_to_offsets,
    normalize_code_points,
    concat_ranges,
)
from starmart.llm.frames import map_partitions, store, sanitize_text
from starmart.operators.columns import union_all

_SECTION_LENGTH = 40
_WORD_BITS = 63
# The section prefilter compares only the low bits of each character. Collisions can only add false positives.
_ALPHABET_SIZE = 128
_HITS_PER_CHUNK = 1 << 14
_MATCH_COLUMNS = ("doc_id", "row_hash", "item_id", "distance", "start", "end")

BitVector = int | np.ndarray


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    error_rate: float = 0.1,
    min_length: int = 20,
    block_chars: int = 2_000_000,
) -> DataFrame:
    """Return one row per document row and benchmark item (``item_id``, ``text``) found in that document's ``text``.

    An item of ``n`` characters matches if some substring is within ``floor(error_rate * n)`` edits of it. The result
    has ``doc_id``, ``item_id``, the minimum edit ``distance``, the ``start`` and ``end`` code point offsets of the
    first substring at that distance, and a ``row_hash`` that distinguishes documents with duplicate or null ids.

    Null and empty texts never match. Items that are null or shorter than ``min_length`` are skipped to avoid chance
    matches. Texts and items are never truncated, and each pass over the corpus handles about ``block_chars`` characters
    of items. Items are deduplicated, but documents are not. Null ids are passed through, other columns are ignored, and
    the result is empty if either input is empty.
    """
    if not 0 <= error_rate < 1:
        raise ValueError("error_rate must be at least 0 and below 1")
    texts = docs.select(
        F.col("doc_id").cast("bigint"),
        _row_hash().alias("row_hash"),
        sanitize_text().alias("text"),
    )
    items = benchmark.select(
        F.col("item_id").cast("bigint"), sanitize_text().alias("text")
    ).distinct()
    num_blocks = math.ceil(
        (items.agg(F.sum(F.length("text") + 1)).first()[0] or 1) / block_chars
    )
    schema = ", ".join(f"{name} bigint" for name in _MATCH_COLUMNS)
    matches = []
    for block_id in range(num_blocks):
        block = items.where(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(num_blocks)) == block_id
        ).toArrow()
        matches.append(
            store(
                map_partitions(
                    texts,
                    partial(_search_partition, block, error_rate, min_length),
                    schema,
                )
            )
        )
    return union_all(matches)


def drop_contaminated(docs: DataFrame, matches: DataFrame) -> DataFrame:
    """Drop the rows of ``docs`` that appear in the ``matches`` from ``find_contamination``, keeping all columns."""
    match_keys = matches.select(
        F.struct("doc_id", "row_hash").alias("found")
    ).distinct()
    return docs.join(
        match_keys,
        F.struct(F.col("doc_id").cast("bigint"), _row_hash()) == match_keys["found"],
        "left_anti",
    )


def edit_distances(
    match_masks: Iterable[BitVector], pattern_length: BitVector
) -> Iterator[BitVector]:
    """Yield, for each text character, the minimum edit distance from a pattern to a substring ending there (Myers).

    ``match_masks`` holds one bitmask per text character, marking the pattern positions equal to it. Masks are
    arbitrary-precision integers for a single pattern, or arrays of unsigned words for many patterns and texts at once.
    """
    full_mask = (1 << pattern_length) - 1
    last_bit = pattern_length - 1
    vertical_pos = full_mask
    vertical_neg = 0
    distance = pattern_length
    for match_mask in match_masks:
        diagonal_zero = (
            (((match_mask & vertical_pos) + vertical_pos) ^ vertical_pos)
            | match_mask
            | vertical_neg
        )
        horizontal_pos = vertical_neg | ~(diagonal_zero | vertical_pos)
        horizontal_neg = vertical_pos & diagonal_zero
        distance = (
            distance
            + (horizontal_pos >> last_bit & 1)
            - (horizontal_neg >> last_bit & 1)
        )
        vertical_pos = (
            horizontal_neg << 1 | ~(diagonal_zero | horizontal_pos << 1)
        ) & full_mask
        vertical_neg = horizontal_pos << 1 & diagonal_zero & full_mask
        yield distance


def find_closest_substring(pattern: str, text: str) -> tuple[int, int, int]:
    """Return the edit distance, start and end of the first substring of ``text`` that is closest to ``pattern``."""
    if (start := text.find(pattern)) >= 0:
        return 0, start, start + len(pattern)
    distances = _distances_by_end(pattern, text)
    end = distances.index(min_distance := min(distances))
    return (
        min_distance,
        end - _distances_by_end(pattern[::-1], text[:end][::-1]).index(min_distance),
        end,
    )


class _PieceIndex:
    """Search index over the pieces and sections of a block of benchmark items."""

    def __init__(self, patterns: list[str], error_rate: float):
        self.patterns = patterns
        self.budgets = [int(error_rate * len(pattern) + 1e-9) for pattern in patterns]
        sections, postings = [], defaultdict(list)
        for item, (pattern, max_edits) in enumerate(zip(patterns, self.budgets)):
            piece_offsets = [
                len(pattern) * piece // (max_edits + 1)
                for piece in range(max_edits + 2)
            ]
            num_sections = min(max_edits + 1, math.ceil(len(pattern) / _SECTION_LENGTH))
            for section in range(num_sections):
                offsets = piece_offsets[
                    (max_edits + 1)
                    * section
                    // num_sections : (max_edits + 1)
                    * (section + 1)
                    // num_sections
                    + 1
                ]
                for start, end in zip(offsets, offsets[1:]):
                    postings[pattern[start:end]].append(
                        (len(sections), end - offsets[0])
                    )
                sections.append(
                    (
                        item,
                        offsets[0],
                        min(offsets[-1] - offsets[0], _WORD_BITS),
                        len(offsets) - 2,
                    )
                )
        self._items, self._offsets, self._lengths, self._allowed = np.array(sections).T
        self._use_sections, self._use_ends = np.array(
            list(chain.from_iterable(postings.values()))
        ).T
        self._use_bounds = lengths_to_offsets(
            [len(posting_list) for posting_list in postings.values()]
        )
        self._masks = self._section_masks()
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for piece_id, piece in enumerate(postings):
            self._automaton.add_word(piece, piece_id)
        self._automaton.make_automaton()

    def candidates(self, text: str) -> Iterator[tuple[int, int, int]]:
        """Yield (item index, estimated item start, hit position) for each hit that passes the section prefilter."""
        hit_ends, piece_ids = (
            np.fromiter(chain.from_iterable(self._automaton.iter(text)), np.int64)
            .reshape(-1, 2)
            .T
        )
        symbols = _encode_symbols(text)
        counts = self._use_bounds[piece_ids + 1] - self._use_bounds[piece_ids]
        split_points = np.flatnonzero(np.diff(np.cumsum(counts) // _HITS_PER_CHUNK)) + 1
        for hits in filter(len, np.split(np.arange(len(piece_ids)), split_points)):
            postings = concat_ranges(self._use_bounds[piece_ids[hits]], counts[hits])
            positions = np.repeat(hit_ends[hits], counts[hits])
            sections = self._use_sections[postings]
            starts = positions + 1 - self._use_ends[postings]
            is_close = self._are_close(sections, starts, symbols)
            sections = sections[is_close]
            starts = starts[is_close]
            positions = positions[is_close]
            yield from zip(
                self._items[sections].tolist(),
                (starts - self._offsets[sections]).tolist(),
                positions.tolist(),
            )

    def _are_close(
        self, sections: np.ndarray, starts: np.ndarray, symbols: np.ndarray
    ) -> np.ndarray:
        lengths = self._lengths[sections]
        max_edits = self._allowed[sections]
        steps = range((lengths + 2 * max_edits).max())
        match_masks = (
            self._masks[sections, symbols.take(starts - max_edits + step, mode="clip")]
            for step in steps
        )
        return (
            reduce(np.minimum, edit_distances(match_masks, lengths.astype(np.uint64)))
            <= max_edits
        )

    def _section_masks(self) -> np.ndarray:
        starts = (
            lengths_to_offsets([len(pattern) for pattern in self.patterns])[self._items]
            + self._offsets
        )
        symbols = _encode_symbols("".join(self.patterns))
        masks = np.zeros((len(starts), _ALPHABET_SIZE), np.uint64)
        for position in range(_WORD_BITS):
            sections = np.flatnonzero(self._lengths > position)
            masks[sections, symbols[starts[sections] + position]] |= np.uint64(
                1 << position
            )
        return masks


def _search_partition(
    items: pa.Table,
    error_rate: float,
    min_length: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[dict]:
    normalized, offsets, _ = _normalize_texts(items["text"].combine_chunks())
    patterns = [
        normalized[start:end].strip() for start, end in zip(offsets, offsets[1:])
    ]
    valid_indices = [
        i for i, pattern in enumerate(patterns) if len(pattern) >= max(min_length, 1)
    ]
    if not valid_indices:
        return
    index = _PieceIndex([patterns[i] for i in valid_indices], error_rate)
    item_ids = items["item_id"].combine_chunks().take(valid_indices)
    for batch in batches:
        if matches := list(_find_matches(index, batch["text"])):
            row_indices, item_indices, *value_columns = np.array(matches).T
            key_columns = [
                batch["doc_id"].take(row_indices),
                batch["row_hash"].take(row_indices),
                item_ids.take(item_indices),
            ]
            yield dict(zip(_MATCH_COLUMNS, [*key_columns, *value_columns]))


def _find_matches(
    index: _PieceIndex, texts: pa.Array
) -> Iterator[tuple[int, int, int, int, int]]:
    """Yield (row index, item index, distance, start, end) for each match in a batch."""
    normalized, offsets, source_positions = _normalize_texts(texts)
    candidate_starts = defaultdict(set)
    for item, start, hit in index.candidates(normalized):
        candidate_starts[offsets.searchsorted(hit, "right") - 1, item].add(start)
    for (row, item), starts in candidate_starts.items():
        pattern, max_edits = index.patterns[item], index.budgets[item]
        alignments = []
        for low, high in _merge_overlapping_windows(
            (start - max_edits, start + len(pattern) + max_edits)
            for start in sorted(starts)
        ):
            low = max(low, offsets[row])
            high = min(high, offsets[row + 1])
            distance, start, end = find_closest_substring(pattern, normalized[low:high])
            alignments.append((distance, low + start, low + end))
        distance, start, end = min(alignments)
        if distance <= max_edits:
            doc_start = source_positions[offsets[row]]
            yield row, item, distance, source_positions[
                start
            ] - doc_start, source_positions[end - 1] + 1 - doc_start


def _normalize_texts(texts: pa.Array) -> tuple[str, np.ndarray, np.ndarray]:
    """Return the normalized texts as one string, their offsets, and the original position of each character."""
    codes, offsets = normalize_code_points(texts)
    keep_mask = codes != SPACE
    keep_mask[1:] |= codes[:-1] != SPACE
    keep_mask[offsets[offsets < len(codes)]] = True
    source_positions = np.flatnonzero(keep_mask)
    return (
        codes[source_positions].tobytes().decode("utf-32-le"),
        source_positions.searchsorted(offsets),
        source_positions,
    )


def _encode_symbols(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4") & (_ALPHABET_SIZE - 1)


def _distances_by_end(pattern: str, text: str) -> list[int]:
    char_masks = defaultdict(int)
    for position, character in enumerate(pattern):
        char_masks[character] |= 1 << position
    return [
        len(pattern),
        *edit_distances((char_masks[character] for character in text), len(pattern)),
    ]


def _merge_overlapping_windows(windows: Iterable[tuple[int, int]]) -> list[list[int]]:
    """Merge overlapping windows. The input windows must be of equal length and sorted in ascending order."""
    merged = []
    for low, high in windows:
        if merged and low <= merged[-1][1]:
            merged[-1][1] = high
        else:
            merged.append([low, high])
    return merged


def _row_hash() -> Column:
    return F.xxhash64(sanitize_text())
