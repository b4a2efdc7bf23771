"""Non-recursive suffix array construction by grouping (Baier, "Linear-time Suffix Sorting: A New Approach").

Suffixes are initially grouped by their first symbol. The groups are processed in descending order, and each extends the
common prefix of the suffixes referenced by its previous-smaller pointers, which splits their groups. After this pass,
each group holds the suffixes that share their longest Lyndon prefix. An ascending pass then induces the order within
each group.

Both passes are sequential within a text, so they are vectorized across texts, advancing each by one step per iteration.
"""

import numpy as np

from starmart.llm.arrays import (
    lengths_to_offsets,
    run_start_mask,
    offsets_to_segment_ids,
    concat_ranges,
)


def build_suffix_arrays(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the concatenated suffix arrays of all texts, as byte positions in ``data``."""
    # Pad each text with two sentinels that sort below all bytes, so its first suffix is the smallest and its last is next.
    padded_offsets = offsets + 2 * np.arange(len(offsets))
    text_ids = offsets_to_segment_ids(padded_offsets)
    symbols = np.zeros(padded_offsets[-1], np.int64)
    symbols[padded_offsets[1:] - 1] = 1
    symbols[concat_ranges(padded_offsets[:-1] + 1, np.diff(offsets))] = (
        data.astype(np.int64) + 2
    )
    groups = _SuffixGroups(text_ids << 9 | symbols)
    next_smaller = _form_lyndon_groups(groups, padded_offsets)
    order = _induce_suffix_order(groups.start_of, next_smaller, padded_offsets)
    return (order - 2 * text_ids - 1)[
        concat_ranges(padded_offsets[:-1] + 2, np.diff(offsets))
    ]


class _SuffixGroups:
    """Ordered groups of suffixes. Each group is a range of slots in ``members``, identified by its first slot."""

    def __init__(self, keys: np.ndarray):
        positions = np.arange(len(keys))
        self.members = np.sort(keys << 32 | positions) & 0xFFFFFFFF
        starts, sizes = _find_equal_runs(keys[self.members])
        self.slot_of, self.start_of, self._end = (
            np.empty(len(keys), np.int64) for _ in range(3)
        )
        self.slot_of[self.members] = positions
        self.start_of[self.members] = starts.repeat(sizes)
        self._end[starts] = starts + sizes

    def split_off(self, suffixes: np.ndarray, ranks: np.ndarray) -> None:
        """Move the suffixes to the end of their groups and split them into one new group per rank."""
        keys = self.start_of[suffixes] << 32 | ranks
        order = keys.argsort()
        suffixes, keys = suffixes[order], keys[order]
        old_groups = keys >> 32
        run_starts, moved_counts = _find_equal_runs(old_groups)
        self._end[old_groups[run_starts]] -= moved_counts
        split_points = self._end[old_groups]
        slots = split_points + np.arange(len(keys)) - run_starts.repeat(moved_counts)

        self.start_of[suffixes] = -1
        vacated = self.slot_of[suffixes]
        displaced = self.members[slots]
        vacated = vacated[vacated < split_points]
        displaced = displaced[self.start_of[displaced] >= 0]
        self.members[vacated], self.slot_of[displaced] = displaced, vacated
        self.members[slots], self.slot_of[suffixes] = suffixes, slots

        run_starts, sizes = _find_equal_runs(keys)
        starts = slots[run_starts]
        self.start_of[suffixes] = starts.repeat(sizes)
        self._end[starts] = starts + sizes


def _form_lyndon_groups(groups: _SuffixGroups, offsets: np.ndarray) -> np.ndarray:
    """Refine each text's groups in descending order and return the end of each suffix's longest Lyndon prefix.

    Unvisited suffixes form a linked list. By the time a group is visited, all greater groups have been unlinked, so a
    member's nearest list neighbours outside its group are its previous and next smaller suffixes.
    """
    prev_links = np.arange(offsets[-1]) - 1
    next_links = np.arange(offsets[-1]) + 1
    lower_bound = offsets[:-1] + 2
    cursor = offsets[1:]
    while (is_active := cursor > lower_bound).any():
        lower_bound = lower_bound[is_active]
        end = cursor[is_active]
        cursor = groups.start_of[groups.members[end - 1]]
        members = np.sort(groups.members[concat_ranges(cursor, end - cursor)])
        # Members adjacent in the list repeat the same Lyndon word and share their previous smaller suffix.
        predecessors = prev_links[members]
        run_starts, run_lengths = _runs_from_start_mask(
            np.append(True, predecessors[1:] != members[:-1])
        )
        prev_smaller = predecessors[run_starts]
        next_smaller = next_links[members[run_starts + run_lengths - 1]]
        next_links[prev_smaller], prev_links[next_smaller] = next_smaller, prev_smaller
        groups.split_off(prev_smaller, run_lengths)
    return next_links


def _induce_suffix_order(
    group_starts: np.ndarray, next_smaller: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Induce the sorted order of the suffixes within each group.

    Members of a group differ only after their Lyndon prefix, so they are ordered by the suffixes that follow it.
    """
    text_positions = concat_ranges(offsets[:-1] + 1, np.diff(offsets) - 2)
    dependents = (
        np.sort(next_smaller[text_positions] << 32 | text_positions) & 0xFFFFFFFF
    )
    dependent_counts = np.bincount(
        next_smaller[text_positions], minlength=len(group_starts)
    )
    dependent_offsets = lengths_to_offsets(dependent_counts)
    free_slot = np.arange(len(group_starts))
    order = np.zeros(len(group_starts), np.int64)
    slot, end = offsets[:-1] + 1, offsets[1:]
    order[slot] = end - 1
    while len(slot):
        current = order[slot]
        induced = dependents[
            concat_ranges(dependent_offsets[current], dependent_counts[current])
        ]
        groups = group_starts[induced]
        order[free_slot[groups]] = induced
        free_slot[groups] += 1
        is_active = slot + 1 < end
        slot, end = slot[is_active] + 1, end[is_active]
    return order


def _find_equal_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal values."""
    return _runs_from_start_mask(run_start_mask(values))


def _runs_from_start_mask(is_run_start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    boundaries = np.append(is_run_start, True).nonzero()[0]
    return boundaries[:-1], boundaries[1:] - boundaries[:-1]
