"""Batched sliding-window comparison of text segments against aligned excerpts of other texts."""

from typing import NamedTuple

import numpy as np

from tallyhouse.llm.compact_windows import (
    meets_jaccard_threshold,
    count_interval_coverage,
    spread,
    window_digests,
)
from tallyhouse.llm.repetition import PassageDedupConfig
from tallyhouse.llm.shared_keys import is_new
from tallyhouse.llm.words import Ragged, permute_uint64, shingles


class Comparison(NamedTuple):
    """Columnar match results, with positions relative to each segment.

    ``equal`` holds exact matches as (segment, window). ``found`` holds runs of similar windows as
    (segment, first window, last window, first word, last word).
    """

    equal: np.ndarray
    found: np.ndarray


class _Occurrences:
    """Index of each row's shingle positions, relative to the start of the batch."""

    def __init__(self, rows: Ragged):
        keys = rows.values + np.repeat(_row_salts(len(rows)), rows.lengths())
        self.order = np.argsort(keys)
        self.keys = keys[self.order]
        is_group_start = is_new(self.keys)
        duplicates = np.flatnonzero(~is_group_start)
        group_starts = self.keys.searchsorted(self.keys[duplicates])
        self.first, self.last = self.order.copy(), self.order.copy()
        np.minimum.at(self.first, group_starts, self.order[duplicates])
        np.maximum.at(self.last, group_starts, self.order[duplicates])
        self.recurs = np.zeros(len(keys), bool)
        self.recurs[self.order[duplicates]] = self.recurs[self.order[group_starts]] = (
            True
        )

    def entries_in(self, other: "_Occurrences") -> np.ndarray:
        """Return each shingle's index into ``other.first`` and ``other.last``, or -1 if it has no match."""
        indices = other.keys.searchsorted(self.keys)
        entries = np.empty(len(self.keys), np.int64)
        entries[self.order] = np.where(
            other.keys.take(indices, mode="clip") == self.keys, indices, -1
        )
        return entries


def compare_segments(
    left: Ragged, right: Ragged, shifts: np.ndarray, rule: PassageDedupConfig
) -> Comparison:
    """Find the windows of each segment in ``left`` that match the corresponding excerpt in ``right``.

    A window matches if it occurs anywhere in the excerpt, or is similar to the excerpt's window at an offset of
    ``shifts`` words. Both inputs hold word hashes, and every row must contain at least one full window.
    """
    if not len(left):
        return Comparison(np.empty((2, 0), np.int64), np.empty((5, 0), np.int64))
    width = rule.width
    left_shingles = shingles(left, rule.shingle_words)
    right_shingles = shingles(right, rule.shingle_words)
    left_index = _Occurrences(left_shingles)
    right_index = _Occurrences(right_shingles)
    entries = left_index.entries_in(right_index)
    shared = np.flatnonzero(entries >= 0)
    shared_counts = np.diff(shared.searchsorted(left_shingles.offsets))

    # Segments that share too few shingles with their excerpt are deferred to the search over all candidates.
    has_min_overlap = 100 * shared_counts >= rule.percent * width
    rows, windows = spread(
        np.zeros(len(left_shingles), np.int64),
        (left_shingles.lengths() - width + 1) * has_min_overlap,
    )
    starts = left_shingles.offsets[rows] + windows
    aligned_starts = right_shingles.offsets[rows] + np.clip(
        windows + shifts[rows], 0, (right_shingles.lengths() - width)[rows]
    )

    overlaps = _count_window_overlaps(
        left_shingles,
        right_shingles,
        shared_counts,
        shared,
        right_index.first[entries[shared]],
        shifts,
        width,
    )[starts]
    is_similar = 100 * overlaps >= rule.percent * (2 * width - overlaps)
    # Repeated shingles can make a window's set smaller than its width, so these windows need a full set comparison.
    to_verify = np.flatnonzero(
        _count_flags_per_window(left_index.recurs, starts, width)
        + _count_flags_per_window(right_index.recurs, aligned_starts, width)
    )
    is_exact = _has_exact_match(
        left_shingles,
        right_shingles,
        rows,
        starts,
        aligned_starts,
        _count_flags_per_window(entries >= 0, starts, width) == width,
        width,
    )
    to_verify = to_verify[~is_exact[to_verify]]
    is_similar[to_verify] = meets_jaccard_threshold(
        left_shingles.values,
        starts[to_verify],
        right_shingles.values,
        aligned_starts[to_verify],
        width,
        rule.percent,
    )

    matches = np.flatnonzero(is_similar | is_exact)
    is_run_start = is_new(starts[matches] + rows[matches] - np.arange(len(matches)))
    first = matches[is_run_start]
    last = matches[np.roll(is_run_start, -1)]
    run_rows = rows[first]
    extra_words = rule.shingle_words - 1
    first_shared = shared[shared.searchsorted(starts[first])]
    last_shared = shared[shared.searchsorted(starts[last] + width) - 1]
    trim_start = _count_words_to_trim(
        left,
        right,
        run_rows,
        first_shared - starts[first],
        first_shared + run_rows * extra_words,
        right_index.first[entries[first_shared]] + run_rows * extra_words,
        1,
    )
    end_anchors = (
        position + (run_rows + 1) * extra_words
        for position in (last_shared, right_index.last[entries[last_shared]])
    )
    trim_end = _count_words_to_trim(
        left, right, run_rows, starts[last] + width - 1 - last_shared, *end_anchors, -1
    )
    match_runs = [
        run_rows,
        windows[first],
        windows[last],
        windows[first] + trim_start,
        windows[last] + rule.words - 1 - trim_end,
    ]
    return Comparison(
        np.array([rows[is_exact], windows[is_exact]]), np.array(match_runs)
    )


def _row_salts(num_rows: int) -> np.ndarray:
    """Return one salt per row, used to distinguish equal hashes in different rows."""
    return permute_uint64(np.arange(num_rows, dtype=np.uint64))


def _count_flags_per_window(
    flags: np.ndarray, starts: np.ndarray, width: int
) -> np.ndarray:
    return window_digests(flags, width)[starts]


def _count_window_overlaps(
    left: Ragged,
    right: Ragged,
    shared_counts: np.ndarray,
    left_pos: np.ndarray,
    right_pos: np.ndarray,
    shifts: np.ndarray,
    width: int,
) -> np.ndarray:
    """Count the shingles that each left window shares with its aligned right window.

    Each row has ``shared_counts`` shared shingles, at positions ``left_pos`` and ``right_pos``. Each shingle counts
    toward a contiguous interval of windows.
    """
    per_row = (
        left.offsets[:-1],
        left.offsets[1:] - width,
        right.offsets[:-1],
        right.offsets[1:] - width,
        shifts,
    )
    left_start, left_end, right_start, right_end, shift = (
        np.repeat(values, shared_counts) for values in per_row
    )
    aligned_pos = right_pos - right_start - shift + left_start
    # Alignments that fall outside the excerpt are clamped to its first or last window.
    first = np.maximum(
        np.where(
            right_pos - width < right_start, left_pos, np.maximum(left_pos, aligned_pos)
        )
        - width
        + 1,
        left_start,
    )
    last = np.minimum(
        np.where(right_pos >= right_end, left_pos, np.minimum(left_pos, aligned_pos)),
        left_end,
    )
    return count_interval_coverage(
        first[first <= last], last[first <= last], len(left.values)
    )


def _has_exact_match(
    left: Ragged,
    right: Ragged,
    rows: np.ndarray,
    starts: np.ndarray,
    aligned_starts: np.ndarray,
    all_shared: np.ndarray,
    width: int,
) -> np.ndarray:
    """Return whether each window has an exact match in its excerpt.

    Unaligned positions are searched only for windows whose shingles all occur in the excerpt (``all_shared``).
    """
    left_digests = window_digests(left.values, width)[starts]
    right_digests = window_digests(right.values, width)
    is_exact = left_digests == right_digests[aligned_starts]
    if len(candidates := np.flatnonzero(all_shared & ~is_exact)):
        candidate_rows = np.unique(rows[candidates])
        salts = _row_salts(len(left))
        row_indices, positions = spread(
            right.offsets[candidate_rows], right.lengths()[candidate_rows] - width + 1
        )
        right_keys = np.sort(
            right_digests[positions] + salts[candidate_rows[row_indices]]
        )
        left_keys = left_digests[candidates] + salts[rows[candidates]]
        is_exact[candidates] = (
            right_keys.take(right_keys.searchsorted(left_keys), mode="clip")
            == left_keys
        )
    return is_exact


def _count_words_to_trim(
    left: Ragged,
    right: Ragged,
    rows: np.ndarray,
    gaps: np.ndarray,
    left_anchors: np.ndarray,
    right_anchors: np.ndarray,
    step: int,
) -> np.ndarray:
    """Count the words that ``Repetition.common_span`` trims from one end of each run, scanning in direction ``step``.

    The first shared shingle starts ``gaps`` words into the run, at word positions ``left_anchors`` and
    ``right_anchors``.
    """
    max_lookback = (
        right_anchors - right.offsets[rows]
        if step > 0
        else right.offsets[rows + 1] - 1 - right_anchors
    )
    run_ids, lookback = spread(np.ones(len(gaps), np.int64), gaps)
    gap_pos = left_anchors[run_ids] - step * lookback
    is_shared = (lookback <= max_lookback[run_ids]) & (
        left.values[gap_pos]
        == right.values.take(right_anchors[run_ids] - step * lookback, mode="clip")
    )
    candidates, right_lookback = spread(
        np.ones(len(run_ids), np.int64), np.minimum(2 * gaps, max_lookback)[run_ids]
    )
    left_pos = gap_pos[candidates]
    right_pos = right_anchors[run_ids[candidates]] - step * right_lookback
    is_bigram_match = (left.values[left_pos] == right.values[right_pos]) & (
        left.values[left_pos + step] == right.values[right_pos + step]
    )
    is_shared[candidates[is_bigram_match]] = True
    extension_lengths = np.zeros(len(gaps), np.int64)
    np.maximum.at(extension_lengths, run_ids[is_shared], lookback[is_shared])
    return gaps - extension_lengths
