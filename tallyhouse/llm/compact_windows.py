"""Compact windows (Peng, Wang and Deng, 2023): all of a text's windows, grouped by their min-hash.

A window is a fixed-length sequence of shingles, identified by its start position. The root of a text's Cartesian tree
is the shingle with the lowest hash, and therefore the min-hash of every window containing it; the segments to its left
and right form the subtrees. Only nodes whose segment fits a full window are needed, which gives about
2n / (width + 1) nodes for n shingles.
"""

from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tallyhouse.llm.words import Ragged, permute_uint64

# Multiplying by this odd number modulo 2^32 is an invertible position hash. It keeps trees over equal shingles shallow.
_HASH_MULTIPLIER = 0x9E3779B1
_HASH_MULTIPLIER_INVERSE = pow(_HASH_MULTIPLIER, -1, 2**32)
_LOW_32_MASK = np.uint64(2**32 - 1)
_WINDOW_BATCH_SIZE = 4096


@dataclass(frozen=True)
class CartesianNodes:
    """The shingle at ``centre`` is the min-hash of windows ``first`` through ``last``. Positions are batch-relative."""

    centre: np.ndarray
    first: np.ndarray
    last: np.ndarray


def build_cartesian_nodes(shingles: Ragged, width: int, seed: int) -> CartesianNodes:
    """Build the Cartesian tree nodes of all texts for one hash function, top-down and level by level.

    Ties between equal shingles are broken using their position in the text, so a tree does not depend on the rest of
    the batch.
    """
    position_hashes = (
        shingles.places().view(np.uint64) * np.uint64(_HASH_MULTIPLIER) & _LOW_32_MASK
    )
    keys = np.append(
        permute_uint64(shingles.values, seed) & ~_LOW_32_MASK | position_hashes,
        np.uint64(0),
    )
    segments = np.column_stack([shingles.offsets[:-1], shingles.offsets[1:]])
    levels = [np.empty((3, 0), np.int64)]
    while len(segments := segments[segments[:, 1] - segments[:, 0] >= width]):
        min_keys = np.minimum.reduceat(keys[: segments[-1, 1] + 1], segments.ravel())[
            ::2
        ]
        (start, end), centre = segments.T, (
            min_keys * np.uint64(_HASH_MULTIPLIER_INVERSE) & _LOW_32_MASK
        ).astype(np.int64)
        centre += shingles.offsets[
            np.searchsorted(shingles.offsets, start, "right") - 1
        ]
        levels.append(
            [
                centre,
                np.maximum(start, centre - width + 1),
                np.minimum(centre, end - width),
            ]
        )
        segments = np.column_stack([start, centre, centre + 1, end]).reshape(-1, 2)
    nodes = np.hstack(levels)
    return CartesianNodes(*nodes[:, np.argsort(nodes[0])])


def count_interval_coverage(
    starts: np.ndarray, ends: np.ndarray, min_length: int = 0
) -> np.ndarray:
    """Count the closed intervals covering each position from 0. The result has at least ``min_length`` entries."""
    size = max(ends.max(initial=0) + 2, min_length)
    return np.cumsum(
        np.bincount(starts, minlength=size) - np.bincount(ends + 1, minlength=size)
    )


def spread(starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Explode intervals into parallel arrays of interval indices and positions."""
    interval_ids = np.repeat(np.arange(len(lengths)), lengths)
    return interval_ids, np.arange(len(interval_ids)) + np.repeat(
        starts + lengths - np.cumsum(lengths), lengths
    )


def runs(mask: np.ndarray) -> list[tuple[int, int]]:
    """Return the first and last position of each run of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return list(zip(edges[::2].tolist(), (edges[1::2] - 1).tolist()))


def window_digests(shingles: np.ndarray, width: int) -> np.ndarray:
    """Return an order-independent hash of each window's shingles."""
    prefix_sums = np.cumsum(np.insert(shingles, 0, 0))
    return prefix_sums[width:] - prefix_sums[:-width]


def meets_jaccard_threshold(
    left: np.ndarray,
    left_starts: np.ndarray,
    right: np.ndarray,
    right_starts: np.ndarray,
    width: int,
    threshold_pct: int,
) -> np.ndarray:
    """Return whether the shingle sets of each window pair have a Jaccard similarity of at least ``threshold_pct``."""

    def count_distinct(windows: np.ndarray) -> np.ndarray:
        return 1 + np.count_nonzero(np.diff(np.sort(windows)), axis=1)

    is_similar = np.zeros(len(left_starts), bool)
    for offset in range(0, len(left_starts), _WINDOW_BATCH_SIZE):
        batch = slice(offset, offset + _WINDOW_BATCH_SIZE)
        left_windows = sliding_window_view(left, width)[left_starts[batch]]
        right_windows = sliding_window_view(right, width)[right_starts[batch]]
        union_size = count_distinct(np.hstack([left_windows, right_windows]))
        is_similar[batch] = (
            100
            * (
                count_distinct(left_windows)
                + count_distinct(right_windows)
                - union_size
            )
            >= threshold_pct * union_size
        )
    return is_similar
