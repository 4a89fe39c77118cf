import random

import numpy as np
import pyarrow as pa
import pytest
from numpy.lib.stride_tricks import sliding_window_view

from tallyhouse.llm.alignment import compare_segments
from tallyhouse.llm.compact_windows import runs
from tallyhouse.llm.repetition import Passage, PassageDedupConfig, hashed_words


def generate_edited_pair(rng):
    """Return two texts sharing an edited passage, and its approximate shift. Small vocabularies repeat shingles."""
    vocab_size = rng.choice([2, 5, 30, 1000])

    def sample_words(min_words, max_words):
        return [
            str(rng.randrange(vocab_size))
            for _ in range(rng.randint(min_words, max_words))
        ]

    passage = sample_words(55, 150)
    left_prefix = sample_words(0, 8)
    right_prefix = sample_words(0, 8)
    edited = list(passage)
    for _ in range(rng.randrange(4)):
        index = rng.randrange(len(edited))
        edited[index : index + rng.randrange(2)] = sample_words(0, 1)
    shift = len(right_prefix) - len(left_prefix) + rng.randint(-3, 3)
    return (
        " ".join(left_prefix + passage + sample_words(0, 8)),
        " ".join(right_prefix + edited + sample_words(0, 8)),
        shift,
    )


def align_brute_force(left, right, shift, rule):
    left_windows, right_windows = (
        np.sort(sliding_window_view(text.shingles, rule.width)).tolist()
        for text in (left, right)
    )
    if 100 * np.isin(left.shingles, right.shingles).sum() < rule.percent * rule.width:
        return [], []
    aligned = (
        set(right_windows[min(max(start + shift, 0), len(right_windows) - 1)])
        for start in range(len(left_windows))
    )
    is_similar = [
        a in right_windows or 100 * len(b & set(a)) >= rule.percent * len(b | set(a))
        for a, b in zip(left_windows, aligned)
    ]
    similar_runs = [
        (*run, *rule.common_span(left, *run, right))
        for run in runs(np.array(is_similar))
    ]
    return [
        start for start, window in enumerate(left_windows) if window in right_windows
    ], similar_runs


@pytest.mark.parametrize(
    "rule",
    [PassageDedupConfig(), PassageDedupConfig(words=12, shingle_words=2, percent=60)],
)
def test_batched_segment_comparison_matches_brute_force(rule):
    rng = random.Random(0)
    *sides, shifts = zip(*(generate_edited_pair(rng) for _ in range(200)))
    words, shingles = (
        [hash_fn(pa.array(side)) for side in sides]
        for hash_fn in (hashed_words, rule.shingles)
    )
    expected_exact, expected_runs = [], []
    for row, shift in enumerate(shifts):
        left, right = (
            Passage(words[side].row(row), shingles[side].row(row)) for side in (0, 1)
        )
        exact_starts, similar_runs = align_brute_force(left, right, shift, rule)
        expected_exact += [[row, start] for start in exact_starts]
        expected_runs += [[row, *run] for run in similar_runs]
    actual = compare_segments(*words, np.array(shifts), rule)
    assert len(expected_runs) > 200 and (
        actual.equal.T.tolist(),
        actual.found.T.tolist(),
    ) == (expected_exact, expected_runs)
