"""Matching criteria for duplicate word windows and boundary alignment for duplicate passages."""

from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyhouse.llm.words import Ragged, Words, shingles


class Passage(NamedTuple):
    """Word hashes and shingle hashes for a span of consecutive words."""

    words: np.ndarray
    shingles: np.ndarray

    def reversed(self) -> "Passage":
        return Passage(self.words[::-1], self.shingles[::-1])


@dataclass(frozen=True)
class PassageDedupConfig:
    """Settings for passage deduplication.

    A window of ``words`` words is a duplicate if its shingles are at least ``percent`` percent similar to those of a
    window in an earlier document.

    A pair becomes a candidate for verification if at least ``enough`` of its ``hashes`` MinHash values match. The
    defaults give 98% recall at exactly 80% similarity, and a longer passage has that chance in each of its windows.
    """

    words: int = 50
    shingle_words: int = 5
    percent: int = 80
    hashes: int = 6
    enough: int = 3

    @property
    def width(self) -> int:
        """The number of shingles in a window."""
        return self.words - self.shingle_words + 1

    def shingles(self, texts: pa.Array) -> Ragged:
        return shingles(hashed_words(texts), self.shingle_words)

    def common_span(
        self, passage: Passage, first: int, last: int, other: Passage
    ) -> tuple[int, int]:
        """Return the inclusive word index range that windows ``first`` through ``last`` share with ``other``."""
        span = Passage(
            passage.words[first : last + self.words],
            passage.shingles[first : last + self.width],
        )
        return first + _count_leading_unmatched_words(
            span, other
        ), last + self.words - 1 - _count_leading_unmatched_words(
            span.reversed(), other.reversed()
        )


def hashed_words(texts: pa.Array) -> Ragged:
    return Words.of(pc.ascii_lower(texts)).hashed()


def _count_leading_unmatched_words(passage: Passage, other: Passage) -> int:
    """Count the words in ``passage`` before its first match with ``other``. The passages must share a shingle.

    The passages are aligned on the first shared shingle. An earlier word matches if ``other`` has it at the same offset.
    To allow for insertions and deletions, it also matches if the bigram it starts occurs nearby in ``other``. A bigram
    is required because a frequent word alone could occur nearby by chance.
    """
    anchor = next(
        i for i, shingle in enumerate(passage.shingles) if shingle in other.shingles
    )
    other_anchor = int(np.argmax(other.shingles == passage.shingles[anchor]))
    words = passage.words[: anchor + 1].tolist()
    other_words = other.words[
        max(other_anchor - 2 * anchor, 0) : other_anchor + 1
    ].tolist()
    aligned = ([None] * anchor + other_words)[-len(words) :]
    other_bigrams = set(pairwise(other_words))
    matches = (
        i
        for i, bigram in enumerate(pairwise(words))
        if bigram[0] == aligned[i] or bigram in other_bigrams
    )
    return next(matches, anchor)
