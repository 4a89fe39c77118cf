"""Tokenize batches of texts into words, shingles and character n-grams, stored as flat arrays.

Words are delimited by ASCII whitespace: the space and U+0009 to U+000D.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SPACE = ord(" ")

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN, _FIRST, _SECOND = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)


@dataclass(frozen=True)
class Ragged:
    """An array of variable-length rows: row i is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths: Sequence[int]) -> "Ragged":
        return cls(values, np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]))

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def row(self, number: int) -> np.ndarray:
        return self.values[self.offsets[number] : self.offsets[number + 1]]

    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths())

    def places(self) -> np.ndarray:
        """Return the position of each value within its row."""
        return np.arange(len(self.values)) - np.repeat(
            self.offsets[:-1], self.lengths()
        )

    def where(self, mask: np.ndarray) -> "Ragged":
        dropped = np.flatnonzero(~mask)
        return Ragged(
            self.values[mask], self.offsets - np.searchsorted(dropped, self.offsets)
        )

    def concatenated(self, rows: np.ndarray) -> np.ndarray:
        """Concatenate the values of the given rows."""
        lengths = self.offsets[rows + 1] - self.offsets[rows]
        shifts = self.offsets[rows + 1] - np.cumsum(lengths)
        return self.values[np.arange(lengths.sum()) + np.repeat(shifts, lengths)]

    def reduce(self, operation: np.ufunc, values: np.ndarray) -> np.ndarray:
        """Reduce ``values``, which must be aligned with ``self.values``, per row. Empty rows yield 0."""
        non_empty = self.lengths() > 0
        result = np.zeros(len(self), values.dtype)
        result[non_empty] = operation.reduceat(values, self.offsets[:-1][non_empty])
        return result

    def dot(self, weights: np.ndarray) -> np.ndarray:
        """Treat the values as column indices of a sparse count matrix and multiply it by the ``weights`` vector."""
        return self.reduce(np.add, weights.take(self.values)).astype(np.float64)

    def to_arrow(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(self.offsets.astype(np.int32), self.values)


@dataclass(frozen=True)
class Words:
    """A batch of texts dictionary-encoded as word ids, so each distinct word is processed once per batch."""

    vocabulary: pa.Array
    texts: Ragged

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Tokenize and dictionary-encode the texts. A null text has no words."""
        word_lists = pc.ascii_split_whitespace(texts.fill_null(""))
        words = word_lists.flatten()
        encoded = words.dictionary_encode()
        word_ids = Ragged.of_lengths(
            encoded.indices.to_numpy(), word_lists.value_lengths().to_numpy()
        )
        return cls(
            encoded.dictionary, word_ids.where(pc.binary_length(words).to_numpy() > 0)
        )

    def vocabulary_hashes(self) -> np.ndarray:
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, self._spellings()),
            np.uint64,
            len(self.vocabulary),
        )

    def hashed(self) -> Ragged:
        """Return the 64-bit word hashes of each text."""
        return Ragged(self.vocabulary_hashes()[self.texts.values], self.texts.offsets)

    def spelled(self) -> Ragged:
        """Return the code points of each vocabulary word, padded with a space on either side."""
        padded = (
            b" " + b"  ".join(self._spellings()) + b" " if len(self.vocabulary) else b""
        )
        code_points = np.frombuffer(
            padded.decode(errors="replace").encode("utf-32-le"), np.uint32
        )
        return Ragged(
            code_points,
            np.append(np.flatnonzero(code_points == SPACE)[::2], len(code_points)),
        )

    def _spellings(self) -> list[bytes]:
        return self.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False).tolist()


def permute_uint64(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Apply a deterministic pseudo-random permutation of the 64-bit integers, selected by ``seed``."""
    mixed = values + np.uint64((seed + 1) * int(_GOLDEN) % 2**64)
    for shift, multiplier in ((30, _FIRST), (27, _SECOND)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= multiplier
    return mixed ^ (mixed >> np.uint64(31))


def shingles(words: Ragged, size: int) -> Ragged:
    """Hash each text's shingles of ``size`` words, in order. A shorter text has one shingle; an empty text has none."""
    hashes = words.values.copy()
    lengths = words.lengths()
    starts = words.offsets[:-1]
    for step in range(1, size):
        short_text_starts = starts[(lengths > 0) & (lengths <= step)]
        short_text_hashes = hashes[short_text_starts]
        hashes *= _GOLDEN
        hashes[:-step] += words.values[step:]
        hashes[short_text_starts] = short_text_hashes
    counts = np.minimum(lengths, np.maximum(lengths - size + 1, 1))
    is_shingle_start = np.repeat(
        np.tile([True, False], len(words)),
        np.column_stack([counts, lengths - counts]).ravel(),
    )
    return Ragged.of_lengths(permute_uint64(hashes[is_shingle_start]), counts)


def hash_character_ngrams(
    padded_words: Ragged, min_n: int, max_n: int, bits: int
) -> Ragged:
    """Hash each word's character n-grams into ``2 ** bits`` buckets. Spaces may only start or end an n-gram."""
    count = len(padded_words.values)
    code_points = np.append(padded_words.values, np.full(max_n, SPACE, np.uint32))
    is_non_space = code_points != SPACE
    buckets = np.empty((count, max_n - min_n + 1), np.int32)
    valid = np.empty(buckets.shape, bool)
    hashes = np.zeros(count, np.uint64)
    no_inner_space = np.ones(count, bool)
    has_non_space = np.zeros(count, bool)
    for offset in range(max_n):
        hashes = (hashes + code_points[offset : offset + count]) * _GOLDEN
        has_non_space |= is_non_space[offset : offset + count]
        if offset >= 2:
            no_inner_space &= is_non_space[offset - 1 : offset - 1 + count]
        if offset + 1 >= min_n:
            buckets[:, offset + 1 - min_n] = hashes >> np.uint64(64 - bits)
            valid[:, offset + 1 - min_n] = no_inner_space & has_non_space
    return Ragged.of_lengths(
        buckets[valid], padded_words.reduce(np.add, sum(valid.T.astype(np.int32)))
    )


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities along the first axis."""
    weights = np.exp(logits - logits.max(axis=0))
    return weights / weights.sum(axis=0)
