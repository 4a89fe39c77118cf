"""Document fingerprints as Merkle trees: equal roots mean equal texts, and differing branches locate the edits.

The levels below the root are sections, paragraphs and sentences. A paragraph is one line, including its newline. A
section ends at a blank line or at a content-defined boundary (about one paragraph in eight, chosen by digest), so texts
without blank lines are also split into sections. Inserting a paragraph therefore does not affect other boundaries.
"""

import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache
from hashlib import blake2b, sha256
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame

from tallyhouse.llm.batches import map_texts

SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"
_PARAGRAPH = re.compile(r"[^\n]+\n?|\n")
_SENTENCE = re.compile(r"[^.!?。！？]+[.!?。！？]*\s*|[.!?。！？]+\s*")
_PARAGRAPHS_PER_SECTION = 8
_DIGEST_BYTES, _END_BYTES = 16, 4
_SECTIONS, _PARAGRAPHS, _SENTENCES = _LEVELS = range(3)


@dataclass(frozen=True)
class MerkleTree:
    """Node digests and end offsets (in code points) for each level of the tree."""

    digests: tuple[list[bytes], ...]
    ends: tuple[list[int], ...]

    @classmethod
    def of(cls, text: str | None) -> "MerkleTree":
        tree = cls(([], [], []), ([], [], []))
        text = text or ""
        section = []
        for paragraph in _PARAGRAPH.finditer(text):
            sentences = _SENTENCE.findall(paragraph[0])
            leaves = [
                blake2b(sentence.encode(), digest_size=_DIGEST_BYTES).digest()
                for sentence in sentences
            ]
            tree.digests[_SENTENCES].extend(leaves)
            tree.ends[_SENTENCES].extend(
                list(accumulate(map(len, sentences), initial=paragraph.start()))[1:]
            )
            section.append(tree._add_branch(_PARAGRAPHS, leaves, paragraph.end()))
            if (
                paragraph[0].isspace()
                or section[-1][0] % _PARAGRAPHS_PER_SECTION == 0
                or paragraph.end() == len(text)
            ):
                tree._add_branch(_SECTIONS, section, paragraph.end())
                section = []
        return tree

    @classmethod
    def from_bytes(cls, data: bytes | None) -> "MerkleTree":
        tree = cls(([], [], []), ([], [], []))
        node_size = 1 + _DIGEST_BYTES + _END_BYTES
        for start in range(0, len(data or b""), node_size):
            node = data[start : start + node_size]
            tree.digests[node[0]].append(node[1:-_END_BYTES])
            tree.ends[node[0]].append(int.from_bytes(node[-_END_BYTES:]))
        return tree

    def to_bytes(self) -> bytes:
        """Serialize each node as its level, digest and end offset."""
        return b"".join(
            bytes([level]) + digest + end.to_bytes(_END_BYTES)
            for level in _LEVELS
            for digest, end in zip(self.digests[level], self.ends[level])
        )

    @property
    def root(self) -> str:
        return sha256(b"".join(self.digests[_SECTIONS])).hexdigest()

    def compare(
        self, other: "MerkleTree"
    ) -> tuple[float, list[tuple[int, int]], list[tuple[int, int]]]:
        """Return the similarity score, the spans only in this text and the spans only in ``other``.

        Equal nodes are matched one-to-one, and only unmatched branches are traversed further.
        """
        if self.root == other.root:
            return 1.0, [], []
        removed, added = [(0, self._length())], [(0, other._length())]
        for level in _LEVELS:
            nodes = self._nodes_within(level, removed)
            other_nodes = other._nodes_within(level, added)
            removed, added = _find_unmatched_spans(
                nodes, other_nodes
            ), _find_unmatched_spans(other_nodes, nodes)
        diff_length = sum(end - start for start, end in removed + added)
        return 1 - diff_length / (self._length() + other._length()), removed, added

    def _length(self) -> int:
        return self.ends[_SECTIONS][-1] if self.ends[_SECTIONS] else 0

    def _add_branch(self, level: int, children: list[bytes], end: int) -> bytes:
        digest = blake2b(
            b"".join(children), digest_size=_DIGEST_BYTES, person=b"level %d" % level
        ).digest()
        self.digests[level].append(digest)
        self.ends[level].append(end)
        return digest

    def _nodes_within(
        self, level: int, spans: list[tuple[int, int]]
    ) -> list[tuple[bytes, int, int]]:
        ends, nodes = self.ends[level], []
        for start, end in spans:
            node_slice = slice(bisect_right(ends, start), bisect_right(ends, end))
            nodes.extend(
                zip(
                    self.digests[level][node_slice],
                    [start, *ends[node_slice]],
                    ends[node_slice],
                )
            )
        return nodes


def _find_unmatched_spans(
    nodes: list[tuple[bytes, int, int]], other_nodes: list[tuple[bytes, int, int]]
) -> list[tuple[int, int]]:
    """Return the spans of nodes with no one-to-one match in ``other_nodes``, merging adjacent spans."""
    remaining_counts = Counter([digest for digest, _, _ in other_nodes])
    spans = []
    for digest, start, end in nodes:
        if remaining_counts.get(digest):
            remaining_counts[digest] -= 1
        elif spans and spans[-1][1] == start:
            spans[-1] = (spans[-1][0], end)
        else:
            spans.append((start, end))
    return spans


def fingerprint_texts(docs: DataFrame, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Return the ``keep`` columns plus the hex root ``fingerprint`` and serialized ``tree`` of each full ``text``.

    Null text is treated as empty. Duplicate rows are preserved, empty input gives empty output, and the new columns
    replace ``keep`` columns of the same name; this also applies to ``compare_trees`` and ``compare_versions``.
    No shuffle is required.
    """

    def fingerprint_chunk(texts: pa.Array) -> list:
        trees = [MerkleTree.of(text) for text in texts.to_pylist()]
        return [[tree.root for tree in trees], [tree.to_bytes() for tree in trees]]

    return map_texts(docs, fingerprint_chunk, "fingerprint string, tree binary", keep)


def compare_trees(
    pairs: DataFrame, old_col: str, new_col: str, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Diff two columns of serialized trees without reading the source texts. A null tree represents empty text.

    ``removed`` holds the spans only in the old text and ``added`` those only in the new text, as zero-based,
    end-exclusive code point offsets. ``likeness`` is the fraction of both texts outside these spans: 1 for identical or
    reordered texts, 0 for texts with no sentence in common.
    """

    def compare_chunk(*columns: pa.Array) -> list:
        old_trees, new_trees = (
            map(MerkleTree.from_bytes, column.to_pylist()) for column in columns
        )
        return list(zip(*map(MerkleTree.compare, old_trees, new_trees)))

    return map_texts(
        pairs,
        compare_chunk,
        f"likeness double, removed {SPANS_TYPE}, added {SPANS_TYPE}",
        keep,
        [old_col, new_col],
    )


def compare_versions(
    df: DataFrame, version_cols: Sequence[str], keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Fingerprint ``text`` and each of ``version_cols``, then diff ``text`` against each version.

    Outputs ``fingerprint`` and, for each version column v, ``v_fingerprint``, the similarity ``near_v`` and the spans
    ``v_removed`` and ``v_added``, as in ``compare_trees``. Null text is treated as empty.
    """

    def compare_chunk(*columns: pa.Array) -> list:
        build_tree = cache(MerkleTree.of)
        base_trees, *version_trees = (
            [build_tree(text) for text in column.to_pylist()] for column in columns
        )
        results = [[tree.root for tree in base_trees]]
        for trees in version_trees:
            results += [
                [tree.root for tree in trees],
                *zip(*map(MerkleTree.compare, base_trees, trees)),
            ]
        return results

    version_fields = [
        f"{v}_fingerprint string, near_{v} double, {v}_removed {SPANS_TYPE}, {v}_added {SPANS_TYPE}"
        for v in version_cols
    ]
    return map_texts(
        df,
        compare_chunk,
        ", ".join(["fingerprint string", *version_fields]),
        keep,
        ["text", *version_cols],
    )
