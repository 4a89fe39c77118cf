import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm.compact_windows import build_cartesian_nodes
from tallyhouse.llm.passages import (
    PassageDedupConfig,
    dedup_passages,
    find_duplicate_windows,
)
from tallyhouse.llm.words import Ragged, permute_uint64
from tests.llm.corpus import index_by_id, documents, replace_random_words, generate_text
from tests.support import to_sorted_tuples

REPETITION_RULE = PassageDedupConfig()


@settings(deadline=None)
@given(
    st.lists(st.lists(st.integers(0, 12), max_size=40), max_size=4), st.integers(1, 9)
)
def test_each_window_maps_to_one_compact_window_with_its_minhash(texts, width):
    shingles = Ragged.of_lengths(
        np.array(sum(texts, []), np.uint64), [len(text) for text in texts]
    )
    nodes = build_cartesian_nodes(shingles, width, seed=3)
    hashes = permute_uint64(shingles.values, 3)
    actual = [
        (start, hashes[centre])
        for centre, first, last in zip(nodes.centre, nodes.first, nodes.last)
        for start in range(first, last + 1)
    ]
    starts = [
        s
        for begin, end in zip(shingles.offsets, shingles.offsets[1:])
        for s in range(begin, end - width + 1)
    ]
    assert actual == [(start, hashes[start : start + width].min()) for start in starts]


def find_duplicate_windows_brute_force(rows):
    """Return the exact and near-duplicate (Jaccard similarity >= 80%) windows, compared with earlier documents."""
    seen = set()
    shingle_index = {}
    exact_dups = set()
    near_dups = set()
    for doc_id, text in sorted(rows):
        words = text.split()
        windows = [
            tuple(words[start : start + REPETITION_RULE.words])
            for start in range(len(words) - REPETITION_RULE.words + 1)
        ]
        shingle_sets = [
            frozenset(
                map(
                    hash,
                    zip(*(window[k:] for k in range(REPETITION_RULE.shingle_words))),
                )
            )
            for window in windows
        ]
        for start, (window, shingle_set) in enumerate(zip(windows, shingle_sets)):
            candidates = (
                ()
                if window in seen
                else {
                    other
                    for shingle in shingle_set
                    for other in shingle_index.get(shingle, ())
                }
            )
            if window in seen:
                exact_dups.add((doc_id, start))
            elif any(
                100 * len(shingle_set & other)
                >= REPETITION_RULE.percent * len(shingle_set | other)
                for other in candidates
            ):
                near_dups.add((doc_id, start))
        seen.update(windows)
        for shingle_set in shingle_sets:
            for shingle in shingle_set:
                shingle_index.setdefault(shingle, set()).add(shingle_set)
    return exact_dups, near_dups


def test_finds_all_exact_duplicate_windows_without_false_positives(
    spark, as_on_a_cluster
):
    # Early documents contain fragments of later duplicates, so the first document with a MinHash is often not a match.
    rng = random.Random(0)
    fragments = [generate_text(seed, 12 + 3 * seed) for seed in range(8)]
    texts = [
        f"{generate_text(100 + seed, 30)} {fragment} {generate_text(200 + seed, 30)}"
        for seed, fragment in enumerate(fragments)
    ]
    texts += [" ".join(rng.choices(fragments, k=5)) for _ in range(50)]
    texts += [
        "ha " * 70,
        "ho ha " * 40,
        "so " + "ha " * 55,
        f"{generate_text(9, 60)} " * 2,
        generate_text(9, 60),
    ]
    rows = list(enumerate(texts))
    ranges = to_sorted_tuples(find_duplicate_windows(documents(spark, rows)))
    actual = {
        (doc_id, start)
        for doc_id, first, last in ranges
        for start in range(first, last + 1)
    }
    exact_dups, near_dups = find_duplicate_windows_brute_force(rows)
    assert len(exact_dups) > 500 and exact_dups <= actual <= exact_dups | near_dups


def find_minhash_matching_windows(rows):
    """Return windows that are similar to a window in an earlier document and share enough MinHashes with it."""
    minhash_index, matches = {}, set()
    for doc_id, text in sorted(rows):
        shingles = REPETITION_RULE.shingles(pa.array([text])).values
        hashes = np.array(
            [permute_uint64(shingles, seed) for seed in range(REPETITION_RULE.hashes)]
        )
        for start in range(len(shingles) - REPETITION_RULE.width + 1):
            shingle_set = set(shingles[start : start + REPETITION_RULE.width].tolist())
            signature = set(
                hashes[:, start : start + REPETITION_RULE.width].min(axis=1).tolist()
            )
            hits = (
                entry
                for minhash in signature
                for entry in minhash_index.get(minhash, ())
            )
            candidates = (
                other
                for other_id, other, other_signature in hits
                if other_id < doc_id
                and len(signature & other_signature) >= REPETITION_RULE.enough
            )
            if any(
                100 * len(shingle_set & other)
                >= REPETITION_RULE.percent * len(shingle_set | other)
                for other in candidates
            ):
                matches.add((doc_id, start))
            for minhash in signature:
                minhash_index.setdefault(minhash, []).append(
                    (doc_id, shingle_set, signature)
                )
    return matches


def test_finds_incrementally_edited_copies_despite_dissimilar_earlier_candidates(
    spark, as_on_a_cluster, record_property
):
    texts = []
    for seed, (num_words, num_copies, repeats) in enumerate(
        [(50, 3, 1)] * 20 + [(60, 40, 1), (150, 12, 1), (30, 10, 3)]
    ):
        texts.append(" ".join([generate_text(seed, num_words)] * repeats))
        for _ in range(num_copies):
            texts.append(
                replace_random_words(texts[-1], len(texts), num_words * repeats // 50)
            )
    rows = list(enumerate(texts))
    ranges = to_sorted_tuples(find_duplicate_windows(documents(spark, rows)))
    actual = {
        (doc_id, start)
        for doc_id, first, last in ranges
        for start in range(first, last + 1)
    }
    exact_dups, near_dups = find_duplicate_windows_brute_force(rows)
    record_property(
        "near_repeat_recall", f"{len(actual & near_dups)} of {len(near_dups)}"
    )
    assert len(near_dups) > 1000 and len(actual & near_dups) >= 0.98 * len(near_dups)
    assert (
        exact_dups | find_minhash_matching_windows(rows)
        <= actual
        <= exact_dups | near_dups
    )


def test_finds_single_near_duplicate_among_many_template_variants(spark):
    rng = random.Random(0)
    template = generate_text(1, 50).split()
    rows = []
    for doc_id in range(300):
        words = [
            f"{word}x{rng.randrange(3)}" if position % 7 == 4 else word
            for position, word in enumerate(template)
        ]
        rows.append((doc_id, " ".join(words)))
    actual = set(
        to_sorted_tuples(
            find_duplicate_windows(documents(spark, rows)), "doc_id", "first"
        )
    )
    assert len(actual) > 100 and find_minhash_matching_windows(
        rows
    ) <= actual <= set.union(*find_duplicate_windows_brute_force(rows))


def test_partial_passage_match_does_not_mask_full_match(spark):
    words = generate_text(1, 50).split()
    texts = [
        [*words[:47], "ends", "another", "way"],
        [*words[:25], "changed", *words[26:]],
        words,
    ]
    rows = [(doc_id, " ".join(text)) for doc_id, text in enumerate(texts)]
    assert to_sorted_tuples(
        dedup_passages(documents(spark, rows)), "doc_id", "removed_words"
    ) == [(0, 0), (1, 0), (2, 50)]


def test_removes_duplicate_passages_and_preserves_other_text(spark):
    passage = generate_text(1, 200)
    long_text = generate_text(2, 150_000, vocabulary=10**6)
    words = passage.split()
    rows = [
        (0, f"{generate_text(3, 40)} {passage}"),
        (1, f"Ünï  first\n{' '.join(words[20:70]).upper()}\n\tlast"),
        (2, f"before {' '.join(words[20:69])} after"),
        (3, " ".join([*words[:100], "changed", *words[101:]])),
        (4, " ".join([*words[:30], "inserted", *words[30:60]])),
        (5, long_text),
        (6, long_text[-600:].split(" ", 1)[1]),
        (7, replace_random_words(passage, 7, 60)),
        *(
            (doc_id, f"note {doc_id} {' '.join(words[100:160])}")
            for doc_id in range(10, 300)
        ),
    ]
    deduped = index_by_id(dedup_passages(documents(spark, rows)))
    texts = dict(rows)
    assert all(
        deduped[doc_id]["text"] == texts[doc_id] and not deduped[doc_id]["removed"]
        for doc_id in (0, 2, 5, 7)
    )
    assert (deduped[1]["text"], deduped[1]["removed_words"]) == ("Ünï  first\nlast", 50)
    assert deduped[1]["removed"] == [{"start": 11, "end": len(texts[1]) - 4}]
    assert [deduped[doc_id]["text"] for doc_id in (3, 4, 6)] == ["", "", ""]
    assert all(
        deduped[doc_id]["text"] == f"note {doc_id} " for doc_id in range(10, 300)
    )


@pytest.mark.parametrize("partitions", [1, 2, 7])
def test_deduplicates_self_repeating_passages_in_any_context(spark, partitions):
    rows, expected = [], []
    for doc_id in range(800):
        prefix, suffix = (
            generate_text(seed + doc_id, 1 + (seed + doc_id) % 37, 10**9)
            for seed in (1000, 2000)
        )
        line = generate_text(doc_id // 2, 20)
        # The last source documents also have the line before the passage, so its first occurrence cannot locate the match.
        preamble = (
            [line, line, generate_text(3000 + doc_id, 50, 10**9)]
            if doc_id >= 600 and not doc_id % 2
            else []
        )
        rows.append((doc_id, " ".join([*preamble, prefix, line, line, line, suffix])))
        expected.append((doc_id, f"{prefix} {suffix}") if doc_id % 2 else rows[-1])
    deduped = to_sorted_tuples(
        dedup_passages(documents(spark, rows, partitions=partitions)), "doc_id", "text"
    )
    assert (
        sum(
            row != expected_row
            for row, expected_row in zip(deduped, expected, strict=True)
        )
        == 0
    )


def test_removes_entire_short_passage_despite_edit_near_boundary(spark):
    rows, expected = [], {}
    edits = [
        (4, 5, ["new"]),
        (1, 2, ["new"]),
        (49, 50, ["new"]),
        (52, 53, ["new"]),
        (4, 4, ["new"]),
        (50, 51, []),
    ]
    for seed, (start, end, replacement) in enumerate(edits):
        words = generate_text(seed, 54).split()
        edited = " ".join([*words[:start], *replacement, *words[end:]])
        prefix = generate_text(100 + seed, 3 * seed)
        suffix = generate_text(200 + seed, 3 * seed)
        rows += [
            (seed, f"{generate_text(300 + seed, 9)} {' '.join(words)} end"),
            (10 + seed, f"{prefix} {edited} {suffix}"),
        ]
        expected[10 + seed] = f"{prefix} {suffix}"
    deduped = index_by_id(dedup_passages(documents(spark, rows)))
    assert [
        doc_id
        for doc_id, text in (dict(rows) | expected).items()
        if deduped[doc_id]["text"] != text
    ] == []


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    text = generate_text(1, 50)
    rows = [
        (None, text, "a"),
        (1, text, "b"),
        (1, text, "b"),
        (2, text, "c"),
        (2, text, "c"),
        (3, None),
        (4, ""),
    ]
    docs = documents(
        spark, rows, "doc_id bigint, text string, first string, removed string"
    )
    assert to_sorted_tuples(
        dedup_passages(docs, keep=docs.columns),
        "doc_id",
        "first",
        "text",
        "removed_words",
    ) == [
        (None, "a", text, 0),
        *[(1, "b", text, 0)] * 2,
        *[(2, "c", "", 50)] * 2,
        (3, None, None, 0),
        (4, None, "", 0),
    ]


def test_empty_input_returns_no_rows(spark):
    assert to_sorted_tuples(dedup_passages(documents(spark, []))) == []


def test_does_not_materialize_a_row_per_compact_window_or_shingle(spark, kept):
    rows = [(doc_id, generate_text(doc_id // 2, 2000, 10**9)) for doc_id in range(6)]
    deduped = to_sorted_tuples(
        dedup_passages(documents(spark, rows)), "doc_id", "removed_words"
    )
    assert deduped == [(doc_id, 2000 * (doc_id % 2)) for doc_id in range(6)]
    assert max(table.num_rows for table in kept) < 200


def test_returns_one_row_per_text_for_duplicate_ids(spark):
    text = generate_text(1, 300)
    rows = [(1, text), (2, text), (2, "too short"), (2, None)]
    deduped = dedup_passages(documents(spark, rows)).where("doc_id = 2").collect()
    assert len(deduped) == 3 and {row.text for row in deduped} == {
        "",
        "too short",
        None,
    }
