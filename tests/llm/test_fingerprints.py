from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm.fingerprints import (
    MerkleTree,
    compare_trees,
    compare_versions,
    fingerprint_texts,
)
from tests.llm.corpus import index_by_id, documents, generate_text, records

TEXT_STRATEGY = st.text("ab𝄞 .!。\n\r", max_size=30)


@settings(deadline=None)
@given(TEXT_STRATEGY, TEXT_STRATEGY)
def test_roots_match_iff_texts_match_and_text_outside_diff_is_shared(
    old_text, new_text
):
    old_tree = MerkleTree.of(old_text)
    new_tree = MerkleTree.of(new_text)
    similarity, removed, added = old_tree.compare(new_tree)
    assert (old_tree.root == new_tree.root) == (
        old_text == new_text
    ) and 0 <= similarity <= 1
    assert MerkleTree.from_bytes(old_tree.to_bytes()) == old_tree

    def get_chars_outside_spans(text, spans):
        return sorted(
            char
            for index, char in enumerate(text)
            if not any(start <= index < end for start, end in spans)
        )

    assert get_chars_outside_spans(old_text, removed) == get_chars_outside_spans(
        new_text, added
    )


def test_tree_diff_locates_edited_sentence():
    old_text = "".join(
        f"{generate_text(seed, 6)}. {generate_text(-seed, 6)}!\n"
        for seed in range(1, 20_000)
    )
    start = old_text.index(f"{generate_text(777, 6)}. ")
    new_text = f"A new opening.\n{old_text[:start]}Edited {old_text[start:]}"
    similarity, removed, added = MerkleTree.of(old_text).compare(
        MerkleTree.of(new_text)
    )
    assert [old_text[a:b] for a, b in removed] == [
        f"{generate_text(777, 6)}. "
    ] and 0.999 < similarity < 1
    assert [new_text[a:b] for a, b in added] == [
        "A new opening.\n",
        f"Edited {generate_text(777, 6)}. ",
    ]


def test_serialized_tree_comparison_matches_text_comparison(spark):
    rows = [
        (1, "One. Two.\n\nThree.", "One. 2.\n\nThree."),
        (2, None, ""),
        (3, "x", None),
        (None, "a\nb\n", "b\na\n"),
    ]
    pairs_df = documents(
        spark,
        rows + rows[:1],
        "doc_id bigint, text string, new string, fingerprint int",
    )
    diff_df = compare_versions(pairs_df, ["new"], keep=pairs_df.columns)
    diffs = index_by_id(diff_df)
    assert diff_df.count() == 5 and [
        diffs[doc_id]["near_new"] for doc_id in (1, 2, 3, None)
    ] == [0.75, 1, 0, 1]
    assert diffs[1]["new_removed"] == [{"start": 5, "end": 10}] and diffs[1][
        "new_added"
    ] == [{"start": 5, "end": 8}]
    assert [
        doc_id
        for doc_id, row in diffs.items()
        if row["fingerprint"] == row["new_fingerprint"]
    ] == [2]

    old_trees_df = fingerprint_texts(pairs_df, ["doc_id", "new"]).selectExpr(
        "doc_id", "tree AS old", "new AS text"
    )
    for row in records(
        compare_trees(fingerprint_texts(old_trees_df, ["doc_id", "old"]), "old", "tree")
    ):
        expected = diffs[row["doc_id"]]
        assert list(row.values())[1:] == [
            expected["near_new"],
            expected["new_removed"],
            expected["new_added"],
        ]


def test_empty_input_returns_no_rows(spark):
    assert records(fingerprint_texts(documents(spark, []))) == []
