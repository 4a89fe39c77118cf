import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm.batches import CHUNK_BYTES, map_texts, pieces
from tallyhouse.llm.words import WORD_PATTERN, Words, hash_character_ngrams, shingles
from tests.llm.corpus import documents, records

TEXTS_STRATEGY = st.lists(
    st.none() | st.text("ab é𝄞\t\n\x0b\x0c\r\x1c\xa0", max_size=20), max_size=6
)


def split_into_words(texts):
    return Words.of(pa.array(texts, pa.string()))


@settings(deadline=None)
@given(TEXTS_STRATEGY)
def test_splits_words_on_ascii_whitespace_only(texts):
    words = split_into_words(texts)
    actual = [
        words.vocabulary.take(words.texts.row(i)).to_pylist() for i in range(len(texts))
    ]
    assert actual == [re.findall(WORD_PATTERN, text or "") for text in texts]


@settings(deadline=None)
@given(TEXTS_STRATEGY, st.integers(1, 5))
def test_shingle_hashes_match_iff_words_match(texts, size):
    hashes = shingles(split_into_words(texts).hashed(), size)
    pairs = set()
    for i, text in enumerate(texts):
        words = re.findall(WORD_PATTERN, text or "")
        ngrams = [
            tuple(words[start : start + size])
            for start in range(max(len(words) - size + 1, bool(words)))
        ]
        pairs.update(zip(ngrams, hashes.row(i).tolist(), strict=True))
    assert len(pairs) == len(dict(pairs)) == len({value for _, value in pairs})


def test_character_ngrams_include_but_do_not_cross_word_boundaries():
    ngrams = hash_character_ngrams(split_into_words(["ab abc"]).spelled(), 2, 3, 30)
    assert ngrams.lengths().tolist() == [len([" a", "ab", "b ", " ab", "ab "]), 7]
    assert len(np.intersect1d(ngrams.row(0), ngrams.row(1))) == len([" a", "ab", " ab"])


def test_chunks_are_size_bounded_and_preserve_all_rows():
    texts = ["x" * (CHUNK_BYTES // 3), None, "y" * (2 * CHUNK_BYTES), ""] * 3
    chunks = list(pieces([pa.record_batch({"text": texts})]))
    assert [text for chunk in chunks for text in chunk["text"].to_pylist()] == texts
    assert all(
        sum(len(text or "") for text in chunk["text"].to_pylist()[1:]) <= CHUNK_BYTES
        for chunk in chunks
    )


def test_preserves_passthrough_columns_of_any_type(spark):
    schema = "doc_id bigint, text string, day date, SIZE decimal(4,1)"
    docs = documents(spark, [(1, "a b", "2018-01-01", "7.5")], schema)
    result_df = map_texts(
        docs, lambda texts: [[3] * len(texts)], "size int", docs.columns
    )
    assert records(result_df) == records(docs.drop("SIZE").selectExpr("*", "3 AS size"))
