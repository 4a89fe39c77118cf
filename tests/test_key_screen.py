import pytest

from tallyhouse.operators.joins import KeyBitmapFilter
from tallyhouse.sources.scratch import Scratch
from tests.support import make_dataframe, to_sorted_tuples


@pytest.mark.parametrize("words", [1, 2**18])
def test_bitmap_filter_has_no_false_negatives_or_lost_rows_at_any_saturation(
    spark, monkeypatch, words
):
    monkeypatch.setattr("tallyhouse.operators.joins._SCREEN_WORDS", words)
    keys = [(None,), *((key,) for key in range(-10, 10))]
    df = make_dataframe(spark, "key bigint", [*keys, *((key,) for key in range(1000))])
    key_filter = KeyBitmapFilter(
        make_dataframe(spark, "key bigint", keys), Scratch(spark)
    )
    candidates = to_sorted_tuples(key_filter.passed(df))
    assert set(keys) <= set(candidates) and len(candidates) < 500
    assert to_sorted_tuples(
        key_filter.passed(df).union(key_filter.others(df))
    ) == to_sorted_tuples(df)
