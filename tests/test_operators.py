from collections import Counter
from datetime import date, timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from tallyhouse.operators.constraints import ConstraintViolation, count_violations
from tallyhouse.operators.joins import lookup_join, many_to_many_join
from tallyhouse.operators.merge import find_missing_rows, diff_tables, upsert
from tallyhouse.operators.ordered import (
    SLICE,
    expand_range,
    add_running_totals,
    assign_ordered_slices,
    cumulative_frame,
)
from tallyhouse.operators.rules import (
    Cast,
    RowValidator,
    RuleSet,
    TableValidator,
    apply_rules,
)
from tallyhouse.operators.versions import build_timeline
from tallyhouse.plans.custom_load import ValidationFailed, load_with_rules
from tallyhouse.schemas import CURRENCIES
from tests.support import (
    assert_same_rows,
    read_audit_log,
    make_dataframe,
    to_sorted_tuples,
)

EPOCH = date(2018, 1, 1)


def get_largest_group_share(df, group_col=None):
    counts = [
        count
        for _, count in df.groupBy(group_col or F.spark_partition_id())
        .count()
        .collect()
    ]
    return max(counts) / sum(counts)


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which half the rows are identical and a few have a null key."""
    key_expr = "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 101 > 0 THEN id % 500 END AS key"
    return spark.range(40_000, numPartitions=16).selectExpr(
        key_expr, "IF(id % 2 = 0, 1, id % 7) AS amount"
    )


@settings(max_examples=10, deadline=None, derandomize=True)
@given(
    st.lists(
        st.dictionaries(st.integers(0, 25), st.integers(-2, 30), max_size=9),
        min_size=20,
        max_size=40,
    )
)
def test_timeline_resolves_overlapping_versions_by_latest_start_date(spark, histories):
    versions = [
        (key, start, start + length)
        for key, history in enumerate(histories)
        for start, length in history.items()
    ]
    expected = {
        (key, day): start
        for key, start, end in sorted(versions)
        for day in range(start, end + 1)
    }

    version_rows = [
        (key, start, EPOCH + timedelta(start), EPOCH + timedelta(end))
        for key, start, end in versions
    ]
    df = make_dataframe(
        spark, "key int, version int, first date, last date", version_rows
    )
    intervals = build_timeline(
        df, "key", F.col("first"), F.col("last"), ["version"]
    ).collect()
    assert all(valid_from <= valid_to for _, valid_from, valid_to, _ in intervals)
    daily_versions = [
        ((key, day), version)
        for key, valid_from, valid_to, version in intervals
        for day in range((valid_from - EPOCH).days, (valid_to - EPOCH).days + 1)
    ]
    assert Counter(daily_versions) == Counter(expected.items())


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_distributes_skewed_key_without_changing_result(
    spark, as_on_a_cluster, skewed, how
):
    lookup_df = spark.range(600).selectExpr("id % 300 AS key", "id AS label")
    joined_df = lookup_join(skewed, lookup_df, ["key"], how)
    assert_same_rows(joined_df, skewed.join(lookup_df, "key", how))
    assert get_largest_group_share(joined_df) < 0.3


@pytest.mark.parametrize("how", ["inner", "left"])
def test_many_to_many_join_distributes_skewed_key_on_right_side(
    spark, as_on_a_cluster, skewed, how
):
    left_df = spark.range(600).selectExpr("nullif(id, 599) AS key", "id AS label")
    joined_df = many_to_many_join(left_df, skewed, ["key"], how)
    assert_same_rows(joined_df, left_df.join(skewed, "key", how))
    assert get_largest_group_share(joined_df) < 0.3


def test_running_totals_match_window_functions_and_split_large_groups(
    as_on_a_cluster, skewed
):
    window = cumulative_frame(Window.partitionBy("key").orderBy("amount"))
    expected_df = skewed.withColumns(
        {"number": F.count("*").over(window), "total": F.sum("amount").over(window)}
    )
    assert_same_rows(
        add_running_totals(
            skewed, ["key"], ["amount"], number=F.lit(1), total=F.col("amount")
        ),
        expected_df,
    )
    assert (
        get_largest_group_share(assign_ordered_slices(skewed, ["key", "amount"]), SLICE)
        < 0.2
    )


def test_expand_range_distributes_large_range_across_partitions(spark):
    ranges_df = make_dataframe(
        spark, "first bigint, last bigint", [(1, 1_000_003), (5, 4)]
    )
    expanded_df = expand_range(ranges_df, F.col("first"), F.col("last"), "number")
    assert (
        tuple(
            expanded_df.agg(
                F.count("*"), F.count_distinct("number"), F.max("number")
            ).first()
        )
        == (1_000_003,) * 3
    )
    assert get_largest_group_share(expanded_df) < 0.3


def test_upsert_overwrites_with_null_and_preserves_omitted_columns(spark):
    target_df = make_dataframe(
        spark, "key int, a string, b string", [(1, "old", "old"), (2, "old", "old")]
    )
    batch_df = make_dataframe(spark, "key int, a string", [(2, None), (3, "new")])
    merged_df = upsert(target_df, batch_df, ["key"])
    assert to_sorted_tuples(merged_df) == [
        (1, "old", "old"),
        (2, None, "old"),
        (3, "new", None),
    ]
    assert_same_rows(upsert(merged_df, batch_df, ["key"]), merged_df)


def test_table_diff_ignores_duplicates_and_is_null_safe(spark):
    extract_df = make_dataframe(
        spark, "key int, name string", [(1, None), (2, ""), (2, ""), (3, "a")]
    )
    target_df = make_dataframe(
        spark, "key int, name string", [(1, None), (1, None), (2, None), (3, "a")]
    )
    assert to_sorted_tuples(diff_tables(extract_df, target_df)) == [
        ("extract", 2, ""),
        ("table", 2, None),
    ]
    assert to_sorted_tuples(find_missing_rows(extract_df, target_df)) == [(2, "")]


def test_rules_run_in_order_and_skip_inapplicable_casts(spark):
    input_df = make_dataframe(
        spark,
        "LINE int, CODE string",
        [(3, "7"), (1, "07"), (2, "7"), (4, None), (5, None)],
    )
    rules = RuleSet(
        keys=["code"],
        order=["line"],
        transforms=[lambda df: df.withColumn("CODE", F.concat("code", F.lit("0")))],
        casts=[Cast("code", "int"), Cast("absent", "date"), Cast("line", "colour")],
    )
    cleansed_df = apply_rules(input_df, rules)
    assert cleansed_df.dtypes == [("line", "int"), ("code", "int")]
    assert to_sorted_tuples(cleansed_df) == [(1, 70), (2, 70), (4, None)]
    assert to_sorted_tuples(apply_rules(input_df, RuleSet())) == to_sorted_tuples(
        input_df
    )


def test_violations_are_counted_per_constraint(spark):
    df = make_dataframe(
        spark,
        CURRENCIES,
        [
            (1, "2018-01-01", None, "6430"),
            (1, "2018-01-01", None, "руб"),
            (None, "2018-01-01"),
        ],
    )
    assert to_sorted_tuples(
        count_violations(df, CURRENCIES).where("violations > 0")
    ) == [
        ("key_clash", "currency_rk, data_actual_date", 2),
        ("null_required", "currency_rk", 1),
        ("too_long", "currency_code", 1),
    ]


def test_validators_and_constraints_block_invalid_load(spark, warehouse):
    input_df = make_dataframe(
        spark,
        "currency_rk bigint, data_actual_date date, currency_code string",
        [(1, "2018-01-01", None)],
    )
    validators = [TableValidator("has_rows", lambda df: not df.isEmpty())]
    strict_validators = [
        *validators,
        RowValidator("has_code", F.length("currency_code") == 3),
        TableValidator("never", lambda _: False),
    ]

    with pytest.raises(ValidationFailed, match="has_code"):
        load_with_rules(
            warehouse, input_df, CURRENCIES, RuleSet(validators=strict_validators)
        )
    with pytest.raises(ConstraintViolation, match="key_clash"):
        load_with_rules(warehouse, input_df.union(input_df), CURRENCIES, RuleSet())
    assert warehouse.read(CURRENCIES).isEmpty()
    status, message = read_audit_log(warehouse, CURRENCIES.name)[1]
    assert status == "FAILED" and "has_code" in message

    load_with_rules(warehouse, input_df, CURRENCIES, RuleSet(validators=validators))
    assert to_sorted_tuples(warehouse.read(CURRENCIES)) == [
        (1, "2018-01-01", None, None, None)
    ]
