from bisect import bisect_left, bisect_right

import pytest

from tallyhouse.estimates import queries
from tallyhouse.estimates.sketches import QUANTILES, find_frequent_pairs
from tallyhouse.statements import statement
from tests.support import to_sorted_tuples, run_sql, get_sample_dir


@pytest.fixture(params=["sample", "awkward", "empty"])
def data_dir(request, awkward_dir, empty_dir):
    return {
        "sample": get_sample_dir("sf0.1"),
        "awkward": awkward_dir,
        "empty": empty_dir,
    }[request.param]


def test_approx_active_accounts_are_within_five_percent(spark, data_dir):
    exact = run_sql(statement("exact_active_accounts"), data_dir)
    expected = {
        tuple(group): count for *group, count in map(dict.values, exact.to_pylist())
    }
    estimated = {
        tuple(group): count
        for *group, count in to_sorted_tuples(
            queries.approx_active_accounts(spark, data_dir)
        )
    }
    assert estimated == pytest.approx(expected, rel=0.05, abs=2)


def test_approx_quantiles_are_input_values_within_rank_tolerance(spark, data_dir):
    exact = run_sql(statement("sorted_debit_amounts"), data_dir)
    amounts_by_group = {
        tuple(group): amounts for *group, amounts in map(dict.values, exact.to_pylist())
    }
    for ledger, currency, count, min_amount, *estimates, max_amount in to_sorted_tuples(
        queries.approx_amount_quantiles(spark, data_dir)
    ):
        amounts = amounts_by_group.pop((ledger, currency))
        assert (count, min_amount, max_amount) == (
            len(amounts),
            amounts[0],
            amounts[-1],
        )
        assert estimates == sorted(estimates)
        for quantile, estimate in zip(QUANTILES.values(), estimates):
            min_rank = bisect_left(amounts, estimate) + 1
            max_rank = bisect_right(amounts, estimate)
            tolerance = 0.002 * count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * count <= max_rank + tolerance
            )
    assert not amounts_by_group


def test_frequent_pair_threshold_is_inclusive(spark):
    rows = (
        [(1, 2)] * 300
        + [(2, 1)] * 10
        + [(3, 3)] * 9
        + [(account, 1) for account in range(10, 691)]
    )
    postings = spark.createDataFrame(
        rows, "debet_account_rk bigint, credit_account_rk bigint"
    ).repartition(20)
    assert to_sorted_tuples(find_frequent_pairs(postings, 0.01)) == [
        (1, 2, 300, 1000),
        (2, 1, 10, 1000),
    ]
