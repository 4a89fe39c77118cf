"""Tests for physical plan properties that determine whether a job scales to large tables."""

import re

import pytest

from tallyhouse import Warehouse
from tallyhouse.marts.ledger import Ledger
from tallyhouse.marts.trial_balance import compute_account_measures
from tallyhouse.periods import REPORT_MONTH
from tallyhouse.plans.ledger_marts import fill_daily_marts
from tallyhouse.plans.queries import mixed_encoding_scan
from tallyhouse.reports import queries as reports
from tallyhouse.schemas import BALANCES, RATES, TURNOVER
from tallyhouse.sources.partitions import (
    collect_partition_keys,
    get_affected_partitions,
)
from tests.small_bank import SMALL_BANK
from tests.support import assert_same_rows, day, get_sample_dir, write_tables


@pytest.fixture
def plan_of(capsys):
    def get_formatted_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return get_formatted_plan


@pytest.mark.parametrize(
    "query",
    [
        reports.fx_revaluation,
        reports.currency_position,
        reports.ledger_correspondence,
        reports.ledger_drilldown,
        mixed_encoding_scan,
    ],
)
def test_plan_avoids_broadcast_cartesian_python_and_single_partition(
    spark, as_on_a_cluster, plan_of, query
):
    plan = plan_of(query(spark, get_sample_dir("sf0.001")))
    assert not re.findall("Broadcast|Cartesian|Python|SinglePartition", plan)


def test_turnover_pushes_down_date_filter_prunes_columns_and_shuffles_postings_once(
    spark, plan_of
):
    plan = plan_of(Ledger(spark, get_sample_dir("sf0.001")).turnover(REPORT_MONTH))
    assert (
        "GreaterThanOrEqual(oper_date,2018-01-01)" in plan and "received_at" not in plan
    )
    assert len(re.findall(r"hashpartitioning\(oper_date", plan)) == 1


def test_report_reads_only_opening_and_closing_balance_partitions(spark, plan_of):
    warehouse = Warehouse.temporary(spark)
    plan = plan_of(
        compute_account_measures(
            warehouse.read(BALANCES), warehouse.read(TURNOVER), REPORT_MONTH
        )
    )
    assert re.findall(r"PartitionFilters: .*on_date#\d+ = ([\d-]+)", plan) == [
        "2017-12-31",
        "2018-01-31",
    ]


def test_marts_skip_skew_sampling_when_rates_are_stored_in_warehouse(
    spark, tmp_path, monkeypatch
):
    data_dir = write_tables(tmp_path, SMALL_BANK)
    sampled_keys = []
    monkeypatch.setattr(
        "tallyhouse.operators.joins._busy_keys",
        lambda df, keys: sampled_keys.append(keys),
    )
    in_place = Warehouse.temporary(spark, data_dir)
    cloned = Warehouse.temporary(spark, data_dir)
    cloned.clone(RATES)
    for warehouse in (in_place, cloned):
        fill_daily_marts(warehouse, REPORT_MONTH)
    assert sampled_keys == []
    for table in (TURNOVER, BALANCES):
        assert_same_rows(cloned.read(table), in_place.read(table))


def test_partition_keys_are_collected_without_per_row_string_cast(spark, plan_of):
    df = spark.createDataFrame(
        [(day("2018-01-02"),), (day("2018-01-02"),), (None,)], "on_date date"
    )
    assert get_affected_partitions(BALANCES, df) == {("2018-01-02",), (None,)}
    assert get_affected_partitions(BALANCES, df.limit(0)) == set()
    (partial_agg,) = re.findall(
        "partial_collect_set.*", plan_of(df.agg(collect_partition_keys(BALANCES)))
    )
    assert "string" not in partial_agg


def test_top_accounts_applies_window_group_limit_before_shuffle(spark, plan_of):
    assert re.search(
        r"row_number\(\), 10, Partial",
        plan_of(reports.top_accounts(spark, get_sample_dir("sf0.001"))),
    )
