"""Mart variants with alternative valuation and versioning rules, computed from tables in a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.marts.ledger import Ledger
from tallyhouse.marts.trial_balance import build_trial_balance_per_version
from tallyhouse.marts.turnover import (
    compute_turnover_at_effective_rates,
    compute_turnover_per_snapshot,
)
from tallyhouse.periods import REPORT_MONTH, Period
from tallyhouse.schemas import ACCOUNTS, BALANCES, CHART, POSTINGS, RATES, SNAPSHOTS
from tallyhouse.sources.tables import read_tables

FIXED_RATE_DATE = date(2018, 1, 2)


def turnover_interval_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all daily turnover at effective rates, with the difference from applying rates only on their start dates."""
    return compute_turnover_at_effective_rates(
        *read_tables(spark, data_dir, POSTINGS, SNAPSHOTS, RATES)
    )


def turnover_all_snapshots(
    spark: SparkSession, data_dir: str, period: Period = REPORT_MONTH
) -> DataFrame:
    """Return turnover counted once per account snapshot row, for reconciliation with a legacy warehouse."""
    postings, snapshots, rates = read_tables(
        spark, data_dir, POSTINGS, SNAPSHOTS, RATES
    )
    return compute_turnover_per_snapshot(
        postings.where(period.holds("oper_date")), snapshots, rates
    )


def account_balance_fixed_rate(
    spark: SparkSession,
    data_dir: str,
    period: Period = REPORT_MONTH,
    rate_date: date = FIXED_RATE_DATE,
) -> DataFrame:
    """Return daily balances valued at ``rate_date`` rates to exclude exchange rate effects."""
    return BALANCES.conform(Ledger(spark, data_dir).balances(period, rate_date))


def form_101_all_versions(
    spark: SparkSession, data_dir: str, period: Period = REPORT_MONTH
) -> DataFrame:
    """Return the trial balance over all account and chart versions, for reconciliation with a legacy warehouse."""
    ledger = Ledger(spark, data_dir)
    accounts = ledger.table(ACCOUNTS)
    chart = ledger.table(CHART)
    return build_trial_balance_per_version(
        accounts, chart, *ledger.report_marts(period), period
    )
