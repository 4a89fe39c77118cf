"""Entry points that run the accounting reports on a directory of tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.accounts import SETTLEMENTS_LEDGER
from tallyhouse.marts.dimensions import find_accounts_by_prefix
from tallyhouse.marts.ledger import Ledger
from tallyhouse.marts.trial_balance import build_trial_balance
from tallyhouse.periods import REPORT_MONTH, YEAR_TO_DATE, Period
from tallyhouse.reports.accounts import (
    find_dormant_accounts,
    number_account_versions,
    filter_postings_by_accounts,
    build_statement_lines,
)
from tallyhouse.reports.balances import (
    age_balances,
    compute_balance_statistics,
    find_negative_balance_periods,
    compute_open_positions,
    compute_revaluations,
)
from tallyhouse.reports.flows import (
    build_correspondence_matrix,
    rank_accounts,
    roll_up_report,
    compute_rolling_weekly_turnover,
)
from tallyhouse.schemas import (
    ACCOUNTS,
    CHART,
    CURRENCY_NAMES,
    POSTINGS,
    RATES,
    SNAPSHOTS,
)
from tallyhouse.sources.tables import read_tables


def ledger_drilldown(
    spark: SparkSession, data_dir: str, ledger_account: str = SETTLEMENTS_LEDGER
) -> DataFrame:
    """Return all postings for one ledger account, to reconcile a trial balance line."""
    postings, accounts = read_tables(spark, data_dir, POSTINGS, ACCOUNTS)
    return filter_postings_by_accounts(
        postings, find_accounts_by_prefix(accounts, ledger_account)
    )


def account_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all account versions with deterministic, consecutive row numbers."""
    return number_account_versions(*read_tables(spark, data_dir, ACCOUNTS, CHART))


def account_statement(
    spark: SparkSession, data_dir: str, start_date: date = YEAR_TO_DATE.first
) -> DataFrame:
    """Return statements for all accounts, listing each posting leg and the resulting running balance."""
    return build_statement_lines(
        *read_tables(spark, data_dir, POSTINGS, SNAPSHOTS, ACCOUNTS), start_date
    )


def dormant_accounts(
    spark: SparkSession,
    data_dir: str,
    as_of_date: date = YEAR_TO_DATE.last,
    inactive_days: int = 30,
) -> DataFrame:
    """Return open accounts with no recent postings, including their last activity date and last known balance."""
    return find_dormant_accounts(
        *read_tables(spark, data_dir, ACCOUNTS, POSTINGS, SNAPSHOTS),
        as_of_date,
        inactive_days
    )


def currency_position(
    spark: SparkSession, data_dir: str, period: Period = REPORT_MONTH
) -> DataFrame:
    """Return the bank's daily open position in each foreign currency."""
    ledger = Ledger(spark, data_dir)
    return compute_open_positions(
        ledger.balances(period), ledger.table(CURRENCY_NAMES), period
    )


def fx_revaluation(
    spark: SparkSession, data_dir: str, period: Period = REPORT_MONTH
) -> DataFrame:
    """Return daily FX gains and losses, which explain why ruble closing balances differ from opening plus turnover."""
    ledger = Ledger(spark, data_dir)
    return compute_revaluations(
        ledger.stretches(period), ledger.opening(period), ledger.table(RATES), period
    )


def average_daily_balance(
    spark: SparkSession, data_dir: str, period: Period = REPORT_MONTH
) -> DataFrame:
    """Return each account's average, minimum and maximum daily ruble balance."""
    return compute_balance_statistics(Ledger(spark, data_dir).balances(period))


def negative_balance_spells(
    spark: SparkSession, data_dir: str, period: Period = REPORT_MONTH
) -> DataFrame:
    """Return each account's overdraft periods with their duration and lowest balance."""
    return find_negative_balance_periods(
        Ledger(spark, data_dir).stretches(period), period
    )


def balance_ageing(
    spark: SparkSession, data_dir: str, period: Period = YEAR_TO_DATE
) -> DataFrame:
    """Return the age of unsettled debits on each active (asset) account at period end."""
    return age_balances(
        *read_tables(spark, data_dir, POSTINGS, SNAPSHOTS, ACCOUNTS), period
    )


def ledger_rollup(
    spark: SparkSession, data_dir: str, period: Period = REPORT_MONTH
) -> DataFrame:
    """Return the trial balance with subtotals per chart level and separate active and passive closing balances."""
    ledger = Ledger(spark, data_dir)
    accounts = ledger.table(ACCOUNTS)
    chart = ledger.table(CHART)
    report = build_trial_balance(accounts, chart, *ledger.report_marts(period), period)
    return roll_up_report(report, chart)


def ledger_correspondence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly posting totals for each pair of debit and credit ledger accounts."""
    return build_correspondence_matrix(
        *read_tables(spark, data_dir, POSTINGS, ACCOUNTS, RATES)
    )


def top_accounts(spark: SparkSession, data_dir: str, top_n: int = 10) -> DataFrame:
    """Return the top accounts by monthly turnover within each ledger account."""
    ledger = Ledger(spark, data_dir)
    return rank_accounts(ledger.turnover(), ledger.table(ACCOUNTS), top_n)


def rolling_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each account's rolling seven-day turnover with the prior seven days to detect sudden changes."""
    return compute_rolling_weekly_turnover(
        Ledger(spark, data_dir).turnover_by_account()
    )
