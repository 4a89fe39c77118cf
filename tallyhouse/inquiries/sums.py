"""Control totals for manually reconciling the marts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.accounts import is_ruble, side_sign
from tallyhouse.functions.money import TOTAL, or_zero, subtotal, total
from tallyhouse.marts.dimensions import get_latest_accounts, get_latest_chart
from tallyhouse.marts.ledger import Ledger
from tallyhouse.operators.merge import union_all
from tallyhouse.periods import REPORT_MONTH, YEAR_TO_DATE, Period
from tallyhouse.schemas import ACCOUNTS, CHART, LOAN_TABLES, POSTINGS, RATES, SNAPSHOTS
from tallyhouse.sources.tables import read_table, read_tables

STORED_TABLES = (POSTINGS, SNAPSHOTS, ACCOUNTS, RATES, CHART, *LOAN_TABLES)


def table_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count of each detail and loan table."""
    return union_all(
        read_table(spark, data_dir, table).agg(
            F.lit(table.name).alias("table_name"), F.count("*").alias("row_count")
        )
        for table in STORED_TABLES
    )


def posting_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum all posted credits and debits without currency conversion; a total is null if it has no amounts."""
    agg_exprs = (
        F.sum(name).cast(TOTAL).alias(name)
        for name in ("credit_amount", "debet_amount")
    )
    return read_table(spark, data_dir, POSTINGS).agg(*agg_exprs)


def credits_by_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total credits per account, in account currency."""
    credits = _sum_leg_by_account(read_table(spark, data_dir, POSTINGS), "credit")
    return credits.withColumn("credit_amount", F.col("credit_amount").cast(TOTAL))


def credits_beside_debits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return credit and debit totals for each account with postings; a missing total defaults to 0."""
    postings = read_table(spark, data_dir, POSTINGS)
    totals = _sum_leg_by_account(postings, "credit").join(
        _sum_leg_by_account(postings, "debet"), "account_rk", "full"
    )
    return totals.withColumns(
        {name: or_zero(name).cast(TOTAL) for name in ("credit_amount", "debet_amount")}
    )


def account_overview(
    spark: SparkSession, data_dir: str, period: Period = REPORT_MONTH
) -> DataFrame:
    """Return each account's side, opening balance, credits and debits for a period; missing values are null."""
    accounts, snapshots, postings = read_tables(
        spark, data_dir, ACCOUNTS, SNAPSHOTS, POSTINGS
    )
    opening = snapshots.where(F.col("on_date") == period.eve).selectExpr(
        "account_rk", "balance_out AS opening"
    )
    postings = postings.where(period.holds("oper_date"))
    return (
        get_latest_accounts(accounts, "char_type")
        .join(opening, "account_rk", "left")
        .join(_sum_leg_by_account(postings, "credit"), "account_rk", "left")
        .join(_sum_leg_by_account(postings, "debet"), "account_rk", "left")
    )


def expected_closing_balances(
    spark: SparkSession, data_dir: str, period: Period = REPORT_MONTH
) -> DataFrame:
    """Return opening balance plus net movement signed by side, ignoring validity dates; 0 if the side is unknown."""
    net_debit = or_zero("debet_amount") - or_zero("credit_amount")
    closing = or_zero("opening") + F.when(side_sign() == 1, net_debit).when(
        side_sign() == -1, -net_debit
    )
    return account_overview(spark, data_dir, period).select(
        "account_rk", or_zero(closing).cast(TOTAL).alias("closing")
    )


def carried_balances(
    spark: SparkSession, data_dir: str, period: Period = YEAR_TO_DATE
) -> DataFrame:
    """Roll daily balances forward over a period, in account currency, without persisting them."""
    days = F.explode(F.sequence("first_date", "last_date")).alias("on_date")
    return (
        Ledger(spark, data_dir)
        .stretches(period)
        .select(days, "account_rk", "balance_out")
    )


def debits_by_currency_kind(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily debit turnover in rubles for ruble accounts, foreign-currency accounts and all accounts."""
    ledger = Ledger(spark, data_dir)
    turnover = ledger.turnover().join(
        get_latest_accounts(ledger.table(ACCOUNTS), "currency_code"), "account_rk"
    )
    debits = F.col("debet_amount_rub")
    buckets = {
        "rub": F.when(is_ruble(), debits),
        "val": F.when(~is_ruble(), debits),
        "total": debits,
    }
    agg_exprs = (
        total(amount).alias(f"turn_deb_{name}") for name, amount in buckets.items()
    )
    return turnover.groupBy("on_date").agg(*agg_exprs)


def opening_by_ledger(
    spark: SparkSession, data_dir: str, period: Period = REPORT_MONTH
) -> DataFrame:
    """Sum opening ruble balances by ledger account and side, with the chapter from the chart of accounts, if any."""
    ledger = Ledger(spark, data_dir)
    return (
        get_latest_accounts(ledger.table(ACCOUNTS), "ledger_account", "char_type")
        .join(ledger.opening(period), "account_rk", "left")
        .groupBy("ledger_account", "char_type")
        .agg(total("balance_out_rub").alias("opening_rub"))
        .join(
            get_latest_chart(ledger.table(CHART), "chapter"), "ledger_account", "left"
        )
    )


def _sum_leg_by_account(postings: DataFrame, leg: str) -> DataFrame:
    by_account = postings.groupBy(F.col(f"{leg}_account_rk").alias("account_rk"))
    return by_account.agg(subtotal(f"{leg}_amount").alias(f"{leg}_amount"))
