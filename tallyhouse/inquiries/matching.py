"""Ad hoc queries that join and reconcile tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.accounts import is_ruble, ledger_code
from tallyhouse.functions.dates import is_valid_on_exclusive
from tallyhouse.functions.money import TOTAL
from tallyhouse.marts.dimensions import get_latest_chart, get_snapshot_currencies
from tallyhouse.marts.legs import explode_posting_legs
from tallyhouse.marts.rates import (
    get_effective_rates,
    get_quoted_rates,
    value_postings,
    with_rate,
)
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.merge import find_missing_rows, diff_tables
from tallyhouse.periods import REPORT_MONTH, collect_distinct_days
from tallyhouse.reports.accounts import filter_postings_by_accounts
from tallyhouse.schemas import (
    ACCOUNTS,
    CHART,
    DEALS,
    EXTRACT_LINES,
    POSTINGS,
    PRODUCTS,
    RATES,
    SNAPSHOTS,
)
from tallyhouse.sources.extracts import LOAN_EXTRACTS, get_accepted_rows
from tallyhouse.sources.tables import read_tables


def legs_with_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the posting legs that feed the turnover mart, with the currency from each account's latest snapshot."""
    postings, snapshots = read_tables(spark, data_dir, POSTINGS, SNAPSHOTS)
    legs = explode_posting_legs(postings).select(
        "oper_date", "account_rk", "side", "amount"
    )
    return lookup_join(legs, get_snapshot_currencies(snapshots), ["account_rk"])


def foreign_currency_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the postings that have a foreign-currency account on either leg."""
    postings, accounts = read_tables(spark, data_dir, POSTINGS, ACCOUNTS)
    return filter_postings_by_accounts(
        postings, accounts.where(~is_ruble()).select("account_rk").distinct()
    )


def debits_in_rubles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each debit to rubles at the rate effective on its posting date; amounts with no rate are unchanged."""
    postings, accounts, rates = read_tables(spark, data_dir, POSTINGS, ACCOUNTS, RATES)
    debits = postings.select("oper_date", "debet_account_rk", "debet_amount")
    return value_postings(debits, accounts, rates, "debet").select(
        *debits.columns, F.col("debet_rub").cast(TOTAL)
    )


def snapshots_with_quoted_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each snapshot to the exchange rate quoted on its exact date, if any."""
    snapshots, rates = read_tables(spark, data_dir, SNAPSHOTS, RATES)
    return with_rate(snapshots, get_quoted_rates(rates))


def snapshots_with_rates_in_force(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each snapshot to the exchange rate whose validity period covers its date, if any."""
    snapshots, rates = read_tables(spark, data_dir, SNAPSHOTS, RATES)
    return with_rate(
        snapshots,
        get_effective_rates(rates, collect_distinct_days(snapshots, "on_date")),
    )


def rates_valid_on(
    spark: SparkSession, data_dir: str, as_of_date: date = REPORT_MONTH.last
) -> DataFrame:
    """Return the rates valid on a date (end date exclusive), with the number of accounts ever held in each currency."""
    rates, accounts = read_tables(spark, data_dir, RATES, ACCOUNTS)
    account_counts = accounts.groupBy("currency_rk").agg(
        F.count_distinct("account_rk").alias("accounts")
    )
    valid_rates = rates.where(
        is_valid_on_exclusive("data_actual_date", "data_actual_end_date", as_of_date)
    )
    return lookup_join(valid_rates, account_counts, ["currency_rk"], "left").fillna(
        {"accounts": 0}
    )


def accounts_in_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each account version's chapter and section in the chart of accounts; both are null if unmatched."""
    accounts, chart = read_tables(spark, data_dir, ACCOUNTS, CHART)
    versions = accounts.select(*ACCOUNTS.key, ledger_code().alias("ledger_account"))
    return lookup_join(
        versions,
        get_latest_chart(chart, "chapter", "section_number"),
        ["ledger_account"],
        "left",
    )


def deals_with_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join deals to products on the product key and effective-from date."""
    deals, products = read_tables(spark, data_dir, DEALS, PRODUCTS)
    join_keys = ["product_rk", "effective_from_date"]
    return lookup_join(
        deals.select("deal_rk", *join_keys),
        products.select(*join_keys, "product_name"),
        join_keys,
        "left",
    )


def deals_missing_from_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct extract rows that a repair would insert into the deals table."""
    extract_lines, deals = read_tables(spark, data_dir, EXTRACT_LINES, DEALS)
    return find_missing_rows(
        get_accepted_rows(extract_lines, LOAN_EXTRACTS[DEALS.name]), deals
    )


def currency_disagreements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the (account, currency) pairs found in the snapshots or the account versions, but not both."""
    tables = read_tables(spark, data_dir, SNAPSHOTS, ACCOUNTS)
    snapshots, accounts = (df.select("account_rk", "currency_rk") for df in tables)
    return diff_tables(snapshots, accounts).replace(
        {"extract": SNAPSHOTS.name, "table": ACCOUNTS.name}, subset="side"
    )
