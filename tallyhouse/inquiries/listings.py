"""Single-table queries: filters, projections and derived columns."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.accounts import SETTLEMENTS_LEDGER, is_ruble, ledger_code
from tallyhouse.functions.dates import is_valid_on_inclusive
from tallyhouse.functions.money import in_thousands
from tallyhouse.operators.ordered import add_running_totals
from tallyhouse.periods import ONE_DAY, REPORT_DATE, REPORT_MONTH, Period
from tallyhouse.schemas import ACCOUNTS, DEALS, HOLIDAYS, POSTINGS, SNAPSHOTS
from tallyhouse.sources.tables import read_table


def postings_of_day(
    spark: SparkSession, data_dir: str, day: date = REPORT_MONTH.last
) -> DataFrame:
    """Return the postings for one business date."""
    return read_table(spark, data_dir, POSTINGS).where(F.col("oper_date") == day)


def postings_of_period(
    spark: SparkSession, data_dir: str, period: Period = REPORT_MONTH
) -> DataFrame:
    """Return the postings for an inclusive range of business dates."""
    return read_table(spark, data_dir, POSTINGS).where(period.holds("oper_date"))


def previous_day_balances(
    spark: SparkSession, data_dir: str, day: date = REPORT_MONTH.first
) -> DataFrame:
    """Return the snapshots dated exactly one day before ``day``, with no fallback to older snapshots."""
    return read_table(spark, data_dir, SNAPSHOTS).where(
        F.col("on_date") == day - ONE_DAY
    )


def balances_in_thousands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return snapshot balances in thousands, keeping the fractional part as the trial balance does."""
    thousands = in_thousands(F.col("balance_out")).alias("r_balance_out")
    return read_table(spark, data_dir, SNAPSHOTS).select(
        "on_date", "account_rk", thousands
    )


def balances_to_two_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round snapshot balances to two decimal places, half away from zero, for client-facing output."""
    return read_table(spark, data_dir, SNAPSHOTS).withColumn(
        "balance_out", F.col("balance_out").cast("decimal(18,2)")
    )


def snapshot_report_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each snapshot date, return the reporting period that ends on it and the account count."""
    daily_counts = (
        read_table(spark, data_dir, SNAPSHOTS)
        .groupBy("on_date")
        .agg(F.count("*").alias("accounts"))
    )
    report_date = F.date_add("on_date", 1)
    from_date = F.trunc(F.add_months(report_date, -1), "month").alias("from_date")
    return daily_counts.select(
        report_date.alias("report_date"),
        from_date,
        F.col("on_date").alias("to_date"),
        "accounts",
    )


def accounts_valid_on(
    spark: SparkSession, data_dir: str, day: date = REPORT_MONTH.last
) -> DataFrame:
    """Return all account versions valid on ``day``, including those that end on that date."""
    return read_table(spark, data_dir, ACCOUNTS).where(
        is_valid_on_inclusive("data_actual_date", "data_actual_end_date", day)
    )


def foreign_currency_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the account versions with a non-ruble currency code."""
    return read_table(spark, data_dir, ACCOUNTS).where(~is_ruble())


def accounts_of_ledger(
    spark: SparkSession, data_dir: str, ledger_account: str = SETTLEMENTS_LEDGER
) -> DataFrame:
    """Return the account versions whose account number starts with the given ledger account code."""
    return read_table(spark, data_dir, ACCOUNTS).where(
        F.col("account_number").startswith(ledger_account)
    )


def account_ledgers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ledger account for each account version."""
    ledger_account = ledger_code().alias("ledger_account")
    return read_table(spark, data_dir, ACCOUNTS).select(
        *ACCOUNTS.key, "account_number", ledger_account
    )


def account_version_borders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the day before each account version starts (its opening balance date) and the day after it ends."""
    opening_date = F.date_sub("data_actual_date", 1)
    expiry_date = F.date_add("data_actual_end_date", 1)
    return read_table(spark, data_dir, ACCOUNTS).select(
        *ACCOUNTS.key, opening_date.alias("eve"), expiry_date.alias("expiry")
    )


def deal_listing(
    spark: SparkSession, data_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Return deal rows with the mart's column names and a report date column."""
    deals = read_table(spark, data_dir, DEALS).withColumnRenamed(
        "deal_num", "deal_number"
    )
    return deals.select(
        F.lit(report_date).alias("report_date"),
        "deal_rk",
        "deal_number",
        "deal_name",
        "deal_sum",
    )


def deals_by_effective_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign row numbers to deals, ordered by effective date and deal key with nulls last."""
    deals = read_table(spark, data_dir, DEALS).select("effective_from_date", "deal_rk")
    return add_running_totals(
        deals, [], [F.asc_nulls_last(name) for name in deals.columns], row_no=F.lit(1)
    )


def holiday_end_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each loan holiday's actual end date, falling back to the planned date, then the last possible date."""
    end = F.coalesce(
        "loan_holiday_fact_finish_date",
        "loan_holiday_finish_date",
        "loan_holiday_last_possible_date",
    )
    return read_table(spark, data_dir, HOLIDAYS).select(
        "deal_rk", "loan_holiday_start_date", end.alias("end_date")
    )
