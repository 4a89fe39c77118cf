"""Dimension lookups for marts and reports, built from accounts, the chart of accounts and balance snapshots."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.accounts import ledger_code, side_sign
from tallyhouse.functions.money import or_zero
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.versions import get_latest_versions, build_timeline
from tallyhouse.periods import Period

ACCOUNT_ATTRIBUTES = ("account_number", "char_type", "currency_rk", "currency_code")


def get_latest_accounts(accounts: DataFrame, *columns: str) -> DataFrame:
    """Select columns from each account's latest version by start date, regardless of validity.

    ``columns`` may include the derived ``ledger_account``.
    """
    latest = get_latest_versions(
        accounts, ["account_rk"], "data_actual_date", ACCOUNT_ATTRIBUTES
    )
    return latest.withColumn("ledger_account", ledger_code()).select(
        "account_rk", *columns
    )


def with_debit_ledger(postings: DataFrame, accounts: DataFrame) -> DataFrame:
    """Add the ledger account and currency code of the debit account's latest version; null for an unknown account."""
    latest = get_latest_accounts(accounts, "ledger_account", "currency_code")
    latest = latest.withColumnRenamed("account_rk", "debet_account_rk")
    return lookup_join(postings, latest, ["debet_account_rk"], "left")


def build_account_timeline(
    accounts: DataFrame, columns: Sequence[str], period: Period | None = None
) -> DataFrame:
    """Build non-overlapping account version intervals, optionally clipped to a period. End dates are inclusive."""
    start = F.col("data_actual_date")
    end = F.col("data_actual_end_date")
    if period is None:
        return build_timeline(accounts, "account_rk", start, end, columns)
    in_period = accounts.where(
        (start <= period.last) & (end.isNull() | (end >= period.first))
    )
    bounds = {
        "valid_from": F.greatest("valid_from", F.lit(period.first)),
        "valid_to": F.least("valid_to", F.lit(period.last)),
    }
    return (
        build_timeline(in_period, "account_rk", start, end, columns)
        .withColumns(bounds)
        .where("valid_from <= valid_to")
    )


def find_accounts_by_prefix(accounts: DataFrame, number_prefix: str) -> DataFrame:
    """Return the keys of accounts whose number starts with the prefix in any version."""
    return (
        accounts.where(F.col("account_number").startswith(number_prefix))
        .select("account_rk")
        .distinct()
    )


def cast_chart_codes(chart: DataFrame) -> DataFrame:
    """Cast the chart's ledger codes to strings to match the codes derived from account numbers."""
    return chart.withColumn("ledger_account", F.col("ledger_account").cast("string"))


def get_latest_chart(chart: DataFrame, *columns: str) -> DataFrame:
    return get_latest_versions(
        cast_chart_codes(chart), ["ledger_account"], "start_date", columns
    )


def get_snapshot_currencies(snapshots: DataFrame) -> DataFrame:
    """Return each account's currency from its latest balance snapshot."""
    return get_latest_versions(snapshots, ["account_rk"], "on_date", ["currency_rk"])


def get_signed_accounts(
    accounts: DataFrame, snapshots: DataFrame, opening_day: date
) -> DataFrame:
    """Return the ``sign`` and ``opening`` balance (default 0) of accounts whose latest version is active or passive."""
    signs = (
        get_latest_accounts(accounts, "char_type")
        .select("account_rk", side_sign().alias("sign"))
        .where("sign != 0")
    )
    opening = snapshots.where(F.col("on_date") == opening_day).select(
        "account_rk", "balance_out"
    )
    joined = signs.join(opening, "account_rk", "left")
    return joined.select("account_rk", "sign", or_zero("balance_out").alias("opening"))
