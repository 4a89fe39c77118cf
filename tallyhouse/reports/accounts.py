"""Detail reports on accounts and their postings."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.accounts import ledger_code
from tallyhouse.functions.dates import is_valid_on_inclusive
from tallyhouse.functions.money import TOTAL
from tallyhouse.marts.dimensions import (
    cast_chart_codes,
    get_latest_accounts,
    get_signed_accounts,
)
from tallyhouse.marts.legs import CREDIT, DEBIT, explode_posting_legs
from tallyhouse.operators.joins import lookup_join, materialize_unless_small
from tallyhouse.operators.ordered import (
    accumulate,
    add_running_totals,
    assign_ordered_slices,
)
from tallyhouse.operators.versions import (
    is_effective_on,
    get_latest_versions,
    build_timeline,
)
from tallyhouse.periods import ONE_DAY


def filter_postings_by_accounts(
    postings: DataFrame, account_keys: DataFrame
) -> DataFrame:
    """Return each posting that matches ``account_keys`` on either leg once, with a ``matched_leg`` column.

    ``account_keys`` must be distinct. Two equi-joins replace an OR condition on the credit and debit keys, which Spark
    could only run as a nested loop join.
    """
    lookup_keys = materialize_unless_small(account_keys)
    flagged = postings
    for leg in ("credit", "debet"):
        flags = lookup_keys.selectExpr(
            f"account_rk AS {leg}_account_rk", f"true AS on_{leg}"
        )
        flagged = lookup_join(
            flagged, flags, [f"{leg}_account_rk"], "left", keys_like=postings
        )
    on_credit = F.col("on_credit")
    on_debit = F.col("on_debet")
    matched_leg = (
        F.when(on_credit & on_debit, "both").when(on_credit, CREDIT).otherwise(DEBIT)
    )
    return flagged.where(on_credit | on_debit).select(
        *postings.columns, matched_leg.alias("matched_leg")
    )


def number_account_versions(accounts: DataFrame, chart: DataFrame) -> DataFrame:
    """Number account versions by start date and account key, both globally and within each ledger account.

    Ledger account names are looked up as of each version's start date.
    """
    order_by = ["data_actual_date", "account_rk"]
    sliced = assign_ordered_slices(
        accounts.select(
            *order_by, "account_number", ledger_code().alias("ledger_account")
        ),
        order_by,
    )
    numbered = accumulate(sliced, [], order_by, row_no=F.lit(1))
    numbered = accumulate(
        numbered, ["ledger_account"], order_by, ledger_row_no=F.lit(1)
    )
    validity = F.col("start_date"), F.col("end_date")
    name_history = build_timeline(
        cast_chart_codes(chart), "ledger_account", *validity, ["ledger_account_name"]
    )
    is_effective = is_effective_on("data_actual_date")
    enriched = lookup_join(
        numbered,
        name_history,
        ["ledger_account"],
        "left",
        where=is_effective,
        keys_like=sliced,
    )
    return enriched.select(
        "row_no",
        "ledger_row_no",
        *order_by,
        "account_number",
        "ledger_account",
        "ledger_account_name",
    )


def build_statement_lines(
    postings: DataFrame, snapshots: DataFrame, accounts: DataFrame, start_date: date
) -> DataFrame:
    """Return numbered posting legs with running balances for active and passive accounts from ``start_date`` onward."""
    legs = explode_posting_legs(postings.where(F.col("oper_date") >= start_date))
    lines = lookup_join(
        legs,
        materialize_unless_small(
            get_signed_accounts(accounts, snapshots, start_date - ONE_DAY)
        ),
        ["account_rk"],
    )
    detail_columns = ["oper_date", "received_at", "side", "other_account_rk", "amount"]
    increases_balance = (F.col("side") == DEBIT) == (F.col("sign") > 0)
    signed_amount = F.when(increases_balance, F.col("amount")).otherwise(
        -F.col("amount")
    )
    order_by = [F.asc_nulls_last(name) for name in detail_columns]
    running_totals = add_running_totals(
        lines, ["account_rk"], order_by, line_no=F.lit(1), moved=signed_amount
    )
    balance = (F.col("opening") + F.col("moved")).cast(TOTAL).alias("running_balance")
    return running_totals.select("account_rk", "line_no", *detail_columns, balance)


def find_dormant_accounts(
    accounts: DataFrame,
    postings: DataFrame,
    snapshots: DataFrame,
    as_of_date: date,
    inactive_days: int,
) -> DataFrame:
    """Return accounts open on ``as_of_date`` with no postings in the ``inactive_days`` days ending on that date.

    Data after ``as_of_date`` is ignored.
    """
    is_open = is_valid_on_inclusive(
        "data_actual_date", "data_actual_end_date", as_of_date
    )
    legs = explode_posting_legs(postings.where(F.col("oper_date") <= as_of_date))
    last_activity = legs.groupBy("account_rk").agg(
        F.max("oper_date").alias("last_oper_date")
    )
    snapshots_to_date = snapshots.where(F.col("on_date") <= as_of_date)
    latest_snapshots = get_latest_versions(
        snapshots_to_date, ["account_rk"], "on_date", ["on_date", "balance_out"]
    )
    return (
        get_latest_accounts(accounts.where(is_open), "account_number")
        .join(last_activity, "account_rk", "left")
        .where(
            F.isnull("last_oper_date")
            | (F.col("last_oper_date") <= as_of_date - timedelta(days=inactive_days))
        )
        .withColumn("idle_days", F.datediff(F.lit(as_of_date), "last_oper_date"))
        .join(
            latest_snapshots.toDF("account_rk", "snapshot_date", "snapshot_balance"),
            "account_rk",
            "left",
        )
    )
