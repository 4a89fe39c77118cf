"""Reports on daily balances. Window partitions are bounded in size, with at most one row per day for an account."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.accounts import ACTIVE, PASSIVE, is_ruble
from tallyhouse.functions.dates import covered_days
from tallyhouse.functions.money import (
    MONEY,
    RATE,
    SUBTOTAL,
    TOTAL,
    rate_or_par,
    subtotal,
)
from tallyhouse.marts.dimensions import get_latest_accounts
from tallyhouse.marts.legs import DEBIT, explode_posting_legs
from tallyhouse.marts.rates import get_effective_rates, with_rate
from tallyhouse.operators.intervals import mark_islands
from tallyhouse.operators.merge import union_all
from tallyhouse.operators.ordered import cumulative_frame
from tallyhouse.periods import Period


def compute_open_positions(
    balances: DataFrame, currency_names: DataFrame, period: Period
) -> DataFrame:
    """Compute assets minus liabilities per day and foreign currency.

    ``balances`` must include the ``char_type`` and ``currency_code`` columns.
    """

    def sum_for_side(side: str, amount_column: str) -> Column:
        return subtotal(F.when(F.col("char_type") == side, F.col(amount_column)))

    measures = {
        "assets": sum_for_side(ACTIVE, "balance_out"),
        "liabilities": sum_for_side(PASSIVE, "balance_out"),
        "net": sum_for_side(ACTIVE, "balance_out")
        - sum_for_side(PASSIVE, "balance_out"),
        "net_rub": sum_for_side(ACTIVE, "balance_out_rub")
        - sum_for_side(PASSIVE, "balance_out_rub"),
    }
    keys = ["on_date", "currency_code"]
    positions = (
        balances.where(F.col("char_type").isin(ACTIVE, PASSIVE) & ~is_ruble())
        .groupBy(*keys)
        .agg(
            F.count("*").alias("accounts"),
            *(amount.cast(TOTAL).alias(name) for name, amount in measures.items())
        )
    )
    effective_dates = F.explode(
        covered_days(period.days(), "effective_from_date", "effective_to_date")
    )
    daily_names = (
        currency_names.withColumn("on_date", effective_dates)
        .groupBy("on_date", F.col("currency_cd").alias("currency_code"))
        .agg(F.min("currency_name").alias("currency_name"))
    )
    return positions.join(daily_names, keys, "left").select(
        *keys, "currency_name", "accounts", *measures
    )


def compute_revaluations(
    balance_intervals: DataFrame,
    opening_balances: DataFrame,
    rates: DataFrame,
    period: Period,
) -> DataFrame:
    """Compute the FX gain or loss on each account's carried-forward balance on days when its exchange rate changes."""
    opening_intervals = opening_balances.selectExpr(
        "account_rk", "on_date AS first_date", "on_date AS last_date", "balance_out"
    )
    account_window = Window.partitionBy("account_rk").orderBy("first_date")
    is_contiguous = (
        F.datediff("first_date", F.lag("last_date").over(account_window)) == 1
    )
    carried_balance = F.when(
        F.col("on_date") == F.col("first_date"), F.col("carried_in")
    ).otherwise(F.col("balance_out"))
    daily_balances = (
        union_all([balance_intervals, opening_intervals])
        .withColumn(
            "carried_in",
            F.when(is_contiguous, F.lag("balance_out").over(account_window)),
        )
        .where(F.col("first_date") >= period.first)
        .withColumn("on_date", F.explode(F.sequence("first_date", "last_date")))
        .withColumns(
            {
                "carried_balance": carried_balance,
                "previous_day": F.date_sub("on_date", 1),
            }
        )
        .where("carried_balance != 0")
    )
    daily_rates = get_effective_rates(rates, [period.eve, *period.days()])
    balances_with_rates = with_rate(
        with_rate(daily_balances, daily_rates, day="previous_day", name="old"),
        daily_rates,
        name="new",
    )
    old_rate = rate_or_par("old")
    new_rate = rate_or_par("new")
    gain = F.col("carried_balance") * (new_rate - old_rate).cast(RATE)
    return balances_with_rates.where(old_rate != new_rate).select(
        "on_date",
        "account_rk",
        "currency_rk",
        "carried_balance",
        old_rate.alias("old_rate"),
        new_rate.alias("new_rate"),
        gain.cast(MONEY).alias("revaluation_rub"),
        (F.isnull("old") | F.isnull("new")).alias("rate_missing"),
    )


def compute_balance_statistics(balances: DataFrame) -> DataFrame:
    """Compute each account's mean, min and max ruble balance over days with a balance. Ties use the earliest date."""
    lowest = F.min(F.struct("balance_out_rub", "on_date"))
    highest = F.min(F.struct((-F.col("balance_out_rub")).alias("negated"), "on_date"))
    day_count = F.count("*").cast("int")
    return balances.groupBy("account_rk").agg(
        day_count.alias("valid_days"),
        (F.sum("balance_out_rub") / day_count).cast(MONEY).alias("average_rub"),
        lowest["balance_out_rub"].alias("lowest_rub"),
        lowest["on_date"].alias("lowest_date"),
        (-highest["negated"]).alias("highest_rub"),
        highest["on_date"].alias("highest_date"),
    )


def find_negative_balance_periods(
    balance_intervals: DataFrame, period: Period
) -> DataFrame:
    """Group each account's consecutive days with a negative balance into periods (gaps and islands)."""
    negative_intervals = mark_islands(
        balance_intervals.where("balance_out < 0"),
        ["account_rk"],
        "first_date",
        "last_date",
    )
    negative_periods = negative_intervals.groupBy("account_rk", "island").agg(
        F.max("last_date").alias("last_date"),
        F.min(F.struct("balance_out", "first_date")).alias("lowest"),
    )
    return negative_periods.select(
        "account_rk",
        F.col("island").alias("first_date"),
        "last_date",
        (F.datediff("last_date", "island") + 1).alias("days"),
        F.col("lowest.balance_out").alias("lowest_balance"),
        F.col("lowest.first_date").alias("lowest_date"),
        (F.col("last_date") == period.last).alias("still_open"),
    )


def age_balances(
    postings: DataFrame, snapshots: DataFrame, accounts: DataFrame, period: Period
) -> DataFrame:
    """Compute the unsettled amount of each day's charges on active (asset) accounts, allocating all payments FIFO.

    Positive debits, negative credits and positive opening balances are charges; the opposite signs are payments.
    """
    signed_amount = F.when(F.col("side") == DEBIT, F.col("amount")).otherwise(
        -F.col("amount")
    )
    legs = explode_posting_legs(postings.where(period.holds("oper_date"))).select(
        "account_rk", "oper_date", signed_amount
    )
    opening_balances = snapshots.where(F.col("on_date") == period.eve).select(
        "account_rk", "on_date", "balance_out"
    )
    amount = F.col("amount")
    daily_totals = (
        legs.union(opening_balances)
        .toDF("account_rk", "origin_date", "amount")
        .groupBy("account_rk", "origin_date")
        .agg(
            subtotal(F.when(amount > 0, amount)).alias("charged"),
            subtotal(F.when(amount < 0, -amount)).alias("paid"),
        )
        .join(
            get_latest_accounts(accounts, "char_type").where(
                F.col("char_type") == ACTIVE
            ),
            "account_rk",
            "left_semi",
        )
    )
    account_window = Window.partitionBy("account_rk").orderBy("origin_date")
    unbounded_window = account_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    outstanding = F.sum("charged").over(cumulative_frame(account_window)).cast(
        SUBTOTAL
    ) - F.sum("paid").over(unbounded_window).cast(SUBTOTAL)
    return daily_totals.select(
        "account_rk",
        "origin_date",
        F.col("charged").cast(TOTAL),
        F.least("charged", outstanding).cast(TOTAL).alias("unsettled"),
        F.datediff(F.lit(period.last), "origin_date").alias("age_days"),
    ).where("unsettled > 0")
