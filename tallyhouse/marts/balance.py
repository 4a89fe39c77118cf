"""End-of-day balances, carried forward from day to day."""

import math
from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallyhouse.functions.accounts import side_sign
from tallyhouse.functions.money import MONEY, to_rubles, or_zero
from tallyhouse.marts.dimensions import build_account_timeline
from tallyhouse.marts.rates import get_effective_rates, with_rate
from tallyhouse.operators.merge import union_all
from tallyhouse.operators.ordered import before, cumulative_frame
from tallyhouse.periods import Period
from tallyhouse.schemas import BALANCES
from tallyhouse.session import shuffle_partitions

_VERSION_COLUMNS = ("char_type", "currency_rk", "currency_code")


def build_opening_balances(
    snapshots: DataFrame, rates: DataFrame, day: date
) -> DataFrame:
    """Build the balance mart's opening rows from the given day's snapshot, valued at that day's rates."""
    with_rates = with_rate(
        snapshots.where(F.col("on_date") == day), get_effective_rates(rates, [day])
    )
    return BALANCES.conform(
        with_rates.withColumn("balance_out_rub", to_rubles("balance_out", "rate"))
    )


def compute_balance_intervals(
    accounts: DataFrame,
    turnover: DataFrame,
    opening: DataFrame,
    period: Period,
    min_partitions: int = 1,
) -> DataFrame:
    """Compute each account's ``balance_out`` over intervals (``first_date`` to ``last_date``) with no changes.

    ``opening`` holds the balances for the day before the period. Each day's net debit is added to the previous balance
    for an active account and subtracted for a passive one. The balance resets to 0 after a day with no effective
    version, and is 0 while the account side is unknown.

    The running sum covers only days with a movement or version change, so it needs one shuffle by account regardless
    of period length, with at most two rows per account and day.
    """
    versions = build_account_timeline(accounts, _VERSION_COLUMNS, period).select(
        "account_rk",
        F.col("valid_from").alias("on_date"),
        F.struct("valid_to", *_VERSION_COLUMNS).alias("version"),
    )
    movements = turnover.where(period.holds("on_date")).selectExpr(
        "account_rk", "on_date", "debet_amount - credit_amount AS net_debit"
    )
    opening_balances = opening.where(F.col("on_date") == period.eve).select(
        "account_rk", "on_date", "balance_out"
    )

    # Intervals are later exploded into daily rows, so Spark must not coalesce these partitions based on input size.
    num_partitions = max(shuffle_partitions(accounts.sparkSession), min_partitions)
    events = union_all([versions, movements, opening_balances]).repartition(
        num_partitions, "account_rk"
    )

    balance_window = cumulative_frame(_event_order_window("account_rk", "restarts"))
    delta = F.coalesce(
        "balance_out",
        F.col("net_debit") * side_sign("in_force.char_type").cast("decimal(1,0)"),
    )
    return (
        _resolve_event_versions(events, period)
        .select(
            "account_rk",
            F.col("on_date").alias("first_date"),
            F.least(F.date_sub("next_date", 1), "in_force.valid_to").alias("last_date"),
            or_zero(F.sum(delta).over(balance_window)).cast(MONEY).alias("balance_out"),
            *(F.col(f"in_force.{name}").alias(name) for name in _VERSION_COLUMNS),
        )
        .where(F.col("first_date").between(period.first, F.col("last_date")))
    )


def repartition_by_week(
    intervals: DataFrame, period: Period, num_partitions: int
) -> DataFrame:
    """Split intervals at the period's week boundaries and repartition by week and account hash.

    Exploding the result keeps each day's balances in few files without shuffling the daily rows. The partition count
    is fixed at roughly ``num_partitions`` because Spark would size partitions by the interval data, which is a poor
    estimate of the daily rows each task must then sort.
    """

    def week_index(date_column: str) -> Column:
        return F.floor(F.datediff(date_column, F.lit(period.first)) / 7).cast("int")

    start = F.date_add(F.lit(period.first), F.col("week") * 7)
    bounds = {
        "first_date": F.greatest("first_date", start),
        "last_date": F.least("last_date", F.date_add(start, 6)),
    }
    weeks = intervals.withColumn(
        "week", F.explode(F.sequence(week_index("first_date"), week_index("last_date")))
    )
    num_days = max(len(period.days()), 1)
    buckets_per_week = math.ceil(num_partitions * min(num_days, 7) / num_days)
    partition_id = F.col("week") * buckets_per_week + F.pmod(
        F.xxhash64("account_rk"), buckets_per_week
    ).cast("int")
    return (
        weeks.withColumns(bounds)
        .repartitionById(math.ceil(num_days / 7) * buckets_per_week, partition_id)
        .drop("week")
    )


def compute_daily_balances(
    intervals: DataFrame,
    rates: DataFrame,
    period: Period,
    rate_date: date | None = None,
) -> DataFrame:
    """Explode intervals into one row per valid account and day in the period, with the effective side and currency.

    The full balance is valued at each day's rate, or at the ``rate_date`` rate throughout if one is given.
    """
    first = F.greatest("first_date", F.lit(period.first))
    last = F.least("last_date", F.lit(period.last))
    daily = intervals.where(first <= last).withColumn(
        "on_date", F.explode(F.sequence(first, last))
    )
    daily = daily.withColumn(
        "rate_date", F.lit(rate_date) if rate_date else F.col("on_date")
    )
    with_rates = with_rate(
        daily,
        get_effective_rates(rates, [rate_date] if rate_date else period.days()),
        day="rate_date",
    )
    valued = with_rates.withColumn("balance_out_rub", to_rubles("balance_out", "rate"))
    return valued.select(*BALANCES.columns, *_VERSION_COLUMNS)


def diff_balances(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the balances that changed between two versions of the mart, for account and date keys present in both."""

    def prefix_balances(df: DataFrame, prefix: str) -> DataFrame:
        return df.select(*BALANCES.columns).toDF(
            *BALANCES.key, f"{prefix}_balance", f"{prefix}_balance_rub"
        )

    change = (
        (F.col("new_balance") - F.col("old_balance"))
        .cast(MONEY)
        .alias("balance_change")
    )
    return (
        prefix_balances(old, "old")
        .join(prefix_balances(new, "new"), list(BALANCES.key))
        .where("old_balance != new_balance")
        .select(
            *BALANCES.key,
            "old_balance",
            "new_balance",
            change,
            "old_balance_rub",
            "new_balance_rub",
        )
    )


def _event_order_window(*keys: str) -> WindowSpec:
    """Return a window ordered by date, with version changes sorted before same-day movements."""
    return Window.partitionBy(*keys).orderBy("on_date", F.isnull("version"))


def _resolve_event_versions(events: DataFrame, period: Period) -> DataFrame:
    """Forward-fill account versions onto events and drop movements with no effective version.

    Added columns include ``in_force`` (the effective version), ``next_date`` (the account's next event date) and
    ``restarts`` (the running count of balance resets to zero).
    """
    account_window = _event_order_window("account_rk")
    previous_valid_to = F.coalesce(
        F.max("version.valid_to").over(before(account_window)), F.lit(period.eve)
    )
    is_after_gap = F.datediff("on_date", previous_valid_to) > 1
    derived_columns = {
        "is_restart": F.isnotnull("version")
        & (is_after_gap | (side_sign("version.char_type") == 0)),
        "in_force": F.last("version", ignorenulls=True).over(
            cumulative_frame(account_window)
        ),
        "next_date": F.lead("on_date").over(account_window),
    }
    return (
        events.withColumns(derived_columns)
        .withColumn(
            "restarts", F.count_if("is_restart").over(cumulative_frame(account_window))
        )
        .where(F.col("on_date") <= F.coalesce("in_force.valid_to", F.lit(period.eve)))
    )
