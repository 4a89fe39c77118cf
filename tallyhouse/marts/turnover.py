"""Daily credit and debit turnover per account, in account currency and in rubles."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.money import MONEY, to_rubles, or_zero, rate_or_par
from tallyhouse.marts.dimensions import get_snapshot_currencies
from tallyhouse.marts.legs import aggregate_daily_movements
from tallyhouse.marts.rates import get_effective_rates, get_quoted_rates, with_rate
from tallyhouse.operators.merge import union_all
from tallyhouse.periods import collect_distinct_days
from tallyhouse.schemas import TURNOVER

_SIDES = ("credit", "debet")


def compute_daily_turnover(
    postings: DataFrame, snapshots: DataFrame, rates: DataFrame
) -> DataFrame:
    """Compute turnover mart rows for every date in the given postings."""
    return value_movements(aggregate_daily_movements(postings), snapshots, rates)


def value_movements(
    movements: DataFrame, snapshots: DataFrame, rates: DataFrame
) -> DataFrame:
    """Add ruble amounts to daily movements and conform them to the turnover schema.

    An account's currency comes from its latest balance snapshot; accounts with no snapshot are dropped. A rate
    applies only on its quote date; on other days the ruble amount equals the account-currency amount.
    """
    with_currency = movements.join(get_snapshot_currencies(snapshots), "account_rk")
    return TURNOVER.conform(
        _with_rubles(with_rate(with_currency, get_quoted_rates(rates)))
    )


def add_movements(
    turnover: DataFrame,
    movements: DataFrame,
    snapshots: DataFrame,
    rates: DataFrame,
    num_partitions: int,
) -> DataFrame:
    """Incrementally add daily movements to existing turnover.

    Affected rows are revalued as in ``value_movements``; other rows are unchanged. A single shuffle by account, with
    at most two rows per account and day, serves both the merge and the currency lookup.
    """
    # Most ruble values equal the account-currency amount, so null them out to reduce shuffle size.
    old_columns = [f"{side}_amount AS {side}_old" for side in _SIDES]
    old_columns += [
        f"nullif({side}_amount_rub, {side}_amount) AS {side}_old_rub" for side in _SIDES
    ]
    new_columns = [f"CAST({side}_amount AS {MONEY}) AS {side}_new" for side in _SIDES]
    combined = union_all(
        [
            turnover.selectExpr(*TURNOVER.key, *old_columns),
            movements.selectExpr(*TURNOVER.key, *new_columns),
        ]
    )
    aggregates = (
        F.max(name).alias(name) for name in combined.columns if name not in TURNOVER.key
    )
    daily = (
        combined.repartition(num_partitions, "account_rk")
        .groupBy(*TURNOVER.key)
        .agg(*aggregates)
    )
    currencies = get_snapshot_currencies(
        snapshots.repartition(num_partitions, "account_rk")
    ).withColumn("has_snapshot", F.lit(True))
    merged = with_rate(
        daily.join(currencies, "account_rk", "left"), get_quoted_rates(rates)
    )

    has_update = F.col("has_snapshot") & F.isnotnull("credit_new")
    for side in _SIDES:
        amount = f"{side}_amount"
        old = F.col(f"{side}_old")
        rubles = F.when(has_update, to_rubles(amount, "rate")).otherwise(
            F.coalesce(f"{side}_old_rub", old)
        )
        merged = merged.withColumn(
            amount,
            F.when(has_update, or_zero(old) + F.col(f"{side}_new")).otherwise(old),
        )
        merged = merged.withColumn(f"{amount}_rub", rubles)
    return TURNOVER.conform(merged.where(has_update | F.isnotnull("credit_old")))


def compute_turnover_at_effective_rates(
    postings: DataFrame, snapshots: DataFrame, rates: DataFrame
) -> DataFrame:
    """Value turnover at effective rates. ``<side>_gap_rub`` is the difference from the mart's quote-date valuation."""
    movements = aggregate_daily_movements(postings).join(
        get_snapshot_currencies(snapshots), "account_rk"
    )
    with_rates = with_rate(
        movements,
        get_effective_rates(rates, collect_distinct_days(postings, "oper_date")),
    )
    valued = _with_rubles(
        with_rate(with_rates, get_quoted_rates(rates), name="quoted_rate")
    )
    gaps = {
        side: F.col(f"{side}_amount_rub") - to_rubles(f"{side}_amount", "quoted_rate")
        for side in _SIDES
    }
    return valued.select(
        *(F.col(field.name).cast(field.type) for field in TURNOVER.fields),
        rate_or_par("rate").alias("rate"),
        *(gap.cast(MONEY).alias(f"{side}_gap_rub") for side, gap in gaps.items()),
    )


def compute_turnover_per_snapshot(
    postings: DataFrame, snapshots: DataFrame, rates: DataFrame
) -> DataFrame:
    """Reproduce the turnover of a legacy warehouse that joins legs to every snapshot row, for migration checks.

    Each side's sum is multiplied by the account's number of snapshots in a currency, and an account with several
    currencies has a row for each combination of a credit and a debit currency.
    """
    snapshot_counts = snapshots.groupBy("account_rk", "currency_rk").count()
    movements = aggregate_daily_movements(postings)
    for side, leg_count_column in zip(_SIDES, ("credit_legs", "debit_legs")):
        counts = snapshot_counts.toDF(
            "snapshot_account_rk", f"{side}_currency_rk", "snapshots"
        )
        weighted_amount = F.col(f"{side}_amount").cast(MONEY) * F.coalesce(
            "snapshots", F.lit(0)
        ).cast("int")
        movements = (
            movements.join(
                counts,
                (F.col("account_rk") == F.col("snapshot_account_rk"))
                & (F.col(leg_count_column) > 0),
                "left",
            )
            .withColumns(
                {
                    f"{side}_amount": weighted_amount,
                    f"has_{side}": F.isnotnull("snapshots"),
                }
            )
            .drop("snapshot_account_rk", "snapshots")
        )
    currency = F.coalesce("credit_currency_rk", "debet_currency_rk")
    matched = movements.where("has_credit OR has_debet").withColumn(
        "currency_rk", currency
    )
    return TURNOVER.conform(_with_rubles(with_rate(matched, get_quoted_rates(rates))))


def _with_rubles(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {f"{side}_amount_rub": to_rubles(f"{side}_amount", "rate") for side in _SIDES}
    )
