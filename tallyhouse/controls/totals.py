"""Reconcile stored figures against independently computed control totals."""

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.accounts import is_ruble, side_sign
from tallyhouse.functions.money import SUBTOTAL, TOTAL, or_zero, subtotal
from tallyhouse.marts.dimensions import get_latest_accounts
from tallyhouse.marts.legs import aggregate_daily_movements
from tallyhouse.operators.merge import union_all
from tallyhouse.operators.ordered import cumulative_frame
from tallyhouse.periods import Period
from tallyhouse.schemas import REPORT_AMOUNTS, REPORT_BUCKETS

# Maps each ruble control total to the report measure it must equal.
_CHECKED_MEASURES = {
    "opening_rub": "balance_in",
    "debet_rub": "turn_deb",
    "credit_rub": "turn_cre",
    "closing_rub": "balance_out",
}
_TOTALS = (
    "opening",
    "opening_rub",
    "debet_rub",
    "credit_rub",
    "closing",
    "closing_rub",
)


def compare_with_report(
    accounts: DataFrame,
    balances: DataFrame,
    turnover: DataFrame,
    report: DataFrame,
    period: Period,
) -> DataFrame:
    """Compare opening, turnover and closing totals with the report, per ledger account and currency bucket.

    A total with no input values stays null, to distinguish an empty bucket from one that nets to zero.
    """

    def get_balances_on(day: object, name: str) -> DataFrame:
        day_balances = balances.where(F.col("on_date") == day)
        return day_balances.selectExpr(
            "account_rk", f"balance_out AS {name}", f"balance_out_rub AS {name}_rub"
        )

    period_turnover = turnover.where(period.holds("on_date")).selectExpr(
        "account_rk", "debet_amount_rub AS debet_rub", "credit_amount_rub AS credit_rub"
    )
    sum_exprs = [F.sum(name).cast(TOTAL).alias(name) for name in _TOTALS]
    facts = union_all(
        [
            get_balances_on(period.eve, "opening"),
            period_turnover,
            get_balances_on(period.last, "closing"),
        ]
    )
    buckets = F.array(F.when(is_ruble(), "rub").otherwise("val"), F.lit("total"))
    totals = (
        get_latest_accounts(accounts, "ledger_account", "currency_code")
        .join(facts.groupBy("account_rk").agg(*sum_exprs), "account_rk", "left")
        .withColumn("bucket", F.explode(buckets))
        .groupBy("ledger_account", "bucket")
        .agg(F.count("*").alias("accounts"), *sum_exprs)
    )
    matches = reduce(
        and_,
        (
            or_zero(name) == or_zero(measure)
            for name, measure in _CHECKED_MEASURES.items()
        ),
    )
    joined = totals.join(
        _unpivot_report_by_bucket(report, period), ["ledger_account", "bucket"], "left"
    )
    return joined.select(*totals.columns, matches.alias("matches_report"))


def _unpivot_report_by_bucket(report: DataFrame, period: Period) -> DataFrame:
    period_report = report.where(
        (F.col("from_date") == period.first) & (F.col("to_date") == period.last)
    )
    measures = _CHECKED_MEASURES.values()
    buckets = (
        F.struct(
            F.lit(bucket).alias("bucket"),
            *(F.col(f"{measure}_{bucket}").alias(measure) for measure in measures),
        )
        for bucket in REPORT_BUCKETS
    )
    ledger_totals = period_report.groupBy("ledger_account").agg(
        *(F.sum(name).alias(name) for name in REPORT_AMOUNTS)
    )
    return ledger_totals.select("ledger_account", F.inline(F.array(*buckets)))


def reconcile_snapshots(
    snapshots: DataFrame, postings: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Compare each snapshot with the account's previous snapshot plus the postings in between.

    The outcome is ``unknown`` if a balance is missing, the account side is unknown or the currency has changed.
    """
    account_window = Window.partitionBy("account_rk").orderBy("on_date")
    previous = F.lag(F.struct("on_date", "currency_rk", "balance_out")).over(
        account_window
    )
    snapshot_pairs = snapshots.withColumn("previous", previous).where(
        F.isnotnull("previous")
    )

    # Backward-fill to assign each day's movements to the nearest snapshot on or after that day.
    boundaries = snapshot_pairs.selectExpr(
        "account_rk", "on_date", "struct(on_date, previous.on_date AS since) AS up_to"
    )
    desc_window = cumulative_frame(
        Window.partitionBy("account_rk").orderBy(F.desc("on_date"), F.isnull("up_to"))
    )
    interval_movements = (
        union_all(
            [
                boundaries,
                aggregate_daily_movements(postings).join(
                    snapshot_pairs, "account_rk", "left_semi"
                ),
            ]
        )
        .withColumn("up_to", F.last("up_to", ignorenulls=True).over(desc_window))
        .where(F.col("on_date") > F.col("up_to.since"))
        .groupBy("account_rk", F.col("up_to.on_date").alias("on_date"))
        .agg(
            subtotal("debet_amount").alias("debits"),
            subtotal("credit_amount").alias("credits"),
        )
    )

    net_debit = F.col("debits") - F.col("credits")
    balance_change = F.when(side_sign() == 1, net_debit).when(
        side_sign() == -1, -net_debit
    )
    same_currency = F.equal_null("currency_rk", "previous.currency_rk")
    expected = F.when(
        same_currency, F.col("previous.balance_out") + balance_change
    ).cast(SUBTOTAL)
    difference = F.col("balance_out") - expected
    outcome = (
        F.when(difference == 0, "matched")
        .when(difference != 0, "mismatched")
        .otherwise("unknown")
    )
    return (
        snapshot_pairs.join(
            get_latest_accounts(accounts, "char_type"), "account_rk", "left"
        )
        .join(interval_movements, ["account_rk", "on_date"])
        .select(
            "account_rk",
            "on_date",
            F.col("previous.on_date").alias("previous_date"),
            F.col("debits").cast(TOTAL),
            F.col("credits").cast(TOTAL),
            expected.cast(TOTAL).alias("expected"),
            F.col("balance_out").alias("reported"),
            difference.cast(TOTAL).alias("difference"),
            outcome.alias("outcome"),
        )
    )
