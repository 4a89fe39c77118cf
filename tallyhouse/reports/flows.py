"""Reports on turnover: by account, between ledger accounts and rolled up by the chart of accounts."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallyhouse.functions.accounts import ledger_code, side_sign
from tallyhouse.functions.money import TOTAL, or_zero, total
from tallyhouse.marts.dimensions import get_latest_accounts, get_latest_chart
from tallyhouse.marts.rates import value_postings
from tallyhouse.operators.ordered import cumulative_frame
from tallyhouse.sources.scratch import materialize

# Hierarchy levels of the chart of accounts, from least to most granular.
CHART_LEVELS = ("chapter", "section_number", "ledger1_account", "ledger_account")


def roll_up_report(report: DataFrame, chart: DataFrame) -> DataFrame:
    """Roll up one period's trial balance to every level of the chart of accounts; ``depth`` 0 is the grand total."""

    def sum_closing_balance(sign: int) -> Column:
        return total(
            F.when(side_sign("characteristic") == sign, F.col("balance_out_total"))
        )

    measures = {
        "balance_in": total("balance_in_total"),
        "turn_deb": total("turn_deb_total"),
        "turn_cre": total("turn_cre_total"),
        "active_out": sum_closing_balance(1),
        "passive_out": sum_closing_balance(-1),
        "other_out": sum_closing_balance(0),
    }
    depth = (len(CHART_LEVELS) - F.bit_count(F.grouping_id())).alias("depth")
    enriched = report.join(
        get_latest_chart(chart, "section_number", "ledger1_account"),
        "ledger_account",
        "left",
    )
    subtotals = enriched.rollup(*CHART_LEVELS).agg(
        depth, *(amount.alias(name) for name, amount in measures.items())
    )
    return subtotals.select("depth", *CHART_LEVELS, *measures)


def build_correspondence_matrix(
    postings: DataFrame, accounts: DataFrame, rates: DataFrame
) -> DataFrame:
    """Aggregate monthly flows from debit to credit ledger accounts, using account versions as of each posting date."""
    pruned_postings = postings.drop("received_at")
    grouped = value_postings(
        pruned_postings, accounts, rates, "debet", "credit"
    ).groupBy(
        F.trunc("oper_date", "month").alias("month_start"),
        ledger_code("debet_number").alias("debet_ledger"),
        ledger_code("credit_number").alias("credit_ledger"),
    )
    return grouped.agg(
        F.count("*").alias("postings"),
        F.count_distinct("debet_account_rk", "credit_account_rk").alias(
            "account_pairs"
        ),
        total("debet_rub").alias("amount_rub"),
    )


def rank_accounts(turnover: DataFrame, accounts: DataFrame, top_n: int) -> DataFrame:
    """Return the top accounts by ruble turnover per month and ledger account, with their shares of the group total.

    Spark keeps only each group's ``top_n`` rows per input partition before the ranking shuffle. Group totals use a
    separate aggregation because a window would need all of a group's rows in one task.
    """
    group_keys = ["month_start", "ledger_account"]
    monthly_turnover = (
        turnover.groupBy(F.trunc("on_date", "month").alias("month_start"), "account_rk")
        .agg(
            total(F.col("debet_amount_rub") + F.col("credit_amount_rub")).alias(
                "turnover_rub"
            )
        )
        .where("turnover_rub > 0")
        .join(get_latest_accounts(accounts, "ledger_account"), "account_rk")
    )
    monthly_turnover = materialize(monthly_turnover)
    rank = F.row_number().over(
        Window.partitionBy(*group_keys).orderBy(F.desc("turnover_rub"), "account_rk")
    )
    top_accounts = monthly_turnover.withColumn("place", rank).where(
        F.col("place") <= top_n
    )
    totals = monthly_turnover.groupBy(*group_keys).agg(
        F.sum("turnover_rub").cast("double").alias("group_rub")
    )
    cumulative_turnover = F.sum("turnover_rub").over(
        cumulative_frame(Window.partitionBy(*group_keys).orderBy("place"))
    )
    return top_accounts.join(totals, group_keys).select(
        *group_keys,
        "place",
        "account_rk",
        "turnover_rub",
        (F.col("turnover_rub") / F.col("group_rub")).alias("share"),
        (cumulative_turnover / F.col("group_rub")).alias("cumulative_share"),
    )


def compute_rolling_weekly_turnover(turnover: DataFrame) -> DataFrame:
    """Compute ruble turnover per account and day for the trailing seven calendar days and the preceding seven."""
    account_window = Window.partitionBy("account_rk").orderBy("day_no")
    current_week = account_window.rangeBetween(-6, 0)
    prior_week = account_window.rangeBetween(-13, -7)

    def sum_turnover(frame: WindowSpec, suffix: str) -> list[Column]:
        amounts = {
            side: or_zero(F.sum(f"{side}_amount_rub").over(frame))
            for side in ("debet", "credit")
        }
        return [
            amount.cast(TOTAL).alias(f"{side}_{suffix}")
            for side, amount in amounts.items()
        ]

    return turnover.withColumn("day_no", F.unix_date("on_date")).select(
        "on_date",
        "account_rk",
        *sum_turnover(current_week, "7d_rub"),
        F.count("*").over(current_week).cast("int").alias("active_days_7d"),
        *sum_turnover(prior_week, "prior_7d_rub"),
        (F.col("day_no") - F.lag("day_no").over(account_window)).alias(
            "days_since_previous"
        ),
    )
