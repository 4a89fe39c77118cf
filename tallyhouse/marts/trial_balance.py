"""Form 101, the trial balance: opening balance, turnovers and closing balance per ledger account, in rubles."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.accounts import is_ruble, ledger_code
from tallyhouse.functions.money import in_thousands, subtotal
from tallyhouse.marts.dimensions import (
    cast_chart_codes,
    get_latest_accounts,
    get_latest_chart,
)
from tallyhouse.operators.merge import union_all
from tallyhouse.periods import Period
from tallyhouse.schemas import REPORT, REPORT_AMOUNTS, REPORT_BUCKETS, REPORT_MEASURES

# Leaves enough precision to multiply an amount by a count without losing decimal places.
_MULTIPLICAND_TYPE = "decimal(27,8)"


def compute_account_measures(
    balances: DataFrame, turnover: DataFrame, period: Period
) -> DataFrame:
    """Compute each account's opening balance, debit and credit turnover, and closing balance for the period."""

    def select_balances(day: object, name: str) -> DataFrame:
        return balances.where(F.col("on_date") == day).selectExpr(
            "account_rk", f"balance_out_rub AS {name}"
        )

    movements = turnover.where(period.holds("on_date")).selectExpr(
        "account_rk", "debet_amount_rub AS turn_deb", "credit_amount_rub AS turn_cre"
    )
    facts = union_all(
        [
            select_balances(period.eve, "balance_in"),
            movements,
            select_balances(period.last, "balance_out"),
        ]
    )
    return facts.groupBy("account_rk").agg(
        *(F.sum(name).alias(name) for name in REPORT_MEASURES)
    )


def diff_reports(old: DataFrame, new: DataFrame) -> DataFrame:
    """Compare two reports for one period, marking each line ``added``, ``removed``, ``changed`` or ``unchanged``."""
    join_keys = ["ledger_account", "characteristic"]
    old = old.select(*join_keys, F.struct(*REPORT.columns).alias("old"))
    new = new.select(*join_keys, F.struct(*REPORT.columns).alias("new"))
    outcome = (
        F.when(F.isnull("old"), "added")
        .when(F.isnull("new"), "removed")
        .when(F.col("old") == F.col("new"), "unchanged")
        .otherwise("changed")
    )
    output_columns = {"chapter": "chapter"} | {
        measure: f"{measure}_total" for measure in REPORT_MEASURES
    }
    values = (
        F.col(version)[column].alias(f"{version}_{name}")
        for name, column in output_columns.items()
        for version in ("old", "new")
    )
    return old.join(new, join_keys, "full").select(
        *join_keys, outcome.alias("outcome"), *values
    )


def build_trial_balance(
    accounts: DataFrame,
    chart: DataFrame,
    balances: DataFrame,
    turnover: DataFrame,
    period: Period,
) -> DataFrame:
    """Build the trial balance with one row per ledger account and side, including those with no activity.

    Each account is counted once, using its latest version. The closing balance is read from the mart because
    revaluation makes it differ from the opening balance plus turnover.
    """
    in_bucket = _bucket_conditions()
    amounts = [
        subtotal(F.when(in_bucket[bucket], F.col(measure))).alias(f"{measure}_{bucket}")
        for measure in REPORT_MEASURES
        for bucket in REPORT_BUCKETS
    ]
    lines = (
        get_latest_accounts(accounts, "ledger_account", "char_type", "currency_code")
        .join(
            compute_account_measures(balances, turnover, period), "account_rk", "left"
        )
        .groupBy("ledger_account", "char_type")
        .agg(*amounts)
    )
    return _format_report(
        lines.join(get_latest_chart(chart, "chapter"), "ledger_account", "left"), period
    )


def build_trial_balance_per_version(
    accounts: DataFrame,
    chart: DataFrame,
    balances: DataFrame,
    turnover: DataFrame,
    period: Period,
) -> DataFrame:
    """Reproduce the trial balance of a legacy warehouse that ignores validity dates, for migration checks.

    With n versions of an account and m of its chart row, balances are counted n*m times and turnovers n*n*m times.
    These factors are applied as weights to avoid join fan-out.
    """
    version_counts = [
        F.count_if(condition).alias(f"own_{bucket}")
        for bucket, condition in _bucket_conditions().items()
    ]
    total_version_counts = {
        f"all_{b}": F.sum(f"own_{b}").over(Window.partitionBy("account_rk"))
        for b in REPORT_BUCKETS
    }

    def get_weight(measure: str, bucket: str) -> Column:
        return (
            F.col("own_total") * F.col(f"all_{bucket}")
            if measure.startswith("turn")
            else F.col(f"own_{bucket}")
        )

    amounts = [
        subtotal(_multiply_by_count(measure, get_weight(measure, bucket))).alias(
            f"{measure}_{bucket}"
        )
        for measure in REPORT_MEASURES
        for bucket in REPORT_BUCKETS
    ]
    lines = (
        accounts.groupBy(
            "account_rk", ledger_code().alias("ledger_account"), "char_type"
        )
        .agg(*version_counts)
        .withColumns(total_version_counts)
        .join(
            compute_account_measures(balances, turnover, period), "account_rk", "left"
        )
        .groupBy("ledger_account", "char_type")
        .agg(*amounts)
        .join(
            cast_chart_codes(chart).groupBy("ledger_account", "chapter").count(),
            "ledger_account",
            "left",
        )
    )
    chart_row_count = F.coalesce("count", F.lit(1))
    return _format_report(
        lines.withColumns(
            {
                amount: _multiply_by_count(amount, chart_row_count)
                for amount in REPORT_AMOUNTS
            }
        ),
        period,
    )


def _bucket_conditions() -> dict[str, Column]:
    return {"rub": is_ruble(), "val": ~is_ruble(), "total": F.lit(True)}


def _multiply_by_count(amount: str, count: Column) -> Column:
    return F.col(amount).cast(_MULTIPLICAND_TYPE) * count.cast("int")


def _format_report(lines: DataFrame, period: Period) -> DataFrame:
    header_columns = {
        "from_date": F.lit(period.first),
        "to_date": F.lit(period.last),
        "characteristic": F.col("char_type"),
    }
    amounts_in_thousands = {
        f"r_{amount}": in_thousands(F.col(amount)) for amount in REPORT_AMOUNTS
    }
    return REPORT.conform(lines.withColumns(header_columns | amounts_in_thousands))
