"""Debit and credit legs of postings, and their daily aggregates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.money import subtotal

CREDIT, DEBIT = "credit", "debit"


def explode_posting_legs(postings: DataFrame) -> DataFrame:
    """Split each posting into two rows, each with its ``side``, account, amount and offsetting account."""

    def select_legs(side: str, prefix: str, other_prefix: str) -> DataFrame:
        return postings.selectExpr(
            f"{prefix}_account_rk AS account_rk",
            "oper_date",
            "received_at",
            f"'{side}' AS side",
            f"{other_prefix}_account_rk AS other_account_rk",
            f"{prefix}_amount AS amount",
        )

    return select_legs(CREDIT, "credit", "debet").union(
        select_legs(DEBIT, "debet", "credit")
    )


def aggregate_daily_movements(postings: DataFrame) -> DataFrame:
    """Count and sum legs per account and day, in account currency. A missing or all-null side sums to 0.

    Most jobs start here: partial aggregation reduces even heavily skewed accounts to one row per day before any join.
    """
    is_credit = F.col("side") == CREDIT
    is_debit = F.col("side") == DEBIT
    return (
        explode_posting_legs(postings)
        .groupBy(F.col("oper_date").alias("on_date"), "account_rk")
        .agg(
            F.count_if(is_credit).alias("credit_legs"),
            F.count_if(is_debit).alias("debit_legs"),
            subtotal(F.when(is_credit, F.col("amount"))).alias("credit_amount"),
            subtotal(F.when(is_debit, F.col("amount"))).alias("debet_amount"),
        )
    )
