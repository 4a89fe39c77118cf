"""Data quality checks for the posting table, which has no primary key and is therefore not deduplicated."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.money import TOTAL, total
from tallyhouse.marts.rates import value_postings
from tallyhouse.operators.ordered import (
    expand_range,
    add_running_totals,
    cumulative_frame,
)

# Postings that match on these columns are duplicates, regardless of arrival time.
POSTING_DEDUP_KEY = (
    "oper_date",
    "credit_account_rk",
    "debet_account_rk",
    "credit_amount",
    "debet_amount",
)


def check_double_entry(
    postings: DataFrame, accounts: DataFrame, rates: DataFrame, tolerance_rub: int = 1
) -> DataFrame:
    """Summarize the ruble differences between the debit and credit legs of each day's postings.

    A posting counts as unchecked if an amount is missing or either account has no version effective on that date.
    """
    valued = value_postings(
        postings.drop("received_at"), accounts, rates, "debet", "credit"
    )
    has_both_accounts = F.isnotnull("debet_number") & F.isnotnull("credit_number")
    diffs = valued.withColumn(
        "gap",
        F.when(has_both_accounts, F.abs(F.col("debet_rub") - F.col("credit_rub"))),
    )
    is_checked = F.isnotnull("gap")
    return diffs.groupBy("oper_date").agg(
        F.count("*").alias("postings"),
        F.count_if(~is_checked).alias("unchecked"),
        F.count_if(F.col("gap") > tolerance_rub).alias("unbalanced"),
        total(F.when(is_checked, F.col("debet_rub"))).alias("debet_rub"),
        total(F.when(is_checked, F.col("credit_rub"))).alias("credit_rub"),
        F.max("gap").cast(TOTAL).alias("largest_gap_rub"),
    )


def find_duplicate_postings(postings: DataFrame) -> DataFrame:
    """Find groups of duplicate postings. One arrival time suggests a duplicated row; several suggest a redelivery."""
    groups = postings.groupBy(*POSTING_DEDUP_KEY).agg(
        F.count("*").alias("copies"),
        F.count_distinct("received_at").alias("arrivals"),
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"),
    )
    return groups.where("copies > 1")


def match_reversals(postings: DataFrame) -> DataFrame:
    """Match the nth posting between two accounts to the nth posting with the same amounts in the opposite direction.

    Postings are first counted by day and direction. Aligning the two running counts gives ranges of match numbers
    that share both dates, which avoids sorting the individual postings in a group.
    """
    match_key = ["low_account_rk", "high_account_rk", "low_amount", "high_amount"]
    debits_low = F.col("debet_account_rk") < F.col("credit_account_rk")

    def normalize_legs(suffix: str) -> dict[str, Column]:
        debit = F.col(f"debet_{suffix}")
        credit = F.col(f"credit_{suffix}")
        low = F.when(debits_low, debit).otherwise(credit)
        high = F.when(debits_low, credit).otherwise(debit)
        return {f"low_{suffix}": low, f"high_{suffix}": high}

    daily_counts = (
        postings.dropna(subset=["credit_amount", "debet_amount"])
        .where("debet_account_rk != credit_account_rk")
        .withColumns(normalize_legs("account_rk") | normalize_legs("amount"))
        .groupBy(*match_key, debits_low.alias("debits_low"), "oper_date")
        .count()
    )
    cum_count = F.sum("count").over(
        cumulative_frame(
            Window.partitionBy(*match_key, "debits_low").orderBy("oper_date")
        )
    )
    match_window = Window.partitionBy(*match_key)
    has_reversal = F.min("debits_low").over(match_window) != F.max("debits_low").over(
        match_window
    )
    numbered = (
        daily_counts.withColumn("has_mirror", has_reversal)
        .where("has_mirror")
        .withColumn("last_no", cum_count)
    )

    desc_window = match_window.orderBy(F.desc("last_no"), "debits_low")

    def get_posting_date(direction: Column) -> Column:
        return F.min(F.when(direction, F.col("oper_date"))).over(
            cumulative_frame(desc_window)
        )

    ranges = numbered.select(
        *match_key,
        (F.lead("last_no", default=0).over(desc_window) + 1).alias("first_no"),
        "last_no",
        get_posting_date(F.col("debits_low")).alias("low_debit_date"),
        get_posting_date(~F.col("debits_low")).alias("low_credit_date"),
    ).dropna(subset=["low_debit_date", "low_credit_date"])
    days_apart = F.abs(F.datediff("low_debit_date", "low_credit_date")).alias(
        "days_apart"
    )
    matches = expand_range(ranges, F.col("first_no"), F.col("last_no"), "match_no")
    return matches.select(
        *match_key, "match_no", "low_debit_date", "low_credit_date", days_apart
    )


def monetary_unit_sample(
    postings: DataFrame, accounts: DataFrame, rates: DataFrame, step_rub: int
) -> DataFrame:
    """Sample the postings at which the running total of ruble debits crosses a multiple of ``step_rub``.

    The sort order is fixed, so the sample is deterministic. Postings of at least ``step_rub`` are always selected.
    """
    sort_cols = ["oper_date", "debet_account_rk", "credit_account_rk", "debet_amount"]
    valued = value_postings(
        postings.select(*sort_cols), accounts, rates, "debet"
    ).where("debet_rub > 0")
    totals = add_running_totals(
        valued.select(*sort_cols, "debet_rub"),
        [],
        sort_cols,
        cumulative_rub=F.col("debet_rub"),
    )

    def count_intervals(amount: Column) -> Column:
        return F.call_function("div", amount, F.lit(step_rub))

    hits = count_intervals(F.col("cumulative_rub")) - count_intervals(
        F.col("cumulative_rub") - F.col("debet_rub")
    )
    amount = F.col("debet_rub").cast(TOTAL).alias("amount_rub")
    return totals.select(
        F.col("cumulative_rub").cast(TOTAL), *sort_cols, amount, hits.alias("hits")
    ).where("hits > 0")
