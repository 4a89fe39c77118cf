"""Sketch-based distinct account counts, amount quantiles and frequent account pairs."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.marts.dimensions import get_latest_accounts, with_debit_ledger
from tallyhouse.marts.legs import explode_posting_legs
from tallyhouse.operators.joins import lookup_join, materialize_unless_small

# 2^14 registers: at most 16 KiB per sketch, for a standard error of 0.8%.
_SKETCH_BITS = 14
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000
# Hash buckets per possible frequent pair, so at most one bucket in this many reaches the support threshold.
_COUNTERS_PER_PAIR = 32
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def daily_activity_sketches(postings: DataFrame, accounts: DataFrame) -> DataFrame:
    """Compute the exact leg count and a HyperLogLog sketch of accounts with postings, per day and ledger account."""
    legs = explode_posting_legs(postings).select("account_rk", "oper_date")
    enriched_legs = lookup_join(
        legs,
        materialize_unless_small(get_latest_accounts(accounts, "ledger_account")),
        ["account_rk"],
        "left",
    )
    sketch = F.hll_sketch_agg("account_rk", _SKETCH_BITS).alias("accounts_sketch")
    return enriched_legs.groupBy("oper_date", "ledger_account").agg(
        F.count("*").alias("legs"), sketch
    )


def active_accounts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct active accounts by day, week and month by merging the daily sketches."""
    periods = sketches.selectExpr(
        "*",
        "stack(3, 'day', oper_date, 'week', trunc(oper_date, 'week'), 'month', trunc(oper_date, 'month')) "
        "AS (grain, period_start)",
    )
    estimate = F.hll_sketch_estimate(F.hll_union_agg("accounts_sketch")).alias(
        "active_accounts"
    )
    return periods.groupBy("grain", "period_start", "ledger_account").agg(
        F.sum("legs").alias("legs"), estimate
    )


def estimate_amount_quantiles(postings: DataFrame, accounts: DataFrame) -> DataFrame:
    """Compute the count, min, max and approximate quantiles of debit amounts per ledger account and currency.

    Spark's sketch uses doubles, which cannot represent every amount exactly. A second pass therefore maps each estimate
    back to its original decimal amount, taking the smallest if several cast to the same double (about 15 digits).
    """
    group_keys = ["ledger_account", "currency_code"]
    debits = postings.select("debet_account_rk", "debet_amount").dropna(
        subset="debet_amount"
    )
    amounts = with_debit_ledger(debits, accounts).select(*group_keys, "debet_amount")
    amount = F.col("debet_amount")
    estimates = F.percentile_approx(
        amount.cast("double"), list(QUANTILES.values()), _QUANTILE_ACCURACY
    )
    group_estimates = materialize_unless_small(
        amounts.groupBy(*group_keys).agg(estimates.alias("estimates"))
    )
    quantiles = (
        F.min(F.when(F.col("as_double") == F.col("estimates")[index], amount)).alias(
            name
        )
        for index, name in enumerate(QUANTILES)
    )
    return (
        lookup_join(
            amounts.withColumn("as_double", amount.cast("double")),
            group_estimates,
            group_keys,
            null_safe=True,
        )
        .groupBy(*group_keys)
        .agg(
            F.count("*").alias("postings"),
            F.min(amount).alias("smallest"),
            *quantiles,
            F.max(amount).alias("largest"),
        )
    )


def find_frequent_pairs(postings: DataFrame, min_support: float) -> DataFrame:
    """Find the debit and credit account pairs whose share of all postings is at least ``min_support``.

    Pairs are first hashed into a fixed number of buckets, whose counts are summed across tasks. At most 1 / min_support
    buckets reach the threshold. Only their pairs are then counted exactly, so most rare pairs are never shuffled.
    """
    pair_keys = ["debet_account_rk", "credit_account_rk"]
    total = postings.count()
    is_frequent = F.col("count") / max(total, 1) >= min_support
    bucket_id = F.pmod(
        F.xxhash64(*pair_keys), F.lit(math.ceil(_COUNTERS_PER_PAIR / min_support))
    )
    hashed = postings.select(*pair_keys, bucket_id.alias("counter"))
    candidates = materialize_unless_small(
        hashed.groupBy("counter").count().where(is_frequent).select("counter")
    )
    pair_counts = (
        lookup_join(hashed, candidates, ["counter"], "left_semi")
        .groupBy(*pair_keys)
        .count()
        .where(is_frequent)
    )
    return pair_counts.select(
        *pair_keys,
        F.col("count").alias("postings"),
        F.lit(total).cast("bigint").alias("total_postings"),
    )
