"""Score postings by how far they deviate from the other postings of their accounts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import time_slot, utc_date
from tallyhouse.functions.money import TOTAL
from tallyhouse.marts.rates import value_postings
from tallyhouse.operators.joins import KeyBitmapFilter, lookup_join
from tallyhouse.sources.scratch import Scratch

REASONS = ("size", "timing", "counterparty")
# Pseudo-counts for smoothing account statistics towards the bank-wide prior: one for mean size, one for the rest.
_PRIOR_FOR_MEAN, _PRIOR_POSTINGS = 1, 4
# Lower bound on the bank-wide variance of log amounts.
_MIN_VARIANCE = 2.0
_OFFICE_HOURS = (6, 19)
_NUM_TIMING_CATEGORIES = 8


def detect_anomalous_postings(
    postings: DataFrame, accounts: DataFrame, rates: DataFrame, threshold: float
) -> DataFrame:
    """Return postings where any of three anomaly scores reaches the threshold for the debit or credit account.

    Scores are comparable to z-scores and use leave-one-out account statistics. Accounts with fewer postings are
    smoothed more heavily towards the bank-wide prior, and a new account is scored against the prior alone.

    - ``size``: deviation of the log ruble amount from the account's mean on that leg.
    - ``timing``: rarity, for the account, of the combination of weekend, out-of-hours and different-day arrival flags.
    - ``counterparty``: rarity of one-off counterparties for the account, if this posting involves one.
    """
    scratch = Scratch(postings.sparkSession)
    scored = valued = _convert_debits_to_rubles(postings, accounts, rates, scratch)
    account_cols = ["debet_account_rk", "credit_account_rk"]
    one_offs = scratch.keep(
        postings.dropna(subset=account_cols)
        .groupBy(*account_cols)
        .count()
        .where("count = 1")
        .drop("count")
    )
    bank_stats = _add_features(valued).agg(*_profile_aggregates()).first().asDict() | {
        "one_offs": one_offs.count()
    }

    # Recompute the size and timing features after each join, which is far cheaper than shuffling them.
    for account_col in account_cols:
        profiles = (
            _add_features(valued).groupBy(account_col).agg(*_profile_aggregates())
        )
        profiles = profiles.join(
            one_offs.groupBy(account_col).agg(F.count("*").alias("one_offs")),
            account_col,
            "left",
        )
        with_profiles = _add_features(
            lookup_join(scored, profiles, [account_col], "left", keys_like=postings)
        )
        scores = (
            F.greatest(
                name if name in scored.columns else F.lit(0.0), F.round(score, 3)
            ).alias(name)
            for name, score in _anomaly_scores(bank_stats).items()
        )
        scored = with_profiles.select(*valued.columns, *scores)

    # The scores so far assume every posting is a one-off. Check that only for candidates that reach the threshold.
    candidates = scratch.keep(
        scored.where(F.greatest(*(f"{name}_score" for name in REASONS)) >= threshold)
    )
    flagged = lookup_join(
        candidates, one_offs.withColumn("one_off", F.lit(True)), account_cols, "left"
    )
    scored = _add_features(flagged).withColumn(
        "counterparty_score", F.expr("IF(one_off, counterparty_score, 0D)")
    )

    top_score = F.greatest(
        *(
            F.expr(f"struct({name}_score AS score, '{name}' AS reason)")
            for name in REASONS
        )
    )
    amount = F.col("debet_rub").cast(TOTAL).alias("amount_rub")
    result = scored.select(
        *postings.columns,
        amount,
        *(f"{name}_score" for name in REASONS),
        F.inline(F.array(top_score)),
    )
    return result.where(F.col("score") >= threshold)


def _convert_debits_to_rubles(
    postings: DataFrame, accounts: DataFrame, rates: DataFrame, scratch: Scratch
) -> DataFrame:
    """Add the debit's ruble value where it differs from the amount. Only accounts in a quoted currency are joined."""
    quoted_accounts = accounts.join(rates, "currency_rk", "left_semi")
    join_key = F.col("account_rk").try_cast(
        postings.schema["debet_account_rk"].dataType
    )
    fx_filter = KeyBitmapFilter(
        quoted_accounts.select(join_key.alias("debet_account_rk")), scratch
    )
    valued = value_postings(fx_filter.passed(postings), accounts, rates, "debet")
    converted = valued.select(
        *postings.columns, F.nullif("debet_rub", "debet_amount").alias("converted")
    )
    return scratch.keep(converted).unionByName(
        fx_filter.others(postings), allowMissingColumns=True
    )


def _add_features(valued: DataFrame) -> DataFrame:
    timing_flags = [
        F.weekday("oper_date") >= 5,
        ~F.pmod(time_slot("received_at", 3600), 24).between(*_OFFICE_HOURS),
        utc_date("received_at") != F.col("oper_date"),
    ]
    timing = sum(
        F.when(flag, 2**bit).otherwise(0) for bit, flag in enumerate(timing_flags)
    )
    amount_rub = F.coalesce("converted", "debet_amount")
    return valued.withColumns(
        {"debet_rub": amount_rub, "size": F.log1p(F.abs(amount_rub)), "timing": timing}
    )


def _profile_aggregates() -> list[Column]:
    return [
        F.count("*").alias("postings"),
        F.count("size").alias("sizes"),
        F.avg("size").alias("mean"),
        F.var_pop("size").alias("variance"),
        F.array(
            *(
                F.count_if(F.col("timing") == code)
                for code in range(_NUM_TIMING_CATEGORIES)
            )
        ).alias("timings"),
    ]


def _anomaly_scores(bank_stats: dict) -> dict[str, Column]:
    def rarity_score(account_count: Column, bank_count: Column) -> Column:
        """Convert a smoothed frequency to an approximate z-score. ``account_count`` includes the current posting."""
        prior = (
            _PRIOR_POSTINGS * bank_count.cast("double") / max(bank_stats["postings"], 1)
        )
        return F.sqrt(
            -2
            * F.log(
                (account_count - 1 + prior) / (F.col("postings") - 1 + _PRIOR_POSTINGS)
            )
        )

    # Round the bank-wide statistics to remove noise from floating-point summation order.
    bank_mean = round(bank_stats["mean"] or 0.0, 6)
    bank_variance = max(round(bank_stats["variance"] or 0.0, 6), _MIN_VARIANCE)
    size = F.col("size")
    mean = F.col("mean")
    n = F.col("sizes")
    n_others = F.greatest(F.col("sizes") - 1, F.lit(0))
    expected = (mean * n - size + _PRIOR_FOR_MEAN * bank_mean) / (
        n_others + _PRIOR_FOR_MEAN
    )
    own_contribution = F.pow(size - mean, 2) * F.try_divide(n, n_others)
    others_sum_of_squares = F.greatest(
        F.col("variance") * n - own_contribution, F.lit(0.0)
    )
    degrees_of_freedom = F.greatest(n_others - 1, F.lit(0)) + _PRIOR_POSTINGS
    variance = (
        others_sum_of_squares + _PRIOR_POSTINGS * bank_variance
    ) / degrees_of_freedom
    return {
        "size_score": F.abs(size - expected) / F.sqrt(variance),
        "timing_score": rarity_score(
            F.get("timings", "timing"),
            F.get(F.lit(list(bank_stats["timings"])), "timing"),
        ),
        "counterparty_score": rarity_score(
            F.col("one_offs"), F.lit(bank_stats["one_offs"])
        ),
    }
