"""Exchange rates by currency and day. Expanding them to daily rows makes every rate lookup an equi-join."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import covered_days
from tallyhouse.functions.money import to_rubles
from tallyhouse.marts.dimensions import build_account_timeline
from tallyhouse.operators.joins import lookup_join, materialize_unless_small
from tallyhouse.operators.versions import is_effective_on, build_timeline
from tallyhouse.periods import Period, collect_distinct_days

# Enough precision for any amount at any rate.
_LEG_VALUE_TYPE = "decimal(30,8)"


def get_effective_rates(rates: DataFrame, days: Sequence[date]) -> DataFrame:
    """Return the effective rate per currency and day, resolving overlaps by latest start. End dates are exclusive."""
    last_day = F.date_sub("data_actual_end_date", 1)
    intervals = build_timeline(
        rates, "currency_rk", F.col("data_actual_date"), last_day, ["reduced_cource"]
    )
    on_date = F.explode(covered_days(days, "valid_from", "valid_to")).alias("on_date")
    return intervals.select(
        "currency_rk", on_date, F.col("reduced_cource").alias("rate")
    )


def get_quoted_rates(rates: DataFrame) -> DataFrame:
    """Return each rate for its start date only."""
    return rates.selectExpr(
        "currency_rk", "data_actual_date AS on_date", "reduced_cource AS rate"
    )


def with_rate(
    df: DataFrame,
    daily_rates: DataFrame,
    *,
    day: str = "on_date",
    currency: str = "currency_rk",
    name: str = "rate",
) -> DataFrame:
    """Add the exchange rate for each row's currency and day, or null if there is no match."""
    rate_lookup = daily_rates.selectExpr(
        f"currency_rk AS {currency}", f"on_date AS {day}", f"rate AS {name}"
    )
    return lookup_join(df, rate_lookup, [currency, day], "left")


def value_postings(
    postings: DataFrame, accounts: DataFrame, rates: DataFrame, *legs: str
) -> DataFrame:
    """Enrich the given legs (``debet`` or ``credit``) using the account version effective on the posting date.

    Adds ``<leg>_number``, which is null if no version is effective, and ``<leg>_rub``, the leg's amount converted at
    the effective rate for that version's currency.
    """
    days = collect_distinct_days(postings, "oper_date")
    period = Period(days[0], days[-1]) if days else None
    versions = materialize_unless_small(
        build_account_timeline(accounts, ["account_number", "currency_rk"], period)
    )
    daily_rates = get_effective_rates(rates, days)

    valued = postings
    for leg in legs:
        leg_versions = versions.withColumnsRenamed(
            {"account_rk": f"{leg}_account_rk", "account_number": f"{leg}_number"}
        )
        is_effective = is_effective_on("oper_date")
        valued = lookup_join(
            valued,
            leg_versions,
            [f"{leg}_account_rk"],
            "left",
            where=is_effective,
            keys_like=postings,
        )
        valued = with_rate(valued, daily_rates, day="oper_date")
        valued = valued.withColumn(
            f"{leg}_rub", to_rubles(f"{leg}_amount", "rate", _LEG_VALUE_TYPE)
        )
        valued = valued.drop("valid_from", "valid_to", "currency_rk", "rate")
    return valued
