"""Payment holiday date intervals: merge them per client and join them to postings and deal versions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.money import or_zero, total
from tallyhouse.marts.legs import aggregate_daily_movements
from tallyhouse.operators.intervals import point_in_interval_join, mark_islands
from tallyhouse.operators.joins import lookup_join, materialize_unless_small
from tallyhouse.sources.scratch import materialize

_EFFECTIVE_DATES = ("effective_from_date", "effective_to_date")


def get_holiday_intervals(holidays: DataFrame) -> DataFrame:
    """Return each deal's distinct, non-empty holiday intervals, using the planned end date if the actual one is null."""
    end_date = F.coalesce("loan_holiday_fact_finish_date", "loan_holiday_finish_date")
    intervals = holidays.select(
        "deal_rk",
        F.col("loan_holiday_start_date").alias("start_date"),
        end_date.alias("end_date"),
    )
    return intervals.where("deal_rk IS NOT NULL AND start_date <= end_date").distinct()


def merge_client_holidays(deals: DataFrame, holidays: DataFrame) -> DataFrame:
    """Merge overlapping and adjacent holidays across all of a client's deals into continuous intervals.

    Holidays are merged per deal first to avoid join fan-out on deals with many holidays and many clients.
    """
    per_start = get_holiday_intervals(holidays).groupBy("deal_rk", "start_date")
    per_start = per_start.agg(
        F.max("end_date").alias("end_date"), F.count("*").alias("holidays")
    )
    per_deal = (
        mark_islands(per_start, ["deal_rk"], "start_date", "end_date")
        .groupBy("deal_rk", F.col("island").alias("start_date"))
        .agg(F.max("end_date").alias("end_date"), F.sum("holidays").alias("holidays"))
    )
    client_holidays = lookup_join(
        deals.select("deal_rk", "client_rk").dropna().distinct(),
        materialize_unless_small(per_deal),
        ["deal_rk"],
    )

    client_intervals = client_holidays.groupBy("client_rk", "start_date").agg(
        F.max("end_date").alias("end_date")
    )
    islands = mark_islands(
        client_intervals, ["client_rk"], "start_date", "end_date"
    ).drop("end_date")
    last_date = F.max("end_date")
    return (
        lookup_join(
            client_holidays,
            materialize_unless_small(islands),
            ["client_rk", "start_date"],
        )
        .withColumnRenamed("island", "first_date")
        .groupBy("client_rk", "first_date")
        .agg(
            last_date.alias("last_date"),
            (F.datediff(last_date, "first_date") + 1).alias("days"),
            F.sum("holidays").alias("holidays"),
            F.count_distinct("deal_rk").alias("deals"),
        )
    )


def aggregate_holiday_movements(
    deals: DataFrame, holidays: DataFrame, postings: DataFrame
) -> DataFrame:
    """Aggregate posting legs per deal, account and holiday interval. Intervals without postings get zero totals."""
    deal_accounts = deals.select("deal_rk", "account_rk").dropna().distinct()
    account_holidays = materialize_unless_small(
        lookup_join(
            deal_accounts,
            materialize_unless_small(get_holiday_intervals(holidays)),
            ["deal_rk"],
        )
    )

    # Deals with the same account and interval have the same totals, so aggregate once per account and interval.
    interval_keys = ["account_rk", "start_date", "end_date"]
    movements = (
        point_in_interval_join(
            aggregate_daily_movements(postings),
            account_holidays.select(*interval_keys).distinct(),
            ["account_rk"],
            "on_date",
            *interval_keys[1:],
        )
        .groupBy(*interval_keys)
        .agg(
            F.sum("debit_legs").alias("debit_legs"),
            F.sum("credit_legs").alias("credit_legs"),
            total("debet_amount").alias("debet_amount"),
            total("credit_amount").alias("credit_amount"),
            F.max("on_date").alias("last_oper_date"),
        )
    )
    metric_columns = ["debit_legs", "credit_legs", "debet_amount", "credit_amount"]
    return lookup_join(
        account_holidays, materialize_unless_small(movements), interval_keys, "left"
    ).withColumns({name: or_zero(name) for name in metric_columns})


def match_by_overlap(
    deals: DataFrame, holidays: DataFrame, products: DataFrame
) -> DataFrame:
    """Join distinct deal and holiday rows whose validity periods overlap, with the product name as of the overlap start.

    Two periods overlap if and only if one starts within the other, so two point-in-interval joins replace a cross join
    of each deal's rows.
    """

    def select_valid_periods(df: DataFrame, prefix: str, *columns: str) -> DataFrame:
        is_valid_period = (
            "effective_from_date <= coalesce(effective_to_date, effective_from_date)"
        )
        date_exprs = (
            f"effective_from_date AS {prefix}_from",
            f"effective_to_date AS {prefix}_to",
        )
        return (
            df.where(f"deal_rk IS NOT NULL AND {is_valid_period}")
            .distinct()
            .selectExpr("deal_rk", *date_exprs, *columns)
        )

    holiday_columns = ["loan_holiday_type_cd", "loan_holiday_start_date"]
    deal_versions = select_valid_periods(deals, "deal", "deal_sum", "product_rk")
    holiday_versions = select_valid_periods(holidays, "holiday", *holiday_columns)
    within_deal = point_in_interval_join(
        holiday_versions,
        deal_versions,
        ["deal_rk"],
        "holiday_from",
        "deal_from",
        "deal_to",
    )
    within_holiday = point_in_interval_join(
        deal_versions,
        holiday_versions,
        ["deal_rk"],
        "deal_from",
        "holiday_from",
        "holiday_to",
    )
    overlap_columns = {
        "valid_from": F.greatest("deal_from", "holiday_from"),
        "valid_to": F.least("deal_to", "holiday_to"),
        "same_start": F.col("deal_from") == F.col("holiday_from"),
    }
    pairs = materialize(
        within_deal.unionByName(
            within_holiday.where("deal_from > holiday_from")
        ).withColumns(overlap_columns)
    )

    lookup_keys = pairs.select("product_rk", "valid_from").distinct()
    product_names = (
        point_in_interval_join(
            lookup_keys,
            products.distinct(),
            ["product_rk"],
            "valid_from",
            *_EFFECTIVE_DATES,
        )
        .groupBy("product_rk", "valid_from")
        .agg(F.min("product_name").alias("product_name"))
    )
    enriched_pairs = lookup_join(
        pairs,
        materialize_unless_small(product_names),
        ["product_rk", "valid_from"],
        "left",
    )
    return enriched_pairs.select(
        "deal_rk",
        *overlap_columns,
        "deal_sum",
        "product_rk",
        "product_name",
        *holiday_columns,
    )
