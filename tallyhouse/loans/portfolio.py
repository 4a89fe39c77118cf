"""Loan portfolio metrics over time: month-end totals and vintage curves."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import covered_days
from tallyhouse.functions.money import total
from tallyhouse.loans.holidays import get_holiday_intervals
from tallyhouse.operators.ordered import cumulative_frame


def compute_month_end_portfolio(
    deals: DataFrame, holidays: DataFrame, month_ends: Sequence[date]
) -> DataFrame:
    """Aggregate month-end deal counts and amounts by product and department, in total and on payment holiday.

    If several versions cover a date, use the one with the latest start date, breaking ties by the largest amount.
    """
    deal_month_end = F.explode(
        covered_days(month_ends, "effective_from_date", "effective_to_date")
    )
    latest_version = F.max(
        F.struct("effective_from_date", "deal_sum", "product_rk", "department_rk")
    )
    open_deals = (
        deals.dropna(subset="deal_rk")
        .withColumn("month_end", deal_month_end)
        .groupBy("deal_rk", "month_end")
        .agg(latest_version.alias("version"))
        .select("deal_rk", "month_end", "version.*")
    )
    holiday_month_end = F.explode(
        covered_days(month_ends, "start_date", "end_date")
    ).alias("month_end")
    on_holiday = (
        get_holiday_intervals(holidays)
        .select("deal_rk", holiday_month_end)
        .distinct()
        .withColumn("on_holiday", F.lit(True))
    )
    return (
        open_deals.join(on_holiday, ["deal_rk", "month_end"], "left")
        .groupBy("month_end", "product_rk", "department_rk")
        .agg(
            F.count("*").alias("deals"),
            total("deal_sum").alias("deal_sum"),
            F.count("on_holiday").alias("holiday_deals"),
            total(F.when(F.col("on_holiday"), F.col("deal_sum"))).alias("holiday_sum"),
        )
    )


def compute_vintage_curves(
    deals: DataFrame, holidays: DataFrame, as_of: date
) -> DataFrame:
    """Compute the cumulative count and share of deals with a payment holiday, by origination month and age in months."""

    def months_since_vintage(day: Column) -> Column:
        return F.months_between(F.trunc(day, "month"), "vintage").cast("int")

    originations = (
        deals.dropna(subset="deal_rk")
        .groupBy("deal_rk")
        .agg(F.min("deal_start_date").alias("started"))
    )
    first_holidays = holidays.groupBy("deal_rk").agg(
        F.min("loan_holiday_start_date").alias("deferred")
    )
    first_holiday_age = F.when(
        F.isnotnull("deferred"), months_since_vintage(F.greatest("deferred", "vintage"))
    )
    counts_by_age = (
        originations.where(F.col("started") <= as_of)
        .withColumn("vintage", F.trunc("started", "month"))
        .join(first_holidays, "deal_rk", "left")
        .groupBy("vintage", first_holiday_age.alias("age_months"))
        .count()
    )
    ages = F.explode(F.sequence(F.lit(0), months_since_vintage(F.lit(as_of))))
    running_total = F.sum("first_holidays").over(
        cumulative_frame(Window.partitionBy("vintage").orderBy("age_months"))
    )
    return (
        counts_by_age.groupBy("vintage")
        .agg(F.sum("count").alias("deals"))
        .withColumn("age_months", ages)
        .join(
            counts_by_age.withColumnRenamed("count", "first_holidays"),
            ["vintage", "age_months"],
            "left",
        )
        .fillna({"first_holidays": 0})
        .withColumn("holidays_so_far", running_total)
        .withColumn("share", F.col("holidays_so_far") / F.col("deals"))
    )
