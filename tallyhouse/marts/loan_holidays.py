"""The loan-holiday mart: every deal version with its payment holiday and its product."""

from pyspark.sql import DataFrame

from tallyhouse.operators.joins import lookup_join, many_to_many_join


def build_loan_holiday_mart(
    deals: DataFrame, holidays: DataFrame, products: DataFrame
) -> DataFrame:
    """Left-join deal versions to holidays and products with the same effective start date.

    Every deal row is kept, and multiple matches fan out into multiple rows. The output's effective dates come from the
    holiday, so they are null for a deal without one. The deal's effective start date is returned as ``version_date``.
    """
    column_mapping = {"effective_from_date": "version_date", "deal_num": "deal_number"}
    versions = deals.withColumnsRenamed(column_mapping).drop("effective_to_date")
    dated_holidays = holidays.selectExpr("*", "effective_from_date AS version_date")
    product_names = products.selectExpr(
        "product_rk", "effective_from_date AS version_date", "product_name"
    )

    joined = many_to_many_join(
        versions, dated_holidays, ["deal_rk", "version_date"], "left"
    )
    return lookup_join(
        joined,
        product_names,
        ["product_rk", "version_date"],
        "left",
        keys_like=versions,
    )
