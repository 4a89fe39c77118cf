"""Loan report queries that read their input tables from a data directory."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.loans.holidays import (
    merge_client_holidays,
    match_by_overlap,
    aggregate_holiday_movements,
)
from tallyhouse.loans.portfolio import (
    compute_month_end_portfolio,
    compute_vintage_curves,
)
from tallyhouse.loans.reconciliation import find_field_changes, count_mart_discrepancies
from tallyhouse.operators.merge import diff_tables, union_all
from tallyhouse.periods import YEAR_TO_DATE, Period
from tallyhouse.plans.running import run_concurrently
from tallyhouse.schemas import DEALS, EXTRACT_LINES, HOLIDAYS, POSTINGS, PRODUCTS
from tallyhouse.sources.extracts import LOAN_EXTRACTS, ExtractFormat, get_accepted_rows
from tallyhouse.sources.tables import read_table, read_tables

LOAN_HISTORY = Period(date(2017, 1, 1), YEAR_TO_DATE.last)


def deal_extract_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deal rows found only in the extract or only in the stored table."""
    lines, deals = read_tables(spark, data_dir, EXTRACT_LINES, DEALS)
    return diff_tables(get_accepted_rows(lines, LOAN_EXTRACTS[DEALS.name]), deals)


def loan_source_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff the deal, product and currency extracts against their stored tables to preview a repair."""
    lines = read_table(spark, data_dir, EXTRACT_LINES)

    def diff_extract(extract: ExtractFormat) -> DataFrame:
        diff = diff_tables(
            get_accepted_rows(lines, extract),
            read_table(spark, data_dir, extract.table),
        )
        return diff.select(F.lit(extract.table.name).alias("table_name"), "*")

    diffs = union_all(
        run_concurrently(
            spark,
            (partial(diff_extract, extract) for extract in LOAN_EXTRACTS.values()),
        )
    )
    return diffs.select(
        sorted(diffs.columns, key=lambda name: name.startswith("effective_"))
    )


def deal_field_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the field-level changes that the extract would make to existing deal versions."""
    lines, deals = read_tables(spark, data_dir, EXTRACT_LINES, DEALS)
    return find_field_changes(
        get_accepted_rows(lines, LOAN_EXTRACTS[DEALS.name]), deals
    )


def loan_mart_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count loan-holiday mart discrepancies caused by missing or duplicate source rows, per effective date."""
    return count_mart_discrepancies(
        *read_tables(spark, data_dir, DEALS, HOLIDAYS, PRODUCTS)
    )


def loan_holiday_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join deals, holidays and products on overlapping validity intervals to find matches a date equi-join misses."""
    return match_by_overlap(*read_tables(spark, data_dir, DEALS, HOLIDAYS, PRODUCTS))


def loan_portfolio_monthly(
    spark: SparkSession, data_dir: str, period: Period = LOAN_HISTORY
) -> DataFrame:
    """Return the month-end loan portfolio by product and department, with the amount on payment holiday."""
    return compute_month_end_portfolio(
        *read_tables(spark, data_dir, DEALS, HOLIDAYS), period.month_ends()
    )


def holiday_vintages(
    spark: SparkSession, data_dir: str, as_of: date = LOAN_HISTORY.last
) -> DataFrame:
    """Return vintage curves of time to first payment holiday, by origination month."""
    return compute_vintage_curves(*read_tables(spark, data_dir, DEALS, HOLIDAYS), as_of)


def client_holiday_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each client's payment holidays across all deals into continuous episodes."""
    return merge_client_holidays(*read_tables(spark, data_dir, DEALS, HOLIDAYS))


def postings_during_holidays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the postings made to each loan account while its deal was on a payment holiday."""
    return aggregate_holiday_movements(
        *read_tables(spark, data_dir, DEALS, HOLIDAYS, POSTINGS)
    )
