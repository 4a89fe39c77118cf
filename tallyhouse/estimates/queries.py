"""Entry points that run the approximate queries against a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.estimates.sketches import (
    active_accounts,
    estimate_amount_quantiles,
    daily_activity_sketches,
    find_frequent_pairs,
)
from tallyhouse.schemas import ACCOUNTS, POSTINGS
from tallyhouse.sources.tables import read_table, read_tables
from tallyhouse.sources.warehouse import Warehouse


def approx_active_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate active accounts per ledger account by day, week and month from stored daily sketches."""
    warehouse = Warehouse.temporary(spark, data_dir)
    sketches = daily_activity_sketches(
        warehouse.read(POSTINGS), warehouse.read(ACCOUNTS)
    )
    return active_accounts(warehouse.publish("dm", "daily_activity_sketches", sketches))


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate posting amount quantiles per ledger account and currency, for setting alert thresholds."""
    return estimate_amount_quantiles(*read_tables(spark, data_dir, POSTINGS, ACCOUNTS))


def frequent_account_pairs(
    spark: SparkSession, data_dir: str, min_support: float = 0.001
) -> DataFrame:
    """Return the account pairs whose share of all postings is at least ``min_support``."""
    return find_frequent_pairs(read_table(spark, data_dir, POSTINGS), min_support)
