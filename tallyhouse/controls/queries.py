"""Queries that run the data quality controls on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.controls.file_profile import profile_files
from tallyhouse.controls.foreign_keys import find_foreign_key_violations
from tallyhouse.controls.histories import (
    VALIDITY_COLUMNS,
    find_history_issues,
    rebuild_account_history,
)
from tallyhouse.controls.postings import (
    check_double_entry,
    find_duplicate_postings,
    match_reversals,
    monetary_unit_sample,
)
from tallyhouse.controls.totals import reconcile_snapshots
from tallyhouse.schemas import (
    ACCOUNTS,
    DEALS,
    EXTRACT_LINES,
    HOLIDAYS,
    POSTINGS,
    PRODUCTS,
    RATES,
    SNAPSHOTS,
)
from tallyhouse.sources.tables import read_table, read_tables
from tallyhouse.sources.warehouse import Warehouse


def snapshot_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile postings against the change between each account's consecutive balance snapshots."""
    return reconcile_snapshots(
        *read_tables(spark, data_dir, SNAPSHOTS, POSTINGS, ACCOUNTS)
    )


def double_entry_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each business day's debits and credits balance after conversion to rubles."""
    return check_double_entry(*read_tables(spark, data_dir, POSTINGS, ACCOUNTS, RATES))


def repeated_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate postings, which cause double counting."""
    return find_duplicate_postings(read_table(spark, data_dir, POSTINGS))


def reversal_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match postings one-to-one with their reversals, which inflate turnover."""
    return match_reversals(read_table(spark, data_dir, POSTINGS))


def audit_sample(
    spark: SparkSession, data_dir: str, step_rub: int = 1_000_000
) -> DataFrame:
    """Select a deterministic audit sample of postings, by default with one hit per million rubles of debits."""
    return monetary_unit_sample(
        *read_tables(spark, data_dir, POSTINGS, ACCOUNTS, RATES), step_rub
    )


def broken_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find references to accounts, products and deals that are missing or not effective on the referenced date."""
    return find_foreign_key_violations(
        *read_tables(
            spark, data_dir, POSTINGS, SNAPSHOTS, ACCOUNTS, DEALS, HOLIDAYS, PRODUCTS
        )
    )


def version_gaps_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps, overlaps, duplicates and empty date ranges in the account, rate, deal and product histories."""
    return find_history_issues(
        {table: read_table(spark, data_dir, table) for table in VALIDITY_COLUMNS}
    )


def account_history_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the account dimension as a non-overlapping SCD Type 2 history and publish it as a table."""
    warehouse = Warehouse.temporary(spark, data_dir)
    return warehouse.publish(
        "ds", "account_history", rebuild_account_history(warehouse.read(ACCOUNTS))
    )


def extract_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each extract file, ignoring any declared schema."""
    return profile_files(read_table(spark, data_dir, EXTRACT_LINES))
