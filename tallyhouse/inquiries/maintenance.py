"""Table maintenance operations that write to a temporary warehouse and return the resulting table."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.inquiries.sums import STORED_TABLES
from tallyhouse.marts.ledger import Ledger
from tallyhouse.operators.merge import find_missing_rows
from tallyhouse.periods import REPORT_MONTH, YEAR_TO_DATE, Period
from tallyhouse.plans.ledger_marts import fill_turnover
from tallyhouse.plans.running import run_concurrently
from tallyhouse.schemas import (
    CURRENCIES,
    DEALS,
    EXTRACT_LINES,
    MART_TABLES,
    POSTINGS,
    SNAPSHOTS,
    TURNOVER,
)
from tallyhouse.sources.csv_files import export_folder, read_csv
from tallyhouse.sources.extracts import CORE_EXTRACTS, LOAN_EXTRACTS, get_accepted_rows
from tallyhouse.sources.partitions import partition_key
from tallyhouse.sources.scratch import Scratch
from tallyhouse.sources.tables import read_table
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.tablespec import TableSpec


def new_warehouse_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create all namespaces and tables, clone the stored tables and query each table's row count with SQL."""
    warehouse = Warehouse.temporary(spark, data_dir)
    tables = (*STORED_TABLES, CURRENCIES, *MART_TABLES)
    warehouse.declare(*tables)
    run_concurrently(
        spark, (partial(warehouse.clone, table) for table in STORED_TABLES)
    )
    count_queries = (
        f"SELECT '{table.name}' AS table_name, count(*) AS row_count FROM {warehouse.name_of(table)}"
        for table in tables
    )
    return spark.sql(" UNION ALL ".join(count_queries))


def stored_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the full posting table with its declared schema."""
    return read_table(spark, data_dir, POSTINGS)


def cloned_deals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clone the deal table and return the copy."""
    warehouse = Warehouse.temporary(spark, data_dir)
    warehouse.clone(DEALS)
    return warehouse.read(DEALS)


def deals_replaced_by_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the deal table with the accepted extract rows."""
    warehouse = Warehouse.temporary(spark, data_dir)
    warehouse.replace(DEALS, _read_accepted_rows(warehouse, DEALS))
    return warehouse.read(DEALS)


def deals_with_extract_appended(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append all accepted extract rows to the deal table, including duplicates."""
    warehouse = Warehouse.temporary(spark, data_dir)
    warehouse.append(DEALS, _read_accepted_rows(warehouse, DEALS))
    return warehouse.read(DEALS)


def repaired_deals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append only the extract rows that are missing from the deal table."""
    warehouse = Warehouse.temporary(spark, data_dir)
    warehouse.append(
        DEALS,
        find_missing_rows(_read_accepted_rows(warehouse, DEALS), warehouse.read(DEALS)),
    )
    return warehouse.read(DEALS)


def deals_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate a clone of the deal table by overwriting it with its distinct rows."""
    warehouse = Warehouse.temporary(spark, data_dir)
    warehouse.clone(DEALS)
    warehouse.replace(DEALS, read_table(spark, data_dir, DEALS).distinct())
    return warehouse.read(DEALS)


def staged_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the accepted posting extracts into a typed staging table, leaving the posting table unchanged."""
    warehouse = Warehouse.temporary(spark, data_dir)
    return warehouse.publish(
        "stg", f"{POSTINGS.name}_extract", _read_accepted_rows(warehouse, POSTINGS)
    )


def postings_with_day_reissued(
    spark: SparkSession, data_dir: str, day: date = REPORT_MONTH.last
) -> DataFrame:
    """Overwrite one business date's partition of the posting table with that date's extract rows."""
    warehouse = Warehouse.temporary(spark, data_dir)
    day_postings = _read_accepted_rows(warehouse, POSTINGS).where(
        Period.of_day(day).holds("oper_date")
    )
    warehouse.replace_partitions(POSTINGS, day_postings, [partition_key(day)])
    return warehouse.read(POSTINGS)


def snapshots_with_computed_close(
    spark: SparkSession, data_dir: str, period: Period = REPORT_MONTH
) -> DataFrame:
    """Upsert a period's computed closing balances into the snapshot table, preserving existing currencies."""
    warehouse = Warehouse.temporary(spark, data_dir)
    closing_balances = (
        Ledger(spark, data_dir)
        .stretches(period)
        .where(Period.of_day(period.last).holds("last_date"))
    )
    warehouse.upsert(
        SNAPSHOTS,
        closing_balances.selectExpr(
            "last_date AS on_date", "account_rk", "balance_out"
        ),
    )
    return warehouse.read(SNAPSHOTS)


def backfilled_turnover(
    spark: SparkSession, data_dir: str, period: Period = YEAR_TO_DATE
) -> DataFrame:
    """Backfill the turnover mart for a period, using a single Spark plan regardless of the number of days."""
    warehouse = Warehouse.temporary(spark, data_dir)
    fill_turnover(warehouse, period)
    return warehouse.read(TURNOVER)


def exported_deals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the deals to CSV and read them back. The round trip is lossless except that empty strings become null."""
    deals = read_table(spark, data_dir, DEALS)
    path = Scratch(spark).path("deals")
    if not export_folder(deals, path):
        return deals
    return read_csv(spark, path, schema=DEALS.ddl, quoted_line_breaks=True)


def _read_accepted_rows(warehouse: Warehouse, table: TableSpec) -> DataFrame:
    return get_accepted_rows(
        warehouse.read(EXTRACT_LINES), (CORE_EXTRACTS | LOAN_EXTRACTS)[table.name]
    )
