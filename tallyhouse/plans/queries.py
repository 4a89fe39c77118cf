"""Entry points that run each job in a temporary warehouse without modifying the input directory."""

from contextlib import suppress
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse import schemas
from tallyhouse.controls.totals import compare_with_report
from tallyhouse.functions.accounts import ACTIVE, PASSIVE
from tallyhouse.functions.dates import utc_midnight
from tallyhouse.operators.rules import (
    Cast,
    RowValidator,
    RuleSet,
    apply_rules,
    failed_rule,
)
from tallyhouse.periods import ONE_DAY, REPORT_DATE, REPORT_MONTH, Period
from tallyhouse.plans import ledger_marts, loan_chain
from tallyhouse.plans.bulk_copy import copy_landing_files
from tallyhouse.plans.custom_load import ValidationFailed, load_with_rules
from tallyhouse.plans.house_rules import build_standard_rules
from tallyhouse.plans.month_end import close_month
from tallyhouse.plans.quarantine import quarantine_extracts
from tallyhouse.plans.report_files import (
    default_report_path,
    export_report,
    import_report,
)
from tallyhouse.sources.csv_files import read_file_records
from tallyhouse.sources.landing import read_records, split_files
from tallyhouse.sources.scratch import Scratch
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.tablespec import TableSpec

# Two month-end reports, a mid-month report between them, and a rerun of the first.
REPORT_CALENDAR = (
    date(2018, 2, 1),
    date(2018, 2, 15),
    date(2018, 3, 1),
    date(2018, 2, 1),
)


def extract_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return extract lines that would be dropped as duplicates or cause their file to be rejected, with the reason."""
    warehouse = Warehouse.temporary(spark, data_dir)
    return quarantine_extracts(warehouse, warehouse.read(schemas.EXTRACT_LINES))


def account_turnover(
    spark: SparkSession, data_dir: str, period: Period = REPORT_MONTH
) -> DataFrame:
    """Build and return the turnover mart for a period."""
    warehouse = Warehouse.temporary(spark, data_dir)
    ledger_marts.fill_turnover(warehouse, period)
    return warehouse.read(schemas.TURNOVER)


def opening_balance(
    spark: SparkSession, data_dir: str, day: date = REPORT_MONTH.eve
) -> DataFrame:
    """Initialize the balance mart from the given day's snapshot and return it."""
    warehouse = Warehouse.temporary(spark, data_dir)
    ledger_marts.fill_opening_balances(warehouse, day)
    return warehouse.read(schemas.BALANCES)


def account_balance(
    spark: SparkSession, data_dir: str, period: Period = REPORT_MONTH
) -> DataFrame:
    """Build and return the balance mart for a period, with one row per valid account per day."""
    warehouse = Warehouse.temporary(spark, data_dir)
    ledger_marts.fill_daily_marts(warehouse, period)
    return warehouse.read(schemas.BALANCES).where(period.holds("on_date"))


def _build_warehouse_with_reports(
    spark: SparkSession, data_dir: str, *report_dates: date
) -> Warehouse:
    warehouse = Warehouse.temporary(spark, data_dir)
    start_date = Period.of_report(min(report_dates)).first
    end_date = Period.of_report(max(report_dates)).last
    ledger_marts.fill_daily_marts(warehouse, Period(start_date, end_date))
    for report_date in report_dates:
        ledger_marts.fill_report(warehouse, report_date)
    return warehouse


def form_101(
    spark: SparkSession, data_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Build the trial balance per ledger account from the stored turnover and balance marts."""
    return _build_warehouse_with_reports(spark, data_dir, report_date).read(
        schemas.REPORT
    )


def form_101_periods(
    spark: SparkSession, data_dir: str, report_dates: tuple[date, ...] = REPORT_CALENDAR
) -> DataFrame:
    """Return the report table after several runs. Each period is stored once; a rerun overwrites only that period."""
    return _build_warehouse_with_reports(spark, data_dir, *report_dates).read(
        schemas.REPORT
    )


def export_form_101(
    spark: SparkSession, data_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Export the trial balance and return the lines of the output file."""
    warehouse = _build_warehouse_with_reports(spark, data_dir, report_date)
    export_report(warehouse, default_report_path(warehouse))
    return read_file_records(spark, default_report_path(warehouse))


def import_form_101(
    spark: SparkSession,
    data_dir: str,
    report_date: date = REPORT_DATE,
    num_imports: int = 2,
) -> DataFrame:
    """Export the report, import it ``num_imports`` times and return the copy table. Each import appends all rows."""
    warehouse = _build_warehouse_with_reports(spark, data_dir, report_date)
    export_report(warehouse, default_report_path(warehouse))
    for _ in range(num_imports):
        import_report(warehouse, default_report_path(warehouse))
    return warehouse.read(schemas.REPORT_COPY)


def control_totals(
    spark: SparkSession, data_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Compute control totals directly from the marts and reconcile them with the stored trial balance."""
    warehouse = _build_warehouse_with_reports(spark, data_dir, report_date)
    tables = map(
        warehouse.read,
        (schemas.ACCOUNTS, schemas.BALANCES, schemas.TURNOVER, schemas.REPORT),
    )
    return compare_with_report(*tables, Period.of_report(report_date))


def month_end_close(
    spark: SparkSession, data_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Run the full close (extracts, core tables, marts, report, export and import) and return the copy table."""
    warehouse = Warehouse.temporary(spark, data_dir)
    close_month(warehouse, warehouse.read(schemas.EXTRACT_LINES), report_date)
    return warehouse.read(schemas.REPORT_COPY)


def late_posting_restatement(
    spark: SparkSession, data_dir: str, period: Period = REPORT_MONTH
) -> DataFrame:
    """Return the balances that change when the initial close is restated with postings received after period end."""
    warehouse = Warehouse.temporary(spark, data_dir)
    postings = warehouse.read(schemas.POSTINGS)
    is_late = F.col("received_at") >= utc_midnight(F.lit(period.last + ONE_DAY))
    ledger_marts.fill_daily_marts(
        warehouse, period, postings.where(F.isnull("received_at") | ~is_late)
    )
    return ledger_marts.restate_balances(warehouse, period, postings.where(is_late))


def stage_loan_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the deal and product extracts in typed tables and return the deals, including duplicates."""
    warehouse = Warehouse.temporary(spark, data_dir)
    tables = [schemas.DEALS.name, schemas.PRODUCTS.name]
    loan_chain.stage_extracts(warehouse, warehouse.read(schemas.EXTRACT_LINES), tables)
    return warehouse.read(loan_chain.staging_table(schemas.DEALS)).drop("file_no")


def repair_loan_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill missing deals, products and currency names from the extracts; return row counts before and after."""
    warehouse = Warehouse.temporary(spark, data_dir)
    loan_chain.stage_extracts(warehouse, warehouse.read(schemas.EXTRACT_LINES))
    return loan_chain.repair_sources(warehouse)


def loan_holiday_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and return the loan-holiday mart without backfilling its source tables."""
    warehouse = Warehouse.temporary(spark, data_dir)
    loan_chain.refresh_loan_mart(warehouse)
    return warehouse.read(schemas.LOAN_MART)


def loan_mart_from_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the source tables from the extracts, then rebuild and return the loan-holiday mart."""
    warehouse = Warehouse.temporary(spark, data_dir)
    loan_chain.run_loan_chain(warehouse, warehouse.read(schemas.EXTRACT_LINES))
    return warehouse.read(schemas.LOAN_MART)


def mixed_encoding_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the mixed-encoding branch deal files, log each file's encoding, and return the records as strings."""
    warehouse = Warehouse.temporary(spark, data_dir)
    records = split_files(warehouse.read(schemas.LANDING_FILES), Scratch(spark))
    loan_chain.log_encodings(warehouse, records)
    return read_records(records, schemas.DEALS.columns).drop("file_name", "width")


def copy_deal_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each branch deal file atomically to a clone of the deal table and return the clone."""
    warehouse = Warehouse.temporary(spark, data_dir)
    warehouse.clone(schemas.DEALS)
    copy_landing_files(warehouse, warehouse.read(schemas.LANDING_FILES), schemas.DEALS)
    return warehouse.read(schemas.DEALS)


def account_rules() -> RuleSet:
    """Build rules to keep each account's latest version, normalize its side, and validate number, side and dates."""

    def normalize_side(accounts: DataFrame) -> DataFrame:
        return accounts.withColumn("char_type", F.upper(F.trim("char_type")))

    def convert_side_to_cyrillic(accounts: DataFrame) -> DataFrame:
        return accounts.replace("A", ACTIVE, subset="char_type")

    return RuleSet(
        keys=["account_rk"],
        order=[F.desc("data_actual_date")],
        transforms=[normalize_side, convert_side_to_cyrillic],
        casts=[
            Cast("currency_code", "int", pattern="[0-9]{1,9}", into="currency_number"),
            Cast("account_rk", "string", into="account_key"),
            Cast("data_actual_date", "timestamp", into="valid_from"),
        ],
        validators=[
            RowValidator(
                "number_format", F.col("account_number").rlike(r"\A[0-9]{20}\z")
            ),
            RowValidator("known_side", F.col("char_type").isin(ACTIVE, PASSIVE)),
            RowValidator(
                "date_order", F.col("data_actual_end_date") >= F.col("data_actual_date")
            ),
        ],
    )


def account_rule_hooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attempt a load with ``account_rules``; return each account's first failed rule and whether the load succeeded."""
    warehouse = Warehouse.temporary(spark, data_dir)
    accounts = warehouse.read(schemas.ACCOUNTS)
    rules = account_rules()
    cleansed = apply_rules(accounts, rules)
    columns = [
        "account_rk",
        "account_key",
        "account_number",
        "char_type",
        "currency_number",
        "valid_from",
    ]

    target = TableSpec.describing("ds", "clean_accounts", cleansed.select(columns))
    load_succeeded = False
    with suppress(ValidationFailed):
        load_with_rules(warehouse, accounts, target, rules)
        load_succeeded = True
    return cleansed.select(
        *columns,
        failed_rule(rules).alias("failed_rule"),
        F.lit(load_succeeded).alias("load_allowed")
    )
