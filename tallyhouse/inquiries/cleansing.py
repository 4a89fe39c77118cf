"""Preview the effect of individual cleansing rules before a load.

A line that cannot be parsed because of extra fields or an invalid file header has null values and a ``fault``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.conversions import normalize_code
from tallyhouse.functions.money import MONEY
from tallyhouse.operators.constraints import count_violations
from tallyhouse.operators.rules import (
    Cast,
    RowValidator,
    RuleSet,
    apply_rules,
    failed_rule,
)
from tallyhouse.operators.versions import keep_first
from tallyhouse.schemas import ACCOUNTS, DEALS, EXTRACT_LINES, POSTINGS, SNAPSHOTS
from tallyhouse.sources.extracts import CORE_EXTRACTS, convert_lines, split_lines
from tallyhouse.sources.tables import read_table
from tallyhouse.tablespec import TableSpec

_LINE_KEY = ["file_no", "line_no"]


def extract_posting_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw and parsed business date of each posting line. Invalid dates parse to null."""
    pattern = CORE_EXTRACTS[POSTINGS.name].date_pattern
    return _read_with_cast(
        spark, data_dir, Cast("oper_date", "date", pattern, into="converted")
    )


def extract_arrival_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw and parsed arrival time of each posting line."""
    return _read_with_cast(
        spark, data_dir, Cast("received_at", "timestamp", into="converted")
    )


def extract_debit_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw and parsed debit amount of each posting line. Anything but a plain number parses to null."""
    return _read_with_cast(
        spark, data_dir, Cast("debet_amount", MONEY, into="converted")
    )


def first_snapshot_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate each balance file by its raw key, keeping the first line."""
    lines = (
        _read_data_lines(spark, data_dir, SNAPSHOTS)
        .where("fault IS NULL")
        .select(*_LINE_KEY, *SNAPSHOTS.columns)
    )
    return keep_first(lines, ["file_no", *SNAPSHOTS.key], ["line_no"])


def cleansed_snapshot_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply a full rule set to the balance file lines, including those in files that a load would reject."""
    patterns = {"date": CORE_EXTRACTS[SNAPSHOTS.name].date_pattern}
    casts = [
        Cast(field.name, field.type, patterns.get(field.type))
        for field in SNAPSHOTS.fields
    ]
    # Malformed lines have no key, so use the line number to avoid treating them as duplicates.
    faulty_line = F.when(F.isnotnull("fault"), F.col("line_no")).alias("faulty_line")
    lines = _read_data_lines(spark, data_dir, SNAPSHOTS).select(
        *_LINE_KEY, "fault", *SNAPSHOTS.columns, faulty_line
    )
    rules = RuleSet(
        keys=["file_no", "faulty_line", *SNAPSHOTS.key], order=["line_no"], casts=casts
    )
    return apply_rules(lines, rules).drop("faulty_line")


def account_extract_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines that would violate each constraint if all account files were inserted as is."""
    lines = _read_data_lines(spark, data_dir, ACCOUNTS).where("fault IS NULL")
    return count_violations(
        convert_lines(lines, CORE_EXTRACTS[ACCOUNTS.name]), ACCOUNTS
    )


def normalized_currency_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each account version's currency code to the format used by the currency dimension."""
    normalized = normalize_code(F.col("currency_code")).alias("normalized_code")
    return read_table(spark, data_dir, ACCOUNTS).select(
        *ACCOUNTS.key, "currency_code", normalized
    )


def snapshots_as_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the snapshot columns as strings for file output, preserving nulls."""
    rules = RuleSet(casts=[Cast(name, "string") for name in SNAPSHOTS.columns])
    return apply_rules(read_table(spark, data_dir, SNAPSHOTS), rules)


def tidied_deals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim and uppercase deal type codes, and replace empty deal names with null."""

    def normalize_type_code(deals: DataFrame) -> DataFrame:
        return deals.withColumn("deal_type_cd", F.upper(F.trim("deal_type_cd")))

    def nullify_empty_names(deals: DataFrame) -> DataFrame:
        return deals.replace("", None, subset="deal_name")

    return apply_rules(
        read_table(spark, data_dir, DEALS),
        RuleSet(transforms=[normalize_type_code, nullify_empty_names]),
    )


def invalid_deals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deal rows that would block a validated load, each with its first failed rule."""
    validators = [
        RowValidator("has_key", F.isnotnull("deal_rk")),
        RowValidator("positive_sum", F.col("deal_sum") > 0),
        RowValidator(
            "date_order",
            F.expr(
                "effective_from_date <= coalesce(effective_to_date, effective_from_date)"
            ),
        ),
    ]
    validated = read_table(spark, data_dir, DEALS).withColumn(
        "failed_rule", failed_rule(RuleSet(validators=validators))
    )
    return validated.dropna(subset="failed_rule")


def _read_data_lines(spark: SparkSession, data_dir: str, table: TableSpec) -> DataFrame:
    parsed_lines = split_lines(
        read_table(spark, data_dir, EXTRACT_LINES), CORE_EXTRACTS[table.name]
    )
    return parsed_lines.where("is_data")


def _read_with_cast(spark: SparkSession, data_dir: str, cast: Cast) -> DataFrame:
    lines = _read_data_lines(spark, data_dir, POSTINGS).select(
        *_LINE_KEY, "fault", cast.column
    )
    return apply_rules(lines, RuleSet(casts=[cast]))
