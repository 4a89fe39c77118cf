"""Stage the loan extracts, repair the source tables from them and rebuild the loan-holiday mart."""

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.marts.loan_holidays import build_loan_holiday_mart
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.merge import count_on_both_sides, filter_one_sided, union_all
from tallyhouse.operators.rules import NO_RULES, RuleSet, TableRules
from tallyhouse.plans.running import run_concurrently, with_retries
from tallyhouse.schemas import DEALS, HOLIDAYS, LOAN_MART, PRODUCTS
from tallyhouse.sources.extracts import (
    LOAN_EXTRACTS,
    ExtractFormat,
    validate_files,
    filter_header_lines,
)
from tallyhouse.sources.landing import as_extract_lines, file_encodings, split_files
from tallyhouse.sources.scratch import Scratch
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.tablespec import Field, TableSpec

REPAIRED_TABLES = tuple(extract.table for extract in LOAN_EXTRACTS.values())


def staging_table(table: TableSpec) -> TableSpec:
    return table.renamed("stg", f"{table.name}_extract", Field("file_no", "bigint"))


def differences_table(table: TableSpec) -> TableSpec:
    return table.renamed("stg", f"{table.name}_differences", Field("side", "string"))


def stage_extracts(
    warehouse: Warehouse,
    lines: DataFrame,
    tables: Iterable[str] = LOAN_EXTRACTS,
    rules: TableRules = NO_RULES,
) -> None:
    """Overwrite each staging table with all lines from its accepted files, including duplicates."""
    with Scratch(warehouse.spark) as scratch:
        headers = scratch.keep(filter_header_lines(lines))
        jobs = (
            partial(
                _stage, warehouse, lines, headers, LOAN_EXTRACTS[name], rules.get(name)
            )
            for name in tables
        )
        run_concurrently(warehouse.spark, (partial(with_retries, job) for job in jobs))


def stage_landing_files(
    warehouse: Warehouse, files: DataFrame, table: TableSpec = DEALS
) -> DataFrame:
    """Stage binary files, decoding each with its ``charset`` if set. Return the rows with file ID and encoding."""
    with Scratch(warehouse.spark) as scratch:
        records = split_files(files, scratch, LOAN_EXTRACTS[table.name].separator)
        encodings = log_encodings(warehouse, records).drop("file_name")
        stage_extracts(warehouse, as_extract_lines(records, table), [table.name])
    staged = warehouse.read(staging_table(table)).withColumnRenamed(
        "file_no", "file_id"
    )
    return lookup_join(staged, encodings, ["file_id"]).select(
        *encodings.columns, *table.columns
    )


def log_encodings(warehouse: Warehouse, records: DataFrame) -> DataFrame:
    """Store the character set of each split landing file as ``logs.landing_encodings``."""
    return warehouse.publish("logs", "landing_encodings", file_encodings(records))


def repair_sources(warehouse: Warehouse) -> DataFrame:
    """Append missing staged rows to each source table, storing the differences on both sides for inspection.

    A changed row is appended without replacing the old one. The repair is idempotent. Row counts per table and
    effective date, before and after, are stored as ``logs.loan_repair_summary`` and returned.
    """
    with Scratch(warehouse.spark) as scratch:
        jobs = (
            partial(_repair, warehouse, table, scratch) for table in REPAIRED_TABLES
        )
        counts = union_all(run_concurrently(warehouse.spark, jobs))
        sums = (
            F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in counts.columns[2:]
        )
        return warehouse.publish(
            "logs",
            "loan_repair_summary",
            counts.groupBy(*counts.columns[:2]).agg(*sums),
        )


def refresh_loan_mart(warehouse: Warehouse) -> None:
    """Run a full refresh of the loan-holiday mart from the source tables."""
    with warehouse.audit.run(LOAN_MART.name, "Rebuild the mart") as run:
        mart = build_loan_holiday_mart(
            *map(warehouse.read, (DEALS, HOLIDAYS, PRODUCTS))
        )
        run.wrote(warehouse.replace(LOAN_MART, mart))


def run_loan_chain(
    warehouse: Warehouse, lines: DataFrame, rules: TableRules = NO_RULES
) -> None:
    """Run the staging, repair and refresh steps. Each is idempotent, so an interrupted pipeline can simply be rerun."""
    stage_extracts(warehouse, lines, rules=rules)
    repair_sources(warehouse)
    refresh_loan_mart(warehouse)


def _stage(
    warehouse: Warehouse,
    lines: DataFrame,
    headers: DataFrame,
    extract: ExtractFormat,
    rules: RuleSet | None,
) -> None:
    staging = staging_table(extract.table)
    with warehouse.audit.run(staging.name, "Stage extracts") as run, Scratch(
        warehouse.spark
    ) as scratch:
        validated = validate_files(lines, extract, scratch, rules, headers)
        run.wrote(warehouse.replace(staging, validated.rows))
        run.note(str(validated))
        run.status = validated.status


def _repair(warehouse: Warehouse, table: TableSpec, scratch: Scratch) -> DataFrame:
    """Repair one table and return unaggregated counts for the summary, reusing a single comparison for both."""
    with warehouse.audit.run(table.name, "Add missing rows") as run:
        comparison = count_on_both_sides(
            warehouse.read(staging_table(table)), warehouse.read(table)
        )
        counts, _ = run_concurrently(
            warehouse.spark,
            [partial(scratch.keep, comparison), partial(warehouse.clone, table)],
        )
        differences = filter_one_sided(counts)
        writes = [
            partial(
                warehouse.append, table, differences.where(F.col("side") == "extract")
            ),
            partial(warehouse.replace, differences_table(table), differences),
        ]
        run.wrote(run_concurrently(warehouse.spark, writes)[0])
    key_exprs = [f"'{table.name}' AS table_name", "effective_from_date"]
    metrics = [
        "in_table AS rows_before",
        "int(in_table = 0) AS rows_added",
        "int(in_extract = 0) AS rows_only_stored",
    ]
    counts_after = warehouse.read(table).selectExpr(*key_exprs, "1 AS rows_after")
    return union_all([counts.selectExpr(*key_exprs, *metrics), counts_after])
