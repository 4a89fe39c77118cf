"""Parse and validate CSV extracts stored as numbered lines.

Each file has its own header and is accepted or rejected as a whole. Lines are parsed without grouping them by file and
only one status per file is aggregated, so a single large file parallelizes as well as many small ones.
"""

from collections.abc import Iterable
from dataclasses import dataclass, replace
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse import schemas
from tallyhouse.audit.log import COMPLETED, FAILED, NO_DATA
from tallyhouse.functions.conversions import normalize_code, parse_as
from tallyhouse.functions.delimited import (
    NULL_TOKENS,
    field_at,
    has_content,
    split_fields,
    with_fields,
)
from tallyhouse.functions.money import TOTAL
from tallyhouse.operators.constraints import (
    KEY_CLASH,
    NULL_REQUIRED,
    TOO_LONG,
    length_violations,
    null_violations,
)
from tallyhouse.operators.joins import lookup_join, materialize_unless_small
from tallyhouse.operators.merge import union_all
from tallyhouse.operators.rules import RuleSet, apply_rules, first_failure
from tallyhouse.sources.scratch import Scratch, observe_metrics
from tallyhouse.tablespec import TableSpec

HEADER = "header"
SURPLUS_FIELDS = "surplus_fields"
BAD_CODE = "bad_code"
HEADER_LINE = 1


@dataclass(frozen=True)
class ExtractFormat:
    """CSV format of a table's extracts. ``code_columns`` hold numeric codes that are normalized on read."""

    table: TableSpec
    separator: str = ";"
    date_pattern: str = "yyyy-M-d"
    code_columns: tuple[str, ...] = ()
    null_tokens: tuple[str, ...] = NULL_TOKENS

    def lines_of(self, lines_df: DataFrame) -> DataFrame:
        return lines_df.where(F.col("table_name") == self.table.name)

    def header_names(self, column: str) -> Column:
        """Return a condition that is true for parsed lines whose file header contains ``column``."""
        return F.get("positions", self.table.columns.index(column)) >= 0


def _index_by_table(*formats: ExtractFormat) -> dict[str, ExtractFormat]:
    return {extract.table.name: extract for extract in formats}


# Separators and date patterns used by the source systems for each table.
CORE_EXTRACTS = _index_by_table(
    ExtractFormat(schemas.POSTINGS, date_pattern="d-M-yyyy"),
    ExtractFormat(schemas.SNAPSHOTS, date_pattern="d.M.yyyy"),
    ExtractFormat(schemas.ACCOUNTS),
    ExtractFormat(schemas.CURRENCIES, code_columns=("currency_code",)),
    ExtractFormat(schemas.RATES),
    ExtractFormat(schemas.CHART),
)
LOAN_EXTRACTS = _index_by_table(
    ExtractFormat(schemas.DEALS, separator=","),
    ExtractFormat(schemas.PRODUCTS, separator=","),
    ExtractFormat(schemas.CURRENCY_NAMES, separator=","),
)


@dataclass(frozen=True)
class FileValidationResult:
    """Per-file validation statuses, and the typed rows of the accepted files with their ``file_no``.

    ``verdicts`` holds each file's ``digest``, ``lines_read``, ``rows_kept`` and ``problem``, which is null for an
    accepted file. ``failed_rule``, ``rows_transformed`` and ``control_total`` report the results of the caller's rules.
    """

    verdicts: DataFrame
    rows: DataFrame
    accepted: int
    rejected: int
    failed_rules: list[str]

    @property
    def status(self) -> str:
        return COMPLETED if self.accepted else FAILED if self.rejected else NO_DATA

    def __str__(self) -> str:
        failures = (f"validator {name} failed" for name in self.failed_rules)
        return ", ".join(
            [f"{self.accepted} files accepted, {self.rejected} rejected", *failures]
        )


def line_digest() -> Column:
    """Hash a line's number and text. The XOR of a file's line hashes is a checksum that identifies its version."""
    return F.xxhash64("line_no", "line_text")


def filter_header_lines(lines_df: DataFrame) -> DataFrame:
    return lines_df.where(F.col("line_no") == HEADER_LINE)


def split_lines(
    lines_df: DataFrame,
    extract: ExtractFormat,
    scratch: Scratch | None = None,
    headers_df: DataFrame | None = None,
) -> DataFrame:
    """Split every line of the table's files into the table's columns, as strings.

    ``is_data`` is false for headers and blank lines. ``fault`` flags files without a valid header and lines with extra
    fields. Only error-free data lines have values. Pass ``headers_df`` to avoid rescanning for the header lines.
    """
    table_lines_df = extract.lines_of(lines_df)
    headers_df = (
        filter_header_lines(table_lines_df)
        if headers_df is None
        else extract.lines_of(headers_df)
    )
    with_header_df = lookup_join(
        table_lines_df,
        materialize_unless_small(_parse_valid_headers(headers_df, extract), scratch),
        ["file_no"],
        "left",
    )
    is_data = (F.col("line_no") != HEADER_LINE) & has_content("line_text")
    fields = F.when(
        F.col("is_data"), split_fields(F.col("line_text"), extract.separator)
    )
    error_code = F.when(F.isnull("width"), HEADER).when(
        F.array_size("fields") > F.col("width"), SURPLUS_FIELDS
    )
    string_columns = {
        name: F.when(
            F.isnull("fault"), field_at(F.get("positions", index), extract.null_tokens)
        )
        for index, name in enumerate(extract.table.columns)
    }
    split_df = with_fields(with_header_df.withColumn("is_data", is_data), fields)
    return (
        split_df.withColumn("fault", error_code)
        .withColumns(string_columns)
        .drop("fields", "width")
    )


def convert_lines(split_df: DataFrame, extract: ExtractFormat) -> DataFrame:
    """Cast split lines to the table's types and set ``fault`` where a value violates a constraint."""
    table = extract.table
    source_types = dict(split_df.dtypes)
    typed_columns = {
        field.name: (
            parse_as(F.col(field.name), field.type, extract.date_pattern)
            if source_types[field.name] == "string"
            else F.col(field.name).try_cast(field.type)
        )
        for field in table.fields
    }
    normalized_codes = {
        name: normalize_code(typed_columns[name]) for name in extract.code_columns
    }
    has_bad_code = _any(
        F.isnotnull(name) & code.isNull() for name, code in normalized_codes.items()
    )
    violation = (
        F.when(_any(null_violations(table).values()), NULL_REQUIRED)
        .when(F.col("has_bad_code"), BAD_CODE)
        .when(_any(length_violations(table).values()), TOO_LONG)
    )
    typed_df = split_df.withColumns(
        {**typed_columns, **normalized_codes, "has_bad_code": has_bad_code}
    )
    return typed_df.withColumn(
        "fault", F.coalesce("fault", F.when(F.col("is_data"), violation))
    ).drop("has_bad_code")


def validate_files(
    lines_df: DataFrame,
    extract: ExtractFormat,
    scratch: Scratch,
    rules: RuleSet | None = None,
    headers_df: DataFrame | None = None,
) -> FileValidationResult:
    """Accept or reject each of the table's files. The returned DataFrames read from ``scratch``.

    If the table has a key, each file is deduplicated on the raw key text, keeping the first line. Keys that are only
    equal after type conversion are not deduplicated and cause the file to be rejected. The transforms in ``rules``
    receive the deduplicated rows as strings, along with internal columns that they must preserve; the validators
    receive the typed rows.
    """
    split_df = _keep_first_line_per_key(
        split_lines(lines_df, extract, scratch, headers_df), extract.table
    )
    if rules:
        split_df = _apply_rules_to_lines(scratch.keep(split_df), extract.table, rules)
    typed_df = scratch.keep(convert_lines(split_df, extract))

    statuses_df = _compute_file_statuses(typed_df, extract.table)
    if rules:
        statuses_df = _add_validation_failures(
            statuses_df, typed_df.where("is_data"), rules
        )
    failed_rules = F.sort_array(F.collect_set("failed_rule"))
    statuses_df, observation = observe_metrics(
        statuses_df,
        files=F.count("*"),
        rejected=F.count("problem"),
        failures=failed_rules,
    )
    statuses_df = scratch.keep(statuses_df)
    file_count = observation.get["files"]
    rejected_count = observation.get["rejected"]

    data_df = typed_df.where("is_data").select(
        "file_no", "positions", *extract.table.columns
    )
    if rejected_count:
        rejected_files_df = statuses_df.where(F.isnotnull("problem")).select("file_no")
        data_df = lookup_join(data_df, rejected_files_df, ["file_no"], "left_anti")
    return FileValidationResult(
        statuses_df,
        data_df,
        file_count - rejected_count,
        rejected_count,
        observation.get["failures"],
    )


def get_accepted_rows(lines_df: DataFrame, extract: ExtractFormat) -> DataFrame:
    """Return the typed rows of a table's accepted files without loading them into the table."""
    return extract.table.conform(
        validate_files(lines_df, extract, Scratch(lines_df.sparkSession)).rows
    )


def _parse_valid_headers(headers_df: DataFrame, extract: ExtractFormat) -> DataFrame:
    """Return each column's position (-1 if absent) for files whose header has no unknown or duplicate columns."""
    table_columns = F.split(F.lit(" ".join(extract.table.columns)), " ")
    header_columns = F.transform(
        split_fields(F.col("line_text"), extract.separator),
        lambda name: F.lower(F.trim(name)),
    )
    positions = F.transform(
        table_columns, lambda name: (F.array_position("fields", name) - 1).cast("int")
    )
    return (
        with_fields(headers_df, header_columns)
        .where(
            F.array_size(F.array_intersect("fields", table_columns))
            == F.array_size("fields")
        )
        .select(
            "file_no",
            F.array_size("fields").alias("width"),
            positions.alias("positions"),
        )
    )


def _keep_first_line_per_key(split_df: DataFrame, table: TableSpec) -> DataFrame:
    split_df = split_df.withColumn("digest", line_digest())
    if not table.key:
        return split_df.drop("table_name", "line_text").withColumn(
            "lines_read", F.col("is_data").cast("bigint")
        )
    first_line = F.min_by(
        F.struct("line_no", "positions", *table.value_columns), "line_no"
    ).alias("first")
    group_keys = ["file_no", "is_data", "fault", *table.key]
    aggregates = [
        F.count_if("is_data").alias("lines_read"),
        F.bit_xor("digest").alias("digest"),
    ]
    return (
        split_df.groupBy(*group_keys)
        .agg(first_line, *aggregates)
        .select(*group_keys, "lines_read", "digest", "first.*")
    )


def _apply_rules_to_lines(
    split_df: DataFrame, table: TableSpec, rules: RuleSet
) -> DataFrame:
    """Apply the rules to valid data lines. Source file statistics are aggregated separately so rules cannot alter them."""
    values = F.struct(*table.columns)

    def flag_changed_rows(df: DataFrame) -> DataFrame:
        return df.withColumn("transformed", F.to_json(values) != F.col("written")).drop(
            "written"
        )

    per_file_rules = replace(
        rules,
        keys=["file_no", *rules.keys] if rules.keys else (),
        order=[*rules.order, "line_no"],
        transforms=[*rules.transforms, flag_changed_rows],
    )
    valid_df = split_df.where("is_data AND fault IS NULL").drop("lines_read", "digest")
    transformed_df = apply_rules(
        valid_df.withColumn("written", F.to_json(values)), per_file_rules
    )
    file_stats_df = split_df.groupBy("file_no", "fault").agg(
        *_file_stats_aggregates(), F.min("line_no").alias("line_no")
    )
    return union_all(
        [transformed_df, file_stats_df.withColumn("is_data", F.lit(False))]
    )


def _add_validation_failures(
    statuses_df: DataFrame, data_df: DataFrame, rules: RuleSet
) -> DataFrame:
    """Add rule results to the file statuses. Parse errors take precedence, then validators, then table constraints."""
    failure = first_failure(data_df, rules)
    control_amount = (
        F.lit(None) if rules.control_amount is None else rules.control_amount
    )
    rule_results = F.struct(
        failure.alias("failed_rule"),
        F.count_if("transformed").alias("rows_transformed"),
        F.sum(control_amount.cast(TOTAL)).alias("control_total"),
    )
    empty_file_failure = F.lit(data_df.limit(0).agg(failure).first()[0])
    failed_rule = F.when(F.isnull("found"), empty_file_failure).otherwise(
        F.col("found.failed_rule")
    )
    rule_metrics = {
        name: F.col(f"found.{name}") for name in ("rows_transformed", "control_total")
    }
    return (
        statuses_df.join(
            data_df.groupBy("file_no").agg(rule_results.alias("found")),
            "file_no",
            "left",
        )
        .withColumns(
            {"failed_rule": F.when(F.col("is_parsed"), failed_rule), **rule_metrics}
        )
        .withColumn(
            "problem",
            F.expr("coalesce('validator ' || failed_rule || ' failed', problem)"),
        )
        .drop("found")
    )


def _file_stats_aggregates() -> list[Column]:
    return [
        F.sum("lines_read").alias("lines_read"),
        F.bit_xor("digest").alias("digest"),
    ]


def _compute_file_statuses(typed_df: DataFrame, table: TableSpec) -> DataFrame:
    key_stats_df = typed_df.groupBy("file_no", "fault", *table.key).agg(
        *_file_stats_aggregates(),
        F.count_if("is_data").alias("rows_kept"),
        F.min("line_no").alias("line_no"),
    )
    error_code = F.coalesce(
        "fault", F.when(F.lit(bool(table.key)) & (F.col("rows_kept") > 1), KEY_CLASH)
    )
    error_message = F.format_string("%s at line %d", error_code, "line_no")
    first_error = F.min_by(
        error_message, F.when(error_code.isNotNull(), F.col("line_no"))
    )
    return key_stats_df.groupBy("file_no").agg(
        *_file_stats_aggregates(),
        F.sum("rows_kept").alias("rows_kept"),
        first_error.alias("problem"),
        (F.count_if(F.col("fault").isin(HEADER, SURPLUS_FIELDS)) == 0).alias(
            "is_parsed"
        ),
        F.lit(None).cast("string").alias("failed_rule"),
        F.lit(None).cast("bigint").alias("rows_transformed"),
        F.lit(None).cast(TOTAL).alias("control_total"),
    )


def _any(conditions: Iterable[Column]) -> Column:
    return reduce(or_, conditions, F.lit(False))
