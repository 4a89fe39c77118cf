import os

import pytest
from pyspark.sql import functions as F
from tallyhouse.operators.rules import Cast, RowValidator, RuleSet, TableValidator
from tallyhouse.plans import loan_chain
from tallyhouse.plans.quarantine import quarantine_extracts
from tallyhouse.schemas import (
    ACCOUNTS,
    CURRENCIES,
    EXTRACT_LINES,
    LOAN_MART,
    POSTINGS,
    PRODUCTS,
    SNAPSHOTS,
)
from tests.support import (
    read_audit_log,
    make_file_line_rows,
    make_dataframe,
    to_sorted_tuples,
    read_published_table,
    stop,
)

HEADER = "ON_DATE;ACCOUNT_RK;CURRENCY_RK;BALANCE_OUT"
# Files 3 to 6 are intentionally invalid.
BALANCE_FILES = [
    *make_file_line_rows(
        SNAPSHOTS,
        1,
        HEADER,
        "31.12.2017;1;7;10",
        "",
        "31.12.2017;1;7;99",
        "31.12.2017;2;7;20",
    ),
    *make_file_line_rows(
        SNAPSHOTS,
        2,
        "balance_out; account_rk ;on_date",
        "NA;2;31.12.2017",
        '"30";3;31.12.2017',
    ),
    *make_file_line_rows(SNAPSHOTS, 3, HEADER, "1.2.2018;1;7;1", "01.02.2018;1;7;2"),
    *make_file_line_rows(SNAPSHOTS, 4, HEADER, "31.12.2017;1;7;0", "31.02.2018;1;7;0"),
    *make_file_line_rows(SNAPSHOTS, 5, HEADER, "31.12.2017;1;7;0;"),
    *make_file_line_rows(SNAPSHOTS, 6, HEADER + ";NOTE", "31.12.2017;1;7;0;x"),
    *make_file_line_rows(SNAPSHOTS, 7, HEADER),
]
EXPECTED_LOADED_ROWS = [
    ("2017-12-31", 1, 7, 10),
    ("2017-12-31", 2, 7, None),
    ("2017-12-31", 3, None, 30),
]
EXPECTED_LOAD_OUTCOMES = [
    (1, "COMPLETED", 3, 2, 0, None),
    (2, "COMPLETED", 2, 1, 1, None),
    (3, "FAILED", 2, 0, 0, "key_clash at line 2"),
    (4, "FAILED", 2, 0, 0, "null_required at line 3"),
    (5, "FAILED", 1, 0, 0, "surplus_fields at line 2"),
    (6, "FAILED", 1, 0, 0, "header at line 1"),
    (7, "COMPLETED", 0, 0, 0, None),
]


def test_quarantine_reports_invalid_lines_without_loading(spark, warehouse):
    quarantined_df = quarantine_extracts(
        warehouse, make_dataframe(spark, EXTRACT_LINES, BALANCE_FILES)
    )
    assert to_sorted_tuples(
        quarantined_df, "file_no", "line_no", "reason", "rejects_file"
    ) == [
        (1, 4, "repeated_key", False),
        (3, 2, "key_clash", True),
        (3, 3, "key_clash", True),
        (4, 3, "null_required", True),
        (5, 2, "surplus_fields", True),
        (6, 1, "header", True),
    ]
    assert to_sorted_tuples(
        read_published_table(warehouse, "logs.extract_violations"),
        "file_no",
        "reason",
        "lines",
    ) == [
        (1, "repeated_key", 1),
        (3, "key_clash", 2),
        (4, "null_required", 1),
        (5, "surplus_fields", 1),
        (6, "header", 1),
    ]
    assert warehouse.read(SNAPSHOTS).isEmpty()


def test_staging_applies_custom_rules_and_fails_when_all_files_are_rejected(
    spark, warehouse
):
    header = "product_rk,product_name,effective_from_date"
    staging_table = loan_chain.staging_table(PRODUCTS)
    lines = make_file_line_rows(
        PRODUCTS, 1, header, "1,Card,31/01/2018", "1,Again,", "2,Test,"
    )
    lines = make_dataframe(
        spark,
        EXTRACT_LINES,
        lines + make_file_line_rows(PRODUCTS, 2, header, "1,Undated,"),
    )
    rules = RuleSet(
        keys=["product_rk"],
        transforms=[lambda df: df.where("product_name != 'Test'")],
        casts=[Cast("effective_from_date", "date", "dd/MM/yyyy")],
        validators=[RowValidator("dated", F.isnotnull("effective_from_date"))],
    )
    loan_chain.stage_extracts(warehouse, lines, [PRODUCTS.name], {PRODUCTS.name: rules})
    assert to_sorted_tuples(warehouse.read(staging_table)) == [
        (1, "Card", "2018-01-31", None, 1)
    ]

    strict_rules = RuleSet(
        validators=[TableValidator("large_enough", lambda df: df.count() > 10)]
    )
    loan_chain.stage_extracts(
        warehouse, lines, [PRODUCTS.name], {PRODUCTS.name: strict_rules}
    )
    status, message = read_audit_log(warehouse, staging_table.name)[-1]
    assert status == "FAILED" and message.endswith(
        "2 rejected, validator large_enough failed"
    )
