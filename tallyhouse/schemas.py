"""Table definitions for the warehouse.

Layers: ``ds`` holds the detail tables, ``rd`` the loan sources, ``dm`` the data marts, ``stg`` staged extracts and
``logs`` the run logs. Column names, lengths and keys match the bank's source files: ``rk`` is a surrogate key,
``debet`` is debit and ``reduced_cource`` is the exchange rate in rubles per unit of currency.
"""

from tallyhouse.functions.money import MONEY, RATE
from tallyhouse.tablespec import (
    Field,
    TableSpec,
    partition_by_day,
    partition_by_value,
    partition_by_year,
    make_optional_fields,
)

POSTINGS = TableSpec(
    "ds",
    "ft_posting_f",
    (
        Field("oper_date", "date", required=True),
        Field("credit_account_rk", "bigint", required=True),
        Field("debet_account_rk", "bigint", required=True),
        *make_optional_fields(MONEY, "credit_amount", "debet_amount"),
        Field("received_at", "timestamp"),
    ),
    partitions=(partition_by_day("oper_date"),),
)

SNAPSHOTS = TableSpec(
    "ds",
    "ft_balance_f",
    (
        Field("on_date", "date", required=True),
        Field("account_rk", "bigint", required=True),
        Field("currency_rk", "bigint"),
        Field("balance_out", MONEY),
    ),
    key=("on_date", "account_rk"),
    partitions=(partition_by_day("on_date"),),
)

ACCOUNTS = TableSpec(
    "ds",
    "md_account_d",
    (
        Field("data_actual_date", "date", required=True),
        Field("data_actual_end_date", "date", required=True),
        Field("account_rk", "bigint", required=True),
        Field("account_number", "string", required=True, max_length=20),
        Field("char_type", "string", required=True, max_length=1),
        Field("currency_rk", "bigint", required=True),
        Field("currency_code", "string", required=True, max_length=3),
    ),
    key=("data_actual_date", "account_rk"),
    partitions=(partition_by_year("data_actual_date"),),
)

CURRENCIES = TableSpec(
    "ds",
    "md_currency_d",
    (
        Field("currency_rk", "bigint", required=True),
        Field("data_actual_date", "date", required=True),
        Field("data_actual_end_date", "date"),
        *make_optional_fields("string", "currency_code", "code_iso_char", max_length=3),
    ),
    key=("currency_rk", "data_actual_date"),
    partitions=(partition_by_year("data_actual_date"),),
)

RATES = TableSpec(
    "ds",
    "md_exchange_rate_d",
    (
        Field("data_actual_date", "date", required=True),
        Field("data_actual_end_date", "date"),
        Field("currency_rk", "bigint", required=True),
        Field("reduced_cource", RATE),
        Field("code_iso_num", "string", max_length=3),
    ),
    key=("data_actual_date", "currency_rk"),
    partitions=(partition_by_year("data_actual_date"),),
)

CHART = TableSpec(
    "ds",
    "md_ledger_account_s",
    (
        Field("chapter", "string", max_length=1),
        Field("chapter_name", "string", max_length=16),
        Field("section_number", "int"),
        Field("section_name", "string", max_length=22),
        Field("subsection_name", "string", max_length=21),
        Field("ledger1_account", "int"),
        Field("ledger1_account_name", "string", max_length=47),
        Field("ledger_account", "int", required=True),
        Field("ledger_account_name", "string", required=True),
        Field("characteristic", "string", max_length=1),
        *make_optional_fields(
            "int", "is_resident", "is_reserve", "is_reserved", "is_loan"
        ),
        *make_optional_fields("int", "is_reserved_assets", "is_overdue", "is_interest"),
        Field("pair_account", "string", max_length=5),
        Field("start_date", "date", required=True),
        Field("end_date", "date"),
        Field("is_rub_only", "int"),
        *make_optional_fields(
            "string",
            "min_term",
            "min_term_measure",
            "max_term",
            "max_term_measure",
            max_length=1,
        ),
        *make_optional_fields(
            "string",
            "ledger_acc_full_name_translit",
            "is_revaluation",
            "is_correct",
            max_length=1,
        ),
    ),
    key=("ledger_account", "start_date"),
    partitions=(partition_by_year("start_date"),),
)

_EFFECTIVE_DATES = make_optional_fields(
    "date", "effective_from_date", "effective_to_date"
)

DEALS = TableSpec(
    "rd",
    "deal_info",
    (
        Field("deal_rk", "bigint"),
        *make_optional_fields("string", "deal_num", "deal_name"),
        Field("deal_sum", MONEY),
        *make_optional_fields("bigint", "client_rk", "account_rk", "agreement_rk"),
        Field("deal_start_date", "date"),
        *make_optional_fields("bigint", "department_rk", "product_rk"),
        Field("deal_type_cd", "string"),
        *_EFFECTIVE_DATES,
    ),
)

_HOLIDAY_TERMS = (
    Field("loan_holiday_type_cd", "string"),
    *make_optional_fields(
        "date",
        "loan_holiday_start_date",
        "loan_holiday_finish_date",
        "loan_holiday_fact_finish_date",
    ),
    Field("loan_holiday_finish_flg", "boolean"),
    Field("loan_holiday_last_possible_date", "date"),
)

HOLIDAYS = TableSpec(
    "rd",
    "loan_holiday",
    (Field("deal_rk", "bigint"), *_HOLIDAY_TERMS, *_EFFECTIVE_DATES),
)

PRODUCTS = TableSpec(
    "rd",
    "product_info",
    (Field("product_rk", "bigint"), Field("product_name", "string"), *_EFFECTIVE_DATES),
)

CURRENCY_NAMES = TableSpec(
    "dm",
    "dict_currency",
    (
        *make_optional_fields("string", "currency_cd", "currency_name"),
        *_EFFECTIVE_DATES,
    ),
)

TURNOVER = TableSpec(
    "dm",
    "dm_account_turnover_f",
    (
        Field("on_date", "date", required=True),
        Field("account_rk", "bigint", required=True),
        *make_optional_fields(
            MONEY,
            "credit_amount",
            "credit_amount_rub",
            "debet_amount",
            "debet_amount_rub",
        ),
    ),
    key=("on_date", "account_rk"),
    partitions=(partition_by_day("on_date"),),
)

BALANCES = TableSpec(
    "dm",
    "dm_account_balance_f",
    (
        Field("on_date", "date", required=True),
        Field("account_rk", "bigint", required=True),
        *make_optional_fields(MONEY, "balance_out", "balance_out_rub"),
    ),
    key=("on_date", "account_rk"),
    partitions=(partition_by_day("on_date"),),
)

# The trial balance reports each measure for ruble accounts, foreign-currency accounts and their total;
# every amount also has an ``r_``-prefixed column with the value in thousands.
REPORT_MEASURES = ("balance_in", "turn_deb", "turn_cre", "balance_out")
REPORT_BUCKETS = ("rub", "val", "total")
REPORT_AMOUNTS = tuple(
    f"{measure}_{bucket}" for measure in REPORT_MEASURES for bucket in REPORT_BUCKETS
)

REPORT = TableSpec(
    "dm",
    "dm_f101_round_f",
    (
        *make_optional_fields("date", "from_date", "to_date"),
        Field("chapter", "string", max_length=1),
        Field("ledger_account", "string", max_length=5),
        Field("characteristic", "string", max_length=1),
        *(
            Field(prefix + amount, MONEY)
            for amount in REPORT_AMOUNTS
            for prefix in ("", "r_")
        ),
    ),
    partitions=(
        partition_by_value("from_date", "date"),
        partition_by_value("to_date", "date"),
    ),
)

REPORT_COPY = REPORT.renamed("dm", "dm_f101_round_f_v2")

LOAN_MART = TableSpec(
    "dm",
    "loan_holiday_info",
    (
        Field("deal_rk", "bigint"),
        *_EFFECTIVE_DATES,
        *make_optional_fields(
            "bigint",
            "agreement_rk",
            "account_rk",
            "client_rk",
            "department_rk",
            "product_rk",
        ),
        *make_optional_fields("string", "product_name", "deal_type_cd"),
        Field("deal_start_date", "date"),
        *make_optional_fields("string", "deal_name", "deal_number"),
        Field("deal_sum", MONEY),
        *_HOLIDAY_TERMS,
    ),
)

PROCESS_LOG = TableSpec(
    "logs",
    "load_process_log",
    (
        Field("log_id", "bigint", required=True),
        Field("table_name", "string"),
        *make_optional_fields("timestamp", "start_time", "end_time"),
        *make_optional_fields("string", "status", "message"),
    ),
    key=("log_id",),
)

EXTRACT_LINES = TableSpec(
    "stg",
    "extract_lines",
    (
        Field("table_name", "string", required=True),
        Field("file_no", "bigint", required=True),
        Field("line_no", "bigint", required=True),
        Field("line_text", "string"),
    ),
    key=("table_name", "file_no", "line_no"),
)

LANDING_FILES = TableSpec(
    "stg",
    "landing_files",
    (
        Field("file_id", "bigint", required=True),
        Field("file_name", "string", required=True),
        Field("file_bytes", "binary", required=True),
    ),
    key=("file_id",),
)

CORE_TABLES = (POSTINGS, SNAPSHOTS, ACCOUNTS, CURRENCIES, RATES, CHART)
LOAN_TABLES = (DEALS, HOLIDAYS, PRODUCTS, CURRENCY_NAMES)
MART_TABLES = (TURNOVER, BALANCES, REPORT, REPORT_COPY, LOAN_MART)
