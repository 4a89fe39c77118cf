"""Standard rules for loading manually entered or edited extracts into the detail tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.accounts import ACTIVE, PASSIVE
from tallyhouse.functions.money import or_zero
from tallyhouse.operators.rules import FileValidator, RowValidator, RuleSet, TableRules
from tallyhouse.schemas import ACCOUNTS, CORE_TABLES
from tallyhouse.tablespec import TableSpec

_AMOUNT_COLUMNS = ("credit_amount", "debet_amount", "balance_out", "reduced_cource")


def build_standard_rules(max_missing_pct: int = 1) -> TableRules:
    """Build rules that normalize amounts like ``1 234,50`` and map a Latin ``A`` to the active account side.

    A file is rejected if it is empty, if more than ``max_missing_pct`` percent of its lines are missing an amount, or
    if any account has an unknown side.
    """
    return {
        table.name: _build_table_rules(table, max_missing_pct) for table in CORE_TABLES
    }


def _build_table_rules(table: TableSpec, max_missing_pct: int) -> RuleSet:
    amount_cols = [name for name in _AMOUNT_COLUMNS if name in table.columns]

    def normalize_amounts(df: DataFrame) -> DataFrame:
        return df.withColumns(
            {name: F.translate(name, ", ", ".") for name in amount_cols}
        )

    def normalize_account_side(df: DataFrame) -> DataFrame:
        return df.replace("A", ACTIVE, subset="char_type")

    not_empty = FileValidator("not_empty", F.count("*") > 0)
    if table is ACCOUNTS:
        known_side = RowValidator(
            "known_side", F.col("char_type").isin(ACTIVE, PASSIVE)
        )
        return RuleSet(
            transforms=[normalize_account_side], validators=[not_empty, known_side]
        )
    if not amount_cols:
        return RuleSet(validators=[not_empty])
    missing_count = F.count_if(F.exists(F.array(*amount_cols), F.isnull))
    amounts_present = FileValidator(
        "amounts_present", missing_count * 100 <= F.count("*") * max_missing_pct
    )
    total = sum(map(or_zero, amount_cols))
    return RuleSet(
        transforms=[normalize_amounts],
        validators=[not_empty, amounts_present],
        control_amount=total,
    )
