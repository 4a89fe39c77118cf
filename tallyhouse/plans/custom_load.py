"""Load rows into a table using caller-defined rules."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.constraints import enforce_constraints
from tallyhouse.operators.rules import RuleSet, apply_rules, first_failed_validator
from tallyhouse.sources.scratch import Scratch
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.tablespec import TableSpec


class ValidationFailed(ValueError):
    """Raised when a caller-defined validator rejects a load."""


def load_with_rules(
    warehouse: Warehouse, df: DataFrame, table: TableSpec, rules: RuleSet
) -> None:
    """Cleanse rows, then upsert them if the table has a key, or overwrite the table otherwise.

    Nothing is written unless every validator passes and the table's constraints hold. The error and the audit row name
    the first validator that failed.
    """
    with warehouse.audit.run(table.name, "Load with rules"), Scratch(
        warehouse.spark
    ) as scratch:
        cleansed = scratch.keep(apply_rules(df, rules))
        if failed_validator := first_failed_validator(cleansed, rules):
            raise ValidationFailed(f"validator {failed_validator} failed")
        missing_cols = {
            field.name: F.lit(None)
            for field in table.fields
            if field.name not in cleansed.columns
        }
        conformed = table.conform(cleansed.withColumns(missing_cols))
        enforce_constraints(conformed, table)
        if table.key:
            warehouse.upsert(table, conformed.drop(*missing_cols))
        else:
            warehouse.replace(table, conformed)
