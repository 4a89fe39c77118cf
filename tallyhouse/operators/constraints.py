"""Validate rows against a table's declared constraints, which Parquet itself does not enforce."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.tablespec import TableSpec

NULL_REQUIRED = "null_required"
TOO_LONG = "too_long"
KEY_CLASH = "key_clash"


class ConstraintViolation(ValueError):
    """Raised when rows violate the constraints of their target table."""


def null_violations(table: TableSpec) -> dict[str, Column]:
    """Map each required column to a predicate that is true when its value is null."""
    return {
        field.name: F.isnull(field.name) for field in table.fields if field.required
    }


def length_violations(table: TableSpec) -> dict[str, Column]:
    """Map each length-limited string column to a predicate that is true when its value exceeds the limit."""
    return {
        field.name: F.length(field.name) > field.max_length
        for field in table.fields
        if field.max_length
    }


def count_violations(df: DataFrame, table: TableSpec) -> DataFrame:
    """Return one row per constraint with its ``rule``, ``column_names`` and number of violating rows."""
    checks = [(NULL_REQUIRED, *check) for check in null_violations(table).items()]
    checks += [(TOO_LONG, *check) for check in length_violations(table).items()]
    counts = {
        f"_broken_{index}": F.count_if(is_violated)
        for index, (_, _, is_violated) in enumerate(checks)
    }
    per_key = df.groupBy(*table.key).agg(
        F.count("*").alias("_copies"), *(c.alias(n) for n, c in counts.items())
    )

    results = [
        (rule, column, F.col(count_col))
        for (rule, column, _), count_col in zip(checks, counts)
    ]
    if table.key:
        results.append(
            (
                KEY_CLASH,
                ", ".join(table.key),
                F.when(F.col("_copies") > 1, F.col("_copies")),
            )
        )
    structs = (
        F.struct(F.lit(rule), F.lit(names), F.coalesce(F.sum(n), F.lit(0)))
        for rule, names, n in results
    )
    results_array = F.array(*structs).cast(
        "array<struct<rule:string,column_names:string,violations:bigint>>"
    )
    return per_key.agg(results_array.alias("findings")).select(F.inline("findings"))


def enforce_constraints(df: DataFrame, table: TableSpec) -> None:
    """Raise ``ConstraintViolation`` if any row violates a table constraint."""
    violations = count_violations(df, table).where("violations > 0").collect()
    if violations:
        details = "; ".join(
            f"{row.rule} in {row.column_names}: {row.violations} rows"
            for row in violations
        )
        raise ConstraintViolation(f"{table.name}: {details}")
