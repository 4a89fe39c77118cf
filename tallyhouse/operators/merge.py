"""Combine a stored table with incoming rows: upsert by key, or compare whole rows."""

from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def union_all(parts: Iterable[DataFrame]) -> DataFrame:
    """Stack DataFrames by column name; a column that a part lacks is null there."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), parts
    )


def upsert(
    stored: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    provided: Callable[[str], Column] | None = None,
) -> DataFrame:
    """Insert the batch's new keys and overwrite, even with null, the columns that it has. Nothing is deleted.

    Both sides have one row per key. ``provided`` narrows the overwrite row by row: given a column's name, it returns a
    condition on the batch under which that column carries a value.
    """
    updated = [
        name for name in stored.columns if name in batch.columns and name not in keys
    ]
    # A struct tells a value that is null from one that was not given.
    given = (
        F.when(provided(name), F.struct(name)) if provided else F.struct(name)
        for name in updated
    )
    changes = batch.select(
        *keys, *(value.alias(f"_new_{name}") for name, value in zip(updated, given))
    )
    merged = {
        name: f"IF(_new_{name} IS NULL, {name}, _new_{name}.{name}) AS {name}"
        for name in updated
    }
    return stored.join(changes, list(keys), "full").selectExpr(
        *(merged.get(name, name) for name in stored.columns)
    )


def count_on_both_sides(extract: DataFrame, stored: DataFrame) -> DataFrame:
    """Each distinct row with its numbers of copies ``in_extract`` and ``in_table``; null equals null.

    One shuffle answers both directions of a comparison, where two ``EXCEPT`` queries would take four.
    """
    sides = [
        extract.selectExpr(*stored.columns, "true AS _incoming"),
        stored.selectExpr("*", "false AS _incoming"),
    ]
    incoming = F.col("_incoming")
    counts = [
        F.count_if(incoming).alias("in_extract"),
        F.count_if(~incoming).alias("in_table"),
    ]
    return union_all(sides).groupBy(*stored.columns).agg(*counts)


def one_sided(counted: DataFrame) -> DataFrame:
    """The rows of ``count_on_both_sides`` that only one ``side`` has: ``extract`` or ``table``."""
    side = F.when(F.col("in_table") == 0, "extract").when(
        F.col("in_extract") == 0, "table"
    )
    return (
        counted.select(side.alias("side"), "*")
        .where(F.isnotnull("side"))
        .drop("in_extract", "in_table")
    )


def table_diff(extract: DataFrame, stored: DataFrame) -> DataFrame:
    """The distinct rows found on one side only, however often they occur."""
    return one_sided(count_on_both_sides(extract, stored))


def missing_rows(extract: DataFrame, stored: DataFrame) -> DataFrame:
    """The distinct extract rows that the table lacks. A changed row counts as missing."""
    return table_diff(extract, stored).where(F.col("side") == "extract").drop("side")
