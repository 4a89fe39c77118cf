"""Map a table's rows to its storage partitions."""

import math
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.session import shuffle_partitions
from tallyhouse.tablespec import TableSpec

# Identifies a table partition by its partition column values, as strings.
PartitionKey = tuple[str, ...]


def partition_key(*values: object) -> PartitionKey:
    return tuple(str(value) for value in values)


def collect_partition_keys(table: TableSpec) -> Column:
    """Return an aggregate that collects distinct partition keys. Values are cast to strings once per key, not per row."""
    partition_exprs = ", ".join(
        f"{part.expression} AS {part.name}" for part in table.partitions
    )
    string_casts = ", ".join(
        f"CAST(found.{part.name} AS STRING)" for part in table.partitions
    )
    return F.expr(
        f"transform(collect_set(struct({partition_exprs})), found -> array({string_casts}))"
    )


def get_affected_partitions(table: TableSpec, df: DataFrame) -> set[PartitionKey]:
    return set(map(tuple, df.agg(collect_partition_keys(table)).first()[0]))


def repartition_for_write(
    df: DataFrame, table: TableSpec, expected_partitions: int = 0
) -> DataFrame:
    """Repartition so that large table partitions are written in parallel and small ones produce few files.

    If ``expected_partitions`` is given, each partition is salted into the same number of buckets, which Spark splits
    further if they are large. Otherwise range partitioning is used, whose sampling computes the last stage twice.
    """
    if all(part.coarse for part in table.partitions):
        return df
    shuffle_keys = [*(part.name for part in table.partitions), "_piece"]
    salt = (
        F.hash(*table.key)
        if table.key
        else F.hash(F.spark_partition_id(), *table.columns)
    )
    if not expected_partitions:
        return (
            df.withColumn("_piece", salt)
            .repartitionByRange(*shuffle_keys)
            .drop("_piece")
        )
    bucket_count = math.ceil(
        3 * shuffle_partitions(df.sparkSession) / expected_partitions
    )
    return (
        df.withColumn("_piece", F.pmod(salt, bucket_count))
        .hint("rebalance", *shuffle_keys)
        .drop("_piece")
    )


def stored_columns(table: TableSpec) -> dict[str, tuple[str, str]]:
    """Return the type and source expression of each stored column, with the partition columns last."""
    partition_columns = {
        part.name: (part.type, part.expression) for part in table.partitions
    }
    return {
        field.name: (field.type, field.name)
        for field in table.fields
        if field.name not in partition_columns
    } | partition_columns


def to_storage_schema(df: DataFrame, table: TableSpec) -> DataFrame:
    columns = stored_columns(table).items()
    return df.selectExpr(
        *(
            f"CAST({expr} AS {data_type}) AS {name}"
            for name, (data_type, expr) in columns
        )
    )


def partition_predicate(table: TableSpec, partitions: Iterable[PartitionKey]) -> str:
    """Build a SQL predicate that selects the given partitions, enabling partition pruning."""

    def format_tuple(values: Iterable[str]) -> str:
        return f"({', '.join(values)})"

    def format_typed_key(key: PartitionKey) -> str:
        return format_tuple(
            f"CAST({quote_sql_string(value)} AS {part.type})"
            for part, value in zip(table.partitions, key)
        )

    key_literals = [format_typed_key(key) for key in sorted(partitions)]
    return (
        f"{format_tuple(part.name for part in table.partitions)} IN {format_tuple(key_literals)}"
        if key_literals
        else "false"
    )


def partition_clause(table: TableSpec, partition: PartitionKey) -> str:
    return ", ".join(
        f"{part.name} = {quote_sql_string(value)}"
        for part, value in zip(table.partitions, partition)
    )


def quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
