"""Read-only access to tables in a flat directory (one ``<name>.parquet`` per table) or under a warehouse root."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.schemas import PROCESS_LOG
from tallyhouse.sources.filesystem import Location
from tallyhouse.tablespec import TableSpec


def flat_path(data_dir: str, table: TableSpec) -> str:
    return f"{data_dir}/{table.name}.parquet"


def layered_path(root: str, table: TableSpec) -> str:
    return f"{root}/{table.layer}/{table.name}"


def read_table(spark: SparkSession, data_dir: str, table: TableSpec) -> DataFrame:
    reader = spark.read.schema(table.ddl)
    table_path = layered_path(data_dir, table)
    if not Location(spark, table_path).exists():
        return reader.parquet(flat_path(data_dir, table))
    return reader.load(
        table_path, format="json" if table is PROCESS_LOG else "parquet"
    ).selectExpr(*table.columns)


def read_tables(
    spark: SparkSession, data_dir: str, *tables: TableSpec
) -> list[DataFrame]:
    return [read_table(spark, data_dir, table) for table in tables]
