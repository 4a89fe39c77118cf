"""Append files to a table by column position, rejecting data that does not match its schema."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import lookup_join
from tallyhouse.sources.csv_files import read_csv
from tallyhouse.sources.landing import read_typed_records, split_files
from tallyhouse.sources.scratch import Scratch
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.tablespec import TableSpec


def copy_landing_files(
    warehouse: Warehouse, files: DataFrame, table: TableSpec
) -> DataFrame:
    """Append each file in full or not at all. Store and return the rejected files with their first invalid record."""
    with warehouse.audit.run(table.name, "Copy landing files") as run, Scratch(
        warehouse.spark
    ) as scratch:
        records = scratch.keep(read_typed_records(split_files(files, scratch), table))
        reason = F.min_by(
            F.format_string("record %d: %s", "record_no", "problem"), "record_no"
        ).alias("reason")
        file_errors = (
            records.where(F.isnotnull("problem"))
            .groupBy("file_id", "file_name")
            .agg(reason)
        )
        rejected = warehouse.publish("logs", f"{table.name}_refused_files", file_errors)
        run.wrote(
            warehouse.append(
                table,
                lookup_join(
                    records, rejected.select("file_id"), ["file_id"], "left_anti"
                ),
            )
        )
    return rejected


def copy_csv(
    warehouse: Warehouse, path: str, table: TableSpec, separator: str = ","
) -> None:
    """Append large UTF-8 files, split across tasks. Any invalid value fails the copy, and nothing is appended."""
    with warehouse.audit.run(table.name, f"Copy from {path}") as run:
        run.wrote(
            warehouse.append(
                table, read_csv(warehouse.spark, path, separator, schema=table.ddl)
            )
        )
