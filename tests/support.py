"""Helpers for building small tables and comparing results."""

import os
import re
from collections import Counter
from contextlib import contextmanager
from datetime import UTC, date, datetime
from decimal import Decimal
from pathlib import Path
from urllib.parse import urlparse

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from tallyhouse import schemas
from tallyhouse.tablespec import TableSpec

INPUT_TABLES = (
    *(table for table in schemas.CORE_TABLES if table is not schemas.CURRENCIES),
    *schemas.LOAN_TABLES,
    schemas.PROCESS_LOG,
    schemas.EXTRACT_LINES,
    schemas.LANDING_FILES,
)

# Disable automatic broadcast joins and AQE partition coalescing to mimic execution on large tables.
CLUSTER_LIKE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def get_sample_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("set TEST_DATA_DIR to the folder that holds the sample tables")
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


def day(text: str) -> date:
    return date.fromisoformat(text)


def make_arrow_table(ddl: str, rows) -> pa.Table:
    """Build an Arrow table. Dates, UTC timestamps and decimals may be strings, and trailing nulls may be omitted."""
    schema = pa.schema(
        (name, _to_arrow_type(data_type))
        for name, data_type in map(str.split, ddl.split(", "))
    )

    def cast_value(value, data_type):
        if value is not None and pa.types.is_decimal(data_type):
            return Decimal(str(value))
        if isinstance(value, str) and pa.types.is_date(data_type):
            return day(value)
        if isinstance(value, str) and pa.types.is_timestamp(data_type):
            return datetime.fromisoformat(value).replace(tzinfo=UTC)
        return value

    records = [
        {field.name: cast_value(value, field.type) for field, value in zip(schema, row)}
        for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def _to_arrow_type(data_type: str) -> pa.DataType:
    if data_type.startswith("decimal"):
        return pa.decimal128(*map(int, re.findall(r"\d+", data_type)))
    type_map = {
        "bigint": pa.int64(),
        "int": pa.int32(),
        "date": pa.date32(),
        "timestamp": pa.timestamp("us", "UTC"),
    }
    return type_map.get(data_type) or pa.type_for_alias(data_type)


def make_dataframe(spark, schema: TableSpec | str, rows) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(schema if isinstance(schema, str) else schema.ddl, rows)
    )


def write_tables(data_dir: Path, tables: dict[TableSpec, list]) -> str:
    """Write all input tables as Parquet and return the directory. Omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for table in INPUT_TABLES:
        pq.write_table(
            make_arrow_table(table.ddl, tables.get(table, [])),
            data_dir / f"{table.name}.parquet",
        )
    return str(data_dir)


def make_file_line_rows(
    table: TableSpec, file_no: int, *lines: str | None
) -> list[tuple]:
    return [
        (table.name, file_no, line_no, text)
        for line_no, text in enumerate(lines, start=1)
    ]


def to_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, with dates and UTC timestamps as strings for comparison with test literals."""

    def format_value(value):
        if isinstance(value, datetime):
            return str(value.astimezone(UTC).replace(tzinfo=None))
        return str(value) if isinstance(value, date) else value

    table = (df.select(*columns) if columns else df).toArrow()
    tuples = [tuple(map(format_value, row.values())) for row in table.to_pylist()]
    return sorted(tuples, key=lambda row: [(value is not None, value) for value in row])


def read_input_rows(data_dir: str, table: TableSpec) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table.name}.parquet").to_pylist()


def read_audit_log(warehouse, table_name: str) -> list[tuple[str, str]]:
    """Return the status and message of each audit log entry for a target table, in write order."""
    events = to_sorted_tuples(
        warehouse.audit.events(), "log_id", "table_name", "status", "message"
    )
    return [
        (status, message) for _, name, status, message in events if name == table_name
    ]


def read_published_table(warehouse, name: str) -> DataFrame:
    """Read a table that a job published as a side output, given its layer-qualified name."""
    return warehouse.spark.table(f"{warehouse.prefix}{name}").drop("storage_part")


def get_table_dir(warehouse, table: TableSpec) -> Path:
    return Path(urlparse(warehouse.root).path, table.layer, table.name)


def list_data_files(warehouse, table: TableSpec) -> set[str]:
    table_dir = get_table_dir(warehouse, table)
    return {str(path.relative_to(table_dir)) for path in table_dir.rglob("*.parquet")}


class SimulatedCrash(BaseException):
    """Simulate a killed process by bypassing ``except Exception`` handlers."""


def stop(*_, **__):
    raise SimulatedCrash


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in INPUT_TABLES:
            connection.execute(
                f"CREATE VIEW {table.name} AS SELECT * FROM '{data_dir}/{table.name}.parquet'"
            )
        return pa.table(connection.sql(sql))


def assert_same_rows(actual: DataFrame, expected: DataFrame | pa.Table) -> None:
    """Assert that column names and rows match, ignoring row order. Only floats are compared approximately."""
    tables = [
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    ]
    assert tables[0].column_names == tables[1].column_names
    actual_counts, expected_counts = (
        Counter(zip(*map(_to_comparable_values, table.columns))) for table in tables
    )
    extra = actual_counts - expected_counts
    missing = expected_counts - actual_counts
    assert (
        not extra and not missing
    ), f"{extra.total()} surplus rows, as {list(extra)[:3]}; {missing.total()} missing, as {list(missing)[:3]}"


def _to_comparable_values(column: pa.ChunkedArray) -> list:
    if pa.types.is_timestamp(column.type):
        return column.cast(pa.int64()).to_pylist()
    if pa.types.is_floating(column.type):
        return [value and float(f"{value:.10g}") for value in column.to_pylist()]
    return column.to_pylist()


@contextmanager
def session_settings(spark, settings: dict[str, str]):
    original_settings = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)
