"""Warehouse catalog tables and the read and write operations that jobs use."""

from __future__ import annotations

import threading
import uuid
from collections.abc import Callable, Iterable
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.audit.log import AuditLog
from tallyhouse.audit.progress import ProgressStore
from tallyhouse.operators.merge import upsert
from tallyhouse.schemas import PROCESS_LOG
from tallyhouse.sources.filesystem import Location
from tallyhouse.sources.partitions import (
    PartitionKey,
    to_storage_schema,
    partition_predicate,
    partition_clause,
    collect_partition_keys,
    repartition_for_write,
    quote_sql_string,
    stored_columns,
    get_affected_partitions,
)
from tallyhouse.sources.scratch import Scratch, observe_metrics
from tallyhouse.sources.tables import flat_path, layered_path, read_table
from tallyhouse.tablespec import TableSpec


class Warehouse:
    """Parquet tables under one root directory, registered in the Spark catalog with one namespace per layer.

    Writes use dynamic partition overwrite: Spark stages the new files and commits them only after every task
    has succeeded, so a failed write leaves the table unchanged and a job can read the table it is overwriting.
    Concurrent writes to a table are not supported. Tables are managed, so dropping one deletes its data.

    ``base`` is a read-only directory of existing tables. They are copy-on-write: each is read in place until a job
    first modifies it, after which the warehouse uses its own copy. ``prefix`` is prepended to namespace names
    so that multiple warehouses can share one catalog.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        *,
        base: str | None = None,
        prefix: str = "",
    ):
        self.spark = spark
        self.root = Location(spark, root).absolute()
        self.base = base
        self.prefix = prefix
        self.audit = AuditLog(spark, layered_path(self.root, PROCESS_LOG))
        self.progress = ProgressStore(spark, f"{self.root}/logs/progress")
        self._declared: set[str] = set()
        self._declaring = threading.Lock()

    @classmethod
    def temporary(cls, spark: SparkSession, base: str | None = None) -> Warehouse:
        """Create an empty warehouse in the shared scratch directory, which lasts until the application exits."""
        return cls(
            spark,
            Scratch(spark).path("warehouse"),
            base=base,
            prefix=f"w{uuid.uuid4().hex[:12]}_",
        )

    def name_of(self, table: TableSpec) -> str:
        """Return the table's qualified SQL name."""
        return f"{self.prefix}{table.layer}.{table.name}"

    def declare(self, *tables: TableSpec) -> None:
        """Create any missing namespaces and tables from their specs, recovering partitions from earlier sessions."""
        for table in tables:
            with self._declaring:
                if self.name_of(table) not in self._declared:
                    self._create(table)
                    self._declared.add(self.name_of(table))

    def read(self, table: TableSpec) -> DataFrame:
        if self._reads_base(table):
            return read_table(self.spark, self.base, table)
        if table is PROCESS_LOG:
            return table.conform(self.audit.events())
        self.declare(table)
        return self.spark.table(self.name_of(table)).selectExpr(*table.columns)

    def read_partitions(
        self, table: TableSpec, partitions: Iterable[PartitionKey]
    ) -> DataFrame:
        if self._reads_base(table):
            df = self.read(table).withColumns(
                {part.name: F.expr(part.expression) for part in table.partitions}
            )
        else:
            self.declare(table)
            df = self.spark.table(self.name_of(table))
            # Select no partitions for an empty table so that Spark can optimize away joins against it.
            partitions = (
                partitions
                if Location(self.spark, layered_path(self.root, table)).has_entries()
                else ()
            )
        return df.where(partition_predicate(table, partitions)).selectExpr(
            *table.columns
        )

    def partitions(self, table: TableSpec) -> set[PartitionKey]:
        """Return the partition keys of the warehouse's own copy of the table."""
        self.declare(table)
        rows = self.spark.sql(f"SHOW PARTITIONS {self.name_of(table)}").collect()
        return {
            tuple(unquote(part.split("=", 1)[1]) for part in row.partition.split("/"))
            for row in rows
        }

    def clone(self, table: TableSpec) -> None:
        """Copy a table from the base directory, unless the warehouse already has its own copy."""
        if self._reads_base(table):
            self.replace(table, self.read(table))

    def append(self, table: TableSpec, df: DataFrame) -> int:
        """Append rows by column name and return the row count. Not idempotent: appending twice creates duplicates."""
        self.clone(table)
        return self._insert(
            table,
            repartition_for_write(to_storage_schema(df, table), table),
            overwrite=False,
        )

    def replace(self, table: TableSpec, df: DataFrame) -> int:
        """Overwrite the whole table, keeping its declared schema, and return the number of rows written."""
        return self._insert(
            table,
            repartition_for_write(to_storage_schema(df, table), table),
            outdated=self.partitions(table),
        )

    def replace_partitions(
        self,
        table: TableSpec,
        df: DataFrame,
        partitions: Iterable[PartitionKey] = (),
        *,
        regroup: bool = True,
    ) -> int:
        """Overwrite the partitions present in ``df``, drop the rest of ``partitions`` and leave all others unchanged.

        Set ``regroup=False`` to skip repartitioning when each task already holds rows for only a few partitions.
        """
        self.clone(table)
        partition_keys = set(partitions)
        storage_df = to_storage_schema(df, table)
        return self._insert(
            table,
            (
                repartition_for_write(storage_df, table, len(partition_keys))
                if regroup
                else storage_df
            ),
            outdated=partition_keys,
        )

    def drop_partitions(
        self, table: TableSpec, partitions: Iterable[PartitionKey]
    ) -> None:
        """Drop the given partitions in a single statement, without running a Spark job."""
        if clauses := ", ".join(
            f"PARTITION ({partition_clause(table, key)})" for key in sorted(partitions)
        ):
            self.spark.sql(
                f"ALTER TABLE {self.name_of(table)} DROP IF EXISTS {clauses}"
            )

    def upsert(
        self,
        table: TableSpec,
        batch_df: DataFrame,
        is_provided: Callable[[str], Column] | None = None,
        affected_partitions: set[PartitionKey] | None = None,
    ) -> None:
        """Upsert a batch with one row per key into the table, rewriting only the affected partitions.

        Pass ``affected_partitions``, if known, to avoid an extra scan of the batch.
        """
        if self._reads_base(table):
            self.replace(
                table, upsert(self.read(table), batch_df, table.key, is_provided)
            )
        else:
            affected_partitions = (
                get_affected_partitions(table, batch_df)
                if affected_partitions is None
                else affected_partitions
            )
            merged_df = upsert(
                self.read_partitions(table, affected_partitions),
                batch_df,
                table.key,
                is_provided,
            )
            self.replace_partitions(table, merged_df, affected_partitions)

    def publish(self, layer: str, name: str, df: DataFrame) -> DataFrame:
        """Save ``df`` as a table with the same schema and return a DataFrame that reads from that table."""
        table = TableSpec.describing(layer, name, df)
        qualified_name = self.name_of(table)
        if (
            self.spark.catalog.tableExists(qualified_name)
            and self.spark.table(qualified_name).dtypes[:-1] != df.dtypes
        ):
            self.spark.sql(f"DROP TABLE {qualified_name}")
            self._declared.discard(qualified_name)
        self.replace(table, df)
        return self.read(table)

    def _has_own(self, table: TableSpec) -> bool:
        return self.progress.get(f"written/{table.name}") is not None

    def _reads_base(self, table: TableSpec) -> bool:
        in_base = (
            self.base is not None
            and Location(self.spark, flat_path(self.base, table)).exists()
        )
        return in_base and not self._has_own(table)

    def _create(self, table: TableSpec) -> None:
        """Create the table at a staging path and relocate it, as Spark rejects a managed table over existing files."""
        name = self.name_of(table)
        table_path = layered_path(self.root, table)
        staging_path = f"{self.root}/_new/{table.layer}"
        if self.spark.catalog.tableExists(name):
            self._check_location(name, table_path, f"{staging_path}/{table.name}")
        columns = ", ".join(
            f"{column} {data_type}"
            for column, (data_type, _) in stored_columns(table).items()
        )
        partition_columns = ", ".join(part.name for part in table.partitions)
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self.prefix}{table.layer} LOCATION {quote_sql_string(staging_path)}"
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet "
            f"OPTIONS (partitionOverwriteMode 'dynamic') PARTITIONED BY ({partition_columns})"
        )
        self.spark.sql(
            f"ALTER TABLE {name} SET LOCATION {quote_sql_string(table_path)}"
        )
        if Location(self.spark, table_path).exists():
            self.spark.catalog.recoverPartitions(name)
        else:
            Location(self.spark, table_path).make_folder()

    def _check_location(self, name: str, *allowed_paths: str) -> None:
        details = {
            row.col_name: row.data_type
            for row in self.spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()
        }
        if Location(self.spark, details["Location"]).absolute() not in allowed_paths:
            raise ValueError(
                f"{name} already stands for {details['Location']}; give this warehouse a prefix"
            )

    def _insert(
        self,
        table: TableSpec,
        storage_df: DataFrame,
        *,
        overwrite: bool = True,
        outdated: Iterable[PartitionKey] = (),
    ) -> int:
        """Insert rows, then drop the ``outdated`` partitions that received none, since dynamic overwrite skips them."""
        self.declare(table)
        storage_df, observation = observe_metrics(
            storage_df, rows=F.count("*"), partitions=collect_partition_keys(table)
        )
        storage_df.write.insertInto(self.name_of(table), overwrite=overwrite)
        if storage_df.sparkSession is not self.spark:
            self.spark.catalog.refreshTable(self.name_of(table))
        if not self._has_own(table):
            self.progress.record(f"written/{table.name}")
        metrics = observation.get
        self.drop_partitions(
            table, set(outdated).difference(map(tuple, metrics["partitions"]))
        )
        return metrics["rows"]
