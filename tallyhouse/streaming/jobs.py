"""Base classes for streaming jobs: file ingestion, checkpointing and exactly-once table updates.

Backdated postings must be processed however late they arrive, so no watermark could safely evict Spark's streaming
state. The jobs keep their history in Parquet instead, where it can grow unbounded and a batch reads only what it affects.
"""

from abc import ABC, abstractmethod
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.operators.joins import KeyBitmapFilter, lookup_join
from tallyhouse.operators.merge import union_all
from tallyhouse.sources.filesystem import Location
from tallyhouse.sources.partitions import PartitionKey, collect_partition_keys
from tallyhouse.sources.scratch import Scratch
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming.journal import ENTRY, journal_table, record_batch
from tallyhouse.tablespec import SINGLE_PARTITION, TableSpec, partition_by_day

SECTION = "journal_section"


class StreamJob(ABC):
    """Reads Parquet files from ``<inbox>/<input table>/<any directory>/`` and incrementally updates ``table``.

    Move each delivery into the inbox as a complete directory. With multiple inputs, a batch has one struct column per
    input, named after it. ``scratch`` is the current batch's directory for intermediate results. All other tables are
    treated as static, so restart the job after reloading them.
    """

    inputs: tuple[TableSpec, ...]
    table: TableSpec
    scratch: Scratch

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self.folder = f"{warehouse.root}/streams/{self.table.name}"

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch. Must be idempotent, because Spark can replay the last batch after a restart."""

    def check_replay(self) -> None:
        """Raise if replaying the stored input tables would double-count their rows."""
        if Location(
            self.warehouse.spark, f"{self.folder}/checkpoint/offsets/0"
        ).exists():
            raise ValueError(
                f"the stream of {self.table.name} has already been started"
            )

    def start(self, inbox: str, **trigger: object) -> StreamingQuery:
        """Start the streaming query, resuming from the checkpoint. ``trigger`` is passed to the stream writer."""
        reader = self.warehouse.spark.readStream
        streams = {
            source.name: reader.schema(source.ddl).parquet(f"{inbox}/{source.name}/*")
            for source in self.inputs
        }
        if len(streams) > 1:
            streams = {
                name: df.select(F.struct("*").alias(name))
                for name, df in streams.items()
            }
        writer = union_all(streams.values()).writeStream.foreachBatch(
            self._logged_process
        )
        writer = writer.option("checkpointLocation", f"{self.folder}/checkpoint")
        return (writer.trigger(**trigger) if trigger else writer).start()

    def drain(self, inbox: str) -> None:
        """Process all currently available files, then stop."""
        self.start(inbox, availableNow=True).awaitTermination()

    def _logged_process(self, batch_df: DataFrame, batch_id: int) -> None:
        with self.warehouse.audit.run(self.table.name, f"Stream batch {batch_id}"):
            with Scratch(self.warehouse.spark) as self.scratch:
                self.process(batch_df, batch_id)


class MergingJob(StreamJob):
    """Merges each batch into a keyed ``state`` table, so no history is needed.

    Changed rows are staged before they are applied. A replayed batch reapplies the staged rows
    instead of being double-counted.
    """

    state: TableSpec

    @abstractmethod
    def changes(self, batch_df: DataFrame) -> DataFrame:
        """Return the state rows that the batch inserts or updates, with their new values."""

    def apply(self, changes_df: DataFrame) -> None:
        self.warehouse.upsert(self.state, changes_df)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        staging_table = replace(
            self.state.renamed("stg", f"{self.state.name}_changes"),
            partitions=(SINGLE_PARTITION,),
        )
        if self.warehouse.progress.get(f"streams/{staging_table.name}") != str(
            batch_id
        ):
            self.warehouse.replace(staging_table, self.changes(batch_df))
            self.warehouse.progress.record(f"streams/{staging_table.name}", batch_id)
        self.apply(self.warehouse.read(staging_table))


@dataclass(frozen=True)
class BatchScope:
    """The ``partitions`` a batch can change, with predicates for the target ``rows`` and their ``journal`` rows."""

    partitions: set[PartitionKey]
    rows: Column
    journal: Column


class JournalledJob(StreamJob):
    """Writes a summary of each batch to a journal, then recomputes the affected target rows from the journal.

    ``section`` is a SQL date expression, such as the business date, that is valid on both the journal and the table and
    determines a row's partition. Only the sections in a batch are read, and only the batch's ``keys`` are recomputed.

    A ``self_contained`` job's output depends only on the journal, so recomputing extra keys is harmless. Its history
    is pruned with a bitmap filter on the batch's keys, which avoids a shuffle regardless of the number of keys.
    """

    section: str
    keys: tuple[str, ...] = ()
    self_contained = False

    @abstractmethod
    def summarize(self, batch_df: DataFrame) -> DataFrame:
        """Reduce a batch to journal rows that can be combined with those of any other batch."""

    @abstractmethod
    def finish(self, history_df: DataFrame) -> DataFrame:
        """Compute the target rows for a set of sections or keys from their full journal history."""

    def reach(
        self, entry_df: DataFrame, sections: list, partitions: set[PartitionKey]
    ) -> BatchScope:
        return BatchScope(
            partitions,
            F.expr(self.section).isin(sections),
            F.col(SECTION).isin(sections),
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        summary_df = self.summarize(batch_df).withColumn(SECTION, F.expr(self.section))
        journal = journal_table(
            TableSpec.describing("stg", f"{self.table.name}_journal", summary_df),
            partition_by_day(SECTION),
        )
        record_batch(self.warehouse, journal, batch_id, summary_df)
        entry_df = self.warehouse.read(journal).where(F.col(ENTRY) == batch_id)
        sections, partitions = entry_df.agg(
            F.collect_set(SECTION), collect_partition_keys(self.table)
        ).first()
        if sections:
            scope = self.reach(entry_df, sections, set(map(tuple, partitions)))
            self._rebuild(scope, self.warehouse.read(journal).drop(ENTRY), entry_df)

    def _rebuild(
        self, scope: BatchScope, journal_df: DataFrame, entry_df: DataFrame
    ) -> None:
        history_df = journal_df.where(scope.journal)
        existing_df = self.warehouse.read_partitions(self.table, scope.partitions)
        if self.keys and self.self_contained:
            key_filter = KeyBitmapFilter(entry_df.select(*self.keys), self.scratch)
            history_df = key_filter.passed(history_df)
            unchanged_df = key_filter.others(existing_df, scope.rows)
        elif self.keys:
            keys_df = entry_df.select(*self.keys).distinct()
            history_df = lookup_join(
                history_df, keys_df, self.keys, "left_semi", null_safe=True
            )
            unchanged_df = lookup_join(
                existing_df,
                keys_df,
                self.keys,
                "left_anti",
                where=scope.rows,
                null_safe=True,
            )
        else:
            unchanged_df = existing_df.where(~scope.rows)
        rebuilt_df = self.table.conform(self.finish(history_df)).where(scope.rows)
        self.warehouse.replace_partitions(
            self.table, rebuilt_df.unionByName(unchanged_df), scope.partitions
        )
