"""Journal tables that store a streaming job's history by micro-batch."""

from collections import Counter
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.tablespec import Field, Partition, TableSpec, partition_by_value

ENTRY = "journal_entry"
ENTRIES_PER_SECTION = 16


def journal_table(table: TableSpec, section: Partition) -> TableSpec:
    """Return a journal table spec partitioned by section, such as the business date, and then by entry."""
    entry_field = Field(ENTRY, "bigint")
    return replace(
        table,
        fields=(*table.fields, entry_field),
        partitions=(section, partition_by_value(entry_field.name, entry_field.type)),
    )


def record_batch(
    warehouse: Warehouse, journal: TableSpec, batch_id: int, df: DataFrame
) -> None:
    """Write a batch as its own journal entry. The write is idempotent: a replayed batch overwrites its entry.

    Once a section has ``ENTRIES_PER_SECTION`` earlier entries, they are compacted into one entry numbered ``-batch_id``.
    Partition and file counts therefore grow with the number of sections rather than the number of batches.
    """
    warehouse.replace_partitions(journal, df.withColumn(ENTRY, F.lit(batch_id)))
    if batch_id < ENTRIES_PER_SECTION:
        return
    partitions = warehouse.partitions(journal)
    earlier_partitions = {
        (section, entry) for section, entry in partitions if abs(int(entry)) != batch_id
    }
    # A previous attempt at this batch compacted these partitions but stopped before dropping them.
    already_compacted = {
        (section, entry)
        for section, entry in earlier_partitions
        if (section, str(-batch_id)) in partitions
    }
    warehouse.drop_partitions(journal, already_compacted)

    entry_counts = Counter(
        section for section, _ in earlier_partitions - already_compacted
    )
    if to_compact := {
        (section, entry)
        for section, entry in earlier_partitions
        if entry_counts[section] >= ENTRIES_PER_SECTION
    }:
        compacted_df = warehouse.read_partitions(journal, to_compact).withColumn(
            ENTRY, F.lit(-batch_id)
        )
        warehouse.replace_partitions(journal, compacted_df, to_compact)
