"""Replay stored tables through a streaming job to backfill its state before it goes live."""

from pyspark.sql import functions as F

from tallyhouse.sources.filesystem import Location
from tallyhouse.streaming.jobs import StreamJob
from tallyhouse.tablespec import TableSpec


def replay(job: StreamJob, inbox: str, num_batches: int = 3) -> None:
    """Deliver each input row exactly once, in no particular order, draining the inbox after each batch."""
    job.check_replay()
    spark = job.warehouse.spark
    for source in job.inputs:
        df = job.warehouse.read(source)
        batch_col = F.pmod(F.hash(*_get_delivery_keys(source)), num_batches)
        df.withColumn("delivery", batch_col).write.partitionBy("delivery").parquet(
            f"{inbox}/_replay/{source.name}"
        )
        Location(spark, f"{inbox}/{source.name}").make_folder()

    for batch_id in range(num_batches):
        for source in job.inputs:
            staged_dir = Location(
                spark, f"{inbox}/_replay/{source.name}/delivery={batch_id}"
            )
            if staged_dir.exists():
                staged_dir.move_to(
                    Location(spark, f"{inbox}/{source.name}/replay-{batch_id}")
                )
        job.drain(inbox)


def _get_delivery_keys(table: TableSpec) -> list[str]:
    """Return the columns hashed to assign batches: ``file_no`` to keep a file's lines together, else all columns."""
    return ["file_no"] if "file_no" in table.columns else table.columns
