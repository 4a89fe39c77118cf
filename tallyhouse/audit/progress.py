"""Durable progress checkpoints that let a job resume after a restart."""

import threading

from pyspark.sql import SparkSession

from tallyhouse.sources.filesystem import Location


class ProgressStore:
    """A key-value store with one small file per key. A file left empty by an interrupted write reads as missing."""

    def __init__(self, spark: SparkSession, checkpoint_dir: str):
        self._folder = Location(spark, checkpoint_dir)
        self._lock = threading.Lock()

    def get(self, key: str) -> str | None:
        checkpoint_file = self._folder / key
        with self._lock:
            return (
                (checkpoint_file.read_text() or None)
                if checkpoint_file.exists()
                else None
            )

    def record(self, key: str, value: object = "done") -> None:
        with self._lock:
            (self._folder / key).write_text(str(value))
