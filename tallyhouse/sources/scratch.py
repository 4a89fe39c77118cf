"""Materialize intermediate results in shared storage so that they survive executor loss."""

import tempfile
import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tallyhouse.sources.filesystem import Location

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint directory. Only local mode may fall back to a temporary directory."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or context.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not (context.master == "local" or context.master.startswith("local[")):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        temp_dir = Location(spark, tempfile.mkdtemp(prefix="tallyhouse-"))
        temp_dir.filesystem.deleteOnExit(temp_dir.path)
        checkpoint_dir = temp_dir.uri
    if not context.getCheckpointDir():
        context.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


class Scratch:
    """A unique temporary directory under the shared checkpoint directory.

    It is deleted when the application ends or, if used as a context manager, when the ``with`` block exits.
    """

    def __init__(self, spark: SparkSession):
        self._folder = Location(
            spark, f"{get_shared_folder(spark)}/tallyhouse-{uuid.uuid4().hex}"
        )
        self._folder.make_folder()
        self._folder.filesystem.deleteOnExit(self._folder.path)

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *_) -> None:
        self._folder.filesystem.delete(self._folder.path, True)
        self._folder.filesystem.cancelDeleteOnExit(self._folder.path)

    def path(self, name: str) -> str:
        return f"{self._folder.uri}/{name}"

    def keep(self, rows: DataFrame) -> DataFrame:
        """Write the rows to Parquet and read them back. Unlike a checkpoint, this gives Spark accurate size statistics."""
        path = self.path(uuid.uuid4().hex)
        rows.write.parquet(path)
        return self._folder.spark.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize rows that a lazy result depends on. The files are retained until the application ends."""
    return Scratch(rows.sparkSession).keep(rows)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Truncate the lineage of an iterative computation with a reliable checkpoint."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def observe_metrics(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, Observation]:
    """Attach an observation that computes aggregate metrics during the next write, avoiding a second pass."""
    observation = Observation()
    return (
        rows.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        ),
        observation,
    )
