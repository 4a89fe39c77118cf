"""Materialization and caching helpers that limit a multi-step job's disk usage to what the current step needs."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.sources.scratch import Scratch, observe_metrics

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class StepMaterializer(Scratch):
    """Scratch space that deletes a step's shuffle files as soon as its output is written to shared storage.

    Later steps read only the materialized output, so executor loss never causes a completed step to be recomputed.
    """

    def keep(self, rows: DataFrame) -> DataFrame:
        conf = rows.sparkSession.conf
        previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
        conf.set(_SHUFFLE_CLEANUP_CONF, "true")
        try:
            return super().keep(rows)
        finally:
            conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)

    def keep_counted(self, rows: DataFrame) -> tuple[DataFrame, int]:
        rows, observation = observe_metrics(rows, rows=F.count("*"))
        return self.keep(rows), observation.get["rows"]


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame to executor disk for the duration of the context.

    This is much cheaper than Parquet for long arrays. Lineage is preserved, so lost partitions are recomputed.
    """
    rows = rows.persist(StorageLevel.DISK_ONLY)
    try:
        yield rows
    finally:
        rows.unpersist()
