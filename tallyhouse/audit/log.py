"""Audit log that records a start event and an end event for every job run."""

import json
import threading
import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.schemas import PROCESS_LOG
from tallyhouse.sources.filesystem import Location

STARTED = "STARTED"
COMPLETED = "COMPLETED"
FAILED = "FAILED"
NO_DATA = "NO_DATA"
UNKNOWN = "UNKNOWN"


@dataclass
class Run:
    """The status and notes that a job reports in its end event."""

    status: str = COMPLETED
    notes: list[str] = field(default_factory=list)

    def note(self, text: str) -> None:
        self.notes.append(text)

    def wrote(self, row_count: int) -> None:
        self.note(f"{row_count} rows written")


class AuditLog:
    """An append-only JSON table with one small file per event.

    Events are written without a Spark job, so failures are recorded even when all executors are lost, and concurrent
    jobs cannot cause write conflicts.
    """

    _lock = threading.Lock()
    _last_id = 0

    def __init__(self, spark: SparkSession, log_dir: str):
        self._folder = Location(spark, log_dir)

    @contextmanager
    def run(self, table_name: str, purpose: str) -> Iterator[Run]:
        """Log the start and outcome of the ``with`` block. Exceptions are logged and re-raised."""
        run, start = Run(), datetime.now(UTC)
        self.event(table_name, STARTED, purpose, start)
        try:
            yield run
        except Exception as error:
            self.event(
                table_name,
                FAILED,
                f"{purpose}; {type(error).__name__}: {error}",
                start,
                datetime.now(UTC),
            )
            raise
        self.event(
            table_name,
            run.status,
            "; ".join([purpose, *run.notes]),
            start,
            datetime.now(UTC),
        )

    def event(
        self,
        table_name: str,
        status: str,
        message: str,
        start: datetime | None = None,
        end: datetime | None = None,
    ) -> None:
        """Append one event. The duration is null unless both ``start`` and ``end`` are given."""
        row = {
            "log_id": self._next_id(),
            "table_name": table_name,
            "start_time": start and start.isoformat(),
            "end_time": end and end.isoformat(),
            "status": status,
            "message": message,
            "duration": start and end and f"{(end - start).total_seconds():.6f}",
        }
        (self._folder / f"{row['log_id']}-{uuid.uuid4().hex[:8]}.json").write_text(
            json.dumps(row) + "\n"
        )

    def events(self) -> DataFrame:
        """Read all logged events with the schema that the run reports expect."""
        self._folder.make_folder()
        return self._folder.spark.read.schema(
            f"{PROCESS_LOG.ddl}, duration interval second"
        ).json(self._folder.uri)

    @classmethod
    def _next_id(cls) -> int:
        with cls._lock:
            cls._last_id = max(cls._last_id + 1, time.time_ns())
            return cls._last_id
