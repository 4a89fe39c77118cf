"""Ad hoc queries on the audit log."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.audit.log import STARTED
from tallyhouse.audit.runs import RUN_KEY, summarize_runs
from tallyhouse.functions.dates import micros_between
from tallyhouse.periods import REPORT_MONTH, Period
from tallyhouse.plans.ledger_marts import fill_turnover
from tallyhouse.schemas import PROCESS_LOG
from tallyhouse.sources.tables import read_table
from tallyhouse.sources.warehouse import Warehouse


def log_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duration of each log row in microseconds, or null if its start or end time is missing."""
    duration = micros_between("start_time", "end_time").alias("duration_us")
    return read_table(spark, data_dir, PROCESS_LOG).select(
        "log_id", "table_name", duration
    )


def run_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format a one-line status message per run for email or chat notifications."""
    notice = F.format_string(
        "%s is %s after %d events", "table_name", "status", "events"
    ).alias("notice")
    return summarize_runs(read_table(spark, data_dir, PROCESS_LOG)).select(
        *RUN_KEY, notice
    )


def overdue_runs(
    spark: SparkSession,
    data_dir: str,
    timeout: timedelta = timedelta(hours=12),
    now: datetime | None = None,
) -> DataFrame:
    """Return unfinished runs that started more than ``timeout`` before ``now`` (default: the current time)."""
    cutoff = (F.lit(now) if now else F.current_timestamp()) - timeout
    runs = summarize_runs(read_table(spark, data_dir, PROCESS_LOG))
    return runs.where(
        (F.col("status") == STARTED) & (F.col("start_time") < cutoff)
    ).select(*RUN_KEY, "message")


def turnover_job_events(
    spark: SparkSession, data_dir: str, period: Period = REPORT_MONTH
) -> DataFrame:
    """Run the turnover job once and return the audit events it logs."""
    warehouse = Warehouse.temporary(spark, data_dir)
    fill_turnover(warehouse, period)
    return warehouse.audit.events().select(
        "table_name", "status", "message", F.isnotnull("duration").alias("is_timed")
    )
