"""Reports on the audit log table in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.audit.failures import group_failures
from tallyhouse.audit.restarts import find_days_to_recompute
from tallyhouse.audit.runs import (
    compute_daily_health,
    find_failure_streaks,
    summarize_runs,
)
from tallyhouse.periods import REPORT_MONTH, Period
from tallyhouse.schemas import PROCESS_LOG
from tallyhouse.sources.tables import read_table


def run_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per run with its normalized status and duration."""
    return summarize_runs(read_table(spark, data_dir, PROCESS_LOG)).drop("last_log_id")


def run_health_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily health metrics for each load and mart job across all sites."""
    return compute_daily_health(run_status(spark, data_dir))


def run_failure_streaks(
    spark: SparkSession, data_dir: str, attempts: int = 3
) -> DataFrame:
    """Report each job's consecutive failures, whether retries were exhausted and the time to recovery."""
    return find_failure_streaks(run_status(spark, data_dir), attempts)


def mart_restart_plan(
    spark: SparkSession, data_dir: str, period: Period = REPORT_MONTH
) -> DataFrame:
    """List the mart dates that each site must recompute after failures, skipped days and out-of-order reruns."""
    return find_days_to_recompute(run_status(spark, data_dir), period)


def failure_message_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failures by normalized error message and job."""
    return group_failures(run_status(spark, data_dir))
