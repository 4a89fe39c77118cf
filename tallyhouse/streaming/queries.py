"""Queries that replay a directory's tables through a streaming job in several batches and return its final table."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming.jobs import StreamJob
from tallyhouse.streaming.ledger import BalanceStream, LatePostingStream, TurnoverStream
from tallyhouse.streaming.loads import AccountExtractStream, LoanMartStream
from tallyhouse.streaming.monitors import (
    LedgerWindowStream,
    RepeatAlertStream,
    RunMonitorStream,
    SessionStream,
)
from tallyhouse.streaming.replay import replay


def _replay_job(
    spark: SparkSession, data_dir: str, job_cls: type[StreamJob]
) -> DataFrame:
    warehouse = Warehouse.temporary(spark, data_dir)
    replay(job_cls(warehouse), f"{warehouse.root}/inbox")
    return warehouse.read(job_cls.table)


def stream_account_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the turnover mart, updated incrementally from incoming postings, including backdated ones."""
    return _replay_job(spark, data_dir, TurnoverStream)


def stream_account_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's current balance and minimum end-of-day balance to date."""
    return _replay_job(spark, data_dir, BalanceStream)


def stream_late_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the queue of business days with their posting delays and whether they need recomputing."""
    return _replay_job(spark, data_dir, LatePostingStream)


def stream_repeat_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for duplicate postings that arrive within ten minutes. The postings are not deduplicated."""
    return _replay_job(spark, data_dir, RepeatAlertStream).drop("identity_hash")


def stream_ledger_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return debit turnover per ledger account and currency over one-hour windows that slide every 15 minutes."""
    return _replay_job(spark, data_dir, LedgerWindowStream)


def stream_posting_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sessions of outgoing postings per account. An out-of-order posting may merge two sessions."""
    return _replay_job(spark, data_dir, SessionStream)


def stream_run_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current list of failed, unfinished and slow runs."""
    return _replay_job(spark, data_dir, RunMonitorStream)


def stream_extract_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the account dimension, upserted as files arrive, with each row's source file."""
    return _replay_job(spark, data_dir, AccountExtractStream)


def stream_loan_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the loan-holiday mart, maintained from separate deal and holiday streams."""
    return _replay_job(spark, data_dir, LoanMartStream).drop("version_date")
