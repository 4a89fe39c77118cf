"""Marts computed on demand from a directory of detail tables, for reports that do not need a stored mart."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.marts.balance import (
    compute_balance_intervals,
    compute_daily_balances,
    build_opening_balances,
)
from tallyhouse.marts.legs import aggregate_daily_movements
from tallyhouse.marts.turnover import compute_daily_turnover, value_movements
from tallyhouse.periods import Period
from tallyhouse.schemas import ACCOUNTS, BALANCES, POSTINGS, RATES, SNAPSHOTS
from tallyhouse.session import shuffle_partitions, estimate_task_count
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.tables import read_table, read_tables
from tallyhouse.tablespec import TableSpec


@dataclass(frozen=True)
class Ledger:
    """On-demand marts over ``data_dir``. Opening balances come from the snapshot for the day before the period."""

    spark: SparkSession
    data_dir: str

    def table(self, table: TableSpec) -> DataFrame:
        return read_table(self.spark, self.data_dir, table)

    def turnover(self, period: Period | None = None) -> DataFrame:
        """Compute daily turnover for a period or, by default, for every day with postings."""
        postings, snapshots, rates = read_tables(
            self.spark, self.data_dir, POSTINGS, SNAPSHOTS, RATES
        )
        return compute_daily_turnover(
            postings.where(period.holds("oper_date")) if period else postings,
            snapshots,
            rates,
        )

    def turnover_by_account(self) -> DataFrame:
        """Compute all turnover in bounded-size partitions keyed by account, for per-account window functions."""
        postings, snapshots, rates = read_tables(
            self.spark, self.data_dir, POSTINGS, SNAPSHOTS, RATES
        )
        num_partitions = max(
            shuffle_partitions(self.spark),
            estimate_task_count(self.spark, 2 * postings.count()),
        )
        # Co-partition both sides, or the join would fall back to the session's shuffle partition count.
        copartitioned = (
            df.repartition(num_partitions, "account_rk")
            for df in (aggregate_daily_movements(postings), snapshots)
        )
        return value_movements(*copartitioned, rates)

    def opening(self, period: Period) -> DataFrame:
        return build_opening_balances(
            self.table(SNAPSHOTS), self.table(RATES), period.eve
        )

    def stretches(self, period: Period) -> DataFrame:
        return compute_balance_intervals(
            self.table(ACCOUNTS), self.turnover(period), self.table(SNAPSHOTS), period
        )

    def balances(self, period: Period, rate_date: date | None = None) -> DataFrame:
        return compute_daily_balances(
            self.stretches(period), self.table(RATES), period, rate_date
        )

    def report_marts(self, period: Period) -> tuple[DataFrame, DataFrame]:
        """Return the trial balance inputs: the period's opening and closing balances, and its turnover."""
        turnover = materialize(self.turnover(period))
        intervals = compute_balance_intervals(
            self.table(ACCOUNTS), turnover, self.table(SNAPSHOTS), period
        )
        closing = compute_daily_balances(
            intervals, self.table(RATES), Period.of_day(period.last)
        )
        return self.opening(period).unionByName(BALANCES.conform(closing)), turnover
