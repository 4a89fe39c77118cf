"""Populate the turnover, balance and report marts. Each job overwrites only the days or period that it computes."""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.controls.histories import overlapping_versions
from tallyhouse.marts.balance import (
    compute_balance_intervals,
    diff_balances,
    compute_daily_balances,
    repartition_by_week,
    build_opening_balances,
)
from tallyhouse.marts.trial_balance import build_trial_balance
from tallyhouse.marts.turnover import compute_daily_turnover
from tallyhouse.operators.joins import KeyBitmapFilter, materialize_unless_small
from tallyhouse.periods import ONE_DAY, Period, collect_distinct_days
from tallyhouse.plans.finished_days import CompletedDays, IncompleteMartsError
from tallyhouse.plans.running import run_concurrently
from tallyhouse.schemas import (
    ACCOUNTS,
    BALANCES,
    CHART,
    POSTINGS,
    RATES,
    REPORT,
    SNAPSHOTS,
    TURNOVER,
)
from tallyhouse.session import estimate_task_count
from tallyhouse.sources.partitions import partition_key
from tallyhouse.sources.scratch import Scratch
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.tablespec import TableSpec


def fill_turnover(
    warehouse: Warehouse,
    days: Period | Sequence[date],
    postings: DataFrame | None = None,
) -> None:
    """Compute turnover for a period or individual days, using the stored postings by default.

    Partitions for days with no output rows are cleared. Balances are invalidated from the earliest day onward.
    """
    if isinstance(days, Period):
        label = str(days)
        date_filter = days.holds("oper_date")
        days = days.days()
    else:
        label = ", ".join(map(str, days))
        date_filter = F.col("oper_date").isin(*days)
    with warehouse.audit.run(TURNOVER.name, f"Turnover for {label}") as run, Scratch(
        warehouse.spark
    ) as scratch:
        postings = warehouse.read(POSTINGS) if postings is None else postings
        turnover = compute_daily_turnover(
            postings.where(date_filter),
            warehouse.read(SNAPSHOTS),
            _read_rates_with_size(warehouse, scratch),
        )
        completed = CompletedDays(warehouse.progress)
        completed.withdraw(days)
        completed.note_turnover(completed.turnover_days().difference(days))
        run.wrote(
            warehouse.replace_partitions(TURNOVER, turnover, map(partition_key, days))
        )
        completed.note_turnover(completed.turnover_days().union(days))


def fill_opening_balances(warehouse: Warehouse, day: date) -> None:
    """Initialize the balance mart from the given day's snapshot."""
    with warehouse.audit.run(
        BALANCES.name, f"Opening balances for {day}"
    ) as run, Scratch(warehouse.spark) as scratch:
        balances = build_opening_balances(
            warehouse.read(SNAPSHOTS), _read_rates_with_size(warehouse, scratch), day
        )
        completed = CompletedDays(warehouse.progress)
        completed.reopen_on(day)
        run.wrote(
            warehouse.replace_partitions(BALANCES, balances, [partition_key(day)])
        )
        completed.extend(Period.of_day(day))


def fill_balances(
    warehouse: Warehouse, period: Period, rate_date: date | None = None
) -> None:
    """Roll the previous day's stored balances forward through the period, using the stored turnover.

    Account and rate versions that overlap within the period are listed in ``logs.overlapping_versions``.
    """
    with warehouse.audit.run(BALANCES.name, f"Balances for {period}") as run, Scratch(
        warehouse.spark
    ) as scratch:
        accounts = warehouse.read(ACCOUNTS)
        rates = _read_rates_with_size(warehouse, scratch)
        num_tasks = estimate_task_count(
            warehouse.spark, accounts.count() * len(period.days())
        )
        intervals = compute_balance_intervals(
            accounts,
            warehouse.read(TURNOVER),
            warehouse.read(BALANCES),
            period,
            num_tasks,
        )
        balances = compute_daily_balances(
            repartition_by_week(intervals, period, num_tasks), rates, period, rate_date
        )
        overlaps = overlapping_versions(accounts, rates, period)
        overlap_table = TableSpec.describing("logs", "overlapping_versions", overlaps)
        writes = [
            partial(
                warehouse.replace_partitions,
                BALANCES,
                balances,
                map(partition_key, period.days()),
                regroup=False,
            ),
            partial(warehouse.replace, overlap_table, overlaps),
        ]
        completed = CompletedDays(warehouse.progress)
        completed.withdraw(period.days())
        rows_written, overlap_count = run_concurrently(warehouse.spark, writes)
        if period.eve in completed:
            completed.extend(period)
        run.wrote(rows_written)
        run.note(f"{overlap_count} overlapping account and rate versions")


def fill_daily_marts(
    warehouse: Warehouse, period: Period, postings: DataFrame | None = None
) -> None:
    """Compute turnover and then balances for a period, even if they are already complete.

    A mart whose opening day is earlier than ``period.eve`` is rolled forward, backfilling any incomplete days in
    between. Otherwise it is initialized from the ``period.eve`` snapshot.
    """
    completed = CompletedDays(warehouse.progress)
    if (
        not (existing_period := completed.period())
        or existing_period.first >= period.eve
    ):
        completed.reopen_on(period.eve)
    completed.withdraw(period.days())
    completed.note_turnover(completed.turnover_days().difference(period.days()))
    resume_balances(warehouse, period, postings)


def resume_balances(
    warehouse: Warehouse, period: Period, postings: DataFrame | None = None
) -> None:
    """Backfill only the missing or stale days of both daily marts, through the end of the period."""
    completed = CompletedDays(warehouse.progress)
    if (
        not (existing_period := completed.period())
        or existing_period.first > period.eve
    ):
        completed.reopen_on(period.eve)
    completed_period = completed.period()
    remaining = Period(
        max(completed_period.first, completed_period.last) + ONE_DAY, period.last
    )

    upstream = (
        []
        if completed_period.days()
        else [partial(fill_opening_balances, warehouse, completed_period.first)]
    )
    if missing_days := sorted(set(remaining.days()) - completed.turnover_days()):
        days = remaining if missing_days == remaining.days() else missing_days
        upstream.append(partial(fill_turnover, warehouse, days, postings))
    run_concurrently(warehouse.spark, upstream)
    if remaining.days():
        fill_balances(warehouse, remaining)


def fill_report(warehouse: Warehouse, report_date: date) -> None:
    """Build the trial balance from the stored marts, overwriting only the report for the exact same period.

    Raises ``IncompleteMartsError``, leaving any stored report intact, if the marts are incomplete for the period.
    """
    period = Period.of_report(report_date)
    with warehouse.audit.run(REPORT.name, f"Trial balance for {period}") as run:
        completed = CompletedDays(warehouse.progress)
        if period.eve not in completed or period.last not in completed:
            raise IncompleteMartsError(
                f"balances from {period.eve} to {period.last} are missing or outdated; backfill them"
            )
        report = build_trial_balance(
            *map(warehouse.read, (ACCOUNTS, CHART, BALANCES, TURNOVER)), period
        )
        run.wrote(
            warehouse.replace_partitions(
                REPORT, report, [partition_key(period.first, period.last)]
            )
        )


def restate_balances(
    warehouse: Warehouse, period: Period, late_postings: DataFrame
) -> DataFrame:
    """Restate a closed period after ``late_postings`` have been added to the posting table.

    Turnover is recomputed only for their dates, and balances from the earliest of those dates onward. Changed balances
    are stored as ``dm.balance_restatement`` and returned. A completed balance can change only through its account's
    turnover, so only accounts with changed turnover are compared, unless a load has also invalidated the period.
    """
    with warehouse.audit.run(
        "balance_restatement", f"Restate {period}"
    ) as run, Scratch(warehouse.spark) as scratch:
        days = collect_distinct_days(
            late_postings.where(period.holds("oper_date")), "oper_date"
        )
        affected_period = Period(min(days, default=period.last + ONE_DAY), period.last)
        was_complete = period.last in CompletedDays(warehouse.progress)
        changed_accounts = KeyBitmapFilter(
            _recompute_turnover(warehouse, days, scratch), scratch
        )

        def read_affected_balances() -> DataFrame:
            balances = warehouse.read(BALANCES).where(affected_period.holds("on_date"))
            return changed_accounts.passed(balances) if was_complete else balances

        old_balances = scratch.keep(read_affected_balances())
        if days:
            fill_balances(warehouse, affected_period)
        run.note(f"late postings on {len(days)} days")
        return warehouse.publish(
            "dm",
            "balance_restatement",
            diff_balances(old_balances, read_affected_balances()),
        )


def _read_rates_with_size(warehouse: Warehouse, scratch: Scratch) -> DataFrame:
    """Read the rates with an accurate size estimate, since Spark assumes any partitioned catalog table is huge.

    Joining to a table too large to broadcast would compute the mart an extra time just to detect skewed currencies.
    """
    return materialize_unless_small(warehouse.read(RATES), scratch)


def _recompute_turnover(
    warehouse: Warehouse, days: Sequence[date], scratch: Scratch
) -> DataFrame:
    """Recompute turnover for ``days`` and return the accounts whose net debit changed, once per changed day."""

    def read_net_debits() -> DataFrame:
        turnover = warehouse.read_partitions(TURNOVER, map(partition_key, days))
        return turnover.selectExpr(
            *TURNOVER.key, "debet_amount - credit_amount AS net_debit"
        )

    reversals = scratch.keep(read_net_debits()).withColumn(
        "net_debit", -F.col("net_debit")
    )
    if days:
        fill_turnover(warehouse, days)
    changes = (
        read_net_debits()
        .union(reversals)
        .groupBy(*TURNOVER.key)
        .agg(F.sum("net_debit").alias("change"))
    )
    return changes.where("change != 0").select("account_rk")
