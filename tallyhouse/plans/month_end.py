"""Month-end close pipeline, from extracts to the exported trial balance, and incremental refresh for new extracts."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame

from tallyhouse.operators.rules import NO_RULES, TableRules
from tallyhouse.periods import Period
from tallyhouse.plans.core_load import load_core_tables
from tallyhouse.plans.ledger_marts import fill_daily_marts, fill_report, resume_balances
from tallyhouse.plans.report_files import (
    default_report_path,
    export_report,
    import_report,
)
from tallyhouse.schemas import BALANCES, CORE_TABLES, REPORT, REPORT_COPY, TURNOVER
from tallyhouse.sources.warehouse import Warehouse


def close_month(
    warehouse: Warehouse,
    lines: DataFrame,
    report_date: date,
    report_path: str | None = None,
    revision: int = 1,
    rules: TableRules = NO_RULES,
) -> None:
    """Run the month-end close, skipping completed stages. Increment ``revision`` to rerun all stages.

    Each stage overwrites its output, so an interrupted stage is safe to rerun.
    """
    path = report_path or default_report_path(warehouse)

    def export_and_import_report() -> None:
        if export_report(warehouse, path):
            import_report(warehouse, path, replace_periods=True)

    stages: dict[str, Callable[[], object]] = {
        "core_tables": lambda: load_core_tables(warehouse, lines, rules=rules),
        "daily_marts": lambda: fill_daily_marts(
            warehouse, Period.of_report(report_date)
        ),
        "report": lambda: fill_report(warehouse, report_date),
        "report_file": export_and_import_report,
    }
    with warehouse.audit.run(
        "month_end_close", f"Close for {report_date}, revision {revision}"
    ) as run:
        warehouse.declare(*CORE_TABLES, TURNOVER, BALANCES, REPORT, REPORT_COPY)
        for name, stage in stages.items():
            checkpoint_key = f"closes/{report_date}/{revision}/{name}"
            if warehouse.progress.get(checkpoint_key):
                run.note(f"{name} was already finished")
            else:
                stage()
                warehouse.progress.record(checkpoint_key)


def refresh_warehouse(
    warehouse: Warehouse,
    lines: DataFrame,
    report_date: date,
    rules: TableRules = NO_RULES,
) -> None:
    """Load new or changed files, recompute the affected days in the marts, and overwrite the report.

    The result matches a single month-end close over all files, regardless of how they were batched across calls.
    """
    with warehouse.audit.run("warehouse_refresh", f"Refresh for {report_date}"):
        load_core_tables(warehouse, lines, rules=rules)
        resume_balances(warehouse, Period.of_report(report_date))
        fill_report(warehouse, report_date)
