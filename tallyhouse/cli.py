"""Command-line interface with one subcommand per job, for scheduled or manual runs."""

import argparse
import importlib
import inspect
import os
import pkgutil
from collections.abc import Callable, Iterable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse import schemas
from tallyhouse.audit.runs import summarize_runs
from tallyhouse.operators.merge import union_all
from tallyhouse.operators.rules import NO_RULES, TableRules
from tallyhouse.periods import Period
from tallyhouse.plans import (
    bulk_copy,
    core_load,
    ledger_marts,
    loan_chain,
    month_end,
    report_files,
)
from tallyhouse.plans.database_sync import sync_with_database
from tallyhouse.plans.quarantine import quarantine_extracts
from tallyhouse.session import build_session
from tallyhouse.sources.database import Database
from tallyhouse.sources.extract_files import read_extract_lines
from tallyhouse.sources.extracts import CORE_EXTRACTS, LOAN_EXTRACTS
from tallyhouse.sources.filesystem import Location
from tallyhouse.sources.landing import read_landing_folder
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming import ledger, loads, monitors
from tallyhouse.streaming.replay import replay

_QUERY_PACKAGES = "plans marts reports controls loans audit streaming network estimates models".split()
_INQUIRY_MODULES = "listings matching sums cleansing maintenance job_log".split()

STREAMS = {
    "turnover": ledger.TurnoverStream,
    "balances": ledger.BalanceStream,
    "late-postings": ledger.LatePostingStream,
    "repeat-alerts": monitors.RepeatAlertStream,
    "ledger-windows": monitors.LedgerWindowStream,
    "sessions": monitors.SessionStream,
    "run-monitor": monitors.RunMonitorStream,
    "accounts": loads.AccountExtractStream,
    "loan-mart": loads.LoanMartStream,
}


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public query functions whose first parameters are ``spark`` and ``data_dir``, keyed by name."""
    names = [f"{package}.queries" for package in _QUERY_PACKAGES] + [
        f"inquiries.{name}" for name in _INQUIRY_MODULES
    ]
    return {
        name: function
        for module in (importlib.import_module(f"tallyhouse.{name}") for name in names)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    warehouse = Warehouse(
        build_session(args.master), args.warehouse, base=args.base, prefix=args.prefix
    )
    result = args.run(warehouse, args)
    if isinstance(result, DataFrame) and args.output:
        result.write.parquet(args.output)
    elif isinstance(result, DataFrame):
        result.show(truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tallyhouse", description="Run a job of the bank ledger warehouse."
    )
    parser.add_argument(
        "--warehouse", required=True, help="the warehouse's root folder"
    )
    parser.add_argument(
        "--base", help="a folder of <table>.parquet to start from; it is never written"
    )
    parser.add_argument(
        "--extracts",
        help="a folder with <table>.csv, or with a subfolder of CSV files per table",
    )
    parser.add_argument(
        "--encoding",
        help="the extracts' character set, such as KOI8-R, if it cannot be detected",
    )
    parser.add_argument(
        "--rules",
        help="module:function that returns the loads' rule sets by table name",
    )
    parser.add_argument(
        "--prefix", default="", help="put before the catalog's namespaces"
    )
    parser.add_argument(
        "--master", help="the Spark master, if spark-submit does not give one"
    )
    parser.add_argument(
        "--output",
        help="a new folder for the resulting rows, which are otherwise previewed",
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    _add_job_commands(subparsers.add_parser)

    query_parser = subparsers.add_parser(
        "query", help="run a named query on the base folder or else the warehouse"
    )
    query_parser.set_defaults(run=_query)
    query_subparsers = query_parser.add_subparsers(
        dest="name", required=True, metavar="name"
    )
    for name, function in discover_queries().items():
        query_subparsers.add_parser(name, help=inspect.getdoc(function))
    return parser


def _add_job_commands(add_parser: Callable[..., argparse.ArgumentParser]) -> None:
    def add_job(
        name: str,
        summary: str,
        handler: Callable[[Warehouse, argparse.Namespace], object],
    ) -> Callable:
        subparser = add_parser(name, help=summary, description=summary)
        subparser.set_defaults(run=handler)
        return subparser.add_argument

    def add_period_job(
        name: str,
        summary: str,
        handler: Callable[[Warehouse, argparse.Namespace], object],
    ) -> Callable:
        add_arg = add_job(name, summary, handler)
        add_arg("first", type=date.fromisoformat)
        add_arg(
            "last",
            type=date.fromisoformat,
            nargs="?",
            help="the last day, if there is more than one",
        )
        return add_arg

    add_job(
        "init",
        "create the namespaces and tables, copying any from the base folder",
        _init,
    )
    add_job(
        "quarantine",
        "list the extract lines that a load would drop or reject",
        _quarantine,
    )
    add_job("load", "load the detail tables", _load)(
        "tables", nargs="*", help="all six if none is named"
    )
    add_job("opening", "start the balance mart from a snapshot", _opening)(
        "day", type=date.fromisoformat
    )
    add_period_job("turnover", "fill the turnover mart", _turnover)
    add_period_job("balances", "fill the balance mart", _balances)(
        "--rate-date", type=date.fromisoformat
    )
    add_period_job(
        "backfill", "fill the missing and outdated days of both daily marts", _backfill
    )
    add_job("report", "build the trial balance", _report)(
        "report_date", type=date.fromisoformat
    )
    add_job("export", "write the trial balance to a file", _export)("path")
    add_job("import", "append a trial balance file to the copy table", _import)("path")
    add_arg = add_job("close", "run or resume the month-end close", _close)
    add_arg("report_date", type=date.fromisoformat)
    add_arg("--report-path")
    add_arg(
        "--revision",
        type=int,
        default=1,
        help="raise it to close the same month afresh",
    )
    add_arg = add_job(
        "refresh",
        "load new extracts and bring the marts and a report up to date",
        _refresh,
    )
    add_arg("report_date", type=date.fromisoformat)
    add_job(
        "loans", "repair the loan sources from extracts and rebuild their mart", _loans
    )
    add_job(
        "copy-deals",
        "append branch offices' deal files, each whole or not at all",
        _copy_deals,
    )("path")
    add_arg = add_job(
        "sync",
        "load tables that live in a database; see DATABASE_USER and DATABASE_PASSWORD",
        _sync,
    )
    add_arg("url", help="a JDBC URL")
    add_arg("tables", nargs="*", help="all six if none is named")
    add_arg = add_job("stream", "process the deliveries in an inbox", _stream)
    add_arg("name", choices=STREAMS)
    add_arg("inbox")
    add_arg(
        "--replay",
        action="store_true",
        help="first deliver the stored input tables; for a job's first start",
    )
    add_arg("--follow", action="store_true", help="keep running and wait for more")
    add_job("runs", "show the audit log, one row per run", _runs)


def _read_extracts(
    warehouse: Warehouse, args: argparse.Namespace, tables: Iterable[str]
) -> DataFrame:
    if not args.extracts:
        return warehouse.read(schemas.EXTRACT_LINES)
    paths = {
        f"{args.extracts}/{table}{suffix}": table
        for table in tables
        for suffix in ("", ".csv")
    }
    existing_paths = {
        path: table
        for path, table in paths.items()
        if Location(warehouse.spark, path).exists()
    }
    if not existing_paths:
        raise SystemExit(f"no extracts found in {args.extracts}")
    formats = CORE_EXTRACTS | LOAN_EXTRACTS
    return union_all(
        read_extract_lines(
            warehouse.spark, path, table, formats[table].separator, args.encoding
        )
        for path, table in existing_paths.items()
    )


def _resolve_rules(args: argparse.Namespace) -> TableRules:
    return pkgutil.resolve_name(args.rules)() if args.rules else NO_RULES


def _parse_period(args: argparse.Namespace) -> Period:
    return Period(args.first, args.last or args.first)


def _init(warehouse: Warehouse, _: argparse.Namespace) -> None:
    for table in (*schemas.CORE_TABLES, *schemas.LOAN_TABLES, *schemas.MART_TABLES):
        warehouse.declare(table)
        warehouse.clone(table)


def _quarantine(warehouse: Warehouse, args: argparse.Namespace) -> DataFrame:
    return quarantine_extracts(
        warehouse, _read_extracts(warehouse, args, CORE_EXTRACTS)
    )


def _load(warehouse: Warehouse, args: argparse.Namespace) -> DataFrame:
    tables = args.tables or CORE_EXTRACTS
    return core_load.load_core_tables(
        warehouse, _read_extracts(warehouse, args, tables), tables, _resolve_rules(args)
    )


def _opening(warehouse: Warehouse, args: argparse.Namespace) -> None:
    ledger_marts.fill_opening_balances(warehouse, args.day)


def _turnover(warehouse: Warehouse, args: argparse.Namespace) -> None:
    ledger_marts.fill_turnover(warehouse, _parse_period(args))


def _balances(warehouse: Warehouse, args: argparse.Namespace) -> None:
    ledger_marts.fill_balances(warehouse, _parse_period(args), args.rate_date)


def _backfill(warehouse: Warehouse, args: argparse.Namespace) -> None:
    ledger_marts.resume_balances(warehouse, _parse_period(args))


def _report(warehouse: Warehouse, args: argparse.Namespace) -> None:
    ledger_marts.fill_report(warehouse, args.report_date)


def _export(warehouse: Warehouse, args: argparse.Namespace) -> None:
    report_files.export_report(warehouse, args.path)


def _import(warehouse: Warehouse, args: argparse.Namespace) -> None:
    report_files.import_report(warehouse, args.path)


def _close(warehouse: Warehouse, args: argparse.Namespace) -> None:
    lines = _read_extracts(warehouse, args, CORE_EXTRACTS)
    month_end.close_month(
        warehouse,
        lines,
        args.report_date,
        args.report_path,
        args.revision,
        _resolve_rules(args),
    )


def _refresh(warehouse: Warehouse, args: argparse.Namespace) -> None:
    month_end.refresh_warehouse(
        warehouse,
        _read_extracts(warehouse, args, CORE_EXTRACTS),
        args.report_date,
        _resolve_rules(args),
    )


def _loans(warehouse: Warehouse, args: argparse.Namespace) -> None:
    loan_chain.run_loan_chain(
        warehouse, _read_extracts(warehouse, args, LOAN_EXTRACTS), _resolve_rules(args)
    )


def _copy_deals(warehouse: Warehouse, args: argparse.Namespace) -> DataFrame:
    return bulk_copy.copy_landing_files(
        warehouse, read_landing_folder(warehouse.spark, args.path), schemas.DEALS
    )


def _sync(warehouse: Warehouse, args: argparse.Namespace) -> DataFrame:
    tables = args.tables or CORE_EXTRACTS
    creds = {
        name: value
        for name in ("user", "password")
        if (value := os.environ.get(f"DATABASE_{name.upper()}"))
    }
    database = Database(warehouse.spark, args.url, creds)
    specs = [CORE_EXTRACTS[name].table for name in tables]
    return sync_with_database(
        warehouse, database, _read_extracts(warehouse, args, tables), specs
    )


def _stream(warehouse: Warehouse, args: argparse.Namespace) -> None:
    job = STREAMS[args.name](warehouse)
    if args.replay:
        replay(job, args.inbox)
    if args.follow:
        job.start(args.inbox).awaitTermination()
    else:
        job.drain(args.inbox)


def _runs(warehouse: Warehouse, _: argparse.Namespace) -> DataFrame:
    return summarize_runs(warehouse.audit.events()).orderBy(
        "start_time", ascending=False
    )


def _query(warehouse: Warehouse, args: argparse.Namespace) -> DataFrame:
    return discover_queries()[args.name](
        warehouse.spark, warehouse.base or warehouse.root
    )
