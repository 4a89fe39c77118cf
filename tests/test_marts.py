from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from tallyhouse import Period, Warehouse
from tallyhouse.marts.queries import account_balance_fixed_rate
from tallyhouse.periods import REPORT_DATE, REPORT_MONTH
from tallyhouse.plans import ledger_marts, month_end
from tallyhouse.plans.finished_days import CompletedDays
from tallyhouse.schemas import (
    ACCOUNTS,
    BALANCES,
    CHART,
    EXTRACT_LINES,
    POSTINGS,
    RATES,
    REPORT,
    REPORT_AMOUNTS,
    REPORT_COPY,
    SNAPSHOTS,
    TURNOVER,
)
from tallyhouse.statements import statement
from tests.small_bank import SMALL_BANK
from tests.support import (
    SimulatedCrash,
    assert_same_rows,
    read_audit_log,
    list_data_files,
    day,
    make_dataframe,
    to_sorted_tuples,
    run_sql,
    write_tables,
)


def days(start_date, end_date):
    return Period(day(start_date), day(end_date))


def query_balances_through(end_date, data_dir):
    return run_sql(
        f"{statement('balance_days')} WHERE on_date <= DATE '{end_date}'", data_dir
    )


def test_small_bank_end_to_end_from_postings_to_trial_balance(spark, tmp_path):
    data_dir = write_tables(tmp_path, SMALL_BANK)
    warehouse = Warehouse.temporary(spark, data_dir)
    ledger_marts.fill_daily_marts(warehouse, REPORT_MONTH)
    ledger_marts.fill_report(warehouse, REPORT_DATE)

    assert to_sorted_tuples(warehouse.read(TURNOVER)) == [
        ("2018-01-02", 1, 0, 0, 200, 200),
        ("2018-01-02", 2, 0, 0, 5, 300),
        ("2018-01-02", 3, 500, 500, 0, 0),
        ("2018-01-03", 1, 0, 0, 7, 7),
        ("2018-01-03", 2, 2, 2, 0, 0),
        ("2018-01-03", 3, 0, 0, 120, 120),
    ]
    usd_balances = to_sorted_tuples(warehouse.read(BALANCES).where("account_rk = 2"))
    assert [row[2:] for row in usd_balances] == [
        (10, 500),
        (10, 500),
        (15, 900),
        *[(13, 780)] * 29,
    ]
    assert ("2018-01-01", 2, 10, 600) in to_sorted_tuples(
        account_balance_fixed_rate(spark, data_dir)
    )
    assert to_sorted_tuples(
        warehouse.read(REPORT),
        "ledger_account",
        "chapter",
        *REPORT_AMOUNTS,
        "r_balance_out_total",
    ) == [
        (
            "40101",
            "А",
            1000,
            500,
            1500,
            207,
            300,
            507,
            0,
            2,
            2,
            1207,
            780,
            1987,
            Decimal("1.987"),
        ),
        (
            "40202",
            None,
            500,
            0,
            500,
            120,
            0,
            120,
            500,
            0,
            500,
            880,
            0,
            880,
            Decimal("0.88"),
        ),
    ]


def test_report_period_starts_on_first_day_of_previous_month():
    assert Period.of_report(day("2018-02-15")) == days("2018-01-01", "2018-02-14")
    assert Period.of_report(day("2018-01-01")) == days("2017-12-01", "2017-12-31")


def test_incremental_daily_runs_match_full_range_query(spark, awkward_dir):
    warehouse = Warehouse.temporary(spark, awkward_dir)
    for business_day in days("2018-01-01", "2018-01-03").days():
        ledger_marts.fill_daily_marts(warehouse, Period.of_day(business_day))
    assert_same_rows(
        warehouse.read(BALANCES), query_balances_through("2018-01-03", awkward_dir)
    )

    ledger_marts.fill_daily_marts(warehouse, Period.of_day(day("2018-01-02")))
    assert_same_rows(
        warehouse.read(BALANCES), query_balances_through("2018-01-03", awkward_dir)
    )
    assert CompletedDays(warehouse.progress).period() == days(
        "2017-12-31", "2018-01-02"
    )

    ledger_marts.fill_daily_marts(warehouse, Period.of_day(day("2018-01-10")))
    assert_same_rows(
        warehouse.read(BALANCES), query_balances_through("2018-01-10", awkward_dir)
    )


def test_backfill_resumes_from_partially_written_day(spark, awkward_dir):
    warehouse = Warehouse.temporary(spark, awkward_dir)
    ledger_marts.fill_daily_marts(warehouse, days("2018-01-01", "2018-01-09"))
    initial_files = list_data_files(warehouse, BALANCES)
    warehouse.append(
        BALANCES, make_dataframe(spark, BALANCES, [("2018-01-10", 1, 99, 99)])
    )

    ledger_marts.resume_balances(warehouse, days("2018-01-01", "2018-01-20"))
    assert_same_rows(
        warehouse.read(BALANCES), query_balances_through("2018-01-20", awkward_dir)
    )
    files_after_resume = list_data_files(warehouse, BALANCES)
    ledger_marts.resume_balances(warehouse, days("2018-01-01", "2018-01-20"))
    assert initial_files < files_after_resume == list_data_files(warehouse, BALANCES)


def test_recomputing_day_without_postings_clears_turnover_and_invalidates_balances(
    spark, tmp_path
):
    warehouse = Warehouse.temporary(spark, write_tables(tmp_path, SMALL_BANK))
    ledger_marts.fill_daily_marts(warehouse, days("2018-01-01", "2018-01-04"))
    ledger_marts.fill_turnover(
        warehouse, [day("2018-01-02")], make_dataframe(spark, POSTINGS, [])
    )
    assert (
        to_sorted_tuples(warehouse.read(TURNOVER), "on_date") == [("2018-01-03",)] * 3
    )
    assert CompletedDays(warehouse.progress).period() == days(
        "2017-12-31", "2018-01-01"
    )


def test_month_close_produces_report_exactly_once_despite_crash_after_each_stage(
    spark, awkward_dir, tmp_path, monkeypatch
):
    loaded_dir = write_tables(tmp_path, {})
    load_names = [
        "postings",
        "balance_snapshots",
        "accounts",
        "exchange_rates",
        "ledger_accounts",
    ]
    for table, load_name in zip(
        (POSTINGS, SNAPSHOTS, ACCOUNTS, RATES, CHART), load_names
    ):
        pq.write_table(
            run_sql(statement(f"load_{load_name}"), awkward_dir),
            f"{loaded_dir}/{table.name}.parquet",
        )

    warehouse = Warehouse.temporary(spark, awkward_dir)
    record_progress = warehouse.progress.record
    crashed_stages = []

    def crash_once_per_stage(name, value="done"):
        # Crash the first import before it is marked complete, which is when a retry could duplicate its rows.
        if not name.endswith("report_file") or name in crashed_stages:
            record_progress(name, value)
        if name.startswith("closes/") and name not in crashed_stages:
            crashed_stages.append(name)
            raise SimulatedCrash

    monkeypatch.setattr(warehouse.progress, "record", crash_once_per_stage)
    for _ in range(4):
        with pytest.raises(SimulatedCrash):
            month_end.close_month(warehouse, warehouse.read(EXTRACT_LINES), REPORT_DATE)
    month_end.close_month(warehouse, warehouse.read(EXTRACT_LINES), REPORT_DATE)

    expected = run_sql(
        f"SELECT DISTINCT * FROM ({statement('import_form_101')})", loaded_dir
    )
    assert_same_rows(warehouse.read(REPORT_COPY), expected)
    for table in (POSTINGS, TURNOVER, REPORT):
        assert [status for status, _ in read_audit_log(warehouse, table.name)] == [
            "STARTED",
            "COMPLETED",
        ]
