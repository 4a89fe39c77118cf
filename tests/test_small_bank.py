"""Tests for reports and controls on the small bank dataset, with hand-calculated expected results."""

from datetime import UTC, datetime, timedelta

from tallyhouse import Period, Warehouse
from tallyhouse.audit.queries import mart_restart_plan
from tallyhouse.controls.queries import snapshot_reconciliation
from tallyhouse.controls.totals import compare_with_report
from tallyhouse.inquiries.job_log import overdue_runs
from tallyhouse.marts.queries import form_101_all_versions, turnover_all_snapshots
from tallyhouse.marts.trial_balance import diff_reports
from tallyhouse.periods import REPORT_DATE, REPORT_MONTH
from tallyhouse.plans.ledger_marts import fill_daily_marts, fill_report
from tallyhouse.plans.queries import late_posting_restatement
from tallyhouse.reports.queries import account_statement, fx_revaluation
from tallyhouse.schemas import (
    ACCOUNTS,
    BALANCES,
    POSTINGS,
    PROCESS_LOG,
    RATES,
    REPORT,
    SNAPSHOTS,
    TURNOVER,
)
from tests.small_bank import JANUARY, SMALL_BANK
from tests.support import (
    day,
    make_dataframe,
    to_sorted_tuples,
    read_published_table,
    write_tables,
)

SECOND_ACCOUNT_VERSION = ("2018-01-15", *SMALL_BANK[ACCOUNTS][0][1:])


def write_bank_with_extra_rows(data_dir, table=POSTINGS, *extra_rows):
    return write_tables(
        data_dir, SMALL_BANK | {table: [*SMALL_BANK.get(table, []), *extra_rows]}
    )


def test_late_posting_restates_balances_from_its_operation_date_onward(spark, tmp_path):
    on_time, late = (
        ("2018-01-30", 3, 2, 60, 1, received_at)
        for received_at in ("2018-01-31 23:59:59", "2018-02-01 00:00:00")
    )
    assert to_sorted_tuples(
        late_posting_restatement(
            spark, write_bank_with_extra_rows(tmp_path, POSTINGS, on_time, late)
        )
    ) == [
        (on_date, *change)
        for on_date in ("2018-01-30", "2018-01-31")
        for change in [(2, 14, 15, 1, 840, 900), (3, 940, 1000, 60, 940, 1000)]
    ]


def test_fx_revaluation_reports_gain_on_rate_increase_and_loss_on_missing_rate(
    spark, tmp_path
):
    assert to_sorted_tuples(
        fx_revaluation(
            spark,
            write_bank_with_extra_rows(tmp_path, RATES, ("2018-01-20", None, 2, None)),
        )
    ) == [
        ("2018-01-02", 2, 2, 10, 50, 60, 100, False),
        ("2018-01-20", 2, 2, 13, 60, 1, -767, True),
    ]


def test_snapshot_reconciliation_reports_matched_mismatched_and_unknown(
    spark, tmp_path
):
    later_snapshots = [
        ("2018-01-02", 1, 1, 1200),
        ("2018-01-31", 2, 5, 13),
        ("2018-01-31", 3, 1, 900),
    ]
    assert to_sorted_tuples(
        snapshot_reconciliation(
            spark, write_bank_with_extra_rows(tmp_path, SNAPSHOTS, *later_snapshots)
        )
    ) == [
        (1, "2018-01-02", "2017-12-31", 200, 0, 1200, 1200, 0, "matched"),
        (2, "2018-01-31", "2017-12-31", 5, 2, None, 13, None, "unknown"),
        (3, "2018-01-31", "2017-12-31", 120, 500, 880, 900, 20, "mismatched"),
    ]


def test_legacy_turnover_fans_out_per_snapshot(spark, tmp_path):
    turnover_df = turnover_all_snapshots(
        spark,
        write_bank_with_extra_rows(
            tmp_path, SNAPSHOTS, ("2018-01-31", 1, 1), ("2018-01-31", 2, 1)
        ),
    )
    assert to_sorted_tuples(
        turnover_df.where("on_date = '2018-01-02'").drop("on_date")
    ) == [(1, 0, 0, 400, 400), (2, 0, 0, 5, 5), (2, 0, 0, 5, 300), (3, 500, 500, 0, 0)]


def test_two_account_versions_double_balances_and_quadruple_turnover_in_legacy_report(
    spark, tmp_path
):
    report_df = form_101_all_versions(
        spark, write_bank_with_extra_rows(tmp_path, ACCOUNTS, SECOND_ACCOUNT_VERSION)
    )
    assert to_sorted_tuples(
        report_df,
        "ledger_account",
        "balance_in_rub",
        "turn_deb_rub",
        "balance_out_rub",
        "balance_out_val",
    ) == [
        ("40101", 2000, 828, 2414, 780),
        ("40202", 500, 120, 880, 0),
    ]


def test_statement_running_balance_starts_from_opening_balance(spark, tmp_path):
    assert to_sorted_tuples(
        account_statement(spark, write_bank_with_extra_rows(tmp_path)).drop(
            "oper_date", "received_at"
        )
    ) == [
        (1, 1, "debit", 3, 200, 1200),
        (1, 2, "debit", 9, 7, 1207),
        (2, 1, "debit", 3, 5, 15),
        (2, 2, "credit", 3, 2, 13),
        (3, 1, "credit", 1, 200, 700),
        (3, 2, "credit", 2, 300, 1000),
        (3, 3, "debit", 2, 120, 880),
    ]


def test_control_totals_detect_altered_report_and_overlapping_versions_are_logged(
    spark, tmp_path
):
    warehouse = Warehouse.temporary(
        spark, write_bank_with_extra_rows(tmp_path, ACCOUNTS, SECOND_ACCOUNT_VERSION)
    )
    fill_daily_marts(warehouse, REPORT_MONTH)
    fill_report(warehouse, REPORT_DATE)
    assert to_sorted_tuples(
        read_published_table(warehouse, "logs.overlapping_versions")
    ) == [(ACCOUNTS.name, 1, "2018-01-15")]

    altered_df = warehouse.read(REPORT).replace(780, 781, subset="balance_out_val")
    totals_df = compare_with_report(
        *map(warehouse.read, (ACCOUNTS, BALANCES, TURNOVER)), altered_df, REPORT_MONTH
    )
    assert to_sorted_tuples(totals_df) == [
        ("40101", "rub", 1, 1000, 1000, 207, 0, 1207, 1207, True),
        ("40101", "total", 2, 1010, 1500, 507, 2, 1220, 1987, True),
        ("40101", "val", 1, 10, 500, 300, 2, 13, 780, False),
        ("40202", "rub", 1, 500, 500, 120, 500, 880, 880, True),
        ("40202", "total", 1, 500, 500, 120, 500, 880, 880, True),
    ]


def test_diff_reports_classifies_lines_as_added_removed_changed_or_unchanged(spark):
    def make_report(*lines):
        return make_dataframe(
            spark,
            REPORT,
            [(*JANUARY, None, code, "П", amount) for code, amount in lines],
        )

    diff_df = diff_reports(
        make_report(("1", 5), ("2", 5), ("3", 5)),
        make_report(("2", 5), ("3", 6), ("4", 5)),
    )
    outcomes = [
        outcome for _, outcome in to_sorted_tuples(diff_df, "ledger_account", "outcome")
    ]
    assert outcomes == ["removed", "unchanged", "changed", "added"]


def test_restart_plan_starts_from_first_missing_or_stale_day_per_site(spark, tmp_path):
    # Each site's runs in execution order: t (turnover) or b (balance), followed by the day of January.
    healthy_runs = "t1 t2 t3 b1 b2 b3"
    runs_by_site = {
        "sound": healthy_runs,
        "gap": "t1 t3 b1 b3",
        "rerun": f"{healthy_runs} t2",
        "slow": "t1 t2 t3 b1 b2",
    }
    marts = {"t": TURNOVER.name, "b": BALANCES.name}
    runs = [
        (
            f"{site}.{marts[mart]}",
            f"2018-02-01 10:0{minute}:00",
            None,
            "COMPLETED",
            f"Done for 2018-01-0{day_of_month}",
        )
        for site, run_order in runs_by_site.items()
        for minute, (mart, day_of_month) in enumerate(run_order.split())
    ]
    data_dir = write_bank_with_extra_rows(
        tmp_path, PROCESS_LOG, *((log_id, *run) for log_id, run in enumerate(runs))
    )
    assert to_sorted_tuples(
        mart_restart_plan(spark, data_dir, Period(day("2018-01-01"), day("2018-01-03")))
    ) == [
        ("gap", "2018-01-02", "turnover_missing"),
        ("gap", "2018-01-03", "follows_earlier"),
        ("rerun", "2018-01-02", "balance_stale"),
        ("rerun", "2018-01-03", "follows_earlier"),
        ("slow", "2018-01-03", "balance_missing"),
    ]


def test_run_is_overdue_only_when_threshold_is_exceeded(spark, tmp_path):
    runs = [
        ("late", "09:59:59", "STARTED"),
        ("on the dot", "10:00:00", "STARTED"),
        ("ended", "08:00:00", "Success"),
    ]
    log_rows = [
        (log_id, name, f"2018-01-01 {start}", None, status)
        for log_id, (name, start, status) in enumerate(runs)
    ]
    noon = datetime(2018, 1, 1, 12, tzinfo=UTC)
    overdue_df = overdue_runs(
        spark,
        write_bank_with_extra_rows(tmp_path, PROCESS_LOG, *log_rows),
        timedelta(hours=2),
        now=noon,
    )
    assert to_sorted_tuples(overdue_df, "table_name") == [("late",)]


def test_restatement_materializes_balances_only_for_affected_accounts(
    spark, tmp_path, kept
):
    late_posting = ("2018-01-30", 3, 2, 60, 1, "2018-02-01 00:00:00")
    restated_df = late_posting_restatement(
        spark, write_bank_with_extra_rows(tmp_path, POSTINGS, late_posting)
    )
    assert to_sorted_tuples(restated_df, "account_rk", "balance_change") == [
        (2, 1),
        (2, 1),
        (3, 60),
        (3, 60),
    ]
    materialized_keys = [
        table["account_rk"].to_pylist()
        for table in kept
        if "balance_out" in table.column_names
    ]
    assert list(map(set, materialized_keys)) == [{2, 3}]
