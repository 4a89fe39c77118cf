"""Tests for reports on small synthetic inputs, with hand-calculated expected results."""

from decimal import Decimal

from tallyhouse import Period
from tallyhouse.audit.runs import (
    compute_daily_health,
    find_failure_streaks,
    summarize_runs,
)
from tallyhouse.controls.histories import rebuild_account_history
from tallyhouse.controls.postings import match_reversals, monetary_unit_sample
from tallyhouse.functions.accounts import ACTIVE, PASSIVE
from tallyhouse.loans.holidays import merge_client_holidays
from tallyhouse.loans.reconciliation import find_field_changes
from tallyhouse.network.payments import find_payment_cycles
from tallyhouse.reports.balances import age_balances
from tallyhouse.schemas import (
    ACCOUNTS,
    DEALS,
    HOLIDAYS,
    POSTINGS,
    PROCESS_LOG,
    RATES,
    SNAPSHOTS,
)
from tests.support import day, make_dataframe, to_sorted_tuples


def january_date(day_of_month):
    return f"2018-01-{day_of_month:02}"


def row(table, **values):
    return tuple(map(values.get, table.columns))


def runs(spark, *run_specs):
    """Build run summaries for one job from (status, start minute, end minute) tuples."""
    log_rows = [
        (
            log_id,
            "site.mart",
            f"2018-01-01 10:{start:02}:00",
            f"2018-01-01 10:{end:02}:00",
            status,
        )
        for log_id, (status, start, end) in enumerate(run_specs)
    ]
    return summarize_runs(make_dataframe(spark, PROCESS_LOG, log_rows))


def test_older_account_version_resumes_after_nested_version_ends(spark):
    versions = [
        (1, 20, ACTIVE),
        (5, 6, PASSIVE),
        (10, 25, ACTIVE),
        (27, 28, ACTIVE),
        (30, 29, PASSIVE),
    ]
    accounts = [
        (january_date(start), january_date(end), 1, "40702", char_type, 1, "810")
        for start, end, char_type in versions
    ]
    history_df = rebuild_account_history(make_dataframe(spark, ACCOUNTS, accounts))
    assert to_sorted_tuples(
        history_df, "version_no", "valid_from", "valid_to", "char_type"
    ) == [
        (1, january_date(1), january_date(4), ACTIVE),
        (2, january_date(5), january_date(6), PASSIVE),
        (3, january_date(7), january_date(25), ACTIVE),
        (4, january_date(27), january_date(28), ACTIVE),
    ]


def test_balance_aging_settles_charges_in_fifo_order(spark):
    postings = [
        (january_date(2), 1, 9, 120, 120),
        (january_date(5), 9, 1, 50, 50),
        (january_date(8), 1, 9, -5, -5),
    ]
    aging_df = age_balances(
        make_dataframe(spark, POSTINGS, postings),
        make_dataframe(spark, SNAPSHOTS, [("2017-12-31", 1, 1, 100)]),
        make_dataframe(
            spark,
            ACCOUNTS,
            [(january_date(1), january_date(1), 1, "40702", ACTIVE, 1, "810")],
        ),
        Period(day(january_date(1)), day(january_date(10))),
    )
    assert to_sorted_tuples(aging_df) == [
        (1, january_date(5), 50, 30, 5),
        (1, january_date(8), 5, 5, 2),
    ]


def test_reversals_are_matched_in_date_order(spark):
    forward_postings = [
        (january_date(day_of_month), 2, 1, 600, 10) for day_of_month in (3, 3, 9, 20)
    ]
    reverse_postings = [
        (january_date(day_of_month), 1, 2, 10, 600) for day_of_month in (1, 4, 4)
    ] + [(january_date(5), 1, 2, 600, 10)]
    matches_df = match_reversals(
        make_dataframe(spark, POSTINGS, forward_postings + reverse_postings)
    )
    assert to_sorted_tuples(
        matches_df, "match_no", "low_debit_date", "low_credit_date"
    ) == [
        (1, january_date(3), january_date(1)),
        (2, january_date(3), january_date(4)),
        (3, january_date(9), january_date(4)),
    ]


def test_monetary_unit_sample_selects_only_when_running_total_reaches_step_multiple(
    spark,
):
    amounts = ["99.99999999", "0.00000001", "-500", "250"]
    postings = [
        (january_date(day_of_month), 2, 1, amount, amount)
        for day_of_month, amount in enumerate(amounts, start=1)
    ]
    input_dfs = (
        make_dataframe(spark, POSTINGS, postings),
        make_dataframe(spark, ACCOUNTS, []),
        make_dataframe(spark, RATES, []),
    )
    sample_df = monetary_unit_sample(*input_dfs, step_rub=100)
    assert to_sorted_tuples(sample_df, "cumulative_rub", "amount_rub", "hits") == [
        (100, Decimal("0.00000001"), 1),
        (350, 250, 2),
    ]


def test_payment_cycle_through_hub_is_found_without_join_explosion(spark):
    hub_edges_df = spark.range(1, 50_001).selectExpr(
        f"DATE'{january_date(9)}'",
        "IF(id % 2 = 0, 0, id)",
        "IF(id % 2 = 0, id, 0)",
        "1",
        "1",
        "NULL",
    )
    closing_edges_df = make_dataframe(
        spark,
        POSTINGS,
        [(january_date(9), 2, 7, 1, 1)] * 2 + [(january_date(10), 4, 7, 1, 1)],
    )
    assert to_sorted_tuples(
        find_payment_cycles(closing_edges_df.union(hub_edges_df))
    ) == [(january_date(9), 0, 7, 2, 1, 2, 1)]


def test_adjacent_holidays_across_deals_merge_into_one_episode(spark):
    intervals = [(1, 1, 5), (1, 1, 5), (2, 6, 9), (1, 7, 8), (2, 11, 11)]
    holidays = [
        (deal_rk, None, january_date(start), january_date(31), january_date(end))
        for deal_rk, start, end in intervals
    ]
    deals = [row(DEALS, deal_rk=deal_rk, client_rk=7) for deal_rk in (1, 2)]
    episodes_df = merge_client_holidays(
        make_dataframe(spark, DEALS, deals), make_dataframe(spark, HOLIDAYS, holidays)
    )
    assert to_sorted_tuples(episodes_df) == [
        (7, january_date(1), january_date(9), 9, 3, 2),
        (7, january_date(11), january_date(11), 1, 1, 1),
    ]


def test_field_changes_skip_versions_with_conflicting_rows(spark):
    def make_deal_version(deal_rk, **values):
        return row(
            DEALS, deal_rk=deal_rk, effective_from_date=january_date(1), **values
        )

    existing_rows = [make_deal_version(1, deal_sum="0", client_rk=5)] * 2 + [
        make_deal_version(2, deal_sum="1"),
        make_deal_version(2, deal_sum="2"),
    ]
    extract_rows = [
        make_deal_version(1, deal_sum="0.5", client_rk=5, deal_name=""),
        make_deal_version(2, deal_sum="3"),
        make_deal_version(3),
    ]
    assert to_sorted_tuples(
        find_field_changes(
            make_dataframe(spark, DEALS, extract_rows),
            make_dataframe(spark, DEALS, existing_rows),
        )
    ) == [
        (1, january_date(1), "deal_name", None, ""),
        (1, january_date(1), "deal_sum", "0.00000000", "0.50000000"),
    ]


def test_back_to_back_runs_are_not_counted_as_concurrent(spark):
    health_df = compute_daily_health(
        runs(
            spark,
            ("Success", 0, 1),
            ("Success", 1, 3),
            ("Failed", 2, 12),
            ("Success", 5, 5),
        )
    )
    assert to_sorted_tuples(health_df) == [
        ("mart", january_date(1), 4, 3, 1, 0, 120_000_000, 600_000_000, 2)
    ]


def test_failure_streak_ends_on_any_other_status_but_recovers_only_on_success(spark):
    statuses = ["Failed", "Failed", "Failed", "No Data", "Failed", "Success", "Failed"]
    streaks_df = find_failure_streaks(
        runs(
            spark, *((status, minute, minute) for minute, status in enumerate(statuses))
        ),
        attempts=3,
    )
    assert to_sorted_tuples(
        streaks_df, "first_failed_at", "failures", "retries_exhausted", "outage_us"
    ) == [
        ("2018-01-01 10:00:00", 3, True, 300_000_000),
        ("2018-01-01 10:04:00", 1, False, 60_000_000),
        ("2018-01-01 10:06:00", 1, False, None),
    ]
