from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tallyhouse import Period, Warehouse
from tallyhouse.plans.finished_days import CompletedDays
from tallyhouse.plans.ledger_marts import fill_daily_marts, resume_balances
from tallyhouse.schemas import (
    ACCOUNTS,
    BALANCES,
    DEALS,
    EXTRACT_LINES,
    HOLIDAYS,
    POSTINGS,
    PROCESS_LOG,
    PRODUCTS,
)
from tallyhouse.statements import statement
from tallyhouse.streaming.journal import journal_table, record_batch
from tallyhouse.streaming.ledger import (
    LATE_POSTINGS,
    OTHER_POSTINGS,
    BalanceStream,
    LatePostingStream,
    TurnoverStream,
)
from tallyhouse.streaming.loads import (
    STREAMED_FILES,
    AccountExtractStream,
    LoanMartStream,
)
from tallyhouse.streaming.monitors import (
    LedgerWindowStream,
    RepeatAlertStream,
    RunMonitorStream,
    SessionStream,
)
from tallyhouse.streaming.replay import replay
from tallyhouse.tablespec import partition_by_day
from tests.small_bank import SMALL_BANK
from tests.support import (
    CLUSTER_LIKE_CONF,
    SimulatedCrash,
    make_arrow_table,
    assert_same_rows,
    list_data_files,
    day,
    make_file_line_rows,
    make_dataframe,
    to_sorted_tuples,
    run_sql,
    session_settings,
    stop,
    get_table_dir,
    write_tables,
)


@pytest.fixture
def deliver(tmp_path):
    """Return a helper that writes one batch to the inbox, runs a job, and reads its output table."""

    def write_and_process(job, table, rows):
        batch_dir = Path(tmp_path, table.name, str(len(list(tmp_path.glob("*/*")))))
        batch_dir.mkdir(parents=True)
        pq.write_table(
            make_arrow_table(table.ddl, rows) if isinstance(rows, list) else rows,
            batch_dir / "rows.parquet",
        )
        job.drain(str(tmp_path))
        return job.warehouse.read(job.table)

    return write_and_process


@pytest.mark.parametrize(
    "job_type, name",
    [
        (TurnoverStream, "stream_account_turnover"),
        (BalanceStream, "stream_account_balance"),
        (LatePostingStream, "stream_late_postings"),
        (RepeatAlertStream, "stream_repeat_alerts"),
        (LedgerWindowStream, "stream_ledger_windows"),
        (SessionStream, "stream_posting_sessions"),
    ],
)
def test_batch_retry_is_idempotent(
    spark, awkward_dir, tmp_path, deliver, job_type, name
):
    class FailBeforeCommitStream(job_type):
        def process(self, batch_df, batch_id):
            super().process(batch_df, batch_id)
            raise RuntimeError("stopped")

    warehouse = Warehouse.temporary(spark, awkward_dir)
    postings = pq.read_table(f"{awkward_dir}/{POSTINGS.name}.parquet").sort_by(
        "received_at"
    )
    deliver(job_type(warehouse), POSTINGS, postings[:330])
    with pytest.raises(StreamingQueryException):
        deliver(FailBeforeCommitStream(warehouse), POSTINGS, postings[330:])
    job_type(warehouse).drain(str(tmp_path))

    assert_same_rows(
        warehouse.read(job_type.table).drop("identity_hash"),
        run_sql(statement(name), awkward_dir),
    )


def test_interrupted_journal_compaction_does_not_duplicate_rows(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr("tallyhouse.streaming.journal.ENTRIES_PER_SECTION", 2)
    journal = journal_table(
        POSTINGS.renamed("stg", "history"), partition_by_day("oper_date")
    )
    original_drop = warehouse.drop_partitions
    for batch_id in range(6):
        batch_df = make_dataframe(spark, POSTINGS, [("2018-01-09", batch_id, 2)])
        if batch_id == 3:
            with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
                patch.setattr(
                    warehouse,
                    "drop_partitions",
                    lambda table, keys: stop() if keys else original_drop(table, keys),
                )
                record_batch(warehouse, journal, batch_id, batch_df)
        record_batch(warehouse, journal, batch_id, batch_df)
    assert to_sorted_tuples(warehouse.read(journal), "credit_account_rk") == [
        (batch_id,) for batch_id in range(6)
    ]
    assert len({Path(name).parent for name in list_data_files(warehouse, journal)}) == 2


def test_streamed_posting_merges_into_populated_mart_and_survives_backfill(
    spark, tmp_path_factory, deliver
):
    warehouse = Warehouse.temporary(
        spark, write_tables(tmp_path_factory.mktemp("bank"), SMALL_BANK)
    )
    week = Period(day("2018-01-01"), day("2018-01-07"))
    fill_daily_marts(warehouse, week)
    initial_rows = to_sorted_tuples(warehouse.read(TurnoverStream.table))
    with pytest.raises(ValueError, match="without a replay"):
        replay(TurnoverStream(warehouse), f"{warehouse.root}/inbox")

    turnover_df = deliver(
        TurnoverStream(warehouse), POSTINGS, [("2018-01-02", 3, 2, 60, 1)]
    )
    updated_rows = [("2018-01-02", 2, 0, 0, 6, 360), ("2018-01-02", 3, 560, 560, 0, 0)]
    assert to_sorted_tuples(turnover_df) == [
        initial_rows[0],
        *updated_rows,
        *initial_rows[3:],
    ]
    assert CompletedDays(warehouse.progress).period().last == week.first
    resume_balances(warehouse, week)
    assert to_sorted_tuples(warehouse.read(BALANCES))[-1] == ("2018-01-07", 3, 940, 940)


def test_balance_batch_does_not_read_earlier_partitions(
    spark, tmp_path_factory, deliver
):
    warehouse = Warehouse.temporary(
        spark, write_tables(tmp_path_factory.mktemp("bank"), SMALL_BANK)
    )
    job = BalanceStream(warehouse)
    deliver(job, POSTINGS, [*SMALL_BANK[POSTINGS], ("2018-01-20", 3, 1, 50, 50)])
    # Corrupt the earlier partitions so that the next batch fails if it reads any of them.
    earlier_files = list(
        get_table_dir(warehouse, job.state).glob("on_date=2018-01-0*/*/*.parquet")
    )
    for path in earlier_files:
        path.write_bytes(b"unreadable")
    files_before = list_data_files(warehouse, job.table)

    assert to_sorted_tuples(
        deliver(job, POSTINGS, [("2018-01-10", 1, 9, 900, 900)])
    ) == [
        (1, 357, 4, "2018-01-20", 307, "2018-01-10"),
        (2, 13, 2, "2018-01-03", 13, "2018-01-03"),
        (3, 930, 4, "2018-01-20", 880, "2018-01-03"),
    ]
    assert earlier_files and all(path.exists() for path in earlier_files)
    assert len(files_before - list_data_files(warehouse, job.table)) == 1


@pytest.mark.parametrize("settings", [{}, CLUSTER_LIKE_CONF])
def test_batch_rebuilds_only_affected_keys_with_or_without_broadcast(
    spark, warehouse, deliver, settings
):
    with session_settings(spark, settings):
        for deal_rk, product_name in [(1, "old"), (2, "new")]:
            warehouse.replace(
                PRODUCTS,
                make_dataframe(spark, PRODUCTS, [(7, product_name, "2018-01-01")]),
            )
            row = map(
                {
                    "deal_rk": deal_rk,
                    "product_rk": 7,
                    "effective_from_date": "2018-01-01",
                }.get,
                DEALS.columns,
            )
            mart_df = deliver(LoanMartStream(warehouse), DEALS, [tuple(row)])
    assert to_sorted_tuples(mart_df, "deal_rk", "product_name") == [
        (1, "old"),
        (2, "new"),
    ]


def test_running_query_processes_new_files_as_they_arrive(warehouse, tmp_path):
    (tmp_path / "inbox" / POSTINGS.name).mkdir(parents=True)
    query = LatePostingStream(warehouse).start(str(tmp_path / "inbox"))
    try:
        for batch_count in (1, 2):
            (tmp_path / "next").mkdir()
            pq.write_table(
                make_arrow_table(POSTINGS.ddl, [("2018-01-09", 1, 2)]),
                tmp_path / "next" / "rows.parquet",
            )
            (tmp_path / "next").rename(
                tmp_path / "inbox" / POSTINGS.name / str(batch_count)
            )
            query.processAllAvailable()
            assert to_sorted_tuples(
                warehouse.read(LatePostingStream.table), "untimed"
            ) == [(batch_count,)]
    finally:
        query.stop()


def test_late_postings_are_routed_to_separate_table(warehouse, deliver):
    arrival_times = [
        None,
        "2018-01-08 10:00:00",
        "2018-01-09 23:59:59",
        "2018-01-10 00:00:00",
    ]
    deliver(
        LatePostingStream(warehouse),
        POSTINGS,
        [("2018-01-09", 1, 2, 5, 5, received_at) for received_at in arrival_times],
    )
    assert to_sorted_tuples(warehouse.read(OTHER_POSTINGS), "received_at") == [
        (received_at,) for received_at in arrival_times[:3]
    ]
    assert to_sorted_tuples(warehouse.read(LATE_POSTINGS), "received_at") == [
        (arrival_times[3],)
    ]


def test_sessions_extend_and_merge_across_batches_and_months(warehouse, deliver):
    def ingest_and_get_sessions(*arrival_times):
        sessions_df = deliver(
            SessionStream(warehouse),
            POSTINGS,
            [("2018-01-31", 1, 2, 5, 5, received_at) for received_at in arrival_times],
        )
        return to_sorted_tuples(sessions_df, "first_received_at", "postings")

    evening_times = [
        f"2018-01-31 {hour}:{minute}:00"
        for hour in range(19, 24)
        for minute in (15, 45)
    ]
    assert ingest_and_get_sessions(
        *evening_times, "2018-02-01 00:45:00", "2018-02-01 01:15:00"
    ) == [(evening_times[0], 10)]
    assert ingest_and_get_sessions("2018-02-01 01:45:00") == [
        (evening_times[0], 10),
        ("2018-02-01 00:45:00", 3),
    ]
    assert ingest_and_get_sessions("2018-02-01 00:15:00") == [(evening_times[0], 14)]


def test_alert_is_cleared_when_run_completes(warehouse, deliver):
    job = RunMonitorStream(warehouse)
    run = ("a.mart", "2018-01-01 10:00:00")
    assert to_sorted_tuples(
        deliver(job, PROCESS_LOG, [(2, *run, None, "STARTED")]), "alert"
    ) == [("unfinished",)]
    assert deliver(
        job, PROCESS_LOG, [(3, *run, "2018-01-01 10:02:00", "COMPLETED")]
    ).isEmpty()
    assert deliver(job, PROCESS_LOG, [(1, *run, None, "STARTED")]).isEmpty()


def test_unmatched_deal_row_is_replaced_when_its_holiday_arrives(warehouse, deliver):
    def make_row(table, **values):
        return tuple(
            map({"effective_from_date": "2018-01-01", **values}.get, table.columns)
        )

    job = LoanMartStream(warehouse)
    columns = ["deal_rk", "loan_holiday_type_cd"]
    holidays = [
        make_row(HOLIDAYS, deal_rk=deal_rk, loan_holiday_type_cd="OFFER")
        for deal_rk in (1, 2)
    ]
    assert to_sorted_tuples(
        deliver(job, DEALS, [make_row(DEALS, deal_rk=1)]), *columns
    ) == [(1, None)]
    assert to_sorted_tuples(deliver(job, HOLIDAYS, holidays), *columns) == [
        (1, "OFFER")
    ]
    assert to_sorted_tuples(
        deliver(job, DEALS, [make_row(DEALS, deal_rk=2)]), *columns
    ) == [(1, "OFFER"), (2, "OFFER")]


def test_highest_valid_file_number_takes_precedence_regardless_of_arrival_order(
    warehouse, deliver
):
    def make_account_file(file_no, account_number):
        return make_file_line_rows(
            ACCOUNTS,
            file_no,
            ";".join(ACCOUNTS.columns),
            f"2018-01-01;2018-01-31;1;{account_number};A;1;810",
        )

    job = AccountExtractStream(warehouse)
    deliver(job, EXTRACT_LINES, make_account_file(2, "newer") * 2)
    accounts_df = deliver(
        job,
        EXTRACT_LINES,
        make_account_file(1, "older")
        + make_account_file(3, "NULL")
        + make_account_file(2, "newer"),
    )
    assert to_sorted_tuples(accounts_df, "account_number", "source_file_no") == [
        ("newer", 2)
    ]
    file_statuses = to_sorted_tuples(
        warehouse.read(STREAMED_FILES), "file_no", "status"
    )
    assert file_statuses == [
        (1, "COMPLETED"),
        (2, "COMPLETED"),
        (2, "COMPLETED"),
        (3, "FAILED"),
    ]


def test_backdated_posting_restores_earlier_minimum_balance_without_rewriting_state(
    spark, tmp_path_factory, deliver
):
    warehouse = Warehouse.temporary(
        spark, write_tables(tmp_path_factory.mktemp("bank"), SMALL_BANK)
    )
    job = BalanceStream(warehouse)
    initial_postings = [
        ("2018-01-03", 1, 9, 100, 100),
        ("2018-01-05", 9, 1, 50, 50),
        ("2018-01-20", 1, 9, 500, 500),
    ]
    assert to_sorted_tuples(deliver(job, POSTINGS, initial_postings)) == [
        (1, 450, 3, "2018-01-20", 450, "2018-01-20")
    ]
    state_files_before = list_data_files(warehouse, job.state)
    updated_df = deliver(job, POSTINGS, [("2018-01-10", 9, 1, 450, 450)])
    assert to_sorted_tuples(updated_df) == [
        (1, 900, 4, "2018-01-20", 900, "2018-01-03")
    ]
    assert state_files_before < list_data_files(warehouse, job.state)


def capture_history_plans(job, monkeypatch):
    """Capture the physical plans that select the journal rows used to rebuild a job's table."""
    plans, original_finish = [], job.finish

    def finish_spy(history_df):
        plans.append(history_df._jdf.queryExecution().executedPlan().toString())
        return original_finish(history_df)

    monkeypatch.setattr(job, "finish", finish_spy)
    return plans


def test_session_history_is_selected_without_shuffle(
    warehouse, deliver, as_on_a_cluster, monkeypatch
):
    job = SessionStream(warehouse)
    plans = capture_history_plans(job, monkeypatch)
    for payer in (7, 8):
        postings = [
            ("2018-01-09", payee, payer, 5, 5, "2018-01-09 10:00:00")
            for payee in (1, 1, 2)
        ]
        sessions_df = deliver(job, POSTINGS, postings)
    assert to_sorted_tuples(
        sessions_df, "debet_account_rk", "postings", "payees", "debet_amount"
    ) == [(7, 3, 2, 15), (8, 3, 2, 15)]
    assert plans and not any("hashpartitioning" in plan for plan in plans)


def test_duplicate_alert_history_is_selected_without_shuffle(
    warehouse, deliver, as_on_a_cluster, monkeypatch
):
    job = RepeatAlertStream(warehouse)
    plans = capture_history_plans(job, monkeypatch)
    earlier_time = "2018-01-09 10:00:00"
    later_time = "2018-01-09 10:10:00"
    deliver(
        job,
        POSTINGS,
        [("2018-01-09", 1, payer, 5, None, later_time) for payer in (7, 7, 8, 9)],
    )
    alerts_df = deliver(job, POSTINGS, [("2018-01-09", 1, 8, 5, None, earlier_time)])
    assert to_sorted_tuples(alerts_df, "debet_account_rk", "previous_received_at") == [
        (7, later_time),
        (8, earlier_time),
    ]
    assert plans and not any("hashpartitioning" in plan for plan in plans)


def test_turnover_batch_is_merged_once_and_revalues_only_affected_rows(
    spark, tmp_path_factory, deliver, monkeypatch
):
    warehouse = Warehouse.temporary(
        spark, write_tables(tmp_path_factory.mktemp("bank"), SMALL_BANK)
    )
    job = TurnoverStream(warehouse)
    existing_rows = [
        ("2018-01-02", 1, 3, 7, 0, 0),
        ("2018-01-02", 2, 0, 0, 5, 300),
        ("2018-01-02", 99, 4, 8, 1, 1),
    ]
    warehouse.replace(job.table, make_dataframe(spark, job.table, existing_rows))
    plans, original_insert = [], warehouse._insert

    def insert_spy(table, df, **options):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_insert(table, df, **options)

    monkeypatch.setattr(warehouse, "_insert", insert_spy)
    turnover_df = deliver(
        job, POSTINGS, [("2018-01-02", 99, 2, 60, 1), ("2018-01-02", 98, 98, 1, 1)]
    )
    assert to_sorted_tuples(turnover_df) == [
        existing_rows[0],
        ("2018-01-02", 2, 0, 0, 6, 360),
        existing_rows[2],
    ]
    assert ["Exchange" in plan for plan in plans] == [True, False]
