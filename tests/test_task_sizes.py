"""Tests that stages sorting their full input scale by adding tasks, keeping task size bounded."""

from collections import Counter

import pyarrow.parquet as pq
import pytest

from tallyhouse import Period, Warehouse
from tallyhouse.plans.ledger_marts import fill_daily_marts
from tallyhouse.reports.queries import rolling_turnover
from tallyhouse.schemas import ACCOUNTS, BALANCES, POSTINGS, SNAPSHOTS
from tests.small_bank import SMALL_BANK
from tests.support import day, session_settings, get_table_dir, write_tables


@pytest.fixture
def crowded_dir(tmp_path, monkeypatch):
    """Write a dataset of 2,000 accounts and set the target task size to 200 rows."""
    monkeypatch.setattr("tallyhouse.session.ROWS_PER_TASK", 200, raising=False)
    account_keys = range(2000)
    tables = {
        ACCOUNTS: [
            (*SMALL_BANK[ACCOUNTS][0][:2], account_rk, *SMALL_BANK[ACCOUNTS][0][3:])
            for account_rk in account_keys
        ],
        SNAPSHOTS: [("2017-12-31", account_rk, 1, 10) for account_rk in account_keys],
        POSTINGS: [
            ("2018-01-02", account_rk, account_rk, 5, 5) for account_rk in account_keys
        ],
    }
    return write_tables(tmp_path, tables)


def test_balances_are_written_in_tasks_of_bounded_size(spark, crowded_dir):
    warehouse = Warehouse.temporary(spark, crowded_dir)
    fill_daily_marts(warehouse, Period(day("2018-01-01"), day("2018-01-02")))
    files = get_table_dir(warehouse, BALANCES).glob("on_date=2018-01-02/*.parquet")
    row_counts = [pq.read_metadata(path).num_rows for path in files]
    assert sum(row_counts) == 2000 and max(row_counts) < 150


def test_rolling_turnover_is_summed_in_tasks_of_bounded_size(spark, crowded_dir):
    # Broadcast the rates but not the snapshots, as would happen with large tables.
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "2k"}):
        rows = (
            rolling_turnover(spark, crowded_dir)
            .selectExpr("*", "spark_partition_id() AS task")
            .collect()
        )
    assert [row.debet_7d_rub for row in rows] == [5] * 2000
    assert max(Counter(row.task for row in rows).values()) < 200
