import uuid

import pytest

from tallyhouse.cli import main
from tallyhouse.schemas import LOAN_MART, REPORT_COPY
from tallyhouse.sources.tables import read_table
from tallyhouse.statements import statement
from tallyhouse.streaming.ledger import LatePostingStream
from tests.support import to_sorted_tuples

# A synthetic batch of extract files.
EXTRACTS = {
    "ft_posting_f.csv": (
        "OPER_DATE;CREDIT_ACCOUNT_RK;DEBET_ACCOUNT_RK;CREDIT_AMOUNT;DEBET_AMOUNT\n09-01-2018;2;1;7.5;7.5\n"
    ),
    "ft_balance_f.csv": "ON_DATE;ACCOUNT_RK;CURRENCY_RK;BALANCE_OUT\n31.12.2017;1;1;100",
    "md_account_d.csv": (
        "DATA_ACTUAL_DATE;DATA_ACTUAL_END_DATE;ACCOUNT_RK;ACCOUNT_NUMBER;CHAR_TYPE;CURRENCY_RK;CURRENCY_CODE\r\n"
        "2018-01-01;2018-01-31;1;30233810000000000001;А;1;810\r\n"
    ),
}


@pytest.fixture
def run(spark, tmp_path):
    def run_cli(*args):
        # Use a unique prefix per call to simulate a new process with an empty catalog.
        common_args = [
            "--warehouse",
            tmp_path / "warehouse",
            "--prefix",
            f"t{uuid.uuid4().hex}_",
        ]
        main([str(arg) for arg in [*common_args, *args]])

    return run_cli


def test_end_to_end_from_csv_extracts_to_exported_report(spark, tmp_path, run):
    for name, text in EXTRACTS.items():
        (tmp_path / name).write_bytes(text.encode("cp1251"))

    run(
        "--extracts",
        tmp_path,
        "close",
        "2018-02-01",
        "--report-path",
        tmp_path / "form.csv",
    )
    header, values = (
        text.split(";")
        for text in (tmp_path / "form.csv").read_text(encoding="utf-8").splitlines()
    )
    report = dict(zip(header, values))
    assert (report["ledger_account"], report["characteristic"]) == ("30233", "А")
    assert report["balance_out_rub"] == "107.50000000"

    run("--output", tmp_path / "statement", "query", "account_statement")
    assert to_sorted_tuples(
        spark.read.parquet(str(tmp_path / "statement")), "running_balance"
    ) == [(107.5,)]
    run("--output", tmp_path / "runs", "runs")
    assert ("month_end_close", "COMPLETED") in to_sorted_tuples(
        spark.read.parquet(str(tmp_path / "runs")), "table_name", "status"
    )


def test_load_fails_when_directory_has_no_extracts(tmp_path, run):
    with pytest.raises(SystemExit, match="no extracts"):
        run("--extracts", tmp_path, "load")
