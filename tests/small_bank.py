"""Synthetic data for three accounts, small enough to verify by hand. Account 9 is not in the accounts table."""

from tallyhouse.functions.accounts import ACTIVE, PASSIVE
from tallyhouse.schemas import ACCOUNTS, CHART, POSTINGS, RATES, SNAPSHOTS

JANUARY = ("2018-01-01", "2018-01-31")
SMALL_BANK = {
    ACCOUNTS: [
        (*JANUARY, 1, "40101810000000000001", ACTIVE, 1, "810"),
        (*JANUARY, 2, "40101840000000000002", ACTIVE, 2, "840"),
        (*JANUARY, 3, "40202810000000000003", PASSIVE, 1, "643"),
    ],
    SNAPSHOTS: [
        ("2017-12-31", 1, 1, 1000),
        ("2017-12-31", 2, 2, 10),
        ("2017-12-31", 3, 1, 500),
    ],
    RATES: [("2017-12-31", "2018-01-02", 2, 50), ("2018-01-02", None, 2, 60)],
    CHART: [
        tuple(
            map(
                {
                    "chapter": "А",
                    "ledger_account": 40101,
                    "start_date": "2010-01-01",
                }.get,
                CHART.columns,
            )
        )
    ],
    POSTINGS: [
        ("2018-01-02", 3, 1, 200, 200),
        ("2018-01-02", 3, 2, 300, 5),
        ("2018-01-03", 2, 3, 2, 120),
        ("2018-01-03", 9, 1, 7, 7),
    ],
}
