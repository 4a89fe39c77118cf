"""A small synthetic bank dataset full of edge cases: ties, nulls, duplicates, nested versions and malformed files.

Values are drawn from short lists so that they collide often, and one hot key covers about a third of each table.
"""

import random
from datetime import date, datetime, timedelta

from tallyhouse import schemas
from tallyhouse.functions.accounts import ACTIVE, PASSIVE
from tallyhouse.sources.extracts import CORE_EXTRACTS, LOAN_EXTRACTS, ExtractFormat
from tallyhouse.tablespec import Field, TableSpec
from tests.support import make_file_line_rows

ACCOUNT_KEYS = [*range(-1, 24), 2**40]
AMOUNTS = [
    None,
    "0",
    "1",
    "1",
    "5",
    "-5",
    "100.5",
    "0.00000001",
    "0.12345675",
    "750000",
    "123456789.12345678",
]
NAMES = [
    None,
    "",
    "Заём",
    "Заём ",
    "заём",
    'с "кавычками", и; знаками',
    "\U0001f4b0",
    "\uffee",
]
LEDGER_PREFIXES = [
    "30233",
    "30233",
    "40702",
    "40817",
    "99999",
    "00417",
    " 3023",
    '4;"07',
    "402",
]


class EdgeCaseBankGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def tables(self) -> dict[TableSpec, list]:
        row_factories = {
            schemas.SNAPSHOTS: (self.snapshot, 70),
            schemas.ACCOUNTS: (self.account, 90),
            schemas.RATES: (self.rate, 60),
            schemas.CHART: (self.chart_row, 9),
            schemas.DEALS: (self.deal, 120),
            schemas.HOLIDAYS: (self.holiday, 60),
            schemas.PRODUCTS: (self.product, 25),
            schemas.CURRENCY_NAMES: (self.currency_name, 12),
        }
        tables = {
            table: self.rows(table, make_row, count)
            for table, (make_row, count) in row_factories.items()
        }
        tables[schemas.POSTINGS] = self.postings(400)
        tables[schemas.PROCESS_LOG] = [
            (log_id, *row) for log_id, row in enumerate(self.log_rows())
        ]
        extracts = (CORE_EXTRACTS | LOAN_EXTRACTS).values()
        tables[schemas.EXTRACT_LINES] = [
            line for fmt in extracts for line in self.files(fmt, tables.get(fmt.table))
        ]
        tables[schemas.EXTRACT_LINES] += [
            ("FT_POSTING_F", 1, 1, "a,b"),
            ("FT_POSTING_F", 1, 2, " 7 ,9223372036854775808"),
        ]
        return tables

    def pick(self, *values):
        return self.random.choice(values)

    def sometimes(self, probability: float) -> bool:
        return self.random.random() < probability

    def skewed(self, keys):
        return keys[2] if self.sometimes(1 / 3) else self.random.choice(keys)

    def day(self) -> date:
        return date(2017, 12, 28) + timedelta(days=self.random.randrange(66))

    def effective_dates(self) -> tuple:
        start = self.pick(
            date(2017, 1, 31),
            date(2017, 8, 1),
            date(2017, 8, 2),
            date(2018, 1, 1),
            date(2018, 2, 28),
        )
        end = self.pick(
            None,
            start - timedelta(days=1),
            start,
            start + timedelta(days=152),
            date(2099, 12, 31),
        )
        return None if self.sometimes(0.1) else start, end

    def rows(self, table: TableSpec, make_row, count: int) -> list[tuple]:
        rows = [make_row() for _ in range(count)]
        if not table.key:
            return rows + self.random.choices(rows, k=count // 5)
        return list(
            {
                tuple(row[table.columns.index(name)] for name in table.key): row
                for row in rows
            }.values()
        )

    def postings(self, count: int) -> list[tuple]:
        rows = []
        for _ in range(count):
            day = self.pick(date(2018, 1, 9), date(2018, 1, 31), self.day(), self.day())
            accounts = [self.skewed(ACCOUNT_KEYS[:18] + [77]) for _ in range(2)]
            rows.append((day, *accounts, self.pick(*AMOUNTS), self.pick(*AMOUNTS)))
        reversals = [
            (self.day(), row[2], row[1], row[4], row[3])
            for row in self.random.choices(rows[:40], k=60)
        ]
        duplicates = self.random.choices(rows[:40], k=120)
        outliers = [
            (date(1900, 1, 1), 19, 20, "1", "1"),
            (date(2099, 1, 1), 21, 21, "1", "1"),
        ]
        return [
            (*row, self.arrival(row[0]))
            for row in rows + reversals + duplicates + outliers
        ]

    def arrival(self, day: date) -> str | None:
        seconds = self.pick(0, 0, 600, 600.000001, 900, 1800, 3600.000001, 5400, 86399)
        arrival_time = datetime(day.year, day.month, day.day) + timedelta(
            self.pick(0, 0, 0, 0, 1, 25, -1), seconds
        )
        return None if self.sometimes(0.05) else str(arrival_time)

    def snapshot(self) -> tuple:
        day = self.pick(date(2017, 12, 31), self.day())
        return (
            day,
            self.skewed(ACCOUNT_KEYS + [88]),
            self.pick(None, 1, 2, 2, 3),
            self.pick(*AMOUNTS),
        )

    def account(self) -> tuple:
        start = self.pick(date(2015, 1, 1), self.day(), self.day(), self.day())
        end = self.pick(
            date(2099, 12, 31),
            *(start + timedelta(days) for days in (-1, 0, 1, 3, 9, 30)),
        )
        prefix = self.pick(*LEDGER_PREFIXES)
        number = prefix + "0" * 15 if len(prefix) == 5 else prefix
        side = self.pick(*[ACTIVE, PASSIVE] * 5, "A", " ", ACTIVE.lower(), "")
        attributes = (
            number,
            side,
            self.pick(1, 2, 3, 4),
            self.pick("810", "643", "840", "036", "36", "x1", " 36"),
        )
        default_attributes = ("40702" + "0" * 15, ACTIVE, 2, "840")
        return (
            start,
            end,
            self.skewed(ACCOUNT_KEYS),
            *self.pick(attributes, attributes, default_attributes),
        )

    def rate(self) -> tuple:
        start = self.day()
        end = self.pick(
            None, *(start + timedelta(days) for days in (-1, 0, 1, 1, 2, 3, 3, 12))
        )
        return (
            start,
            end,
            self.pick(2, 2, 3),
            self.pick(None, "1", "0.5", "57.12345675", "60"),
            "840",
        )

    def chart_row(self) -> tuple:
        start = self.pick(date(2010, 1, 1), self.day())
        values = {
            "chapter": self.pick(None, "А", "Б"),
            "section_number": self.pick(None, 3, 4),
            "ledger1_account": self.pick(None, 302, 407),
            "ledger_account": self.pick(30233, 40702, 40817, 417, 402),
            "ledger_account_name": self.pick(*NAMES[1:]),
            "start_date": start,
            "end_date": self.pick(None, start + timedelta(days=20)),
        }
        return tuple(map(values.get, schemas.CHART.columns))

    def deal(self) -> tuple:
        key = self.skewed([None, *range(40)])
        foreign_keys = (
            self.pick(None, key, key, self.random.randrange(60)) for _ in range(3)
        )
        start = self.pick(None, date(2017, 9, 30), self.day())
        terms = (
            self.pick(None, 1, 2),
            self.pick(None, 1, 2, 9),
            self.pick(None, "CARD", "card "),
        )
        return (
            key,
            f"N{key}",
            self.pick(*NAMES),
            self.pick(*AMOUNTS),
            *foreign_keys,
            start,
            *terms,
            *self.effective_dates(),
        )

    def holiday(self) -> tuple:
        start = self.day()
        end_dates = [
            self.pick(None, *(start + timedelta(days) for days in (-1, 0, 1, 4, 20)))
            for _ in range(2)
        ]
        dates = (None if self.sometimes(0.1) else start, *end_dates)
        return (
            self.skewed([None, *range(45)]),
            self.pick(None, "STATUTORY"),
            *dates,
            None,
            None,
            *self.effective_dates(),
        )

    def product(self) -> tuple:
        return self.pick(None, 1, 1, 2), self.pick(*NAMES), *self.effective_dates()

    def currency_name(self) -> tuple:
        return (
            self.pick(None, "840", "840", "036"),
            self.pick(*NAMES),
            *self.effective_dates(),
        )

    def log_rows(self) -> list[tuple]:
        marts = ["dm_account_turnover_f", "DM_ACCOUNT_BALANCE_F"]
        names = [
            None,
            "a.x.y",
            "a.ft_posting_f",
            "b.FT_POSTING_F",
            "ft_posting_f",
            marts[0],
            f"a.{marts[0]}",
            f".{marts[1]}",
        ]
        statuses = [
            None,
            "?",
            "In Progress",
            "STARTED",
            " success ",
            "COMPLETED",
            "Failed",
            "FAILED",
            "failed",
            "No Data",
        ]
        rows = []
        for _ in range(250):
            start = datetime(2018, 1, 1, 23, 30) + timedelta(
                minutes=self.random.randrange(60)
            )
            end = self.pick(
                None,
                *(
                    str(start + timedelta(seconds=s))
                    for s in (-1, 0, 60, 120, 120.000001, 900)
                ),
            )
            message = self.pick(
                None,
                "for 2018-01-01",
                "for 2018-02-31, not 2018-01-01",
                "line 7: empty",
            )
            rows.append(
                (
                    self.skewed(names),
                    None if self.sometimes(0.05) else str(start),
                    end,
                    self.pick(*statuses),
                    message,
                )
            )
        for site, anomaly_rate in {"sound": 0, "shaky": 0.03, "poor": 0.1}.items():
            for step in range(62):
                start = datetime(2018, 1, 2) + timedelta(
                    hours=12 * step + 48 * self.sometimes(anomaly_rate)
                )
                if not self.sometimes(anomaly_rate / 2):
                    rows.append(
                        (
                            f"{site}.{marts[step % 2]}",
                            str(start),
                            None,
                            "COMPLETED",
                            f"2018-01-{step // 2 + 1:02}",
                        )
                    )
        return rows

    def files(
        self, extract: ExtractFormat, existing_rows: list[tuple] | None
    ) -> list[tuple]:
        """Generate extract file lines, mostly from lightly edited existing rows. About half the files are corrupted."""
        table, lines = extract.table, []
        existing_rows = existing_rows or [
            (key, date(2018, 1, key), None, code, "USD")
            for key, code in enumerate(["643.0", "036", "000"], 1)
        ]
        for file_no in range(1, 15):
            error_rate = 0.04 if file_no % 2 else 0
            fields = [
                field
                for field in table.fields
                if not self.sometimes(error_rate if field.required else 0.15)
            ]
            self.random.shuffle(fields)
            header = [
                self.pick(field.name, f" {field.name.upper()}") for field in fields
            ]
            header += {3: ["unknown"], 5: header[:1]}.get(file_no, [])
            records = [{7: None, 9: "  "}.get(file_no, extract.separator.join(header))]
            for row in self.random.choices(
                existing_rows[:8], k=0 if file_no == 4 else 6
            ):
                cells = [
                    self.written(
                        row[table.fields.index(field)], field, extract, error_rate
                    )
                    for field in fields
                ]
                cells = (
                    self.pick(cells[:-1], [*cells, ""])
                    if self.sometimes(error_rate)
                    else cells
                )
                records += [
                    extract.separator.join(cells),
                    *self.pick([], [], [], [None], [""], ["  "]),
                ]
            lines += make_file_line_rows(table, file_no, *records)[file_no == 11 :]
        return lines

    def written(
        self, value, field: Field, extract: ExtractFormat, error_rate: float
    ) -> str:
        if self.sometimes(
            error_rate if field.required or field.type == "string" else 0.15
        ):
            value = self.pick(
                None,
                "1e3",
                "+5",
                "5.",
                "56,91",
                "31.02.2018",
                "2018-02-31",
                "9" * 30,
                " NA",
            )
        if value is None:
            return self.pick("", "NA", "NULL", '""')
        if isinstance(value, date):
            value += timedelta(days=self.pick(0, 0, 0, 400))
            width = 1 if self.sometimes(0.3 if error_rate else 0) else 2
            date_parts = {
                "yyyy": str(value.year),
                "M": f"{value.month:0{width}}",
                "d": f"{value.day:0{width}}",
            }
            value = extract.date_pattern
            for token, digits in date_parts.items():
                value = value.replace(token, digits)
        text = (
            str(value)
            if field.type == "string" or not self.sometimes(error_rate * 2)
            else f" {value} "
        )
        needs_quotes = '"' in text or extract.separator in text
        return (
            '"' + text.replace('"', '""') + '"'
            if needs_quotes or self.sometimes(0.1)
            else text
        )
