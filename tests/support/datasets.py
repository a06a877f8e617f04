"""Small synthetic datasets that satisfy the table contracts but guarantee nothing else.

All names, passports and phone numbers are fictitious. Values are drawn from small pools so that
ties, duplicates, orphaned foreign keys and boundary timestamps occur frequently.
"""

from __future__ import annotations

import codecs
import random
from collections.abc import Mapping, Sequence
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cardsieve.functions.times import OPEN_END
from cardsieve.schemas import FEED_FIELDS, to_ddl
from cardsieve.sources.dataset import TABLE_COLUMNS
from tests.support.feed_files import delimited, workbook

CARDS = [f"{number:04d} 01" for number in range(40)] + ["", " ", "é"]
ACCOUNTS = [f"0{number}" for number in range(24)] + [""]
CLIENTS = [f"{number}" for number in range(60)] + ["", "VIP-1", "Ａ", "😀"]
TERMINALS = [f"T{number}" for number in range(14)] + ["t1", "T1 "]
CITIES = ["Alder", "Birch", "Cedar", "ALDER", "Alder ", "", None]
PASSPORTS = [f"1000 0000{number:02d}" for number in range(70)]
EDGE_CASE_PASSPORTS = ["1000000001", "1000-000002", "1000 00003", "", " ", None]
PEAK_TIMES = [
    datetime(2021, 1, 31, 23, 30),
    datetime(2021, 2, 8, 11, 30),
    datetime(2021, 2, 10, 23, 30),
    datetime(2021, 2, 14, 23, 30),
    datetime(2021, 2, 15, 11, 30),
    datetime(2021, 2, 20, 23, 30),
    datetime(2021, 2, 21, 21),
]
FEED_DAYS = [date(2021, 2, 22), date(2021, 2, 23), date(2021, 2, 26)]
INVALID_TIMESTAMPS = [
    None,
    "",
    " ",
    "2021-02-30 10:00:00",
    "2021-02-22",
    "2021-02-22 24:00:00",
    "x",
]
EDGE_CASE_AMOUNTS = [
    None,
    "",
    " 7,5 ",
    "12,345",
    "-0,005",
    "+3.",
    "1e3",
    "1 000",
    "٣",
    "999999999999,995",
]


def make_arrow_table(columns: Mapping[str, str], rows: Sequence[Sequence]) -> pa.Table:
    """Build an Arrow table from rows, filling omitted trailing columns with nulls."""
    schema = to_arrow_schema(StructType.fromDDL(to_ddl(columns)))
    return pa.Table.from_pylist([dict(zip(columns, row)) for row in rows], schema)


def write_dataset(data_dir: Path, tables: Mapping[str, Sequence[Sequence]]) -> str:
    """Write every dataset table as Parquet; those not in `tables` are written empty."""
    data_dir.mkdir(exist_ok=True)
    for name, columns in TABLE_COLUMNS.items():
        pq.write_table(
            make_arrow_table(columns, tables.get(name, [])),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


class MessyBankGenerator:
    """Generates all dataset tables from one seed, skewed so one card has a third of the transactions."""

    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def tables(self) -> dict[str, list[tuple]]:
        created_date = date(2020, 5, 1)
        snapshot_dates = [
            date(2021, 1, 10),
            date(2021, 2, 10),
            date(2021, 2, 11),
            *FEED_DAYS,
        ]
        blacklist_dates = [
            date(2021, 1, 31),
            *FEED_DAYS,
            date(2021, 2, 24),
            date(2021, 3, 1),
        ]
        return {
            "dwh_transactions": self.with_copies(self.transactions()),
            "dwh_terminals_hist": self.with_copies(self.terminal_history()),
            "dwh_blacklist": self.with_copies(
                [
                    (passport, self.day())
                    for passport in 2 * PASSPORTS[:4] + EDGE_CASE_PASSPORTS[1:]
                ]
            ),
            "stg_cards": [
                (*self.card(key), created_date) for key in CARDS[:3] + CARDS[6:]
            ],
            "stg_accounts": [
                (*self.account(key), created_date, self.day()) for key in ACCOUNTS[2:]
            ],
            "stg_clients": [(*self.client(key), self.day()) for key in CLIENTS[2:]],
            "master_updates": [self.change(update_id) for update_id in range(150)],
            "txn_feed": self.staged(FEED_DAYS, self.raw_transactions),
            "terminal_feed": self.staged(
                [*snapshot_dates, date(2021, 2, 24)], self.raw_terminals
            ),
            "blacklist_feed": self.staged(blacklist_dates, self.raw_bans),
            "landing_files": self.landing_files(),
            "load_log": [
                self.log_entry(entry_id)
                for entry_id in self.random.sample(range(999), 300)
            ],
        }

    def mostly(self, default, alternatives: Sequence, alternative_rate: float = 0.1):
        return (
            self.pick(alternatives)
            if self.random.random() < alternative_rate
            else default
        )

    def with_copies(self, rows: list[tuple]) -> list[tuple]:
        rows = rows + self.random.choices(rows, k=len(rows) // 5)
        return self.random.sample(rows, len(rows))

    def day(self) -> date | None:
        return self.mostly(
            date(2021, 2, 1) + timedelta(days=self.random.randrange(55)), [None], 0.3
        )

    def time(self, start_times: Sequence[datetime] = PEAK_TIMES) -> datetime:
        jitter = self.mostly(0, [-1, -0.5, -0.000001, 0.000001, 0.9, 1], 0.3)
        return self.pick(start_times) + timedelta(
            minutes=5 * self.random.randrange(30), seconds=jitter
        )

    def operations(self, count: int, start_times: Sequence[datetime]) -> list[tuple]:
        """Generate short per-card bursts, often with decreasing amounts and all but the last rejected."""
        rows = []
        while len(rows) < count:
            card = self.mostly(self.pick([*CARDS, None]), CARDS[:1], 1 / 3)
            timestamp = self.time(start_times)
            burst_terminal = self.pick(TERMINALS)
            for remaining in reversed(range(self.pick([1, 1, 2, 3, 4, 5, 7]))):
                timestamp += timedelta(minutes=self.pick([0, 0.1, 0.1, 0.1, 5, 10]))
                amount = self.mostly(
                    Decimal(10 * remaining + 5), [None, Decimal(0), Decimal("-1.5")]
                )
                result = self.mostly(
                    "REJECT" if remaining else "SUCCESS", [None, "REJECT ", "SUCCESS"]
                )
                oper_type = self.mostly(
                    self.pick(["PAYMENT", "WITHDRAW"]), ["DEPOSIT", "payment", None]
                )
                terminal = self.mostly(
                    burst_terminal, [*TERMINALS, "unknown", None], 0.2
                )
                rows.append(
                    (
                        self.mostly(timestamp, [None], 0.02),
                        card,
                        oper_type,
                        amount,
                        result,
                        terminal,
                    )
                )
        return rows

    def transactions(self) -> list[tuple]:
        rows = [
            (str(trans_id), *row)
            for trans_id, row in enumerate(self.operations(1500, PEAK_TIMES))
        ]
        return rows + 100 * rows[:1]

    def terminal_state(self) -> tuple:
        return (
            self.mostly("POS", ["ATM", None]),
            self.pick(CITIES),
            self.mostly('1; "A"', [None]),
        )

    def terminal_history(self) -> list[tuple]:
        rows = []
        for terminal in TERMINALS[1:]:
            count = 40 if terminal == "T2" else self.random.randrange(4)
            start_times = sorted(
                {datetime(2021, 1, 12), *(self.time() for _ in range(count))}
            )
            state = self.terminal_state()
            for start, next_start in zip(start_times, [*start_times[1:], None]):
                end = next_start - timedelta(seconds=1) if next_start else OPEN_END
                end = self.mostly(end, [OPEN_END, self.time()], 0.3)
                state = self.mostly(self.terminal_state(), [state], 0.2)
                rows.append(
                    (terminal, *state, start, end, self.mostly(0, [1, 1, 2], 0.25))
                )
        return rows

    def card(self, key: str | None) -> tuple:
        return key, ACCOUNTS[2] if key == CARDS[0] else self.pick([*ACCOUNTS, None])

    def account(self, key: str | None) -> tuple:
        return key, self.day(), self.pick([*CLIENTS[1:14], *CLIENTS[-4:], None])

    def client(self, key: str | None) -> tuple:
        names = [self.pick(["Ash", "Вяз", " Elm ", "", None]) for _ in range(3)]
        passport = self.mostly(self.pick(PASSPORTS[:45]), EDGE_CASE_PASSPORTS, 0.2)
        phone = self.mostly(
            f"+0 {self.random.randrange(30)}", [*8 * ["+0 000"], "", None], 0.5
        )
        return (
            key,
            *names,
            self.day(),
            passport,
            self.day(),
            self.mostly(phone, PASSPORTS[:9], 0.03),
        )

    def change(self, update_id: int) -> tuple:
        records = [
            self.card(self.pick([*CARDS[:12], None])),
            self.account(
                self.mostly(self.pick([*ACCOUNTS[:9], None]), ACCOUNTS[2:3], 0.4)
            ),
            self.client(self.pick([*CLIENTS[:9], None])),
        ]
        return (
            update_id,
            self.time(PEAK_TIMES[2:4]),
            *[self.mostly(r, [None], 0.5) for r in records],
        )

    def staged(self, days: Sequence[date], generate_rows) -> list[tuple]:
        rows = self.with_copies(
            [(day, *row) for day in days for row in generate_rows(day)]
        )
        return [(row_id, *row) for row_id, row in enumerate(rows)]

    def raw_transactions(self, day: date, count: int = 150) -> list[tuple]:
        latest_date = day - timedelta(days=1) if day == FEED_DAYS[1] else day
        previous_evening = datetime.combine(
            latest_date, datetime.min.time()
        ) - timedelta(minutes=30)
        return [
            (
                self.mostly(
                    str(self.random.randrange(1400, 4000)),
                    [None, "", "  ", "007", " 1"],
                    0.05,
                ),
                self.mostly(
                    timestamp and f"{timestamp:%Y-%m-%d %H:%M:%S}",
                    INVALID_TIMESTAMPS,
                    0.05,
                ),
                self.mostly(
                    None if amount is None else f"{amount:.2f}".replace(".", ","),
                    EDGE_CASE_AMOUNTS,
                ),
                card,
                oper_type,
                result,
                terminal,
            )
            for timestamp, card, oper_type, amount, result, terminal in self.operations(
                count, 9 * [previous_evening] + PEAK_TIMES
            )
        ]

    def raw_terminals(self, day: date) -> list[tuple]:
        keys = self.random.choices([*TERMINALS, f"N{day.day}", None, " "], k=20)
        return [
            (key, *self.mostly(("POS", "Alder", None), [self.terminal_state()], 0.5))
            for key in keys
        ]

    def raw_bans(self, day: date) -> list[tuple]:
        dates = [f" {day} ", f"{day} 10:00:00", f"{day}T10:00:00", *INVALID_TIMESTAMPS]
        passports = self.random.choices(
            PASSPORTS[: day.day // 2 + 8] + EDGE_CASE_PASSPORTS, k=12
        )
        return [
            (self.mostly("2021-02-01", dates, 0.5), passport) for passport in passports
        ]

    def landing_files(self) -> list[tuple]:
        row_factories = {
            "transactions": lambda day: self.raw_transactions(day, 30),
            "terminals": lambda day: self.raw_terminals(day)[:5],
            "passport_blacklist": self.raw_bans,
        }
        edge_case_dates = ["31022021", "01010000", "05032021", "01022021", "0103202"]
        files = {}
        for _ in range(70):
            feed, day = self.pick(list(row_factories)), date(
                2021, 3, self.pick([1, 2, 3, 4])
            )
            extension = self.mostly(
                self.pick(["txt", "csv", "xlsx"]), ["TXT", "txt ", "txt.backup"]
            )
            name = f"{feed}_{self.mostly(f'{day:%d%m%Y}', edge_case_dates)}.{extension}"
            folder = self.pick(
                ["north", "south", "archive", "a b%20+é", "_x", "a/b", ""]
            )
            content = self.file_content(
                [FEED_FIELDS[feed], *row_factories[feed](day)], extension
            )
            files[folder, name] = (self.time([datetime(2021, 3, 4)]), content)
        return [(*key, *values) for key, values in files.items()]

    def file_content(self, rows: list[tuple], extension: str) -> bytes:
        notes = ["note", *(self.mostly(None, ["two\nlines", '"'], 0.01) for _ in rows)]
        column_order = self.random.sample(range(len(rows[0]) + 1), len(rows[0]) + 1)
        column_order = self.mostly(column_order, [column_order[1:]])
        rows = [
            [(*row, note)[index] for index in column_order]
            for row, note in zip(rows, notes)
        ]
        rows = self.mostly(
            rows, [rows[:1], [*rows, [], rows[1][:2]], [*rows, [*rows[1], "x"]]], 0.3
        )
        if extension == "xlsx":
            content = workbook(rows, shared=self.pick([True, False]))
        else:
            csv_bytes = delimited(
                rows, self.pick(["\n", "\r\n"]), self.pick([True, False])
            )
            content = self.pick([b"", b"\n", codecs.BOM_UTF8]) + csv_bytes
        # Deliberately corrupt some files: empty, truncated, or containing an invalid UTF-8 byte.
        return self.mostly(
            content, [b"", content[: len(content) // 2], content[:-30] + b"\xff"]
        )

    def log_entry(self, entry_id: int) -> tuple:
        feed = self.pick(list(FEED_FIELDS))
        day = date(2021, 2, self.random.randrange(1, 16))
        run_time = datetime(2021, 3, 1, 6) - timedelta(days=self.random.randrange(3))
        return (
            entry_id,
            self.pick(["north", "North", "é"]),
            f"{feed}_{day:%d%m%Y}.txt",
            feed,
            "txt",
            f"{day:%d%m%Y}",
            self.mostly(day, [None]),
            run_time,
            self.mostly(run_time, [None], 0.3),
            self.mostly(None, ["", "stale", "interrupted"], 0.4),
        )
