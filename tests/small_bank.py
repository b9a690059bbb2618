"""Synthetic data for a bank with four accounts, with hand-calculated expected results for January."""

from datetime import date

from ledgermill import Period
from ledgermill.schemas import ACCOUNTS, BALANCES, CHART, CURRENCIES, POSTINGS, RATES
from tests.helpers import jan

JANUARY = Period(jan(1), jan(31))
ROUBLE, DOLLAR = 34, 35

TABLES = {
    ACCOUNTS: [
        (jan(1), jan(31), 1, "30102810000000000001", "А", ROUBLE, "643"),
        (jan(1), jan(31), 2, "30111810000000000002", "П", ROUBLE, "810"),
        (jan(1), jan(31), 3, "30110840000000000003", "А", DOLLAR, "840"),
        (jan(1), jan(31), 4, "30110810000000000004", "А", ROUBLE, "643"),
    ],
    # Account 4 has no opening balance, and account 9 does not exist.
    BALANCES: [
        (jan(0), 1, ROUBLE, 1000.0),
        (jan(0), 2, ROUBLE, 1570.0),
        (jan(0), 3, DOLLAR, 10.0),
        (jan(0), 9, ROUBLE, 77.0),
    ],
    POSTINGS: [
        (1, jan(9), 2, 1, 200.0, 200.0),
        (2, jan(9), 2, 1, 200.0, 200.0),
        (3, jan(9), 2, 3, 114.0, 2.0),
        (4, jan(10), 3, 4, 4.0, 234.0),
    ],
    RATES: [
        (jan(-1), jan(9), DOLLAR, 57.0, "840"),
        (jan(10), None, DOLLAR, 58.5, "840"),
    ],
    CURRENCIES: [
        (ROUBLE, date(2017, 1, 1), None, "643", "RUB"),
        (DOLLAR, date(2017, 1, 1), None, "840", "USD"),
    ],
    CHART: [
        {"chapter": "А", "ledger_account": account, "start_date": date(2008, 1, 1)}
        for account in (30102, 30110, 30111)
    ],
}

TURNOVERS = [
    (jan(9), 1, 0, 0, 400, 400),
    (jan(9), 2, 514, 514, 0, 0),
    (jan(9), 3, 0, 0, 2, 114),
    (jan(10), 3, 4, 234, 0, 0),
    (jan(10), 4, 0, 0, 234, 234),
]

# Account 3 closes at 450 RUB. Its 8 USD would be 468 RUB at the latest rate, but balances are not revalued.
CLOSING_BALANCES = [
    (jan(31), 1, 1400, 1400),
    (jan(31), 2, 2084, 2084),
    (jan(31), 3, 8, 450),
    (jan(31), 4, 234, 234),
]

REPORT = [
    (
        jan(1),
        jan(31),
        "А",
        "30102",
        "А",
        1000,
        0,
        1000,
        400,
        0,
        400,
        0,
        0,
        0,
        1400,
        0,
        1400,
    ),
    (
        jan(1),
        jan(31),
        "А",
        "30110",
        "А",
        0,
        570,
        570,
        234,
        114,
        348,
        0,
        234,
        234,
        234,
        450,
        684,
    ),
    (
        jan(1),
        jan(31),
        "А",
        "30111",
        "П",
        1570,
        0,
        1570,
        0,
        0,
        0,
        514,
        0,
        514,
        2084,
        0,
        2084,
    ),
]


def csv_files() -> dict[str, str]:
    """Render TABLES as source CSV files. Postings omit IDs, and the chart of accounts has only three columns."""
    files = {}
    for spec, rows in TABLES.items():
        records = [
            row if isinstance(row, dict) else dict(zip(spec.columns, row))
            for row in rows
        ]
        columns = [name for name in records[0] if name != spec.serial]
        lines = (
            ";".join(
                "" if record[name] is None else str(record[name]) for name in columns
            )
            for record in records
        )
        files[f"{spec.name}.csv"] = "\n".join([";".join(columns).upper(), *lines])
    return files
