"""Synthetic ledger data with frequent edge cases: overlaps, gaps, nulls, ties, duplicates and malformed text."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from random import Random

from ledgermill.schemas import (
    ACCOUNT_FEED,
    ACCOUNTS,
    BALANCE_FEED,
    BALANCES,
    CHART,
    CURRENCIES,
    ETL_LOG,
    POSTING_FEED,
    POSTINGS,
    RATES,
)
from tests.helpers import jan

KNOWN_ACCOUNTS = [-5, 0, *range(1, 22), 2**62]
ALL_ACCOUNTS = [*KNOWN_ACCOUNTS, 901, 902]
CURRENCY_KEYS = [34, 35, 36, 37]
LEDGER_ACCOUNTS = [301, 30102, 30110, 40817, 47423]
AMOUNTS = [
    None,
    0.0,
    -3.5,
    5e-9,
    4.9e-9,
    -5e-9,
    1.000000015,
    0.1,
    0.1,
    12.5,
    12.5,
    100.0,
    19999.99,
    1.5e6,
    7e9,
]
BOOKING_DAYS = [
    jan(day)
    for day in (
        -40,
        0,
        1,
        2,
        5,
        8,
        9,
        10,
        12,
        15,
        20,
        25,
        31,
        32,
        45,
        46,
        59,
        60,
        61,
        85,
        90,
        91,
    )
]
# The minimum and maximum dates, plus a date skipped by the Julian-to-Gregorian cutover.
EXTREME_DATES = [date.min, date(1582, 10, 10), date.max]
BAD_TEXTS = [
    *(
        None,
        "",
        "  ",
        "x",
        "1,5",
        "1.",
        ".5",
        "NaN",
        "1e15",
        "1e400",
        "9" * 20,
        "١٢",
        "7\n",
        "\t7",
        "😀" * 21,
    ),
    *(
        "30.02.2018",
        "7.3.2018",
        "0000-01-01",
        "2018-01-01 00:00",
        "48401",
        "ab" + " " * 30,
    ),
]


def random_validity_intervals(
    random: Random, count: int, open_ends: bool = True
) -> list[tuple[date, date | None]]:
    """Generate validity intervals that may overlap, nest, leave gaps or end before they start."""
    intervals = []
    for start in map(jan, random.sample(range(-45, 95), count)):
        end = start + timedelta(days=random.choice([-3, 0, 0, 1, 6, 20, 45]))
        intervals.append(
            (
                start,
                random.choice(
                    [end, end, date(2099, 12, 31), None if open_ends else date.max]
                ),
            )
        )
    return intervals


def random_account_state(random: Random) -> tuple:
    account_number = random.choice(
        [f"{random.choice([*LEDGER_ACCOUNTS[1:], 99999])}{random.randrange(4):015d}"]
        * 8
        + ["301"]
    )
    return (
        account_number,
        random.choice("АААПППAп"),
        random.choice(CURRENCY_KEYS),
        random.choice(["643", "810", "840", "036"]),
    )


def posting(random: Random) -> tuple:
    debit_account_rk = random.choice(ALL_ACCOUNTS[:14] + ALL_ACCOUNTS[-3:] + [1] * 8)
    debit_amount = random.choice(AMOUNTS)
    credit_amount = random.choice([debit_amount, debit_amount, random.choice(AMOUNTS)])
    posting_date = random.choice(BOOKING_DAYS * 4 + EXTREME_DATES)
    return (
        posting_date,
        random.choice(ALL_ACCOUNTS[:16] + [1] * 4),
        debit_account_rk,
        credit_amount,
        debit_amount,
    )


def balance(random: Random) -> tuple:
    balance_date = random.choice(
        [jan(0), jan(0), jan(0), jan(31), jan(59), jan(-31)] * 5 + EXTREME_DATES
    )
    return (
        balance_date,
        random.choice(ALL_ACCOUNTS),
        random.choice([*CURRENCY_KEYS, None]),
        random.choice(AMOUNTS),
    )


def account(random: Random) -> tuple:
    start = random.choice([jan(-45), jan(1), jan(15), jan(40)] * 5 + EXTREME_DATES)
    return (
        start,
        random.choice([jan(20), date.max]),
        random.choice(ALL_ACCOUNTS[10:]),
        *random_account_state(random),
    )


def as_text(random: Random, value: object, corruption_rate: float = 0.04) -> str | None:
    """Serialize a value in a random source-system format, occasionally substituting malformed data."""
    if random.random() < corruption_rate:
        return random.choice(BAD_TEXTS)
    if isinstance(value, date):
        return random.choice([value.isoformat(), f" {value:%d.%m.%Y} "])
    if isinstance(value, (int, float)):
        return random.choice([str(value), f" {value:+} ", f"{value:+08}"])
    return value and value + random.choice(["", "", "", " " * 25])


def _random_feed_rows(random: Random, make_row, count: int) -> list[tuple]:
    rows = []
    for seq in random.sample([*range(count), *range(2**41, 2**41 + count)], count):
        received_at = datetime(2018, 3, 24) + timedelta(
            minutes=30 * random.randrange(200)
        )
        rows += [
            (seq, received_at, *(as_text(random, value) for value in make_row(random)))
        ] * random.choice([1, 1, 3])
    random.shuffle(rows)
    return rows


def _random_log_entry(random: Random, log_id: int) -> tuple:
    step_prefix = f"run={random.choice(['7', '07', '8', '9' * 19])} table={random.choice(['a_1', 'b', 'C'])} step="
    step_message = step_prefix + random.choice(
        ["start", "done", "failed\ntrace", "read rows=4"]
    )
    message = random.choice([step_message] * 4 + [None, "x\n" + step_prefix])
    timestamp = datetime(2018, 3, 25) + timedelta(
        minutes=15 * random.randrange(60), microseconds=random.choice([0, 0, 1])
    )
    return (
        log_id,
        random.choice([timestamp] * 9 + [None]),
        random.choice(["INFO", "ERROR", " error ", None]),
        message,
    )


def _random_account_history(random: Random, account_rk: int) -> list[tuple]:
    """Generate an account's version history. Account 1 is the hot key, with the most postings and versions."""
    intervals = random_validity_intervals(
        random, 60 if account_rk == 1 else random.choice([1, 2, 3, 6]), open_ends=False
    )
    if random.random() < 0.4:
        intervals.append((random.choice([date(2015, 1, 1), *EXTREME_DATES]), date.max))
    states = [random_account_state(random), random_account_state(random)]
    return [(*interval, account_rk, *random.choice(states)) for interval in intervals]


def generate_tables(seed: int) -> dict:
    random = Random(seed)
    posting_ids = sorted(
        random.sample(
            [
                *range(-50, 600),
                *range(2**16 - 99, 2**16 + 99),
                *range(2**45, 2**45 + 99),
            ],
            700,
        )
    )
    return {
        POSTINGS: [(posting_id, *posting(random)) for posting_id in posting_ids],
        BALANCES: list(
            {row[:2]: row for row in (balance(random) for _ in range(120))}.values()
        ),
        ACCOUNTS: [
            row
            for account_rk in KNOWN_ACCOUNTS
            for row in _random_account_history(random, account_rk)
        ],
        CURRENCIES: [
            (key, *interval, "036", random.choice(["AAA", "bbb", None]))
            for key in CURRENCY_KEYS[:3]
            for interval in random_validity_intervals(random, 3)
        ],
        RATES: [
            (
                *interval,
                key,
                random.choice([None, 57.0, 0.012345675, random.uniform(0.01, 90)]),
                "840",
            )
            for key, count in ((35, 50), (36, 4))
            for interval in random_validity_intervals(random, count)
        ],
        CHART: [
            {
                "ledger_account": ledger_account,
                "start_date": start,
                "end_date": end,
                "chapter": random.choice(["А", "А", "Б", None]),
                "section_number": random.choice([3, 4, None]),
                "ledger1_account": random.choice([ledger_account // 100, None]),
                "ledger_account_name": "Счёт ",
                "characteristic": random.choice(["А", "П", None]),
                "is_rub_only": random.choice([0, 1, None]),
            }
            for ledger_account in LEDGER_ACCOUNTS
            for start, end in random_validity_intervals(random, 4)
        ],
        ETL_LOG: [
            _random_log_entry(random, log_id)
            for log_id in random.sample(range(1000), 200)
        ],
        POSTING_FEED: _random_feed_rows(random, posting, 500),
        BALANCE_FEED: _random_feed_rows(random, balance, 120),
        ACCOUNT_FEED: _random_feed_rows(random, account, 80),
    }
