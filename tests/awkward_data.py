"""Generators for a small synthetic banking dataset with a high rate of edge cases.

Amounts are mostly within a few half cents of zero, so rounding ties and sign changes are frequent. Dimension
versions have overlapping or nested validity intervals and changing types. CSV lines are deliberately corrupted.
"""

from __future__ import annotations

import csv
import io
import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from ledgerhouse.functions.accounts import ASSET, LIABILITY
from ledgerhouse.schemas import DETAIL_TABLES, FORM_101, REPORT_MEASURES
from ledgerhouse.sources.run_log import FULL_LOAD

OPENING = date(2017, 12, 31)
AMOUNTS = [
    None,
    *map(
        Decimal,
        "0 0.005 0.005 -0.005 0.004 0.01 -0.01 0.015 1 1 -1 0.00000012 2500000.125".split(),
    ),
]
NUMBERS = [
    "30102810000000000001",
    "30102840000000000002",
    "30220643000000000003",
    "00042",
    "42",
    "TMP01",
    "99999",
    "",
]
TYPES = [ASSET] * 5 + [LIABILITY] * 5 + ["A"]


def _random_date(rng: random.Random, spread: int = 100) -> date:
    return OPENING + timedelta(
        rng.choice(
            [-1, 0, 1, 2, 31, 32, 90, *(rng.randint(-3, spread) for _ in range(5))]
        )
    )


def _random_intervals(
    rng: random.Random, max_intervals: int, open_end: date | None
) -> list[tuple]:
    start_dates = {
        date(2017, 1, 1) if rng.random() < 0.85 else _random_date(rng),
        *(_random_date(rng) for _ in range(rng.randrange(max_intervals))),
    }
    return [
        (
            start,
            rng.choice(
                [open_end, open_end, open_end, _random_date(rng), start + timedelta(3)]
            ),
        )
        for start in sorted(start_dates)
    ]


def _random_posting(rng: random.Random, accounts: int, spread: int) -> tuple:
    account_keys = [
        min(rng.randint(1, accounts + 3), rng.randint(1, accounts + 3))
        for _ in range(2)
    ]
    amount = rng.choice(AMOUNTS)
    return (
        _random_date(rng, spread),
        *account_keys,
        amount,
        amount if rng.random() < 0.8 else rng.choice(AMOUNTS),
    )


def generate_detail_tables(
    rng: random.Random, accounts: int, postings: int, spread: int = 100
) -> dict[str, list[tuple]]:
    posting_rows = [_random_posting(rng, accounts, spread) for _ in range(postings)]
    return {
        "ft_posting_f": posting_rows + rng.sample(posting_rows, postings // 10),
        "ft_balance_f": [
            (day, rk, rng.choice([None, 1, 2, 3]), rng.choice(AMOUNTS))
            for day in (OPENING, date(2018, 1, 31), date(2018, 4, 30))
            for rk in range(1, accounts + 2)
            if rng.random() < 0.9
        ],
        "md_account_d": [
            (
                *interval,
                rk,
                rng.choice(NUMBERS),
                rng.choice(TYPES),
                rng.randint(1, 5),
                rng.choice(["810", "643", "840"]),
            )
            for rk in range(1, accounts + 1)
            if rk != 9
            for interval in _random_intervals(rng, 4, date.max)
        ],
        "md_currency_d": [
            (
                rk,
                *interval,
                rng.choice([None, "643", "840"]),
                rng.choice([None, "RUB", "USD"]),
            )
            for rk in range(1, 5)
            for interval in _random_intervals(rng, 3, None)
        ],
        "md_exchange_rate_d": [
            (
                *interval,
                rk,
                rng.choice([None, "0.5", "1", "1.5", "57.60025", "0", "-2"]),
                "840",
            )
            for rk in (2, 3, 4, 6)
            for interval in _random_intervals(rng, 9, None)
        ],
        "md_ledger_account_s": [
            (
                rng.choice([None, "А", "Б"]),
                "Глава",
                rng.choice([None, 1, 2]),
                'раздел "1"',
                "a;b,c|d",
                ledger_account // 100,
            )
            + (
                None,
                ledger_account,
                "Счёт 𝟙",
                rng.choice([None, ASSET, LIABILITY]),
                *interval,
            )
            for ledger_account in (30102, 30220, 42)
            for interval in _random_intervals(rng, 4, None)
        ],
    }


def _format_csv_line(cells: list[str], delimiter: str, quote_all: bool) -> str:
    buffer = io.StringIO()
    csv.writer(
        buffer,
        delimiter=delimiter,
        quoting=csv.QUOTE_ALL if quote_all else csv.QUOTE_MINIMAL,
    ).writerow(cells)
    return buffer.getvalue().removesuffix("\r\n")


def _random_extract_cell(
    rng: random.Random, value: object, corruption_rate: float
) -> str:
    if rng.random() < corruption_rate:
        return rng.choice(
            [
                "",
                "NULL",
                "31.02.2018",
                "5.1.18",
                "01.01.0000",
                "1,5",
                "1e3",
                "1e99",
                "١٢",
                "x" * 200,
                "9" * 19,
            ]
        )
    if isinstance(value, date):
        date_formats = [
            "{d}.{m}.{y}",
            "{y}-{m:02}-{d:02}",
            "{d:02}-{m}-{y}",
            "{y}{m:02}{d:02}",
            "{m}/{d}/{y}",
        ]
        value = rng.choice(date_formats).format(
            y=value.year, m=value.month, d=value.day
        )
    elif isinstance(value, int):
        value = rng.choice(["{}", "{}", "+{}", "{}.0", "00{}"]).format(value)
    return rng.choice(["{}", "{}", " {}\xa0", "\t{}\u3000"]).format(
        "" if value is None else value or "0"
    )


def extract_lines(rng: random.Random) -> list[tuple]:
    rows = [(99, "note.txt", 2, "a stray file without its first line")]
    for delivery_id in range(1, 17):
        corruption_rate = 0 if delivery_id % 2 else 0.03
        tables = generate_detail_tables(rng, accounts=6, postings=30, spread=31)
        for spec in DETAIL_TABLES:
            if rng.random() < corruption_rate:
                continue
            dialect = (rng.choice(";,\t|"), rng.random() < 0.2)
            columns = [
                *spec.loaded_columns,
                "remark",
                rng.choice(["on_date", "currency_rk", "account_rk"]),
            ]
            rng.shuffle(columns)
            header = rng.choice(["", "\ufeff"]) + _format_csv_line(columns, *dialect)
            lines = [
                (
                    rng.choice(["", "\ufeff", header.upper()])
                    if rng.random() < 3 * corruption_rate
                    else header
                )
            ]
            for row in tables[spec.name]:
                values = dict(zip(spec.loaded_columns, row))
                cells = [
                    _random_extract_cell(
                        rng, values.get(column, "n/a"), corruption_rate
                    )
                    for column in columns
                ]
                line = _format_csv_line(
                    (
                        rng.choice([cells[:-1], [*cells, "surplus"]])
                        if rng.random() < corruption_rate
                        else cells
                    ),
                    *dialect,
                )
                lines += (
                    [line, rng.choice([line, ""])]
                    if rng.random() < 2 * corruption_rate
                    else [line]
                )
            rows += [
                (delivery_id, f"{spec.name}.csv", line_number, line)
                for line_number, line in enumerate(lines, start=1)
            ]
    return rows


def report_lines(rng: random.Random) -> list[tuple]:
    valid_values = {
        **dict.fromkeys(
            REPORT_MEASURES,
            ["", "0E-8", "1.00000000", "1", " 2.5 ", "-.05", "+1e1", "0.000000005"],
        ),
        **dict.fromkeys(
            ["from_date", "to_date"], ["2017-01-01", " 2017-01-01", "2017-01-01", ""]
        ),
        "chapter": ["А", ""],
        "ledger_account": ["00042", '4,"2" '],
        "characteristic": [ASSET, LIABILITY, "A"],
    }
    invalid_values = [
        "MODIFIED_000001",
        "1,5",
        " ",
        "2017-02-30",
        "2017-1-1",
        "1e15",
        "nan",
        "\t1",
    ]
    rows = [(99, 1, 2, "a file without its first line")]
    for report_id in range(1, 21):
        for revision in rng.sample(range(1, 7), rng.randint(1, 4)):
            columns = rng.sample(list(FORM_101.columns), rng.choice([17, 17, 12, 1]))
            header = _format_csv_line(columns, ",", rng.random() < 0.2)
            lines = [
                rng.choice(
                    [header] * 16
                    + [
                        "",
                        f"\ufeff{header}",
                        f"{header},{columns[0]}",
                        f"{header},note",
                    ]
                )
            ]
            for _ in range(rng.choice([0, 1, 4, 6])):
                cells = [
                    rng.choice(
                        invalid_values if rng.random() < 0.008 else valid_values[column]
                    )
                    for column in columns
                ]
                line = _format_csv_line(cells, ",", rng.random() < 0.2)
                lines.append(rng.choice([line] * 40 + ["", f"{line},"]))
            rows += [
                (report_id, revision, line_number, line)
                for line_number, line in enumerate(lines, start=1)
            ]
    return rows


def office_report_lines(rng: random.Random) -> list[tuple]:
    periods = [
        "2016-12-01,2016-12-31",
        "2017-01-01,2017-01-31",
        "2017-02-01,2017-02-28",
        "2017-03-01,2017-03-31",
    ]
    invalid_periods = [
        "2017-01-01,2017-01-15",
        "2017-01-01,2017-02-28",
        "2017-02-02,2017-02-28",
        "2017-03-01,",
        "soon,",
    ]
    header = "from_date,to_date,chapter,ledger_account,balance_in_rub,balance_in_total,balance_out_rub,balance_out_val"
    rows = []
    for office_id in range(1, 9):
        for filing_id in rng.sample(range(1, 20), rng.randint(1, 5)):
            period, lines = rng.choice(periods), [header]
            for _ in range(rng.choice([0, 2, 5])):
                dimension_values = [
                    rng.choice([period] * 30 + periods + invalid_periods),
                    rng.choice(["А", ""]),
                    rng.choice(["42", "042"]),
                ]
                lines.append(
                    ",".join(
                        dimension_values
                        + rng.choices(["", "0", "1", "1e-8", "9e14"], k=4)
                    )
                )
            rows += [
                (office_id, filing_id, line_number, line)
                for line_number, line in enumerate(lines, start=1)
            ]
    return rows


def _random_timestamp(rng: random.Random, n_steps: int) -> datetime:
    """Return a random timestamp around New York's spring daylight saving time transition."""
    return datetime(2018, 3, 10, 20) + timedelta(
        minutes=15 * rng.randrange(n_steps), microseconds=rng.choice([0, 0, 0, 1])
    )


def posting_feed(rng: random.Random, accounts: int) -> list[tuple]:
    messages = [
        (
            message_id,
            _random_timestamp(rng, 40),
            *(
                None if rng.random() < 0.05 else value
                for value in _random_posting(rng, accounts, 100)
            ),
        )
        for message_id in range(300)
    ]
    return rng.sample(messages + messages[:60], 360)


def generate_run_log(rng: random.Random) -> list[tuple]:
    process_names = ["LOAD_a", "LOAD_a", "LOAD_b", "LOADED", FULL_LOAD]
    statuses = [
        "STARTED",
        "COMPLETED",
        "SUCCESS",
        "FAILED",
        "FAILED",
        "ERROR",
        "ok",
        "Ok",
    ]
    messages = [
        None,
        "",
        " padded ",
        'a "b", c',
        "two\nlines",
        "two\r\nlines\r",
        "back\\",
        '\\"',
        "null",
        "#1",
        "ё\t",
        '""',
    ]
    entries = [
        (
            rng.choice(process_names),
            rng.choice(statuses),
            rng.choice([None, 5, 70, 900]),
        )
        for _ in range(400)
    ]
    entries += [("LOAD_steady", "COMPLETED", 7)] * 6
    entries += [
        (f"P_FILL_ACCOUNT_BALANCE for {OPENING + timedelta(i % 9)}", "ok", 0)
        for i in range(30)
    ]
    log_rows = []
    for log_id, (process_name, status, rows_processed) in zip(
        rng.sample(range(10_000), len(entries)), entries
    ):
        start_time = _random_timestamp(rng, 60)
        end_time = rng.choice(
            [
                None,
                *(
                    start_time + timedelta(minutes=minutes)
                    for minutes in (-15, 0, 15, 15, 90)
                ),
            ]
        )
        log_rows.append(
            (
                log_id,
                process_name,
                start_time,
                end_time,
                status,
                rows_processed,
                rng.choice(messages),
            )
        )
    return log_rows


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    return {
        **generate_detail_tables(rng, accounts=40, postings=1500),
        "extract_lines": extract_lines(rng),
        "report_lines": report_lines(rng),
        "posting_feed": posting_feed(rng, accounts=12),
        "etl_logs": generate_run_log(rng),
        "office_report_lines": office_report_lines(rng),
    }
