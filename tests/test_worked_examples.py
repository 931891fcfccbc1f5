"""Test jobs against small, hand-calculated examples that cover their boundary conditions."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

import pytest

from ledgerhouse.catalog import JOBS
from ledgerhouse.functions.accounts import ASSET, LIABILITY
from ledgerhouse.sources.scratch import materialize
from tests.support import account, assert_rows_equal, write_input_tables

UNKNOWN_ACCOUNT_RK = 9


class Example(NamedTuple):
    """A job's input `tables` and its `expected` rows after filtering by `where` and selecting `columns`."""

    tables: dict[str, list[tuple]]
    expected: list[tuple]
    columns: str = "*"
    where: str = "true"


def day(month_and_day: str) -> str:
    return f"2018-{month_and_day}"


def at(time: str) -> str:
    return f"2018-01-01 {time}"


def posting_row(
    month_and_day: str,
    credit_account_rk: int,
    debit_account_rk: int,
    credit_amount,
    debit_amount,
) -> tuple:
    return (
        day(month_and_day),
        credit_account_rk,
        debit_account_rk,
        credit_amount,
        debit_amount,
    )


def opening(account_rk: int, amount, currency: int = 1) -> tuple:
    return "2017-12-31", account_rk, currency, amount


def lines(first_key: object, second_key: object, *texts: str) -> list[tuple]:
    return [
        (first_key, second_key, line_no, text)
        for line_no, text in enumerate(texts, start=1)
    ]


USD_ATTRIBUTES = {"currency": 2, "code": "840"}
MASTER_TABLES = {
    "md_ledger_account_s": [
        ("А", None, 3, None, None, 301, None, 30102, None, ASSET, "2017-01-01", None)
    ],
    "md_currency_d": [(1, "2017-01-01", None, "643", "RUB")],
}
SINGLE_DAY_TABLES = {
    "md_account_d": [
        account(1),
        account(2, LIABILITY, ledger="40702", **USD_ATTRIBUTES),
        account(3, currency=3, code="978"),
    ],
    "md_exchange_rate_d": [("2017-01-01", None, 2, 2, "840")],
    "ft_posting_f": [
        posting_row("01-09", 1, 1, 10, 11),
        posting_row("01-09", 1, 1, 10, "11.01"),
        posting_row("01-09", 2, 1, 5, 20),
        posting_row("01-09", 3, 1, 5, 20),
        posting_row("01-09", 1, 2, None, 1),
        posting_row("01-09", UNKNOWN_ACCOUNT_RK, 1, 1, 1),
    ],
}
# Account 1 has balances of 10, -5, 0 and -1, then closes and reopens on the last day. Account 2 moves to another ledger account.
QUARTER_TABLES = {
    **MASTER_TABLES,
    "md_account_d": [
        account(1, end=day("01-10")),
        account(1, start=day("03-31")),
        account(2, LIABILITY, ledger="40702", **USD_ATTRIBUTES),
        account(2, LIABILITY, start=day("03-01"), ledger="40703", **USD_ATTRIBUTES),
        account(3),
    ],
    "ft_balance_f": [opening(1, 10), opening(2, 3, currency=2)],
    "md_exchange_rate_d": [
        ("2017-01-01", day("01-30"), 2, 2, "840"),
        (day("01-31"), day("01-31"), 2, "2.005", "840"),
    ],
    "ft_posting_f": [
        posting_row("01-03", 1, UNKNOWN_ACCOUNT_RK, 15, 15),
        posting_row("01-05", UNKNOWN_ACCOUNT_RK, 1, 5, 5),
        posting_row("01-10", 1, UNKNOWN_ACCOUNT_RK, 1, 1),
        posting_row("02-14", 2, UNKNOWN_ACCOUNT_RK, None, None),
        posting_row("02-15", UNKNOWN_ACCOUNT_RK, 3, None, None),
    ],
}
LOAD_LOG_TABLES = {
    "etl_logs": [
        (1, "LOAD_a", at("10:00"), at("10:30"), "FAILED", None, "x"),
        (2, "LOAD_a", at("10:15"), at("11:00"), "ERROR", None, "y"),
        (5, "LOAD_a", at("11:00"), at("11:01"), "COMPLETED", 100, None),
        (7, "LOAD_a", at("12:00"), at("12:02"), "SUCCESS", 300, None),
        (8, "LOAD_a", at("13:00"), None, "STARTED", None, None),
        (9, "LOAD_a", at("13:00"), at("12:59"), "FAILED", None, "z"),
    ]
}

EXAMPLES = {
    "reversal_matching": Example(
        {
            "ft_posting_f": [
                posting_row("01-01", 1, 2, -10, -10),
                posting_row("01-02", 1, 2, 10, 10),
                posting_row("01-03", 1, 2, 10, 10),
                *[posting_row("01-03", 1, 2, -10, -10)] * 3,
                posting_row("01-04", 1, 2, 5, None),
                posting_row("01-05", 1, 2, -5, -5),
                posting_row("01-06", 2, 1, -5, None),
                posting_row("01-07", 1, 2, -5, None),
            ]
        },
        [(1, None), (3, 2), (3, 3), (3, None), (5, None), (6, None), (7, 4)],
        "day(oper_date); day(original_date)",
    ),
    "audit_sample": Example(
        {
            "md_account_d": [account(1)],
            "ft_posting_f": [
                posting_row("01-01", 1, 2, "999999.99", None),
                posting_row("01-02", 1, 2, "0.01", None),
                posting_row("01-03", 1, 2, 0, None),
                posting_row("01-03", UNKNOWN_ACCOUNT_RK, 1, 9_000_000, None),
                posting_row("01-04", 1, 2, 2_500_000, None),
                *[posting_row("01-05", 1, 2, 250_000, None)] * 2,
                *[posting_row("01-06", 1, 2, 6 * 10**14, None)] * 2,
            ],
        },
        [
            (2, 1_000_000, 1),
            (3, 3_500_000, 2),
            (5, 4_000_000, 1),
            (6, 600_000_004_000_000, 600_000_000),
            (7, 1_200_000_004_000_000, 600_000_000),
        ],
        "item_no; cumulative_rub; hits",
    ),
    "asset_balance_aging": Example(
        {
            "md_account_d": [account(1), account(2), account(3, LIABILITY), account(4)],
            "ft_balance_f": [opening(1, 100), opening(3, 5)],
            "ft_posting_f": [
                *(
                    posting_row(posting_day, UNKNOWN_ACCOUNT_RK, 1, None, 2**power)
                    for power, posting_day in enumerate(
                        ["03-24", "03-23", "03-01", "02-28", "01-30", "01-29"]
                    )
                ),
                posting_row("03-10", UNKNOWN_ACCOUNT_RK, 2, None, 10),
                posting_row("03-31", 2, 2, 7, 10),
            ],
        },
        [(1, 163, 1, 6, 24, 132), (2, 13, 10, 3, 0, 0)],
    ),
    "account_statements": Example(
        {
            "md_account_d": [
                account(1),
                account(2),
                account(2, LIABILITY, start="2019-01-01"),
            ],
            "ft_balance_f": [opening(1, 100)],
            "ft_posting_f": [
                ("2017-12-31", 1, 2, 9, 9),
                posting_row("01-02", 2, 1, 5, 6),
                posting_row("01-02", 1, 1, 1, "0.001"),
                posting_row("01-03", 2, UNKNOWN_ACCOUNT_RK, None, 4),
            ],
        },
        [
            (1, 1, day("01-02"), "credit", 1, 1, 99),
            (1, 2, day("01-02"), "debet", 1, "0.001", "99.001"),
            (1, 3, day("01-02"), "debet", 2, 6, "105.001"),
            (2, 1, day("01-02"), "credit", 1, 5, 5),
        ],
    ),
    "report_revision_diff": Example(
        {
            "report_lines": [
                *lines(1, 1, "ledger_account,turn_deb_rub", "a,1", "a,2", "b,", "c,5"),
                *lines(1, 2, "ledger_account,turn_deb_rub", "a,x"),
                *lines(1, 4, "turn_deb_rub,ledger_account", "3.0,a", "0E-8,b"),
                *lines(1, 5, "chapter"),
                *lines(2, 1, "turn_deb_rub", "1"),
            ]
        },
        [
            (4, 1, "b", None, 0),
            (4, 1, "c", 5, None),
            (5, 4, "a", 3, None),
            (5, 4, "b", 0, None),
        ],
        "revision; previous_revision; ledger_account; old_value; new_value",
    ),
    "report_control_check": Example(
        {
            "report_lines": lines(
                1,
                1,
                "characteristic,balance_out_rub,balance_out_total,turn_deb_val,turn_deb_total",
                f"{ASSET},1.05,1.05,1,1",
                f"{ASSET},1.06,1.06,1,1",
                f"{LIABILITY},1,1,1,1",
                "?,1,3,,",
            )
        },
        [
            (1, 1, 3, "movement", "0.06"),
            (1, 1, 4, "movement", 2),
            (1, 1, 5, "balance_out", 2),
        ],
    ),
    "report_continuity_check": Example(
        {
            "office_report_lines": lines(
                1,
                1,
                "from_date,to_date,ledger_account,balance_in_rub,balance_out_rub",
                "2017-01-01,2017-01-31,,99,5",
                "2017-01-01,2017-01-31,ended,,2",
                "2017-02-01,2017-02-28,,2,",
                "2017-02-01,2017-02-28,,3,",
                "2017-02-01,2017-02-28,begun,1e-8,7",
                "2017-04-01,2017-04-30,,1,1",
            )
        },
        [
            (2, "ended", "rub", 2, None, -2),
            (2, "begun", "rub", None, "1e-8", "1e-8"),
            (4, None, "no_previous_report", None, None, None),
        ],
        "month(from_date); ledger_account; rule; previous_closing; opening; gap",
    ),
    "delivery_conflicts": Example(
        {
            "extract_lines": [
                line
                for delivery, amount in enumerate(["5", "6", "5.0"], start=1)
                for line in lines(
                    delivery,
                    "ft_balance_f.csv",
                    "on_date;account_rk;currency_rk;balance_out",
                    f"31.12.2017;1;1;{amount}",
                    "31.12.2017;2;1;7",
                )
            ]
        },
        [("ft_balance_f", "2017-12-31", 1, 3, 2, 3)],
    ),
    "unmatched_posting_legs": Example(
        {
            "md_account_d": [account(1, start=day("01-02"), end=day("01-03"))],
            "ft_posting_f": [
                posting_row("01-01", 1, UNKNOWN_ACCOUNT_RK, 5, 6),
                posting_row("01-02", 1, 1, 7, 7),
                posting_row("01-03", 1, 1, 7, 7),
                posting_row("01-04", 1, UNKNOWN_ACCOUNT_RK, None, 1),
            ],
        },
        [
            (1, "not_valid", 2, 5, None, day("01-01"), day("01-04")),
            (
                UNKNOWN_ACCOUNT_RK,
                "unknown_account",
                2,
                None,
                7,
                day("01-01"),
                day("01-04"),
            ),
        ],
    ),
    "turnover_mart_reconciliation": Example(
        {
            "md_account_d": [
                account(1),
                account(2),
                account(2, start="2016-01-01"),
                account(3),
            ],
            "ft_posting_f": [
                posting_row("01-01", 1, 1, 0, 5),
                posting_row("01-01", 2, UNKNOWN_ACCOUNT_RK, 3, 4),
                posting_row("01-01", 3, 3, 1, None),
            ],
        },
        [
            (day("01-01"), 1, 0, 5, 0, "filtered"),
            (day("01-01"), 2, 3, None, 2, "repeated"),
            (day("01-01"), UNKNOWN_ACCOUNT_RK, None, 4, 0, "unknown_account"),
        ],
    ),
    "version_history_faults": Example(
        {
            "md_account_d": [
                account(1, start=day(f"01-{start:02}"), end=day(f"01-{end:02}"))
                for start, end in [(1, 10), (10, 12), (13, 14), (15, 1), (17, 20)]
            ],
            "md_exchange_rate_d": [
                (day("01-01"), None, 2, 1, None),
                (day("03-01"), None, 2, 1, None),
            ],
        },
        [
            ("md_account_d", 1, day("01-10"), day("01-12"), "overlap", None),
            ("md_account_d", 1, day("01-15"), day("01-01"), "inverted", None),
            ("md_account_d", 1, day("01-17"), day("01-20"), "gap", 2),
            ("md_exchange_rate_d", 2, day("03-01"), None, "overlap", None),
        ],
    ),
    "missing_rate_exposure": Example(
        {
            "md_account_d": [account(1), account(2, **USD_ATTRIBUTES)],
            "md_exchange_rate_d": [
                (day("01-01"), day("01-01"), 2, 1, None),
                (day("01-03"), None, 2, None, None),
            ],
            "ft_posting_f": [
                posting_row("01-01", 2, 1, 5, 5),
                posting_row("01-02", 2, 2, -3, 4),
                posting_row("01-03", 2, 2, 1, None),
            ],
        },
        [(2, day("01-02"), 2, 1, 7), (2, day("01-03"), 1, 1, 1)],
    ),
    "account_master_check": Example(
        {
            **MASTER_TABLES,
            "md_account_d": [
                account(1),
                account(2, LIABILITY, code="810"),
                account(3, "A", ledger="TMP01", currency=7),
            ],
        },
        [(2, "type_mismatch"), (2, "code_mismatch")]
        + [
            (3, "bad_number"),
            (3, "bad_type"),
            (3, "unknown_ledger"),
            (3, "unknown_currency"),
        ],
        "account_rk; rule",
    ),
    "duplicate_postings": Example(
        {
            "ft_posting_f": [
                *[posting_row("01-01", 1, 2, 5, None)] * 3,
                posting_row("01-01", 1, 2, 5, 0),
            ]
        },
        [(*posting_row("01-01", 1, 2, 5, None), 3, 10, None)],
    ),
    "snapshot_reconciliation": Example(
        {
            "md_account_d": [account(rk) for rk in (1, 2, 3)],
            "ft_balance_f": [
                *(opening(rk, 10) for rk in (1, 2, 3)),
                *(
                    (day("01-31"), rk, None, amount)
                    for rk, amount in enumerate(["10.009", "10.01", None, 1], start=1)
                ),
            ],
        },
        [
            (1, "0.009", "match"),
            (2, "0.01", "break"),
            (3, None, "not_reported"),
            (4, None, "not_computed"),
        ],
        "account_rk; difference; status",
    ),
    "accounts_on_date": Example(
        {
            **MASTER_TABLES,
            "md_account_d": [
                account(1, end=day("01-31")),
                account(1, start=day("01-31"), ledger="TMP01", **USD_ATTRIBUTES),
                account(2, end=day("01-30")),
            ],
        },
        [
            (1, "2017-01-01", False, "30102", ASSET, True, "А", "RUB"),
            (1, day("01-31"), True, "TMP01", ASSET, False, None, None),
        ],
    ),
    "daily_rate_calendar": Example(
        {
            "md_exchange_rate_d": [
                ("2017-01-01", day("01-02"), 2, 3, None),
                (day("01-01"), day("01-01"), 2, None, None),
                (day("01-04"), day("01-04"), 2, 0, None),
            ]
        },
        [(31, 3, False), (1, 1, True), (2, 3, False), (3, 1, True), (4, 0, False)],
        "day(on_date); rate; rate_missing",
        "on_date <= '2018-01-04'",
    ),
    "postings_in_roubles": Example(
        SINGLE_DAY_TABLES,
        [
            (1, 10, 11),
            (1, 10, "11.01"),
            (2, 10, 20),
            (3, 5, 20),
            (1, None, 2),
            (None, None, 1),
        ],
        "credit_currency_rk; credit_amount_rub; debet_amount_rub",
    ),
    "double_entry_check": Example(
        SINGLE_DAY_TABLES, [(day("01-09"), 6, 2, 3, 35, "65.01", "30.01")]
    ),
    "unbalanced_postings": Example(
        SINGLE_DAY_TABLES,
        [("1.01", "amounts_differ"), (10, "off_market_rate"), (15, "missing_rate")]
        + [(None, "missing_amount"), (None, "account_not_open")],
        "gap_rub; cause",
    ),
    "ledger_correspondence": Example(
        SINGLE_DAY_TABLES,
        [("30102", "30102", 3, "42.01", 25), ("30102", "40702", 1, 20, 10)]
        + [("40702", "30102", 1, 2, None), ("30102", None, 1, 1, None)],
        "* EXCEPT (month_start)",
    ),
    "top_accounts_by_turnover": Example(
        SINGLE_DAY_TABLES,
        [
            ("30102", 1, 1, "83.01", 0.943),
            ("30102", 2, 3, 5, 0.057),
            ("40702", 1, 2, 12, 1),
        ],
        "ledger_account; place; account_rk; gross_rub; round(share, 3)",
    ),
    "average_daily_balances": Example(
        QUARTER_TABLES,
        [
            (1, day("01-01"), 10, "0.9", "0.9", -5, 10),
            (1, day("03-01"), 1, -1, -1, -1, -1),
        ],
        where="account_rk = 1",
    ),
    "negative_balance_spells": Example(
        QUARTER_TABLES,
        [
            (1, day("01-03"), day("01-04"), 2, -5, day("01-03"), False),
            (1, day("01-10"), day("01-10"), 1, -1, day("01-10"), False),
            (1, day("03-31"), day("03-31"), 1, -1, day("03-31"), True),
        ],
    ),
    "currency_revaluation": Example(
        QUARTER_TABLES,
        [
            (day("01-31"), 2, 2, 3, "2.005", 6, "6.02", "0.02"),
            (day("02-28"), 2, 2, 3, None, 6, None, None),
            (day("03-31"), 2, 2, 3, None, 6, None, None),
        ],
    ),
    "currency_position": Example(
        QUARTER_TABLES,
        [(1, "RUB", -5, 0, -5, -5), (2, None, 0, 3, -3, -6)],
        "* EXCEPT (on_date)",
        "on_date = '2018-01-03'",
    ),
    "dormant_accounts": Example(
        QUARTER_TABLES, [(1, day("01-10"), 80, -1, -1), (2, day("02-14"), 45, 3, 6)]
    ),
    "daily_trial_balance": Example(
        QUARTER_TABLES,
        [(3, 10, 0, 15, -5), (4, -5, 0, 0, -5), (5, -5, 5, 0, 0)],
        "day(on_date); balance_in; turn_deb; turn_cre; balance_out",
        "ledger_account = '30102' AND on_date BETWEEN '2018-01-03' AND '2018-01-05'",
    ),
    "trial_balance_rollup": Example(
        QUARTER_TABLES,
        [
            (*level, 10, 5, 16, 0)
            for level in [
                ("total", None, None, None),
                ("chapter", "А", None, None),
                ("section", "А", 3, None),
                ("ledger1", "А", 3, 301),
            ]
        ],
        "* EXCEPT (from_date, characteristic)",
        f"month(from_date) = 1 AND characteristic = '{ASSET}'",
    ),
    "unposted_balance_moves": Example(
        QUARTER_TABLES,
        [
            (day("01-11"), 1, "closed", "30102", ASSET, None, None, -1),
            (day("03-31"), 1, "reopened", None, None, "30102", ASSET, -1),
            (
                day("03-01"),
                2,
                "reclassified",
                "40702",
                LIABILITY,
                "40703",
                LIABILITY,
                6,
            ),
        ],
    ),
    "form_101_control_check": Example(
        # Account 3 accumulates a rounding error of 0.08 over twenty days, which is within tolerance.
        QUARTER_TABLES
        | {
            "ft_posting_f": QUARTER_TABLES["ft_posting_f"]
            + [posting_row(f"01-{n}", 8, 3, 0, "0.004") for n in range(11, 31)]
        },
        [
            (1, "30102", "0.92", 1, "-0.08", "0.115", False),
            (3, "30102", -1, -1, 0, 0, False),
            (3, "40702", -6, -6, 0, 0, False),
            (3, "40703", 6, 6, 0, 0, False),
        ],
        "month(from_date); * EXCEPT (from_date, characteristic)",
    ),
    "form_101_misstatement": Example(
        {
            "md_account_d": [
                account(1, end=day("01-15")),
                account(1, start=day("01-16")),
            ],
            "ft_balance_f": [opening(1, 0)],
            "ft_posting_f": [posting_row("01-09", UNKNOWN_ACCOUNT_RK, 1, 10, 10)],
        },
        [
            (day("01-01"), "30102", "turn_deb", 40, 10, 30),
            (day("01-01"), "30102", "balance_out", 20, 10, 10),
        ],
    ),
    "unusual_turnover_days": Example(
        {
            "md_account_d": [account(1), account(2)],
            "ft_posting_f": [
                *(posting_row(f"01-0{n}", 1, 2, n, n) for n in range(1, 9)),
                posting_row("01-29", 1, 2, "80.01", 80),
            ],
        },
        [(day("01-29"), 1, "80.01", 8, 4)],
    ),
    "money_flow_rank": Example(
        {
            "md_account_d": [account(1), account(2), account(3)],
            "ft_posting_f": [
                posting_row("01-01", 2, 1, 5, 5),
                posting_row("01-01", 3, 3, 5, 5),
                posting_row("01-01", 1, 2, 0, 5),
            ],
        },
        # The source account's PageRank score converges to the fixed point s = 0.075 + 0.85 * (1 - s) / 2.
        [(1, 0.350877), (2, 0.649123)],
        "account_rk; round(score, 6)",
    ),
    "circular_postings": Example(
        {
            "ft_posting_f": [
                *(
                    posting_row("01-01", dst, src, 5, None)
                    for src, dst in [(1, 3), (1, 3), (3, 2), (2, 1)]
                ),
                *(
                    posting_row("01-01", dst, src, 5, None)
                    for src, dst in [(1, 2), (2, 3)]
                ),
                posting_row("01-01", 1, 3, 6, None),
                posting_row("01-02", 1, 3, 5, None),
            ]
        },
        [(day("01-01"), 5, 1, 3, 2)],
    ),
    "run_log_report": Example(
        LOAD_LOG_TABLES,
        [(1, "FAILED", -60), (2, "STARTED", None), (3, "SUCCESS", 120)]
        + [(4, "COMPLETED", 60), (5, "ERROR", 2700), (6, "FAILED", 1800)],
        "row_no; status; duration_us / 1e6",
    ),
    "run_log_history": Example(
        LOAD_LOG_TABLES,
        [(1, 1), (2, 2), (3, 5), (4, 7), (5, 8), (6, 9)],
        "row_no; log_id",
    ),
    "run_failure_streaks": Example(
        LOAD_LOG_TABLES,
        [
            ("LOAD_a", at("10:00"), at("10:15"), 2, "y", at("11:00")),
            ("LOAD_a", at("13:00"), at("13:00"), 1, "z", None),
        ],
    ),
    "overlapping_loads": Example(
        LOAD_LOG_TABLES, [(1, 1), (2, 1)], "log_id; other_loads"
    ),
    "load_duration_model": Example(
        LOAD_LOG_TABLES,
        [(2, 30, 0.3, 1)],
        "runs; round(fixed_seconds, 9); round(seconds_per_row, 9); round(r_squared, 9)",
    ),
    "stale_balance_days": Example(
        {
            "etl_logs": [
                (
                    log_id,
                    f"P_FILL_ACCOUNT_BALANCE for {balance_date}",
                    at(start_time),
                    None,
                    status,
                    None,
                    None,
                )
                for log_id, (balance_date, start_time, status) in enumerate(
                    [
                        ("2017-12-31", "10:00", "ok"),
                        *[(day("01-01"), "10:00", "ok")] * 2,
                        (day("01-02"), "09:59", "ok"),
                        (day("01-03"), "11:00", "FAILED"),
                        (day("01-04"), "11:00", "ok"),
                    ]
                )
            ]
        },
        [(31, 1, "built", False), (1, 1, "built", False), (2, 1, "stale", True)]
        + [(3, 0, "missing", True), (4, 1, "built", True)],
        "day(on_date); builds; state; must_rerun",
        "on_date <= '2018-01-04'",
    ),
}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Run the selected examples in a thread pool and yield their futures, keyed by job name."""
    job_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]
    input_root = tmp_path_factory.mktemp("examples")

    def run_example(name: str):
        tables, _, columns, where = EXAMPLES[name]
        result_df = JOBS[name](spark, write_input_tables(input_root / name, **tables))
        return materialize(result_df).filter(where).selectExpr(*columns.split("; "))

    pool = ThreadPoolExecutor(4)
    yield {name: pool.submit(run_example, name) for name in job_names}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXAMPLES)
def test_job_returns_expected_rows(results, name):
    assert_rows_equal(results[name].result(), EXAMPLES[name].expected)
