"""Table schemas. `debet` (debit) and `cource` (rate) are the source system's spellings."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

MONEY = "decimal(23,8)"
# Higher precision for bank-wide totals.
WIDE_MONEY = "decimal(38,8)"
RATE = "decimal(14,8)"
BUCKETS = 16


@dataclass(frozen=True)
class TableSpec:
    """A table's schema, partitioning and constraints.

    layer: the warehouse directory that holds the table: `ds` (detail), `dm` (marts) or `logs`.
    columns: mapping of column name to SQL type, in column order.
    key: the primary key columns; empty if duplicates are allowed.
    day_column: the date column that partitions the stored table.
    bucket_column: the ID column to bucket by (modulo `BUCKETS`) when there is no `day_column`, so that updates
        rewrite only the affected buckets.
    required: the non-nullable columns.
    max_lengths: maximum lengths of string columns, in characters.
    unloaded: columns that are absent from source extracts and remain null.
    """

    layer: str
    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...] = ()
    day_column: str | None = None
    bucket_column: str | None = None
    required: tuple[str, ...] = ()
    max_lengths: Mapping[str, int] = field(default_factory=dict)
    unloaded: tuple[str, ...] = ()

    @property
    def loaded_columns(self) -> dict[str, str]:
        return {
            name: data_type
            for name, data_type in self.columns.items()
            if name not in self.unloaded
        }

    @property
    def partitioning(self) -> dict[str, str]:
        """The partition column mapped to its SQL expression; empty for an unpartitioned table."""
        if self.day_column:
            return {self.day_column: self.day_column}
        return (
            {"bucket": f"pmod({self.bucket_column}, {BUCKETS})"}
            if self.bucket_column
            else {}
        )


def ddl(columns: Mapping[str, str]) -> str:
    """Format the columns as a DDL schema string."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())


SNAPSHOTS = TableSpec(
    "ds",
    "ft_balance_f",
    {
        "on_date": "date",
        "account_rk": "bigint",
        "currency_rk": "bigint",
        "balance_out": MONEY,
    },
    key=("on_date", "account_rk"),
    day_column="on_date",
    required=("on_date", "account_rk"),
)

POSTINGS = TableSpec(
    "ds",
    "ft_posting_f",
    {
        "oper_date": "date",
        "credit_account_rk": "bigint",
        "debet_account_rk": "bigint",
        "credit_amount": MONEY,
        "debet_amount": MONEY,
    },
    day_column="oper_date",
    required=("oper_date", "credit_account_rk", "debet_account_rk"),
)

_ACCOUNT_COLUMNS = {
    "data_actual_date": "date",
    "data_actual_end_date": "date",
    "account_rk": "bigint",
    "account_number": "string",
    "char_type": "string",
    "currency_rk": "bigint",
    "currency_code": "string",
}
ACCOUNTS = TableSpec(
    "ds",
    "md_account_d",
    _ACCOUNT_COLUMNS,
    key=("data_actual_date", "account_rk"),
    required=tuple(_ACCOUNT_COLUMNS),
    max_lengths={"account_number": 20, "char_type": 1, "currency_code": 3},
)

CURRENCIES = TableSpec(
    "ds",
    "md_currency_d",
    {
        "currency_rk": "bigint",
        "data_actual_date": "date",
        "data_actual_end_date": "date",
        "currency_code": "string",
        "code_iso_char": "string",
    },
    key=("currency_rk", "data_actual_date"),
    required=("currency_rk", "data_actual_date"),
    max_lengths={"currency_code": 3, "code_iso_char": 3},
)

RATES = TableSpec(
    "ds",
    "md_exchange_rate_d",
    {
        "data_actual_date": "date",
        "data_actual_end_date": "date",
        "currency_rk": "bigint",
        "reduced_cource": RATE,
        "code_iso_num": "string",
    },
    key=("data_actual_date", "currency_rk"),
    required=("data_actual_date", "currency_rk"),
    max_lengths={"code_iso_num": 3},
)

# Chart of accounts columns that exist in the stored table but not in the source extract.
_CHART_FLAGS = {
    "is_resident": "int",
    "is_reserve": "int",
    "is_reserved": "int",
    "is_loan": "int",
    "is_reserved_assets": "int",
    "is_overdue": "int",
    "is_interest": "int",
    "pair_account": "string",
}
_CHART_TERMS = {
    "is_rub_only": "int",
    "min_term": "string",
    "min_term_measure": "string",
    "max_term": "string",
    "max_term_measure": "string",
    "ledger_acc_full_name_translit": "string",
    "is_revaluation": "int",
    "is_correct": "int",
}
CHART = TableSpec(
    "ds",
    "md_ledger_account_s",
    {
        "chapter": "string",
        "chapter_name": "string",
        "section_number": "int",
        "section_name": "string",
        "subsection_name": "string",
        "ledger1_account": "int",
        "ledger1_account_name": "string",
        "ledger_account": "bigint",
        "ledger_account_name": "string",
        "characteristic": "string",
        **_CHART_FLAGS,
        "start_date": "date",
        "end_date": "date",
        **_CHART_TERMS,
    },
    key=("ledger_account", "start_date"),
    required=("ledger_account", "start_date"),
    max_lengths={
        "chapter": 1,
        "chapter_name": 16,
        "section_name": 22,
        "subsection_name": 21,
        "ledger1_account_name": 47,
        "ledger_account_name": 153,
        "characteristic": 1,
    },
    unloaded=(*_CHART_FLAGS, *_CHART_TERMS),
)

# The six detail tables, in load order.
DETAIL_TABLES = (SNAPSHOTS, POSTINGS, ACCOUNTS, CURRENCIES, RATES, CHART)

TURNOVER_MART = TableSpec(
    "dm",
    "dm_account_turnover_f",
    {
        "on_date": "date",
        "account_rk": "bigint",
        "credit_amount": MONEY,
        "credit_amount_rub": MONEY,
        "debet_amount": MONEY,
        "debet_amount_rub": MONEY,
    },
    day_column="on_date",
)

BALANCE_MART = TableSpec(
    "dm",
    "dm_account_balance_f",
    {
        "on_date": "date",
        "account_rk": "bigint",
        "balance_out": MONEY,
        "balance_out_rub": MONEY,
    },
    day_column="on_date",
)

REPORT_LABELS = {
    "from_date": "date",
    "to_date": "date",
    "chapter": "string",
    "ledger_account": "string",
    "characteristic": "string",
}
# Each figure is reported for rouble accounts (_rub), other accounts (_val) and all (_total), always in roubles.
REPORT_FIGURES = ("balance_in", "turn_deb", "turn_cre", "balance_out")
REPORT_MEASURES = tuple(
    f"{figure}_{suffix}"
    for figure in REPORT_FIGURES
    for suffix in ("rub", "val", "total")
)
FORM_101 = TableSpec(
    "dm",
    "dm_f101_round_f",
    {**REPORT_LABELS, **dict.fromkeys(REPORT_MEASURES, MONEY)},
    day_column="from_date",
)

POSTING_FEED = TableSpec(
    "ds",
    "posting_feed",
    {"message_id": "bigint", "booked_at": "timestamp_ntz", **POSTINGS.columns},
    required=("message_id", "booked_at"),
)

RUN_LOG = TableSpec(
    "logs",
    "etl_logs",
    {
        "log_id": "bigint",
        "process_name": "string",
        "start_time": "timestamp_ntz",
        "end_time": "timestamp_ntz",
        "status": "string",
        "rows_processed": "bigint",
        "error_message": "string",
    },
    key=("log_id",),
    required=("log_id", "process_name", "start_time", "status"),
)

DELIVERIES = "deliveries"


def per_delivery(spec: TableSpec) -> TableSpec:
    """Return the variant of `spec` that stores rows per delivery. Detail tables also keep the source line number."""
    lineage = (
        {"delivery_id": "bigint", "line_no": "bigint"}
        if spec in DETAIL_TABLES
        else {"delivery_id": "bigint"}
    )
    key = ("delivery_id", *spec.key) if spec.key else ()
    layout = {
        "layer": f"{DELIVERIES}/{spec.layer}",
        "day_column": None,
        "bucket_column": "delivery_id",
    }
    return replace(spec, columns={**lineage, **spec.columns}, key=key, **layout)


def make_copy_spec(spec: TableSpec) -> TableSpec:
    """Return a copy of `spec` named `<name>_v2`, the target table for importing edited exports."""
    return replace(spec, name=f"{spec.name}_v2")
