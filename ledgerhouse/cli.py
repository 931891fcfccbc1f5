"""Run the warehouse from the command line. The exit status is 1 if the data is rejected, and 2 for usage errors."""

from __future__ import annotations

import inspect
import sys
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from datetime import date
from decimal import Decimal

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from ledgerhouse.catalog import JOBS, TABLES, VIEWS
from ledgerhouse.errors import DataError, ImportRefused
from ledgerhouse.exchange.consolidation import consolidate
from ledgerhouse.exchange.report_edits import EDITS_PER_FILE, SEED, edit_and_reload
from ledgerhouse.exchange.report_import import (
    append_reports,
    raise_on_rejection,
    reload_reports,
)
from ledgerhouse.exchange.transfers import csv_round_trip
from ledgerhouse.ingest.appending import append_deliveries
from ledgerhouse.ingest.loading import raise_on_failure, refresh_warehouse
from ledgerhouse.ingest.merging import merge_deliveries
from ledgerhouse.marts.balances import BLOCKED_ACCOUNTS, build_balances
from ledgerhouse.marts.corrected_balances import build_corrected_balances
from ledgerhouse.marts.trial_balance import build_corrected_form_101, build_form_101
from ledgerhouse.marts.turnover import build_corrected_turnover, build_turnover
from ledgerhouse.periods import OPENING_DATE, Period
from ledgerhouse.plans.deliveries import report_deliveries
from ledgerhouse.plans.late_postings import (
    feed_postings,
    rebuild_affected_days,
    restate_corrected_balances,
)
from ledgerhouse.plans.period_close import close_period
from ledgerhouse.schemas import DETAIL_TABLES, POSTINGS, POSTING_FEED, TableSpec
from ledgerhouse.session import create_session
from ledgerhouse.sources.books import Books, Conventions
from ledgerhouse.sources.csv_files import export_csv, import_csv
from ledgerhouse.sources.database import CONNECTIONS, Database
from ledgerhouse.sources.inputs import read_input
from ledgerhouse.sources.text_files import OFFICE_LINES, read_landing, read_reports
from ledgerhouse.sources.updates import compact
from ledgerhouse.sources.warehouse import Warehouse
from ledgerhouse.streaming import bursts, feed, live_marts, runs
from ledgerhouse.streaming.runner import await_all, read_stream


def _table(name: str) -> TableSpec:
    if name not in TABLES:
        raise ArgumentTypeError(f"no table {name}; `list` shows their names")
    return TABLES[name]


def _readable(name: str) -> Callable[[Warehouse], DataFrame]:
    if name in VIEWS:
        return VIEWS[name]
    spec = _table(name)
    return lambda warehouse: warehouse.table(spec).read()


def _texts(listed: str) -> tuple[str, ...]:
    return tuple(listed.split(","))


_EXTRACT_SPECS = {spec.name: spec for spec in DETAIL_TABLES}
_ARGUMENT_PARSERS = {date: date.fromisoformat, Period: Period.parse, tuple: _texts} | {
    arg_type: arg_type for arg_type in (int, float, Decimal, str)
}
_DATE_OPTION = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
_OPTIONS = {
    "job": {"choices": JOBS, "metavar": "JOB"},
    "table": {"type": _table, "help": "a stored table, such as dm/dm_f101_round_f"},
    "read": {
        "type": _readable,
        "metavar": "table",
        "help": "a stored table or a view, such as logs/etl_logs",
    },
    "--warehouse": {"required": True, "help": "the warehouse folder"},
    "--input": {"required": True, "help": "the folder or file to read"},
    "--output": {"required": True, "help": "the folder to write"},
    "--save": {
        "metavar": "FOLDER",
        "help": "write the result to this new folder as Parquet instead of showing it",
    },
    "--set": {
        "action": "append",
        "default": [],
        "metavar": "NAME=VALUE",
        "help": "an argument of the job",
    },
    "--only": {"choices": _EXTRACT_SPECS, "help": "load this table alone"},
    "--separately": {
        "action": "store_true",
        "help": "load each delivery as a ledger of its own, under deliveries/",
    },
    "--skip-failed": {
        "action": "store_true",
        "help": "load the other deliveries' files even if one delivery's fails",
    },
    "--quoted-breaks": {"action": "store_true", "help": "let a quoted cell span lines"},
    "--books": {
        "metavar": "FOLDER",
        "help": "take the detail tables from Parquet here, not from the warehouse",
    },
    "--rouble-codes": {
        "type": _texts,
        "default": Conventions.rouble_codes,
        "metavar": "CODE,...",
    },
    "--default-rate": {
        "type": Decimal,
        "default": Conventions.default_rate,
        "help": "stands in for a missing rate",
    },
    "--from": {**_DATE_OPTION, "dest": "first", "required": True},
    "--to": {
        **_DATE_OPTION,
        "dest": "last",
        "help": "the last day, if it is not the first",
    },
    "--opening-date": {
        **_DATE_OPTION,
        "default": OPENING_DATE,
        "help": "the day whose snapshot opens the books",
    },
    "--report-date": {
        **_DATE_OPTION,
        "required": True,
        "help": "the first day after the reported month",
    },
    "--closed-day": {
        **_DATE_OPTION,
        "required": True,
        "help": "the last day of the corrected balance mart",
    },
    "--corrected": {
        "action": "store_true",
        "help": "build the corrected mart instead of the standard one",
    },
    "--strict": {
        "action": "store_true",
        "help": "stop, before writing balances, at a blocked account",
    },
    "--replace": {
        "action": "store_true",
        "help": "replace the stored rows instead of adding to them",
    },
    "--edits": {
        "type": int,
        "default": EDITS_PER_FILE,
        "help": "cells to change per file",
    },
    "--seed": {"type": int, "default": SEED},
    "--url": {"required": True, "help": "the JDBC address of the database"},
    "--into": {"required": True, "help": "the database table"},
    "--connections": {
        "type": int,
        "default": CONNECTIONS,
        "help": "tasks that may talk to the database at once",
    },
    "--every": {
        "metavar": "INTERVAL",
        "help": "keep running at this pace, such as '1 minute', instead of stopping",
    },
}
_BOOKS_OPTIONS = ("--warehouse", "--books", "--rouble-codes", "--default-rate")
_COMMANDS: dict[str, tuple[Callable[[Call], None], Sequence[str]]] = {}


class Call(Namespace):
    """Parsed command-line arguments, with accessors for the session, warehouse and inputs they specify."""

    @property
    def spark(self) -> SparkSession:
        return create_session(self.master)

    @property
    def store(self) -> Warehouse:
        return Warehouse(self.spark, self.warehouse)

    @property
    def ledger(self) -> Books:
        books = (
            Books.from_folder(self.spark, self.books)
            if self.books
            else Books.from_warehouse(self.store)
        )
        return books.under(Conventions(self.rouble_codes, self.default_rate))

    @property
    def extracts(self) -> DataFrame:
        return read_landing(self.spark, self.input, self.quoted_breaks)

    @property
    def period(self) -> Period:
        return Period(self.first, self.last or self.first)

    def hand_over(self, result: DataFrame) -> None:
        if self.save:
            result.write.parquet(self.save)
        else:
            result.show(truncate=False)


def _command(name: str, *options: str) -> Callable:
    def register(action: Callable[[Call], None]) -> Callable[[Call], None]:
        _COMMANDS[name] = (action, options)
        return action

    return register


def _warn_of_blocked_accounts(call: Call) -> None:
    blocked_count = (
        call.store.table(BLOCKED_ACCOUNTS)
        .read(call.period.days)
        .select("account_rk")
        .distinct()
        .count()
    )
    if blocked_count:
        print(
            f"ledgerhouse: {blocked_count} blocked account(s) left out; see logs/{BLOCKED_ACCOUNTS.name}",
            file=sys.stderr,
        )


@_command(
    "load",
    "--input",
    "--warehouse",
    "--only",
    "--separately",
    "--skip-failed",
    "--quoted-breaks",
)
def _load(call: Call) -> None:
    """Refresh the six detail tables from the CSV extracts in a landing folder."""
    options = {
        "separately": call.separately,
        "skip_failed": call.skip_failed,
        "quoted_breaks": call.quoted_breaks,
    }
    outcomes = refresh_warehouse(
        call.spark, call.input, call.warehouse, _EXTRACT_SPECS.get(call.only), **options
    )
    outcomes.groupBy("table_name").sum("rows_loaded", "rows_rejected").orderBy(
        "table_name"
    ).show()


@_command("merge", "--input", "--warehouse", "--quoted-breaks")
def _merge(call: Call) -> None:
    """Merge a landing folder's snapshots and account versions into the detail tables by key."""
    raise_on_failure(merge_deliveries(call.extracts, call.store))


@_command("append", "table", "--input", "--warehouse", "--quoted-breaks")
def _append(call: Call) -> None:
    """Append each delivery's file to a detail table or its copy, rejecting files that violate a constraint."""
    extract_spec = _EXTRACT_SPECS.get(call.table.name.removesuffix("_v2"))
    if extract_spec is None or extract_spec.columns != call.table.columns:
        raise ValueError(f"{call.table.name} is not loaded from extracts")
    outcomes = append_deliveries(call.extracts, call.store, extract_spec, call.table)
    if rejected_count := outcomes.filter("status != 'accepted'").count():
        raise ImportRefused(
            f"{rejected_count} file(s) were refused and any others taken; logs/refused_imports says why"
        )


@_command("turnover", *_BOOKS_OPTIONS, "--from", "--to", "--corrected")
def _turnover(call: Call) -> None:
    """Rebuild a day or a range of days of the turnover mart."""
    (build_corrected_turnover if call.corrected else build_turnover)(
        call.ledger, call.store, call.period.days
    )


@_command(
    "balances",
    *_BOOKS_OPTIONS,
    "--from",
    "--to",
    "--opening-date",
    "--corrected",
    "--strict",
)
def _balances(call: Call) -> None:
    """Rebuild a day or a range of days of the balance mart."""
    if call.corrected:
        build_corrected_balances(
            call.ledger, call.store, call.period, opening_date=call.opening_date
        )
    else:
        build_balances(
            call.ledger,
            call.store,
            call.period,
            opening_date=call.opening_date,
            strict=call.strict,
        )
        _warn_of_blocked_accounts(call)


@_command("form-101", *_BOOKS_OPTIONS, "--report-date", "--opening-date", "--corrected")
def _form_101(call: Call) -> None:
    """Rebuild the trial balance of the month before the report date."""
    if call.corrected:
        build_corrected_form_101(
            call.ledger, call.store, [call.report_date], opening_date=call.opening_date
        )
    else:
        build_form_101(call.ledger, call.store, [call.report_date])


@_command("close", *_BOOKS_OPTIONS, "--from", "--to", "--opening-date", "--strict")
def _close(call: Call) -> None:
    """Build the missing or stale parts of the standard marts and reports. Rerun to resume."""
    close_period(
        call.ledger,
        call.store,
        call.period,
        opening_date=call.opening_date,
        strict=call.strict,
    )
    _warn_of_blocked_accounts(call)


@_command("report-deliveries", "--input", "--warehouse", "--report-date")
def _report_deliveries(call: Call) -> None:
    """Load a landing folder, and build the marts and the trial balance for each successfully loaded delivery."""
    raise_on_failure(report_deliveries(call.input, call.store, call.report_date))


@_command("late-turnover", *_BOOKS_OPTIONS, "--input")
def _late_turnover(call: Call) -> None:
    """Rebuild the standard turnover mart for the days affected by the posting feed."""
    rebuild_affected_days(
        call.ledger,
        call.store,
        feed_postings(read_input(call.spark, call.input, POSTING_FEED)),
    )


@_command("restate", *_BOOKS_OPTIONS, "--input", "--from", "--to")
def _restate(call: Call) -> None:
    """Restate a period of the corrected balance mart with the feed's backdated postings."""
    late_postings = feed_postings(read_input(call.spark, call.input, POSTING_FEED))
    restate_corrected_balances(call.ledger, call.store, late_postings, call.period)


@_command("show", "read", "--warehouse", "--save")
def _show(call: Call) -> None:
    """Show a stored table, or save it as plain Parquet."""
    call.hand_over(call.read(call.store))


@_command("truncate", "table", "--warehouse")
def _truncate(call: Call) -> None:
    """Truncate a table and log the operation."""
    call.store.truncate(call.table)


@_command("compact", "table", "--warehouse")
def _compact(call: Call) -> None:
    """Compact a table's small writes into one, and print the paths that are no longer used."""
    table = call.store.table(call.table)
    compact(table)
    print(*table.unused_paths(), sep="\n")


@_command("export", "read", "--warehouse", "--output")
def _export(call: Call) -> None:
    """Export a table as CSV, and print the output folder."""
    print(export_csv(call.read(call.store), call.output))


@_command("import", "table", "--warehouse", "--input", "--replace")
def _import(call: Call) -> None:
    """Import CSV into a table, rejecting the whole import if any cell is invalid."""
    import_csv(call.input, call.store.table(call.table), replace=call.replace)


@_command("round-trip", "table", "--warehouse", "--output")
def _round_trip(call: Call) -> None:
    """Export a table as CSV and import it into its truncated copy, <table>_v2."""
    csv_round_trip(
        call.store.table(call.table).read(), call.table, call.store, call.output
    )


@_command("import-reports", "--input", "--warehouse", "--replace")
def _import_reports(call: Call) -> None:
    """Import the valid report files from an inbox."""
    import_fn = reload_reports if call.replace else append_reports
    raise_on_rejection(import_fn(read_reports(call.spark, call.input), call.store))


@_command("consolidate", "--input", "--warehouse")
def _consolidate(call: Call) -> None:
    """Import the offices' trial balance files, and rebuild the consolidated report for the affected months."""
    if rejected_count := consolidate(
        read_reports(call.spark, call.input, OFFICE_LINES), call.store
    ).count():
        raise ImportRefused(
            f"{rejected_count} file(s) were refused and any others taken; logs/office_filings says why"
        )


@_command(
    "edit-reports", "--input", "--output", "--warehouse", "--edits", "--seed", "--save"
)
def _edit_reports(call: Call) -> None:
    """Write randomly edited copies of report files, reload from those, and show the edits."""
    call.hand_over(
        edit_and_reload(call.input, call.output, call.store, call.edits, call.seed)
    )


@_command("to-database", "read", "--warehouse", "--url", "--into", "--connections")
def _to_database(call: Call) -> None:
    """Overwrite a database table with the contents of a stored table."""
    Database(call.spark, call.url, max_connections=call.connections).replace_table(
        call.into, call.read(call.store)
    )


@_command("follow-feed", "--input", "--warehouse", "--every")
def _follow_feed(call: Call) -> None:
    """Ingest the posting feed, and update its lateness metrics and debit bursts."""
    warehouse = call.store
    landing_queries = feed.start_landing(
        read_stream(call.spark, call.input, POSTING_FEED), warehouse, call.every
    )
    if not call.every:
        await_all(*landing_queries)
    stream_args = (feed.read_landed_stream(warehouse), warehouse, call.every)
    await_all(
        *landing_queries,
        feed.start_lateness(*stream_args),
        bursts.start_bursts(*stream_args),
    )


@_command("follow-turnover", *_BOOKS_OPTIONS, "--input", "--every")
def _follow_turnover(call: Call) -> None:
    """Update the corrected turnover mart as posting files arrive."""
    await_all(
        live_marts.start_turnover(
            read_stream(call.spark, call.input, POSTINGS),
            call.ledger,
            call.store,
            call.every,
        )
    )


@_command("follow-balances", *_BOOKS_OPTIONS, "--input", "--closed-day", "--every")
def _follow_balances(call: Call) -> None:
    """Maintain live balances from the last closed day and the posting feed."""
    messages = read_stream(call.spark, call.input, POSTING_FEED)
    await_all(
        live_marts.start_live_balances(
            messages, call.ledger, call.store, call.closed_day, call.every
        )
    )


@_command("follow-runs", "--warehouse", "--every")
def _follow_runs(call: Call) -> None:
    """Update the run state table from the warehouse's run log."""
    await_all(runs.start_run_monitor(call.store.log.stream(), call.store, call.every))


def _parse_job_arguments(
    job: Callable, assignments: Sequence[str]
) -> dict[str, object]:
    """Parse `name=value` strings into keyword arguments, converting each to the type of the parameter's default."""
    parameters = inspect.signature(job).parameters.values()
    parsers = {
        param.name: _ARGUMENT_PARSERS[type(param.default)]
        for param in parameters
        if type(param.default) in _ARGUMENT_PARSERS
    }
    kwargs = {}
    for assignment in assignments:
        name, _, raw_value = assignment.partition("=")
        if name not in parsers:
            raise ValueError(
                f"{job.__name__} has no argument {name}; it has: {', '.join(parsers) or 'none'}"
            )
        try:
            kwargs[name] = parsers[name](raw_value)
        except (ValueError, ArithmeticError) as error:
            raise ValueError(f"cannot read {raw_value!r} as {name}") from error
    return kwargs


@_command("run", "job", "--input", "--set", "--save")
def _run(call: Call) -> None:
    """Run a job by name on an input folder, and show or save its result."""
    job = JOBS[call.job]
    kwargs = _parse_job_arguments(job, call.set)
    call.hand_over(job(call.spark, call.input, **kwargs))


@_command("list")
def _list(_: Call) -> None:
    """List the jobs and the stored tables."""
    for name, job in JOBS.items():
        print(f"{name:32}{inspect.getdoc(job).splitlines()[0]}")
    print(
        "\nTables, each with a copy <table>_v2:",
        *(name for name in TABLES if not name.endswith("_v2")),
        sep="\n",
    )
    print("\nViews:", *VIEWS, sep="\n")


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="ledgerhouse", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (action, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    call = _build_parser().parse_args(argv, Call())
    try:
        call.action(call)
    except (DataError, ValueError) as error:
        print(f"ledgerhouse: {error}", file=sys.stderr)
        return 1 if isinstance(error, DataError) else 2
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "PATH_ALREADY_EXISTS"):
            raise
        print(f"ledgerhouse: {error.getMessage()}", file=sys.stderr)
        return 2
    return 0
