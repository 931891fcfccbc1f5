"""The corrected balance mart: exactly one closing balance per account and day on which it is open.

An account is open when its effective version has a valid type. One that opens late starts from zero, and one
with a gap in its history resumes from its last balance; turnover on days without a balance is ignored.

Most consumers don't need a row for every idle day, so balances are first computed as *intervals*: date ranges
from `on_date` to `last_day` during which neither the balance nor the account version changes.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, max_by

from ledgerhouse.functions.accounts import HAS_VALID_TYPE, IS_ASSET, balance_change
from ledgerhouse.functions.money import expand_currency_templates
from ledgerhouse.marts.balances import fill_idle_days, convert_snapshot_to_roubles
from ledgerhouse.marts.builds import publish_days
from ledgerhouse.marts.lineage import (
    fingerprint_corrected_balance_inputs,
    find_stale_days,
)
from ledgerhouse.marts.turnover import (
    NET_DEBIT,
    get_legs_on,
    convert_daily_sums_to_roubles,
)
from ledgerhouse.operators.legs import aggregate_daily_sums
from ledgerhouse.operators.rounding import with_rounded_balances
from ledgerhouse.operators.sizing import (
    ScanSize,
    measure_scan,
    with_partition_sizing,
    repartition_by_key,
)
from ledgerhouse.periods import (
    FIRST_QUARTER,
    ONE_DAY,
    OPENING_DATE,
    Period,
    sql_date,
    to_sql_date_array,
)
from ledgerhouse.schemas import BALANCE_MART
from ledgerhouse.sources.books import Books
from ledgerhouse.sources.scratch import materialize
from ledgerhouse.sources.tables import Table
from ledgerhouse.sources.warehouse import Warehouse

CORRECTED_BALANCE_MART = replace(
    BALANCE_MART, name="dm_account_balance_corrected_f", key=("on_date", "account_rk")
)
CORRECTED_BALANCE_BUILD = "FILL_CORRECTED_BALANCE"


def _get_legs_with_boundaries(
    books: Books, period: Period, scan_period: Period
) -> DataFrame:
    starts = f"array({sql_date(period.eve)}, {sql_date(period.first)}, data_actual_date, data_actual_end_date + 1)"
    boundary_legs = books.accounts.selectExpr(
        "account_rk", f"explode({starts}) AS on_date"
    ).filter(scan_period.holds("on_date"))
    return get_legs_on(books, scan_period.days).unionByName(
        boundary_legs, allowMissingColumns=True
    )


def measure_legs(books: Books, period: Period, *, with_eve: bool) -> ScanSize:
    """Measure the input `size` for `compute_closing_intervals`. Set `with_eve` unless passing it `last_balances`."""
    return measure_scan(
        _get_legs_with_boundaries(
            books, period, period.with_eve if with_eve else period
        )
    )


def _aggregate_event_days(
    books: Books,
    period: Period,
    scan_period: Period,
    labels: Sequence[str],
    only: DataFrame | None,
    size: ScanSize | None,
) -> DataFrame:
    """Return corrected turnover for `scan_period`, plus a row without amounts wherever an interval must start.

    Boundary days are added as empty legs, so the aggregation that sums the postings also merges them in.
    The result is partitioned by account, with a partition size that doesn't grow with the input.
    """
    legs = _get_legs_with_boundaries(books, period, scan_period)
    n_legs, max_task_size = size or measure_scan(legs)
    daily_sums = aggregate_daily_sums(legs, n_legs=n_legs, fullest_task=max_task_size)
    if only is not None:
        daily_sums = daily_sums.join(only, "account_rk", "left_semi")
    attributes = [f"{IS_ASSET} AS is_asset", f"{HAS_VALID_TYPE} AS is_open", *labels]
    converted = convert_daily_sums_to_roubles(
        daily_sums, books, scan_period.days, attributes, n_legs=n_legs
    )
    # Spark eliminates this second shuffle unless the rates table was too large to broadcast.
    return repartition_by_key(converted, "account_rk", n_legs)


def _with_balance_deltas(event_days: DataFrame, period: Period) -> DataFrame:
    """Add each interval's `last_day` and balance deltas, plus the `is_first_move` and `was_open_on_eve` flags."""
    day_window = "PARTITION BY account_rk ORDER BY on_date"
    over_cumulative = f"OVER ({day_window} ROWS UNBOUNDED PRECEDING)"
    return event_days.selectExpr(
        "*", f"on_date = {sql_date(period.eve)} AS is_eve"
    ).selectExpr(
        "*",
        f"least(lead(on_date) OVER ({day_window}) - 1, valid_to, {sql_date(period.last)}) AS last_day",
        f"is_open AND count_if(is_open AND NOT is_eve) {over_cumulative} = 1 AS is_first_move",
        f"bool_or(is_open AND is_eve) {over_cumulative} AS was_open_on_eve",
        *expand_currency_templates(
            f"if(is_open AND NOT is_eve, {balance_change(NET_DEBIT, 'is_asset')}, 0) AS move[_rub]"
        ),
    )


def compute_closing_intervals(
    books: Books,
    period: Period,
    labels: Sequence[str] = (),
    *,
    only: DataFrame | None = None,
    last_balances: DataFrame | None = None,
    size: ScanSize | None = None,
) -> DataFrame:
    """Compute intervals for the period and the day before it, each with its first day's turnover.

    Intervals where the account isn't open are included, but only `is_open` rows have a meaningful balance. `labels`
    are extra attributes of the effective version, and `only` optionally lists the `account_rk` values to compute.

    An account that is open on the day before the period starts from that day's unrounded snapshot. If `last_balances`
    is given, accounts resume from it instead, and that day is omitted.

    Intermediate sums are materialized for large inputs. To avoid that, pass the `size` from `measure_legs`, and
    both call this function and consume its result within `with_partition_sizing`.
    """
    event_days = _aggregate_event_days(
        books,
        period,
        period.with_eve if last_balances is None else period,
        labels,
        only,
        size,
    )
    if last_balances is None:
        seed = convert_snapshot_to_roubles(books, period.eve)
        uses_seed = "is_first_move AND was_open_on_eve"
    else:
        seed, uses_seed = last_balances, "is_first_move"

    seed_amounts = seed.selectExpr(
        "account_rk", *expand_currency_templates("balance_out[_rub] AS start[_rub]")
    )
    opening_exprs = expand_currency_templates(
        f"if({uses_seed}, start[_rub], NULL) AS opening[_rub]",
        "if(is_eve, coalesce(start[_rub], 0), NULL) AS eve_balance[_rub]",
    )
    # Join before applying any window functions, so that they share one sort.
    deltas = _with_balance_deltas(
        event_days.join(seed_amounts, "account_rk", "left"), period
    ).selectExpr("*", *opening_exprs)
    closing_exprs = expand_currency_templates(
        "coalesce(eve_balance[_rub], closing[_rub]) AS balance_out[_rub]"
    )
    return with_rounded_balances(deltas, ["account_rk"]).selectExpr(
        *event_days.columns, "last_day", *closing_exprs
    )


def compute_balance_intervals(
    books: Books,
    period: Period,
    labels: Sequence[str] = (),
    **options: DataFrame | ScanSize | None,
) -> DataFrame:
    """Return the rows of `compute_closing_intervals` where the account is open and therefore has a balance."""
    return compute_closing_intervals(books, period, labels, **options).filter("is_open")


def get_balances_on(intervals: DataFrame, days: Sequence[date]) -> DataFrame:
    """Return the balances on the given days without expanding the full intervals."""
    return (
        intervals.selectExpr("*", f"explode({to_sql_date_array(days)}) AS wanted_day")
        .filter("wanted_day BETWEEN on_date AND last_day")
        .drop("on_date", "last_day")
        .withColumnRenamed("wanted_day", "on_date")
    )


def get_latest_balances(balances: DataFrame) -> DataFrame:
    """Return the latest balance for each account in the given mart rows."""
    latest = (
        max_by(name, "on_date").alias(name)
        for name in ("balance_out", "balance_out_rub")
    )
    return balances.groupBy("account_rk").agg(*latest)


def read_prior_balances(
    books: Books, mart: Table, period: Period, opening_date: date
) -> DataFrame | None:
    """Read the stored balances to resume from, or return None if no earlier days were closed or any are stale.

    Partitions before `period.eve` are read only for accounts that reopen.
    """
    if period.eve <= opening_date or find_stale_days(
        mart, fingerprint_corrected_balance_inputs(books, opening_date, period.eve)
    ):
        return None
    prior_balances = mart.read([period.eve]).drop("on_date")
    # An account can only reopen when one of its versions starts, or a version that overrode another ends.
    has_version_change = f"{period.holds('data_actual_date')} OR {period.holds('data_actual_end_date + 1')}"
    reopen_candidates = materialize(
        books.accounts.groupBy("account_rk")
        .agg(
            expr(
                f"bool_or({has_version_change}) AND min(data_actual_date) < {sql_date(period.eve)} AS may_reopen"
            )
        )
        .filter("may_reopen")
        .join(prior_balances, "account_rk", "left_anti")
    )
    if reopen_candidates.isEmpty():
        return prior_balances
    history = mart.read(Period(opening_date, period.eve).days).join(
        reopen_candidates, "account_rk", "left_semi"
    )
    return prior_balances.unionByName(get_latest_balances(history))


def build_corrected_balances(
    books: Books,
    warehouse: Warehouse,
    period: Period,
    *,
    opening_date: date = OPENING_DATE,
) -> None:
    """Rebuild a period of the corrected mart.

    If all earlier partitions exist and are current, the build is incremental and reads only the period's postings.
    Otherwise it starts from the opening-date snapshot and replays all postings since.
    """
    if period.first < opening_date:
        raise ValueError(
            f"there are no balances before the opening date {opening_date}"
        )
    mart = warehouse.table(CORRECTED_BALANCE_MART)
    first_roll_day = opening_date + ONE_DAY
    with warehouse.log.watching(CORRECTED_BALANCE_BUILD) as started:
        fingerprints = fingerprint_corrected_balance_inputs(
            books, opening_date, period.last
        )
        prior_balances = read_prior_balances(books, mart, period, opening_date)
        roll_period = (
            Period(first_roll_day, max(first_roll_day, period.last))
            if prior_balances is None
            else period
        )
        size = measure_legs(books, roll_period, with_eve=prior_balances is None)
        with with_partition_sizing(warehouse.spark, size.n_rows):
            intervals = compute_balance_intervals(
                books, roll_period, last_balances=prior_balances, size=size
            )
            clipped = intervals.withColumn(
                "on_date", expr(f"greatest(on_date, {sql_date(period.first)})")
            )
            balances = fill_idle_days(
                clipped.filter("on_date <= last_day"), arranged=True
            ).filter(period.holds("on_date"))
            days = period.days
            publish_days(
                warehouse,
                mart.spec,
                balances,
                days,
                CORRECTED_BALANCE_BUILD,
                started,
                built_from=fingerprints,
                arranged=True,
            )


def account_balance_corrected(
    spark: SparkSession, data_dir: str, period: Period = FIRST_QUARTER
) -> DataFrame:
    """Build the corrected balance mart for a period and the day before it, and read it back."""
    warehouse = Warehouse.temporary(spark)
    build_corrected_balances(
        Books.from_folder(spark, data_dir),
        warehouse,
        period.with_eve,
        opening_date=period.eve,
    )
    return warehouse.table(CORRECTED_BALANCE_MART).read()
