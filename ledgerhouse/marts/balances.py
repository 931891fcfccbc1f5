"""The standard balance mart: each day's closing balance, rolled forward from the previous day.

Every account version valid on a day produces a row: the previous balance adjusted by the day's turnover and rounded
to cents, separately in native currency and roubles. Where multiple versions duplicate an account's balance or turnover
row, the smallest is used. A version is *blocked*, and produces no row, if its type is invalid or its account has no
balance on the previous day. An account that misses one day therefore has no balance on any later day.

A whole date range runs as one job. Balances are computed only for days with account activity, and idle days are
forward-filled as the last step.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from ledgerhouse.errors import BlockedAccountsError
from ledgerhouse.functions.accounts import (
    HAS_VALID_TYPE,
    IS_ASSET,
    IS_LIABILITY,
    balance_change,
)
from ledgerhouse.functions.money import (
    convert_currency,
    expand_currency_templates,
    round_to_cents,
)
from ledgerhouse.marts.builds import format_process_name, publish_days
from ledgerhouse.marts.lineage import (
    fingerprint_balance_inputs,
    require_current,
    fingerprint_turnover_inputs,
)
from ledgerhouse.marts.turnover import (
    NET_DEBIT,
    build_turnover,
    get_legs_on,
    compute_standard_turnover,
)
from ledgerhouse.operators.currency import get_daily_rates, with_rate
from ledgerhouse.operators.rounding import with_rounded_balances
from ledgerhouse.operators.sizing import with_partition_sizing, estimate_partition_count
from ledgerhouse.periods import FIRST_QUARTER, ONE_DAY, OPENING_DATE, Period, sql_date
from ledgerhouse.schemas import BALANCE_MART, TURNOVER_MART, TableSpec
from ledgerhouse.session import run_concurrently
from ledgerhouse.sources.books import Books
from ledgerhouse.sources.run_log import BALANCE_BUILD
from ledgerhouse.sources.scratch import materialize
from ledgerhouse.sources.warehouse import Warehouse

BLOCKED_ACCOUNTS = TableSpec(
    "logs",
    "blocked_accounts",
    {
        "run_from": "date",
        "account_rk": "bigint",
        "first_date": "date",
        "reason": "string",
        "blocked_days": "int",
    },
    day_column="run_from",
)

_VERSION_TYPE_PREDICATES = {
    "assets": IS_ASSET,
    "liabilities": IS_LIABILITY,
    "untyped": f"NOT ({HAS_VALID_TYPE})",
}
_AMOUNT_COLUMNS = (
    "balance_out",
    "balance_out_rub",
    "credit_amount",
    "credit_amount_rub",
    "debet_amount",
    "debet_amount_rub",
)


def convert_snapshot_to_roubles(books: Books, day: date) -> DataFrame:
    """Return a day's source balances with rouble amounts, using the rate for each snapshot row's own currency."""
    snapshot = books.snapshots.filter(f"on_date = {sql_date(day)}")
    with_rates = with_rate(
        snapshot,
        get_daily_rates(books.rates, [day], books.scope),
        books.conventions.default_rate,
    )
    return with_rates.selectExpr(
        *books.scope,
        "on_date",
        "account_rk",
        "balance_out",
        f"{convert_currency('balance_out', places=2)} AS balance_out_rub",
    )


def seed_balances(books: Books, day: date) -> DataFrame:
    """Return the mart's opening-date rows: the snapshot, repeated for each version of a known account."""
    join_keys = [*books.scope, "account_rk"]
    matched = convert_snapshot_to_roubles(books, day).join(
        books.accounts.select(*join_keys), join_keys
    )
    return matched.select(*books.scope, *BALANCE_MART.columns)


def _compute_version_deltas(books: Books, period: Period) -> DataFrame:
    """Emit per-type count deltas: +1 on a version's first valid day in the period, -1 on the day after its last."""
    return (
        books.accounts.selectExpr(
            "*", f"greatest(data_actual_date, {sql_date(period.first)}) AS first_day"
        )
        .filter("first_day <= data_actual_end_date")
        .selectExpr(
            "*",
            "stack(2, first_day, 1, data_actual_end_date + 1, -1) AS (on_date, change)",
        )
        .filter(period.holds("on_date"))
        .selectExpr(
            *books.scope,
            "account_rk",
            "on_date",
            *(
                f"if({predicate}, change, 0) AS {name}"
                for name, predicate in _VERSION_TYPE_PREDICATES.items()
            ),
        )
    )


def _build_intervals(
    books: Books, period: Period, facts: Sequence[DataFrame]
) -> DataFrame:
    """Split each account's period into intervals at every day with a fact row or a version change.

    `facts` are the balances of the day before the period and, optionally, the period's turnover. An interval spans
    `on_date` to `last_day`. It has its first day's amounts, the valid version count per type, the prior balances
    as `opening` if it directly follows them, and `has_previous` if no earlier day lacks a balance.
    """
    events = _compute_version_deltas(books, period)
    for fact in facts:
        events = events.unionByName(fact, allowMissingColumns=True)
    account_keys = [*books.scope, "account_rk"]
    amount_cols = [name for name in _AMOUNT_COLUMNS if name in events.columns]

    # Keep the last row per day: its running totals include all of the day's changes, and the smallest fact sorts last.
    day_window = f"PARTITION BY {', '.join(account_keys)} ORDER BY on_date"
    event_window = ", ".join(
        [
            day_window,
            "assets NULLS LAST",
            *(f"{name} DESC NULLS FIRST" for name in amount_cols),
        ]
    )
    intervals = events.selectExpr(
        *account_keys,
        "on_date",
        *amount_cols,
        *(
            f"sum({name}) OVER ({event_window} ROWS UNBOUNDED PRECEDING) AS {name}"
            for name in _VERSION_TYPE_PREDICATES
        ),
        f"lead(on_date, 1, {sql_date(period.last + ONE_DAY)}) OVER ({event_window}) - 1 AS last_day",
    ).filter("on_date <= last_day")

    prior_day = sql_date(period.eve)
    has_balance = f"if(on_date = {prior_day}, last_day = {prior_day} AND balance_out IS NOT NULL, assets + liabilities > 0)"
    over_preceding = (
        f"OVER ({day_window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    return intervals.selectExpr(
        "*",
        f"lag(balance_out) OVER ({day_window}) AS opening",
        f"lag(balance_out_rub) OVER ({day_window}) AS opening_rub",
        f"count(balance_out_rub) {over_preceding} > 0 AS has_rouble_balance",
        f"min(on_date) {over_preceding} <=> {prior_day} AND bool_and({has_balance} IS TRUE) {over_preceding} AS has_previous",
    ).filter(period.holds("on_date"))


def _with_balance_deltas(stretches: DataFrame) -> DataFrame:
    """Add `move`, the balance delta carried forward to the next day, and the `carried_as_asset` flag.

    With both asset and liability versions, the smaller row is carried, by native amount and then by roubles.
    `other_move` is the larger row's delta. Whether both round to the same native balance doesn't depend on a previous
    balance of whole cents, so the choice can be made before any balance is known.
    """
    as_asset = round_to_cents("coalesce(opening, 0) + net")
    as_liability = round_to_cents("coalesce(opening, 0) - net")
    asset_row_is_smaller = f"if({as_asset} = {as_liability}, net_rub, net) < 0"
    return (
        stretches.selectExpr(
            "*", *expand_currency_templates(f"{NET_DEBIT} AS net[_rub]")
        )
        .selectExpr(
            "*",
            f"liabilities = 0 OR (assets > 0 AND {asset_row_is_smaller}) AS carried_as_asset",
        )
        .selectExpr(
            "*",
            *expand_currency_templates(
                f"{balance_change('net[_rub]', 'carried_as_asset')} AS move[_rub]"
            ),
        )
        .selectExpr(
            "*",
            *expand_currency_templates(
                "if(assets > 0 AND liabilities > 0, -move[_rub], NULL) AS other_move[_rub]"
            ),
        )
    )


def roll_forward(
    books: Books,
    period: Period,
    prior_balances: DataFrame,
    turnover: DataFrame,
    arranged: bool = False,
    n_previous: int | None = None,
) -> DataFrame:
    """Compute a period's mart rows from the previous day's balances and the period's turnover mart.

    If `arranged`, repartition for writing. This counts `prior_balances` unless its row count `n_previous` is given.
    """
    unblocked = _build_intervals(books, period, [prior_balances, turnover]).filter(
        "has_previous AND assets + liabilities > 0"
    )
    other_closing = expand_currency_templates(
        f"{round_to_cents('previous[_rub] + other_move[_rub]')} AS other_closing[_rub]"
    )
    # Versions of the other type report their own balance on the turnover day, and the carried balance afterwards.
    is_carried = "on_date > moved_on OR carried_as_asset = (version_no <= assets)"
    versions = (
        with_rounded_balances(
            _with_balance_deltas(unblocked), [*books.scope, "account_rk"]
        )
        .selectExpr("*", "on_date AS moved_on", *other_closing)
        .selectExpr("*", "explode(sequence(1, assets + liabilities)) AS version_no")
    )
    if arranged:
        versions = _repartition_by_week(
            versions,
            period,
            prior_balances.count() if n_previous is None else n_previous,
        )
    return fill_idle_days(versions).selectExpr(
        *books.scope,
        "on_date",
        "account_rk",
        f"if({is_carried}, closing, other_closing) AS balance_out",
        f"if(has_rouble_balance, if({is_carried}, closing_rub, other_closing_rub), NULL) AS balance_out_rub",
    )


def _split_into_weeks(stretches: DataFrame) -> DataFrame:
    weeks = "sequence(floor(unix_date(on_date) / 7), floor(unix_date(last_day) / 7))"
    clipped_bounds = {
        "on_date": expr("greatest(on_date, date_from_unix_date(int(7 * week)))"),
        "last_day": expr("least(last_day, date_from_unix_date(int(7 * week + 6)))"),
    }
    return stretches.selectExpr("*", f"explode({weeks}) AS week").withColumns(
        clipped_bounds
    )


def _repartition_by_week(
    stretches: DataFrame, period: Period, n_accounts: int
) -> DataFrame:
    """Repartition by week and account hash bucket, sized for the row count after idle days are filled in.

    Spark would size partitions from the unexpanded intervals, leaving all daily rows to a few tasks.
    """
    n_buckets = estimate_partition_count(n_accounts * min(7, len(period.days)))
    max_weeks = (len(period.days) + 12) // 7
    partition_id = expr(
        f"int(pmod(week, {max_weeks}) * {n_buckets} + pmod(xxhash64(account_rk), {n_buckets}))"
    )
    return (
        _split_into_weeks(stretches)
        .repartitionById(max_weeks * n_buckets, partition_id)
        .drop("week")
    )


def fill_idle_days(stretches: DataFrame, arranged: bool = False) -> DataFrame:
    """Explode each interval into one row per day from `on_date` to `last_day`.

    If `arranged`, prepare for a date-partitioned write by first splitting the intervals at week boundaries and
    rebalancing by week. This avoids shuffling the far more numerous daily rows.
    """
    if arranged:
        stretches = _split_into_weeks(stretches).hint("rebalance", "week").drop("week")
    exploded = stretches.selectExpr(
        "*", "explode(sequence(0, datediff(last_day, on_date))) AS day_offset"
    )
    return exploded.withColumn("on_date", expr("on_date + day_offset")).drop(
        "day_offset", "last_day"
    )


def blocked_accounts(
    books: Books, period: Period, prior_balances: DataFrame
) -> DataFrame:
    """Return the first date, reason and blocked day count for each account with a blocked version in the period."""
    return (
        _build_intervals(books, period, [prior_balances])
        .filter("untyped > 0 OR (assets + liabilities > 0 AND NOT has_previous)")
        .groupBy(*books.scope, "account_rk")
        .agg(
            expr("min(on_date) AS first_date"),
            expr(
                "if(min_by(has_previous, on_date), 'bad_char_type', 'no_previous_balance') AS reason"
            ),
            expr("CAST(sum(datediff(last_day, on_date) + 1) AS int) AS blocked_days"),
        )
    )


def _raise_if_blocked(blocked: DataFrame) -> None:
    count, example = blocked.selectExpr(
        "count(*)", "min(struct(first_date, account_rk, reason))"
    ).first()
    if count:
        raise BlockedAccountsError(
            f"{count} blocked account(s); the first is {example.account_rk} on {example.first_date}: {example.reason}"
        )


def build_balances(
    books: Books,
    warehouse: Warehouse,
    period: Period,
    *,
    opening_date: date = OPENING_DATE,
    strict: bool = False,
    from_postings: bool = False,
) -> None:
    """Rebuild a period of the balance mart. Later days are not refreshed.

    A period that starts on the opening date is seeded from the snapshot; any other resumes from the previous day's
    partition. Turnover is read from the stored mart, or computed directly if `from_postings` is set. If a required
    partition is missing or stale, `StaleInputsError` is raised before anything is written. Blocked accounts are
    excluded and listed in `logs/blocked_accounts`; with `strict` they fail the run instead.
    """
    if period.first < opening_date:
        raise ValueError(
            f"there are no balances before the opening date {opening_date}"
        )
    balance_mart = warehouse.table(BALANCE_MART)
    turnover_mart = warehouse.table(TURNOVER_MART)

    with warehouse.log.watching(
        format_process_name(BALANCE_BUILD, period.first)
    ) as started:
        fingerprints = fingerprint_balance_inputs(
            books, warehouse, opening_date, period.last
        )

        def publish(df: DataFrame) -> None:
            days = period.days
            publish_days(
                warehouse,
                BALANCE_MART,
                df,
                days,
                BALANCE_BUILD,
                started,
                built_from=fingerprints,
                arranged=True,
            )

        if period.last == opening_date:
            publish(seed_balances(books, opening_date))
            return

        needs_seed = period.first == opening_date
        roll_period = (
            Period(opening_date + ONE_DAY, period.last) if needs_seed else period
        )
        if not needs_seed:
            require_current(balance_mart, {period.eve: fingerprints[period.eve]})
        if not from_postings:
            require_current(
                turnover_mart, fingerprint_turnover_inputs(books, roll_period.days)
            )
        prior_balances = (
            materialize(seed_balances(books, opening_date))
            if needs_seed
            else balance_mart.read([period.eve])
        )
        n_previous = (
            prior_balances.count()
            if needs_seed
            else balance_mart.count_by_day([period.eve])[period.eve]
        )
        movements = (
            get_legs_on(books, roll_period.days)
            if from_postings
            else turnover_mart.read(roll_period.days)
        )
        n_movements = (
            movements.count()
            if from_postings
            else sum(turnover_mart.count_by_day(roll_period.days).values())
        )
        turnover = (
            compute_standard_turnover(books, roll_period.days, n_legs=n_movements)
            if from_postings
            else movements
        )
        blocked = blocked_accounts(books, roll_period, prior_balances).selectExpr(
            "*", f"{sql_date(roll_period.first)} AS run_from"
        )
        if strict:
            _raise_if_blocked(blocked)
            blocked = blocked.limit(0)

        def write_balances() -> None:
            balances = roll_forward(
                books,
                roll_period,
                prior_balances,
                turnover,
                arranged=True,
                n_previous=n_previous,
            )
            publish(prior_balances.unionByName(balances) if needs_seed else balances)

        def write_blocked_accounts() -> None:
            warehouse.table(BLOCKED_ACCOUNTS).replace_days(blocked, roll_period.days)

        with with_partition_sizing(
            warehouse.spark, n_movements + n_previous + 2 * books.accounts.count()
        ):
            run_concurrently(warehouse.spark, write_balances, write_blocked_accounts)


def seed_balance_mart(
    spark: SparkSession, data_dir: str, opening_date: date = OPENING_DATE
) -> DataFrame:
    """Seed the balance mart from the opening-date snapshot, and read it back."""
    books = Books.from_folder(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    build_balances(
        books, warehouse, Period.of_day(opening_date), opening_date=opening_date
    )
    return warehouse.table(BALANCE_MART).read()


def balance_day_step(
    spark: SparkSession, data_dir: str, opening_date: date = OPENING_DATE
) -> DataFrame:
    """Close the first day after the opening date from the stored marts, as the nightly run does."""
    books = Books.from_folder(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    day = opening_date + ONE_DAY
    run_concurrently(
        spark,
        lambda: build_balances(
            books, warehouse, Period.of_day(opening_date), opening_date=opening_date
        ),
        lambda: build_turnover(books, warehouse, [day]),
    )
    build_balances(books, warehouse, Period.of_day(day), opening_date=opening_date)
    return warehouse.table(BALANCE_MART).read([day])


def account_balance_mart(
    spark: SparkSession, data_dir: str, period: Period = FIRST_QUARTER
) -> DataFrame:
    """Build the balance mart for a period and the day before it directly from the postings, and read it back."""
    books = Books.from_folder(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    build_balances(
        books, warehouse, period.with_eve, opening_date=period.eve, from_postings=True
    )
    return warehouse.table(BALANCE_MART).read()


def balance_run_blockers(
    spark: SparkSession, data_dir: str, period: Period = FIRST_QUARTER
) -> DataFrame:
    """Return the accounts that would fail a strict run. Turnover never blocks an account, so postings aren't read."""
    books = Books.from_folder(spark, data_dir)
    return blocked_accounts(books, period, seed_balances(books, period.eve))
