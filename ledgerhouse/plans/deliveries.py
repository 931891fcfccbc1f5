"""End-to-end pipeline from a landing directory to a trial balance for each successfully loaded delivery.

Each delivery is an independent ledger. All deliveries are processed by the same few jobs, with `delivery_id` in
every key. Each step overwrites its deliveries' rows, so an interrupted run can safely be rerun.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from ledgerhouse.ingest.loading import summarize_delivery_outcomes, load_all_tables
from ledgerhouse.marts.balances import roll_forward, seed_balances
from ledgerhouse.marts.builds import format_process_name
from ledgerhouse.marts.trial_balance import compute_standard_form_101
from ledgerhouse.marts.turnover import compute_standard_turnover
from ledgerhouse.operators.skew import regroupable
from ledgerhouse.periods import FIRST_REPORT_DATE, Period, sql_date
from ledgerhouse.schemas import (
    BALANCE_MART,
    FORM_101,
    TURNOVER_MART,
    TableSpec,
    per_delivery,
)
from ledgerhouse.sources.books import Books
from ledgerhouse.sources.run_log import (
    BALANCE_BUILD,
    COMPLETED,
    OK,
    REPORT_BUILD,
    TURNOVER_BUILD,
    utc_now,
    timestamp_literal,
)
from ledgerhouse.sources.scratch import materialize
from ledgerhouse.sources.text_files import read_landing
from ledgerhouse.sources.updates import replace_groups
from ledgerhouse.sources.warehouse import Warehouse


def report_deliveries(
    landing_dir: str, warehouse: Warehouse, report_date: date
) -> DataFrame:
    """Load the deliveries, then build the reporting month's marts and Form 101 for those that loaded completely.

    Balance snapshots must be dated the day before that month starts. Returns the load outcomes.
    """
    month = Period.reported_on(report_date)
    outcomes = load_all_tables(
        read_landing(warehouse.spark, landing_dir), warehouse, separately=True
    )
    loaded_ids = materialize(
        summarize_delivery_outcomes(outcomes)
        .filter(f"status = '{COMPLETED}'")
        .select("delivery_id")
    )

    def read_table(spec: TableSpec) -> DataFrame:
        rows = warehouse.table(per_delivery(spec)).read().drop("line_no")
        return regroupable(
            rows.join(loaded_ids, "delivery_id", "left_semi"), "delivery_id"
        )

    def write_mart(
        mart: TableSpec,
        rows: DataFrame,
        process: str,
        for_date: date,
        groups: DataFrame = loaded_ids,
    ) -> None:
        process_name = format_process_name(process, for_date)
        with warehouse.log.watching(process_name) as start_time:
            replace_groups(warehouse.table(per_delivery(mart)), rows, groups)
            row_counts = (
                read_table(mart)
                .groupBy("delivery_id")
                .agg(expr("count(*) AS rows_processed"))
            )
            log_columns = {
                "process_name": lit(process_name),
                "status": lit(OK),
                "for_date": expr(sql_date(for_date)),
                "start_time": timestamp_literal(start_time),
                "end_time": timestamp_literal(utc_now()),
            }
            warehouse.log.append(
                loaded_ids.join(row_counts, "delivery_id", "left")
                .fillna(0)
                .withColumns(log_columns)
            )

    books = Books(read_table, scope=("delivery_id",))
    write_mart(
        TURNOVER_MART,
        compute_standard_turnover(books, month.days),
        TURNOVER_BUILD,
        month.last,
    )

    turnover = read_table(TURNOVER_MART)
    seed = seed_balances(books, month.eve)
    write_mart(
        BALANCE_MART,
        seed.unionByName(roll_forward(books, month, seed, turnover)),
        BALANCE_BUILD,
        month.last,
    )

    report_keys = loaded_ids.selectExpr(
        "delivery_id", f"{sql_date(month.first)} AS from_date"
    )
    write_mart(
        FORM_101,
        compute_standard_form_101(books, [month], read_table(BALANCE_MART), turnover),
        REPORT_BUILD,
        report_date,
        report_keys,
    )
    return outcomes


def extracts_to_form_101(
    spark: SparkSession, landing_dir: str, report_date: date = FIRST_REPORT_DATE
) -> DataFrame:
    """Build each delivery's Form 101 from raw extracts in a temporary warehouse and return the reports."""
    warehouse = Warehouse.temporary(spark)
    report_deliveries(landing_dir, warehouse, report_date)
    return warehouse.table(per_delivery(FORM_101)).read()
