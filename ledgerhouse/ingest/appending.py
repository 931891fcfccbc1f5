"""Append delivered files to a table, rejecting the entire file if it violates a table constraint."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ledgerhouse.errors import ConstraintViolationError
from ledgerhouse.ingest.parsing import parse_lines, materialize_layouts
from ledgerhouse.operators.ordering import with_running_totals
from ledgerhouse.schemas import ACCOUNTS, TableSpec
from ledgerhouse.sources.books import Books
from ledgerhouse.sources.constraints import ACCEPTED, validate_imports_in_order
from ledgerhouse.sources.csv_files import export_csv, import_csv
from ledgerhouse.sources.scratch import materialize, create_scratch_folder
from ledgerhouse.sources.text_files import read_landing
from ledgerhouse.sources.updates import replace_groups
from ledgerhouse.sources.warehouse import Warehouse

REJECTED_IMPORTS = TableSpec(
    "logs",
    "refused_imports",
    {"table_name": "string", "delivery_id": "bigint", "status": "string"},
    key=("table_name", "delivery_id"),
)


def append_deliveries(
    lines: DataFrame,
    warehouse: Warehouse,
    source_spec: TableSpec,
    target_spec: TableSpec,
) -> DataFrame:
    """Append the delivered files for `source_spec` to the target table, as if loaded in ascending `delivery_id` order.

    Lines with an invalid date are skipped, as in a regular load. Returns `status` and `rows_added` for each file with
    a complete header. Rejected files are logged to `logs/refused_imports` and add no rows, so their keys cannot
    conflict with later files.
    """
    table = warehouse.table(target_spec)
    layouts = materialize_layouts(lines, [source_spec])
    parsed = parse_lines(lines, [source_spec], layouts).filter("bad_date IS NULL")
    null_columns = (
        f"CAST(NULL AS {source_spec.columns[name]}) AS {name}"
        for name in source_spec.unloaded
    )
    rows = materialize(
        parsed.selectExpr(
            "delivery_id",
            "is_valid_utf8(line_text) AS is_utf8",
            *source_spec.loaded_columns,
            *null_columns,
        )
    )
    encoding_errors = (
        rows.filter("NOT is_utf8")
        .selectExpr("delivery_id", "'encoding' AS status", "0L AS n_rows")
        .distinct()
    )
    constraint_results = validate_imports_in_order(
        rows.join(encoding_errors, "delivery_id", "left_anti"),
        target_spec,
        table.read(),
        "delivery_id",
    )
    import_results = materialize(
        layouts.filter("size(absent) = 0")
        .join(constraint_results.unionByName(encoding_errors), "delivery_id", "left")
        .selectExpr(
            f"'{target_spec.name}' AS table_name",
            "delivery_id",
            f"coalesce(status, '{ACCEPTED}') AS status",
            f"if(status = '{ACCEPTED}', n_rows, 0) AS rows_added",
        )
    )
    rejected_files = import_results.filter(col("status") != ACCEPTED)
    replace_groups(
        warehouse.table(REJECTED_IMPORTS),
        rejected_files,
        import_results.select(*REJECTED_IMPORTS.key),
    )
    table.append(rows.join(rejected_files, "delivery_id", "left_anti"))
    return import_results.drop("table_name")


def import_under_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore exported accounts into a table copy, append the delivered files, and return each import's status.

    The restore has a null `delivery_id`. The accounts are exported twice to the same folder, and the restore must
    read only the second export.
    """
    warehouse = Warehouse.temporary(spark)
    export_dir = create_scratch_folder(spark, "export")
    table_copy = warehouse.empty_copy(ACCOUNTS)
    status = ACCEPTED
    for _ in range(2):
        export_csv(Books.from_folder(spark, data_dir).accounts, export_dir)
    try:
        import_csv(export_dir, table_copy)
    except ConstraintViolationError as error:
        status = error.rule
    restore_result = table_copy.read().selectExpr(
        "bigint(NULL) AS delivery_id", f"'{status}' AS status", "count(*) AS rows_added"
    )
    imports = restore_result.unionByName(
        append_deliveries(
            read_landing(spark, data_dir), warehouse, ACCOUNTS, table_copy.spec
        )
    )
    return with_running_totals(
        imports, [], ["delivery_id"], {"rows_after": "rows_added"}
    ).drop("rows_added")
