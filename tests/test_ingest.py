"""Test CSV ingestion from a landing directory on disk. All data, including malformed records, is synthetic."""

import gzip
from collections import defaultdict
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from ledgerhouse import schemas
from ledgerhouse.errors import LoadFailedError
from ledgerhouse.ingest.appending import REJECTED_IMPORTS, append_deliveries
from ledgerhouse.ingest.layouts import source_contract_check
from ledgerhouse.ingest.loading import (
    load_all_tables,
    load_table,
    raise_on_failure,
    refresh_warehouse,
)
from ledgerhouse.ingest.merging import merge_deliveries
from ledgerhouse.ingest.quality import REJECTED_LINES
from ledgerhouse.sources.books import Books
from ledgerhouse.sources.run_log import FULL_LOAD
from ledgerhouse.sources.tables import Table
from ledgerhouse.sources.text_files import read_landing
from tests.support import (
    account,
    assert_rows_equal,
    create_df,
    rows_of,
    settings,
    write_files,
)

SNAPSHOT_HEADER = "on_date;account_rk;currency_rk;balance_out\n"
DELIVERY_FILES = {
    "ft_balance_f.csv": f"\ufeff{SNAPSHOT_HEADER}31.12.2017;1;1;100\n",
    "ft_posting_f.csv": (
        "debet_amount,credit_amount,debet_account_rk,credit_account_rk,oper_date,remark\r\n"
        '5,"1,5",1.0,2,1/9/2018\r\n\r\n7,7,1,2,30.02.2018,skipped\r\n'
    ),
    "md_account_d.csv": "|".join(schemas.ACCOUNTS.columns)
    + "\n"
    + "|".join(map(str, account(1))),
    "md_currency_d.csv": "\t".join(schemas.CURRENCIES.columns)
    + "\n1\t20170101\tNULL\t036\t aud\n",
    "md_exchange_rate_d.csv": ";".join(schemas.RATES.columns),
    "md_ledger_account_s.csv": ";".join(schemas.CHART.loaded_columns)
    + '\nА;;;;;301;;30102;"Счёт ""1""; ё";А;2017-1-1;\n',
}


def landing(landing_dir: Path, deliveries: dict[int, dict]) -> str:
    files = {
        f"{delivery_id}/{file_name}": content
        for delivery_id, files in deliveries.items()
        for file_name, content in files.items()
        if content is not None
    }
    return write_files(landing_dir, files)


def test_csv_and_parquet_inputs_yield_identical_lines(spark, data_root, tmp_path):
    parquet_dir = str(data_root / "sf0.001")
    files = defaultdict(str)
    for line in (
        pq.read_table(f"{parquet_dir}/extract_lines.parquet")
        .sort_by("line_no")
        .to_pylist()
    ):
        files[f"{line['delivery_id']}/{line['file_name']}"] += line["line_text"] + "\n"
    assert rows_of(read_landing(spark, write_files(tmp_path, files))) == rows_of(
        read_landing(spark, parquet_dir)
    )


def test_line_numbers_are_preserved_across_input_splits(spark, tmp_path):
    raw_lines = [
        "\ufeffheader",
        *(
            "" if line_no % 7 == 0 else f"строка {line_no}"
            for line_no in range(2, 3000)
        ),
    ]
    files = {
        "big file+1.csv": "\r\n".join(raw_lines),
        "empty.csv": "",
        "packed.csv.gz": gzip.compress(b"a\nb\n"),
    }
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "4096",
            "spark.sql.files.openCostInBytes": "1",
        },
    ):
        lines_df = read_landing(spark, write_files(tmp_path / "a folder", files))
    large_file_rows = [
        (0, "big file+1.csv", line_no, text)
        for line_no, text in enumerate(raw_lines, start=1)
    ]
    assert_rows_equal(
        lines_df,
        [
            *large_file_rows,
            (0, "empty.csv", 1, ""),
            (0, "packed.csv.gz", 1, "a"),
            (0, "packed.csv.gz", 2, "b"),
        ],
    )


def test_source_contract_check_distinguishes_missing_file_header_and_columns(
    spark, tmp_path
):
    invalid_files = {
        "ft_balance_f.csv": "ON_DATE;account_rk; currency_rk;balance_out",
        "ft_posting_f.csv": "",
        "md_account_d.csv": None,
    }
    assert_rows_equal(
        source_contract_check(
            spark, landing(tmp_path, {5: DELIVERY_FILES | invalid_files})
        ).filter("status != 'ok'"),
        [
            (5, "ft_balance_f", "missing_columns", "on_date,currency_rk"),
            (5, "ft_posting_f", "no_header", None),
            (5, "md_account_d", "missing_file", None),
        ],
    )


def test_files_outside_delivery_directories_are_ignored(spark, tmp_path):
    files = {
        "1/a.csv": "a",
        "README.txt": "b",
        "manifest.csv": "c",
        "archive/2/a.csv": "d",
    }
    assert_rows_equal(
        read_landing(spark, write_files(tmp_path / "20180131", files)),
        [(1, "a.csv", 1, "a")],
    )


def test_unrelated_nested_files_are_ignored(spark, tmp_path):
    files = {
        "1/a.csv": "a",
        "2/a.csv": "b",
        "1/2/a.csv": "c\nd",
        "2/old/notes.txt": "",
        "3/a.csv/part-0": "e",
    }
    expected = [(1, "a.csv", 1, "a"), (2, "a.csv", 1, "b"), (3, "a.csv", 1, "e")]
    assert_rows_equal(read_landing(spark, write_files(tmp_path / "7", files)), expected)


def test_multiline_quoted_fields_are_read_when_enabled(spark, tmp_path):
    landing_dir = write_files(
        tmp_path, {"a.csv": 'x;y\n1;"two\n\n""lines"""\n2;"one"\n', "b.csv": '"h\nh"\n'}
    )
    expected = [
        ("a.csv", 1, "x;y"),
        ("a.csv", 2, '1;"two\n\n""lines"""'),
        ("a.csv", 5, '2;"one"'),
    ]
    expected.append(("b.csv", 1, '"h\nh"'))
    assert_rows_equal(
        read_landing(spark, landing_dir, quoted_breaks=True).drop("delivery_id"),
        expected,
    )


def test_deliveries_replace_detail_table_atomically(spark, tmp_path, warehouse):
    bodies = {
        1: "31.12.2017;1;1;1\n31.12.2017;2;1;1\n",
        2: "31.12.2017;1;1;2\n",
        3: "31.12.2017;;1;3\n",
    }
    deliveries = {
        delivery_id: {"ft_balance_f.csv": SNAPSHOT_HEADER + body}
        for delivery_id, body in bodies.items()
    }
    lines_df = read_landing(spark, landing(tmp_path / "in", deliveries))
    table = warehouse.table(schemas.SNAPSHOTS)
    with pytest.raises(LoadFailedError, match="delivery 3, ft_balance_f: line 2"):
        raise_on_failure(load_table(lines_df, warehouse, schemas.SNAPSHOTS))
    assert_rows_equal(table.read(), [])
    load_table(lines_df, warehouse, schemas.SNAPSHOTS, skip_failed=True)
    assert_rows_equal(
        table.read().select("account_rk", "balance_out"), [(1, 2), (2, 1)]
    )


def test_append_validates_files_in_order_and_continues_after_rejection(
    spark, tmp_path, warehouse
):
    keys_by_delivery = {
        1: "12",
        2: "23",
        3: "34",
        4: "45",
        5: "5",
        6: "66",
        7: "x",
        8: "",
        9: "70",
        10: "67",
    }
    deliveries = {
        delivery_id: {
            "ft_balance_f.csv": SNAPSHOT_HEADER
            + "".join(f"31.12.2017;{key};1;1\n" for key in keys)
        }
        for delivery_id, keys in keys_by_delivery.items()
    }
    table = warehouse.table(schemas.SNAPSHOTS)
    table.append(create_df(spark, table.spec.columns, [("2017-12-31", 0, 1, 1)]))
    lines_df = read_landing(spark, landing(tmp_path / "in", deliveries))
    results_df = append_deliveries(lines_df, warehouse, table.spec, table.spec)
    expected_rejections = [
        (2, "key_exists"),
        (4, "key_exists"),
        (6, "repeated_key"),
        (7, "not_null"),
        (9, "key_exists"),
    ]
    assert_rows_equal(
        results_df.filter("status = 'accepted'").drop("status"),
        [(1, 2), (3, 2), (5, 1), (8, 0), (10, 2)],
    )
    assert_rows_equal(
        warehouse.table(REJECTED_IMPORTS).read().drop("table_name"), expected_rejections
    )
    assert_rows_equal(table.read().select("account_rk"), zip(range(8)))


def test_delivery_with_mixed_csv_dialects_is_loaded_and_logged(
    spark, tmp_path, warehouse
):
    refresh_warehouse(
        spark, write_files(tmp_path / "landing", DELIVERY_FILES), warehouse.root
    )

    books = Books.from_warehouse(warehouse)
    assert_rows_equal(books.snapshots, [("2017-12-31", 1, 1, 100)])
    assert_rows_equal(books.postings, [("2018-01-09", 2, 1, None, 5)])
    assert_rows_equal(books.accounts, [account(1)])
    assert_rows_equal(books.currencies, [(1, "2017-01-01", None, "036", "aud")])
    assert_rows_equal(books.rates, [])
    chart_df = warehouse.table(schemas.CHART).read()
    assert_rows_equal(
        chart_df.select("ledger_account_name", *schemas.CHART.unloaded),
        [('Счёт "1"; ё', *[None] * 16)],
    )
    assert_rows_equal(
        warehouse.table(REJECTED_LINES).read(),
        [
            (
                0,
                "ft_posting_f",
                4,
                "oper_date",
                "30.02.2018",
                "7,7,1,2,30.02.2018,skipped",
            )
        ],
    )
    expected_counts = {
        FULL_LOAD: None,
        **{
            f"LOAD_{spec.name}": int(spec != schemas.RATES)
            for spec in schemas.DETAIL_TABLES
        },
    }
    assert_rows_equal(
        warehouse.log.read().select("process_name", "status", "rows_processed"),
        [
            entry
            for name, count in expected_counts.items()
            for entry in ((name, "STARTED", None), (name, "COMPLETED", count))
        ],
    )


def test_load_failure_aborts_delivery_and_leaves_remaining_tables_unchanged(
    spark, tmp_path, warehouse
):
    refresh_warehouse(
        spark,
        landing(tmp_path / "first", {1: DELIVERY_FILES, 2: DELIVERY_FILES}),
        warehouse.root,
        separately=True,
    )
    changed_files = {
        "ft_balance_f.csv": SNAPSHOT_HEADER,
        "md_account_d.csv": DELIVERY_FILES["md_account_d.csv"] + "9",
        "md_currency_d.csv": DELIVERY_FILES["md_currency_d.csv"].replace("036", "999"),
    }
    with pytest.raises(
        LoadFailedError,
        match="delivery 1, md_account_d: line 2: currency_code breaks max_length",
    ):
        refresh_warehouse(
            spark,
            landing(tmp_path / "second", {1: DELIVERY_FILES | changed_files}),
            warehouse.root,
            separately=True,
        )

    books = Books.from_delivery(warehouse, 1)
    assert (
        books.snapshots.count(),
        books.postings.count(),
        Books.from_delivery(warehouse, 2).snapshots.count(),
    ) == (
        0,
        1,
        1,
    )
    assert_rows_equal(books.accounts, [account(1)])
    assert_rows_equal(books.currencies.select("currency_code"), [("036",)])
    assert_rows_equal(
        warehouse.log.read().filter("status = 'FAILED'").select("process_name"),
        zip([FULL_LOAD, "LOAD_md_account_d"]),
    )


def test_validation_failures_are_isolated_per_file(spark, tmp_path, warehouse):
    bodies = {
        1: b"31.12.2017;1;1;1\n2017-12-31;1.0;1;1\n",
        2: b"31.12.2017;1e3;1;1\n",
        3: b"31.12.2017;1;1;\xff\n",
        4: b"31.12.2017;1;x;x\nsoon;;;\nsoon;;;\n",
    }
    landing_dir = landing(
        tmp_path / "in",
        {
            delivery_id: {"ft_balance_f.csv": SNAPSHOT_HEADER.encode() + body}
            for delivery_id, body in bodies.items()
        },
    )
    results_df = load_table(
        read_landing(spark, landing_dir), warehouse, schemas.SNAPSHOTS, separately=True
    )
    assert_rows_equal(
        results_df.select(
            "delivery_id", "rows_loaded", "rows_rejected", "error_message"
        ),
        [
            (1, None, None, "line 2: key (2017-12-31, 1) is repeated"),
            (2, None, None, "line 2: account_rk breaks not_null"),
            (3, None, None, "line 2: not valid UTF-8"),
            (4, 1, 2, None),
        ],
    )


def test_load_continues_when_log_write_fails(spark, tmp_path, warehouse):
    write_files(
        Path(warehouse.root),
        {"logs/etl_logs": "a file where the log's folder should be"},
    )
    load_table(
        read_landing(spark, write_files(tmp_path / "in", DELIVERY_FILES)),
        warehouse,
        schemas.ACCOUNTS,
    )
    assert_rows_equal(Books.from_warehouse(warehouse).accounts, [account(1)])


@pytest.mark.parametrize("step", ["stage", "publish"])
def test_write_failure_aborts_load_finalizes_log_and_allows_retry(
    spark, tmp_path, warehouse, monkeypatch, step
):
    lines_df = read_landing(spark, write_files(tmp_path / "in", DELIVERY_FILES))
    original_method = getattr(Table, step)

    def fail_on_postings(table, *args):
        if table.spec == schemas.POSTINGS:
            raise ConnectionError("storage is gone")
        return original_method(table, *args)

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Table, step, fail_on_postings)
        load_all_tables(lines_df, warehouse)
    assert [
        warehouse.table(spec).manifest().version for spec in schemas.DETAIL_TABLES
    ] == [1, 0, 0, 0, 0, 0]
    log_rows = warehouse.log.read().collect()
    start_times = {
        row.process_name: row.start_time for row in log_rows if row.status == "STARTED"
    }
    assert len(log_rows) == 14 and len(set(start_times.values())) == 7
    assert {
        row.process_name: row.start_time for row in log_rows if row.end_time
    } == start_times
    assert [row.process_name for row in log_rows if row.status == "COMPLETED"] == [
        "LOAD_ft_balance_f"
    ]

    load_all_tables(lines_df, warehouse)
    books = Books.from_warehouse(warehouse)
    assert [books.table(spec).count() for spec in schemas.DETAIL_TABLES] == [
        1,
        1,
        1,
        1,
        0,
        1,
    ]
    assert warehouse.table(REJECTED_LINES).read().count() == 1


def test_merge_deliveries_is_idempotent(spark, tmp_path, warehouse):
    existing_rows = [
        account(1, start="2016-01-01"),
        account(2),
        account(2, start="2016-01-01"),
    ]
    warehouse.table(schemas.ACCOUNTS).replace_all(
        create_df(spark, schemas.ACCOUNTS.columns, existing_rows)
    )
    lines_df = read_landing(spark, write_files(tmp_path / "in", DELIVERY_FILES))
    for _ in range(2):
        merge_deliveries(lines_df, warehouse)
        expired_version = account(1, start="2016-01-01", end="2016-12-31")
        assert_rows_equal(
            warehouse.table(schemas.ACCOUNTS).read(),
            [expired_version, account(1), *existing_rows[1:]],
        )
        assert_rows_equal(
            warehouse.table(schemas.SNAPSHOTS).read(), [("2017-12-31", 1, 1, 100)]
        )


def test_merge_loads_valid_files_then_reports_failures(spark, tmp_path, warehouse):
    deliveries = {
        1: DELIVERY_FILES,
        2: {"ft_balance_f.csv": SNAPSHOT_HEADER + "31.12.2017;1;1;5\n" * 2},
    }
    with pytest.raises(LoadFailedError, match="delivery 2, ft_balance_f"):
        raise_on_failure(
            merge_deliveries(
                read_landing(spark, landing(tmp_path / "in", deliveries)), warehouse
            )
        )
    assert_rows_equal(
        warehouse.table(schemas.SNAPSHOTS).read(), [("2017-12-31", 1, 1, 100)]
    )
    assert_rows_equal(
        warehouse.log.read().select("process_name"),
        zip(["MERGE_ft_balance_f", "MERGE_md_account_d"]),
    )
