"""Test the nightly batch workflow through the CLI using synthetic input files."""

from pathlib import Path

import pytest

from ledgerhouse import cli
from ledgerhouse.schemas import BALANCE_MART, FORM_101, TURNOVER_MART, make_copy_spec
from ledgerhouse.sources.run_log import FULL_LOAD
from tests.support import assert_rows_equal, write_files
from tests.test_ingest import DELIVERY_FILES


@pytest.fixture
def run(spark, warehouse, monkeypatch):
    monkeypatch.setattr(cli, "create_session", lambda master: spark)
    return lambda command: cli.main([*command.split(), "--warehouse", warehouse.root])


def test_load_export_edit_and_reimport_end_to_end(
    run, spark, warehouse, tmp_path, capsys
):
    assert run(f"load --input {write_files(tmp_path / 'landing', DELIVERY_FILES)}") == 0
    assert run("close --from 2018-01-01 --to 2018-01-31 --strict") == 0
    assert run(f"export dm/dm_f101_round_f --output {tmp_path}/out") == 0
    export_dir = capsys.readouterr().out.splitlines()[-1]
    text = "".join(
        file.read_text(encoding="utf-8") for file in Path(export_dir).glob("*.csv")
    )

    import_command = "import dm/dm_f101_round_f_v2 --replace --input"
    assert (
        run(
            f"{import_command} {write_files(tmp_path / 'good', {'report.csv': text.replace('105.', '205.')})}"
        )
        == 0
    )
    assert (
        run(
            f"{import_command} {write_files(tmp_path / 'bad', {'report.csv': text.replace('105.', 'x')})}"
        )
        == 1
    )
    assert_rows_equal(
        warehouse.table(FORM_101).read().select("balance_out_total"), [(105,)]
    )
    assert_rows_equal(
        warehouse.table(make_copy_spec(FORM_101)).read().select("balance_out_total"),
        [(205,)],
    )

    assert (
        run(
            f"edit-reports --input {tmp_path}/out --output {tmp_path}/edited --save {tmp_path}/edits"
        )
        == 0
    )
    assert_rows_equal(spark.read.parquet(f"{tmp_path}/edits").select("line_no"), [(2,)])

    assert run("show logs/etl_logs") == 0
    assert "LOAD_ft_posting_f" in capsys.readouterr().out
    assert (
        cli.main(
            [
                "run",
                "run_log_history",
                "--input",
                warehouse.root,
                "--save",
                f"{tmp_path}/log",
            ]
        )
        == 0
    )
    log = spark.read.parquet(f"{tmp_path}/log").orderBy("row_no").collect()
    assert (log[0].process_name, log[-1].process_name) == (
        FULL_LOAD,
        "FILL_F101_ROUND_F for 2018-02-01",
    )


def test_commands_share_detail_layer_and_never_publish_stale_reports(
    run, warehouse, tmp_path, capsys
):
    def close_and_assert_report(*expected, options=""):
        assert run(f"close --from 2018-01-01 --to 2018-01-31 {options}") == 0
        report = warehouse.table(FORM_101).read()
        assert_rows_equal(
            report.select("balance_in_rub", "turn_deb_total", "balance_out_total"),
            [expected],
        )

    def get_mart_versions():
        return [
            warehouse.table(mart).manifest().version
            for mart in (TURNOVER_MART, BALANCE_MART, FORM_101)
        ]

    landing_dir = write_files(tmp_path / "landing", DELIVERY_FILES)
    assert run(f"load --input {landing_dir}") == 0
    assert run("balances --from 2017-12-31 --to 2018-01-31 --strict") == 1
    assert run("form-101 --report-date 2018-02-01") == 1
    assert run("close --from 2018-02-01 --to 2018-02-28") == 1
    assert (
        get_mart_versions() == [0, 0, 0]
        and capsys.readouterr().err.count("has not been") == 3
    )
    assert run("close --from 2018-01-01 --to 2018-02-01") == 0
    close_and_assert_report(100, 5, 105)

    updated_files = {
        "ft_balance_f.csv": DELIVERY_FILES["ft_balance_f.csv"].replace("100", "900")
    }
    assert run(f"merge --input {write_files(tmp_path / 'changed', updated_files)}") == 0
    assert run("form-101 --report-date 2018-02-01") == 1
    assert get_mart_versions() == [1, 1, 1] and "is outdated" in capsys.readouterr().err
    close_and_assert_report(900, 5, 905)
    assert get_mart_versions() == [1, 2, 2]
    assert_rows_equal(
        warehouse.table(BALANCE_MART).read(["2018-02-01"]).select("balance_out"),
        [(905,)],
    )

    assert run("truncate ds/ft_posting_f") == 0
    close_and_assert_report(900, None, 900)
    assert_rows_equal(warehouse.table(TURNOVER_MART).read(), [])
    assert run(f"load --input {landing_dir}") == 0
    close_and_assert_report(100, 5, 105)
    close_and_assert_report(0, 10, 210, options="--rouble-codes 810 --default-rate 2")


def test_exit_codes_distinguish_rejected_data_from_usage_errors(run, tmp_path, capsys):
    assert (
        run(
            f"load --input {write_files(tmp_path / 'landing', {'ft_balance_f.csv': 'on_date'})}"
        )
        == 1
    )
    assert "ft_posting_f: the file is missing" in capsys.readouterr().err
    (tmp_path / "empty").mkdir()
    assert run(f"load --input {tmp_path}/empty") == 1
    assert run(f"load --input {tmp_path}/nowhere") == 2
    assert run(f"form-101 --books {tmp_path} --report-date 2018-02-15") == 2
    assert run("turnover --from 2018-01-09") == 2
    assert "no accounts have been loaded" in capsys.readouterr().err


def test_list_prints_jobs_and_tables(capsys):
    assert cli.main(["list"]) == 0
    assert {"form_101", "dm/dm_f101_round_f"} <= set(capsys.readouterr().out.split())


def test_job_accepts_command_line_arguments(run, spark, data_root, tmp_path):
    command = f"run daily_rate_calendar --input {data_root}/sf0.001 --save {tmp_path}/rates --set".split()
    assert cli.main([*command, "days=2018-02-01"]) == 2
    assert cli.main([*command, "period=February"]) == 2
    assert cli.main([*command, "period=2018-02-01..2018-02-02"]) == 0
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/rates").select("on_date").distinct(),
        zip(["2018-02-01", "2018-02-02"]),
    )
