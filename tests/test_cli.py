"""Tests for the command-line interface."""

import json
import logging
import shutil

import pytest

from tallyworks.catalogue import reports
from tallyworks.cli import main
from tallyworks.sources.store import TableStore
from tallyworks.streaming.jobs import JOBS
from tests.support import tuples


@pytest.fixture(autouse=True)
def restore_log_level(spark, caplog):
    caplog.set_level(logging.INFO, "tallyworks")


def test_list_prints_every_report_with_description(capsys):
    assert main(["list"]) == 0
    lines = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [name for name, _ in lines] == list(reports())


def test_report_prints_and_exports_result(spark, small_dir, tmp_path, capsys):
    assert (
        main(["report", "movement_mix", small_dir, "--output-dir", str(tmp_path)]) == 0
    )
    assert "TRANSFER_OUT" in capsys.readouterr().out and list(
        TableStore(spark, tmp_path)
    ) == ["movement_mix"]


def test_set_option_filters_report_rows(spark, small_dir, tmp_path):
    def get_medal_series(*cli_args):
        assert (
            main(
                [
                    "report",
                    "athlete_dashboard_refresh",
                    small_dir,
                    "--output-dir",
                    str(tmp_path),
                    *cli_args,
                ]
            )
            == 0
        )
        panel_df = TableStore(spark, tmp_path)["athlete_dashboard_refresh"].filter(
            "panel = 'medals_by_year'"
        )
        return set(tuples(panel_df, "label", "series"))

    unfiltered = get_medal_series()
    filtered = get_medal_series("--set", "medal=Gold", "--set", "years=[1990, 2014]")
    expected = {
        (year, medal)
        for year, medal in unfiltered
        if medal == "Gold" and "1990" <= year <= "2014"
    }
    assert filtered == expected and 0 < len(filtered) < len(unfiltered)
    assert (
        main(["report", "receivables_aging", small_dir, "--set", "as_of_date=soon"])
        == 1
    )


def test_run_requests_reads_json_file(spark, small_dir, tmp_path):
    chart_request = {
        "report": "explorer_scatter_points",
        "arguments": {"plots": [{"x": "sport", "y": "age"}], "cap": 5},
    }
    (tmp_path / "requests.json").write_text(json.dumps([chart_request]))
    assert (
        main(
            [
                "run-requests",
                small_dir,
                str(tmp_path / "out"),
                str(tmp_path / "requests.json"),
            ]
        )
        == 0
    )
    assert TableStore(spark, tmp_path / "out")["result_1"].count() == 5


def test_raw_files_are_loaded_edited_and_queried(spark, tmp_path):
    for branch, amount in (("north", 2), ("south", 3)):
        (tmp_path / "in" / branch).mkdir(parents=True)
        (tmp_path / "in" / branch / "2024 Sales.csv").write_text(f"amount\n{amount}\n")
    assert main(["load-uploads", str(tmp_path / "in"), str(tmp_path / "tables")]) == 0
    (tmp_path / "rows.jsonl").write_text('["40"]\n["many"]\n')
    (tmp_path / "keys.txt").write_text("3\n\n")
    assert (
        main(
            [
                "append-rows",
                str(tmp_path / "tables"),
                "t_2024_sales",
                str(tmp_path / "rows.jsonl"),
            ]
        )
        == 0
    )
    assert (
        main(
            [
                "delete-keys",
                str(tmp_path / "tables"),
                "t_2024_sales",
                "amount",
                str(tmp_path / "keys.txt"),
            ]
        )
        == 0
    )
    assert (
        main(
            [
                "sql",
                str(tmp_path / "tables"),
                str(tmp_path / "out"),
                "SELECT sum(amount) FROM t_2024_sales",
            ]
        )
        == 0
    )
    assert tuples(TableStore(spark, tmp_path / "out")["result"]) == [(42,)]


def test_build_finance_database_and_withdraw_orders(spark, small_dir, tmp_path):
    (tmp_path / "orders.txt").write_text("")
    assert main(["withdraw-orders", "ledger", str(tmp_path / "orders.txt")]) == 1
    assert (
        main(
            [
                "build-finance-database",
                small_dir,
                "ledger",
                "--location",
                str(tmp_path / "db"),
            ]
        )
        == 0
    )
    order_id, row_count = spark.sql(
        "SELECT max(order_id), count(*) FROM ledger.receivables_aging"
    ).first()
    (tmp_path / "orders.txt").write_text(f"{order_id}\n")
    assert main(["withdraw-orders", "ledger", str(tmp_path / "orders.txt")]) == 0
    remaining_ids = [
        value
        for (value,) in tuples(spark.table("ledger.receivables_aging"), "order_id")
    ]
    assert (
        order_id not in remaining_ids and row_count - 5 < len(remaining_ids) < row_count
    )


def test_raw_partner_files_are_loaded(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "rates.txt").write_text(
        "name;rate\nZoë;1,5\n", encoding="cp1252"
    )
    assert (
        main(["load-partner-files", str(tmp_path / "in"), str(tmp_path / "out")]) == 0
    )
    assert tuples(TableStore(spark, tmp_path / "out")["rates"]) == [("Zoë", 1.5)]


def test_review_actions_is_idempotent_and_rejects_earlier_dates(
    spark, small_dir, tmp_path
):
    exit_codes = [
        main(["review-actions", small_dir, str(tmp_path), f"2025-12-{day}"])
        for day in (20, 20, 19)
    ]
    assert exit_codes == [0, 0, 1] and TableStore(spark, tmp_path).version == 1


@pytest.mark.parametrize("command", ["merge-snapshots", "refresh-cash-flow"])
def test_equivalent_input_paths_are_processed_once(spark, messy_dir, tmp_path, command):
    for input_path in (messy_dir, f"{messy_dir}/./"):
        assert main([command, input_path, str(tmp_path)]) == 0
    assert TableStore(spark, tmp_path).version == 1


@pytest.mark.parametrize("name", JOBS)
def test_follow_runs_every_streaming_job(spark, messy_dir, tmp_path, name):
    for table in (*JOBS[name].streamed, *JOBS[name].static):
        (tmp_path / f"{table}.parquet").mkdir()
        shutil.copy(f"{messy_dir}/{table}.parquet", tmp_path / f"{table}.parquet")
    assert main(["follow", name, str(tmp_path), str(tmp_path / "out")]) == 0
    assert not JOBS[name].read(spark, str(tmp_path / "out")).isEmpty()


@pytest.mark.parametrize(
    "command", ["analyze-inventory", "release-package", "export-finance"]
)
def test_missing_input_exits_with_error(tmp_path, caplog, command):
    assert main([command, str(tmp_path), str(tmp_path / "out")]) == 1
    assert caplog.records[-1].levelname == "ERROR"
