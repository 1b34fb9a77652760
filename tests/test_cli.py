"""Test the CLI end to end, from publishing messages to reporting and maintenance."""

from __future__ import annotations

import shlex

import pytest

from tests.builders import at, transaction, write_tables
from tests.compare import collect_rows
from txnwatch.cli import main
from txnwatch.cli.commands import COMMANDS
from txnwatch.schemas import ERASURE_REQUESTS, LEDGER

TABLES = {
    LEDGER.name: [
        transaction("large", "ann", amount=900),
        transaction("here", "bob", "10:00", location="X"),
        transaction("there", "bob", "10:06", location="Y"),
        transaction("plain", "cy", "2024-01-05T10:00"),
    ],
    ERASURE_REQUESTS.name: [
        {"request_id": 1, "user_id": "ann", "requested_at": at("12:00")}
    ],
}


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Provide a CLI runner that expands `@` to the test's temp directory and returns stdout."""
    write_tables(tmp_path / "tables", TABLES)

    def run_command(line, exit_code=0):
        assert main(shlex.split(line.replace("@", f"{tmp_path}/")), spark) == exit_code
        return capsys.readouterr().out.strip()

    return run_command


def test_pipeline_runs_end_to_end_and_is_idempotent(run, store, tmp_path):
    assert run("publish --tables @tables --message-folder @topic") == "{'sent': 4}"
    common_args = "--message-folder @topic --store @store --threshold 800"
    assert "true" in run(f"run {common_args} --reports @reports")
    assert [table.count() for table in store.books] == [4, 3, 1]
    assert {path.name for path in (tmp_path / "reports").glob("[!.]*")} == {
        "validation",
        "reconciliation_statement.txt",
        "fraud_by_merchant.csv",
        "fraud_analysis_report.json",
        "fraud_analysis_report.txt",
        "fraud_summary.csv",
        "fraud_type_share.csv",
        "fraud_timeseries.csv",
        "analytical_report",
    }
    assert run(f"detect {common_args} --checkpoint @new --until end-of-input") == "{}"
    assert "inserted=0" in run("validate --store @store --reports @reports")


def test_maintenance_commands(run, store, caplog):
    assert "'wallet_transactions': 4" in run("setup --store @store --load-from @tables")
    assert run("backfill --store @store") == "{'added': 2}"
    assert run("dedup --store @store") == "{'kept': 2}"
    assert run("resync --store @store") == "{'changed': 2}"
    run("erase --store @store --requests @tables", exit_code=1)
    assert (
        "incomplete until you delete" in caplog.text
        and "wallet_transactions/v0" in caplog.text
    )
    run("archive --store @store --archive @archive --before 2024-01-02")
    assert "wallet_transactions/v0" in run("compact --store @store")
    assert collect_rows(store.ledger, "transaction_id") == [("plain",)]


def test_monitor_and_scoring_commands(run):
    run("publish --tables @tables --message-folder @topic")
    stream_args = "--message-folder @topic --store @store --until caught-up"
    assert "'hourly_category_totals': 2" in run(
        f"monitor categories {stream_args} --checkpoint @one"
    )
    run("train --tables @tables --before 2024-02-01 --model @model")
    assert (
        run(f"score --model @model {stream_args} --checkpoint @two")
        == "{'payment_scores': 4}"
    )


@pytest.mark.parametrize(
    ("line", "written"),
    [
        ("statement --output @statement.txt", "statement.txt"),
        ("merchant-csv --output @merchants.csv", "merchants.csv"),
        ("analysis --reports @. --formats text", "fraud_analysis_report.txt"),
        ("analytical --reports @.", "hourly_pattern.csv"),
        ("screen --output @alerts", "alerts/_SUCCESS"),
        ("mask --output @masked", "masked/_SUCCESS"),
        ("query transaction_totals --output @totals", "totals/_SUCCESS"),
    ],
)
def test_command_writes_output_file(run, tmp_path, line, written):
    run(f"{line} --tables @tables")
    assert (tmp_path / written).exists()


def test_sql_binds_numeric_and_string_parameters(run):
    statement = "SELECT transaction_id FROM transactions WHERE amount > :least OR location = :place"
    output = run(
        f"sql '{statement}' --tables @tables --param least=99.5 --param place=Y"
    )
    assert "large" in output and "there" in output and "plain" not in output


def test_query_list_includes_descriptions(capsys):
    with pytest.raises(SystemExit, match="0"):
        main(["query", "--list"])
    assert (
        "The ranges of topic offsets that were never read." in capsys.readouterr().out
    )


def test_failure_returns_exit_code_one(spark, tmp_path):
    assert main(["query", "transaction_totals", "--tables", str(tmp_path)], spark) == 1


@pytest.mark.parametrize("command", COMMANDS)
def test_every_command_has_help(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        main([command, "--help"])
    assert f"txnwatch {command}" in capsys.readouterr().out
