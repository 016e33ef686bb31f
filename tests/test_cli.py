"""Tests for the command-line interface."""

from __future__ import annotations

import pytest

from logkiln import Warehouse
from logkiln.cli import main
from logkiln.jobs.sql import reference_sql
from logkiln.jobs.workspace import open_seeded_warehouse
from tests.helpers import assert_same_rows, create_bronze_df, bronze_row, connect_duckdb


@pytest.fixture
def run(spark, tmp_path, capsys):
    def run_command(*args, status=0):
        assert (
            main(["--warehouse", str(tmp_path / "warehouse"), *map(str, args)])
            == status
        )
        return capsys.readouterr().out

    return run_command


def test_commands_run_end_to_end_on_shared_warehouse(run, tmp_path, warehouse):
    (tmp_path / "app.log").write_text(
        "[t] ERROR (db): disk full\nt | warn | api | disk slow\nhello\n"
    )
    assert "ready" in run("init")
    assert "added 3 records" in run("ingest", tmp_path / "app.log", "--once")
    assert "added 0 records" in run("ingest", tmp_path / "app.log", "--once")
    assert "added 3 rows, 1 of them unread" in run("run", "--parser", "mixed")
    assert "added 0 rows" in run("run")
    assert "WARN" in run("show", "silver") and "hello" not in run(
        "show", "bronze", "--limit", 2
    )
    search_output = run("search", "DISK", "--without", "slow")
    assert "disk full" in search_output and "disk slow" not in search_output

    shifted_df = warehouse.silver.read().selectExpr(
        "id + 1 AS id", "parsed_by", "parsed_at + INTERVAL 1 DAY AS parsed_at"
    )
    warehouse.silver.append(shifted_df)
    assert "repeated_ids: 2" in run("audit", tmp_path / "before", status=1)
    for command in ("repair", "rebuild", "compact", "archive"):
        run(command)
    assert "orphans: 0" in run("audit", tmp_path / "after")


def test_audit_passes_after_import_and_archive(spark, run, tmp_path):
    source_warehouse = Warehouse(spark, str(tmp_path / "other")).init()
    source_warehouse.bronze.append(
        create_bronze_df(
            spark, [bronze_row(id, ingested=id % 2 * 9 * 86_400) for id in (1, 2, 3)]
        )
    )
    assert "added 3 records" in run("import", source_warehouse.root)
    run("run")
    run("archive")
    assert "id_gaps: 0" in run("audit", tmp_path / "findings")
    assert "raw_logs/version-000000001" in run("superseded")


def test_model_call_concurrency_is_configurable(run, warehouse, monkeypatch):
    clients = []
    monkeypatch.setattr(
        "logkiln.plans.repair.rebuild_silver",
        lambda _, parser: clients.append(parser.client.live),
    )
    run("rebuild", "--parser", "llm", "--model-tasks", 300, "--calls-per-task", 2)
    assert [(client.tasks, client.calls_per_task) for client in clients] == [(300, 2)]


def test_usage_errors_exit_with_status_2_and_write_nothing(run, tmp_path):
    run("show", "silver", status=2)
    run("run", "--parser", "regexp", status=2)
    assert not (tmp_path / "warehouse").exists()


def test_watch_and_follow_make_records_searchable(run, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "app.log").write_text("[t] ERROR (db): disk full\n")
    run("watch", tmp_path / "in", "--source", "fleet")
    run("follow")
    assert "fleet" in run("search", "disk")


@pytest.mark.parametrize("name", ["pending_backlog", "ingest_ledger", "error_bursts"])
def test_warehouse_reports_match_reference_sql(
    spark, run, awkward_data, tmp_path, name
):
    open_seeded_warehouse(spark, awkward_data, str(tmp_path / "warehouse"))
    run("report", name, "--result", tmp_path / "result")
    expected = connect_duckdb(awkward_data).sql(reference_sql(name)).fetchall()
    assert_same_rows(spark.read.parquet(str(tmp_path / "result")).collect(), expected)


def test_job_command_runs_built_in_jobs(spark, run, awkward_data, tmp_path):
    assert "regex_drift" in run(
        "job", "audit_layers", awkward_data, "--output", tmp_path / "findings"
    )
    run("job", "show_bronze", awkward_data, "--result", tmp_path / "result")
    assert spark.read.parquet(str(tmp_path / "findings")).columns == [
        "check_name",
        "first_id",
        "last_id",
    ]
    assert spark.read.parquet(str(tmp_path / "result")).count() == 20
