import csv
import io
import json

import pyarrow.parquet as pq
import pytest

from duebook import cli
from duebook.model import ENTITIES
from duebook.plans.catalog import discover_jobs
from duebook.plans.dashboard.report import REPORT_VIEW, book_runs, overdue_report
from duebook.sources.store import Store
from duebook.sources.tables import TABLE_COLUMNS
from duebook.streaming.catalog import STREAMS
from tests import golden
from tests.support import (
    make_arrow_table,
    at,
    client,
    make_feed_batch,
    values,
    write_delivery,
)


@pytest.fixture
def run(spark, monkeypatch, capsys):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)

    def run_command(*args):
        exit_code = cli.main([str(arg) for arg in args])
        captured = capsys.readouterr()
        return exit_code, captured.err if exit_code else captured.out

    return run_command


def test_invalid_delivery_fails_unless_quarantine_is_enabled(run, tmp_path):
    write_delivery(tmp_path / "in", 1, clients=[client(1), client(2, income=None)])
    load_args = (
        "load",
        "--deliveries",
        tmp_path / "in",
        "--warehouse",
        tmp_path / "dwh",
    )
    exit_code, message = run(*load_args, "--all")
    assert exit_code == 1 and "missing income" in message
    quarantine_result = run(*load_args, "--all-with-quarantine")
    assert quarantine_result == (0, "loaded deliveries [1] and set 1 rows aside\n")


def test_notify_reports_queued_message_count(run, golden_dir, tmp_path):
    result = run(
        "notify", "--data", golden_dir, "--outbox", tmp_path, "--day", "2024-03-01"
    )
    assert result == (0, "2 messages are queued for 2024-03-01\n")


def test_report_fails_on_missing_warehouse_directory(run, tmp_path):
    exit_code, message = run("report", "--warehouse", tmp_path / "nowhere")
    assert exit_code == 1 and "does not exist" in message


def test_job_accepts_parameters_as_cli_options(spark, run, golden_dir, tmp_path):
    date_args = ("--first-day", "2024-01-31", "--last-day", "2024-03-31")
    job_args = (
        "run",
        "period_kpis",
        "--data",
        golden_dir,
        *date_args,
        "--buckets",
        "До 50 000",
    )
    assert "|49999" in run(*job_args)[1]
    assert run(*job_args, "--result", tmp_path / "kpis")[0] == 0
    assert values(spark.read.parquet(str(tmp_path / "kpis")), "principal") == [49_999]
    exit_code, message = run(*job_args, "--result", tmp_path / "kpis")
    assert exit_code == 1 and "never replaced" in message


def test_jobs_read_bucketed_catalog_tables(run, golden_dir):
    assert (
        run("bucket", "--data", golden_dir, "--database", "lender", "--buckets", 2)[0]
        == 0
    )
    job_args = ("run", "overdue_by_month_and_amount", "--data")
    assert run(*job_args, "catalog:lender") == (0, run(*job_args, golden_dir)[1])


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        cli.main(["run", "--help"])
    assert {"overdue_by_month_and_amount", *discover_jobs()} <= set(
        capsys.readouterr().out.split()
    )


@pytest.fixture(scope="module")
def arrivals_dir(tmp_path_factory):
    folder = tmp_path_factory.mktemp("arrivals")
    for entity, rows in zip(ENTITIES, (golden.CLIENTS, golden.LOANS, golden.PAYMENTS)):
        (folder / entity.feed_table).mkdir()
        lines = (json.dumps(row, default=str) for row in make_feed_batch(1, *rows))
        (folder / entity.feed_table / "1.json").write_text("\n".join(lines))
    event_ts = at("2025-07-01")
    notice = {"notice_id": 1, "client_id": 1, "sent_at": event_ts}
    inbox_file = {"branch_id": 1, "file_name": "loans_1.json", "received_at": event_ts}
    for name, row in {"notices": notice, "inbox_files": inbox_file}.items():
        (folder / name).mkdir()
        pq.write_table(
            make_arrow_table([row], TABLE_COLUMNS[name]), folder / name / "1.parquet"
        )
    return folder


EXPECTED_STREAM_ROW_COUNTS = {
    "payments_to_mart": len(golden.PAYMENTS),
    "payments_await_loans": len(golden.PAYMENTS),
    "overdue_report": len(golden.EXPECTED_REPORT),
    "debtor_summary": 3,
    "overdue_alerts": 5,
    "client_upsert": len(golden.CLIENTS),
    "batch_arrivals": 1,
    "notice_counts": 1,
}


@pytest.mark.parametrize("name", STREAMS)
def test_stream_processes_available_data(
    spark, run, name, arrivals_dir, golden_dir, tmp_path
):
    data_args = ("--data", golden_dir) if STREAMS[name].loaded else ()
    command = (
        "stream",
        name,
        "--arrivals",
        arrivals_dir,
        "--store",
        tmp_path,
        *data_args,
    )
    assert run(*command, "--result", tmp_path / "result")[0] == 0
    assert Store(spark, str(tmp_path)).loads() == [0]
    assert (
        pq.read_table(tmp_path / "result").num_rows == EXPECTED_STREAM_ROW_COUNTS[name]
    )
