"""Test the streaming jobs. Queries restart after each increment, which also covers recovery."""

import json
from datetime import date
from itertools import count

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from duebook.model import CLIENTS, INBOX_COLUMNS, LOANS, NOTICE_COLUMNS, PAYMENTS
from duebook.plans.dashboard.refresh import ADDED_PAYMENTS, STORED_REPORT
from duebook.plans.warehouse.layers import MART
from duebook.sources import folders
from duebook.sources.store import Store
from duebook.sources.tables import read_dataset
from duebook.streaming import aggregates, overdue
from duebook.streaming.runner import read_parquet_stream
from tests import golden
from tests.support import (
    make_arrow_table,
    at,
    client,
    make_dataframe,
    make_feed_batch,
    corrupt_table_files,
    payment,
    values,
)


class LandingDirectory:
    """A directory of Parquet files used as a streaming source."""

    def __init__(self, spark, directory, columns):
        directory.mkdir()
        self.folder = directory
        self.columns = columns
        self.numbers = count()
        self.stream = read_parquet_stream(spark, str(directory), columns)

    def add(self, rows):
        pq.write_table(
            make_arrow_table(rows, self.columns),
            self.folder / f"{next(self.numbers)}.parquet",
        )


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def book(spark, golden_dir):
    return read_dataset(spark, golden_dir)


@pytest.fixture
def feed(spark, tmp_path):
    return LandingDirectory(spark, tmp_path / "payments", PAYMENTS.feed_columns)


# Split the golden payments so that two payments for the same loan and month land in different
# batches. The duplicate keys must be ignored.
CORRECTIONS = [row | {"paid_fact_amount": 1} for row in golden.PAYMENTS]
INVALID_PAYMENTS = [
    payment(9, "UNKNOWN", 1, amount=0),
    golden.PAYMENTS[9] | {"payment_date": None},
]
INCREMENTS = [
    make_feed_batch(1, *INVALID_PAYMENTS, *golden.PAYMENTS[:8]),
    make_feed_batch(2, *golden.PAYMENTS[8:], *CORRECTIONS),
]


def test_streaming_report_matches_golden_report(store, book, feed):
    for batch in INCREMENTS:
        feed.add(batch)
        query = overdue.start_overdue_report(
            feed.stream, book.clients, book.loans, store
        )
        query.awaitTermination()
        corrupt_table_files(store.path(ADDED_PAYMENTS))
    report_df = store.read(STORED_REPORT).drop("added_payments")
    assert values(report_df, *report_df.columns) == [
        (row[0], *row[3:6], row[8]) for row in golden.EXPECTED_REPORT
    ]


def test_debtor_totals_count_each_loan_once_across_batches(store, book, feed):
    for batch in INCREMENTS:
        feed.add(batch)
        overdue.start_debtor_totals(feed.stream, book.loans, store).awaitTermination()
        corrupt_table_files(store.path(ADDED_PAYMENTS))
    assert values(
        store.read(overdue.CLIENT_TOTALS), *overdue.CLIENT_TOTALS.columns
    ) == [
        (1, 5, 2, 1, 1, date(2024, 3, 31)),
        (2, 2, 2, 1, 79_996, date(2024, 3, 15)),
        (3, 3, 2, 1, 10_000, date(2024, 3, 29)),
    ]


def test_alerts_once_per_loan_and_month_unless_already_notified(
    spark, store, book, feed
):
    notice_rows = [
        golden.PAYMENTS[1] | {"outcome": "delivered"},
        golden.PAYMENTS[2] | {"outcome": "failed"},
    ]
    notices_df = make_dataframe(spark, notice_rows, NOTICE_COLUMNS)
    for batch in INCREMENTS:
        feed.add(batch)
        overdue.start_overdue_alerts(
            feed.stream, book.loans, notices_df, store
        ).awaitTermination()
        corrupt_table_files(store.path(ADDED_PAYMENTS))
    alerts = values(
        store.read_loads(overdue.ALERTS), "client_id", "payment_number", "load_no"
    )
    assert alerts == [(1, 3, 0), (2, 1, 0), (2, 2, 0), (3, 1, 0)]


@pytest.mark.parametrize("load_finished", [False, True])
def test_micro_batch_replay_is_idempotent(
    spark, store, tmp_path, monkeypatch, load_finished
):
    client_feed = LandingDirectory(spark, tmp_path / "clients", CLIENTS.feed_columns)
    create_marker = folders.create_marker

    def simulate_commit_failure(*args):
        if load_finished:
            create_marker(*args)
        raise ConnectionError

    client_feed.add(
        make_feed_batch(5, client(1, income=1), client(1, income=2, phone=None))
    )
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(folders, "create_marker", simulate_commit_failure)
        aggregates.start_client_upserts(client_feed.stream, store).awaitTermination()
    client_feed.add(
        make_feed_batch(2, client(1, income=3))
        + make_feed_batch(6, client(1, gender="?"))
    )
    aggregates.start_client_upserts(client_feed.stream, store).awaitTermination()
    current_clients_df = store.read(aggregates.CURRENT_CLIENTS)
    columns = ["income", "phone", "first_batch", "last_batch", "times_delivered"]
    assert values(current_clients_df, *columns) == [(2, None, 2, 5, 3)]


def test_batch_is_released_only_after_earlier_batches_complete(spark, store, tmp_path):
    inbox = LandingDirectory(spark, tmp_path / "inbox", INBOX_COLUMNS)

    def ingest_and_get_releases(day, *file_stems):
        inbox.add(
            {"branch_id": 1, "file_name": f"{stem}.json", "received_at": at(day)}
            for stem in file_stems
        )
        aggregates.start_arrival_watch(inbox.stream, store).awaitTermination()
        return values(
            aggregates.delivery_releases(store),
            "batch_no",
            "complete_at",
            "released_at",
        )

    first_day, second_day = "2025-07-01", "2025-07-09"
    initial_files = [
        "clients_1",
        "loans_1",
        "clients_2",
        "loans_2",
        "payments_2",
        "PAYMENTS_1",
    ]
    assert ingest_and_get_releases(first_day, *initial_files) == [
        (1, None, None),
        (2, at(first_day), None),
    ]
    assert ingest_and_get_releases(second_day, "payments_1", "loans_2") == [
        (1, at(second_day), at(second_day)),
        (2, at(first_day), at(second_day)),
    ]


def test_late_and_duplicate_notices_are_counted_once(spark, store, tmp_path):
    notice_log = LandingDirectory(spark, tmp_path / "log", NOTICE_COLUMNS)
    notice = {
        "notice_id": 1,
        "client_id": 1,
        "outcome": "delivered",
        "sent_at": at("2022-01-01T23:59"),
    }
    query = aggregates.start_notice_counts(
        notice_log.stream, store, every="100 milliseconds"
    )
    notice_log.add(
        [
            notice,
            notice | {"notice_id": 2, "channel": "sms", "sent_at": at("2025-01-01")},
        ]
    )
    query.processAllAvailable()
    query.stop()
    notice_log.add([notice, notice | {"notice_id": 3, "outcome": "failed"}])
    aggregates.start_notice_counts(notice_log.stream, store).awaitTermination()
    assert values(
        store.read(aggregates.NOTICE_COUNTS), *aggregates.NOTICE_COUNTS.columns
    ) == [
        (date(2022, 1, 1), "(unknown)", 2, 1, 1, 1),
        (date(2025, 1, 1), "sms", 1, 1, 0, 1),
    ]


def test_stream_rejects_store_written_by_another_job(store, book, feed):
    store.commit({MART: store.read(MART)})
    with pytest.raises(ValueError, match="did not make"):
        overdue.start_debtor_totals(feed.stream, book.loans, store)
