"""Test the stored output and idempotency of the single-table merges."""

import pytest

from duebook.plans.warehouse import core_merges, staging_merges
from duebook.plans.warehouse.layers import QUARANTINE
from duebook.sources.store import Store
from tests.support import (
    assert_records_equal,
    client,
    make_feed_batch,
    loan,
    payment,
    query_duckdb,
    records,
    values,
    write_tables,
)


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("merges"),
        borrowers=[client(1)],
        loans=[loan(1, "A"), loan(2, "UNOWNED")],
        payments=[payment(1, "A", 1), payment(2, "UNOWNED", 1), payment(1, "B", 1)],
        borrower_feed=make_feed_batch(
            1, client(2), client(3), client(3), client(4, fio=None)
        )
        + make_feed_batch(2, client(1, income=5)),
        loan_feed=make_feed_batch(1, loan(1, "B"), loan(1, None)),
        payment_feed=make_feed_batch(
            1, payment(1, "A", 2), payment(1, "C", 1), payment(1, "A", None)
        ),
    )


@pytest.mark.parametrize(
    "job",
    [
        staging_merges.stage_clients_upsert,
        staging_merges.stage_loans_insert_new,
        core_merges.core_clients_upsert,
        core_merges.core_loans_append,
        core_merges.mart_append,
    ],
)
def test_merge_is_idempotent(spark, data_dir, tmp_path, job):
    first_result = records(job(spark, data_dir, output=str(tmp_path)))
    assert_records_equal(
        records(job(spark, data_dir, output=str(tmp_path))), first_result
    )


@pytest.mark.parametrize(
    ("job", "added", "reasons"),
    [
        (staging_merges.stage_payments_insert_new, 2, ["missing payment_number"]),
        (
            core_merges.core_payments_append,
            1,
            ["missing payment_number", "no parent among the loans"],
        ),
    ],
)
def test_rerun_adds_no_payments_or_skipped_rows(
    spark, data_dir, tmp_path, job, added, reasons
):
    assert [job(spark, data_dir, output=str(tmp_path)).count() for _ in range(2)] == [
        added,
        0,
    ]
    assert (
        values(Store(spark, str(tmp_path)).read(staging_merges.SKIPPED), "reason")
        == reasons
    )


def test_quarantines_invalid_and_duplicate_clients(spark, data_dir, tmp_path):
    staging_merges.stage_clients_upsert(spark, data_dir, output=str(tmp_path))
    reasons = values(Store(spark, str(tmp_path)).read(QUARANTINE), "reason")
    assert reasons == ["missing fio", *["passport twice in the delivery"] * 2]


def test_mart_backfills_payments_for_late_arriving_parents(spark, data_dir):
    mart_df = core_merges.mart_append(spark, data_dir)
    assert values(mart_df, "loan_name", "payment_number", "income", "is_new") == [
        ("A", 1, 120_000, False),
        ("A", 2, 5, True),
        ("B", 1, 5, True),
        ("UNOWNED", 1, 120_000, True),
    ]


def test_new_loans_get_surrogate_keys_in_arrival_order(
    spark, awkward_dir, as_on_a_cluster
):
    expected = query_duckdb(
        awkward_dir,
        """
        SELECT * EXCLUDE (row_id, batch_no), batch_no AS added_in
        FROM (FROM loan_feed WHERE COLUMNS(*) IS NOT NULL)
        ANTI JOIN loans USING (client_id, loan_name)
        WHERE client_id IN (
            SELECT client_id FROM borrowers UNION SELECT client_id FROM borrower_feed
        )
        QUALIFY row_number() OVER (PARTITION BY client_id, loan_name ORDER BY batch_no, row_id) = 1
        ORDER BY batch_no, row_id
        """,
    )
    existing_loans = query_duckdb(awkward_dir, "SELECT *, NULL AS added_in FROM loans")
    core_loans = records(
        core_merges.core_loans_append(spark, awkward_dir).orderBy("id")
    )
    ids = [row.pop("id") for row in core_loans]
    assert ids[0] > 0 and len(set(ids)) == len(ids)
    assert_records_equal(core_loans[: len(existing_loans)], existing_loans)
    assert expected and core_loans[len(existing_loans) :] == expected
