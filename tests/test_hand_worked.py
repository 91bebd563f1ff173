"""Check jobs against hand-calculated results to catch bugs shared with their reference SQL.

The input is the golden dataset plus two synthetic deliveries and a few notices and inbox files.
"""

from datetime import date

import pytest
from pytest import approx

from duebook.plans.catalog import discover_jobs
from tests import golden
from tests.support import (
    at,
    client,
    make_feed_batch,
    loan,
    payment,
    values,
    write_tables,
)

JOBS = discover_jobs()
JAN, FEB, MAR, APR = (date(2024, month, 1) for month in range(1, 5))
PARAMETERS = {"debtor_profile": {"year": 2024}, "split_load_report": {"parts": 2}}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    income_update = client(1, income=1)
    duplicate_passport = client(6, passport="00 00 000005")
    invalid_client = client(7, gender="?", income=None)
    backdated_payment = payment(1, "AAA-00001", 4, "2024-01-15", amount=0)
    notice_outcomes = [(1, "delivered"), (5, "failed"), (5, "failed")]
    file_names = [
        f"{name}_{n}.json" for name in ("clients", "loans", "payments") for n in (1, 10)
    ]
    return write_tables(
        tmp_path_factory.mktemp("hand-worked"),
        borrowers=golden.CLIENTS,
        loans=golden.LOANS,
        payments=golden.PAYMENTS,
        borrower_feed=make_feed_batch(1, income_update, client(5))
        + make_feed_batch(
            2, income_update, client(5, income=9), duplicate_passport, invalid_client
        ),
        loan_feed=make_feed_batch(1, loan(5, "N"))
        + make_feed_batch(2, loan(5, "N"), loan(8, "X")),
        payment_feed=make_feed_batch(1, payment(5, "N", 1), payment(8, "X", 1))
        + make_feed_batch(2, payment(5, "N", 1, amount=4_000), backdated_payment),
        notices=[
            golden.PAYMENTS[idx]
            | {"notice_id": n, "outcome": outcome, "sent_at": at("2024-03-03")}
            for n, (idx, outcome) in enumerate(notice_outcomes)
        ],
        inbox_files=[
            {"branch_id": 1, "file_name": name, "received_at": at("2025-07-01")}
            for name in file_names
        ],
    )


def test_streaks_and_forecast_for_underpayments_interrupted_by_full_payment(
    spark, tmp_path
):
    amounts = [9_000, 9_000, 9_000, 10_000, 9_000]
    input_dir = write_tables(
        tmp_path,
        loans=[loan(1, "A", term=25, end="2026-01-10")],
        payments=[
            payment(1, "A", n, amount=amount)
            for n, amount in enumerate(amounts, start=1)
        ],
    )
    streaks_df = JOBS["overdue_streaks"](spark, input_dir)
    assert values(streaks_df, "streak_length", "shortfall", "ongoing") == [
        (3, 3_000, False)
    ]
    forecast_df = JOBS["overdue_state_forecast"](spark, input_dir)
    actual = values(
        forecast_df.where("step = 2 AND expected_loans > 0"), "state", "expected_loans"
    )
    assert actual == [("on_time", approx(2 / 9)), ("short", approx(7 / 9))]


def test_maps_region_variant_to_most_common_spelling(spark, tmp_path):
    regions = ["Москва", "Москва", " москва", "Омск"]
    clients = [
        client(client_id, region=region) for client_id, region in enumerate(regions)
    ]
    spellings_df = JOBS["region_spellings"](
        spark, write_tables(tmp_path, borrowers=clients)
    )
    assert values(spellings_df, "region", "usual_spelling") == [(" москва", "Москва")]
