"""Test arrears on long-term loans with missed and late payments at 64-bit mask block boundaries."""

import random
from datetime import timedelta
from pathlib import Path

import pytest
from dateutil.relativedelta import relativedelta

from duebook.plans.schedules import arrears
from tests.support import (
    assert_records_equal,
    at,
    loan,
    payment,
    query_duckdb,
    records,
    write_tables,
)

UNPAID_PAYMENT_NUMBERS = [
    [],
    [1],
    [63],
    [64],
    [63, 64],
    [127],
    [128, 150],
    range(64, 128),
    range(200),
]
JOBS = [
    arrears.loan_status_as_of,
    arrears.schedule_reconciliation,
    arrears.month_end_arrears,
    arrears.arrears_roll_rates,
]


@pytest.fixture(scope="module")
def long_loans_dir(tmp_path_factory):
    rng, loans, payments = random.Random(2), [], []
    for client_id, unpaid_numbers in enumerate(UNPAID_PAYMENT_NUMBERS):
        for term in (63, 64, 128, 170):
            start_date = rng.choice(["2010-01-31", "2010-04-30", "2011-02-15"])
            loan_name = f"TERM-{term}"
            loans.append(loan(client_id, loan_name, start=start_date, term=term))
            for number in sorted({*range(term + 2), 300} - set(unpaid_numbers)):
                due_at = at(start_date) + relativedelta(
                    months=number - 1, days=rng.choice([0] * 30 + [-1])
                )
                paid_at = due_at + timedelta(rng.choice([0] * 12 + [-40, 1, 45, 200]))
                amount = rng.choice([10_000] * 9 + [1])
                payments.append(
                    payment(
                        client_id, loan_name, number, str(due_at), str(paid_at), amount
                    )
                )
    return write_tables(
        tmp_path_factory.mktemp("long"), loans=loans[1:], payments=payments
    )


@pytest.mark.parametrize("job", JOBS)
def test_bitmask_schedules_match_reference_sql(spark, long_loans_dir, job):
    sql = (
        Path(arrears.__file__)
        .with_name(f"{job.__name__}.sql")
        .read_text(encoding="utf-8")
    )
    assert_records_equal(
        records(job(spark, long_loans_dir)), query_duckdb(long_loans_dir, sql)
    )
