"""Test that the incremental report after each part matches a full recomputation from the mart."""

from duebook.operators.runs import mart_runs
from duebook.plans.dashboard.report import (
    REPORT_KEY,
    OVERDUE_MEASURES,
    aggregate_report,
)
from duebook.plans.warehouse.layers import MART, Warehouse
from duebook.plans.warehouse.staged_migration import split_load_report
from tests import golden
from tests.support import (
    client,
    loan,
    corrupt_table_files,
    payment,
    values,
    write_tables,
)

COLUMNS = [*REPORT_KEY, *OVERDUE_MEASURES]


def assert_reports_cover_the_mart(spark, data_dir, output_dir, parts):
    reports_df = split_load_report(spark, data_dir, parts=parts, output=str(output_dir))
    warehouse = Warehouse(spark, str(output_dir / "warehouse"))
    for part_no in range(1, parts + 1):
        expected_df = aggregate_report(
            mart_runs(warehouse.read_loads(MART, range(1, part_no + 1)))
        )
        assert values(reports_df.where(f"part_no = {part_no}"), *COLUMNS) == values(
            expected_df, *COLUMNS
        )


def test_report_does_not_read_earlier_mart_loads(spark, tmp_path, monkeypatch):
    original_merge = Warehouse.merge

    def merge_and_corrupt_previous_load(warehouse, load_no, *args, **kwargs):
        original_merge(warehouse, load_no, *args, **kwargs)
        if load_no > 1:
            corrupt_table_files(f"{warehouse.path(MART)}/load_no={load_no - 1}")

    monkeypatch.setattr(Warehouse, "merge", merge_and_corrupt_previous_load)
    amounts = {"A": 10_000, "B": 700, "C": 30, "D": 10_000, "E": 4}
    data_dir = write_tables(
        tmp_path / "book",
        borrowers=[client(1)],
        loans=[loan(1, name) for name in amounts],
        payments=[
            payment(1, name, 1, amount=amount) for name, amount in amounts.items()
        ],
    )
    reports_df = split_load_report(
        spark, data_dir, parts=3, output=str(tmp_path / "output")
    )
    expected = [(1, 2, 1, 700), (2, 4, 2, 730), (3, 5, 3, 734)]
    assert values(reports_df, "part_no", *OVERDUE_MEASURES) == expected


def test_reports_match_full_mart_with_duplicates_and_nulls(spark, tmp_path):
    # The two copies of loan B fall into different parts.
    loans = [
        loan(1, None),
        loan(1, "A", amount=None),
        loan(1, "B"),
        loan(1, "B"),
        loan(1, "C"),
    ]
    payments = [payment(1, name, 1, amount=500) for name in (None, "A", "B", "B", "C")]
    payments += [
        payment(1, "A", 2, amount=None),
        payment(1, "C", 2) | {"payment_date": None},
    ]
    data_dir = write_tables(
        tmp_path / "book",
        borrowers=[client(1), client(1)],
        loans=loans,
        payments=payments,
    )
    assert_reports_cover_the_mart(spark, data_dir, tmp_path / "output", parts=2)


def test_payment_with_null_number_is_counted_once(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        borrowers=[client(1)],
        loans=[loan(1, "A")],
        payments=[payment(1, "A", None, amount=500)],
    )
    reports_df = split_load_report(spark, data_dir, parts=2)
    assert values(reports_df, "part_no", *OVERDUE_MEASURES) == [
        (1, 1, 1, 500),
        (2, 1, 1, 500),
    ]


def test_rerun_handles_new_payments_for_existing_loans(spark, golden_dir, tmp_path):
    split_load_report(spark, golden_dir, parts=1, output=str(tmp_path / "output"))
    payments = [*golden.PAYMENTS, golden.PAYMENTS[0] | {"payment_number": 40}]
    updated_dir = write_tables(
        tmp_path / "book",
        borrowers=golden.CLIENTS,
        loans=golden.LOANS,
        payments=payments,
    )
    assert_reports_cover_the_mart(spark, updated_dir, tmp_path / "output", parts=2)
