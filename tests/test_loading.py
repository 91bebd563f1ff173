"""Test loading JSON deliveries. Most tests start with the golden dataset loaded as delivery 1."""

import json
import shutil
from datetime import date

import pytest

from duebook.model import CLIENTS, LOANS, PAYMENTS
from duebook.plans.dashboard.report import REPORT_VIEW
from duebook.plans.warehouse.layers import QUARANTINE, Warehouse
from duebook.plans.warehouse.tolerant_load import warehouse_first_load
from tests.support import (
    at,
    client,
    loan,
    payment,
    records,
    values,
    write_tables,
)

FIRST_LOAD_TS = at("2024-04-01T03:00")
NEW_PAYMENT = payment(1, "AAA-00001", 4, "2024-04-30", amount=16_666)


def get_file_mtimes(folder):
    return {
        path: path.stat().st_mtime_ns for path in folder.rglob("*") if path.is_file()
    }


def test_initial_load_quarantines_orphans_and_is_idempotent(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "book",
        borrowers=[client(1)],
        loans=[loan(1, "A"), loan(2, "B")],
        payments=[payment(1, "A", 1), payment(2, "B", 1), payment(1, "C", 1)],
    )
    output_dir = tmp_path / "warehouse"
    first_result = records(
        warehouse_first_load(spark, data_dir, output=str(output_dir))
    )
    initial_mtimes = get_file_mtimes(output_dir)
    assert (
        records(warehouse_first_load(spark, data_dir, output=str(output_dir)))
        == first_result
    )
    assert get_file_mtimes(output_dir) == initial_mtimes
    quarantined_feeds = values(
        Warehouse(spark, str(output_dir)).read(QUARANTINE), "feed"
    )
    assert quarantined_feeds == ["loan_feed", "payment_feed", "payment_feed"]
