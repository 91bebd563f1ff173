"""Test that a dataset bucketed by loan gives the same results without shuffling payments."""

import pytest
from pyspark.errors import AnalysisException

from duebook.plans.behaviour.sequences import overdue_transitions, overdue_vintages
from duebook.plans.dashboard.debtors import debtor_summary
from duebook.plans.dashboard.report import overdue_by_month_and_amount, overdue_payments
from duebook.plans.schedules.arrears import loan_status_as_of, month_end_arrears
from duebook.sources.tables import CATALOG_PREFIX, read_dataset, save_bucketed_dataset
from tests.support import assert_records_equal, get_physical_plan, records

BUCKETS = 8
JOBS = [
    overdue_by_month_and_amount,
    overdue_payments,
    debtor_summary,
    overdue_transitions,
    overdue_vintages,
    loan_status_as_of,
    month_end_arrears,
]


@pytest.fixture(scope="module")
def bucketed(spark, awkward_dir):
    return save_bucketed_dataset(
        read_dataset(spark, awkward_dir), "awkward_book", BUCKETS
    )


def get_pre_join_operators(plan):
    """Return the physical operators between the payments scan and its first join."""
    lines = plan[: plan.index(".payments[")].splitlines()
    depths = [len(line) - len(line.lstrip(" :+-")) for line in lines]
    operators, depth = [], depths[-1]
    for line, line_depth in zip(reversed(lines), reversed(depths)):
        if line_depth < depth:
            if "Join" in line:
                return operators
            operators.append(line[line_depth:].split()[0])
            depth = line_depth
    raise AssertionError("the payments are never joined")


@pytest.mark.parametrize("job", JOBS)
def test_bucketed_payments_are_joined_without_shuffle(
    spark, bucketed, awkward_dir, job, as_on_a_cluster
):
    result = job(spark, bucketed)
    operators = get_pre_join_operators(get_physical_plan(result))
    assert operators and "Exchange" not in operators
    assert_records_equal(records(result), records(job(spark, awkward_dir)))


def test_writes_one_file_per_bucket(spark, bucketed):
    assert len(read_dataset(spark, bucketed).payments.inputFiles()) == BUCKETS


def test_existing_tables_are_not_overwritten(spark, bucketed, golden_dir):
    with pytest.raises(AnalysisException, match="ALREADY_EXISTS"):
        save_bucketed_dataset(
            read_dataset(spark, golden_dir), bucketed.removeprefix(CATALOG_PREFIX), 2
        )
