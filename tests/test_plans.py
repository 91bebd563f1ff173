"""Check the physical plan properties that the jobs rely on to scale."""

import re

import pytest

from duebook.model import EXPORT_DAY
from duebook.operators.runs import mart_runs
from duebook.plans.behaviour.sequences import overdue_transitions, overdue_vintages
from duebook.plans.dashboard.debtors import top_debtors_by_region
from duebook.plans.dashboard.panels import period_kpis
from duebook.plans.dashboard.report import overdue_by_month_and_amount, overdue_report
from duebook.plans.intake.discovery import batch_discovery
from duebook.plans.intake.inspection import file_intake_verdicts, landing_type_errors
from duebook.plans.notices.policy import _instalment_responses
from duebook.plans.schedules.arrears import month_end_arrears
from duebook.plans.warehouse.core_merges import mart_build
from duebook.sources.tables import read_dataset, read_notices
from tests.support import get_physical_plan, settings


@pytest.fixture(autouse=True)
def whole_plans(spark, as_on_a_cluster):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "10000"}):
        yield


def test_report_scans_mart_once_and_prunes_to_seven_columns(spark, golden_dir):
    plan = get_physical_plan(overdue_report(mart_runs(mart_build(spark, golden_dir))))
    assert "Join" not in plan
    assert [schema.count(":") for schema in re.findall(r"ReadSchema: (\S+)", plan)] == [
        7
    ]


@pytest.mark.parametrize(
    "job",
    [
        overdue_by_month_and_amount,
        overdue_transitions,
        overdue_vintages,
        month_end_arrears,
    ],
)
def test_loans_and_payments_are_each_shuffled_once_by_loan_key(spark, golden_dir, job):
    plan = get_physical_plan(job(spark, golden_dir))
    loan_shuffle_pattern = (
        r"Exchange hashpartitioning\(client_id#\w+, loan_name#\w+, \d+\)"
    )
    assert len(re.findall(loan_shuffle_pattern, plan)) == 2


@pytest.mark.parametrize(
    "job",
    [
        overdue_by_month_and_amount,
        overdue_transitions,
        overdue_vintages,
        month_end_arrears,
    ],
)
def test_payments_are_partially_aggregated_before_first_shuffle(spark, golden_dir, job):
    plan_above_scan = get_physical_plan(job(spark, golden_dir)).split(
        "payments.parquet"
    )[0]
    assert "partial_" in plan_above_scan.rsplit("Exchange", maxsplit=1)[1]


def test_payments_are_shuffled_once_to_join_loans_and_notices(
    spark, golden_dir, capsys
):
    dataset = read_dataset(spark, golden_dir)
    notices_df = read_notices(spark, golden_dir)
    _instalment_responses(dataset, notices_df, EXPORT_DAY).explain("formatted")
    exchange_inputs = re.findall(r"\) Exchange\nInput .*", capsys.readouterr().out)
    assert sum("payment_fact_date" in columns for columns in exchange_inputs) == 1


def test_dashboard_filters_are_pushed_down(spark, golden_dir):
    plan = get_physical_plan(period_kpis(spark, golden_dir, buckets=["От 500 000"]))
    assert "GreaterThanOrEqual(payment_date,2023-01-01" in plan
    assert "GreaterThanOrEqual(loan_amount,500000)" in plan


def test_top_debtors_applies_window_group_limit_before_shuffle(spark, golden_dir):
    assert re.search(
        r"WindowGroupLimit .* Partial",
        get_physical_plan(top_debtors_by_region(spark, golden_dir)),
    )


@pytest.mark.parametrize("job", [file_intake_verdicts, landing_type_errors])
def test_received_files_are_parsed_once(spark, small_dir, job):
    assert get_physical_plan(job(spark, small_dir)).count("from_json") == 1


def test_discovery_does_not_read_file_contents(spark, small_dir):
    assert "file_text" not in get_physical_plan(batch_discovery(spark, small_dir))
