"""Test that payment-level stages scale task count with input size, keeping task size bounded."""

import re

import pytest

from duebook.model import EXPORT_DAY, LOAN_KEY, PAYMENT_KEY
from duebook.operators import portfolio
from duebook.plans.behaviour import sequences
from duebook.plans.risk.prediction import (
    overdue_payment_prediction,
    build_payment_examples,
)
from duebook.plans.risk.segments import overdue_by_debt_burden
from duebook.sources.folders import file_size
from duebook.sources.tables import read_dataset
from tests.support import get_physical_plan, settings

TASKS = 40


@pytest.fixture(autouse=True)
def small_shares(spark, small_dir, monkeypatch, as_on_a_cluster):
    bytes_per_task = file_size(spark, f"{small_dir}/payments.parquet") // TASKS
    monkeypatch.setattr(
        portfolio, "PAYMENT_BYTES_PER_TASK", bytes_per_task, raising=False
    )


def count_fixed_shuffle_partitions(df, *key_columns):
    """Return the largest partition count of shuffles on ``key_columns`` that AQE cannot coalesce, or 0."""
    columns_pattern = "".join(rf"{name}#\w+, " for name in key_columns)
    shuffle_pattern = rf"hashpartitioning\({columns_pattern}(\d+)\), REPARTITION_BY_NUM"
    return max(map(int, re.findall(shuffle_pattern, get_physical_plan(df))), default=0)


def test_payment_outcomes_partitions_scale_with_input_size(spark, small_dir):
    dataset = read_dataset(spark, small_dir)
    assert (
        portfolio.payment_outcomes(
            dataset.payments, dataset.loans
        ).rdd.getNumPartitions()
        >= TASKS
    )


def test_debt_burden_partitions_scale_with_input_size(spark, small_dir):
    result_df = overdue_by_debt_burden(spark, small_dir)
    for key_columns in (
        ["client_id", "loan_name"],
        ["client_id", "period"],
        ["client_id"],
    ):
        assert count_fixed_shuffle_partitions(result_df, *key_columns) >= TASKS


def test_payment_history_partitions_scale_with_input_size(spark, small_dir):
    examples_df = build_payment_examples(read_dataset(spark, small_dir), EXPORT_DAY)
    assert (
        count_fixed_shuffle_partitions(examples_df, *LOAN_KEY)
        == examples_df.rdd.getNumPartitions()
        >= TASKS
    )


def test_forecast_partitions_scale_with_input_size(spark, small_dir):
    assert (
        count_fixed_shuffle_partitions(
            sequences.overdue_state_forecast(spark, small_dir), *LOAN_KEY
        )
        >= TASKS
    )


def test_transition_partitions_scale_with_input_size(spark, small_dir):
    assert (
        count_fixed_shuffle_partitions(
            sequences.overdue_transitions(spark, small_dir), *LOAN_KEY
        )
        >= TASKS
    )


@pytest.fixture
def broadcast_dir(spark, small_shares, golden_dir, monkeypatch):
    """Yield a dataset directory whose loans are broadcast, so the join does not shuffle payments."""
    bytes_per_task = file_size(spark, f"{golden_dir}/payments.parquet") // TASKS
    monkeypatch.setattr(portfolio, "PAYMENT_BYTES_PER_TASK", bytes_per_task)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10m"}):
        yield golden_dir


def test_prediction_partitions_scale_when_loans_are_broadcast(spark, broadcast_dir):
    examples_df = build_payment_examples(read_dataset(spark, broadcast_dir), EXPORT_DAY)
    assert count_fixed_shuffle_partitions(examples_df, *LOAN_KEY) >= TASKS
    assert (
        count_fixed_shuffle_partitions(
            overdue_payment_prediction(spark, broadcast_dir), *PAYMENT_KEY
        )
        >= TASKS
    )


@pytest.mark.parametrize(
    "job",
    [
        "overdue_transitions",
        "overdue_state_forecast",
        "overdue_streaks",
        "overdue_vintages",
    ],
)
def test_window_partitions_scale_when_loans_are_broadcast(spark, broadcast_dir, job):
    assert (
        count_fixed_shuffle_partitions(
            getattr(sequences, job)(spark, broadcast_dir), *LOAN_KEY
        )
        >= TASKS
    )


def test_forecast_sort_excludes_bucket_and_state_string_columns(
    spark, golden_dir, capsys
):
    sequences.overdue_state_forecast(spark, golden_dir).explain("formatted")
    sort_inputs = re.findall(r"\) Sort\nInput .*", capsys.readouterr().out)
    (columns,) = (columns for columns in sort_inputs if "payment_number#" in columns)
    assert "loan_amount_bucket" not in columns and "from_state" not in columns
