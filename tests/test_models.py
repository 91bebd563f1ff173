"""Validate the fitted models against NumPy reference implementations and on holdout data."""

from datetime import date

import numpy as np
import pandas as pd
import pytest

from duebook.plans.risk import clusters, prediction, regression
from tests import awkward
from tests.support import (
    at,
    client,
    loan,
    payment,
    query_duckdb,
    records,
    settings,
    values,
    write_tables,
)

FACTS_SQL = """
    FROM (
        SELECT *, floor((DATE '2025-06-30' - birth_date) / 365)::INT AS age,
            (payment_fact_date > payment_date OR paid_fact_amount < paid_amount)::INT AS overdue
        FROM payments JOIN loans USING (client_id, loan_name) JOIN borrowers USING (client_id)
    )
"""


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def write_single_loan_clients(output_dir, clients, loan_amounts, paid_amounts):
    loans = [
        loan(row["client_id"], "A", amount)
        for row, amount in zip(clients, loan_amounts)
    ]
    payments = [
        payment(row["client_id"], "A", 1, amount=amount)
        for row, amount in zip(clients, paid_amounts)
    ]
    return write_tables(output_dir, borrowers=clients, loans=loans, payments=payments)


def area_under_curve(labels, probabilities):
    positive_count = labels.sum()
    rank_sum = probabilities.rank()[labels].sum()
    return (
        (rank_sum - positive_count * (positive_count + 1) / 2)
        / positive_count
        / (len(labels) - positive_count)
    )


def log_loss(labels, probabilities):
    return -np.log(np.where(labels, probabilities, 1 - probabilities)).mean()


def test_regression_matches_numpy_least_squares(spark, data_dir):
    rows = query_duckdb(
        data_dir,
        f"""
        SELECT 1 AS one, loan_amount / 1e5 AS amount, income / 1e5 AS means, age,
            avg(overdue) AS rate
        {FACTS_SQL} GROUP BY client_id, loan_name, loan_amount, income, age
        """,
    )
    matrix = pd.DataFrame(rows).to_numpy(float)
    coefficients, (rss,), *_ = np.linalg.lstsq(matrix[:, :4], matrix[:, 4])
    fit = regression.overdue_regression(spark, data_dir).collect()
    assert [row.term for row in fit] == ["intercept", "loan_amount", "income", "age"]
    assert [row.coefficient for row in fit] == pytest.approx(coefficients, rel=1e-7)
    assert fit[0].loan_count == len(rows)
    assert fit[0].r_squared == pytest.approx(
        1 - rss / len(rows) / matrix[:, 4].var(), rel=1e-7
    )


def test_regression_returns_nulls_for_collinear_or_empty_input(
    spark, tmp_path, empty_dir
):
    amounts = [10_001, 20_003, 70_007, 90_011, 130_013]
    clients = [
        client(n, income=3 * amount + 7, birth_date=date(1960 + n * n, 1, 1))
        for n, amount in enumerate(amounts)
    ]
    collinear_dir = write_single_loan_clients(
        tmp_path, clients, amounts, [0, 10_000, 0, 10_000, 10_000]
    )
    for input_dir, loan_count in ((collinear_dir, 5), (empty_dir, 0)):
        fit_df = regression.overdue_regression(spark, input_dir)
        assert (
            values(fit_df, "coefficient", "loan_count", "r_squared")
            == [(None, loan_count, None)] * 4
        )


def test_r_squared_and_correlation_are_null_for_constant_overdue_rate(spark, tmp_path):
    clients = [
        client(n, income=n**3, birth_date=date(1960 + n * n, 1, 1)) for n in range(6)
    ]
    input_dir = write_single_loan_clients(tmp_path, clients, range(6), [0] * 6)
    fit_df = regression.overdue_regression(spark, input_dir)
    assert values(fit_df, "coefficient", "r_squared") == [(0, None)] * 3 + [(1, None)]
    assert (
        values(regression.overdue_correlation(spark, input_dir), "correlation")
        == [None] * 5
    )


def test_learned_weights_match_ridge_regression(spark, data_dir):
    attributes = regression.SCORED_ATTRIBUTES
    columns_sql = ", ".join(
        f"coalesce({name}::TEXT, '(unknown)') AS {name}" for name in attributes[:-1]
    )
    clients_sql = f"SELECT client_id, age, {columns_sql}, avg(overdue) AS rate {FACTS_SQL} GROUP BY ALL"
    clients_pdf = pd.DataFrame(query_duckdb(data_dir, clients_sql))
    age_labels = ["18-25", "26-35", "36-45", "46-60", "61-75"]
    age_bands = pd.cut(clients_pdf.age, [17, 25, 35, 45, 60, 75], labels=age_labels)
    clients_pdf["age_band"] = age_bands.astype("string").fillna("other")
    design_matrix = pd.get_dummies(
        clients_pdf[attributes].assign(base="all"), prefix_sep="="
    ).astype(float)
    penalties = np.diag(
        np.sqrt(0.001 * len(clients_pdf)) * (design_matrix.columns != "base=all")
    )
    targets = np.concatenate([clients_pdf.rate, np.zeros(len(penalties))])
    expected = np.linalg.lstsq(np.vstack([design_matrix, penalties]), targets)[0]

    actual = {
        f"{row.attribute}={row.attribute_value}": row
        for row in regression.learned_risk_weights(spark, data_dir).collect()
    }
    assert {
        name: row.client_count for name, row in actual.items()
    } == design_matrix.sum().to_dict()
    assert [actual[name].weight for name in design_matrix.columns] == pytest.approx(
        expected, abs=1e-9
    )


def test_learns_weights_for_high_cardinality_attribute(spark, tmp_path):
    count = 5_000
    clients = [
        client(n, job_type=f"job={n}", count_of_children=n % 3) for n in range(count)
    ]
    is_overdue = np.random.default_rng(1).random(count) < 0.2 + 0.2 * (
        np.arange(count) % 3
    )
    input_dir = write_single_loan_clients(
        tmp_path, clients, range(count), np.where(is_overdue, 0, 10_000).tolist()
    )
    weight_rows = regression.learned_risk_weights(spark, input_dir).collect()
    weights = {(row.attribute, row.attribute_value): row.weight for row in weight_rows}
    job_weights = np.array([weights["job_type", f"job={n}"] for n in range(count)])
    children_weights = np.array(
        [weights["count_of_children", str(n % 3)] for n in range(count)]
    )
    intercept = sum(row.weight for row in weight_rows if row.client_count == count)

    # At the optimum, each weight is its clients' residual sum / penalty, and all residuals sum to 0.
    scaled_residuals = (is_overdue - intercept - job_weights - children_weights) / (
        0.001 * count
    )
    assert job_weights == pytest.approx(scaled_residuals, abs=1e-9)
    assert children_weights[:3] == pytest.approx(
        [scaled_residuals[n::3].sum() for n in range(3)], abs=1e-7
    )
    assert scaled_residuals.sum() == pytest.approx(0, abs=1e-7)


def squared_euclidean_distances(points, centroids):
    return ((points[:, None] - centroids[None]) ** 2).sum(axis=2)


def compute_reference_kmeans_cost(points, seed):
    centroids = np.random.default_rng(seed).choice(points, 5, replace=False)
    for _ in range(60):
        assignments = squared_euclidean_distances(points, centroids).argmin(axis=1)
        centroids = np.array(
            [points[assignments == index].mean(axis=0) for index in set(assignments)]
        )
    return squared_euclidean_distances(points, centroids).min(axis=1).sum()


def test_clusters_are_compact_and_independent_of_partitioning(spark, data_dir):
    result_pdf = (
        clusters.borrower_clusters(spark, data_dir).orderBy("client_id").toPandas()
    )
    log_amounts = np.log1p(
        result_pdf[["income", "principal"]].clip(lower=0).astype(float)
    )
    points = np.column_stack([result_pdf.age, result_pdf.overdue_rate, log_amounts])
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    assert set(result_pdf.cluster_id) == {0, 1, 2, 3, 4}
    centroids = np.array(
        [points[result_pdf.cluster_id == index].mean(axis=0) for index in range(5)]
    )
    distances = squared_euclidean_distances(points, centroids)
    assert (distances.argmin(axis=1) == result_pdf.cluster_id).mean() >= 0.98
    cost = distances[np.arange(len(points)), result_pdf.cluster_id].sum()
    assert cost <= 1.3 * min(
        compute_reference_kmeans_cost(points, seed) for seed in range(10)
    )
    partition_conf = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.adaptive.enabled": "false",
    }
    with settings(spark, partition_conf):
        rerun_pdf = (
            clusters.borrower_clusters(spark, data_dir).orderBy("client_id").toPandas()
        )
    assert rerun_pdf.equals(result_pdf)


@pytest.mark.parametrize("distinct", [1, 3, 5])
def test_up_to_k_distinct_points_get_separate_clusters(spark, tmp_path, distinct):
    incomes = [10, 1_000_000, 1_000_001, 1_000_002, 11][:distinct] + [10] * 200
    clients = [
        client(client_id, income=income) for client_id, income in enumerate(incomes)
    ]
    result_df = clusters.borrower_clusters(
        spark, write_single_loan_clients(tmp_path, clients, [5] * 205, [0] * 205)
    )
    assert len(set(values(result_df, "income", "cluster_id"))) == distinct
    assert len(set(values(result_df, "cluster_id"))) == distinct


def test_payment_model_outperforms_base_rate_on_holdout(spark, medium_dir):
    scored_pdf = prediction.overdue_payment_prediction(spark, medium_dir).toPandas()
    train_stats, holdout_stats = query_duckdb(
        medium_dir,
        "SELECT year(payment_date) >= 2024 AS later, count(*) AS n, avg(overdue) AS rate "
        f"{FACTS_SQL} GROUP BY 1 ORDER BY 1",
    )
    assert len(scored_pdf) == holdout_stats["n"]
    assert area_under_curve(scored_pdf.status, scored_pdf.probability) >= 0.68
    assert log_loss(scored_pdf.status, scored_pdf.probability) < log_loss(
        scored_pdf.status, train_stats["rate"]
    )


def test_loan_model_outperforms_random_ranking_on_holdout(spark, medium_dir):
    scored_pdf = prediction.new_loan_risk_model(spark, medium_dir).toPandas()
    holdout_filter = "payment_number BETWEEN 1 AND 6 AND year(loan_start_date) >= 2023"
    expected = query_duckdb(
        medium_dir,
        f"SELECT max(overdue) AS early {FACTS_SQL} WHERE {holdout_filter} GROUP BY client_id, loan_name",
    )
    assert len(scored_pdf) == len(expected)
    assert scored_pdf.early_overdue.sum() == sum(row["early"] for row in expected)
    assert area_under_curve(scored_pdf.early_overdue, scored_pdf.probability) >= 0.58


def write_tables_with_late_payments(output_dir, predicate):
    """Write the edge-case tables, making payments that match ``predicate`` long overdue."""
    tables = awkward.tables()
    late_overrides = {"payment_fact_date": at("2030-01-01"), "paid_fact_amount": 0}
    payments = [
        row | late_overrides if predicate(row) else row for row in tables["payments"]
    ]
    return write_tables(output_dir, **tables | {"payments": payments})


def collect_probabilities(scored_df):
    return {row[:-2]: row.probability for row in scored_df.collect()}


def test_payment_model_has_no_leakage_from_current_or_future_outcomes(
    spark, awkward_dir, tmp_path
):
    cutoff = at("2024-02-29")
    modified_dir = write_tables_with_late_payments(
        tmp_path, lambda row: row["payment_date"] >= cutoff
    )
    before, after = (
        collect_probabilities(prediction.overdue_payment_prediction(spark, input_dir))
        for input_dir in (awkward_dir, modified_dir)
    )
    due_by_cutoff = query_duckdb(
        awkward_dir,
        f"SELECT client_id, loan_name, payment_number FROM payments WHERE payment_date <= '{cutoff}'",
    )
    unaffected_keys = before.keys() & {tuple(row.values()) for row in due_by_cutoff}
    assert unaffected_keys and all(
        0 <= probability <= 1 for probability in before.values()
    )
    assert all(after[key] == pytest.approx(before[key]) for key in unaffected_keys)
    assert after != pytest.approx(before)


def test_loan_model_has_no_leakage_from_scored_loan_payments(
    spark, awkward_dir, tmp_path
):
    before = collect_probabilities(prediction.new_loan_risk_model(spark, awkward_dir))
    modified_dir = write_tables_with_late_payments(
        tmp_path, lambda row: (row["client_id"], row["loan_name"]) in before
    )
    after = collect_probabilities(prediction.new_loan_risk_model(spark, modified_dir))
    assert before and after == pytest.approx(before)


def test_probability_is_one_half_without_training_data(spark, golden_dir):
    assert (
        values(prediction.new_loan_risk_model(spark, golden_dir), "probability")
        == [0.5] * 5
    )


@pytest.mark.parametrize(
    "job", [clusters.borrower_clusters, regression.learned_risk_weights]
)
def test_empty_input_returns_no_rows(spark, empty_dir, job):
    assert records(job(spark, empty_dir)) == []
