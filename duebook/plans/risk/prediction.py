"""Logistic regression models that predict overdue instalments and early delinquency on new loans.

Features are discretized to a coarse grid. A single pass then aggregates the training data to one
weighted row per grid cell, so the optimiser iterates over cells rather than individual payments.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from duebook.functions.dates import on_or_after_day
from duebook.functions.instalments import due_day, sequence_up_to
from duebook.functions.scorecard import STANDARD_SCORECARD
from duebook.model import ALLOWED_VALUES, CLIENT_KEY, LOAN_KEY, PAYMENT_KEY, Book
from duebook.operators.portfolio import (
    loan_histories,
    estimate_payment_partitions,
    join_payments_with_clients,
)
from duebook.sources.folders import materialize, require_replaceable, new_scratch_path
from duebook.sources.literals import literal_frame
from duebook.sources.tables import read_dataset

EARLY_INSTALMENTS = 6

# Pseudocounts that smooth a loan's overdue odds, so a short payment history has little influence.
PRIOR_OVERDUE = 0.5
PRIOR_ON_TIME = 4.5

L2_PENALTY = 0.001

# Prior weight for each class, so that a model can be fitted even with no training examples.
OUTCOME_PRIOR = 0.001

PAYMENT_FEATURES = [
    "risk_points",
    "log_burden",
    "record_log_odds",
    "previous_overdue",
    "is_winter",
]
JOB_FLAGS = {
    f"job_{index}": job for index, job in enumerate(ALLOWED_VALUES["job_type"])
}
LOAN_FEATURES = [
    "risk_points",
    "log_burden",
    "early_instalments",
    "winter_instalments",
    *JOB_FLAGS,
]


def _round_to_step(value: Column, step: float) -> Column:
    return F.rint(value / step) * step


def _is_winter(date_col: Column | str) -> Column:
    return ~F.month(date_col).between(4, 9)


def _feature_vector(features: Sequence[str]) -> Column:
    return array_to_vector(F.array(*features).cast("array<double>")).alias("features")


def train_model(
    df: DataFrame, features: Sequence[str], label: str, model_path: str
) -> None:
    """Fit and save a logistic regression for the boolean ``label``, weighted by ``weight``."""
    require_replaceable(df.sparkSession, model_path, own_entries="{data,metadata}")
    prior_rows = [(False, OUTCOME_PRIOR), (True, OUTCOME_PRIOR)]
    prior_df = literal_frame(
        df.sparkSession, prior_rows, {label: "boolean", "weight": "double"}
    )
    training = (
        df.unionByName(prior_df, allowMissingColumns=True)
        .fillna(0, list(features))
        .select(
            _feature_vector(features),
            F.col(label).cast("double").alias("label"),
            "weight",
        )
    )
    estimator = LogisticRegression(
        family="binomial", weightCol="weight", regParam=L2_PENALTY
    )
    estimator.fit(training).write().overwrite().save(model_path)


def apply_model(
    examples: DataFrame, features: Sequence[str], model_path: str
) -> DataFrame:
    """Add a ``probability`` column using the model saved at ``model_path``.

    A column expression benefits from codegen, whereas ``transform`` builds vectors for every row.
    """
    model = LogisticRegressionModel.load(model_path)
    weights = model.coefficients.toArray().tolist()
    terms = (F.col(name) * weight for name, weight in zip(features, weights))
    return examples.withColumn(
        "probability", 1 / (1 + F.exp(-sum(terms, model.intercept)))
    )


def train_and_score(
    examples: DataFrame,
    is_holdout: Column,
    key: Sequence[str],
    features: Sequence[str],
    label: str,
    model_path: str,
) -> DataFrame:
    """Fit on the training split and return each holdout example's key, label and ``probability``.

    Examples are materialized once. Training rows have their key nulled and are aggregated by grid
    cell. Holdout rows are not aggregated, so they are deduplicated with a partition count that
    scales with the data size.
    """
    holdout_key = (F.when(is_holdout, F.col(name)).alias(name) for name in key)
    flagged = examples.select(
        is_holdout.alias("is_later"), *holdout_key, *features, label
    )
    materialized = materialize(flagged, "examples")
    grouped = materialized.where("NOT is_later").groupBy(*features, label)
    training = materialize(
        grouped.agg(F.count("*").cast("double").alias("weight")), "training-cells"
    )
    train_model(training, features, label, model_path)
    holdout = (
        materialized.where("is_later")
        .repartition(estimate_payment_partitions(examples), *key)
        .distinct()
    )
    scored = apply_model(holdout, features, model_path)
    return scored.select(*key, label, "probability")


def _origination_facts(book: Book, as_of: date) -> DataFrame:
    """Return payments with overdue flags and the client's financial features at origination."""
    points = STANDARD_SCORECARD.points(as_of).alias("risk_points")
    clients = book.clients.select(*CLIENT_KEY, "income", "job_type", points)
    log_instalment, log_income = (
        F.log1p(F.greatest(name, F.lit(0))) for name in ("paid_amount", "income")
    )
    facts = join_payments_with_clients(replace(book, clients=clients), loan_histories)
    return facts.withColumn(
        "log_burden", _round_to_step(log_instalment - log_income, 0.25)
    )


def build_payment_examples(book: Book, as_of: date) -> DataFrame:
    """Return one row per payment, with features that use only payments due strictly before it."""
    overdue = F.col("status").cast("int")
    loan_window = Window.partitionBy(*LOAN_KEY).orderBy("due_day_number")
    history_window = loan_window.rangeBetween(Window.unboundedPreceding, -1)
    last_month_window = loan_window.rangeBetween(-31, -1)
    overdue_count = F.coalesce(F.sum(overdue).over(history_window), F.lit(0))
    on_time_count = F.count("*").over(history_window) - overdue_count
    odds = (overdue_count + PRIOR_OVERDUE) / (on_time_count + PRIOR_ON_TIME)
    features = {
        "record_log_odds": _round_to_step(F.log(odds), 0.25),
        "previous_overdue": F.coalesce(
            F.max(overdue).over(last_month_window), F.lit(0)
        ),
        "is_winter": _is_winter("payment_date").cast("int"),
    }
    facts = _origination_facts(book, as_of)
    facts = facts.withColumn("due_day_number", F.unix_date(F.to_date("payment_date")))
    return facts.withColumns(features).select(
        *PAYMENT_KEY, "payment_date", "status", *PAYMENT_FEATURES
    )


def build_loan_examples(book: Book, as_of: date) -> DataFrame:
    """Return one row per loan with a payment among its first :data:`EARLY_INSTALMENTS` instalments.

    The features use none of the loan's payment history.
    """
    initial_payments = book.payments.where(
        F.col("payment_number").between(1, EARLY_INSTALMENTS)
    )
    instalment_count = F.least("payment_numbers", F.lit(EARLY_INSTALMENTS))
    due_in_winter = F.filter(
        sequence_up_to(instalment_count), lambda number: _is_winter(due_day(number))
    )
    job_flags = {
        name: F.col("job_type").eqNullSafe(job).cast("int")
        for name, job in JOB_FLAGS.items()
    }
    origination_cols = [
        "loan_start_date",
        "payment_numbers",
        "job_type",
        "risk_points",
        "log_burden",
    ]
    return (
        _origination_facts(replace(book, payments=initial_payments), as_of)
        .groupBy(*LOAN_KEY, *origination_cols)
        .agg(F.bool_or("status").alias("early_overdue"))
        .withColumns(
            {
                "early_instalments": instalment_count,
                "winter_instalments": F.size(due_in_winter),
            }
        )
        .withColumns(job_flags)
    )


def predict_payments(book: Book, cutoff: date, model_path: str) -> DataFrame:
    """Train on payments due before ``cutoff`` and score the remaining payments."""
    examples = build_payment_examples(book, cutoff)
    is_holdout = on_or_after_day("payment_date", cutoff)
    return train_and_score(
        examples, is_holdout, PAYMENT_KEY, PAYMENT_FEATURES, "status", model_path
    )


def predict_new_loans(book: Book, cutoff: date, model_path: str) -> DataFrame:
    """Train on loans originated before ``cutoff`` and score the remaining loans."""
    examples = build_loan_examples(book, cutoff)
    is_holdout = on_or_after_day("loan_start_date", cutoff)
    return train_and_score(
        examples, is_holdout, LOAN_KEY, LOAN_FEATURES, "early_overdue", model_path
    )


def overdue_payment_prediction(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: date = date(2024, 1, 1),
    output: str | None = None,
) -> DataFrame:
    """Predict the overdue probability of instalments due from ``cutoff``, for early reminders."""
    model_path = f"{output or new_scratch_path(spark, 'models')}/overdue_payment"
    return predict_payments(read_dataset(spark, data_dir), cutoff, model_path)


def new_loan_risk_model(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: date = date(2023, 1, 1),
    output: str | None = None,
) -> DataFrame:
    """Predict each new loan's early delinquency probability from features known at origination."""
    model_path = f"{output or new_scratch_path(spark, 'models')}/new_loan_risk"
    return predict_new_loans(read_dataset(spark, data_dir), cutoff, model_path)
