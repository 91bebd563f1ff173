"""Correlation and linear regression of overdue rates against client and loan features.

Each fit makes a single pass over the data, in which Spark aggregates the cross products for the
normal equations.
"""

from __future__ import annotations

from datetime import date
from fractions import Fraction

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.functions.bands import text_or_unknown
from duebook.functions.dates import age_in_years
from duebook.functions.measures import totals
from duebook.model import CLIENT_KEY, EXPORT_DAY, Book
from duebook.operators.linear_system import solve
from duebook.operators.portfolio import client_totals, join_clients, loan_totals
from duebook.plans.risk.segments import age_band
from duebook.sources.folders import materialize
from duebook.sources.literals import literal_frame
from duebook.sources.tables import read_dataset

CORRELATED_FEATURES = [
    "loan_amount",
    "payment_numbers",
    "income",
    "count_of_children",
    "age",
]

# Regression features, each mapped to the unit in which its coefficient is reported.
REGRESSION_UNITS = {"loan_amount": 100_000, "income": 100_000, "age": 1}

SCORED_ATTRIBUTES = [
    "gender",
    "education",
    "count_of_children",
    "job_type",
    "family_status",
    "age_band",
]
_INTERCEPT_TERM = "base=all"


def loan_observations(book: Book, as_of: date) -> DataFrame:
    """Return the overdue rate and numeric features of each loan that has payments and a client."""
    clients = book.clients.select(
        *CLIENT_KEY, "income", "count_of_children", age_in_years(as_of).alias("age")
    )
    loans = loan_totals(
        book.payments, join_clients(book.loans, clients), CORRELATED_FEATURES
    )
    return loans.withColumn(
        "overdue_rate", F.col("overdue_count") / F.col("payment_count")
    )


def _has_variance(col: Column) -> Column:
    return F.min(col) < F.max(col)


def compute_correlations(observations: DataFrame) -> DataFrame:
    """Compute each feature's Pearson correlation with the overdue rate, ignoring null values."""

    def summarize_feature(name: str) -> Column:
        feature = F.col(name)
        rate = F.when(feature.isNotNull(), F.col("overdue_rate"))
        stddev_product = F.stddev_pop(feature) * F.stddev_pop(rate)
        correlation = F.when(
            _has_variance(feature) & _has_variance(rate),
            F.covar_pop(feature, rate) / stddev_product,
        )
        return F.struct(
            F.lit(name).alias("feature"),
            F.count(feature).alias("loan_count"),
            correlation.alias("correlation"),
        )

    summaries = F.array(*map(summarize_feature, CORRELATED_FEATURES)).alias("summaries")
    return observations.agg(summaries).select(F.inline("summaries"))


def _solve_exactly(
    matrix: list[list[Fraction]], rhs: list[Fraction]
) -> list[Fraction] | None:
    """Solve a positive semidefinite system, or return None if it has no unique solution."""
    rows = [[*row, value] for row, value in zip(matrix, rhs)]
    for index in range(len(rows)):
        if rows[index][index] == 0:
            return None
        pivot_row = [value / rows[index][index] for value in rows[index]]
        rows = [
            [
                value - row[index] * pivot_value
                for value, pivot_value in zip(row, pivot_row)
            ]
            for row in rows
        ]
        rows[index] = pivot_row
    return [row[-1] for row in rows]


def fit_ols(observations: DataFrame) -> DataFrame:
    """Fit an OLS regression of the overdue rate on :data:`REGRESSION_UNITS`, with an intercept.

    The features are integers, so their sums are computed exactly. This distinguishes a singular
    system, which yields null coefficients, from one that is only ill-conditioned.
    """
    features = list(REGRESSION_UNITS)
    rate = F.col("overdue_rate")

    def exact_sum(col: Column) -> Column:
        return F.sum(col.cast("decimal(28, 0)"))

    def sum_cross_products(name: str) -> Column:
        return F.array(
            *(
                exact_sum(F.col(name).cast("bigint") * F.col(other))
                for other in features
            )
        )

    moments = observations.agg(
        F.count("*").alias("loans"),
        F.array(*(exact_sum(F.col(name)) for name in features)).alias("sums"),
        F.array(*map(sum_cross_products, features)).alias("products"),
        F.array(*(F.covar_pop(name, rate) for name in features)).alias("with_rate"),
        F.avg(rate).alias("mean_rate"),
        F.when(_has_variance(rate), F.var_pop(rate)).alias("rate_variance"),
    ).first()

    coefficients, r_squared = [None] * (len(features) + 1), None
    if moments.loans:
        means = [Fraction(value) / moments.loans for value in moments.sums]
        covariances = [
            [
                Fraction(product) / moments.loans - mean_i * mean_j
                for product, mean_j in zip(row, means)
            ]
            for row, mean_i in zip(moments.products, means)
        ]
        slopes = _solve_exactly(
            covariances, [Fraction(value) for value in moments.with_rate]
        )
        if slopes is not None:
            intercept = moments.mean_rate - float(np.dot(slopes, means))
            scaled_slopes = (
                slope * unit for slope, unit in zip(slopes, REGRESSION_UNITS.values())
            )
            coefficients = [intercept, *map(float, scaled_slopes)]
            if moments.rate_variance:
                r_squared = (
                    float(np.dot(slopes, moments.with_rate)) / moments.rate_variance
                )

    terms = zip(["intercept", *features], coefficients)
    return literal_frame(
        observations.sparkSession,
        [(term, coefficient, moments.loans, r_squared) for term, coefficient in terms],
        {
            "term": "string",
            "coefficient": "double",
            "loan_count": "bigint",
            "r_squared": "double",
        },
    )


def _aggregate_value_pairs(clients: DataFrame) -> DataFrame:
    """Count clients and sum overdue rates per pair of co-occurring ``attribute=value`` terms."""
    profiles = clients.groupBy(
        *(text_or_unknown(name).alias(name) for name in SCORED_ATTRIBUTES)
    )
    profiles = profiles.agg(
        F.count("*").alias("clients"), F.sum("overdue_rate").alias("rates")
    )
    attribute_terms = (F.concat(F.lit(f"{name}="), name) for name in SCORED_ATTRIBUTES)
    terms = F.array(F.lit(_INTERCEPT_TERM), *attribute_terms)
    return (
        profiles.withColumn("unknown", F.explode(terms))
        .withColumn("other", F.explode(terms))
        .groupBy("unknown", "other")
        .agg(*totals("clients", "rates"))
    )


def fit_weights(book: Book, as_of: date, penalty: float) -> DataFrame:
    """Fit a ridge regression of client overdue rates on the one-hot encoded scored attributes.

    The objective is the mean squared error plus ``penalty`` times the sum of squared weights,
    excluding the intercept. The normal equations are sparse and remain distributed, so attributes
    can have any cardinality.
    """
    clients = client_totals(book).select("*", age_band(as_of))
    pairs = materialize(_aggregate_value_pairs(clients), "value-pairs")
    client_count = pairs.agg(F.max("clients")).first()[0] or 0
    is_penalized = (F.col("unknown") == F.col("other")) & (
        F.col("unknown") != _INTERCEPT_TERM
    )
    matrix_entry = F.col("clients") + F.when(
        is_penalized, penalty * client_count
    ).otherwise(0.0)
    targets = pairs.where("unknown = other").selectExpr(
        "unknown", "clients", "rates AS target"
    )
    term_parts = F.split("unknown", "=", 2)
    return solve(
        pairs.select("unknown", "other", matrix_entry.alias("entry")), targets
    ).select(
        term_parts[0].alias("attribute"),
        term_parts[1].alias("attribute_value"),
        F.col("clients").alias("client_count"),
        F.col("solution").alias("weight"),
    )


def overdue_correlation(
    spark: SparkSession, data_dir: str, *, as_of: date = EXPORT_DAY
) -> DataFrame:
    """Correlate loan overdue rates with loan amount, term and client features."""
    return compute_correlations(loan_observations(read_dataset(spark, data_dir), as_of))


def overdue_regression(
    spark: SparkSession, data_dir: str, *, as_of: date = EXPORT_DAY
) -> DataFrame:
    """Regress loan overdue rates on loan amount, client income and client age."""
    return fit_ols(loan_observations(read_dataset(spark, data_dir), as_of))


def learned_risk_weights(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = EXPORT_DAY,
    penalty: float = 0.001,
) -> DataFrame:
    """Fit the weights of an additive risk score to clients' payment history."""
    return fit_weights(read_dataset(spark, data_dir), as_of, penalty)
