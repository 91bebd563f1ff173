"""Overdue rates segmented by client attribute, attribute combination, age and debt burden."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.functions.bands import AGE_BANDS, Band, band_label, text_or_unknown
from duebook.functions.dates import age_in_years
from duebook.functions.measures import percent, integer_divide, total, totals
from duebook.functions.overdue import due_period
from duebook.model import CLIENT_KEY, EXPORT_DAY, LOAN_KEY, Book
from duebook.operators.portfolio import (
    client_totals,
    loan_totals,
    payment_outcomes,
    estimate_payment_partitions,
)
from duebook.sources.folders import materialize
from duebook.sources.literals import literal_frame
from duebook.sources.tables import read_dataset

ATTRIBUTES = [
    "gender",
    "education",
    "count_of_children",
    "job_type",
    "region",
    "family_status",
]

# Debt-to-income bands: instalments due in a month as a percentage of monthly income, rounded down.
BURDEN_BANDS = (
    Band("0-10", None, 9),
    Band("10-30", 10, 29),
    Band("30-50", 30, 49),
    Band("50-100", 50, 99),
    Band("100+", 100, None),
)

OTHER_AGES = "other"

_COUNTS = ["payment_count", "overdue_count"]


def age_band(as_of: date, bands: Sequence[Band] = AGE_BANDS) -> Column:
    """Return the client's age band on ``as_of``, or ``other`` if no band matches."""
    return band_label(age_in_years(as_of), bands, otherwise=OTHER_AGES).alias(
        "age_band"
    )


def _aggregate_by_attribute(clients: DataFrame) -> DataFrame:
    """Aggregate by attribute value and add ``overall_rate``, the overdue rate of all payments."""
    value_totals = (
        clients.withColumns({name: F.col(name).cast("string") for name in ATTRIBUTES})
        .unpivot([*_COUNTS, "overdue_rate"], ATTRIBUTES, "attribute", "attribute_value")
        .groupBy("attribute", "attribute_value")
        .agg(
            F.count("*").alias("client_count"),
            *totals(*_COUNTS),
            (total("overdue_count") / total("payment_count")).alias("overdue_rate"),
            F.avg("overdue_rate").alias("mean_client_rate"),
        )
    )
    overall_rate = (total("overdue_count") / total("payment_count")).alias(
        "overall_rate"
    )
    baseline_rates = value_totals.groupBy("attribute").agg(overall_rate)
    return value_totals.join(F.broadcast(baseline_rates), "attribute")


def rates_by_attribute(book: Book) -> DataFrame:
    """Return payment-level and client-level overdue rates and lift for each attribute value."""
    clients = client_totals(book).withColumns(
        {name: text_or_unknown(name) for name in ATTRIBUTES}
    )
    lift = F.try_divide("overdue_rate", "overall_rate")
    return (
        _aggregate_by_attribute(clients).withColumn("lift", lift).drop("overall_rate")
    )


def attribute_association(book: Book) -> DataFrame:
    """Compute Pearson's chi-square and Cramér's V between each attribute and overdue status."""
    rate = F.col("overall_rate")
    expected = F.col("payment_count") * rate
    # A value's overdue and on-time cells deviate equally from expected, so their terms combine.
    chi_square_term = F.try_divide(
        (F.col("overdue_count") - expected) ** 2, expected * (1 - rate)
    )
    association_stats = (
        _aggregate_by_attribute(client_totals(book))
        .groupBy("attribute")
        .agg(
            F.count("*").alias("value_count"),
            *totals("payment_count"),
            F.when(F.count("*") > 1, F.sum(chi_square_term)).alias("chi_square"),
        )
        .withColumn("cramers_v", F.sqrt(F.col("chi_square") / F.col("payment_count")))
    )
    attribute_rows = [(name,) for name in ATTRIBUTES]
    attributes = literal_frame(
        book.clients.sparkSession, attribute_rows, {"attribute": "string"}
    )
    all_attributes = attributes.join(association_stats, "attribute", "left")
    return all_attributes.fillna(0, ["value_count", "payment_count"])


def find_frequent_segments(
    book: Book,
    max_attributes: int = 3,
    min_client_pct: int = 1,
    debtor_threshold_pct: int = 10,
) -> DataFrame:
    """Return frequent combinations of client attribute values, with debtor counts and lift.

    A debtor is a client with more than ``debtor_threshold_pct`` percent of their payments overdue.
    """
    count_cols = ["client_count", "debtor_count"]
    is_debtor = (
        F.col("overdue_count") * 100 > F.col("payment_count") * debtor_threshold_pct
    )
    # Clients with identical attributes share segments, so aggregate before expanding grouping sets.
    profiles = client_totals(book).groupBy(*ATTRIBUTES)
    profiles = profiles.agg(
        F.count("*").alias(count_cols[0]), F.count_if(is_debtor).alias(count_cols[1])
    )
    profiles = materialize(profiles, "client-profiles")
    total_clients, total_debtors = profiles.agg(*totals(*count_cols)).first()

    sizes = range(1, max_attributes + 1)
    grouping_sets = [
        list(subset) for size in sizes for subset in combinations(ATTRIBUTES, size)
    ]
    items = F.array_compact(
        F.array(*(F.concat(F.lit(f"{name}="), name) for name in ATTRIBUTES))
    )
    attribute_count = len(ATTRIBUTES) - F.bit_count(F.grouping_id())
    debtor_share = F.col("debtor_count") / F.col("client_count")
    return (
        profiles.groupingSets(grouping_sets, *ATTRIBUTES)
        .agg(attribute_count.alias("attribute_count"), *totals(*count_cols))
        .where(F.col("client_count") * 100 >= total_clients * min_client_pct)
        .withColumn("items", items)
        .where(F.size("items") == F.col("attribute_count"))
        .select(
            F.array_join("items", "; ").alias("client_type"),
            "attribute_count",
            *count_cols,
            F.try_divide(debtor_share * total_clients, F.lit(total_debtors)).alias(
                "lift"
            ),
        )
    )


def rates_by_age(
    book: Book, as_of: date, bands: Sequence[Band] = AGE_BANDS
) -> DataFrame:
    """Return loan totals and overdue rates per age band.

    Clients and loans with no payments are included.
    """
    metric_cols = ["loan_count", "principal", *_COUNTS]
    loan_metrics = book.loans.select(
        *CLIENT_KEY,
        F.lit(1).alias("loan_count"),
        F.col("loan_amount").alias("principal"),
    )
    payment_metrics = loan_totals(book.payments, book.loans).select(
        *CLIENT_KEY, *_COUNTS
    )
    per_client = loan_metrics.unionByName(
        payment_metrics, allowMissingColumns=True
    ).groupBy(*CLIENT_KEY)
    return (
        book.clients.join(per_client.agg(*totals(*metric_cols)), CLIENT_KEY, "left")
        .groupBy(age_band(as_of, bands))
        .agg(F.count("*").alias("client_count"), *totals(*metric_cols))
        .withColumn("pct_overdue", percent("overdue_count", "payment_count"))
    )


def rates_by_burden(book: Book) -> DataFrame:
    """Return the percentage of client-months with an overdue payment, by debt-to-income band."""
    monthly_aggs = [
        total("paid_amount").alias("paid_amount"),
        F.bool_or("status").alias("status"),
    ]
    # There are nearly as many client-months as payments, so use the same partition count.
    num_partitions = estimate_payment_partitions(book.payments)
    # Partition by client and month to limit skew; even the largest client yields one row per month.
    client_months = (
        payment_outcomes(book.payments, book.loans)
        .groupBy(*LOAN_KEY, due_period())
        .agg(*monthly_aggs)
        .repartition(num_partitions, *CLIENT_KEY, "period")
        .groupBy(*CLIENT_KEY, "period")
        .agg(*monthly_aggs, (F.count("*") > 1).alias("several_loans"))
    )
    burden_pct = integer_divide(
        F.col("paid_amount") * 100, F.when(F.col("income") > 0, F.col("income"))
    )
    band = band_label(burden_pct, BURDEN_BANDS, otherwise="no income")
    return (
        client_months.repartition(num_partitions, *CLIENT_KEY)
        .join(book.clients, CLIENT_KEY)
        .groupBy(band.alias("burden_band"), "several_loans")
        .agg(
            F.count("*").alias("client_months"),
            F.count_if("status").alias("overdue_months"),
            F.count_distinct(*CLIENT_KEY).alias("client_count"),
        )
        .withColumn("pct_overdue", percent("overdue_months", "client_months"))
    )


def overdue_rate_by_attribute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report payment-level and client-level overdue rates by client attribute."""
    return rates_by_attribute(read_dataset(spark, data_dir))


def overdue_category_association(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the association between each categorical client attribute and overdue payments."""
    return attribute_association(read_dataset(spark, data_dir))


def debtor_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report debtor counts and lift for frequent combinations of client attributes."""
    return find_frequent_segments(read_dataset(spark, data_dir))


def overdue_by_age_band(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = EXPORT_DAY,
    bands: Sequence[Band] = AGE_BANDS,
) -> DataFrame:
    """Report loan totals and overdue rates by client age band."""
    return rates_by_age(read_dataset(spark, data_dir), as_of, bands)


def overdue_by_debt_burden(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report overdue rates by monthly debt-to-income ratio across all of a client's loans."""
    return rates_by_burden(read_dataset(spark, data_dir))
