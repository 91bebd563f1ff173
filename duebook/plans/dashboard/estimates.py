"""Fast metrics from fixed-size sketches and histograms, without shuffling loan or client keys."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from duebook.functions.bands import amount_bucket
from duebook.functions.measures import total, totals
from duebook.functions.overdue import days_late, due_period, is_late
from duebook.model import LOAN_KEY
from duebook.operators.portfolio import flag_payments, payment_facts
from duebook.sources.folders import new_scratch_path, write_table
from duebook.sources.tables import read_dataset

# HyperLogLog sketches of 2**14 registers: 8 KB each, with a standard error of about 0.8%.
SKETCH_BITS = 14


def _hll_sketch(value: Column) -> Column:
    return F.hll_sketch_agg(value, SKETCH_BITS)


def _if_overdue(value: Column) -> Column:
    return F.when(F.col("status"), value)


def estimate_report(facts: DataFrame) -> DataFrame:
    """Estimate distinct loans, overdue loans and clients per month and amount bucket."""
    loan_hash = F.col("loan_hash")
    approx_loans = F.hll_sketch_estimate(_hll_sketch(loan_hash))
    approx_overdue_loans = F.hll_sketch_estimate(_hll_sketch(_if_overdue(loan_hash)))
    return (
        facts.withColumn("loan_hash", F.xxhash64(*LOAN_KEY))
        .groupBy(due_period(), amount_bucket())
        .agg(
            F.count("*").alias("payment_count"),
            approx_loans.alias("approx_loans"),
            F.least(approx_overdue_loans, approx_loans).alias("approx_overdue_loans"),
            F.hll_sketch_estimate(_hll_sketch(F.col("client_id"))).alias(
                "approx_clients"
            ),
        )
    )


def monthly_sketches(facts: DataFrame) -> DataFrame:
    """Return the payment count and mergeable client and debtor HLL sketches for each month."""
    return facts.groupBy(due_period()).agg(
        F.count("*").alias("payment_count"),
        _hll_sketch(F.col("client_id")).alias("clients"),
        _hll_sketch(_if_overdue(F.col("client_id"))).alias("debtors"),
    )


def _merged_sketches() -> list[Column]:
    approx_clients = F.hll_sketch_estimate(F.hll_union_agg("clients"))
    approx_debtors = F.least(
        F.hll_sketch_estimate(F.hll_union_agg("debtors")), approx_clients
    )
    return [
        *totals("payment_count"),
        approx_clients.alias("approx_clients"),
        approx_debtors.alias("approx_debtors"),
    ]


def estimate_range(
    sketches: DataFrame, first_month: date, last_month: date
) -> DataFrame:
    """Estimate distinct clients and debtors over a month range from :func:`monthly_sketches`."""
    in_range = F.col("period").between(first_month.replace(day=1), last_month)
    return sketches.where(in_range).agg(*_merged_sketches())


def estimate_trailing(sketches: DataFrame, months: int) -> DataFrame:
    """Compute :func:`estimate_range` over the trailing ``months`` for each month with payments."""
    return (
        sketches.withColumn(
            "ahead", F.explode(F.sequence(F.lit(0), F.lit(months - 1), F.lit(1)))
        )
        .groupBy(F.add_months("period", "ahead").alias("period"))
        .agg(*_merged_sketches(), F.min("ahead").alias("nearest"))
        .where(F.col("nearest") == 0)
        .drop("nearest")
    )


def delay_percentiles(
    facts: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute delay percentiles for late payments by year and amount bucket.

    Delays are whole days, so a histogram gives exact results and is as small as a sketch.
    """
    group_cols = ["year", "loan_amount_bucket"]
    histogram = (
        facts.where(is_late())
        .groupBy(
            F.year("payment_date").alias("year"),
            amount_bucket(),
            days_late().alias("days"),
        )
        .agg(F.count("*").alias("payments"))
        .withColumn(
            "rank",
            F.sum("payments").over(Window.partitionBy(*group_cols).orderBy("days")),
        )
        .withColumn("size", F.sum("payments").over(Window.partitionBy(*group_cols)))
    )

    def percentile_expr(percentile: int) -> Column:
        meets_rank = F.col("rank") * 100 >= F.col("size") * percentile
        return F.min(F.when(meets_rank, F.col("days"))).alias(f"p{percentile}_days")

    return histogram.groupBy(*group_cols).agg(
        total("payments").alias("late_count"),
        F.max("days").alias("max_days"),
        *map(percentile_expr, percentiles),
    )


def approx_overdue_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an overdue report with approximate distinct counts of loans and clients."""
    return estimate_report(payment_facts(read_dataset(spark, data_dir)))


def approx_debtors_any_period(
    spark: SparkSession, data_dir: str, *, months: int = 12, output: str | None = None
) -> DataFrame:
    """Write monthly sketches and estimate distinct clients and debtors over trailing months."""
    sketches = monthly_sketches(payment_facts(read_dataset(spark, data_dir)))
    stored = write_table(
        sketches, f"{output or new_scratch_path(spark, 'estimates')}/monthly_sketches"
    )
    return estimate_trailing(stored, months)


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute median and tail delays of late payments by year and amount bucket."""
    book = read_dataset(spark, data_dir)
    return delay_percentiles(flag_payments(book.payments, book.loans))
