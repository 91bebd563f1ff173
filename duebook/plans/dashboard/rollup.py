"""Exact loan and client counts for every month, year and amount filter of the dashboard.

Distinct counts are not additive, so each filter combination is counted separately. Grouping sets
with distinct counts would shuffle every payment more than twenty times. Instead, each loan has one
row per year, with bitmasks marking the *slots* that had a payment or an overdue payment: slots 1 to
12 are the months and slot 0 is the full year. A client's masks are the bitwise OR of their loans'
masks, and slots are exploded only for the final map-side aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.functions.bands import amount_bucket
from duebook.functions.measures import total, totals
from duebook.model import CLIENT_KEY, LOAN_KEY
from duebook.operators.portfolio import payment_facts
from duebook.sources.folders import materialize
from duebook.sources.tables import read_dataset

ALL = "all"
_SLOT_KEY = ["year", "slot", "loan_amount_bucket"]


def _merged_masks() -> list[Column]:
    return [F.bit_or(mask).alias(mask) for mask in ("due_slots", "overdue_slots")]


def _aggregate_loan_years(facts: DataFrame) -> DataFrame:
    """Return one row per loan and year, with its bitmasks and the overdue amount paid per slot."""
    month = F.col("month")
    is_overdue = F.col("status")
    slot_mask = F.expr("shiftleft(1, month) | 1")
    monthly_paid = [
        total("paid_fact_amount", where=is_overdue & (month == month_no))
        for month_no in range(1, 13)
    ]
    return (
        facts.withColumns(
            {"year": F.year("payment_date"), "month": F.month("payment_date")}
        )
        .withColumns(
            {
                "due_slots": slot_mask,
                "overdue_slots": F.when(is_overdue, slot_mask).otherwise(0),
            }
        )
        .groupBy(*LOAN_KEY, "loan_amount", "year")
        .agg(
            *_merged_masks(),
            F.array(total("paid_fact_amount", is_overdue), *monthly_paid).alias("paid"),
        )
    )


def _aggregate_loan_lifetimes(loan_years: DataFrame) -> DataFrame:
    """Return one all-time row per loan, using only slot 0. Its year is null after the union."""
    full_year_masks = {
        mask: F.col(mask).bitwiseAND(1) for mask in ("due_slots", "overdue_slots")
    }
    return (
        loan_years.withColumns(full_year_masks)
        .groupBy(*LOAN_KEY, "loan_amount")
        .agg(*_merged_masks(), F.array(total(F.col("paid")[0])).alias("paid"))
    )


def _add_total_bucket(df: DataFrame) -> DataFrame:
    bucket_labels = F.array("loan_amount_bucket", F.lit(ALL))
    return df.withColumn("loan_amount_bucket", F.explode(bucket_labels))


def _explode_slots(df: DataFrame) -> DataFrame:
    return (
        df.withColumn("slot", F.explode(F.sequence(F.lit(0), F.lit(12))))
        .where(F.getbit("due_slots", "slot") == 1)
        .withColumn("overdue", F.getbit("overdue_slots", "slot") == 1)
    )


def rollup_counts(facts: DataFrame) -> DataFrame:
    """Return one row per period (month, year or ``all``) and bucket (or ``all``) with payments."""
    loan_years = materialize(_aggregate_loan_years(facts), "loan-years")
    loans = loan_years.unionByName(
        _aggregate_loan_lifetimes(loan_years), allowMissingColumns=True
    )
    loans = loans.select("*", amount_bucket())

    loan_measures = {
        "total_loans": F.count("*"),
        "overdue_loans": F.count_if("overdue"),
        "principal": total("loan_amount"),
        "overdue_paid": total(F.get("paid", "slot")),
    }
    by_bucket = _explode_slots(loans).groupBy(*_SLOT_KEY)
    by_bucket = by_bucket.agg(
        *(measure.alias(name) for name, measure in loan_measures.items())
    )
    loan_counts = (
        _add_total_bucket(by_bucket).groupBy(*_SLOT_KEY).agg(*totals(*loan_measures))
    )

    by_client = _add_total_bucket(loans).groupBy(
        *CLIENT_KEY, "year", "loan_amount_bucket"
    )
    client_counts = (
        _explode_slots(by_client.agg(*_merged_masks()))
        .groupBy(*_SLOT_KEY)
        .agg(
            F.count("*").alias("total_clients"),
            F.count_if("overdue").alias("overdue_clients"),
        )
    )

    period_label = (
        F.when(F.isnull("year"), ALL)
        .when(F.col("slot") == 0, F.format_string("%04d", "year"))
        .otherwise(F.format_string("%04d-%02d", "year", "slot"))
    )
    join_key = ["period_label", "loan_amount_bucket"]
    count_cols = ["total_loans", "total_clients", "overdue_loans", "overdue_clients"]
    return (
        loan_counts.withColumn("period_label", period_label)
        .join(client_counts.withColumn("period_label", period_label), join_key)
        .select(*join_key, *count_cols, "principal", "overdue_paid")
    )


def dashboard_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact loan, client and debtor counts for every month, year and amount filter."""
    return rollup_counts(payment_facts(read_dataset(spark, data_dir)))
