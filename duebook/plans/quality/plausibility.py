"""Data quality checks for values that pass schema validation but are implausible.

Ingestion accepts these values, so they affect reports: a payment of 0 counts as overdue, and a
region with three spellings is ranked three times. These jobs flag them for a data steward.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.functions.bands import AGE_BANDS, band_label
from duebook.functions.dates import age_in_years, on_or_before_day
from duebook.functions.measures import percent
from duebook.model import (
    CLIENT_KEY,
    CLIENTS,
    EXPORT_DAY,
    LOAN_KEY,
    LOANS,
    PAYMENTS,
    Book,
    Entity,
)
from duebook.operators.merge import last_per_key, union_all
from duebook.operators.portfolio import join_clients
from duebook.operators.skew import join_skewed
from duebook.sources.tables import read_dataset, read_exported

PASSPORT_PATTERN = r"^[0-9]{2} [0-9]{2} [0-9]{6}\z"

# The first instalment is due on the loan start date, and clients pay up to a month in advance.
MAX_DAYS_BEFORE_START = 31

# Latin letters and the Cyrillic letters they resemble in lower or upper case.
LATIN_HOMOGLYPHS = "abcehkmoptxy"
CYRILLIC_HOMOGLYPHS = "авсенкмортху"


def _count_rule_violations(
    df: DataFrame, entity: Entity, rules: Mapping[str, Column]
) -> DataFrame:
    """Return each rule's violation count and an example client ID, computed in a single pass."""

    def summarize_rule(name: str, is_violation: Column) -> Column:
        return F.struct(
            F.lit(name).alias("rule_name"),
            F.count("*").alias("row_count"),
            F.count_if(is_violation).alias("offending_rows"),
            F.min(F.when(is_violation, F.col("client_id"))).alias("first_client_id"),
        )

    summaries = F.array(
        *(summarize_rule(name, condition) for name, condition in rules.items())
    )
    return (
        df.agg(summaries.alias("findings"))
        .select(F.lit(entity.name).alias("entity"), F.inline("findings"))
        .withColumn("pct_offending", percent("offending_rows", "row_count"))
    )


def _client_rules(as_of: date) -> dict[str, Column]:
    return {
        "age outside all bands": band_label(age_in_years(as_of), AGE_BANDS).isNull(),
        "no income": F.col("income") <= 0,
        "malformed passport": ~F.col("passport").rlike(PASSPORT_PATTERN),
        "phone without digits": ~F.col("phone").rlike("[0-9]"),
    }


def _loan_rules() -> dict[str, Column]:
    # Rounding reduces each instalment by less than one rouble.
    max_repayment = (F.col("paid_amount").cast("bigint") + 1) * F.col("payment_numbers")
    return {
        "no client": F.isnull("has_client"),
        "no principal": F.col("loan_amount") <= 0,
        "no instalments": F.least("payment_numbers", "paid_amount") <= 0,
        "ends before it starts": F.col("loan_end_date") < F.col("loan_start_date"),
        "instalments short of the principal": max_repayment < F.col("loan_amount"),
    }


def _payment_rules(as_of: date) -> dict[str, Column]:
    days_before_start = F.datediff("loan_start_date", "payment_fact_date")
    return {
        "no loan": F.isnull("loan_start_date"),
        "nothing paid": F.col("paid_fact_amount") <= 0,
        "number outside the term": ~F.col("payment_number").between(
            1, F.col("payment_numbers")
        ),
        "paid long before the loan starts": days_before_start > MAX_DAYS_BEFORE_START,
        "paid in the future": ~on_or_before_day("payment_fact_date", as_of),
    }


def count_implausible_values(book: Book, as_of: date) -> DataFrame:
    """Count violations of each plausibility rule in a loan book snapshot taken on ``as_of``."""
    client_keys = book.clients.select(*CLIENT_KEY, F.lit(True).alias("has_client"))
    payments = book.payments.join(book.loans, LOAN_KEY, "left")
    return union_all(
        [
            _count_rule_violations(book.clients, CLIENTS, _client_rules(as_of)),
            _count_rule_violations(
                join_clients(book.loans, client_keys, "left"), LOANS, _loan_rules()
            ),
            _count_rule_violations(payments, PAYMENTS, _payment_rules(as_of)),
        ]
    )


def folded(col_name: str) -> Column:
    """Normalize text to ignore case, spacing, punctuation, й/ё diacritics and Latin homoglyphs."""
    alphanumeric = F.regexp_replace(F.lower(col_name), r"[^\p{L}\p{N}]", "")
    return F.translate(
        alphanumeric, f"{LATIN_HOMOGLYPHS}йё", f"{CYRILLIC_HOMOGLYPHS}ие"
    )


def find_spelling_variants(clients: DataFrame, col_name: str) -> DataFrame:
    """Return values that match a more frequent spelling after normalization with :func:`folded`."""
    spellings = (
        clients.groupBy(col_name)
        .agg(F.count("*").alias("client_count"))
        .withColumn("folded", folded(col_name))
        .where(F.col("folded") != "")
    )
    canonical = last_per_key(spellings, ["folded"], ["client_count", col_name])
    canonical = canonical.toDF("usual_spelling", "usual_count", "folded")
    joined = join_skewed(spellings, canonical, ["folded"], spread_by=[col_name])
    return joined.where(F.col(col_name) != F.col("usual_spelling")).drop("folded")


def check_plausibility(
    spark: SparkSession, data_dir: str, *, as_of: date = EXPORT_DAY
) -> DataFrame:
    """Count clients, loans and payments with schema-valid but implausible values."""
    return count_implausible_values(read_dataset(spark, data_dir), as_of)


def region_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List spelling variants that split a region in reports, each with the most common spelling."""
    return find_spelling_variants(read_exported(spark, data_dir, CLIENTS), "region")
