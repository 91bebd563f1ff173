"""Labelled integer ranges and grouping labels for reports."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN = "(unknown)"


class Band(NamedTuple):
    """An integer range from ``low`` to ``high``, inclusive. None means unbounded."""

    label: str
    low: int | None
    high: int | None

    def holds(self, value: Column) -> Column:
        if self.low is None:
            return value.isNotNull() if self.high is None else value <= self.high
        return (
            value >= self.low
            if self.high is None
            else value.between(self.low, self.high)
        )


# Loan amounts in roubles, using the dashboard's Russian labels ("up to" and, for the last, "from").
AMOUNT_BUCKETS = (
    Band("До 50 000", None, 49_999),
    Band("До 100 000", 50_000, 99_999),
    Band("До 500 000", 100_000, 499_999),
    Band("От 500 000", 500_000, None),
)

# Client ages in years.
AGE_BANDS = (
    Band("18-25", 18, 25),
    Band("26-35", 26, 35),
    Band("36-45", 36, 45),
    Band("46-60", 46, 60),
    Band("61-75", 61, 75),
)


def first_match(
    cases: Iterable[tuple[Column, object]], otherwise: object = None
) -> Column:
    """Build a CASE WHEN expression from ``(condition, value)`` pairs, evaluated in order."""
    case_expr = None
    for condition, value in cases:
        case_expr = (
            F.when(condition, value)
            if case_expr is None
            else case_expr.when(condition, value)
        )
    return F.lit(otherwise) if case_expr is None else case_expr.otherwise(otherwise)


def band_label(
    value: Column, bands: Sequence[Band], otherwise: str | None = None
) -> Column:
    """Return the label of the first band that contains ``value``."""
    return first_match(((band.holds(value), band.label) for band in bands), otherwise)


def amount_bucket(buckets: Sequence[Band] = AMOUNT_BUCKETS) -> Column:
    """Return the loan amount's bucket label, aliased as ``loan_amount_bucket``."""
    return band_label(F.col("loan_amount"), buckets).alias("loan_amount_bucket")


def in_buckets(
    labels: Iterable[str] | None, buckets: Sequence[Band] = AMOUNT_BUCKETS
) -> Column:
    """Check whether a loan is in one of the named buckets. None matches all loans.

    Filters on the amount rather than the label to allow predicate pushdown to the Parquet scan.
    """
    if labels is None:
        return F.lit(True)
    buckets_by_label = {bucket.label: bucket for bucket in buckets}
    predicate = F.lit(False)
    for label in labels:
        if label not in buckets_by_label:
            raise ValueError(
                f"unknown amount bucket {label!r}; choose from {list(buckets_by_label)}"
            )
        predicate |= buckets_by_label[label].holds(F.col("loan_amount"))
    return predicate


def text_or_unknown(col_name: str) -> Column:
    """Cast a column to a string grouping label, replacing only nulls with ``(unknown)``."""
    return F.coalesce(F.col(col_name).cast("string"), F.lit(UNKNOWN))
