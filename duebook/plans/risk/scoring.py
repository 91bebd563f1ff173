"""Client risk scoring and scorecard backtesting against payment history."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from duebook.functions.dates import age_in_years, on_or_after_day, on_or_before_day
from duebook.functions.measures import total, totals
from duebook.functions.scorecard import STANDARD_SCORECARD, Scorecard
from duebook.model import CLIENT_KEY, CLIENTS, EXPORT_DAY, Book
from duebook.operators.portfolio import client_totals
from duebook.sources.tables import read_dataset, read_exported


def score_clients(
    clients: DataFrame, as_of: date, scorecard: Scorecard = STANDARD_SCORECARD
) -> DataFrame:
    """Return each client's age and risk score, both in points and scaled from 0 to 1."""
    scores = clients.select(
        *CLIENT_KEY,
        age_in_years(as_of).alias("age"),
        scorecard.points(as_of).alias("risk_points"),
    )
    risk = F.col("risk_points") * F.lit(Decimal("0.01"))
    return scores.withColumn("risk", risk.cast("decimal(3,2)"))


def high_risk_exposure(
    book: Book, as_of: date, scorecard: Scorecard = STANDARD_SCORECARD
) -> DataFrame:
    """Return high-risk clients with totals for their loans that are open on ``as_of``."""
    scores = score_clients(book.clients, as_of, scorecard).select(
        *CLIENT_KEY, "risk_points"
    )
    exposure_aggs = {
        "open_loans": F.count("*"),
        "open_principal": total("loan_amount"),
        "open_instalments": total("paid_amount"),
    }
    exposure = (
        book.loans.where(
            on_or_before_day("loan_start_date", as_of)
            & on_or_after_day("loan_end_date", as_of)
        )
        .groupBy(*CLIENT_KEY)
        .agg(*(expr.alias(name) for name, expr in exposure_aggs.items()))
    )
    high_risk = scores.where(scorecard.is_high_risk(F.col("risk_points")))
    return high_risk.join(exposure, CLIENT_KEY, "left").fillna(0, list(exposure_aggs))


def backtest(
    book: Book, as_of: date, scorecard: Scorecard = STANDARD_SCORECARD
) -> DataFrame:
    """Return the overdue rate at each score and the capture rates for a cutoff at that score."""
    scores = (
        client_totals(book)
        .groupBy(scorecard.points(as_of).alias("risk_points"))
        .agg(
            F.count("*").alias("client_count"),
            *totals("payment_count", "overdue_count"),
        )
    )
    # Unpartitioned windows are safe here because there are at most 101 distinct scores.
    cumulative_window = Window.orderBy(F.desc("risk_points"))
    total_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def capture_rate(count_col: str) -> Column:
        return F.try_divide(
            F.sum(count_col).over(cumulative_window),
            F.sum(count_col).over(total_window),
        )

    return scores.select(
        "*",
        (F.col("overdue_count") / F.col("payment_count")).alias("overdue_rate"),
        capture_rate("payment_count").alias("payments_captured"),
        capture_rate("overdue_count").alias("overdue_captured"),
    )


def risk_score(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = EXPORT_DAY,
    scorecard: Scorecard = STANDARD_SCORECARD,
) -> DataFrame:
    """Compute each client's risk score from six attributes and any missing fields."""
    return score_clients(read_exported(spark, data_dir, CLIENTS), as_of, scorecard)


def high_risk_clients(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = EXPORT_DAY,
    scorecard: Scorecard = STANDARD_SCORECARD,
) -> DataFrame:
    """Return clients above the high-risk threshold, with their open loan exposure."""
    return high_risk_exposure(read_dataset(spark, data_dir), as_of, scorecard)


def risk_score_backtest(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = EXPORT_DAY,
    scorecard: Scorecard = STANDARD_SCORECARD,
) -> DataFrame:
    """Backtest the risk score, reporting overdue and capture rates at every cutoff."""
    return backtest(read_dataset(spark, data_dir), as_of, scorecard)
