"""Overdue streaks, state transitions, vintage curves and forecasts from loan payment histories.

``facts`` is the output of :func:`~duebook.operators.portfolio.loan_histories`. Windows over it are
partitioned by loan, never by client, so they need no extra shuffle and their partitions stay small.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from duebook.functions.bands import amount_bucket
from duebook.functions.dates import on_or_before_day
from duebook.functions.instalments import sequence_up_to
from duebook.functions.measures import percent, total
from duebook.functions.overdue import (
    PAYMENT_STATES,
    shortfall,
    payment_state_name,
    payment_state_index,
)
from duebook.model import EXPORT_DAY, LOAN_KEY
from duebook.operators.portfolio import loan_histories
from duebook.sources.tables import read_dataset


def find_streaks(loans: DataFrame, payments: DataFrame, min_length: int) -> DataFrame:
    """Find maximal streaks of consecutively numbered overdue payments."""
    number = F.col("payment_number")
    # Gaps and islands: among a loan's overdue payments, number minus rank identifies the streak.
    streak_id = number - F.row_number().over(
        Window.partitionBy(*LOAN_KEY).orderBy(number)
    )
    streaks = (
        loan_histories(payments, loans)
        .where("status")
        .withColumn("run", streak_id)
        .groupBy(*LOAN_KEY, "run")
        .agg(
            F.min(number).alias("first_number"),
            F.max(number).alias("last_number"),
            F.count("*").cast("int").alias("streak_length"),
            F.to_date(F.min_by("payment_date", number)).alias("first_due_day"),
            total(shortfall()).alias("shortfall"),
        )
        .where(F.col("streak_length") >= min_length)
    )
    latest_numbers = payments.groupBy(*LOAN_KEY).agg(
        F.max(number).alias("latest_number")
    )
    is_ongoing = (F.col("last_number") == F.col("latest_number")).alias("ongoing")
    return streaks.join(latest_numbers, LOAN_KEY).select(
        *LOAN_KEY,
        "first_number",
        "streak_length",
        "first_due_day",
        "shortfall",
        is_ongoing,
    )


def _with_next_state(facts: DataFrame) -> DataFrame:
    """Add ``from_state``, plus the ``to_state`` and ``year`` of the next consecutive instalment."""
    loan_window = Window.partitionBy(*LOAN_KEY).orderBy("payment_number")
    next_number = F.lead("payment_number").over(loan_window)
    is_consecutive = next_number == F.col("payment_number") + 1
    current_cols = {
        "state": payment_state_index(F.col("late")),
        "due_year": F.year("payment_date"),
    }
    # Map state indexes to names after the sort, as strings would widen every row being sorted.
    next_cols = {
        "to_state": payment_state_name(
            F.when(is_consecutive, F.lead("state").over(loan_window))
        ),
        "year": F.lead("due_year").over(loan_window),
        "is_latest": next_number.isNull(),
    }
    transitions = facts.withColumns(current_cols).withColumns(next_cols)
    return transitions.withColumn("from_state", payment_state_name(F.col("state")))


def count_transitions(facts: DataFrame) -> DataFrame:
    """Count transitions between payment states, by the year of the later payment."""
    counts = (
        _with_next_state(facts)
        .where(F.isnotnull("to_state"))
        .groupBy("year", "from_state", "to_state")
        .agg(F.count("*").alias("transition_count"))
    )
    outgoing_total = F.sum("transition_count").over(
        Window.partitionBy("year", "from_state")
    )
    return counts.withColumn("share", F.col("transition_count") / outgoing_total)


def vintage_curves(facts: DataFrame) -> DataFrame:
    """Count the loans ever overdue as of each instalment, by origination year."""
    number = F.col("payment_number")
    loan_window = Window.partitionBy(*LOAN_KEY)
    first_flags = {
        "is_first": number == F.min(number).over(loan_window),
        "is_first_overdue": number
        == F.min(F.when(F.col("status"), number)).over(loan_window),
    }
    counts = (
        facts.withColumn("start_year", F.year("loan_start_date"))
        .withColumns(first_flags)
        .groupBy("start_year", number)
        .agg(
            F.count("*").alias("paying_loans"),
            F.count_if("is_first").alias("entering_loans"),
            F.count_if("is_first_overdue").alias("first_overdue_loans"),
        )
    )
    cohort_window = Window.partitionBy("start_year")
    curves = counts.select(
        "start_year",
        number,
        F.sum("entering_loans").over(cohort_window).alias("cohort_loans"),
        "paying_loans",
        "first_overdue_loans",
        F.sum("first_overdue_loans")
        .over(cohort_window.orderBy(number))
        .alias("ever_overdue_loans"),
    )
    return curves.withColumn(
        "pct_ever_overdue", percent("ever_overdue_loans", "cohort_loans")
    )


def _build_markov_chains(facts: DataFrame, as_of: date) -> DataFrame:
    """Compute active loan counts by state and transition probabilities for each amount bucket.

    Buckets without active loans are omitted.
    """
    has_remaining = F.col("payment_number") < F.col("payment_numbers")
    flagged = facts.withColumn(
        "goes_on", has_remaining & ~on_or_before_day("loan_end_date", as_of)
    )
    counts = (
        _with_next_state(flagged)
        .groupBy(amount_bucket(), "from_state", "to_state")
        .agg(
            F.count("to_state").alias("moves"),
            F.count_if(F.col("is_latest") & F.col("goes_on")).alias("running"),
        )
    )

    def estimate_prob(source: str, target: str) -> Column:
        is_from_source = F.col("from_state") == source
        is_transition = is_from_source & (F.col("to_state") == target)
        observed = F.try_divide(
            total("moves", is_transition), total("moves", is_from_source)
        )
        return F.coalesce(observed, F.lit(float(source == target))).alias(
            f"{source}_to_{target}"
        )

    initial_counts = (
        total("running", F.col("from_state") == state).cast("double")
        for state in PAYMENT_STATES
    )
    probs = (
        estimate_prob(source, target)
        for source in PAYMENT_STATES
        for target in PAYMENT_STATES
    )
    chains = counts.groupBy("loan_amount_bucket").agg(
        F.array(*initial_counts).alias("start"), *probs
    )
    return chains.where(F.array_max("start") > 0)


def forecast_states(facts: DataFrame, as_of: date, steps: int) -> DataFrame:
    """Forecast the number of active loans in each state after 0 to ``steps`` more instalments.

    A state with no observed outgoing transitions is treated as absorbing.
    """

    def apply_transition(loans: Column, _step: Column) -> Column:
        sources = list(enumerate(PAYMENT_STATES))
        return F.array(
            *(
                sum(
                    loans[index] * F.col(f"{source}_to_{target}")
                    for index, source in sources
                )
                for target in PAYMENT_STATES
            )
        )

    expected_counts = F.aggregate(
        sequence_up_to(F.col("step")), F.col("start"), apply_transition
    )
    by_state = F.explode(
        F.map_from_arrays(F.lit(list(PAYMENT_STATES)), expected_counts)
    )
    return (
        _build_markov_chains(facts, as_of)
        .withColumn("step", F.explode(F.sequence(F.lit(0), F.lit(steps), F.lit(1))))
        .select("loan_amount_bucket", "step", by_state.alias("state", "expected_loans"))
    )


def _read_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    book = read_dataset(spark, data_dir)
    return loan_histories(book.payments, book.loans)


def overdue_streaks(
    spark: SparkSession, data_dir: str, *, min_length: int = 3
) -> DataFrame:
    """Find streaks of consecutive overdue instalments on each loan."""
    book = read_dataset(spark, data_dir)
    return find_streaks(book.loans, book.payments, min_length)


def overdue_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transitions between on-time, late and short consecutive instalments, by year."""
    return count_transitions(_read_facts(spark, data_dir))


def overdue_vintages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of loans ever overdue as of each instalment, by origination year."""
    return vintage_curves(_read_facts(spark, data_dir))


def overdue_state_forecast(
    spark: SparkSession, data_dir: str, *, as_of: date = EXPORT_DAY, steps: int = 12
) -> DataFrame:
    """Forecast the payment states of active loans from observed transitions, by loan size."""
    return forecast_states(_read_facts(spark, data_dir), as_of, steps)
