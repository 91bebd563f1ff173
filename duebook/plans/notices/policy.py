"""Choose each debtor's notification channel and delay after the due date.

A notice is effective if it is delivered and increases the probability of payment soon after the
due date. These two factors have different causes, so they are estimated separately:

* *Delivery* depends on the client's contact details, so it is estimated per client and channel.
* *Uplift* (``gain``) is estimated per age band, channel and delay. The longer an instalment stays
  unpaid, the less likely it is to be paid soon, with or without a notice. Each notice is therefore
  compared with a control group of instalments that were still unpaid and unnotified on that day.

Each estimate is shrunk towards that of its parent group, and a debtor with no history falls back
to the best action for their age band. Historical notices were not randomised, so the uplift is
observational; :mod:`duebook.plans.notices.trial` measures it experimentally.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from duebook.functions.bands import AGE_BANDS, Band, first_match
from duebook.functions.dates import on_or_before_day
from duebook.functions.measures import totals
from duebook.model import CLIENT_KEY, EXPORT_DAY, LOAN_KEY, PAYMENT_KEY, Book
from duebook.operators.merge import last_per_key, unlisted, find_missing_keys_up_to
from duebook.operators.packing import pack_bitmask
from duebook.operators.portfolio import client_totals, join_clients
from duebook.operators.skew import join_skewed
from duebook.plans.notices.outbox import is_delivered
from duebook.plans.risk.segments import OTHER_AGES, age_band
from duebook.plans.schedules.intervals import (
    count_instalments_due_before,
    instalment_due_date,
    with_intervals,
)
from duebook.sources.folders import materialize
from duebook.sources.literals import literal_frame
from duebook.sources.tables import read_dataset, read_notices

CHANNELS = ("sms", "push", "email")
PHONE_CHANNELS = ("sms",)

# Buckets of days from due date to notice, keyed by the delay the policy recommends for each.
DELAYS = {
    0: Band("in advance", None, 0),
    1: Band("at once", 1, 1),
    2: Band("soon", 2, 3),
    4: Band("later", 4, 7),
    8: Band("late", 8, None),
}

# A payment within this many days of the due date counts as a response to the notice.
RESPONSE_DAYS = 14

# Prior weights (pseudo-counts) for smoothing a client or segment rate towards its parent group.
DELIVERY_PRIOR = 10
RESPONSE_PRIOR = 200

# A channel above this failure rate is chosen only if all channels exceed it.
MAX_FAILURE_RATE = 0.5


def _smoothed_rate(
    successes: Column, trials: Column, prior_rate: Column | float, weight: int
) -> Column:
    return (successes + prior_rate * weight) / (trials + weight)


def _count_delivery_outcomes(notices: DataFrame) -> DataFrame:
    """Count notices with a known outcome, and those delivered, per client and channel."""
    deduplicated = notices.select(
        "notice_id", *CLIENT_KEY, "channel", "outcome"
    ).distinct()
    known_outcomes = deduplicated.where(F.col("outcome").isin("delivered", "failed"))
    return known_outcomes.groupBy(*CLIENT_KEY, "channel").agg(
        F.count("*").alias("sent"), F.count_if(is_delivered()).alias("delivered")
    )


def _with_notice(payments: DataFrame, first_notices: DataFrame) -> DataFrame:
    """Add each payment's ``notice``, reusing the partitioning from an earlier join on the loan key.

    Payment numbers use a range predicate because an equi-join key would trigger another shuffle.
    """
    prefixed_notices = first_notices.withColumnsRenamed(
        {name: f"about_{name}" for name in PAYMENT_KEY}
    )
    notice_payment_no = F.col("about_payment_number")
    same_loan = (F.col(name) == F.col(f"about_{name}") for name in LOAN_KEY)
    join_conditions = [
        *same_loan,
        F.col("payment_number").between(notice_payment_no, notice_payment_no),
    ]
    return payments.join(prefixed_notices, join_conditions, "left").select(
        *payments.columns, "notice"
    )


def _instalment_responses(book: Book, notices: DataFrame, as_of: date) -> DataFrame:
    """Return instalments past their response deadline, with ``responded`` and the first notice.

    ``quiet_until`` is the last day the instalment was both unpaid and unnotified, as an offset from
    the due date, capped at the deadline. Notices sent after the payment are ignored.
    """
    max_due_date = as_of - timedelta(days=RESPONSE_DAYS)
    age_bands = book.clients.select(*CLIENT_KEY, age_band(as_of))
    loans = materialize(
        with_intervals(join_clients(book.loans, age_bands), book.payments), "loans"
    )
    paid_masks = pack_bitmask(book.payments.select(*PAYMENT_KEY), "payment_number")
    never_paid = find_missing_keys_up_to(
        loans,
        count_instalments_due_before(max_due_date + timedelta(days=1)),
        paid_masks,
    )
    first_notices = notices.groupBy(*PAYMENT_KEY).agg(
        F.min(F.struct("sent_at", "channel", "outcome")).alias("notice")
    )
    unpaid = never_paid.join(
        unlisted(first_notices, paid_masks).drop("block"), PAYMENT_KEY, "full"
    )
    date_columns = {
        name: F.to_date(name) for name in ("payment_date", "payment_fact_date")
    }
    paid = _with_notice(
        book.payments.withColumns(date_columns).join(loans, LOAN_KEY), first_notices
    )

    due_date = F.coalesce("payment_date", instalment_due_date(F.col("payment_number")))
    days_to_pay = F.datediff("payment_fact_date", "due")
    days_to_notice = F.datediff("notice.sent_at", "due")
    sent_in_time = F.coalesce(days_to_pay, days_to_notice) >= days_to_notice
    delay = first_match(
        (band.holds(days_to_notice), day) for day, band in DELAYS.items()
    )
    return (
        paid.unionByName(unpaid.join(loans, LOAN_KEY), allowMissingColumns=True)
        .withColumn("due", due_date)
        .where(F.col("due") <= max_due_date)
        .select(
            *LOAN_KEY,
            "age_band",
            (days_to_pay <= RESPONSE_DAYS).eqNullSafe(True).alias("responded"),
            F.least(days_to_pay, days_to_notice - 1, F.lit(RESPONSE_DAYS)).alias(
                "quiet_until"
            ),
            F.when(sent_in_time, F.col("notice").withField("delay_days", delay)).alias(
                "notice"
            ),
        )
    )


def _compute_baselines(instalments: DataFrame) -> DataFrame:
    """Compute notice and response counts and a ``baseline`` rate per age band, day and action.

    The baseline is the response rate of instalments that stayed unpaid and unnotified for longer.
    Without such controls, it falls back to the notified group's own rate, giving zero uplift.
    """
    group_keys = ["age_band", "quiet_until", "notice.channel", "notice.delay_days"]
    counts = instalments.groupBy(*group_keys).agg(
        F.count("*").alias("notified"), F.count_if("responded").alias("responded")
    )
    # Each window partition has only one row per day and action.
    day_window = Window.partitionBy("age_band").orderBy(F.desc("quiet_until"))
    control_window = day_window.rangeBetween(Window.unboundedPreceding, -1)
    control_responses, control_count = (
        F.coalesce(F.sum(name).over(control_window), F.lit(0))
        for name in ("responded", "notified")
    )
    baseline = _smoothed_rate(
        control_responses, control_count, F.col("responded") / F.col("notified"), 1
    )
    return counts.withColumn("baseline", baseline).where(F.isnotnull("channel"))


def action_rates(book: Book, notices: DataFrame, as_of: date) -> DataFrame:
    """Estimate rates for every age band, channel and delay.

    Unobserved combinations are included, so the row count is fixed.
    """
    age_bands = [*(band.label for band in AGE_BANDS), OTHER_AGES]
    columns = {"age_band": "string", "channel": "string", "delay_days": "int"}
    grid = [
        (age, channel, delay)
        for age in age_bands
        for channel in CHANNELS
        for delay in DELAYS
    ]
    responses = (
        _compute_baselines(
            _instalment_responses(book, notices.where(is_delivered()), as_of)
        )
        .withColumn(
            "gained", F.col("responded") - F.col("notified") * F.col("baseline")
        )
        .groupBy(*columns)
        .agg(*totals("notified", "responded", "gained"))
    )
    deliveries = (
        _count_delivery_outcomes(notices)
        .groupBy("channel")
        .agg(*totals("sent", "delivered"))
    )
    actions = (
        literal_frame(notices.sparkSession, grid, columns)
        .join(responses, list(columns), "left")
        .join(deliveries, "channel", "left")
        .fillna(0)
    )

    def pooled_rate(
        count_col: str, prior_rate: Column | float, weight: int, *group_keys: str
    ) -> Column:
        window = Window.partitionBy(*group_keys)
        return _smoothed_rate(
            F.sum(count_col).over(window),
            F.sum("notified").over(window),
            prior_rate,
            weight,
        )

    def smooth_hierarchically(count_col: str, rate: Column | float) -> Column:
        for group_keys in (["delay_days"], ["delay_days", "channel"], columns):
            rate = pooled_rate(count_col, rate, RESPONSE_PRIOR, *group_keys)
        return rate

    return actions.select(
        *columns,
        "notified",
        _smoothed_rate(F.col("delivered"), F.col("sent"), 0.5, 2).alias("channel_rate"),
        smooth_hierarchically("responded", pooled_rate("responded", 0.5, 2)).alias(
            "response_rate"
        ),
        smooth_hierarchically("gained", 0.0).alias("gain"),
    )


def recommend_actions(book: Book, notices: DataFrame, as_of: date) -> DataFrame:
    """Return the channel and delay with the highest expected uplift per debtor, with its rates."""
    notices = notices.where(
        F.col("channel").isin(*CHANNELS) & on_or_before_day("sent_at", as_of)
    )
    fixed_size_rates = materialize(action_rates(book, notices, as_of), "action-rates")

    debtors = (
        client_totals(book)
        .where(F.col("overdue_count") > 0)
        .select("*", age_band(as_of))
    )
    is_reachable = ~F.col("channel").isin(*PHONE_CHANNELS) | F.col("phone").rlike(
        "[0-9]"
    )
    delivery_rate = _smoothed_rate(
        F.col("delivered"), F.col("sent"), F.col("channel_rate"), DELIVERY_PRIOR
    )
    candidates = (
        debtors.join(F.broadcast(fixed_size_rates), "age_band")
        .where(is_reachable)
        .join(_count_delivery_outcomes(notices), [*CLIENT_KEY, "channel"], "left")
        .fillna(0, ["sent", "delivered"])
        .select(
            *CLIENT_KEY,
            "age_band",
            "overdue_count",
            "channel",
            "delay_days",
            F.col("sent").alias("earlier_notices"),
            delivery_rate.alias("delivery_rate"),
            "response_rate",
            (delivery_rate * F.col("response_rate")).alias("success_rate"),
            (delivery_rate * F.col("gain")).alias("expected_gain"),
            (1 - delivery_rate <= MAX_FAILURE_RATE).alias("dependable"),
            (-F.abs(F.col("delay_days") - 1)).alias("promptness"),
        )
    )
    order_by = [
        "dependable",
        "expected_gain",
        "delivery_rate",
        "promptness",
        "delay_days",
        "channel",
    ]
    return last_per_key(candidates, CLIENT_KEY, order_by).drop(
        "dependable", "promptness"
    )


def backtest_policy(
    book: Book, notices: DataFrame, cutoff: date, as_of: date
) -> DataFrame:
    """Fit the policy on data available at ``cutoff`` and evaluate it on later notices.

    Held-out first notices are grouped by whether their channel and delay match the policy. The
    policy is useful if matching notices have a higher ``gain``, and well calibrated if their
    observed success rate agrees with the predicted rate.
    """
    training_book = replace(
        book,
        payments=book.payments.where(on_or_before_day("payment_fact_date", cutoff)),
    )
    recommendation = F.struct("channel", "delay_days", "success_rate").alias("advice")
    policy = recommend_actions(training_book, notices, cutoff).select(
        *CLIENT_KEY, recommendation
    )

    is_eligible = F.col("channel").isin(*CHANNELS) & F.col("outcome").isin(
        "delivered", "failed"
    )
    instalments = materialize(
        _instalment_responses(book, notices.where(is_eligible), as_of), "instalments"
    )
    holdout = instalments.select("*", "notice.*").where(
        ~on_or_before_day("sent_at", cutoff)
    )
    join_keys = ["age_band", "quiet_until", "channel"]
    baselines = materialize(
        _compute_baselines(instalments).select(*join_keys, "baseline"), "baselines"
    )
    holdout_with_policy = join_clients(holdout, materialize(policy, "policy"))
    same_channel = (F.col("channel") == F.col("advice.channel")).alias("same_channel")
    same_delay = (F.col("delay_days") == F.col("advice.delay_days")).alias("same_delay")
    return (
        join_skewed(holdout_with_policy, baselines, join_keys, spread_by=LOAN_KEY)
        .groupBy(same_channel, same_delay)
        .agg(
            F.count("*").alias("notice_count"),
            F.count_distinct(*CLIENT_KEY).alias("client_count"),
            F.count_if(is_delivered()).alias("delivered_count"),
            F.count_if(is_delivered() & F.col("responded")).alias("success_count"),
            F.avg("advice.success_rate").alias("expected_with_policy"),
            F.avg(F.col("responded").cast("int") - F.col("baseline")).alias("gain"),
        )
        .withColumn("success_rate", F.col("success_count") / F.col("notice_count"))
    )


def notification_policy(
    spark: SparkSession, data_dir: str, *, as_of: date = EXPORT_DAY
) -> DataFrame:
    """Recommend a channel and timing for each debtor based on past notices and payments."""
    return recommend_actions(
        read_dataset(spark, data_dir), read_notices(spark, data_dir), as_of
    )


def notification_policy_backtest(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: date = date(2024, 6, 30),
    as_of: date = EXPORT_DAY,
) -> DataFrame:
    """Compare outcomes of held-out notices that match the learned policy with those that do not."""
    return backtest_policy(
        read_dataset(spark, data_dir), read_notices(spark, data_dir), cutoff, as_of
    )
