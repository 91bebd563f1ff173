"""Estimate the effect of each notification channel and delay from a randomised trial."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from duebook.functions.measures import totals
from duebook.model import CLIENT_KEY, CLIENTS
from duebook.plans.notices.policy import CHANNELS, RESPONSE_DAYS
from duebook.sources.tables import read_exported, read_table

NO_NOTICE = "none"
TRIAL_DELAYS = (1, 3, 7)

_ARM = ["channel", "delay_days"]
_SEGMENT = ["dimension", "dimension_value"]


def estimate_trial_effects(cases: DataFrame, clients: DataFrame) -> DataFrame:
    """Estimate each arm's recovery rate and uplift over no notice, overall and by job type.

    This is an intention-to-treat analysis: a case counts in its assigned arm even if it was paid
    before the scheduled notice. Counting only sent notices would bias the longer-delay arms towards
    the worst payers. Cases with no valid arm, or paid by the due date, were enrolled by mistake and
    are excluded.
    """
    is_control = F.col("channel") == NO_NOTICE
    is_treatment = F.col("channel").isin(*CHANNELS) & F.col("delay_days").isin(
        *TRIAL_DELAYS
    )
    days_to_pay = F.datediff("paid_day", "due_day")
    per_client = (
        cases.where(
            (is_control | is_treatment) & (F.isnull("paid_day") | (days_to_pay > 0))
        )
        .select(
            "case_id",
            *CLIENT_KEY,
            "channel",
            F.when(is_control, 0).otherwise(F.col("delay_days")).alias("delay_days"),
            F.isnotnull("sent_at").alias("sent"),
            (days_to_pay <= RESPONSE_DAYS).alias("recovered"),
        )
        .distinct()
        .groupBy(*CLIENT_KEY, *_ARM)
        .agg(
            F.count("*").alias("case_count"),
            F.count_if("sent").alias("sent_count"),
            F.count_if("recovered").alias("recovered_count"),
        )
    )

    def get_control_value(metric: Column) -> Column:
        segment_window = Window.partitionBy(*_SEGMENT)
        return F.when(
            ~is_control, F.max(F.when(is_control, metric)).over(segment_window)
        )

    segments = F.explode(F.expr("map('all', 'all', 'job_type', job_type)")).alias(
        *_SEGMENT
    )
    rate = F.col("recovered_count") / F.col("case_count")
    variance = rate * (1 - rate) / F.col("case_count")
    return (
        per_client.join(clients.select(*CLIENT_KEY, "job_type"), CLIENT_KEY, "left")
        .select("*", segments)
        .where(F.isnotnull("dimension_value"))
        .groupBy(*_SEGMENT, *_ARM)
        .agg(*totals("case_count", "sent_count", "recovered_count"))
        .withColumn("recovery_rate", rate)
        .withColumn("gain", rate - get_control_value(rate))
        .withColumn("std_error", F.sqrt(variance + get_control_value(variance)))
    )


def notice_trial_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report recovery uplift over no notice for each channel and delay in the randomised trial."""
    cases = read_table(spark, data_dir, "notice_trial")
    return estimate_trial_effects(cases, read_exported(spark, data_dir, CLIENTS))
