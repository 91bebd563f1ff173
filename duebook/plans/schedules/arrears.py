"""Reconcile payments against loan repayment schedules.

An instalment that was never paid has no row, so it is missing from the overdue report. These jobs
find such gaps without exploding the schedule: due and paid instalment numbers are encoded as
bitmasks (see :mod:`duebook.operators.packing`), and their set difference gives the unpaid ones.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from duebook.functions.bands import Band, band_label
from duebook.functions.dates import month_from_number, month_number, on_or_before_day
from duebook.functions.instalments import due_day, instalments_due_before, month_offset
from duebook.functions.measures import total, totals
from duebook.functions.overdue import is_late, is_underpaid, shortfall
from duebook.model import EXPORT_DAY, FIRST_LOAN_DAY, LOAN_KEY, PAYMENT_KEY
from duebook.operators.packing import (
    bitmap_block,
    holds,
    lowest_number_in_mask,
    mask_up_to,
    pack_bitmask,
)
from duebook.sources.tables import read_dataset

DAYS_PAST_DUE_BANDS = (
    Band("1-30", 1, 30),
    Band("31-60", 31, 60),
    Band("61-90", 61, 90),
    Band("91+", 91, None),
)
CURED = "cured"

_LOAN_BLOCK = [*LOAN_KEY, "block"]


def _schedule_blocks(
    loans: DataFrame, as_of: date, last: str = "instalments_due"
) -> DataFrame:
    """Return one row per loan and bitmap block, up to the instalment number in column ``last``.

    The ``due`` bitmask marks the instalments due before ``as_of``.
    """
    blocks = F.sequence(F.lit(0), F.greatest(bitmap_block(last), F.lit(0)))
    return (
        loans.withColumn("instalments_due", instalments_due_before(as_of))
        .withColumn("block", F.explode(blocks))
        .withColumn("due", mask_up_to("instalments_due"))
    )


def _pack_payments(payments: DataFrame, *group_cols: Column | str) -> DataFrame:
    return pack_bitmask(payments.select(*PAYMENT_KEY, *group_cols), "payment_number")


def _join_blocks(schedule: DataFrame, payment_masks: DataFrame) -> DataFrame:
    """Left-join on loan and block, partitioning by loan only to avoid downstream shuffles.

    Blocks are matched with a range predicate to exclude them from the shuffle key. A loan has one
    block per five years of its term.
    """
    aliases = {name: f"paid_{name}" for name in _LOAN_BLOCK}
    same_loan = [F.col(name) == F.col(aliases[name]) for name in LOAN_KEY]
    same_block = F.col("block").between(F.col("paid_block"), F.col("paid_block"))
    joined = schedule.join(
        payment_masks.withColumnsRenamed(aliases), [*same_loan, same_block], "left"
    )
    return joined.drop(*aliases.values())


def _unpaid_mask(paid_mask: Column) -> Column:
    return F.col("due").bitwiseAND(F.bitwise_not(F.coalesce(paid_mask, F.lit(0))))


def _aggregate_unpaid_by_loan(blocks: DataFrame, **measures: Column) -> DataFrame:
    """Compute each loan's unpaid count, first unpaid instalment and the sums of ``measures``.

    ``blocks`` contains schedule blocks joined to payment bitmasks.
    """
    loan_cols = ["instalments_due", "loan_start_date", "paid_amount"]
    return (
        blocks.groupBy(*_LOAN_BLOCK, "due", *loan_cols)
        .agg(
            _unpaid_mask(F.bit_or("mask")).alias("unpaid"),
            *(total(value).alias(name) for name, value in measures.items()),
        )
        .groupBy(*LOAN_KEY)
        .agg(
            *(F.max(name).alias(name) for name in loan_cols),
            total(F.bit_count("unpaid")).alias("unpaid_count"),
            F.min(lowest_number_in_mask("unpaid")).alias("first_unpaid"),
            *totals(*measures),
        )
    )


def compute_arrears_status(
    loans: DataFrame, payments: DataFrame, as_of: date
) -> DataFrame:
    """Compute each loan's arrears on ``as_of`` from the instalments due before that date."""
    payments_to_date = payments.where(on_or_before_day("payment_fact_date", as_of))
    payment_masks = _pack_payments(
        payments_to_date, "paid_fact_amount", is_late().alias("late")
    )
    paid_due_count = F.bit_count(F.col("mask").bitwiseAND(F.col("due")))
    status = _aggregate_unpaid_by_loan(
        _join_blocks(_schedule_blocks(loans, as_of), payment_masks),
        late_or_short_count=F.when(F.col("late") | is_underpaid(), paid_due_count),
        shortfall=paid_due_count * shortfall(),
    )
    unpaid_count = F.col("unpaid_count")
    days_past_due = F.datediff(F.lit(as_of), due_day(F.col("first_unpaid")))
    return status.select(
        *LOAN_KEY,
        F.col("instalments_due").cast("bigint"),
        unpaid_count,
        "late_or_short_count",
        (unpaid_count * F.col("paid_amount") + F.col("shortfall")).alias("arrears"),
        F.coalesce(days_past_due, F.lit(0)).alias("days_past_due"),
        (unpaid_count + F.col("late_or_short_count") > 0).alias("is_overdue"),
    )


def reconcile_schedules(
    loans: DataFrame, payments: DataFrame, as_of: date
) -> DataFrame:
    """Return loans with missing instalments due before ``as_of`` or with off-schedule payments."""
    is_month_end = (F.to_date("payment_date") == F.last_day("payment_date")).alias(
        "ends_month"
    )
    payment_masks = _pack_payments(
        payments,
        month_offset(),
        F.dayofmonth("payment_date").alias("day"),
        is_month_end,
    )

    day = F.col("day")
    start_day = F.dayofmonth("loan_start_date")
    month_matches = F.col("month_offset") == month_number("loan_start_date") - 1
    day_matches = (day == start_day) | (F.col("ends_month") & (day < start_day))
    scheduled_count = F.bit_count(
        F.col("mask").bitwiseAND(mask_up_to("payment_numbers"))
    )
    discrepancies = _aggregate_unpaid_by_loan(
        _schedule_blocks(loans, as_of, last="payment_numbers").join(
            payment_masks, _LOAN_BLOCK, "full"
        ),
        extra_count=F.bit_count("mask") - scheduled_count,
        moved_count=F.when(~(month_matches & day_matches), scheduled_count),
    )
    has_loan = F.isnotnull("instalments_due")
    has_discrepancies = F.greatest("unpaid_count", "extra_count", "moved_count") > 0
    return discrepancies.where(has_loan & has_discrepancies).select(
        *LOAN_KEY,
        F.col("unpaid_count").alias("missing_count"),
        F.col("first_unpaid").alias("first_missing"),
        "extra_count",
        "moved_count",
    )


def _arrears_intervals(
    loans: DataFrame, payments: DataFrame, cutoff_date: date
) -> DataFrame:
    """Return the instalments outstanding at any month end before ``cutoff_date``.

    ``cutoff_date`` must be the first day of a month. An instalment is outstanding at the end of
    each month numbered in ``[opens, closes)``. Nearly all instalments are paid by the end of their
    due month and are never unpacked from the bitmask.
    """
    offset = F.col("paid_offset")
    paid_offset = (month_number("payment_fact_date") - F.col("payment_number")).alias(
        "paid_offset"
    )
    block_window = Window.partitionBy(*_LOAN_BLOCK)
    is_first = offset.eqNullSafe(F.min(offset).over(block_window))
    never_paid_mask = F.when(
        is_first, _unpaid_mask(F.bit_or("mask").over(block_window))
    )
    paid_after_due_month = offset >= month_number("loan_start_date")
    paid_late_mask = F.when(
        paid_after_due_month, F.col("mask").bitwiseAND(F.col("due"))
    )
    last_due = F.least(F.col("block") * 64 + 63, "instalments_due")
    paid_month = F.when(F.col("how") == "belatedly", offset + F.col("number"))
    id_cols = [
        *_LOAN_BLOCK,
        "instalments_due",
        "loan_start_date",
        "paid_amount",
        "paid_offset",
    ]
    return (
        _join_blocks(
            _schedule_blocks(loans, cutoff_date), _pack_payments(payments, paid_offset)
        )
        .withColumns({"never": never_paid_mask, "belatedly": paid_late_mask})
        .unpivot(id_cols, ["never", "belatedly"], "how", "open")
        .withColumn(
            "number", F.explode(F.sequence(lowest_number_in_mask("open"), last_due))
        )
        .where(holds("open", "number"))
        .withColumn("due_day", due_day(F.col("number")))
        .withColumn("opens", month_number(F.date_add("due_day", 1)))
        .withColumn("closes", F.least(paid_month, month_number(F.lit(cutoff_date))))
        .where(F.col("opens") < F.col("closes"))
    )


def loans_in_arrears(
    loans: DataFrame, payments: DataFrame, first_month: date, last_month: date
) -> DataFrame:
    """Return one row per loan and month end in arrears, banded by its oldest instalment's age.

    Exploding every outstanding instalment by month would be quadratic in the length of a default.
    Instead, each is exploded only for the months in which it is the loan's oldest outstanding
    instalment, and the outstanding count is a running sum of +1 and -1 deltas.
    """
    cutoff_date = date(
        last_month.year + last_month.month // 12, last_month.month % 12 + 1, 1
    )
    loan_window = Window.partitionBy(*LOAN_KEY)
    preceding_window = loan_window.orderBy("number").rowsBetween(
        Window.unboundedPreceding, -1
    )
    oldest_from = F.greatest(
        "opens",
        F.max("closes").over(preceding_window),
        month_number(F.lit(first_month)),
    )
    months_as_oldest = F.when(
        F.col("oldest_from") < F.col("closes"),
        F.sequence("oldest_from", F.col("closes") - 1),
    ).otherwise(F.array())
    # Position 0 is the opening month, 1 the closing month, and the rest are months_as_oldest.
    entries = F.posexplode(F.concat(F.array("opens", "closes"), months_as_oldest))
    delta = F.when(F.col("entry") == 0, 1).when(F.col("entry") == 1, -1)
    band = band_label(F.datediff("month_end", "due_day"), DAYS_PAST_DUE_BANDS)
    return (
        _arrears_intervals(loans, payments, cutoff_date)
        .withColumn("oldest_from", oldest_from)
        .select(*LOAN_KEY, "paid_amount", "due_day", entries.alias("entry", "month"))
        .withColumn("open_instalments", F.sum(delta).over(loan_window.orderBy("month")))
        .where(delta.isNull())
        .withColumn("month_end", F.last_day(month_from_number("month")))
        .withColumn("open_amount", F.col("open_instalments") * F.col("paid_amount"))
        .select(
            *LOAN_KEY,
            "month_end",
            band.alias("band"),
            "open_instalments",
            "open_amount",
        )
    )


def arrears_by_band(arrears: DataFrame) -> DataFrame:
    """Aggregate the output of :func:`loans_in_arrears` by month end and band."""
    return arrears.groupBy("month_end", "band").agg(
        F.count("*").alias("loan_count"), *totals("open_instalments", "open_amount")
    )


def roll_rates(arrears: DataFrame, last_month: date) -> DataFrame:
    """Compute month-over-month band transition rates by year from :func:`loans_in_arrears`.

    There is no data after ``last_month``, so its rows are used only as transition destinations.
    """
    loan_window = Window.partitionBy(*LOAN_KEY).orderBy("month_end")
    remains_in_arrears = F.lead("month_end").over(loan_window) == F.last_day(
        F.date_add("month_end", 1)
    )
    transitions = (
        arrears.withColumn(
            "to_band", F.when(remains_in_arrears, F.lead("band").over(loan_window))
        )
        .fillna(CURED, ["to_band"])
        .where(F.col("month_end") < last_month.replace(day=1))
        .groupBy(
            F.year("month_end").alias("year"),
            F.col("band").alias("from_band"),
            "to_band",
        )
        .agg(F.count("*").alias("loan_count"), *totals("open_amount"))
    )
    from_band_total = F.sum("loan_count").over(Window.partitionBy("year", "from_band"))
    return transitions.withColumn("share", F.col("loan_count") / from_band_total)


def loan_status_as_of(
    spark: SparkSession, data_dir: str, *, as_of: date = date(2024, 12, 31)
) -> DataFrame:
    """Report each loan's overdue status on ``as_of``, including instalments never paid."""
    book = read_dataset(spark, data_dir)
    return compute_arrears_status(book.loans, book.payments, as_of)


def schedule_reconciliation(
    spark: SparkSession, data_dir: str, *, as_of: date = EXPORT_DAY
) -> DataFrame:
    """Report loans whose recorded payments do not match their monthly schedule."""
    book = read_dataset(spark, data_dir)
    return reconcile_schedules(book.loans, book.payments, as_of)


def month_end_arrears(
    spark: SparkSession,
    data_dir: str,
    *,
    first_month: date = FIRST_LOAN_DAY,
    last_month: date = EXPORT_DAY,
) -> DataFrame:
    """Summarize loans with unpaid instalments by month end and days-past-due band."""
    book = read_dataset(spark, data_dir)
    return arrears_by_band(
        loans_in_arrears(book.loans, book.payments, first_month, last_month)
    )


def arrears_roll_rates(
    spark: SparkSession,
    data_dir: str,
    *,
    first_month: date = FIRST_LOAN_DAY,
    last_month: date = EXPORT_DAY,
) -> DataFrame:
    """Report the share of loans in arrears that cure, stay in their band or roll each month."""
    book = read_dataset(spark, data_dir)
    arrears = loans_in_arrears(book.loans, book.payments, first_month, last_month)
    return roll_rates(arrears, last_month)
