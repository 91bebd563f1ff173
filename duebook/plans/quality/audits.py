"""Audit changes between cumulative batches and the load outcome of their rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from duebook.functions.measures import total, totals
from duebook.functions.overdue import is_overdue
from duebook.functions.validity import all_not_null, is_well_formed
from duebook.model import (
    ARRIVAL_ORDER,
    CLIENTS,
    LOAN_KEY,
    LOANS,
    PAYMENT_KEY,
    PAYMENTS,
    Book,
    Entity,
)
from duebook.operators.merge import first_per_key, union_all
from duebook.operators.skew import join_skewed
from duebook.plans.quality.constraints import get_first_batch_per_key
from duebook.sources.folders import materialize
from duebook.sources.tables import read_feeds


def _values(entity: Entity) -> Column:
    """Return the non-key columns as a struct. Struct comparison treats null fields as equal."""
    return F.struct(*(name for name in entity.columns if name not in entity.key))


def compare_batches(feed: DataFrame, entity: Entity) -> DataFrame:
    """Count new, unchanged, changed and dropped keys in each batch relative to the previous one."""
    keyed_rows = feed.where(all_not_null(entity.key))
    deduplicated = first_per_key(keyed_rows, [*entity.key, "batch_no"], ["row_id"])
    key_window = Window.partitionBy(*entity.key).orderBy("batch_no")
    transition_counts = (
        deduplicated.withColumn("values", _values(entity))
        .select(
            "batch_no",
            F.lag("batch_no").over(key_window).alias("last_seen"),
            (F.col("values") == F.lag("values").over(key_window)).alias("same"),
        )
        .groupBy("batch_no", "last_seen", "same")
        .agg(F.count("*").alias("keys"))
    )
    # The unpartitioned window processes at most two rows per pair of batch numbers.
    batch_window = Window.orderBy(F.col("batch_no").cast("bigint"))
    previous_batch = F.max("batch_no").over(
        batch_window.rangeBetween(Window.unboundedPreceding, -1)
    )
    is_retained = F.col("last_seen") == F.col("batch_before")
    is_unchanged = F.col("same")
    batch_counts = (
        transition_counts.withColumn("batch_before", previous_batch)
        .groupBy("batch_no")
        .agg(
            *totals("keys"),
            total("keys", where=is_retained & is_unchanged).alias("same_keys"),
            total("keys", where=is_retained & ~is_unchanged).alias("changed_keys"),
        )
    )
    retained_count = F.col("same_keys") + F.col("changed_keys")
    return batch_counts.select(
        F.lit(entity.feed_table).alias("feed"),
        "batch_no",
        (F.col("keys") - retained_count).alias("new_keys"),
        "same_keys",
        "changed_keys",
        (F.lag("keys", default=0).over(batch_window) - retained_count).alias(
            "dropped_keys"
        ),
    )


def find_ignored_corrections(loans: DataFrame, payments: DataFrame) -> DataFrame:
    """Find payments whose latest version differs from the first, which is the one loaded."""
    version = F.struct(*ARRIVAL_ORDER, _values(PAYMENTS).alias("values"))
    corrected = (
        payments.where(is_well_formed(PAYMENTS))
        .groupBy(*PAYMENT_KEY)
        .agg(F.min(version).alias("kept"), F.max(version).alias("latest"))
        .where(F.col("kept.values") != F.col("latest.values"))
    )
    instalments = loans.where(is_well_formed(LOANS)).select(
        *LOAN_KEY, *ARRIVAL_ORDER, "paid_amount"
    )
    has_loan = F.isnotnull("paid_amount")
    original_amount = F.col("kept.values.paid_fact_amount").cast("bigint")
    return corrected.join(
        first_per_key(instalments, LOAN_KEY), LOAN_KEY, "left"
    ).select(
        *PAYMENT_KEY,
        F.col("kept.batch_no").alias("kept_batch"),
        F.col("latest.batch_no").alias("latest_batch"),
        (F.col("latest.values.paid_fact_amount") - original_amount).alias(
            "amount_change"
        ),
        F.when(has_loan, is_overdue(payment="kept.values.")).alias("kept_status"),
        F.when(has_loan, is_overdue(payment="latest.values.")).alias("latest_status"),
    )


def _filter_with_loaded_parent(
    children: DataFrame, parents: DataFrame, parent_entity: Entity
) -> DataFrame:
    """Keep rows whose parent was loaded in the same batch or an earlier one."""
    matched = join_skewed(children, parents, parent_entity.key, spread_by=["row_id"])
    return matched.where(F.col("loaded_in") <= F.col("batch_no"))


def _count_by_load_outcome(
    feed: DataFrame, valid_rows: DataFrame, loaded_keys: DataFrame, entity: Entity
) -> DataFrame:
    """Count each batch's rows by load outcome, given the valid rows and each key's load batch."""
    partial_counts = [
        feed.groupBy("batch_no").agg(
            F.count("*").alias("row_count"),
            F.count_if(is_well_formed(entity)).alias("well_formed"),
        ),
        valid_rows.groupBy("batch_no").agg(F.count("*").alias("good")),
        loaded_keys.groupBy(F.col("loaded_in").alias("batch_no")).agg(
            F.count("*").alias("new_rows")
        ),
    ]
    counts = union_all(partial_counts).groupBy("batch_no")
    return counts.agg(*totals("row_count", "well_formed", "good", "new_rows")).select(
        F.lit(entity.feed_table).alias("feed"),
        "batch_no",
        "row_count",
        (F.col("row_count") - F.col("well_formed")).alias("malformed_rows"),
        (F.col("well_formed") - F.col("good")).alias("orphan_rows"),
        "new_rows",
        (F.col("good") - F.col("new_rows")).alias("repeat_rows"),
    )


def classify_rows(feeds: Book) -> DataFrame:
    """Count malformed, orphan, new and duplicate rows per feed and batch for a tolerant load."""
    valid_clients = feeds.clients.where(is_well_formed(CLIENTS))
    loaded_clients = get_first_batch_per_key(valid_clients, CLIENTS.key, "loaded_in")
    valid_loans = _filter_with_loaded_parent(
        feeds.loans.where(is_well_formed(LOANS)), loaded_clients, CLIENTS
    )
    loaded_loans = materialize(
        get_first_batch_per_key(valid_loans, LOANS.key, "loaded_in"), "loaded-loans"
    )
    valid_payments = _filter_with_loaded_parent(
        feeds.payments.where(is_well_formed(PAYMENTS)), loaded_loans, LOANS
    )
    loaded_payments = get_first_batch_per_key(valid_payments, PAYMENTS.key, "loaded_in")
    return union_all(
        [
            _count_by_load_outcome(
                feeds.clients, valid_clients, loaded_clients, CLIENTS
            ),
            _count_by_load_outcome(feeds.loans, valid_loans, loaded_loans, LOANS),
            _count_by_load_outcome(
                feeds.payments, valid_payments, loaded_payments, PAYMENTS
            ),
        ]
    )


def batch_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, unchanged, changed and dropped keys between consecutive cumulative batches."""
    feeds = read_feeds(spark, data_dir)
    return union_all(compare_batches(feed, entity) for entity, feed in feeds.items())


def ignored_payment_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report payment corrections ignored on load and whether they would change the overdue flag."""
    feeds = read_feeds(spark, data_dir)
    return find_ignored_corrections(feeds.loans, feeds.payments)


def load_audit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile feed row counts by load outcome: malformed, orphan, new or duplicate."""
    return classify_rows(read_feeds(spark, data_dir))
