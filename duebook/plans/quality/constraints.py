"""Report violations of not-null, allowed-value, unique key and foreign key constraints."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.functions.measures import totals
from duebook.functions.validity import all_not_null, is_invalid_category
from duebook.model import CLIENTS, LOAN_KEY, LOANS, PASSPORT_KEY, PAYMENTS, Book, Entity
from duebook.operators.merge import union_all
from duebook.operators.packing import bitmap_block, bitmap_mask_agg
from duebook.operators.skew import join_skewed
from duebook.session import run_concurrently
from duebook.sources.folders import materialize
from duebook.sources.tables import read_feed, read_feeds

# Rule name -> (entity, columns that must be unique within a batch).
UNIQUE_KEYS = {
    "client_id": (CLIENTS, CLIENTS.key),
    "passport": (CLIENTS, PASSPORT_KEY),
    "loan": (LOANS, LOANS.key),
    "payment": (PAYMENTS, PAYMENTS.key),
}

# Rule name -> (child entity, referenced parent entity).
FOREIGN_KEYS = {
    "loan_client": (LOANS, CLIENTS),
    "payment_client": (PAYMENTS, CLIENTS),
    "payment_loan": (PAYMENTS, LOANS),
}


def count_nulls(feed: DataFrame, entity: Entity) -> DataFrame:
    """Count nulls per batch and column in a single pass over the feed."""
    null_counts = (
        F.struct(
            F.lit(name).alias("column_name"),
            F.count_if(F.isnull(name)).alias("null_count"),
        )
        for name in entity.columns
    )
    is_required = F.col("column_name").isin(entity.required)
    return (
        feed.groupBy("batch_no")
        .agg(F.count("*").alias("row_count"), F.array(*null_counts).alias("columns"))
        .select("*", F.inline("columns"))
        .select(
            F.lit(entity.feed_table).alias("feed"),
            "batch_no",
            "column_name",
            "row_count",
            "null_count",
            is_required.alias("is_required"),
            (~is_required | (F.col("null_count") == 0)).alias("passed"),
        )
    )


def find_disallowed_values(feed: DataFrame, entity: Entity) -> DataFrame:
    """Find values outside the allowed lists, per batch and column, using exact matching."""
    invalid_values = {
        name: F.when(is_invalid_category(name), F.col(name))
        for name in entity.categories
    }
    return (
        feed.withColumns(invalid_values)
        .unpivot(
            ["batch_no", "row_id"], list(invalid_values), "column_name", "bad_value"
        )
        .where(F.isnotnull("bad_value"))
        .groupBy("batch_no", "column_name", "bad_value")
        .agg(F.count("*").alias("row_count"), F.min("row_id").alias("first_row_id"))
    )


def _find_duplicate_candidates(payments: DataFrame) -> DataFrame:
    """Return payments in a loan's bitmap blocks that have more rows than distinct payment numbers.

    Finding these blocks shuffles about one row per loan. Payments in other blocks are not shuffled.
    """
    with_blocks = payments.select("*", bitmap_block("payment_number"))
    block_key = ["batch_no", *LOAN_KEY, "block"]
    block_stats = with_blocks.groupBy(*block_key).agg(
        F.count("*").alias("rows"), bitmap_mask_agg("payment_number")
    )
    candidate_blocks = block_stats.where(F.col("rows") > F.bit_count("mask")).select(
        *block_key
    )
    candidate_blocks = materialize(candidate_blocks, "repeated-payments")
    return join_skewed(
        with_blocks, candidate_blocks, block_key, "left_semi", spread_by=["row_id"]
    )


def find_duplicate_keys(
    feed: DataFrame, entity: Entity, key: Sequence[str]
) -> DataFrame:
    """Find keys duplicated within a batch and count their distinct record versions."""
    candidates = feed.where(all_not_null(key))
    if list(key) == PAYMENTS.key:
        candidates = _find_duplicate_candidates(candidates)
    versions = candidates.groupBy("batch_no", *entity.columns).agg(
        F.count("*").alias("row_count"), F.min("row_id").alias("first_row_id")
    )
    key_counts = versions.groupBy("batch_no", *key).agg(
        *totals("row_count"),
        F.count("*").alias("version_count"),
        F.min("first_row_id").alias("first_row_id"),
    )
    key_text = F.concat_ws("|", *key).alias("key_text")
    duplicates = key_counts.where(F.col("row_count") > 1)
    return duplicates.select(
        "batch_no", key_text, "row_count", "version_count", "first_row_id"
    )


def get_first_batch_per_key(
    feed: DataFrame, key: Sequence[str], output_col: str
) -> DataFrame:
    """Return each non-null key with its earliest batch number in ``output_col``."""
    return (
        feed.where(all_not_null(key))
        .groupBy(*key)
        .agg(F.min("batch_no").alias(output_col))
    )


def early_children(
    children: DataFrame, parents: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Find child rows with a missing or late-arriving parent, and the parent's first batch, if any.

    Keys are compared first. Violations are rare, so the full rows seldom need a shuffle.
    """
    is_unresolved = F.isnull("resolved_in") | (F.col("resolved_in") > F.col("batch_no"))
    child_keys = get_first_batch_per_key(children, key, "batch_no")
    parent_keys = get_first_batch_per_key(parents, key, "resolved_in")
    unresolved_keys = (
        child_keys.join(parent_keys, list(key), "left")
        .where(is_unresolved)
        .drop("batch_no")
    )
    candidates = join_skewed(
        children,
        materialize(unresolved_keys, "late-parents"),
        key,
        spread_by=["row_id"],
    )
    return candidates.where(is_unresolved).select(
        "row_id", "batch_no", *LOAN_KEY, "resolved_in"
    )


def _with_rule_name(rule: str, findings: DataFrame) -> DataFrame:
    return findings.select(F.lit(rule).alias("rule_name"), "*")


def find_unique_key_violations(feeds: Book) -> DataFrame:
    """Run :func:`find_duplicate_keys` for each rule in :data:`UNIQUE_KEYS`."""
    return union_all(
        _with_rule_name(rule, find_duplicate_keys(feeds[entity], entity, key))
        for rule, (entity, key) in UNIQUE_KEYS.items()
    )


def find_foreign_key_violations(feeds: Book) -> DataFrame:
    """Run :func:`early_children` for each rule in :data:`FOREIGN_KEYS`."""
    checks = (
        partial(early_children, feeds[child], feeds[parent], parent.key)
        for child, parent in FOREIGN_KEYS.values()
    )
    findings = run_concurrently(feeds.clients.sparkSession, *checks)
    return union_all(map(_with_rule_name, FOREIGN_KEYS, findings))


def check_required(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls in every feed column and flag required columns that contain any."""
    feeds = read_feeds(spark, data_dir)
    return union_all(count_nulls(feed, entity) for entity, feed in feeds.items())


def check_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report disallowed gender, education, job and family values in the client feed."""
    return find_disallowed_values(read_feed(spark, data_dir, CLIENTS), CLIENTS)


def check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate keys within each batch, distinguishing exact duplicates from conflicts."""
    return find_unique_key_violations(read_feeds(spark, data_dir))


def check_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report loans and payments that reference a client or loan that had not yet arrived."""
    return find_foreign_key_violations(read_feeds(spark, data_dir))
