"""Upsert (last write wins) and insert-only (first write wins) merges of incoming rows."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duebook.model import ARRIVAL_ORDER, LOAN_KEY, PAYMENT_KEY
from duebook.operators.packing import bitmap_block, holds, pack_bitmask
from duebook.operators.sizing import fits_broadcast, fits_hash_join
from duebook.operators.skew import join_skewed


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def first_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[str] = ARRIVAL_ORDER
) -> DataFrame:
    """Keep the first row per key by ``order``; ``dropDuplicates`` would keep an arbitrary one."""
    return _deduplicate_by_key(rows, key, order, "min_by")


def last_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[str] = ARRIVAL_ORDER
) -> DataFrame:
    """Keep the last row per key by ``order``."""
    return _deduplicate_by_key(rows, key, order, "max_by")


def _deduplicate_by_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[str], agg_func: str
) -> DataFrame:
    # Partial aggregation shuffles one row per key per task, regardless of the number of duplicates.
    value_cols = ", ".join(name for name in rows.columns if name not in key)
    row_expr = F.expr(
        f"{agg_func}(struct({value_cols}), struct({', '.join(order)})) AS _row"
    )
    deduped = rows.groupBy(*key).agg(row_expr)
    return deduped.selectExpr(
        *(name if name in key else f"_row.{name}" for name in rows.columns)
    )


def upsert(stored: DataFrame, updates: DataFrame, key: Sequence[str]) -> DataFrame:
    """Upsert ``updates`` (one row per key) into ``stored``, replacing matched rows in full."""
    unchanged = stored.join(updates.select(*key), list(key), "left_anti")
    return updates.select(*stored.columns).unionByName(unchanged)


def find_superseded_rows(
    stored: DataFrame, updates: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the rows of ``stored`` whose values differ in ``updates`` (one row per key)."""
    row_struct = F.struct(*stored.columns)
    before = stored.select(*key, row_struct.alias("_before"))
    after = updates.select(*key, row_struct.alias("_after"))
    return (
        before.join(after, list(key))
        .where("NOT _before <=> _after")
        .select("_before.*")
    )


def find_new_or_changed_rows(
    rows: DataFrame, stored: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the ``rows`` (one per key) that are missing from ``stored`` or differ from it."""
    row_struct = F.struct(*stored.columns).alias("_values")
    existing = prefilter_by_keys(stored, rows, key).select(*key, row_struct)
    changed = rows.select(*key, row_struct).join(
        existing, [*key, "_values"], "left_anti"
    )
    return changed.select("_values.*")


def unseen(rows: DataFrame, stored: DataFrame, key: Sequence[str]) -> DataFrame:
    """Anti-join ``rows`` (one per key) against ``stored``, reading only its key columns."""
    if list(key) == PAYMENT_KEY:
        return unlisted(rows, _packed_payment_keys(stored, rows)).drop("block")
    return rows.join(
        prefilter_by_keys(stored.select(*key), rows, key), list(key), "left_anti"
    )


def new_rows(feed: DataFrame, stored: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the first row to arrive for each key missing from ``stored`` (first write wins)."""
    if list(key) == PAYMENT_KEY:
        return first_unlisted(feed, _packed_payment_keys(stored, feed))
    return unseen(first_per_key(feed, key), stored, key)


def unlisted(
    rows: DataFrame,
    masks: DataFrame,
    number: str = "payment_number",
    spread_by: Sequence[str] = (),
) -> DataFrame:
    """Return the rows whose ``number`` is not set in their loan's ``mask``, with ``block`` added.

    If a number can repeat in ``rows``, ``spread_by`` must distinguish the duplicates.
    """
    with_block = rows.select("*", bitmap_block(number))
    join_keys = [*LOAN_KEY, "block"]
    if not fits_broadcast(masks) and fits_hash_join(masks):
        # A sort-merge join would sort every row, although most are filtered out afterwards.
        masks = masks.hint("shuffle_hash")
    if spread_by:
        joined = join_skewed(with_block, masks, join_keys, "left", spread_by=spread_by)
    else:
        joined = with_block.join(masks, join_keys, "left")
    return joined.where(~holds("mask", number)).select(*with_block.columns)


def find_missing_keys_up_to(
    loans: DataFrame, last_number: Column, masks: DataFrame
) -> DataFrame:
    """Return each loan's :func:`unlisted` payment keys from 1 to ``last_number``.

    Payment numbers are exploded only after the join.
    """
    terms = loans.select(*LOAN_KEY, last_number.alias("last")).where("last >= 1")
    blocks = terms.withColumn(
        "block", F.explode(F.sequence(F.lit(0), bitmap_block("last")))
    )
    numbers = F.expr("sequence(greatest(block * 64, 1), least(block * 64 + 63, last))")
    return (
        blocks.join(masks, [*LOAN_KEY, "block"], "left")
        .withColumn("payment_number", F.explode(numbers))
        .where(~holds("mask", "payment_number"))
        .select(*PAYMENT_KEY)
    )


def first_unlisted(
    feed: DataFrame, masks: DataFrame, number: str = "payment_number"
) -> DataFrame:
    """Return the first row to arrive for each loan and ``number`` that is :func:`unlisted`."""
    # Most incoming payments are already stored, so filtering first leaves few rows to deduplicate.
    # Including the block in the grouping key lets the aggregation reuse the join's partitioning.
    unmatched = unlisted(feed, masks, number, spread_by=["row_id"])
    return first_per_key(unmatched, [*LOAN_KEY, number, "block"]).drop("block")


def _packed_payment_keys(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Pack stored payment keys into per-loan bitmasks to reduce the largest table's shuffle."""
    return pack_bitmask(
        prefilter_by_keys(stored.select(*PAYMENT_KEY), incoming, LOAN_KEY),
        "payment_number",
    )


def prefilter_by_keys(
    stored: DataFrame, incoming: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Prefilter ``stored``, keeping at least the rows whose key is in ``incoming``.

    For a small increment and a large history, a broadcast semi-join on the increment's keys filters
    the history during the scan, so the full history is never shuffled. Otherwise prefiltering has
    no benefit, and ``stored`` is returned unchanged.
    """
    incoming_keys = incoming.select(*key)
    if fits_broadcast(stored) or not fits_broadcast(incoming_keys):
        return stored
    return stored.join(incoming_keys.distinct(), list(key), "left_semi")
