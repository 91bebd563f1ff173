"""Merge a typed feed into a single staging table, for tables that are maintained independently."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.functions.validity import describe_validation_errors, is_well_formed
from duebook.model import CLIENT_KEY, CLIENTS, LOANS, PASSPORT_KEY, PAYMENTS, Entity
from duebook.operators.merge import new_rows, union_all
from duebook.operators.skew import join_skewed
from duebook.plans.warehouse.layers import (
    QUARANTINE,
    STAGING,
    load_timestamp,
    to_quarantine_rows,
    build_client_upserts,
)
from duebook.sources.deliveries import delivered_file_name
from duebook.sources.folders import materialize, new_scratch_path
from duebook.sources.store import Store
from duebook.sources.tables import list_batch_numbers, read_exported, read_feed

# Rows skipped by the latest full-feed merge. Each merge replaces this snapshot.
SKIPPED = replace(QUARANTINE, name="skipped", snapshot=True)


def split_malformed(feed: DataFrame, entity: Entity) -> tuple[DataFrame, DataFrame]:
    """Split a feed into well-formed rows and quarantine rows for the malformed ones."""
    is_valid = is_well_formed(entity)
    return feed.where(is_valid), to_quarantine_rows(
        feed.where(~is_valid), entity, describe_validation_errors(entity)
    )


def _with_lineage(df: DataFrame, file_name: Column) -> DataFrame:
    return df.withColumns({"file_name": file_name, "load_ts": load_timestamp()})


def _find_duplicate_keys(df: DataFrame, key_columns: list[str]) -> DataFrame:
    return df.groupBy(*key_columns).count().where(F.col("count") > 1)


def stage_clients(store: Store, feed: DataFrame) -> None:
    """Upsert each pending batch of the feed into staging, keyed by passport.

    An upsert overwrites every column, including the client ID. If a passport is duplicated within
    a batch, all of its rows in that batch are quarantined because the correct one is ambiguous.
    """
    valid, malformed = split_malformed(feed, CLIENTS)
    batch_passport_key = ["batch_no", *PASSPORT_KEY]
    duplicate_keys = materialize(
        _find_duplicate_keys(valid, batch_passport_key), "ambiguous-passports"
    )
    accepted, rejected = (
        join_skewed(
            valid, duplicate_keys, batch_passport_key, how, spread_by=["row_id"]
        )
        for how in ("left_anti", "left_semi")
    )
    quarantined = malformed.union(
        to_quarantine_rows(rejected, CLIENTS, "passport twice in the delivery")
    )
    committed_loads = set(store.loads())
    for batch_no in list_batch_numbers(feed):
        if batch_no not in committed_loads:
            in_batch = F.col("batch_no") == batch_no
            changes = _with_lineage(
                accepted.where(in_batch), delivered_file_name(CLIENTS)
            )
            upserts = build_client_upserts(store, changes, PASSPORT_KEY)
            store.commit(
                {STAGING[CLIENTS]: upserts, QUARANTINE: quarantined.where(in_batch)},
                batch_no,
            )


def flag_id_conflicts(staged: DataFrame) -> DataFrame:
    """Add ``id_conflict``, which is true where multiple passports share a ``client_id``."""
    duplicate_ids = _find_duplicate_keys(staged, CLIENT_KEY)
    joined = join_skewed(
        staged, duplicate_ids, CLIENT_KEY, "left", spread_by=PASSPORT_KEY
    )
    return joined.select(*staged.columns, F.isnotnull("count").alias("id_conflict"))


def stage_new_rows(
    store: Store,
    entity: Entity,
    feed: DataFrame,
    held_elsewhere: DataFrame | None = None,
) -> DataFrame:
    """Insert the first well-formed row for each key not yet staged, and return the inserted rows.

    Keys in ``held_elsewhere`` are treated as already staged, which avoids copying a large table.
    """
    table = STAGING[entity]
    existing = store.read(table)
    if held_elsewhere is not None:
        existing = union_all([existing, held_elsewhere])
    valid, malformed = split_malformed(feed, entity)
    to_insert = _with_lineage(
        new_rows(valid, existing, entity.key), delivered_file_name(entity)
    )
    inserted, _ = store.commit({table: to_insert, SKIPPED: malformed})
    return inserted


def stage_clients_upsert(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Upsert delivered clients into staging by passport, and return the staging table."""
    store = Store(spark, output or new_scratch_path(spark, "staged-clients"))
    stage_clients(store, read_feed(spark, data_dir, CLIENTS))
    return flag_id_conflicts(store.read(STAGING[CLIENTS]).drop("load_ts"))


def stage_loans_insert_new(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Seed staging with exported loans, insert new ones from the feed, and return the table."""
    store = Store(spark, output or new_scratch_path(spark, "staged-loans"))
    exported = _with_lineage(read_exported(spark, data_dir, LOANS), F.lit("loans.json"))
    store.seed(STAGING[LOANS], exported, empty=[SKIPPED])
    stage_new_rows(store, LOANS, read_feed(spark, data_dir, LOANS))
    return store.read(STAGING[LOANS]).drop("load_ts")


def stage_payments_insert_new(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Stage and return the delivered payments that are not in the existing payments table."""
    store = Store(spark, output or new_scratch_path(spark, "staged-payments"))
    feed = read_feed(spark, data_dir, PAYMENTS)
    exported = read_exported(spark, data_dir, PAYMENTS)
    return stage_new_rows(store, PAYMENTS, feed, held_elsewhere=exported).drop(
        "load_ts"
    )
