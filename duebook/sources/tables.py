"""Readers and writers for the lender's tables, with explicit schemas.

A ``data_dir`` is either a directory containing each table as ``<name>.parquet``, or
``catalog:<database>`` for tables of the same names in the session catalog.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from duebook.model import (
    ENTITIES,
    INBOX_COLUMNS,
    LOAN_KEY,
    NOTICE_COLUMNS,
    TRIAL_COLUMNS,
    Book,
    Columns,
    Entity,
    conform_to_schema,
    to_ddl,
)
from duebook.sources.folders import require_new_path, write_tables

CATALOG_PREFIX = "catalog:"

TABLE_COLUMNS: dict[str, Columns] = (
    {entity.book_table: entity.columns for entity in ENTITIES}
    | {entity.feed_table: entity.feed_columns for entity in ENTITIES}
    | {
        "notices": NOTICE_COLUMNS,
        "notice_trial": TRIAL_COLUMNS,
        "inbox_files": INBOX_COLUMNS,
    }
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table using its schema from :data:`TABLE_COLUMNS`."""
    if data_dir.startswith(CATALOG_PREFIX):
        df = spark.table(f"{data_dir.removeprefix(CATALOG_PREFIX)}.{name}")
        return conform_to_schema(df, TABLE_COLUMNS[name])
    return spark.read.schema(to_ddl(TABLE_COLUMNS[name])).parquet(
        f"{data_dir}/{name}.parquet"
    )


def read_exported(spark: SparkSession, data_dir: str, entity: Entity) -> DataFrame:
    """Read an entity's exported table. Keys are unique, but rows may be orphaned."""
    return read_table(spark, data_dir, entity.book_table)


def read_dataset(spark: SparkSession, data_dir: str) -> Book:
    """Read the exported clients, loans and payments."""
    return Book.build(partial(read_exported, spark, data_dir))


def write_dataset(dataset: Book, data_dir: str) -> Book:
    """Write a dataset in the layout :func:`read_dataset` expects and return the written tables.

    Rejects a directory that already contains a dataset, since it may be the input being read.
    """
    tables = {
        f"{entity.book_table}.parquet": conform_to_schema(df, entity.columns)
        for entity, df in dataset.items()
    }
    for name in tables:
        require_new_path(dataset.loans.sparkSession, f"{data_dir}/{name}")
    return Book(*write_tables(tables, data_dir))


def save_bucketed_dataset(dataset: Book, database: str, num_buckets: int) -> str:
    """Save a dataset as new bucketed tables in a catalog database and return its ``data_dir``.

    Loans and payments are both bucketed by loan key, which avoids skew from large clients. This
    costs one shuffle; later joins, aggregations and windows by loan do not shuffle the payments.
    """
    dataset.loans.sparkSession.sql(
        "CREATE DATABASE IF NOT EXISTS IDENTIFIER(?)", [database]
    )
    for entity, df in dataset.items():
        bucket_key = [name for name in LOAN_KEY if name in entity.key]
        repartitioned = conform_to_schema(df, entity.columns).repartition(
            num_buckets, *bucket_key
        )
        writer = repartitioned.write.bucketBy(num_buckets, bucket_key).sortBy(
            entity.key
        )
        writer.saveAsTable(f"{database}.{entity.book_table}", format="parquet")
    return CATALOG_PREFIX + database


def read_feed(spark: SparkSession, data_dir: str, entity: Entity) -> DataFrame:
    """Read an entity's raw feed. Rows are typed, but not validated or deduplicated."""
    return read_table(spark, data_dir, entity.feed_table)


def read_feeds(spark: SparkSession, data_dir: str) -> Book:
    """Read all batches of the client, loan and payment feeds."""
    return Book.build(partial(read_feed, spark, data_dir))


def list_batch_numbers(feed: DataFrame) -> list[int]:
    """Return a feed's distinct batch numbers in ascending order."""
    return sorted(row.batch_no for row in feed.select("batch_no").distinct().collect())


def read_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the log of notices sent to clients. Rows that share a ``notice_id`` are duplicates."""
    return read_table(spark, data_dir, "notices")


def read_inbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the files received from branches, one row per file with its full text."""
    return read_table(spark, data_dir, "inbox_files")
