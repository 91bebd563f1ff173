"""Merge typed feeds into independently maintained core and mart tables.

Each merge is a single atomic, idempotent load: a failure leaves the previous table version
readable, and a rerun on the same feed adds no rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from duebook.functions.validity import is_well_formed
from duebook.model import (
    ARRIVAL_ORDER,
    CLIENT_KEY,
    CLIENTS,
    LOAN_KEY,
    LOANS,
    MART_COLUMNS,
    PAYMENT_KEY,
    PAYMENTS,
    Book,
)
from duebook.operators.merge import last_per_key, new_rows, union_all, unseen, upsert
from duebook.operators.ordering import with_surrogate_ids
from duebook.operators.portfolio import (
    flag_payments,
    mart_rows,
    filter_loans_with_client,
    filter_payments_by_loans,
    repartition_payments,
)
from duebook.plans.warehouse.layers import CORE, MART, to_quarantine_rows
from duebook.plans.warehouse.staging_merges import SKIPPED, split_malformed
from duebook.session import cached
from duebook.sources.folders import materialize, new_scratch_path, write_table
from duebook.sources.store import SEED_LOAD_NUMBER, Store, Table
from duebook.sources.tables import read_dataset, read_exported, read_feed, read_feeds

NUMBERED_LOANS = Table(
    "core/numbered_loans", LOANS.columns | {"added_in": "int", "id": "bigint"}
)


def current_clients(existing: DataFrame, feed: DataFrame) -> DataFrame:
    """Upsert each client's latest well-formed feed row into ``existing``."""
    return upsert(
        existing,
        last_per_key(feed.where(is_well_formed(CLIENTS)), CLIENT_KEY),
        CLIENT_KEY,
    )


def merge_new_loans(existing: DataFrame, feed: DataFrame) -> DataFrame:
    """Return ``existing`` plus the first well-formed feed row for each new loan."""
    new_loans = new_rows(feed.where(is_well_formed(LOANS)), existing, LOAN_KEY)
    return existing.unionByName(new_loans.select(*LOANS.columns))


def label_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Add ``change_kind`` (``inserted``, ``updated`` or ``unchanged``) to clients in ``after``."""
    row = F.struct(*CLIENTS.columns)
    change_kind = F.when(F.isnull("before"), "inserted").when(
        F.col("before") == row, "unchanged"
    )
    joined = after.join(
        before.select(*CLIENT_KEY, row.alias("before")), CLIENT_KEY, "left"
    )
    return joined.select(
        *CLIENTS.columns, change_kind.otherwise("updated").alias("change_kind")
    )


def client_versions(feed: DataFrame) -> DataFrame:
    """Build SCD Type 2 client versions, each valid from ``from_batch`` until ``to_batch``."""
    client_window = Window.partitionBy(*CLIENT_KEY).orderBy("batch_no")
    row = F.struct(*CLIENTS.columns)
    return (
        last_per_key(
            feed.where(is_well_formed(CLIENTS)), [*CLIENT_KEY, "batch_no"], ["row_id"]
        )
        .withColumn("is_repeat", row.eqNullSafe(F.lag(row).over(client_window)))
        .where(~F.col("is_repeat"))
        .select(
            *CLIENTS.columns,
            F.row_number().over(client_window).alias("version_no"),
            F.col("batch_no").alias("from_batch"),
            F.lead("batch_no").over(client_window).alias("to_batch"),
        )
    )


def append_numbered_loans(store: Store, feed: DataFrame, client_ids: DataFrame) -> None:
    """Append new loans of known clients, continuing the surrogate ids in arrival order."""
    existing = store.read(NUMBERED_LOANS)
    new_loans = filter_loans_with_client(
        new_rows(feed.where(is_well_formed(LOANS)), existing, LOAN_KEY), client_ids
    )
    loans_with_ids = with_surrogate_ids(new_loans, existing, ARRIVAL_ORDER)
    store.commit(
        {NUMBERED_LOANS: loans_with_ids.withColumnRenamed("batch_no", "added_in")}
    )


def append_flagged_payments(store: Store, book: Book, feeds: Book) -> DataFrame:
    """Append and return the feed payments that are in neither ``book`` nor ``store``."""
    table = CORE[PAYMENTS]
    valid, malformed = split_malformed(feeds.payments, PAYMENTS)
    new_payments = new_rows(
        valid, union_all([book.payments, store.read(table)]), PAYMENT_KEY
    )
    loans = merge_new_loans(book.loans, feeds.loans).select(*LOAN_KEY, "paid_amount")
    flagged = flag_payments(new_payments, loans, "left")
    orphans = to_quarantine_rows(
        flagged.where(F.isnull("status")), PAYMENTS, "no parent among the loans"
    )
    with cached(flagged):
        inserted, _ = store.commit(
            {
                table: flagged.where(F.isnotnull("status")),
                SKIPPED: malformed.union(orphans),
            }
        )
    return inserted


def append_to_mart(store: Store, book: Book, feeds: Book) -> None:
    """Append payments that now match a loan and a client to a mart seeded from ``book``.

    A loan is added to the mart with all of its payments from the book. Book payments are therefore
    only needed for loans missing from the mart, which avoids joining the two large tables.
    """
    clients = current_clients(book.clients, feeds.clients)
    loans = merge_new_loans(book.loans, feeds.loans)
    mart_loan_keys = store.read(MART).select(*LOAN_KEY).distinct()
    missing_loan_keys = unseen(loans.select(*LOAN_KEY), mart_loan_keys, LOAN_KEY)
    backfill_payments = filter_payments_by_loans(
        book.payments, materialize(missing_loan_keys, "loans-not-in-mart")
    )

    appended = store.read_loads(MART).where(F.col("load_no") != SEED_LOAD_NUMBER)
    existing_keys = book.payments.select(*PAYMENT_KEY).union(
        appended.select(*PAYMENT_KEY)
    )
    new_payments = new_rows(
        feeds.payments.where(is_well_formed(PAYMENTS)), existing_keys, PAYMENT_KEY
    )
    store.commit(
        {
            MART: mart_rows(
                Book(clients, loans, union_all([backfill_payments, new_payments]))
            )
        }
    )


def core_clients_upsert(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Upsert feed clients into core by id and label the changes relative to the export."""
    store = Store(spark, output or new_scratch_path(spark, "core-clients"))
    table = CORE[CLIENTS]
    exported = read_exported(spark, data_dir, CLIENTS)
    store.seed(table, exported)
    store.commit(
        {table: current_clients(store.read(table), read_feed(spark, data_dir, CLIENTS))}
    )
    return label_changes(exported, store.read(table))


def client_attribute_history(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write the client versions that core overwrites, for auditing the mart's client snapshots."""
    path = f"{output or new_scratch_path(spark, 'history')}/client_versions"
    return write_table(client_versions(read_feed(spark, data_dir, CLIENTS)), path)


def core_loans_append(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Append new loans of known clients to core, assigning increasing surrogate ids."""
    store = Store(spark, output or new_scratch_path(spark, "core-loans"))
    book = read_dataset(spark, data_dir)
    feeds = read_feeds(spark, data_dir)
    seed_cols = {"added_in": F.lit(None), "id": F.monotonically_increasing_id() + 1}
    store.seed(NUMBERED_LOANS, book.loans.withColumns(seed_cols))
    client_ids = union_all([book.clients, feeds.clients]).select(*CLIENT_KEY).distinct()
    append_numbered_loans(store, feeds.loans, client_ids)
    return store.read(NUMBERED_LOANS)


def core_payments_append(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Flag new payments against their loan's instalment, append them to core and return them."""
    store = Store(spark, output or new_scratch_path(spark, "core-payments"))
    return append_flagged_payments(
        store, read_dataset(spark, data_dir), read_feeds(spark, data_dir)
    )


def mart_build(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Denormalise clients, loans and payments into the flat mart, with the overdue flag."""
    path = f"{output or new_scratch_path(spark, 'mart')}/data_mart"
    return write_table(
        mart_rows(repartition_payments(read_dataset(spark, data_dir))), path
    )


def mart_append(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Append new payments to the mart with current client attributes, leaving old rows unchanged."""
    store = Store(spark, output or new_scratch_path(spark, "mart"))
    book = read_dataset(spark, data_dir)
    store.seed(MART, mart_rows(repartition_payments(book)))
    append_to_mart(store, book, read_feeds(spark, data_dir))
    is_new = (F.col("load_no") != SEED_LOAD_NUMBER).alias("is_new")
    return store.read_loads(MART).select(*MART_COLUMNS, is_new)
