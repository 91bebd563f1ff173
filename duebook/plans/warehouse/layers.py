"""Warehouse table definitions and the logic that loads validated rows through each layer.

* **staging** holds the rows as delivered, one per key, with ``file_name`` and ``load_ts``.
* **core** holds the same rows without lineage columns, and adds each payment's overdue ``status``.
* **mart** holds one denormalised row per payment.

Clients are upserted, while loans and payments are insert-only. Each mart row holds a snapshot of
the client's attributes from when its payment arrived, so the mart cannot be rebuilt from core.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duebook.functions.dates import timestamp_literal
from duebook.model import (
    ARRIVAL_COLUMNS,
    CLIENT_KEY,
    CLIENTS,
    LINEAGE_COLUMNS,
    LOANS,
    MART_COLUMNS,
    PASSPORT_KEY,
    PAYMENTS,
    STATUS_COLUMN,
    Book,
    Entity,
)
from duebook.operators.merge import (
    find_new_or_changed_rows,
    find_superseded_rows,
    first_unlisted,
    new_rows,
    union_all,
    unlisted,
    unseen,
    upsert,
)
from duebook.operators.portfolio import mart_rows
from duebook.operators.runs import mart_runs
from duebook.plans.dashboard.report import (
    REPORT_VIEW,
    register_report,
    build_report_sql,
)
from duebook.plans.warehouse.payment_keys import PAYMENT_KEYS, pack_payment_keys
from duebook.sources import folders
from duebook.sources.catalog_tables import (
    register_tables,
    show_finished_loads,
    sql_name,
)
from duebook.sources.json_files import WRITE_OPTIONS
from duebook.sources.literals import empty_frame
from duebook.sources.store import Load, Store, Table

# Some loaders upsert staged clients by passport and others by id, so the storage key includes both.
CLIENT_IDENTITY = [*CLIENT_KEY, *PASSPORT_KEY]

STAGING = {
    CLIENTS: Table(
        "staging/clients",
        CLIENTS.columns | LINEAGE_COLUMNS,
        upsert_on=CLIENT_IDENTITY,
        void_without="load_ts",
    ),
    LOANS: Table("staging/loans", LOANS.columns | LINEAGE_COLUMNS),
    PAYMENTS: Table("staging/payments", PAYMENTS.columns | LINEAGE_COLUMNS),
}
CORE = {
    CLIENTS: Table("core/clients", CLIENTS.columns, upsert_on=CLIENT_KEY),
    LOANS: Table("core/loans", LOANS.columns),
    PAYMENTS: Table("core/payments", PAYMENTS.columns | STATUS_COLUMN),
}
MART = Table("mart/data_mart", MART_COLUMNS)
QUARANTINE = Table(
    "quarantine",
    {"feed": "string"} | ARRIVAL_COLUMNS | {"reason": "string", "record": "string"},
)
TABLES = (*STAGING.values(), *CORE.values(), MART, QUARANTINE)
CATALOG_TABLES = (*CORE.values(), MART)


def load_timestamp(load_ts: datetime | None = None) -> Column:
    """Return ``load_ts`` as a timestamp literal, defaulting to the current UTC time."""
    return timestamp_literal(load_ts or datetime.now(timezone.utc))


def to_quarantine_rows(
    df: DataFrame, entity: Entity, reason: Column | str
) -> DataFrame:
    """Convert feed rows to the :data:`QUARANTINE` schema, serializing each record as JSON."""
    record = F.to_json(F.struct(*entity.columns), WRITE_OPTIONS).alias("record")
    feed = F.lit(entity.feed_table).alias("feed")
    return df.select(feed, *ARRIVAL_COLUMNS, F.lit(reason).alias("reason"), record)


def build_client_upserts(
    store: Store, arrivals: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Build the rows that upsert staged clients by ``key``, leaving other clients unchanged.

    Returns ``arrivals`` plus a tombstone for each superseded row with a different id or passport.
    Only those two columns of the stored clients are merged to find the superseded rows.
    """
    return union_all(
        [
            arrivals,
            find_superseded_rows(store.read_keys(STAGING[CLIENTS]), arrivals, key),
        ]
    )


class Warehouse(Store):
    """The seven layer tables and the quarantine table, stored under one root directory.

    Load numbers match delivery numbers.
    """

    def set_up(self) -> None:
        """Create any missing tables, preserving existing data."""
        self.create(*TABLES)

    def core_book(self) -> Book:
        """Return the core layer as a :class:`Book` for analysis."""
        return Book.build(
            lambda entity: self.read(CORE[entity]).select(*entity.columns)
        )

    def register_report(self) -> DataFrame:
        """Register and return the overdue report as a view over the current mart snapshot."""
        return register_report(mart_runs(self.read(MART)))

    def register_views(self) -> None:
        """Register the report and all tables as temp views (``core_loans``, ``data_mart``, etc.)."""
        for table in TABLES:
            self.read(table).createOrReplaceTempView(sql_name(table))
        self.register_report()

    def register_in_catalog(self, database: str) -> None:
        """Register core, the mart and the report for every session that shares the catalog.

        The database name is persisted so that all subsequent loads refresh it.
        """
        register_tables(self, database, CATALOG_TABLES)
        report_sql = build_report_sql(f"{database}.{sql_name(MART)}")
        self.spark.sql(
            f"CREATE VIEW IF NOT EXISTS {database}.{REPORT_VIEW} AS {report_sql}"
        )
        if database not in self._databases():
            folders.create_marker(self.spark, f"{self.root}/_databases/{database}")
        self.refresh_views()

    def refresh_views(self) -> None:
        """Refresh the catalog tables and this session's report view with all committed loads."""
        for database in filter(self.spark.catalog.databaseExists, self._databases()):
            show_finished_loads(self, database, CATALOG_TABLES)
        self.register_report()

    @contextmanager
    def load(self, number: int | None = None) -> Iterator[Load]:
        with super().load(number) as load:
            yield load
        self.refresh_views()

    def _databases(self) -> list[str]:
        return folders.list_entry_names(self.spark, f"{self.root}/_databases")

    def merge(
        self,
        batch_no: int,
        arrivals: Book,
        client_key: Sequence[str],
        set_aside: DataFrame | None = None,
        load_ts: datetime | None = None,
        unique: bool = False,
    ) -> None:
        """Merge one delivery into all layers as a single atomic load.

        Rows in ``arrivals`` must have a ``file_name``, and their parent records must exist in
        ``arrivals`` or in the warehouse. Clients must be unique on ``client_key``, the staging
        upsert key; core clients are always upserted by id. Loans and payments are deduplicated
        within the delivery unless ``unique`` is set. Only those new to staging are read back for
        core and the mart, and previously loaded payments are never scanned.
        """
        load_ts_col = load_timestamp(load_ts)

        def build_staging_rows(entity: Entity) -> DataFrame:
            df = arrivals[entity].withColumn("load_ts", load_ts_col)
            if entity is CLIENTS:
                return build_client_upserts(self, df, client_key)
            if entity is LOANS:
                return (unseen if unique else new_rows)(
                    df, self.read(STAGING[LOANS]), LOANS.key
                )
            return (unlisted if unique else first_unlisted)(
                df, self.read(PAYMENT_KEYS, df)
            )

        if set_aside is None:
            set_aside = empty_frame(self.spark, QUARANTINE.columns)
        with self.load(batch_no) as load:
            existing_clients = self.read(CORE[CLIENTS])
            initial_writes = {
                STAGING[entity]: build_staging_rows(entity)
                for entity in (PAYMENTS, LOANS, CLIENTS)
            }
            initial_writes |= {QUARANTINE: set_aside}
            initial_writes |= {
                CORE[CLIENTS]: find_new_or_changed_rows(
                    arrivals.clients, existing_clients, CLIENT_KEY
                )
            }
            new_payments, new_loans, *_, changed_clients = load.write_all(
                initial_writes
            )

            clients = upsert(existing_clients, changed_clients, CLIENT_KEY)
            loans = self.read(CORE[LOANS]).unionByName(new_loans.select(*LOANS.columns))
            new_mart_rows, *_ = load.write_all(
                {
                    MART: mart_rows(Book(clients, loans, new_payments)),
                    PAYMENT_KEYS: pack_payment_keys(new_payments),
                    CORE[LOANS]: new_loans,
                }
            )
            load.write(CORE[PAYMENTS], new_mart_rows)
