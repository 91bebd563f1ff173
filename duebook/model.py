"""Schemas, keys and allowed values for the lender's three entities.

A client has many loans and a loan has many payments. Amounts are in whole roubles. Timestamps are
timezone-naive, so no result depends on the session time zone. Note that a loan's ``paid_amount`` is
the amount *due* per instalment; the amount actually paid is the payment's ``paid_fact_amount``.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

# A schema is an ordered mapping from column name to Spark SQL type, so schemas combine with ``|``.
Columns = dict[str, str]

CLIENT_KEY = ["client_id"]
PASSPORT_KEY = ["passport"]
LOAN_KEY = ["client_id", "loan_name"]
PAYMENT_KEY = ["client_id", "loan_name", "payment_number"]

# Sort key that orders feed rows by arrival.
ARRIVAL_ORDER = ["batch_no", "row_id"]
ARRIVAL_COLUMNS: Columns = {"row_id": "bigint", "batch_no": "int"}
LINEAGE_COLUMNS: Columns = {"file_name": "string", "load_ts": "timestamp_ntz"}

# The only nullable columns.
OPTIONAL_COLUMNS = ["count_of_children", "region", "family_status", "address", "phone"]

# Allowed values for the four categorical client columns.
ALLOWED_VALUES = {
    "gender": ["Мужчина", "Женщина"],
    "education": ["Начальное", "Среднее", "Высшее", "Два высших"],
    "job_type": ["Работает по найму", "ИП", "Самозанятый", "Безработный"],
    "family_status": ["В браке", "Не в браке"],
}

# Date range of the exported loan book, used as the jobs' default start date and as-of date.
FIRST_LOAN_DAY = date(2010, 1, 1)
EXPORT_DAY = date(2025, 6, 30)


def to_ddl(schema: Columns) -> str:
    """Format the schema as a DDL string for Spark readers."""
    return ", ".join(f"{name} {dtype}" for name, dtype in schema.items())


def pick_columns(schema: Columns, names: list[str]) -> Columns:
    """Return the schema restricted to ``names``, in that order."""
    return {name: schema[name] for name in names}


def omit_columns(schema: Columns, *names: str) -> Columns:
    """Return the schema without the named columns."""
    return {name: dtype for name, dtype in schema.items() if name not in names}


def conform_to_schema(df: DataFrame, schema: Columns) -> DataFrame:
    """Select only the schema's columns, in schema order, and cast them to its types."""
    return df.selectExpr(
        *(f"CAST({name} AS {dtype}) AS {name}" for name, dtype in schema.items())
    )


@dataclass(frozen=True, eq=False)
class Entity:
    """A record type with its key, schema, and export and feed table names."""

    name: str
    book_table: str
    feed_table: str
    key: list[str]
    columns: Columns

    @property
    def required(self) -> list[str]:
        return [name for name in self.columns if name not in OPTIONAL_COLUMNS]

    @property
    def categories(self) -> dict[str, list[str]]:
        return {
            name: values
            for name, values in ALLOWED_VALUES.items()
            if name in self.columns
        }

    @property
    def feed_columns(self) -> Columns:
        return ARRIVAL_COLUMNS | self.columns


CLIENTS = Entity(
    name="clients",
    book_table="borrowers",
    feed_table="borrower_feed",
    key=CLIENT_KEY,
    columns={
        "client_id": "bigint",
        "fio": "string",
        "passport": "string",
        "gender": "string",
        "birth_date": "date",
        "education": "string",
        "count_of_children": "smallint",
        "job_type": "string",
        "region": "string",
        "family_status": "string",
        "address": "string",
        "phone": "string",
        "income": "int",
    },
)

LOANS = Entity(
    name="loans",
    book_table="loans",
    feed_table="loan_feed",
    key=LOAN_KEY,
    columns={
        "client_id": "bigint",
        "loan_name": "string",
        "loan_amount": "int",
        "loan_start_date": "timestamp_ntz",
        "loan_end_date": "timestamp_ntz",
        "payment_numbers": "smallint",
        "paid_amount": "int",
    },
)

PAYMENTS = Entity(
    name="payments",
    book_table="payments",
    feed_table="payment_feed",
    key=PAYMENT_KEY,
    columns={
        "client_id": "bigint",
        "loan_name": "string",
        "payment_number": "smallint",
        "payment_date": "timestamp_ntz",
        "payment_fact_date": "timestamp_ntz",
        "paid_fact_amount": "int",
    },
)

ENTITIES = (CLIENTS, LOANS, PAYMENTS)

# ``status`` is true for an overdue payment.
STATUS_COLUMN: Columns = {"status": "boolean"}

MART_COLUMNS: Columns = (
    omit_columns(CLIENTS.columns, "address", "phone")
    | omit_columns(LOANS.columns, "payment_numbers")
    | PAYMENTS.columns
    | STATUS_COLUMN
)

NOTICE_COLUMNS: Columns = {
    "notice_id": "bigint",
    "client_id": "bigint",
    "loan_name": "string",
    "payment_number": "smallint",
    "channel": "string",
    "outcome": "string",
    "sent_at": "timestamp_ntz",
    "logged_at": "timestamp_ntz",
}

TRIAL_COLUMNS: Columns = {
    "case_id": "bigint",
    "client_id": "bigint",
    "due_day": "date",
    "channel": "string",
    "delay_days": "int",
    "sent_at": "timestamp_ntz",
    "outcome": "string",
    "paid_day": "date",
}

INBOX_COLUMNS: Columns = {
    "file_id": "bigint",
    "branch_id": "bigint",
    "file_name": "string",
    "received_at": "timestamp_ntz",
    "file_text": "string",
}


@dataclass(frozen=True)
class Book:
    """The client, loan and payment DataFrames of one export, feed batch or entire feed."""

    clients: DataFrame
    loans: DataFrame
    payments: DataFrame

    @classmethod
    def build(cls, get_df: Callable[[Entity], DataFrame]) -> Book:
        return cls(*(get_df(entity) for entity in ENTITIES))

    def __getitem__(self, entity: Entity) -> DataFrame:
        return getattr(self, entity.name)

    def items(self) -> list[tuple[Entity, DataFrame]]:
        return [(entity, self[entity]) for entity in ENTITIES]

    def frames(self) -> list[DataFrame]:
        return [self.clients, self.loans, self.payments]
