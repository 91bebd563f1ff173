"""Test helpers for building small tables and files and comparing results."""

from __future__ import annotations

import gzip
import json
from contextlib import contextmanager
from datetime import date, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from duebook.model import ENTITIES, to_ddl
from duebook.sources.tables import TABLE_COLUMNS

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "smallint": pa.int16(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def at(iso_timestamp):
    return datetime.fromisoformat(iso_timestamp)


def client(client_id, **overrides):
    return {
        "client_id": client_id,
        "fio": f"Клиент {client_id}",
        "passport": f"00 00 {client_id:06d}",
        "gender": "Мужчина",
        "birth_date": date(1990, 5, 15),
        "education": "Высшее",
        "count_of_children": 0,
        "job_type": "Работает по найму",
        "region": "Москва",
        "family_status": "В браке",
        "address": f"Адрес {client_id}",
        "phone": f"000-{client_id:04d}",
        "income": 120_000,
    } | overrides


def loan(
    client_id,
    loan_name,
    amount=60_000,
    start="2024-01-10",
    term=6,
    instalment=10_000,
    end="2024-06-10",
):
    return {
        "client_id": client_id,
        "loan_name": loan_name,
        "loan_amount": amount,
        "loan_start_date": at(start),
        "loan_end_date": at(end),
        "payment_numbers": term,
        "paid_amount": instalment,
    }


def payment(
    client_id, loan_name, payment_number, due="2024-01-10", paid=None, amount=10_000
):
    return {
        "client_id": client_id,
        "loan_name": loan_name,
        "payment_number": payment_number,
        "payment_date": at(due),
        "payment_fact_date": at(paid or due),
        "paid_fact_amount": amount,
    }


def make_feed_batch(batch_no, *records):
    """Return the records as one feed batch, with row IDs assigned in input order."""
    return [
        record | {"batch_no": batch_no, "row_id": batch_no * 1_000 + index}
        for index, record in enumerate(records)
    ]


def make_arrow_table(records, columns):
    schema = pa.schema([(name, ARROW_TYPES[dtype]) for name, dtype in columns.items()])
    return pa.Table.from_pylist(list(records), schema)


def make_dataframe(spark, records, columns):
    return spark.createDataFrame(make_arrow_table(records, columns), to_ddl(columns))


def write_tables(directory, **records):
    """Write every table to ``directory`` as Parquet. Omitted tables are written empty."""
    Path(directory).mkdir(parents=True, exist_ok=True)
    for name, columns in TABLE_COLUMNS.items():
        pq.write_table(
            make_arrow_table(records.get(name, []), columns),
            f"{directory}/{name}.parquet",
        )
    return str(directory)


def write_json_array(path, records):
    """Write records in the upstream format: an indented array with midnight timestamps as dates."""
    path.parent.mkdir(parents=True, exist_ok=True)
    text = json.dumps(
        list(records),
        ensure_ascii=False,
        indent=2,
        default=lambda timestamp: timestamp.isoformat().removesuffix("T00:00:00"),
    )
    path.write_text(text, encoding="utf-8")


def write_delivery(directory, batch_no, clients=(), loans=(), payments=()):
    for entity, records in zip(ENTITIES, (clients, loans, payments)):
        if records is not None:
            write_json_array(
                Path(directory, f"part_{batch_no}", f"{entity.name}_{batch_no}.json"),
                records,
            )


def read_gzipped_lines(directory):
    """Return the lines of each JSON Lines part file. Raise if a file is not gzipped."""
    files = Path(directory).glob("part-*")
    return [
        gzip.decompress(file.read_bytes()).decode().split("\n")[:-1] for file in files
    ]


def corrupt_table_files(directory):
    """Overwrite a table's Parquet files with invalid data so that any job reading them fails."""
    files = list(Path(directory).rglob("*.parquet"))
    assert files
    for file in files:
        file.write_bytes(b"not Parquet")


def query_duckdb(data_dir, sql):
    """Run a DuckDB query over the tables in ``data_dir`` and return the rows as dictionaries."""
    with duckdb.connect() as connection:
        for name in TABLE_COLUMNS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        result = connection.sql(sql)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def records(df):
    return [row.asDict() for row in df.collect()]


def values(df, *columns):
    """Collect the given columns as sorted tuples, or as sorted values for a single column."""
    rows = sorted((tuple(row) for row in df.select(*columns).collect()), key=_sort_key)
    return [row[0] for row in rows] if len(columns) == 1 else rows


def _sort_key(row):
    return [(value is not None, value) for value in row]


def assert_records_equal(actual, expected):
    """Assert that two lists of records match, ignoring row order. Column order must match."""
    actual, expected = (
        sorted(rows, key=lambda row: _sort_key(row.values()))
        for rows in (actual, expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        approx_row = {
            name: (
                pytest.approx(value, rel=1e-8, abs=1e-9)
                if isinstance(value, float)
                else value
            )
            for name, value in expected_row.items()
        }
        assert list(actual_row.items()) == list(
            approx_row.items()
        ), f"{actual_row} instead of {expected_row}"


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def settings(spark, changed):
    original_conf = {name: spark.conf.get(name) for name in changed}
    for name, value in changed.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)
