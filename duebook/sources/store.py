"""Parquet tables that are committed together atomically in numbered loads.

Plain Parquet has no ``MERGE`` or transactions, so every table is partitioned by load number. A load
writes only its own partitions, then creates a commit marker that makes them all visible at once.
A partial load is invisible to readers and is overwritten on retry. Concurrent writers are not
supported.

    <root>/<table>/load_no=<N>/...parquet
    <root>/_loads/load_<N>
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.model import LOAN_KEY, Columns, conform_to_schema, to_ddl
from duebook.operators.merge import last_per_key, prefilter_by_keys
from duebook.session import run_concurrently
from duebook.sources import folders
from duebook.sources.literals import empty_frame

# Load number for the seed data that precedes the first delivery.
SEED_LOAD_NUMBER = 0

# Compaction interval for merge-on-read tables, which bounds the number of loads a reader must
# merge. Existing stores depend on this value.
LOADS_PER_REWRITE = 16


@dataclass(frozen=True, eq=False)
class Table:
    """A table definition. Tables are append-only unless one of three other modes is set.

    A ``snapshot`` table is fully rewritten by each load. With ``upsert_on``, each load writes only
    changed rows, which replace earlier rows with the same key. With ``masks``, rows that match on
    all other columns are merged by a bitwise OR of those bitmask columns.

    A row whose ``void_without`` column is null is a tombstone: it deletes its key from a table
    with ``upsert_on``.
    """

    name: str
    columns: Columns
    snapshot: bool = False
    upsert_on: Sequence[str] = ()
    void_without: str | None = None
    masks: Sequence[str] = ()

    @property
    def is_merged(self) -> bool:
        return bool(self.upsert_on or self.masks)

    def merge(self, df: DataFrame) -> DataFrame:
        """Merge rows from multiple loads, each tagged with ``load_no``, into the current state."""
        if self.upsert_on:
            latest = last_per_key(df, self.upsert_on, ["load_no"]).drop("load_no")
            return (
                latest.where(F.isnotnull(self.void_without))
                if self.void_without
                else latest
            )
        key_columns = [name for name in self.columns if name not in self.masks]
        return df.groupBy(*key_columns).agg(
            *(F.bit_or(name).alias(name) for name in self.masks)
        )


class Store:
    """Tables under one root directory. Each load must write every table, even with zero rows."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, table: Table) -> str:
        return f"{self.root}/{table.name}"

    def create(self, *tables: Table) -> None:
        """Create any missing tables as empty tables with their declared schemas."""

        def create_table(table: Table) -> None:
            empty = empty_frame(self.spark, table.columns)
            empty.write.mode("ignore").parquet(f"{self.path(table)}/_schema")

        run_concurrently(
            self.spark, *(partial(create_table, table) for table in tables)
        )

    def loads(self) -> list[int]:
        """Return the committed load numbers in ascending order."""
        return folders.list_entry_numbers(self.spark, f"{self.root}/_loads", "load_")

    def last_load(self) -> int:
        return max(self.loads(), default=0)

    def read(self, table: Table, loan_keys: DataFrame | None = None) -> DataFrame:
        """Read the table as of the latest committed load.

        Rows for loans not in ``loan_keys`` may be filtered out early to avoid merging them.
        """
        loads = self.loads()
        if table.snapshot:
            loads = loads[-1:]
        elif table.is_merged:
            loads = loads[(len(loads) - 1) // LOADS_PER_REWRITE * LOADS_PER_REWRITE :]
        df = self.read_loads(table, loads)
        if loan_keys is not None:
            df = prefilter_by_keys(df, loan_keys, LOAN_KEY)
        return (
            table.merge(df)
            if table.is_merged and len(loads) > 1
            else df.drop("load_no")
        )

    def read_keys(self, table: Table) -> DataFrame:
        """Return the current keys of an upsert table, reading only key and tombstone columns."""
        required_columns = [*table.upsert_on, table.void_without]
        columns = {
            name: dtype
            for name, dtype in table.columns.items()
            if name in required_columns
        }
        return self.read(replace(table, columns=columns)).select(*table.upsert_on)

    def read_loads(self, table: Table, loads: Sequence[int] | None = None) -> DataFrame:
        """Read unmerged rows with ``load_no`` for the given loads (default: all committed)."""
        loads = self.loads() if loads is None else loads
        columns = table.columns | {"load_no": "int"}
        if not loads:
            return empty_frame(self.spark, columns)
        reader = self.spark.read.schema(to_ddl(columns)).option(
            "basePath", self.path(table)
        )
        return reader.parquet(*(self._partition(table, load_no) for load_no in loads))

    def write(self, table: Table, df: DataFrame, load_no: int) -> DataFrame:
        """Write one table's partition for an uncommitted load, and read it back."""
        df = conform_to_schema(df, table.columns)
        if table.is_merged and self._rewrite_is_due():
            existing = self.read(table).withColumn("load_no", F.lit(load_no - 1))
            df = table.merge(
                df.withColumn("load_no", F.lit(load_no)).unionByName(existing)
            )
        return folders.write_table(df, self._partition(table, load_no))

    @contextmanager
    def load(self, load_no: int | None = None) -> Iterator[Load]:
        """Start a load (default: the next number) and commit it if the block exits cleanly."""
        loads = self.loads()
        if load_no is None:
            load_no = max(loads, default=0) + 1
        if loads and load_no <= loads[-1]:
            raise ValueError(
                f"load {load_no} cannot follow load {loads[-1]} in {self.root}"
            )
        yield Load(self, load_no)
        folders.create_marker(self.spark, f"{self.root}/_loads/load_{load_no}")

    def commit(
        self, table_data: Mapping[Table, DataFrame], load_no: int | None = None
    ) -> list[DataFrame]:
        """Write and commit independent tables as a single load, and return the written data."""
        with self.load(load_no) as load:
            return load.write_all(table_data)

    def seed(self, table: Table, df: DataFrame, empty: Sequence[Table] = ()) -> None:
        """Seed ``table`` if the store has no loads. Tables in ``empty`` start with no rows."""
        if not self.loads():
            self.commit(
                {table: df} | {other: self.read(other) for other in empty},
                SEED_LOAD_NUMBER,
            )

    def _rewrite_is_due(self) -> bool:
        load_count = len(self.loads())
        return load_count > 0 and load_count % LOADS_PER_REWRITE == 0

    def _partition(self, table: Table, load_no: int) -> str:
        return f"{self.path(table)}/load_no={load_no}"


@dataclass(frozen=True)
class Load:
    """An uncommitted load. Reads from its store still return the last committed state."""

    store: Store
    number: int

    def write(self, table: Table, df: DataFrame) -> DataFrame:
        return self.store.write(table, df, self.number)

    def write_all(self, table_data: Mapping[Table, DataFrame]) -> list[DataFrame]:
        """Write multiple tables concurrently, and read back each written partition."""
        writes = (partial(self.write, table, df) for table, df in table_data.items())
        return run_concurrently(self.store.spark, *writes)
