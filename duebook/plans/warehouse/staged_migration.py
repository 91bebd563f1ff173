"""Migrate a loan book to the warehouse in parts, writing the overdue report after each part."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.functions.measures import totals
from duebook.model import CLIENT_KEY, Book, Entity
from duebook.operators.merge import union_all
from duebook.operators.portfolio import filter_loans_with_client, repartition_payments
from duebook.operators.runs import mart_runs
from duebook.plans.dashboard.report import (
    REPORT_KEY,
    OVERDUE_MEASURES,
    aggregate_report,
)
from duebook.plans.exports.split import read_part, split_book
from duebook.plans.warehouse.layers import MART, Warehouse
from duebook.sources.deliveries import Deliveries, delivered_file_name
from duebook.sources.folders import new_scratch_path, write_table
from duebook.sources.json_files import Compression
from duebook.sources.tables import read_dataset


def _load_part(warehouse: Warehouse, parts: Deliveries, part_no: int) -> None:
    """Load one part of a split book. The split guarantees unique keys and referential integrity."""

    def read_entity(entity: Entity) -> DataFrame:
        df = read_part(parts, entity, part_no).withColumn("batch_no", F.lit(part_no))
        return df.withColumn("file_name", delivered_file_name(entity))

    warehouse.merge(part_no, Book.build(read_entity), CLIENT_KEY, unique=True)


def _has_one_load_per_loan(warehouse: Warehouse, book: Book) -> bool:
    """Return whether each loan's payments will be in one load, making per-load reports additive.

    Each part contains all payments for its loans. However, previously loaded loans may come from
    another book, and payments with a null ``payment_number`` are not deduplicated across parts.
    """
    return (
        not warehouse.loads()
        and book.payments.where(F.isnull("payment_number")).isEmpty()
    )


def _build_report_for_loads(
    warehouse: Warehouse, load_numbers: Sequence[int]
) -> DataFrame:
    aggregates = aggregate_report(mart_runs(warehouse.read_loads(MART, load_numbers)))
    return aggregates.select(*REPORT_KEY, *OVERDUE_MEASURES)


def migrate_in_parts(
    book: Book, output: str, parts: int, compression: Compression = "gzip"
) -> DataFrame:
    """Split loans with a known client into parts, load them in order and write a report after each.

    Writes ``parts``, ``warehouse`` and ``reports`` under ``output``. A rerun skips loaded parts.
    """
    filtered_book = replace(
        book, loans=filter_loans_with_client(book.loans, book.clients)
    )
    deliveries = split_book(
        repartition_payments(filtered_book), f"{output}/parts", parts, compression
    )
    warehouse = Warehouse(deliveries.spark, f"{output}/warehouse")
    is_additive = _has_one_load_per_loan(warehouse, book)
    reports = []
    for part_no in deliveries.numbers():
        if part_no > warehouse.last_load():
            _load_part(warehouse, deliveries, part_no)
        if is_additive and reports:
            partial_aggregates = union_all(
                [reports[-1], _build_report_for_loads(warehouse, [part_no])]
            )
            aggregates = partial_aggregates.groupBy(*REPORT_KEY).agg(
                *totals(*OVERDUE_MEASURES)
            )
        else:
            aggregates = _build_report_for_loads(warehouse, range(1, part_no + 1))
        report = aggregates.select(
            F.lit(part_no).alias("part_no"), *REPORT_KEY, *OVERDUE_MEASURES
        )
        reports.append(write_table(report, f"{output}/reports/after_part_{part_no}"))
    return union_all(reports)


def split_load_report(
    spark: SparkSession,
    data_dir: str,
    *,
    parts: int = 5,
    output: str | None = None,
    compression: Compression = "gzip",
) -> DataFrame:
    """Run the full migration: split the book, load the parts in order and report after each."""
    output_dir = output or new_scratch_path(spark, "migration")
    return migrate_in_parts(
        read_dataset(spark, data_dir), output_dir, parts, compression
    )
