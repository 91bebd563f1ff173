"""Load clients, loans and payments into a warehouse, and report on overdue loans."""

from __future__ import annotations

import argparse
import csv
import json
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.plans.dashboard.from_mart import build_dashboard_panels
from duebook.plans.exports.split import split_json_book
from duebook.plans.exports.whole_book import write_array_book
from duebook.plans.notices.outbox import (
    overdue_with_contacts,
    enqueue_daily_notices,
    queued_messages,
)
from duebook.plans.synthetic.lending import invent_book
from duebook.plans.warehouse.layers import MART, QUARANTINE, Warehouse
from duebook.plans.warehouse.publish import publish_warehouse
from duebook.plans.warehouse.strict_load import Outcome, load_delivery, load_pending
from duebook.plans.warehouse.tolerant_load import load_pending_with_quarantine
from duebook.plans.warehouse.verification import verify_warehouse
from duebook.sources.deliveries import Deliveries
from duebook.sources.folders import exists, require_new_path, write_table
from duebook.sources.jdbc import Database
from duebook.sources.json_files import write_json_book
from duebook.sources.store import Store
from duebook.sources.tables import (
    CATALOG_PREFIX,
    read_dataset,
    read_notices,
    save_bucketed_dataset,
    write_dataset,
)

Command = Callable[[SparkSession, argparse.Namespace], None]


class Refused(Exception):
    """Raised when a command fails, with a user-facing error message."""


def _require_existing_folder(spark: SparkSession, path: str) -> str:
    if not path.startswith(CATALOG_PREFIX) and not exists(spark, path):
        raise Refused(f"{path} does not exist")
    return path


def _show_or_write(df: DataFrame, output_dir: str | None) -> None:
    if output_dir is None:
        df.show(truncate=False)
    else:
        require_new_path(df.sparkSession, output_dir)
        print(f"wrote {write_table(df, output_dir).count()} rows to {output_dir}")


def generate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Generate a synthetic portfolio and write it as JSON."""
    book = invent_book(spark, args.clients, args.earliest_start, args.as_of, args.seed)
    if args.arrays:
        write_array_book(book, args.output)
    else:
        write_json_book(book, args.output, args.compression)
    print(
        f"wrote {args.clients} clients with their loans and payments to {args.output}"
    )


def split(spark: SparkSession, args: argparse.Namespace) -> None:
    """Split a JSON portfolio into cumulative deliveries."""
    split_json_book(spark, args.input, args.output, args.parts, args.compression)
    print(f"wrote {args.parts} deliveries to {args.output}")


def setup(spark: SparkSession, args: argparse.Namespace) -> None:
    """Create the warehouse tables if they do not exist."""
    warehouse = Warehouse(spark, args.warehouse)
    warehouse.set_up()
    if args.database:
        warehouse.register_in_catalog(args.database)
    print(f"the warehouse at {args.warehouse} is set up")


def load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load deliveries through the staging, core and mart layers."""
    warehouse = Warehouse(spark, args.warehouse)
    deliveries = Deliveries(spark, _require_existing_folder(spark, args.deliveries))
    if args.all_with_quarantine:
        load_ids = load_pending_with_quarantine(warehouse, deliveries)
        quarantined_count = warehouse.read_loads(QUARANTINE, load_ids).count()
        print(f"loaded deliveries {load_ids} and set {quarantined_count} rows aside")
        return
    if args.all:
        results = load_pending(warehouse, deliveries)
    else:
        results = [load_delivery(warehouse, deliveries, args.part)]
    for result in results:
        if result.outcome is not Outcome.LOADED:
            raise Refused(str(result))
        print(result)
    print(f"the last loaded delivery is {warehouse.last_load()}")


def verify(spark: SparkSession, args: argparse.Namespace) -> None:
    """Check keys, referential integrity and consistency across the three warehouse layers."""
    checks = verify_warehouse(
        Warehouse(spark, _require_existing_folder(spark, args.warehouse))
    ).collect()
    failures = [
        f"{table}: {count} {violation}" for table, violation, count in checks if count
    ]
    if failures:
        raise Refused("; ".join(failures))
    print(f"the warehouse at {args.warehouse} passes all {len(checks)} checks")


def report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print the warehouse's overdue report as CSV."""
    report_df = Warehouse(
        spark, _require_existing_folder(spark, args.warehouse)
    ).register_report()
    # Safe to collect: the report has one row per month and amount bucket, regardless of mart size.
    csv.writer(sys.stdout, lineterminator="\n").writerows(
        [report_df.columns, *report_df.collect()]
    )


def dashboard(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compute the KPI cards, debtor list and debtor profile from the stored mart."""
    mart_df = Warehouse(spark, _require_existing_folder(spark, args.warehouse)).read(
        MART
    )
    _show_or_write(
        build_dashboard_panels(mart_df, args.first_day, args.last_day, args.buckets),
        args.result,
    )


def sql(spark: SparkSession, args: argparse.Namespace) -> None:
    """Query the warehouse tables and the overdue report with Spark SQL."""
    Warehouse(spark, _require_existing_folder(spark, args.warehouse)).register_views()
    _show_or_write(spark.sql(args.statement), args.result)


def export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Export the core layer as a loan book for the analytics jobs."""
    write_dataset(
        Warehouse(spark, _require_existing_folder(spark, args.warehouse)).core_book(),
        args.output,
    )
    print(f"wrote the loan book to {args.output}")


def bucket(spark: SparkSession, args: argparse.Namespace) -> None:
    """Save a loan book to the catalog, bucketed by loan to reduce downstream shuffles."""
    book = read_dataset(spark, _require_existing_folder(spark, args.data))
    print(
        f"saved the loan book as {save_bucketed_dataset(book, args.database, args.buckets)}"
    )


def publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Sync the mart and the overdue report to a relational database."""
    properties = (
        json.loads(args.properties.read_text(encoding="utf-8"))
        if args.properties
        else {}
    )
    warehouse = Warehouse(spark, _require_existing_folder(spark, args.warehouse))
    publish_warehouse(warehouse, Database(args.url, properties, args.connections))
    print("the published mart and report are up to date")


def notify(spark: SparkSession, args: argparse.Namespace) -> None:
    """Enqueue overdue payment notices for the given day."""
    outbox = Store(spark, args.outbox)
    data_dir = _require_existing_folder(spark, args.data)
    overdue_df = overdue_with_contacts(read_dataset(spark, data_dir))
    enqueue_daily_notices(outbox, overdue_df, read_notices(spark, data_dir), args.day)
    messages_df = queued_messages(outbox).where(F.col("run_day") == args.day)
    print(f"{messages_df.count()} messages are queued for {args.day}")


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a report, check, merge or model job on a directory of lending tables."""
    job_kwargs = {
        name: getattr(args, name) for name in args.job_parameters if name in args
    }
    _show_or_write(
        args.job(spark, _require_existing_folder(spark, args.data), **job_kwargs),
        args.result,
    )


def stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Stream incoming files into stored tables, resuming from the last checkpoint."""
    store = Store(spark, args.store)
    input_dir = _require_existing_folder(spark, args.arrivals)
    args.stream.start(store, input_dir, args.data, args.every).awaitTermination()
    _show_or_write(args.stream.result(store), args.result)
