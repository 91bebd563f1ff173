"""Pipeline from raw branch files to the overdue report. Keys are unique only within a branch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.functions.validity import raw
from duebook.model import CLIENTS, ENTITIES, LOANS, Book, Entity
from duebook.operators.merge import first_per_key, last_per_key
from duebook.operators.runs import payment_runs
from duebook.operators.skew import join_skewed
from duebook.plans.dashboard.report import (
    REPORT_KEY,
    OVERDUE_MEASURES,
    aggregate_report,
)
from duebook.sources.folders import scratch_table, new_scratch_path, write_tables
from duebook.sources.inbox import parse_records, filter_valid_file_names
from duebook.sources.tables import read_inbox

RECORD_ORDER = ["batch_no", "file_id", "record_no"]


def _branch_key(entity: Entity) -> list[str]:
    return ["branch_id", *entity.key]


def _deduplicate_valid_records(records: DataFrame, entity: Entity) -> DataFrame:
    """Deduplicate valid records, keeping the last per client and the first per loan or payment."""
    is_valid = (
        (F.col("entity") == entity.name) & F.isnotnull("record_no") & F.isnull("fault")
    )
    lineage_cols = ["file_name", F.col("received_at").alias("load_ts")]
    valid_records = records.where(is_valid).select(
        "branch_id", *entity.columns, *RECORD_ORDER, *lineage_cols
    )
    deduplicate = last_per_key if entity is CLIENTS else first_per_key
    return deduplicate(valid_records, _branch_key(entity), RECORD_ORDER)


def _get_rejected_records(records: DataFrame) -> DataFrame:
    reason = F.when(F.col("readable"), F.col("fault")).otherwise(
        "not a JSON array of objects"
    )
    df = records.select(
        "branch_id", "file_id", "file_name", "record_no", reason.alias("reason")
    )
    return df.where(F.isnotnull("reason"))


def land_files(files: DataFrame, output: str) -> Book:
    """Parse each file once, writing one table per entity and rejected records to ``set_aside``."""
    parsed = parse_records(filter_valid_file_names(files))
    raw_cols = [raw(name) for name in parsed.columns]
    with scratch_table(parsed.drop(*raw_cols), "landing") as records:
        tables = {
            entity.name: _deduplicate_valid_records(records, entity)
            for entity in ENTITIES
        }
        *entity_dfs, _ = write_tables(
            tables | {"set_aside": _get_rejected_records(records)}, output
        )
    return Book(*entity_dfs)


def build_cross_branch_report(book: Book) -> DataFrame:
    """Build a combined report from payments with a matching loan and client in the same branch."""
    client_key = _branch_key(CLIENTS)
    loan_key = _branch_key(LOANS)
    clients = book.clients.select(*client_key)
    loans = join_skewed(
        book.loans, clients, client_key, "left_semi", spread_by=["loan_name"]
    )
    report = aggregate_report(payment_runs(book.payments, loans, loan_key))
    return report.select(*REPORT_KEY, *OVERDUE_MEASURES)


def files_to_overdue_report(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Parse, cast, validate, deduplicate, join and aggregate raw files into the overdue report."""
    book = land_files(
        read_inbox(spark, data_dir), output or new_scratch_path(spark, "branch-books")
    )
    return build_cross_branch_report(book)
