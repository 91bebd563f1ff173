"""Inspection of received files: typed records, type errors, unknown fields and validation status."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.functions.measures import totals
from duebook.functions.validity import (
    EXPECTED_TYPE_LABELS,
    count_bad_values,
    is_bad_value,
    raw,
    non_string_columns,
)
from duebook.model import CLIENTS, Entity
from duebook.sources.inbox import (
    case_by_entity,
    explode_objects,
    parse_file_names,
    parse_records,
    filter_valid_file_names,
)
from duebook.sources.tables import read_inbox


def parse_typed_records(files: DataFrame, entity: Entity) -> DataFrame:
    """Parse an entity's records with lineage. Values that fail to cast are nulled and counted."""
    records = parse_records(filter_valid_file_names(files, [entity]), [entity]).where(
        F.isnotnull("record_no")
    )
    lineage_cols = [
        "file_id",
        "record_no",
        "file_name",
        F.col("received_at").alias("load_ts"),
    ]
    return records.select(
        *lineage_cols,
        *entity.columns,
        count_bad_values(entity.columns).alias("bad_values"),
    )


def bad_values(files: DataFrame) -> DataFrame:
    """Return one row per value that cannot be cast to its column's type."""

    def build_field_error(name: str, dtype: str) -> Column:
        details = F.struct(
            F.lit(name).alias("field_name"),
            F.lit(EXPECTED_TYPE_LABELS[dtype]).alias("expected"),
            F.col(raw(name)).alias("raw_value"),
        )
        return F.when(is_bad_value(name), details)

    def build_entity_errors(entity: Entity) -> Column:
        return F.array(
            *(
                build_field_error(name, dtype)
                for name, dtype in non_string_columns(entity.columns).items()
            )
        )

    return (
        parse_records(filter_valid_file_names(files))
        .select(
            "file_id",
            "record_no",
            "entity",
            F.inline(case_by_entity(build_entity_errors)),
        )
        .where(F.isnotnull("field_name"))
        .select("file_id", "record_no", "field_name", "entity", "expected", "raw_value")
    )


def classify_files(files: DataFrame) -> DataFrame:
    """Classify each file as ``stray``, ``unreadable``, ``rejected`` or ``accepted``.

    ``stray`` means an unrecognized file name, and ``rejected`` means at least one invalid record.
    """
    has_valid_name = F.isnotnull("entity")
    is_readable = F.col("readable")
    with_metadata = parse_file_names(files).withColumn(
        "file_text", F.when(has_valid_name, F.col("file_text"))
    )
    counts = (
        parse_records(with_metadata)
        .groupBy("file_id", "entity", "batch_no", "readable")
        .agg(
            F.when(is_readable, F.count("record_no")).alias("record_count"),
            F.when(is_readable, F.count("fault")).alias("faulty_records"),
        )
    )
    verdict = (
        F.when(~has_valid_name, "stray")
        .when(~is_readable, "unreadable")
        .when(F.col("faulty_records") > 0, "rejected")
        .otherwise("accepted")
    )
    return counts.select(
        "file_id",
        "entity",
        "batch_no",
        verdict.alias("verdict"),
        "record_count",
        "faulty_records",
    )


def find_unknown_fields(files: DataFrame) -> DataFrame:
    """Return fields that are not in the schema, with occurrence counts and first-seen time."""
    known_fields = case_by_entity(lambda entity: F.lit(list(entity.columns)))
    unknown_field = F.explode(F.array_except(F.map_keys("object"), known_fields))
    return (
        explode_objects(filter_valid_file_names(files), "map<string, string>")
        .withColumn("field_name", unknown_field)
        .groupBy("entity", "field_name", "file_id", "branch_id", "received_at")
        .agg(F.count("*").alias("record_count"))
        .groupBy("entity", "field_name")
        .agg(
            *totals("record_count"),
            F.count("*").alias("file_count"),
            F.count_distinct("branch_id").alias("branch_count"),
            F.min("received_at").alias("first_seen"),
        )
    )


def read_client_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read client JSON array files as typed rows with file lineage."""
    return parse_typed_records(read_inbox(spark, data_dir), CLIENTS)


def landing_type_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every value in the received files that cannot be cast to its declared type."""
    return bad_values(read_inbox(spark, data_dir))


def file_intake_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each received file's validation status. One invalid record rejects the whole file."""
    return classify_files(read_inbox(spark, data_dir))


def unknown_json_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect schema drift: incoming JSON fields that have no matching warehouse column."""
    return find_unknown_fields(read_inbox(spark, data_dir))
