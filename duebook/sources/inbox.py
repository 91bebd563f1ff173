"""Parse records from the inbox table, which holds one row per JSON file sent by a branch."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duebook.functions.bands import first_match
from duebook.functions.validity import (
    describe_validation_errors,
    parse_raw_columns,
    raw,
)
from duebook.model import ENTITIES, Entity
from duebook.operators.sizing import repartition_if_small
from duebook.sources.json_parsing import explode_array, text_struct

# Captures the entity and batch number of a valid name. Unlike $, \z rejects a trailing newline.
FILE_NAME_PATTERN = r"^(clients|loans|payments)_([0-9]{1,9})\.json\z"


def case_by_entity(
    build_expr: Callable[[Entity], Column], entities: Sequence[Entity] = ENTITIES
) -> Column:
    """Build a CASE expression that selects a value based on each row's ``entity``."""
    return first_match(
        (F.col("entity") == entity.name, build_expr(entity)) for entity in entities
    )


def parse_file_names(files: DataFrame) -> DataFrame:
    """Add ``entity`` and ``batch_no`` from the file name. Both are null if the name is invalid."""
    entity, batch_no = (
        F.regexp_extract("file_name", FILE_NAME_PATTERN, group) for group in (1, 2)
    )
    return files.withColumns(
        {"entity": F.nullif(entity, F.lit("")), "batch_no": batch_no.try_cast("int")}
    )


def filter_valid_file_names(
    files: DataFrame, entities: Sequence[Entity] = ENTITIES
) -> DataFrame:
    """Keep files with valid names for the given entities, adding ``entity`` and ``batch_no``."""
    return parse_file_names(files).where(
        F.col("entity").isin([entity.name for entity in entities])
    )


def explode_objects(files: DataFrame, object_schema: str) -> DataFrame:
    """Explode each file into one row per JSON object, with the columns of :func:`explode_array`."""
    return explode_array(
        repartition_if_small(files, ["file_id"]), "file_text", object_schema
    )


def parse_records(files: DataFrame, entities: Sequence[Entity] = ENTITIES) -> DataFrame:
    """Parse :func:`explode_objects` output into typed columns, with validation errors in ``fault``.

    Files of all the given entities are parsed in one pass, with the union of their schemas.
    """
    columns = {
        name: dtype for entity in entities for name, dtype in entity.columns.items()
    }
    objects = explode_objects(files, text_struct(columns))
    raw_df = objects.selectExpr(
        "*", *(f"object.{name} AS {raw(name)}" for name in columns)
    )
    error = case_by_entity(
        lambda entity: describe_validation_errors(entity, from_text=True), entities
    )
    records = parse_raw_columns(raw_df.drop("object"), columns)
    return records.withColumn("fault", F.when(F.isnotnull("record_no"), error))
