"""Ingest source files of any size into landing tables, rejecting corrupt files entirely."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.model import ENTITIES, LINEAGE_COLUMNS, Book, Entity
from duebook.operators.merge import union_all
from duebook.plans.warehouse.layers import load_timestamp
from duebook.session import run_concurrently
from duebook.sources.folders import scratch_folder, write_tables
from duebook.sources.json_files import land_json
from duebook.sources.literals import empty_frame, literal_frame

log = logging.getLogger(__name__)

REJECTED_FILE_COLUMNS = {"file_name": "string", "reason": "string"}


def land_files(
    spark: SparkSession,
    files: Mapping[str, Entity],
    output: str,
    load_ts: datetime | None = None,
) -> tuple[Book, DataFrame]:
    """Write and return one table per entity, plus a ``refused`` table listing rejected files.

    Tables are written under ``output``. ``files`` maps each path to its entity. Every record in a
    readable file is ingested with its ``file_name``, ``load_ts``, ``record_no`` and, if it has an
    invalid value, its ``fault``.
    """
    load_ts_col = load_timestamp(load_ts)

    def land_file(
        path: str, table_path: str
    ) -> tuple[DataFrame, tuple[str, str] | None]:
        name = path.rsplit("/", 1)[-1]
        entity = files[path]
        result = land_json(spark, path, entity, entity.columns, table_path)
        if result.damage:
            log.warning("refused %s: %s", path, result.damage)
        records = result.numbered().withColumns(
            {"file_name": F.lit(name), "load_ts": load_ts_col}
        )
        return records, result.damage and (name, result.damage)

    with scratch_folder(spark, "landing") as scratch_dir:
        tasks = (
            partial(land_file, path, f"{scratch_dir}/{i}")
            for i, path in enumerate(files)
        )
        landed = dict(zip(files, run_concurrently(spark, *tasks)))
        tables = {}
        for entity in ENTITIES:
            columns = LINEAGE_COLUMNS | {
                "record_no": "bigint",
                **entity.columns,
                "fault": "string",
            }
            entity_dfs = (
                df for path, (df, _) in landed.items() if files[path] is entity
            )
            tables[entity.name] = union_all([empty_frame(spark, columns), *entity_dfs])
        rejections = [rejection for _, rejection in landed.values() if rejection]
        tables["refused"] = literal_frame(spark, rejections, REJECTED_FILE_COLUMNS)
        *entity_tables, rejected_files = write_tables(tables, output)
    return Book(*entity_tables), rejected_files


def build_landing_report(records: Book, rejected_files: DataFrame) -> DataFrame:
    """Return one row per ingested record and one per rejected file.

    Rejected files have ``record_no`` set to 0 and ``readable`` set to false.
    """
    readable_dfs = (
        df.select(
            "file_name", "record_no", F.lit(True).alias("readable"), *entity.columns
        )
        for entity, df in records.items()
    )
    rejected_df = rejected_files.selectExpr(
        "file_name", "0L AS record_no", "false AS readable"
    )
    return union_all([rejected_df, *readable_dfs])
