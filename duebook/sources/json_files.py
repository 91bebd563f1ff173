"""Read and write clients, loans and payments as JSON.

A path is either a file with a single JSON array, as upstream systems send, or a JSON Lines file or
directory, which supports parallel writes. Corrupt JSON anywhere rejects the entire input: see
:mod:`duebook.sources.json_parsing`.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import accumulate
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.functions.validity import (
    count_bad_values,
    describe_validation_errors,
    parse_raw_columns,
    raw,
)
from duebook.model import ENTITIES, Book, Columns, Entity, to_ddl
from duebook.operators.ordering import repartition_sorted
from duebook.session import run_concurrently
from duebook.sources import folders
from duebook.sources.json_parsing import (
    BRACKET_COLUMNS,
    ROW_BITS,
    UNREADABLE,
    bracket_totals,
    corrected_texts,
    read_texts,
)
from duebook.sources.literals import literal_frame
from duebook.sources.single_files import write_joined

# Write null fields explicitly and preserve microsecond precision in timestamps.
WRITE_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

# Compression codec for JSON Lines files. Readers infer it from the file extension.
Compression = Literal["gzip", "lz4", "none"]

# Compressed files are not splittable, so their size must stay bounded as the data grows.
RECORDS_PER_FILE = 50_000

_UNREADABLE_ERROR_PREFIX = "unreadable JSON: "

# Limits how much corrupt input is quoted in the rejection reason.
_MAX_EXCERPT_CHARS = 300


def json_lines_options(compression: Compression) -> dict[str, str]:
    """Return JSON Lines writer options. Even the fastest gzip level compresses about 10x."""
    return WRITE_OPTIONS | {
        "compression": compression,
        "zlib.compress.level": "BEST_SPEED",
        "maxRecordsPerFile": str(RECORDS_PER_FILE),
    }


def write_json(rows: DataFrame, path: str, compression: Compression = "none") -> None:
    """Write rows as a directory of UTF-8 JSON Lines files, overwriting any previous output."""
    folders.require_replaceable(rows.sparkSession, path)
    rows.write.mode("overwrite").options(**json_lines_options(compression)).json(path)


def write_json_array(
    rows: DataFrame, order_by: Sequence[str], columns: Columns, path: str
) -> None:
    """Write ``columns`` to a new file as a pretty-printed JSON array, sorted by ``order_by``.

    Sorting and formatting are distributed, as is writing where the file system supports it:
    see :mod:`duebook.sources.single_files`.
    """
    record = F.to_json(F.struct(*columns), WRITE_OPTIONS | {"pretty": "true"})
    indented = F.concat(
        F.lit("  "), F.replace(F.ltrim(record), F.lit("\n"), F.lit("\n  "))
    )
    write_joined(
        repartition_sorted(rows, order_by).select(indented), path, "[\n", ",", "\n]"
    )


def read_exported_json(
    spark: SparkSession, path: str | list[str], columns: Columns
) -> DataFrame:
    """Read the output of :func:`write_json`. Only the fields that a query uses are converted."""
    return spark.read.schema(to_ddl(columns)).option("mode", "FAILFAST").json(path)


def _cast_columns(raw_df: DataFrame, columns: Columns) -> DataFrame:
    renamed = raw_df.withColumnsRenamed({name: raw(name) for name in columns})
    return parse_raw_columns(renamed, columns, allow_time=True)


def parse_and_validate_records(
    raw_df: DataFrame, entity: Entity, columns: Columns
) -> DataFrame:
    """Cast raw string columns and add ``fault`` with any parse or validation error."""
    parse_error = F.concat(F.lit(_UNREADABLE_ERROR_PREFIX), UNREADABLE)
    error = F.coalesce(parse_error, describe_validation_errors(entity, from_text=True))
    return (
        _cast_columns(raw_df, columns)
        .withColumn("fault", error)
        .drop(UNREADABLE, *map(raw, columns))
    )


def _reader_task_id() -> Column:
    return F.shiftright("place", ROW_BITS).alias("task")


@dataclass(frozen=True)
class LandingResult:
    """An input's typed records, with ``fault`` and a ``place`` ID that increases within a file.

    A corrupt input has no records, and ``damage`` holds the error message. ``task_sizes`` holds
    the record count per reader task, if already computed.
    """

    records: DataFrame
    damage: str | None
    task_sizes: Mapping[int, int] | None = None

    def numbered(self) -> DataFrame:
        """Return a single file's records with a consecutive, 1-based ``record_no``."""
        task_column = _reader_task_id()
        counts = self.task_sizes or dict(
            self.records.groupBy(task_column).count().collect()
        )
        sorted_counts = dict(sorted(counts.items()))
        task_starts = zip(sorted_counts, accumulate(sorted_counts.values(), initial=1))
        offsets = [
            (task_id, start - (task_id << ROW_BITS)) for task_id, start in task_starts
        ]
        columns = {"task": "bigint", "shift": "bigint"}
        offsets_df = literal_frame(self.records.sparkSession, offsets, columns)
        return (
            self.records.select("*", task_column)
            .join(F.broadcast(offsets_df), "task")
            .withColumn("record_no", F.col("place") + F.col("shift"))
            .drop("task", "shift", "place")
        )


def land_json(
    spark: SparkSession, path: str, entity: Entity, columns: Columns, table_path: str
) -> LandingResult:
    """Parse an input once into a Parquet table at ``table_path``, and check it for corruption.

    A pretty-printed array is validated and counted in one aggregation over that table, without
    rereading the JSON.
    """

    def write_landing_table(raw_df: DataFrame) -> DataFrame:
        records = parse_and_validate_records(raw_df, entity, columns)
        indexed = records.withColumn("place", F.monotonically_increasing_id())
        return folders.write_table(indexed, table_path)

    landed = write_landing_table(read_texts(spark, path, columns, check_later=True))
    is_corrupt = F.col("fault").startswith(_UNREADABLE_ERROR_PREFIX)
    if set(BRACKET_COLUMNS) <= set(landed.columns):
        counts = F.count("*").alias("n_records"), F.count_if(is_corrupt).alias(
            "n_unreadable"
        )
        task_stats = (
            landed.groupBy(_reader_task_id()).agg(*counts, *bracket_totals()).collect()
        )
        landed = landed.drop(*BRACKET_COLUMNS)
        if (corrected := corrected_texts(spark, path, columns, task_stats)) is not None:
            landed = write_landing_table(corrected)
        elif not any(stats.n_unreadable for stats in task_stats):
            return LandingResult(
                landed, None, {stats.task: stats.n_records for stats in task_stats}
            )
    corrupt_records = landed.where(is_corrupt)
    parse_error = corrupt_records.agg(
        F.min(F.substring("fault", 1, _MAX_EXCERPT_CHARS))
    ).first()[0]
    return LandingResult(landed.limit(0) if parse_error else landed, parse_error)


def read_json(spark: SparkSession, path: str, columns: Columns) -> DataFrame:
    """Read typed records from any producer. Corrupt JSON or an invalid value fails the job."""
    is_invalid = F.isnotnull(UNREADABLE) | (count_bad_values(columns) > 0)
    raw_record = F.coalesce(UNREADABLE, F.to_json(F.struct(*map(raw, columns))))
    error = F.raise_error(
        F.concat(F.lit(f"bad record in {path}: "), raw_record.substr(1, 10_000))
    )
    # Put the check inside a generator so that column pruning cannot remove it.
    validated = F.when(is_invalid, error).otherwise(F.array(F.struct(*columns)))
    return _cast_columns(read_texts(spark, path, columns), columns).select(
        F.inline(validated)
    )


def book_path(folder: str, entity: Entity) -> str:
    """Return the path of an entity's JSON data within a book directory."""
    return f"{folder}/{entity.name}.json"


def write_json_book(book: Book, folder: str, compression: Compression = "none") -> None:
    """Write ``clients.json``, ``loans.json`` and ``payments.json`` below ``folder``."""
    writes = (
        partial(
            write_json,
            df.select(*entity.columns),
            book_path(folder, entity),
            compression,
        )
        for entity, df in book.items()
    )
    run_concurrently(book.clients.sparkSession, *writes)


def read_json_book(spark: SparkSession, folder: str) -> Book:
    """Read the three JSON inputs under ``folder``, raising if any is missing or incomplete."""
    paths = {entity: book_path(folder, entity) for entity in ENTITIES}
    missing = [path for path in paths.values() if not folders.is_finished(spark, path)]
    if missing:
        raise FileNotFoundError(f"missing or unfinished input: {', '.join(missing)}")
    return Book.build(lambda entity: read_json(spark, paths[entity], entity.columns))
