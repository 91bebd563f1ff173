"""Helpers for Hadoop-compatible file systems and shared scratch storage for intermediate tables."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import closing, contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from duebook.session import run_concurrently

# A callback that materializes a DataFrame and returns the stored copy.
Keep = Callable[[DataFrame], DataFrame]

# Marks an output that a later run has made obsolete.
SUPERSEDED_MARKER = "_SUPERSEDED"

# Matches the entries expected in a Spark output directory.
TABLE_FILES_GLOB = "{part-*,_SUCCESS,_temporary,.*.crc," + SUPERSEDED_MARKER + "}"


def _hadoop_fs_class(spark: SparkSession, name: str):
    return getattr(spark._jvm, f"org.apache.hadoop.fs.{name}")


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = _hadoop_fs_class(spark, "Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.isDirectory(hadoop_path)


def is_finished(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a non-empty file or a committed directory with ``_SUCCESS``."""
    if is_folder(spark, path):
        return exists(spark, f"{path}/_SUCCESS") and not exists(
            spark, f"{path}/_temporary"
        )
    return exists(spark, path) and file_size(spark, path) > 0


def qualified_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, with scheme and host, so it resolves the same everywhere."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def qualified_uri(spark: SparkSession, path: str) -> str:
    """Return the :func:`qualified_path` as a percent-encoded URI for use outside Spark."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def mounted_path(spark: SparkSession, path: str) -> str | None:
    """Return the local OS path, or ``None`` for other file systems like HDFS or object stores."""
    fs, hadoop_path = _resolve_path(spark, path)
    uri = fs.makeQualified(hadoop_path).toUri()
    return uri.getPath() if uri.getScheme() == "file" else None


def create_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _resolve_path(spark, path)
    fs.mkdirs(hadoop_path)


def file_size(spark: SparkSession, path: str) -> int:
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.getFileStatus(hadoop_path).getLen()


def read_bytes(spark: SparkSession, path: str, start: int, length: int) -> bytes:
    """Read up to ``length`` bytes from a file, beginning at offset ``start``."""
    fs, hadoop_path = _resolve_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        stream.seek(start)
        return bytes(stream.readNBytes(length))


def require_new_path(spark: SparkSession, path: str) -> None:
    """Raise if the path exists. Used where overwriting could destroy the only copy of user data."""
    if exists(spark, path):
        raise FileExistsError(
            f"{path} exists and is never replaced; choose another place"
        )


def require_replaceable(
    spark: SparkSession, path: str, own_entries: str = TABLE_FILES_GLOB
) -> None:
    """Raise if the path contains anything other than a previous output."""
    fs, hadoop_path = _resolve_path(spark, path)
    if not fs.exists(hadoop_path):
        return
    output_entries = fs.listStatus(
        hadoop_path, _hadoop_fs_class(spark, "GlobFilter")(own_entries)
    )
    if not fs.isDirectory(hadoop_path) or len(output_entries) < len(
        fs.listStatus(hadoop_path)
    ):
        raise FileExistsError(
            f"{path} exists and is not an earlier output; choose another place"
        )


def list_entry_names(spark: SparkSession, folder: str) -> list[str]:
    """The names in a folder, sorted; none if it does not exist."""
    fs, hadoop_path = _resolve_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(entry.getPath().getName() for entry in fs.listStatus(hadoop_path))


def list_entry_numbers(spark: SparkSession, folder: str, prefix: str) -> list[int]:
    """Return the sorted numeric suffixes of the entries named ``<prefix>N`` in ``folder``."""
    names = list_entry_names(spark, folder)
    matches = (
        re.fullmatch(re.escape(prefix) + "(0|-?[1-9][0-9]*)", name) for name in names
    )
    return sorted(int(match[1]) for match in matches if match)


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file, failing if it already exists."""
    fs, hadoop_path = _resolve_path(spark, path)
    fs.create(hadoop_path, False).close()


def write_lines(lines: DataFrame, path: str) -> None:
    """Write a string column to a single new file, preserving partition and row order.

    A single task streams the lines to a temporary file, which is renamed to ``path`` once complete.
    """
    spark = lines.sparkSession
    require_new_path(spark, path)
    with folder_beside(spark, path) as folder:
        writer = lines.coalesce(1).write.options(maxRecordsPerFile=0)
        writer.text(temp_path := f"{folder}/lines", compression="none", lineSep="\n")
        (name,) = (
            name
            for name in list_entry_names(spark, temp_path)
            if name.startswith("part-")
        )
        move_to_final_path(spark, f"{temp_path}/{name}", path)


def move_to_final_path(spark: SparkSession, finished: str, path: str) -> None:
    """Move a completed file or directory from a :func:`folder_beside` directory to ``path``."""
    fs, hadoop_path = _resolve_path(spark, path)
    if not fs.rename(_hadoop_fs_class(spark, "Path")(finished), hadoop_path):
        raise OSError(f"{path} could not be created")


@contextmanager
def folder_beside(spark: SparkSession, path: str) -> Iterator[str]:
    """Create a hidden temporary directory next to ``path``, and delete it on exit."""
    _, hadoop_path = _resolve_path(spark, path)
    temp_path = _hadoop_fs_class(spark, "Path")(
        hadoop_path.getParent(), f"_{uuid.uuid4().hex}"
    )
    with _temporary_folder(spark, temp_path.toString()) as folder:
        yield folder


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """A new path, below ``spark.checkpoint.dir``, that every executor can reach.

    Only a local session that names no such folder falls back to a temporary one.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="duebook-"))
        root = sc.getCheckpointDir()
    return f"{root.rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


@contextmanager
def scratch_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Create a directory at a :func:`new_scratch_path`, and delete it on exit."""
    with _temporary_folder(spark, new_scratch_path(spark, purpose)) as folder:
        yield folder


@contextmanager
def _temporary_folder(spark: SparkSession, folder: str) -> Iterator[str]:
    require_new_path(spark, folder)
    fs, hadoop_path = _resolve_path(spark, folder)
    fs.mkdirs(hadoop_path)
    try:
        yield folder
    finally:
        fs.delete(hadoop_path, True)


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` to ``path`` as Parquet, and return a DataFrame over the written files."""
    require_replaceable(rows.sparkSession, path)
    rows.write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_tables(tables: Mapping[str, DataFrame], folder: str) -> list[DataFrame]:
    """Write tables concurrently, each to ``<folder>/<name>``, and read them back."""
    writes = [
        partial(write_table, rows, f"{folder}/{name}") for name, rows in tables.items()
    ]
    return run_concurrently(next(iter(tables.values())).sparkSession, *writes)


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Truncate lineage by writing to shared scratch storage, which survives executor loss."""
    return write_table(rows, new_scratch_path(rows.sparkSession, purpose))


@contextmanager
def scratch_table(rows: DataFrame, purpose: str) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but delete the table on exit."""
    with scratch_folder(rows.sparkSession, purpose) as folder:
        yield write_table(rows, f"{folder}/rows")


@contextmanager
def scratch_tables(spark: SparkSession, purpose: str) -> Iterator[Keep]:
    """Yield a function like :func:`materialize` whose tables are all deleted on exit."""
    with scratch_folder(spark, purpose) as folder:
        yield lambda rows: write_table(rows, f"{folder}/{uuid.uuid4().hex}")
