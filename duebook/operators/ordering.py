"""Global row numbering without an unpartitioned window.

``row_number`` over an unpartitioned window sorts the whole table in one task. Here the rows are
range-partitioned into sorted Parquet files instead, and a row's position is its index within its
file plus the row count of all earlier files. Writing the files also pins the sampled range
boundaries, so positions stay stable when a lost task is recomputed.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duebook.session import shuffle_partitions
from duebook.sources.folders import require_replaceable, new_scratch_path
from duebook.sources.literals import literal_frame

# Spark pads the task number in a file name to five digits, so only this many files sort by name.
MAX_SORTED_FILES = 100_000


def repartition_sorted(df: DataFrame, sort_cols: Sequence[str]) -> DataFrame:
    """Range-partition and sort ``df`` so its output files, read in name order, are fully sorted."""
    if shuffle_partitions(df.sparkSession) > MAX_SORTED_FILES:
        return df.repartitionByRange(MAX_SORTED_FILES, *sort_cols).sortWithinPartitions(
            *sort_cols
        )
    return df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)


def write_sorted(
    df: DataFrame,
    sort_cols: Sequence[str],
    path: str,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Write ``columns`` to Parquet, globally sorted in file name order, and read them back.

    The result has an extra ``position`` column, numbered consecutively from 1. ``sort_cols`` must
    uniquely identify a row, which also lets a skewed value of the first column span several files.
    """
    spark = df.sparkSession
    require_replaceable(spark, path)
    output = repartition_sorted(df, sort_cols).select(*(columns or df.columns))
    output.write.mode("overwrite").option("maxRecordsPerFile", 0).parquet(path)

    metadata_cols = ["_metadata.file_name AS _file", "_metadata.row_index AS _index"]
    stored = (
        spark.read.schema(output.schema).parquet(path).selectExpr("*", *metadata_cols)
    )
    row_counts = dict(sorted(stored.groupBy("_file").count().collect()))
    file_offsets = list(zip(row_counts, accumulate(row_counts.values(), initial=1)))
    first_positions = literal_frame(
        spark, file_offsets, {"_file": "string", "_first": "bigint"}
    )
    return stored.join(F.broadcast(first_positions), "_file").select(
        *output.columns, (F.col("_first") + F.col("_index")).alias("position")
    )


def with_position(df: DataFrame, sort_cols: Sequence[str]) -> DataFrame:
    """Add ``position``, a 1-based row number ordered by ``sort_cols``, which must be unique."""
    return write_sorted(df, sort_cols, new_scratch_path(df.sparkSession, "sorted"))


def with_surrogate_ids(
    df: DataFrame, stored: DataFrame, sort_cols: Sequence[str]
) -> DataFrame:
    """Add a surrogate ``id`` in unique ``sort_cols`` order, continuing from the stored maximum."""
    max_id = stored.agg(F.max("id")).first()[0] or 0
    return (
        with_position(df, sort_cols)
        .withColumn("id", F.col("position") + max_id)
        .drop("position")
    )
