"""Join and partitioning heuristics based on Spark's size estimates. None of them triggers a job."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

from duebook.session import shuffle_partitions

# Size on disk; the same data is about ten times larger in a hash table.
HASHED_BYTES_PER_TASK = 4 << 20


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimiser's size estimate, as printed by ``explain("cost")``."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(df: DataFrame) -> bool:
    """Whether ``rows`` is within ``spark.sql.autoBroadcastJoinThreshold``."""
    return estimated_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()


def fits_hash_join(df: DataFrame) -> bool:
    """Check whether a shuffle partition of ``df`` fits in a join hash table, which cannot spill."""
    return estimated_bytes(df) <= HASHED_BYTES_PER_TASK * shuffle_partitions(
        df.sparkSession
    )


def estimate_partitions(df: DataFrame, bytes_per_task: int) -> int:
    """Estimate a partition count: one per ``bytes_per_task`` on disk, and at least one per core.

    Only the source tables of ``df`` are counted, because join size estimates are unreliable.
    """
    spark = df.sparkSession
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = (
        int(leaves.apply(index).stats().sizeInBytes()) for index in range(leaves.size())
    )
    known_bytes = sum(
        size for size in sizes if size < spark._jconf.defaultSizeInBytes()
    )
    return max(
        spark.sparkContext.defaultParallelism, math.ceil(known_bytes / bytes_per_task)
    )


def is_bucketed(df: DataFrame) -> bool:
    """Check whether ``df`` uses a bucketed table scan, which can avoid a shuffle."""
    return "Bucketed: true" in df._jdf.queryExecution().sparkPlan().toString()


def repartition_if_small(
    df: DataFrame, key: Sequence[str], busy_share: float = 1.0
) -> DataFrame:
    """Repartition an input that is small on disk across all cores before it is expanded.

    The input is returned unchanged if its scan would already use ``busy_share`` of the cores.
    """
    spark = df.sparkSession
    num_cores = spark.sparkContext.defaultParallelism
    if (
        estimated_bytes(df)
        >= busy_share * num_cores * spark._jconf.filesOpenCostInBytes()
    ):
        return df
    return df.repartition(num_cores, *key)
