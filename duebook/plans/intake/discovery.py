"""Discover each branch's batches from file names alone, and determine which are ready to load."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from duebook.functions.measures import integer_divide
from duebook.functions.validity import all_not_null
from duebook.model import ENTITIES
from duebook.sources.inbox import filter_valid_file_names
from duebook.sources.tables import read_inbox

DELIVERY_KEY = ["branch_id", "batch_no"]
ARRIVAL_TIMES = [f"{entity.name}_at" for entity in ENTITIES]
RELEASE_TIMES = ["first_file_at", "complete_at", "released_at"]

# A branch's running totals are computed within batch ranges and then across them. A batch number
# has at most nine digits, so partitions of either window never exceed this size, whatever the skew.
DELIVERIES_PER_STRETCH = 32_000
_BATCH_RANGE_KEY = ["branch_id", "stretch"]


def arrival_times() -> list[Column]:
    """Return aggregate expressions for each entity's earliest file arrival time in a batch."""
    times = (
        F.when(F.col("entity") == entity.name, F.col("received_at"))
        for entity in ENTITIES
    )
    return [F.min(time).alias(name) for time, name in zip(times, ARRIVAL_TIMES)]


def _eligible_completion_time() -> Column:
    return F.when(F.col("batch_no") >= 1, F.col("complete_at"))


def _summarize_batch_ranges(deliveries: DataFrame) -> DataFrame:
    """For each batch range, aggregate preceding ranges and find the branch's last client batch."""
    branch_window = Window.partitionBy("branch_id")
    preceding_window = branch_window.orderBy("stretch").rowsBetween(
        Window.unboundedPreceding, -1
    )
    batch_ranges = deliveries.groupBy(*_BATCH_RANGE_KEY).agg(
        F.count(_eligible_completion_time()).alias("complete"),
        F.max(_eligible_completion_time()).alias("latest"),
        F.max(F.when(F.isnotnull("clients_at"), F.col("batch_no"))).alias(
            "with_clients"
        ),
    )
    return batch_ranges.select(
        *_BATCH_RANGE_KEY,
        F.coalesce(F.sum("complete").over(preceding_window), F.lit(0)).alias(
            "complete_before"
        ),
        F.max("latest").over(preceding_window).alias("latest_before"),
        F.max("with_clients").over(branch_window).alias("last_client_batch"),
    )


def with_release_times(deliveries: DataFrame) -> DataFrame:
    """Add :data:`RELEASE_TIMES` and ``last_client_batch`` to rows of :func:`arrival_times`.

    A branch's batch N is released once its batches 1 through N are all complete.
    """
    derived_cols = {
        "first_file_at": F.least(*ARRIVAL_TIMES),
        "complete_at": F.when(all_not_null(ARRIVAL_TIMES), F.greatest(*ARRIVAL_TIMES)),
        "stretch": integer_divide(F.col("batch_no"), DELIVERIES_PER_STRETCH),
    }
    deliveries = deliveries.withColumns(derived_cols)
    running_window = Window.partitionBy(*_BATCH_RANGE_KEY).orderBy("batch_no")
    complete_count = F.col("complete_before") + F.count(
        _eligible_completion_time()
    ).over(running_window)
    latest_complete_at = F.greatest(
        "latest_before", F.max(_eligible_completion_time()).over(running_window)
    )
    return (
        deliveries.join(_summarize_batch_ranges(deliveries), _BATCH_RANGE_KEY)
        .withColumn(
            "released_at",
            F.when(complete_count == F.col("batch_no"), latest_complete_at),
        )
        .drop("stretch", "complete_before", "latest_before")
    )


def discover_deliveries(files: DataFrame) -> DataFrame:
    """Return one row per branch and batch, with its file count and complete and loadable flags."""
    deliveries = filter_valid_file_names(files).groupBy(*DELIVERY_KEY)
    deliveries = deliveries.agg(F.count("*").alias("file_count"), *arrival_times())
    return with_release_times(deliveries).select(
        *DELIVERY_KEY,
        "file_count",
        F.isnotnull("complete_at").alias("complete"),
        F.isnotnull("released_at").alias("loadable"),
        "last_client_batch",
    )


def batch_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each branch's batches and flag those that can be loaded with no gap in the sequence."""
    return discover_deliveries(read_inbox(spark, data_dir))
