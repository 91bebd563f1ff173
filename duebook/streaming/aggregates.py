"""Streaming aggregations whose results do not depend on arrival order.

Spark keeps the running aggregates in its state store, and each micro-batch upserts changed rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from duebook.functions.bands import text_or_unknown
from duebook.functions.measures import totals
from duebook.functions.validity import is_well_formed
from duebook.model import ARRIVAL_ORDER, CLIENT_KEY, CLIENTS
from duebook.operators.merge import union_all
from duebook.plans.intake.discovery import (
    ARRIVAL_TIMES,
    DELIVERY_KEY,
    RELEASE_TIMES,
    arrival_times,
    with_release_times,
)
from duebook.plans.notices.outbox import is_delivered
from duebook.sources.inbox import filter_valid_file_names
from duebook.sources.store import Load, Store, Table
from duebook.streaming.runner import start_loads

_NOTICE_GROUP_KEYS = ["sent_day", "channel"]
_NOTICE_MEASURES = ["notice_count", "delivered_count", "failed_count", "client_count"]

CURRENT_CLIENTS = Table(
    "current_clients",
    CLIENTS.columns
    | {"last_batch": "int", "first_batch": "int", "times_delivered": "bigint"},
    upsert_on=CLIENT_KEY,
)
FILE_ARRIVALS = Table(
    "file_arrivals",
    {"branch_id": "bigint", "batch_no": "int"}
    | dict.fromkeys(ARRIVAL_TIMES, "timestamp_ntz"),
    upsert_on=DELIVERY_KEY,
)
NOTICE_COUNTS = Table(
    "notice_counts",
    {"sent_day": "date", "channel": "string"}
    | dict.fromkeys(_NOTICE_MEASURES, "bigint"),
    upsert_on=_NOTICE_GROUP_KEYS,
)


def _start_upserts(
    changes: DataFrame, store: Store, table: Table, every: str | None
) -> StreamingQuery:
    return start_loads(
        changes, store, lambda load, batch_df: load.write(table, batch_df), every
    )


def start_client_upserts(
    clients: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Upsert into :data:`CURRENT_CLIENTS`. Out-of-order records never overwrite newer ones."""
    latest = (
        clients.where(is_well_formed(CLIENTS))
        .groupBy(*CLIENT_KEY)
        .agg(
            F.max_by(F.struct(*CLIENTS.columns), F.struct(*ARRIVAL_ORDER)).alias(
                "client"
            ),
            F.max("batch_no").alias("last_batch"),
            F.min("batch_no").alias("first_batch"),
            F.count("*").alias("times_delivered"),
        )
        .select("client.*", "last_batch", "first_batch", "times_delivered")
    )
    return _start_upserts(latest, store, CURRENT_CLIENTS, every)


def start_arrival_watch(
    files: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Record the first arrival time of each file in a delivery, for :func:`delivery_releases`."""
    arrivals = (
        filter_valid_file_names(files).groupBy(*DELIVERY_KEY).agg(*arrival_times())
    )
    return _start_upserts(arrivals, store, FILE_ARRIVALS, every)


def delivery_releases(store: Store) -> DataFrame:
    """Return each delivery's start, completion and release times. Releases follow batch order."""
    return with_release_times(store.read(FILE_ARRIVALS)).select(
        *DELIVERY_KEY, *RELEASE_TIMES
    )


def _deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears.

    ``dropDuplicates`` would send all duplicates of a row to one task, whereas partial aggregation
    reduces them before the shuffle. A row is new if all its occurrences have the same micro-batch
    timestamp.
    """
    grouped = stream.withColumn("seen_at", F.current_timestamp()).groupBy(
        *stream.columns
    )
    flagged = grouped.agg((F.min("seen_at") == F.max("seen_at")).alias("is_first"))
    return flagged.where("is_first").drop("is_first")


def start_notice_counts(
    notices: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Count sent, delivered and failed notices per day and channel, in :data:`NOTICE_COUNTS`.

    Structured Streaming has no exact distinct count, so each log row is exploded into a notice row
    and a client row, which are deduplicated and then counted.
    """
    is_notice = F.col("is_notice")
    ids = F.explode(F.create_map(F.lit(True), "notice_id", F.lit(False), "client_id"))
    exploded = notices.select(
        F.to_date("sent_at").alias("sent_day"),
        text_or_unknown("channel").alias("channel"),
        "outcome",
        ids.alias("is_notice", "id"),
    ).withColumn("outcome", F.when(is_notice, F.col("outcome")))

    def write_batch(load: Load, batch_df: DataFrame) -> None:
        deltas = batch_df.groupBy(*_NOTICE_GROUP_KEYS).agg(
            F.count_if(is_notice).alias("notice_count"),
            F.count_if(is_delivered()).alias("delivered_count"),
            F.count_if(F.col("outcome") == "failed").alias("failed_count"),
            F.count_if(~is_notice).alias("client_count"),
            F.lit(True).alias("touched"),
        )
        grouped = union_all([deltas, store.read(NOTICE_COUNTS)]).groupBy(
            *_NOTICE_GROUP_KEYS
        )
        counts = grouped.agg(
            *totals(*_NOTICE_MEASURES), F.bool_or("touched").alias("touched")
        )
        load.write(NOTICE_COUNTS, counts.where("touched"))

    return start_loads(_deduplicate_stream(exploded), store, write_batch, every)
