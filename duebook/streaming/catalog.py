"""Registry of streaming jobs and their file sources.

Files arrive in one landing directory per table, such as ``<landing_dir>/payment_feed``. The three
feeds use JSON Lines; ``notices`` and ``inbox_files`` use Parquet.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from duebook.model import ENTITIES
from duebook.plans.warehouse.layers import MART
from duebook.sources.store import Store
from duebook.sources.tables import TABLE_COLUMNS, read_table
from duebook.streaming import aggregates, overdue, payments
from duebook.streaming.runner import read_parquet_stream, read_json_record_stream

_FEEDS = {entity.feed_table: entity for entity in ENTITIES}


@dataclass(frozen=True)
class Stream:
    """A ``start_...`` function and its inputs: streaming (``arriving``), then static (``loaded``).

    ``result`` reads the job's output. Invalid feed rows are passed to the job if ``quarantines``
    is set, and filtered out otherwise.
    """

    purpose: str
    starter: Callable[..., StreamingQuery]
    result: Callable[[Store], DataFrame]
    arriving: Sequence[str]
    loaded: Sequence[str] = ()
    quarantines: bool = False

    def start(
        self,
        store: Store,
        landing_dir: str,
        data_dir: str | None = None,
        every: str | None = None,
    ) -> StreamingQuery:
        """Start or resume the stream. The static ``loaded`` tables are read from ``data_dir``."""
        streams = [
            self._read_arriving(store.spark, landing_dir, name)
            for name in self.arriving
        ]
        static_tables = [
            read_table(store.spark, data_dir, name) for name in self.loaded
        ]
        return self.starter(*streams, *static_tables, store, every)

    def _read_arriving(
        self, spark: SparkSession, landing_dir: str, name: str
    ) -> DataFrame:
        if name not in _FEEDS:
            return read_parquet_stream(
                spark, f"{landing_dir}/{name}", TABLE_COLUMNS[name]
            )
        records = read_json_record_stream(spark, f"{landing_dir}/{name}", _FEEDS[name])
        return records if self.quarantines else records.where(F.isnull("fault"))


STREAMS = {
    "payments_to_mart": Stream(
        "Take arriving payments through staging and core to the mart, once each.",
        payments.start_mart_feed,
        lambda store: store.read(MART),
        arriving=["payment_feed"],
        loaded=["borrowers", "loans"],
        quarantines=True,
    ),
    "payments_await_loans": Stream(
        "Flag each payment once its loan has arrived, and hold it back until then.",
        payments.start_loan_matching,
        payments.matching_state,
        arriving=["payment_feed", "loan_feed"],
    ),
    "overdue_report": Stream(
        "Keep the overdue report current, however late or often payments come.",
        overdue.start_overdue_report,
        overdue.current_report,
        arriving=["payment_feed"],
        loaded=["borrowers", "loans"],
    ),
    "debtor_summary": Stream(
        "Keep each client's overdue totals current.",
        overdue.start_debtor_totals,
        lambda store: store.read(overdue.CLIENT_TOTALS),
        arriving=["payment_feed"],
        loaded=["loans"],
    ),
    "overdue_alerts": Stream(
        "Raise one alert per loan and month for overdue payments that went unnotified.",
        overdue.start_overdue_alerts,
        lambda store: store.read(overdue.ALERTS),
        arriving=["payment_feed"],
        loaded=["loans", "notices"],
    ),
    "client_upsert": Stream(
        "Keep the client table current.",
        aggregates.start_client_upserts,
        lambda store: store.read(aggregates.CURRENT_CLIENTS),
        arriving=["borrower_feed"],
    ),
    "batch_arrivals": Stream(
        "Record when the files of each delivery come, so that it is released in order.",
        aggregates.start_arrival_watch,
        aggregates.delivery_releases,
        arriving=["inbox_files"],
    ),
    "notice_counts": Stream(
        "Count sent, delivered and failed notices per day and channel.",
        aggregates.start_notice_counts,
        lambda store: store.read(aggregates.NOTICE_COUNTS),
        arriving=["notices"],
    ),
}
