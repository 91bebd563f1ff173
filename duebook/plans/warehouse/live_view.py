"""Record the results a dashboard would read from the catalog during warehouse loads."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from duebook.model import to_ddl
from duebook.plans.dashboard.report import REPORT_KEY, OVERDUE_MEASURES, REPORT_VIEW
from duebook.plans.warehouse.layers import Warehouse
from duebook.plans.warehouse.tolerant_load import load_feeds
from duebook.sources.folders import new_scratch_path
from duebook.sources.literals import empty_frame
from duebook.sources.store import Load
from duebook.sources.tables import read_feeds

OBSERVATION_COLUMNS = {
    "batch_no": "int",
    "moment": "string",
    "period": "date",
    "loan_amount_bucket": "string",
} | dict.fromkeys([*OVERDUE_MEASURES, "core_clients", "mart_rows"], "bigint")


class ObservedWarehouse(Warehouse):
    """A warehouse that queries the catalog from a second session before and after each commit."""

    def __init__(self, spark: SparkSession, root: str, database: str) -> None:
        super().__init__(spark, root)
        self._database = database
        self._reader = spark.newSession()
        self._log = new_scratch_path(spark, "readings")
        partitions_key = "spark.sql.shuffle.partitions"
        self._reader.conf.set(partitions_key, spark.conf.get(partitions_key))
        empty_frame(spark, OBSERVATION_COLUMNS).write.parquet(self._log)
        self.register_in_catalog(database)

    @contextmanager
    def load(self, number: int | None = None) -> Iterator[Load]:
        with super().load(number) as load:
            yield load
            self._take_reading(load.number, "during")
        self._take_reading(load.number, "after")

    def readings(self) -> DataFrame:
        return self.spark.read.schema(to_ddl(OBSERVATION_COLUMNS)).parquet(self._log)

    def _take_reading(self, batch_no: int, phase: str) -> None:
        query = f"""
            SELECT int({batch_no}) AS batch_no, '{phase}' AS moment,
                {", ".join([*REPORT_KEY, *OVERDUE_MEASURES])},
                (SELECT count(*) FROM {self._database}.core_clients) AS core_clients,
                (SELECT count(*) FROM {self._database}.data_mart) AS mart_rows
            FROM {self._database}.{REPORT_VIEW}"""
        self._reader.sql(query).write.mode("append").parquet(self._log)


def live_report_view(
    spark: SparkSession,
    data_dir: str,
    *,
    database: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Load the feeds and return the catalog view snapshots read by a second session."""
    root = output or new_scratch_path(spark, "warehouse")
    warehouse = ObservedWarehouse(
        spark, root, database or f"warehouse_{uuid.uuid4().hex}"
    )
    load_feeds(warehouse, read_feeds(spark, data_dir))
    return warehouse.readings()
