"""Read incoming files as a stream and commit each micro-batch to a store as one load."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager, nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from duebook.model import Columns, Entity, to_ddl
from duebook.sources.folders import exists, scratch_table
from duebook.sources.json_files import parse_and_validate_records
from duebook.sources.json_parsing import parse_lines
from duebook.sources.store import Load, Store

_STATE_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def read_parquet_stream(
    spark: SparkSession, path: str, columns: Columns, **options: str
) -> DataFrame:
    """Stream the Parquet files arriving in ``path``. ``options`` are passed to the file source."""
    return spark.readStream.schema(to_ddl(columns)).options(**options).parquet(path)


def read_json_record_stream(
    spark: SparkSession, path: str, entity: Entity, **options: str
) -> DataFrame:
    """Stream JSON Lines files as typed feed rows with ``file_name`` and ``fault`` columns."""
    lines = (
        spark.readStream.options(**options)
        .text(path)
        .select("value", "_metadata.file_name")
    )
    return parse_and_validate_records(
        parse_lines(lines, entity.feed_columns), entity, entity.feed_columns
    )


def _materialize_json_batch(df: DataFrame) -> AbstractContextManager[DataFrame]:
    """Materialize a micro-batch if it was parsed from JSON, since a load reads it several times."""
    return scratch_table(df, "landing") if "fault" in df.columns else nullcontext(df)


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Use off-heap RocksDB state for queries started in this block, unless a provider is set."""
    if spark.conf.get(_STATE_PROVIDER, None):
        yield
        return
    spark.conf.set(_STATE_PROVIDER, _ROCKSDB)
    try:
        yield
    finally:
        spark.conf.unset(_STATE_PROVIDER)


def start_loads(
    stream: DataFrame,
    store: Store,
    write_batch: Callable[[Load, DataFrame], object],
    every: str | None = None,
) -> StreamingQuery:
    """Call ``write_batch`` on each micro-batch, or its changed aggregates, within a ``store`` load.

    ``every`` is the trigger interval, such as ``"1 minute"``; without it, the query processes the
    available data and stops. Writes are idempotent: the checkpoint is kept in the store and the
    batch ID is the load number, so a micro-batch replayed after a failure either overwrites its
    incomplete load or is skipped as already committed. The store must be exclusive to this stream.
    """
    checkpoint = f"{store.root}/_checkpoint"
    if store.loads() and not exists(store.spark, checkpoint):
        raise ValueError(f"{store.root} holds loads that this stream did not make")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id in store.loads():
            # Stateful operators commit their state only if their output is consumed.
            batch_df.write.format("noop").mode("append").save()
            return
        with store.load(batch_id) as load, _materialize_json_batch(
            batch_df
        ) as input_df:
            write_batch(load, input_df)

    writer = stream.writeStream.outputMode("update").option(
        "checkpointLocation", checkpoint
    )
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    with _use_rocksdb_state_store(stream.sparkSession):
        return writer.foreachBatch(process_batch).start()
