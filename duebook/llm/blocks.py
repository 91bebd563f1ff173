"""Apply vectorized functions to a DataFrame in Arrow blocks of a few megabytes."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from itertools import pairwise, starmap

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType, StructField, StructType

from duebook.llm.ragged import lengths_to_offsets

# A task's working memory is a multiple of this size or its largest row, whichever is greater.
BLOCK_BYTES = 2 << 20

# Fixed per-row overhead in size estimates, so blocks of tiny rows are also bounded.
_ROW_BYTES = 256

# The JVM and Python hold several off-heap copies of a task's current Arrow batch.
# Spark's default batch size is far larger than the blocks need. It does not affect results.
_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 2 * BLOCK_BYTES


def whole_text(name: str = "text") -> Column:
    """Return a text column with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return F.coalesce(F.make_valid_utf8(named(name).cast("string")), F.lit(""))


def named(name: str) -> Column:
    """Return a backtick-quoted column reference, so dots in the name are treated literally."""
    return F.col("`" + name.replace("`", "``") + "`")


def map_blocks(
    df: DataFrame,
    func: Callable[..., Sequence],
    inputs: Sequence[Column],
    outputs: Mapping[str, str],
    passthrough_cols: Sequence[str] = (),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Apply ``func`` to blocks of rows without a shuffle.

    ``func`` takes one Arrow array per input and returns one array or list per entry in ``outputs``,
    which maps column names to DDL types. ``passthrough_cols`` come first in the result, unless
    replaced by an output of the same name. The row count may change only if no columns are passed
    through.

    As a side effect, lowers the session's Arrow batch byte limit unless it is already set.
    """
    if df.sparkSession.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        df.sparkSession.conf.set(_BATCH_BYTES_CONFIG_KEY, _BATCH_BYTES)
    retained_cols = [
        name for name in passthrough_cols if name.lower() not in map(str.lower, outputs)
    ]
    columns = [*map(named, retained_cols), *inputs]
    input_df = df.select(*(column.alias(f"_{i}") for i, column in enumerate(columns)))
    n_retained = len(retained_cols)
    output_types = [DataType.fromDDL(ddl) for ddl in outputs.values()]
    result_types = [
        field.dataType for field in input_df.schema.fields[:n_retained]
    ] + output_types
    schema = StructType(
        [StructField(f"_{i}", data_type) for i, data_type in enumerate(result_types)]
    )
    arrow_types = [to_arrow_type(data_type) for data_type in output_types]
    names = schema.names

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in _split_batch(batch, block_bytes):
                results = map(
                    _to_arrow_array, func(*block.columns[n_retained:]), arrow_types
                )
                yield pa.record_batch(
                    [*block.columns[:n_retained], *results], names=names
                )
            # Arrow's pool retains freed memory, which would add to NumPy's next allocations.
            pa.default_memory_pool().release_unused()

    return input_df.mapInArrow(process_batches, schema).toDF(*retained_cols, *outputs)


def block_slices(sizes: Sequence[int] | np.ndarray, block_bytes: int) -> list[slice]:
    """Group items into balanced slices of about ``block_bytes`` without splitting any item."""
    offsets = lengths_to_offsets(sizes)
    n_blocks = max(round(offsets[-1] / block_bytes), 1)
    _, starts = np.unique(
        offsets[:-1] * n_blocks // (offsets[-1] + 1), return_index=True
    )
    return list(starmap(slice, pairwise([*starts.tolist(), len(sizes)])))


def _split_batch(batch: pa.RecordBatch, block_bytes: int) -> list[pa.RecordBatch]:
    sizes = sum(map(_row_bytes, batch.columns), np.full(batch.num_rows, _ROW_BYTES))
    return [batch[row_slice] for row_slice in block_slices(sizes, block_bytes)]


def _row_bytes(column: pa.Array) -> np.ndarray | int:
    if column.type in (pa.string(), pa.large_string(), pa.binary(), pa.large_binary()):
        return pc.binary_length(column).fill_null(0).to_numpy()
    if pa.types.is_list(column.type):
        items = column.flatten()
        counts = pc.list_value_length(column).fill_null(0).to_numpy()
        return counts.astype(np.int64) * (items.nbytes // max(len(items), 1))
    return 0


def _to_arrow_array(values: Sequence, kind: pa.DataType) -> pa.Array:
    return values.cast(kind) if isinstance(values, pa.Array) else pa.array(values, kind)
