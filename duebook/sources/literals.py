"""Build small literal DataFrames, such as model coefficients, without a Python worker."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from duebook.model import Columns, to_ddl


def empty_frame(spark: SparkSession, columns: Columns) -> DataFrame:
    """Return an empty DataFrame that the optimizer can eliminate from joins and unions."""
    null_columns = ", ".join(
        f"CAST(NULL AS {dtype}) AS {name}" for name, dtype in columns.items()
    )
    return spark.sql(f"SELECT {null_columns} WHERE false")


def literal_frame(
    spark: SparkSession, rows: Sequence[Sequence], columns: Columns
) -> DataFrame:
    """Create a DataFrame from ``rows``, whose values must follow the order of ``columns``."""
    if not rows:
        return empty_frame(spark, columns)
    return spark.createDataFrame(
        pa.table(dict(zip(columns, zip(*rows)))), to_ddl(columns)
    )
