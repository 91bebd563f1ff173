"""Solve a sparse, positive definite linear system with one table row per unknown.

Uses the conjugate gradient method, keeping the matrix and all vectors distributed. The unknowns
with the largest diagonal entries are preconditioned by the exact inverse of their block, and the
rest by their diagonal (Jacobi). A system that fits in that block converges in one iteration.
"""

from __future__ import annotations

from itertools import product

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duebook.operators.skew import join_skewed
from duebook.sources.folders import Keep, materialize, scratch_tables
from duebook.sources.literals import literal_frame

BLOCK_UNKNOWNS = 128
TOLERANCE = 1e-11
MAX_ITERATIONS = 500

_ENTRY_COLUMNS = {"unknown": "string", "other": "string", "entry": "double"}


def solve(matrix_df: DataFrame, rhs_df: DataFrame) -> DataFrame:
    """Solve the system and return ``rhs_df`` with a ``solution`` column.

    ``rhs_df`` has one row per ``unknown``, with its right-hand side in ``target``. ``matrix_df``
    has ``unknown``, ``other`` and ``entry``, and must include both the upper and lower triangles.
    It is read on every iteration, so it should be materialized.
    """
    with scratch_tables(matrix_df.sparkSession, "solver") as checkpoint:
        return materialize(
            _conjugate_gradient(matrix_df, rhs_df, checkpoint), "solution"
        )


def _conjugate_gradient(
    matrix_df: DataFrame, rhs_df: DataFrame, checkpoint: Keep
) -> DataFrame:
    preconditioner_df = _build_preconditioner(matrix_df)
    zero = F.lit(0.0)
    state_df = rhs_df.withColumns(
        {"solution": zero, "residual": F.col("target"), "direction": zero}
    )
    rho_history: list[float] = []
    for _ in range(MAX_ITERATIONS):
        state_df, rho = _multiply_matrix_vector(
            preconditioner_df, state_df, "residual", checkpoint
        )
        rho_history.append(rho)
        if rho <= TOLERANCE**2 * rho_history[0]:
            return state_df.select(*rhs_df.columns, "solution")
        beta = rho / rho_history[-2] if len(rho_history) > 1 else 0.0
        state_df = state_df.withColumn(
            "direction", F.col("product") + beta * F.col("direction")
        )
        state_df, curvature = _multiply_matrix_vector(
            matrix_df, state_df, "direction", checkpoint
        )
        step_size = rho / curvature
        state_df = state_df.withColumns(
            {
                "solution": F.col("solution") + step_size * F.col("direction"),
                "residual": F.col("residual") - step_size * F.col("product"),
            }
        )
    raise ArithmeticError(
        f"no solution within {MAX_ITERATIONS} steps; is the matrix positive definite?"
    )


def _multiply_matrix_vector(
    matrix_df: DataFrame, state_df: DataFrame, vector_col: str, checkpoint: Keep
) -> tuple[DataFrame, float]:
    """Return the state with ``A @ v`` in its ``product`` column, and the scalar ``v @ A @ v``."""
    vector_df = state_df.select(F.col("unknown").alias("other"), vector_col)
    product_df = (
        join_skewed(matrix_df, vector_df, ["other"], spread_by=["unknown"])
        .groupBy("unknown")
        .agg(F.sum(F.col("entry") * F.col(vector_col)).alias("product"))
    )
    state_df = checkpoint(state_df.drop("product").join(product_df, "unknown"))
    return (
        state_df,
        state_df.agg(F.sum(F.col("product") * F.col(vector_col))).first()[0] or 0.0,
    )


def _build_preconditioner(matrix_df: DataFrame) -> DataFrame:
    diagonal_df = matrix_df.where("unknown = other")
    top_rows = diagonal_df.orderBy(F.desc("entry"), "unknown").take(BLOCK_UNKNOWNS)
    indices = {row.unknown: idx for idx, row in enumerate(top_rows)}
    in_block = F.col("unknown").isin(list(indices))
    block = np.zeros((len(indices), len(indices)))
    for row in matrix_df.where(in_block & F.col("other").isin(list(indices))).collect():
        block[indices[row.unknown], indices[row.other]] = row.entry
    inverse = np.linalg.inv(block)
    entries = [
        (*pair, entry) for pair, entry in zip(product(indices, indices), inverse.flat)
    ]
    jacobi_df = diagonal_df.where(~in_block).selectExpr(
        "unknown", "other", "1 / entry AS entry"
    )
    return literal_frame(matrix_df.sparkSession, entries, _ENTRY_COLUMNS).union(
        jacobi_df
    )
