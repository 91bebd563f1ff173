"""Many-to-one joins that handle data skew by salting hot keys."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duebook.functions.validity import all_not_null
from duebook.operators.sizing import estimated_bytes, fits_broadcast
from duebook.session import shuffle_partitions
from duebook.sources.folders import materialize

# Keys are counted per hash bucket, which bounds the aggregation regardless of key cardinality.
HASH_BUCKETS = 65_536

# Rows are divided into at most this many equal slices, and a bucket larger than one slice is hot.
# There are thus fewer hot buckets than this, and salting grows the parents by about 1/8 at most.
MAX_SLICES = 4_096
SLICES_PER_TASK = 8

# Maximum number of inputs whose hot buckets are cached.
HOT_BUCKET_CACHE_SIZE = 64


def join_skewed(
    df: DataFrame,
    parents: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    spread_by: Sequence[str],
) -> DataFrame:
    """Join ``df`` to ``parents``, which has at most one row per key, salting hot keys if needed.

    If ``parents`` can be broadcast, there is no shuffle and so no skew. Otherwise rows with hot
    keys are salted with a hash of the ``spread_by`` columns, which must distinguish those rows, and
    only their parents are replicated once per salt. The salt is deterministic, so a retried task
    sends every row to the same partition. Detecting hot keys costs one scan of the key columns,
    and the result is cached for later joins of the same input.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join would repeat unmatched parents")
    hot_buckets = {} if fits_broadcast(parents) else _get_hot_buckets(df, on)
    if not hot_buckets:
        return df.join(parents, list(on), how)
    slices_by_bucket = F.create_map(
        *map(F.lit, chain.from_iterable(hot_buckets.items()))
    )
    slices = F.coalesce(F.try_element_at(slices_by_bucket, _hash_bucket(on)), F.lit(1))
    salted = df.withColumn("_salt", F.pmod(F.hash(*spread_by), slices))
    replicated_parents = parents.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), slices - 1))
    )
    return salted.join(replicated_parents, [*on, "_salt"], how).drop("_salt")


def split_by_parent(
    df: DataFrame, parents: DataFrame, on: Sequence[str], *, spread_by: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into ``(matched, unmatched)`` rows by whether their key exists in ``parents``.

    If the parent keys are too large to broadcast, the missing keys are materialised first. These
    are usually small enough to broadcast instead, which still avoids shuffling ``df``.
    """

    def split_by_keys(keys: DataFrame) -> list[DataFrame]:
        return [
            join_skewed(df, keys, on, how, spread_by=spread_by)
            for how in ("left_semi", "left_anti")
        ]

    parent_keys = parents.select(*on)
    if fits_broadcast(parent_keys):
        matched, unmatched = split_by_keys(parent_keys)
        return matched, unmatched
    missing_keys = df.select(*on).distinct().join(parent_keys, list(on), "left_anti")
    unmatched, remaining = split_by_keys(materialize(missing_keys, "missing-parents"))
    return remaining.where(all_not_null(on)), unmatched.unionByName(
        df.where(~all_not_null(on))
    )


def _hash_bucket(key: Sequence[str]) -> Column:
    return F.pmod(F.hash(*key), F.lit(HASH_BUCKETS))


@dataclass(frozen=True)
class _SkewCacheKey:
    """Cache key that identifies a DataFrame of join keys by its plan hash and estimated size.

    A collision can affect partition balance, but never correctness.
    """

    plan: int
    size: int
    rows: DataFrame = field(compare=False)


def _get_hot_buckets(df: DataFrame, key: Sequence[str]) -> dict[int, int]:
    """Return the number of slices (salt values) for each hot bucket."""
    slices = min(MAX_SLICES, SLICES_PER_TASK * shuffle_partitions(df.sparkSession))
    keys = df.select(*key)
    return _count_hot_buckets(
        _SkewCacheKey(keys.semanticHash(), estimated_bytes(keys), keys), slices
    )


@lru_cache(HOT_BUCKET_CACHE_SIZE)
def _count_hot_buckets(keys: _SkewCacheKey, slices: int) -> dict[int, int]:
    hot_buckets = (
        keys.rows.groupBy(_hash_bucket(keys.rows.columns).alias("bucket"))
        .agg(F.count("*").alias("size"))
        .agg(
            F.collect_list(F.struct("bucket", "size")).alias("sizes"),
            F.sum("size").alias("rows"),
        )
        .select(F.inline("sizes"), "rows")
        .select(
            "bucket", F.ceil(F.col("size") * slices / F.col("rows")).alias("slices")
        )
        .where(F.col("slices") > 1)
    )
    return {row.bucket: row.slices for row in hot_buckets.collect()}
