"""Exact resolution of LSH buckets that the hub pass has not fully connected or compared.

Documents are split into chunks, and two chunks that share a bucket form a *tile*, which is compared
in a single task. Two optimizations limit the number of tiles. Chunks of the same connected
component are never paired with each other. Documents with too many unique shingles to reach the
threshold are pruned up front, which empties the oversized buckets caused by boilerplate text.
"""

from __future__ import annotations

from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duebook.llm.blocks import map_blocks
from duebook.llm.dedup.chunks import (
    CHUNK_DOCUMENTS,
    SKETCH_COLUMNS,
    count_slices,
    slice_index,
    pair_chunks,
)
from duebook.llm.dedup.verification import Chunk, Similarity, merge_linked_labels
from duebook.llm.ragged import Ragged
from duebook.operators.skew import join_skewed
from duebook.sources.folders import Keep

_IS_OVERSIZED_BUCKET = f"bucket_size > {CHUNK_DOCUMENTS}"

# Prevents floating-point rounding from dropping pairs that are exactly at the threshold.
_ROUNDING_TOLERANCE = 1e-9


def link_unresolved_buckets(
    entries: DataFrame, members: DataFrame, similarity: Similarity, materialize: Keep
) -> DataFrame:
    """Return pairs of linked labels, given bucket entries with ``label`` and ``met`` columns."""
    unresolved = _filter_unresolved_buckets(entries, materialize)
    if not unresolved.where(_IS_OVERSIZED_BUCKET).isEmpty():
        unresolved = _filter_unresolved_buckets(
            _prune_by_jaccard_bound(unresolved, members, similarity, materialize),
            materialize,
        )
    if unresolved.isEmpty():
        return unresolved.select("doc_id", "label")

    documents = members.join(unresolved.select("doc_id", "label").distinct(), "doc_id")
    assignments = materialize(_assign_chunks(documents, materialize))
    member = F.struct("label", *SKETCH_COLUMNS)
    chunks = (
        members.join(assignments, "doc_id").groupBy("chunk").agg(F.collect_list(member))
    )
    chunks = materialize(chunks.toDF("chunk", "members"))

    band_chunks = (
        unresolved.select("band", "doc_id")
        .join(assignments, "doc_id")
        .select("band", "chunk")
    )
    tiles = materialize(pair_chunks(materialize(band_chunks.distinct())))
    tiles = join_skewed(
        tiles, chunks.toDF("left", "ours"), ["left"], spread_by=["right"]
    )
    tiles = join_skewed(
        tiles, chunks.toDF("right", "theirs"), ["right"], spread_by=["left"]
    )
    inputs = [F.col("ours"), F.when(F.col("left") != F.col("right"), F.col("theirs"))]
    output_schema = dict.fromkeys(["label", "root"], "bigint")
    return map_blocks(tiles, partial(_link_tiles, similarity), inputs, output_schema)


def _filter_unresolved_buckets(entries: DataFrame, materialize: Keep) -> DataFrame:
    """Return entries of buckets whose documents are neither all connected nor all compared."""
    entries = materialize(
        entries.select("band", "bucket_size", "doc_id", "met", "label")
    )
    is_unresolved = (F.min("label") != F.max("label")) & (F.min("met") != F.max("met"))
    buckets = entries.groupBy("band").agg(is_unresolved.alias("mixed")).where("mixed")
    return materialize(
        join_skewed(entries, buckets, ["band"], "left_semi", spread_by=["doc_id"])
    )


def _prune_by_jaccard_bound(
    entries: DataFrame, members: DataFrame, similarity: Similarity, materialize: Keep
) -> DataFrame:
    """Drop documents from oversized buckets in which they provably have no match.

    The Jaccard index of two documents is at most 1 / (1 + the sum of their novelty ratios).
    """
    oversized = entries.where(_IS_OVERSIZED_BUCKET)
    documents = members.join(
        oversized.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    oversized = materialize(
        oversized.join(_compute_novelty_ratios(documents), "doc_id", "left").fillna(
            0, ["novelty"]
        )
    )
    min_novelty = oversized.groupBy("band").agg(F.min("novelty").alias("least"))
    return (
        join_skewed(oversized, min_novelty, ["band"], spread_by=["doc_id"])
        .where(
            F.col("novelty") + F.col("least")
            <= 1 / similarity.threshold - 1 + _ROUNDING_TOLERANCE
        )
        .select(*entries.columns)
        .union(entries.where(f"NOT {_IS_OVERSIZED_BUCKET}"))
    )


def _compute_novelty_ratios(documents: DataFrame) -> DataFrame:
    """Compute each document's ratio of unique to shared shingles, omitting zero ratios."""

    def unpack_shingles(shingle_bytes: pa.Array) -> tuple:
        packed = Ragged.of_bytes(shingle_bytes.to_pylist())
        return (Ragged(packed.values.view("i8"), packed.offsets // 8).to_lists(),)

    doc_columns = ["doc_id", "n_shingles"]
    return (
        map_blocks(
            documents,
            unpack_shingles,
            [F.col("shingles")],
            {"shingles": "array<bigint>"},
            doc_columns,
        )
        .select(*doc_columns, F.explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(
            F.count("*").alias("holders"),
            *(F.max(name).alias(name) for name in doc_columns),
        )
        .where("holders = 1")
        .groupBy("doc_id")
        .agg(F.expr("count(*) / greatest(max(n_shingles) - count(*), 1) AS novelty"))
    )


def _assign_chunks(documents: DataFrame, materialize: Keep) -> DataFrame:
    """Assign documents to chunks, returning ``doc_id``, ``label`` and ``chunk``.

    A label too large for one chunk gets dedicated chunks. The remaining documents are chunked by
    hub, so that each bucket spans only a few chunks.
    """
    df = materialize(documents.select("doc_id", "label", "hub", "n_shingles"))
    large_labels = count_slices(df, "label").where("slices > 1").toDF("label", "bulk")
    group_key = F.expr(
        "struct(bulk IS NOT NULL AS alone, IF(bulk IS NULL, hub, label) AS id)"
    )
    df = join_skewed(df, large_labels, ["label"], "left", spread_by=["doc_id"])
    df = materialize(df.withColumn("family", group_key))
    chunk_key = F.struct("family.alone", "family.id", slice_index())
    return (
        join_skewed(df, count_slices(df, "family"), ["family"], spread_by=["doc_id"])
        .select("doc_id", "label", chunk_key.alias("chunk"))
        .distinct()
    )


def _link_tiles(similarity: Similarity, ours: pa.Array, theirs: pa.Array) -> tuple:
    labels, roots = [], []
    for left_members, right_members in zip(ours, theirs):
        left = Chunk.of(left_members.as_py())
        right = Chunk.of(right_members.as_py()) if right_members.is_valid else left
        for label, root in merge_linked_labels(left, right, similarity).items():
            if label != root:
                labels.append(label)
                roots.append(root)
    return labels, roots
