"""Split candidate groups of any size into chunks that a single task can compare in memory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duebook.operators.skew import join_skewed

# Approximate chunk size limits. A chunk is full when it reaches either one.
CHUNK_DOCUMENTS = 128
CHUNK_SHINGLES = 1 << 18

# Approximate number of a bucket's chunks that one task handles on each side of the self-join.
PANEL_CHUNKS = 512

# Per-document columns stored in a chunk in addition to ``label``.
SKETCH_COLUMNS = ("registers", "bands", "shingles")


def count_slices(members_df: DataFrame, group_col: str) -> DataFrame:
    """Return the number of chunks needed for each value of ``group_col``, as ``slices``."""
    chunk_fraction = F.greatest(
        F.col("n_shingles") / CHUNK_SHINGLES, F.lit(1 / CHUNK_DOCUMENTS)
    )
    return members_df.groupBy(group_col).agg(
        F.ceil(F.sum(chunk_fraction)).alias("slices")
    )


def slice_index() -> Column:
    """Assign a document to one of its group's ``slices`` by hashing ``doc_id``."""
    return F.pmod(F.xxhash64("doc_id"), F.col("slices")).alias("slice")


def pair_chunks(
    band_chunks_df: DataFrame, chunks_per_panel: int = PANEL_CHUNKS
) -> DataFrame:
    """Return the distinct ``left`` and ``right`` chunk pairs that share an LSH bucket.

    ``band_chunks_df`` has one row per ``band`` and ``chunk``. A chunk flagged ``alone`` contains a
    single label, equal to its ``id``. Pairs of such chunks with the same label are excluded. Each
    bucket's largest label appears on only one side of the join, so its self-pairs are never
    generated. To limit skew, both sides are hash-partitioned into panels and each panel pair is a
    separate join key, so no task processes an entire large bucket.
    """

    def hash_to_panel(panel_count_col: str) -> Column:
        return F.pmod(F.xxhash64("chunk"), F.col(panel_count_col))

    def explode_panels(panel_count_col: str) -> Column:
        return F.expr(f"explode(sequence(0L, {panel_count_col} - 1))")

    group_counts_df = band_chunks_df.groupBy("band", "chunk.alone", "chunk.id").count()
    largest_label = F.max(F.when(F.col("alone"), F.struct("count", "id")))
    other_chunk_count = F.sum("count") - F.coalesce(largest_label["count"], F.lit(0))
    buckets_df = group_counts_df.groupBy("band").agg(
        largest_label["id"].alias("bulkiest"),
        F.ceil(other_chunk_count / chunks_per_panel).alias("down"),
        F.ceil(F.sum("count") / chunks_per_panel).alias("across"),
    )
    all_chunks_df = join_skewed(
        band_chunks_df, buckets_df.where("down > 0"), ["band"], spread_by=["chunk"]
    )
    other_chunks_df = all_chunks_df.where("NOT (chunk.alone AND chunk.id = bulkiest)")
    join_keys = ["band", "our_panel", "their_panel"]
    left_df = other_chunks_df.select(
        "band", hash_to_panel("down"), explode_panels("across"), "chunk"
    )
    right_df = all_chunks_df.select(
        "band", explode_panels("down"), hash_to_panel("across"), "chunk"
    )
    sorted_pair = F.sort_array(F.array("ours", "theirs"))
    return (
        left_df.toDF(*join_keys, "ours")
        .join(right_df.toDF(*join_keys, "theirs"), join_keys)
        .where("NOT (ours.alone AND theirs.alone AND ours.id = theirs.id)")
        .select(sorted_pair[0].alias("left"), sorted_pair[1].alias("right"))
        .distinct()
    )
