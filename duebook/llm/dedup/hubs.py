"""Hub-based candidate verification, which resolves a near-duplicate group in linear time.

A document's *hub* is the document with the highest centrality across its LSH buckets. Documents
that share a hub are compared in small chunks, with the hub replicated into each one (flagged
``is_guest``). Documents connected to the hub take its id as their label, which merges connected
components across chunks.
"""

from __future__ import annotations

from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duebook.llm.blocks import map_blocks
from duebook.llm.dedup.chunks import SKETCH_COLUMNS, count_slices, slice_index
from duebook.llm.dedup.verification import Chunk, Similarity, merge_linked_labels
from duebook.operators.skew import join_skewed
from duebook.sources.folders import Keep


def choose_hubs(bucket_docs_df: DataFrame) -> DataFrame:
    """Map each ``doc_id`` to its ``hub``, the highest-``centrality`` document in its buckets."""
    leaders_df = bucket_docs_df.groupBy("band").agg(
        F.max(F.struct("centrality", "doc_id")).alias("leader")
    )
    doc_leaders_df = join_skewed(
        bucket_docs_df.select("band", "doc_id"),
        leaders_df,
        ["band"],
        spread_by=["doc_id"],
    )
    return doc_leaders_df.groupBy("doc_id").agg(F.max("leader")["doc_id"].alias("hub"))


def label_around_hubs(
    members_df: DataFrame, similarity: Similarity, checkpoint: Keep
) -> DataFrame:
    """Return each ``doc_id`` with its chunk id (``met``) and connected component ``label``."""

    def to_member_rows(df: DataFrame, is_replica: bool) -> DataFrame:
        replica_flag = F.lit(is_replica).alias("is_guest")
        member = F.struct(F.col("doc_id").alias("label"), *SKETCH_COLUMNS, replica_flag)
        return df.select("hub", "slice", member.alias("member"))

    slice_counts_df = checkpoint(count_slices(members_df, "hub"))
    assigned_df = join_skewed(
        members_df, slice_counts_df, ["hub"], spread_by=["doc_id"]
    ).select("*", slice_index())
    hub_slices_df = slice_counts_df.select(
        "hub", F.expr("explode(sequence(0L, slices - 1)) AS slice")
    )
    hub_replicas_df = join_skewed(
        hub_slices_df,
        members_df.withColumn("hub", F.col("doc_id")),
        ["hub"],
        spread_by=["slice"],
    )
    chunks_df = (
        to_member_rows(assigned_df, is_replica=False)
        .union(to_member_rows(hub_replicas_df, is_replica=True))
        .groupBy("hub", "slice")
        .agg(F.collect_list("member").alias("members"))
    )
    inputs = [F.col("hub"), F.col("members")]
    outputs = dict.fromkeys(["doc_id", "met", "label"], "bigint")
    return map_blocks(
        chunks_df, partial(_label_chunk_members, similarity), inputs, outputs
    )


def _label_chunk_members(
    similarity: Similarity, hubs: pa.Array, chunks: pa.Array
) -> tuple:
    doc_ids, chunk_ids, labels = [], [], []
    for hub, arrow_members in zip(hubs.to_pylist(), chunks):
        members = arrow_members.as_py()
        chunk = Chunk.of(members)
        roots = merge_linked_labels(chunk, chunk, similarity)
        member_ids = sorted(
            {member["label"] for member in members if not member["is_guest"]}
        )
        doc_ids += member_ids
        chunk_ids += member_ids[:1] * len(member_ids)
        labels += [
            hub if roots[doc_id] == roots[hub] else roots[doc_id]
            for doc_id in member_ids
        ]
    return doc_ids, chunk_ids, labels
