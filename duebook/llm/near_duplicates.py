"""Near-duplicate detection with HyperMinHash.

1. Sketch every text and deduplicate texts with identical shingle sets.
2. Split the registers into LSH bands. Documents sharing a band key form a *bucket* of candidates.
3. Compare candidates around hubs, the most central documents: :mod:`duebook.llm.dedup.hubs`.
4. Resolve the remaining buckets exactly: :mod:`duebook.llm.dedup.unsettled`.

Bucket sizes are not capped, each task compares at most two small chunks at a time, and a document
pair is emitted only if it connects two clusters. Similarity is first estimated from the registers,
and every match is verified against the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from duebook.llm.blocks import map_blocks, whole_text
from duebook.llm.dedup import hyperminhash
from duebook.llm.dedup.hubs import choose_hubs, label_around_hubs
from duebook.llm.dedup.unsettled import link_unresolved_buckets
from duebook.llm.dedup.verification import Similarity
from duebook.llm.ragged import Ragged
from duebook.operators.components import component_roots
from duebook.operators.skew import join_skewed
from duebook.sources.folders import Keep, materialize, scratch_tables

# Maximum number of ids to broadcast when joining to the texts. Above this, the texts are shuffled.
MAX_BROADCAST_IDS = 2_000_000


def compute_sketches(
    docs_df: DataFrame,
    similarity: Similarity = Similarity(),
    *,
    full: bool = False,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return the ``keep`` columns plus ``n_shingles``, ``registers`` and ``bands`` per ``text``.

    By default, the output includes a 128-bit ``digest`` of the shingle set. If ``full`` is true, it
    includes the set itself as ``shingles`` instead, with both the set and bands packed as binary.
    """
    rows_per_band = similarity.band_rows()

    def sketch_block(texts: pa.Array) -> tuple:
        encoded = texts.cast(pa.large_binary()).to_pylist()
        shingles = hyperminhash.shingle_sets(encoded, similarity.shingle_words)
        registers = hyperminhash.compute_registers(shingles)
        bands = Ragged.of_matrix(hyperminhash.band_keys(registers, rows_per_band))
        common_cols = shingles.lengths, Ragged.of_matrix(registers).to_binary()
        if full:
            return *common_cols, bands.to_binary(), shingles.to_binary()
        digests = [
            xxhash.xxh3_128_digest(shingles.row(index))
            for index in range(shingles.n_rows)
        ]
        return *common_cols, bands.to_lists(), digests

    output_schema = {"n_shingles": "bigint", "registers": "binary"}
    if full:
        output_schema |= {"bands": "binary", "shingles": "binary"}
    else:
        output_schema |= {"bands": "array<bigint>", "digest": "binary"}
    return map_blocks(docs_df, sketch_block, [whole_text()], output_schema, keep)


def find_near_duplicates(
    docs_df: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row.

    ``component_id`` is the smallest integer id in the connected component, and only that document
    is kept. Texts with no words never match. Rows with a null id never match either; they are kept
    with a null component. Rows that share an id are treated as one document with multiple texts.
    """
    texts_df = docs_df.select(F.col("doc_id").cast("bigint"), "text")
    is_matchable = (F.col("n_shingles") > 0) & F.col("doc_id").isNotNull()
    component_id = F.coalesce("component_id", "doc_id")
    with scratch_tables(docs_df.sparkSession, "near-duplicates") as keep:
        sketches_df = keep(compute_sketches(texts_df, similarity).drop("registers"))
        digest_groups = sketches_df.where(is_matchable).groupBy("digest", "bands")
        deduped_df = keep(digest_groups.agg(F.min("doc_id").alias("doc_id")))

        components_df = _find_components(
            texts_df, _build_bucket_entries(deduped_df, keep), similarity, keep
        )
        lookup_df = deduped_df.join(components_df, "doc_id", "left")
        lookup_df = lookup_df.select("digest", component_id.alias("component_id"))
        keyed_df = sketches_df.withColumn(
            "digest", F.when(is_matchable, F.col("digest"))
        )
        result_df = join_skewed(
            keyed_df, lookup_df, ["digest"], "left", spread_by=["doc_id"]
        ).select(
            "doc_id",
            "n_shingles",
            component_id.alias("component_id"),
            component_id.eqNullSafe(F.col("doc_id")).alias("kept"),
        )
        return materialize(result_df, "duplicate-groups")


def drop_near_duplicates(
    docs_df: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Return the rows that :func:`find_near_duplicates` marks as ``kept``, unchanged."""
    duplicates_df = (
        find_near_duplicates(docs_df, similarity).where("NOT kept").select("doc_id")
    )
    return docs_df.join(
        _broadcast_if_small(duplicates_df),
        docs_df["doc_id"] == duplicates_df["doc_id"],
        "left_anti",
    )


def _broadcast_if_small(ids_df: DataFrame) -> DataFrame:
    return F.broadcast(ids_df) if ids_df.count() <= MAX_BROADCAST_IDS else ids_df


def _build_bucket_entries(deduped_df: DataFrame, keep: Keep) -> DataFrame:
    """Return ``band``, ``doc_id``, ``bucket_size`` and ``centrality`` for non-singleton buckets.

    Centrality is the total size of a document's buckets. It is highest for the source text that the
    near-duplicates derive from.
    """
    entries_df = deduped_df.select(F.explode("bands").alias("band"), "doc_id")
    bucket_sizes_df = entries_df.groupBy("band").agg(F.count("*").alias("bucket_size"))
    shared_buckets_df = keep(bucket_sizes_df.where("bucket_size > 1"))
    centrality = F.sum("bucket_size").over(Window.partitionBy("doc_id"))
    candidates_df = join_skewed(
        entries_df, shared_buckets_df, ["band"], spread_by=["doc_id"]
    )
    return keep(candidates_df.withColumn("centrality", centrality))


def _find_components(
    texts_df: DataFrame, entries_df: DataFrame, similarity: Similarity, keep: Keep
) -> DataFrame:
    """Return ``doc_id`` and ``component_id`` for each candidate.

    Full shingle sets are stored only for candidates.
    """
    hubs_df = keep(choose_hubs(entries_df))
    candidates_df = texts_df.join(_broadcast_if_small(hubs_df), "doc_id").distinct()
    sketches_df = keep(
        compute_sketches(candidates_df, similarity, full=True, keep=["doc_id", "hub"])
    )
    labels_df = keep(label_around_hubs(sketches_df, similarity, keep))
    edges_df = link_unresolved_buckets(
        entries_df.join(labels_df, "doc_id"), sketches_df, similarity, keep
    )

    # A hub's id serves as a cluster label, but the hub may get a different label from its own hub.
    hub_labels_df = labels_df.join(
        hubs_df.select("hub").distinct().toDF("doc_id"), "doc_id", "left_semi"
    )
    roots_df = component_roots(
        edges_df.union(hub_labels_df.select("doc_id", "label"))
    ).toDF("label", "root")
    clusters_df = keep(
        labels_df.groupBy("label")
        .agg(F.min("doc_id").alias("lowest"))
        .join(roots_df, "label", "left")
        .withColumn("root", F.coalesce("root", "label"))
    )
    component_ids_df = clusters_df.groupBy("root").agg(
        F.min("lowest").alias("component_id")
    )
    label_components_df = join_skewed(
        clusters_df, component_ids_df, ["root"], spread_by=["label"]
    )
    doc_components_df = join_skewed(
        labels_df, label_components_df, ["label"], spread_by=["doc_id"]
    )
    return doc_components_df.select("doc_id", "component_id")
