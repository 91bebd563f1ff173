from itertools import combinations, combinations_with_replacement

import numpy as np
import pytest

from duebook.llm.dedup import hyperminhash
from duebook.llm.dedup.chunks import CHUNK_DOCUMENTS, pair_chunks
from duebook.llm.dedup.verification import Similarity
from duebook.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from duebook.llm.queries import NEAR_DUPLICATE_SIMILARITY, duplicate_groups
from duebook.llm.ragged import Ragged
from tests.llm.support import (
    corpus,
    make_document,
    split_lowercase_words,
    numbered,
    generate_text,
    replace_random_words,
    add_conflicting_columns,
)


def cluster_by_brute_force(rows, similarity):
    shingles = {}
    shingle_size = similarity.shingle_words
    for row in rows:
        words = split_lowercase_words(row["text"])
        starts = range(max(len(words) - shingle_size + 1, bool(words)))
        shingles[row["doc_id"]] = {
            tuple(words[start : start + shingle_size]) for start in starts
        }
    clusters = {doc_id: {doc_id} for doc_id in shingles}
    for (left_id, left), (right_id, right) in combinations(shingles.items(), 2):
        if left and clusters[left_id] is not clusters[right_id]:
            n_shared = len(left & right)
            if 100 * n_shared >= similarity.min_percent * (
                len(left) + len(right) - n_shared
            ):
                merged = clusters[left_id] | clusters[right_id]
                clusters.update(dict.fromkeys(merged, merged))
    return sorted(
        (id_, len(shingles[id_]), min(ids), id_ == min(ids))
        for id_, ids in clusters.items()
    )


def build_pair_sketches(n_pairs, n_shared, n_unique):
    hashes = np.random.default_rng(1).integers(
        0, 2**64, (n_pairs, n_shared + 2 * n_unique), np.uint64
    )
    sides = hashes[:, : n_shared + n_unique], hashes[:, n_unique:]
    return [hyperminhash.compute_registers(Ragged.of_matrix(side)) for side in sides]


@pytest.mark.parametrize(("shared", "own"), [(8, 1), (300, 150), (4_000, 500)])
def test_jaccard_estimate_is_unbiased(shared, own):
    sizes = np.full(300, shared + own)
    left, right = build_pair_sketches(300, shared, own)
    estimates, _ = hyperminhash.estimate_similarity(left, right, sizes, sizes)
    assert estimates.mean() == pytest.approx(shared / (shared + 2 * own), abs=0.01)


@pytest.mark.parametrize("size", [200, 2_000])
def test_random_collision_count_matches_expectation(size):
    left, right = build_pair_sketches(4_000, 0, size)
    expected = (
        4_000 * hyperminhash.expected_collisions(np.array([size]), np.array([size]))[0]
    )
    assert abs(np.sum((left == right) & (left > 0)) - expected) < 4 * expected**0.5


@pytest.mark.parametrize(("shared", "own"), [(8, 1), (48, 6), (800, 100)])
def test_pairs_at_threshold_share_an_lsh_band(shared, own):
    rows_per_band = Similarity(min_percent=80).band_rows()
    sketches = build_pair_sketches(2_000, shared, own)
    left, right = (hyperminhash.band_keys(side, rows_per_band) for side in sketches)
    assert (left == right).any(axis=1).all()


def test_corpus_clusters_match_brute_force(spark, mixed_dir, mixed_rows):
    actual = sorted(duplicate_groups(spark, mixed_dir).collect())
    assert list(map(tuple, actual)) == cluster_by_brute_force(
        mixed_rows, NEAR_DUPLICATE_SIMILARITY
    )


def test_large_transitive_and_borderline_clusters_match_brute_force(
    spark, as_on_a_cluster
):
    seeds = range(2 * CHUNK_DOCUMENTS + 20)
    near_duplicates = [
        replace_random_words(generate_text(1, 100), seed, 1) for seed in seeds
    ]
    shared_prefix = [
        f"{generate_text(2, 60)} {generate_text(1_000 + seed, 4 + seed % 9)}"
        for seed in seeds
    ]
    borderline = [
        replace_random_words(generate_text(3, 100), seed, 1 + seed % 3)
        for seed in range(60)
    ]
    chain = [near_duplicates[7]]
    for seed in range(40):
        chain.append(replace_random_words(chain[-1], 2_000 + seed, 2))
    short = ["a b", "A  B", "a b c", "a", "É", "é", None, "", " "]
    texts = (
        near_duplicates
        + shared_prefix
        + borderline
        + chain
        + short
        + [generate_text(4, 50)] * 150
    )
    ids = np.random.default_rng(1).permutation(len(texts)) - 5
    rows = [make_document(int(doc_id), text) for doc_id, text in zip(ids, texts)]
    actual = sorted(
        find_near_duplicates(corpus(spark, rows), NEAR_DUPLICATE_SIMILARITY).collect()
    )
    assert list(map(tuple, actual)) == cluster_by_brute_force(
        rows, NEAR_DUPLICATE_SIMILARITY
    )


@pytest.mark.parametrize("panel_chunks", [3, 1_000])
def test_splitting_buckets_preserves_all_chunk_pairs(
    spark, as_on_a_cluster, panel_chunks
):
    dedicated = [
        (True, label, n) for label, size in ((1, 20), (2, 5)) for n in range(size)
    ]
    mixed = [(False, hub_id, n) for hub_id in (1, 3) for n in range(4)]
    buckets = [
        dedicated + mixed[:6],
        mixed[5:],
        dedicated[:4],
        [dedicated[0], mixed[7]],
    ]
    rows = [(band, chunk) for band, chunks in enumerate(buckets) for chunk in chunks]
    schema = "band bigint, chunk struct<alone: boolean, id: bigint, slice: bigint>"
    expected = {
        (left, right)
        for chunks in buckets
        for left, right in combinations_with_replacement(sorted(chunks), 2)
        if not (left[0] and left[:2] == right[:2])
    }
    actual = pair_chunks(spark.createDataFrame(rows, schema), panel_chunks).collect()
    assert sorted(actual) == sorted(expected)


def test_dedup_uses_inclusive_threshold_and_handles_nulls_and_duplicate_ids(spark):
    words = generate_text(1, 104).split()
    rows = numbered(
        [" ".join(words), " ".join(words[:84]), " ".join(words[21:]), None, None]
    )
    rows += [rows[0], rows[1], make_document(None, rows[0]["text"])]
    docs = add_conflicting_columns(
        corpus(spark, rows), "digest", "kept", "bands", "hub"
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert sorted((row.doc_id for row in deduplicated_df.collect()), key=str) == [
        0,
        0,
        2,
        3,
        4,
        None,
    ]


def test_empty_input_returns_no_rows(spark, no_documents_dir):
    assert duplicate_groups(spark, no_documents_dir).collect() == []
