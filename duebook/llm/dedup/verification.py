"""Verification and clustering of the near-duplicate candidates in a tile.

A tile is a pair of small document chunks, or one chunk paired with itself. Document pairs are
filtered by shared LSH bands, then by estimated similarity, and only then compared on their full
shingle sets. The result is a spanning forest, so it has fewer edges than the tile has documents.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from duebook.llm.dedup import hyperminhash

# Skip the exact comparison if the estimate is over this many standard errors below the threshold.
ESTIMATE_MARGIN = 5


@dataclass(frozen=True)
class Similarity:
    """Near-duplicate matching settings.

    Texts are linked if their ``shingle_words``-word shingles have a Jaccard index of at least
    ``min_percent`` percent.
    """

    shingle_words: int = 5
    min_percent: int = 80
    # Probability that a pair exactly at the threshold shares no band. It drops quickly above that.
    miss_chance: float = 1e-5

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.min_percent <= 100:
            raise ValueError(
                "shingles need a word, and the threshold a percentage above 0"
            )

    @property
    def threshold(self) -> float:
        return self.min_percent / 100

    def band_rows(self) -> int:
        return hyperminhash.band_rows(self.threshold, self.miss_chance)


class Chunk(NamedTuple):
    """A batch of sketched documents. Documents with the same label are already connected."""

    labels: np.ndarray
    sets: list[np.ndarray]
    sizes: np.ndarray
    registers: np.ndarray
    bands: np.ndarray

    @classmethod
    def of(cls, members: list[dict]) -> Chunk:
        shingle_sets = [
            np.frombuffer(member["shingles"], np.uint64) for member in members
        ]
        return cls(
            np.array([member["label"] for member in members]),
            shingle_sets,
            np.array(list(map(len, shingle_sets))),
            np.stack([np.frombuffer(member["registers"], "<u2") for member in members]),
            np.stack([np.frombuffer(member["bands"], np.int64) for member in members]),
        )


def merge_linked_labels(
    left: Chunk, right: Chunk, similarity: Similarity
) -> dict[int, int]:
    """Map each label to the smallest in its connected component of the tile, using union-find."""
    parents = {
        label: label for label in [*left.labels.tolist(), *right.labels.tolist()]
    }

    def find_root(label: int) -> int:
        while parents[label] != label:
            parents[label] = label = parents[parents[label]]
        return label

    left_labels = left.labels.tolist()
    right_labels = right.labels.tolist()
    for left_idx, right_idx in _rank_candidate_pairs(left, right, similarity).tolist():
        roots = find_root(left_labels[left_idx]), find_root(right_labels[right_idx])
        if roots[0] != roots[1] and _meets_jaccard_threshold(
            left.sets[left_idx], right.sets[right_idx], similarity
        ):
            parents[max(roots)] = min(roots)
    return {label: find_root(label) for label in parents}


def _rank_candidate_pairs(
    left: Chunk, right: Chunk, similarity: Similarity
) -> np.ndarray:
    """Return the index pairs to compare exactly, in descending order of estimated similarity."""
    is_candidate = (left.bands[:, None] == right.bands).any(axis=2)
    is_candidate &= left.labels[:, None] != right.labels
    min_sizes = np.minimum.outer(left.sizes, right.sizes)
    max_sizes = np.maximum.outer(left.sizes, right.sizes)
    is_candidate &= 100 * min_sizes >= similarity.min_percent * max_sizes
    pairs = np.argwhere(np.triu(is_candidate) if left is right else is_candidate)
    left_idx, right_idx = pairs.T
    estimates, n_buckets = hyperminhash.estimate_similarity(
        left.registers[left_idx],
        right.registers[right_idx],
        left.sizes[left_idx],
        right.sizes[right_idx],
    )
    std_errors = np.sqrt(similarity.threshold * (1 - similarity.threshold) / n_buckets)
    selected = np.flatnonzero(
        estimates >= similarity.threshold - ESTIMATE_MARGIN * std_errors
    )
    return pairs[selected[np.argsort(-estimates[selected], kind="stable")]]


def _meets_jaccard_threshold(
    left: np.ndarray, right: np.ndarray, similarity: Similarity
) -> bool:
    n_shared = np.count_nonzero(
        right.take(right.searchsorted(left), mode="clip") == left
    )
    return 100 * n_shared >= similarity.min_percent * (
        len(left) + len(right) - n_shared
    )
