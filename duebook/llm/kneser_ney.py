"""Character-level interpolated Kneser-Ney language models, stored in sorted arrays of hashes."""

from __future__ import annotations

import sys
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from duebook.llm.hashing import GOLDEN_RATIO, mix64
from duebook.llm.ragged import Ragged

# Start-of-text padding. It cannot occur within a text because whitespace is collapsed.
PADDING = "\n"

# The discount is estimated from the counts and clipped to this range in case they are sparse.
DISCOUNT_LIMITS = (0.1, 0.9)


class SortedHashMap(NamedTuple):
    """A map from hashes to floats that uses binary search for lookups."""

    keys: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, parts: Sequence[tuple[np.ndarray, np.ndarray]]) -> SortedHashMap:
        keys, values = map(np.concatenate, zip(*parts))
        order = np.argsort(keys)
        return cls(keys[order], values[order].astype(np.float32))

    def get(self, keys: np.ndarray, default: float) -> np.ndarray:
        if not len(self.keys):
            return np.full(len(keys), default)
        indices = np.searchsorted(self.keys, keys).clip(max=len(self.keys) - 1)
        return np.where(self.keys[indices] == keys, self.values[indices], default)


class CharacterModel(NamedTuple):
    """A character n-gram model with interpolated Kneser-Ney smoothing.

    P(c | h) = discounted(hc) + backoff(h) * P(c | h without its first character).
    """

    discounted: SortedHashMap
    backoff: SortedHashMap

    @classmethod
    def estimate(cls, ngrams: np.ndarray, counts: np.ndarray) -> CharacterModel:
        """Fit a model to distinct highest-order n-grams, one per row, and their counts.

        Lower-order n-grams use continuation counts: the number of distinct preceding characters.
        """
        discounted, backoff = [], []
        while ngrams.shape[1]:
            n1, n2 = np.sum(counts == 1), np.sum(counts == 2)
            discount = np.clip(n1 / max(n1 + 2 * n2, 1), *DISCOUNT_LIMITS)
            contexts, context_idx = np.unique(
                _hash_ngrams(ngrams[:, :-1]), return_inverse=True
            )
            totals = np.bincount(context_idx, counts)
            discounted.append(
                (_hash_ngrams(ngrams), (counts - discount) / totals[context_idx])
            )
            backoff.append((contexts, discount * np.bincount(context_idx) / totals))
            suffixes = _hash_ngrams(ngrams[:, 1:])
            _, first_idx, counts = np.unique(
                suffixes, return_index=True, return_counts=True
            )
            ngrams = ngrams[first_idx, 1:]
        return cls(SortedHashMap.of(discounted), SortedHashMap.of(backoff))

    def bits(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the surprisal, in bits, of each n-gram's last character given its context."""
        probability = np.full(len(ngrams), 1 / (sys.maxunicode + 1))
        for start in reversed(range(ngrams.shape[1])):
            probability *= self.backoff.get(_hash_ngrams(ngrams[:, start:-1]), 1.0)
            probability += self.discounted.get(_hash_ngrams(ngrams[:, start:]), 0.0)
        return -np.log2(probability)


def character_ngrams(texts: Sequence[str], order: int) -> tuple[Ragged, np.ndarray]:
    """Return the index of the n-gram ending at each character, per text, and the distinct n-grams.

    Texts are lowercased, each word is followed by one space, and ASCII digits are normalized to 0.
    """
    padding = PADDING * (order - 1)
    normalized = [padding + " ".join(text.lower().split()) + " " for text in texts]
    padded = Ragged.of_code_points(normalized)
    is_digit = (padded.values >= ord("0")) & (padded.values <= ord("9"))
    code_points = np.where(is_digit, ord("0"), padded.values)
    ends = np.flatnonzero(code_points != ord(PADDING))
    hashes = code_points.astype(np.uint64)
    for _ in range(order - 1):
        hashes[1:] = hashes[:-1] * GOLDEN_RATIO + code_points[1:]
    encoded = pa.array(hashes[ends]).dictionary_encode()
    indices = encoded.indices.to_numpy()
    representative_ends = np.empty(len(encoded.dictionary), np.int64)
    representative_ends[indices] = ends
    ngrams = code_points[representative_ends[:, None] + np.arange(1 - order, 1)]
    return Ragged.of_lengths(indices, padded.lengths - len(padding)), ngrams


def _hash_ngrams(ngrams: np.ndarray) -> np.ndarray:
    hashes = np.full(len(ngrams), GOLDEN_RATIO)
    for characters in ngrams.T:
        hashes = mix64(hashes ^ characters)
    return hashes
