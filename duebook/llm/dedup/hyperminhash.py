"""Vectorized HyperMinHash sketches of word shingles for a batch of texts.

Shingle hashes are partitioned into buckets, and each bucket stores its minimum as a compact
floating-point number: a leading-zero count and a few mantissa bits. Two bytes per bucket suffice
for sets of any size. See Yu and Weber, "HyperMinHash: MinHash in LogLog Space" (2020).
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from duebook.llm.hashing import GOLDEN_RATIO, hash_each, mix64
from duebook.llm.ragged import Ragged, split_words

BUCKETS = 256
MANTISSA_BITS = 10

# Number of hash bits used for ordering within a bucket. They fit in a double without rounding.
_VALUE_BITS = 52
_NO_VALUE = 1 << _VALUE_BITS

# Densification probe order: for each bucket, a fixed random permutation of all buckets.
_DONOR_BUCKETS = np.argsort(
    mix64(np.arange(BUCKETS**2, dtype=np.uint64)).reshape(BUCKETS, BUCKETS)
)
_DONOR_BUCKETS = _DONOR_BUCKETS.astype(np.uint8)


def shingle_sets(texts: Sequence[bytes], shingle_size: int) -> Ragged:
    """Return the sorted, distinct word shingle hashes of each text, after ASCII lowercasing.

    A text with fewer than ``shingle_size`` words yields a single shingle, or none if it has no
    words.
    """
    words, vocabulary = split_words([text.lower() for text in texts])
    word_hashes = hash_each(vocabulary.to_pylist())[words.values]
    row_ids = words.owners()
    hashes = word_hashes.copy()
    for shift in range(1, shingle_size):
        hashes *= GOLDEN_RATIO
        hashes[:-shift] += word_hashes[shift:] * (row_ids[shift:] == row_ids[:-shift])
    hashes = mix64(hashes)

    counts = np.maximum(words.lengths - shingle_size + 1, words.lengths > 0)
    rows = [
        np.sort(hashes[start : start + count])
        for start, count in zip(words.offsets, counts)
    ]
    shingles = Ragged.of_lengths(np.concatenate(rows), counts)
    is_first = np.ones(len(shingles.values) + 1, bool)
    is_first[1:-1] = shingles.values[1:] != shingles.values[:-1]
    is_first[shingles.offsets] = True
    return shingles.where(is_first[:-1])


def compute_registers(sets: Ragged) -> np.ndarray:
    """Return one row of registers per set: leading zeros plus one, then mantissa; 0 if empty."""
    min_hashes = np.full(sets.n_rows * BUCKETS, _NO_VALUE, np.uint64)
    buckets = sets.owners() * BUCKETS + (sets.values % BUCKETS).astype(np.int64)
    np.minimum.at(min_hashes, buckets, sets.values >> (64 - _VALUE_BITS) | 1)
    fraction, exponent = np.frexp(min_hashes.astype(np.float64))
    mantissa = ((2 * fraction - 1) * (1 << MANTISSA_BITS)).astype(np.int32)
    registers = (_VALUE_BITS + 1 - exponent) << MANTISSA_BITS | mantissa
    return registers.astype("<u2").reshape(-1, BUCKETS)


def band_rows(threshold: float, max_miss_rate: float) -> int:
    """Return the largest LSH band size with an acceptable false negative rate at ``threshold``."""

    def miss_rate(rows: int) -> float:
        return (1 - threshold**rows) ** (BUCKETS // rows)

    return max(
        (rows for rows in range(1, BUCKETS + 1) if miss_rate(rows) <= max_miss_rate),
        default=1,
    )


def band_keys(registers: np.ndarray, band_size: int) -> np.ndarray:
    """Return one hash per LSH band of ``band_size`` registers in each sketch."""
    n_bands = BUCKETS // band_size
    bands = _densify(registers)[:, : n_bands * band_size].reshape(
        -1, n_bands, band_size
    )
    keys = mix64(np.arange(n_bands, dtype=np.uint64))
    for row in range(band_size):
        keys = mix64(keys ^ bands[:, :, row])
    return keys.view(np.int64)


def estimate_similarity(
    left: np.ndarray, right: np.ndarray, left_sizes: np.ndarray, right_sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the Jaccard estimate and number of buckets used for each pair of non-empty sets.

    The estimate is the fraction of matching registers, corrected for the random collisions caused
    by short mantissas.
    """
    n_used = np.count_nonzero(left | right, axis=1)
    n_matches = n_used - np.count_nonzero(left != right, axis=1)
    collisions = expected_collisions(left_sizes, right_sizes)
    return np.clip((n_matches - collisions) / (n_used - collisions), 0, 1), n_used


def expected_collisions(left_sizes: np.ndarray, right_sizes: np.ndarray) -> np.ndarray:
    """Return the expected number of register collisions between disjoint sets of these sizes.

    A bucket's minimum is approximately exponentially distributed, with rate equal to the set size
    per bucket. Two minima collide if they fall in the same mantissa step, whose width is constant
    within an octave (the interval between consecutive powers of two).
    """
    left_rate = left_sizes[:, None] / BUCKETS
    right_rate = right_sizes[:, None] / BUCKETS
    octaves = 0.5 ** np.arange(
        1, 6 + np.log2(1 + (left_rate + right_rate).max(initial=0))
    )
    tail_probs = np.exp(-(left_rate + right_rate) * octaves)
    densities = (
        left_rate * right_rate / (left_rate + right_rate) * (tail_probs - tail_probs**2)
    )
    return BUCKETS * (densities * octaves).sum(axis=1) / (1 << MANTISSA_BITS)


def _densify(registers: np.ndarray) -> np.ndarray:
    """Fill the empty buckets of small sets, which would otherwise produce spurious matches."""
    densified = registers.copy()
    row_ids, buckets = np.nonzero(
        (registers == 0) & registers.any(axis=1, keepdims=True)
    )
    for attempt in range(BUCKETS):
        if not len(row_ids):
            break
        donor_values = registers[row_ids, _DONOR_BUCKETS[buckets, attempt]]
        densified[row_ids, buckets] = donor_values
        still_empty = np.flatnonzero(donor_values == 0)
        row_ids = row_ids[still_empty]
        buckets = buckets[still_empty]
    return densified
