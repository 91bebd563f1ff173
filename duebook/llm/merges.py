"""Byte-pair encoding (BPE) merges using contiguous rank arrays.

Each word is stored as its parts and the merge rank of each adjacent pair. Each step merges the
lowest-ranked pair and recomputes the ranks of the two neighbouring pairs. Words with the same
number of remaining parts are batched into a matrix and processed together.
"""

from __future__ import annotations

import heapq
from itertools import count

import numpy as np
import pandas as pd

from duebook.llm.ragged import Ragged, lengths_to_offsets

# Scanning is quadratic in word length, so words with more parts than this use a heap instead.
SHORT_WORD_PARTS = 256

NO_MERGE = np.iinfo(np.uint32).max


class MergeRanks:
    """A BPE merge table, built from rows of (left id, right id, merged id) in rank order."""

    def __init__(self, merges: np.ndarray) -> None:
        self._pairs = pd.Index(_pair_keys(merges[:, 0], merges[:, 1]))
        self._merged = merges[:, 2].astype(np.uint32)

    def merge(self, words: Ragged) -> Ragged:
        """Merge each word's ids until no merge applies, taking the leftmost pair on rank ties."""
        lengths = words.lengths
        results = self._merge_short(words)
        long_words = np.flatnonzero(lengths > SHORT_WORD_PARTS)
        rank_by_pair = (
            dict(zip(self._pairs.tolist(), count())) if len(long_words) else {}
        )
        for i in long_words:
            results.append(
                (np.array([i]), self._merge_long(words.row(i), rank_by_pair)[None, :])
            )

        token_counts = np.zeros(words.n_rows, np.int64)
        for word_indices, parts in results:
            token_counts[word_indices] = parts.shape[1]
        offsets = lengths_to_offsets(token_counts)
        tokens = np.empty(offsets[-1], "<u4")
        for word_indices, parts in results:
            tokens[offsets[word_indices, None] + np.arange(parts.shape[1])] = parts
        return Ragged(tokens, offsets)

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Look up each pair's rank. Missing pairs get index -1, which wraps to ``NO_MERGE``."""
        indices = self._pairs.get_indexer(_pair_keys(left, right).ravel())
        return indices.astype(np.uint32).reshape(left.shape)

    def _merge_short(self, words: Ragged) -> list[tuple[np.ndarray, np.ndarray]]:
        """Merge short words, returning batches of (word indices, matrix of final parts)."""
        lengths = words.lengths
        max_width = int(lengths.max(initial=1, where=lengths <= SHORT_WORD_PARTS))
        word_indices = np.empty(0, np.int64)
        parts = np.empty((0, max_width), np.uint32)
        ranks = np.empty((0, max_width - 1), np.uint32)
        results = []
        for width in range(max_width, 0, -1):
            new_indices = np.flatnonzero(lengths == width)
            new_parts = words.values[
                words.offsets[new_indices, None] + np.arange(width)
            ]
            word_indices = np.concatenate([word_indices, new_indices])
            parts = np.concatenate([parts, new_parts])
            if width == 1:
                break
            ranks = np.concatenate(
                [ranks, self._ranks(new_parts[:, :-1], new_parts[:, 1:])]
            )
            best_pos = ranks.argmin(axis=1)
            is_done = ranks[np.arange(len(word_indices)), best_pos] == NO_MERGE
            results.append((word_indices[is_done], parts[is_done]))
            active = np.flatnonzero(~is_done)
            word_indices = word_indices[active]
            parts, ranks = self._delete(
                parts.take(active, 0), ranks.take(active, 0), best_pos[active]
            )
        return [*results, (word_indices, parts)]

    def _delete(
        self, parts: np.ndarray, ranks: np.ndarray, boundaries: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge the pair at the given boundary in each word and update the adjacent ranks."""
        all_rows = np.arange(len(parts))
        parts[all_rows, boundaries + 1] = self._merged[ranks[all_rows, boundaries]]
        parts = _delete_per_row(parts, boundaries)
        ranks = _delete_per_row(ranks, boundaries)
        for adjacent in (boundaries - 1, boundaries):
            rows = np.flatnonzero((adjacent >= 0) & (adjacent < ranks.shape[1]))
            cols = adjacent[rows]
            ranks[rows, cols] = self._ranks(parts[rows, cols], parts[rows, cols + 1])
        return parts, ranks

    def _merge_long(self, word: np.ndarray, rank_by_pair: dict[int, int]) -> np.ndarray:
        parts, size = word.tolist(), len(word)
        ranks = [*self._ranks(word[:-1], word[1:]).tolist(), NO_MERGE]
        prev_pos = list(range(-1, size))
        next_pos = list(range(1, size + 1))
        heap = [(rank, pos) for pos, rank in enumerate(ranks) if rank != NO_MERGE]
        heapq.heapify(heap)
        while heap:
            rank, pos = heapq.heappop(heap)
            if ranks[pos] != rank:
                continue
            right = next_pos[pos]
            parts[pos], parts[right] = int(self._merged[rank]), None
            next_pos[pos], prev_pos[next_pos[right]] = next_pos[right], pos
            ranks[pos] = ranks[right] = NO_MERGE
            for left in (prev_pos[pos], pos):
                if left >= 0 and next_pos[left] < size:
                    ranks[left] = rank_by_pair.get(
                        parts[left] << 32 | parts[next_pos[left]], NO_MERGE
                    )
                    if ranks[left] != NO_MERGE:
                        heapq.heappush(heap, (ranks[left], left))
        return np.array([part for part in parts if part is not None], np.uint32)


def _pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.astype(np.int64) << 32 | right


def _delete_per_row(matrix: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """Remove the element at ``columns[i]`` from each row ``i``."""
    n_rows, n_cols = matrix.shape
    keep_mask = np.ones(matrix.size, bool)
    keep_mask[np.arange(n_rows) * n_cols + columns] = False
    return matrix.ravel()[keep_mask].reshape(n_rows, n_cols - 1)
