"""Segmentation lattices for splitting words into the pieces of a subword vocabulary.

Pieces are byte strings, and every single byte is a piece, so any word can be segmented. Sums over
all paths are computed in log space, vectorised across the words of a block.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Mapping
from itertools import count, pairwise, starmap
from typing import NamedTuple

import numpy as np
import pandas as pd
import sentencepiece

from duebook.llm.ragged import Ragged

WORD_START = "▁"

# At byte positions reached by fewer words than this, a plain loop is faster than array operations.
FEW_WORDS = 16


class Edges(NamedTuple):
    """Piece matches, with start offsets into the concatenated bytes of all words."""

    starts: np.ndarray
    lengths: np.ndarray
    pieces: np.ndarray


class Vocabulary:
    """A trie of subword pieces. ``prior`` holds their weights normalised to probabilities."""

    def __init__(self, weights: Mapping[bytes, float]) -> None:
        min_weight = min(weights.values(), default=1.0)
        weights = {bytes([byte]): min_weight for byte in range(256)} | dict(weights)
        prefixes = sorted(
            {piece[:end] for piece in weights for end in range(1, len(piece) + 1)}
        )
        nodes = {prefix: node for node, prefix in enumerate(prefixes)} | {b"": -1}
        self.prior = np.array(list(weights.values())) / sum(weights.values())
        self._steps = pd.Index(
            [256 * nodes[prefix[:-1]] + prefix[-1] for prefix in prefixes]
        )
        self._pieces = np.full(len(prefixes), -1, np.int32)
        self._pieces[[nodes[piece] for piece in weights]] = np.arange(len(weights))

    def edges(self, words: Ragged) -> Edges:
        """Find all matching pieces at every position of every word, shortest first."""
        starts = np.arange(len(words.values), dtype=np.int32)
        ends = np.repeat(words.offsets[1:].astype(np.int32), words.lengths)
        nodes, matches = np.full(len(starts), -1), []
        for length in count(1):
            nodes = self._steps.get_indexer(
                256 * nodes + words.values[starts + length - 1]
            )
            terminal = np.flatnonzero((nodes >= 0) & (self._pieces[nodes] >= 0))
            lengths = np.full(len(terminal), length, np.int16)
            matches.append((starts[terminal], lengths, self._pieces[nodes[terminal]]))
            active = np.flatnonzero((nodes >= 0) & (starts + length < ends))
            if not len(active):
                return Edges(*map(np.concatenate, zip(*matches)))
            starts = starts[active]
            ends = ends[active]
            nodes = nodes[active]


def load_vocabulary(path: str) -> Vocabulary:
    """Load the pieces and scores of a SentencePiece model.

    A unigram model's scores are log probabilities. If all scores are integers, they are treated as
    merge ranks and converted to probabilities using Zipf's law.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    special_checks = (
        model.is_control,
        model.is_unknown,
        model.is_unused,
        model.is_byte,
    )
    ids = [
        id_
        for id_ in range(len(model))
        if not any(check(id_) for check in special_checks)
    ]
    scores = np.array(list(map(model.get_score, ids)))
    ranks = 1 + np.argsort(np.argsort(-scores, kind="stable"))
    raw_weights = (
        1 / ranks if np.array_equal(scores, scores.round()) else np.exp(scores)
    )
    weights: dict[bytes, float] = defaultdict(float)
    for id_, weight in zip(ids, raw_weights):
        weights[model.id_to_piece(id_).replace(WORD_START, " ").encode()] += weight
    return Vocabulary(weights)


class Lattice:
    """All segmentations of a batch of words, weighted by the pieces' natural-log ``scores``.

    A word of n bytes has n + 1 states, numbered consecutively across words. Edges with the same
    length and the same start position within their words are processed in one vectorised step.
    """

    def __init__(
        self, vocabulary: Vocabulary, scores: np.ndarray, words: Ragged
    ) -> None:
        starts, lengths, pieces = vocabulary.edges(words)
        tail_position = (
            int(np.sort(words.lengths)[-FEW_WORDS]) if words.n_rows >= FEW_WORDS else 0
        )
        positions = words.places().astype(
            np.min_scalar_type(words.lengths.max(initial=0))
        )[starts]
        order = np.argsort(positions, kind="stable")
        positions = positions[order]
        lengths = lengths[order]

        self._scores, self._pieces = scores, pieces[order]
        self._sources = (starts + words.owners()[starts])[order]
        self._targets = self._sources + lengths
        self._first_states = words.offsets + np.arange(words.n_rows + 1)
        n_batched = np.searchsorted(positions, tail_position)
        splits = (
            np.flatnonzero(
                np.diff(positions[:n_batched]) | np.diff(lengths[:n_batched])
            )
            + 1
        )
        self._steps = list(starmap(slice, pairwise([0, *splits, n_batched])))
        self._tail = slice(n_batched, None)

    def log_likelihoods(self) -> np.ndarray:
        """Return each word's log probability, marginalised over all segmentations."""
        return self._forward()[self._first_states[1:] - 1]

    def expected_uses(self, word_counts: np.ndarray) -> np.ndarray:
        """Compute expected piece counts by forward-backward, weighted by ``word_counts``."""
        forward = self._forward()
        final_states = self._first_states[1:] - 1
        backward = np.full(len(forward), -np.inf)
        backward[final_states] = np.log(word_counts) - forward[final_states]
        edges = targets, sources, scores = (
            self._targets,
            self._sources,
            self._scores[self._pieces],
        )
        _log_add_sequential(backward, *(column[self._tail][::-1] for column in edges))
        for step in reversed(self._steps):
            _log_add_vectorized(backward, *(column[step] for column in edges))
        edge_counts = np.exp(forward[sources] + scores + backward[targets])
        return np.bincount(self._pieces, edge_counts, len(self._scores))

    def _forward(self) -> np.ndarray:
        forward = np.full(self._first_states[-1], -np.inf)
        forward[self._first_states[:-1]] = 0.0
        edges = self._sources, self._targets, self._scores[self._pieces]
        for step in self._steps:
            _log_add_vectorized(forward, *(column[step] for column in edges))
        _log_add_sequential(forward, *(column[self._tail] for column in edges))
        return forward


def _log_add_vectorized(
    log_sums: np.ndarray, sources: np.ndarray, targets: np.ndarray, scores: np.ndarray
) -> None:
    log_sums[targets] = np.logaddexp(log_sums[targets], log_sums[sources] + scores)


def _log_add_sequential(
    log_sums: np.ndarray, sources: np.ndarray, targets: np.ndarray, scores: np.ndarray
) -> None:
    view = memoryview(log_sums)
    for source, target, score in zip(*map(memoryview, (sources, targets, scores))):
        current = view[target]
        incoming = view[source] + score
        view[target] = max(current, incoming) + math.log1p(
            math.exp(-abs(current - incoming))
        )
