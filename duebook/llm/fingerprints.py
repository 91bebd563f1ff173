"""Document fingerprinting with locally consistent parsing.

A text's bytes are grouped into short phrases, which are grouped recursively up to a single root.
Deterministic coin tossing picks each phrase boundary from a few neighbouring symbols, and a phrase
is identified by a hash of its children. A passage therefore gets the same hashes wherever it
occurs, except for a few at either end on each level. No step requires a shuffle.

See Mehlhorn, Sundar and Uhrig, "Maintaining Dynamic Sequences under Equality Tests" (1997).
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from functools import cache
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duebook.llm.blocks import BLOCK_BYTES, block_slices, map_blocks, whole_text
from duebook.llm.hashing import GOLDEN_RATIO, mix64
from duebook.llm.ragged import Ragged

# Four rounds reduce 64-bit hashes to labels below 6, so a phrase has at most 12 children.
COIN_TOSS_ROUNDS = 4

# Shorter phrases also occur in unrelated texts, so they are excluded from fingerprints.
MIN_PHRASE_BYTES = 12

FINGERPRINT_SLOTS = 128
_ROOT_DIGITS, _SLOT_DIGITS = 16, 4
_NO_HASH = np.iinfo(np.uint64).max
_BYTE_HASHES = mix64(np.arange(256, dtype=np.uint64))

# Parsing uses dozens of bytes per input byte. This batch size keeps the working set in CPU cache.
_PARSE_BYTES = BLOCK_BYTES // 16


class Phrases(NamedTuple):
    """One parse level for a batch of texts: each phrase's hash, text index and byte range."""

    names: np.ndarray
    owners: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    def take(self, selection: np.ndarray) -> Phrases:
        return Phrases(*(column[selection] for column in self))


class _ParseLevel(NamedTuple):
    """The symbols of concatenated texts. Being contiguous, they need no text index or end offset.

    Symbol ``i`` starts at byte ``edges[i]``, and text ``j`` starts at symbol ``offsets[j]``.
    """

    names: np.ndarray
    edges: np.ndarray
    offsets: np.ndarray

    def borders(self) -> np.ndarray:
        """Return a text boundary mask, with an entry before each symbol and one after the last."""
        is_text_boundary = np.zeros(len(self.names) + 1, bool)
        is_text_boundary[self.offsets] = True
        return is_text_boundary

    def joined(self, bounds: np.ndarray, hashes: np.ndarray) -> _ParseLevel:
        """Return a level in which the symbols between consecutive bounds are merged into one."""
        return _ParseLevel(
            hashes, self.edges.take(bounds), np.searchsorted(bounds, self.offsets)
        )


def parse_phrases(texts: Sequence[bytes], min_bytes: int = 0) -> Iterator[Phrases]:
    """Yield the phrases of each parse level above the byte level.

    A text's root is on its last level; an empty text has no root. Phrases shorter than
    ``min_bytes`` are omitted unless they are roots.
    """
    rows = Ragged.of_bytes(texts)
    byte_offsets = np.arange(len(rows.values) + 1, dtype=np.int32)
    level = _ParseLevel(_BYTE_HASHES.take(rows.values), byte_offsets, rows.offsets)
    text_starts = byte_offsets[rows.offsets]
    is_active = rows.lengths > 0
    while is_active.any():
        level = _merge_into_phrases(_collapse_runs(level))
        counts = np.diff(level.offsets)
        should_emit = np.diff(level.edges) >= min_bytes
        should_emit[level.offsets[:-1][counts == 1]] = is_active[counts == 1]
        selected = np.flatnonzero(should_emit)
        row_ids = Ragged(selected, np.searchsorted(selected, level.offsets)).owners()
        starts, ends = (
            level.edges[idx] - text_starts[row_ids] for idx in (selected, selected + 1)
        )
        yield Phrases(level.names[selected], row_ids, starts, ends)
        is_active = counts > 1


def fingerprint(
    docs: DataFrame,
    columns: Mapping[str, str] | None = None,
    *,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return the ``keep`` columns and a fixed-length hex ``fingerprint`` of each ``text``.

    A fingerprint starts with the root hash, which identifies exact duplicates. It is followed by
    :data:`FINGERPRINT_SLOTS` slots, each derived from the minimum phrase hash assigned to it, for
    use by :func:`fingerprint_similarity`. An empty text has an all-zero fingerprint.

    ``columns`` overrides the default mapping of text columns to fingerprint columns. Duplicate
    texts within a block of rows are parsed only once.
    """
    columns = columns or {"text": "fingerprint"}

    def fingerprint_block(*texts: pa.Array) -> list:
        encoded = pa.concat_arrays(texts).cast(pa.large_binary()).dictionary_encode()
        distinct = encoded.dictionary.to_pylist()
        batches = (
            distinct[span]
            for span in block_slices(list(map(len, distinct)), _PARSE_BYTES)
        )
        fingerprints = pa.array(
            chain.from_iterable(map(_compute_fingerprints, batches))
        ).take(encoded.indices)
        n_rows = len(texts[0])
        return [
            fingerprints.slice(start, n_rows)
            for start in range(0, len(fingerprints), n_rows)
        ]

    inputs = list(map(whole_text, columns))
    output_schema = dict.fromkeys(columns.values(), "string")
    return map_blocks(docs, fingerprint_block, inputs, output_schema, keep)


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Estimate the Jaccard index of two texts' phrases from their fingerprints; 1 if equal."""
    last_start = _ROOT_DIGITS + 1 + (FINGERPRINT_SLOTS - 1) * _SLOT_DIGITS
    slot_starts = F.sequence(
        F.lit(_ROOT_DIGITS + 1), F.lit(last_start), F.lit(_SLOT_DIGITS)
    )

    def compare_used_slots(pair: Column) -> Column:
        def compare_slot(start: Column) -> Column:
            left_slot, right_slot = (
                F.substring(pair[side], start, _SLOT_DIGITS) for side in (0, 1)
            )
            return F.when(left_slot != right_slot, False).when(
                left_slot != F.lit(b"0" * _SLOT_DIGITS), True
            )

        return F.filter(F.transform(slot_starts, compare_slot), lambda x: x.isNotNull())

    def compute_match_ratio(slot_matches: Column) -> Column:
        return F.try_divide(
            F.size(F.array_remove(slot_matches, False)), F.size(slot_matches)
        )

    # Binary substrings need no scan. The single-element array ensures each step is evaluated once.
    pairs = F.array(F.array(left, right).cast("array<binary>"))
    match_ratios = F.transform(
        F.transform(pairs, compare_used_slots), compute_match_ratio
    )
    return F.when(left == right, 1.0).when(left != right, match_ratios[0])


def phrase_signatures(docs: DataFrame, min_bytes: int = 64) -> DataFrame:
    """Return one row per phrase of at least ``min_bytes`` bytes.

    The columns are ``doc_id``, ``name`` (the phrase hash), ``level``, ``start`` and ``end``.
    Offsets are in UTF-8 bytes. Group by ``name`` to find passages shared between documents.
    """

    def extract_phrases(doc_ids: pa.Array, texts: pa.Array) -> tuple:
        levels = parse_phrases(texts.cast(pa.large_binary()).to_pylist())
        empty = Phrases(np.empty(0, np.uint64), *np.empty((3, 0), np.int32))
        filtered = [
            empty,
            *(level.take(level.ends - level.starts >= min_bytes) for level in levels),
        ]
        level_numbers = np.repeat(
            np.arange(len(filtered)), [len(level.names) for level in filtered]
        )
        hashes, row_ids, starts, ends = map(np.concatenate, zip(*filtered))
        return doc_ids.take(row_ids), hashes.view(np.int64), level_numbers, starts, ends

    id_type = docs.select("doc_id").dtypes[0][1]
    output_schema = {
        "doc_id": id_type,
        "name": "bigint",
        "level": "int",
        "start": "int",
        "end": "int",
    }
    return map_blocks(
        docs,
        extract_phrases,
        [F.col("doc_id"), whole_text()],
        output_schema,
        (),
        _PARSE_BYTES,
    )


def _collapse_runs(level: _ParseLevel) -> _ParseLevel:
    """Collapse runs of equal symbols, since coin tossing requires adjacent symbols to differ."""
    is_boundary = level.borders()
    is_boundary[1:-1] |= level.names[1:] != level.names[:-1]
    if is_boundary.all():
        return level
    bounds = np.flatnonzero(is_boundary)
    hashes = level.names.take(bounds[:-1])
    run_lengths = np.diff(bounds)
    runs = np.flatnonzero(run_lengths > 1)
    hashes[runs] = mix64(hashes[runs] ^ run_lengths[runs].astype(np.uint64))
    return level.joined(bounds, hashes)


def _merge_into_phrases(level: _ParseLevel) -> _ParseLevel:
    """Start a phrase at each local maximum of the labels, avoiding single-symbol phrases."""
    is_text_boundary = level.borders()
    labels = level.names
    for _ in range(COIN_TOSS_ROUNDS):
        labels = _coin_toss_labels(labels, is_text_boundary[:-1])
    is_boundary = is_text_boundary.copy()
    is_local_max = (labels[1:-1] > labels[:-2]) & (labels[1:-1] > labels[2:])
    is_boundary[1:-2] |= is_local_max & ~is_text_boundary[:-3] & ~is_text_boundary[2:-1]
    bounds = np.flatnonzero(is_boundary)
    return level.joined(bounds, mix64(_polynomial_hashes(level.names, bounds[1:] - 1)))


def _polynomial_hashes(
    symbol_hashes: np.ndarray, last_indices: np.ndarray
) -> np.ndarray:
    """Compute a polynomial hash of each phrase's symbols from a single prefix sum."""
    size = len(symbol_hashes)
    cached_size = 2 * _PARSE_BYTES
    powers, inverses = (
        _cached_hash_powers(cached_size) if size <= cached_size else _hash_powers(size)
    )
    terms = symbol_hashes * inverses[:size]
    prefix_sums = np.cumsum(terms, out=terms).take(last_indices)
    return np.diff(prefix_sums, prepend=np.uint64(0)) * powers.take(last_indices)


def _hash_powers(count: int) -> list[np.ndarray]:
    """Return the first ``count`` powers of the hash base and of its inverse modulo 2 ** 64."""
    bases = (int(GOLDEN_RATIO), pow(int(GOLDEN_RATIO), -1, 1 << 64))
    return [np.cumprod(np.broadcast_to(np.uint64(base), count)) for base in bases]


@cache
def _cached_hash_powers(count: int) -> list[np.ndarray]:
    return _hash_powers(count)


def _coin_toss_labels(labels: np.ndarray, is_first: np.ndarray) -> np.ndarray:
    """Relabel each symbol by the lowest bit in which it differs from its predecessor.

    That bit is almost always in the low byte, so the other bytes are read only on a tie.
    """
    low_bytes = labels.astype(np.uint8, copy=False)
    diff_bits = low_bytes.copy()
    diff_bits[1:] ^= low_bytes[:-1]
    diff_bits[is_first] = 1
    new_labels = _lowest_bit_label(low_bytes, diff_bits)
    if len(ties := np.flatnonzero(diff_bits == 0)):
        new_labels[ties] = _lowest_bit_label(
            labels[ties], labels[ties] ^ labels[ties - 1]
        )
    return new_labels


def _lowest_bit_label(labels: np.ndarray, diff_bits: np.ndarray) -> np.ndarray:
    lowest_bit = diff_bits & -diff_bits
    return 2 * np.bitwise_count(lowest_bit - 1) + ((labels & lowest_bit) != 0).view(
        np.uint8
    )


def _compute_fingerprints(texts: Sequence[bytes]) -> list[str]:
    roots = np.zeros(len(texts), np.uint64)
    min_hashes = np.full(len(texts) * FINGERPRINT_SLOTS, _NO_HASH, np.uint64)
    for hashes, row_ids, _, _ in parse_phrases(texts, MIN_PHRASE_BYTES):
        # Levels are yielded bottom-up, so the last hash written for a text is its root.
        roots[row_ids] = hashes
        np.minimum.at(
            min_hashes,
            row_ids * FINGERPRINT_SLOTS + (hashes % FINGERPRINT_SLOTS).astype(np.int64),
            hashes,
        )
    slots = (
        np.where(min_hashes == _NO_HASH, 0, min_hashes % 0xFFFF + 1)
        .astype(">u2")
        .reshape(-1, FINGERPRINT_SLOTS)
    )
    return [
        f"{root:0{_ROOT_DIGITS}x}{row.tobytes().hex()}"
        for root, row in zip(roots, slots)
    ]
