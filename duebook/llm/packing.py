"""Best-fit bin packing of documents into training sequences, with large pieces paired first.

Pieces of equal length are interchangeable, so packing is planned on a length histogram, which has
at most ``capacity`` entries regardless of corpus size. The plan is identical to packing all pieces
on a single machine. Each piece is then mapped to a slot by its global position in length order, so
even a length shared by a third of the pieces causes no skew.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duebook.llm.blocks import map_blocks, named, whole_text
from duebook.llm.bpe import ID_BYTES
from duebook.llm.ragged import Ragged, lengths_to_offsets, spans
from duebook.llm.tokenizer import Tokenizer
from duebook.operators.ordering import with_position
from duebook.sources.folders import scratch_table


class Slots(NamedTuple):
    """Slots for ``per_sequence`` equal-length pieces, from ``offset``, in consecutive sequences."""

    length: int
    first_sequence: int
    n_sequences: int
    per_sequence: int
    offset: int


def split_into_pieces(
    docs_df: DataFrame, tokenizer: Tokenizer, capacity: int, eos_id: int
) -> DataFrame:
    """Encode each ``text``, append ``eos_id``, and split it only if it exceeds ``capacity``.

    Returns ``doc_id``, ``piece`` (zero-based), ``start``, ``length`` and packed ``ids``. All but a
    document's last piece have ``capacity`` tokens. An empty text yields one piece containing only
    ``eos_id``.
    """

    def encode_and_split(texts: pa.Array) -> tuple:
        ids = tokenizer.encode(texts.to_pylist())
        with_eos = Ragged.of_lengths(
            np.insert(ids.values, ids.offsets[1:], eos_id), ids.lengths + 1
        )
        n_pieces = -(-with_eos.lengths // capacity)
        piece_indices = Ragged.of_lengths(
            spans(np.zeros_like(n_pieces), n_pieces), n_pieces
        )
        starts = (
            np.repeat(with_eos.offsets[:-1], n_pieces) + piece_indices.values * capacity
        )
        pieces = Ragged(with_eos.values, np.append(starts, len(with_eos.values)))
        return (piece_indices.to_lists(pieces.to_binary()),)

    output_schema = {"pieces": "array<binary>"}
    encoded_df = map_blocks(
        docs_df, encode_and_split, [whole_text()], output_schema, ["doc_id"]
    )
    return encoded_df.select(
        "doc_id", F.posexplode("pieces").alias("piece", "ids")
    ).select(
        "doc_id",
        "piece",
        (F.col("piece").cast("bigint") * capacity).alias("start"),
        (F.length("ids") / ID_BYTES).cast("bigint").alias("length"),
        "ids",
    )


def pack_pieces(pieces_df: DataFrame, capacity: int) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` within it, zero-based with no gaps.

    ``pieces_df`` must have ``doc_id``, ``piece`` and a ``length`` from 1 to ``capacity``; any other
    length raises ``ValueError``. Length ties are broken by ``doc_id`` and ``piece``, and duplicate
    rows get separate slots. All other columns are carried through the sort, so drop ``ids`` first
    if only the layout is needed.
    """
    sort_cols = ["length", "doc_id", "piece"]
    passthrough_cols = [
        name
        for name in pieces_df.columns
        if name.lower() not in ("sequence_id", "offset")
    ]
    aliases = {
        name: f"_{i}"
        for i, name in enumerate(passthrough_cols)
        if name not in sort_cols
    }
    renamed_df = pieces_df.select(
        *(named(name).alias(aliases.get(name, name)) for name in passthrough_cols)
    )
    with scratch_table(renamed_df, "pieces") as staged_df:
        valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
        histogram = dict(staged_df.groupBy(valid_length).count().collect())
        if None in histogram:
            raise ValueError(
                f"{histogram[None]} pieces have no length from 1 to {capacity}"
            )
        positioned_df = with_position(staged_df, sort_cols)

    plan = np.array(sorted(plan_slots(histogram, capacity)), np.int64)
    plan = plan.reshape(-1, len(Slots._fields))
    first_positions = 1 + lengths_to_offsets(
        Slots(*plan.T).n_sequences * Slots(*plan.T).per_sequence
    )

    def assign_slots(positions: pa.Array) -> tuple:
        indices = np.searchsorted(first_positions, positions.to_numpy(), "right") - 1
        slots = Slots(*plan[indices].T)
        sequence, slot = divmod(
            positions.to_numpy() - first_positions[indices], slots.per_sequence
        )
        return slots.first_sequence + sequence, slots.offset + slot * slots.length

    output_schema = {"sequence_id": "bigint", "offset": "bigint"}
    packed_df = map_blocks(
        positioned_df,
        assign_slots,
        [F.col("position")],
        output_schema,
        renamed_df.columns,
    )
    return packed_df.toDF(*passthrough_cols, *output_schema)


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its packed ``ids`` and their source ``pieces``.

    A sequence has at most ``capacity`` pieces, which bounds the size of each group.
    """
    pieces = F.sort_array(
        F.collect_list(F.struct("offset", "length", "doc_id", "piece"))
    )
    ids = F.expr("listagg(ids) WITHIN GROUP (ORDER BY offset)")
    return packed_df.groupBy("sequence_id").agg(
        ids.alias("ids"), pieces.alias("pieces")
    )


def plan_slots(histogram: Mapping[int, int], capacity: int) -> list[Slots]:
    """Allocate slots for all pieces in ``histogram``, which maps length to piece count.

    At most two pieces longer than a third of the capacity fit in one sequence. These are paired
    greedily: the longest remaining piece with the longest that fits alongside it. The rest are
    packed using best-fit decreasing.

    Sequences with the same layout are run-length encoded. Each length adds at most a few runs, and
    filling free space with one length at least halves it, so the plan size is
    ``O(capacity * log(capacity))`` regardless of the counts.
    """
    sequences = _OpenSequences(capacity)
    remaining = {length: count for length, count in histogram.items() if count}
    large_lengths = sorted(length for length in remaining if 3 * length > capacity)
    while large_lengths:
        longest = large_lengths[-1]
        n_candidates = bisect_right(
            large_lengths,
            capacity - longest,
            hi=len(large_lengths) - (remaining[longest] == 1),
        )
        layout = (
            [longest, large_lengths[n_candidates - 1]] if n_candidates else [longest]
        )
        n_sequences = min(
            remaining[length] // layout.count(length) for length in layout
        )
        sequences.open(n_sequences, layout)
        for length in layout:
            remaining[length] -= n_sequences
            if not remaining[length]:
                del large_lengths[bisect_left(large_lengths, length)]
    for length in sorted(remaining, reverse=True):
        sequences.best_fit(length, remaining[length])
    return sequences.slots


class _OpenSequences:
    """Open sequences, stored as (free space, first sequence, count) runs sorted by free space."""

    def __init__(self, capacity: int) -> None:
        self.slots: list[Slots] = []
        self._capacity = capacity
        self._opened = 0
        self._runs: list[tuple[int, int, int]] = []

    def open(self, count: int, lengths: list[int]) -> None:
        """Open ``count`` sequences, each holding one piece per entry in ``lengths``."""
        for i, length in enumerate(lengths):
            self.slots.append(Slots(length, self._opened, count, 1, sum(lengths[:i])))
        self._add_run(self._capacity - sum(lengths), self._opened, count)
        self._opened += count

    def best_fit(self, length: int, n_pieces: int) -> None:
        while n_pieces:
            run_index = bisect_left(self._runs, (length,))
            if run_index == len(self._runs):
                self.open(-(-n_pieces // (self._capacity // length)), [])
            free_space, first_sequence, count = self._runs.pop(run_index)
            per_sequence = min(free_space // length, n_pieces)
            n_used = min(count, n_pieces // per_sequence)
            self.slots.append(
                Slots(
                    length,
                    first_sequence,
                    n_used,
                    per_sequence,
                    self._capacity - free_space,
                )
            )
            self._add_run(free_space - per_sequence * length, first_sequence, n_used)
            self._add_run(free_space, first_sequence + n_used, count - n_used)
            n_pieces -= n_used * per_sequence

    def _add_run(self, free_space: int, first_sequence: int, count: int) -> None:
        if free_space and count:
            insort(self._runs, (free_space, first_sequence, count))
