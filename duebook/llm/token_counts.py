"""Incremental token counting that avoids re-encoding whole documents after edits.

Each document is split into leaves at pre-token boundaries, and a segment tree sums their character
and token counts. The character sums locate the leaves affected by an edit. Only those leaves, plus
enough context to keep the outer boundaries stable, are re-encoded, and their ancestors are updated.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duebook.llm.blocks import map_blocks, whole_text
from duebook.llm.pretokens import SPACE
from duebook.llm.ragged import lengths_to_offsets
from duebook.llm.tokenizer import Tokenizer

LEAF_CHARS = 128

# A pre-token boundary depends on at most this many characters on either side.
_PRETOKEN_CONTEXT_CHARS = 4

CHARS, TOKENS = 0, 1

_COUNT_COLUMNS = {"n_tokens": "bigint", "tree": "binary"}


class Edit(NamedTuple):
    """An edit that replaces the code points in ``[start, end)`` with ``replacement``."""

    start: int
    end: int
    replacement: str


class SegmentTree:
    """Character and token counts per node. Row 1 is the root; row i sums rows 2i and 2i + 1."""

    def __init__(self, sums: np.ndarray) -> None:
        self.sums = sums

    @classmethod
    def of_leaves(cls, leaves: np.ndarray) -> SegmentTree:
        width = 1 << max(len(leaves) - 1, 0).bit_length()
        tree = cls(np.zeros((2 * width, 2), "<i4"))
        tree._write(0, width, leaves)
        return tree

    @classmethod
    def of_bytes(cls, data: bytes) -> SegmentTree:
        return cls(np.frombuffer(data, "<i4").reshape(-1, 2).copy())

    @property
    def width(self) -> int:
        return len(self.sums) // 2

    def total(self, measure: int) -> int:
        return self.sums.item(1, measure)

    def leaf_at(self, offset: int) -> tuple[int, int, int]:
        """Return the index, start and end of the leaf at or nearest to a character offset."""
        offset = max(min(offset, self.total(CHARS) - 1), 0)
        node, start, width = 1, 0, self.width
        while node < width:
            node *= 2
            if offset >= (middle := start + self.sums.item(node, CHARS)):
                node, start = node + 1, middle
        return node - width, start, start + self.sums.item(node, CHARS)

    def replace(self, first: int, stop: int, leaves: np.ndarray) -> None:
        """Replace the leaves in ``[first, stop)`` with ``leaves``.

        If the new leaves do not fit, adjacent ones are merged. If there are more than twice as many
        as fit, the tree is rebuilt instead, which reindexes only the leaves after this range.
        """
        capacity = stop - first
        if len(leaves) > 2 * capacity:
            old_leaves = self.sums[self.width :]
            trailing = old_leaves[stop:][old_leaves[stop:, CHARS] > 0]
            self.sums = self.of_leaves(
                np.concatenate([old_leaves[:first], leaves, trailing])
            ).sums
        elif len(leaves) > capacity:
            self._write(
                first,
                stop,
                np.add.reduceat(leaves, np.arange(capacity) * len(leaves) // capacity),
            )
        else:
            self._write(first, stop, leaves)

    def _write(self, first: int, stop: int, leaves: np.ndarray) -> None:
        sums = self.sums
        low = self.width + first
        high = self.width + stop
        sums[low:high] = 0
        sums[low : low + len(leaves)] = leaves
        while low > 1:
            low, high = low // 2, (high + 1) // 2
            sums[low:high] = (
                sums[2 * low : 2 * high : 2] + sums[2 * low + 1 : 2 * high : 2]
            )


@dataclass
class _EditRegion:
    """A leaf range ``[first, stop)``, its character range ``[start, end)`` and its edits."""

    first: int
    stop: int
    start: int
    end: int
    edits: list[Edit]


def count_tokens(
    docs_df: DataFrame,
    tokenizer: Tokenizer,
    *,
    keep: Sequence[str] = ("doc_id", "text"),
) -> DataFrame:
    """Return the ``keep`` columns plus ``n_tokens`` and the segment ``tree`` of each ``text``."""
    _require_offset_preserving(tokenizer)

    def count_batch(texts: pa.Array) -> tuple:
        trees = list(
            map(SegmentTree.of_leaves, _build_leaves(tokenizer, texts.to_pylist()))
        )
        return [tree.total(TOKENS) for tree in trees], [
            tree.sums.tobytes() for tree in trees
        ]

    return map_blocks(docs_df, count_batch, [whole_text()], _COUNT_COLUMNS, keep)


def with_edits(counts_df: DataFrame, edits_df: DataFrame) -> DataFrame:
    """Collect each document's edits into an ``edits`` array column.

    ``edits_df`` has ``doc_id``, ``start``, ``end`` and ``replacement``. Rows are deduplicated, and
    insertions at the same offset are ordered by replacement text.
    """
    edits_by_doc_df = edits_df.groupBy("doc_id").agg(
        F.sort_array(F.collect_set(F.struct(*Edit._fields))).alias("edits")
    )
    return counts_df.drop("edits").join(edits_by_doc_df, "doc_id", "left")


def apply_edits(
    counts_df: DataFrame, tokenizer: Tokenizer, *, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Apply each row's ``edits`` to its ``text`` and ``tree``. The result can be edited again.

    Returns the ``keep`` columns, ``text``, ``n_tokens``, ``tree`` and ``n_reencoded_chars``.
    ``edits`` is an array of :class:`Edit` whose offsets all refer to the original text. Offsets are
    clamped to the text, and when two edits overlap, the later starts where the earlier ends. An
    edit with a null offset is ignored, and a null replacement deletes the range. A row is fully
    re-encoded if its tree is missing or does not match the text length.
    """
    _require_offset_preserving(tokenizer)
    context = _PRETOKEN_CONTEXT_CHARS + max(map(len, tokenizer.special_ids), default=0)

    def edit_batch(
        texts: pa.Array, serialized_trees: pa.Array, edit_lists: pa.Array
    ) -> tuple:
        edited_texts = []
        trees = []
        dirty_regions = []
        region_texts = []
        rows = zip(
            texts.to_pylist(), serialized_trees.to_pylist(), edit_lists.to_pylist()
        )
        for row_idx, (text, tree_bytes, raw_edits) in enumerate(rows):
            edits = _sort_and_validate_edits(raw_edits or [], len(text))
            tree = SegmentTree.of_bytes(tree_bytes) if tree_bytes else None
            if tree and tree.total(CHARS) == len(text):
                regions = _find_edit_regions(tree, edits, context)
            else:
                tree = SegmentTree.of_leaves(np.zeros((1, 2)))
                regions = [_EditRegion(0, 1, 0, len(text), edits)]
            edited_texts.append(_splice_edits(text, 0, len(text), edits))
            trees.append(tree)
            for region in reversed(regions):
                dirty_regions.append((row_idx, region))
                region_texts.append(
                    _splice_edits(text, region.start, region.end, region.edits)
                )

        reencoded_chars = [0] * len(trees)
        for (row_idx, region), region_text, leaves in zip(
            dirty_regions, region_texts, _build_leaves(tokenizer, region_texts)
        ):
            trees[row_idx].replace(region.first, region.stop, leaves)
            reencoded_chars[row_idx] += len(region_text)
        token_counts = [tree.total(TOKENS) for tree in trees]
        return (
            edited_texts,
            token_counts,
            [tree.sums.tobytes() for tree in trees],
            reencoded_chars,
        )

    input_columns = [whole_text(), F.col("tree"), F.col("edits")]
    output_schema = {"text": "string", **_COUNT_COLUMNS, "n_reencoded_chars": "bigint"}
    return map_blocks(counts_df, edit_batch, input_columns, output_schema, keep)


def _require_offset_preserving(tokenizer: Tokenizer) -> None:
    if tokenizer.word_ends:
        raise ValueError(
            "edits need a tokenizer that leaves the places in a text as they are"
        )


def _build_leaves(tokenizer: Tokenizer, texts: Sequence[str]) -> list[np.ndarray]:
    """Return the character and token counts of each text's leaves.

    A leaf starts at a pre-token that is not preceded by whitespace. Encoding the two sides of such
    a boundary separately gives the same tokens as encoding them together.
    """
    words, tokens, starts, char_classes = tokenizer.pretokenize(texts)
    text_indices = words.owners()
    offsets = starts - lengths_to_offsets(list(map(len, texts)))[text_indices]
    split_indices = np.flatnonzero((offsets == 0) | (char_classes[starts - 1] != SPACE))
    buckets = offsets[split_indices] // LEAF_CHARS
    split_indices = split_indices[
        (offsets[split_indices] == 0) | (buckets != np.roll(buckets, 1))
    ]
    n_chars = np.diff(starts[split_indices], append=len(char_classes))
    leaves = np.column_stack(
        [n_chars, np.add.reduceat(tokens.lengths[words.values], split_indices)]
    )
    bounds = np.searchsorted(split_indices, words.offsets).tolist()
    return [leaves[first:stop] for first, stop in zip(bounds, bounds[1:])]


def _sort_and_validate_edits(
    raw_edits: list[dict | None], text_length: int
) -> list[Edit]:
    valid_edits = [
        edit for edit in raw_edits if edit and None not in (edit["start"], edit["end"])
    ]
    edits, last_end = [], 0
    for edit in sorted(valid_edits, key=lambda edit: (edit["start"], edit["end"])):
        start = min(max(edit["start"], last_end), text_length)
        last_end = min(max(edit["end"], start), text_length)
        edits.append(Edit(start, last_end, edit["replacement"] or ""))
    return edits


def _find_edit_regions(
    tree: SegmentTree, edits: list[Edit], context: int
) -> list[_EditRegion]:
    regions: list[_EditRegion] = []
    for edit in edits:
        first, start, _ = tree.leaf_at(edit.start - context)
        last, _, end = tree.leaf_at(edit.end + context)
        if not regions or first >= regions[-1].stop:
            regions.append(_EditRegion(first, first, start, start, []))
        regions[-1].stop, regions[-1].end = last + 1, end
        regions[-1].edits.append(edit)
    return regions


def _splice_edits(text: str, start: int, end: int, edits: list[Edit]) -> str:
    parts = []
    for edit in edits:
        parts += [text[start : edit.start], edit.replacement]
        start = edit.end
    return "".join([*parts, text[start:end]])
