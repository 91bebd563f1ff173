"""Ragged arrays: variable-length rows in one NumPy array, for vectorised text processing."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa


class Ragged(NamedTuple):
    """Row ``i`` is ``values[offsets[i]:offsets[i + 1]]``, and the rows cover all the values."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lengths(
        cls, values: np.ndarray, lengths: Sequence[int] | np.ndarray
    ) -> Ragged:
        return cls(values, lengths_to_offsets(lengths))

    @classmethod
    def of_matrix(cls, matrix: np.ndarray) -> Ragged:
        return cls(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])

    @classmethod
    def of_bytes(cls, rows: Sequence[bytes]) -> Ragged:
        return cls.of_lengths(
            np.frombuffer(b"".join(rows), np.uint8), list(map(len, rows))
        )

    @classmethod
    def of_code_points(cls, texts: Sequence[str]) -> Ragged:
        code_points = np.frombuffer("".join(texts).encode("utf-32-le"), "<u4")
        return cls.of_lengths(code_points, list(map(len, texts)))

    @classmethod
    def of_binary(cls, rows: pa.LargeBinaryArray) -> Ragged:
        if not len(rows):
            return cls.of_bytes([])
        _, offsets, data = rows.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(rows) + 1, 8 * rows.offset)
        return cls(
            np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]
        )

    @property
    def n_rows(self) -> int:
        return len(self.offsets) - 1

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def row(self, index: int) -> np.ndarray:
        return self.values[self.offsets[index] : self.offsets[index + 1]]

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(self.n_rows, dtype=np.int32), self.lengths)

    def places(self) -> np.ndarray:
        """Return the position of each value within its row."""
        return np.arange(len(self.values)) - np.repeat(self.offsets[:-1], self.lengths)

    def take(self, indices: np.ndarray) -> Ragged:
        lengths = self.lengths[indices]
        return Ragged.of_lengths(
            self.values[spans(self.offsets[indices], lengths)], lengths
        )

    def where(self, mask: np.ndarray) -> Ragged:
        """Filter the values by ``mask``, preserving the number of rows."""
        indices = np.flatnonzero(mask)
        return Ragged(self.values[indices], np.searchsorted(indices, self.offsets))

    def sums(self, terms: np.ndarray, dtype: type = np.int64) -> np.ndarray:
        """Return the per-row sums of ``terms``, which has one element per value."""
        totals = np.zeros(self.n_rows, dtype)
        nonempty_rows = np.flatnonzero(self.lengths)
        totals[nonempty_rows] = np.add.reduceat(
            terms, self.offsets[nonempty_rows], dtype=dtype
        )
        return totals

    def to_binary(self) -> pa.LargeBinaryArray:
        """Convert to an Arrow binary array holding each row's raw bytes."""
        buffers = map(pa.py_buffer, (self.offsets * self.values.itemsize, self.values))
        return pa.Array.from_buffers(pa.large_binary(), self.n_rows, [None, *buffers])

    def to_lists(self, items: pa.Array | None = None) -> pa.ListArray:
        """Convert to an Arrow list array, using ``items`` instead of the values if given."""
        items = pa.array(self.values) if items is None else items
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), items)

    def distinct(self) -> tuple[np.ndarray, pa.LargeBinaryArray]:
        """Dictionary-encode the rows, returning the indices and the distinct rows as bytes."""
        encoded = self.to_binary().dictionary_encode()
        return encoded.indices.to_numpy(), encoded.dictionary


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the cumulative sum of ``lengths`` with a leading zero."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the ranges given by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    indices = np.repeat(starts - offsets[:-1], lengths)
    indices += np.arange(offsets[-1])
    return indices


def split_words(texts: Sequence[bytes]) -> tuple[Ragged, pa.LargeBinaryArray]:
    """Split texts on ASCII whitespace, returning each text's word ids and the distinct words."""
    data = np.frombuffer(b" ".join([b"", *texts, b""]), np.uint8)
    in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
    starts, ends = boundaries[::2], boundaries[1::2]
    indices, words = Ragged.of_lengths(data[in_word], ends - starts).distinct()
    text_starts = lengths_to_offsets([len(text) + 1 for text in texts])
    return Ragged(indices, np.searchsorted(starts, text_starts)), words
