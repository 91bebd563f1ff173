"""A batch byte-pair encoding (BPE) tokenizer loaded from a ``tokenizers`` library JSON file.

Two configurations are supported: byte-level BPE, which preserves the text, and BPE with an
end-of-word suffix, which lowercases it and drops whitespace. Token ids match the library's.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Sequence
from functools import cache
from itertools import count
from pathlib import Path
from typing import NamedTuple

import numpy as np

from duebook.llm.merges import MergeRanks
from duebook.llm.pretokens import (
    SPACE,
    WORD_END_PATTERN,
    LowerCaser,
    character_classes,
    pretoken_starts,
)
from duebook.llm.ragged import Ragged, lengths_to_offsets


class Pretokens(NamedTuple):
    """The pre-tokens of a batch of texts."""

    # One row per text, holding each pre-token's row index in ``tokens``.
    words: Ragged
    tokens: Ragged
    # Each pre-token's code point offset in the batch, and each code point's character class.
    starts: np.ndarray
    kinds: np.ndarray


class Tokenizer:
    """A BPE tokenizer that maps special tokens in the input to their ids but never adds any."""

    def __init__(self, config: dict) -> None:
        _require_supported(config)
        model = config["model"]
        vocab: dict[str, int] = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        self.word_ends = bool(suffix)
        self.special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }

        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        merges = [
            (vocab[left], vocab[right], vocab[left + right]) for left, right in pairs
        ]
        alphabet = _byte_alphabet()
        longest_first = sorted(self.special_ids, key=len, reverse=True)
        self._ranks = MergeRanks(np.array(merges, np.int64).reshape(-1, 3))
        self._byte_ids = np.array([vocab[symbol] for symbol in alphabet], np.uint32)
        self._last_byte_ids = np.array(
            [vocab[symbol + suffix] for symbol in alphabet], np.uint32
        )
        self._special = re.compile(
            "(" + ("|".join(map(re.escape, longest_first)) or "(?!)") + ")"
        )
        self._classes = character_classes()
        self._normalise = LowerCaser() if self.word_ends else str
        self._spellings = _spellings(vocab, self.special_ids, suffix)

    def encode(self, texts: Sequence[str]) -> Ragged:
        """Encode each text as a row of token ids."""
        words, tokens, _, _ = self.pretokenize(texts)
        ids = tokens.take(words.values)
        return Ragged(ids.values, ids.offsets[words.offsets])

    def decode(self, ids: Ragged) -> list[str]:
        """Decode each row to text, skipping unknown ids and replacing invalid UTF-8 with U+FFFD."""
        known_ids = ids.where(ids.values < self._spellings.n_rows)
        token_bytes = self._spellings.take(known_ids.values)
        rows = Ragged(
            token_bytes.values, token_bytes.offsets[known_ids.offsets]
        ).to_binary()
        return [row.decode("utf-8", "replace") for row in rows.to_pylist()]

    def pretokenize(self, texts: Sequence[str]) -> Pretokens:
        """Split texts into pre-tokens and apply BPE merges once per distinct pre-token."""
        segments, specials, first_segments = self._segments(texts)
        code_points = Ragged.of_code_points(segments)
        char_classes = self._classes[code_points.values]
        is_start = pretoken_starts(code_points, char_classes, self.word_ends)
        for idx in specials:
            is_start[code_points.offsets[idx] + 1 : code_points.offsets[idx + 1]] = (
                False
            )
        starts = np.flatnonzero(is_start[:-1])

        utf8_bytes = np.frombuffer("".join(segments).encode(), np.uint8)
        is_boundary = np.append((utf8_bytes & 0xC0) != 0x80, True)
        is_boundary[is_boundary.copy()] = is_start
        indices, distinct_pretokens = Ragged(
            utf8_bytes, np.flatnonzero(is_boundary)
        ).distinct()
        tokens = self._merge(Ragged.of_binary(distinct_pretokens))

        if specials:
            indices = indices.copy()
            special_positions = np.searchsorted(
                starts, code_points.offsets[list(specials)]
            )
            indices[special_positions] = tokens.n_rows + np.arange(len(specials))
            values = np.append(tokens.values, np.array(list(specials.values()), "<u4"))
            tokens = Ragged.of_lengths(
                values, np.append(tokens.lengths, [1] * len(specials))
            )
        if self.word_ends:
            non_space_mask = char_classes[starts] != SPACE
            indices = indices[non_space_mask]
            starts = starts[non_space_mask]
        words = Ragged(
            indices, np.searchsorted(starts, code_points.offsets[first_segments])
        )
        return Pretokens(words, tokens, starts, char_classes)

    def _segments(
        self, texts: Sequence[str]
    ) -> tuple[list[str], dict[int, int], np.ndarray]:
        """Split texts on special tokens and normalise the text between them.

        Returns the segments, the special token ids keyed by segment index, and the index of each
        text's first segment.
        """
        segments, specials, counts = [], {}, []
        for text in texts:
            parts = self._special.split(text)
            for idx in range(1, len(parts), 2):
                specials[len(segments) + idx] = self.special_ids[parts[idx]]
            parts[::2] = map(self._normalise, parts[::2])
            segments += parts
            counts.append(len(parts))
        return segments, specials, lengths_to_offsets(counts)

    def _merge(self, words: Ragged) -> Ragged:
        ids = self._byte_ids[words.values]
        last_indices = words.offsets[1:] - 1
        ids[last_indices] = self._last_byte_ids[words.values[last_indices]]
        return self._ranks.merge(Ragged(ids, words.offsets))


def vocabulary_file(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"name the folder that holds {name}, or set TOKENIZER_DIR")
    return os.path.join(folder, name)


@cache
def load_tokenizer(path: str) -> Tokenizer:
    """Load a tokenizer file. The file only needs to exist on the machine that submits the job."""
    return Tokenizer(json.loads(Path(path).read_text(encoding="utf-8")))


def _byte_alphabet() -> list[str]:
    """Map each byte to a character: itself if visible, else the next unused one from U+0100."""
    substitutes = map(chr, count(0x100))
    characters = map(chr, range(256))
    return [
        ch if ch.isprintable() and ch != " " else next(substitutes) for ch in characters
    ]


def _spellings(
    vocab: dict[str, int], special_ids: dict[str, int], suffix: str
) -> Ragged:
    """Build the id-to-bytes lookup table. The end-of-word suffix decodes to a space."""
    byte_decoder = {ord(symbol): byte for byte, symbol in enumerate(_byte_alphabet())}
    token_bytes = [b""] * (max([*vocab.values(), *special_ids.values()]) + 1)
    for token, token_id in vocab.items():
        if token not in special_ids:
            text = (
                token.removesuffix(suffix) + " "
                if suffix and token.endswith(suffix)
                else token
            )
            token_bytes[token_id] = text.translate(byte_decoder).encode("latin-1")
    for token, token_id in special_ids.items():
        token_bytes[token_id] = token.encode()
    return Ragged.of_bytes(token_bytes)


def _require_supported(config: dict) -> None:
    """Reject configs for which this module's token ids would differ from the library's."""
    model = config["model"]
    byte_level = {"type": "ByteLevel", "add_prefix_space": False}
    expected_steps = [byte_level | {"use_regex": True}]
    if model.get("end_of_word_suffix"):
        word_split = {
            "pattern": {"Regex": WORD_END_PATTERN},
            "behavior": "Removed",
            "invert": True,
        }
        expected_steps = [
            {"type": "NFC"},
            {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
            {"type": "Lowercase"},
            {"type": "Split"} | word_split,
            byte_level | {"use_regex": False},
        ]
    steps = []
    for section, steps_key in (
        ("normalizer", "normalizers"),
        ("pre_tokenizer", "pretokenizers"),
    ):
        if config.get(section):
            steps += config[section].get(steps_key, [config[section]])
    steps_match = len(steps) == len(expected_steps) and all(
        expected.items() <= ({"use_regex": True} | step).items()
        for expected, step in zip(expected_steps, steps)
    )
    unsupported = list(
        map(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges"))
    )
    for token in config["added_tokens"]:
        unsupported += [token["single_word"], token["lstrip"], token["rstrip"]]
        unsupported.append(token["normalized"] and config.get("normalizer"))
    if model.get("type", "BPE") != "BPE" or not steps_match or any(unsupported):
        raise ValueError(
            "only plain byte-level BPE and lower-cased BPE with word ends are read"
        )
