"""Pre-tokenization: split texts into the units within which byte-pair encoding may merge.

The two rules here produce the same splits as the regular expressions in the tokenizer files, but
are vectorised over a batch of texts.
"""

from __future__ import annotations

import re
import sys
import unicodedata
from itertools import chain

import numpy as np
from tokenizers import Regex, normalizers

from duebook.llm.ragged import Ragged

OTHER, LETTER, NUMBER, SPACE = range(4)

# Suffixes that form a single pre-token with a preceding apostrophe.
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

# Split pattern used by tokenizer files with end-of-word markers.
WORD_END_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

# There are no cased characters beyond the first two Unicode planes.
_CASED_LIMIT = 0x20000


def _unicode_characters(limit: int) -> str:
    return "".join(map(chr, chain(range(0xD800), range(0xE000, limit))))


def character_classes() -> np.ndarray:
    """Return each code point's character class, using the tokenizers library's Unicode version."""
    all_characters = _unicode_characters(sys.maxunicode + 1)
    classes = np.full(sys.maxunicode + 1, OTHER, np.uint8)
    for char_class, exclude_pattern in (
        (LETTER, r"\P{L}+"),
        (NUMBER, r"\P{N}+"),
        (SPACE, r"\S+"),
    ):
        members = normalizers.Replace(Regex(exclude_pattern), "").normalize_str(
            all_characters
        )
        classes[Ragged.of_code_points([members]).values] = char_class
    return classes


def pretoken_starts(texts: Ragged, classes: np.ndarray, word_ends: bool) -> np.ndarray:
    """Return a boolean mask marking each pre-token start and the end of the last text.

    A pre-token is a contraction or a run of one character class. With ``word_ends``, each digit is
    its own pre-token. Otherwise, the last whitespace character before a word is split from its run
    and, if it is a space, attached to the word.
    """
    code_points = texts.values
    size = len(texts.values)
    is_text_boundary = np.zeros(size + 1, bool)
    is_text_boundary[texts.offsets] = True
    starts = is_text_boundary.copy()
    starts[1:size] |= classes[1:] != classes[:-1]
    if word_ends:
        starts[:size] |= classes == NUMBER
    else:
        before_word = (
            (classes[:-1] == SPACE) & (classes[1:] != SPACE) & ~is_text_boundary[1:size]
        )
        starts[: len(before_word)] |= before_word
        starts[1:size] &= ~(before_word & (code_points[:-1] == ord(" ")))

    apostrophes = np.flatnonzero((code_points == ord("'")) & starts[:size])
    for suffix in CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[~is_text_boundary[matches + offset]]
            matches = matches[code_points[matches + offset] == ord(letter)]
        starts[matches + 1] = False
        starts[matches + 1 + len(suffix)] = True
    return starts


class LowerCaser:
    """Applies NFC normalisation and lowercasing exactly as the tokenizers library does.

    Python's ``str.lower`` is much faster, so it is used whenever the two give the same result.
    """

    def __init__(self) -> None:
        self._library = normalizers.Sequence(
            [normalizers.NFC(), normalizers.Lowercase()]
        )
        characters = _unicode_characters(_CASED_LIMIT)[1:]
        lowered = (
            normalizers.Lowercase().normalize_str("\0".join(characters)).split("\0")
        )
        mismatches = [
            ch for ch, expected in zip(characters, lowered) if ch.lower() != expected
        ]
        # Only Python lowercases a word-final capital sigma to the final sigma form.
        self._disputed = re.compile("[Σ" + "".join(mismatches) + "]")

    def __call__(self, text: str) -> str:
        if text.isascii() or (
            unicodedata.is_normalized("NFC", text) and not self._disputed.search(text)
        ):
            return text.lower()
        return self._library.normalize_str(text)
