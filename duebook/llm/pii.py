"""PII detection and redaction using anchor expansion.

A single Aho-Corasick pass finds every anchor in a text: at-signs, digits, URL schemes and
identifier keywords. Parsers run only at those anchors, so runtime is linear in the text length and
text without anchors costs just that one pass. No step requires a shuffle.
"""

from __future__ import annotations

import string
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duebook.llm import pii_parsers as parsers
from duebook.llm.blocks import map_blocks, named, whole_text
from duebook.llm.pii_parsers import Parser, Span

# Base kinds are identified by format alone; the others need context or fallback parsing.
BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (
    *BASE_KINDS,
    "mailbox",
    "ipv6",
    "url",
    "address",
    "tel",
    "iban",
    "account",
    "secret",
)

# Anchors that trigger each parser. Title-case and uppercase variants are matched too.
ANCHORS: Mapping[Parser, Iterable[str]] = {
    parsers.email: ["@"],
    parsers.ipv4: string.digits,
    parsers.card: string.digits,
    parsers.phone: ["+"],
    parsers.spelt_email: ["[at]", "(at)"],
    parsers.ipv6: [":"],
    parsers.personal_url: [
        "http://",
        "https://",
        "ftp://",
        "ssh://",
        "postgresql://",
        "mysql://",
    ],
    parsers.street_address: [
        " street",
        " avenue",
        " road",
        " boulevard",
        " lane",
        " drive",
    ],
    parsers.street_then_name: [
        "rue",
        "avenue",
        "boulevard",
        "chemin",
        "calle",
        "avenida",
        "paseo",
    ],
    parsers.street_then_house: ["straße", "strasse", "str.", "gasse", "allee"],
    parsers.labelled_phone: [
        "tel",
        "tel.",
        "telephone",
        "phone",
        "mobile",
        "fax",
        "телефон",
    ],
    parsers.iban: string.digits,
    parsers.account: ["account", "acct", "passport", "ssn", "паспорт", "счёт", "счет"],
    parsers.secret: [
        "password",
        "passwd",
        "secret",
        "token",
        "_key",
        "-key",
        "apikey",
        "apiKey",
    ],
    parsers.bearer_token: ["bearer "],
    parsers.issued_token: list(parsers.TOKEN_PATTERNS),
    parsers.private_key: ["-----BEGIN "],
}

SPANS_TYPE = "array<struct<kind: string, start: bigint, end: bigint>>"


class PiiScanner:
    """Finds the anchors in a text and dispatches each to its parsers."""

    def __init__(self) -> None:
        self._parsers = list(ANCHORS)
        parser_ids_by_anchor = defaultdict(list)
        for parser_id, anchors in enumerate(ANCHORS.values()):
            for anchor in anchors:
                for variant in {anchor, anchor.title(), anchor.upper()}:
                    parser_ids_by_anchor[variant].append(parser_id)
        self._automaton = ahocorasick.Automaton()
        for anchor, parser_ids in parser_ids_by_anchor.items():
            self._automaton.add_word(anchor, (len(anchor), parser_ids))
        self._automaton.make_automaton()

    def spans(self, text: str) -> list[Span]:
        """Return the PII spans in ``text``, sorted by start offset, then :data:`KINDS` order."""
        cursors = [0] * len(self._parsers)
        unique_spans = set()
        for last_index, (length, parser_ids) in self._automaton.iter(text):
            start = last_index + 1 - length
            end = last_index + 1
            for parser_id in parser_ids:
                if end > cursors[parser_id]:
                    parse = self._parsers[parser_id]
                    cursors[parser_id], spans = parse(
                        text, start, end, cursors[parser_id]
                    )
                    unique_spans.update(spans)
        return sorted(
            unique_spans,
            key=lambda span: (span.start, KINDS.index(span.kind), span.end),
        )


def find_pii(docs: DataFrame, *, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Return the ``keep`` columns and each ``text``'s PII ``spans`` (kind, start, exclusive end).

    Offsets are in code points. For each of :data:`BASE_KINDS`, spans of that kind never overlap:
    the leftmost match takes precedence. Spans of different kinds may overlap. An empty text has
    no spans.
    """

    def scan_batch(texts: pa.Array) -> tuple:
        return (list(map(PiiScanner().spans, texts.to_pylist())),)

    return map_blocks(docs, scan_batch, [whole_text()], {"spans": SPANS_TYPE}, keep)


def redact(docs: DataFrame, kinds: Sequence[str] = KINDS) -> DataFrame:
    """Replace each span of ``kinds`` in ``text`` with ``[KIND]``, preserving all rows and columns.

    Overlapping spans are merged and labelled with the first span's kind. Null text stays null.
    """

    def redact_batch(texts: pa.Array) -> tuple:
        scanner = PiiScanner()
        raw_texts = texts.to_pylist()
        return (
            [
                text and _redact_spans(text, scanner.spans(text), kinds)
                for text in raw_texts
            ],
        )

    text_col = F.when(F.col("text").isNotNull(), whole_text())
    redacted = map_blocks(
        docs, redact_batch, [text_col], {"text": "string"}, docs.columns
    )
    return redacted.select(*map(named, docs.columns))


def _redact_spans(text: str, spans: list[Span], kinds: Sequence[str]) -> str:
    parts, cursor = [], 0
    for kind, start, end in spans:
        if kind in kinds:
            if start >= cursor:
                parts += [text[cursor:start], f"[{kind.upper()}]"]
            cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
