import hashlib
import json
import random
import struct
from functools import cache
from pathlib import Path

import numpy as np
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from duebook.llm import bpe
from duebook.llm.merges import SHORT_WORD_PARTS
from duebook.llm.queries import BYTE_VOCABULARY, WORD_VOCABULARY, bpe_round_trip
from duebook.llm.ragged import Ragged
from duebook.llm.tokenizer import Tokenizer, load_tokenizer, vocabulary_file
from tests.llm.support import (
    collect_by_doc_id,
    corpus,
    make_document,
    add_conflicting_columns,
)
from tests.support import get_physical_plan

FRAGMENTS = [
    *[
        "'",
        "s",
        "t",
        "re",
        "ll",
        "'S",
        "a",
        "É",
        "Σ",
        "İ",
        "e\u0301",
        "漢",
        "😀",
        "1",
        "²",
        "!",
    ],
    *[" ", "  ", "\n", "\xa0", "\u0085", "\x1c", "\0"],
    *["<|endoftext|>", "<|startoftext|>", "<|ENDOFTEXT|>"],
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=12).map(
    "".join
)

parametrize_vocabularies = pytest.mark.parametrize(
    "name", [BYTE_VOCABULARY, WORD_VOCABULARY]
)


@cache
def library(name):
    return tokenizers.Tokenizer.from_file(vocabulary_file(name))


def assert_same_ids(name, texts):
    ids = load_tokenizer(vocabulary_file(name)).encode(texts)
    expected = [
        library(name).encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert [ids.row(index).tolist() for index in range(len(texts))] == expected


@parametrize_vocabularies
@settings(deadline=None, database=None, derandomize=True)
@given(st.lists(TEXTS, min_size=1, max_size=20))
def test_encode_matches_tokenizers_library(name, texts):
    assert_same_ids(name, texts)


@parametrize_vocabularies
def test_encodes_words_around_short_word_threshold(name):
    rng = random.Random(1)
    lengths = [*range(SHORT_WORD_PARTS - 2, SHORT_WORD_PARTS + 3), 5_000]
    words = ["".join(rng.choices("etaoin", k=length)) for length in lengths]
    assert_same_ids(
        name, [*words, *("a" * length for length in lengths), "\n" * 999, "漢字" * 300]
    )


@settings(deadline=None, database=None, derandomize=True)
@given(st.lists(st.integers(0, 300) | st.integers(50_200, 50_300)))
def test_decode_matches_tokenizers_library(byte_tokenizer, byte_library, ids):
    rows = Ragged.of_lengths(np.array(ids, np.uint32), [len(ids)])
    assert byte_tokenizer.decode(rows) == [
        byte_library.decode(ids, skip_special_tokens=False)
    ]


def test_rejects_unsupported_tokenizer_config():
    config = json.loads(
        Path(vocabulary_file(BYTE_VOCABULARY)).read_text(encoding="utf-8")
    )
    with pytest.raises(ValueError, match="only plain"):
        Tokenizer(config | {"normalizer": {"type": "NFKC"}})


def test_corpus_round_trip(spark, mixed_dir, mixed_rows, byte_library):
    result = collect_by_doc_id(bpe_round_trip(spark, mixed_dir))
    assert len(result) == len(mixed_rows)
    for row in mixed_rows:
        text = row["text"] or ""
        ids = byte_library.encode(text, add_special_tokens=False).ids
        payloads = struct.pack(f"<{len(ids)}I", *ids), text.encode()
        digests = [hashlib.sha256(payload).hexdigest() for payload in payloads]
        assert tuple(result[row["doc_id"]]) == (row["doc_id"], len(ids), *digests)


def test_round_trip_handles_duplicates_nulls_and_conflicting_columns(
    spark, byte_tokenizer
):
    rows = [
        make_document(1, "Hello world"),
        make_document(1, "Hello world"),
        make_document(None, None),
    ]
    docs = add_conflicting_columns(corpus(spark, rows), "IDS", "n_tokens")
    encoded = bpe.encode(docs, byte_tokenizer, keep=["doc_id", "a.b", "IDS"])
    assert [tuple(row) for row in encoded.collect()] == [
        (1, "clash", 2, [15496, 995]),
        (1, "clash", 2, [15496, 995]),
        (None, "clash", 0, []),
    ]
    decoded = bpe.decode(encoded, byte_tokenizer)
    assert [row.text for row in decoded.collect()] == ["Hello world", "Hello world", ""]
    assert "Exchange" not in get_physical_plan(decoded)


def test_decode_skips_null_and_unknown_ids(spark, byte_tokenizer):
    df = spark.sql(
        "VALUES (1, array(15496, NULL, -4, 99999)), (2, NULL) AS t(doc_id, ids)"
    )
    assert [row.text for row in bpe.decode(df, byte_tokenizer).collect()] == [
        "Hello",
        "",
    ]


def test_replaces_invalid_utf8_bytes(spark, byte_tokenizer):
    # Synthetic text containing an invalid UTF-8 byte.
    docs = spark.sql("SELECT 1 AS doc_id, CAST(X'61FF' AS string) AS text")
    assert (
        bpe.decode(bpe.encode(docs, byte_tokenizer), byte_tokenizer).first().text
        == "a\ufffd"
    )


def test_empty_corpus_returns_no_rows(spark, no_documents_dir):
    assert bpe_round_trip(spark, no_documents_dir).collect() == []
