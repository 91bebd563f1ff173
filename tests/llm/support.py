"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
import re
import string

import pyarrow as pa
import pyarrow.parquet as pq

SCHEMA = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("text", pa.string()),
        ("lang", pa.string()),
        ("source", pa.string()),
        ("n_chars", pa.int64()),
    ]
)

SYLLABLES = {
    "aa": ["ka", "lo", "mi", "nu", "ta", "ri", "po", "se"],
    "bb": ["sch", "ung", "ber", "ein", "keit", "zu", "ö", "ach"],
    "cc": ["же", "ра", "по", "сть", "ли", "ны", "ко", "ва"],
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\x0b\x0c",
    "word",
    "It's  ÉCOLE İ ΟΔΟΣ e\u0301 漢字 😀\xa0x\x00y\x1c\u0085 12 <|endoftext|> we'll\n\n",
    "x" * 20_000,
    "ab " * 30_000,
]

_TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_lowercase_words(text):
    return split_words((text or "").translate(_TO_LOWER))


def generate_text(seed, n_words, language="aa"):
    rng = random.Random(seed)
    syllables = SYLLABLES[language]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(n_words)
    )


def replace_random_words(text, seed, n_changes):
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), n_changes):
        words[index] = f"new{seed}x{index}"
    return " ".join(words)


def make_document(doc_id, text, lang=None, source="host"):
    n_chars = None if text is None else len(text)
    return {
        "doc_id": doc_id,
        "text": text,
        "lang": lang,
        "source": source,
        "n_chars": n_chars,
    }


def numbered(texts):
    return [make_document(doc_id, text) for doc_id, text in enumerate(texts)]


def corpus(spark, rows):
    return spark.createDataFrame(pa.Table.from_pylist(rows, SCHEMA))


def add_conflicting_columns(docs, *names):
    """Add columns that collide with an operator's column names, plus one that needs quoting."""
    return docs.selectExpr(
        "*", *(f"'clash' AS `{name}`" for name in [*names, "_0", "a.b"])
    )


def write_corpus(data_dir, rows):
    pq.write_table(pa.Table.from_pylist(rows, SCHEMA), data_dir / "documents.parquet")
    return str(data_dir)


def read_corpus(data_dir):
    return pq.read_table(f"{data_dir}/documents.parquet").to_pylist()


def collect_by_doc_id(df):
    return {row.doc_id: row for row in df.collect()}
