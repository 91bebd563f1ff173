import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from duebook.llm.queries import WORD_VOCABULARY
from duebook.llm.token_counts import LEAF_CHARS, apply_edits, count_tokens, with_edits
from duebook.llm.tokenizer import load_tokenizer, vocabulary_file
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    corpus,
    make_document,
    numbered,
    generate_text,
    add_conflicting_columns,
)

EDIT_COLUMNS = "doc_id bigint, start bigint, end bigint, replacement string"

FRAGMENTS = [
    "'",
    "s",
    "re",
    "l",
    " ",
    "  ",
    "\n",
    "word",
    "1",
    "!",
    "漢",
    "😀",
    "<|endoftext|>",
]
REPLACEMENTS = [
    *FRAGMENTS,
    "",
    "<|endof",
    "text|>",
    generate_text(1, 60),
    generate_text(2, 300),
]


def assert_token_counts(rows, texts, reference_tokenizer):
    assert len(rows) == len(texts)
    for doc_id, text in enumerate(texts):
        row = rows[doc_id]
        node_sums = np.frombuffer(row.tree, "<i4").reshape(-1, 2)
        assert (row.text or "") == text
        assert row.n_tokens == len(
            reference_tokenizer.encode(text, add_special_tokens=False).ids
        )
        assert node_sums[1].tolist() == [len(text), row.n_tokens]
        assert (
            node_sums[1 : len(node_sums) // 2] == node_sums[2::2] + node_sums[3::2]
        ).all()


def test_counts_remain_exact_across_edit_batches(spark, byte_tokenizer, byte_library):
    rng = random.Random(1)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(400))) for _ in range(300)]
    counts_df = count_tokens(
        corpus(spark, numbered(texts + EDGE_CASE_TEXTS)), byte_tokenizer
    )
    texts += [text or "" for text in EDGE_CASE_TEXTS]
    for _ in range(4):
        rows = collect_by_doc_id(counts_df)
        assert_token_counts(rows, texts, byte_library)
        edits = []
        for doc_id, text in enumerate(texts):
            limit = len(text)
            for start in sorted(
                {rng.randint(0, len(text)) for _ in range(4)}, reverse=True
            ):
                end = min(start + rng.choice([0, 0, 1, 6, 500]), limit)
                edits.append((doc_id, start, end, rng.choice(REPLACEMENTS)))
                text, limit = text[:start] + edits[-1][-1] + text[end:], start
            texts[doc_id] = text
        snapshot_df = spark.createDataFrame(list(rows.values()), counts_df.schema)
        with_edits_df = with_edits(
            snapshot_df, spark.createDataFrame(edits, EDIT_COLUMNS)
        )
        counts_df = apply_edits(with_edits_df, byte_tokenizer)
    assert_token_counts(collect_by_doc_id(counts_df), texts, byte_library)


def test_reencodes_only_text_near_an_edit(spark, byte_tokenizer):
    counts_df = count_tokens(
        corpus(spark, numbered([generate_text(1, 100_000)] * 2)), byte_tokenizer
    )
    edits_df = spark.createDataFrame([(0, 300_000, 300_005, "new")] * 2, EDIT_COLUMNS)
    rows = collect_by_doc_id(
        apply_edits(with_edits(counts_df, edits_df), byte_tokenizer)
    )
    assert 0 < rows[0].n_reencoded_chars < 3 * LEAF_CHARS
    assert (rows[1].n_reencoded_chars, len(rows[1].text)) == (0, len(rows[0].text) + 2)


def test_handles_malformed_edits_and_null_trees(spark, byte_tokenizer, byte_library):
    edits = [(-5, 2, "A"), (1, 4, "B"), (6, 7, None), (9, 8, "D"), (50, 60, "E")]
    edits += [(None, 3, "C"), None]
    edits_col = spark.createDataFrame(
        [(edits,)], "edits array<struct<start: int, end: int, replacement: string>>"
    ).scalar()
    docs = add_conflicting_columns(
        corpus(spark, [make_document(None, "0123456789")] * 2), "tree", "n_tokens"
    )
    counts_df = count_tokens(docs, byte_tokenizer).withColumn("edits", edits_col)
    combined_df = counts_df.union(
        counts_df.withColumn("tree", F.lit(None).cast("binary"))
    )
    expected = "AB4578D9E", len(byte_library.encode("AB4578D9E").ids)
    assert [row[1:3] for row in apply_edits(combined_df, byte_tokenizer).collect()] == [
        expected
    ] * 4


def test_rejects_tokenizer_that_does_not_preserve_offsets(spark):
    with pytest.raises(ValueError, match="places"):
        count_tokens(
            corpus(spark, []), load_tokenizer(vocabulary_file(WORD_VOCABULARY))
        )


def test_empty_input_returns_no_rows(spark, byte_tokenizer):
    counts_df = count_tokens(corpus(spark, []), byte_tokenizer)
    with_edits_df = with_edits(counts_df, spark.createDataFrame([], EDIT_COLUMNS))
    assert apply_edits(with_edits_df, byte_tokenizer).collect() == []
