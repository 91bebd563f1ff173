"""End-to-end corpus pipeline tests. All documents and PII are synthetic."""

import pytest

import corpus_pipeline
from tests.llm.support import (
    corpus,
    make_document,
    generate_text,
    replace_random_words,
    add_conflicting_columns,
)

FOOTER = "Share this page with your friends"


def test_pipeline_applies_every_stage_and_preserves_clean_documents(spark, tmp_path):
    clean = [
        make_document(n, generate_text(n, 80, lang), lang)
        for n, lang in enumerate(["aa", "bb"] * 50)
    ]
    with_footer = [
        make_document(100 + n, f"{generate_text(100 + n, 80)}\n{FOOTER}", "aa")
        for n in range(6)
    ]
    edge_cases = [
        clean[0],
        make_document(None, generate_text(150, 80)),
        make_document(151, generate_text(151, 30_000), source=None),
    ]
    low_quality = [
        make_document(200, None),
        make_document(201, "too short"),
        make_document(202, "again " * 200),
    ]
    unknown_lang = [make_document(300, generate_text(300, 80, "cc"))]
    long_text = generate_text(400, 300)
    duplicates = [
        make_document(
            400 + n, replace_random_words(long_text, n, n % 2), source=f"s{n}"
        )
        for n in range(4)
    ]
    with_pii = [make_document(500, f"{generate_text(500, 80)} jo@example.org")]
    docs = corpus(
        spark,
        clean
        + with_footer
        + edge_cases
        + low_quality
        + unknown_lang
        + duplicates
        + with_pii,
    )
    docs = add_conflicting_columns(
        docs, "key", "row", "kept", "rejected", "digest", "spans", "ids"
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))

    pieces = corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out")).collect()

    before, dropped_ids = docs.collect(), {}
    for stage, _ in corpus_pipeline.STAGES[:-1]:
        stage_df = spark.read.parquet(str(tmp_path / "out" / stage))
        after = stage_df.collect()
        assert stage_df.dtypes == docs.dtypes
        assert all(row.n_chars == len(row.text) for row in after)
        dropped_ids[stage] = {row.doc_id for row in before} - {
            row.doc_id for row in after
        }
        assert len(after) == len(before) - len(dropped_ids[stage])
        before = after
    assert dropped_ids == {
        "quality_rules": {200, 201, 202},
        "language_id": {300},
        "near_dedup": {401, 402, 403},
        "pii": set(),
    }
    texts = {row.doc_id: row.text for row in before}
    assert all(texts[row["doc_id"]] == row["text"] for row in clean + edge_cases)
    assert (texts[100], texts[500]) == (
        generate_text(100, 80),
        f"{generate_text(500, 80)} [EMAIL]",
    )
    assert sum(row.piece == 0 for row in pieces) == len(before)

    with pytest.raises(FileExistsError):
        corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out"))


def test_empty_input_returns_no_rows(spark, no_documents_dir):
    assert corpus_pipeline.run(spark, no_documents_dir).collect() == []
