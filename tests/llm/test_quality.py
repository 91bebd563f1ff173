from collections import defaultdict

from duebook.llm.quality import QualityRules, assess_quality, remove_boilerplate
from duebook.llm.queries import quality_verdicts
from tests.llm.support import (
    collect_by_doc_id,
    corpus,
    make_document,
    generate_text,
    add_conflicting_columns,
    split_words,
)

FOOTER = "Posted in 2024 by the editors, with all their rights reserved"


def compute_quality_metrics(text):
    words, text = split_words(text), text or ""
    lines = [line for line in text.split("\n") if split_words(line)]
    starts_by_ngram = defaultdict(list)
    for start in range(len(words) - 7):
        starts_by_ngram[tuple(words[start : start + 8])].append(start)
    repeated_starts = [
        start
        for starts in starts_by_ngram.values()
        if len(starts) > 1
        for start in starts
    ]
    n_repeated = len(
        {start + offset for start in repeated_starts for offset in range(8)}
    )
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text),
        len(lines) - len(set(lines)),
        n_repeated,
        len(words) < 20 or 100 * n_repeated > 30 * len(words),
    )


def test_corpus_metrics_match_reference(spark, mixed_dir, mixed_rows):
    result = collect_by_doc_id(quality_verdicts(spark, mixed_dir))
    assert len(result) == len(mixed_rows)
    for row in mixed_rows:
        actual = result[row["doc_id"]]
        assert actual[1:7] == compute_quality_metrics(row["text"])
        assert actual.kept == (not actual.base_failed) or (
            actual.removed_lines and not actual.kept
        )


def test_removes_frequent_lines_and_drops_documents_with_too_little_content(
    spark, as_on_a_cluster
):
    notice = generate_text(0, 100, "bb")
    footer_variants = [
        FOOTER,
        FOOTER.upper(),
        f"  {FOOTER}\r",
        FOOTER.replace("2024", "1999"),
        FOOTER,
    ]
    with_footer = [
        make_document(n, f"{generate_text(n, 40)}\n\n{line}")
        for n, line in enumerate(footer_variants)
    ]
    mostly_notice = [
        make_document(10 + n, f"{notice}\n{generate_text(n, 25)}", source=None)
        for n in range(5)
    ]
    too_short = [
        make_document(20, f"{FOOTER}\n{generate_text(20, 15)}"),
        make_document(21, None),
    ]
    other_host = [
        make_document(30, f"{generate_text(30, 40)}\n{FOOTER}", source="other")
    ]
    duplicates = [make_document(40 + n, generate_text(40, 40)) for n in range(9)]
    with_null_id = [
        make_document(None, generate_text(50, 40)),
        make_document(None, f"{FOOTER}\n{generate_text(51, 40)}"),
    ]
    rows = (
        with_footer
        + with_footer[:1]
        + mostly_notice
        + too_short
        + other_host
        + duplicates
        + with_null_id
    )
    docs = add_conflicting_columns(
        corpus(spark, rows), "key", "row", "kept", "host", "removed_lines"
    )

    cleaned_df = remove_boilerplate(docs)
    expected = [(n, generate_text(n, 40) + "\n") for n in [0, 0, 1, 2, 3, 4]] + [
        (None, generate_text(51, 40))
    ]
    expected += [
        (row["doc_id"], row["text"])
        for row in other_host + duplicates + with_null_id[:1]
    ]
    assert cleaned_df.columns == docs.columns
    assert sorted((row[:2] for row in cleaned_df.collect()), key=str) == sorted(
        expected, key=str
    )


def test_host_share_threshold_applies_only_to_short_lines(spark):
    suffix = f"\n{FOOTER}\n{generate_text(90, 8)}\n{generate_text(91, 7)}"
    rows = [
        make_document(n, generate_text(n, 40) + suffix * (n < 6)) for n in range(20)
    ]
    for share, expected in ((0.25, ([1, 2, 3], 26)), (0.3, ([1, 2], 19))):
        first_doc = collect_by_doc_id(
            assess_quality(corpus(spark, rows), QualityRules(max_line_share=share))
        )[0]
        assert (first_doc.removed_lines, first_doc.n_removed_words) == expected


def test_repeated_passage_removal_is_independent_of_host_size(spark):
    passage, rows = generate_text(0, 60, "bb"), []
    for start, size in ((0, 10), (10_000, 6_000)):
        texts = [
            f"{passage}\n{generate_text(n, 3 if n < 5 else 40)}" for n in range(10)
        ]
        texts += [generate_text(n, 25) for n in range(10, size)]
        rows += [
            make_document(start + n, text, source=f"of {size}")
            for n, text in enumerate(texts)
        ]
    result = collect_by_doc_id(assess_quality(corpus(spark, rows)))
    for start in (0, 10_000):
        actual = [
            (result[start + n].kept, result[start + n].removed_lines) for n in range(10)
        ]
        assert actual == [(False, [0])] * 5 + [(True, [0])] * 5


def test_keeps_first_near_duplicate_with_boilerplate_removed(spark, as_on_a_cluster):
    rows, expected = [], []
    for start, size in ((0, 10), (10_000, 6_000)):
        article = "\n".join(generate_text(start + n, 30, "bb") for n in range(6))
        near_duplicates = [f"{article}\n{generate_text(n, 3)}" for n in range(30)]
        texts = [
            f"{text}\n{FOOTER}"
            for text in near_duplicates + [generate_text(n, 60) for n in range(size)]
        ]
        ids = [None, *range(start + 1, start + len(texts))]
        rows += [
            make_document(n, text, source=f"of {size}") for n, text in zip(ids, texts)
        ]
        expected.append((start + 1, near_duplicates[1]))
    cleaned_df = remove_boilerplate(corpus(spark, rows)).where(
        "doc_id IS NULL OR doc_id % 10000 < 30"
    )
    assert sorted(row[:2] for row in cleaned_df.collect()) == expected


def test_empty_input_returns_no_rows(spark, no_documents_dir):
    assert quality_verdicts(spark, no_documents_dir).collect() == []
