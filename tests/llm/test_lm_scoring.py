import math
import zlib
from collections import Counter

import numpy as np
import pytest

from duebook.llm.lattice import FEW_WORDS, Lattice, Vocabulary, load_vocabulary
from duebook.llm.lm_scoring import fit_corpus_model, score_texts
from duebook.llm.queries import PIECE_VOCABULARY, text_likelihoods
from duebook.llm.ragged import Ragged
from duebook.llm.tokenizer import vocabulary_file
from tests.llm.support import (
    collect_by_doc_id,
    corpus,
    make_document,
    split_lowercase_words,
    numbered,
    generate_text,
    add_conflicting_columns,
)

WEIGHTS = {
    b" ": 3,
    b"a": 5,
    b"b": 4,
    b"ab": 6,
    b" ab": 2,
    b"aba": 7,
    b"bb": 1,
    "é".encode(): 2,
}
ALL_WEIGHTS = {bytes([byte]): 1 for byte in range(256)} | WEIGHTS
PROBABILITIES = {
    piece: weight / sum(ALL_WEIGHTS.values()) for piece, weight in ALL_WEIGHTS.items()
}
WORDS = [b" abababb", b"a", " éab?".encode(), b"bbbb"]

parametrize_word_lists = pytest.mark.parametrize(
    "words", [WORDS, WORDS * FEW_WORDS, WORDS + [b"abab"] * FEW_WORDS]
)


def iter_segmentations(text):
    if not text:
        yield []
    for end in range(1, len(text) + 1):
        if text[:end] in PROBABILITIES:
            yield from ([text[:end], *rest] for rest in iter_segmentations(text[end:]))


def chance(pieces):
    return math.prod(map(PROBABILITIES.get, pieces))


def build_lattice(words):
    vocabulary = Vocabulary(WEIGHTS)
    return Lattice(vocabulary, np.log(vocabulary.prior), Ragged.of_bytes(words))


@parametrize_word_lists
def test_forward_algorithm_sums_over_all_segmentations(words):
    expected = [math.log(sum(map(chance, iter_segmentations(word)))) for word in words]
    assert build_lattice(words).log_likelihoods() == pytest.approx(expected)


@parametrize_word_lists
def test_expected_piece_counts_are_weighted_over_all_segmentations(words):
    counts = range(1, len(words) + 1)
    expected = Counter()
    for word, count in zip(words, counts):
        total = sum(map(chance, iter_segmentations(word)))
        for pieces in iter_segmentations(word):
            for piece in pieces:
                expected[piece] += count * chance(pieces) / total
    piece_counts = build_lattice(words).expected_uses(np.array(counts))
    assert piece_counts == pytest.approx([expected[piece] for piece in PROBABILITIES])


def test_long_word_does_not_underflow():
    assert build_lattice([b"?" * 70_000]).log_likelihoods() == pytest.approx(
        [70_000 * math.log(PROBABILITIES[b"?"])]
    )


def test_score_equals_marginal_log_likelihood_of_full_text(spark):
    rows = [make_document(1, "ABab \t bb")] * 2 + [make_document(None, None)]
    docs = add_conflicting_columns(corpus(spark, rows), "row", "score", "word", "count")
    model = fit_corpus_model(docs, Vocabulary(WEIGHTS), em_passes=0)
    scored = sorted(score_texts(docs, model).collect(), key=lambda row: row.score)
    text_score = math.log10(sum(map(chance, iter_segmentations(b" abab bb\n"))))
    empty_score = math.log10(PROBABILITIES[b"\n"])
    assert [row.score for row in scored] == pytest.approx(
        [text_score, text_score, empty_score]
    )
    assert [row[:3] for row in scored] == [(1, 3, 3), (1, 3, 3), (None, 1, 1)]


def test_training_improves_held_out_score_only_for_same_language(spark):
    vocabulary = load_vocabulary(vocabulary_file(PIECE_VOCABULARY))
    train_df = corpus(spark, numbered(generate_text(seed, 300) for seed in range(20)))
    held_out_df = corpus(
        spark, numbered([generate_text(99, 200), generate_text(99, 200, "bb")])
    )
    before, after = (
        collect_by_doc_id(
            score_texts(
                held_out_df, fit_corpus_model(train_df, vocabulary, em_passes=passes)
            )
        )
        for passes in (0, 2)
    )
    assert after[0].score > 0.7 * before[0].score
    assert after[1].score < before[1].score


def assert_word_scores(scored, rows, train_rows):
    counts = Counter(
        token
        for row in train_rows
        for token in [*split_lowercase_words(row["text"]), None]
    )
    denominator = counts.total() + len(counts) + 1
    assert len(scored) == len(rows)
    for row in rows:
        token_counts = [
            counts[token] for token in [*split_lowercase_words(row["text"]), None]
        ]
        base_score = sum(
            math.log10((count + 1) / denominator) for count in token_counts
        )
        actual = scored[row["doc_id"]]
        assert (actual.n_tokens, actual.n_known) == (
            len(token_counts),
            sum(map(bool, token_counts)),
        )
        assert actual.base_score == pytest.approx(base_score)
        assert -math.inf < actual.score < 0
    return counts.total()


def test_corpus_scores_match_reference(spark, mixed_dir, mixed_rows):
    scored = collect_by_doc_id(text_likelihoods(spark, mixed_dir))
    train_rows = [
        row for row in mixed_rows if zlib.crc32(str(row["doc_id"]).encode()) % 7 != 2
    ]
    n_tokens = assert_word_scores(scored, mixed_rows, train_rows)
    assert {row.train_tokens for row in scored.values()} == {n_tokens}
    train_ids = {doc_id for doc_id, row in scored.items() if not row.held_out}
    assert train_ids == {row["doc_id"] for row in train_rows}


@pytest.mark.parametrize(("resident_words", "n_training"), [(0, 50), (40, 50), (40, 0)])
def test_rare_words_are_looked_up_by_a_join(
    spark, mixed_rows, resident_words, n_training, as_on_a_cluster
):
    rows = mixed_rows[:70]
    train_rows = mixed_rows[:n_training]
    model = fit_corpus_model(
        corpus(spark, train_rows),
        Vocabulary(WEIGHTS),
        em_passes=0,
        resident_words=resident_words,
    )
    assert len(model.frequent_words) <= resident_words
    assert_word_scores(
        collect_by_doc_id(score_texts(corpus(spark, rows), model)), rows, train_rows
    )


def test_empty_input_returns_no_rows(spark, no_documents_dir):
    assert text_likelihoods(spark, no_documents_dir).collect() == []
