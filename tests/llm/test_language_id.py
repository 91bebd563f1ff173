import math
import random
import sys
import zlib
from collections import Counter

import numpy as np
import pytest

from duebook.llm.kneser_ney import DISCOUNT_LIMITS, CharacterModel, character_ngrams
from duebook.llm.language_id import (
    fit_language_models,
    identify_languages,
    filter_identified,
    sample_languages,
)
from duebook.llm.queries import predicted_languages
from duebook.sources.folders import scratch_tables
from tests.llm.support import (
    collect_by_doc_id,
    corpus,
    make_document,
    numbered,
    generate_text,
    add_conflicting_columns,
)


def compute_reference_probability(counts, ngram):
    if not ngram:
        return 1 / (sys.maxunicode + 1)
    backoff_prob = compute_reference_probability(
        Counter(seen[1:] for seen in counts), ngram[1:]
    )
    successor_counts = [
        count for seen, count in counts.items() if seen[:-1] == ngram[:-1]
    ]
    if not successor_counts:
        return backoff_prob
    count_freqs = Counter(counts.values())
    discount = np.clip(
        count_freqs[1] / max(count_freqs[1] + 2 * count_freqs[2], 1), *DISCOUNT_LIMITS
    )
    return (
        max(counts[ngram] - discount, 0)
        + discount * len(successor_counts) * backoff_prob
    ) / sum(successor_counts)


def test_probabilities_match_reference_kneser_ney_and_sum_to_one():
    text = generate_text(1, 60)
    characters, ngrams = character_ngrams([text.upper()], 3)
    model = CharacterModel.estimate(ngrams, np.bincount(characters.values))
    padded = f"\n\n{text} "
    counts = Counter(padded[start : start + 3] for start in range(len(padded) - 2))

    query_ngrams = ["kal", "\n\nk", "a k", "kaz", "zzk", "zzz"]
    bits = model.bits(
        np.array([list(map(ord, ngram)) for ngram in query_ngrams], np.uint32)
    )
    expected = [
        -math.log2(compute_reference_probability(counts, ngram))
        for ngram in query_ngrams
    ]
    assert bits == pytest.approx(expected, rel=1e-5)

    all_continuations = np.full(
        (sys.maxunicode + 1, 3), [ord("k"), ord("a"), 0], np.uint32
    )
    all_continuations[:, 2] = np.arange(len(all_continuations))
    assert np.exp2(-model.bits(all_continuations)).sum() == pytest.approx(1, rel=1e-5)


@pytest.fixture(scope="module")
def fitted(spark):
    languages = ["aa", "bb"] * 100
    rows = [
        make_document(n, generate_text(n, 10 + n, lang), lang)
        for n, lang in enumerate(languages)
    ]
    rows += [
        make_document(None, None, "aa"),
        make_document(999, generate_text(1, 99, "cc")),
        rows[0],
    ]
    return fit_language_models(
        add_conflicting_columns(corpus(spark, rows), "draw", "count"), max_documents=60
    )


def test_unknown_languages_and_noise_are_rejected(spark, fitted):
    noise = "".join(random.Random(1).choices("abcdefghijklmnopqrstuvwxyz ", k=600))
    known_texts = [
        generate_text(500, 8),
        generate_text(501, 50_000, "bb"),
        generate_text(502, 200).upper() + " 12345",
    ]
    texts = [*known_texts, generate_text(503, 100, "cc"), noise, None, "", "12 + 3"]
    docs = add_conflicting_columns(
        corpus(spark, numbered(texts) * 2), "row", "rejected", "score"
    )
    predictions = identify_languages(docs, fitted).collect()[: len(texts)]
    assert fitted.languages == ("aa", "bb")
    assert [row.rejected for row in predictions] == [False] * 3 + [True] * 5
    assert [row.lang_pred for row in predictions[:3]] == ["aa", "bb", "aa"]
    assert all(row.lang_pred in fitted.languages for row in predictions[3:5])
    assert {(row.lang_pred, row.score) for row in predictions[5:]} == {("und", 0)}
    assert (
        filter_identified(docs, fitted).collect() == docs.where("doc_id < 3").collect()
    )


def test_sample_size_is_bounded_with_null_or_duplicate_ids(spark):
    rows = [make_document(None, generate_text(n, 10), "aa") for n in range(300)]
    rows += [make_document(7, generate_text(n, 10, "bb"), "bb") for n in range(300)]
    rows += [make_document(8, generate_text(8, 10, "cc"), "cc")]
    with scratch_tables(spark, "sample") as materialize:
        sample = sample_languages(corpus(spark, rows), 20, materialize).collect()
    assert Counter(row.lang for row in sample) == {"aa": 20, "bb": 20, "cc": 1}


def test_large_alphabet_preserves_rare_ngrams_in_every_language(spark):
    # Synthetic data: random ideographs with over two million 4-grams, each occurring twice.
    rng = random.Random(1)
    alphabet = list(map(chr, range(0x4E00, 0x4F00)))
    texts = {
        "large": ["".join(rng.choices(alphabet, k=105_000)) * 2 for _ in range(20)]
    }
    texts["tiny"] = ["quick brown fox"]
    rows = [make_document(None, text, lang) for lang in texts for text in texts[lang]]
    trained = fit_language_models(corpus(spark, rows))
    assert trained.languages == ("large", "tiny")
    for lang, model in zip(trained.languages, trained.models):
        characters, ngrams = character_ngrams(texts[lang], 4)
        reference_model = CharacterModel.estimate(
            ngrams, np.bincount(characters.values)
        )
        assert all(map(np.array_equal, model.discounted, reference_model.discounted))
        assert all(map(np.array_equal, model.backoff, reference_model.backoff))


def test_language_ties_are_broken_alphabetically(spark):
    docs = corpus(
        spark,
        [make_document(1, "same text", "zz"), make_document(2, "same text", "aa")],
    )
    predictions = identify_languages(docs, fit_language_models(docs)).collect()
    assert {(row.lang_pred, row.score) for row in predictions} == {("aa", 0.5)}


def test_no_language_based_rejection_without_training_labels(spark):
    docs = corpus(spark, numbered(["some text", "123"]))
    predictions = identify_languages(docs, fit_language_models(docs)).collect()
    assert [(row.lang_pred, row.rejected) for row in predictions] == [
        ("und", False),
        ("und", True),
    ]


def test_held_out_accuracy(spark, mixed_dir, mixed_rows):
    result = collect_by_doc_id(predicted_languages(spark, mixed_dir))
    held_out = [
        row for row in mixed_rows if zlib.crc32(str(row["doc_id"]).encode()) % 4 == 2
    ]
    assert len(result) == len(mixed_rows)
    assert sum(row.held_out for row in result.values()) == len(held_out)
    assert all(0 <= row.score <= 1 for row in result.values())
    is_correct = [
        result[row["doc_id"]].lang_pred == row["lang"]
        for row in held_out
        if row["lang"]
    ]
    assert np.mean(is_correct) >= 0.97


def test_empty_input_returns_no_rows(spark, no_documents_dir):
    assert predicted_languages(spark, no_documents_dir).collect() == []
