import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from duebook.llm.fingerprints import (
    MIN_PHRASE_BYTES,
    FINGERPRINT_SLOTS,
    fingerprint,
    fingerprint_similarity,
    parse_phrases,
    phrase_signatures,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    corpus,
    make_document,
    numbered,
    generate_text,
    replace_random_words,
    add_conflicting_columns,
)
from tests.support import get_physical_plan


def get_phrases_by_level(texts, text_index):
    """Return one text's parse levels, each as a list of (hash, start, end) tuples."""
    levels = (level.take(level.owners == text_index) for level in parse_phrases(texts))
    phrase_lists = (
        list(zip(level.names, level.starts, level.ends)) for level in levels
    )
    return [level for level in phrase_lists if level]


@settings(deadline=None, database=None, derandomize=True)
@given(st.lists(st.text("ab ", max_size=60).map(str.encode), min_size=1, max_size=5))
def test_levels_cover_text_halve_in_size_and_are_batch_independent(texts):
    for text_index, text in enumerate(texts):
        levels = get_phrases_by_level(texts, text_index)
        size = len(text)
        assert levels == get_phrases_by_level([text], 0)
        for level in levels:
            assert [0, *(end for _, _, end in level)] == [
                *(start for _, start, _ in level),
                len(text),
            ]
            assert len(level) <= max(size // 2, 1)
            size = len(level)
        assert size == min(len(text), 1)


def test_min_length_drops_short_phrases_but_keeps_roots():
    texts = [
        b"",
        b"a",
        b"abc",
        generate_text(1, 200).encode(),
        generate_text(2, 200).encode() * 400,
    ]

    def flatten(levels):
        return [
            phrase
            for level in levels
            for phrase in zip(*(field.tolist() for field in level))
        ]

    expected = [
        (phrase_hash, text_index, start, end)
        for text_index, text in enumerate(texts)
        for phrase_hash, _, start, end in flatten(parse_phrases([text]))
        if end - start >= min(MIN_PHRASE_BYTES, len(text))
    ]
    assert sorted(flatten(parse_phrases(texts, MIN_PHRASE_BYTES))) == sorted(expected)


def test_interior_phrases_are_shift_invariant():
    passage = generate_text(1, 600).encode()
    baseline_levels = get_phrases_by_level([passage], 0)
    for offset in (1, 2, 7, 1_000):
        prefix = generate_text(offset, 300).encode()[:offset]
        suffix = generate_text(3, 50).encode()
        for baseline, embedded in zip(
            baseline_levels, get_phrases_by_level([prefix + passage + suffix], 0)
        ):
            shifted = {
                (phrase_hash, start - offset, end - offset)
                for phrase_hash, start, end in embedded
            }
            assert set(baseline[10:-10]) <= shifted


def test_fingerprints_match_iff_texts_are_equal(spark):
    texts = [*EDGE_CASE_TEXTS, "a", "aa", "aaa", "ab", "ba", "x" * 20_001]
    rows = [make_document(None, text) for text in texts * 2]
    result = fingerprint(add_conflicting_columns(corpus(spark, rows), "fingerprint"))
    fingerprints = [row.fingerprint for row in result.collect()]
    assert fingerprints[: len(texts)] == fingerprints[len(texts) :]
    assert fingerprints[0] == fingerprints[1] == "0" * len(fingerprints[2])
    assert len(set(fingerprints)) == len(texts) - 1
    assert "Exchange" not in get_physical_plan(result)


def get_long_phrase_fingerprints(text):
    levels = get_phrases_by_level([text.encode()], 0)
    return {
        phrase_hash
        for level in levels
        for phrase_hash, start, end in level
        if end - start >= MIN_PHRASE_BYTES
    }


def test_similarity_estimates_phrase_jaccard_index(spark):
    text = generate_text(1, 1_000)
    other = generate_text(2, 1_000, "bb")[: len(generate_text(1, 1_000))]
    half = len(text) // 2
    swapped = text[half:] + text[:half]
    mixed = text[:half] + other[half:]
    variants = [text, swapped, replace_random_words(text, 1, 10), mixed, other, ""]
    pairs = [("", None), *((text, variant) for variant in variants)]
    pairs_df = spark.createDataFrame(pairs, "one string, two string")
    fingerprints = fingerprint(pairs_df, {"one": "first", "two": "second"}, keep=[])
    scores = [
        row[0]
        for row in fingerprints.select(
            fingerprint_similarity(F.col("first"), F.col("second"))
        ).collect()
    ]
    assert scores[0] == 1
    assert scores == sorted(scores, reverse=True)
    for variant, estimate in zip(variants, scores[1:], strict=True):
        text_hashes = get_long_phrase_fingerprints(text)
        variant_hashes = get_long_phrase_fingerprints(variant)
        jaccard = len(text_hashes & variant_hashes) / len(text_hashes | variant_hashes)
        assert (
            abs(estimate - jaccard)
            <= 3 * (jaccard * (1 - jaccard) / FINGERPRINT_SLOTS) ** 0.5
        )


def test_matching_signatures_locate_shared_passage(spark):
    passage = generate_text(1, 200)
    texts = [
        generate_text(2, 31) + passage + generate_text(3, 90),
        generate_text(4, 77) + passage,
        generate_text(5, 300),
        None,
    ]
    by_signature = phrase_signatures(corpus(spark, numbered(texts))).groupBy("name")
    occurrences = by_signature.agg(
        F.collect_set(F.struct("doc_id", "start", "end")).alias("places")
    )
    covered = np.zeros(len(texts[0]), bool)
    for row in occurrences.where("size(places) > 1").collect():
        (doc_id, start, end), (other_doc_id, other_start, other_end) = sorted(
            row.places
        )
        assert (doc_id, other_doc_id) == (0, 1)
        assert texts[0][start:end] == texts[1][other_start:other_end]
        covered[start:end] = True
    assert covered.sum() > len(passage) / 2


def test_empty_corpus_returns_no_rows(spark):
    assert fingerprint(corpus(spark, [])).collect() == []
    assert phrase_signatures(corpus(spark, [])).collect() == []
