"""Text scoring by likelihood under a unigram subword language model.

Piece scores are initialised from an existing vocabulary and adapted to the corpus by
expectation-maximisation (EM). A text's probability is the sum over all its segmentations. Pieces
never cross word boundaries, so the sum factorises by word, and the forward algorithm runs once per
distinct word in a block.

Texts are split on ASCII whitespace, with A-Z lowercased and one end token appended.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duebook.llm.blocks import BLOCK_BYTES, map_blocks, whole_text
from duebook.llm.lattice import Lattice, Vocabulary
from duebook.llm.ragged import Ragged, split_words
from duebook.operators.skew import join_skewed
from duebook.sources.folders import materialize

# End-of-text token. Words never contain whitespace, so this is always a separate word and piece.
END = b"\n"

# Total pseudocount given to the vocabulary's prior, in piece occurrences.
PRIOR_WEIGHT = 1_000.0

# Longer words are treated as rare regardless of frequency, to bound memory use per task.
MAX_RESIDENT_BYTES = 64


@dataclass(frozen=True)
class CorpusModel:
    vocabulary: Vocabulary
    piece_scores: np.ndarray
    # The ``count`` of every training ``word``. Stays distributed because it grows with the corpus.
    word_counts: DataFrame
    # A bounded lookup table of the most frequent words, held in memory by every task.
    frequent_words: pa.Table
    n_tokens: int
    n_types: int


def fit_corpus_model(
    training_df: DataFrame,
    vocabulary: Vocabulary,
    *,
    em_passes: int = 2,
    resident_words: int = 1 << 19,
) -> CorpusModel:
    """Count the words in ``text`` and fit the piece scores to those counts.

    If ``em_passes`` is 0 or the input is empty, the vocabulary's scores are unchanged.
    ``resident_words`` limits the lookup table sent to each task and does not affect results.
    """
    output_schema = {"word": "binary", "count": "bigint"}
    block_counts_df = map_blocks(
        training_df, _count_words, [whole_text()], output_schema, (), 2 * BLOCK_BYTES
    )
    totals_df = block_counts_df.groupBy("word").agg(F.sum("count").alias("count"))
    counts_df = materialize(totals_df, "word-counts")

    histogram_df = counts_df.groupBy(F.floor(4 * F.log2("count"))).agg(
        F.min("count").alias("least"),
        F.count("*").alias("types"),
        F.sum("count").alias("tokens"),
    )
    n_types, n_tokens, min_frequency = 0, 0, math.inf
    for bucket in sorted(histogram_df.collect(), reverse=True):
        n_types = n_types + bucket.types
        n_tokens = n_tokens + bucket.tokens
        if n_types <= resident_words:
            min_frequency = bucket.least
    is_frequent = (F.col("count") >= min_frequency) & (
        F.length("word") <= MAX_RESIDENT_BYTES
    )
    frequent = counts_df.where(is_frequent).toArrow().combine_chunks()

    scores = np.log(vocabulary.prior)
    for _ in range(em_passes):
        scores = _run_em_pass(counts_df, vocabulary, scores)
    return CorpusModel(vocabulary, scores, counts_df, frequent, n_tokens, n_types)


def score_texts(docs_df: DataFrame, model: CorpusModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens`` and ``score``, the log10 probability of each full ``text``.

    As a baseline, ``n_known`` counts the tokens seen in training, and ``base_score`` is the log10
    probability under a word-level model with add-one smoothing. An empty text consists of only the
    end token.

    Frequent words are looked up map-side. Only rare words are joined to the word counts, so only a
    small fraction of the tokens is shuffled.
    """
    score_block = partial(
        _score_block, model.vocabulary, model.piece_scores, model.frequent_words
    )
    output_schema = {
        "n_tokens": "bigint",
        "score": "double",
        "n_frequent": "bigint",
        "frequent_logs": "double",
        "rare_words": "array<binary>",
    }
    partial_df = map_blocks(
        docs_df, score_block, [whole_text()], output_schema, ["doc_id"], 2 * BLOCK_BYTES
    )
    partial_df = materialize(
        partial_df.withColumn("row", F.monotonically_increasing_id()), "text-scores"
    )

    rare_words_df = partial_df.select("row", F.explode("rare_words").alias("word"))
    rare_stats_df = (
        join_skewed(rare_words_df, model.word_counts, ["word"], spread_by=["row"])
        .groupBy("row")
        .agg(
            F.count("*").alias("n_rare"),
            F.sum(F.log10(F.col("count") + 1)).alias("rare_logs"),
        )
    )
    log_count_sum = F.col("frequent_logs") + F.coalesce("rare_logs", F.lit(0.0))
    log_denominator = math.log10(model.n_tokens + model.n_types + 1)
    return partial_df.join(rare_stats_df, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_frequent") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
        (log_count_sum - F.col("n_tokens") * log_denominator).alias("base_score"),
        "score",
    )


def _tokenize(texts: pa.Array) -> tuple[Ragged, pa.LargeBinaryArray]:
    """Dictionary-encode each text's tokens. The end token is the last dictionary entry."""
    words, dictionary = split_words(
        pc.ascii_lower(texts).cast(pa.large_binary()).to_pylist()
    )
    token_ids = np.insert(words.values, words.offsets[1:], len(dictionary))
    dictionary_with_end = pa.concat_arrays(
        [dictionary, pa.array([END], dictionary.type)]
    )
    return Ragged.of_lengths(token_ids, words.lengths + 1), dictionary_with_end


def _to_lattice_bytes(tokens: pa.Array) -> Ragged:
    """Convert tokens to lattice input bytes, prefixing all but the end token with a space."""
    words = Ragged.of_binary(tokens.cast(pa.large_binary()))
    is_word = words.values[words.offsets[:-1]] != END[0]
    prefixed_bytes = np.insert(words.values, words.offsets[:-1][is_word], ord(" "))
    return Ragged.of_lengths(prefixed_bytes, words.lengths + is_word)


def _count_words(texts: pa.Array) -> tuple:
    tokens, dictionary = _tokenize(texts)
    return dictionary, np.bincount(tokens.values)


def _run_em_pass(
    counts_df: DataFrame, vocabulary: Vocabulary, scores: np.ndarray
) -> np.ndarray:
    """Run one EM iteration, collecting at most one row per piece to the driver."""

    def run_e_step(words: pa.Array, word_counts: pa.Array) -> tuple:
        piece_counts = Lattice(
            vocabulary, scores, _to_lattice_bytes(words)
        ).expected_uses(word_counts.to_numpy())
        return np.flatnonzero(piece_counts), piece_counts[piece_counts > 0]

    input_cols = [F.col("word"), F.col("count")]
    output_schema = {"piece": "bigint", "uses": "double"}
    block_counts_df = map_blocks(
        counts_df, run_e_step, input_cols, output_schema, (), 8 * BLOCK_BYTES
    )
    expected_counts = (
        block_counts_df.groupBy("piece").agg(F.sum("uses").alias("uses")).toArrow()
    )
    weights = PRIOR_WEIGHT * vocabulary.prior
    weights[expected_counts["piece"].to_numpy()] += expected_counts["uses"].to_numpy()
    return np.log(weights / weights.sum())


def _score_block(
    vocabulary: Vocabulary, scores: np.ndarray, frequent: pa.Table, texts: pa.Array
) -> tuple:
    tokens, dictionary = _tokenize(texts)
    log_probs = Lattice(
        vocabulary, scores, _to_lattice_bytes(dictionary)
    ).log_likelihoods() / math.log(10)
    lookup_indices = pc.index_in(dictionary, frequent["word"].cast(dictionary.type))
    counts = frequent["count"].take(lookup_indices).fill_null(0).to_numpy()
    rare_tokens = tokens.where(counts[tokens.values] == 0)
    return (
        tokens.lengths,
        tokens.sums(log_probs[tokens.values], np.float64),
        tokens.lengths - rare_tokens.lengths,
        tokens.sums(np.log10(counts + 1)[tokens.values], np.float64),
        rare_tokens.to_lists(dictionary.take(rare_tokens.values)),
    )
