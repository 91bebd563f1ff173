"""Language identification with one Kneser-Ney character model per language.

Each text is assigned the language with the lowest cross-entropy (bits per character). Held-out
labelled texts calibrate the confidence score and the threshold for rejecting a text as an unknown
language. Inference requires no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duebook.llm.blocks import BLOCK_BYTES, map_blocks, whole_text
from duebook.llm.kneser_ney import CharacterModel, character_ngrams
from duebook.llm.ragged import Ragged
from duebook.operators.skew import join_skewed
from duebook.sources.folders import Keep, scratch_tables

UNDETERMINED = "und"

# One fold of the sample is held out for calibration. The final models are trained on all folds.
CALIBRATION_FOLDS = 5

# Text length at which sampling noise and topic contribute equally to cross-entropy variance.
CHANCE_CHARS = 200

# Lower bound on the rejection threshold, in bits per character above the language's median.
MIN_MISFIT_THRESHOLD = 1.5

_TEMPERATURES = np.geomspace(0.25, 256, 41)


@dataclass(frozen=True)
class LanguageModels:
    order: int
    languages: tuple[str, ...]
    models: tuple[CharacterModel, ...]
    # Calibration parameters: the median cross-entropy per language, the misfit threshold for
    # rejection, and the softmax temperature that scales margins into calibrated probabilities.
    usual_bits: np.ndarray | None = None
    misfit_limit: float = np.inf
    temperature: float = 1.0

    def cross_entropies(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return a texts-by-languages matrix of bits per character, and each text's length."""
        gram_indices, grams = character_ngrams(texts, self.order)
        bits = np.zeros((len(texts), len(self.models)))
        for column, model in enumerate(self.models):
            bits[:, column] = gram_indices.sums(
                model.bits(grams)[gram_indices.values], np.float64
            )
        return bits / gram_indices.lengths[:, None], gram_indices.lengths

    def misfits(self, entropies: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return each text's length-adjusted cross-entropy above its best language's median."""
        if self.usual_bits is None:
            return np.zeros(len(lengths))
        excess = entropies.min(axis=1) - self.usual_bits[entropies.argmin(axis=1)]
        return excess / np.sqrt(1 + CHANCE_CHARS / lengths)


def fit_language_models(
    labelled_df: DataFrame,
    *,
    order: int = 4,
    max_documents: int = 2_000,
    false_rejection_rate: float = 0.001,
) -> LanguageModels:
    """Fit and calibrate language models on the ``text`` of rows with a non-null ``lang``.

    Up to ``max_documents`` full documents per language are sampled by hash. N-grams are not pruned,
    because the discounts and continuation counts depend on the rarest ones. About
    ``false_rejection_rate`` of in-distribution texts will be rejected. If there are too few rows
    for calibration, misfit-based rejection is disabled.
    """
    with scratch_tables(labelled_df.sparkSession, "languages") as keep:
        sample_df = keep(sample_languages(labelled_df, max_documents, keep))
        counts = _count_ngrams(sample_df, order)
        languages = tuple(sorted(set(counts["lang"].to_pylist())))
        uncalibrated = LanguageModels(
            order, languages, _estimate_models(counts, "fitted", languages, order)
        )
        calibrated = _calibrate(
            uncalibrated, sample_df.where("calibrates"), false_rejection_rate
        )
    return replace(
        calibrated, models=_estimate_models(counts, "count", languages, order)
    )


def sample_languages(
    labelled_df: DataFrame, max_documents: int, keep: Keep
) -> DataFrame:
    """Return ``lang``, ``text`` and ``calibrates`` for each language's lowest-hash texts.

    The hash covers both the id and the text, so the limit holds even with null or duplicate ids.
    The cutoff is computed from a pool of about twice the requested sample size, which keeps each
    language's group small regardless of its document count.
    """
    sample_key = F.shiftrightunsigned(F.xxhash64("doc_id", whole_text()), 11) / float(
        1 << 53
    )
    hashed_df = labelled_df.where("lang IS NOT NULL").select(
        sample_key.alias("draw"),
        F.col("lang").cast("string"),
        whole_text().alias("text"),
    )
    lang_counts_df = keep(hashed_df.groupBy("lang").count())
    candidates_df = keep(
        join_skewed(hashed_df, lang_counts_df, ["lang"], spread_by=["draw"])
        .where(F.col("draw") * F.col("count") <= 2 * max_documents + 50)
        .drop("count")
    ).where(F.col("text").rlike(r"\p{L}"))
    lowest_keys = F.slice(F.sort_array(F.collect_set("draw")), 1, max_documents)
    cutoffs_df = keep(
        candidates_df.groupBy("lang").agg(F.array_max(lowest_keys).alias("cutoff"))
    )
    # Assign folds by text so that duplicates cannot leak from the holdout set into training.
    is_holdout = F.pmod(F.xxhash64("text"), F.lit(CALIBRATION_FOLDS)) == 0
    return (
        join_skewed(candidates_df, cutoffs_df, ["lang"], spread_by=["draw"])
        .where("draw <= cutoff")
        .select("lang", "text", is_holdout.alias("calibrates"))
        .distinct()
    )


def identify_languages(
    docs_df: DataFrame, fitted: LanguageModels, *, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Predict each row's language from ``text`` alone, returning the ``keep`` columns and:

    - ``lang_pred``: the language with the lowest ``cross_entropy``, with ties broken by name;
    - ``score``: the calibrated probability of the prediction, assuming a known language;
    - ``rejected``: whether the misfit exceeds the threshold or the score is below 0.5.

    Texts with no letters are labelled ``und``, scored 0 and rejected. If no language was fitted,
    all other texts are also labelled ``und`` but are not rejected.
    """
    output_schema = {
        "lang_pred": "string",
        "score": "double",
        "cross_entropy": "double",
        "rejected": "boolean",
    }
    predict = partial(_identify_block, fitted)
    return map_blocks(
        docs_df, predict, [whole_text()], output_schema, keep, BLOCK_BYTES // 2
    )


def filter_identified(docs_df: DataFrame, fitted: LanguageModels) -> DataFrame:
    """Return the rows that :func:`identify_languages` does not reject, unchanged."""
    nested_df = docs_df.select(F.struct("*").alias("row"), "text")
    return (
        identify_languages(nested_df, fitted, keep=["row"])
        .where("NOT rejected")
        .select("row.*")
    )


def _identify_block(fitted: LanguageModels, texts: pa.Array) -> tuple:
    has_no_letters = ~pc.match_substring_regex(texts, r"\pL").to_numpy(
        zero_copy_only=False
    )
    if not fitted.languages:
        return (
            [UNDETERMINED] * len(texts),
            np.zeros(len(texts)),
            [None] * len(texts),
            has_no_letters,
        )
    entropies, lengths = fitted.cross_entropies(texts.to_pylist())
    predictions = np.array(fitted.languages, object)[entropies.argmin(axis=1)]
    scores = np.exp2(
        _log_posteriors(entropies, lengths, fitted.temperature).max(axis=1)
    )
    is_unreliable = (fitted.misfits(entropies, lengths) > fitted.misfit_limit) | (
        scores < 0.5
    )
    return (
        np.where(has_no_letters, UNDETERMINED, predictions),
        np.where(has_no_letters, 0.0, scores),
        pa.array(entropies.min(axis=1), mask=has_no_letters),
        has_no_letters | is_unreliable,
    )


def _log_posteriors(
    entropies: np.ndarray, lengths: np.ndarray, temperature: float
) -> np.ndarray:
    """Return the log2 posterior probability of each language for each text.

    Margins are per-character means, so they are scaled by the square root of the text length to
    reflect their standard error.
    """
    margins = entropies.min(axis=1, keepdims=True) - entropies
    logits = margins * np.sqrt(lengths)[:, None] / temperature
    return logits - np.logaddexp2.reduce(logits, axis=1, keepdims=True)


def _count_ngrams(sample_df: DataFrame, order: int) -> pa.Table:
    """Count n-grams per language in the full sample (``count``) and training split (``fitted``)."""

    def count_block(languages: pa.Array, is_holdout: pa.Array, texts: pa.Array) -> list:
        chunks = []
        for language in languages.unique():
            lang_mask = pc.equal(languages, language)
            gram_indices, grams = character_ngrams(
                texts.filter(lang_mask).to_pylist(), order
            )
            is_training = ~is_holdout.filter(lang_mask).to_numpy(zero_copy_only=False)
            chunks.append(
                (
                    pa.repeat(language, len(grams)),
                    Ragged.of_matrix(grams).to_binary(),
                    pa.array(np.bincount(gram_indices.values)),
                    pa.array(
                        np.bincount(
                            gram_indices.values, is_training[gram_indices.owners()]
                        )
                    ),
                )
            )
        return list(map(pa.concat_arrays, zip(*chunks)))

    input_cols = [F.col("lang"), F.col("calibrates"), F.col("text")]
    output_schema = {
        "lang": "string",
        "gram": "binary",
        "count": "bigint",
        "fitted": "bigint",
    }
    return (
        map_blocks(sample_df, count_block, input_cols, output_schema)
        .groupBy("lang", "gram")
        .agg(F.sum("count").alias("count"), F.sum("fitted").alias("fitted"))
        .toArrow()
    )


def _estimate_models(
    counts: pa.Table, count_col: str, languages: Sequence[str], order: int
) -> tuple[CharacterModel, ...]:
    models = []
    for language in languages:
        lang_counts = counts.filter(
            (pc.field("lang") == language) & (pc.field(count_col) > 0)
        )
        grams = np.frombuffer(b"".join(lang_counts["gram"].to_pylist()), "<u4").reshape(
            -1, order
        )
        models.append(CharacterModel.estimate(grams, lang_counts[count_col].to_numpy()))
    return tuple(models)


def _calibrate(
    uncalibrated: LanguageModels, holdout_df: DataFrame, false_rejection_rate: float
) -> LanguageModels:
    """Fit the temperature by minimising log loss, and set the threshold to a misfit quantile."""

    def compute_entropies(texts: pa.Array) -> tuple:
        entropies, lengths = uncalibrated.cross_entropies(texts.to_pylist())
        return entropies.tolist(), lengths

    trained_langs = list(
        compress(
            uncalibrated.languages,
            (len(model.backoff.keys) for model in uncalibrated.models),
        )
    )
    output_schema = {"entropies": "array<double>", "length": "bigint"}
    eligible_df = holdout_df.where(F.col("lang").isin(trained_langs))
    scored_rows = sorted(
        map_blocks(
            eligible_df, compute_entropies, [F.col("text")], output_schema, ["lang"]
        ).collect()
    )
    if len(scored_rows) < 2 * CALIBRATION_FOLDS:
        return uncalibrated
    labels = np.array([uncalibrated.languages.index(row.lang) for row in scored_rows])
    entropies = np.array([row.entropies for row in scored_rows])
    lengths = np.array([row.length for row in scored_rows])
    label_indices = np.arange(len(labels)), labels
    noise_rate = (np.sum(entropies.argmin(axis=1) != labels) + 1) / (len(labels) + 2)

    def log_loss(temperature: float) -> float:
        """Compute log loss with label noise, so a few wrong labels do not flatten every score."""
        probs = np.exp2(_log_posteriors(entropies, lengths, temperature)[label_indices])
        return -np.log(
            (1 - noise_rate) * probs + noise_rate / len(uncalibrated.languages)
        ).sum()

    bits_by_lang = [
        entropies[label_indices][labels == label]
        for label in range(len(uncalibrated.languages))
    ]
    median_bits = np.array(
        [np.median(bits) if len(bits) else np.inf for bits in bits_by_lang]
    )
    calibrated = replace(
        uncalibrated,
        usual_bits=median_bits,
        temperature=min(_TEMPERATURES, key=log_loss),
    )
    threshold = np.quantile(
        calibrated.misfits(entropies, lengths),
        1 - false_rejection_rate,
        method="higher",
    )
    return replace(calibrated, misfit_limit=max(threshold, MIN_MISFIT_THRESHOLD))
