"""Queries that run each operator on the full ``documents`` table and summarise large outputs.

Each query takes a SparkSession and the directory containing ``documents.parquet``. Digests allow
two runs to be compared per document without storing their token ids or texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.llm import (
    bpe,
    language_id,
    lm_scoring,
    near_duplicates,
    packing,
    pii,
    quality,
)
from duebook.llm.dedup.verification import Similarity
from duebook.llm.lattice import load_vocabulary
from duebook.llm.tokenizer import load_tokenizer, vocabulary_file
from duebook.operators.sizing import repartition_if_small

BYTE_VOCABULARY = "byte_bpe_50k.json"
WORD_VOCABULARY = "word_bpe_49k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"

SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 1

# Models are evaluated on one fold of the documents, which is excluded from training.
HELD_OUT_FOLD = 2
LIKELIHOOD_FOLDS = 7
LANGUAGE_FOLDS = 4

NEAR_DUPLICATE_SIMILARITY = Similarity(shingle_words=3, min_percent=85)


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    return repartition_if_small(
        spark.read.parquet(f"{data_dir}/documents.parquet"), ["doc_id"]
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, vocab_dir: str | None = None
) -> DataFrame:
    """Encode and decode each text, returning its token count and digests of its ids and text."""
    tokenizer = load_tokenizer(vocabulary_file(BYTE_VOCABULARY, vocab_dir))
    encoded = bpe.encode(read_documents(spark, data_dir), tokenizer, packed=True)
    summary_cols = ["doc_id", "n_tokens", "ids_sha256"]
    with_digest = encoded.withColumn("ids_sha256", F.sha2("ids", 256))
    decoded = bpe.decode(with_digest, tokenizer, keep=summary_cols)
    return decoded.select(*summary_cols, F.sha2("text", 256).alias("decoded_sha256"))


def sequence_layout(docs: DataFrame, vocab_dir: str | None = None) -> DataFrame:
    """Return each document piece's position in the training sequences and its token id checksum."""
    with_checksum = (
        _pieces(docs, vocab_dir).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    )
    return packing.pack_pieces(with_checksum, SEQUENCE_TOKENS)


def training_sequences(docs: DataFrame, vocab_dir: str | None = None) -> DataFrame:
    """Assemble the sequences described by :func:`sequence_layout`, including their token ids."""
    packed = packing.pack_pieces(_pieces(docs, vocab_dir), SEQUENCE_TOKENS)
    return packing.assemble_sequences(packed)


def packed_pieces(
    spark: SparkSession, data_dir: str, vocab_dir: str | None = None
) -> DataFrame:
    """Return the :func:`sequence_layout` of the whole corpus."""
    return sequence_layout(read_documents(spark, data_dir), vocab_dir)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text's PII spans, with counts and a digest for the base kinds."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        entries = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(entries, ",")

    return pii.find_pii(read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in pii.BASE_KINDS
        ),
        F.sha2(format_spans(filter_spans(*pii.BASE_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def text_likelihoods(
    spark: SparkSession, data_dir: str, vocab_dir: str | None = None
) -> DataFrame:
    """Compute each text's log10 probability under subword and whole-word models of the corpus."""
    docs = read_documents(spark, data_dir)
    held_out = _is_held_out(LIKELIHOOD_FOLDS)
    vocabulary = load_vocabulary(vocabulary_file(PIECE_VOCABULARY, vocab_dir))
    model = lm_scoring.fit_corpus_model(docs.where(~held_out), vocabulary)
    return lm_scoring.score_texts(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.n_tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text's quality metrics, boilerplate lines and pass/fail result."""
    return quality.assess_quality(read_documents(spark, data_dir))


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each text's language using models trained on labels outside the held-out fold."""
    docs = read_documents(spark, data_dir)
    held_out = _is_held_out(LANGUAGE_FOLDS)
    models = language_id.fit_language_models(docs.where(~held_out))
    flagged_docs = docs.select("doc_id", held_out.alias("held_out"), "text")
    return language_id.identify_languages(
        flagged_docs, models, keep=["doc_id", "held_out"]
    )


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether it is the one to keep."""
    return near_duplicates.find_near_duplicates(
        read_documents(spark, data_dir), NEAR_DUPLICATE_SIMILARITY
    )


def _pieces(docs: DataFrame, vocab_dir: str | None) -> DataFrame:
    tokenizer = load_tokenizer(vocabulary_file(WORD_VOCABULARY, vocab_dir))
    return packing.split_into_pieces(docs, tokenizer, SEQUENCE_TOKENS, END_OF_DOCUMENT)


def _is_held_out(n_folds: int) -> Column:
    """Flag rows in the held-out fold. Rows with a null id have no fold and are used in training."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(HELD_OUT_FOLD)
