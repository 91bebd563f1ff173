"""Pipeline that turns raw documents into packed training sequences.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA OUTPUT

Each stage consumes the previous stage's output. Results are written as Parquet and read back, so
every intermediate corpus can be inspected and losing an executor never reruns a completed stage.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.llm import language_id, near_duplicates, pii, quality
from duebook.llm.queries import read_documents, sequence_layout, training_sequences
from duebook.session import build_session
from duebook.sources.folders import require_new_path, new_scratch_path, write_table


def filter_by_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Strip per-source boilerplate lines and drop short, repetitive or heavily stripped texts."""
    return _recompute_n_chars(quality.remove_boilerplate(docs))


def filter_by_language(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that do not match any of the corpus's labelled languages."""
    return language_id.filter_identified(docs, language_id.fit_language_models(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document per near-duplicate group (80% overlap of five-word shingles)."""
    return near_duplicates.drop_near_duplicates(docs)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Replace addresses, numbers and credentials with placeholders naming the PII type."""
    return _recompute_n_chars(pii.redact(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize the documents and assign each segment a position in a training sequence."""
    return sequence_layout(docs)


STAGES = [
    ("quality_rules", filter_by_quality),
    ("language_id", filter_by_language),
    ("near_dedup", deduplicate),
    ("pii", redact_personal_data),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents`` and return the final stage's output.

    Each stage writes to its own subdirectory of ``output_dir``, which must be a new path and
    defaults to one under ``spark.checkpoint.dir``.
    """
    output_dir = output_dir or new_scratch_path(spark, "corpus")
    require_new_path(spark, output_dir)
    docs = read_documents(spark, data_dir)
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, data_dir), f"{output_dir}/{name}")
    return docs


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", F.length("text").cast("bigint"))


def main() -> None:
    """Run the pipeline, then write the packed token ids to ``sequences``."""
    parser = argparse.ArgumentParser(
        description="Turn documents into packed training sequences."
    )
    parser.add_argument("data", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the stages' tables")
    args = parser.parse_args()
    spark = build_session("corpus pipeline")
    run(spark, args.data, args.output)
    cleaned_df = spark.read.parquet(f"{args.output}/pii")
    write_table(training_sequences(cleaned_df), f"{args.output}/sequences")


if __name__ == "__main__":
    main()
