"""Quality filtering and boilerplate removal based on cross-document line frequency.

Menus, footers and notices repeat across a host's pages. Lines are normalised and hashed, and each
hash is counted over the host's distinct documents. Lines above the thresholds are removed, and
documents with too little remaining text are rejected. This shuffles only hashes, grouped by line,
so even a host with a third of the corpus does not cause skew.

Near-duplicates also share lines. Documents that would lose a lot of text are therefore compared in
full, and the first in each group keeps the lines that are frequent only due to near-duplicates.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duebook.llm.blocks import BLOCK_BYTES, map_blocks, named, whole_text
from duebook.llm.dedup.verification import Similarity
from duebook.llm.near_duplicates import MAX_BROADCAST_IDS, find_near_duplicates
from duebook.llm.ragged import Ragged, split_words
from duebook.operators.skew import join_skewed
from duebook.sources.folders import Keep, materialize, scratch_tables

SYMBOLS = b"#*$%&|<>"
WINDOW_WORDS = 8

METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Whitespace and UTF-8 continuation bytes.
_NOT_WORD_CHARACTERS = b" \t\n\v\f\r" + bytes(range(0x80, 0xC0))
_DIGITS_TO_ZERO = bytes.maketrans(b"123456789", b"0" * 9)

# Use smaller blocks than the default because each word is copied into every window containing it.
_PROFILE_BYTES = BLOCK_BYTES // 4


@dataclass(frozen=True)
class QualityRules:
    # Base checks: minimum word count and maximum percentage of words in repeated windows.
    min_words: int = 20
    max_repeat_percent: int = 30
    # A line is removed if it appears in more than this many of a host's documents.
    max_line_documents: int = 4
    # Short lines repeat by chance, so they must also exceed this fraction of the host's documents.
    max_line_share: float = 0.002
    # Reject a document left with under this percentage of its words, or under ``min_words``.
    min_surviving_percent: int = 25
    # A line with fewer words than this is considered short.
    long_line_words: int = 8
    # Similarity settings for near-duplicate detection.
    similarity: Similarity = Similarity()


def assess_quality(
    docs: DataFrame, rules: QualityRules = QualityRules(), host_col: str = "source"
) -> DataFrame:
    """Compute quality metrics for each ``text`` and apply ``rules``.

    Words are split on ASCII whitespace. Besides ``doc_id`` and ``n_words``, the result has:

    - ``word_chars`` and ``n_symbols``: counts of code points in words and in :data:`SYMBOLS`;
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line;
    - ``n_repeat_words``: words in a window of :data:`WINDOW_WORDS` that occurs more than once;
    - ``base_failed``: whether these metrics alone reject the document (true for empty text);
    - ``kept``: whether it passes the base checks and retains enough words after line removal;
    - ``removed_lines`` (zero-based line numbers) and ``n_removed_words``.

    Line comparison ignores case, spacing and digit values. Exact duplicates count as one document;
    choosing among them is left to deduplication. Near-duplicates count as one only for the document
    with the lowest id, so their text is not lost entirely. Null hosts are treated as a single host.
    """
    with scratch_tables(docs.sparkSession, "quality") as checkpoint:
        results = _compute_quality_results(docs, rules, host_col, checkpoint)
        return materialize(
            results.select("key.doc_id", "*").drop("key"), "quality-verdicts"
        )


def remove_boilerplate(
    docs: DataFrame, rules: QualityRules = QualityRules(), host_col: str = "source"
) -> DataFrame:
    """Return the rows :func:`assess_quality` keeps, with all columns and boilerplate removed."""
    with scratch_tables(docs.sparkSession, "quality") as checkpoint:
        changes = _compute_quality_results(docs, rules, host_col, checkpoint).where(
            "NOT kept OR size(removed_lines) > 0"
        )
        changes = materialize(
            changes.select("key", "kept", "removed_lines").distinct(), "changes"
        )
    retained_docs = (
        docs.select(_key(host_col), F.struct(*map(named, docs.columns)).alias("row"))
        .join(changes, "key", "left")
        .where("kept IS NOT FALSE")
        .select(
            F.col("row").withField("text", F.lit("")).alias("row"),
            "row.text",
            "removed_lines",
        )
    )
    inputs = [whole_text(), F.col("removed_lines")]
    cleaned = map_blocks(
        retained_docs, _remove_lines, inputs, {"text": "string"}, ["row"]
    )
    return cleaned.withColumn(
        "row", F.col("row").withField("text", F.col("text"))
    ).select("row.*")


def _key(host_col: str) -> Column:
    """Build a join key separating rows whose results may differ, even with null or equal ids."""
    content_hash = F.xxhash64(named(host_col), whole_text())
    return F.struct(F.col("doc_id"), content_hash.alias("content")).alias("key")


def _compute_quality_results(
    docs: DataFrame, rules: QualityRules, host_col: str, checkpoint: Keep
) -> DataFrame:
    keyed = docs.select(
        _key(host_col), F.xxhash64(named(host_col)).alias("host"), "text"
    )
    outputs = dict.fromkeys(METRIC_COLUMNS, "bigint")
    outputs["lines"] = "array<struct<number: int, line: bigint, words: int>>"
    profiles = checkpoint(
        map_blocks(
            keyed,
            _profile_texts,
            [whole_text()],
            outputs,
            ["key", "host"],
            _PROFILE_BYTES,
        )
    )

    lines = profiles.select("key", "host", F.inline("lines"))
    frequent = checkpoint(_find_frequent_lines(profiles, lines, rules, checkpoint))
    removals = checkpoint(
        join_skewed(lines, frequent, ["host", "line"], spread_by=["key", "number"])
    )
    results = _apply_quality_rules(profiles, removals, rules)

    # A retained document that loses fewer words than this is still a near-duplicate of its original.
    has_high_loss = F.col("n_removed_words") > (1 - rules.similarity.threshold) * F.col(
        "n_words"
    )
    candidates = results.where(~F.col("base_failed") & (has_high_loss | ~F.col("kept")))
    ids = checkpoint(candidates.select(F.xxhash64("key").alias("doc_id")))
    n_ids = ids.count()
    if not n_ids:
        return results
    texts = keyed.withColumn("doc_id", F.xxhash64("key")).join(
        F.broadcast(ids) if n_ids <= MAX_BROADCAST_IDS else ids, "doc_id", "left_semi"
    )
    exempt_lines = _find_exempt_lines(
        removals,
        _group_near_duplicates(checkpoint(texts), rules, checkpoint),
        checkpoint,
    )
    return _apply_quality_rules(
        profiles, removals.join(exempt_lines, ["key", "number"], "left_anti"), rules
    )


def _apply_quality_rules(
    profiles: DataFrame, removals: DataFrame, rules: QualityRules
) -> DataFrame:
    removals_by_doc = removals.groupBy("key").agg(
        F.sort_array(F.collect_set(F.struct("number", "words"))).alias("removed")
    )
    n_words = F.col("n_words")
    n_remaining = F.col("n_words") - F.col("n_removed_words")
    is_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * n_words
    base_failed = (n_words < rules.min_words) | is_repetitive
    mostly_removed = 100 * n_remaining < rules.min_surviving_percent * n_words
    too_few_remaining = (n_remaining < rules.min_words) | mostly_removed
    n_removed = F.aggregate(
        "removed.words", F.lit(0).cast("bigint"), lambda acc, x: acc + x
    )
    return (
        profiles.join(removals_by_doc, "key", "left")
        .withColumn("n_removed_words", F.coalesce(n_removed, F.lit(0)))
        .select(
            "key",
            *METRIC_COLUMNS,
            base_failed.alias("base_failed"),
            (~base_failed & ~too_few_remaining).alias("kept"),
            F.coalesce("removed.number", F.array()).alias("removed_lines"),
            "n_removed_words",
        )
    )


def _find_frequent_lines(
    profiles: DataFrame, lines: DataFrame, rules: QualityRules, checkpoint: Keep
) -> DataFrame:
    """Return each ``host`` and ``line`` over its document limit, with the excess as ``surplus``."""
    doc_count = F.count_distinct("key.content")
    host_counts = profiles.groupBy("host").agg(doc_count.alias("host_documents"))
    repeated_lines = (
        lines.groupBy("host", "line")
        .agg(doc_count.alias("documents"), F.max("words").alias("words"))
        .where(F.col("documents") > rules.max_line_documents)
    )
    share_limit = F.floor(rules.max_line_share * F.col("host_documents"))
    short_line_limit = F.when(F.col("words") < rules.long_line_words, share_limit)
    limit = F.greatest(F.lit(rules.max_line_documents), short_line_limit)
    return (
        join_skewed(
            checkpoint(repeated_lines), host_counts, ["host"], spread_by=["line"]
        )
        .select("host", "line", (F.col("documents") - limit).alias("surplus"))
        .where("surplus > 0")
    )


def _group_near_duplicates(
    texts: DataFrame, rules: QualityRules, checkpoint: Keep
) -> DataFrame:
    """Return each ``key`` with its ``component_id`` and an ``is_first`` flag per host and group."""
    groups = find_near_duplicates(texts, rules.similarity).select(
        "doc_id", "component_id"
    )
    members = checkpoint(
        texts.drop("text").distinct().join(groups.distinct(), "doc_id")
    )
    first_hash = F.min_by("key.content", F.struct(F.isnull("key.doc_id"), "key"))
    first_docs = members.groupBy("host", "component_id").agg(first_hash.alias("first"))
    return join_skewed(
        members, first_docs, ["host", "component_id"], spread_by=["doc_id"]
    ).select(
        "key",
        "component_id",
        (F.col("key.content") == F.col("first")).alias("is_first"),
    )


def _find_exempt_lines(
    removals: DataFrame, members: DataFrame, checkpoint: Keep
) -> DataFrame:
    """Return the lines exempt from removal in each near-duplicate group's first document.

    A line is exempt if it is within its limit when each group counts as one document.
    """
    group_removals = checkpoint(removals.join(members, "key"))
    n_duplicates = F.count_distinct("key.content") - F.count_distinct("component_id")
    within_limit = (
        group_removals.groupBy("host", "line", "surplus")
        .agg(n_duplicates.alias("copies"))
        .where("copies >= surplus")
    )
    first_doc_lines = group_removals.where("is_first")
    exempt_lines = join_skewed(
        first_doc_lines,
        within_limit,
        ["host", "line"],
        "left_semi",
        spread_by=["key", "number"],
    )
    return checkpoint(exempt_lines.select("key", "number"))


def _profile_texts(texts: pa.Array) -> tuple:
    encoded = texts.cast(pa.large_binary()).to_pylist()
    words, _ = split_words(encoded)
    return (
        words.lengths,
        [len(text.translate(None, _NOT_WORD_CHARACTERS)) for text in encoded],
        [len(text) - len(text.translate(None, SYMBOLS)) for text in encoded],
        list(map(_count_duplicate_lines, encoded)),
        _count_words_in_repeated_windows(words),
        list(map(_hash_lines, texts.to_pylist())),
    )


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _count_words_in_repeated_windows(words: Ragged) -> np.ndarray:
    """Count each text's words in repeated windows, matched exactly on text index and word ids."""
    row_ids = words.owners()
    max_offset = WINDOW_WORDS - 1
    starts = np.flatnonzero(row_ids[:-max_offset] == row_ids[max_offset:])
    columns = [
        row_ids[starts],
        *(words.values[starts + offset] for offset in range(WINDOW_WORDS)),
    ]
    window_ids, _ = Ragged.of_matrix(np.column_stack(columns)).distinct()
    repeated_starts = starts[np.bincount(window_ids)[window_ids] > 1]
    in_repeated_window = np.zeros(len(row_ids), bool)
    for offset in range(WINDOW_WORDS):
        in_repeated_window[repeated_starts + offset] = True
    return words.sums(in_repeated_window)


def _hash_lines(text: str) -> list[tuple[int, int, int]]:
    """Return the line number, signed hash and word count of each non-blank line."""
    lines = map(
        bytes.split, text.lower().encode().translate(_DIGITS_TO_ZERO).split(b"\n")
    )
    return [
        (
            line_number,
            xxhash.xxh3_64_intdigest(b" ".join(words)) - (1 << 63),
            len(words),
        )
        for line_number, words in enumerate(lines)
        if words
    ]


def _remove_lines(texts: pa.Array, removed_lines: pa.Array) -> tuple:
    def clean_text(text: str, line_numbers: list[int] | None) -> str:
        to_remove = set(line_numbers or ())
        lines = enumerate(text.split("\n"))
        return "\n".join(
            line for line_number, line in lines if line_number not in to_remove
        )

    return (list(map(clean_text, texts.to_pylist(), removed_lines.to_pylist())),)
