import math
import random
import struct
import zlib
from collections import Counter, defaultdict

import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from duebook.llm.packing import (
    assemble_sequences,
    split_into_pieces,
    pack_pieces,
    plan_slots,
)
from duebook.llm.queries import SEQUENCE_TOKENS, WORD_VOCABULARY, packed_pieces
from duebook.llm.tokenizer import vocabulary_file
from tests.llm.support import (
    corpus,
    make_document,
    generate_text,
    add_conflicting_columns,
)


def pack_sequentially(lengths, capacity):
    large_lengths = sorted(length for length in lengths if 3 * length > capacity)
    fill_lengths = []
    while large_lengths:
        fill_lengths.append(large_lengths.pop())
        candidate_lengths = [
            length for length in large_lengths if length + fill_lengths[-1] <= capacity
        ]
        if candidate_lengths:
            large_lengths.remove(candidate_lengths[-1])
            fill_lengths[-1] += candidate_lengths[-1]
    for length in sorted(
        (length for length in lengths if 3 * length <= capacity), reverse=True
    ):
        candidate_fills = [fill for fill in fill_lengths if fill + length <= capacity]
        if candidate_fills:
            fill_lengths[fill_lengths.index(max(candidate_fills))] += length
        else:
            fill_lengths.append(length)
    return sorted(fill_lengths)


def get_contiguous_fill_lengths(placements):
    """Return the sorted fill lengths of all sequences from (sequence, offset, length) tuples."""
    fill_lengths = defaultdict(int)
    for sequence, offset, length in sorted(placements):
        assert offset == fill_lengths[sequence]
        fill_lengths[sequence] += length
    assert list(fill_lengths) == list(range(len(fill_lengths)))
    return sorted(fill_lengths.values())


@settings(deadline=None, database=None, derandomize=True, max_examples=300)
@given(st.lists(st.integers(1, 30), max_size=80))
def test_plan_matches_sequential_packing(lengths):
    placements = [
        (
            slots.first_sequence + sequence,
            slots.offset + slot * slots.length,
            slots.length,
        )
        for slots in plan_slots(Counter(lengths), 30)
        for sequence in range(slots.n_sequences)
        for slot in range(slots.per_sequence)
    ]
    assert sorted(length for _, _, length in placements) == sorted(lengths)
    assert get_contiguous_fill_lengths(placements) == pack_sequentially(lengths, 30)


def test_plan_size_is_bounded_for_trillions_of_pieces():
    rng = random.Random(1)
    histogram = {length: rng.randrange(10**9) for length in range(1, 4097)}
    assert len(plan_slots(histogram, 4096)) < 4096 * math.log2(4096)


def test_corpus_packing_matches_reference(spark, mixed_dir, mixed_rows):
    reference_tokenizer = tokenizers.Tokenizer.from_file(
        vocabulary_file(WORD_VOCABULARY)
    )
    expected = []
    for row in mixed_rows:
        token_ids = [
            *reference_tokenizer.encode(
                row["text"] or "", add_special_tokens=False
            ).ids,
            1,
        ]
        for piece, start in enumerate(range(0, len(token_ids), SEQUENCE_TOKENS)):
            piece_tokens = token_ids[start : start + SEQUENCE_TOKENS]
            checksum = zlib.crc32(struct.pack(f"<{len(piece_tokens)}I", *piece_tokens))
            expected.append((row["doc_id"], piece, start, len(piece_tokens), checksum))
    packed_rows = packed_pieces(spark, mixed_dir).collect()
    assert sorted(row[:5] for row in packed_rows) == sorted(expected)
    fill_lengths = get_contiguous_fill_lengths(
        (row.sequence_id, row.offset, row.length) for row in packed_rows
    )
    assert fill_lengths == pack_sequentially(
        [row.length for row in packed_rows], SEQUENCE_TOKENS
    )


def test_sequences_include_tokens_for_duplicate_and_null_doc_ids(spark, byte_tokenizer):
    rows = [make_document(1, generate_text(1, 30))] * 2 + [
        make_document(None, "a b"),
        make_document(2, None),
    ]
    docs = add_conflicting_columns(corpus(spark, rows), "pieces", "ids")
    pieces_df = add_conflicting_columns(
        split_into_pieces(docs, byte_tokenizer, 32, 0), "position", "offset"
    )
    packed_df = pack_pieces(pieces_df, 32)
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    assert (
        packed_df.count()
        == pieces_df.count()
        == sum(len(row.pieces) for row in sequences.values())
    )
    for row in packed_df.collect():
        assert sequences[row.sequence_id].ids[4 * row.offset :].startswith(row.ids)
        assert row.position == "clash"


@pytest.mark.parametrize("length", ["0", "33", "NULL"])
def test_invalid_piece_length_raises(spark, length):
    with pytest.raises(ValueError, match="no length from 1 to 32"):
        pack_pieces(spark.sql(f"SELECT 1 doc_id, 0 piece, bigint({length}) length"), 32)


def test_empty_input_returns_no_rows(spark, no_documents_dir):
    assert packed_pieces(spark, no_documents_dir).collect() == []
