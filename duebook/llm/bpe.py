"""Byte-pair encoding (BPE) and decoding of a text column. Neither requires a shuffle.

Token ids are either an ``array<int>`` or *packed* into a binary of little-endian uint32 values,
which Spark transfers much faster and a training data loader can memory-map directly.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duebook.llm.blocks import map_blocks, whole_text
from duebook.llm.ragged import Ragged
from duebook.llm.tokenizer import Tokenizer

ID_BYTES = 4


def encode(
    docs: DataFrame,
    tokenizer: Tokenizer,
    *,
    packed: bool = False,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Tokenize ``text`` and return the ``keep`` columns, ``n_tokens`` and ``ids``.

    Empty text produces no tokens.
    """

    def encode_block(texts: pa.Array) -> tuple:
        ids = tokenizer.encode(texts.to_pylist())
        return ids.lengths, ids.to_binary() if packed else ids.to_lists()

    outputs = {"n_tokens": "bigint", "ids": "binary" if packed else "array<int>"}
    return map_blocks(docs, encode_block, [whole_text()], outputs, keep)


def decode(
    encoded_df: DataFrame, tokenizer: Tokenizer, *, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Decode packed or array ``ids`` and return the ``keep`` columns and ``text``.

    Special tokens are rendered as text. Null and unknown ids are skipped, and incomplete UTF-8
    sequences become U+FFFD. A null ``ids`` value decodes to an empty string.
    """

    def decode_block(ids: pa.Array) -> tuple:
        return (tokenizer.decode(_unpack_token_ids(ids)),)

    return map_blocks(
        encoded_df, decode_block, [F.col("ids")], {"text": "string"}, keep
    )


def _unpack_token_ids(ids: pa.Array) -> Ragged:
    if pa.types.is_list(ids.type):
        values = ids.flatten().fill_null(-1).to_numpy().astype(np.uint64)
        return Ragged.of_lengths(
            values, pc.list_value_length(ids).fill_null(0).to_numpy()
        )
    packed = Ragged.of_bytes(ids.fill_null(b"").to_pylist())
    if (packed.offsets % ID_BYTES).any():
        raise ValueError(f"packed ids must have {ID_BYTES} bytes each")
    return Ragged(packed.values.view("<u4"), packed.offsets // ID_BYTES)
