"""Byte-level BPE ids of whole texts."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from podium.llm.chunk_table import bpe_table, pack_ids


def encode_bpe(text: Column, tokenizer_path: str, end_id: int) -> Column:
    """Packed 32-bit ids of a text with ``end_id`` after them; null counts as empty."""

    @F.arrow_udf("binary")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        table, end = bpe_table(tokenizer_path), pack_ids([end_id])
        for texts in batches:
            yield pa.array((table.ids(text.as_py()) + end for text in texts), pa.binary())

    return encode(text)
