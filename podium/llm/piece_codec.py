"""SentencePiece encoding and decoding of whole texts."""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.llm.chunk_table import pack_ids, piece_table
from podium.sources.inputs import read_table

END_ID = 2


def encode_pieces(text: Column, model_path: str, end_id: int = END_ID) -> Column:
    """The ids of a text with ``end_id`` after them, exactly as the library gives them.

    A null or empty text has the end id alone. The model file must be readable at
    ``model_path`` on every executor.
    """

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        table, end = piece_table(model_path), pack_ids([end_id])
        for texts in batches:
            packed, ends = bytearray(), [0]
            for text in texts:
                packed += table.ids(text.as_py())
                packed += end
                ends.append(len(packed) // 4)
            values = np.frombuffer(packed, dtype="<i4")
            yield pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values))

    return encode(text)


@lru_cache(maxsize=2)
def _model(model_path: str):
    import sentencepiece

    return sentencepiece.SentencePieceProcessor(model_file=model_path)


def decode_pieces(ids: Column, model_path: str) -> Column:
    """The text that the library decodes from an array of ids; null gives null."""

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = _model(model_path)
        for arrays in batches:
            ends, values = arrays.offsets.to_pylist(), arrays.values.to_numpy(zero_copy_only=False)
            texts = (model.decode(values[a:b].tolist()) for a, b in zip(ends, ends[1:]))
            known = arrays.is_valid().to_pylist()
            yield pa.array((t if k else None for t, k in zip(texts, known)), pa.string())

    return decode(ids)


def piece_round_trip(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Ids of every document and the text decoded from them, as digests to compare runs by."""
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encoded = read_table(spark, folder, "documents").select(
        "doc_id", encode_pieces(F.col("text"), path).alias("ids")
    )
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2(decode_pieces(F.col("ids"), path), 256).alias("decoded_sha256"),
    )
