"""Token ids stored at a fixed width of as few bits as the vocabulary needs.

A data set is a folder of shards (``shard=<n>``), each a Parquet file whose rows are the
blocks of consecutive documents: ``doc_id``, ``tie`` (orders rows that share an id),
``n_tokens`` and ``bits``, the document's ids packed back to back from the lowest bit of
the first byte. Parquet's statistics lead a reader to the shard and row group of a
document, and id *i* of a block starts at bit *i x width*, so a range can be read alone.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from podium.llm.chunk_table import bpe_table, pack_ids
from podium.llm.common import range_part, range_splits, scratch_path
from podium.sources.inputs import read_table

END_ID = 2


def id_width(vocabulary: int) -> int:
    """Bits that the largest id of a vocabulary of this size needs."""
    return max(1, (vocabulary - 1).bit_length())


def _layout(width: int) -> tuple[int, int]:
    """The fewest ids that fill whole 64-bit words, and the number of those words."""
    shared = math.gcd(width, 64)
    return 64 // shared, width // shared


def pack_bits(ids: np.ndarray, width: int) -> bytes:
    """``ids`` at ``width`` bits each (1 to 32), padded to a whole byte."""
    lanes, wide = _layout(width)
    rows = -(-len(ids) // lanes)
    values = np.zeros((rows, lanes), np.uint64)
    values.ravel()[: len(ids)] = ids
    words = np.zeros((rows, wide), "<u8")
    for lane in range(lanes):
        word, shift = divmod(lane * width, 64)
        words[:, word] |= values[:, lane] << np.uint64(shift)
        if shift + width > 64:
            words[:, word + 1] |= values[:, lane] >> np.uint64(64 - shift)
    return words.tobytes()[: -(-len(ids) * width // 8)]


def unpack_bits(packed: bytes, width: int, count: int, start: int = 0) -> np.ndarray:
    """``count`` ids from number ``start`` on, read from the words that hold them alone."""
    lanes, wide = _layout(width)
    row, skip = divmod(start, lanes)
    rows = -(-(skip + count) // lanes)
    held = packed[row * wide * 8 : (row + rows) * wide * 8]
    words = np.frombuffer(held.ljust(rows * wide * 8, b"\0"), "<u8").reshape(rows, wide)
    values = np.empty((rows, lanes), np.uint64)
    for lane in range(lanes):
        word, shift = divmod(lane * width, 64)
        values[:, lane] = words[:, word] >> np.uint64(shift)
        if shift + width > 64:
            values[:, lane] |= words[:, word + 1] << np.uint64(64 - shift)
    return (values.ravel()[skip : skip + count] & np.uint64((1 << width) - 1)).astype("<u4")


def encode_packed(text: Column, tokenizer_path: str, end_id: int, width: int) -> Column:
    """Struct of ``n_tokens`` and ``bits``: a text's ids and ``end_id`` at ``width`` bits each."""

    @F.arrow_udf("n_tokens long, bits binary")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        table, end = bpe_table(tokenizer_path), pack_ids([end_id])
        for texts in batches:
            counts, blocks = [], []
            for text in texts:
                ids = np.frombuffer(table.ids(text.as_py()) + end, "<u4")
                counts.append(len(ids))
                blocks.append(pack_bits(ids, width))
            yield pa.StructArray.from_arrays(
                [pa.array(counts, pa.int64()), pa.array(blocks, pa.binary())], names=["n_tokens", "bits"]
            )

    return encode(text)


def unpacked_column(bits: Column, count: Column, width: int) -> Column:
    """The 32-bit ids (little-endian, packed in one binary value) of a block."""

    @F.arrow_udf("binary")
    def unpack(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for blocks, counts in batches:
            yield pa.array(
                (
                    unpack_bits(block.as_py(), width, n.as_py()).tobytes()
                    for block, n in zip(blocks, counts, strict=True)
                ),
                pa.binary(),
            )

    return unpack(bits, count)


def write_tokens(docs: DataFrame, path: str, tokenizer_path: str, vocabulary: int, end_id: int) -> None:
    """Encode every text of ``docs`` and store its ids under ``path`` in ascending doc_id order.

    Shards hold neighbouring ids, about as many as the session's shuffle partitions. Rows
    without a doc_id come first; rows that share one are ordered by their text's hash. A null
    text has the end id alone. An empty table writes no shard.
    """
    spark = docs.sparkSession
    splits = range_splits(docs, "doc_id", int(spark.conf.get("spark.sql.shuffle.partitions")))
    block = encode_packed(F.col("text"), tokenizer_path, end_id, id_width(vocabulary))
    (
        docs.select("doc_id", F.xxhash64("text").alias("tie"), block.alias("block"))
        .select(range_part("doc_id", splits).alias("shard"), "doc_id", "tie", "block.*")
        .repartition("shard")
        .sortWithinPartitions("shard", "doc_id", "tie")
        .write.partitionBy("shard")
        .parquet(path)
    )


def read_tokens(spark: SparkSession, path: str, vocabulary: int) -> DataFrame:
    """Blocks of a data set with their ids (32-bit, packed): shard, doc_id, tie, n_tokens, ids."""
    schema = "doc_id long, tie long, n_tokens long, bits binary, shard int"
    blocks = spark.read.schema(schema).parquet(path)
    ids = unpacked_column(F.col("bits"), F.col("n_tokens"), id_width(vocabulary))
    return blocks.select("shard", "doc_id", "tie", "n_tokens", ids.alias("ids"))


def with_starts(blocks: DataFrame) -> DataFrame:
    """Add ``start``: the number of ids in all blocks before this one.

    Running sums stay inside a shard; only one total per shard is summed in a single task.
    """
    order = Window.partitionBy("shard").orderBy("doc_id", "tie")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    totals = blocks.groupBy("shard").agg(F.sum("n_tokens").alias("total"))
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("shard", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("base"))
    return (
        blocks.withColumn("within", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))
        .join(F.broadcast(offsets), "shard")
        .withColumn("start", F.col("base") + F.col("within"))
        .drop("within", "base")
    )


def stored_tokens(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Encode all documents, store their ids, and report each document as read from the files."""
    from tokenizers import Tokenizer

    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    vocabulary = Tokenizer.from_file(path).get_vocab_size()
    out = scratch_path(spark, "tokens")
    write_tokens(read_table(spark, folder, "documents"), out, path, vocabulary, END_ID)
    blocks = read_tokens(spark, out, vocabulary)
    light = blocks.select("shard", "doc_id", "tie", "n_tokens", F.crc32("ids").alias("ids_crc32"))
    return with_starts(light).select("doc_id", "start", "n_tokens", "ids_crc32")
