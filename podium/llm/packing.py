"""Packing of tokenised documents into training sequences of bounded length.

Documents are cut into pieces of one sequence length. Whole pieces fill sequences of their
own. The rest are dealt at random into groups, and each group is packed by first-fit
decreasing: the longest piece first, each into the first sequence with room. A tournament
tree over the sequences' free room finds that sequence in logarithmic time.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField, StructType

from podium.llm.bpe_text import encode_bpe
from podium.sources.inputs import read_table

SEQUENCE_TOKENS = 1024
GROUP_PIECES = 16_384
BATCH_ROWS = 1_024
END_ID = 0


class RoomTree:
    """Free room of sequences in a tournament tree: each node holds its subtree's most room."""

    def __init__(self, count: int, room: int):
        self.leaves = 1 << max(0, count - 1).bit_length()
        self.most = [room] * (2 * self.leaves)

    def place(self, length: int) -> tuple[int, int]:
        """Take ``length`` from the first sequence that has it: its number and former room."""
        most, node = self.most, 1
        while node < self.leaves:
            node *= 2
            node += most[node] < length
        at, room = node - self.leaves, most[node]
        most[node] = room - length
        while node > 1:
            node //= 2
            most[node] = max(most[2 * node], most[2 * node + 1])
        return at, room


def first_fit_decreasing(lengths: np.ndarray, room: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each length; lengths lie between 1 and ``room``."""
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    order = np.argsort(-lengths, kind="stable")
    whole = int((lengths == room).sum())
    sequence[order[:whole]] = np.arange(whole)
    tree = RoomTree(len(lengths) - whole, room)
    for i in order[whole:].tolist():
        at, left = tree.place(int(lengths[i]))
        sequence[i], offset[i] = whole + at, room - left
    return sequence, offset


def token_pieces(ids: Column, length: int = SEQUENCE_TOKENS) -> Column:
    """Consecutive pieces (start, length, ids) of packed 32-bit ids, none longer than ``length``."""
    count = F.octet_length(ids) / 4
    starts = F.sequence(F.lit(0), F.greatest(count.cast("int") - 1, F.lit(0)), F.lit(length))
    return F.transform(
        starts,
        lambda start: F.struct(
            start.cast("long").alias("start"),
            F.least(count - start, F.lit(length)).cast("long").alias("length"),
            F.substring(ids, start * 4 + 1, F.lit(length * 4)).alias("ids"),
        ),
    )


def _packed_groups(
    pieces: DataFrame, room: int, group_pieces: int, schema: StructType, finish: Callable[[pa.Table], pa.Table]
) -> DataFrame:
    """What ``finish`` makes of each group of pieces with their ``sequence_id`` and ``offset``."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 36

        def packed(group: pa.Table) -> Iterator[pa.RecordBatch]:
            nonlocal first
            sequence, offset = first_fit_decreasing(group["length"].to_numpy(), room)
            group = group.drop(["__deal"]).append_column("sequence_id", pa.array(first + sequence))
            first += int(sequence.max()) + 1
            yield from finish(group.append_column("offset", pa.array(offset))).to_batches(BATCH_ROWS)

        waiting, rows = [], 0
        for batch in batches:
            waiting.append(batch)
            rows += batch.num_rows
            while rows >= group_pieces:
                table = pa.Table.from_batches(waiting).combine_chunks()
                yield from packed(table.slice(0, group_pieces))
                waiting, rows = table.slice(group_pieces).to_batches(), rows - group_pieces
        if rows:
            yield from packed(pa.Table.from_batches(waiting).combine_chunks())

    dealt = pieces.withColumn("__deal", F.rand(7)).repartition("__deal").sortWithinPartitions("__deal")
    return dealt.mapInArrow(pack, schema)


def pack_pieces(
    pieces: DataFrame, room: int = SEQUENCE_TOKENS, group_pieces: int = GROUP_PIECES
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a column ``length`` (1 to ``room``).

    Rows are dealt at random, so repeated rows and long documents spread over all tasks, and a
    task holds one group of ``group_pieces`` rows at a time. Columns of the same names are
    replaced; an empty table gives an empty result.
    """
    kept = pieces.drop("sequence_id", "offset")
    schema = StructType(
        [*kept.schema.fields, StructField("sequence_id", LongType()), StructField("offset", LongType())]
    )
    return _packed_groups(kept, room, group_pieces, schema, lambda group: group)


def joined_pieces(group: pa.Table) -> pa.Table:
    """One row per sequence: its ``sequence_id``, its ``ids`` and the ``pieces`` they come from."""
    group = group.sort_by([("sequence_id", "ascending"), ("offset", "ascending")]).combine_chunks()
    sequence = group["sequence_id"].to_numpy()
    starts = np.flatnonzero(np.diff(sequence, prepend=-1))
    bounds = np.append(starts, len(sequence)).astype(np.int32)
    ends = np.append(0, np.cumsum(group["length"].to_numpy() * 4))
    ids = pa.concat_arrays(group["ids"].chunks)
    data = ids.buffers()[2]
    first = np.frombuffer(ids.buffers()[1], np.int32)[ids.offset]
    joined = pa.Array.from_buffers(
        pa.binary(), len(starts), [None, pa.py_buffer((first + ends[bounds]).astype(np.int32)), data]
    )
    pieces = group.drop(["sequence_id", "ids"]).to_struct_array()
    return pa.table({
        "sequence_id": sequence[starts],
        "ids": joined,
        "pieces": pa.ListArray.from_arrays(pa.array(bounds), pa.concat_arrays(pieces.chunks)),
    })


def pack_documents(
    docs: DataFrame, tokenizer: str, room: int = SEQUENCE_TOKENS, group_pieces: int = GROUP_PIECES
) -> DataFrame:
    """Training sequences of at most ``room`` tokens that hold every token of every document once.

    Returns ``sequence_id``, ``ids`` (packed 32-bit token ids) and ``pieces``, which tells for each
    piece in order its doc_id, its start and length in the document, the document's doc_tokens
    and its offset in the sequence.
    """
    pieces = (
        docs.select("doc_id", encode_bpe(F.col("text"), tokenizer, END_ID).alias("ids"))
        .select(
            "doc_id",
            (F.octet_length("ids") / 4).cast("long").alias("doc_tokens"),
            F.explode(token_pieces(F.col("ids"), room)).alias("piece"),
        )
        .select("doc_id", "piece.start", "piece.length", "doc_tokens", "piece.ids")
    )
    told = StructType([*pieces.drop("ids").schema.fields, StructField("offset", LongType())])
    schema = StructType([
        StructField("sequence_id", LongType()), StructField("ids", BinaryType()), StructField("pieces", ArrayType(told))
    ])
    return _packed_groups(pieces, room, group_pieces, schema, joined_pieces)


def placed_pieces(sequences: DataFrame) -> DataFrame:
    """Where each piece of each document lies, with a checksum of the ids found there.

    Returns doc_id, start, length, ids_crc32, doc_tokens, sequence_id and offset.
    """
    placed = F.transform("pieces", lambda piece: F.struct(
        piece["doc_id"].alias("doc_id"), piece["start"].alias("start"), piece["length"].alias("length"),
        F.crc32(F.substring(F.col("ids"), piece["offset"] * 4 + 1, piece["length"] * 4)).alias("ids_crc32"),
        piece["doc_tokens"].alias("doc_tokens"), F.col("sequence_id"), piece["offset"].alias("offset"),
    ))
    return sequences.select(F.explode(placed).alias("piece")).select("piece.*")


def tokenizer_path(tokenizers: str | None = None) -> str:
    """The BPE file in the folder of tokenizers, ``TOKENIZER_DIR`` by default."""
    return os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where all documents of the folder lie in sequences of at most 1,024 tokens."""
    return placed_pieces(pack_documents(read_table(spark, folder, "documents"), tokenizer_path()))
