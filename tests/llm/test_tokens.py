"""Token ids, their files and their packing, against the tokenizer libraries."""

import os
import random
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from podium.llm.bpe_text import encode_bpe
from podium.llm.chunk_table import bpe_table, piece_table
from podium.llm.packing import first_fit_decreasing, pack_documents, pack_pieces, placed_pieces, tokenizer_path
from podium.llm.piece_codec import decode_pieces, encode_pieces
from podium.llm.token_files import (
    id_width, pack_bits, read_tokens, unpack_bits, with_starts, write_tokens,
)

FOLDER = os.environ["TOKENIZER_DIR"]
PIECES = os.path.join(FOLDER, "piece_bpe_32k.model")
ODD = [
    "", " ", "  ", "a  b\n c", "\n \n x", "a\xa0 b", "\x1c x\x1d y", "don't I'll 'S", "a▁ b", "ﬁ Å Å ǅ",
    "İstanbul ΣΑΣ", "x\0 y", "<|endoftext|> a<|startoftext|>b", "a,, b.\"", "12 345,", "\t", "x" * 5000,
    "line one.\nLine two\n\nLine four ", "été. naïve?!", "日本語 テキスト",
]


def random_texts(count: int) -> list[str]:
    rng = random.Random(1)
    return ["".join(rng.choice(" \n\t  aAéßΣ1.,'\"　\xa0́▁s") for _ in range(rng.randrange(30))) for _ in range(count)]


def ids(packed: bytes) -> list[int]:
    return np.frombuffer(packed, "<u4").tolist()


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_chunked_bpe_equals_library(name):
    from tokenizers import Tokenizer

    whole = Tokenizer.from_file(os.path.join(FOLDER, name))
    whole.encode_special_tokens = True
    table = bpe_table(os.path.join(FOLDER, name))
    for text in ODD + random_texts(1500):
        assert ids(table.ids(text)) == whole.encode(text, add_special_tokens=False).ids, repr(text)
    assert table.ids(None) == b""


def test_full_table_changes_no_ids():
    table = piece_table(PIECES)
    before = table.ids("one two three")
    table.limit, limit = 1, table.limit
    assert table.ids("one two three") == before
    table.limit = limit


def test_pieces_round_trip(spark):
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=PIECES)
    texts = [None, *ODD, *random_texts(500)]
    rows = (
        spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "i int, text string, ids string")
        .select("i", encode_pieces(F.col("text"), PIECES).alias("ids"))
        .select("i", "ids", decode_pieces(F.col("ids"), PIECES).alias("decoded"))
        .collect()
    )
    for i, found, decoded in rows:
        want = model.encode(texts[i] or "") + [2]
        assert (found, decoded) == (want, model.decode(want))


@pytest.mark.parametrize("width", [1, 7, 16, 17, 31, 32])
def test_bit_packing_round_trip(width):
    values = np.random.default_rng(width).integers(0, 1 << width, 1000).astype("<u4")
    packed = pack_bits(values, width)
    assert len(packed) == -(-1000 * width // 8)
    assert (unpack_bits(packed, width, 1000) == values).all()
    assert (unpack_bits(packed, width, 321, start=77) == values[77:398]).all()
    assert unpack_bits(pack_bits(values[:0], width), width, 0).size == 0


def test_width_holds_largest_id():
    assert [id_width(n) for n in (1, 2, 3, 49_408, 65_536, 65_537)] == [1, 1, 2, 16, 16, 17]


def test_token_files_keep_order_and_ids(spark, scratch):
    path = os.path.join(FOLDER, "word_bpe_49k.json")
    rows = [(9, "last words"), (3, None), (None, "no id"), (3, "same id"), (5, ""), (4, "word " * 3000)]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in rows], "doc_id long, text string, bits string")
    write_tokens(docs, f"{scratch}/out", path, 49_408, end_id=2)
    found = with_starts(read_tokens(spark, f"{scratch}/out", 49_408)).orderBy("start").collect()
    assert [r.doc_id for r in found] == [None, 3, 3, 4, 5, 9]
    want = sorted((i or -1, bpe_table(path).ids(t) + b"\2\0\0\0") for i, t in rows)
    assert sorted((r.doc_id or -1, bytes(r.ids)) for r in found) == want
    ends = np.cumsum([r.n_tokens for r in found])
    assert [r.start for r in found] == [0, *ends[:-1]]


def test_no_documents_write_no_tokens(spark, scratch):
    docs = spark.createDataFrame([], "doc_id long, text string")
    write_tokens(docs, f"{scratch}/out", os.path.join(FOLDER, "word_bpe_49k.json"), 49_408, end_id=2)
    assert with_starts(read_tokens(spark, f"{scratch}/out", 49_408)).count() == 0


def test_first_fit_decreasing_equals_plain_search():
    rng = np.random.default_rng(3)
    lengths = rng.integers(1, 101, 500)
    sequence, offset = first_fit_decreasing(lengths, 100)
    room: list[int] = []
    for i in np.argsort(-lengths, kind="stable"):
        at = next((n for n, left in enumerate(room) if left >= lengths[i]), len(room))
        if at == len(room):
            room.append(100)
        assert (sequence[i], offset[i]) == (at, 100 - room[at])
        room[at] -= lengths[i]


def test_packing_places_every_token_once(spark):
    texts = [None, "", "word " * 5000, *["some words of text " * n for n in range(1, 120)], "same", "same"]
    docs = spark.createDataFrame([(7, t, 1) for t in texts], "doc_id long, text string, offset int")
    rows = placed_pieces(pack_documents(docs, tokenizer_path())).collect()
    table = bpe_table(tokenizer_path())
    pieces = []
    for text in texts:
        packed = table.ids(text) + bytes(4)
        pieces += [
            (at // 4096 * 1024, crc32(packed[at : at + 4096]), len(packed) // 4) for at in range(0, len(packed), 4096)
        ]
    assert sorted((r.start, r.ids_crc32, r.doc_tokens) for r in rows) == sorted(pieces)
    by_sequence: dict[int, list] = {}
    for r in rows:
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for placed in by_sequence.values():
        end = 0
        for offset, length in sorted(placed):
            assert offset == end
            end += length
        assert end <= 1024


@pytest.mark.parametrize("group_pieces", [16_384, 7])
def test_sequences_hold_the_tokens_of_all_documents(spark, group_pieces):
    texts = {i: f"text {i} " * (i * i) for i in range(60)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found: dict[int, dict[int, list[int]]] = {i: {} for i in texts}
    rows = pack_documents(docs, tokenizer_path(), group_pieces=group_pieces).collect()
    for row in rows:
        tokens = ids(row.ids)
        assert len(tokens) == sum(p.length for p in row.pieces) <= 1024
        for p in row.pieces:
            found[p.doc_id][p.start] = tokens[p.offset : p.offset + p.length]
    assert len({row.sequence_id for row in rows}) == len(rows)
    table = bpe_table(tokenizer_path())
    for i, text in texts.items():
        assert [t for _, part in sorted(found[i].items()) for t in part] == [*ids(table.ids(text)), 0]


def test_groups_are_packed_apart(spark):
    pieces = spark.range(1000).select(F.col("id"), F.lit(600).cast("long").alias("length"))
    rows = pack_pieces(pieces, group_pieces=64)
    assert rows.select("sequence_id").distinct().count() == 1000
    assert pack_pieces(pieces.limit(0)).count() == 0


def test_bpe_column_treats_null_as_empty(spark):
    docs = spark.createDataFrame([(None,), ("",)], "text string")
    found = docs.select(encode_bpe(F.col("text"), tokenizer_path(), 0)).collect()
    assert [bytes(r[0]) for r in found] == [bytes(4)] * 2
