"""Tokenising through a table of distinct text chunks.

Where no token can cross a chunk's edge, a text's ids are its chunks' ids in order. Each
distinct chunk is therefore segmented once per Python worker, and the ids of a text are
joined by looking its chunks up by position. The table is emptied when it is full, which
costs time but changes no result.

Ids travel as little-endian unsigned 32-bit integers in one binary value per text.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Callable, Iterable
from functools import lru_cache

TABLE_CHUNKS = 300_000

MARK = "▁"
_RUN_AND_WORD = re.compile(" +[^ ]*")
_SPACE_AFTER_WORD = re.compile(r"(?<=\S) ")
_SIGNS = ".,;:!?#*$%&|<>()\""


def pack_ids(ids: Iterable[int]) -> bytes:
    return array("I", ids).tobytes()


class ChunkTable(dict[str, bytes]):
    """Packed ids by chunk; ``encode`` gives those of a chunk seen for the first time."""

    def __init__(
        self,
        split: Callable[[str], list[str]],
        encode: Callable[[ChunkTable, str], bytes],
        split_with_care: Callable[[str], list[str]] | None = None,
        encode_whole: Callable[[str], bytes] | None = None,
        limit: int = TABLE_CHUNKS,
    ):
        super().__init__()
        self.split, self.encode, self.limit = split, encode, limit
        self.split_with_care, self.encode_whole = split_with_care, encode_whole

    def __missing__(self, chunk: str) -> bytes:
        ids = self[chunk] = self.encode(self, chunk)
        return ids

    def ids(self, text: str | None) -> bytes:
        """Packed ids of a text; null counts as empty."""
        if not text:
            return b""
        if len(self) > self.limit:
            self.clear()
        try:
            return b"".join(map(self.__getitem__, self.split(text)))
        except UnsafeEdge:
            return b"".join(map(self.encode_whole, self.split_with_care(text)))


class UnsafeEdge(Exception):
    """A chunk ends where a token might go on."""


def marked_words(text: str) -> list[str]:
    """A text's words with the spaces before them, less one space that the model adds itself.

    Pieces hold space markers only at their start, so none crosses from a word to the next
    marker. A text that already holds the marker character stays whole.
    """
    if MARK in text:
        return [text]
    if "  " in text or text[0] == " " or text[-1] == " ":
        return [chunk[1:] for chunk in _RUN_AND_WORD.findall(" " + text)]
    return text.split(" ")


def spaced_words(text: str) -> list[str]:
    """Chunks that each start at a space or line break."""
    if "\0" in text:
        raise UnsafeEdge
    return text.replace(" ", "\0 ").replace("\n", "\0\n").split("\0")


def words_after_words(text: str) -> list[str]:
    """Chunks that each start at a space after a non-space.

    Byte-level patterns join a space to the word after it and keep runs of white space
    apart from words, so no match crosses such an edge.
    """
    return [text] if "\0" in text else _SPACE_AFTER_WORD.sub("\0 ", text).split("\0")


def bare_words(text: str) -> list[str]:
    """Chunks between spaces and line breaks, for vocabularies that drop white space."""
    return text.replace("\n", " ").split(" ")


@lru_cache(maxsize=2)
def piece_table(model_path: str) -> ChunkTable:
    """The table of a SentencePiece model whose pieces cannot cross a space marker."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_path)
    lone_mark = pack_ids([model.piece_to_id(MARK)])
    return ChunkTable(
        marked_words, lambda _, chunk: pack_ids(model.encode(chunk)) if chunk else lone_mark
    )


def _byte_characters() -> dict[int, str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(others)}


@lru_cache(maxsize=4)
def bpe_table(tokenizer_path: str) -> ChunkTable:
    """The table of a byte-level BPE file of the tokenizers library.

    Words of Latin letters, with signs after them, go straight to the BPE model, as the
    file's pattern would cut them the same way; other chunks take the whole pipeline.
    Special tokens' strings in a text are ordinary text.
    """
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer

    whole = Tokenizer.from_file(tokenizer_path)
    whole.encode_special_tokens = True
    tokenize, characters = whole.model.tokenize, _byte_characters()
    drops_space = not whole.encode(" ", add_special_tokens=False).ids
    plain = re.compile(("" if drops_space else " ?") + "(?:[A-Za-zÀ-ÖØ-öø-ÿ]+|[" + re.escape(_SIGNS) + "]+)")

    def encode_whole(chunk: str) -> bytes:
        return pack_ids(whole.encode(chunk, add_special_tokens=False).ids)

    def encode(table: ChunkTable, chunk: str) -> bytes:
        if plain.fullmatch(chunk):
            if drops_space:
                chunk = chunk.lower()
            if not chunk.isascii() or chunk[0] == " ":
                chunk = chunk.encode().decode("latin-1").translate(characters)
            return pack_ids([token.id for token in tokenize(chunk)])
        word = chunk.rstrip(_SIGNS)
        if word != chunk and plain.fullmatch(word):
            return table[word] + table[chunk[len(word):]]
        return encode_whole(chunk)

    if drops_space:
        return ChunkTable(bare_words, encode)
    line_break = encode_whole("\n")

    def encode_safely(table: ChunkTable, chunk: str) -> bytes:
        if chunk[-1:].isspace():
            raise UnsafeEdge
        if chunk[:1] == "\n" and not chunk[1].isspace():
            return line_break + table[chunk[1:]]
        return encode(table, chunk)

    return ChunkTable(spaced_words, encode_safely, words_after_words, encode_whole)
