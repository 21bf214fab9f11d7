"""Fingerprints whose agreement falls with the edit distance of texts.

A random walk reads a text: each step puts out the character under a cursor, and a bit that all
texts share, drawn for the step and the character, says whether the cursor moves on. After an
edit two walks fall back in step, so edit distance becomes Hamming distance between outputs. A
fingerprint samples the output at shared steps, equally many in every doubling of length, and
keeps a hexadecimal digit of each. Two fingerprints are candidates if a band of neighbouring
samples agrees, and are then verified sample by sample.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from podium.llm.common import range_part, range_splits
from podium.sources.inputs import read_table

SAMPLES = 32  # in each doubling of length
BAND = 4
PERIOD = 64  # steps after which the shared bits repeat
FEW = 24  # walks that are quicker one by one than together
FIRST_KEY = -(2**63)

_MOVES = np.random.default_rng(2_021).integers(0, 2, (PERIOD, 256), np.int64)
_MOVES[:, 0] = 0  # class 0 ends a text: the cursor stays there
_DIGITS = np.frombuffer(b"\0" + b"0123456789abcdef" * 16, np.uint8)[:256]


def sample_steps(octave: int) -> list[int]:
    """Steps sampled from 2**octave up to twice that: all, or one in each of equal shares."""
    first = 1 << octave
    if first <= SAMPLES:
        return list(range(first, 2 * first))
    share = first // SAMPLES
    return [first + i * share + (i * 2_654_435_761 >> 8) % share for i in range(SAMPLES)]


def character_classes(text: str) -> np.ndarray:
    codes = np.frombuffer(text.encode("utf-32-le", "replace"), "<u4")
    return ((codes * np.uint32(2_654_435_761) >> np.uint32(16)) % np.uint32(255) + 1).astype(np.uint8)


def fingerprint_texts(texts: list[str]) -> list[str]:
    """Fingerprints of many texts, whose walks go on side by side until few are left."""
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    classes = np.zeros(int(sizes.sum()) + len(texts), np.uint8)
    cursor = np.concatenate([[0], np.cumsum(sizes + 1)[:-1]]) if texts else np.empty(0, np.int64)
    for start, text in zip(cursor.tolist(), texts):
        classes[start : start + len(text)] = character_classes(text)
    walking = np.flatnonzero(sizes)
    cursor = cursor[walking]
    found: list[list[bytes]] = [[] for _ in texts]
    octave, step = 0, 1
    while len(walking):
        steps = sample_steps(octave)
        column = np.zeros((len(walking), len(steps)), np.uint8)
        if len(walking) > FEW:
            for i, sampled in enumerate([*steps, 2 << octave]):
                while step < sampled:
                    cursor += _MOVES[step % PERIOD].take(classes.take(cursor))
                    step += 1
                if i < len(steps):
                    column[:, i] = _DIGITS.take(classes.take(cursor))
        else:
            moves = [row.tolist() for row in _MOVES]
            for row, at in enumerate(cursor.tolist()):
                step = 1 << octave
                for i, sampled in enumerate([*steps, 2 << octave]):
                    for now in range(step, sampled):
                        at += moves[now % PERIOD][classes[at]]
                    step = sampled
                    if i < len(steps):
                        column[row, i] = _DIGITS[classes[at]]
                cursor[row] = at
        for text, digits in zip(walking.tolist(), column):
            found[text].append(digits.tobytes())
        left = classes.take(cursor) > 0
        walking, cursor, octave = walking[left], cursor[left], octave + 1
    return [b"".join(digits).rstrip(b"\0").decode() for digits in found]


def fingerprint(text: Column) -> Column:
    """Fingerprint of a whole text; null counts as empty, and an empty text has an empty one."""

    @F.arrow_udf("string")
    def walk(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(fingerprint_texts([t.as_py() or "" for t in texts]), pa.string())

    return walk(text)


_WEIGHTS = np.array([(1 << o) / len(sample_steps(o)) for o in range(40) for _ in sample_steps(o)])
_TOTALS = np.concatenate([[0], np.cumsum(_WEIGHTS)])


def likeness(one: str, other: str) -> float:
    """Share of the longer walk on which both agree; 0 if no band of samples does."""
    if one == other:
        return 1.0
    both = min(len(one), len(other))
    a, b = (np.frombuffer(x.encode(), np.uint8, both) if both else np.empty(0) for x in (one, other))
    same = a == b
    bands = same[: both // BAND * BAND].reshape(-1, BAND)
    if not bands.all(axis=1).any():
        return 0.0
    return float(_WEIGHTS[:both][same].sum() / _TOTALS[max(len(one), len(other))])


def fingerprint_likeness(one: Column, other: Column) -> Column:
    """``likeness`` of two fingerprint columns; null counts as empty."""

    @F.arrow_udf("double")
    def compare(left: pa.Array, right: pa.Array) -> pa.Array:
        pairs = zip(left.to_pylist(), right.to_pylist(), strict=True)
        return pa.array([likeness(a or "", b or "") for a, b in pairs], pa.float64())

    return compare(one, other)


def neighbour_parts(docs: DataFrame, parts: int) -> DataFrame:
    """Texts in ranges of ascending doc_id, each with the row that follows its last one.

    Returns ``doc_id``, ``text``, ``part``, ``place`` (its order) and ``borrowed``, true for the
    first row of the next range, or of the first range after the last. A window over a range then
    sees every row's successor, and no task sorts the whole table. Rows without an id come first.
    """
    keyed = docs.select(
        "doc_id", F.coalesce("text", F.lit("")).alias("text"), F.coalesce("doc_id", F.lit(FIRST_KEY)).alias("key")
    )
    part = range_part("key", range_splits(keyed, "key", parts))
    firsts = dict(sorted(keyed.groupBy(part.alias("part")).agg(F.min("key")).collect()))
    placed = keyed.select("doc_id", "text", part.alias("part"), F.struct("key", F.xxhash64("text").alias("tie")).alias("place"))
    if not firsts:
        return placed.withColumn("borrowed", F.lit(False))
    order = list(firsts)
    before = F.create_map(*[F.lit(x) for p, q in zip(order, [order[-1], *order]) for x in (p, q)])
    heads = placed.where(F.col("place.key").isin(list(firsts.values()))).withColumn(
        "rank", F.row_number().over(Window.partitionBy("part").orderBy("place"))
    )
    borrowed = heads.where("rank = 1").select("doc_id", "text", before[F.col("part")].alias("part"), "place")
    return placed.withColumn("borrowed", F.lit(False)).unionByName(borrowed.withColumn("borrowed", F.lit(True)))


def spliced(text: Column, other: Column) -> Column:
    """The text with its last quarter replaced by as much of the other text's start."""
    quarter = F.floor(F.length(text) / 4).cast("int")
    return F.concat(F.substring(text, F.lit(1), F.length(text) - quarter), F.substring(other, F.lit(1), quarter))


def compare_neighbours(docs: DataFrame, parts: int) -> DataFrame:
    """Fingerprints of every text and of an edited version, and how alike they are.

    The edited text takes its last quarter from the document with the next id. Repeated rows each
    return a row; a single document is its own neighbour.
    """
    order = Window.partitionBy("part").orderBy("borrowed", "place")
    paired = neighbour_parts(docs, parts).select("*", F.lead("text", 1, "").over(order).alias("next"))
    edited = paired.select("*", spliced(F.col("text"), F.col("next")).alias("edited"))
    prints = edited.select(
        "doc_id", "part", "place", "borrowed",
        F.length("text").cast("long").alias("n_chars"),
        F.sha2("edited", 256).alias("edited_sha256"),
        fingerprint(F.col("text")).alias("fingerprint"),
        fingerprint(F.col("edited")).alias("edited_fingerprint"),
    )
    followed = prints.select("*", F.lead("fingerprint").over(order).alias("next")).where(~F.col("borrowed"))
    return followed.select(
        "doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
        fingerprint_likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        fingerprint_likeness(F.col("fingerprint"), F.col("next")).alias("near_next"),
    )


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents, each compared with an edited text and its neighbour."""
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return compare_neighbours(read_table(spark, folder, "documents"), parts)
