"""Near-duplicate detection by SimHash fingerprints of word shingles.

Fingerprints link if they differ in at most three bits. Candidates come from an embedding:
a fingerprint's 32 two-bit segments are mapped to their bit counts, and the Manhattan
distance of two such vectors never exceeds the number of differing bits. Of three units of
distance, one half of the vector takes at most one, so a grid over each half, searched one
step around every cell, meets all links. A step changes the parity of a cell's sum: only
vectors of odd sum search their neighbours, and those of even sum wait in their own cell.

Candidates are compared exactly, and each task returns only links that join groups it has
not joined yet. Fingerprints, not documents, are linked, so copies cost one row.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.llm.common import written
from podium.operators.graph import component_labels
from podium.sources.inputs import read_table

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42
CELL_ROWS = 8_192
HASHES_AT_ONCE = 1 << 17
_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")


def shingle_hashes(text: str, words: int = SHINGLE_WORDS) -> Iterator[np.ndarray]:
    """XXH64 of every run of ``words`` words, a bounded number at a time."""
    found = text.encode("utf-8", "replace").translate(_LOWER).split()
    joined = b" ".join(found)
    if len(found) <= words:
        if found:
            yield np.array([xxhash.xxh64_intdigest(joined, SEED)], np.uint64)
        return
    ends = np.cumsum(np.fromiter(map(len, found), np.int64, len(found)) + 1) - 1
    starts = np.concatenate([[0], ends[:-words] + 1]).tolist()
    ends = ends[words - 1 :].tolist()
    digest = xxhash.xxh64_intdigest
    for at in range(0, len(starts), HASHES_AT_ONCE):
        part = slice(at, at + HASHES_AT_ONCE)
        yield np.array([digest(joined[a:b], SEED) for a, b in zip(starts[part], ends[part])], np.uint64)


def simhash(text: str, words: int = SHINGLE_WORDS) -> int:
    """64 bits, each set if it is set in over half of the shingles' hashes; 0 without words."""
    ones, count = np.zeros(64, np.int64), 0
    for hashes in shingle_hashes(text, words):
        bits = np.unpackbits(hashes.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
        count += len(hashes)
    return int(np.packbits(2 * ones > count, bitorder="little").view("<u8")[0])


def fingerprint(text: Column, words: int = SHINGLE_WORDS) -> Column:
    """SimHash as a signed 64-bit integer; null counts as empty."""

    @F.arrow_udf("long")
    def hash_texts(texts: pa.Array) -> pa.Array:
        found = np.array([simhash(t.as_py() or "", words) for t in texts], np.uint64)
        return pa.array(found.view(np.int64))

    return hash_texts(text)


def _cells(prints: DataFrame) -> DataFrame:
    """Grid rows (cell, searches, print): every print's own cells and, if odd, the ones around."""
    def counts(half: Column) -> Column:
        ones = F.lit(0x55555555)
        return F.shiftrightunsigned(half, 1).bitwiseAND(ones) + half.bitwiseAND(ones)

    halves = prints.select("print", F.explode(F.array(
        F.struct(F.lit(0).alias("half"), counts(F.col("print").bitwiseAND(F.lit(0xFFFFFFFF))).alias("at")),
        F.struct(F.lit(1).alias("half"), counts(F.shiftrightunsigned("print", 32)).alias("at")),
    )).alias("h")).select("print", "h.half", "h.at")
    around = F.flatten(F.transform(
        F.array(*[F.lit(1 << 2 * i) for i in range(16)]),
        lambda unit: F.array(
            F.when((F.col("at") / unit).cast("long") % 4 < 2, F.col("at") + unit),
            F.when((F.col("at") / unit).cast("long") % 4 > 0, F.col("at") - unit),
        ),
    ))
    bits_set = F.bit_count(F.col("at").bitwiseAND(F.lit(0x55555555)))  # segments that count one
    own = F.array(F.col("at"))
    places = F.when(bits_set % 2 == 1, F.concat(own, F.filter(around, lambda c: c.isNotNull()))).otherwise(own)
    return halves.select("print", "half", "at", F.explode(places).alias("place")).select(
        F.shiftleft("place", 1).bitwiseOR(F.col("half").cast("long")).alias("cell"),
        (F.col("place") != F.col("at")).alias("searches"),
        "print",
    )


def _split_large(cells: DataFrame, rows: int) -> DataFrame:
    """Cells of over ``rows`` rows dealt into blocks, with a group for every two blocks."""
    large = written(
        cells.groupBy("cell").count().where(F.col("count") > rows).select(
            "cell", F.ceil(F.col("count") / rows).cast("int").alias("blocks")
        ),
        "large-cells",
    )
    block = F.pmod(F.xxhash64("print"), F.col("blocks")).cast("int")
    pairs = F.transform(
        F.sequence(F.lit(0), F.col("blocks") - 1),
        lambda other: F.xxhash64("cell", F.least(block, other), F.greatest(block, other)),
    )
    dealt = cells.join(large, "cell", "left")
    return dealt.select(
        F.explode(F.coalesce(F.when(F.col("blocks").isNotNull(), pairs), F.array("cell"))).alias("cell"),
        "searches",
        "print",
    )


def linking_pairs(cell: np.ndarray, searches: np.ndarray, prints: np.ndarray, bits: int) -> np.ndarray:
    """Pairs of prints at most ``bits`` apart that suffice to join all such pairs of a cell.

    Rows come sorted by cell. Each is compared with the row ``step`` places on, for growing
    steps, until no cell reaches that far. Pairs that known links join already are left out.
    """
    group, prints = np.arange(len(cell)), prints.view(np.uint64)
    found, step = [], 1
    left = np.flatnonzero(cell[:-1] == cell[1:])
    while len(left):
        right = left + step
        near = np.bitwise_count(prints[left] ^ prints[right]) <= bits
        near &= ~(searches[left] & searches[right]) & (group[left] != group[right])
        for a, b in zip(left[near].tolist(), right[near].tolist()):
            while group[a] != a:
                group[a] = a = group[group[a]]
            while group[b] != b:
                group[b] = b = group[group[b]]
            if a != b:
                group[max(a, b)] = min(a, b)
                found.append((a, b))
        if near.any():
            while (group != group[group]).any():
                group = group[group]
        step += 1
        left = left[left + step < len(cell)]
        left = left[cell[left] == cell[left + step]]
    return np.array(found, np.int64).reshape(-1, 2)


def print_links(prints: DataFrame, bits: int = MAX_BITS, cell_rows: int = CELL_ROWS) -> DataFrame:
    """Links (src, dst) that connect all distinct values of ``print`` at most ``bits`` apart."""
    if not 0 <= bits <= MAX_BITS:
        raise ValueError(f"the grid finds links of at most {MAX_BITS} bits")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def links(columns: list[np.ndarray]) -> pa.RecordBatch:
            pairs = columns[2][linking_pairs(*columns, bits)]
            return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["src", "dst"])

        waiting = [np.empty(0, np.int64), np.empty(0, bool), np.empty(0, np.int64)]
        for batch in batches:
            fresh = [column.to_numpy(zero_copy_only=False) for column in batch.columns]
            columns = [np.concatenate(pair) for pair in zip(waiting, fresh, strict=True)]
            whole = np.searchsorted(columns[0], columns[0][-1])  # the last cell may go on
            waiting = [column[whole:] for column in columns]
            yield links([column[:whole] for column in columns])
        yield links(waiting)

    cells = _split_large(_cells(prints), cell_rows)
    dealt = cells.repartition("cell").sortWithinPartitions("cell")
    return dealt.mapInArrow(search, "src long, dst long")


def near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, bits: int = MAX_BITS) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``fingerprint`` and ``component_id``.

    ``component_id`` is the smallest doc_id reachable over links; it is null only if all of
    them are. Texts without words share fingerprint 0. An empty table gives an empty result.
    """
    prints = written(docs.select("doc_id", fingerprint(F.col("text"), words).alias("print")), "prints")
    distinct = prints.groupBy("print").agg(F.min("doc_id").alias("first"))
    labels = component_labels(print_links(distinct.select("print"), bits))
    grouped = distinct.join(labels, distinct["print"] == labels["node"], "left").select(
        "print", "first", F.coalesce("component", "print").alias("component")
    )
    smallest = grouped.groupBy("component").agg(F.min("first").alias("component_id"))
    components = written(grouped.join(smallest, "component").select("print", "component_id"), "components")
    return prints.join(components, "print").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return near_duplicates(read_table(spark, folder, "documents"))
