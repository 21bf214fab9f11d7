"""Quality rules on whole texts and on lines that many documents of a host share.

A line found in many unrelated documents of one host is boilerplate. Such lines are removed,
and a document with little left is rejected. Copies of one document share all their lines
without being boilerplate, so a group of copies counts as about one document.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.llm.common import written
from podium.sources.inputs import read_table

MAX_DOCUMENTS = 20
COPIED_LINES = 0.8
MIN_LEFT = 0.3
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
SYMBOLS = "#*$%&|<>"
_MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_SPACE = re.compile(r"[ \t-\r]+")


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a three-word window found at least twice in the text."""
    if len(words) < 4:
        return 0
    numbers: dict[bytes, int] = {}
    ids = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, len(words))
    n = len(numbers)
    pairs = np.unique(ids[:-1] * n + ids[1:], return_inverse=True)[1]
    windows = pairs[:-1] * n + ids[2:]
    _, which, counts = np.unique(windows, return_inverse=True, return_counts=True)
    again = counts[which] > 1
    covered = np.zeros(len(words), bool)
    for shift in range(3):
        covered[shift : len(words) - 2 + shift] |= again
    return int(covered.sum())


def text_measures(text: str) -> tuple[int, ...]:
    words = text.encode("utf-8", "replace").split()
    lines = [line for line in text.split("\n") if line and not _SPACE.fullmatch(line)]
    spaces = sum(map(text.count, " \t\n\v\f\r"))
    return (
        len(words),
        len(text) - spaces,
        sum(map(text.count, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(words),
    )


def measures(text: Column) -> Column:
    """Struct of word, symbol and repetition counts of a whole text; null counts as empty."""

    @F.arrow_udf(", ".join(f"{name} long" for name in _MEASURES))
    def measure(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            rows = np.array([text_measures(t.as_py() or "") for t in texts], np.int64).reshape(-1, 5)
            yield pa.StructArray.from_arrays([pa.array(c) for c in rows.T], names=list(_MEASURES))

    return measure(text)


def line_keys(host: Column, text: Column) -> Column:
    """Distinct (key, size) of a text's lines, compared without case and outer blanks."""
    lines = F.transform(F.split(text, "\n"), lambda line: F.trim(F.lower(line)))
    full = F.filter(lines, lambda line: line != "")
    return F.array_distinct(
        F.transform(full, lambda line: F.struct(F.xxhash64(host, line).alias("key"), F.length(line).alias("size")))
    )


def text_keys(host: Column, text: Column) -> list[Column]:
    """A 128-bit key of a host's text; equal texts share their verdict."""
    return [F.xxhash64(host, text).alias("__t1"), F.xxhash64(F.lit(1), text, host).alias("__t2")]


def texts_with_frequent_lines(docs: DataFrame, host: str, max_documents: int) -> DataFrame:
    """Distinct texts with lines that over ``max_documents`` rows of their host hold.

    Returns text keys, ``lines`` (key, size) and ``weight``, the share of a document that the text
    counts for. Equal texts are one document. A text that shares over ``COPIED_LINES`` of its lines
    with others is one of about *n* near copies, the rows that most of its lines recur in, and each
    of its rows counts for 1/*n*. Any other text is a document of its own. Rows are combined before each shuffle, so a line that all documents share
    costs one row per task.
    """
    lines = docs.select(*text_keys(F.col(host), F.col("text")), line_keys(F.col(host), F.col("text")).alias("lines"))
    counts = lines.select(F.explode("lines.key").alias("key")).groupBy("key").agg(F.count(F.lit(1)).alias("n"))
    frequent = written(counts.where(F.col("n") > max_documents), "frequent-lines")
    each = lines.select("__t1", "__t2", F.size("lines").alias("total"), F.explode("lines").alias("line"))
    hits = each.select("__t1", "__t2", "total", "line.*").join(frequent, "key").groupBy("__t1", "__t2", "key").agg(
        F.count(F.lit(1)).alias("rows"), F.max("total").alias("total"), F.max("size").alias("size"), F.max("n").alias("n")
    )
    texts = hits.groupBy("__t1", "__t2").agg(
        F.max("rows").alias("rows"), F.max("total").alias("total"),
        F.array_sort(F.collect_list(F.struct("n", "key", "size"))).alias("lines"),
    )
    rare = F.col("total") - F.size("lines")
    middle = F.floor((F.col("total") - 1) / 2).cast("int") - rare  # of all lines by how often they occur
    shared = F.size(F.filter("lines", lambda line: line["n"] > F.col("rows")))  # with other texts
    copies = F.when(shared > COPIED_LINES * F.col("total"), F.get("lines.n", middle)).otherwise(F.lit(1))
    return texts.select("__t1", "__t2", "lines", F.least(F.lit(1.0), F.col("rows") / copies).alias("weight"))


def removed_lines(docs: DataFrame, host: str, max_documents: int = MAX_DOCUMENTS) -> DataFrame:
    """Texts that hold lines common to over ``max_documents`` unrelated documents of their host.

    Returns text keys, ``removed_chars`` and ``removed_keys``.
    """
    texts = written(texts_with_frequent_lines(docs, host, max_documents), "frequent-texts")
    lines = texts.select("__t1", "__t2", "weight", F.explode("lines").alias("line"))
    documents = lines.groupBy("line.key").agg(F.round(F.sum("weight"), 6).alias("documents"))
    common = written(documents.where(F.col("documents") > max_documents).select("key"), "common-lines")
    return written(
        lines.select("__t1", "__t2", "line.*").join(common, "key").groupBy("__t1", "__t2").agg(
            F.sum("size").alias("removed_chars"), F.collect_list("key").alias("removed_keys")
        ),
        "removed-lines",
    )


def depleted(line_chars: Column, removed_chars: Column, min_left: float = MIN_LEFT) -> Column:
    return F.coalesce(removed_chars > (1 - min_left) * line_chars, F.lit(False))


def base_failed(n_words: Column, n_repeat_words: Column) -> Column:
    return (n_words < MIN_WORDS) | (100 * n_repeat_words > MAX_REPEATED_PERCENT * n_words)


def judge_documents(docs: DataFrame, host: str = "source", max_documents: int = MAX_DOCUMENTS) -> DataFrame:
    """All rows and columns of ``docs`` with a struct ``quality`` of measures and verdicts.

    ``quality`` holds the text measures, ``base_failed``, ``kept`` and ``removed_keys`` (common
    lines to remove, null if none). Rows without a host are judged as one host, and a null text
    fails. A column named ``quality`` is replaced; an empty table gives an empty result.
    """
    docs = docs.drop("quality")
    removed = removed_lines(docs, host, max_documents)
    chars = F.aggregate(
        line_keys(F.col(host), F.col("text")), F.lit(0).cast("long"), lambda total, line: total + line["size"]
    )
    measured = docs.select(
        "*", *text_keys(F.col(host), F.col("text")), measures(F.col("text")).alias("__m"), chars.alias("__chars")
    )
    failed = base_failed(F.col("__m.n_words"), F.col("__m.n_repeat_words"))
    quality = F.struct(
        *[F.col(f"__m.{name}").alias(name) for name in _MEASURES],
        failed.alias("base_failed"),
        (~failed & ~depleted(F.col("__chars"), F.col("removed_chars"))).alias("kept"),
        F.col("removed_keys"),
    )
    return measured.join(removed, ["__t1", "__t2"], "left").select(*docs.columns, quality.alias("quality"))


def without_lines(host: Column, text: Column, removed: Column) -> Column:
    """The text without the lines whose keys are in ``removed``; unchanged if that is null."""
    left = F.filter(
        F.split(text, "\n"),
        lambda line: ~F.array_contains(removed, F.xxhash64(host, F.trim(F.lower(line)))),
    )
    return F.when(removed.isNull(), text).otherwise(F.array_join(left, "\n"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict of every document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "source", "text")
    judged = judge_documents(docs).select("doc_id", "quality.*")
    return judged.select("doc_id", *_MEASURES, "base_failed", "kept")
