"""Language identification by sparse logistic regression on character n-grams.

Features are hashed n-grams of one to three characters of the lower-cased text, weighted by
their share of the text times their inverse document frequency. Weights are trained with
follow-the-regularised-leader, whose elastic-net penalty leaves most of them at zero, and a
temperature fitted on held-back rows turns scores into probabilities.

Document frequencies count every training row. The weights are fitted on a sample that is bounded
for each language, so rare languages are learnt too. Texts may be of any length, ids and languages
may be null, and an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from podium.llm.common import written
from podium.sources.inputs import read_table

BUCKET_BITS = 16
BUCKETS = 1 << BUCKET_BITS
SAMPLE_ROWS = 500  # of each language
CHARS_AT_ONCE = 1_000_000
UNKNOWN = "und"
_MULTIPLIER = np.uint32(2_654_435_761)  # 2**32 over the golden ratio


def ngram_buckets(text: str) -> Iterator[np.ndarray]:
    """Hash buckets of all n-grams of a text, a bounded number at a time."""
    text = f" {' '.join(text.lower().split())} "
    for at in range(0, len(text), CHARS_AT_ONCE):
        part = text[at : at + CHARS_AT_ONCE + 2]
        codes = np.frombuffer(part.encode("utf-32-le", "replace"), "<u4")
        hashes = one = codes * _MULTIPLIER
        yield hashes[:CHARS_AT_ONCE] >> np.uint32(32 - BUCKET_BITS)
        for n in (1, 2):
            hashes = (hashes[:-1] ^ (one[n:] >> np.uint32(7 * n))) * _MULTIPLIER
            yield hashes[:CHARS_AT_ONCE] >> np.uint32(32 - BUCKET_BITS)


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    weights: np.ndarray  # bucket x language, inverse document frequency included
    bias: np.ndarray
    temperature: float

    def probabilities(self, text: str) -> np.ndarray:
        total, count = self.bias.astype(np.float64), 0
        sums = np.zeros(len(self.languages))
        for buckets in ngram_buckets(text):
            sums += self.weights[buckets].sum(axis=0, dtype=np.float64)
            count += len(buckets)
        return softmax((total + sums / count) / self.temperature)


def softmax(scores: np.ndarray) -> np.ndarray:
    powers = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return powers / powers.sum(axis=-1, keepdims=True)


def document_frequencies(docs: DataFrame) -> tuple[np.ndarray, int]:
    """In how many texts each bucket occurs, and the number of texts. One row per bucket returns."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(BUCKETS + 1, np.int64)
        for batch in batches:
            for text in batch.column(0):
                seen = np.zeros(BUCKETS + 1, bool)
                for buckets in ngram_buckets(text.as_py()):
                    seen[buckets] = True
                seen[BUCKETS] = True
                found += seen
        used = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(found[used])], ["bucket", "n"])

    rows = docs.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n"))
    frequencies = np.zeros(BUCKETS + 1, np.int64)
    for bucket, n in rows.collect():
        frequencies[bucket] = n
    return frequencies[:BUCKETS], int(frequencies[BUCKETS])


def labelled_sample(docs: DataFrame, rows: int) -> list[tuple[str, np.ndarray, np.ndarray]]:
    """Language, buckets and shares of at most ``rows`` texts of each language, drawn by a hash."""
    draw = F.xxhash64(F.lit("sample"), F.coalesce(F.col("doc_id").cast("string"), F.col("text")))
    drawn = docs.select("lang", "text", draw.alias("draw"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
    first = drawn.select("lang", "draw", place.alias("place")).where(F.col("place") <= rows)
    limits = written(first.groupBy("lang").agg(F.max("draw").alias("last")), "language-limits")

    @F.arrow_udf("buckets array<int>, shares array<float>")
    def features(texts: pa.Array) -> pa.Array:
        found = []
        for text in texts:
            counts = np.zeros(BUCKETS, np.int64)
            for buckets in ngram_buckets(text.as_py()):
                counts += np.bincount(buckets, minlength=BUCKETS)
            used = np.flatnonzero(counts)
            found.append({"buckets": used, "shares": counts[used] / counts.sum()})
        return pa.array(
            found, pa.struct([("buckets", pa.list_(pa.int32())), ("shares", pa.list_(pa.float32()))])
        )

    # Copies draw the same number, so a language may still have more rows than asked for.
    near = drawn.join(limits, "lang").where(F.col("draw") <= F.col("last")).select("lang", "text", "draw")
    sample = near.withColumn("place", place).where(F.col("place") <= rows).select("lang", features("text").alias("f"), "draw")
    table = sample.orderBy("draw", "lang").select("lang", "f.buckets", "f.shares").toArrow()
    return [
        (lang.as_py(), buckets.values.to_numpy(), shares.values.to_numpy())
        for lang, buckets, shares in zip(*table.columns, strict=True)
    ]


def train_ftrl(
    rows: list[tuple[int, np.ndarray, np.ndarray]],
    languages: int,
    rate: float = 0.5,
    l1: float = 1e-4,
    l2: float = 1e-4,
    epochs: int = 4,
) -> tuple[np.ndarray, np.ndarray]:
    """Multinomial logistic regression: weights per bucket and language, and the bias."""
    z = np.zeros((BUCKETS + 1, languages))
    squares = np.zeros_like(z)

    def weights(at) -> np.ndarray:
        shrunk = np.sign(z[at]) * np.maximum(np.abs(z[at]) - l1, 0)
        return -shrunk / ((1 + np.sqrt(squares[at])) / rate + l2)

    order = np.random.default_rng(0)
    for _ in range(epochs):
        for i in order.permutation(len(rows)):
            label, buckets, values = rows[i]
            at, x = np.append(buckets, BUCKETS), np.append(values, 1.0)
            now = weights(at)
            error = softmax(x @ now)
            error[label] -= 1
            gradient = x[:, None] * error
            added = gradient**2
            z[at] += gradient - (np.sqrt(squares[at] + added) - np.sqrt(squares[at])) / rate * now
            squares[at] += added
    fitted = weights(slice(None))
    return fitted[:BUCKETS], fitted[BUCKETS]


def best_temperature(scores: np.ndarray, labels: np.ndarray) -> float:
    """The temperature at which held-back rows are likeliest."""
    grid = np.geomspace(0.05, 5, 60)
    loss = [
        -np.log(softmax(scores / t)[np.arange(len(labels)), labels] + 1e-12).mean() for t in grid
    ]
    return float(grid[int(np.argmin(loss))])


def fit_languages(docs: DataFrame, sample_rows: int = SAMPLE_ROWS) -> LanguageModel | None:
    """A model of the languages in ``lang``; rows without text or language are left out.

    None if no such row exists. Every fifth sampled row of a language sets the temperature. Rows of
    rare languages are repeated, so that each language weighs alike.
    """
    usable = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    sample = labelled_sample(usable, sample_rows)
    if not sample:
        return None
    frequencies, texts = document_frequencies(usable)
    inverse = np.log((1 + texts) / (1 + frequencies)) + 1
    languages = tuple(sorted({lang for lang, _, _ in sample}))
    rows: list[list] = [[] for _ in languages]
    for lang, buckets, shares in sample:
        rows[languages.index(lang)].append((languages.index(lang), buckets, 10 * shares * inverse[buckets]))
    learnt = [[row for i, row in enumerate(own) if i % 5 != 4] for own in rows]
    held = [row for own in rows for row in own[4::5]] or [own[0] for own in rows]
    most = max(map(len, learnt))
    weights, bias = train_ftrl([own[i % len(own)] for own in learnt for i in range(most)], len(languages))
    scores = np.array([bias + x @ weights[b] for _, b, x in held])
    temperature = best_temperature(scores, np.array([label for label, _, _ in held]))
    scaled = (10 * weights * inverse[:, None]).astype(np.float32)
    return LanguageModel(languages, scaled, bias, temperature)


def predict_language(text: Column, model: LanguageModel | None) -> Column:
    """Struct of ``lang_pred`` and ``score``; ``und`` and 0 for texts without a letter."""
    kind = pa.struct([("lang_pred", pa.string()), ("score", pa.float64())])

    @F.arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        found = []
        for value in texts:
            one = value.as_py()
            if model is None or one is None or not any(map(str.isalpha, one)):
                found.append({"lang_pred": UNKNOWN, "score": 0.0})
                continue
            chances = model.probabilities(one)
            best = int(chances.argmax())
            found.append({"lang_pred": model.languages[best], "score": float(chances[best])})
        return pa.array(found, kind)

    return predict(text)


def held_out(key: str | Column = "doc_id") -> Column:
    """The quarter of keys that no model may learn from; a null key belongs to it."""
    fold = F.crc32((F.col(key) if isinstance(key, str) else key).cast("string").cast("binary")) % 4
    return F.coalesce(fold == 2, F.lit(True))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, learnt from three quarters of the ids."""
    docs = read_table(spark, folder, "documents")
    model = fit_languages(docs.where(~held_out()))
    return docs.select(
        "doc_id", held_out().alias("held_out"), predict_language(F.col("text"), model).alias("p")
    ).select("doc_id", "held_out", "p.lang_pred", "p.score")
