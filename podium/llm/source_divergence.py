"""How far the vocabulary of each source is from its language and from other sources.

Terms are counted by single-pass in-memory indexing: a task counts the terms of its documents
until its memory is full, then hands over the counts as a run sorted by term and starts again.
The runs of a term meet in one hash shard, where Spark's sort merges them into frequencies.

A pair of sources is compared over all terms of the language, though most sources lack most
terms. The sum starts with every term missing in both. What a term adds if it is in one of them
depends only on its share there, so equal shares are counted together. What is left is a
correction for terms in both, which a task adds up term by term.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from podium.llm.common import written
from podium.operators.keys import dense_ids
from podium.sources.inputs import read_table

MIN_DOCUMENTS = 3
TOP_TERMS = 200
UNIT = 1_000_000_000
RUN_ENTRIES = 400_000
SUM_SOURCES = 1_024
# Letters A-Z become small, other ASCII characters that are no letters become blanks.
_TERMS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b > 127 else 32 for b in range(256))


def terms_of(text: str) -> list[bytes]:
    """Runs of ASCII letters, in small ones, and of characters beyond ASCII."""
    return text.encode("utf-8", "replace").translate(_TERMS).split()


def term_runs(docs: DataFrame) -> DataFrame:
    """Counts of terms as runs: (lang, source, term, n, documents), a term repeating in each run.

    Every run has the empty term for each source in it, so sources without terms are known too.
    """
    schema = pa.schema([("lang", pa.string()), ("source", pa.string()), ("term", pa.string()),
                        ("n", pa.int64()), ("documents", pa.int64())])

    def run(counts: dict, seen: dict) -> Iterator[pa.RecordBatch]:
        for lang in sorted({lang for lang, _ in counts}):
            groups = []
            for source in (source for other, source in counts if other == lang):
                terms, documents = counts[lang, source], seen[lang, source]
                columns = [pa.repeat(lang, len(terms)), pa.repeat(source, len(terms)),
                           pa.array(list(terms), pa.binary()).cast(pa.string()), pa.array(list(terms.values()), pa.int64()),
                           pa.array([documents[t] for t in terms], pa.int64())]
                groups.append(pa.Table.from_arrays(columns, schema=schema))
            yield from pa.concat_tables(groups).sort_by("term").combine_chunks().to_batches()

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, seen, last = defaultdict(Counter), defaultdict(Counter), 0
        for batch in batches:
            for lang, source, text in zip(*batch.columns, strict=True):
                group = lang.as_py(), source.as_py()
                terms = terms_of(text.as_py())
                before = len(counts[group])
                counts[group][b""] += 0
                counts[group].update(terms)
                seen[group].update(set(terms))
                last += len(counts[group]) - before
                if last >= RUN_ENTRIES:
                    yield from run(counts, seen)
                    counts, seen, last = defaultdict(Counter), defaultdict(Counter), 0
        if counts:
            yield from run(counts, seen)

    columns = [F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")]
    return docs.select(*columns).mapInArrow(index, "lang string, source string, term string, n long, documents long")


def term_frequencies(docs: DataFrame, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """(lang, source, term, n, lang_n, head) of the terms in enough documents of their language.

    ``lang_n`` counts the term in the whole language; ``head`` marks one of its rows. Each source
    also has a row of the empty term.
    """
    shards = term_runs(docs).repartition("lang", "term")
    merged = shards.groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents"))
    term = Window.partitionBy("lang", "term")
    counted = merged.select(
        "lang", "source", "term", "n", F.sum("n").over(term).alias("lang_n"),
        F.sum("documents").over(term).alias("lang_documents"),
        (F.row_number().over(term.orderBy("source")) == 1).alias("head"),
    )
    kept = (F.col("lang_documents") >= min_documents) | (F.col("term") == "")
    return written(counted.where(kept).drop("lang_documents"), "frequencies")


def share(count: Column, total: Column, terms: Column) -> Column:
    """1 + floor(UNIT * (count + 1) / (total + terms)), exact for counts of any size."""
    top = (count.cast("decimal(20,0)") + 1) * F.lit(UNIT)
    return F.call_function("div", top, total.cast("decimal(20,0)") + terms) + 1


def distance(p: Column, q: Column) -> Column:
    """The whole part of (p - q)^2 / q."""
    return F.call_function("div", (p - q) * (p - q), q)


def source_totals(frequencies: DataFrame) -> DataFrame:
    """Per source: its ``number``, count of terms, those of its language, and shares of a missing term."""
    per_source = frequencies.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    per_lang = frequencies.groupBy("lang").agg(
        F.sum("n").alias("lang_total"), F.count_if(F.col("head") & (F.col("term") != "")).alias("terms")
    )
    rows = dense_ids(per_source, ["lang", "source"], "number").join(per_lang, "lang")
    rows = rows.withColumn("p0", F.when(F.col("terms") > 0, share(F.lit(0), F.col("total"), F.col("terms"))))
    return written(rows, "source-totals")


class PairSums:
    """Corrections of source pairs, summed over terms; ``full`` once it holds too many sources."""

    def __init__(self, size: int):
        self.places: dict[int, int] = {}
        self.sums = np.zeros((size, size), np.int64)

    def full(self, more: int) -> bool:
        return len(self.places) + more > len(self.sums)

    def add(self, rows: list[np.ndarray], columns: list[np.ndarray]) -> None:
        """Each has source numbers, shares of the term, and shares of a missing term."""
        at = [[self.places.setdefault(s, len(self.places)) for s in side[0].tolist()] for side in (rows, columns)]
        (_, p, p0), (_, q, q0) = ([c[:, None] for c in rows], columns)

        def f(a, b):
            return (a - b) * (a - b) // b

        self.sums[np.ix_(*at)] += f(p, q) - f(p, q0) - f(p0, q) + f(p0, q0)

    def pairs(self) -> pa.RecordBatch:
        numbers = np.fromiter(self.places, np.int64, len(self.places))
        a, b = np.nonzero(self.sums[: len(numbers), : len(numbers)])
        return pa.RecordBatch.from_arrays(
            [pa.array(numbers[a]), pa.array(numbers[b]), pa.array(self.sums[a, b])], ["a", "b", "value"]
        )


def shared_terms(shares: DataFrame, sources: int = SUM_SOURCES) -> DataFrame:
    """(a, b, value): corrections for terms that two sources share, partly summed.

    ``shares`` has lang, term, number, p and p0. The sources of a term are taken in blocks, so a
    term that any number of them have is compared within bounded memory.
    """
    block = sources // 2

    def correct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, waiting = PairSums(sources), None

        def add(rows: pa.Table) -> Iterator[pa.RecordBatch]:
            nonlocal sums
            columns = [rows.column(c).to_numpy() for c in ("number", "p", "p0")]
            changes = pc.or_(*[
                pc.not_equal(rows.column(c).slice(1), rows.column(c).slice(0, len(rows) - 1)) for c in ("lang", "term")
            ])
            ends = [*(np.flatnonzero(changes.to_numpy()) + 1).tolist(), len(rows)]
            start = 0
            for end in ends:
                parts = [[c[at : min(end, at + block)] for c in columns] for at in range(start, end, block)]
                for left in parts:
                    for right in parts:
                        if sums.full(len(left[0]) + (0 if right is left else len(right[0]))):
                            yield sums.pairs()
                            sums = PairSums(sources)
                        sums.add(left, right)
                start = end

        for batch in batches:
            table = pa.Table.from_batches([batch])
            if waiting is not None:
                table = pa.concat_tables([waiting, table])
            last = {c: table.column(c)[-1] for c in ("lang", "term")}
            same = pc.and_(*[pc.equal(table.column(c), value) for c, value in last.items()])
            whole = len(table) - pc.sum(same).as_py()  # the last term may go on
            if whole:
                yield from add(table.slice(0, whole))
            waiting = table.slice(whole)
        if waiting is not None:
            yield from add(waiting)
        yield sums.pairs()

    dealt = shares.repartition("lang", "term").sortWithinPartitions("lang", "term", "number")
    return dealt.mapInArrow(correct, "a long, b long, value long")


def source_pairs(shares: DataFrame, totals: DataFrame) -> DataFrame:
    """(lang, source, item, value) for every source and each other source of its language."""
    one = totals.select("lang", F.col("number").alias("a"), F.col("p0").alias("a0"), "terms")
    other = totals.select("lang", F.col("number").alias("b"), F.col("p0").alias("b0"))
    exact = "decimal(38,0)"
    missing = one.join(other, "lang").where("a != b").select(
        "a", "b", F.coalesce(F.col("terms") * distance(F.col("a0"), F.col("b0")), F.lit(0)).cast(exact).alias("value")
    )
    equal = shares.groupBy("lang", F.col("number").alias("a"), "p", F.col("p0").alias("a0")).agg(
        F.count(F.lit(1)).cast(exact).alias("n")
    )
    single = written(equal, "equal-shares").join(other, "lang").where("a != b")
    p, a0, b0 = F.col("p"), F.col("a0"), F.col("b0")
    forth = single.select("a", "b", (F.col("n") * (distance(p, b0) - distance(a0, b0))).cast(exact).alias("value"))
    back = single.select(
        F.col("b").alias("a"), F.col("a").alias("b"),
        (F.col("n") * (distance(b0, p) - distance(b0, a0))).cast(exact).alias("value"),
    )
    both = shared_terms(shares).where("a != b").withColumn("value", F.col("value").cast(exact))
    sums = missing.unionByName(forth).unionByName(back).unionByName(both).groupBy("a", "b").agg(
        F.sum("value").cast("long").alias("value")
    )
    names = totals.select("lang", "source", F.col("number").alias("a"))
    items = totals.select(F.col("source").alias("item"), F.col("number").alias("b"))
    return sums.join(names, "a").join(items, "b").select("lang", "source", "item", "value")


def divergence(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """What sets each source apart: (lang, source, part, item, value, rank).

    Part ``pair`` compares a source with each other source of its language, part ``term`` lists
    the terms it uses more than its language does, at most ``top_terms``. Null texts, languages
    and sources count as ''. Repeated rows count each; other columns of ``docs`` are ignored. A
    language without kept terms has pairs of value 0. An empty table gives an empty result.
    """
    frequencies = term_frequencies(docs, min_documents)
    totals = source_totals(frequencies)
    found = frequencies.where("n > 0").join(totals, ["lang", "source"])
    shares = written(found.select(
        "lang", "source", "term", "number", "p0", share(F.col("n"), F.col("total"), F.col("terms")).alias("p"),
        share(F.col("lang_n"), F.col("lang_total"), F.col("terms")).alias("q"),
    ), "shares")
    best = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    typical = shares.where("p > q").select("lang", "source", F.col("term").alias("item"), distance(F.col("p"), F.col("q")).alias("value"))
    typical = typical.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top_terms)
    pairs = source_pairs(shares, totals).withColumn("rank", F.row_number().over(best))
    columns = ["lang", "source", "part", "item", "value", "rank"]
    return pairs.withColumn("part", F.lit("pair")).select(*columns).unionByName(
        typical.withColumn("part", F.lit("term")).select(*columns)
    )


def document_sources(spark: SparkSession, folder: str) -> DataFrame:
    """What sets each source of the documents apart, by language."""
    return divergence(read_table(spark, folder, "documents"))
