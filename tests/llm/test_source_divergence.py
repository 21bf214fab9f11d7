"""Divergence of sources against plain Python integers. Texts are made up for the test."""

import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from podium.llm import source_divergence
from podium.llm.source_divergence import divergence, share, shared_terms

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def brute_force(docs: list, top: int = 200) -> set:
    counts, seen = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in docs:
        terms = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]
        counts[lang or "", source or ""].update(terms)
        seen[lang or ""].update(set(terms))
    found = set()
    for (lang, source), own in counts.items():
        kept = [t for t, n in seen[lang].items() if n >= 3]

        def shares(c):
            total = sum(c[t] for t in kept)
            return {t: 1 + 10**9 * (c[t] + 1) // (total + len(kept)) for t in kept}

        p = shares(own)
        pairs = []
        for (other_lang, other), c in counts.items():
            if other_lang == lang and other != source:
                q = shares(c)
                pairs.append((-sum((p[t] - q[t]) ** 2 // q[t] for t in kept), other.encode(), other))
        whole = sum((c for (g, _), c in counts.items() if g == lang), Counter())
        q = shares(whole)
        terms = [(-((p[t] - q[t]) ** 2 // q[t]), t.encode(), t) for t in kept if own[t] and p[t] > q[t]]
        for part, rows, last in (("pair", pairs, None), ("term", terms, top)):
            for rank, (value, _, item) in enumerate(sorted(rows)[:last], 1):
                found.add((lang, source, part, item, -value, rank))
    return found


@pytest.mark.parametrize("entries", [source_divergence.RUN_ENTRIES, 3])
def test_all_values_are_exact(spark, monkeypatch, entries):
    monkeypatch.setattr(source_divergence, "RUN_ENTRIES", entries)
    docs = [
        ("en", "a", "The cat, the DOG and the_bird."), ("en", "a", "the cat's café"), ("en", "b", "the dog CAFÉ café x1y"),
        ("en", "b", "cat cat cat the"), ("en", "c", None), ("en", None, "zebra dog the"), ("en", "c", "zebra Éa zebra"),
        ("de", "a", "eins zwei"), ("de", "b", "drei"), (None, "a", "the the"), ("en", "d", "zebra   \U0001f600"), ("en", "", "cat"),
    ] * 2
    frame = spark.createDataFrame(docs, "lang string, source string, text string").selectExpr("*", "1 as term", "2 as n")
    rows = divergence(frame).collect()
    assert len(rows) == len(set(rows)) and {tuple(r) for r in rows} == brute_force(docs)


def test_many_sources_are_compared_in_blocks(spark):
    rows = [("en", f"t{t % 5}", n, 10 + n * t, 7 + n) for t in range(5) for n in range(1, 12)]
    shares = spark.createDataFrame(rows, "lang string, term string, number long, p long, p0 long")

    def sums(size):
        found = shared_terms(shares, size).groupBy("a", "b").agg(F.sum("value").alias("value")).where("value != 0")
        return sorted(map(tuple, found.collect()))

    assert sums(4) == sums(64) != []


def test_shares_of_large_counts_are_exact(spark):
    n, total = 9 * 10**13 + 1, 10**15 + 7
    row = spark.range(1).select(share(F.lit(n), F.lit(total), F.lit(3))).first()
    assert row[0] == 1 + 10**9 * (n + 1) // (total + 3)


def test_empty_table(spark):
    assert divergence(spark.createDataFrame([], "lang string, source string, text string")).count() == 0
