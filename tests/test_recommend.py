"""Recommendations against a plain computation and a DuckDB statement."""

import random
from collections import Counter

import pytest

from podium.operators.recommend import recommend_items
from podium.plans import graphs
from tests.compare import assert_same


def plain_recommendations(held: dict[int, set[str]], top: int) -> set[tuple]:
    shared = Counter((a, b) for items in held.values() for a in items for b in items if a != b)
    rows = set()
    for member, items in held.items():
        scores = Counter()
        for (a, b), n in shared.items():
            if a in items and b not in items:
                scores[b] += n
        best = sorted(scores.items(), key=lambda one: (-one[1], one[0]))[:top]
        rows |= {(member, rank, item, score) for rank, (item, score) in enumerate(best, 1)}
    return rows


@pytest.mark.parametrize("top", [1, 3])
def test_equals_plain_recommendations_with_a_hub(spark, top):
    rng = random.Random(top)
    held = {}
    for member in range(150):
        area = rng.randrange(8)
        held[member] = {f"{area}{rng.choice('abcdefg')}" for _ in range(rng.randrange(1, 5))}
        if rng.random() < 0.5:
            held[member].add("hub")
    held |= {1_000: {"hub"}, 1_001: {"alone"}}
    rows = [(m, i, "clash") for m, items in held.items() for i in items] * 2 + [(None, "hub", ""), (3, None, "")]
    found = recommend_items(spark.createDataFrame(rows, "member long, item string, score string"), top)
    assert sorted(map(tuple, found.collect())) == sorted(plain_recommendations(held, top))


def test_nobody_gets_nothing(spark):
    assert recommend_items(spark.createDataFrame([], "member long, item string")).count() == 0


def test_sessions_equal_the_statement(spark, small, odd):
    for folder in (small, odd):
        assert assert_same(graphs.recommend_sessions(spark, folder), folder, graphs.RECOMMEND_SESSIONS_SQL) > 0
