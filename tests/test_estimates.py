"""Approximate and sampling jobs against exact brute-force computations."""

import math

from pyspark.sql import functions as F

from podium.functions.text import session_key
from podium.plans import attendance, common, polls
from podium.sources.inputs import Inputs


def test_distinct_registrants_within_error(spark, odd):
    got = {r.session_key: r.registrants_estimate for r in attendance.approx_distinct_registrants(spark, odd).collect()}
    a = common.attendees(Inputs(spark, odd), "registration_no", "session_title").where(
        "session_title is not null")
    exact = {r.k: r.n for r in a.groupBy(session_key().alias("k")).agg(
        F.count_distinct("registration_no").alias("n")).collect()}
    assert set(got) == set(exact)
    for k, n in exact.items():
        if n <= 100:
            assert got[k] == n
        else:
            assert abs(got[k] - n) <= 0.05 * n


def test_rating_quantiles_rank_error(spark, odd):
    got = {r.session_key: r for r in polls.approx_rating_quantiles(spark, odd).collect()}
    r = common.rating_answers(Inputs(spark, odd)).where("session_key is not null")
    values = {}
    for row in r.select("session_key", "rating").collect():
        values.setdefault(row.session_key, []).append(row.rating)
    assert set(got) == set(values)
    for k, vs in values.items():
        vs.sort()
        n = len(vs)
        tol = max(1, 0.01 * n)
        assert got[k].n == n
        for q, v in ((0.5, got[k].median), (0.9, got[k].p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vs) if x == v]
            assert ranks and min(abs(rk - target) for rk in ranks) <= tol


def test_heavy_sessions_exact_threshold(spark, odd):
    got = {r.session_key: r.answers_estimate for r in polls.approx_heavy_sessions(spark, odd).collect()}
    p = common.polls(Inputs(spark, odd)).where("session_title is not null")
    counts = {r.k: r.n for r in p.groupBy(session_key().alias("k")).agg(F.count(F.lit(1)).alias("n")).collect()}
    total = sum(counts.values())
    assert set(got) == {k for k, n in counts.items() if n >= 0.01 * total}
    for k, est in got.items():
        assert abs(est - counts[k]) <= 0.001 * total


def test_sample_is_repeatable_sub_multiset(spark, small):
    from collections import Counter

    a = Counter(polls.sampled_answer_audit(spark, small, seed=3).collect())
    split = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64k")
    try:
        b = Counter(polls.sampled_answer_audit(spark, small, seed=3).collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", split)
    assert a == b != Counter(polls.sampled_answer_audit(spark, small, seed=4).collect())
    rows = Counter(common.polls(Inputs(spark, small)).collect())
    assert not (a - rows)
    a = list(a.elements())
    full = common.polls(Inputs(spark, small)).count()
    assert 0 < len(a) < full * 0.05
