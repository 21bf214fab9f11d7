"""Graph jobs against brute-force computations on the same rows."""

import numpy as np
from pyspark.sql import functions as F

from podium.functions.text import norm_lower
from podium.operators import graph
from podium.operators.graph import coattendance_pagerank, connected_components, star_edges
from podium.plans import graphs


def _union_find(pairs, nodes):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return {n: (min(g), len(g)) for g in groups.values() for n in g}


def test_components_on_built_graph(spark):
    # A chain, a star, a triangle and isolated nodes.
    pairs = [(i, i + 1) for i in range(1, 30)] + [(100, k) for k in range(101, 120)] + [(200, 201), (201, 202), (202, 200)]
    nodes = list(range(1, 31)) + list(range(100, 120)) + [200, 201, 202, 300, 301]
    edges = spark.createDataFrame(pairs, "src long, dst long")
    got = {r.node: (r.component, r.size) for r in connected_components(
        spark.createDataFrame([(n,) for n in nodes], "node long"), edges).collect()}
    assert got == _union_find(pairs, nodes)


def test_identity_resolution_matches_union_find(spark, odd):
    got = {r.registration_no: (r.person_key, r.group_size)
           for r in graphs.attendee_identity_resolution(spark, odd).collect()}
    from podium.sources.inputs import Inputs

    inp = Inputs(spark, odd)
    rows = inp.inperson.select("registration_no", "email_address").unionByName(
        inp.virtual.select("registration_no", "email_address"))
    rows = rows.where("registration_no is not null and email_address is not null").select(
        "registration_no", norm_lower("email_address").alias("e")).distinct().collect()
    by_email = {}
    for r in rows:
        by_email.setdefault(r.e, []).append(r.registration_no)
    pairs = [(g[0], x) for g in by_email.values() for x in g[1:]]
    nodes = sorted({r.registration_no for r in rows})
    assert got == _union_find(pairs, nodes)


def _dense_pagerank(members, nodes, d=0.85):
    idx = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for ss in members.values():
        ss = sorted(set(ss))
        for a in ss:
            for b in ss:
                if a != b:
                    w[idx[a], idx[b]] += 1
    out = w.sum(axis=1)
    r = np.full(n, 1.0 / n)
    for _ in range(2000):
        x = np.where(out > 0, r / np.where(out > 0, out, 1), 0.0)
        dangling = r[out == 0].sum()
        nr = (1 - d) / n + d * (x @ w + dangling / n)
        if np.abs(nr - r).sum() < 1e-14:
            r = nr
            break
        r = nr
    return {k: r[i] for k, i in idx.items()}


def test_pagerank_is_the_same_for_members_too_large_to_pair(spark, monkeypatch):
    monkeypatch.setattr(graph, "PAIRED_NODES", 2)
    members = {"p1": ["a", "b", "c", "d"], "p2": ["b", "c"], "p3": ["b", "c"], "p4": ["e"], "p5": ["a", "d", "f"]}
    inc = spark.createDataFrame([(p, s) for p, ss in members.items() for s in ss], "member string, node string")
    got = {r.node: r.rank for r in coattendance_pagerank(inc).collect()}
    want = _dense_pagerank(members, sorted({s for ss in members.values() for s in ss}))
    assert set(got) == set(want) and all(abs(got[k] - want[k]) < 1e-9 for k in want)


def test_pagerank_matches_dense_computation(spark):
    # Members naming nodes; node 9 has no members and node 8 shares none.
    members = {"p1": ["a", "b", "c"], "p2": ["b", "c"], "p3": ["c", "d"], "p4": ["e"], "p5": ["a", "d", "f"], "p6": ["h"]}
    rows = [(p, s) for p, ss in members.items() for s in ss]
    inc = spark.createDataFrame(rows, "member string, node string")
    nodes = sorted({s for _, s in rows} | {"z"})
    all_nodes = spark.createDataFrame([(s,) for s in nodes], "node string")
    got = {r.node: r.rank for r in coattendance_pagerank(inc, all_nodes).collect()}
    want = _dense_pagerank(members, nodes)
    assert set(got) == set(want)
    for k in want:
        assert abs(got[k] - want[k]) < 1e-9
    assert abs(sum(got.values()) - 1.0) < 1e-9


def test_star_edges_keep_one_edge_per_member(spark):
    df = spark.createDataFrame([("g", "x"), ("g", "y"), ("g", "z"), ("h", "y")], "grp string, node string")
    e = {(r.src, r.dst) for r in star_edges(df, "grp", "node").collect()}
    assert e == {("y", "x"), ("z", "x")}
