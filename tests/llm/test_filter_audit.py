"""Interaction of filters against a count over all orders. Texts are made up for the test."""

from collections import defaultdict
from itertools import permutations

from podium.llm.filter_audit import FILTERS, audit_filters


def brute_force(docs: list, labels: dict) -> dict:
    texts = [t or "" for _, t, _ in docs]
    fails = []
    for (doc_id, _, _), text in zip(docs, texts):
        words = text.split()
        fails.append({
            "A": len(words) < 100,
            "B": 100 * len(set(words)) < 80 * len(words),
            "C": 100 * sum("A" <= c <= "Z" for c in text) > 10 * len(text),
            "D": any(c in "#$%&*|" for c in text),
            "E": any(o == text and i is not None and doc_id is not None and i < doc_id for (i, _, _), o in zip(docs, texts)),
        })
    found, shapley = {}, defaultdict(int)
    parts = {lang or "" for _, _, lang in docs}
    for part in parts:
        rows = [i for i, d in enumerate(docs) if (d[2] or "") == part]
        for order in permutations(FILTERS):
            left = set(rows)
            for step, letter in enumerate(order, 1):
                hit = {i for i in left if fails[i][letter]}
                left -= hit
                marks = [labels.get(docs[i][0], (0, 0)) for i in hit]
                found[part, "".join(order), step] = [
                    len(left), len(hit), sum(fails[i][letter] for i in rows) - len(hit),
                    sum(fails[i][letter] and sum(fails[i].values()) == 1 for i in rows),
                    sum(m[0] == 1 for m in marks), sum(m[1] == 1 for m in marks),
                ]
                shapley[part, letter] += len(hit)
    return {(p, o, s): (*v, shapley[p, o[s - 1]]) for (p, o, s), v in found.items()}


def test_every_step_of_every_order(spark):
    long = " ".join(f"word{i}" for i in range(120))
    docs = [
        (1, long, "en"), (2, long, "en"), (3, long, "de"), (4, long + " #", "en"), (5, "SHORT", "en"), (6, None, None),
        (7, "", "en"), (8, "same " * 150, "de"), (9, "same " * 150, "de"), (10, "SAME% " * 150, "de"),
        (11, long.upper(), "en"), (12, long + " ü x", None), (None, long, "en"), (13, long + " tail", "fr"),
    ]
    labels = {1: (1, 0), 2: (1, 0), 5: (0, 1), 8: (1, 1), 9: (None, 1), 99: (1, 1)}
    frame = spark.createDataFrame(docs, "doc_id long, text string, lang string").selectExpr("*", "1 as row", "2 as part")
    marks = spark.createDataFrame([(k, *v) for k, v in labels.items()], "doc_id long, quality int, toxic int")
    found = {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in audit_filters(frame, marks).collect()}
    assert found == brute_force(docs, labels)


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert audit_filters(docs, spark.createDataFrame([], "doc_id long, quality int, toxic int")).count() == 0
