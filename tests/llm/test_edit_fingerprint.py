"""Edit fingerprints: agreement falls with the number of edits."""

import hashlib
import random

from podium.llm.edit_fingerprint import compare_neighbours, fingerprint_texts, likeness


def test_likeness_follows_edits():
    rng = random.Random(8)
    text = "".join(rng.choices("abcdefghijklmnop ", k=4000))
    edited = [text]
    for _ in range(3):
        at = rng.randrange(4000)
        edited.append(edited[-1][:at] + "#" + edited[-1][at + 1 :])
    half = text[:2000] + "".join(rng.choices("abcdefghijklmnop ", k=2000))
    other = "".join(rng.choices("abcdefghijklmnop ", k=4000))
    own, *prints, half, other = fingerprint_texts([*edited, half, other])
    assert likeness(own, own) == 1
    assert all(likeness(own, p) > 0.8 for p in prints)
    assert 0.35 < likeness(own, half) < 0.7
    assert likeness(own, other) < 0.2


def test_walks_alone_equal_walks_together():
    rng = random.Random(9)
    texts = ["", "a", "é", *["".join(rng.choices("abc é", k=rng.randrange(400))) for _ in range(60)], "long " * 2000]
    assert fingerprint_texts(texts) == [fingerprint_texts([t])[0] for t in texts]


def test_neighbours_across_ranges(spark):
    rng = random.Random(10)
    rows = [(i * 3, "".join(rng.choices("abcdé ", k=rng.randrange(300)))) for i in range(50)] + [(160, None), (161, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    for parts in (1, 7):
        found = {r.doc_id: r for r in compare_neighbours(docs, parts).collect()}
        assert len(found) == len(rows)
        for (doc_id, text), (_, after) in zip(rows, [*rows[1:], rows[0]], strict=True):
            text, quarter = text or "", len(text or "") // 4
            edited = text[: len(text) - quarter] + (after or "")[:quarter]
            row = found[doc_id]
            assert (row.n_chars, row.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
            mine, theirs, other = fingerprint_texts([text, edited, after or ""])
            assert (row.fingerprint, row.edited_fingerprint) == (mine, theirs)
            assert (row.near_edited, row.near_next) == (likeness(mine, theirs), likeness(mine, other))


def test_repeated_and_missing_ids(spark):
    rows = [(None, "x"), (1, "same"), (1, "same"), (None, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert compare_neighbours(docs, 4).count() == 4
    assert compare_neighbours(docs.limit(0), 4).count() == 0
