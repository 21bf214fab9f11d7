"""SimHash groups, against comparing every pair."""

import random
import re

import xxhash
import numpy as np
import pytest
from pyspark.sql import functions as F

from podium.llm.simhash import near_duplicates, print_links, simhash


def plain_simhash(text: str) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(pairs, nodes):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in pairs:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def test_simhash_equals_plain_bits():
    for text in ["", " \n", "One", "One two", "One two three", "Ä É a b\tc\x0bd", "a b c a b c a b c", "x " * 3000]:
        assert simhash(text) == plain_simhash(text), repr(text)


@pytest.mark.parametrize("cell_rows", [8192, 20])
def test_links_join_all_close_prints(spark, cell_rows):
    rng = random.Random(4)
    prints = {0, 2**64 - 1, 1 << 63}
    for _ in range(40):
        one = rng.getrandbits(64)
        for _ in range(rng.choice([1, 2, 30])):
            prints.add(one)
            for _ in range(rng.randrange(1, 5)):
                one ^= 1 << rng.randrange(64)
    signed = np.array(sorted(prints), np.uint64).view(np.int64).tolist()
    links = print_links(spark.createDataFrame([(p,) for p in signed], "print long"), cell_rows=cell_rows).collect()
    bits = {p: p % 2**64 for p in signed}
    near = [(a, b) for a in signed for b in signed if a < b and (bits[a] ^ bits[b]).bit_count() <= 3]
    assert len(near) > 100
    assert groups([(r.src, r.dst) for r in links], signed) == groups(near, signed)


def test_groups_of_documents(spark):
    rng = random.Random(6)
    base = ["".join(rng.choices("abcdef", k=5)) for _ in range(800)]
    near = [*base[:-1], "changed"]
    rows = [(9, " ".join(base)), (4, " ".join(near).upper()), (4, " ".join(base)), (7, None), (8, ""), (None, " "), (1, "x")]
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, component_id int")
    found = near_duplicates(docs)
    assert sorted(((r.doc_id or 0), r.component_id) for r in found.collect()) == [
        (0, 7), (1, 1), (4, 4), (4, 4), (7, 7), (8, 7), (9, 4)
    ]
    assert found.where("doc_id = 7").first().fingerprint == "0" * 16
    assert found.where("doc_id = 1").first().fingerprint == f"{xxhash.xxh64_intdigest(b'x', 42):016x}"
    assert near_duplicates(docs.where(F.lit(False))).count() == 0
