"""Quality measures and common lines, against plain counts."""

import random
import re

from podium.llm.line_quality import judge_documents, text_measures, without_lines
from pyspark.sql import functions as F


def plain_measures(text: str) -> tuple[int, ...]:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    lines = text.split("\n")
    repeated = sum(bool(re.search(r"[^\x20\x09-\x0D]", x)) and x in lines[:i] for i, x in enumerate(lines))
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), repeated, len(covered)


def test_measures_equal_plain_counts():
    rng = random.Random(2)
    texts = ["", " ", "a b", "a b c", "a a a a", "x\n\nx\n \n ", "é\xa0b #<é\n"]
    texts += ["".join(rng.choice("ab  \n\t#é\x0b\xa0") for _ in range(rng.randrange(60))) for _ in range(400)]
    for text in texts:
        assert text_measures(text) == plain_measures(text), repr(text)


def words(rng: random.Random, count: int) -> str:
    return " ".join("".join(rng.choices("abcdefghij", k=6)) for _ in range(count))


def test_boilerplate_goes_and_copies_stay(spark):
    rng = random.Random(3)
    notice = "All our pages carry this notice, " + words(rng, 60)
    own = [words(rng, 30) + "\n" + words(rng, 30) for _ in range(60)]
    copied = words(rng, 40) + "\n" + words(rng, 40)
    rows = [(i, "host", text + "\n" + notice.upper(), 1) for i, text in enumerate(own)]
    rows += [(100 + i, "host", "one two\n" + notice, 1) for i in range(5)]
    rows += [(200 + i, "host", copied, 1) for i in range(80)]
    rows += [(300, None, None, 1), (301, "host", "", 1), (302, "other", "one two\n" + notice, 1), (None, "host", own[0], 1)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, kept int")
    judged = judge_documents(docs)
    text = without_lines(F.col("source"), F.col("text"), F.col("quality.removed_keys"))
    found = {r.doc_id: r for r in judged.select("doc_id", "kept", "quality", text.alias("left")).collect()}
    assert len(found) == judged.count() == len(rows)
    assert all(found[i].quality.kept and found[i].left == own[i] for i in range(60))
    assert not any(found[100 + i].quality.kept for i in range(5))
    assert all(found[200 + i].quality.kept and found[200 + i].left == copied for i in range(80))
    assert found[302].quality.kept
    assert found[300].left is None and found[300].quality.base_failed
    assert judge_documents(docs.limit(0)).count() == 0


def test_common_lines_are_found_on_every_host(spark):
    """Whatever a line hashes to, and however many of them a page has; near copies stay whole."""
    rng = random.Random(4)
    rows, own = [], {}
    for host in range(30):
        notices = [words(rng, 6) for _ in range(4)]
        for _ in range(25):
            own[len(rows)] = "\n".join(words(rng, 15) for _ in range(5))
            rows.append((len(rows), f"host{host}", "\n".join([*notices, own[len(rows)]])))
    copied = [words(rng, 15) for _ in range(6)]
    for i in range(90):
        own[len(rows)] = "\n".join([*copied[: i % 6], words(rng, 15), *copied[i % 6 + 1 :]])
        rows.append((len(rows), "host0", own[len(rows)]))
    judged = judge_documents(spark.createDataFrame(rows, "doc_id long, source string, text string"))
    left = without_lines(F.col("source"), F.col("text"), F.col("quality.removed_keys"))
    found = judged.select("doc_id", "quality.kept", left.alias("left")).collect()
    assert all(r.kept for r in found)
    assert {r.doc_id: r.left for r in found} == own


def test_pages_of_mostly_template_lines_are_rejected(spark):
    rng = random.Random(8)
    template = [words(rng, 12) for _ in range(8)]
    rows = [(i, "host", "\n".join([*template[:4], words(rng, 6), words(rng, 6), *template[4:]])) for i in range(200)]
    rows += [(200 + i, "host", rows[0][2]) for i in range(30)]
    rows += [(300 + i, "host", "\n".join([*template[:2], words(rng, 60), words(rng, 60)])) for i in range(5)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    left = without_lines(F.col("source"), F.col("text"), F.col("quality.removed_keys"))
    found = judge_documents(docs).select("doc_id", "quality.*", left.alias("left")).collect()
    assert not any(r.base_failed for r in found)
    assert {r.doc_id for r in found if r.kept} == set(range(300, 305))
    assert not any(line in r.left for r in found for line in template)
