"""Language identification on made-up words that two alphabets' habits tell apart."""

import random

import numpy as np
from pyspark.sql import functions as F

from podium.llm import language
from podium.llm.language import UNKNOWN, fit_languages, held_out, predict_language

PARTS = {"aa": ["ka", "to", "mi", "ra"], "bb": ["sch", "ung", "ein", "ach"], "cc": ["eau", "oi", "é", "tion"]}


def made_up(lang: str, words: int, rng: random.Random) -> str:
    return " ".join("".join(rng.choices(PARTS[lang], k=3)) for _ in range(words))


def test_held_out_accuracy_and_odd_texts(spark):
    rng = random.Random(5)
    rows = [(i, made_up(lang, rng.randrange(1, 40), rng), lang) for i in range(600) for lang in [rng.choice("abc") * 2]]
    odd = [(None, None, "aa"), (9_001, "", "aa"), (9_002, "12 + 3", "bb"), (9_003, "kato", None)]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string")
    model = fit_languages(docs.where(~held_out()))
    found = docs.select("doc_id", "lang", held_out().alias("h"), predict_language(F.col("text"), model).alias("p")).collect()
    tested = [r for r in found if r.h and r.doc_id is not None and r.doc_id < 9_000]
    assert len(tested) > 100
    assert sum(r.p.lang_pred == r.lang for r in tested) / len(tested) > 0.97
    assert all(0 <= r.p.score <= 1 for r in found)
    assert {r.doc_id: r.p.lang_pred for r in found if r.doc_id in (None, 9_001, 9_002)} == dict.fromkeys(
        (None, 9_001, 9_002), UNKNOWN
    )


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "words", None)], "doc_id long, text string, lang string")
    model = fit_languages(docs)
    assert model is None
    assert docs.select(predict_language(F.col("text"), model).alias("p")).first().p.lang_pred == UNKNOWN


def test_numbers_and_signs_are_no_letters(spark):
    model = language.LanguageModel(("en",), np.zeros((language.BUCKETS, 1), np.float32), np.zeros(1), 1.0)
    rows = spark.createDataFrame([("12 \u00bd",), ("\u00b2 \u2460 _",), ("",), (None,), ("7 a",)], "text string")
    found = [r[0].lang_pred for r in rows.select(language.predict_language(F.col("text"), model)).collect()]
    assert found == ["und"] * 4 + ["en"]


def test_a_rare_language_is_learnt(spark):
    rng = random.Random(6)
    rows = [(i, made_up("aa", 8, rng), "aa") for i in range(10_000)] + [(None, made_up("bb", 30, rng), "bb")]
    model = fit_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert model.languages == ("aa", "bb")
    asked = [(made_up(lang, 30, rng), lang) for lang in ("aa", "bb") for _ in range(20)]
    found = spark.createDataFrame(asked, "text string, lang string").select("lang", predict_language(F.col("text"), model).alias("p"))
    assert found.where("p.lang_pred = lang").count() == len(asked)


def test_copies_do_not_outgrow_the_sample(spark):
    rows = [(None, "kato mira", "aa")] * 300 + [(None, f"schung {i}", "bb") for i in range(50)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    sample = language.labelled_sample(docs, 20)
    assert sorted(lang for lang, _, _ in sample) == ["aa"] * 20 + ["bb"] * 20
