"""How quality filters interact: what each removes, repeats or loses, in every order.

The ids that fail a filter form one relation. What a filter removes depends only on which
filters ran before it, not on their order. So the survivors of every set of earlier filters are
carried along together: a left-semi join with the failing ids of the next filter gives what it
removes, a left-anti join gives what is left for the filters after it.
"""

from __future__ import annotations

from itertools import permutations
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from podium.llm.common import written
from podium.sources.inputs import read_table

FILTERS = "ABCDE"
MIN_WORDS = 100
MIN_DISTINCT_PERCENT = 80
MAX_CAPITALS_PERCENT = 10
_CAPITALS = bytes(range(65, 91))
_SYMBOLS = "#$%&*|"


def text_failures(text: str) -> int:
    """Bits of the filters that a text fails by itself.

    A: too few words. B: too few distinct words. C: too many capital letters. D: symbols.
    """
    data = text.encode("utf-8", "replace")
    words = data.split()
    capitals = len(data) - len(data.translate(None, _CAPITALS))
    failed = (
        len(words) < MIN_WORDS,
        100 * len(set(words)) < MIN_DISTINCT_PERCENT * len(words),
        100 * capitals > MAX_CAPITALS_PERCENT * len(text),
        any(symbol in text for symbol in _SYMBOLS),
    )
    return sum(1 << i for i, failed_here in enumerate(failed) if failed_here)


def failure_bits(text: Column) -> Column:
    @F.arrow_udf("int")
    def judge(texts: pa.Array) -> pa.Array:
        return pa.array(np.array([text_failures(t.as_py() or "") for t in texts], np.int32))

    return judge(text)


def judged_documents(docs: DataFrame) -> DataFrame:
    """``row`` (a number per row), ``doc_id``, ``part``, text keys and ``bits`` of the failed text filters."""
    text = F.coalesce("text", F.lit(""))
    return written(docs.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", F.coalesce("lang", F.lit("")).alias("part"),
        F.xxhash64(text).alias("k1"), F.xxhash64(F.lit(1), text).alias("k2"), failure_bits(F.col("text")).alias("bits"),
    ), "judged")


def failing_rows(judged: DataFrame) -> DataFrame:
    """(filter, row) for every filter that a row fails, stored in one folder per filter.

    The last filter fails copies: rows whose text a row with a smaller id has. The first row of
    each text is found by its id, so a text that many rows share is no hot key. Rows without an
    id have no smaller one and pass.
    """
    by_text = judged.select("row", F.explode(F.sequence(F.lit(0), F.lit(3))).alias("filter"), "bits").where(
        F.expr("(shiftright(bits, filter) & 1) = 1")
    )
    named = judged.where("doc_id is not null")
    first = named.groupBy("k1", "k2").agg(F.min("doc_id").alias("doc_id"))
    copies = named.join(first, ["doc_id", "k1", "k2"], "left_anti").select("row", F.lit(4).alias("filter"))
    return written(by_text.select("row", "filter").unionByName(copies), "failing", partition_by="filter")


def removals(failing: DataFrame, members: DataFrame) -> DataFrame:
    """What each filter removes after each set of earlier filters.

    ``members`` has ``row``, ``part``, ``good`` and ``toxic`` of the rows that fail anything.
    Returns (part, before, filter, removed, good, toxic); ``before`` has a bit per earlier filter.
    Sets grow in the filters' own order only, so each is built once.
    """
    left = members.select(F.lit(0).alias("before"), "row", "part", "good", "toxic")
    found = []
    for earlier in range(len(FILTERS)):
        turn = F.explode(F.sequence(F.lit(0), F.lit(len(FILTERS) - 1))).alias("filter")
        tried = left.select("*", turn).where("(shiftright(before, filter) & 1) = 0")
        found.append(
            tried.join(failing, ["row", "filter"], "left_semi").groupBy("part", "before", "filter").agg(
                F.count(F.lit(1)).alias("removed"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic")
            )
        )
        if earlier == len(FILTERS) - 1:
            break
        grown = tried.where("shiftright(before, filter) = 0").join(failing, ["row", "filter"], "left_anti")
        left = written(
            grown.select(F.expr("before | shiftleft(1, filter)").alias("before"), "row", "part", "good", "toxic"),
            "survivors",
        )
    out = found[0]
    for more in found[1:]:
        out = out.unionByName(more)
    return written(out, "removals")


def filter_steps(spark: SparkSession) -> DataFrame:
    """Every step of every order of the filters, with the set of filters before it."""
    steps = []
    for order in permutations(range(len(FILTERS))):
        before = 0
        for step, at in enumerate(order, 1):
            steps.append(("".join(FILTERS[i] for i in order), step, at, before))
            before |= 1 << at
    return spark.createDataFrame(steps, "filter_order string, step int, filter int, before int")


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per language, order of the filters and step, zeros included.

    ``docs`` has doc_id, text and lang; ``labels`` has doc_id, quality and toxic. A null text
    counts as empty, a null language is the part ''. Repeated rows count each, a document labelled
    twice has either label if one row says so, and documents without a label lose none. Empty
    tables give an empty result.
    """
    judged = judged_documents(docs)
    failing = failing_rows(judged)
    marks = labels.groupBy("doc_id").agg(
        F.coalesce(F.max(F.col("quality") == 1), F.lit(False)).alias("good"),
        F.coalesce(F.max(F.col("toxic") == 1), F.lit(False)).alias("toxic"),
    )
    members = judged.select("row", "doc_id", "part").join(failing, "row", "left_semi").join(marks, "doc_id", "left")
    members = members.select("row", "part", *[F.coalesce(c, F.lit(False)).alias(c) for c in ("good", "toxic")])
    sizes = judged.groupBy("part").agg(F.count(F.lit(1)).alias("documents"))

    # Every set and filter of every part, then sums over them that no order changes.
    sets = sizes.select("*", F.explode(F.sequence(F.lit(0), F.lit(31))).alias("before"))
    sets = sets.select("*", F.explode(F.sequence(F.lit(0), F.lit(4))).alias("filter"))
    sets = sets.where("(shiftright(before, filter) & 1) = 0").join(
        removals(failing, written(members, "members")), ["part", "before", "filter"], "left"
    ).fillna(0, ["removed", "good", "toxic"])
    last = len(FILTERS) - 1
    orders = F.element_at(
        F.array(*[F.lit(factorial(n) * factorial(last - n)) for n in range(len(FILTERS))]), F.bit_count("before") + 1
    )
    sets = written(sets.withColumn("orders", orders), "sets")
    whole = sets.groupBy("part", "filter").agg(
        F.sum(F.when(F.col("before") == 0, F.col("removed"))).alias("failing"),
        F.sum(F.when(F.bit_count("before") == last, F.col("removed"))).alias("unique_fails"),
        F.sum(F.col("removed") * F.col("orders")).alias("shapley"),
    )
    steps = filter_steps(docs.sparkSession).join(sets, ["before", "filter"]).join(whole, ["part", "filter"])
    earlier = F.sum("removed").over(
        Window.partitionBy("part", "filter_order").orderBy("step").rowsBetween(Window.unboundedPreceding, 0)
    )
    return steps.select(
        "part", "filter_order", "step", (F.col("documents") - earlier).alias("kept"), "removed",
        (F.col("failing") - F.col("removed")).alias("redundant"), "unique_fails",
        F.col("good").alias("good_lost"), F.col("toxic").alias("toxic_lost"), "shapley",
    )


def document_filters(spark: SparkSession, folder: str) -> DataFrame:
    """How the five filters interact on all documents."""
    return audit_filters(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
