"""Recommendations from shared members: items that go with those a member already has."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from podium.operators.keys import number_rows, stored


def shared_members(sets: DataFrame) -> DataFrame:
    """For every two items held together, in both directions, how many members hold both.

    ``sets`` has ``items`` (distinct) and ``members``, the number of members with just these items.
    """
    first = sets.select("items", "members", F.explode("items").alias("item"))
    both = first.select("item", "members", F.explode("items").alias("other"))
    return both.where(F.col("item") != F.col("other")).groupBy("item", "other").agg(F.sum("members").alias("shared"))


def recommend_items(held: DataFrame, top: int = 5) -> DataFrame:
    """Up to ``top`` items per member that they do not have: member, rank, item, score.

    ``held`` has ``member`` and ``item``; repeated rows and nulls change nothing. The score of an item
    is the number of members it shares with each of the member's own items, summed. Ties go to the
    smaller item. Members with equal items get equal recommendations, so each set of items is
    scored once.

    An item that everyone has goes with every other item. It would bring all of them as candidates
    to each set that holds it. So the item of a set with the most neighbours, its hub, brings only
    its best: as many as are asked for, and one for each own item that may be among them. An item
    beyond those that goes with no other item of the set scores no more than they do.

    Items are numbered in ascending order, and only numbers are shuffled until the best are chosen.
    """
    pairs = held.select("member", "item").where("member is not null and item is not null")
    names = stored(number_rows(pairs.select("item").distinct(), ["item"], "id"))
    numbered = pairs.join(names, "item").groupBy("member").agg(F.array_sort(F.collect_set("id")).alias("items"))
    owned = stored(numbered)
    alike = owned.groupBy("items").agg(F.count(F.lit(1)).alias("members"))
    sets = stored(alike.withColumn("set", F.monotonically_increasing_id()))
    shared = stored(shared_members(sets))

    neighbours = shared.groupBy("item").agg(F.count(F.lit(1)).alias("n"))
    own = sets.select("set", F.explode("items").alias("item"))
    hubs = own.join(neighbours, "item").groupBy("set").agg(F.max(F.struct("n", "item"))["item"].alias("hub"))
    hubs = stored(sets.join(hubs, "set").select("set", "hub", "items", F.size("items").alias("size")))

    place = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("shared"), "other"))
    most = hubs.agg(F.coalesce(F.max("size"), F.lit(0))).first()[0]
    best = shared.withColumn("place", place).where(F.col("place") <= top + most)
    of_hubs = hubs.select("set", "hub", "size").join(
        best, (F.col("hub") == F.col("item")) & (F.col("place") <= top + F.col("size"))
    )
    mine = hubs.select("set", "hub", F.explode("items").alias("item"))
    of_others = mine.where(F.col("item") != F.col("hub")).join(shared, "item")
    none = F.lit(0).cast("long").alias("shared")
    found = (
        of_others.select("set", "hub", "other", "shared", F.lit(False).alias("held"))
        .unionByName(of_hubs.select("set", "hub", "other", none, F.lit(False).alias("held")))
        .unionByName(mine.select("set", "hub", F.col("item").alias("other"), none, F.lit(True).alias("held")))
    )
    # All steps of a set follow in the place that its rows are sent to here.
    candidates = found.repartition("set").groupBy("set", "hub", "other").agg(
        F.sum("shared").alias("score"), F.max("held").alias("held")
    ).where("not held")
    with_hub = shared.select(F.col("item").alias("hub"), "other", "shared")
    scored = candidates.join(with_hub, ["hub", "other"], "left").select(
        "set", F.col("other").alias("id"), (F.col("score") + F.coalesce("shared", F.lit(0))).alias("score")
    )
    rank = F.row_number().over(Window.partitionBy("set").orderBy(F.desc("score"), "id"))
    chosen = scored.withColumn("rank", rank).where(F.col("rank") <= top).join(names, "id")
    listed = chosen.groupBy("set").agg(F.array_sort(F.collect_list(F.struct("rank", "item", "score"))).alias("best"))
    by_items = sets.join(listed, "set").select("items", "best")
    return owned.join(by_items, "items").select("member", F.inline("best"))
