"""Graph algorithms as iterated DataFrame joins and aggregations.

Connected components use the alternating large-star / small-star rounds of
Kiveris et al. (2014), which converge in O(log n) rounds and never collect a
component in one place. Weighted PageRank over "shares a member" graphs counts the pairs of
nodes once and then reads only those counts. Members with very many nodes stay incidence
rows, so that no member is expanded into the square of its nodes.
Lineage is cut with reliable checkpoints between rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from podium.operators.keys import index_rows, materialise


def star_edges(members: DataFrame, group: str, node: str) -> DataFrame:
    """Edges linking every node of a group to the group's smallest node.

    Links are transitive, so this star keeps the components of "shares a group"
    with one edge per member instead of every pair of members.
    """
    m = members.select(group, node).where(F.col(group).isNotNull() & F.col(node).isNotNull()).distinct()
    hub = m.groupBy(group).agg(F.min(node).alias("__hub"))
    return (
        m.join(hub, group)
        .where(F.col(node) != F.col("__hub"))
        .select(F.col(node).alias("src"), F.col("__hub").alias("dst"))
        .distinct()
    )


def _canon(edges: DataFrame) -> DataFrame:
    """Undirected edges as (hi, lo) with hi > lo, deduplicated."""
    return edges.select(
        F.greatest("src", "dst").alias("hi"), F.least("src", "dst").alias("lo")
    ).where(F.col("hi") != F.col("lo")).distinct()


def _with_min(pairs: DataFrame) -> DataFrame:
    """Pairs (a, b) with ``m``, the smallest of a and its partners b.

    The minima are stored before the join. Both join sides then have a shuffle of their
    own, so adaptive execution can split the partition of a node with very many partners.
    """
    smallest = materialise(pairs.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m")))
    return pairs.join(smallest, "a")


def _large_star(e: DataFrame) -> DataFrame:
    both = e.select(F.col("hi").alias("a"), F.col("lo").alias("b")).unionByName(
        e.select(F.col("lo").alias("a"), F.col("hi").alias("b"))
    )
    return _canon(
        _with_min(both).where(F.col("b") > F.col("a")).select(F.col("b").alias("src"), F.col("m").alias("dst"))
    )


def _small_star(e: DataFrame) -> DataFrame:
    down = e.select(F.col("hi").alias("a"), F.col("lo").alias("b"))
    hubs = _with_min(down)
    return _canon(
        hubs.select(F.col("b").alias("src"), F.col("m").alias("dst")).unionByName(
            hubs.select(F.col("a").alias("src"), F.col("m").alias("dst"))
        )
    )


def _digest(e: DataFrame) -> tuple:
    """Equal for equal sets of edges."""
    h = F.xxhash64("hi", "lo")
    return tuple(e.agg(F.count(F.lit(1)), F.bit_xor(h), F.sum(h.cast("decimal(20,0)"))).first())


def component_labels(edges: DataFrame) -> DataFrame:
    """(node, component) of every node that has an edge; ``component`` is its smallest node.

    ``edges`` has columns ``src`` and ``dst``. Rounds go on until one changes nothing.
    """
    e = materialise(_canon(edges))
    before, now = None, _digest(e)
    while now[0] and now != before:
        e = materialise(_small_star(_large_star(e)))
        before, now = now, _digest(e)
    # Converged edges form stars: every node points to its component's smallest.
    roots = e.select(F.col("lo").alias("node"), F.col("lo").alias("component")).distinct()
    return e.select(F.col("hi").alias("node"), F.col("lo").alias("component")).unionByName(roots)


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each node with the smallest node of its connected component.

    ``nodes`` has column ``node``; ``edges`` has ``src`` and ``dst`` of the same
    type. Returns (node, component, size); isolated nodes are their own component.
    """
    labels = materialise(component_labels(edges))
    out = nodes.select("node").distinct().join(labels, "node", "left").select(
        "node", F.coalesce("component", "node").alias("component")
    )
    sizes = materialise(out.groupBy("component").agg(F.count(F.lit(1)).alias("size")))
    return out.join(sizes, "component").select("node", "component", "size")


# A member of more nodes than this is not expanded into pairs of nodes.
PAIRED_NODES = 64


def _paired(inc: DataFrame) -> DataFrame:
    """(src, dst, w) of every two nodes of a member, both ways: how many members have both.

    Members with the same nodes are counted first and expanded once.
    """
    sets = inc.groupBy("member").agg(F.array_sort(F.collect_list("node")).alias("nodes"))
    alike = sets.groupBy("nodes").agg(F.count(F.lit(1)).alias("members"))
    first = alike.select("nodes", "members", F.explode("nodes").alias("src"))
    both = first.select("src", F.explode("nodes").alias("dst"), "members")
    return both.where(F.col("src") != F.col("dst")).groupBy("src", "dst").agg(F.sum("members").alias("w"))


def coattendance_pagerank(
    incidence: DataFrame,
    all_nodes: DataFrame | None = None,
    damping: float = 0.85,
    tol: float = 1e-12,
    max_iter: int = 1000,
    steps_per_checkpoint: int = 10,
) -> DataFrame:
    """Weighted PageRank of nodes linked by shared members, from the incidence.

    ``incidence`` holds (member, node) pairs. The weight of an edge s-t is the
    number of distinct members naming both; ranks propagate over weights
    normalised per source, a node without edges spreads its rank over all nodes,
    and ranks sum to 1. For members of up to ``PAIRED_NODES`` nodes the weights are counted
    once. For the others a step needs only per-member sums: sum_s x(s) W[s,t] = sum over
    members p of t of (X(p) - x(t)), X(p) being the sum of x over p's nodes, a window over
    their incidence partitioned by member. ``all_nodes`` (column ``node``) adds nodes
    without members. Iterates until the L1 change is below ``tol``; returns
    (node, rank), and raises if ``max_iter`` steps do not get there.
    """
    named = materialise(incidence.select("member", "node").where("member is not null and node is not null").distinct())
    deg = named.groupBy("member").agg(F.count(F.lit(1)).alias("deg")).where(F.col("deg") > PAIRED_NODES)
    large = materialise(named.join(deg, "member"))
    pairs = materialise(_paired(named.join(deg, "member", "left_anti")))
    weights = pairs.groupBy(F.col("src").alias("node")).agg(F.sum("w").alias("w")).unionByName(
        large.select("node", (F.col("deg") - 1).alias("w"))
    )
    # Nodes of members without a second node have no edges.
    per_node = named.select("node").distinct().join(
        weights.groupBy("node").agg(F.sum("w").alias("out_w")), "node", "left"
    ).select("node", F.coalesce("out_w", F.lit(0)).alias("out_w"))
    if all_nodes is not None:
        per_node = all_nodes.select("node").distinct().join(per_node, "node", "full_outer").select(
            "node", F.coalesce("out_w", F.lit(0)).alias("out_w")
        )
    names = materialise(index_rows(per_node, "id"))
    n = names.count()
    if n == 0:
        return names.select("node", F.lit(0.0).alias("rank"))
    # The steps read numbers in place of names, which are put back at the end.
    nodes = materialise(names.select(F.col("id").alias("node"), "out_w"))
    ids = names.select("node", "id")
    inc = materialise(large.join(ids, "node").select("member", F.col("id").alias("node")).repartition("member"))
    any_large = not inc.isEmpty()
    edges = pairs.join(ids.toDF("src", "node"), "src").join(ids.toDF("dst", "to"), "dst")
    edges = materialise(edges.select("node", "to", "w").repartition("node"))
    base = (1.0 - damping) / n
    by_member = Window.partitionBy("member")

    # Nodes without edges receive nothing from neighbours, so they all hold the
    # same rank r_d and their mass follows a scalar recurrence: the step reads the
    # state once, and several steps fit between checkpoints.
    n_d = nodes.where(F.col("out_w") == 0).count()

    def step(rank: DataFrame, spread: float) -> DataFrame:
        x = nodes.join(rank, "node").select(
            "node", F.when(F.col("out_w") > 0, F.col("rank") / F.col("out_w")).otherwise(0.0).alias("x")
        )
        if any_large:
            x = materialise(x)  # read twice below, which would double the plan at every step
        given = edges.join(x, "node").select(F.col("to").alias("node"), (F.col("x") * F.col("w")).alias("y"))
        if any_large:
            rows = inc.join(x, "node").withColumn("xsum", F.sum("x").over(by_member))
            given = given.unionByName(rows.select("node", (F.col("xsum") - F.col("x")).alias("y")))
        y = given.groupBy("node").agg(F.sum("y").alias("y"))
        return nodes.join(y, "node", "left").select(
            "node",
            (F.lit(base) + F.lit(damping) * (F.coalesce("y", F.lit(0.0)) + F.lit(spread))).alias("rank"),
        )

    r_d = 1.0 / n
    state = materialise(nodes.select("node", F.lit(1.0 / n).alias("rank")))
    for _ in range(0, max_iter, steps_per_checkpoint):
        r = state
        for _ in range(steps_per_checkpoint):
            spread = n_d * r_d / n
            r = step(r, spread)
            r_d = base + damping * spread
        nxt = materialise(r)
        prev = state.select("node", F.col("rank").alias("prev"))
        change = nxt.join(prev, "node").agg(F.sum(F.abs(F.col("rank") - F.col("prev")))).first()[0]
        state = nxt
        # The change over several steps bounds the change of the last one.
        if change is not None and change < tol:
            return names.join(state.select(F.col("node").alias("id"), "rank"), "id").select("node", "rank")
    raise RuntimeError(f"PageRank still changes by {change} after {max_iter} steps")
