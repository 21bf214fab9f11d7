"""Graph jobs: person groups by shared email, speaker communities, session centrality and recommendations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.functions.text import norm_lower, session_key
from podium.operators.graph import coattendance_pagerank, connected_components, star_edges
from podium.operators.recommend import recommend_items
from podium.plans import common
from podium.plans.speakers import speaker_rows
from podium.schemas import INPERSON, VIRTUAL
from podium.sources.inputs import Inputs
from podium.sources.landing import admitted_sql


def attendee_identity_resolution(spark: SparkSession, root: str) -> DataFrame:
    """Registration numbers linked through shared emails, transitively, into persons.

    person_key is the smallest registration number of the linked group.
    """
    inp = Inputs(spark, root)
    cols = ["registration_no", "email_address"]
    rows = inp.feed(INPERSON).select(*cols).unionByName(inp.feed(VIRTUAL).select(*cols))
    rows = rows.where(F.col("registration_no").isNotNull() & F.col("email_address").isNotNull())
    members = rows.select(norm_lower("email_address").alias("email"), F.col("registration_no").alias("node"))
    edges = star_edges(members, "email", "node")
    nodes = members.select("node").distinct()
    cc = connected_components(nodes, edges)
    return cc.select(
        F.col("node").alias("registration_no"),
        F.col("component").alias("person_key"),
        F.col("size").alias("group_size"),
    )


def speaker_components(spark: SparkSession, root: str) -> DataFrame:
    """Speakers grouped into communities connected by co-presenting, transitively."""
    rows = speaker_rows(common.sessions(Inputs(spark, root)))
    # Speakers listed in the same speakers value are linked; the value is the group.
    grouped = rows.select(F.col("speakers").alias("row"), F.col("speaker").alias("node"))
    edges = star_edges(grouped, "row", "node")
    cc = connected_components(grouped.select("node").distinct(), edges)
    return cc.select(
        F.col("node").alias("speaker"), "component", F.col("size").cast("long").alias("size")
    )


def session_coattendance_rank(
    spark: SparkSession, root: str, damping: float = 0.85, tol: float = 1e-12
) -> DataFrame:
    """Weighted PageRank of sessions in the graph of shared attendees."""
    a = common.attendees(Inputs(spark, root), "registration_no", "session_title").where(
        F.col("session_title").isNotNull()
    )
    keys = a.select(session_key().alias("node")).distinct()
    inc = a.where(F.col("registration_no").isNotNull()).select(
        F.col("registration_no").alias("member"), session_key().alias("node")
    )
    # Keys named only by rows without a registration number are nodes without edges.
    ranks = coattendance_pagerank(inc, keys, damping, tol)
    return ranks.select(F.col("node").alias("session_key"), "rank")


def recommend_sessions(spark: SparkSession, root: str, top: int = 5) -> DataFrame:
    """Sessions that each registrant missed and people with the same sessions attended, best first.

    Only sessions that the session feed lists count. The score sums, over the registrant's own
    sessions, how many registrants have both sessions.
    """
    inp = Inputs(spark, root)
    listed = common.sessions(inp).select(session_key().alias("item")).distinct()
    held = common.attendees(inp, "registration_no", "session_title").select(
        F.col("registration_no").alias("member"), session_key().alias("item")
    )
    found = recommend_items(held.join(listed, "item", "left_semi"), top)
    return found.select(
        F.col("member").alias("registration_no"), "rank", F.col("item").alias("session_key"), "score"
    )


RECOMMEND_SESSIONS_SQL = admitted_sql(
    ("feed_inperson", "inp"), ("feed_virtual", "virt"), ("feed_session", "sess")
) + """,
a AS (SELECT registration_no AS r, lower(trim(session_title)) AS s FROM inp
      UNION SELECT registration_no, lower(trim(session_title)) FROM virt),
held AS (SELECT r, s FROM a WHERE r IS NOT NULL AND s IN
         (SELECT lower(trim(session_title)) FROM sess WHERE session_title IS NOT NULL)),
shared AS (SELECT x.s AS s, y.s AS other, count(*) AS n FROM held x JOIN held y ON x.r = y.r AND x.s <> y.s GROUP BY 1, 2),
scored AS (SELECT h.r, p.other, sum(p.n) AS score FROM held h JOIN shared p ON h.s = p.s
           WHERE NOT EXISTS (SELECT 1 FROM held o WHERE o.r = h.r AND o.s = p.other) GROUP BY 1, 2),
ranked AS (SELECT *, row_number() OVER (PARTITION BY r ORDER BY score DESC, other) AS rank FROM scored)
SELECT r AS registration_no, rank, other AS session_key, score FROM ranked WHERE rank <= 5"""
