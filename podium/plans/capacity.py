"""Audiences larger than the room or stream of their session."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from podium.functions.text import session_key
from podium.functions.times import TIME_SECONDS_SQL, time_of_day_seconds
from podium.schemas import INPERSON, VIRTUAL
from podium.sources.inputs import Inputs
from podium.sources.landing import admitted_feed, admitted_sql


def stated_capacities(capacities: DataFrame) -> DataFrame:
    """Per session key: the latest stated limits, the smaller where one time states two."""
    limits = capacities.groupBy(session_key().alias("session_key"), "stated_at").agg(
        F.min("room_capacity").alias("room"), F.min("stream_capacity").alias("stream")
    )
    return limits.groupBy("session_key").agg(F.max_by(F.struct("room", "stream"), "stated_at").alias("limit")).select(
        "session_key", "limit.*"
    )


def room_audience(inperson: DataFrame) -> DataFrame:
    """People who named each session, counted once each."""
    people = inperson.select(session_key().alias("session_key"), "registration_no").dropna().distinct()
    return people.groupBy("session_key").agg(F.count(F.lit(1)).alias("viewers"))


def peak_online(virtual: DataFrame) -> DataFrame:
    """The most people online at one instant of each session.

    A person's overlapping visits are merged first. The sweep then runs over the seconds of
    a day at which the number online changes, however many people a session draws.
    """
    visits = virtual.select(
        session_key().alias("session_key"), "registration_no",
        time_of_day_seconds("login_time").alias("begin"), time_of_day_seconds("logout_time").alias("end"),
    ).dropna().where(F.col("end") > F.col("begin")).distinct()
    person = Window.partitionBy("session_key", "registration_no").orderBy("begin", "end")
    until = F.max("end").over(person.rowsBetween(Window.unboundedPreceding, -1))
    # What a visit adds to the ones before it; nothing if it lies within them.
    added = visits.withColumn("begin", F.greatest("begin", until)).where(F.col("end") > F.col("begin"))
    steps = F.explode(F.array(
        F.struct(F.col("begin").alias("at"), F.lit(1).alias("change")),
        F.struct(F.col("end").alias("at"), F.lit(-1).alias("change")),
    ))
    changes = added.select("session_key", steps.alias("s")).groupBy("session_key", "s.at").agg(
        F.sum("s.change").alias("change")
    )
    online = F.sum("change").over(Window.partitionBy("session_key").orderBy("at"))
    return changes.withColumn("online", online).groupBy("session_key").agg(F.max("online").alias("viewers"))


def session_capacity_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Sessions whose room or stream had more viewers than it was stated to hold."""
    inp = Inputs(spark, root)
    audiences = room_audience(admitted_feed(inp, INPERSON)).withColumn("place", F.lit("room")).unionByName(
        peak_online(admitted_feed(inp, VIRTUAL)).withColumn("place", F.lit("stream"))
    )
    capacity = F.when(F.col("place") == "room", F.col("room")).otherwise(F.col("stream"))
    found = audiences.join(stated_capacities(inp.table("session_capacity")), "session_key")
    return found.select("session_key", "place", "viewers", capacity.alias("capacity")).where("viewers > capacity")


SESSION_CAPACITY_ALERTS_SQL = admitted_sql(("feed_inperson", "inp"), ("feed_virtual", "virt")) + f""",
c AS (SELECT lower(trim(session_title)) AS session_key, stated_at,
             min(room_capacity) AS room, min(stream_capacity) AS stream
      FROM session_capacity GROUP BY 1, 2
      QUALIFY row_number() OVER (PARTITION BY lower(trim(session_title)) ORDER BY stated_at DESC) = 1),
v AS (SELECT DISTINCT lower(trim(session_title)) AS session_key, registration_no,
             {TIME_SECONDS_SQL.format(c="login_time")} AS b, {TIME_SECONDS_SQL.format(c="logout_time")} AS e
      FROM virt WHERE registration_no IS NOT NULL),
w AS (SELECT * FROM v WHERE e > b),
online AS (SELECT t.session_key, t.b, count(DISTINCT w.registration_no) AS n
           FROM (SELECT DISTINCT session_key, b FROM w) t
           JOIN w ON w.session_key = t.session_key AND w.b <= t.b AND t.b < w.e GROUP BY 1, 2),
a AS (SELECT lower(trim(session_title)) AS session_key, 'room' AS place, count(DISTINCT registration_no) AS viewers
      FROM inp GROUP BY 1
      UNION ALL SELECT session_key, 'stream', max(n) FROM online GROUP BY 1)
SELECT session_key, place, viewers, CASE place WHEN 'room' THEN room ELSE stream END AS capacity
FROM a JOIN c USING (session_key) WHERE viewers > CASE place WHEN 'room' THEN room ELSE stream END"""
