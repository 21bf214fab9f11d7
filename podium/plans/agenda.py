"""Agenda planning: sessions held at the same time that the same people wanted to see."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.functions.dates import PARSE_DATE_SQL, parse_feed_date
from podium.functions.text import session_key
from podium.functions.times import TIME_SECONDS_SQL, time_of_day_seconds
from podium.plans import common
from podium.sources.inputs import Inputs
from podium.sources.landing import admitted_sql


def session_slots(sessions: DataFrame) -> DataFrame:
    """session_key, session_date, starts and ends (seconds of the day) of sessions with one known time."""
    slot = F.struct(
        parse_feed_date("session_date").alias("session_date"),
        time_of_day_seconds("start_time").alias("starts"),
        time_of_day_seconds("end_time").alias("ends"),
    )
    rows = sessions.select(session_key().alias("session_key"), slot.alias("slot")).where(
        "session_key is not null and slot.session_date is not null and slot.ends > slot.starts"
    )
    slots = rows.groupBy("session_key").agg(F.min("slot").alias("slot"), F.max("slot").alias("last"))
    return slots.where("slot = last").select("session_key", "slot.*")


def agenda_clashes(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of sessions that overlap although people signed up for both, with the number of people.

    Pairs come from what each person signed up for on a day, not from all sessions of the day.
    People with the same sessions on a day are counted before their pairs are formed.
    """
    inp = Inputs(spark, root)
    signups = inp.table("session_signup").select("registration_no", session_key().alias("session_key"))
    signups = signups.where("registration_no is not null and session_key is not null").distinct()
    timed = signups.join(session_slots(common.sessions(inp)), "session_key")
    days = timed.groupBy("registration_no", "session_date").agg(
        F.array_sort(F.collect_list(F.struct("session_key", "starts", "ends"))).alias("held")
    )
    alike = days.where(F.size("held") > 1).groupBy("session_date", "held").agg(F.count(F.lit(1)).alias("people"))
    pairs = alike.select("*", F.explode("held").alias("a")).select("*", F.explode("held").alias("b"))
    both = (
        pairs.where("a.session_key < b.session_key and a.starts < b.ends and b.starts < a.ends")
        .groupBy(F.col("a.session_key").alias("session_a"), F.col("b.session_key").alias("session_b"), "session_date")
        .agg(F.sum("people").alias("signups_both"))
    )
    counts = signups.groupBy("session_key").agg(F.count(F.lit(1)).alias("n"))
    for side in ("a", "b"):
        both = both.join(counts.select(F.col("session_key").alias(f"session_{side}"), F.col("n").alias(f"signups_{side}")), f"session_{side}")
    return both.select("session_a", "session_b", "session_date", "signups_a", "signups_b", "signups_both")


AGENDA_CLASHES_SQL = admitted_sql(("feed_session", "sessions")) + f""",
t AS (SELECT DISTINCT lower(trim(session_title)) AS k, {PARSE_DATE_SQL.format(c="session_date")} AS d,
             {TIME_SECONDS_SQL.format(c="start_time")} AS s, {TIME_SECONDS_SQL.format(c="end_time")} AS e FROM sessions),
valid AS (SELECT * FROM t WHERE k IS NOT NULL AND d IS NOT NULL AND e > s),
slots AS (SELECT * FROM valid WHERE k IN (SELECT k FROM valid GROUP BY k HAVING count(*) = 1)),
u AS (SELECT DISTINCT registration_no AS r, lower(trim(session_title)) AS k FROM session_signup
      WHERE registration_no IS NOT NULL AND session_title IS NOT NULL),
n AS (SELECT k, count(*) AS n FROM u GROUP BY k)
SELECT a.k AS session_a, b.k AS session_b, a.d AS session_date, any_value(na.n) AS signups_a,
       any_value(nb.n) AS signups_b, count(*) AS signups_both
FROM slots a JOIN slots b ON a.d = b.d AND a.k < b.k AND a.s < b.e AND b.s < a.e
JOIN u ua ON ua.k = a.k JOIN u ub ON ub.k = b.k AND ub.r = ua.r
JOIN n na ON na.k = a.k JOIN n nb ON nb.k = b.k
GROUP BY 1, 2, 3"""
