"""Attendance analytics over the in-person and virtual attendee feeds.

Distinct registrant counts use two-level aggregation: group by (key, registrant)
first, which shuffles on both columns and so spreads a crowded session over many
tasks, then count per key with map-side partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from podium.functions.text import norm_lower, session_key
from podium.functions.times import TIME_SECONDS_SQL, time_of_day_minutes
from podium.plans import common
from podium.schemas import INPERSON, VIRTUAL
from podium.sources.inputs import Inputs
from podium.sources.landing import admitted_feed, admitted_sql, batch_first_arrival

_ATTENDEES = admitted_sql(("feed_inperson", "inp"), ("feed_virtual", "virt"))


def virtual_no_shows(spark: SparkSession, root: str) -> DataFrame:
    """Per session: virtual registrants who named it but never logged in or out."""
    v = admitted_feed(Inputs(spark, root), VIRTUAL).where(F.col("session_title").isNotNull())
    no_show = F.col("login_time").isNull() & F.col("logout_time").isNull()
    per_person = v.groupBy(session_key().alias("session_key"), "registration_no").agg(
        F.max(no_show).alias("no_show")
    )
    return (
        per_person.groupBy("session_key")
        .agg(
            F.max("no_show").alias("any_no_show"),
            F.count(F.when(F.col("no_show"), F.col("registration_no"))).alias("no_shows"),
            F.count("registration_no").alias("registered"),
        )
        .where("any_no_show")
        .drop("any_no_show")
    )


VIRTUAL_NO_SHOWS_SQL = admitted_sql(("feed_virtual", "virt")) + """
SELECT lower(trim(session_title)) AS session_key,
       count(DISTINCT registration_no) FILTER (WHERE login_time IS NULL AND logout_time IS NULL) AS no_shows,
       count(DISTINCT registration_no) AS registered
FROM virt WHERE session_title IS NOT NULL
GROUP BY 1 HAVING count(*) FILTER (WHERE login_time IS NULL AND logout_time IS NULL) > 0"""


def monthly_attendance(spark: SparkSession, root: str) -> DataFrame:
    """Attendance rows and distinct registrants per landing month and attendee type.

    A batch's month is the UTC calendar month of its earliest file, computed from
    epoch seconds so it does not depend on the session time zone.
    """
    inp = Inputs(spark, root)
    day = F.date_from_unix_date(F.floor(F.unix_seconds("arrived_at") / 86400).cast("int"))
    months = (
        batch_first_arrival(inp.landing).select("batch_id", F.trunc(day, "month").alias("month"))
    )
    rows = common.attendees(inp, "registration_no").join(months, "batch_id")
    per_person = rows.groupBy("month", "attendee_type", "registration_no").agg(
        F.count(F.lit(1)).alias("n")
    )
    return per_person.groupBy("month", "attendee_type").agg(
        F.sum("n").alias("rows"), F.count("registration_no").alias("registrants")
    )


MONTHLY_ATTENDANCE_SQL = _ATTENDEES + """,
months AS (SELECT batch_id, CAST(date_trunc('month', min(modified_at) AT TIME ZONE 'UTC') AS DATE) AS month
           FROM listing GROUP BY 1),
r AS (SELECT batch_id, registration_no, 'inperson' AS attendee_type FROM inp
      UNION ALL SELECT batch_id, registration_no, 'virtual' FROM virt)
SELECT m.month, r.attendee_type, count(*) AS rows, count(DISTINCT r.registration_no) AS registrants
FROM r JOIN months m USING (batch_id) GROUP BY 1, 2"""


def job_role_mix(spark: SparkSession, root: str) -> DataFrame:
    """Share of distinct registrants per job role over both attendee feeds."""
    a = common.attendees(Inputs(spark, root), "registration_no", "job_role").where(
        F.col("registration_no").isNotNull()
    )
    role = F.coalesce(F.nullif(norm_lower("job_role"), F.lit("")), F.lit("unknown"))
    pairs = a.select(role.alias("role"), "registration_no").distinct()
    per_role = pairs.groupBy("role").agg(F.count(F.lit(1)).alias("registrants"))
    people = a.select("registration_no").distinct().agg(F.count(F.lit(1))).scalar()
    return per_role.withColumn("share", F.col("registrants") / people)


JOB_ROLE_MIX_SQL = _ATTENDEES + """,
r AS (SELECT registration_no, coalesce(nullif(lower(trim(job_role)), ''), 'unknown') AS role
      FROM (SELECT registration_no, job_role FROM inp UNION ALL SELECT registration_no, job_role FROM virt)
      WHERE registration_no IS NOT NULL)
SELECT role, count(DISTINCT registration_no) AS registrants,
       count(DISTINCT registration_no) / (SELECT count(DISTINCT registration_no) FROM r) AS share
FROM r GROUP BY 1"""


def top_sessions_per_event(spark: SparkSession, root: str, top: int = 3) -> DataFrame:
    """Each event's ``top`` sessions by distinct attendees (ties by session key)."""
    inp = Inputs(spark, root)
    a = common.attendees(inp, "registration_no", "session_title").where(
        F.col("registration_no").isNotNull() & F.col("session_title").isNotNull()
    )
    counts = (
        a.select(session_key().alias("session_key"), "registration_no")
        .distinct()
        .groupBy("session_key")
        .agg(F.count(F.lit(1)).alias("attendees"))
    )
    ranked = counts.join(common.session_events(inp), "session_key")
    # Ranked per event over the per-session aggregate, not over attendee rows.
    order = Window.partitionBy("event_name").orderBy(F.desc("attendees"), "session_key")
    return (
        ranked.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= top)
        .select("event_name", "rank", "session_key", "attendees")
    )


TOP_SESSIONS_PER_EVENT_SQL = (
    admitted_sql(("feed_inperson", "inp"), ("feed_virtual", "virt"), ("feed_session", "sessions"))
    + ", "
    + common.SESSION_EVENTS_SQL
    + """,
c AS (SELECT lower(trim(session_title)) AS session_key, count(DISTINCT registration_no) AS attendees
      FROM (SELECT session_title, registration_no FROM inp UNION ALL
            SELECT session_title, registration_no FROM virt)
      WHERE registration_no IS NOT NULL AND session_title IS NOT NULL GROUP BY 1),
r AS (SELECT m.event_name, c.session_key, c.attendees,
             CAST(row_number() OVER (PARTITION BY m.event_name ORDER BY c.attendees DESC, c.session_key) AS INTEGER) AS rank
      FROM c JOIN session_events m USING (session_key))
SELECT event_name, rank, session_key, attendees FROM r WHERE rank <= 3"""
)


def virtual_watch_minutes(spark: SparkSession, root: str) -> DataFrame:
    """Per session: minutes watched (logout minus login); overnight rows counted apart."""
    v = admitted_feed(Inputs(spark, root), VIRTUAL).where(F.col("session_title").isNotNull())
    minutes = time_of_day_minutes("logout_time") - time_of_day_minutes("login_time")
    rows = v.select(session_key().alias("session_key"), minutes.alias("m")).where(
        F.col("m").isNotNull()
    )
    return rows.groupBy("session_key").agg(
        F.count(F.when(F.col("m") >= 0, 1)).alias("watch_rows"),
        F.coalesce(F.sum(F.when(F.col("m") >= 0, F.col("m"))), F.lit(0.0)).alias("total_minutes"),
        F.count(F.when(F.col("m") < 0, 1)).alias("overnight_rows"),
    )


VIRTUAL_WATCH_MINUTES_SQL = admitted_sql(("feed_virtual", "virt")) + f""",
r AS (SELECT lower(trim(session_title)) AS session_key,
             ({TIME_SECONDS_SQL.format(c="logout_time")} - {TIME_SECONDS_SQL.format(c="login_time")}) / 60.0 AS m
      FROM virt WHERE session_title IS NOT NULL)
SELECT session_key, count(*) FILTER (WHERE m >= 0) AS watch_rows,
       coalesce(sum(m) FILTER (WHERE m >= 0), 0.0) AS total_minutes,
       count(*) FILTER (WHERE m < 0) AS overnight_rows
FROM r WHERE m IS NOT NULL GROUP BY 1"""


def attendee_engagement(spark: SparkSession, root: str) -> DataFrame:
    """Per registrant: sessions named, attendance mode, poll and rating answers."""
    inp = Inputs(spark, root)
    a = common.attendees(inp, "registration_no", "session_title").where(
        F.col("registration_no").isNotNull()
    )
    per_session = a.groupBy("registration_no", session_key().alias("session_key")).agg(
        F.max(F.col("attendee_type") == "inperson").alias("i"),
        F.max(F.col("attendee_type") == "virtual").alias("v"),
    )
    people = per_session.groupBy("registration_no").agg(
        F.count("session_key").alias("sessions"),
        F.max("i").alias("i"),
        F.max("v").alias("v"),
    )
    mode = F.when(F.col("i") & F.col("v"), "both").when(F.col("i"), "inperson").otherwise("virtual")
    answers = (
        common.polls(inp)
        .where(F.col("attendee_registration_no").isNotNull())
        .groupBy(F.col("attendee_registration_no").alias("registration_no"))
        .agg(
            F.count(F.lit(1)).alias("answers"),
            F.count(F.when(common.is_rating_answer(), 1)).alias("rating_answers"),
        )
    )
    return people.join(answers, "registration_no", "left").select(
        "registration_no",
        mode.alias("mode"),
        "sessions",
        F.coalesce("answers", F.lit(0)).alias("answers"),
        F.coalesce("rating_answers", F.lit(0)).alias("rating_answers"),
    )


ATTENDEE_ENGAGEMENT_SQL = admitted_sql(
    ("feed_inperson", "inp"), ("feed_virtual", "virt"), ("feed_poll", "polls")
) + f""",
a AS (SELECT registration_no, session_title, 'inperson' AS t FROM inp
      UNION ALL SELECT registration_no, session_title, 'virtual' FROM virt),
p AS (SELECT registration_no,
             CASE WHEN bool_or(t = 'inperson') AND bool_or(t = 'virtual') THEN 'both'
                  WHEN bool_or(t = 'inperson') THEN 'inperson' ELSE 'virtual' END AS mode,
             count(DISTINCT lower(trim(session_title))) AS sessions
      FROM a WHERE registration_no IS NOT NULL GROUP BY 1),
q AS (SELECT attendee_registration_no AS registration_no, count(*) AS answers,
             count(*) FILTER (WHERE {common.RATING_ANSWER_SQL}) AS rating_answers
      FROM polls WHERE attendee_registration_no IS NOT NULL GROUP BY 1)
SELECT p.registration_no, p.mode, p.sessions, coalesce(q.answers, 0) AS answers,
       coalesce(q.rating_answers, 0) AS rating_answers
FROM p LEFT JOIN q USING (registration_no)"""


def approx_distinct_registrants(
    spark: SparkSession, root: str, rsd: float = 0.01, exact_below: int = 400
) -> DataFrame:
    """Estimated distinct registrants per session, exact for small sessions.

    A HyperLogLog++ sketch per session (relative standard deviation ``rsd``) gives
    the estimate in one partially aggregated pass. Sessions whose estimate is at
    most ``exact_below`` are recounted exactly, so small counts carry no error. A
    session whose rows all lack a registration number has none.
    """
    a = common.attendees(Inputs(spark, root), "registration_no", "session_title").where(
        F.col("session_title").isNotNull()
    )
    pairs = a.select(session_key().alias("session_key"), "registration_no")
    est = pairs.groupBy("session_key").agg(
        F.approx_count_distinct("registration_no", rsd).alias("est")
    )
    small = est.where(F.col("est") <= exact_below).select("session_key")
    exact = (
        pairs.join(small, "session_key", "left_semi")
        .distinct()
        .groupBy("session_key")
        .agg(F.count("registration_no").alias("exact"))
    )
    return est.join(exact, "session_key", "left").select(
        "session_key", F.coalesce("exact", "est").cast("double").alias("registrants_estimate")
    )


def registration_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Registration numbers used with more than one (email, first, last) identity."""
    inp = Inputs(spark, root)
    cols = ["registration_no", "email_address", "first_name", "last_name"]
    rows = (
        inp.feed(INPERSON).select(*cols).unionByName(inp.feed(VIRTUAL).select(*cols))
    ).where(F.col("registration_no").isNotNull())
    per_identity = rows.groupBy(
        "registration_no",
        norm_lower("email_address").alias("e"),
        norm_lower("first_name").alias("f"),
        norm_lower("last_name").alias("l"),
    ).agg(F.count(F.lit(1)).alias("n"))
    return (
        per_identity.groupBy("registration_no")
        .agg(F.count(F.lit(1)).alias("identities"), F.sum("n").alias("rows"))
        .where(F.col("identities") > 1)
    )


REGISTRATION_CONFLICTS_SQL = """
WITH r AS (SELECT registration_no, email_address, first_name, last_name FROM feed_inperson
           UNION ALL SELECT registration_no, email_address, first_name, last_name FROM feed_virtual),
i AS (SELECT registration_no, lower(trim(email_address)) e, lower(trim(first_name)) f,
             lower(trim(last_name)) l, count(*) AS n
      FROM r WHERE registration_no IS NOT NULL GROUP BY ALL)
SELECT registration_no, count(*) AS identities, sum(n) AS rows
FROM i GROUP BY 1 HAVING count(*) > 1"""
