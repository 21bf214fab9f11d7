"""Speaker analytics from the comma-separated speaker lists of the session feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from podium.functions.dates import PARSE_DATE_SQL, parse_feed_date
from podium.functions.text import norm_lower, session_key, speaker_names
from podium.functions.times import TIME_SECONDS_SQL, time_of_day_minutes
from podium.plans import common
from podium.sources.inputs import Inputs
from podium.sources.landing import admitted_sql

_SESSIONS = admitted_sql(("feed_session", "sessions"))

# DuckDB: one row per (session row, speaker), speakers trimmed and lower-cased.
_SPEAKER_ROWS_SQL = """spk AS (
  SELECT s.*, lower(trim(u.piece)) AS speaker
  FROM sessions s, unnest(string_split(s.speakers, ',')) AS u(piece)
  WHERE s.speakers IS NOT NULL AND lower(trim(u.piece)) <> '')"""


def speaker_rows(sessions: DataFrame) -> DataFrame:
    """One row per session row and listed speaker."""
    return sessions.withColumn("speaker", F.explode(speaker_names("speakers")))


def speaker_load(spark: SparkSession, root: str) -> DataFrame:
    """Per speaker: distinct sessions (title, date as written) and distinct events."""
    rows = speaker_rows(common.sessions(Inputs(spark, root)))
    return rows.groupBy("speaker").agg(
        F.count_distinct(F.struct(session_key().alias("t"), F.col("session_date").alias("d"))).alias(
            "sessions"
        ),
        F.count_distinct(norm_lower("event_name")).alias("events"),
    )


SPEAKER_LOAD_SQL = _SESSIONS + ", " + _SPEAKER_ROWS_SQL + """
SELECT speaker,
       count(DISTINCT {'t': lower(trim(session_title)), 'd': session_date}) AS sessions,
       count(DISTINCT lower(trim(event_name))) AS events
FROM spk GROUP BY 1"""


def speaker_double_booking(spark: SparkSession, root: str) -> DataFrame:
    """Speakers scheduled in two overlapping sessions on the same day.

    Sessions are cut into the clock hours they cover and joined on
    (speaker, date, hour), so candidate pairs are limited to sessions sharing an
    hour rather than every pair of a speaker's day. Each overlapping pair is kept
    once, in the hour of the later start, which both sessions cover.
    """
    s = common.sessions(Inputs(spark, root)).select(
        session_key().alias("title"),
        parse_feed_date("session_date").alias("session_date"),
        time_of_day_minutes("start_time").alias("start"),
        time_of_day_minutes("end_time").alias("end"),
        "speakers",
    )
    s = s.where(
        F.col("title").isNotNull()
        & F.col("session_date").isNotNull()
        & F.col("start").isNotNull()
        & F.col("end").isNotNull()
    )
    timing = (
        s.groupBy("title", "session_date")
        .agg(
            F.count_distinct(F.struct("start", "end")).alias("versions"),
            F.min("start").alias("start"),
            F.min("end").alias("end"),
        )
        .where(F.col("versions") == 1)
        .drop("versions")
    )
    speakers = (
        speaker_rows(s.select("title", "session_date", "speakers"))
        .select("speaker", "title", "session_date")
        .distinct()
    )
    booked = speakers.join(timing, ["title", "session_date"])
    first_hour = F.floor(F.col("start") / 60)
    last_hour = F.greatest(first_hour, F.ceil(F.col("end") / 60) - 1)
    hours = booked.withColumn("hour", F.explode(F.sequence(first_hour, last_hour)))
    a, b = hours.alias("a"), hours.alias("b")
    pairs = a.join(
        b,
        (F.col("a.speaker") == F.col("b.speaker"))
        & (F.col("a.session_date") == F.col("b.session_date"))
        & (F.col("a.hour") == F.col("b.hour"))
        & (F.col("a.title") < F.col("b.title"))
        & (F.col("a.start") < F.col("b.end"))
        & (F.col("b.start") < F.col("a.end"))
        & (F.col("a.hour") == F.floor(F.greatest(F.col("a.start"), F.col("b.start")) / 60)),
    )
    return pairs.select(
        F.col("a.speaker").alias("speaker"),
        F.col("a.session_date").alias("session_date"),
        F.col("a.title").alias("session_a"),
        F.col("b.title").alias("session_b"),
    )


SPEAKER_DOUBLE_BOOKING_SQL = _SESSIONS + f""",
s AS (SELECT lower(trim(session_title)) AS title, {PARSE_DATE_SQL.format(c="session_date")} AS session_date,
             ({TIME_SECONDS_SQL.format(c="start_time")}) / 60.0 AS st,
             ({TIME_SECONDS_SQL.format(c="end_time")}) / 60.0 AS en, speakers
      FROM sessions),
s2 AS (SELECT * FROM s WHERE title IS NOT NULL AND session_date IS NOT NULL
       AND st IS NOT NULL AND en IS NOT NULL),
timing AS (SELECT title, session_date, min(st) AS st, min(en) AS en FROM s2
           GROUP BY 1, 2 HAVING count(DISTINCT (st, en)) = 1),
spk AS (SELECT DISTINCT lower(trim(u.piece)) AS speaker, title, session_date
        FROM s2, unnest(string_split(s2.speakers, ',')) AS u(piece)
        WHERE s2.speakers IS NOT NULL AND lower(trim(u.piece)) <> ''),
b AS (SELECT spk.*, t.st, t.en FROM spk JOIN timing t USING (title, session_date))
SELECT x.speaker, x.session_date, x.title AS session_a, y.title AS session_b
FROM b x JOIN b y ON x.speaker = y.speaker AND x.session_date = y.session_date
  AND x.title < y.title AND x.st < y.en AND y.st < x.en"""


def speaker_rating_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    """Speakers ranked by the mean rating over all answers on sessions they presented.

    Answers are summed per session before they meet the speakers. The rank counts the
    speakers of each distinct mean first, so the ordered window sees one row per mean.
    """
    inp = Inputs(spark, root)
    ratings = common.rating_answers(inp).groupBy("session_key").agg(
        F.count(F.lit(1)).alias("n"), F.sum("rating").alias("total")
    )
    presented = speaker_rows(common.sessions(inp)).select("speaker", session_key().alias("session_key")).distinct()
    speakers = presented.join(ratings, "session_key").groupBy("speaker").agg(
        (F.sum("total") / F.sum("n")).alias("mean_rating"), F.sum("n").alias("answers"),
        F.count(F.lit(1)).alias("sessions"),
    )
    higher = Window.orderBy(F.desc("mean_rating")).rowsBetween(Window.unboundedPreceding, -1)
    ranks = speakers.groupBy("mean_rating").agg(F.count(F.lit(1)).alias("n")).select(
        "mean_rating", (F.coalesce(F.sum("n").over(higher), F.lit(0)) + 1).alias("rank")
    )
    return speakers.join(ranks, "mean_rating").select("speaker", "rank", "mean_rating", "answers", "sessions")


SPEAKER_RATING_LEADERBOARD_SQL = admitted_sql(("feed_session", "sessions"), ("feed_poll", "polls")) + f""",
{_SPEAKER_ROWS_SQL},
presented AS (SELECT DISTINCT speaker, lower(trim(session_title)) AS session_key FROM spk),
rated AS (SELECT lower(trim(session_title)) AS session_key, CAST(poll_option AS INTEGER) AS rating
          FROM polls WHERE {common.RATING_ANSWER_SQL})
SELECT speaker, rank() OVER (ORDER BY avg(rating) DESC) AS rank, avg(rating) AS mean_rating,
       count(*) AS answers, count(DISTINCT session_key) AS sessions
FROM presented JOIN rated USING (session_key) GROUP BY speaker"""
