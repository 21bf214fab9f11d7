"""Poll-answer analytics: repeats, option shares, ratings, lateness and orphans.

All jobs read only rows of admitted landing batches. Aggregations run with
map-side partial aggregation; distinct counts first deduplicate on (key, value)
so that a session drawing a large share of all answers is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from podium.functions.text import collapse_blanks, session_key
from podium.plans import common
from podium.schemas import TARGET_RATING
from podium.sources.inputs import Inputs
from podium.sources.landing import admitted_rows, admitted_sql, batch_first_arrival

_POLLS = admitted_sql(("feed_poll", "polls"))


def repeat_answers(spark: SparkSession, root: str) -> DataFrame:
    """Registrants who answered one question for one session more than once.

    The few options and files of a group are kept as sets, so that answers are shuffled once. A
    distinct count would shuffle them by option first.
    """
    p = common.polls(Inputs(spark, root)).where(
        F.col("attendee_registration_no").isNotNull()
        & F.col("poll_question").isNotNull()
        & F.col("session_title").isNotNull()
    )
    return (
        p.groupBy(
            F.col("attendee_registration_no").alias("registration_no"),
            "poll_question",
            session_key().alias("session_key"),
        )
        .agg(
            F.count(F.lit(1)).alias("answers"),
            F.size(F.collect_set("poll_option")).cast("long").alias("distinct_options"),
            (F.size(F.collect_set("file_name")) == 1).alias("same_file"),
        )
        .where(F.col("answers") > 1)
    )


REPEAT_ANSWERS_SQL = _POLLS + """
SELECT attendee_registration_no AS registration_no, poll_question,
       lower(trim(session_title)) AS session_key, count(*) AS answers,
       count(DISTINCT poll_option) AS distinct_options,
       count(DISTINCT file_name) = 1 AS same_file
FROM polls
WHERE attendee_registration_no IS NOT NULL AND poll_question IS NOT NULL AND session_title IS NOT NULL
GROUP BY 1, 2, 3 HAVING count(*) > 1"""


def question_option_share(spark: SparkSession, root: str) -> DataFrame:
    """Per question and option text: answers and their share of the question."""
    counts = (
        common.polls(Inputs(spark, root))
        .where(F.col("poll_question").isNotNull())
        .groupBy("poll_question", "option_text")
        .agg(F.count(F.lit(1)).alias("answers"))
    )
    # The window runs over the aggregate: one row per question and option.
    total = F.sum("answers").over(Window.partitionBy("poll_question"))
    return counts.withColumn("share", F.col("answers") / total)


QUESTION_OPTION_SHARE_SQL = _POLLS + """
SELECT poll_question, option_text, count(*) AS answers,
       count(*) / sum(count(*)) OVER (PARTITION BY poll_question) AS share
FROM polls WHERE poll_question IS NOT NULL GROUP BY 1, 2"""


def session_rating_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per session: rating answers, mean, share of 4-5 ratings and gap to five."""
    r = common.rating_answers(Inputs(spark, root)).where(F.col("session_key").isNotNull())
    return (
        r.groupBy("session_key")
        .agg(
            F.count(F.lit(1)).alias("answers"),
            F.avg("rating").alias("mean_rating"),
            F.avg(F.when(F.col("rating") >= 4, 1.0).otherwise(0.0)).alias("top_share"),
        )
        .withColumn("gap_to_target", F.lit(float(TARGET_RATING)) - F.col("mean_rating"))
    )


SESSION_RATING_SUMMARY_SQL = _POLLS + f"""
SELECT lower(trim(session_title)) AS session_key, count(*) AS answers,
       avg(CAST(poll_option AS INTEGER)) AS mean_rating,
       avg(CASE WHEN CAST(poll_option AS INTEGER) >= 4 THEN 1.0 ELSE 0.0 END) AS top_share,
       5 - avg(CAST(poll_option AS INTEGER)) AS gap_to_target
FROM polls WHERE {common.RATING_ANSWER_SQL} AND session_title IS NOT NULL
GROUP BY 1"""


def rating_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Rating answers rolled up by event and session, with subtotals and total.

    Answers are first reduced to one row per session, so a popular session costs the
    join one row, and the rollup doesn't expand every answer three times.
    """
    inp = Inputs(spark, root)
    mapping = common.session_events(inp)
    per_session = (
        common.rating_answers(inp)
        .groupBy("session_key")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("s"))
        .join(mapping, "session_key")
    )
    rolled = per_session.rollup("event_name", "session_key").agg(
        F.sum("n").alias("answers"),
        F.sum("s").alias("s"),
        F.grouping_id().alias("gid"),
    )
    level = (
        F.when(F.col("gid") == 0, "session").when(F.col("gid") == 1, "event").otherwise("all")
    )
    return rolled.select(
        level.alias("level"),
        "event_name",
        "session_key",
        F.col("answers").cast("long").alias("answers"),
        (F.col("s") / F.col("answers")).alias("mean_rating"),
    )


RATING_ROLLUP_SQL = (
    admitted_sql(("feed_poll", "polls"), ("feed_session", "sessions"))
    + ", "
    + common.SESSION_EVENTS_SQL
    + f""",
r AS (SELECT m.event_name, lower(trim(p.session_title)) AS session_key,
             CAST(p.poll_option AS INTEGER) AS rating
      FROM polls p JOIN session_events m ON m.session_key = lower(trim(p.session_title))
      WHERE {common.RATING_ANSWER_SQL})
SELECT 'session' AS level, event_name, session_key, count(*) AS answers, avg(rating) AS mean_rating
FROM r GROUP BY 2, 3
UNION ALL
SELECT 'event', event_name, NULL, count(*), avg(rating) FROM r GROUP BY 2
UNION ALL
SELECT 'all', NULL, NULL, count(*), avg(rating) FROM r HAVING count(*) > 0"""
)


def approx_rating_quantiles(
    spark: SparkSession, root: str, accuracy: int = 10_000
) -> DataFrame:
    """Per session: exact answer count, approximate median and 90th percentile.

    ``percentile_approx`` keeps a bounded-size summary per group and merges
    summaries across tasks; its rank error is at most n / accuracy.
    """
    r = common.rating_answers(Inputs(spark, root)).where(F.col("session_key").isNotNull())
    q = F.percentile_approx("rating", [0.5, 0.9], accuracy)
    return (
        r.groupBy("session_key")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
        .select(
            "session_key",
            "n",
            F.col("q")[0].cast("int").alias("median"),
            F.col("q")[1].cast("int").alias("p90"),
        )
    )


def approx_heavy_sessions(spark: SparkSession, root: str, share: float = 0.01) -> DataFrame:
    """Sessions drawing at least ``share`` of all answers that name a session.

    Counts come from one partially aggregated group-by, which is exact and already
    the cheapest plan Spark has for this (a sketch would not save the scan).
    """
    p = common.polls(Inputs(spark, root)).where(F.col("session_title").isNotNull())
    counts = p.groupBy(session_key().alias("session_key")).agg(
        F.count(F.lit(1)).alias("answers")
    )
    total = counts.agg(F.sum("answers")).scalar()
    return counts.where(F.col("answers") >= F.lit(share) * total).select(
        "session_key", F.col("answers").cast("double").alias("answers_estimate")
    )


def sampled_answer_audit(
    spark: SparkSession, root: str, fraction: float = 0.01, seed: int = 20240701
) -> DataFrame:
    """A Bernoulli sample of admitted poll answers; the same seed gives the same rows.

    A hash of the seed and of the row's place in its table file decides, so the sample
    doesn't depend on how the scan is split.
    """
    inp = Inputs(spark, root)
    draw = F.xxhash64(F.lit(seed), F.col("_metadata.file_name"), F.col("_metadata.row_index"))
    drawn = F.shiftrightunsigned(draw, 11) < F.lit(int(fraction * 2**53))
    return admitted_rows(inp.landing, inp.polls.where(drawn))


def late_answers(spark: SparkSession, root: str) -> DataFrame:
    """Answers that arrived in a later batch than the one first delivering their session.

    Batches are ordered by their earliest file time, ties by batch_id; comparing
    (arrived_at, batch_id) structs avoids numbering batches with a global window.
    """
    inp = Inputs(spark, root)
    arrival = batch_first_arrival(inp.landing).select(
        "batch_id", F.struct("arrived_at", "batch_id").alias("order")
    )
    home = (
        common.sessions(inp)
        .where(F.col("session_title").isNotNull())
        .join(arrival, "batch_id")
        .groupBy(session_key().alias("session_key"))
        .agg(F.min("order").alias("home"))
    )
    answers = (
        common.polls(inp)
        .where(F.col("session_title").isNotNull())
        .groupBy(session_key().alias("session_key"), "batch_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .join(arrival, "batch_id")
    )
    late = answers.join(home, "session_key").where(F.col("order") > F.col("home"))
    return late.groupBy("session_key").agg(
        F.sum("n").alias("late_answers"), F.count(F.lit(1)).alias("batches")
    )


LATE_ANSWERS_SQL = admitted_sql(("feed_poll", "polls"), ("feed_session", "sessions")) + """,
arrival AS (SELECT batch_id, min(modified_at) AS arrived_at FROM listing GROUP BY 1),
home AS (
  SELECT lower(trim(s.session_title)) AS session_key,
         arg_min(s.batch_id, (a.arrived_at, s.batch_id)) AS home_batch,
         min((a.arrived_at, s.batch_id)) AS home_order
  FROM sessions s JOIN arrival a USING (batch_id)
  WHERE s.session_title IS NOT NULL GROUP BY 1)
SELECT h.session_key, count(*) AS late_answers, count(DISTINCT p.batch_id) AS batches
FROM polls p JOIN arrival a USING (batch_id)
JOIN home h ON h.session_key = lower(trim(p.session_title))
WHERE (a.arrived_at, p.batch_id) > h.home_order
GROUP BY 1"""


def poll_session_orphans(spark: SparkSession, root: str) -> DataFrame:
    """Poll answers naming a session no session feed row defines (a foreign-key check)."""
    inp = Inputs(spark, root)
    known = common.sessions(inp).select(session_key().alias("session_key")).distinct()
    p = common.polls(inp).where(F.col("session_title").isNotNull())
    return (
        p.groupBy(session_key().alias("session_key"))
        .agg(F.count(F.lit(1)).alias("answers"))
        .join(known, "session_key", "left_anti")
    )


POLL_SESSION_ORPHANS_SQL = admitted_sql(("feed_poll", "polls"), ("feed_session", "sessions")) + """
SELECT lower(trim(session_title)) AS session_key, count(*) AS answers
FROM polls p WHERE session_title IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM sessions s
                  WHERE lower(trim(s.session_title)) = lower(trim(p.session_title)))
GROUP BY 1"""


def question_variants(spark: SparkSession, root: str) -> DataFrame:
    """Question texts that differ only in case or white space, with their answers."""
    per_text = (
        Inputs(spark, root)
        .polls.where(F.col("poll_question").isNotNull())
        .groupBy("poll_question")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        per_text.groupBy(collapse_blanks("poll_question").alias("normal_text"))
        .agg(
            F.array_sort(F.collect_list("poll_question")).alias("variants"),
            F.sum("n").alias("answers"),
        )
        .where(F.size("variants") >= 2)
    )


QUESTION_VARIANTS_SQL = """
WITH t AS (SELECT poll_question, count(*) AS n FROM feed_poll
           WHERE poll_question IS NOT NULL GROUP BY 1)
SELECT lower(trim(regexp_replace(poll_question, '\\s+', ' ', 'g'))) AS normal_text,
       list_sort(list(poll_question)) AS variants, sum(n) AS answers
FROM t GROUP BY 1 HAVING count(*) >= 2"""


def poll_response_rate(spark: SparkSession, root: str) -> DataFrame:
    """Per session: attendees, poll respondents, and the share of attendees responding."""
    inp = Inputs(spark, root)
    att = (
        common.attendees(inp, "registration_no", "session_title")
        .where(F.col("registration_no").isNotNull() & F.col("session_title").isNotNull())
        .select(session_key().alias("session_key"), F.col("registration_no").alias("reg"))
        .distinct()
        .withColumn("a", F.lit(True))
    )
    resp = (
        common.polls(inp)
        .where(F.col("attendee_registration_no").isNotNull() & F.col("session_title").isNotNull())
        .select(session_key().alias("session_key"), F.col("attendee_registration_no").alias("reg"))
        .distinct()
        .withColumn("p", F.lit(True))
    )
    both = att.join(resp, ["session_key", "reg"], "full_outer")
    agg = both.groupBy("session_key").agg(
        F.count("a").alias("attendees"),
        F.count("p").alias("respondents"),
        F.count(F.when(F.col("a") & F.col("p"), 1)).alias("both"),
    )
    return agg.select(
        "session_key",
        "attendees",
        "respondents",
        F.when(F.col("attendees") > 0, F.col("both") / F.col("attendees")).alias("response_rate"),
    )


POLL_RESPONSE_RATE_SQL = admitted_sql(
    ("feed_poll", "polls"), ("feed_inperson", "inp"), ("feed_virtual", "virt")
) + """,
a AS (SELECT DISTINCT lower(trim(session_title)) AS session_key, registration_no AS reg
      FROM (SELECT session_title, registration_no FROM inp
            UNION ALL SELECT session_title, registration_no FROM virt)
      WHERE registration_no IS NOT NULL AND session_title IS NOT NULL),
p AS (SELECT DISTINCT lower(trim(session_title)) AS session_key, attendee_registration_no AS reg
      FROM polls WHERE attendee_registration_no IS NOT NULL AND session_title IS NOT NULL),
j AS (SELECT coalesce(a.session_key, p.session_key) AS session_key,
             a.reg IS NOT NULL AS in_a, p.reg IS NOT NULL AS in_p
      FROM a FULL OUTER JOIN p ON a.session_key = p.session_key AND a.reg = p.reg)
SELECT session_key, count(*) FILTER (WHERE in_a) AS attendees,
       count(*) FILTER (WHERE in_p) AS respondents,
       CASE WHEN count(*) FILTER (WHERE in_a) > 0
            THEN (count(*) FILTER (WHERE in_a AND in_p)) / (count(*) FILTER (WHERE in_a)) END
         AS response_rate
FROM j GROUP BY 1"""
