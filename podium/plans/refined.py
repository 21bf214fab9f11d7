"""Refined layer: typed feed rows of admitted batches, with rejects and row ids.

Each ``refine_*`` function maps feed rows carrying ``batch_id`` to accepted rows
(and, where rows can be refused, rejected rows with reasons). They take any set
of batches, so the same code serves a one-batch incremental run and a rebuild of
every batch at once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.functions.dates import parse_feed_date
from podium.functions.text import session_key
from podium.functions.times import time_of_day_seconds
from podium.operators.keys import index_rows, number_rows, stored
from podium.plans import common
from podium.plans.feed_checks import EVENT_REQUIRED, SESSION_REQUIRED, missing_fields
from podium.schemas import (
    EVENT, FILE_NAME, INPERSON, INPERSON_TYPE, POLL, SESSION, VIRTUAL, VIRTUAL_TYPE,
)
from podium.sources.inputs import Inputs
from podium.sources.landing import admitted_feed, file_batches, gate, with_batch

EVENT_OUT = (
    "event_name", "start_date", "end_date", "addr_line_1", "addr_line_2", "city",
    "state", "zipcode", "country", "batch_id",
)
SESSION_OUT = (
    "session_title", "event_name", "speakers", "supporter", "session_date",
    "start_time", "end_time", "exact_start_time", "exact_end_time", "batch_id",
)
REGISTRANT_OUT = (
    "attendee_type", "registration_no", "first_name", "last_name", "email_address",
    "job_role", "state", "session_title", "login_time", "logout_time", "batch_id",
)
POLL_OUT = POLL.columns + ("batch_id",)
REGISTRANT_REQUIRED = ("registration_no", "first_name", "last_name", "state", "email_address")


def _typed_dates(rows: DataFrame, names: tuple[str, ...]) -> DataFrame:
    return rows.withColumns({n: parse_feed_date(n) for n in names})


def refine_events(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Event feed rows -> (accepted typed rows, rejected rows with ``missing``)."""
    checked = rows.withColumn("missing", missing_fields(EVENT_REQUIRED))
    ok = F.size("missing") == 0
    accepted = _typed_dates(checked.where(ok), ("start_date", "end_date")).select(*EVENT_OUT)
    return accepted, checked.where(~ok)


def refine_sessions(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Session feed rows -> (accepted rows, date typed, times as text; rejects)."""
    checked = rows.withColumn("missing", missing_fields(SESSION_REQUIRED))
    ok = F.size("missing") == 0
    accepted = _typed_dates(checked.where(ok), ("session_date",)).select(*SESSION_OUT)
    return accepted, checked.where(~ok)


def refine_polls(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Poll answers with question, registration and session title; the rest rejected."""
    ok = (
        F.col("poll_question").isNotNull()
        & F.col("attendee_registration_no").isNotNull()
        & F.col("session_title").isNotNull()
    )
    return rows.where(ok).select(*POLL_OUT), rows.where(~ok)


def _session_dates(virtual: DataFrame, refined_sessions: DataFrame) -> DataFrame:
    """Per (session_title, batch_id) of virtual rows: the session date, or ambiguity.

    Candidates are refined sessions of this or earlier batches with exactly the
    same title. One date wins outright; with several, the row's own batch decides;
    if that still leaves not exactly one, the title is ambiguous.
    """
    wanted = virtual.select("session_title", "batch_id").distinct()
    cand = refined_sessions.select(
        "session_title", "session_date", F.col("batch_id").alias("sb")
    ).distinct()
    joined = wanted.join(cand, "session_title").where(F.col("sb") <= F.col("batch_id"))
    per_date = joined.groupBy("session_title", "batch_id", "session_date").agg(
        F.max(F.col("sb") == F.col("batch_id")).alias("own")
    )
    per = per_date.groupBy("session_title", "batch_id").agg(
        F.count(F.lit(1)).alias("n_all"),
        F.max("session_date").alias("any_date"),
        F.count(F.when(F.col("own"), 1)).alias("n_own"),
        F.max(F.when(F.col("own"), F.col("session_date"))).alias("own_date"),
    )
    return per.select(
        "session_title",
        "batch_id",
        F.when(F.col("n_all") == 1, F.col("any_date"))
        .when(F.col("n_own") == 1, F.col("own_date"))
        .alias("on_date"),
        ((F.col("n_all") > 1) & (F.col("n_own") != 1)).alias("ambiguous"),
    )


def _reasons(*flags: tuple[str, Column]) -> Column:
    """Sorted array of the reason names whose flag holds."""
    return F.array_compact(F.array(*[F.when(c, F.lit(n)) for n, c in sorted(flags)]))


def _on_date(date_col: str, time_col: str) -> Column:
    return F.timestamp_seconds(
        F.unix_date(F.col(date_col)).cast("long") * 86400 + time_of_day_seconds(time_col)
    )


def refine_registrants(
    inperson: DataFrame, virtual: DataFrame, refined_sessions: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Unify both attendee feeds into typed registrant rows, and reject the rest.

    Reasons: missing_required (a NULL registration_no, first_name, last_name, state
    or email_address), partial_times (a virtual row with exactly one of login and
    logout), ambiguous_session (both times, but the title gives several dates).
    Rejected rows keep the raw strings and a sorted ``reasons`` array.
    """
    missing = F.lit(False)
    for c in REGISTRANT_REQUIRED:
        missing = missing | F.col(c).isNull()
    ip = inperson.select(
        F.lit(INPERSON_TYPE).alias("attendee_type"),
        *INPERSON.columns,
        F.lit(None).cast("string").alias("login_time"),
        F.lit(None).cast("string").alias("logout_time"),
        FILE_NAME,
        "batch_id",
    )
    both = F.col("login_time").isNotNull() & F.col("logout_time").isNotNull()
    partial = F.col("login_time").isNotNull() != F.col("logout_time").isNotNull()
    vr = virtual.select(F.lit(VIRTUAL_TYPE).alias("attendee_type"), *VIRTUAL.columns, FILE_NAME, "batch_id")
    # The dates are stored, so that Spark can split a title that a large share of the rows name.
    dates = stored(_session_dates(vr.where(both), refined_sessions))
    vr = vr.join(dates, ["session_title", "batch_id"], "left")
    ip = ip.withColumn("on_date", F.lit(None).cast("date")).withColumn("ambiguous", F.lit(False))
    rows = ip.unionByName(vr)
    is_virtual = F.col("attendee_type") == VIRTUAL_TYPE
    flags = {
        "missing_required": missing,
        "partial_times": is_virtual & partial,
        "ambiguous_session": is_virtual & both & F.coalesce("ambiguous", F.lit(False)),
    }
    # Only rejected rows need their reasons listed, which costs far more than the flags.
    refused = reduce(Column.__or__, flags.values())
    accepted = rows.where(~refused).withColumns(
        {"login_time": _on_date("on_date", "login_time"), "logout_time": _on_date("on_date", "logout_time")}
    ).select(*REGISTRANT_OUT)
    rejected = rows.where(refused).withColumn("reasons", _reasons(*flags.items())).select(
        F.col("attendee_type").alias("source"),
        "registration_no",
        "email_address",
        "session_title",
        "login_time",
        "logout_time",
        FILE_NAME,
        "reasons",
        "batch_id",
    )
    return accepted, rejected


# ---------------------------------------------------------------- jobs


def _refined_sessions(inp: Inputs) -> DataFrame:
    return refine_sessions(admitted_feed(inp, SESSION))[0]


def refined_event(spark: SparkSession, root: str) -> DataFrame:
    """Typed event rows of admitted batches with a distinct event_id per row."""
    accepted, _ = refine_events(admitted_feed(Inputs(spark, root), EVENT))
    out = index_rows(accepted, "event_id")
    return out.select("event_id", *EVENT_OUT)


def refined_session(spark: SparkSession, root: str) -> DataFrame:
    """Typed session rows of admitted batches with a distinct session_id per row."""
    out = index_rows(_refined_sessions(Inputs(spark, root)), "session_id")
    return out.select("session_id", *SESSION_OUT)


def _registrants(inp: Inputs) -> tuple[DataFrame, DataFrame]:
    return refine_registrants(
        admitted_feed(inp, INPERSON), admitted_feed(inp, VIRTUAL), _refined_sessions(inp)
    )


def refined_registrant(spark: SparkSession, root: str) -> DataFrame:
    """Unified registrant rows with typed login and logout times and a row id."""
    accepted, _ = _registrants(Inputs(spark, root))
    out = index_rows(accepted, "attendee_id")
    return out.select("attendee_id", *REGISTRANT_OUT)


def registrant_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Attendee rows refused by the registrant table, with every reason that applies."""
    _, rejected = _registrants(Inputs(spark, root))
    return rejected.drop("batch_id")


def refined_poll(spark: SparkSession, root: str) -> DataFrame:
    """Poll answers of admitted batches that name a question, person and session."""
    return refine_polls(admitted_feed(Inputs(spark, root), POLL))[0]


def batch_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Per landing batch: gate verdict, feed rows and rows refinement would reject.

    Rejections apply the refined acceptance rules to every batch as if admitted,
    so refused batches are reported too.
    """
    inp = Inputs(spark, root)
    files = file_batches(inp.landing)
    rows = {f.table: with_batch(inp.feed(f), files) for f in (EVENT, SESSION, INPERSON, VIRTUAL, POLL)}
    sessions_ok, sessions_bad = refine_sessions(rows[SESSION.table])
    _, events_bad = refine_events(rows[EVENT.table])
    _, polls_bad = refine_polls(rows[POLL.table])
    _, people_bad = refine_registrants(rows[INPERSON.table], rows[VIRTUAL.table], sessions_ok)
    fed = [r.select("batch_id") for r in rows.values()]
    bad = [r.select("batch_id") for r in (sessions_bad, events_bad, polls_bad, people_bad)]
    counts = (
        _union_all(fed)
        .groupBy("batch_id")
        .agg(F.count(F.lit(1)).alias("feed_rows"))
        .join(_union_all(bad).groupBy("batch_id").agg(F.count(F.lit(1)).alias("rejected_rows")), "batch_id", "left")
    )
    verdict = gate(inp.landing).select("batch_id", "admitted")
    return verdict.join(counts, "batch_id", "left").select(
        "batch_id",
        "admitted",
        F.coalesce("feed_rows", F.lit(0)).alias("feed_rows"),
        F.coalesce("rejected_rows", F.lit(0)).alias("rejected_rows"),
    )


def _union_all(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def assign_session_ids(spark: SparkSession, root: str) -> DataFrame:
    """Stable integer ids for session business keys (title, date).

    Keys are numbered in order of first batch, then title and date; so keys new
    in a batch follow every earlier id, as an incremental assignment would give.
    """
    s = common.sessions(Inputs(spark, root)).select(
        session_key().alias("session_key"),
        parse_feed_date("session_date").alias("session_date"),
        "batch_id",
    )
    keys = (
        s.where(F.col("session_key").isNotNull() & F.col("session_date").isNotNull())
        .groupBy("session_key", "session_date")
        .agg(F.min("batch_id").alias("first_batch_id"))
    )
    out = number_rows(keys, ["first_batch_id", "session_key", "session_date"], "session_id")
    return out.select("session_key", "session_date", "session_id", "first_batch_id")


# ---------------------------------------------------------------- DuckDB statements

def _required_sql(required: tuple[str, ...]) -> str:
    from podium.functions.dates import PARSE_DATE_SQL

    parts = []
    for c in required:
        if c in ("start_date", "end_date", "session_date"):
            parts.append(f"{PARSE_DATE_SQL.format(c=c)} IS NOT NULL")
        else:
            parts.append(f"{c} IS NOT NULL")
    return " AND ".join(parts)


def _sql_parts():
    from podium.functions.dates import PARSE_DATE_SQL
    from podium.functions.times import TIME_SECONDS_SQL
    from podium.sources.landing import admitted_sql

    return PARSE_DATE_SQL, TIME_SECONDS_SQL, admitted_sql


_D, _T, _ADMITTED = _sql_parts()

# Accepted event rows (ids aside): required fields present, dates parsed.
REFINED_EVENT_ROWS_SQL = _ADMITTED(("feed_event", "events")) + f"""
SELECT event_name, {_D.format(c="start_date")} AS start_date, {_D.format(c="end_date")} AS end_date,
       addr_line_1, addr_line_2, city, state, zipcode, country, batch_id
FROM events WHERE {_required_sql(EVENT_REQUIRED)}"""

# Accepted session rows (ids aside).
REFINED_SESSION_ROWS_SQL = _ADMITTED(("feed_session", "sessions")) + f"""
SELECT session_title, event_name, speakers, supporter, {_D.format(c="session_date")} AS session_date,
       start_time, end_time, exact_start_time, exact_end_time, batch_id
FROM sessions WHERE {_required_sql(SESSION_REQUIRED)}"""

REFINED_POLL_SQL = _ADMITTED(("feed_poll", "polls")) + """
SELECT poll_question, poll_option, attendee_registration_no, option_text, session_title, batch_id
FROM polls WHERE poll_question IS NOT NULL AND attendee_registration_no IS NOT NULL
  AND session_title IS NOT NULL"""

# Registrant rows with their reasons; accepted rows have an empty reasons list.
_REGISTRANT_CHECKED_SQL = _ADMITTED(
    ("feed_inperson", "inp"), ("feed_virtual", "virt"), ("feed_session", "sessions")
) + f""",
rs AS (SELECT session_title, {_D.format(c="session_date")} AS session_date, batch_id
       FROM sessions WHERE {_required_sql(SESSION_REQUIRED)}),
dates AS (
  SELECT w.session_title, w.batch_id, count(DISTINCT c.session_date) AS n_all,
         max(c.session_date) AS any_date,
         count(DISTINCT c.session_date) FILTER (WHERE c.batch_id = w.batch_id) AS n_own,
         max(c.session_date) FILTER (WHERE c.batch_id = w.batch_id) AS own_date
  FROM (SELECT DISTINCT session_title, batch_id FROM virt
        WHERE login_time IS NOT NULL AND logout_time IS NOT NULL) w
  JOIN rs c ON c.session_title = w.session_title AND c.batch_id <= w.batch_id
  GROUP BY 1, 2),
u AS (SELECT 'inperson' AS attendee_type, registration_no, first_name, last_name, email_address,
             job_role, state, session_title, CAST(NULL AS VARCHAR) AS login_time,
             CAST(NULL AS VARCHAR) AS logout_time, file_name, batch_id FROM inp
      UNION ALL
      SELECT 'virtual', registration_no, first_name, last_name, email_address, job_role, state,
             session_title, login_time, logout_time, file_name, batch_id FROM virt),
x AS (SELECT u.*, CASE WHEN d.n_all = 1 THEN d.any_date WHEN d.n_own = 1 THEN d.own_date END AS on_date,
             coalesce(d.n_all > 1 AND d.n_own <> 1, false) AS ambiguous
      FROM u LEFT JOIN dates d USING (session_title, batch_id)),
reg_checked AS (
  SELECT x.*, list_filter([
      CASE WHEN attendee_type = 'virtual' AND login_time IS NOT NULL AND logout_time IS NOT NULL
           AND ambiguous THEN 'ambiguous_session' END,
      CASE WHEN registration_no IS NULL OR first_name IS NULL OR last_name IS NULL OR state IS NULL
           OR email_address IS NULL THEN 'missing_required' END,
      CASE WHEN attendee_type = 'virtual' AND ((login_time IS NULL) <> (logout_time IS NULL))
           THEN 'partial_times' END], lambda r: r IS NOT NULL) AS reasons
  FROM x)"""

REFINED_REGISTRANT_ROWS_SQL = _REGISTRANT_CHECKED_SQL + f"""
SELECT attendee_type, registration_no, first_name, last_name, email_address, job_role, state,
       session_title,
       CAST(on_date AS TIMESTAMP) + to_seconds({_T.format(c="login_time")}) AS login_time,
       CAST(on_date AS TIMESTAMP) + to_seconds({_T.format(c="logout_time")}) AS logout_time, batch_id
FROM reg_checked WHERE len(reasons) = 0"""

REGISTRANT_REJECTS_SQL = _REGISTRANT_CHECKED_SQL + """
SELECT attendee_type AS source, registration_no, email_address, session_title, login_time,
       logout_time, file_name, reasons
FROM reg_checked WHERE len(reasons) > 0"""

ASSIGN_SESSION_IDS_SQL = _ADMITTED(("feed_session", "sessions")) + f""",
k AS (SELECT lower(trim(session_title)) AS session_key, {_D.format(c="session_date")} AS session_date,
             min(batch_id) AS first_batch_id
      FROM sessions GROUP BY 1, 2)
SELECT session_key, session_date,
       row_number() OVER (ORDER BY first_batch_id, session_key, session_date) AS session_id,
       first_batch_id
FROM k WHERE session_key IS NOT NULL AND session_date IS NOT NULL"""
