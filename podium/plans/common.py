"""Shared row sets of the analytics jobs: admitted feed rows and rating answers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from podium.functions.text import session_key
from podium.schemas import (
    EVENT, INPERSON, INPERSON_TYPE, POLL, RATING_OPTIONS, RATING_QUESTION, SESSION,
    VIRTUAL, VIRTUAL_TYPE,
)
from podium.sources.inputs import Inputs
from podium.sources.landing import admitted_feed


def polls(inp: Inputs) -> DataFrame:
    return admitted_feed(inp, POLL)


def sessions(inp: Inputs) -> DataFrame:
    return admitted_feed(inp, SESSION)


def events(inp: Inputs) -> DataFrame:
    return admitted_feed(inp, EVENT)


def attendees(inp: Inputs, *columns: str) -> DataFrame:
    """Both attendee feeds of admitted batches, tagged with attendee_type.

    Only ``columns`` (shared by both feeds) are kept, plus attendee_type,
    file_name and batch_id, so the parquet scans read just what is needed.
    """
    cols = list(columns) + ["file_name", "batch_id"]
    inperson = admitted_feed(inp, INPERSON).select(*cols, F.lit(INPERSON_TYPE).alias("attendee_type"))
    virtual = admitted_feed(inp, VIRTUAL).select(*cols, F.lit(VIRTUAL_TYPE).alias("attendee_type"))
    return inperson.unionByName(virtual)


def is_rating_answer() -> Column:
    """The fixed rating question with an option of exactly '1'-'5'."""
    return (F.col("poll_question") == F.lit(RATING_QUESTION)) & F.col("poll_option").isin(
        *RATING_OPTIONS
    )


def rating_answers(inp: Inputs) -> DataFrame:
    """Rating answers of admitted batches with session_key and the integer rating."""
    return (
        polls(inp)
        .where(is_rating_answer())
        .select(
            session_key().alias("session_key"),
            F.col("poll_option").cast("int").alias("rating"),
            "attendee_registration_no",
            "batch_id",
        )
    )


def session_events(inp: Inputs) -> DataFrame:
    """session_key -> event_name where the key maps to exactly one event name.

    Event names are trimmed and lower-cased; keys naming several events, or only
    NULL, are left out.
    """
    s = sessions(inp).select(
        session_key().alias("session_key"),
        F.lower(F.trim("event_name")).alias("event_name"),
    )
    return (
        s.where(F.col("session_key").isNotNull())
        .groupBy("session_key")
        .agg(F.count_distinct("event_name").alias("n"), F.max("event_name").alias("event_name"))
        .where(F.col("n") == 1)
        .drop("n")
    )


# DuckDB SQL pieces mirroring the helpers above.
RATING_ANSWER_SQL = (
    "poll_question = 'How would you like to rate the session out of five?' "
    "AND poll_option IN ('1', '2', '3', '4', '5')"
)
SESSION_EVENTS_SQL = """session_events AS (
  SELECT lower(trim(session_title)) AS session_key, max(lower(trim(event_name))) AS event_name
  FROM sessions WHERE session_title IS NOT NULL
  GROUP BY 1 HAVING count(DISTINCT lower(trim(event_name))) = 1)"""
