"""Which later batches rely on rows that changed.

A batch refers to events, sessions and people of earlier batches by name. When such a row is
added late, corrected or erased, the batches that name it have to be derived again. Names lead
from events to the sessions held there, from sessions to the people and answers that name them,
and from people to their answers.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.plans.trusted import Refined


def _names(column: str, *frames: DataFrame) -> DataFrame:
    """Distinct lower-cased values of a column."""
    found = [f.select(F.lower(column).alias("name")) for f in frames]
    return reduce(DataFrame.unionByName, found).where("name is not null").distinct()


def _naming(rows: DataFrame, column: str, names: DataFrame) -> DataFrame:
    return rows.join(names, F.lower(rows[column]) == names["name"], "left_semi")


def relying_batches(changed: Refined, others: Refined, after: int) -> DataFrame:
    """Batches above ``after`` in ``others`` whose derived rows depend on ``changed`` ones.

    A person is followed through all registration numbers used with the same address, since the
    newest of them decides which answers are theirs.
    """
    def later(rows: DataFrame) -> DataFrame:
        return rows.where(F.col("batch_id") > after)

    sessions = _naming(later(others.sessions), "event_name", _names("event_name", changed.events))
    titles = _names("session_title", changed.sessions, sessions)
    people = _naming(later(others.registrants), "session_title", titles)
    addresses = _names("email_address", changed.registrants, people)
    numbers = _names("registration_no", changed.registrants, _naming(others.registrants, "email_address", addresses))
    answers = later(others.polls).select(
        "batch_id", "session_title", F.col("attendee_registration_no").alias("number")
    ).distinct()
    hits = [sessions, people, _naming(answers, "session_title", titles), _naming(answers, "number", numbers)]
    return reduce(DataFrame.unionByName, [h.select("batch_id") for h in hits]).distinct()
