"""Typed schemas of every warehouse table.

They are declared, so that reading a table that is missing or empty costs no job. ``batch_id``
is the partition column of all tables.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

from podium.schemas import FEEDS, FILE_NAME

_AUDIT = "create_user string, create_date date, modified_user string, modified_date date"
_EVENT = (
    "event_name string, start_date date, end_date date, addr_line_1 string, addr_line_2 string, "
    "city string, state string, zipcode string, country string"
)

_REFINED = {
    "refined_event": f"event_id long, {_EVENT}",
    "refined_session": (
        "session_id long, session_title string, event_name string, speakers string, supporter string, "
        "session_date date, start_time string, end_time string, exact_start_time string, exact_end_time string"
    ),
    "refined_registrant": (
        "attendee_id long, attendee_type string, registration_no string, first_name string, last_name string, "
        "email_address string, job_role string, state string, session_title string, login_time timestamp, "
        "logout_time timestamp"
    ),
    "refined_poll": (
        "poll_question string, poll_option string, attendee_registration_no string, option_text string, "
        "session_title string"
    ),
}

# Dimensions hold a row per key and batch. create_user and create_date are those of the batch's load.
_TRUSTED = {
    "event_dim": f"event_id long, {_EVENT}, create_user string, create_date date",
    "session_dim": (
        "session_id long, session_title string, session_date date, speakers string, supporter string, "
        "start_time timestamp, end_time timestamp, exact_start_time timestamp, exact_end_time timestamp, "
        "event_id long, event_name string, create_user string, create_date date"
    ),
    "registrant_dim": (
        "attendee_id long, event_id long, email_address string, first_name string, last_name string, "
        "registration_no string, job_role string, state string, create_user string, create_date date"
    ),
    "question_dim": "question_id long, question_text string, create_user string, create_date date",
    "attendee_session_bridge": (
        "session_id long, session_title string, attendee_id long, attendee_type string, "
        "login_time timestamp, logout_time timestamp"
    ),
    "question_attendee_bridge": (
        "session_id long, session_title string, attendee_id long, question_id long, question_text string, "
        "option_text string"
    ),
    "session_poll_fact": (
        "question_id long, question_text string, session_id long, session_title string, question_response_count int"
    ),
    "satisfaction_rating": (
        "session_id long, session_title string, question_id long, question_text string, option_text string, "
        "rating int, rating_count int, target_rating int"
    ),
    "event_attendee_fact": "event_id long, event_name string, registrant_count int, attendee_count int",
    "attendee_session_fact": (
        "session_id long, session_title string, event_total_attendee int, session_total_attendee int"
    ),
}


def _schema(columns: str) -> StructType:
    return StructType.fromDDL(f"{columns}, batch_id long")


def _rejects(columns: tuple[str, ...]) -> StructType:
    return _schema(", ".join(f"{c} string" for c in (*columns, FILE_NAME)) + ", reasons array<string>")


def layer_schemas() -> dict[tuple[str, str], StructType]:
    """(layer, table) -> schema for the raw, refined, rejects and trusted tables."""
    out = {
        ("raw", f.raw_table): _schema(
            ", ".join(f"{c} string" for c in (*f.columns, FILE_NAME)) + f", {_AUDIT}, is_processed boolean"
        )
        for f in FEEDS
    }
    for name, columns in _REFINED.items():
        out["refined", name] = _schema(f"{columns}, {_AUDIT}")
    by_name = {f.name: f.columns for f in FEEDS}
    out["rejects", "refined_event"] = _rejects(by_name["event"])
    out["rejects", "refined_session"] = _rejects(by_name["session"])
    out["rejects", "refined_poll"] = _rejects(by_name["polling_questions"])
    out["rejects", "refined_registrant"] = _rejects(
        ("source", "registration_no", "email_address", "session_title", "login_time", "logout_time")
    )
    for name, columns in _TRUSTED.items():
        out["trusted", name] = _schema(columns)
    return out
