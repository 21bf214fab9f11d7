"""Feed and table schemas of the conference model.

A landing batch is a folder holding one CSV file per feed. Each feed has a fixed,
ordered list of string columns; files are read by position with these schemas.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import StringType, StructField, StructType


@dataclass(frozen=True)
class Feed:
    """One landing feed: its listing name, input table, raw table and columns."""

    name: str  # value of landing_file.feed, also the CSV file stem
    table: str  # input table holding the parsed rows of the feed files
    raw_table: str  # raw-layer table the feed is appended to
    columns: tuple[str, ...]

    @property
    def schema(self) -> StructType:
        return StructType([StructField(c, StringType(), True) for c in self.columns])


# Declared column names of the five feeds, in file order.
EVENT_COLUMNS = (
    "event_name", "start_date", "end_date", "addr_line_1", "addr_line_2",
    "city", "state", "zipcode", "country",
)
SESSION_COLUMNS = (
    "session_title", "session_date", "speakers", "supporter", "start_time",
    "end_time", "event_name", "exact_start_time", "exact_end_time",
)
INPERSON_COLUMNS = (
    "registration_no", "first_name", "last_name", "email_address", "job_role",
    "state", "session_title",
)
VIRTUAL_COLUMNS = INPERSON_COLUMNS + ("login_time", "logout_time")
POLL_COLUMNS = (
    "poll_question", "poll_option", "attendee_registration_no", "option_text",
    "session_title",
)

EVENT = Feed("event", "feed_event", "event", EVENT_COLUMNS)
SESSION = Feed("session", "feed_session", "session", SESSION_COLUMNS)
INPERSON = Feed("inperson_attendee", "feed_inperson", "in_person_attendee", INPERSON_COLUMNS)
VIRTUAL = Feed("virtual_attendee", "feed_virtual", "virtual_attendee", VIRTUAL_COLUMNS)
POLL = Feed("polling_questions", "feed_poll", "polling_questions", POLL_COLUMNS)

FEEDS: tuple[Feed, ...] = (EVENT, SESSION, INPERSON, VIRTUAL, POLL)
FEEDS_BY_NAME = {f.name: f for f in FEEDS}
FEEDS_BY_TABLE = {f.table: f for f in FEEDS}

# Column holding the path of the file a feed row was read from.
FILE_NAME = "file_name"

# The one poll question that carries a 1-5 session rating, and its valid options.
RATING_QUESTION = "How would you like to rate the session out of five?"
RATING_OPTIONS = ("1", "2", "3", "4", "5")
TARGET_RATING = 5

# Countries an event may carry, compared case-sensitively.
ALLOWED_COUNTRIES = ("us", "can")

# Attendee types of the unified registrant table.
INPERSON_TYPE = "inperson"
VIRTUAL_TYPE = "virtual"
