"""Time-of-day strings (``H:m`` or ``H:m:s``) and their placement on a date."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A bare time of day that exists: hour, minute and optional second of one or two digits each.
TIME_OF_DAY = r"^(?:[01]?\d|2[0-3]):[0-5]?\d(?::[0-5]?\d)?\z"
# A full timestamp written as yyyy-MM-dd H:m[:s].
FULL_STAMP = r"^(\d{4})-(\d{2})-(\d{2}) (\d{1,2}):(\d{1,2})(?::(\d{1,2}))?\z"


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def time_of_day_seconds(col: str | Column) -> Column:
    """Seconds after midnight of a valid ``H:m[:s]`` string, else NULL.

    One pattern checks the whole string and one cast reads it: matching each part costs several times as much.
    """
    c = _c(col)
    on_a_day = F.concat(F.lit("1970-01-01 "), c).try_cast("timestamp_ntz")
    return F.when(c.rlike(TIME_OF_DAY), F.hour(on_a_day) * 3600 + F.minute(on_a_day) * 60 + F.second(on_a_day))


def time_of_day_minutes(col: str | Column) -> Column:
    """Minutes after midnight (seconds as fractions) of ``H:m[:s]``, else NULL."""
    return time_of_day_seconds(col) / F.lit(60.0)


def _full_stamp_seconds(col: Column) -> Column:
    parts = [F.regexp_extract(col, FULL_STAMP, i) for i in range(1, 7)]
    day = F.try_to_date(F.concat_ws("-", parts[0], parts[1], parts[2]), "yyyy-MM-dd")
    h, m = parts[3].cast("int"), parts[4].cast("int")
    s = F.when(parts[5] == "", F.lit(0)).otherwise(parts[5].cast("int"))
    ok = col.rlike(FULL_STAMP) & day.isNotNull() & (h <= 23) & (m <= 59) & (s <= 59)
    return F.when(ok, F.unix_date(day).cast("long") * 86400 + h * 3600 + m * 60 + s)


def stamp_on_date(date_col: str | Column, time_col: str | Column) -> Column:
    """Timestamp (UTC) of a time string on a date.

    A bare ``H:m[:s]`` is placed on ``date_col``; a full ``yyyy-MM-dd H:m[:s]`` is
    taken as written; anything else gives NULL. Built from epoch seconds, so the
    result does not depend on the session time zone.
    """
    d, t = _c(date_col), _c(time_col)
    bare = F.unix_date(d).cast("long") * 86400 + time_of_day_seconds(t)
    secs = F.coalesce(bare, _full_stamp_seconds(t))
    return F.timestamp_seconds(secs)


# DuckDB SQL for time_of_day_seconds, for oracle statements; {c} is the column.
TIME_SECONDS_SQL = (
    "CASE WHEN regexp_full_match({c}, '(\\d{{1,2}}):(\\d{{1,2}})(:(\\d{{1,2}}))?') "
    "AND TRY_CAST(regexp_extract({c}, '^(\\d+):(\\d+)', 1) AS INTEGER) <= 23 "
    "AND TRY_CAST(regexp_extract({c}, '^(\\d+):(\\d+)', 2) AS INTEGER) <= 59 "
    "AND coalesce(TRY_CAST(regexp_extract({c}, '^\\d+:\\d+:(\\d+)$', 1) AS INTEGER), 0) <= 59 "
    "THEN TRY_CAST(regexp_extract({c}, '^(\\d+):(\\d+)', 1) AS INTEGER) * 3600 "
    "+ TRY_CAST(regexp_extract({c}, '^(\\d+):(\\d+)', 2) AS INTEGER) * 60 "
    "+ coalesce(TRY_CAST(regexp_extract({c}, '^\\d+:\\d+:(\\d+)$', 1) AS INTEGER), 0) END"
)
