"""Date parsing for feed dates typed by hand upstream."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted date layouts of the event and session feeds, tried in this order:
# day/month/four-digit year, day/month/two-digit year (20xx), then ISO.
FEED_DATE_FORMATS = ("d/M/yyyy", "d/M/yy", "yyyy-M-d")
# The whole trimmed value must have one of these shapes (same order as above).
FEED_DATE_SHAPES = (r"^\d{1,2}/\d{1,2}/\d{4}$", r"^\d{1,2}/\d{1,2}/\d{2}$", r"^\d{4}-\d{1,2}-\d{1,2}$")


def parse_feed_date(col: str | Column) -> Column:
    """Parse a feed date; NULL unless the whole trimmed value is a real date.

    Day comes before month. ``try_to_date`` leaves the session's parser policy
    alone and yields NULL instead of failing on junk such as ``31/02/2024``.
    """
    c = F.trim(F.col(col) if isinstance(col, str) else col)
    return F.coalesce(
        *[
            F.when(c.rlike(shape), F.try_to_date(c, f))
            for f, shape in zip(FEED_DATE_FORMATS, FEED_DATE_SHAPES)
        ]
    )


# The same rule in DuckDB SQL, for oracle statements; {c} is the column.
PARSE_DATE_SQL = (
    "coalesce("
    "CASE WHEN regexp_full_match(trim({c}), '\\d{{1,2}}/\\d{{1,2}}/\\d{{4}}') "
    "THEN CAST(try_strptime(trim({c}), '%d/%m/%Y') AS DATE) END, "
    "CASE WHEN regexp_full_match(trim({c}), '\\d{{1,2}}/\\d{{1,2}}/\\d{{2}}') "
    "THEN CAST(try_strptime(regexp_extract(trim({c}), '^(\\d+)/(\\d+)/', 1) || '/' || "
    "regexp_extract(trim({c}), '^(\\d+)/(\\d+)/', 2) || '/' || "
    "CAST(2000 + TRY_CAST(right(trim({c}), 2) AS INTEGER) AS VARCHAR), '%d/%m/%Y') AS DATE) END, "
    "CASE WHEN regexp_full_match(trim({c}), '\\d{{4}}-\\d{{1,2}}-\\d{{1,2}}') "
    "THEN CAST(try_strptime(trim({c}), '%Y-%m-%d') AS DATE) END)"
)
