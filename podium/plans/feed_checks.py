"""Data-quality reports over the feed tables: counts, repeats, profiles, key checks.

Each report is one grouped job per feed table; the five results are unioned.
Group-bys on whole rows shuffle on the row content, so even a row repeated a very
large number of times is first collapsed by map-side partial aggregation.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.functions.dates import PARSE_DATE_SQL, parse_feed_date
from podium.functions.hashing import row_hash
from podium.functions.text import session_key
from podium.functions.times import TIME_SECONDS_SQL, stamp_on_date
from podium.plans import common
from podium.schemas import ALLOWED_COUNTRIES, FEEDS, FILE_NAME, SESSION
from podium.sources.inputs import Inputs
from podium.sources.landing import admitted_sql, file_batches, with_batch


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def feed_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows and distinct rows per feed table and landing batch (reconciliation)."""
    inp = Inputs(spark, root)
    files = file_batches(inp.landing)
    out = []
    for feed in FEEDS:
        rows = with_batch(inp.feed(feed), files)
        cols = list(feed.columns) + [FILE_NAME]
        per_row = rows.groupBy("batch_id", *cols).agg(F.count(F.lit(1)).alias("n"))
        out.append(
            per_row.groupBy("batch_id").agg(
                F.sum("n").alias("row_count"), F.count(F.lit(1)).alias("distinct_rows")
            ).select(F.lit(feed.table).alias("table_name"), "batch_id", "row_count", "distinct_rows")
        )
    return _union(out)


FEED_ROW_COUNTS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{f.table}' AS table_name, batch_id, sum(n) AS row_count, count(*) AS distinct_rows
FROM (SELECT l.batch_id, t.*, count(*) AS n FROM {f.table} t
      JOIN (SELECT DISTINCT file_path, batch_id FROM landing_file) l ON l.file_path = t.file_name
      GROUP BY ALL) GROUP BY batch_id"""
    for f in FEEDS
)


def duplicate_feed_rows(spark: SparkSession, root: str) -> DataFrame:
    """Row contents (file_name aside) occurring more than once in a feed table.

    The few files that hold a row are kept as a set, so that the rows are shuffled once.
    """
    inp = Inputs(spark, root)
    out = []
    for feed in FEEDS:
        cols = list(feed.columns)
        per_row = inp.feed(feed).groupBy(*cols).agg(
            F.count(F.lit(1)).alias("occurrences"),
            F.size(F.collect_set(F.struct(FILE_NAME))).cast("long").alias("files"),
        )
        out.append(
            per_row.where(F.col("occurrences") > 1).select(
                F.lit(feed.table).alias("table_name"),
                row_hash(cols).alias("row_hash"),
                "occurrences",
                "files",
            )
        )
    return _union(out)


def _duplicate_sql(feed) -> str:
    parts = ", ".join(f"coalesce({c}, '')" for c in feed.columns)
    cols = ", ".join(feed.columns)
    return f"""SELECT '{feed.table}' AS table_name, sha256(concat_ws(chr(31), {parts})) AS row_hash,
       count(*) AS occurrences, count(DISTINCT file_name) AS files
FROM {feed.table} GROUP BY {cols} HAVING count(*) > 1"""


DUPLICATE_FEED_ROWS_SQL = "\nUNION ALL\n".join(_duplicate_sql(f) for f in FEEDS)

# A value that is empty or only Unicode white space.
BLANK_PATTERN = r"(?U)\A\s*\z"


def null_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per feed table and column: rows, NULLs, blank strings and distinct values.

    Each table is unpivoted to (column, value) and grouped once, so all columns are
    profiled in a single pass instead of one distinct aggregate per column. Columns of
    an empty table are reported with zeros.
    """
    inp = Inputs(spark, root)
    out = []
    for feed in FEEDS:
        df = inp.feed(feed)
        cols = list(feed.columns) + [FILE_NAME]
        long = df.select(*cols).unpivot([], cols, "column_name", "value")
        per_value = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
        blank = F.col("value").isNotNull() & F.col("value").rlike(BLANK_PATTERN)
        out.append(
            per_value.groupBy("column_name").agg(
                F.sum("n").alias("row_count"),
                F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).alias("null_count"),
                F.coalesce(F.sum(F.when(blank, F.col("n"))), F.lit(0)).alias("blank_count"),
                F.count("value").alias("distinct_count"),
            ).select(
                F.lit(feed.table).alias("table_name"),
                "column_name",
                F.col("row_count").cast("long"),
                F.col("null_count").cast("long"),
                F.col("blank_count").cast("long"),
                "distinct_count",
            )
        )
    columns = [(feed.table, name) for feed in FEEDS for name in [*feed.columns, FILE_NAME]]
    every = spark.createDataFrame(columns, "table_name string, column_name string")
    return every.join(_union(out), ["table_name", "column_name"], "left").na.fill(0)


def _profile_sql(feed) -> str:
    blank = r"'[\t\n\x{0B}\f\r \x{85}\p{Z}]*'"
    return "\nUNION ALL\n".join(
        f"""SELECT '{feed.table}' AS table_name, '{c}' AS column_name, count(*) AS row_count,
       count(*) FILTER (WHERE {c} IS NULL) AS null_count,
       count(*) FILTER (WHERE regexp_full_match({c}, {blank})) AS blank_count,
       count(DISTINCT {c}) AS distinct_count FROM {feed.table}"""
        for c in list(feed.columns) + [FILE_NAME]
    )


NULL_PROFILE_SQL = "\nUNION ALL\n".join(_profile_sql(f) for f in FEEDS)


def country_in_set_check(spark: SparkSession, root: str) -> DataFrame:
    """Event countries outside the allowed set (case-sensitive), with row counts."""
    e = common.events(Inputs(spark, root))
    bad = F.col("country").isNotNull() & ~F.col("country").isin(*ALLOWED_COUNTRIES)
    return e.where(bad).groupBy("country").agg(F.count(F.lit(1)).alias("rows"))


COUNTRY_IN_SET_CHECK_SQL = admitted_sql(("feed_event", "events")) + """
SELECT country, count(*) AS rows FROM events
WHERE country IS NOT NULL AND country NOT IN ('us', 'can') GROUP BY 1"""


def session_key_check(spark: SparkSession, root: str) -> DataFrame:
    """Session business keys that have a NULL part or conflicting versions."""
    s = common.sessions(Inputs(spark, root))
    key = [session_key().alias("session_key"), parse_feed_date("session_date").alias("parsed")]
    versions = s.groupBy(*key, *SESSION.columns).agg(F.count(F.lit(1)).alias("n"))
    per_key = versions.groupBy("session_key", F.col("parsed").alias("session_date")).agg(
        F.count(F.lit(1)).alias("versions"), F.sum("n").alias("rows")
    )
    null_key = F.col("session_key").isNull() | F.col("session_date").isNull()
    return per_key.where(null_key | (F.col("versions") > 1)).withColumn(
        "problem", F.when(null_key, "null_key").otherwise("conflict")
    )


SESSION_KEY_CHECK_SQL = admitted_sql(("feed_session", "sessions")) + f""",
v AS (SELECT lower(trim(session_title)) AS session_key, {PARSE_DATE_SQL.format(c="session_date")} AS session_date,
             {", ".join(SESSION.columns)}, count(*) AS n
      FROM sessions GROUP BY ALL)
SELECT session_key, session_date, count(*) AS versions, sum(n) AS rows,
       CASE WHEN session_key IS NULL OR session_date IS NULL THEN 'null_key' ELSE 'conflict' END AS problem
FROM v GROUP BY 1, 2
HAVING session_key IS NULL OR session_date IS NULL OR count(*) > 1"""

# Required fields of the refined event and session tables; dates must also parse.
EVENT_REQUIRED = ("event_name", "start_date", "end_date", "addr_line_1", "zipcode", "country")
SESSION_REQUIRED = ("session_title", "event_name", "speakers", "session_date", "start_time", "end_time")
DATE_FIELDS = ("start_date", "end_date", "session_date")


def missing_fields(required: tuple[str, ...]) -> Column:
    """Sorted array of required fields that are NULL (dates: NULL or unparseable)."""
    flags = []
    for c in sorted(required):
        absent = parse_feed_date(c).isNull() if c in DATE_FIELDS else F.col(c).isNull()
        flags.append(F.when(absent, F.lit(c)))
    return F.array_compact(F.array(*flags))


def required_field_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Event and session rows lacking fields their refined tables require."""
    inp = Inputs(spark, root)
    e = common.events(inp).select(
        F.lit("event").alias("source"),
        F.col("event_name").alias("name"),
        FILE_NAME,
        missing_fields(EVENT_REQUIRED).alias("missing"),
    )
    s = common.sessions(inp).select(
        F.lit("session").alias("source"),
        F.col("session_title").alias("name"),
        FILE_NAME,
        missing_fields(SESSION_REQUIRED).alias("missing"),
    )
    return e.unionByName(s).where(F.size("missing") > 0)


def _missing_sql(required: tuple[str, ...]) -> str:
    parts = []
    for c in sorted(required):
        cond = f"{PARSE_DATE_SQL.format(c=c)} IS NULL" if c in DATE_FIELDS else f"{c} IS NULL"
        parts.append(f"CASE WHEN {cond} THEN '{c}' END")
    return f"list_filter([{', '.join(parts)}], lambda x: x IS NOT NULL)"


REQUIRED_FIELD_REJECTS_SQL = admitted_sql(("feed_event", "events"), ("feed_session", "sessions")) + f""",
r AS (SELECT 'event' AS source, event_name AS name, file_name, {_missing_sql(EVENT_REQUIRED)} AS missing FROM events
      UNION ALL
      SELECT 'session', session_title, file_name, {_missing_sql(SESSION_REQUIRED)} FROM sessions)
SELECT * FROM r WHERE len(missing) > 0"""


def parse_feed_dates(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct date string of the event and session feeds, parsed."""
    inp = Inputs(spark, root)
    raw = (
        inp.events.select(F.col("start_date").alias("raw_value"))
        .unionByName(inp.events.select(F.col("end_date").alias("raw_value")))
        .unionByName(inp.sessions.select(F.col("session_date").alias("raw_value")))
        .where(F.col("raw_value").isNotNull())
        .distinct()
    )
    return raw.withColumn("parsed_date", parse_feed_date("raw_value"))


PARSE_FEED_DATES_SQL = f"""
WITH r AS (SELECT DISTINCT raw_value FROM (
  SELECT start_date AS raw_value FROM feed_event UNION ALL SELECT end_date FROM feed_event
  UNION ALL SELECT session_date FROM feed_session) WHERE raw_value IS NOT NULL)
SELECT raw_value, {PARSE_DATE_SQL.format(c="raw_value")} AS parsed_date FROM r"""


def session_time_stamps(spark: SparkSession, root: str) -> DataFrame:
    """Session times placed on the session date as UTC timestamps."""
    s = Inputs(spark, root).sessions.withColumn("d", parse_feed_date("session_date"))
    return s.where(F.col("d").isNotNull()).select(
        "session_title",
        F.col("d").alias("session_date"),
        stamp_on_date("d", "start_time").alias("start_ts"),
        stamp_on_date("d", "end_time").alias("end_ts"),
        stamp_on_date("d", "exact_start_time").alias("exact_start_ts"),
        stamp_on_date("d", "exact_end_time").alias("exact_end_ts"),
        FILE_NAME,
    )


def _stamp_sql(t: str) -> str:
    bare = f"CAST(d AS TIMESTAMP) + to_seconds({TIME_SECONDS_SQL.format(c=t)})"
    full = (
        f"CASE WHEN regexp_full_match({t}, '\\d{{4}}-\\d{{2}}-\\d{{2}} .+') "
        f"THEN CAST(try_strptime(left({t}, 10), '%Y-%m-%d') AS TIMESTAMP) + "
        f"to_seconds({TIME_SECONDS_SQL.format(c=f'substr({t}, 12)')}) END"
    )
    return f"coalesce({bare}, {full})"


SESSION_TIME_STAMPS_SQL = f"""
WITH s AS (SELECT *, {PARSE_DATE_SQL.format(c="session_date")} AS d FROM feed_session)
SELECT session_title, d AS session_date, {_stamp_sql("start_time")} AS start_ts,
       {_stamp_sql("end_time")} AS end_ts, {_stamp_sql("exact_start_time")} AS exact_start_ts,
       {_stamp_sql("exact_end_time")} AS exact_end_ts, file_name
FROM s WHERE d IS NOT NULL"""
