"""Landing gate: which listed files and batches may be loaded.

A landing batch is admitted only when all five feed files are present, readable
and carry a valid header. The whole listing is checked at once as one grouped
DataFrame job, rather than probing files one by one, and feed rows are admitted
by joining their ``file_name`` to the admitted files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from podium.schemas import FEEDS, FILE_NAME, Feed

FEED_NAMES = sorted(f.name for f in FEEDS)


def _declared_names() -> Column:
    """Map of feed name to its declared column names."""
    pairs = []
    for f in FEEDS:
        pairs += [F.lit(f.name), F.array(*[F.lit(c) for c in f.columns])]
    return F.create_map(*pairs)


def listing(landing: DataFrame) -> DataFrame:
    """One row per listed file; repeated listing rows are copies of each other."""
    return landing.dropDuplicates(["file_path"])


def probe(landing: DataFrame) -> DataFrame:
    """Per listed file: readable (non-empty with a header) and its header names.

    Header names are the first line split on commas, every piece kept as written.
    Columns: file_path, batch_id, feed, readable, header.
    """
    readable = (F.col("size_bytes") > 0) & F.col("header_line").isNotNull()
    return listing(landing).select(
        "file_path",
        "batch_id",
        "feed",
        F.coalesce(readable, F.lit(False)).alias("readable"),
        F.when(readable, F.split("header_line", ",", -1)).alias("header"),
    )


def _checked(landing: DataFrame) -> DataFrame:
    declared = F.element_at(_declared_names(), F.col("feed"))
    n = F.size(declared)
    valid = (F.size("header") >= n) & (F.slice("header", 1, n) == declared)
    missing = F.when(
        F.size("header") < n, F.array_sort(F.array_except(declared, F.col("header")))
    )
    return probe(landing).select(
        "*",
        F.coalesce(valid, F.lit(False)).alias("valid_schema"),
        missing.alias("missing_columns"),
    )


def header_check(landing: DataFrame) -> DataFrame:
    """Compare each readable file's header with its feed's declared columns.

    valid_schema: the declared names are the header's first names, in order,
    case-sensitively (longer headers pass). missing_columns: NULL unless the header
    is shorter than declared, then the sorted declared names absent from it.
    """
    return (
        _checked(landing)
        .where("readable")
        .select("file_path", "feed", "valid_schema", "missing_columns")
    )


def _feed_sets(checked: DataFrame) -> tuple[Column, Column]:
    """Present and invalid feed sets of a batch, as aggregate expressions.

    Sets ignore repeated listing rows, so the listing needs no deduplication.
    """
    present = F.collect_set(F.when(F.col("readable"), F.col("feed")))
    invalid = F.collect_set(F.when(F.col("readable") & ~F.col("valid_schema"), F.col("feed")))
    return present, invalid


def _verdict(present: Column, invalid: Column) -> tuple[Column, Column, Column]:
    all_feeds = F.array(*[F.lit(n) for n in FEED_NAMES])
    missing = F.array_sort(F.array_except(all_feeds, present))
    bad = F.array_sort(invalid)
    return (F.size(missing) == 0) & (F.size(bad) == 0), missing, bad


def _checked_rows(landing: DataFrame) -> DataFrame:
    """Every listing row (repeats included) with readable and valid_schema."""
    declared = F.element_at(_declared_names(), F.col("feed"))
    n = F.size(declared)
    readable = F.coalesce((F.col("size_bytes") > 0) & F.col("header_line").isNotNull(), F.lit(False))
    header = F.when(readable, F.split("header_line", ",", -1))
    valid = F.coalesce((F.size(header) >= n) & (F.slice(header, 1, n) == declared), F.lit(False))
    return landing.withColumns({"readable": readable, "valid_schema": valid})


def gate(landing: DataFrame) -> DataFrame:
    """Per batch: admitted, missing_feeds and invalid_feeds (sorted, empty if none)."""
    present, invalid = _feed_sets(_checked_rows(landing))
    per_batch = _checked_rows(landing).groupBy("batch_id").agg(
        present.alias("present"), invalid.alias("invalid")
    )
    admitted, missing, bad = _verdict(F.col("present"), F.col("invalid"))
    return per_batch.select(
        "batch_id",
        admitted.alias("admitted"),
        missing.alias("missing_feeds"),
        bad.alias("invalid_feeds"),
    )


def admitted_files(landing: DataFrame) -> DataFrame:
    """Listed files of admitted batches, the only files a load may read.

    The verdict is computed over a window partitioned by batch, and the
    deduplication of repeated listing rows reuses that partitioning, so the whole
    gate costs one shuffle of the listing.
    """
    present, invalid = _feed_sets(_checked_rows(landing))
    w = Window.partitionBy("batch_id")
    admitted, _, _ = _verdict(present.over(w), invalid.over(w))
    return (
        _checked_rows(landing)
        .withColumn("admitted", admitted)
        .where("admitted")
        .dropDuplicates(["batch_id", "file_path"])
        .select("file_path", "batch_id", "feed", "size_bytes", "modified_at")
    )


def file_batches(landing: DataFrame) -> DataFrame:
    """file_name -> batch_id for every listed file, admitted or not."""
    return listing(landing).select(F.col("file_path").alias(FILE_NAME), "batch_id")


def with_batch(rows: DataFrame, files: DataFrame) -> DataFrame:
    """Attach batch_id to feed rows through their file_name (inner join).

    ``files`` has one row per file, so rows are never multiplied.
    """
    return rows.join(files, FILE_NAME, "inner")


def admitted_rows(landing: DataFrame, rows: DataFrame) -> DataFrame:
    """Feed rows of admitted batches, with their batch_id."""
    return with_batch(rows, admitted_files(landing).select(F.col("file_path").alias(FILE_NAME), "batch_id"))


def admitted_feed(inputs, feed: Feed) -> DataFrame:
    """Rows of one feed table restricted to admitted batches, with batch_id."""
    return admitted_rows(inputs.landing, inputs.feed(feed))


def batch_first_arrival(landing: DataFrame) -> DataFrame:
    """Per batch: the earliest modified_at of its listed files."""
    return listing(landing).groupBy("batch_id").agg(F.min("modified_at").alias("arrived_at"))


def new_files(landing: DataFrame, ledger: DataFrame) -> DataFrame:
    """Listed file versions not yet recorded in the ingest ledger.

    A file version is (file_path, size_bytes, modified_at); the same name is reused
    in every batch, and a changed size or time makes a new version.
    """
    versions = landing.select("file_path", "size_bytes", "modified_at", "feed", "batch_id")
    versions = versions.dropDuplicates(["file_path", "size_bytes", "modified_at"])
    seen = ledger.select("file_path", "size_bytes", "modified_at")
    return versions.join(seen, ["file_path", "size_bytes", "modified_at"], "left_anti")


# DuckDB SQL that restates the gate over the listing; query oracles build on it.
DECLARED_FEEDS_SQL = """declared(feed, names) AS (VALUES
  ('event', ['event_name','start_date','end_date','addr_line_1','addr_line_2','city','state','zipcode','country']),
  ('session', ['session_title','session_date','speakers','supporter','start_time','end_time','event_name','exact_start_time','exact_end_time']),
  ('inperson_attendee', ['registration_no','first_name','last_name','email_address','job_role','state','session_title']),
  ('virtual_attendee', ['registration_no','first_name','last_name','email_address','job_role','state','session_title','login_time','logout_time']),
  ('polling_questions', ['poll_question','poll_option','attendee_registration_no','option_text','session_title']))"""

LANDING_CTES_SQL = (
    """listing AS (SELECT DISTINCT ON (file_path) * FROM landing_file ORDER BY file_path),
probed AS (
  SELECT file_path, batch_id, feed, size_bytes, modified_at,
         coalesce(size_bytes > 0 AND header_line IS NOT NULL, false) AS readable,
         CASE WHEN size_bytes > 0 AND header_line IS NOT NULL
              THEN string_split(header_line, ',') END AS header
  FROM listing),
"""
    + DECLARED_FEEDS_SQL
    + """,
checked AS (
  SELECT p.*, d.names,
         coalesce(len(p.header) >= len(d.names) AND p.header[1:len(d.names)] = d.names, false) AS valid_schema,
         CASE WHEN len(p.header) < len(d.names)
              THEN list_sort(list_distinct(list_filter(d.names, lambda x: NOT list_contains(p.header, x)))) END
           AS missing_columns
  FROM probed p LEFT JOIN declared d USING (feed)),
batch_feeds AS (
  SELECT b.batch_id, d.feed FROM (SELECT DISTINCT batch_id FROM listing) b CROSS JOIN declared d),
feed_state AS (
  SELECT bf.batch_id, bf.feed,
         coalesce(bool_or(c.readable), false) AS present,
         coalesce(bool_or(c.readable AND NOT c.valid_schema), false) AS invalid
  FROM batch_feeds bf LEFT JOIN checked c ON c.batch_id = bf.batch_id AND c.feed = bf.feed
  GROUP BY ALL),
gate AS (
  SELECT batch_id,
         coalesce(list(feed ORDER BY feed) FILTER (WHERE NOT present), []) AS missing_feeds,
         coalesce(list(feed ORDER BY feed) FILTER (WHERE invalid), []) AS invalid_feeds
  FROM feed_state GROUP BY batch_id),
admitted AS (
  SELECT l.file_path, l.batch_id, l.feed, l.size_bytes, l.modified_at FROM listing l
  WHERE l.batch_id IN (SELECT batch_id FROM gate WHERE len(missing_feeds) = 0 AND len(invalid_feeds) = 0))"""
)


def admitted_feed_sql(table: str, alias: str) -> str:
    """A CTE named ``alias``: rows of ``table`` in admitted batches, with batch_id."""
    return (
        f"{alias} AS (SELECT t.*, a.batch_id FROM {table} t "
        f"JOIN admitted a ON a.file_path = t.file_name)"
    )


LANDING_PROBE_SQL = (
    "WITH " + LANDING_CTES_SQL + "\nSELECT file_path, batch_id, feed, readable, header FROM probed"
)
HEADER_CHECK_SQL = (
    "WITH "
    + LANDING_CTES_SQL
    + "\nSELECT file_path, feed, valid_schema, missing_columns FROM checked WHERE readable"
)
LANDING_GATE_SQL = (
    "WITH "
    + LANDING_CTES_SQL
    + """
SELECT batch_id, len(missing_feeds) = 0 AND len(invalid_feeds) = 0 AS admitted,
       missing_feeds, invalid_feeds FROM gate"""
)
ADMITTED_FILES_SQL = "WITH " + LANDING_CTES_SQL + "\nSELECT * FROM admitted"


def admitted_sql(*feeds: tuple[str, str]) -> str:
    """``WITH`` clause of the gate plus one admitted-rows CTE per (table, alias)."""
    ctes = [LANDING_CTES_SQL] + [admitted_feed_sql(t, a) for t, a in feeds]
    return "WITH " + ",\n".join(ctes) + "\n"
