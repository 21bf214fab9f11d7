"""Values that only look valid, and files that arrive late. All rows are made up."""

import os
import time

from pyspark.sql import functions as F

from podium.functions.times import stamp_on_date, time_of_day_seconds
from podium.plans.feed_checks import null_profile
from podium.plans.trusted import _as_int
from podium.schemas import FEEDS
from podium.sources.inputs import read_table


def test_times_with_a_line_break_are_null(spark):
    rows = spark.createDataFrame([("09:30",), ("09:30\n",), ("2024-05-01 09:30\n",)], "t string")
    day = F.lit("2024-05-01").cast("date")
    found = rows.select(time_of_day_seconds("t"), stamp_on_date(day, "t").isNotNull()).collect()
    assert [tuple(r) for r in found] == [(34200, True), (None, False), (None, False)]


def test_every_time_of_day_is_read_by_one_match(spark):
    parts = [*map(str, range(70)), *(f"0{i}" for i in range(10)), "", "007", "x", " 1", "+1"]
    texts = [f"{h}:{m}" for h in parts for m in parts] + [f"{h}:5:{s}" for h in parts for s in parts]

    def seconds(text):
        split = text.split(":")
        good = all(p.isdigit() and len(p) <= 2 for p in split)
        h, m, s = [*map(int, split), 0][:3] if good else (99, 0, 0)
        return h * 3600 + m * 60 + s if h < 24 and m < 60 and s < 60 else None

    column = time_of_day_seconds("t")
    rows = spark.createDataFrame([(t,) for t in [*texts, "9", "1:2:3:4", "09:30Z", "2024-05-01 09:30"]], "t string")
    found = {r[0]: r[1] for r in rows.select("t", column).collect()}
    assert found == {t: seconds(t) for t in texts} | dict.fromkeys(["9", "1:2:3:4", "09:30Z", "2024-05-01 09:30"])
    assert str(column).upper().count("RLIKE") + str(column).upper().count("REGEXP") == 1


def test_option_beyond_an_integer_is_null(spark):
    rows = spark.createDataFrame([("5",), ("99999999999",), ("4.5",)], "o string")
    assert [r[0] for r in rows.select(_as_int(F.col("o"))).collect()] == [5, None, None]


def test_profile_of_empty_tables_lists_every_column(spark, small, scratch):
    for feed in FEEDS:
        read_table(spark, small, feed.table).limit(0).write.parquet(f"{scratch}/{feed.table}.parquet")
    found = null_profile(spark, scratch).collect()
    assert {(r.table_name, r.column_name) for r in found} == {
        (f.table, c) for f in FEEDS for c in [*f.columns, "file_name"]
    }
    assert {tuple(r)[2:] for r in found} == {(0, 0, 0, 0)}
