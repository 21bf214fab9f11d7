"""Late, corrected and erased rows must leave a warehouse as a clean load would.

All names, addresses and answers are made up for the tests.
"""

import datetime as dt
import os

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from podium.context import RunContext
from podium.plans import loads, trusted
from podium.plans.layers import layer_schemas
from podium.schemas import EVENT, FEEDS, INPERSON, POLL, RATING_QUESTION, SESSION, VIRTUAL
from podium.sources.inputs import Inputs

ROWS = {
    1: {
        EVENT: [("Data Days", "5/3/2024", "6/3/2024", "1 Main St", None, "Newark", "NJ", "07102", "us")],
        SESSION: [("Opening", "5/3/2024", "Ada Park", None, "09:00", "10:00", "Data Days", None, None)],
        INPERSON: [("R1", "Ann", "Lee", "ann@example.com", "Engineer", "TX", "Opening")],
        VIRTUAL: [("R2", "Ben", "Ott", "ben@example.com", "Analyst", "CA", "Opening", "09:00", "09:30")],
        POLL: [(RATING_QUESTION, "5", "R1", "Excellent", "opening")],
    },
    2: {
        EVENT: [("Data Days", "5/3/2024", "6/3/2024", "2 New St", None, "Newark", "NJ", "07102", "us"),
                ("Night Owls", "7/3/2024", "7/3/2024", "3 Low St", None, "Newark", "NJ", "07102", "us")],
        SESSION: [("Opening", "5/3/2024", "Bo Lin", None, "09:00", "10:00", "Data Days", None, None),
                  ("Joins", "6/3/2024", "Cy Roy", None, "11:00", "12:00", "Data Days", None, None)],
        INPERSON: [("R3", "Cam", "Diaz", "cam@example.com", "Manager", "NY", "Joins")],
        VIRTUAL: [("R2", "Ben", "Ott", "ben@example.com", "Director", "CA", "Opening", "09:10", "09:50")],
        POLL: [(RATING_QUESTION, "4", "R1", "Good", "Opening"), (RATING_QUESTION, "3", "R3", "Average", "Joins")],
    },
    3: {
        EVENT: [("Solo", "9/3/2024", "9/3/2024", "4 Far St", None, "Reno", "NV", "89501", "us")],
        SESSION: [("Closing", "9/3/2024", "Di Fox", None, "16:00", "17:00", "Solo", None, None)],
        INPERSON: [("R1", "Ann", "Lee", "ann@example.com", "Lead", "TX", "Opening")],
        VIRTUAL: [("R4", "Eli", "Gray", "eli@example.com", None, "OR", "Closing", "16:00", "16:30")],
        POLL: [("Again?", "A", "R2", "Yes", "Opening"), ("Again?", "B", "R1", None, "Closing")],
    },
}
AUDIT = ("create_user", "create_date", "modified_user", "modified_date")


class Delivered(Inputs):
    """Batches as tables; ``rows`` are (batch, feed) -> rows, ``hours`` the age of a file's version."""

    def __init__(self, spark, rows, hours=None):
        self.spark, self.rows, self.hours = spark, rows, hours or {}

    def table(self, name):
        def path(batch, feed):
            return f"landing/a/batch={batch}/{feed.name}.csv"

        if name == "landing_file":
            start = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
            files = [
                (path(b, f), b, f.name, ",".join(f.columns), 100, start + dt.timedelta(hours=self.hours.get((b, f.name), 0)))
                for b in self.rows for f in FEEDS
            ]
            names = ["file_path", "batch_id", "feed", "header_line", "size_bytes", "modified_at"]
            return self.spark.createDataFrame(pd.DataFrame(files, columns=names))
        (feed,) = [f for f in FEEDS if f.table == name]
        data = [(*row, path(b, feed)) for b, feeds in self.rows.items() for row in feeds.get(feed, [])]
        names = [*feed.columns, "file_name"]
        return self.spark.createDataFrame(pa.Table.from_pylist(
            [dict(zip(names, row, strict=True)) for row in data], pa.schema([(n, pa.string()) for n in names])
        ))


def _contents(load) -> dict:
    """Rows of all layers without the ids, whose values are free."""
    tables = {**load.trusted_tables(), **{n: load.wh.held("refined", load.table("refined", n)) for n in loads.REFINED_TABLES}}
    free = {"event_id", "session_id", "attendee_id", "question_id", *AUDIT}
    return {n: sorted(map(repr, df.select(*sorted(set(df.columns) - free)).collect())) for n, df in tables.items()}


def _ids(load) -> dict:
    people = load.trusted_tables()["registrant_dim"].collect()
    return {(r.event_name, r.email_address): r.attendee_id for r in people}


@pytest.fixture(scope="module")
def clean(spark, tmp_path_factory):
    """All batches, loaded one by one by different users."""
    folder = str(tmp_path_factory.mktemp("clean"))
    for batch in ROWS:
        load = loads.IncrementalLoad(spark, Delivered(spark, ROWS), folder, RunContext(f"user{batch}", dt.date(2024, 4, batch)))
        assert load.run(1) == [batch]
    return load


def test_corrected_files_replace_what_they_brought(spark, clean, scratch):
    faulty = {**ROWS, 1: {**ROWS[1], SESSION: [("Draft", *ROWS[1][SESSION][0][1:])], POLL: []}}
    first = loads.IncrementalLoad(spark, Delivered(spark, faulty), scratch)
    first.run_until_done()
    before = _ids(first)
    assert _contents(first) != _contents(clean)
    hours = {(1, SESSION.name): 5, (1, POLL.name): 5}
    second = loads.IncrementalLoad(spark, Delivered(spark, ROWS, hours), scratch)
    second.run_until_done()
    assert _contents(second) == _contents(clean)
    after = _ids(second)
    assert {k: after[k] for k in before if k in after} == {k: i for k, i in before.items() if k in after}
    assert second.run() == []


def test_erased_people_are_gone_and_stay_away(spark, scratch):
    load = loads.IncrementalLoad(spark, Delivered(spark, ROWS), f"{scratch}/all")
    load.run_until_done()
    before = _ids(load)
    load.erase(spark.createDataFrame([("R2",), ("unknown",), (None,)], "registration_no string"))
    left = {
        b: {f: [r for r in rows if "R2" not in r] for f, rows in feeds.items()} for b, feeds in ROWS.items()
    }
    without = loads.IncrementalLoad(spark, Delivered(spark, left), f"{scratch}/without")
    without.run_until_done()
    want = _contents(without)
    assert _contents(load) == want
    assert all(before[key] == i for key, i in _ids(load).items())
    for folder, _, files in os.walk(scratch):
        for name in files:
            if name.endswith(".parquet"):
                assert "ben@example.com" not in str(pq.read_table(f"{folder}/{name}").to_pylist())

    # The same files again, in a new version.
    load = loads.IncrementalLoad(spark, Delivered(spark, ROWS, {(1, VIRTUAL.name): 9}), f"{scratch}/all")
    assert load.run() and _contents(load) == want


def test_tables_have_their_declared_schemas(spark, clean):
    for (layer, name), schema in layer_schemas().items():
        if clean.table(layer, name).isEmpty():
            assert layer == "rejects"
            continue
        stored = spark.read.parquet(clean.wh.path(layer, name))
        types = {f.name: f.dataType for f in stored.schema if f.name != "batch_id"}
        assert types == {f.name: f.dataType for f in schema if f.name != "batch_id"}


def test_a_title_that_most_rows_name_is_split(spark):
    """Without broadcasts, the rows of one title are dealt to several tasks."""
    hot = {1: {**ROWS[1], INPERSON: []}}
    inputs = Delivered(spark, hot)
    people = spark.range(40_000).select(
        *[F.concat(F.lit(c), F.col("id")).alias(c) for c in ("registration_no", "first_name", "last_name", "email_address")],
        F.lit("x").alias("job_role"), F.lit("TX").alias("state"), F.lit("Opening").alias("session_title"),
        F.lit("09:00").alias("login_time"), F.lit("09:30").alias("logout_time"),
        F.lit("f").alias("file_name"), F.lit(1).cast("long").alias("batch_id"),
    ).repartition(8)
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
    }
    old = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        from podium.plans import refined

        sessions, _ = refined.refine_sessions(inputs.sessions.withColumn("batch_id", F.lit(1).cast("long")))
        none = people.drop("login_time", "logout_time").limit(0)
        accepted, _ = refined.refine_registrants(none, people, sessions)
        parts = accepted.groupBy(F.spark_partition_id()).count().where("count > 1000").count()
    finally:
        for k, v in old.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
    assert parts > 1
