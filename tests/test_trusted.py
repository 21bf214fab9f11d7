"""The trusted model on a small hand-built batch with known results.

All names, addresses and answers below are made up for the test.
"""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from podium.plans import trusted
from podium.plans.refined import registrant_rejects
from podium.sources.inputs import Inputs

HEADERS = {
    "event": "event_name,start_date,end_date,addr_line_1,addr_line_2,city,state,zipcode,country",
    "session": "session_title,session_date,speakers,supporter,start_time,end_time,event_name,exact_start_time,exact_end_time",
    "inperson_attendee": "registration_no,first_name,last_name,email_address,job_role,state,session_title",
    "virtual_attendee": "registration_no,first_name,last_name,email_address,job_role,state,session_title,login_time,logout_time",
    "polling_questions": "poll_question,poll_option,attendee_registration_no,option_text,session_title",
}
Q = "How would you like to rate the session out of five?"


def _path(feed):
    return f"landing/a/batch=1/{feed}.csv"


@pytest.fixture(scope="module")
def golden(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("golden"))
    ts = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
    landing = [(_path(f), 1, f, h, 100, ts) for f, h in HEADERS.items()]
    spark.createDataFrame(
        landing, "file_path string, batch_id long, feed string, header_line string, size_bytes long, modified_at timestamp"
    ).write.parquet(os.path.join(root, "landing_file.parquet"))

    def feed(table, feed_name, cols, rows):
        schema = ", ".join(f"{c} string" for c in cols + ["file_name"])
        data = [tuple(r) + (_path(feed_name),) for r in rows]
        spark.createDataFrame(data, schema).write.parquet(os.path.join(root, f"{table}.parquet"))

    feed("feed_event", "event", HEADERS["event"].split(","),
         [("Data Days", "05/03/2024", "2024-03-06", "1 Main St", "Hall B", "Newark", "NJ", "07102", "us")])
    feed("feed_session", "session", HEADERS["session"].split(","), [
        ("Keynote", "5/3/2024", "Ada Park", "Acme", "09:00", "10:00", "Data Days", "09:05", "10:02"),
        ("Joins 101", "2024-03-06", "Bo Lin, Cy Roy", "Acme", "11:00", "12:00", "Data Days", None, None),
    ])
    feed("feed_inperson", "inperson_attendee", HEADERS["inperson_attendee"].split(","), [
        ("R1", "Ann", "Lee", "ann@example.com", "Engineer", "TX", "Keynote"),
        ("R1", "Ann", "Lee", "ann@example.com", "Engineer", "TX", "Joins 101"),
        ("R2", "Ben", "Ott", "ben@example.com", "Analyst", "CA", "Keynote"),
        ("R3", "Cam", "Diaz", "cam@example.com", "Manager", "NY", None),
    ])
    feed("feed_virtual", "virtual_attendee", HEADERS["virtual_attendee"].split(","), [
        ("R4", "Dee", "Fox", "dee@example.com", "Engineer", "WA", "Keynote", "9:5", "10:00"),
        ("R5", "Eli", "Gray", "eli@example.com", "Student", "OR", None, None, None),
        ("R6", "Fay", "Hu", "fay@example.com", "Analyst", "TX", "Keynote", "09:10", None),
        ("R7", "Gus", "Ito", "gus@example.com", "Student", "CA", "Joins 101", None, None),
    ])
    feed("feed_poll", "polling_questions", HEADERS["polling_questions"].split(","), [
        (Q, "5", "R1", "Excellent", "keynote"),
        (Q, "5", "R2", "Excellent", "keynote"),
        (Q, "3", "R4", "Average", "keynote"),
        (Q, "4", "R1", "Good", "joins 101"),
        ("Would you attend again?", "A", "R1", "Yes", "keynote"),
    ])
    return root


def test_table_sizes(spark, golden):
    counts = {r.table_name: r.row_count for r in trusted.build_trusted_model(spark, golden).collect()}
    assert counts == {
        "event_dim": 1, "session_dim": 2, "registrant_dim": 6, "question_dim": 2,
        "attendee_session_bridge": 5, "question_attendee_bridge": 5, "session_poll_fact": 3,
        "satisfaction_rating": 3, "event_attendee_fact": 1, "attendee_session_fact": 2,
    }


def test_dimensions(spark, golden):
    (e,) = trusted.event_dim(spark, golden).collect()
    assert (e.event_name, e.addr_line_2, e.start_date, e.end_date) == (
        "data days", "hall b", dt.date(2024, 3, 5), dt.date(2024, 3, 6))
    sessions = {r.session_title: r for r in trusted.session_dim(spark, golden).collect()}
    assert sessions["keynote"].exact_start_time == dt.datetime(2024, 3, 5, 9, 5)
    assert sessions["keynote"].exact_end_time == dt.datetime(2024, 3, 5, 10, 2)
    assert sessions["joins 101"].event_id == e.event_id


def test_rejects_and_times(spark, golden):
    (bad,) = registrant_rejects(spark, golden).collect()
    assert (bad.registration_no, bad.reasons) == ("R6", ["partial_times"])
    rows = {r.attendee_id: r for r in trusted.attendee_session_bridge(spark, golden).collect()}
    r4 = [r for r in rows.values() if r.attendee_type == "virtual" and r.login_time is not None]
    assert [r.login_time for r in r4] == [dt.datetime(2024, 3, 5, 9, 5)]


def test_facts(spark, golden):
    (f,) = trusted.event_attendee_fact(spark, golden).collect()
    assert (f.registrant_count, f.attendee_count) == (6, 4)
    att = {r.session_title: (r.event_total_attendee, r.session_total_attendee)
           for r in trusted.attendee_session_fact(spark, golden).collect()}
    assert att == {"keynote": (5, 3), "joins 101": (5, 2)}
    polls = {(r.question_text, r.session_title): r.question_response_count
             for r in trusted.session_poll_fact(spark, golden).collect()}
    assert polls == {(Q, "keynote"): 3, (Q, "joins 101"): 1, ("Would you attend again?", "keynote"): 1}
    sat = {(r.session_title, r.option_text): (r.rating, r.rating_count, r.target_rating)
           for r in trusted.satisfaction_rating(spark, golden).collect()}
    assert sat == {("keynote", "Excellent"): (5, 2, 5), ("keynote", "Average"): (3, 1, 5),
                   ("joins 101", "Good"): (4, 1, 5)}


def test_funnel_narrows_from_registrants(spark, small):
    model = trusted.model(spark, small)
    rows = {(r.batch_id, r.event_name): r for r in model.event_funnel.collect()}
    facts = model.event_attendee_fact.collect()
    assert facts and all(
        (rows[r.batch_id, r.event_name].registrants, rows[r.batch_id, r.event_name].attendees)
        == (r.registrant_count, r.attendee_count) for r in facts
    )
    bridge = model.question_attendee_bridge.select("batch_id", "attendee_id", "question_text").distinct().collect()
    assert sum(r.poll_respondents for r in rows.values()) == len({r[:2] for r in bridge})
    assert sum(r.rating_respondents for r in rows.values()) == sum(r.question_text == Q for r in bridge)


def test_late_batch_with_a_lower_id_keeps_its_sessions(spark, golden):
    whole = trusted.refined_batches(Inputs(spark, golden))

    def batch(number):
        return trusted.Refined(*[
            frame.withColumn("batch_id", F.lit(number).cast("long"))
            for frame in (whole.events, whole.sessions, whole.registrants, whole.polls)
        ])

    later = trusted.TrustedModel(batch(7))
    versions = {d: later.versions(d) for d in trusted.DIMENSIONS}
    late = trusted.TrustedModel(batch(3), trusted.Stored(versions, versions, {}))
    titles = {r.session_title for r in later.session_dim.collect()}
    assert titles and {r.session_title for r in late.session_rows.collect()} == titles
