from podium.plans import landing
from podium.sources import landing as gate_ops
from tests.compare import assert_same


def test_probe_matches_sql(spark, small, odd):
    for root in (small, odd):
        assert_same(landing.landing_probe(spark, root), root, gate_ops.LANDING_PROBE_SQL)


def test_header_check_matches_sql(spark, small, odd):
    for root in (small, odd):
        assert_same(landing.header_check(spark, root), root, gate_ops.HEADER_CHECK_SQL)


def test_gate_matches_sql(spark, small, odd):
    for root in (small, odd):
        n = assert_same(landing.landing_gate(spark, root), root, gate_ops.LANDING_GATE_SQL)
        assert n > 0


def test_admitted_files_matches_sql(spark, small, odd):
    for root in (small, odd):
        assert_same(landing.admitted_files(spark, root), root, gate_ops.ADMITTED_FILES_SQL)


def test_header_rules(spark):
    rows = [
        ("a/event.csv", 1, "event", "event_name,start_date,end_date,addr_line_1,addr_line_2,city,state,zipcode,country,extra", 10),
        ("a/session.csv", 1, "session", "session_title,session_date,speakers,supporter,start_time,end_time,event_name,exact_start_time", 10),
        ("a/inperson_attendee.csv", 1, "inperson_attendee", "registration_no,first_name,last_name,email_address,job_role,state,session_title,", 10),
        ("a/virtual_attendee.csv", 1, "virtual_attendee", "REGISTRATION_NO,first_name,last_name,email_address,job_role,state,session_title,login_time,logout_time", 10),
        ("a/polling_questions.csv", 1, "polling_questions", None, 0),
    ]
    df = spark.createDataFrame(
        rows, "file_path string, batch_id bigint, feed string, header_line string, size_bytes bigint"
    ).selectExpr("*", "timestamp'2024-01-01 00:00:00' as modified_at")
    checks = {r.feed: r for r in gate_ops.header_check(df).collect()}
    assert checks["event"].valid_schema and checks["event"].missing_columns is None
    assert not checks["session"].valid_schema
    assert checks["session"].missing_columns == ["exact_end_time"]
    assert checks["inperson_attendee"].valid_schema
    assert not checks["virtual_attendee"].valid_schema
    assert checks["virtual_attendee"].missing_columns is None
    (g,) = gate_ops.gate(df).collect()
    assert not g.admitted
    assert g.missing_feeds == ["polling_questions"]
    assert g.invalid_feeds == ["session", "virtual_attendee"]
