"""Refined-layer jobs against DuckDB statements (row ids are checked apart)."""

from podium.plans import refined
from podium.sources.inputs import Inputs
from tests.compare import assert_same


def _distinct_ids(df, col):
    n = df.count()
    assert df.select(col).distinct().count() == n
    assert df.where(df[col].isNull()).count() == 0


def test_refined_event(spark, small, odd):
    for root in (small, odd):
        df = refined.refined_event(spark, root)
        _distinct_ids(df, "event_id")
        assert_same(df.drop("event_id"), root, refined.REFINED_EVENT_ROWS_SQL)


def test_refined_session(spark, small, odd):
    for root in (small, odd):
        df = refined.refined_session(spark, root)
        _distinct_ids(df, "session_id")
        assert_same(df.drop("session_id"), root, refined.REFINED_SESSION_ROWS_SQL)


def test_refined_registrant(spark, small, odd):
    for root in (small, odd):
        df = refined.refined_registrant(spark, root)
        _distinct_ids(df, "attendee_id")
        assert_same(df.drop("attendee_id"), root, refined.REFINED_REGISTRANT_ROWS_SQL)


def test_registrant_rejects(spark, small, odd):
    for root in (small, odd):
        assert_same(refined.registrant_rejects(spark, root), root, refined.REGISTRANT_REJECTS_SQL)


def test_accepted_plus_rejected_is_input(spark, odd):
    from podium.schemas import INPERSON, VIRTUAL
    from podium.sources.landing import admitted_feed

    inp = Inputs(spark, odd)
    total = admitted_feed(inp, INPERSON).count() + admitted_feed(inp, VIRTUAL).count()
    ok = refined.refined_registrant(spark, odd).count()
    bad = refined.registrant_rejects(spark, odd).count()
    assert ok + bad == total


def test_accepted_rows_list_no_reasons(spark, odd):
    plan = refined._registrants(Inputs(spark, odd))[0]._jdf.queryExecution().optimizedPlan().toString()
    assert "missing_required" not in plan


def test_refined_poll(spark, small, odd):
    for root in (small, odd):
        assert_same(refined.refined_poll(spark, root), root, refined.REFINED_POLL_SQL)


def test_assign_session_ids(spark, small, odd):
    for root in (small, odd):
        assert_same(refined.assign_session_ids(spark, root), root, refined.ASSIGN_SESSION_IDS_SQL)


def test_session_ids_do_not_depend_on_partitioning(spark, odd):
    a = refined.assign_session_ids(spark, odd)
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = refined.assign_session_ids(spark, odd)
        assert sorted(a.collect()) == sorted(b.collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
