"""Analytics jobs against DuckDB statements over the same tables."""

import re

import pytest

from podium.plans import attendance, capacity, feed_checks, polls, speakers
from podium.schemas import FEEDS
from tests.compare import assert_same

CASES = [
    (polls.repeat_answers, polls.REPEAT_ANSWERS_SQL),
    (polls.question_option_share, polls.QUESTION_OPTION_SHARE_SQL),
    (polls.session_rating_summary, polls.SESSION_RATING_SUMMARY_SQL),
    (polls.rating_rollup, polls.RATING_ROLLUP_SQL),
    (polls.late_answers, polls.LATE_ANSWERS_SQL),
    (polls.poll_session_orphans, polls.POLL_SESSION_ORPHANS_SQL),
    (polls.question_variants, polls.QUESTION_VARIANTS_SQL),
    (polls.poll_response_rate, polls.POLL_RESPONSE_RATE_SQL),
    (attendance.virtual_no_shows, attendance.VIRTUAL_NO_SHOWS_SQL),
    (attendance.monthly_attendance, attendance.MONTHLY_ATTENDANCE_SQL),
    (attendance.job_role_mix, attendance.JOB_ROLE_MIX_SQL),
    (attendance.top_sessions_per_event, attendance.TOP_SESSIONS_PER_EVENT_SQL),
    (attendance.virtual_watch_minutes, attendance.VIRTUAL_WATCH_MINUTES_SQL),
    (attendance.attendee_engagement, attendance.ATTENDEE_ENGAGEMENT_SQL),
    (attendance.registration_conflicts, attendance.REGISTRATION_CONFLICTS_SQL),
    (speakers.speaker_load, speakers.SPEAKER_LOAD_SQL),
    (speakers.speaker_double_booking, speakers.SPEAKER_DOUBLE_BOOKING_SQL),
    (speakers.speaker_rating_leaderboard, speakers.SPEAKER_RATING_LEADERBOARD_SQL),
    (capacity.session_capacity_alerts, capacity.SESSION_CAPACITY_ALERTS_SQL),
    (feed_checks.feed_row_counts, feed_checks.FEED_ROW_COUNTS_SQL),
    (feed_checks.duplicate_feed_rows, feed_checks.DUPLICATE_FEED_ROWS_SQL),
    (feed_checks.null_profile, feed_checks.NULL_PROFILE_SQL),
    (feed_checks.country_in_set_check, feed_checks.COUNTRY_IN_SET_CHECK_SQL),
    (feed_checks.session_key_check, feed_checks.SESSION_KEY_CHECK_SQL),
    (feed_checks.required_field_rejects, feed_checks.REQUIRED_FIELD_REJECTS_SQL),
    (feed_checks.parse_feed_dates, feed_checks.PARSE_FEED_DATES_SQL),
    (feed_checks.session_time_stamps, feed_checks.SESSION_TIME_STAMPS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, small, odd, job, sql):
    for root in (small, odd):
        assert_same(job(spark, root), root, sql)


@pytest.mark.parametrize("job,column,tables", [
    (polls.repeat_answers, "attendee_registration_no", 1), (feed_checks.duplicate_feed_rows, "", len(FEEDS)),
])
def test_repeated_rows_are_shuffled_once(spark, small, job, column, tables):
    plan = job(spark, small)._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall(rf"Exchange hashpartitioning\({column}", plan)) == tables
