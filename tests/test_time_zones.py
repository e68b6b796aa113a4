"""Results must not depend on the session time zone."""

import pytest

from pushboard.plans import message_jobs, people_jobs, publish_jobs
from tests.helpers import assert_same

CASES = [
    (publish_jobs.publish_table, publish_jobs.CONFORMED_PEOPLE_SQL),
    (people_jobs.encode_datetimes, people_jobs.ENCODE_DATETIMES_SQL),
    (message_jobs.hashtag_counts_hourly, message_jobs.HASHTAG_COUNTS_HOURLY_SQL),
    (message_jobs.author_daily_activity, message_jobs.AUTHOR_DAILY_ACTIVITY_SQL),
    (publish_jobs.publish_revenue_by_nation, publish_jobs.REVENUE_BY_NATION_SQL),
]


@pytest.fixture()
def far_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kathmandu")
    yield spark
    spark.conf.set("spark.sql.session.timeZone", before)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_same_result_in_another_session_zone(far_zone, sf_small, job, sql):
    assert_same(job(far_zone, sf_small), sql, sf_small)


def test_wall_clock_times_in_a_skipped_hour(spark):
    from pushboard.operators.events import status_rows
    from pushboard.operators.messages import publishing_lag

    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")  # clocks there skip from 2:00 to 3:00 on that day
    try:
        events = spark.sql("SELECT 1L AS user_id, TIMESTAMP_NTZ'2026-03-08 02:30:00.5' AS ts, 7L AS event_id, 'x' AS event_type")
        assert status_rows(events).selectExpr("string(last_seen)", "last_seen_us").first() == ("2026-03-08 02:30:00", 500_000)
        published = spark.sql("SELECT TIMESTAMP_NTZ'2026-03-08 01:59:50' AS received_at, TIMESTAMP_NTZ'2026-03-08 02:30:10' AS published_at")
        assert publishing_lag(published).selectExpr("string(minute)", "max_lag_s").first() == ("2026-03-08 02:30:00", 1820)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
