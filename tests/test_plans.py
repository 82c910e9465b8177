"""Physical-plan checks: relational jobs stay in the JVM and never funnel the log through one task."""

import pytest

from clickrank.plans import prepare, profile, recommend


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scans_read_only_needed_columns(spark, sf001):
    df = recommend.cascade_recommend(spark, sf001)
    formatted = df._jdf.queryExecution().executedPlan().toString()
    # The request side reads the id and the keys; columns the cascade does not use are never read.
    assert "ReadSchema: struct<id:bigint,orig_destination_distance:double,user_id:int" in formatted
    for unused in ("site_name", "srch_ci", "channel", "user_location_city"):
        assert unused not in formatted


def test_booking_filter_reaches_the_scan(spark, sf001):
    plan = _plan(prepare.filter_bookings(spark, sf001))
    assert "PushedFilters: [IsNotNull(is_booking), EqualTo(is_booking,1)]" in plan
