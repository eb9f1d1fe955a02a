"""Activity analytics compared with their reference SQL."""

import pytest

from tests.oracle import check
from threadlens.oracle import reference_sql
from threadlens.plans import activity

JOBS = {
    "community_daily_activity": activity.community_daily_activity,
    "rolling_7d_activity": activity.rolling_7d_activity,
    "hourly_activity_pattern": activity.hourly_activity_pattern,
    "author_activity": activity.author_activity,
    "first_response_time": activity.first_response_time,
    "comment_age_profile": activity.comment_age_profile,
    "late_comments": activity.late_comments,
    "deleted_content_share": activity.deleted_content_share,
    "link_domain_share": activity.link_domain_share,
    "top_posts_per_community_day": activity.top_posts_per_community_day,
    "weekly_top_posters": activity.weekly_top_posters,
    "community_author_overlap": activity.community_author_overlap,
    "author_cohort_retention": activity.author_cohort_retention,
    "author_sessions": activity.author_sessions,
    "repeated_comment_bodies": activity.repeated_comment_bodies,
}


@pytest.mark.parametrize("name", sorted(JOBS))
def test_matches_reference_sql(spark, sf_dir, name):
    check(JOBS[name](spark, sf_dir), sf_dir, reference_sql(name))


@pytest.mark.parametrize("name", sorted(JOBS))
def test_odd_tables(spark, odd_dir, name):
    check(JOBS[name](spark, odd_dir), odd_dir, reference_sql(name))


def test_sessions_cross_hour_buckets(spark):
    from pyspark.sql import Row

    from threadlens.operators.activity import author_sessions

    t0 = 1_767_225_600  # 2026-01-01 00:00:00 UTC
    # Made-up fetches: one comment per id, gaps chosen around the 1800 s rule and hour edges.
    times = {
        "a": [t0 + 3590, t0 + 3610, t0 + 3610, t0 + 3610 + 1800, t0 + 3 * 3600 + 10, t0 + 7 * 3600, t0 + 7 * 3600 + 1801],
        "b": [t0 + 100],
    }
    rows = []
    for author, ts in times.items():
        for i, t in enumerate(ts):
            rows.append(
                Row(id=f"{author}{i}", submission_id="p", parent_comment_id=None, author=Row(name=author), body="x",
                    ups=1, downs=0, created_utc=float(t), fetched_at=None)
            )
    from threadlens.sources.schemas import COMMENT_FEED

    feed = spark.createDataFrame(rows, COMMENT_FEED)
    got = sorted((r["author"], r["session_start"].timestamp(), r["session_end"].timestamp(), r["n_comments"])
                 for r in author_sessions(feed).collect())
    assert got == [
        ("a", t0 + 3590, t0 + 3610 + 1800, 4),
        ("a", t0 + 3 * 3600 + 10, t0 + 3 * 3600 + 10, 1),
        ("a", t0 + 7 * 3600, t0 + 7 * 3600, 1),
        ("a", t0 + 7 * 3600 + 1801, t0 + 7 * 3600 + 1801, 1),
        ("b", t0 + 100, t0 + 100, 1),
    ]
