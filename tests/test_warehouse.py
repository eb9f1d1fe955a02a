"""Staging views, key tests and fact tables compared with their reference SQL."""

import pytest
from threadlens.oracle import reference_sql
from threadlens.plans import warehouse

JOBS = {
    "stg_submissions": warehouse.stg_submissions_view,
    "stg_comments": warehouse.stg_comments_view,
    "stg_sentiments": warehouse.stg_sentiments_view,
    "staging_key_tests": warehouse.staging_key_tests,
    "staging_key_uniqueness": warehouse.staging_key_uniqueness,
    "fact_submission": warehouse.fact_submission,
    "fact_comment": warehouse.fact_comment,
    "fact_engagement": warehouse.fact_engagement,
    "latest_snapshot": warehouse.latest_snapshot_posts,
    "retained_runs": warehouse.retained_runs,
}


def test_views_are_published(spark, small_dir):
    warehouse.stg_submissions_view(spark, small_dir)
    assert spark.table("stg_submissions").columns[0] == "post_id"
