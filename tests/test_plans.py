"""Plan properties: no Python evaluation, narrow scans, pushed filters."""

import contextlib
import io

import pytest

from threadlens.operators import facts
from threadlens.plans import activity, quality, reports, sentiment
from threadlens.sources import tables

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas")


def plan_text(df):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


JOBS = {
    "text_sentiment_scores": sentiment.text_sentiment_scores,
    "scorer_agreement": sentiment.scorer_agreement,
    "author_sessions": activity.author_sessions,
    "community_daily_activity": activity.community_daily_activity,
    "sentiment_over_time": reports.sentiment_over_time,
    "doubled_run_loads": quality.doubled_run_loads,
    "approx_upvote_quantiles": reports.approx_upvote_quantiles,
}


@pytest.mark.parametrize("name", sorted(JOBS))
def test_no_python_in_plans(spark, small_dir, name):
    text = plan_text(JOBS[name](spark, small_dir))
    assert not any(node in text for node in PYTHON_NODES)


def test_engagement_reads_no_text_columns(spark, small_dir):
    df = facts.fact_engagement(tables.raw_submissions(spark, small_dir), tables.raw_comments(spark, small_dir))
    text = plan_text(df)
    assert "submission_text" not in text and "comment_text" not in text


def test_sentiment_type_filter_reaches_the_scan(spark, small_dir):
    df = facts.fact_comment(tables.raw_comments(spark, small_dir), tables.raw_sentiments(spark, small_dir))
    assert "EqualTo(reddit_obj_type,comment)" in plan_text(df)


def test_trending_terms_splits_each_text_once(spark, small_dir):
    # Two splits: one for the scores of the comments, one for their terms.
    assert plan_text(sentiment.trending_terms(spark, small_dir)).count(") Generate") == 2
