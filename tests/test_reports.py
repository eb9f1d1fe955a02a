"""Fact reports and estimates compared with their reference SQL or exact values."""

import math

import pytest

from tests.oracle import duck
from threadlens.oracle import reference_sql
from threadlens.plans import reports

JOBS = {
    "top_posters": reports.top_posters,
    "top_engaged_posts": reports.top_engaged_posts,
    "sentiment_over_time": reports.sentiment_over_time,
    "upvotes_vs_comments": reports.upvotes_vs_comments,
    "post_vs_comment_sentiment": reports.post_vs_comment_sentiment,
    "controversial_posts": reports.controversial_posts,
    "upvotes_by_sentiment_label": reports.upvotes_by_sentiment_label,
    "author_sentiment_profile": reports.author_sentiment_profile,
    "sentiment_label_mix_by_community": reports.sentiment_label_mix_by_community,
    "approx_heavy_commented_posts": reports.approx_heavy_commented_posts,
    "comment_sentiment_by_post_day": reports.comment_sentiment_by_post_day,
    "author_first_post_engagement": reports.author_first_post_engagement,
}


def _latest_posts_sql():
    return """SELECT * FROM post_feed QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, ups DESC) = 1"""


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_distinct_author_estimates_within_bounds(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    got = {(r[0], r[1]): (r[2], r[3]) for r in reports.approx_distinct_authors_by_day(spark, tables_dir).collect()}
    exact = duck(tables_dir).execute(
        f"""WITH p AS ({_latest_posts_sql()}),
        c AS (SELECT * FROM comment_feed QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, ups DESC) = 1)
        SELECT lower(p.subreddit), CAST(to_timestamp(c.created_utc) AS DATE), count(*), count(DISTINCT c.author.name)
        FROM c JOIN p ON c.submission_id = p.id GROUP BY ALL"""
    ).fetchall()
    assert len(got) == len(exact)
    for community, day, n, authors in exact:
        n_got, est = got[(community, day)]
        assert n_got == n
        assert abs(est - authors) <= (1 if authors < 20 else 0.05 * authors)


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_upvote_quantiles_within_rank_error(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    got = {r["community"]: r for r in reports.approx_upvote_quantiles(spark, tables_dir).collect()}
    rows = duck(tables_dir).execute(
        f"SELECT lower(subreddit), list(ups ORDER BY ups) FROM ({_latest_posts_sql()}) GROUP BY 1"
    ).fetchall()
    assert len(got) == len(rows)
    for community, ups in rows:
        n = len(ups)
        assert got[community]["n_posts"] == n
        for q, col in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            lo = min(max(math.ceil((q - 0.01) * n), 1), n)
            hi = min(max(math.ceil((q + 0.01) * n), 1), n)
            assert ups[lo - 1] <= got[community][col] <= ups[hi - 1]
