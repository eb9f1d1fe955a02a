"""Jobs run with explicit parameters instead of the data-derived defaults."""

import datetime as dt

from tests.oracle import check
from threadlens.plans import feeds, runs, warehouse

UTC = dt.timezone.utc
LATEST_POSTS = """SELECT * FROM post_feed WHERE fetched_at <= TIMESTAMPTZ '{as_of}'
QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC NULLS LAST, ups DESC NULLS LAST, subreddit DESC NULLS LAST,
    author DESC NULLS LAST, title DESC NULLS LAST, selftext DESC NULLS LAST, downs DESC NULLS LAST, created_utc DESC NULLS LAST,
    url DESC NULLS LAST, num_comments DESC NULLS LAST) = 1"""


def test_retention_cutoff_example():
    as_of = dt.datetime(2026, 3, 31, 12, 0, tzinfo=UTC)
    assert warehouse.retention_cutoff(as_of) == "20260130"


def test_retained_runs_with_as_of(spark, sf_dir):
    got = warehouse.retained_runs(spark, sf_dir, as_of="2026-03-31T12:00:00+00:00")
    check(got, sf_dir, "SELECT * FROM raw_submissions WHERE run_id > '20260130'")


def test_newest_posts_as_of_and_cap(spark, odd_dir):
    as_of = "2026-03-01 00:00:00+00"
    got = feeds.newest_posts(spark, odd_dir, as_of="2026-03-01T00:00:00+00:00", cap=5)
    sql = f"""WITH p AS ({LATEST_POSTS.format(as_of=as_of)})
    SELECT lower(subreddit), id, to_timestamp(created_utc), CAST(rank AS INTEGER) FROM (
        SELECT *, row_number() OVER (PARTITION BY lower(subreddit) ORDER BY created_utc DESC, id) AS rank FROM p)
    WHERE rank <= 5"""
    check(got, odd_dir, sql)


def test_snapshot_for_a_named_community_and_time(spark, odd_dir, tmp_out):
    as_of = "2026-02-15 06:00:00+00"
    got = runs.fetch_run_snapshot(
        spark, odd_dir, community="DEFI_CORNER", as_of="2026-02-15T06:00:00+00:00", cap=20, num_days=10, lake_dir=tmp_out
    )
    sql = f"""WITH v AS ({LATEST_POSTS.format(as_of=as_of)}),
    top AS (SELECT * FROM v WHERE lower(subreddit) = 'defi_corner' ORDER BY created_utc DESC, id LIMIT 20)
    SELECT id, author.name, title, replace(selftext, ',', ''), ups, downs, to_timestamp(created_utc), url
    FROM top WHERE (epoch(TIMESTAMPTZ '{as_of}') - created_utc) / 86400.0 <= 10"""
    check(got, odd_dir, sql)
    assert got.count() > 0
    stored = spark.read.options(header="true").csv(f"{tmp_out}/submissions")
    assert [r[0] for r in stored.select("community").distinct().collect()] == ["defi_corner"]


def test_late_comments_with_three_days(spark, odd_dir):
    from threadlens.plans import activity

    got = activity.late_comments(spark, odd_dir, days=3)
    sql = """WITH p AS (SELECT * FROM post_feed QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, ups DESC) = 1),
    c AS (SELECT * FROM comment_feed QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, ups DESC) = 1)
    SELECT p.id, count(*), count(*) FILTER (WHERE c.created_utc - p.created_utc > 3 * 86400),
           max(c.created_utc - p.created_utc) / 86400.0
    FROM c JOIN p ON c.submission_id = p.id GROUP BY p.id
    HAVING count(*) FILTER (WHERE c.created_utc - p.created_utc > 3 * 86400) > 0"""
    check(got, odd_dir, sql)


def test_score_a_named_run(spark, sf_dir, tmp_out):
    from pyspark.sql import functions as F

    from threadlens.oracle import reference_sql
    from threadlens.sources import tables

    raw = tables.raw_submissions(spark, sf_dir).where(F.col("community") == "validator_ops")
    run_id = sorted(r[0] for r in raw.select("run_id").distinct().collect())[0]
    sql = reference_sql("score_run_sentiments").replace(
        "WITH comm AS (SELECT community AS c FROM raw_submissions GROUP BY 1 ORDER BY count(DISTINCT submission_id) DESC, 1 LIMIT 1),\n"
        "run AS (SELECT comm.c, (SELECT max(run_id) FROM raw_submissions WHERE community = comm.c) AS r FROM comm),",
        f"WITH run AS (SELECT 'validator_ops' AS c, '{run_id}' AS r),",
    )
    assert "validator_ops" in sql
    got = runs.score_run_sentiments(spark, sf_dir, community="validator_ops", run_id=run_id, lake_dir=tmp_out)
    check(got, sf_dir, sql)
    assert got.count() > 0
