"""Feed state and fetch audits compared with their reference SQL."""

import pytest

from tests.oracle import check
from threadlens.oracle import reference_sql
from threadlens.plans import feeds

JOBS = {
    "post_state_latest": feeds.post_state_latest,
    "comment_state_latest": feeds.comment_state_latest,
    "vote_trajectory": feeds.vote_trajectory,
    "comment_count_drift": feeds.comment_count_drift,
    "engagement_with_replies": feeds.engagement_with_replies,
    "duplicate_landings": feeds.duplicate_landings,
    "newest_posts": feeds.newest_posts,
}


@pytest.mark.parametrize("name", sorted(JOBS))
def test_matches_reference_sql(spark, sf_dir, name):
    check(JOBS[name](spark, sf_dir), sf_dir, reference_sql(name))


@pytest.mark.parametrize("name", sorted(JOBS))
def test_odd_tables(spark, odd_dir, name):
    check(JOBS[name](spark, odd_dir), odd_dir, reference_sql(name))


@pytest.mark.parametrize("name", ["post_state_latest", "comment_state_latest"])
def test_merging_known_fetches_again_changes_nothing(spark, odd_dir, tmp_out, name):
    for _ in range(2):
        check(JOBS[name](spark, odd_dir, state_dir=f"{tmp_out}/state"), odd_dir, reference_sql(name))


def test_compacted_comment_state_reads_the_same(spark, odd_dir, tmp_out):
    from tests.oracle import rows_of_spark
    from threadlens.streaming import jobs

    folder = f"{tmp_out}/comment_state"
    before = sorted(rows_of_spark(feeds.comment_state_latest(spark, odd_dir, state_dir=folder)), key=str)
    assert jobs.compact_comment_state(spark, folder) == 0
    assert sorted(rows_of_spark(jobs.comment_state_table(spark, folder)), key=str) == before


def test_state_tables_hold_one_row_per_id_however_often_they_are_updated(spark, odd_dir, tmp_out):
    from threadlens.streaming import jobs
    from threadlens.streaming.common import read_current

    for _ in range(3):
        posts = feeds.post_state_latest(spark, odd_dir, state_dir=f"{tmp_out}/posts")
    stored = read_current(spark, f"{tmp_out}/posts", jobs.POST_STATE)
    assert stored.count() == stored.select("id").distinct().count() == posts.count()
    check(posts, odd_dir, reference_sql("post_state_latest"))


def test_known_fetches_leave_nothing_on_disk(spark, odd_dir, tmp_out):
    import glob

    def rows_on_disk():
        files = glob.glob(f"{tmp_out}/state*/*/*.parquet")
        return sum(spark.read.parquet(f).count() for f in files)

    for _ in range(3):
        comments = feeds.comment_state_latest(spark, odd_dir, state_dir=f"{tmp_out}/state")
        assert rows_on_disk() == comments.count()


def test_state_merged_run_by_run_equals_that_of_the_whole_feed(spark, odd_dir, tmp_out):
    from pyspark.sql import functions as F

    from threadlens.sources import tables
    from threadlens.streaming import jobs

    fetches = tables.post_feed(spark, odd_dir)
    # Fetches arrive out of order, as by late landings.
    for part in (2, 0, 3, 1, 3):
        jobs.merge_post_state(spark, fetches.where(F.pmod(F.xxhash64("fetched_at"), F.lit(4)) == part), f"{tmp_out}/state")
    check(jobs.post_state_table(spark, f"{tmp_out}/state"), odd_dir, reference_sql("post_state_latest"))
