"""Jobs over the landed feeds: object state, fetch audits and selections."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from threadlens.functions.time import as_utc
from threadlens.operators import feed_state
from threadlens.session import new_run_dir
from threadlens.sources import tables
from threadlens.streaming import jobs as state_jobs


def post_state_latest(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Merge every post fetch into the post state table keyed by id and return it.

    The table keeps, per id, the latest fetch (by fetched_at, ups,
    num_comments), the number of distinct fetch times and the first one; a
    stored row is replaced only by a later fetch, and merging fetches that
    are already in the table changes nothing.  ``state_dir`` is the table's
    folder (a fresh one by default).
    """
    state = state_dir.rstrip("/") if state_dir else new_run_dir(spark, "post_state")
    state_jobs.merge_post_state(spark, tables.post_feed(spark, tables_dir), state)
    return state_jobs.post_state_table(spark, state)


def comment_state_latest(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Merge every comment fetch into the comment state table keyed by id and return it.

    Latest fetch by (fetched_at, ups, body), number of distinct fetch times;
    re-merging known fetches changes nothing.
    """
    state = state_dir.rstrip("/") if state_dir else new_run_dir(spark, "comment_state")
    state_jobs.merge_comment_state(spark, tables.comment_feed(spark, tables_dir), state)
    return state_jobs.comment_state_table(spark, state)


def vote_trajectory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upvote growth of each post between its first and last fetch."""
    return feed_state.vote_trajectory(tables.post_feed(spark, tables_dir))


def comment_count_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reported comment counts against the comments actually landed."""
    return feed_state.comment_count_drift(tables.post_feed(spark, tables_dir), tables.comment_feed(spark, tables_dir))


def engagement_with_replies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top-level and all comment counts per post, from the feed, with upvotes per comment."""
    return feed_state.engagement_with_replies(
        tables.post_feed(spark, tables_dir), tables.comment_feed(spark, tables_dir)
    )


def duplicate_landings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verbatim duplicate landings per feed and landing day."""
    return feed_state.duplicate_landings(tables.post_feed(spark, tables_dir), tables.comment_feed(spark, tables_dir))


def newest_posts(
    spark: SparkSession, tables_dir: str, as_of: dt.datetime | str | None = None, cap: int = 100
) -> DataFrame:
    """Each community's newest posts as of a time (all landed fetches by default)."""
    return feed_state.newest_posts(
        tables.post_feed(spark, tables_dir), as_utc(as_of) if as_of is not None else None, cap
    )
