"""A daily run's selections: the posts a run snapshots and their comments.

A run for community c at time as_of sees the feed rows landed by then, takes
the ``cap`` newest posts (ties: smaller id first), keeps those at most
``num_days`` old (inclusive; future times pass) and collects their comments
(top-level only unless ``include_replies``).  Bodies lose every comma, as
the snapshot format requires; titles and everything else are kept as is.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadlens.functions.text import strip_commas
from threadlens.functions.time import age_in_days, epoch_to_timestamp, run_id_of
from threadlens.operators.feed_state import latest_fetch, visible_at
from threadlens.operators.joins import bounded_broadcast


def select_run_posts(
    post_feed: DataFrame, community: str, as_of: dt.datetime, cap: int = 100, num_days: float = 15
) -> DataFrame:
    """The run's post snapshot rows (submissions schema)."""
    visible = visible_at(post_feed, as_of).where(F.lower(F.col("subreddit")) == F.lit(community.lower()))
    newest = latest_fetch(visible).orderBy(F.col("created_utc").desc(), F.col("id").asc()).limit(cap)
    kept = newest.where(age_in_days(F.col("created_utc"), as_of) <= F.lit(float(num_days)))
    return post_rows(kept)


def post_rows(posts: DataFrame, *others: str) -> DataFrame:
    """Feed posts as snapshot rows (submissions schema), followed by ``others``."""
    return posts.select(
        F.col("id").alias("submission_id"),
        F.col("author.name").alias("submission_author"),
        F.col("title").alias("submission_title"),
        strip_commas(F.col("selftext")).alias("submission_text"),
        F.col("ups").alias("submission_upvotes"),
        F.col("downs").alias("submission_downvotes"),
        epoch_to_timestamp(F.col("created_utc")).alias("submission_created_time"),
        F.col("url").alias("submission_url"),
        *others,
    )


def select_run_comments(
    comment_feed: DataFrame, run_posts: DataFrame, as_of: dt.datetime, include_replies: bool = False
) -> DataFrame:
    """The run's comment snapshot rows: comments of the selected posts.

    Comments are not filtered by age.  ``comment_url`` is the selected
    post's URL, as the snapshot format defines it.  The selected posts (at
    most ``cap``) are broadcast after a bounded count proves them small.
    """
    posts = bounded_broadcast(run_posts.select("submission_id", F.col("submission_url").alias("comment_url")))
    # Only comments that some fetch places under a selected post are reduced to
    # their latest fetch; that fetch then decides where the comment belongs.
    visible = visible_at(comment_feed, as_of)
    candidates = visible.join(posts, "submission_id", "left_semi").select("id").distinct()
    comments = latest_fetch(visible.join(candidates, "id", "left_semi"))
    if not include_replies:
        comments = comments.where(F.col("parent_comment_id").isNull())
    joined = comments.join(posts, "submission_id")
    return comment_rows(joined)


def comment_rows(comments: DataFrame, *others: str) -> DataFrame:
    """Feed comments with their ``comment_url`` as snapshot rows (comments schema), followed by ``others``."""
    return comments.select(
        "submission_id",
        F.col("id").alias("comment_id"),
        F.col("author.name").alias("comment_author"),
        strip_commas(F.col("body")).alias("comment_text"),
        F.col("ups").alias("comment_upvotes"),
        F.col("downs").alias("comment_downvotes"),
        epoch_to_timestamp(F.col("created_utc")).alias("comment_created_time"),
        "comment_url",
        *others,
    )


def tag_run(df: DataFrame, community: str, run_id: str) -> DataFrame:
    """Prefix snapshot rows with their community and run id (raw table layout)."""
    return df.select(F.lit(community).alias("community"), F.lit(run_id).alias("run_id"), *df.columns)


__all__ = ["select_run_posts", "select_run_comments", "tag_run", "run_id_of"]
