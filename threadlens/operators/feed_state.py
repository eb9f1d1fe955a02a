"""Current state of feed objects from their repeated fetches, and fetch audits.

A feed lands one row per fetch of a post or comment, so the same id appears
many times, with growing votes, sometimes days late, sometimes verbatim
twice.  These transforms reduce fetches to per-object state and compare the
fetches with each other.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threadlens.functions.keys import row_digest
from threadlens.functions.time import epoch_to_timestamp, utc_day
from threadlens.operators.latest import latest_by, latest_fetch


def community_of(subreddit: Column) -> Column:
    """Communities compare case-insensitively; the feed sometimes upper-cases them."""
    return F.lower(subreddit)


def _narrow(feed: DataFrame, columns: Sequence[str] | None) -> DataFrame:
    """The feed restricted to ``columns`` plus id, fetched_at and ups, in the
    feed's column order.  Reducing a narrow frame keeps the scan narrow: the
    latest-fetch struct carries only these columns, so Parquet reads only
    them.  Ties on (fetched_at, ups) are broken by the kept columns in
    column order, so the kept values are the same as from the full row
    whenever the dropped columns do not decide the tie."""
    if columns is None:
        return feed
    keep = {"id", "fetched_at", "ups", *columns}
    return feed.select(*[c for c in feed.columns if c in keep])


def latest_posts(post_feed: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Each post at its latest fetch (greatest fetched_at, then ups), with ``community``.

    ``columns`` lists the feed columns the caller needs (all when None).
    """
    narrow = _narrow(post_feed, None if columns is None else ["subreddit", *columns])
    return latest_fetch(narrow).withColumn("community", community_of(F.col("subreddit")))


def latest_comments(comment_feed: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Each comment at its latest fetch (greatest fetched_at, then ups).

    ``columns`` lists the feed columns the caller needs (all when None).
    """
    return latest_fetch(_narrow(comment_feed, columns))


def post_communities(post_feed: DataFrame) -> DataFrame:
    """(submission_id, community) of every post, from its latest fetch."""
    return latest_posts(post_feed, ["subreddit"]).select(F.col("id").alias("submission_id"), "community")


def vote_trajectory(post_feed: DataFrame) -> DataFrame:
    """How each post's upvotes moved between its first and last fetch."""
    per_fetch = post_feed.groupBy("id", "fetched_at").agg(F.max("ups").alias("ups"))
    agg = per_fetch.groupBy("id").agg(
        F.count(F.lit(1)).alias("n_fetches"),
        F.min(F.struct("fetched_at", "ups")).alias("first"),
        F.max(F.struct("fetched_at", "ups")).alias("last"),
    )
    seconds = F.unix_micros(F.col("last.fetched_at")) - F.unix_micros(F.col("first.fetched_at"))
    return agg.select(
        "id",
        F.col("n_fetches").cast("long").alias("n_fetches"),
        F.col("first.fetched_at").alias("first_fetched_at"),
        F.col("last.fetched_at").alias("last_fetched_at"),
        F.col("first.ups").alias("first_ups"),
        F.col("last.ups").alias("last_ups"),
        (F.col("last.ups") - F.col("first.ups")).alias("ups_gain"),
        (seconds / F.lit(3_600_000_000.0)).alias("hours_observed"),
    )


def comment_ids_per_post(comment_feed: DataFrame) -> DataFrame:
    """(submission_id, id) pairs: each comment id under every post any fetch named."""
    return comment_feed.select("submission_id", "id").distinct()


def comment_count_drift(post_feed: DataFrame, comment_feed: DataFrame) -> DataFrame:
    """The forum's reported comment count against the comments actually landed."""
    fetches = post_feed.select("id", "fetched_at", "num_comments")
    posts = latest_by(fetches, ["id"], ["fetched_at", "num_comments"])
    landed = comment_ids_per_post(comment_feed).groupBy("submission_id").agg(F.count(F.lit(1)).alias("landed"))
    joined = posts.join(landed, posts["id"] == landed["submission_id"], "left")
    n = F.coalesce(F.col("landed"), F.lit(0)).cast("long")
    return joined.select(
        "id", F.col("num_comments").alias("reported"), n.alias("landed"), (F.col("num_comments") - n).alias("drift")
    )


def engagement_with_replies(post_feed: DataFrame, comment_feed: DataFrame) -> DataFrame:
    """Per post: top-level and all comment counts from the feed, and upvotes per comment."""
    posts = latest_posts(post_feed, []).select(F.col("id").alias("submission_id"), F.col("ups").alias("upvotes"))
    top_level = latest_comments(comment_feed, ["parent_comment_id"]).select(
        "id", F.col("parent_comment_id").isNull().alias("top")
    )
    pairs = comment_ids_per_post(comment_feed).join(top_level, "id")
    counts = pairs.groupBy("submission_id").agg(
        F.count(F.lit(1)).alias("all_comments"), F.count_if(F.col("top")).alias("top_level_comments")
    )
    joined = posts.join(counts, "submission_id", "left")
    all_n = F.coalesce(F.col("all_comments"), F.lit(0)).cast("long")
    return joined.select(
        "submission_id",
        "upvotes",
        F.coalesce(F.col("top_level_comments"), F.lit(0)).cast("long").alias("top_level_comments"),
        all_n.alias("all_comments"),
        F.try_divide(F.col("upvotes").cast("double"), all_n.cast("double")).alias("upvote_comment_ratio"),
    )


def duplicate_landings(post_feed: DataFrame, comment_feed: DataFrame) -> DataFrame:
    """Verbatim duplicate rows per feed and UTC landing day."""

    def per_day(feed: DataFrame, name: str) -> DataFrame:
        # Rows are compared by digest, so bodies never travel through the shuffle.
        digests = feed.select(utc_day(F.col("fetched_at")).alias("day"), row_digest(*[F.col(c) for c in feed.columns]).alias("d"))
        distinct_rows = digests.groupBy("day", "d").agg(F.count(F.lit(1)).alias("n"))
        return distinct_rows.groupBy("day").agg(
            F.sum("n").cast("long").alias("n_rows"), F.count(F.lit(1)).cast("long").alias("n_distinct")
        ).select(
            F.lit(name).alias("feed"),
            "day",
            "n_rows",
            "n_distinct",
            (F.col("n_rows") - F.col("n_distinct")).alias("n_duplicates"),
        )

    return per_day(post_feed, "post_feed").unionByName(per_day(comment_feed, "comment_feed"))


def visible_at(feed: DataFrame, as_of: dt.datetime | None) -> DataFrame:
    """Feed rows landed no later than ``as_of`` (all rows when it is None)."""
    if as_of is None:
        return feed
    return feed.where(F.col("fetched_at") <= F.lit(as_of))


def newest_posts(post_feed: DataFrame, as_of: dt.datetime | None = None, cap: int = 100) -> DataFrame:
    """Each community's ``cap`` newest posts as of a time (ties: smaller id first).

    ``row_number() <= cap`` lets Spark insert a partial group limit before the
    shuffle, so even the largest community sends at most ``cap`` rows per task.
    """
    posts = latest_posts(visible_at(post_feed, as_of), ["created_utc"])
    w = Window.partitionBy("community").orderBy(F.col("created_utc").desc(), F.col("id").asc())
    ranked = posts.select(
        "community",
        F.col("id").alias("submission_id"),
        epoch_to_timestamp(F.col("created_utc")).alias("submission_created_time"),
        F.row_number().over(w).alias("rank"),
    )
    return ranked.where(F.col("rank") <= cap).select(
        "community", "submission_id", "submission_created_time", F.col("rank").cast("int")
    )
