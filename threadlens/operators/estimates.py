"""Estimates for very large inputs: distinct counts, quantiles, heavy posts.

Distinct authors and upvote quantiles use Spark's mergeable sketches
(HyperLogLog++ and the Greenwald-Khanna summary behind
``percentile_approx``), which aggregate map-side with fixed-size state, so a
hot community or day costs no more memory than a quiet one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadlens.functions.time import epoch_to_timestamp, utc_day
from threadlens.operators.activity import comments_per_post_key
from threadlens.operators.feed_state import latest_posts

# Relative standard deviation asked of the distinct-count sketch.
DISTINCT_RSD = 0.01
# percentile_approx accuracy: rank error is at most 1 / accuracy of the count.
QUANTILE_ACCURACY = 10_000


def approx_distinct_authors_by_day(post_feed: DataFrame, comment_feed: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Exact comments and estimated distinct commenting authors per community and day."""
    per_post = comments_per_post_key(
        post_feed,
        comment_feed,
        ["author", "created_utc"],
        [utc_day(epoch_to_timestamp(F.col("created_utc"))).alias("day"), F.col("author.name").alias("author")],
        [F.count(F.lit(1)).alias("n")],
    )
    return per_post.groupBy("community", "day").agg(
        F.sum("n").cast("long").alias("n_comments"),
        F.approx_count_distinct("author", rsd).cast("long").alias("approx_authors"),
    )


def approx_upvote_quantiles(post_feed: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Median, 90th and 99th percentile of post upvotes per community."""
    posts = latest_posts(post_feed, [])
    q = F.percentile_approx("ups", [0.5, 0.9, 0.99], accuracy)
    agg = posts.groupBy("community").agg(F.count(F.lit(1)).cast("long").alias("n_posts"), q.alias("q"))
    return agg.select(
        "community",
        "n_posts",
        F.col("q")[0].cast("long").alias("p50"),
        F.col("q")[1].cast("long").alias("p90"),
        F.col("q")[2].cast("long").alias("p99"),
    )


def heavy_commented_posts(comment_feed: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Posts holding at least ``min_share`` of all comment feed rows.

    Counts are exact: a grouped count combines map-side, so the shuffle
    carries at most one row per post per task, and one scan gives both the
    per-post counts and (as a scalar subquery) the total.
    """
    counts = comment_feed.groupBy("submission_id").agg(F.count(F.lit(1)).cast("long").alias("approx_rows"))
    total = comment_feed.agg(F.count(F.lit(1))).scalar()
    return counts.where(F.col("approx_rows") >= F.lit(min_share) * total).select(
        "submission_id", "approx_rows", (F.col("approx_rows") / total).cast("double").alias("share")
    )
