"""Accounts that keep commenting at the same time on the same posts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threadlens.operators.feed_state import latest_comments
from threadlens.sources.lake import stored

WITHIN_SECONDS = 60
MIN_MEETINGS = 3
CROWD = 100


def synchronised_commenters(
    comment_feed: DataFrame, within: int = WITHIN_SECONDS, min_meetings: int = MIN_MEETINGS, crowd: int = CROWD
) -> DataFrame:
    """Pairs of authors with comments at most ``within`` seconds apart on at least ``min_meetings`` posts.

    A post's comments are dealt into buckets of ``within`` seconds, and each is compared
    with those of its own and the next bucket.  So a post with very many comments is
    spread over many tasks, and only comments that are near in time are paired.

    Shared posts are counted post by post, by pairing the found authors who are on it.
    Posts with more than ``crowd`` of them would give too many pairs; there, each found
    pair is looked up instead.
    """
    comments = latest_comments(comment_feed, ["submission_id", "author", "created_utc"]).select(
        "submission_id", F.col("author.name").alias("author"), "created_utc"
    )
    comments = stored(comments.where("author IS NOT NULL AND submission_id IS NOT NULL").distinct(), "comment_times")
    timed = comments.withColumn("bucket", F.floor(F.col("created_utc") / within))
    earlier = timed.select(
        "submission_id", F.col("author").alias("x"), F.col("created_utc").alias("at"), F.explode(F.array("bucket", F.col("bucket") + 1)).alias("bucket")
    )
    later = timed.select("submission_id", F.col("author").alias("y"), F.col("created_utc").alias("then"), "bucket")
    near = (F.col("x") != F.col("y")) & (F.col("then") >= F.col("at")) & (F.col("then") - F.col("at") <= within)
    met = earlier.join(later, ["submission_id", "bucket"]).where(near)
    met = met.select(F.least("x", "y").alias("author_a"), F.greatest("x", "y").alias("author_b"), "submission_id").distinct()
    pairs = met.groupBy("author_a", "author_b").agg(F.count("*").alias("n_meetings")).where(F.col("n_meetings") >= min_meetings)
    pairs = stored(pairs, "author_meetings")

    # Only posts of the paired authors matter from here; ``present`` is how many of these authors are on a post.
    paired = pairs.select(F.explode(F.array("author_a", "author_b")).alias("author")).distinct()
    posts = comments.select("author", "submission_id").distinct().join(paired, "author", "left_semi")
    posts = stored(posts.withColumn("present", F.count("*").over(Window.partitionBy("submission_id"))), "shared_posts")
    few, crowded = posts.where(F.col("present") <= crowd), posts.where(F.col("present") > crowd)
    of_a, of_b = (few.select("submission_id", F.col("author").alias(name)) for name in ("author_a", "author_b"))
    together = of_a.join(of_b, "submission_id").where("author_a < author_b").select("author_a", "author_b")
    crowded = crowded.select("author", "submission_id")
    shared = together.unionAll(_both_on(pairs, crowded)).groupBy("author_a", "author_b").agg(F.count("*").alias("n_shared_posts"))
    found = pairs.join(shared, ["author_a", "author_b"])
    return found.withColumn("meeting_share", F.col("n_meetings") / F.col("n_shared_posts"))


def _both_on(pairs: DataFrame, posts: DataFrame) -> DataFrame:
    """Each pair once for every one of ``posts`` (author, submission_id) that both authors are on.

    Looks up the posts of the less active of the two, then whether the other was there too.
    """
    active = posts.groupBy("author").agg(F.count("*").alias("posts"))
    sized = pairs.join(active.toDF("author_a", "of_a"), "author_a").join(active.toDF("author_b", "of_b"), "author_b")
    a_first = F.col("of_a") <= F.col("of_b")
    sized = sized.select(
        "author_a", "author_b",
        F.when(a_first, F.col("author_a")).otherwise(F.col("author_b")).alias("author"),
        F.when(a_first, F.col("author_b")).otherwise(F.col("author_a")).alias("other"),
    )
    both = sized.join(posts, "author").join(posts.toDF("other", "submission_id"), ["other", "submission_id"])
    return both.select("author_a", "author_b")
