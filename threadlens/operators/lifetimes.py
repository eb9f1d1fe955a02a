"""How long discussions stay alive."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threadlens.functions.time import SECONDS_PER_DAY
from threadlens.operators.feed_state import latest_comments, latest_posts

QUIET_DAYS = 7


def thread_lifetimes(post_feed: DataFrame, comment_feed: DataFrame, quiet_days: float = QUIET_DAYS) -> DataFrame:
    """Survival curve of threads per community: ``community, age_days, n_threads, n_ended, survival``.

    A thread's age is the time from its post to its last comment, in whole days.
    It has ended when it was silent for more than ``quiet_days`` before the newest
    comment of all.  Other threads may go on: they count as alive up to their age and
    are left out after it, so young threads don't make discussions look short.
    Comments dated after their own fetch, and comments on unknown posts, are left out.
    """
    comments = latest_comments(comment_feed, ["submission_id", "created_utc"]).where("created_utc <= unix_micros(fetched_at) / 1e6D")
    last = comments.groupBy("submission_id").agg(F.max("created_utc").alias("last"))
    posts = latest_posts(post_feed, ["created_utc"]).select(F.col("id").alias("submission_id"), "community", "created_utc")
    threads = last.join(posts, "submission_id")
    newest = threads.agg(F.max("last")).scalar()
    age = F.greatest(F.floor((F.col("last") - F.col("created_utc")) / SECONDS_PER_DAY), F.lit(0)).cast("int")
    ended = newest - F.col("last") > quiet_days * SECONDS_PER_DAY
    ages = threads.groupBy("community", age.alias("age_days"))
    ages = ages.agg(F.count("*").alias("threads"), F.count_if(ended).alias("n_ended"))

    # From here on there is at most one row per community and day of age.
    days = ages.groupBy("community").agg(F.max("age_days").alias("oldest"))
    days = days.select("community", F.explode(F.sequence(F.lit(0), "oldest")).alias("age_days"))
    every = days.join(ages, ["community", "age_days"], "left").fillna(0, ["threads", "n_ended"])
    by_age = Window.partitionBy("community").orderBy("age_days")
    alive = F.sum("threads").over(by_age.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    every = every.withColumn("n_threads", alive)
    kept = F.product(1 - F.col("n_ended") / F.col("n_threads")).over(by_age.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return every.select("community", "age_days", "n_threads", "n_ended", kept.alias("survival"))
