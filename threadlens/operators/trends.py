"""What communities start to talk about, and days on which their mood breaks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threadlens.functions.time import epoch_to_timestamp, iso_week_monday, utc_day
from threadlens.operators.feed_state import latest_comments, post_communities
from threadlens.operators.sentiment import tokens
from threadlens.operators.sentiment_reports import scored_comments


def mood_shift_alerts(
    post_feed: DataFrame,
    comment_feed: DataFrame,
    lexicon: DataFrame,
    window_days: int = 28,
    min_days: int = 14,
    threshold: float = 3.0,
) -> DataFrame:
    """Each community's daily mood against the days with comments in the ``window_days`` before.

    Every earlier day weighs the same, however many comments it has.  Without
    ``min_days`` such days, or if all of them are equal, there is no deviation
    and no alert.
    """
    day = utc_day(epoch_to_timestamp(F.col("created_utc"))).alias("day")
    # Reduce per (post, day) before meeting the post communities.
    per_post = scored_comments(comment_feed, lexicon).groupBy("submission_id", day).agg(
        F.count(F.lit(1)).alias("n"), F.sum("sentiment_score").alias("total")
    )
    days = (
        per_post.join(post_communities(post_feed), "submission_id")
        .groupBy("community", "day")
        .agg(F.sum("n").alias("n_comments"), (F.sum("total") / F.sum("n")).alias("avg_score"))
    )
    before = Window.partitionBy("community").orderBy(F.unix_date("day")).rangeBetween(-window_days, -1)
    # Means of equal scores may differ in their last bits, hence the rounding.
    rounded = F.round("avg_score", 12)
    spread = F.when(F.min(rounded).over(before) < F.max(rounded).over(before), F.stddev_samp("avg_score").over(before))
    measured = days.select(
        "*",
        F.count("avg_score").over(before).cast("int").alias("baseline_days"),
        F.avg("avg_score").over(before).alias("baseline_score"),
        spread.alias("spread"),
    )
    deviation = F.when(
        F.col("baseline_days") >= min_days, (F.col("avg_score") - F.col("baseline_score")) / F.col("spread")
    )
    return measured.select(
        "community", "day", "n_comments", "avg_score", "baseline_days", "baseline_score", deviation.alias("deviation")
    ).withColumn("alert", F.coalesce(F.abs("deviation") >= threshold, F.lit(False)))


def trending_terms(post_feed: DataFrame, comment_feed: DataFrame, lexicon: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` terms of each (community, week) whose share of comments grew most since the week before.

    Weeks that follow a week without comments are left out.  Gains are compared
    as whole numbers: with n of t comments now and m of s before, n*s - m*t.
    """
    week = iso_week_monday(epoch_to_timestamp(F.col("created_utc"))).alias("week")
    texts = latest_comments(comment_feed, ["submission_id", "created_utc", "body"]).select(
        F.col("id").alias("comment_id"), F.array_distinct(tokens(F.col("body"))).alias("terms")
    )
    comments = scored_comments(comment_feed, lexicon).select("comment_id", "submission_id", week, "sentiment_score")
    # Communities are looked up before texts are split, and by narrow rows: texts stay where their comments are.
    known = comments.join(post_communities(post_feed).where("community IS NOT NULL"), "submission_id").drop("submission_id")
    # A NULL element in front stands for the comment itself, so one pass counts comments and terms.
    marked = known.join(texts, "comment_id").select(
        "community", "week", "sentiment_score", F.explode(F.concat(F.array(F.lit(None).cast("string")), "terms")).alias("term")
    )
    counts = marked.groupBy("community", "week", "term").agg(
        F.count(F.lit(1)).alias("n"), F.sum("sentiment_score").alias("score")
    )
    by_term = Window.partitionBy("community", "term").orderBy("week")
    followed = F.lag("week").over(by_term) == F.date_sub("week", 7)
    counts = counts.withColumn("before", F.when(followed, F.lag("n").over(by_term)))
    # The first row of a community's week, that of the NULL term, has the comments of both weeks.
    in_week = Window.partitionBy("community", "week").orderBy(F.col("term").asc_nulls_first())
    counts = counts.select(
        "*", F.first("n").over(in_week).alias("total"), F.first("before").over(in_week).alias("total_before")
    )
    whole = lambda c: F.col(c).cast("decimal(19,0)")
    terms = counts.where("term IS NOT NULL AND total_before IS NOT NULL").fillna(0, ["before"])
    terms = terms.withColumn("growth", whole("n") * whole("total_before") - whole("before") * whole("total"))
    best = Window.partitionBy("community", "week").orderBy(F.col("growth").desc(), F.col("term").asc())
    ranked = terms.where(F.col("growth") > 0).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    share, share_before = F.col("n") / F.col("total"), F.col("before") / F.col("total_before")
    return ranked.select(
        "community",
        "week",
        F.col("rank").cast("int").alias("rank"),
        "term",
        F.col("n").alias("n_comments"),
        share.alias("share"),
        share_before.alias("prev_share"),
        (share - share_before).alias("gain"),
        (F.col("score") / F.col("n")).alias("avg_score"),
    )
