"""Reports on the fact tables: who posts, what engages, how sentiment moves.

Rankings keep a full tie-break so results are deterministic.  Global top-k
uses ``orderBy().limit(k)``, which Spark runs as a per-task top-k followed by
a merge of at most k rows per task, never a global sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threadlens.functions.labels import NEGATIVE, POSITIVE
from threadlens.operators.latest import latest_by

ENGAGEMENT_METRICS = ("num_comments", "submission_upvotes", "upvote_comment_ratio")


def _rank_top(df: DataFrame, order: list, k: int) -> DataFrame:
    """Keep the first ``k`` rows by ``order`` and number them 1..k."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_posters(raw_submissions: DataFrame, k: int = 10) -> DataFrame:
    """Authors ranked by number of posts, each post counted once (newest run)."""
    posts = latest_by(raw_submissions.select("run_id", "submission_id", "submission_author"), ["submission_id"], ["run_id"])
    counts = (
        posts.where(F.col("submission_author").isNotNull())
        .groupBy("submission_author")
        .agg(F.count(F.lit(1)).cast("long").alias("num_posts"))
    )
    return _rank_top(counts, [F.col("num_posts").desc(), F.col("submission_author").asc()], k)


def top_engaged_posts(fact_engagement: DataFrame, metric: str = "num_comments", k: int = 10) -> DataFrame:
    """Posts ranked by an engagement metric (NULL last, ties by submission_id)."""
    if metric not in ENGAGEMENT_METRICS:
        raise ValueError(f"metric must be one of {ENGAGEMENT_METRICS}")
    rows = fact_engagement.select(
        "submission_id", "submission_title", "num_comments", "submission_upvotes", "upvote_comment_ratio"
    )
    return _rank_top(rows, [F.col(metric).desc_nulls_last(), F.col("submission_id").asc()], k)


def sentiment_over_time(fact_submission: DataFrame, fact_comment: DataFrame) -> DataFrame:
    """Average sentiment per UTC day for posts and for comments."""
    rows = fact_submission.select(
        F.to_date("submission_created_time").alias("day"), F.lit("submission").alias("kind"), "sentiment_score"
    ).unionByName(
        fact_comment.select(
            F.to_date("comment_created_time").alias("day"), F.lit("comment").alias("kind"), "sentiment_score"
        )
    )
    agg = rows.groupBy("day", "kind").agg(
        F.sum("sentiment_score").alias("total"),
        F.count("sentiment_score").cast("long").alias("n_scored"),
        F.count(F.lit(1)).cast("long").alias("n"),
    )
    return agg.select(
        "day",
        "kind",
        F.try_divide(F.col("total").cast("double"), F.col("n_scored").cast("double")).alias("avg_score"),
        "n_scored",
        "n",
    )


def upvotes_vs_comments(fact_engagement: DataFrame, k: int = 10) -> DataFrame:
    """Do the most upvoted posts draw the most comments?  One row: n, Pearson r,
    and the overlap of the top k by upvotes with the top k by comments."""
    e = fact_engagement.select("submission_id", "submission_upvotes", "num_comments")
    by_upvotes = e.orderBy(F.col("submission_upvotes").desc(), "submission_id").limit(k).select("submission_id")
    by_comments = e.orderBy(F.col("num_comments").desc(), "submission_id").limit(k).select("submission_id")
    overlap = by_upvotes.join(by_comments, "submission_id", "left_semi").agg(F.count(F.lit(1)))
    u = F.col("submission_upvotes").cast("double")
    n = F.col("num_comments").cast("double")
    return e.agg(
        F.count(F.lit(1)).cast("long").alias("n"),
        F.try_divide(F.covar_pop(u, n), F.stddev_pop(u) * F.stddev_pop(n)).alias("pearson_r"),
    ).select("n", "pearson_r", overlap.scalar().cast("long").alias("top_k_overlap"))


def _comment_scores_per_post(fact_comment: DataFrame) -> DataFrame:
    return fact_comment.groupBy("submission_id").agg(
        F.count("sentiment_score").cast("long").alias("n_scored_comments"),
        F.sum("sentiment_score").alias("total"),
        F.count("sentiment_label").cast("long").alias("n_labeled"),
        F.count_if(F.col("sentiment_label") == POSITIVE).alias("n_pos"),
        F.count_if(F.col("sentiment_label") == NEGATIVE).alias("n_neg"),
    )


def post_vs_comment_sentiment(fact_submission: DataFrame, fact_comment: DataFrame) -> DataFrame:
    """Each post's own score against the mean score of its comments."""
    per_post = _comment_scores_per_post(fact_comment)
    j = fact_submission.select("submission_id", F.col("sentiment_score").cast("double").alias("post_score")).join(
        per_post, "submission_id", "left"
    )
    n = F.coalesce(F.col("n_scored_comments"), F.lit(0)).cast("long")
    avg = F.try_divide(F.col("total").cast("double"), F.col("n_scored_comments").cast("double"))
    return j.select(
        "submission_id",
        "post_score",
        n.alias("n_scored_comments"),
        avg.alias("avg_comment_score"),
        (avg - F.col("post_score")).alias("gap"),
    )


def controversial_posts(
    fact_submission: DataFrame, fact_comment: DataFrame, min_labeled: int = 5, min_share: float = 0.3
) -> DataFrame:
    """Posts whose labeled comments split strongly between Positive and Negative."""
    per_post = _comment_scores_per_post(fact_comment).select(
        "submission_id",
        "n_labeled",
        F.try_divide("n_pos", "n_labeled").alias("positive_share"),
        F.try_divide("n_neg", "n_labeled").alias("negative_share"),
    )
    kept = per_post.where(
        (F.col("n_labeled") >= min_labeled)
        & (F.col("positive_share") >= min_share)
        & (F.col("negative_share") >= min_share)
    )
    return kept.join(fact_submission.select("submission_id", "submission_title"), "submission_id").select(
        "submission_id", "submission_title", "n_labeled", "positive_share", "negative_share"
    )


def upvotes_by_sentiment_label(fact_submission: DataFrame, fact_comment: DataFrame) -> DataFrame:
    """Average and top upvotes per sentiment label, for posts and for comments."""
    rows = fact_submission.select(
        F.lit("submission").alias("kind"), "sentiment_label", F.col("submission_upvotes").alias("upvotes")
    ).unionByName(
        fact_comment.select(F.lit("comment").alias("kind"), "sentiment_label", F.col("comment_upvotes").alias("upvotes"))
    )
    return rows.groupBy("kind", "sentiment_label").agg(
        F.count(F.lit(1)).cast("long").alias("n"),
        F.avg(F.col("upvotes").cast("double")).alias("avg_upvotes"),
        F.max("upvotes").alias("max_upvotes"),
    )


def author_sentiment_profile(fact_comment: DataFrame) -> DataFrame:
    """Per commenter: comments, scored comments, mean score and positive share."""
    rows = fact_comment.where(F.col("comment_author").isNotNull() & (F.col("comment_author") != ""))
    agg = rows.groupBy("comment_author").agg(
        F.count(F.lit(1)).cast("long").alias("n_comments"),
        F.count("sentiment_score").cast("long").alias("n_scored"),
        F.sum("sentiment_score").alias("total"),
        F.count_if(F.col("sentiment_label") == POSITIVE).alias("n_pos"),
    )
    return agg.select(
        "comment_author",
        "n_comments",
        "n_scored",
        F.try_divide(F.col("total").cast("double"), F.col("n_scored").cast("double")).alias("avg_score"),
        F.try_divide(F.col("n_pos").cast("double"), F.col("n_scored").cast("double")).alias("positive_share"),
    )


def sentiment_label_mix_by_community(raw_sentiments: DataFrame) -> DataFrame:
    """Upstream labels per community and text kind, newest run per object."""
    latest = latest_by(
        raw_sentiments.select("community", "run_id", "reddit_obj_type", "reddit_obj_id", "sentiment_label"),
        ["reddit_obj_type", "reddit_obj_id"],
        ["run_id"],
    )
    counts = latest.groupBy("community", "reddit_obj_type", "sentiment_label").agg(
        F.count(F.lit(1)).cast("long").alias("n")
    )
    w = Window.partitionBy("community", "reddit_obj_type")
    return counts.select(
        "community", "reddit_obj_type", "sentiment_label", "n", (F.col("n") / F.sum("n").over(w)).alias("share")
    )


def comment_sentiment_by_post_day(fact_comment: DataFrame) -> DataFrame:
    """How each thread's tone moves: per (post, UTC day) the comments, the
    scored comments and their mean score (NULL when none is scored)."""
    rows = fact_comment.select("submission_id", F.to_date("comment_created_time").alias("day"), "sentiment_score")
    agg = rows.groupBy("submission_id", "day").agg(
        F.count(F.lit(1)).cast("long").alias("n_comments"),
        F.count("sentiment_score").cast("long").alias("n_scored"),
        F.sum("sentiment_score").alias("total"),
    )
    return agg.select(
        "submission_id",
        "day",
        "n_comments",
        "n_scored",
        F.try_divide(F.col("total").cast("double"), F.col("n_scored").cast("double")).alias("avg_score"),
    )


def author_first_post_engagement(fact_engagement: DataFrame) -> DataFrame:
    """Engagement of each author's first post against their later posts.

    One aggregation per author (the first post is the least by creation
    time, then id), so a prolific author is reduced map-side like any
    other; later-post averages are the totals minus the first post.
    """
    posts = fact_engagement.where(F.col("submission_author").isNotNull())
    first = F.min(F.struct("submission_created_time", "submission_id", "submission_upvotes", "num_comments"))
    agg = posts.groupBy("submission_author").agg(
        F.count(F.lit(1)).cast("long").alias("n_posts"),
        first.alias("first"),
        F.sum("submission_upvotes").alias("upvotes"),
        F.sum("num_comments").alias("comments"),
    )
    later = (F.col("n_posts") - 1).cast("double")
    return agg.select(
        "submission_author",
        "n_posts",
        F.col("first.submission_id").alias("first_submission_id"),
        F.col("first.submission_upvotes").alias("first_upvotes"),
        F.col("first.num_comments").alias("first_num_comments"),
        F.try_divide((F.col("upvotes") - F.col("first.submission_upvotes")).cast("double"), later).alias(
            "later_avg_upvotes"
        ),
        F.try_divide((F.col("comments") - F.col("first.num_comments")).cast("double"), later).alias(
            "later_avg_num_comments"
        ),
    )
