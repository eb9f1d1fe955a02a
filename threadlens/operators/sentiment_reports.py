"""Sentiment jobs built on the lexicon scorer: per-comment scores, phrases,
leading words, agreement with the upstream scorer and weekly trends."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threadlens.functions.labels import NEGATIVE, POSITIVE
from threadlens.functions.text import unwrap_list_text
from threadlens.functions.time import epoch_to_timestamp, iso_week_monday
from threadlens.operators.feed_state import latest_comments, post_communities
from threadlens.operators.latest import latest_by
from threadlens.operators.sentiment import phrases, score_texts


def comment_texts(comment_feed: DataFrame) -> DataFrame:
    """(comment_id, body) of every comment's latest fetch."""
    return latest_comments(comment_feed, ["body"]).select(F.col("id").alias("comment_id"), "body")


def text_sentiment_scores(comment_feed: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Score, label and positive and negative words of every comment's latest body."""
    return score_texts(comment_texts(comment_feed), ["comment_id"], "body", lexicon)


def sentiment_assessments(comment_feed: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Every sentiment-bearing phrase of every comment, with head and polarity."""
    return phrases(comment_texts(comment_feed), ["comment_id"], "body", lexicon)


def top_sentiment_words(comment_feed: DataFrame, lexicon: DataFrame, k: int = 20) -> DataFrame:
    """Words that most often lead positive and negative phrases, by comments using them."""
    found = phrases(comment_texts(comment_feed), ["comment_id"], "body", lexicon)
    signed = found.where(F.col("polarity") != 0).select(
        "comment_id",
        F.when(F.col("polarity") > 0, F.lit("positive")).otherwise(F.lit("negative")).alias("polarity"),
        F.col("head").alias("word"),
    )
    counts = signed.distinct().groupBy("polarity", "word").agg(F.count(F.lit(1)).cast("long").alias("n_texts"))
    w = Window.partitionBy("polarity").orderBy(F.col("n_texts").desc(), F.col("word").asc())
    ranked = counts.select("polarity", "word", "n_texts", F.row_number().over(w).alias("rank"))
    return ranked.where(F.col("rank") <= k).select("polarity", "word", "n_texts", F.col("rank").cast("int"))


def latest_run_texts(raw_submissions: DataFrame, raw_comments: DataFrame) -> DataFrame:
    """(reddit_obj_type, reddit_obj_id, text) of each object's newest run, unwrapped."""
    posts = latest_by(raw_submissions.select("run_id", "submission_id", "submission_text"), ["submission_id"], ["run_id"])
    comments = latest_by(raw_comments.select("run_id", "comment_id", "comment_text"), ["comment_id"], ["run_id"])
    return posts.select(
        F.lit("submission").alias("reddit_obj_type"),
        F.col("submission_id").alias("reddit_obj_id"),
        unwrap_list_text(F.col("submission_text")).alias("text"),
    ).unionByName(
        comments.select(
            F.lit("comment").alias("reddit_obj_type"),
            F.col("comment_id").alias("reddit_obj_id"),
            unwrap_list_text(F.col("comment_text")).alias("text"),
        )
    )


def scorer_agreement(
    raw_submissions: DataFrame, raw_comments: DataFrame, raw_sentiments: DataFrame, lexicon: DataFrame
) -> DataFrame:
    """Upstream labels against lexicon labels for the same objects."""
    upstream = latest_by(
        raw_sentiments.select("run_id", "reddit_obj_type", "reddit_obj_id", "sentiment_label"),
        ["reddit_obj_type", "reddit_obj_id"],
        ["run_id"],
    ).select("reddit_obj_type", "reddit_obj_id", F.col("sentiment_label").alias("upstream_label"))
    keys = ["reddit_obj_type", "reddit_obj_id"]
    scored = score_texts(latest_run_texts(raw_submissions, raw_comments), keys, "text", lexicon).select(
        *keys, F.col("sentiment_label").alias("lexicon_label")
    )
    return (
        upstream.join(scored, keys)
        .groupBy("reddit_obj_type", "upstream_label", "lexicon_label")
        .agg(F.count(F.lit(1)).cast("long").alias("n"))
    )


def scored_comments(comment_feed: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Every comment's latest fetch (comment_id, submission_id, created_utc) with its lexicon score."""
    keys = ["comment_id", "submission_id", "created_utc"]
    comments = latest_comments(comment_feed, ["submission_id", "created_utc", "body"]).withColumnRenamed("id", "comment_id")
    # All columns ride along as keys, so the scores need no join back to their comments.
    return score_texts(comments.select(*keys, "body"), keys, "body", lexicon)


def sentiment_by_community_week(post_feed: DataFrame, comment_feed: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Weekly comment sentiment per community from the lexicon scores."""
    scored = scored_comments(comment_feed, lexicon)
    week = iso_week_monday(epoch_to_timestamp(F.col("created_utc"))).alias("week")
    # Reduce per (post, week) before meeting the post communities.
    per_post = (
        scored.groupBy("submission_id", week)
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum("sentiment_score").alias("total"),
            F.count_if(F.col("sentiment_label") == POSITIVE).alias("n_pos"),
            F.count_if(F.col("sentiment_label") == NEGATIVE).alias("n_neg"),
        )
    )
    rows = per_post.join(post_communities(post_feed), "submission_id")
    agg = rows.groupBy("community", "week").agg(
        F.sum("n").alias("n"), F.sum("total").alias("total"), F.sum("n_pos").alias("n_pos"), F.sum("n_neg").alias("n_neg")
    )
    return agg.select(
        "community",
        "week",
        F.col("n").cast("long").alias("n_comments"),
        (F.col("total") / F.col("n")).alias("avg_score"),
        (F.col("n_pos") / F.col("n")).alias("positive_share"),
        (F.col("n_neg") / F.col("n")).alias("negative_share"),
    )


def score_run_texts(raw_submissions: DataFrame, raw_comments: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Sentiment rows for every post and comment body of the given run rows.

    Texts are distinct ids (doubled loads count once) with the list wrapper
    removed; only bodies are scored, never titles.
    """
    posts = raw_submissions.select(
        F.lit("submission").alias("reddit_obj_type"),
        F.col("submission_id").alias("reddit_obj_id"),
        unwrap_list_text(F.col("submission_text")).alias("text"),
    )
    comments = raw_comments.select(
        F.lit("comment").alias("reddit_obj_type"),
        F.col("comment_id").alias("reddit_obj_id"),
        unwrap_list_text(F.col("comment_text")).alias("text"),
    )
    keys = ["reddit_obj_type", "reddit_obj_id"]
    texts = latest_by(posts.unionByName(comments), keys, ["text"])
    scored = score_texts(texts, keys, "text", lexicon)
    return scored.select(
        "reddit_obj_id", "reddit_obj_type", "sentiment_score", "sentiment_label", "positive_words", "negative_words"
    )

