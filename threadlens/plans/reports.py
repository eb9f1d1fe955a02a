"""Reporting jobs on the fact tables and estimate jobs on the feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from threadlens.operators import estimates, reports
from threadlens.operators import facts as fact_ops
from threadlens.sources import tables


def _fact_submission(spark: SparkSession, tables_dir: str, columns: list[str]) -> DataFrame:
    """The post fact (with dedupe) restricted to the columns a report reads."""
    return fact_ops.fact_submission(
        tables.raw_submissions(spark, tables_dir), tables.raw_sentiments(spark, tables_dir), columns=columns
    )


def _fact_comment(spark: SparkSession, tables_dir: str, columns: list[str]) -> DataFrame:
    """The comment fact (with dedupe) restricted to the columns a report reads."""
    return fact_ops.fact_comment(
        tables.raw_comments(spark, tables_dir), tables.raw_sentiments(spark, tables_dir), columns=columns
    )


def _fact_engagement(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fact_ops.fact_engagement(tables.raw_submissions(spark, tables_dir), tables.raw_comments(spark, tables_dir))


def top_posters(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Authors ranked by how many posts they made."""
    return reports.top_posters(tables.raw_submissions(spark, tables_dir), k)


def top_engaged_posts(spark: SparkSession, tables_dir: str, metric: str = "num_comments", k: int = 10) -> DataFrame:
    """Posts ranked by comments, upvotes or upvotes per comment."""
    return reports.top_engaged_posts(_fact_engagement(spark, tables_dir), metric, k)


def sentiment_over_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily average sentiment of posts and of comments."""
    return reports.sentiment_over_time(
        _fact_submission(spark, tables_dir, ["submission_created_time", "sentiment_score"]),
        _fact_comment(spark, tables_dir, ["comment_created_time", "sentiment_score"]),
    )


def upvotes_vs_comments(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Whether the most upvoted posts are also the most commented."""
    return reports.upvotes_vs_comments(_fact_engagement(spark, tables_dir), k)


def post_vs_comment_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each post's sentiment against the average sentiment of its comments."""
    return reports.post_vs_comment_sentiment(
        _fact_submission(spark, tables_dir, ["submission_id", "sentiment_score"]),
        _fact_comment(spark, tables_dir, ["submission_id", "sentiment_score", "sentiment_label"]),
    )


def controversial_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts whose comments split strongly between positive and negative."""
    return reports.controversial_posts(
        _fact_submission(spark, tables_dir, ["submission_id", "submission_title"]),
        _fact_comment(spark, tables_dir, ["submission_id", "sentiment_score", "sentiment_label"]),
    )


def upvotes_by_sentiment_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average upvotes per sentiment label for posts and comments."""
    return reports.upvotes_by_sentiment_label(
        _fact_submission(spark, tables_dir, ["sentiment_label", "submission_upvotes"]),
        _fact_comment(spark, tables_dir, ["sentiment_label", "comment_upvotes"]),
    )


def author_sentiment_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each commenter's number of comments, mean score and positive share."""
    return reports.author_sentiment_profile(
        _fact_comment(spark, tables_dir, ["comment_author", "sentiment_score", "sentiment_label"])
    )


def sentiment_label_mix_by_community(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upstream sentiment labels per community and text kind."""
    return reports.sentiment_label_mix_by_community(tables.raw_sentiments(spark, tables_dir))


def approx_distinct_authors_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct commenting authors per community and day."""
    return estimates.approx_distinct_authors_by_day(tables.post_feed(spark, tables_dir), tables.comment_feed(spark, tables_dir))


def approx_upvote_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated median, 90th and 99th percentile of post upvotes per community."""
    return estimates.approx_upvote_quantiles(tables.post_feed(spark, tables_dir))


def approx_heavy_commented_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts holding at least 1% of all comment feed rows."""
    return estimates.heavy_commented_posts(tables.comment_feed(spark, tables_dir))


def comment_sentiment_by_post_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily comment sentiment of each thread, from the comment fact."""
    return reports.comment_sentiment_by_post_day(
        _fact_comment(spark, tables_dir, ["submission_id", "comment_created_time", "sentiment_score"])
    )


def author_first_post_engagement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each author's first post's engagement against the average of their later posts."""
    return reports.author_first_post_engagement(_fact_engagement(spark, tables_dir))
