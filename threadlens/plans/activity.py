"""Community and author activity jobs over the landed feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from threadlens.operators import activity
from threadlens.sources import tables


def _feeds(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return tables.post_feed(spark, tables_dir), tables.comment_feed(spark, tables_dir)


def community_daily_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts, comments and active authors per community and day."""
    return activity.daily_counts(*_feeds(spark, tables_dir))


def rolling_7d_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trailing seven-day post and comment counts, quiet days included."""
    return activity.rolling_7d_activity(*_feeds(spark, tables_dir))


def hourly_activity_pattern(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Comment counts by weekday and hour per community."""
    return activity.hourly_activity_pattern(*_feeds(spark, tables_dir))


def author_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each author's posting and commenting across communities."""
    return activity.author_activity(*_feeds(spark, tables_dir))


def first_response_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long each post waits for its first comment."""
    return activity.first_response_time(*_feeds(spark, tables_dir))


def comment_age_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How soon after a post its comments arrive, per community."""
    return activity.comment_age_profile(*_feeds(spark, tables_dir))


def late_comments(spark: SparkSession, tables_dir: str, days: int = 7) -> DataFrame:
    """Posts still drawing comments long after they were made."""
    return activity.late_comments(*_feeds(spark, tables_dir), days=days)


def deleted_content_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deleted or removed comment content per community and day."""
    return activity.deleted_content_share(*_feeds(spark, tables_dir))


def link_domain_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outside sites each community links to."""
    return activity.link_domain_share(tables.post_feed(spark, tables_dir))


def top_posts_per_community_day(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """Each community's most upvoted posts of each day."""
    return activity.top_posts_per_community_day(tables.post_feed(spark, tables_dir), k)


def weekly_top_posters(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The most active posting authors of each week."""
    return activity.weekly_top_posters(tables.post_feed(spark, tables_dir), k)


def community_author_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many authors two communities share."""
    return activity.community_author_overlap(*_feeds(spark, tables_dir))


def author_cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly cohorts of new authors and their later activity."""
    return activity.author_cohort_retention(*_feeds(spark, tables_dir))


def author_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Commenting sessions per author, split at half an hour of silence."""
    return activity.author_sessions(tables.comment_feed(spark, tables_dir))


def repeated_comment_bodies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same comment text posted again and again by several accounts."""
    return activity.repeated_comment_bodies(tables.comment_feed(spark, tables_dir))
