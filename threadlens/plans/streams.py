"""Streaming jobs over the feed tables of a tables folder.

Each job streams its feed table from the folder, keeps its checkpoint and
outputs below a work folder (a fresh one under the session's scratch root
by default; pass the same ``work_dir`` again to resume), and returns the
table its sink holds after processing everything available.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from threadlens.session import new_run_dir
from threadlens.sources import schemas, tables
from threadlens.streaming import jobs
from threadlens.streaming.common import table_stream


def _work(spark: SparkSession, work_dir: str | None, name: str) -> str:
    return work_dir.rstrip("/") if work_dir else new_run_dir(spark, name)


def stream_feed_dedup(
    spark: SparkSession, tables_dir: str, work_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Drop verbatim duplicate comment landings before anything downstream sees them."""
    out = _work(spark, work_dir, "stream_feed_dedup")
    stream = table_stream(spark, tables_dir, "comment_feed", schemas.COMMENT_FEED, max_files_per_trigger)
    jobs.dedup_feed(stream, f"{out}/clean", f"{out}/checkpoint")
    return spark.read.schema(schemas.COMMENT_FEED).parquet(f"{out}/clean")


def stream_comment_counts(
    spark: SparkSession, tables_dir: str, work_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Live count of distinct comments per post as comment fetches stream in."""
    out = _work(spark, work_dir, "stream_comment_counts")
    stream = table_stream(spark, tables_dir, "comment_feed", schemas.COMMENT_FEED, max_files_per_trigger)
    jobs.count_comments(stream, f"{out}/changes", f"{out}/checkpoint")
    return jobs.comment_counts_table(spark, f"{out}/changes")


def stream_post_state_upsert(
    spark: SparkSession, tables_dir: str, work_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Upsert the latest state of every post as post fetches stream in."""
    out = _work(spark, work_dir, "stream_post_state_upsert")
    stream = table_stream(spark, tables_dir, "post_feed", schemas.POST_FEED, max_files_per_trigger)
    jobs.upsert_post_state(stream, f"{out}/changes", f"{out}/checkpoint")
    return jobs.post_state_table(spark, f"{out}/changes")


def stream_hourly_sentiment(
    spark: SparkSession, tables_dir: str, work_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Comments per creation hour and their average lexicon score, from a comment stream."""
    out = _work(spark, work_dir, "stream_hourly_sentiment")
    stream = table_stream(spark, tables_dir, "comment_feed", schemas.COMMENT_FEED, max_files_per_trigger)
    jobs.score_comments_stream(stream, tables.sentiment_lexicon(spark, tables_dir), f"{out}/changes", f"{out}/checkpoint")
    return jobs.hourly_sentiment_table(spark, f"{out}/changes")


def stream_vote_surges(
    spark: SparkSession, tables_dir: str, work_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Every surge of upvotes, reported while post fetches stream in."""
    out = _work(spark, work_dir, "stream_vote_surges")
    stream = table_stream(spark, tables_dir, "post_feed", schemas.POST_FEED, max_files_per_trigger)
    jobs.watch_vote_surges(stream, f"{out}/changes", f"{out}/checkpoint")
    return jobs.vote_surges_table(spark, f"{out}/changes")
