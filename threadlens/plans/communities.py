"""Jobs on how people of the forum relate: influence, circles, coordination, audiences."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from threadlens.operators import activity, audience, author_graph, coordination, lifetimes, triads
from threadlens.operators import shared_audiences as sets
from threadlens.session import ensure_utc, new_run_dir
from threadlens.sources import lake, tables

AUDIENCE_DAYS = (7, 28)


def author_influence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Authors whom other influential authors answer."""
    answers = author_graph.author_answers(tables.post_feed(spark, tables_dir), tables.comment_feed(spark, tables_dir))
    return author_graph.author_influence(answers)


def author_circles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Circles of authors who mostly answer one another."""
    answers = author_graph.author_answers(tables.post_feed(spark, tables_dir), tables.comment_feed(spark, tables_dir))
    return author_graph.author_circles(answers)


def author_triads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many triads of mutual acquaintance each author belongs to."""
    answers = author_graph.author_answers(tables.post_feed(spark, tables_dir), tables.comment_feed(spark, tables_dir))
    return triads.author_triads(answers)


def synchronised_commenters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of accounts that keep commenting within a minute of each other."""
    return coordination.synchronised_commenters(tables.comment_feed(spark, tables_dir))


def thread_lifetimes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many discussions of each community are still alive at each age."""
    return lifetimes.thread_lifetimes(tables.post_feed(spark, tables_dir), tables.comment_feed(spark, tables_dir))


def audience_by_range(spark: SparkSession, tables_dir: str, summaries_dir: str | None = None) -> DataFrame:
    """Comments and estimated authors of the 7 and 28 days up to every day.

    Stores one summary per community and day below ``summaries_dir`` (a fresh folder by
    default); the result, like that of any other range, follows from them alone.
    """
    ensure_utc(spark)
    path = summaries_dir or new_run_dir(spark, "daily_audience")
    daily = audience.daily_audience(tables.post_feed(spark, tables_dir), tables.comment_feed(spark, tables_dir))
    lake.write_parquet(daily, path)
    summaries = spark.read.schema(daily.schema).parquet(path)
    found = audience.audience_of_ranges(summaries, audience.trailing_ranges(summaries, AUDIENCE_DAYS))
    return found.select("community", "last_day", "days", "n_comments", "approx_authors")


def shared_audiences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sets of three or more communities that the same authors are active in."""
    memberships = activity.author_communities(tables.post_feed(spark, tables_dir), tables.comment_feed(spark, tables_dir))
    return sets.shared_audiences(memberships)
