"""Readers for the forum tables.

A *tables folder* holds one Parquet dataset per table, named
``<table>.parquet`` (a file or a folder of part files).  Every reader passes
the fixed schema from :mod:`threadlens.sources.schemas`, so column pruning and
filter pushdown reach the Parquet scan and no job depends on inference.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from threadlens.session import ensure_utc
from threadlens.sources import schemas


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one forum table from a tables folder with its fixed schema."""
    ensure_utc(spark)
    schema = schemas.TABLES[name]
    return spark.read.schema(schema).parquet(table_path(tables_dir, name))


def post_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "post_feed")


def comment_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "comment_feed")


def raw_submissions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "raw_submissions")


def raw_comments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "raw_comments")


def raw_sentiments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "raw_sentiments")


def sentiment_lexicon(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "sentiment_lexicon")


def polarity_lexicon(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "polarity_lexicon")


def read_feed_json(spark: SparkSession, path: str, kind: str) -> DataFrame:
    """Read landed feed objects stored as JSON lines (``kind`` post or comment)."""
    ensure_utc(spark)
    schema = schemas.POST_FEED if kind == "post" else schemas.COMMENT_FEED
    return spark.read.schema(schema).json(path)
