"""Reply-tree jobs over the comment feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from threadlens.operators import threads
from threadlens.sources import tables


def reply_tree_depth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every comment's depth in its reply tree and its top-level ancestor."""
    return threads.reply_tree_depth(tables.comment_feed(spark, tables_dir))


def thread_shape(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size, breadth, depth and participants of each discussion thread."""
    return threads.thread_shape(tables.comment_feed(spark, tables_dir))


def author_reply_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Who replies to whom among comment authors."""
    return threads.author_reply_edges(tables.comment_feed(spark, tables_dir))
