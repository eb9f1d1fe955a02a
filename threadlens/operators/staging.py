"""Staging views over the raw run tables.

Each view adds a surrogate key, cleans list-wrapped text and casts types.
One output row per raw row: staging never deduplicates (see
:func:`threadlens.operators.latest.latest_snapshot` for that).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadlens.functions.keys import decimal_key_text, surrogate_key, timestamp_key_text
from threadlens.functions.text import strip_list_chars

SCORE_DECIMAL = "decimal(38,9)"


def _build(raw: DataFrame, exprs: dict[str, Column], columns: Sequence[str] | None) -> DataFrame:
    names = [c for c in exprs if columns is None or c in columns]
    return raw.select(*[exprs[c].alias(c) for c in names])


# Raw columns each staged column is computed from.
SUBMISSION_SOURCES = {
    "post_id": ["submission_id", "submission_created_time"],
    "submission_id": ["submission_id"],
    "submission_author": ["submission_author"],
    "submission_title": ["submission_title"],
    "submission_text": ["submission_text"],
    "submission_upvotes": ["submission_upvotes"],
    "submission_downvotes": ["submission_downvotes"],
    "submission_created_time": ["submission_created_time"],
    "submission_url": ["submission_url"],
}
COMMENT_SOURCES = {
    "reply_id": ["comment_id", "comment_created_time"],
    "submission_id": ["submission_id"],
    "comment_id": ["comment_id"],
    "comment_author": ["comment_author"],
    "comment_text": ["comment_text"],
    "comment_upvotes": ["comment_upvotes"],
    "comment_downvotes": ["comment_downvotes"],
    "comment_created_time": ["comment_created_time"],
    "comment_url": ["comment_url"],
}
SENTIMENT_SOURCES = {
    "sentiment_id": ["reddit_obj_id", "sentiment_score"],
    "reddit_obj_id": ["reddit_obj_id"],
    "reddit_obj_type": ["reddit_obj_type"],
    "sentiment_score": ["sentiment_score"],
    "sentiment_label": ["sentiment_label"],
    "positive_words": ["positive_words"],
    "negative_words": ["negative_words"],
}


def sources_of(sources: dict[str, list[str]], columns: Sequence[str] | None) -> list[str]:
    """Raw columns needed to stage ``columns`` (all staged columns when None)."""
    needed: list[str] = []
    for name, deps in sources.items():
        if columns is None or name in columns:
            needed += [d for d in deps if d not in needed]
    return needed


def stg_submissions(raw: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Staged posts; ``columns`` restricts the output (and what is read) to those columns."""
    created = F.col("submission_created_time").cast("timestamp")
    exprs = {
        "post_id": surrogate_key(F.col("submission_id"), timestamp_key_text(created)),
        "submission_id": F.col("submission_id"),
        "submission_author": F.col("submission_author"),
        "submission_title": F.col("submission_title"),
        "submission_text": strip_list_chars(F.col("submission_text")),
        "submission_upvotes": F.col("submission_upvotes").cast("long"),
        "submission_downvotes": F.col("submission_downvotes").cast("long"),
        "submission_created_time": created,
        "submission_url": F.col("submission_url"),
    }
    return _build(raw, exprs, columns)


def stg_comments(raw: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Staged comments; ``columns`` restricts the output to those columns."""
    created = F.col("comment_created_time").cast("timestamp")
    exprs = {
        "reply_id": surrogate_key(F.col("comment_id"), timestamp_key_text(created)),
        "submission_id": F.col("submission_id"),
        "comment_id": F.col("comment_id"),
        "comment_author": F.col("comment_author"),
        "comment_text": strip_list_chars(F.col("comment_text")),
        "comment_upvotes": F.col("comment_upvotes").cast("long"),
        "comment_downvotes": F.col("comment_downvotes").cast("long"),
        "comment_created_time": created,
        "comment_url": F.col("comment_url"),
    }
    return _build(raw, exprs, columns)


def stg_sentiments(raw: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Staged sentiment rows; ``columns`` restricts the output to those columns."""
    score = F.col("sentiment_score").cast(SCORE_DECIMAL)
    exprs = {
        "sentiment_id": surrogate_key(F.col("reddit_obj_id"), decimal_key_text(score)),
        "reddit_obj_id": F.col("reddit_obj_id"),
        "reddit_obj_type": F.col("reddit_obj_type"),
        "sentiment_score": score,
        "sentiment_label": F.col("sentiment_label"),
        "positive_words": strip_list_chars(F.col("positive_words")),
        "negative_words": strip_list_chars(F.col("negative_words")),
    }
    return _build(raw, exprs, columns)


STAGING = {
    "stg_submissions": (stg_submissions, "post_id"),
    "stg_comments": (stg_comments, "reply_id"),
    "stg_sentiments": (stg_sentiments, "sentiment_id"),
}


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Expose a staging frame as a session view under its model name."""
    df.createOrReplaceTempView(name)
    return df
