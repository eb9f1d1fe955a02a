"""The three fact tables: posts and comments with their sentiment, and engagement.

All three are left joins from the staged objects, so an object without a
match keeps its row.  With ``dedupe`` (the default) each raw table is first
reduced to the newest run per object key, giving one fact row per object;
without it the plain join multiplicity of repeated runs is kept.

Plan shape: the sentiment rows are filtered to one object type *before* the
join (above it, the filter would drop unscored objects), and deduplicated on
the bare object id, so the deduplication shuffle of both join sides is hash
partitioned on the join key and the join itself adds no shuffle.  Builders
take the fact columns a caller needs and read only the raw columns those
depend on, so a report on votes never scans post or comment text.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadlens.operators.latest import latest_by
from threadlens.operators.staging import (
    COMMENT_SOURCES,
    SENTIMENT_SOURCES,
    SUBMISSION_SOURCES,
    sources_of,
    stg_comments,
    stg_sentiments,
    stg_submissions,
)

FACT_SUBMISSION_COLUMNS = [
    "post_id",
    "submission_id",
    "submission_author",
    "submission_title",
    "submission_text",
    "sentiment_score",
    "sentiment_label",
    "positive_words",
    "negative_words",
    "submission_upvotes",
    "submission_downvotes",
    "submission_created_time",
    "submission_url",
]

FACT_COMMENT_COLUMNS = [
    "reply_id",
    "comment_id",
    "submission_id",
    "comment_author",
    "comment_text",
    "sentiment_score",
    "sentiment_label",
    "positive_words",
    "negative_words",
    "comment_upvotes",
    "comment_downvotes",
    "comment_created_time",
    "comment_url",
]

FACT_ENGAGEMENT_COLUMNS = [
    "post_id",
    "submission_id",
    "submission_author",
    "submission_title",
    "submission_upvotes",
    "submission_downvotes",
    "num_comments",
    "upvote_comment_ratio",
    "submission_created_time",
]

SENTIMENT_COLUMNS = ["sentiment_score", "sentiment_label", "positive_words", "negative_words"]


def _staged(
    raw: DataFrame, key: str, stage, sources: dict[str, list[str]], columns: Sequence[str], dedupe: bool
) -> DataFrame:
    """Stage only ``columns``, reading only the raw columns they need.

    Rows equal in (key, run_id) are copies, so pruning columns before the
    newest-run reduction never changes which row wins.
    """
    needed = sources_of(sources, columns)
    rows = raw.select(*dict.fromkeys([key, *needed, "run_id"]))
    if dedupe:
        rows = latest_by(rows, [key], ["run_id"])
    return stage(rows, columns)


def sentiments_of_type(
    raw_sentiments: DataFrame, kind: str, dedupe: bool, columns: Sequence[str] = SENTIMENT_COLUMNS
) -> DataFrame:
    """Staged sentiment rows of one object type, newest run per object with dedupe."""
    rows = raw_sentiments.where(F.col("reddit_obj_type") == F.lit(kind))
    wanted = ["reddit_obj_id", *[c for c in SENTIMENT_COLUMNS if c in columns]]
    return _staged(rows, "reddit_obj_id", stg_sentiments, SENTIMENT_SOURCES, wanted, dedupe)


def _fact(
    objects: DataFrame,
    object_key: str,
    raw_sentiments: DataFrame,
    kind: str,
    dedupe: bool,
    order: list[str],
    columns: Sequence[str] | None,
) -> DataFrame:
    wanted = [c for c in order if columns is None or c in columns]
    sent_cols = [c for c in SENTIMENT_COLUMNS if c in wanted]
    if not sent_cols:
        return objects.select(*wanted)
    sent = sentiments_of_type(raw_sentiments, kind, dedupe, sent_cols)
    joined = objects.join(sent, objects[object_key] == sent["reddit_obj_id"], "left")
    return joined.select(*wanted)


def fact_submission(
    raw_submissions: DataFrame, raw_sentiments: DataFrame, dedupe: bool = True, columns: Sequence[str] | None = None
) -> DataFrame:
    """Posts left-joined to their post sentiment; ``columns`` picks a subset of the fact's columns."""
    wanted = [c for c in FACT_SUBMISSION_COLUMNS if columns is None or c in columns]
    post_cols = [c for c in wanted if c not in SENTIMENT_COLUMNS]
    posts = _staged(
        raw_submissions, "submission_id", stg_submissions, SUBMISSION_SOURCES, ["submission_id", *post_cols], dedupe
    )
    return _fact(posts, "submission_id", raw_sentiments, "submission", dedupe, FACT_SUBMISSION_COLUMNS, wanted)


def fact_comment(
    raw_comments: DataFrame, raw_sentiments: DataFrame, dedupe: bool = True, columns: Sequence[str] | None = None
) -> DataFrame:
    """Comments left-joined to their comment sentiment; ``columns`` picks a subset of the fact's columns."""
    wanted = [c for c in FACT_COMMENT_COLUMNS if columns is None or c in columns]
    comment_cols = [c for c in wanted if c not in SENTIMENT_COLUMNS]
    comments = _staged(
        raw_comments, "comment_id", stg_comments, COMMENT_SOURCES, ["comment_id", *comment_cols], dedupe
    )
    return _fact(comments, "comment_id", raw_sentiments, "comment", dedupe, FACT_COMMENT_COLUMNS, wanted)


def comments_per_post(staged_comments: DataFrame) -> DataFrame:
    """Staged comment rows per post (rows, not distinct ids)."""
    return staged_comments.groupBy("submission_id").agg(F.count(F.lit(1)).alias("num_comments"))


def engagement(staged_posts: DataFrame, staged_comments: DataFrame) -> DataFrame:
    """Posts with their comment row count and upvotes per comment."""
    counts = comments_per_post(staged_comments)
    joined = staged_posts.join(counts, "submission_id", "left")
    n = F.coalesce(F.col("num_comments"), F.lit(0)).cast("long")
    return joined.select(
        "post_id",
        "submission_id",
        "submission_author",
        "submission_title",
        "submission_upvotes",
        "submission_downvotes",
        n.alias("num_comments"),
        F.try_divide(F.col("submission_upvotes").cast("double"), n.cast("double")).alias("upvote_comment_ratio"),
        "submission_created_time",
    )


def fact_engagement(raw_submissions: DataFrame, raw_comments: DataFrame, dedupe: bool = True) -> DataFrame:
    """Each post with its comment row count; reads no post or comment text."""
    post_cols = [c for c in FACT_ENGAGEMENT_COLUMNS if c not in ("num_comments", "upvote_comment_ratio")]
    posts = _staged(raw_submissions, "submission_id", stg_submissions, SUBMISSION_SOURCES, post_cols, dedupe)
    comments = _staged(raw_comments, "comment_id", stg_comments, COMMENT_SOURCES, ["submission_id"], dedupe)
    return engagement(posts, comments)
