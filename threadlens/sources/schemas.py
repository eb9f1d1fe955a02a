"""Fixed schemas of every table the library reads or writes.

Readers always pass one of these, so ids such as ``0123`` and run ids such as
``20260102`` stay strings and no scan pays for schema inference.
"""

from __future__ import annotations

from pyspark.sql import types as T

AUTHOR = T.StructType([T.StructField("name", T.StringType())])

POST_FEED = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("subreddit", T.StringType()),
        T.StructField("author", AUTHOR),
        T.StructField("title", T.StringType()),
        T.StructField("selftext", T.StringType()),
        T.StructField("ups", T.LongType()),
        T.StructField("downs", T.LongType()),
        T.StructField("created_utc", T.DoubleType()),
        T.StructField("url", T.StringType()),
        T.StructField("num_comments", T.LongType()),
        T.StructField("fetched_at", T.TimestampType()),
    ]
)

COMMENT_FEED = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("submission_id", T.StringType()),
        T.StructField("parent_comment_id", T.StringType()),
        T.StructField("author", AUTHOR),
        T.StructField("body", T.StringType()),
        T.StructField("ups", T.LongType()),
        T.StructField("downs", T.LongType()),
        T.StructField("created_utc", T.DoubleType()),
        T.StructField("fetched_at", T.TimestampType()),
    ]
)

# Run snapshot files: the columns a run writes for its posts and comments.
SUBMISSIONS = T.StructType(
    [
        T.StructField("submission_id", T.StringType()),
        T.StructField("submission_author", T.StringType()),
        T.StructField("submission_title", T.StringType()),
        T.StructField("submission_text", T.StringType()),
        T.StructField("submission_upvotes", T.LongType()),
        T.StructField("submission_downvotes", T.LongType()),
        T.StructField("submission_created_time", T.TimestampType()),
        T.StructField("submission_url", T.StringType()),
    ]
)

COMMENTS = T.StructType(
    [
        T.StructField("submission_id", T.StringType()),
        T.StructField("comment_id", T.StringType()),
        T.StructField("comment_author", T.StringType()),
        T.StructField("comment_text", T.StringType()),
        T.StructField("comment_upvotes", T.LongType()),
        T.StructField("comment_downvotes", T.LongType()),
        T.StructField("comment_created_time", T.TimestampType()),
        T.StructField("comment_url", T.StringType()),
    ]
)

SENTIMENTS = T.StructType(
    [
        T.StructField("reddit_obj_id", T.StringType()),
        T.StructField("reddit_obj_type", T.StringType()),
        T.StructField("sentiment_score", T.DoubleType()),
        T.StructField("sentiment_label", T.StringType()),
        T.StructField("positive_words", T.StringType()),
        T.StructField("negative_words", T.StringType()),
    ]
)

RUN_KEYS = [
    T.StructField("community", T.StringType()),
    T.StructField("run_id", T.StringType()),
]

# Raw warehouse tables: a snapshot's columns tagged with community and run.
RAW_SUBMISSIONS = T.StructType(RUN_KEYS + SUBMISSIONS.fields)
RAW_COMMENTS = T.StructType(RUN_KEYS + COMMENTS.fields)
RAW_SENTIMENTS = T.StructType(RUN_KEYS + SENTIMENTS.fields)

SENTIMENT_LEXICON = T.StructType(
    [
        T.StructField("word", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("weight", T.IntegerType()),
    ]
)

POLARITY_LEXICON = T.StructType(
    [
        T.StructField("word", T.StringType()),
        T.StructField("polarity", T.IntegerType()),
        T.StructField("subjectivity", T.IntegerType()),
        T.StructField("intensity", T.IntegerType()),
        T.StructField("role", T.StringType()),
    ]
)

TABLES = {
    "post_feed": POST_FEED,
    "comment_feed": COMMENT_FEED,
    "raw_submissions": RAW_SUBMISSIONS,
    "raw_comments": RAW_COMMENTS,
    "raw_sentiments": RAW_SENTIMENTS,
    "sentiment_lexicon": SENTIMENT_LEXICON,
    "polarity_lexicon": POLARITY_LEXICON,
}

SNAPSHOT_SCHEMAS = {
    "submissions": SUBMISSIONS,
    "comments": COMMENTS,
    "sentiments": SENTIMENTS,
}

SCORE = T.DecimalType(38, 9)
_SENTIMENT_FACT_FIELDS = [
    T.StructField("sentiment_score", SCORE),
    T.StructField("sentiment_label", T.StringType()),
    T.StructField("positive_words", T.StringType()),
    T.StructField("negative_words", T.StringType()),
]

FACT_SUBMISSION = T.StructType(
    [T.StructField("post_id", T.StringType())]
    + SUBMISSIONS.fields[:4]
    + _SENTIMENT_FACT_FIELDS
    + SUBMISSIONS.fields[4:]
)

FACT_COMMENT = T.StructType(
    [T.StructField("reply_id", T.StringType()), COMMENTS["comment_id"], COMMENTS["submission_id"]]
    + COMMENTS.fields[2:4]
    + _SENTIMENT_FACT_FIELDS
    + COMMENTS.fields[4:]
)

FACT_ENGAGEMENT = T.StructType(
    [
        T.StructField("post_id", T.StringType()),
        *SUBMISSIONS.fields[:3],
        SUBMISSIONS["submission_upvotes"],
        SUBMISSIONS["submission_downvotes"],
        T.StructField("num_comments", T.LongType()),
        T.StructField("upvote_comment_ratio", T.DoubleType()),
        SUBMISSIONS["submission_created_time"],
    ]
)

DAY_PARTITION = T.StructField("created_date", T.DateType())

FACTS = {"fact_submission": FACT_SUBMISSION, "fact_comment": FACT_COMMENT, "fact_engagement": FACT_ENGAGEMENT}
