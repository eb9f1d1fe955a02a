"""Streaming jobs: incremental raw loads, feed de-duplication and live state.

Jobs that maintain a table emit, per micro-batch, small *deltas* per output
key into an append-only changelog (one partition per batch id, replaced when
a batch is replayed).  The current table is the changelog folded per key by
an aggregation, as merge-on-read tables work: every delta carries what the
fold needs (counts of newly seen keys, maxima, a greatest-by struct), so the
fold is associative and arrival order does not matter.

Operator state is used only where a job must remember what it has seen,
and then only small keys: (post, comment) pairs for distinct counts, so a
megathread never becomes one hot state entry, and row digests for
de-duplication.  Rows with bodies never enter the state store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from threadlens.functions.keys import row_digest
from threadlens.functions.labels import NEGATIVE, POSITIVE
from threadlens.functions.time import epoch_to_timestamp
from threadlens.operators.feed_state import community_of
from threadlens.operators.sentiment import score_texts
from threadlens.operators.surges import RATE, SURGE, surges_by_post
from threadlens.sources import schemas
from threadlens.streaming.common import (
    compact,
    compact_when_due,
    read_changelog,
    read_current,
    run_available,
    use_rocksdb_state,
    write_batch,
)

ROW_KEY = "__tl_row_key"
SEEN = "__tl_seen"


def _batch_time(df: DataFrame) -> DataFrame:
    # The micro-batch's timestamp, recorded in the offset log and so the same
    # when a batch is replayed.  A key whose first and last sighting carry
    # the same batch time was first seen in this batch.
    return df.withColumn(SEEN, F.current_timestamp())


# Incremental raw loads --------------------------------------------------------


def ingest_landed_runs(
    spark: SparkSession,
    landing_dir: str,
    sink_dir: str,
    checkpoint_dir: str,
    schema: T.StructType = schemas.RAW_COMMENTS,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Append every newly landed run file to a table partitioned by community and run.

    The file source remembers which files it has read, and the file sink
    commits each batch atomically with the checkpoint, so each landed row
    reaches the sink exactly once across stops and restarts.  Landed runs
    must be immutable: a rewritten file would be read again.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(landing_dir).select(*schema.fieldNames())
    run_available(stream.writeStream.format("parquet").partitionBy("community", "run_id").option("path", sink_dir), checkpoint_dir)
    return spark.read.schema(schema).parquet(sink_dir).select(*schema.fieldNames())


# Verbatim de-duplication ------------------------------------------------------


def dedup_feed(stream: DataFrame, sink_dir: str, checkpoint_dir: str) -> None:
    """Append each distinct feed row once; later verbatim copies are dropped.

    The state holds a SHA-256 digest of each distinct row (its canonical
    JSON, so NULL equals NULL and structs compare whole) rather than the row
    itself, which keeps long bodies out of the state store.
    """
    use_rocksdb_state(stream.sparkSession)
    cols = stream.columns
    keyed = stream.withColumn(ROW_KEY, row_digest(*cols))
    distinct_rows = keyed.dropDuplicates([ROW_KEY]).select(*cols)
    run_available(distinct_rows.writeStream.format("parquet").option("path", sink_dir), checkpoint_dir)


# Distinct comments per post ---------------------------------------------------

COMMENT_COUNT_DELTA = T.StructType(
    [
        T.StructField("submission_id", T.StringType()),
        T.StructField("new_comments", T.LongType()),
        T.StructField("last_fetched_at", T.TimestampType()),
        T.StructField("batch_id", T.LongType()),
    ]
)


def count_comments(stream: DataFrame, changelog_dir: str, checkpoint_dir: str) -> None:
    """Maintain distinct comment ids and the latest fetch time per post."""
    use_rocksdb_state(stream.sparkSession)
    pairs = _batch_time(stream.select("submission_id", "id", "fetched_at")).groupBy("submission_id", "id").agg(
        F.max("fetched_at").alias("fetched_at"), F.min(SEEN).alias("first_seen"), F.max(SEEN).alias("last_seen")
    )

    def fold(batch: DataFrame, batch_id: int) -> None:
        delta = batch.groupBy("submission_id").agg(
            F.count_if(F.col("first_seen") == F.col("last_seen")).cast("long").alias("new_comments"),
            F.max("fetched_at").alias("last_fetched_at"),
        )
        write_batch(delta, changelog_dir, batch_id)

    run_available(pairs.writeStream.outputMode("update").foreachBatch(fold), checkpoint_dir)


def comment_counts_table(spark: SparkSession, changelog_dir: str) -> DataFrame:
    """Current (submission_id, n_comments, last_fetched_at) from the changelog."""
    deltas = read_current(spark, changelog_dir, COMMENT_COUNT_DELTA)
    return deltas.groupBy("submission_id").agg(
        F.sum("new_comments").cast("long").alias("n_comments"), F.max("last_fetched_at").alias("last_fetched_at")
    )


# Post and comment state -----------------------------------------------------------
#
# A state table holds one row per id: ``version``, the greatest fetch, and
# ``fetch_times``, the distinct times it was fetched.  A row is replaced only by
# a later fetch, and fetches that are already in the table change nothing.

POST_ORDER = ["ups", "num_comments", "subreddit", "author", "title", "selftext", "downs", "created_utc", "url"]
COMMENT_STATE_ORDER = ["ups", "body", "submission_id", "parent_comment_id", "author", "downs", "created_utc"]


def _state_schema(feed_schema: T.StructType, order: list[str]) -> T.StructType:
    return T.StructType(
        [
            T.StructField("id", T.StringType()),
            T.StructField("version", T.StructType([feed_schema[c] for c in ["fetched_at", *order]])),
            T.StructField("fetch_times", T.ArrayType(T.TimestampType())),
            T.StructField("batch_id", T.LongType()),
        ]
    )


POST_STATE = _state_schema(schemas.POST_FEED, POST_ORDER)
COMMENT_STATE = _state_schema(schemas.COMMENT_FEED, COMMENT_STATE_ORDER)


def _state_of(fetches: DataFrame, order: list[str]) -> DataFrame:
    return fetches.groupBy("id").agg(
        F.max(F.struct("fetched_at", *order)).alias("version"), F.collect_set("fetched_at").alias("fetch_times")
    )


def post_state_delta(fetches: DataFrame) -> DataFrame:
    """A batch of post fetches reduced to one state row per post."""
    return _state_of(fetches, POST_ORDER)


def comment_state_delta(fetches: DataFrame) -> DataFrame:
    """A batch of comment fetches reduced to one state row per comment."""
    return _state_of(fetches, COMMENT_STATE_ORDER)


def _fold_state(rows: DataFrame) -> DataFrame:
    return rows.groupBy("id").agg(
        F.max("version").alias("version"),
        F.array_distinct(F.flatten(F.collect_list("fetch_times"))).alias("fetch_times"),
    )


def _news(delta: DataFrame, stored: DataFrame) -> DataFrame:
    """What ``delta`` adds to the stored state: unseen fetch times, and versions later than the stored one."""
    held = stored.select(
        F.col("id").alias("held_id"), F.col("version").alias("held_version"), F.col("fetch_times").alias("held_times")
    )
    later = F.col("held_version").isNull() | (F.col("version") > F.col("held_version"))
    unseen = F.array_except("fetch_times", F.coalesce("held_times", F.array().cast("array<timestamp>")))
    return (
        delta.join(held, F.col("id").eqNullSafe(F.col("held_id")), "left")
        .select("id", F.when(later, F.col("version")).alias("version"), unseen.alias("fetch_times"))
        .where(F.col("version").isNotNull() | (F.size("fetch_times") > 0))
    )


def _merge_state(spark: SparkSession, delta: DataFrame, changelog_dir: str, schema: T.StructType) -> None:
    """Add to a state table what it doesn't hold yet; known fetches leave nothing on disk."""
    batch_id = next_batch_id(spark, changelog_dir)
    if batch_id > 0:
        delta = _news(delta, _fold_state(read_current(spark, changelog_dir, schema)))
    write_batch(delta, changelog_dir, batch_id)
    compact_when_due(spark, changelog_dir, schema, _fold_state)


def merge_post_state(spark: SparkSession, fetches: DataFrame, changelog_dir: str) -> None:
    """Merge post fetches into the post state table."""
    _merge_state(spark, post_state_delta(fetches), changelog_dir, POST_STATE)


def merge_comment_state(spark: SparkSession, fetches: DataFrame, changelog_dir: str) -> None:
    """Merge comment fetches into the comment state table."""
    _merge_state(spark, comment_state_delta(fetches), changelog_dir, COMMENT_STATE)


def upsert_post_state(stream: DataFrame, changelog_dir: str, checkpoint_dir: str) -> None:
    """Merge each micro-batch of post fetches into the post state table.

    No operator state is kept, so the state store never holds post bodies.
    """

    def fold(batch: DataFrame, batch_id: int) -> None:
        write_batch(post_state_delta(batch), changelog_dir, batch_id)

    run_available(stream.writeStream.foreachBatch(fold), checkpoint_dir)
    compact_when_due(stream.sparkSession, changelog_dir, POST_STATE, _fold_state)


def post_state_table(spark: SparkSession, changelog_dir: str) -> DataFrame:
    """Current post state, equal to the batch post state over all fetches."""
    return _fold_state(read_current(spark, changelog_dir, POST_STATE)).select(
        "id",
        community_of(F.col("version.subreddit")).alias("community"),
        F.col("version.author.name").alias("author_name"),
        "version.title",
        "version.selftext",
        "version.ups",
        "version.downs",
        "version.num_comments",
        epoch_to_timestamp(F.col("version.created_utc")).alias("created_time"),
        "version.url",
        "version.fetched_at",
        F.array_min("fetch_times").alias("first_fetched_at"),
        F.size("fetch_times").cast("long").alias("n_fetches"),
    )


def comment_state_table(spark: SparkSession, changelog_dir: str) -> DataFrame:
    """Current comment state: latest fetch by (fetched_at, ups, body, ...) and distinct fetch times."""
    return _fold_state(read_current(spark, changelog_dir, COMMENT_STATE)).select(
        "id",
        "version.submission_id",
        "version.parent_comment_id",
        F.col("version.author.name").alias("author_name"),
        "version.body",
        "version.ups",
        "version.downs",
        epoch_to_timestamp(F.col("version.created_utc")).alias("created_time"),
        "version.fetched_at",
        F.size("fetch_times").cast("long").alias("n_fetches"),
    )


def next_batch_id(spark: SparkSession, changelog_dir: str) -> int:
    """The batch id after the greatest one in a changelog (0 for a new one)."""
    ids = read_changelog(spark, changelog_dir, T.StructType([T.StructField("batch_id", T.LongType())]))
    top = ids.agg(F.max("batch_id")).first()[0]
    return 0 if top is None else int(top) + 1


# Hourly comment sentiment -------------------------------------------------------

COMMENT_ORDER = ["ups", "submission_id", "parent_comment_id", "author", "body_digest", "downs", "created_utc"]


def _scored_schema() -> T.StructType:
    feed = {f.name: f.dataType for f in schemas.COMMENT_FEED.fields}
    feed["body_digest"] = T.StringType()
    version = T.StructType([T.StructField("fetched_at", T.TimestampType())] + [T.StructField(c, feed[c]) for c in COMMENT_ORDER])
    return T.StructType(
        [
            T.StructField("id", T.StringType()),
            T.StructField("version", version),
            T.StructField("sentiment_score", T.DoubleType()),
            T.StructField("sentiment_label", T.StringType()),
            T.StructField("batch_id", T.LongType()),
        ]
    )


def score_comments_stream(stream: DataFrame, lexicon: DataFrame, changelog_dir: str, checkpoint_dir: str) -> None:
    """Score each micro-batch's latest fetch per comment and append it to a changelog.

    Versions are ordered by (fetched_at, ups, ...), with a digest standing in
    for the body so the changelog does not store bodies again; folding keeps
    each comment's greatest version and its score.  No operator state.
    """

    def fold(batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumn("body_digest", F.sha2(F.coalesce(F.col("body"), F.lit("")), 256))
        latest = rows.groupBy("id").agg(F.max(F.struct("fetched_at", *COMMENT_ORDER, "body")).alias("v"))
        texts = latest.select("id", F.col("v.body").alias("body"))
        scored = score_texts(texts, ["id"], "body", lexicon)
        version = F.struct(F.col("v.fetched_at").alias("fetched_at"), *[F.col(f"v.{c}").alias(c) for c in COMMENT_ORDER])
        out = latest.join(scored, "id").select("id", version.alias("version"), "sentiment_score", "sentiment_label")
        write_batch(out, changelog_dir, batch_id)

    run_available(stream.writeStream.foreachBatch(fold), checkpoint_dir)


def hourly_sentiment_table(spark: SparkSession, changelog_dir: str) -> DataFrame:
    """Comments per UTC creation hour with their mean lexicon score and label counts."""
    versions = read_current(spark, changelog_dir, _scored_schema())
    current = versions.groupBy("id").agg(
        F.max(F.struct("version", "sentiment_score", "sentiment_label")).alias("v")
    ).select(
        epoch_to_timestamp(F.col("v.version.created_utc")).alias("created_time"),
        F.col("v.sentiment_score").alias("score"),
        F.col("v.sentiment_label").alias("label"),
    )
    hour = F.window("created_time", "1 hour")
    agg = current.groupBy(hour.alias("w")).agg(
        F.count(F.lit(1)).cast("long").alias("n_comments"),
        F.avg("score").alias("avg_score"),
        F.count_if(F.col("label") == POSITIVE).cast("long").alias("n_positive"),
        F.count_if(F.col("label") == NEGATIVE).cast("long").alias("n_negative"),
    )
    return agg.select(
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        "n_comments",
        "avg_score",
        "n_positive",
        "n_negative",
    )


# Vote surges ----------------------------------------------------------------------

POST_SURGES = T.StructType(
    [
        T.StructField("submission_id", T.StringType()),
        T.StructField("n_seen", T.IntegerType()),
        T.StructField(
            "surges",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("started_at", T.TimestampType()),
                        T.StructField("ended_at", T.TimestampType()),
                        T.StructField("ups_gain", T.LongType()),
                        T.StructField("peak_rate", T.DoubleType()),
                    ]
                )
            ),
        ),
        T.StructField("batch_id", T.LongType()),
    ]
)


def watch_vote_surges(stream: DataFrame, changelog_dir: str, checkpoint_dir: str, rate: float = RATE) -> None:
    """Report the surges of every post that a micro-batch has fetches of.

    The state holds each post's distinct (time, upvotes) pairs and nothing else.
    Late fetches are never dropped: they change the post's surges as if they had
    come in time, so a report replaces all earlier ones of its post.
    """
    use_rocksdb_state(stream.sparkSession)
    seen = stream.groupBy(F.col("id").alias("submission_id")).agg(F.collect_set(F.struct("fetched_at", "ups")).alias("fetches"))

    def report(batch: DataFrame, batch_id: int) -> None:
        posts = batch.persist()  # read twice below; a second read would repeat the stateful work
        found = surges_by_post(posts.select("submission_id", F.inline("fetches")), rate)
        sizes = posts.select("submission_id", F.size("fetches").alias("n_seen"))
        write_batch(sizes.join(found, "submission_id").select("submission_id", "n_seen", "surges"), changelog_dir, batch_id)
        posts.unpersist()

    run_available(seen.writeStream.outputMode("update").foreachBatch(report), checkpoint_dir)


def _newest_reports(reports: DataFrame) -> DataFrame:
    # A post's pairs only grow in number, and reports on equally many are equal.
    return reports.groupBy("submission_id").agg(F.max("n_seen").alias("n_seen"), F.max_by("surges", "n_seen").alias("surges"))


def vote_surges_table(spark: SparkSession, changelog_dir: str) -> DataFrame:
    """One row per surge, as last reported."""
    reports = _newest_reports(read_current(spark, changelog_dir, POST_SURGES))
    return reports.select("submission_id", F.inline("surges")).select("submission_id", *SURGE)


# Compaction of the job changelogs ------------------------------------------------


def compact_comment_counts(spark: SparkSession, changelog_dir: str) -> int | None:
    """Fold comment-count deltas into one row per post."""

    def fold(rows: DataFrame) -> DataFrame:
        return rows.groupBy("submission_id").agg(
            F.sum("new_comments").cast("long").alias("new_comments"), F.max("last_fetched_at").alias("last_fetched_at")
        )

    return compact(spark, changelog_dir, COMMENT_COUNT_DELTA, fold)


def compact_post_state(spark: SparkSession, changelog_dir: str) -> int | None:
    """Fold post state into one row per post."""
    return compact(spark, changelog_dir, POST_STATE, _fold_state)


def compact_comment_state(spark: SparkSession, changelog_dir: str) -> int | None:
    """Fold comment state into one row per comment."""
    return compact(spark, changelog_dir, COMMENT_STATE, _fold_state)


def compact_scored_comments(spark: SparkSession, changelog_dir: str) -> int | None:
    """Fold scored comment versions into the newest version per comment."""

    def fold(rows: DataFrame) -> DataFrame:
        best = rows.groupBy("id").agg(F.max(F.struct("version", "sentiment_score", "sentiment_label")).alias("v"))
        return best.select("id", "v.version", "v.sentiment_score", "v.sentiment_label")

    return compact(spark, changelog_dir, _scored_schema(), fold)


def compact_vote_surges(spark: SparkSession, changelog_dir: str) -> int | None:
    """Fold surge reports into the newest one per post."""
    return compact(spark, changelog_dir, POST_SURGES, _newest_reports)
