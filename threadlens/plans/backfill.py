"""Replay the daily runs of every community from the feeds, all in one pass.

A run at midnight sees what the feeds had landed by then.  Each object's fetches
are reduced to the last one before each midnight; it is what runs see from that
day until the next one takes over.  Posts are then laid out over the few days on
which they are young enough to be selected, so no run reads the feeds anew.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from threadlens.functions.time import SECONDS_PER_DAY, epoch_to_timestamp
from threadlens.operators.feed_state import community_of
from threadlens.operators.latest import latest_by
from threadlens.operators.runs import comment_rows, post_rows
from threadlens.operators.sentiment import score_texts
from threadlens.plans.runs import PARTITIONS
from threadlens.session import new_run_dir
from threadlens.sources import lake, schemas, tables


def _midnight() -> Column:
    """The first midnight at or after the fetch."""
    return F.date_add(F.to_date(F.col("fetched_at") - F.expr("INTERVAL 0.000001 SECOND")), 1)


def _last_fetches(feed: DataFrame, *keys: str) -> DataFrame:
    """The last fetch of every object before each midnight ``seen_from``.

    ``object`` holds the ``keys`` as a struct, so that objects without one of them can be joined too.
    No run sees a fetch without a time.
    """
    feed = feed.withColumn("object", F.struct(*keys)).withColumn("seen_from", _midnight()).drop(*keys)
    return latest_by(feed.where("seen_from IS NOT NULL"), ["object", "seen_from"], ["fetched_at", "ups"])


def _seen_by_runs(fetches: DataFrame, *columns: str) -> DataFrame:
    """``object``, ``seen_from`` and ``columns`` of fetches that midnight runs see as the latest of their object,
    from day ``seen_from`` until before ``seen_until`` (NULL: still)."""
    until = F.lead("seen_from").over(Window.partitionBy("object").orderBy("seen_from"))
    return fetches.select("object", "seen_from", *columns, until.alias("seen_until"))


def replayed_posts(post_feed: DataFrame, cap: int = 100, num_days: float = 15) -> DataFrame:
    """The posts that every run selects: snapshot rows with ``community`` and ``day``.

    Posts newer than a selected one are younger still, so old posts can be left
    out before the ``cap`` newest are taken.  Texts join the selected posts last.
    """
    fetches = _last_fetches(post_feed.withColumn("community", community_of(F.col("subreddit"))), "community", "id")
    posts = _seen_by_runs(fetches, "created_utc")
    last_run = posts.agg(F.max("seen_from")).first()[0]
    too_old = F.to_date(epoch_to_timestamp(F.col("created_utc") + (num_days + 1) * SECONDS_PER_DAY))
    last = F.least(F.date_sub("seen_until", 1), too_old, F.lit(last_run).cast("date"))
    days = posts.where(F.col("seen_from") <= last).withColumn("day", F.explode(F.sequence("seen_from", last)))
    age = (F.unix_date("day") * float(SECONDS_PER_DAY) - F.col("created_utc")) / float(SECONDS_PER_DAY)
    newest = Window.partitionBy("object.community", "day").orderBy(F.col("created_utc").desc(), F.col("object.id").asc())
    ranked = days.where(age <= float(num_days)).withColumn("place", F.row_number().over(newest))
    selected = ranked.where(F.col("place") <= cap).select("object", "seen_from", "day")
    return post_rows(fetches.join(selected, ["object", "seen_from"]).select("object.*", "*"), "community", "day")


def replayed_comments(comment_feed: DataFrame, posts: DataFrame) -> DataFrame:
    """The top-level comments that every run takes for its posts, with ``community`` and ``day``.

    Texts join the comments found last.
    """
    fetches = _last_fetches(comment_feed, "id")
    seen = _seen_by_runs(fetches, "submission_id", "parent_comment_id").where(F.col("parent_comment_id").isNull())
    runs = posts.select("submission_id", F.col("submission_url").alias("comment_url"), "community", "day")
    visible = (F.col("day") >= F.col("seen_from")) & (F.col("seen_until").isNull() | (F.col("day") < F.col("seen_until")))
    found = seen.join(runs, "submission_id").where(visible).select("object", "seen_from", "comment_url", "community", "day")
    return comment_rows(fetches.join(found, ["object", "seen_from"]).select("object.*", "*"), "community", "day")


def _replayed(post_feed: DataFrame, runs: set[tuple[str, str]]) -> list[tuple[str, str]]:
    """Those of ``runs`` (community and run id) that a backfill from this feed replays."""
    if not runs:
        return []
    days = post_feed.agg(*[F.date_format(f(_midnight()), "yyyyMMdd") for f in (F.min, F.max)]).first()
    if days[0] is None:
        return []
    communities = post_feed.select(community_of(F.col("subreddit")).alias("community")).distinct()
    known = {r[0] for r in communities.where(F.col("community").isin([c for c, _ in runs])).collect()}
    return sorted((c, r) for c, r in runs if c in known and days[0] <= r <= days[1])


def _replace_runs(spark: SparkSession, rows: DataFrame, path: str, schema: T.StructType, post_feed: DataFrame) -> DataFrame:
    """Write rows below their community and run, replacing stored runs, and read them back.

    Replayed runs that now have no rows are emptied.  They are the ones whose files
    the write left in place.
    """
    empty = spark.createDataFrame([], schema)
    lake.write_parquet(empty, path, mode="append", partition_by=PARTITIONS)
    before = set(spark.read.schema(schema).parquet(path).inputFiles())
    # Runs are kept together and large ones split by measured size; sampled ranges would compute all rows twice.
    rows = rows.select(*schema.fieldNames()).hint("rebalance", *PARTITIONS)
    lake.write_parquet(rows, path, partition_by=PARTITIONS, dynamic=True)
    left = before.intersection(spark.read.schema(schema).parquet(path).inputFiles())
    # File addresses escape the partition folder's name, which itself escapes the value.
    folders = {tuple(unquote(unquote(part)).split("=", 1)[1] for part in file.split("/")[-3:-1]) for file in left}
    none = empty.drop(*PARTITIONS)
    clear = lambda run: lake.replace_partition(none, path, dict(zip(PARTITIONS, run, strict=True)))
    with ThreadPoolExecutor(16) as pool:  # each is a write of its own, and none has data
        list(pool.map(clear, _replayed(post_feed, folders)))
    return spark.read.schema(schema).parquet(path)


def backfill_daily_runs(
    spark: SparkSession, tables_dir: str, cap: int = 100, num_days: float = 15, lake_dir: str | None = None
) -> DataFrame:
    """Rebuild every past run's posts, comments and sentiment; returns one row per run and post.

    The rows of each run are stored as Parquet below ``lake_dir`` (a fresh
    folder by default) and replace those of an earlier backfill, also where a
    run now selects nothing.
    """
    post_feed = tables.post_feed(spark, tables_dir)
    out = lake_dir.rstrip("/") if lake_dir else new_run_dir(spark, "backfill")
    run_id = F.date_format("day", "yyyyMMdd")
    found = replayed_posts(post_feed, cap, num_days).withColumn("run_id", run_id)
    posts = _replace_runs(spark, found, f"{out}/submissions", schemas.RAW_SUBMISSIONS, post_feed)
    selected = posts.withColumn("day", F.to_date("run_id", "yyyyMMdd"))
    found = replayed_comments(tables.comment_feed(spark, tables_dir), selected).withColumn("run_id", run_id)
    comments = _replace_runs(spark, found, f"{out}/comments", schemas.RAW_COMMENTS, post_feed)

    # Runs repeat most texts of the day before; each different text is scored once.
    texts = posts.select(
        *PARTITIONS, F.lit("submission").alias("reddit_obj_type"), F.col("submission_id").alias("reddit_obj_id"),
        F.col("submission_text").alias("text"),
    ).unionByName(
        comments.select(
            *PARTITIONS, F.lit("comment").alias("reddit_obj_type"), F.col("comment_id").alias("reddit_obj_id"),
            F.col("comment_text").alias("text"),
        )
    )
    keys = ["reddit_obj_type", "reddit_obj_id", "digest"]
    texts = texts.withColumn("digest", F.sha2(F.coalesce("text", F.lit("")), 256))
    different = texts.groupBy(*keys).agg(F.max("text").alias("text"))
    scores = score_texts(different, keys, "text", tables.sentiment_lexicon(spark, tables_dir))
    scored = _replace_runs(spark, texts.drop("text").join(scores, keys), f"{out}/sentiments", schemas.RAW_SENTIMENTS, post_feed)

    score = scored.select(*PARTITIONS, "reddit_obj_type", "reddit_obj_id", "sentiment_score")
    of_posts = score.where("reddit_obj_type = 'submission'").withColumnRenamed("reddit_obj_id", "submission_id")
    of_comments = score.where("reddit_obj_type = 'comment'").withColumnRenamed("reddit_obj_id", "comment_id")
    replies = (
        comments.select(*PARTITIONS, "submission_id", "comment_id")
        .join(of_comments, [*PARTITIONS, "comment_id"])
        .groupBy(*PARTITIONS, "submission_id")
        .agg(F.count(F.lit(1)).alias("n"), F.avg("sentiment_score").alias("avg_comment_score"))
    )
    post = [*PARTITIONS, "submission_id"]
    return posts.select(*post, "submission_upvotes").join(of_posts, post).join(replies, post, "left").select(
        *post, "submission_upvotes", F.coalesce("n", F.lit(0)).cast("long").alias("num_comments"), "sentiment_score", "avg_comment_score"
    )
