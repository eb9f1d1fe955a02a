"""The daily run as Spark jobs: snapshot, score, load, stage, build the facts.

Storage layout below a *lake* folder (run files) and a *warehouse* folder
(tables), all partitioned so that one run is one partition:

* ``<lake>/{submissions,comments,sentiments}/community=<c>/run_id=<yyyyMMdd>/``
  CSV run files with a header;
* ``<warehouse>/raw_{submissions,comments,sentiments}/community=/run_id=/``
  Parquet raw tables;
* ``<warehouse>/fact_{submission,comment}/created_date=/`` and
  ``<warehouse>/fact_engagement/`` Parquet facts.

Rewriting a run overwrites exactly that run's partition folders (even with
no rows, which dynamic partition overwrite would skip), so a same-day rerun
replaces rather than appends and running a job twice gives the tables of
running it once.  Loading landed files (``load_run``) appends, as loads do.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from threadlens.functions.time import as_utc, run_id_of
from threadlens.operators import facts as fact_ops
from threadlens.operators.latest import latest_by
from threadlens.operators.runs import select_run_comments, select_run_posts, tag_run
from threadlens.operators.sentiment_reports import score_run_texts
from threadlens.operators.staging import STAGING, publish_view, stg_comments, stg_sentiments, stg_submissions
from threadlens.session import ensure_checkpoint_dir, new_run_dir
from threadlens.sources import lake, schemas, tables

PARTITIONS = ["community", "run_id"]


@dataclass(frozen=True)
class Run:
    community: str
    as_of: dt.datetime

    @property
    def run_id(self) -> str:
        return run_id_of(self.as_of)


def _instant(micros: int) -> dt.datetime:
    return dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(microseconds=micros)


def default_run(post_feed: DataFrame, community: str | None = None, as_of: dt.datetime | str | None = None) -> Run:
    """Fill in a run's parameters from the feed: as_of defaults to the latest
    landing time and community to the one with the most posts (ties: name)."""
    if as_of is None:
        as_of = _instant(post_feed.agg(F.unix_micros(F.max("fetched_at"))).first()[0])
    if community is None:
        community = (
            post_feed.groupBy(F.lower("subreddit").alias("c"))
            .agg(F.count_distinct("id").alias("n"))
            .orderBy(F.col("n").desc(), F.col("c").asc())
            .first()["c"]
        )
    # Communities compare case-insensitively and are stored lower-cased.
    return Run(community=community.lower(), as_of=as_utc(as_of))


def _with_partitions(schema: T.StructType) -> T.StructType:
    return T.StructType(schema.fields + [T.StructField(p, T.StringType()) for p in PARTITIONS])


def write_run_file(df: DataFrame, lake_dir: str, kind: str, community: str, run_id: str) -> None:
    """Write one run's file of ``kind`` (submissions, comments, sentiments), replacing that run's files."""
    lake.replace_partition(df, f"{lake_dir}/{kind}", {"community": community, "run_id": run_id}, fmt="csv")


def read_run_file(spark: SparkSession, lake_dir: str, kind: str, community: str, run_id: str) -> DataFrame:
    """Read one run's file of ``kind`` with its fixed schema, from the run's own folder."""
    folder = lake.partition_path(f"{lake_dir}/{kind}", {"community": community, "run_id": run_id})
    return lake.coalesce_text(spark.read.schema(schemas.SNAPSHOT_SCHEMAS[kind]).options(**lake.CSV_READ_OPTIONS).csv(folder))


def _lake(spark: SparkSession, lake_dir: str | None, name: str) -> str:
    return lake_dir.rstrip("/") if lake_dir else new_run_dir(spark, name)


def fetch_run_snapshot(
    spark: SparkSession,
    tables_dir: str,
    community: str | None = None,
    as_of: dt.datetime | str | None = None,
    cap: int = 100,
    num_days: float = 15,
    lake_dir: str | None = None,
) -> DataFrame:
    """Select a community's newest posts as of a time and write the run's post snapshot."""
    feed = tables.post_feed(spark, tables_dir)
    run = default_run(feed, community, as_of)
    out = _lake(spark, lake_dir, "run_snapshots")
    posts = select_run_posts(feed, run.community, run.as_of, cap, num_days)
    write_run_file(posts, out, "submissions", run.community, run.run_id)
    return read_run_file(spark, out, "submissions", run.community, run.run_id)


def snapshot_run_comments(
    spark: SparkSession,
    tables_dir: str,
    community: str | None = None,
    as_of: dt.datetime | str | None = None,
    cap: int = 100,
    num_days: float = 15,
    include_replies: bool = False,
    lake_dir: str | None = None,
) -> DataFrame:
    """Collect the comments of a run's posts and write them next to the post snapshot."""
    post_feed = tables.post_feed(spark, tables_dir)
    run = default_run(post_feed, community, as_of)
    out = _lake(spark, lake_dir, "run_snapshots")
    posts = select_run_posts(post_feed, run.community, run.as_of, cap, num_days)
    write_run_file(posts, out, "submissions", run.community, run.run_id)
    run_posts = read_run_file(spark, out, "submissions", run.community, run.run_id)
    comments = select_run_comments(tables.comment_feed(spark, tables_dir), run_posts, run.as_of, include_replies)
    write_run_file(comments, out, "comments", run.community, run.run_id)
    return read_run_file(spark, out, "comments", run.community, run.run_id)


def default_loaded_run(raw_submissions: DataFrame) -> tuple[str, str]:
    """The newest run of the community with the most loaded posts (ties: name)."""
    community = (
        raw_submissions.groupBy("community")
        .agg(F.count_distinct("submission_id").alias("n"))
        .orderBy(F.col("n").desc(), F.col("community").asc())
        .first()["community"]
    )
    run_id = raw_submissions.where(F.col("community") == community).agg(F.max("run_id")).first()[0]
    return community, run_id


def score_run_sentiments(
    spark: SparkSession,
    tables_dir: str,
    community: str | None = None,
    run_id: str | None = None,
    lake_dir: str | None = None,
) -> DataFrame:
    """Score every body of one loaded run and write the run's sentiment file."""
    subs = tables.raw_submissions(spark, tables_dir)
    if community is None or run_id is None:
        community, run_id = default_loaded_run(subs)
    this_run = (F.col("community") == community) & (F.col("run_id") == run_id)
    scored = score_run_texts(
        subs.where(this_run), tables.raw_comments(spark, tables_dir).where(this_run), tables.sentiment_lexicon(spark, tables_dir)
    )
    out = _lake(spark, lake_dir, "run_snapshots")
    write_run_file(scored, out, "sentiments", community, run_id)
    return read_run_file(spark, out, "sentiments", community, run_id)


RAW_KINDS = {"submissions": "raw_submissions", "comments": "raw_comments", "sentiments": "raw_sentiments"}


def load_run(
    spark: SparkSession, landed_dir: str, warehouse_dir: str, community: str, run_id: str, file_format: str = "csv"
) -> DataFrame:
    """Append one landed run's three files to the raw tables; returns the post table.

    ``landed_dir`` holds ``submissions``, ``comments`` and ``sentiments``
    (CSV with a header, or Parquet), read with the fixed snapshot schemas.
    Loading appends: loading a run twice stores its rows twice.
    """
    for kind, table in RAW_KINDS.items():
        schema = schemas.SNAPSHOT_SCHEMAS[kind]
        path = f"{landed_dir.rstrip('/')}/{kind}"
        if file_format == "csv":
            rows = lake.coalesce_text(spark.read.schema(schema).options(**lake.CSV_READ_OPTIONS).csv(path))
        else:
            rows = spark.read.schema(schema).format(file_format).load(path)
        lake.write_parquet(tag_run(rows, community, run_id), f"{warehouse_dir}/{table}", mode="append", partition_by=PARTITIONS)
    return read_raw(spark, warehouse_dir, "raw_submissions")


def read_raw(spark: SparkSession, warehouse_dir: str, table: str) -> DataFrame:
    """A warehouse raw table with its columns in their declared order."""
    return spark.read.schema(schemas.TABLES[table]).parquet(f"{warehouse_dir}/{table}").select(
        *schemas.TABLES[table].fieldNames()
    )


def snapshot_csv_round_trip(spark: SparkSession, tables_dir: str, lake_dir: str | None = None) -> DataFrame:
    """Write the raw post rows as CSV, one folder per run, and read them back.

    CSV cannot tell NULL from '': authors read back NULL for both, titles
    and texts '' for both.  Everything else survives exactly.
    """
    raw = tables.raw_submissions(spark, tables_dir)
    out = f"{_lake(spark, lake_dir, 'csv_round_trip')}/submissions"
    cols = [c for c in raw.columns if c not in PARTITIONS]
    lake.write_csv(raw.select(*cols, *PARTITIONS), out, PARTITIONS)
    back = spark.read.schema(_with_partitions(schemas.SUBMISSIONS)).options(**lake.CSV_READ_OPTIONS).csv(out)
    back = lake.coalesce_text(back)
    return back.select(
        *[
            F.when(F.col(c) == "", F.lit(None).cast("string")).otherwise(F.col(c)).alias(c)
            if c == "submission_author"
            else F.col(c)
            for c in raw.columns
        ]
    )


def replace_run_partition(rows: DataFrame, table_path: str, community: str, run_id: str) -> None:
    """Replace partition (community, run_id) of a raw table with the run's snapshot rows."""
    lake.replace_partition(rows, table_path, {"community": community, "run_id": run_id})


class StagingKeyTestFailed(RuntimeError):
    pass


# The staging views each fact is built from.
FACT_DEPENDENCIES = {
    "fact_submission": ("stg_submissions", "stg_sentiments"),
    "fact_comment": ("stg_comments", "stg_sentiments"),
    "fact_engagement": ("stg_submissions", "stg_comments"),
}


def build_models(
    raw: dict[str, DataFrame], output_dir: str, dedupe: bool = True, staged: dict[str, DataFrame] | None = None,
    count_rows: bool = True,
) -> dict[str, tuple[int | None, int]]:
    """Publish the staging views, test their keys, then rebuild the facts below ``output_dir``.

    Returns for each view and fact its rows and the NULL keys found (for a
    fact, in the two views it is built from).  A NULL key skips the facts built
    from that view: their stored tables stay as they were and their rows are
    None.  Without ``count_rows`` all rows are None.  ``staged`` may supply the three staged views by model name; by
    default they are staged from the raw tables.
    """
    subs, comms, sents = (raw[t] for t in RAW_KINDS.values())
    views = staged or {
        "stg_submissions": stg_submissions(subs),
        "stg_comments": stg_comments(comms),
        "stg_sentiments": stg_sentiments(sents),
    }
    built: dict[str, tuple[int | None, int]] = {}
    for model, view in views.items():
        publish_view(view, model)
        rows = F.count(F.lit(1)) if count_rows else F.lit(None)
        built[model] = tuple(view.agg(rows, F.count_if(F.col(STAGING[model][1]).isNull())).first())
    builds = {
        "fact_submission": lambda path: lake.write_day_partitioned(
            fact_ops.fact_submission(subs, sents, dedupe), path, "submission_created_time", "sentiment_label"
        ),
        "fact_comment": lambda path: lake.write_day_partitioned(
            fact_ops.fact_comment(comms, sents, dedupe), path, "comment_created_time", "sentiment_label"
        ),
        "fact_engagement": lambda path: lake.write_parquet(fact_ops.fact_engagement(subs, comms, dedupe), path),
    }
    for fact, build in builds.items():
        failures, path = sum(built[view][1] for view in FACT_DEPENDENCIES[fact]), f"{output_dir}/{fact}"
        if not failures:
            build(path)
        counted = count_rows and not failures
        built[fact] = (subs.sparkSession.read.schema(schemas.FACTS[fact]).parquet(path).count() if counted else None, failures)
    return built


def build_facts(spark: SparkSession, warehouse_dir: str, dedupe: bool = True, staged=None) -> DataFrame:
    """Rebuild the views and facts of a warehouse from its raw tables; returns the engagement fact.

    A NULL staging key stops the facts built from that view; the other facts
    are still rebuilt, then the failure is raised.
    """
    raw = {table: read_raw(spark, warehouse_dir, table) for table in RAW_KINDS.values()}
    built = build_models(raw, warehouse_dir, dedupe, staged, count_rows=False)
    failed = {model: n for model, (_, n) in built.items() if n and model in STAGING}
    if failed:
        raise StagingKeyTestFailed(", ".join(f"{model}: {n} NULL keys" for model, n in sorted(failed.items())))
    return spark.read.schema(schemas.FACT_ENGAGEMENT).parquet(f"{warehouse_dir}/fact_engagement")


def daily_run(
    spark: SparkSession,
    post_feed: DataFrame,
    comment_feed: DataFrame,
    lexicon: DataFrame,
    warehouse_dir: str,
    run: Run,
    cap: int = 100,
    num_days: float = 15,
    include_replies: bool = False,
    lake_dir: str | None = None,
) -> DataFrame:
    """One day's whole job for a community; returns the rebuilt engagement fact.

    Feeds -> post and comment snapshots -> sentiment file -> the run's
    partition of the three raw tables replaced -> staging key tests -> the
    three facts rebuilt with dedupe.  The raw tables get plain bodies, not
    list-wrapped ones.
    """
    lake_dir = (lake_dir or f"{warehouse_dir}/lake").rstrip("/")
    c, r = run.community, run.run_id
    posts = select_run_posts(post_feed, c, run.as_of, cap, num_days)
    write_run_file(posts, lake_dir, "submissions", c, r)
    run_posts = read_run_file(spark, lake_dir, "submissions", c, r)
    write_run_file(select_run_comments(comment_feed, run_posts, run.as_of, include_replies), lake_dir, "comments", c, r)
    run_comments = read_run_file(spark, lake_dir, "comments", c, r)
    write_run_file(score_run_texts(run_posts, run_comments, lexicon), lake_dir, "sentiments", c, r)
    for kind, table in RAW_KINDS.items():
        replace_run_partition(read_run_file(spark, lake_dir, kind, c, r), f"{warehouse_dir}/{table}", c, r)
    return build_facts(spark, warehouse_dir)


def merge_run_into_fact_submission(
    spark: SparkSession,
    fact_dir: str,
    run_submissions: DataFrame,
    run_sentiments: DataFrame,
    earlier_sentiments: DataFrame | None = None,
) -> DataFrame:
    """Merge one newly loaded run into the stored post fact, keyed by submission_id.

    Posts of the run replace their stored rows and new posts are inserted;
    the run's post sentiment replaces the stored sentiment of its post
    (whether or not the post itself is in the run).  A post that is new to the
    fact may have been scored in an earlier run; ``earlier_sentiments`` (the raw
    sentiment rows of those runs) supplies that score.  Only the creation-day
    partitions that hold a changed post are rewritten; the merged rows are
    checkpointed first, so the rewrite never reads the files it replaces.
    Merging the same run twice gives the same fact.
    """
    ensure_checkpoint_dir(spark)
    cols = fact_ops.FACT_SUBMISSION_COLUMNS
    sent_cols = fact_ops.SENTIMENT_COLUMNS
    post_cols = [c for c in cols if c not in sent_cols and c != "submission_id"]
    stored = spark.read.schema(
        T.StructType(schemas.FACT_SUBMISSION.fields + [schemas.DAY_PARTITION])
    ).parquet(fact_dir)
    new_posts = stg_submissions(latest_by(run_submissions, ["submission_id"], ["run_id"]))
    if earlier_sentiments is not None:
        first_seen = new_posts.select("submission_id").join(stored.select("submission_id"), "submission_id", "left_anti")
        scored_before = earlier_sentiments.join(
            first_seen, earlier_sentiments["reddit_obj_id"] == first_seen["submission_id"], "left_semi"
        )
        run_sentiments = run_sentiments.unionByName(scored_before)
    new_sents = fact_ops.sentiments_of_type(run_sentiments, "submission", dedupe=True)
    touched = new_posts.select("submission_id").unionByName(
        new_sents.select(F.col("reddit_obj_id").alias("submission_id"))
    ).distinct()

    e = stored.join(touched, "submission_id", "left_semi").select(*cols).alias("e")
    n = new_posts.alias("n")
    s = new_sents.alias("s")
    base = e.join(n, F.col("e.submission_id") == F.col("n.submission_id"), "full")
    in_run = F.col("n.post_id").isNotNull()
    key = F.coalesce(F.col("n.submission_id"), F.col("e.submission_id")).alias("submission_id")
    picked = base.select(
        key,
        *[F.when(in_run, F.col(f"n.{c}")).otherwise(F.col(f"e.{c}")).alias(c) for c in post_cols],
        *[F.col(f"e.{c}").alias(f"old_{c}") for c in sent_cols],
    )
    merged = picked.join(s, picked["submission_id"] == F.col("s.reddit_obj_id"), "left")
    scored = F.col("s.reddit_obj_id").isNotNull()
    changed = merged.select(
        *[
            F.when(scored, F.col(f"s.{c}")).otherwise(F.col(f"old_{c}")).alias(c) if c in sent_cols else F.col(c)
            for c in cols
        ]
    ).withColumn("created_date", F.to_date("submission_created_time"))

    old_days = stored.join(touched, "submission_id", "left_semi").select("created_date")
    # One row per affected day; adaptive execution broadcasts it at run time.
    days = old_days.unionByName(changed.select("created_date")).distinct()
    kept = stored.join(days, "created_date", "left_semi").join(touched, "submission_id", "left_anti")
    rewrite = kept.select(*cols, "created_date").unionByName(changed.select(*cols, "created_date")).checkpoint()
    # Days whose last post moved to another day; a merge touches few days.
    emptied = [d[0] for d in old_days.distinct().join(rewrite, "created_date", "left_anti").collect() if d[0] is not None]
    laid_out = rewrite.repartitionByRange("created_date", "sentiment_label", "post_id").sortWithinPartitions(
        "created_date", "sentiment_label"
    )
    laid_out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("created_date").parquet(
        fact_dir
    )
    for day in emptied:
        lake.replace_partition(rewrite.select(*cols).limit(0), fact_dir, {"created_date": day.isoformat()})
    return lake.read_day_partitioned(spark, fact_dir, schemas.FACT_SUBMISSION)
