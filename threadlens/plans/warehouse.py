"""Warehouse jobs: staging views, key tests, the three fact tables, run filters."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadlens.functions.time import as_utc
from threadlens.operators import facts as fact_ops
from threadlens.operators import quality
from threadlens.operators.latest import latest_snapshot
from threadlens.operators.staging import STAGING, publish_view, stg_comments, stg_sentiments, stg_submissions
from threadlens.plans import history
from threadlens.plans.runs import FACT_DEPENDENCIES, RAW_KINDS, StagingKeyTestFailed, build_models
from threadlens.session import new_run_dir
from threadlens.sources import lake, schemas, tables


def stg_submissions_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage raw posts and publish them as the view ``stg_submissions``."""
    return publish_view(stg_submissions(tables.raw_submissions(spark, tables_dir)), "stg_submissions")


def stg_comments_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage raw comments and publish them as the view ``stg_comments``."""
    return publish_view(stg_comments(tables.raw_comments(spark, tables_dir)), "stg_comments")


def stg_sentiments_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage raw sentiment rows and publish them as the view ``stg_sentiments``."""
    return publish_view(stg_sentiments(tables.raw_sentiments(spark, tables_dir)), "stg_sentiments")


def staging_key_tests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Not-null tests on the three staging keys: (model, column_name, failures)."""
    return quality.key_null_failures(
        stg_submissions_view(spark, tables_dir),
        stg_comments_view(spark, tables_dir),
        stg_sentiments_view(spark, tables_dir),
    )


def staging_key_uniqueness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Uniqueness profile of the three staging keys over all raw rows."""
    return quality.key_uniqueness(
        stg_submissions(tables.raw_submissions(spark, tables_dir)),
        stg_comments(tables.raw_comments(spark, tables_dir)),
        stg_sentiments(tables.raw_sentiments(spark, tables_dir)),
    )


def _test_keys(spark: SparkSession, tables_dir: str, fact: str) -> None:
    """Raise an error if a staging view that ``fact`` is built from has a NULL key."""
    views = {"stg_submissions": stg_submissions_view, "stg_comments": stg_comments_view, "stg_sentiments": stg_sentiments_view}
    for model in FACT_DEPENDENCIES[fact]:
        key = F.col(STAGING[model][1])
        nulls = views[model](spark, tables_dir).where(key.isNull()).count()
        if nulls:
            raise StagingKeyTestFailed(f"{model}: {nulls} NULL keys")


def _fact_dir(spark: SparkSession, output_dir: str | None, name: str) -> str:
    return f"{output_dir.rstrip('/')}/{name}" if output_dir else new_run_dir(spark, name)


def fact_submission(
    spark: SparkSession, tables_dir: str, dedupe: bool = True, output_dir: str | None = None
) -> DataFrame:
    """Test its keys, then rebuild the post fact, partitioned by creation day and clustered by label."""
    _test_keys(spark, tables_dir, "fact_submission")
    df = fact_ops.fact_submission(
        tables.raw_submissions(spark, tables_dir), tables.raw_sentiments(spark, tables_dir), dedupe
    )
    path = _fact_dir(spark, output_dir, "fact_submission")
    lake.write_day_partitioned(df, path, "submission_created_time", "sentiment_label")
    return lake.read_day_partitioned(spark, path, schemas.FACT_SUBMISSION)


def fact_comment(
    spark: SparkSession, tables_dir: str, dedupe: bool = True, output_dir: str | None = None
) -> DataFrame:
    """Test its keys, then rebuild the comment fact, partitioned by creation day and clustered by label."""
    _test_keys(spark, tables_dir, "fact_comment")
    df = fact_ops.fact_comment(tables.raw_comments(spark, tables_dir), tables.raw_sentiments(spark, tables_dir), dedupe)
    path = _fact_dir(spark, output_dir, "fact_comment")
    lake.write_day_partitioned(df, path, "comment_created_time", "sentiment_label")
    return lake.read_day_partitioned(spark, path, schemas.FACT_COMMENT)


def fact_engagement(
    spark: SparkSession, tables_dir: str, dedupe: bool = True, output_dir: str | None = None
) -> DataFrame:
    """Test its keys, then rebuild the engagement fact in full; readers order by submission_id."""
    _test_keys(spark, tables_dir, "fact_engagement")
    df = fact_ops.fact_engagement(tables.raw_submissions(spark, tables_dir), tables.raw_comments(spark, tables_dir), dedupe)
    path = _fact_dir(spark, output_dir, "fact_engagement")
    lake.write_parquet(df, path)
    return spark.read.schema(schemas.FACT_ENGAGEMENT).parquet(path)


def warehouse_build(
    spark: SparkSession,
    tables_dir: str,
    dedupe: bool = True,
    output_dir: str | None = None,
    staged: dict[str, DataFrame] | None = None,
) -> DataFrame:
    """Build the staging views and the facts in one job and report on each model.

    One row per view and fact: rows after the build, NULL keys found, and
    whether it was built.  A fact is skipped if a view it reads has a NULL key.
    """
    raw = {table: tables.read_table(spark, tables_dir, table) for table in RAW_KINDS.values()}
    built = build_models(raw, output_dir.rstrip("/") if output_dir else new_run_dir(spark, "warehouse_build"), dedupe, staged)
    rows = [(model, n, failures, "skipped" if n is None else "built") for model, (n, failures) in built.items()]
    return spark.createDataFrame(rows, "model string, n_rows bigint, failures bigint, status string")


def post_history(spark: SparkSession, tables_dir: str, history_dir: str | None = None) -> DataFrame:
    """Add the newest loaded run to the stored history of posts and return every version.

    A history that is new or empty first takes all earlier runs.
    """
    raw = tables.raw_submissions(spark, tables_dir)
    path = history_dir.rstrip("/") if history_dir else new_run_dir(spark, "post_history")
    newest = raw.agg(F.max("run_id")).first()[0]
    history.create(spark, path)
    if newest is not None:
        if history.stored(spark, path).isEmpty():
            history.add_runs(spark, path, raw.where(F.col("run_id") < newest))
        history.add_runs(spark, path, raw.where(F.col("run_id") == newest))
    return history.versions(spark, path)


def engagement_report(spark: SparkSession, tables_dir: str, dedupe: bool = True) -> DataFrame:
    """fact_engagement as a lazy frame (no write), ordered by submission_id."""
    df = fact_ops.fact_engagement(tables.raw_submissions(spark, tables_dir), tables.raw_comments(spark, tables_dir), dedupe)
    return df.orderBy("submission_id")


def latest_snapshot_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each post's raw row from the newest run that saw it."""
    return latest_snapshot(tables.raw_submissions(spark, tables_dir), "raw_submissions")


def retention_cutoff(as_of: dt.datetime, retention_days: int = 60) -> str:
    """Oldest run id that retention drops: the UTC date of as_of minus the days."""
    return (as_utc(as_of).date() - dt.timedelta(days=retention_days)).strftime("%Y%m%d")


def retained_runs(
    spark: SparkSession, tables_dir: str, as_of: dt.datetime | str | None = None, retention_days: int = 60
) -> DataFrame:
    """Raw post rows of runs younger than the lake retention; nothing is deleted.

    The filter is on the run id partition column, so a partitioned raw table
    prunes whole runs.  Without ``as_of`` the newest loaded run's day is used.
    """
    raw = tables.raw_submissions(spark, tables_dir)
    if as_of is None:
        newest = raw.agg(F.max("run_id")).scalar()
        cutoff = F.date_format(F.date_sub(F.to_date(newest, "yyyyMMdd"), retention_days), "yyyyMMdd")
        return raw.where(F.col("run_id") > cutoff)
    return raw.where(F.col("run_id") > F.lit(retention_cutoff(as_utc(as_of), retention_days)))
