"""Validation and audit jobs: quarantine bad feed rows, audit the run loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from threadlens.operators import quality
from threadlens.session import new_run_dir
from threadlens.sources import lake, schemas, tables


def _outcome(spark: SparkSession, folder: str, outcome: str, feed_schema: T.StructType) -> DataFrame:
    added = [T.StructField("rule", T.StringType()), T.StructField("outcome", T.StringType())]
    rows = spark.read.schema(T.StructType(feed_schema.fields + added)).parquet(folder)
    return rows.where(F.col("outcome") == outcome).drop("outcome")


def _validate(
    spark: SparkSession,
    flagged: DataFrame,
    rules: list[str],
    columns: list[str],
    keep: list[str],
    name: str,
    output_dir: str | None,
) -> DataFrame:
    out = output_dir.rstrip("/") if output_dir else new_run_dir(spark, name)
    # One pass over the feed writes both outcomes, each to its own partition.
    lake.write_parquet(quality.by_outcome(flagged, rules, columns), out, partition_by=["outcome"])
    found = _outcome(spark, out, "quarantine", flagged.select(*columns).schema)
    others = [F.min(c).alias(c) for c in keep if c not in ("id", "fetched_at")]
    found = found.groupBy("id", "fetched_at", "rule").agg(*others) if others else found.select(*keep, "rule").distinct()
    return found.select(*keep, "rule")


def comment_feed_validation(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Split comment feed rows into a clean table and a quarantine table with the
    broken rule; returns one row per quarantined (id, fetched_at, rule), with the smallest
    submission_id if rows differ in it."""
    feed = tables.comment_feed(spark, tables_dir)
    flagged = quality.comment_feed_rules(feed, tables.post_feed(spark, tables_dir))
    return _validate(
        spark, flagged, quality.COMMENT_RULES, feed.columns, ["id", "fetched_at", "submission_id"],
        "comment_feed_validation", output_dir,
    )


def post_feed_validation(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Split post feed rows into a clean table and a quarantine table with the
    broken rule; returns the quarantined (id, fetched_at, rule)."""
    feed = tables.post_feed(spark, tables_dir)
    flagged = quality.post_feed_rules(feed)
    return _validate(
        spark, flagged, quality.POST_RULES, feed.columns, ["id", "fetched_at"], "post_feed_validation", output_dir
    )


def doubled_run_loads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs loaded more than once into the raw tables."""
    raw = {name: tables.read_table(spark, tables_dir, name) for name in quality.RAW_TABLE_KEYS}
    return quality.doubled_run_loads(raw)


def run_load_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts, comments and sentiment rows per loaded run, with unscored and orphan objects."""
    return quality.run_load_audit(
        tables.raw_submissions(spark, tables_dir),
        tables.raw_comments(spark, tables_dir),
        tables.raw_sentiments(spark, tables_dir),
    )


def feed_raw_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored run posts against what the feed had shown by the end of the run day."""
    return quality.feed_raw_reconciliation(tables.raw_submissions(spark, tables_dir), tables.post_feed(spark, tables_dir))


def clean_feed_rows(
    spark: SparkSession, validation_dir: str, feed_schema: T.StructType = schemas.COMMENT_FEED
) -> DataFrame:
    """The clean rows a validation job wrote."""
    return _outcome(spark, validation_dir.rstrip("/"), "clean", feed_schema).drop("rule")
