"""Forecast from a post's first fetch how many upvotes it will reach."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threadlens.session import new_run_dir
from threadlens.sources import tables

HOLD_OUT_DAYS = 14
SETTLED_HOURS = 36  # a post watched for this long has nearly all its upvotes
SIGNS = ["age_hours", "log_ups", "num_comments"]


def _log_ups(ups: str) -> Column:
    return F.log1p(F.greatest(F.col(ups), F.lit(0)).cast("double"))


def first_and_last_fetch(post_feed: DataFrame) -> DataFrame:
    """``submission_id, first_fetched_at, first_ups, final_ups`` and what the first fetch tells (``SIGNS``).

    ``final_ups`` is null for posts that weren't watched for ``SETTLED_HOURS``."""
    fetch = F.struct("fetched_at", "ups", "num_comments", "created_utc")
    posts = post_feed.groupBy(F.col("id").alias("submission_id")).agg(
        F.min(fetch).alias("first"), F.max(F.struct("fetched_at", "ups")).alias("last")
    )
    watched = F.unix_micros("last.fetched_at") - F.unix_micros("first.fetched_at")
    posts = posts.select(
        "submission_id",
        F.col("first.fetched_at").alias("first_fetched_at"),
        F.col("first.ups").alias("first_ups"),
        F.when(watched >= SETTLED_HOURS * 3_600_000_000, F.col("last.ups")).alias("final_ups"),
        ((F.unix_micros("first.fetched_at") / 1e6 - F.col("first.created_utc")) / 3600).alias("age_hours"),
        F.col("first.num_comments").cast("double").alias("num_comments"),
    )
    return posts.withColumn("log_ups", _log_ups("first_ups"))


def fit_growth(posts: DataFrame) -> PipelineModel:
    """Learn by how much ``ln(1 + ups)`` grows after the first fetch, from posts with ``final_ups``.

    One post without growth is added, so that there is a model before any post has settled."""
    grown = posts.where(F.col("final_ups").isNotNull()).select(*SIGNS, (_log_ups("final_ups") - F.col("log_ups")).alias("growth"))
    still = posts.sparkSession.range(1).select(*[F.lit(0.0).alias(c) for c in [*SIGNS, "growth"]])
    forest = RandomForestRegressor(labelCol="growth", numTrees=40, maxDepth=7, minInstancesPerNode=5, maxBins=64, seed=1)
    # Every tree tries all signs at each split: there are few, and age matters most.
    forest.setFeatureSubsetStrategy("all")
    return Pipeline(stages=[VectorAssembler(inputCols=SIGNS, outputCol="features"), forest]).fit(grown.union(still))


def forecast(model: PipelineModel, posts: DataFrame) -> DataFrame:
    """Append ``forecast_ups`` (at least 0) to posts with ``SIGNS``."""
    found = model.transform(posts)
    reached = F.greatest(F.expm1(F.col("log_ups") + F.col("prediction")), F.lit(0.0))
    return found.select(*posts.columns, reached.alias("forecast_ups"))


def forecast_post_upvotes(spark: SparkSession, tables_dir: str, model_dir: str | None = None) -> DataFrame:
    """Learn from what was fetched up to two weeks before the newest fetch, store the
    model, and forecast the upvotes of every post first seen since.

    Later runs can load the model from ``model_dir`` with ``PipelineModel.load``.
    """
    feed = tables.post_feed(spark, tables_dir)
    day = F.date_sub(F.to_date(F.max("fetched_at")), HOLD_OUT_DAYS)
    # An empty feed has no newest fetch; any cutoff will do.
    cutoff = F.lit(feed.agg(day).first()[0] or dt.date(1970, 1, 1)).cast("timestamp")
    path = model_dir or new_run_dir(spark, "upvote_growth")
    fit_growth(first_and_last_fetch(feed.where(F.col("fetched_at") < cutoff))).write().overwrite().save(path)
    new = first_and_last_fetch(feed).where(F.col("first_fetched_at") >= cutoff)
    return forecast(PipelineModel.load(path), new).select("submission_id", "first_ups", "forecast_ups", "final_ups")
