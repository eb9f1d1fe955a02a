"""Surges: unbroken series of fetches between which a post gains upvotes fast."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RATE = 2.0  # upvotes per hour
MICROS_PER_HOUR = 3.6e9
SURGE = ["started_at", "ended_at", "ups_gain", "peak_rate"]


def _series(fetches: DataFrame, rate: float) -> DataFrame:
    """Cut each post's fetches before every slow step, so that a series holds at most one surge.

    A series without a surge has a null ``started_at``."""
    counts = fetches.groupBy("submission_id", "fetched_at").agg(F.max("ups").alias("ups"))
    by_time = Window.partitionBy("submission_id").orderBy("fetched_at")
    steps = counts.withColumns({"since": F.lag("fetched_at").over(by_time), "gain": F.col("ups") - F.lag("ups").over(by_time)})
    hours = (F.unix_micros("fetched_at") - F.unix_micros("since")) / MICROS_PER_HOUR
    steps = steps.withColumn("pace", F.col("gain") / hours)
    steps = steps.withColumn("steep", F.coalesce(F.col("pace") >= rate, F.lit(False)))
    steps = steps.withColumn("series", F.count_if(~F.col("steep")).over(by_time))
    return steps.groupBy("submission_id", "series").agg(
        F.min(F.when(F.col("steep"), F.col("since"))).alias("started_at"),
        F.max(F.when(F.col("steep"), F.col("fetched_at"))).alias("ended_at"),
        F.sum(F.when(F.col("steep"), F.col("gain"))).alias("ups_gain"),
        F.max(F.when(F.col("steep"), F.col("pace"))).alias("peak_rate"),
    )


def vote_surges(fetches: DataFrame, rate: float = RATE) -> DataFrame:
    """One row per surge of ``fetches`` (``submission_id, fetched_at, ups``).

    A post's fetches at one time count as one, with the greatest ``ups``.  A surge
    runs from the fetch before its first steep step to the fetch after its last.
    """
    return _series(fetches, rate).where(F.col("started_at").isNotNull()).select("submission_id", *SURGE)


def surges_by_post(fetches: DataFrame, rate: float = RATE) -> DataFrame:
    """``submission_id, surges`` of every post, also of those without a surge."""
    surge = F.when(F.col("started_at").isNotNull(), F.struct(*SURGE))
    return _series(fetches, rate).groupBy("submission_id").agg(F.collect_list(surge).alias("surges"))
